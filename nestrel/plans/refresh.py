"""Company tables that later dumps bring up to date.

A dump may hold companies that were loaded before. :class:`CompanyTables` keeps
every company once, with what its newest dossier says, under the key it was first
given. Nothing that was written is changed: each refresh adds the rows of the companies it renews to
a partition of its own in each of the thirty tables, ``run=<number>``, and writes a
new register that names, for each company, the run whose rows count. Reading a
table joins it with the register, so the rows of older dossiers drop out.

A refresh counts only once its last step, a line in the table of runs, is written. One that was
stopped before leaves nothing that anyone reads, and the next one takes its place.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestrel.functions.literal_rows import literal_rows
from nestrel.plans import registry as R
from nestrel.plans.entities import promote_reports, stage
from nestrel.plans.jobs import load_tables
from nestrel.sources import json_lines as JL
from nestrel.sources.tables import ParquetTables

RUN_SCHEMA = "run int, table_name string, row_count bigint, largest_key bigint"
REGISTER_SCHEMA = (
    "reg_no string, company_id bigint, run int, collected_at timestamp, line_id bigint, object_pos int, dossiers bigint"
)
_VERSION = ("collected_at", "line_id", "object_pos")


class _RunTables(ParquetTables):
    """The partitions of one run in all tables."""

    def __init__(self, spark: SparkSession, root: str, run: int):
        super().__init__(spark, root)
        self.run = run

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/run={self.run}"


class CompanyTables:
    """The thirty tables below ``root``, each company once.

    A company is one registration number (``bus.base.reg_no``, compared exactly). Its newest dossier is the one collected
    last; ties go to the greater line number, then to the later object of a line. One refresh may run at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return literal_rows(self.spark, schema, [])

    def last_run(self) -> int:
        """The number of the last complete refresh; 0 before the first."""
        return self._stored("_runs", RUN_SCHEMA).agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]

    def register(self) -> DataFrame:
        """One row per company: its key, the run that holds its rows, its newest dossier, and how many were delivered."""
        run = self.last_run()
        if not run:
            return literal_rows(self.spark, REGISTER_SCHEMA, [])
        return self.spark.read.schema(REGISTER_SCHEMA).parquet(f"{self.root}/_register/after={run}")

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Add raw JSON lines ``line_id, file_name, collected_at, value``; rows written per table.

        Files may arrive in any order: an older dossier replaces nothing, and a line that was applied before changes nothing. Corrupt lines are kept in ``_work/<run>/quarantine``, dossiers without a registration number in
        ``_work/<run>/unnumbered``; neither is loaded.
        """
        spark = self.spark
        last = self.last_run()
        run = last + 1
        work = f"{self.root}/_work/{run}-{uuid.uuid4().hex[:8]}"
        checked = JL.check_lines(lines, work)
        # Written once, so that a dossier keeps its row number.
        found = JL.collected_dossiers(checked, f"{work}/ok-lines").withColumn("row", F.monotonically_increasing_id())
        dossiers = stage(found, f"{work}/dossiers")
        number = F.col("bus.base.reg_no")
        dossiers.where(number.isNull()).drop("row").write.parquet(f"{work}/unnumbered")

        applied = self._stored("_lines", "run int, line_id bigint").where(F.col("run") <= last)
        new = (
            dossiers.where(number.isNotNull())
            .select(number.alias("reg_no"), *_VERSION, "row")
            .join(applied, "line_id", "left_anti")
            .dropDuplicates(["line_id", "object_pos"])
        )
        largest = {
            row["table_name"]: row["key"]
            for row in self._stored("_runs", RUN_SCHEMA).groupBy("table_name").agg(F.max("largest_key").alias("key")).collect()
        }
        following = {name: (largest.get(name) if largest.get(name) is not None else -1) + 1 for name in R.TABLES}
        register = stage(self._renewed(new, run, following[R.COMPANY]), f"{self.root}/_register/after={run}")
        new.select("line_id").distinct().write.mode("overwrite").parquet(f"{self.root}/_lines/run={run}")

        renewed = register.where(F.col("run") == run).select("company_id", "row")
        companies = stage(dossiers.join(renewed, "row").select("bus", "ent", "company_id"), f"{work}/company")
        reports = promote_reports(companies, f"{work}/report", offset=following[R.REPORT_BASE.name])
        keys: dict[str, int | None] = {}
        loaded = load_tables(
            {R.COMPANY: companies, R.REPORT: reports}, R.IMPORT_TABLES, _RunTables(spark, self.root, run), "overwrite",
            {m.name: following[m.name] for m in R.IMPORT_TABLES if not m.base}, max_keys=keys,
        )
        literal_rows(spark, RUN_SCHEMA, [(run, name, rows, keys[name]) for name, rows in loaded]).write.mode("append").parquet(
            f"{self.root}/_runs"
        )
        return literal_rows(spark, "table_name string, row_count bigint", loaded)

    def _renewed(self, new: DataFrame, run: int, first_key: int) -> DataFrame:
        """The register with newly delivered dossiers; ``row`` is set for companies that one of them renews.

        Companies that it lacks get keys from ``first_key`` on.
        """
        newest = new.groupBy("reg_no").agg(F.max(F.struct(*_VERSION, "row")).alias("new"), F.count("*").alias("more"))
        before = self.register().withColumn("old", F.struct(*_VERSION))
        wins = F.col("new").isNotNull() & (
            F.col("company_id").isNull() | (F.struct(*[F.col(f"new.{name}") for name in _VERSION]) > F.col("old"))
        )
        merged = before.join(newest, "reg_no", "full_outer").withColumn("wins", wins)
        return merged.select(
            "reg_no",
            F.coalesce("company_id", F.monotonically_increasing_id() + first_key).alias("company_id"),
            F.when(F.col("wins"), F.lit(run)).otherwise(F.col("run")).alias("run"),
            *[F.when(F.col("wins"), F.col(f"new.{name}")).otherwise(F.col(name)).alias(name) for name in _VERSION],
            (F.coalesce("dossiers", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("dossiers"),
            F.when(F.col("wins"), F.col("new.row")).alias("row"),
        )

    def read(self, name: str) -> DataFrame:
        """A table's rows from every company's newest dossier, with the columns that an import gives it."""
        mapping = R.table(name)
        rows = self.spark.read.parquet(f"{self.root}/{name}")
        if mapping.entity == R.REPORT and not mapping.base:
            # These rows know their report only, and its company is in the table of reports.
            current = self.read(R.REPORT_BASE.name).select(F.col("id").alias("report_id"))
            return rows.join(current, "report_id", "left_semi").select(*_columns(mapping))
        key = "id" if name == R.COMPANY else "company_id"
        current = self.register().select(F.col("company_id").alias(key), "run")
        return rows.join(current, [key, "run"], "left_semi").select(*_columns(mapping))

    def overview(self) -> DataFrame:
        """One row per company: its base record, when it was collected, and the numbers of dossiers, child rows and reports."""
        register = self.register().select(F.col("company_id").alias("id"), "run", "collected_at", "dossiers")
        counts = None
        for mapping in R.COMPANY_TABLES[1:] + (R.REPORT_BASE,):
            part = self.spark.read.parquet(f"{self.root}/{mapping.name}").select(
                F.col("company_id").alias("id"), "run", F.lit(mapping.entity == R.REPORT).alias("is_report")
            )
            counts = part if counts is None else counts.unionByName(part)
        counts = counts.groupBy("id", "run").agg(
            F.count_if(~F.col("is_report")).alias("child_rows"), F.count_if("is_report").alias("reports")
        )
        return (
            self.read(R.COMPANY).join(register, "id").join(counts, ["id", "run"], "left").fillna(0, ["child_rows", "reports"])
            .select(*_columns(R.table(R.COMPANY)), "collected_at", "dossiers", "child_rows", "reports")
        )


def _columns(mapping: R.TableMapping) -> list[str]:
    if mapping.base:
        return ["id", *(["company_id"] if mapping.entity == R.REPORT else []), *mapping.output_fields]
    return ["id", mapping.parent_key, *mapping.output_fields]
