"""Import jobs and data-quality reports, each taking ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``. Jobs write to fresh
folders below the session's work folder (see :mod:`nestrel.workspace`) and
return what they report: rows written per table, or the table read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestrel import schemas as S
from nestrel.functions.literal_rows import literal_rows
from nestrel.functions.schema_paths import array_paths
from nestrel.operators.audit import IS_NULL, NOT_NULL, count_at_path
from nestrel.operators.nested import narrow_to_paths
from nestrel.plans import documents as D
from nestrel.plans import jobs as J
from nestrel.plans import registry as R
from nestrel.plans.append_runs import append_run, rows_of_runs
from nestrel.plans.build import build_table
from nestrel.plans.entities import ORDERED, key_companies, promote_reports
from nestrel.plans.reference_sql import count_expr, report_base_select, table_counts_sql
from nestrel.plans.validate import validate_tables
from nestrel.sources.tables import JdbcTables, ParquetTables, read_table
from nestrel.workspace import new_run_folder

ALL_TABLES = [t.name for t in R.IMPORT_TABLES]
COMPANY_TABLE_NAMES = [t.name for t in R.COMPANY_TABLES]
REPORT_TABLE_NAMES = [t.name for t in R.REPORT_TABLES]

#: Rows each of the thirty tables gets from one import of the dossiers.
IMPORT_ROW_COUNTS_SQL = table_counts_sql(ALL_TABLES)

#: Rows each of the twenty company tables gets from the dossiers.
COMPANY_TABLE_ROW_COUNTS_SQL = table_counts_sql(COMPANY_TABLE_NAMES)

#: Rows each of the ten report tables gets from staged reports.
REPORT_TABLE_ROW_COUNTS_SQL = table_counts_sql(REPORT_TABLE_NAMES, from_dossiers=False)

#: Rows of the three report tables the timed load writes.
SELECTED_REPORT_ROW_COUNTS_SQL = table_counts_sql(list(R.SELECTED_REPORT_TABLES), from_dossiers=False)

#: Rows of the mortgage collateral table loaded on its own.
COLLATERAL_ROW_COUNT_SQL = table_counts_sql(["company_mortgage_collateral"])

#: Rows of the second layout's change table.
AIC_CHANGE_ROW_COUNT_SQL = table_counts_sql([R.AIC_CHANGE.name], from_dossiers=False)

#: Staged companies (every dossier row) and staged reports (non-null reports).
STAGED_ENTITY_COUNTS_SQL = (
    "SELECT 'company' AS entity, CAST(count(*) AS BIGINT) AS row_count FROM dossiers\n"
    "UNION ALL\n"
    "SELECT 'report' AS entity, CAST(coalesce(sum("
    + count_expr(S.DOSSIER_SCHEMA, "ent.reports")
    + "), 0) AS BIGINT) AS row_count FROM dossiers"
)

#: A correct import: every table holds what its source defines and no orphans.
IMPORT_VALIDATION_SQL = (
    "SELECT table_name, row_count AS expected_rows, row_count AS loaded_rows, "
    "CAST(0 AS BIGINT) AS orphan_rows FROM (\n" + IMPORT_ROW_COUNTS_SQL + "\n)"
)

#: The report header table appended twice.
REPORT_BASE_TWICE_SQL = report_base_select() + "\nUNION ALL\n" + report_base_select()

#: Company keys 0..n-1 by registration number, then name, nulls last.
ORDERED_COMPANY_KEYS_SQL = """
SELECT CAST(row_number() OVER (
         ORDER BY bus.base.reg_no ASC NULLS LAST, bus.base.name ASC NULLS LAST) - 1 AS BIGINT) AS id,
       bus.base.reg_no AS reg_no,
       bus.base.name AS name
FROM dossiers
"""


def _run(spark: SparkSession, label: str) -> tuple[str, ParquetTables]:
    run = new_run_folder(spark, label)
    return run, ParquetTables(spark, f"{run}/tables")


def import_all(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dossiers into all thirty tables in one run; rows written per table."""
    run, sink = _run(spark, "import_all")
    return J.import_dossiers(read_table(spark, folder, "dossiers"), sink, run)


def stage_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Key companies and reports once and stage both sets; rows per set.

    Staged companies are the dossier rows unchanged plus ``company_id`` last;
    staged reports are ``report_id, company_id`` and the thirteen report fields.
    """
    run = new_run_folder(spark, "stage_entities")
    dossiers = read_table(spark, folder, "dossiers")
    entities = J.stage_entities(dossiers.select("bus", "ent"), f"{run}/staged")
    counts = [("company", entities[R.COMPANY].count()), ("report", entities[R.REPORT].count())]
    return literal_rows(spark, "entity string, row_count bigint", counts)


def load_company_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stage keyed companies, then load the twenty company tables from the staged copy."""
    run, sink = _run(spark, "load_company_tables")
    dossiers = read_table(spark, folder, "dossiers").select("bus", "ent")
    companies = J.stage_entities(dossiers, f"{run}/staged", with_reports=False)[R.COMPANY]
    return J.load_entity_tables(companies, R.COMPANY, sink, COMPANY_TABLE_NAMES)


def load_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The ten annual-report tables from staged reports; rows written per table."""
    _, sink = _run(spark, "load_report_tables")
    reports = read_table(spark, folder, "staged_reports")
    return J.load_entity_tables(reports, R.REPORT, sink, REPORT_TABLE_NAMES)


def load_selected_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Report branches, licences and websites, one after another, with the load timed."""
    _, sink = _run(spark, "load_selected_report_tables")
    reports = read_table(spark, folder, "staged_reports")
    return J.load_entity_tables(
        reports, R.REPORT, sink, list(R.SELECTED_REPORT_TABLES), parallelism=1, timed=True
    )


def load_selected_company_tables(
    spark: SparkSession, folder: str, tables: tuple[str, ...] = ("company_mortgage_collateral",)
) -> DataFrame:
    """Assign company keys, then load only the chosen company tables."""
    run, sink = _run(spark, "load_selected_company_tables")
    return J.import_dossiers(read_table(spark, folder, "dossiers"), sink, run, tables=list(tables))


def load_aic_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Registered changes of the second layout into ``company_aic_change``, on request."""
    _, sink = _run(spark, "load_aic_changes")
    companies = read_table(spark, folder, "aic_companies")
    return J.load_entity_tables(companies, R.AIC_COMPANY, sink, [R.AIC_CHANGE.name])


def rerun_append_with_key_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``company`` and ``company_change`` twice, appending, keys continuing.

    The second run starts every key above the largest already in its table, so
    no key is reused. Returns ``company_change`` after both runs.
    """
    run, sink = _run(spark, "rerun_append")
    dossiers = read_table(spark, folder, "dossiers")
    for attempt in range(2):
        # The first run writes into an empty sink; the second continues its keys.
        J.import_dossiers(
            dossiers, sink, f"{run}/run{attempt}", tables=["company", "company_change"],
            mode="append", continue_keys=attempt > 0,
        )
    return sink.read("company_change")


def rerun_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full import twice, the second replacing every table; rows held per table."""
    run, sink = _run(spark, "rerun_overwrite")
    dossiers = read_table(spark, folder, "dossiers")
    for attempt in range(2):
        J.import_dossiers(dossiers, sink, f"{run}/run{attempt}", mode="overwrite")
    return J.table_counts(sink, ALL_TABLES)


def resume_import_after_stop(spark: SparkSession, folder: str, stop_after: int = 12) -> DataFrame:
    """Stop a full import after ``stop_after`` tables, start it again, and report rows held.

    The restart reuses the keys staged before the stop and loads only the
    tables not yet finished, so no table is missing or doubled.
    """
    run, sink = _run(spark, "resume_import")
    dossiers = read_table(spark, folder, "dossiers")
    finished: list[str] = []

    def stop_between_tables(name: str, rows: int) -> None:
        finished.append(name)
        if len(finished) >= stop_after:
            raise J.ImportStopped(f"stopped after {name}")

    try:
        J.import_dossiers(dossiers, sink, run, parallelism=1, on_loaded=stop_between_tables)
    except J.ImportStopped:
        pass
    J.import_dossiers(dossiers, sink, run, resume=True)
    return J.table_counts(sink, ALL_TABLES)


def validate_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import everything, then check row counts against the source and look for orphans."""
    run, sink = _run(spark, "validate_import")
    dossiers = read_table(spark, folder, "dossiers")
    J.import_dossiers(dossiers, sink, run)
    return validate_tables(dossiers, sink, ALL_TABLES, fail=True)


def assign_company_keys_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Dense company keys 0..n-1 in registration-number order, nulls last."""
    run = new_run_folder(spark, "ordered_company_keys")
    dossiers = read_table(spark, folder, "dossiers").select("bus", "ent")
    companies = key_companies(dossiers, f"{run}/company", ORDERED)
    return companies.select(
        F.col("company_id").alias("id"),
        F.col("bus.base.reg_no").alias("reg_no"),
        F.col("bus.base.name").alias("name"),
    )


def company_report_keys_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Dense report keys by company key, each company's last report first.

    Company keys are those of :func:`assign_company_keys_ordered`; only the
    registration fields and the reports are carried through the sort.
    """
    run = new_run_folder(spark, "ordered_report_keys")
    dossiers = narrow_to_paths(read_table(spark, folder, "dossiers"), ["bus.base", "ent.reports"])
    companies = key_companies(dossiers, f"{run}/company", ORDERED)
    reports = promote_reports(companies, f"{run}/report", ORDERED)
    return reports.select("report_id", "company_id", "year")


def unnest_mortgage_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Collateral items with the positions of their mortgage and of themselves.

    Unlike ``company_mortgage_collateral`` each item can be traced to its
    mortgage registration: positions count null elements too, and
    ``mortgage_no`` is the mortgage's registration number. ``company`` is loaded
    from the same staged companies, so both have the same keys.
    """
    run, sink = _run(spark, "unnest_mortgage_positions")
    dossiers = narrow_to_paths(read_table(spark, folder, "dossiers"), ["bus.base", "bus.mortgages"])
    companies = key_companies(dossiers, f"{run}/company")
    J.load_entity_tables(companies, R.COMPANY, sink, ["company"])
    mortgages = companies.select(
        "company_id", F.posexplode("bus.mortgages").alias("mortgage_pos", "m")
    ).where(F.col("m").isNotNull())
    items = mortgages.select(
        "company_id",
        "mortgage_pos",
        F.col("m.mortgage_reg.no").alias("mortgage_no"),
        F.posexplode("m.collateral").alias("collateral_pos", "c"),
    ).where(F.col("c").isNotNull())
    return items.select(
        "company_id",
        "mortgage_pos",
        "collateral_pos",
        "mortgage_no",
        *[F.col(f"c.{f}").alias(f) for f in S.COLLATERAL_FIELDS],
    )


#: The array groups of a dossier, as the audit reports them.
AUDIT_PATHS = tuple(array_paths(S.DOSSIER_SCHEMA))

#: Null and non-null elements per array path, inside non-null parents.
NULL_ELEMENT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{path}' AS group_path, "
    f"CAST(coalesce(sum({count_expr(S.DOSSIER_SCHEMA, path, 'IS NULL')}), 0) AS BIGINT) AS null_elements, "
    f"CAST(coalesce(sum({count_expr(S.DOSSIER_SCHEMA, path)}), 0) AS BIGINT) AS non_null_elements "
    "FROM dossiers"
    for path in AUDIT_PATHS
)


def null_element_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Null and non-null elements per array path: what the loads skip and keep.

    Elements are counted only inside non-null parent elements. All 27 paths are
    counted in one scan with one global aggregate.
    """
    dossiers = read_table(spark, folder, "dossiers").select("bus", "ent")
    schema = dossiers.schema
    sums = []
    for i, path in enumerate(AUDIT_PATHS):
        sums.append(F.sum(count_at_path(schema, path, IS_NULL, struct_end=False)).alias(f"n{i}"))
        sums.append(F.sum(count_at_path(schema, path, NOT_NULL, struct_end=False)).alias(f"v{i}"))
    totals = dossiers.agg(*sums)
    rows = F.array(
        *[
            F.struct(
                F.lit(path).alias("group_path"),
                F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("null_elements"),
                F.coalesce(F.col(f"v{i}"), F.lit(0)).cast("long").alias("non_null_elements"),
            )
            for i, path in enumerate(AUDIT_PATHS)
        ]
    )
    return totals.select(F.inline(rows))


def _own_database(spark: SparkSession, kind: type[JdbcTables] = JdbcTables) -> JdbcTables:
    """An embedded in-memory database that only this process sees."""
    url = f"jdbc:derby:memory:nestrel_{uuid.uuid4().hex[:12]};create=true"
    return kind(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


class _StoppingTables(JdbcTables):
    """A database whose connection is lost while ``stop_in`` is half written."""

    stop_in: str | None = None

    def write(self, name: str, df: DataFrame, mode: str = "append") -> None:
        if name != self.stop_in:
            return super().write(name, df, mode)
        super().write(name, df.where(F.xxhash64("id") % 2 == 0), mode)
        raise J.ImportStopped(f"stopped in {name}")


def import_all_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Append two full imports to a database, the second one stopped within a table and resumed; rows and orphans per run.

    The database is an embedded one here; a deployment passes its own URL and credentials to ``JdbcTables``.
    """
    run = new_run_folder(spark, "import_all_to_database")
    sink = _own_database(spark, _StoppingTables)
    dossiers = read_table(spark, folder, "dossiers")
    append_run(dossiers, sink, f"{run}/1")
    sink.stop_in = "company_change"
    try:
        append_run(dossiers, sink, f"{run}/2")
    except J.ImportStopped:
        sink.stop_in = None
    append_run(dossiers, sink, f"{run}/2")
    return rows_of_runs(spark, sink)


def jdbc_append_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Append the report base table to a database twice and read it back.

    The database here is an embedded in-memory one that only this process
    sees; a deployment passes its own URL and credentials to ``JdbcTables``.
    """
    sink = _own_database(spark)
    reports = read_table(spark, folder, "staged_reports")
    base = build_table(reports, R.REPORT_BASE)
    for _ in range(2):
        sink.write("company_report_base", base, "append")
    return sink.read("company_report_base")


def import_all_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The full import, unless an array holds a null element: then nothing is written, and the first such array is named.

    One pass looks at all arrays before the first write; company groups come before reports, as in the import.
    """
    found = null_element_audit(spark, folder).where("null_elements > 0").collect()
    broken = {row["group_path"] for row in found}
    for path in sorted(AUDIT_PATHS, key=lambda path: path.startswith("ent.reports")):
        if path in broken:
            return literal_rows(spark, "table_name string, row_count bigint, error_path string", [(None, 0, path)])
    return import_all(spark, folder).withColumn("error_path", F.lit(None).cast("string"))


MORTGAGE_TABLES = tuple(m.name for m in R.COMPANY_TABLES if m.path.startswith("bus.mortgages."))


def company_mortgage_tables_with_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The four mortgage tables with the positions of their rows, one below the other.

    Rows with the same ``company_id`` and ``mortgages_pos`` belong to one mortgage, so collateral and holders can be joined to
    their registration and debt. ``company`` is loaded from the same staged companies.
    """
    run, sink = _run(spark, "mortgage_positions")
    dossiers = narrow_to_paths(read_table(spark, folder, "dossiers"), ["bus.base", "bus.mortgages"])
    companies = key_companies(dossiers, f"{run}/company")
    J.load_entity_tables(companies, R.COMPANY, sink, ["company"])
    rows = None
    for name in MORTGAGE_TABLES:
        sink.write(name, build_table(companies, R.table(name), keep_positions=True))
        part = sink.read(name).withColumn("table_name", F.lit(name))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    first = ["table_name", "id", "company_id", "mortgages_pos", "collateral_pos", "mortgagee_pos"]
    return rows.select(*first, *sorted(set(rows.columns) - set(first)))


def export_company_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the thirty tables, and turn them back into one JSON document per company, also written as JSON Lines."""
    run, sink = _run(spark, "export_company_documents")
    D.load_with_positions(read_table(spark, folder, "dossiers").select("bus", "ent"), sink, f"{run}/staged")
    D.company_documents(sink).write.parquet(f"{run}/documents")
    documents = spark.read.parquet(f"{run}/documents")
    documents.select("document").write.text(f"{run}/json-lines")
    return documents
