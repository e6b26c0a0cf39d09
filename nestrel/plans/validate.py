"""Checks of a finished import: row counts against the source, and orphans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestrel.functions.literal_rows import literal_rows
from nestrel.operators.audit import count_at_path
from nestrel.plans import registry as R
from nestrel.plans.jobs import table_counts
from nestrel.sources.tables import TableSink

VALIDATION_SCHEMA = "table_name string, expected_rows bigint, loaded_rows bigint, orphan_rows bigint"


class ImportInvalid(AssertionError):
    """A table's row count differs from its source, or a child lost its parent."""


def expected_counts(dossiers: DataFrame, tables: Sequence[str]) -> dict[str, int]:
    """Rows each table should get from ``dossiers``, counted without unnesting.

    Base tables count dossier rows (or non-null reports); other tables count
    non-null elements or present structs along their path; report tables are
    counted inside non-null ``ent.reports`` elements. One scan for all tables.
    """
    frame = dossiers.select("bus", "ent")
    schema = frame.schema
    exprs = []
    for name in tables:
        mapping = R.table(name)
        if mapping.entity == R.COMPANY:
            path = None if mapping.base else mapping.path
        elif mapping.entity == R.REPORT:
            path = "ent.reports" if mapping.base else f"ent.reports.{mapping.path}"
        else:
            raise ValueError(f"{name} is not loaded from dossiers")
        per_row = F.lit(1).cast("long") if path is None else count_at_path(schema, path)
        exprs.append(F.sum(per_row).alias(name))
    row = frame.agg(*exprs).first()
    return {name: int(row[name] or 0) for name in tables}


def _parent_of(mapping: R.TableMapping) -> tuple[str, str] | None:
    """``(parent table, key column)`` a table's rows must point into, if any."""
    if mapping.name == "company":
        return None
    if mapping.entity == R.COMPANY or mapping.base:
        return "company", "company_id"
    return R.REPORT_BASE.name, "report_id"


def orphan_counts(sink: TableSink, tables: Sequence[str]) -> dict[str, int]:
    """Rows per table whose parent key is missing from the parent table.

    The keys of all children of one parent are stacked into one DataFrame and
    checked with a single anti-join, so the check shuffles each parent once
    instead of once per child table.
    """
    by_parent: dict[tuple[str, str], list[str]] = {}
    for name in tables:
        parent = _parent_of(R.table(name))
        if parent is not None:
            by_parent.setdefault(parent, []).append(name)
    orphans = {name: 0 for name in tables}
    for (parent, key), children in by_parent.items():
        stacked = None
        for name in children:
            part = sink.read(name).select(F.lit(name).alias("table_name"), F.col(key).alias("parent_key"))
            stacked = part if stacked is None else stacked.unionByName(part)
        parents = sink.read(parent).select(F.col("id").alias("parent_key"))
        missing = stacked.join(parents, "parent_key", "left_anti").groupBy("table_name").count()
        orphans.update({r["table_name"]: r["count"] for r in missing.collect()})
    return orphans


def validate_tables(dossiers: DataFrame, sink: TableSink, tables: Sequence[str], fail: bool = True) -> DataFrame:
    """One row per table: expected, loaded and orphaned rows.

    With ``fail`` a mismatch or an orphan raises :class:`ImportInvalid` after
    the report is built, so the caller's run fails loudly.
    """
    spark = dossiers.sparkSession
    expected = expected_counts(dossiers, tables)
    loaded = {r["table_name"]: r["row_count"] for r in table_counts(sink, tables).collect()}
    orphans = orphan_counts(sink, tables)
    rows = [(name, expected[name], loaded[name], orphans[name]) for name in tables]
    bad = [r for r in rows if r[1] != r[2] or r[3] != 0]
    if fail and bad:
        raise ImportInvalid(f"import check failed: {bad}")
    return literal_rows(spark, VALIDATION_SCHEMA, rows)
