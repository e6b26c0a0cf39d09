"""Reference SQL (DuckDB dialect) for checking loads against their source.

The statements count what each table must receive straight from the nested
source with list functions (``list_filter``, ``list_transform``,
``list_sum``), so they share no unnesting code with the Spark jobs. The input
tables are expected as views named after them (``dossiers``,
``staged_reports``, ``aic_companies``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

from nestrel import schemas as S
from nestrel.plans import registry as R

ENTITY_SOURCES = {
    R.COMPANY: ("dossiers", S.DOSSIER_SCHEMA, ""),
    R.REPORT: ("staged_reports", S.STAGED_REPORT_SCHEMA, ""),
    R.AIC_COMPANY: ("aic_companies", S.AIC_COMPANY_SCHEMA, ""),
}


def _count(expr: str, dtype: T.DataType, names: list[str], depth: int, final: str) -> str:
    var = f"x{depth}"
    if isinstance(dtype, T.ArrayType):
        if not names:
            return f"coalesce(len(list_filter({expr}, lambda {var}: {var} {final})), 0)"
        inner = _count(var, dtype.elementType, names, depth + 1, final)
        return (
            f"coalesce(list_sum(list_transform(list_filter({expr}, lambda {var}: {var} IS NOT NULL), "
            f"lambda {var}: {inner})), 0)"
        )
    if isinstance(dtype, T.StructType):
        if not names:
            return f"(CASE WHEN {expr} IS NOT NULL THEN 1 ELSE 0 END)"
        name = names[0]
        return _count(f"{expr}.{name}", dtype[name].dataType, names[1:], depth, final)
    raise TypeError(dtype)


def count_expr(schema: T.StructType, path: str, final: str = "IS NOT NULL") -> str:
    """Per-row count of elements at ``path`` whose value satisfies ``final``."""
    names = path.split(".")
    return _count(names[0], schema[names[0]].dataType, names[1:], 0, final)


def table_count_select(name: str, from_dossiers: bool) -> str:
    """``SELECT table_name, row_count`` for one table."""
    mapping = R.table(name)
    if from_dossiers:
        source, schema = "dossiers", S.DOSSIER_SCHEMA
        if mapping.entity == R.COMPANY:
            path = None if mapping.base else mapping.path
        else:
            path = "ent.reports" if mapping.base else f"ent.reports.{mapping.path}"
    else:
        source, schema, _ = ENTITY_SOURCES[mapping.entity]
        path = None if mapping.base else mapping.path
    per_row = "1" if path is None else count_expr(schema, path)
    return (
        f"SELECT '{name}' AS table_name, CAST(coalesce(sum({per_row}), 0) AS BIGINT) AS row_count "
        f"FROM {source}"
    )


def table_counts_sql(tables: Sequence[str], from_dossiers: bool = True, repeat: int = 1) -> str:
    """Rows each table must hold after ``repeat`` loads (one row per table)."""
    selects = [table_count_select(name, from_dossiers) for name in tables]
    body = "\nUNION ALL\n".join(selects)
    if repeat == 1:
        return body
    return f"SELECT table_name, row_count * {repeat} AS row_count FROM (\n{body}\n)"


def report_base_select(mapping: R.TableMapping = R.REPORT_BASE, source: str = "staged_reports") -> str:
    """The report header table straight from staged reports."""
    columns = ["report_id AS id", "company_id"]
    columns += [f'ent_base."{f}" AS "{mapping.renames.get(f, f)}"' for f in mapping.fields]
    columns += [f'"{c}"' for c in mapping.trailing]
    return f"SELECT {', '.join(columns)} FROM {source}"
