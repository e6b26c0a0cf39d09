"""Counting elements of nested groups without unnesting them.

These build one expression per group path out of higher-order array functions
(``filter``, ``aggregate``), so counts for every path come from a single scan
with a map-side partial aggregate and no ``explode``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Which elements of the last array on a path are counted.
IS_NULL = "IS NULL"
NOT_NULL = "IS NOT NULL"


def _count_sql(expr: str, dtype: T.DataType, names: list[str], depth: int, final: str, struct_end: bool) -> str:
    """Spark SQL for the per-row count of what ``names`` reaches below ``expr``.

    Arrays met before the end are walked over their non-null elements only. At
    the end an array contributes its elements that satisfy ``final``; a struct
    (when ``struct_end``) contributes 1 if present.
    """
    var, acc = f"x{depth}", f"acc{depth}"
    if isinstance(dtype, T.ArrayType):
        if not names:
            if isinstance(dtype.elementType, T.ArrayType):
                raise TypeError("an array of arrays cannot end a group path")
            counted = f"size(filter({expr}, {var} -> {var} {final}))"
        else:
            inner = _count_sql(var, dtype.elementType, names, depth + 1, final, struct_end)
            present = f"filter({expr}, {var} -> {var} IS NOT NULL)"
            counted = f"aggregate({present}, CAST(0 AS BIGINT), ({acc}, {var}) -> {acc} + {inner})"
        return f"(CASE WHEN {expr} IS NULL THEN CAST(0 AS BIGINT) ELSE CAST({counted} AS BIGINT) END)"
    if isinstance(dtype, T.StructType):
        if not names:
            if not struct_end:
                raise TypeError("path ends in a struct, not an array")
            return f"(CASE WHEN {expr} IS NOT NULL THEN CAST(1 AS BIGINT) ELSE CAST(0 AS BIGINT) END)"
        name = names[0]
        inner = _count_sql(f"{expr}.`{name}`", dtype[name].dataType, names[1:], depth, final, struct_end)
        return f"coalesce({inner}, CAST(0 AS BIGINT))"
    raise TypeError(f"cannot walk into {dtype.simpleString()}")


def count_at_path(schema: T.StructType, path: str, final: str = NOT_NULL, struct_end: bool = True) -> Column:
    """Per-row count of non-null elements (or present structs) reached by ``path``.

    ``final`` chooses which elements of the last array count (:data:`IS_NULL`
    counts the null ones); parent elements on the way always have to be
    non-null. The expression is generated as SQL text, which builds much faster
    than the same tree of nested lambda columns.
    """
    names = path.split(".")
    first = names[0]
    sql = _count_sql(f"`{first}`", schema[first].dataType, names[1:], 0, final, struct_end)
    return F.expr(f"coalesce({sql}, CAST(0 AS BIGINT))")
