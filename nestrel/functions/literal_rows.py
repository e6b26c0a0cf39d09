"""Small result tables built from literals on the JVM side.

Job reports (rows per table, markers, schema listings) have a handful of rows
known on the driver. Building them from literal structs avoids shipping Python
data to the JVM, which costs more than the report itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Columns = Sequence[tuple[str, str]]


def parse_columns(ddl: str) -> list[tuple[str, str]]:
    """``"a string, b bigint"`` as ``[("a", "string"), ("b", "bigint")]`` (flat types only)."""
    columns = []
    for part in ddl.split(","):
        name, dtype = part.split()
        columns.append((name, dtype))
    return columns


def literal_rows(spark: SparkSession, columns: Columns | str, rows: Sequence[Sequence]) -> DataFrame:
    """A DataFrame holding ``rows`` with the given ``(name, type)`` columns."""
    if isinstance(columns, str):
        columns = parse_columns(columns)
    if not rows:
        empty = spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(t).alias(n) for n, t in columns])
        return empty
    structs = [
        F.struct(*[F.lit(value).cast(dtype).alias(name) for (name, dtype), value in zip(columns, row)])
        for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))
