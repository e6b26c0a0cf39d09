"""Surrogate keys.

Two modes:

``unique`` (the default for loads)
    ``monotonically_increasing_id()`` plus an optional offset. It needs no
    shuffle and no extra pass; values are unique and non-null but sparse, and
    they depend on how the input is split. Any key that has children must be
    written once and read back before the children are derived (see
    :mod:`nestrel.plans.jobs`), because a recomputation on other splits would
    give other values.

``ordered`` (for reproducible keys)
    Dense keys ``offset .. offset + n - 1`` following a total order. It never
    moves all rows to one task: rows are range-partitioned on the order (with a
    unique tie-breaker so that one very frequent value is still split across
    partitions), sorted within partitions and written once together with their
    partition number and local row number. The per-partition counts (one row
    per partition) are turned into running offsets and joined back by
    broadcast; their size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the record number within a partition in
# its lower 33 bits and the partition number above them.
_RECORD_BITS = 33


def with_unique_key(df: DataFrame, name: str, offset: int | Column = 0, first: bool = True) -> DataFrame:
    """Add a unique non-null bigint key (no shuffle)."""
    key = (F.monotonically_increasing_id() + offset).alias(name)
    if first:
        return df.select(key, *df.columns)
    return df.select(*df.columns, key)


def _local_row_number() -> Column:
    return F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), _RECORD_BITS
    )


def with_ordered_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column],
    store_path: str,
    offset: int = 0,
    num_partitions: int | None = None,
    first: bool = True,
) -> DataFrame:
    """Add dense keys ``offset .. offset+n-1`` in the order of ``order_by``.

    ``order_by`` should end in a column that is unique per row; rows that tie
    on every column may otherwise get their keys in either order. The sorted
    rows are written once to ``store_path`` (a folder this call creates), and
    the returned DataFrame reads from there, so the keys stay fixed however
    often it is evaluated.
    """
    spark = df.sparkSession
    if num_partitions is None:
        # About one input split per range.
        num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    payload = df.columns
    ranged = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.select(
        F.spark_partition_id().alias("_part"), _local_row_number().alias("_row"), *payload
    )
    tagged.write.parquet(store_path)
    stored = spark.read.parquet(store_path)

    counts = stored.groupBy("_part").count()
    # One row per partition: a running sum over it is small whatever the data size.
    offsets = counts.select(
        "_part",
        (F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_base"),
    ).fillna(0, subset=["_base"])
    key = (F.col("_base") + F.col("_row") + F.lit(offset)).cast("long").alias(name)
    joined = stored.join(F.broadcast(offsets), "_part")
    if first:
        return joined.select(key, *payload)
    return joined.select(*payload, key)
