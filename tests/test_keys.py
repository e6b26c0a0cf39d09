"""Key modes: unique keys need no shuffle; ordered keys are dense and follow the order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nestrel.operators.keys import with_ordered_key, with_unique_key


def test_unique_keys_are_unique_and_offset(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").alias("v"))
    keyed = with_unique_key(df, "k", offset=10**12)
    stats = keyed.agg(F.count_distinct("k"), F.min("k"), F.count(F.lit(1))).first()
    assert stats[0] == 1000 and stats[1] >= 10**12 and stats[2] == 1000
    assert "Exchange" not in keyed._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ordered_keys_are_dense_in_order(spark, tmp_path, partitions):
    # One value holds a third of the rows; the tie-breaker still splits it.
    values = [("hot" if i % 3 == 0 else f"k{i:05d}", i) for i in range(3000)]
    df = spark.createDataFrame(values, "name string, tie int").repartition(5)
    keyed = with_ordered_key(
        df, "key", [F.col("name"), F.col("tie")], str(tmp_path / "store"), offset=5, num_partitions=partitions
    )
    got = [(r["key"], r["name"], r["tie"]) for r in keyed.collect()]
    got.sort()
    assert [k for k, _, _ in got] == list(range(5, 3005))
    assert [(n, t) for _, n, t in got] == sorted((n, t) for n, t in values)
    sizes = spark.read.parquet(str(tmp_path / "store")).groupBy("_part").count().collect()
    assert max(r["count"] for r in sizes) <= 3000 / partitions * 2 + 1


def test_ordered_keys_nulls_last(spark, tmp_path):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3)], "name string, tie int")
    keyed = with_ordered_key(df, "key", [F.col("name").asc_nulls_last(), F.col("tie")], str(tmp_path / "s"))
    assert sorted((r["key"], r["name"]) for r in keyed.collect()) == [(0, "a"), (1, "b"), (2, None)]
