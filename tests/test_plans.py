"""Physical plans: pruned scans, no Python evaluation, no shuffle where none is needed."""

from __future__ import annotations

import re

import pytest

from nestrel.operators.keys import with_unique_key
from nestrel.operators.nested import narrow_to_path
from nestrel.plans import registry as R
from nestrel.plans.build import build_table
from nestrel.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def entity_for(spark, folder, mapping):
    if mapping.entity == R.REPORT:
        return read_table(spark, folder, "staged_reports")
    dossiers = read_table(spark, folder, "dossiers").select("bus", "ent")
    return with_unique_key(narrow_to_path(dossiers, mapping.path), "company_id", first=False)


@pytest.mark.parametrize("name", [t.name for t in R.IMPORT_TABLES])
def test_table_builds_are_narrow_and_pruned(spark, small, name):
    mapping = R.table(name)
    plan = plan_text(build_table(entity_for(spark, small, mapping), mapping))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    if mapping.entity == R.COMPANY:
        group = mapping.path.split(".")[1]
        read_schema = plan[plan.index("ReadSchema"):]
        others = [g for g in ("abnormals", "changes", "punishs", "stockholders", "reports") if g != group]
        assert not any(re.search(rf"[<,]{g}:array", read_schema) for g in others), read_schema[:300]


def test_ordered_keys_never_gather_data_rows(spark, tmp_path):
    from pyspark.sql import functions as F

    from nestrel.operators.keys import with_ordered_key

    df = spark.range(0, 5000, numPartitions=6).select((F.col("id") % 97).alias("k"), F.col("id").alias("tie"))
    keyed = with_ordered_key(df, "key", [F.col("k"), F.col("tie")], str(tmp_path / "store"))
    plan = plan_text(keyed)
    # Data rows are joined to the per-partition offsets by broadcast; only the
    # offsets (one row per partition) pass through a single-partition exchange.
    assert "BroadcastHashJoin" in plan
    streamed_side = plan[plan.index("BroadcastHashJoin"):plan.index("BroadcastExchange")]
    assert "Exchange" not in streamed_side
    assert plan.count("SinglePartition") == 1
