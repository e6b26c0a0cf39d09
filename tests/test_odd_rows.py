"""Every load on the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nestrel.plans import job_queries as JQ
from nestrel.plans import registry as R
from nestrel.plans import table_queries as TQ
from tests.helpers import duck, same_rows

TABLE_QUERIES = [t.name for t in R.IMPORT_TABLES] + ["company_aic_change", "company_report_base_oneshot"]


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_table_load_on_odd_rows(spark, odd, name):
    table = getattr(TQ, name)(spark, odd)
    mapping = R.REPORT_BASE_ONESHOT if name.endswith("oneshot") else R.table(name)
    assert table.columns[-len(mapping.output_fields):] == list(mapping.output_fields)
    stats = table.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("d"), F.count("id").alias("k")).first()
    assert stats["n"] == stats["d"] == stats["k"]


def test_import_on_odd_rows(spark, odd):
    ok, got, exp = same_rows(JQ.validate_import(spark, odd), duck(odd), JQ.IMPORT_VALIDATION_SQL)
    assert ok, (got, exp)


def test_audit_on_odd_rows(spark, odd):
    ok, got, exp = same_rows(JQ.null_element_audit(spark, odd), duck(odd), JQ.NULL_ELEMENT_AUDIT_SQL)
    assert ok
    assert any(r[1] > 0 for r in got)


def test_report_base_on_odd_rows(spark, odd):
    assert same_rows(TQ.company_report_base(spark, odd), duck(odd), TQ.COMPANY_REPORT_BASE_SQL)[0]
