"""Readers and sinks: JSON dossiers, JSON staging, views, Parquet and JDBC tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from nestrel import schemas as S
from nestrel.operators.nested import filter_not_null, project_nested, project_through_array, rename_if_present
from nestrel.plans import jobs as J
from nestrel.plans import registry as R
from nestrel.sources.tables import (
    JdbcTables,
    ParquetTables,
    read_dossier_json,
    read_table,
    sql_over_view,
    write_json_overwrite,
)
from tests.helpers import normalize


def test_json_dossiers_import_like_parquet(spark, small, tmp_path):
    dossiers = read_table(spark, small, "dossiers")
    write_json_overwrite(dossiers, str(tmp_path / "dumps"))
    from_json = read_dossier_json(spark, str(tmp_path / "dumps"))
    assert from_json.schema == S.DOSSIER_SCHEMA
    a = J.import_dossiers(dossiers, ParquetTables(spark, str(tmp_path / "a")), str(tmp_path / "ra"))
    b = J.import_dossiers(from_json, ParquetTables(spark, str(tmp_path / "b")), str(tmp_path / "rb"))
    assert normalize(a.collect()) == normalize(b.collect())


def test_json_staging_keeps_all_null_fields_with_written_schema(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, None)], "k bigint, never string")
    write_json_overwrite(df, str(tmp_path / "staged"))
    write_json_overwrite(df.where("k = 1"), str(tmp_path / "staged"))  # a second run replaces the first
    back = spark.read.schema(df.schema).json(str(tmp_path / "staged"))
    assert back.columns == ["k", "never"] and back.count() == 1


def test_reader_modes_on_bad_lines(spark, tmp_path):
    # Made-up raw lines for the test: one truncated, one blank, one array of two dossiers.
    path = tmp_path / "raw.jsonl"
    path.write_text('{"bus":{"base":{"reg_no":"1"}}}\n{"bus":{"base":\n\n[{"bus":{}},{"ent":{}}]\n', encoding="utf-8")
    permissive = read_dossier_json(spark, str(path))
    assert permissive.count() == 4
    dropped = read_dossier_json(spark, str(path), mode="DROPMALFORMED")
    assert dropped.count() == 3


def test_views_and_projections(spark, small):
    dossiers = read_table(spark, small, "dossiers")
    names = sql_over_view(dossiers, "company", "SELECT bus.base.name AS name FROM company")
    assert names.count() == dossiers.count()
    lifted = project_nested(dossiers, [("bus.base.reg_no", "reg_no"), ("bus.base.type", "type")])
    assert lifted.columns == ["reg_no", "type"]
    assert rename_if_present(lifted, {"type": "type_name", "absent": "x"}).columns == ["reg_no", "type_name"]
    present = filter_not_null(dossiers, "bus.mortgages")
    lengths = present.select(
        F.size("bus.mortgages").alias("n"), F.size(project_through_array("bus.mortgages.debt_secured")).alias("m")
    )
    assert lengths.where("n != m").count() == 0


def test_jdbc_round_trip_keeps_text_and_nulls(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    sink = JdbcTables(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, {"batchsize": "100"})
    # Made-up rows for the test: Unicode, edge white space, full-width brackets, nulls.
    rows = [(1, " 有限公司（分公司） ", None), (2, "", "a\tb"), (3, None, "Ｘ　y")]
    df = spark.createDataFrame(rows, "id bigint, name string, note string")
    assert sink.max_value("t_round", "id") is None
    sink.write("t_round", df, "append")
    sink.write("t_round", df, "append")
    back = sink.read("t_round")
    assert normalize(back.collect()) == normalize(rows + rows)
    assert sink.max_value("t_round", "id") == 3
    sink.write("t_round", df.where("id = 1"), "overwrite")
    assert sink.read("t_round").count() == 1


def test_parquet_sink_modes(spark, tmp_path):
    sink = ParquetTables(spark, str(tmp_path))
    df = spark.range(3)
    assert not sink.exists("t")
    sink.write("t", df, "append")
    sink.write("t", df, "append")
    assert sink.read("t").count() == 6 and sink.max_value("t", "id") == 2
    sink.write("t", df, "overwrite")
    assert sink.read("t").count() == 3


@pytest.mark.parametrize("name", [t.name for t in R.COMPANY_TABLES if not t.base])
def test_every_company_group_is_in_the_declared_schema(name):
    from nestrel.functions.schema_paths import type_at

    assert type_at(S.DOSSIER_SCHEMA, R.table(name).path) is not None


def test_json_staging_gives_the_same_tables(spark, small, tmp_path):
    dossiers = read_table(spark, small, "dossiers").select("bus", "ent")
    as_json = J.stage_entities(dossiers, str(tmp_path / "json"), fmt="json")
    as_parquet = J.stage_entities(dossiers, str(tmp_path / "parquet"))
    assert as_json[R.REPORT].schema == as_parquet[R.REPORT].schema
    for name in ["company_change", "company_mortgage_collateral", "company_report_website"]:
        mapping = R.table(name)
        from nestrel.plans.build import build_table

        a = build_table(as_json[mapping.entity], mapping).drop("id")
        b = build_table(as_parquet[mapping.entity], mapping).drop("id")
        assert normalize(a.collect()) == normalize(b.collect())


def test_import_into_a_database(spark, small, tmp_path):
    url = f"jdbc:derby:memory:i{uuid.uuid4().hex[:8]};create=true"
    sink = JdbcTables(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    dossiers = read_table(spark, small, "dossiers")
    tables = ["company", "company_change", "company_mortgage_collateral", "company_report_base"]
    counts = J.import_dossiers(dossiers, sink, str(tmp_path / "run"), tables=tables, parallelism=2)
    written = {r["table_name"]: r["row_count"] for r in counts.collect()}
    held = {r["table_name"]: r["row_count"] for r in J.table_counts(sink, tables).collect()}
    assert written == held and written["company"] == dossiers.count()
    again = J.import_dossiers(dossiers, sink, str(tmp_path / "run2"), tables=tables, continue_keys=True)
    assert {r["table_name"]: r["row_count"] for r in again.collect()} == written
    ids = sink.read("company_change").select("id").collect()
    assert len(ids) == 2 * written["company_change"] == len({r["id"] for r in ids})


def test_reading_without_a_declared_schema_infers_one(spark, small, tmp_path):
    dossiers = read_table(spark, small, "dossiers")
    write_json_overwrite(dossiers, str(tmp_path / "dumps"))
    inferred = read_dossier_json(spark, str(tmp_path / "dumps"), schema=None)
    assert set(inferred.columns) <= {"bus", "ent", "_corrupt_record"}
    assert inferred.count() == dossiers.count()
    base_fields = inferred.schema["bus"].dataType["base"].dataType.names
    assert base_fields == sorted(base_fields)
