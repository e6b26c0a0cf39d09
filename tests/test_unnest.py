"""Unnesting shapes and their edge cases on hand-written dossiers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nestrel import schemas as S
from nestrel.operators.keys import with_unique_key
from nestrel.operators.nested import narrow_to_path, narrow_to_paths, unnest
from nestrel.plans import registry as R
from nestrel.plans.build import build_table
from nestrel.plans.entities import ORDERED, key_companies, promote_reports

# Made-up dossiers for the test: line 1 has duplicate elements, a mortgage
# without collateral between two with, and two reports; line 2 has empty
# arrays and an empty struct; line 3 has null elements; line 4 has no groups.
DOSSIERS = [
    '{"bus":{"base":{"name":"示例甲公司","reg_no":"001","type":"ltd","revoked_at":"2016"},'
    '"changes":[{"item":"address"},{"item":"capital"},{"item":"capital"}],'
    '"stockholders":[{"name":"holder","type":"person"}],'
    '"mortgages":[{"collateral":[{"name":"lathe"},{"name":"truck"}],"debt_secured":{"amount":"10万"},'
    '"mortgage_reg":{"no":"M1"},"mortgagee":[{"name":"bank"}]},'
    '{"debt_secured":{"amount":"20万"},"mortgage_reg":{"no":"M2"}},'
    '{"collateral":[{"name":"crane"}],"debt_secured":{},"mortgage_reg":{"no":"M3"},"mortgagee":[]}]},'
    '"ent":{"reports":[{"year":"2014","ent_base":{"telphone":"000","is_guarantee":"no"},'
    '"operation":{"profit":"500"},"websites":[{"type":"home"}]},{"year":"2015","websites":[{"type":"shop"}]}]}}',
    '{"bus":{"base":{"reg_no":"002"},"changes":[],"mortgages":[]},"ent":{"reports":[{"year":"2015","operation":{}}]}}',
    '{"bus":{"base":{"reg_no":"003"},"changes":[null,{"item":"name"}],"mortgages":[{"mortgage_reg":{"no":"M4"}}]}}',
    "{}",
]


@pytest.fixture(scope="module")
def companies(spark, tmp_path_factory):
    lines = spark.createDataFrame([(d,) for d in DOSSIERS], "value string")
    dossiers = lines.select(F.from_json("value", S.DOSSIER_SCHEMA).alias("d")).select("d.*")
    store = str(tmp_path_factory.mktemp("companies"))
    return key_companies(dossiers, f"{store}/company", ORDERED)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_company_keys_follow_registration_order(companies):
    got = rows(companies, "company_id", "bus.base.reg_no")
    assert got == [(0, "001"), (1, "002"), (2, "003"), (3, None)]


def test_company_base_keeps_every_row(companies):
    table = build_table(companies, R.table("company"))
    assert table.columns[0] == "id" and "revoked_at" not in table.columns and "type" in table.columns
    assert rows(table, "id", "reg_no") == [(0, "001"), (1, "002"), (2, "003"), (3, None)]


@pytest.mark.parametrize(
    "name, column, expected",
    [
        ("company_change", "item", [(0, "address"), (0, "capital"), (0, "capital"), (2, "name")]),
        ("company_stock_holder", "type_name", [(0, "person")]),
        ("company_mortgage_debt_secure", "amount", [(0, None), (0, "10万"), (0, "20万")]),
        ("company_mortgage_register", "no", [(0, "M1"), (0, "M2"), (0, "M3"), (2, "M4")]),
        ("company_mortgage_collateral", "name", [(0, "crane"), (0, "lathe"), (0, "truck")]),
        ("company_mortgagee", "name", [(0, "bank")]),
    ],
)
def test_company_children(companies, name, column, expected):
    table = build_table(companies, R.table(name))
    assert table.columns[:2] == ["id", "company_id"]
    assert sorted(rows(table, "company_id", column), key=repr) == sorted(expected, key=repr)
    ids = [r[0] for r in table.select("id").collect()]
    assert len(ids) == len(set(ids)) and None not in ids


def test_empty_child_tables_keep_their_schema(companies):
    table = build_table(companies, R.table("company_abnormal"))
    assert table.count() == 0
    assert table.columns == ["id", "company_id", "add_at", "add_cause", "dec_org", "remove_at", "remove_cause"]


def test_reports_are_keyed_last_first(companies, tmp_path):
    reports = promote_reports(companies, str(tmp_path / "report"), ORDERED)
    assert rows(reports, "report_id", "company_id", "year") == [(0, 0, "2015"), (1, 0, "2014"), (2, 1, "2015")]
    base = build_table(reports, R.REPORT_BASE)
    assert rows(base.where("id = 1"), "telephone", "is_guarantee") == [("000", "no")]
    operation = build_table(reports, R.table("company_report_operation"))
    assert rows(operation, "report_id", "profit") == [(1, "500"), (2, None)]
    websites = build_table(reports, R.table("company_report_website"))
    assert rows(websites, "report_id", "type_name") == [(0, "shop"), (1, "home")]


def test_unnest_keeps_positions_with_nulls_counted(companies):
    found, _ = unnest(companies, "bus.changes", ["company_id"], keep_positions=True)
    assert rows(found, "company_id", "changes_pos") == [(0, 0), (0, 1), (0, 2), (2, 1)]


def test_inner_null_arrays_do_not_drop_siblings(spark):
    # A flatten-based unnest would lose both items when the middle array is null.
    data = spark.createDataFrame(
        [(1, [[{"v": "a"}], None, [{"v": "b"}, None]])], "k int, outer array<array<struct<v:string>>>"
    )
    found, _ = unnest(data, "outer", ["k"])
    assert sorted(r["_elem"]["v"] for r in found.collect()) == ["a", "b"]


def test_narrowing_keeps_nesting_and_keys(spark, small):
    from nestrel.sources.tables import read_table

    dossiers = read_table(spark, small, "dossiers").select("bus", "ent")
    narrow = narrow_to_path(dossiers, "bus.mortgages.collateral")
    assert narrow.schema.simpleString().startswith("struct<bus:struct<mortgages:array")
    full = build_table(with_unique_key(dossiers, "company_id", first=False), R.table("company_change"))
    thin = build_table(
        with_unique_key(narrow_to_path(dossiers, "bus.changes"), "company_id", first=False),
        R.table("company_change"),
    )
    assert rows(full, "company_id", "item", "after") == rows(thin, "company_id", "item", "after")
    both = narrow_to_paths(dossiers, ["bus.changes", "bus.mortgages.collateral", "ent.reports"])
    assert [f.name for f in both.schema["bus"].dataType.fields] == ["changes", "mortgages"]


def test_positions_can_be_kept(companies):
    table = build_table(companies, R.table("company_mortgage_collateral"), keep_positions=True)
    assert table.columns[:4] == ["id", "company_id", "mortgages_pos", "collateral_pos"]
    got = rows(table, "company_id", "mortgages_pos", "collateral_pos", "name")
    assert got == [(0, 0, 0, "lathe"), (0, 0, 1, "truck"), (0, 2, 0, "crane")]


def test_null_elements_can_fail_the_load(companies):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    strict = build_table(companies, R.table("company_change"), null_elements="error")
    with pytest.raises((PySparkException, Py4JJavaError)):
        strict.collect()
    # A mortgage without debt_secured fails in strict mode as well.
    with pytest.raises((PySparkException, Py4JJavaError)):
        build_table(companies, R.table("company_mortgage_debt_secure"), null_elements="error").collect()
    clean = build_table(companies.where("company_id = 0"), R.table("company_change"), null_elements="error")
    assert clean.count() == 3


def test_positions_of_an_array_inside_an_array(spark):
    data = spark.createDataFrame(
        [(1, [[{"v": "a"}], None, [{"v": "b"}, None, {"v": "c"}]])], "k int, outer array<array<struct<v:string>>>"
    )
    found, _ = unnest(data, "outer", ["k"], keep_positions=True)
    got = sorted((r["outer_pos"], r["outer_pos1"], r["_elem"]["v"]) for r in found.collect())
    assert got == [(0, 0, "a"), (2, 0, "b"), (2, 2, "c")]


@pytest.mark.parametrize(
    "name, column, expected",
    [
        ("company_change", "item", [(0, 0, "address"), (1, 0, "capital"), (2, 0, "capital"), (3, 2, "name")]),
        ("company_mortgage_register", "no", [(0, 0, "M1"), (1, 0, "M2"), (2, 0, "M3"), (3, 2, "M4")]),
        ("company_mortgage_collateral", "name", [(0, 0, "lathe"), (1, 0, "truck"), (2, 0, "crane")]),
    ],
)
def test_ordered_child_ids_on_hand_written_dossiers(companies, tmp_path, name, column, expected):
    table = build_table(companies, R.table(name), ordered_ids_store=str(tmp_path / "ids"))
    assert table.columns[:2] == ["id", "company_id"] and "changes_pos" not in table.columns
    assert rows(table, "id", "company_id", column) == expected
