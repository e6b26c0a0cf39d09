"""Refreshing loaded companies from later dumps, against a plain reading of the lines."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from .test_json_lines import status_of

from nestrel import schemas as S
from nestrel.plans import refresh as RF
from nestrel.plans import registry as R
from nestrel.plans.raw_queries import refresh_companies

LINES = "line_id long, file_name string, collected_at timestamp, value string"


def day(number: int) -> dt.datetime:
    return dt.datetime(2019, 1, number, 12, 0, 0, 123456)


def dossier(reg_no, name, changes=(), reports=()) -> dict:
    return {
        "bus": {"base": {"reg_no": reg_no, "name": name}, "changes": [{"item": item} for item in changes]},
        "ent": {"reports": [{"year": year, "websites": [{"url": f"{name}/{year}"}]} for year in reports]},
    }


def state(tables: RF.CompanyTables) -> dict:
    """What the tables say about each company, without keys."""
    names = {row["id"]: row["name"] for row in tables.read("company").collect()}
    reports = {row["id"]: names[row["company_id"]] for row in tables.read("company_report_base").collect()}
    changes, sites = defaultdict(list), defaultdict(list)
    for row in tables.read("company_change").collect():
        changes[names[row["company_id"]]].append(row["item"])
    for row in tables.read("company_report_website").collect():
        sites[reports[row["report_id"]]].append(row["url"])
    return {name: (sorted(changes[name]), sorted(sites[name])) for name in names.values()}


def test_later_older_and_repeated_dumps(spark, scratch, monkeypatch):
    tables = RF.CompanyTables(spark, scratch)

    def deliver(*lines):
        rows = [(i, file, at, value if isinstance(value, str) else json.dumps(value)) for i, file, at, value in lines]
        return tables.refresh(spark.createDataFrame(rows, LINES))

    first = [(1, "a", day(5), dossier("1", "one", ["x", "y"], [2015])), (2, "a", day(5), dossier("2", "two", ["z"]))]
    deliver(*first)
    assert state(tables) == {"one": (["x", "y"], ["one/2015"]), "two": (["z"], [])}
    keys = {row["reg_no"]: row["id"] for row in tables.read("company").collect()}

    # A run that stops before its end leaves nothing that counts.
    later = [
        (3, "b", day(6), [dossier("1", "old", ["q"]), dossier("1", "new", ["w"], [2015, 2016])]),
        (4, "b", day(6), dossier("3", "three")),
        (5, "b", day(6), dossier(None, "nobody", ["n"])),
        (6, "b", day(6), '{"bus": '),
    ]
    whole = RF.load_tables
    monkeypatch.setattr(RF, "load_tables", lambda *given, **more: whole(given[0], given[1][:3], *given[2:], **more) and 1 / 0)
    with pytest.raises(ZeroDivisionError):
        deliver(*later)
    monkeypatch.setattr(RF, "load_tables", whole)
    assert state(tables) == {"one": (["x", "y"], ["one/2015"]), "two": (["z"], [])}

    deliver(*later)
    renewed = {"new": (["w"], ["new/2015", "new/2016"]), "two": (["z"], []), "three": ([], [])}
    assert state(tables) == renewed
    now = {row["reg_no"]: row["id"] for row in tables.read("company").collect()}
    assert {reg_no: now[reg_no] for reg_no in keys} == keys and len(set(now.values())) == 3

    # A late older dossier, and a file that was applied before.
    deliver((7, "c", day(2), dossier("1", "older", ["o"])), *later)
    assert state(tables) == renewed
    rows = {row["reg_no"]: row for row in tables.overview().collect()}
    assert {k: (r["dossiers"], r["child_rows"], r["reports"], r["collected_at"]) for k, r in rows.items()} == {
        "1": (4, 1, 2, day(6)), "2": (1, 1, 0, day(5)), "3": (1, 0, 0, day(6)),
    }
    unnumbered = spark.read.schema(S.DOSSIER_SCHEMA).parquet(f"{scratch}/_work/2-*/unnumbered").select("bus.base.name").distinct()
    assert [row["name"] for row in unnumbered.collect()] == ["nobody"]
    assert spark.read.parquet(f"{scratch}/_work/2-*/quarantine").select("line_id").distinct().collect() == [(6,)]


def test_keys_go_on_without_a_search_of_the_register(spark, scratch, monkeypatch):
    tables = RF.CompanyTables(spark, scratch)
    frame, asked = type(spark.range(0)), []
    first = frame.first
    monkeypatch.setattr(frame, "first", lambda df: asked.append(df._jdf.queryExecution().analyzed().toString()) or first(df))

    def deliver(*numbers):
        rows = [(100 * numbers[0] + k, "a", day(numbers[0]), json.dumps(dossier(str(k), f"company {k}"))) for k in numbers]
        tables.refresh(spark.createDataFrame(rows, LINES))
        return {row["reg_no"]: row["company_id"] for row in tables.register().collect()}

    one = deliver(1, 2)
    # The second delivery has no new company, so the largest key is in the tables of the first.
    two = deliver(2)
    three = deliver(3, 1, 4)
    assert one == two and one.items() <= three.items() and set(three) == {"1", "2", "3", "4"}
    assert len(set(three.values())) == 4 and min(three["3"], three["4"]) > max(one.values())
    assert asked and not any("company_id" in plan for plan in asked)


def ok_dossiers(folder: str, **numbers):
    """When and where each good dossier was collected, and the dossier, read without Spark."""
    for row in pq.read_table(f"{folder}/recollected_lines.parquet").to_pylist():
        if status_of(row["value"])[0] == "ok":
            value = json.loads(row["value"], **numbers)
            for place, one in enumerate(value if isinstance(value, list) else [value]):
                yield row["collected_at"], row["line_id"], place, one


def versions_of(folder: str) -> dict[str, list[tuple]]:
    """Each company's dossiers from the oldest to the newest."""
    found = defaultdict(list)
    # Numbers stay as they are written.
    for row in ok_dossiers(folder, parse_int=str, parse_float=str):
        number = ((row[3].get("bus") or {}).get("base") or {}).get("reg_no")
        if number is not None:
            found[number].append(row)
    return {number: sorted(rows, key=lambda row: row[:3]) for number, rows in found.items()}


def count_rows(value, path: list[str]) -> int:
    """Rows that a table loads from what ``path`` leads to."""
    if isinstance(value, list):
        return sum(count_rows(one, path) for one in value)
    if value is None or not path:
        return int(value is not None)
    return count_rows(value.get(path[0]), path[1:])


def test_companies_of_all_dumps(spark, small):
    expected = {}
    for number, versions in versions_of(small).items():
        at, _, _, newest = versions[-1]
        children = sum(count_rows(newest, m.path.split(".")) for m in R.COMPANY_TABLES if not m.base)
        expected[number] = (
            newest["bus"]["base"].get("name"), newest["bus"]["base"].get("reg_capi"), at.replace(tzinfo=None), len(versions),
            children, count_rows(newest, ["ent", "reports"]),
        )
    found = refresh_companies(spark, small).toPandas()
    assert found["id"].is_unique and len(found) == len(expected)
    rows = zip(found.name, found.reg_capi, found.collected_at.tolist(), found.dossiers, found.child_rows, found.reports)
    clean = lambda row: tuple(None if value != value else value for value in row)
    assert dict(zip(found.reg_no, map(clean, rows))) == expected
