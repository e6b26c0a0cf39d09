"""Documents rebuilt from loaded tables against the dossiers that were loaded."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from nestrel import schemas as S
from nestrel.plans import documents as D
from nestrel.plans.job_queries import export_company_documents
from nestrel.sources.tables import ParquetTables


def filled(value):
    """``value`` without null fields, null elements and empty lists."""
    if isinstance(value, list):
        return [filled(element) for element in value if element is not None]
    if not isinstance(value, dict):
        return value
    kept = {name: filled(inner) for name, inner in value.items() if inner is not None}
    return {name: inner for name, inner in kept.items() if inner != []}


def plain_document(dossier):
    bus, ent = (filled(dossier[root] or {}) for root in ("bus", "ent"))
    bus.get("base", {}).pop("revoked_at", None)
    bus["mortgages"] = [mortgage for mortgage in bus.get("mortgages", []) if mortgage]
    for report in ent.get("reports", []):
        report.pop("stockholders", None)
        if not report.get("ent_base"):
            report.pop("ent_base", None)
    for name in ("base", "mortgages"):
        if not bus.get(name):
            bus.pop(name, None)
    document = {name: root for name, root in (("bus", bus), ("ent", ent)) if root}
    return json.dumps(document, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_documents_equal_the_dossiers(spark, folder, request):
    folder = request.getfixturevalue(folder)
    dossiers = pq.read_table(f"{folder}/dossiers.parquet").to_pylist()
    rows = export_company_documents(spark, folder).collect()
    assert len({row["id"] for row in rows}) == len(dossiers)
    number = lambda dossier: ((dossier["bus"] or {}).get("base") or {}).get("reg_no")
    assert Counter((row["reg_no"], row["document"]) for row in rows) == Counter((number(d), plain_document(d)) for d in dossiers)


def test_odd_texts_and_empty_dossiers(spark, scratch):
    made_up = [
        {"bus": {"base": {"name": 'a"b\\c/\n\t\u007f😀', "revoked_at": "x"}, "changes": [{}, None, {"item": "2"}, {"item": "1"}]}},
        {"bus": {"base": {}, "mortgages": [None, {}, {"collateral": [{"name": "b"}, {"name": "a"}]}, {"debt_secured": {}}]}},
        {"ent": {"reports": [{"year": '2"', "operation": {}, "stockholders": "x"}, {}, {"ent_base": {"telphone": "1", "type": "t"}}]}}, {},
    ]
    sink = ParquetTables(spark, f"{scratch}/tables")
    D.load_with_positions(spark.createDataFrame(made_up, S.DOSSIER_SCHEMA).coalesce(1), sink, f"{scratch}/staged")
    found = [row["document"] for row in D.company_documents(sink).orderBy("id").collect()]
    assert found == [
        '{"bus":{"base":{"name":"a\\"b\\\\c/\\n\\t\u007f😀"},"changes":[{},{"item":"2"},{"item":"1"}]}}',
        '{"bus":{"mortgages":[{"collateral":[{"name":"b"},{"name":"a"}]},{"debt_secured":{}}]}}',
        '{"ent":{"reports":[{"operation":{},"year":"2\\""},{},{"ent_base":{"telphone":"1","type":"t"}}]}}', "{}",
    ]
