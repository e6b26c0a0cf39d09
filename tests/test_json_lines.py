"""Raw JSON lines: status, quarantine, inference and drift, checked line by line in Python."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from nestrel import schemas as S
from nestrel.plans import raw_queries as RQ
from pyspark.sql import types as T


def _fits(value, dtype) -> bool:
    """Whether a parsed JSON value fits a declared type the way the reader accepts it."""
    if value is None:
        return True
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return False
        return all(_fits(value[f.name], f.dataType) for f in dtype.fields if f.name in value)
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and all(_fits(v, dtype.elementType) for v in value)
    return True


def status_of(text: str) -> tuple[str, int]:
    """Status and dossier count of one line, computed without Spark."""
    if text is None or text.strip(" \t\r\n\f\v") == "":
        return "blank", 0
    try:
        value = json.loads(text)
    except ValueError:
        return "corrupt", 0
    objects = [value] if isinstance(value, dict) else value if isinstance(value, list) else None
    if objects is None or not all(isinstance(o, dict) for o in objects):
        return "corrupt", 0
    if not all(_fits(o, S.DOSSIER_SCHEMA) for o in objects):
        return "corrupt", 0
    return "ok", len(objects)


# Made-up lines for the test, one per case the line status distinguishes.
CASES = [
    ("", "blank", 0),
    ("  \t ", "blank", 0),
    ('{"bus":{"base":{"reg_no":"1"}}}', "ok", 1),
    ('{"bus":{"base":{"reg_no":500}}}', "ok", 1),
    ('{"bus":{"base":{"reg_no":"1","org_code":"x"}},"meta":{"a":1}}', "ok", 1),
    ('[{"bus":{}},{"ent":{"reports":[]}}]', "ok", 2),
    ("{}", "ok", 1),
    ('{"bus":{"base":{"reg_no":"1"}}', "corrupt", 0),
    ('{"bus":{"changes":"无"}}', "corrupt", 0),
    ('{"bus":{}} trailing', "corrupt", 0),
    ('{"a":1}{"b":2}', "corrupt", 0),
    ('"just text"', "corrupt", 0),
    ("42", "corrupt", 0),
    ('[{"bus":{}}, "x"]', "corrupt", 0),
    ('[{"bus":{}}, null]', "corrupt", 0),
    ('{"ent":{"reports":[{"year":2016,"operation":"n/a"}]}}', "corrupt", 0),
    ("{'bus':{}}", "corrupt", 0),
]


def raw_lines(spark, *texts):
    rows = [(i, "cases.jsonl", text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, value string")


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_quarantine_matches_line_by_line_status(spark, which, request):
    folder = request.getfixturevalue(which)
    report = {r["line_id"]: (r["status"], r["dossiers"]) for r in RQ.raw_json_quarantine(spark, folder).collect()}
    table = pq.read_table(f"{folder}/dossier_lines.parquet").to_pylist()
    assert len(report) == len(table)
    for row in table:
        assert report[row["line_id"]] == status_of(row["value"]), row["value"][:200]


def _paths(value, prefix, out):
    if isinstance(value, dict):
        for key, child in value.items():
            path = f"{prefix}.{key}" if prefix else key
            out.add(path)
            _paths(child, path, out)
    elif isinstance(value, list):
        for child in value:
            _paths(child, prefix, out)


def test_import_json_lines_matches_declared_parse(spark, medium):
    counts = {r["table_name"]: r["row_count"] for r in RQ.import_json_lines(spark, medium).collect()}
    ok_objects = sum(status_of(r["value"])[1] for r in pq.read_table(f"{medium}/dossier_lines.parquet").to_pylist())
    assert counts["company"] == ok_objects
    assert len(counts) == 30


def test_inferred_schema_rows(spark, medium):
    rows = {r["path"]: r["data_type"] for r in RQ.infer_dossier_schema(spark, medium).collect()}
    assert rows["bus.base.reg_no"] in ("string", "bigint")
    assert rows["bus.base.org_code"] == "string"
    assert rows["bus.changes"].startswith("array<") or rows["bus.changes"] == "string"
    assert "meta.crawler" in rows
    assert all(not p.startswith(".") for p in rows)
