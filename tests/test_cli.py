"""The command line runs an import and its validation end to end."""

from __future__ import annotations

import pyarrow.parquet as pq

from nestrel.__main__ import main
from nestrel.plans import registry as R


def test_import_then_validate_from_json_lines(spark, small, tmp_path):
    rows = pq.read_table(f"{small}/dossier_lines.parquet").to_pylist()
    dump = tmp_path / "dump.jsonl"
    dump.write_text("\n".join(r["value"] for r in rows) + "\n", encoding="utf-8")
    main(["import", str(dump), str(tmp_path / "tables"), str(tmp_path / "run")])
    main(["validate", str(dump), str(tmp_path / "tables")])
    for mapping in R.IMPORT_TABLES:
        assert spark.read.parquet(str(tmp_path / "tables" / mapping.name)).columns[0] == "id"


def test_quarantine_writes_report_and_bad_lines(spark, small, tmp_path):
    rows = pq.read_table(f"{small}/dossier_lines.parquet").to_pylist()
    dump = tmp_path / "dump.jsonl"
    # One made-up truncated line is added to the real lines for the test.
    dump.write_text("\n".join([r["value"] for r in rows] + ['{"bus":{"base":']) + "\n", encoding="utf-8")
    main(["quarantine", str(dump), str(tmp_path / "report"), str(tmp_path / "bad")])
    report = spark.read.parquet(str(tmp_path / "report"))
    assert report.count() == len(rows) + 1
    assert spark.read.parquet(str(tmp_path / "bad")).where("value = '{\"bus\":{\"base\":'").count() == 1


def test_import_into_a_database_from_the_command_line(spark, small, tmp_path):
    import uuid

    from nestrel.sources.tables import JdbcTables

    rows = pq.read_table(f"{small}/dossier_lines.parquet").to_pylist()
    dump = tmp_path / "dump.jsonl"
    dump.write_text("\n".join(r["value"] for r in rows) + "\n", encoding="utf-8")
    props = tmp_path / "db.properties"
    props.write_text("driver=org.apache.derby.jdbc.EmbeddedDriver\nbatchsize=500\n", encoding="utf-8")
    url = f"jdbc:derby:memory:cli{uuid.uuid4().hex[:8]};create=true"
    main([
        "import", str(dump), str(tmp_path / "unused"), str(tmp_path / "run"),
        "--tables", "company", "company_change", "--jdbc-url", url, "--jdbc-properties", str(props),
    ])
    sink = JdbcTables(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert sink.read("company").count() > 0 and sink.read("company_change").count() > 0
