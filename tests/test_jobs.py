"""Import jobs against counts computed independently from the source."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nestrel.plans import job_queries as JQ
from nestrel.plans import jobs as J
from nestrel.plans import registry as R
from nestrel.plans import table_queries as TQ
from nestrel.plans.validate import ImportInvalid, validate_tables
from nestrel.sources.tables import ParquetTables, read_table
from nestrel.workspace import new_run_folder
from tests.helpers import duck, normalize, same_rows

ALL = [t.name for t in R.IMPORT_TABLES]


@pytest.fixture(scope="module")
def imported(spark, small, tmp_path_factory):
    run = str(tmp_path_factory.mktemp("import"))
    sink = ParquetTables(spark, f"{run}/tables")
    dossiers = read_table(spark, small, "dossiers")
    counts = J.import_dossiers(dossiers, sink, run)
    return dossiers, sink, counts


def test_import_counts_match_source(imported, small):
    _, _, counts = imported
    ok, got, exp = same_rows(counts, duck(small), JQ.IMPORT_ROW_COUNTS_SQL)
    assert ok, (got, exp)


def test_import_tables_hold_what_was_counted_and_no_orphans(imported):
    dossiers, sink, counts = imported
    report = validate_tables(dossiers, sink, ALL, fail=True)
    assert report.where("orphan_rows != 0 OR expected_rows != loaded_rows").count() == 0
    written = {r["table_name"]: r["row_count"] for r in counts.collect()}
    assert written == {r["table_name"]: r["loaded_rows"] for r in report.collect()}


def test_import_columns_follow_the_mapping(imported):
    _, sink, _ = imported
    for mapping in R.IMPORT_TABLES:
        table = sink.read(mapping.name)
        keys = ["id"] if mapping.name == "company" else (
            ["id", "company_id"] if mapping.entity == R.COMPANY or mapping.base else ["id", "report_id"]
        )
        assert table.columns == keys + list(mapping.output_fields), mapping.name
        assert dict(table.dtypes)["id"] == "bigint"


def test_keys_unique_per_table(imported):
    _, sink, _ = imported
    for name in ALL:
        stats = sink.read(name).agg(F.count("id").alias("n"), F.count_distinct("id").alias("d")).first()
        assert stats["n"] == stats["d"], name


def test_child_values_match_source(imported, small):
    _, sink, _ = imported
    sql = """
    SELECT c.item, c."after", c."before", c.change_at
    FROM (SELECT unnest(bus.changes) AS c FROM dossiers) WHERE c IS NOT NULL
    """
    got = sink.read("company_change").select("item", "after", "before", "change_at")
    ok, g, e = same_rows(got, duck(small), sql)
    assert ok


def test_validation_fails_on_missing_rows(spark, imported, tmp_path):
    dossiers, sink, _ = imported
    broken = ParquetTables(spark, str(tmp_path / "broken"))
    for name in ["company", "company_change"]:
        broken.write(name, sink.read(name), "overwrite")
    broken.write("company_change", sink.read("company_change").limit(3), "overwrite")
    with pytest.raises(ImportInvalid):
        validate_tables(dossiers, broken, ["company", "company_change"], fail=True)


def test_resume_after_stop_gives_one_full_run(spark, small, tmp_path):
    run = str(tmp_path)
    sink = ParquetTables(spark, f"{run}/tables")
    dossiers = read_table(spark, small, "dossiers")
    seen = []

    def stop(name, rows):
        seen.append(name)
        if len(seen) == 5:
            raise J.ImportStopped(name)

    with pytest.raises(J.ImportStopped):
        J.import_dossiers(dossiers, sink, run, parallelism=1, on_loaded=stop)
    staged_before = sorted(r[0] for r in spark.read.parquet(f"{run}/staged/company").select("company_id").collect())
    J.import_dossiers(dossiers, sink, run, resume=True)
    counts = J.table_counts(sink, ALL)
    ok, got, exp = same_rows(counts, duck(small), JQ.IMPORT_ROW_COUNTS_SQL)
    assert ok, (got, exp)
    company_ids = sorted(r[0] for r in sink.read("company").select("id").collect())
    assert company_ids == staged_before
    assert validate_tables(dossiers, sink, ALL, fail=True).count() == 30


def test_resumed_append_keeps_earlier_imports(spark, small, tmp_path):
    sink = ParquetTables(spark, f"{tmp_path}/tables")
    dossiers = read_table(spark, small, "dossiers").limit(40)
    names = ["company", "company_change", "company_branch"]

    def stop(name, rows):
        if name == "company_change":
            raise J.ImportStopped(name)

    J.import_dossiers(dossiers, sink, f"{tmp_path}/one", names)
    first = {row["table_name"]: row["row_count"] for row in J.table_counts(sink, names).collect()}
    with pytest.raises(J.ImportStopped):
        J.import_dossiers(dossiers, sink, f"{tmp_path}/two", names, parallelism=1, on_loaded=stop)
    J.import_dossiers(dossiers, sink, f"{tmp_path}/two", names, resume=True)
    both = {row["table_name"]: row["row_count"] for row in J.table_counts(sink, names).collect()}
    assert both == {name: 2 * rows for name, rows in first.items()}


def test_append_rerun_continues_keys(spark, small):
    result = JQ.rerun_append_with_key_offset(spark, small)
    rows = result.collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    first_count = TQ.company_change(spark, small).count()
    assert len(rows) == 2 * first_count
    ordered = sorted(rows, key=lambda r: r["id"])
    first, second = ordered[:first_count], ordered[first_count:]
    assert max(r["company_id"] for r in first) < min(r["company_id"] for r in second)

    def values(part):
        return sorted((tuple(r)[2:] for r in part), key=repr)

    assert values(first) == values(second)


def test_overwrite_rerun_holds_one_run(spark, small):
    ok, got, exp = same_rows(JQ.rerun_overwrite(spark, small), duck(small), JQ.IMPORT_ROW_COUNTS_SQL)
    assert ok, (got, exp)


@pytest.mark.parametrize(
    "query, sql",
    [
        (JQ.stage_entities, JQ.STAGED_ENTITY_COUNTS_SQL),
        (JQ.load_company_tables, JQ.COMPANY_TABLE_ROW_COUNTS_SQL),
        (JQ.load_report_tables, JQ.REPORT_TABLE_ROW_COUNTS_SQL),
        (JQ.load_selected_report_tables, JQ.SELECTED_REPORT_ROW_COUNTS_SQL),
        (JQ.load_selected_company_tables, JQ.COLLATERAL_ROW_COUNT_SQL),
        (JQ.load_aic_changes, JQ.AIC_CHANGE_ROW_COUNT_SQL),
        (JQ.assign_company_keys_ordered, JQ.ORDERED_COMPANY_KEYS_SQL),
        (JQ.null_element_audit, JQ.NULL_ELEMENT_AUDIT_SQL),
        (JQ.jdbc_append_round_trip, JQ.REPORT_BASE_TWICE_SQL),
        (TQ.company_report_base, TQ.COMPANY_REPORT_BASE_SQL),
        (TQ.company_report_base_oneshot, TQ.COMPANY_REPORT_BASE_ONESHOT_SQL),
    ],
)
def test_job_matches_reference_sql(spark, small, query, sql):
    ok, got, exp = same_rows(query(spark, small), duck(small), sql)
    assert ok, (got[:5], exp[:5])


def test_report_keys_ordered_by_company_then_last_report_first(spark, small):
    keys = JQ.company_report_keys_ordered(spark, small).collect()
    assert sorted(r["report_id"] for r in keys) == list(range(len(keys)))
    by_key = sorted(keys, key=lambda r: r["report_id"])
    assert [r["company_id"] for r in by_key] == sorted(r["company_id"] for r in by_key)
    companies = JQ.assign_company_keys_ordered(spark, small)
    assert companies.count() == read_table(spark, small, "dossiers").count()


def test_mortgage_positions_trace_items_to_their_mortgage(spark, small):
    got = JQ.unnest_mortgage_positions(spark, small)
    sql = """
    SELECT mp - 1 AS mortgage_pos, cp - 1 AS collateral_pos, m.mortgage_reg."no" AS mortgage_no, c."name"
    FROM (SELECT m, mp, unnest(m.collateral) AS c, generate_subscripts(m.collateral, 1) AS cp
          FROM (SELECT unnest(bus.mortgages) AS m, generate_subscripts(bus.mortgages, 1) AS mp FROM dossiers)
          WHERE m IS NOT NULL)
    WHERE c IS NOT NULL
    """
    ok, g, e = same_rows(got.select("mortgage_pos", "collateral_pos", "mortgage_no", "name"), duck(small), sql)
    assert ok, (g[:5], e[:5])


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_invariants_hold_for_any_partitioning(spark, small, tmp_path, partitions):
    dossiers = read_table(spark, small, "dossiers").repartition(partitions)
    sink = ParquetTables(spark, str(tmp_path / "tables"))
    counts = J.import_dossiers(dossiers, sink, str(tmp_path / "run"))
    ok, got, exp = same_rows(counts, duck(small), JQ.IMPORT_ROW_COUNTS_SQL)
    assert ok, (got, exp)
    report = validate_tables(dossiers, sink, ALL, fail=False)
    assert report.where("orphan_rows != 0 OR expected_rows != loaded_rows").count() == 0
    for name in ["company", "company_change", "company_report_base", "company_report_website"]:
        stats = sink.read(name).agg(F.count("id").alias("n"), F.count_distinct("id").alias("d")).first()
        assert stats["n"] == stats["d"]


def test_ordered_report_keys_match_python(spark, small):
    import pyarrow.parquet as pq

    dossiers = pq.read_table(f"{small}/dossiers.parquet").to_pylist()

    def sort_key(d):
        base = ((d.get("bus") or {}).get("base")) or {}
        reg_no, name = base.get("reg_no"), base.get("name")
        return (reg_no is None, reg_no or "", name is None, name or "")

    ordered = sorted(dossiers, key=sort_key)
    tied = {k for k in map(sort_key, ordered) if sum(1 for d in ordered if sort_key(d) == k) > 1}
    expected, next_report = {}, 0
    for company_id, d in enumerate(ordered):
        reports = [r for r in ((d.get("ent") or {}).get("reports") or []) if r is not None]
        for r in reversed(reports):
            if sort_key(d) not in tied:
                expected[next_report] = (company_id, r.get("year"))
            next_report += 1
    got = {r["report_id"]: (r["company_id"], r["year"]) for r in JQ.company_report_keys_ordered(spark, small).collect()}
    assert len(got) == next_report
    assert {k: got[k] for k in expected} == expected


def test_separate_table_loads_agree_on_company_keys(spark, small):
    companies = TQ.company(spark, small).select("id", "reg_no")
    changes = TQ.company_change(spark, small)
    assert changes.join(companies, changes.company_id == companies.id, "left_anti").count() == 0
    # Each change row lands on the dossier it came from: compare per registration number.
    joined = changes.join(companies, changes.company_id == companies.id).groupBy("reg_no").count()
    sql = """
    SELECT bus.base.reg_no AS reg_no, count(*) AS count
    FROM (SELECT bus, unnest(bus.changes) AS c FROM dossiers) WHERE c IS NOT NULL GROUP BY 1
    """
    ok, got, exp = same_rows(joined, duck(small), sql)
    assert ok


def test_import_with_ordered_keys_is_dense(spark, small, tmp_path):
    from nestrel.plans.entities import ORDERED

    sink = ParquetTables(spark, str(tmp_path / "tables"))
    dossiers = read_table(spark, small, "dossiers")
    J.import_dossiers(dossiers, sink, str(tmp_path / "run"), key_mode=ORDERED)
    company_ids = sorted(r["id"] for r in sink.read("company").select("id").collect())
    assert company_ids == list(range(len(company_ids)))
    report_ids = sorted(r["id"] for r in sink.read("company_report_base").select("id").collect())
    assert report_ids == list(range(len(report_ids)))
    ordered = JQ.assign_company_keys_ordered(spark, small).select("id", "reg_no")
    assert normalize(sink.read("company").select("id", "reg_no").collect()) == normalize(ordered.collect())
    assert validate_tables(dossiers, sink, ALL, fail=True).count() == 30


def test_ordered_child_ids_follow_parent_and_position(spark, small, tmp_path):
    from nestrel.plans.entities import ORDERED

    sink = ParquetTables(spark, str(tmp_path / "tables"))
    J.import_dossiers(read_table(spark, small, "dossiers"), sink, str(tmp_path / "run"), key_mode=ORDERED)
    for name in ["company_change", "company_mortgage_collateral", "company_report_website"]:
        parent = "report_id" if name.startswith("company_report") else "company_id"
        rows = sorted((r["id"], r[parent]) for r in sink.read(name).select("id", parent).collect())
        assert [i for i, _ in rows] == list(range(len(rows))), name
        assert [p for _, p in rows] == sorted(p for _, p in rows), name


def test_appends_without_the_parent_table_share_no_keys(spark, small, tmp_path):
    sink = ParquetTables(spark, str(tmp_path / "tables"))
    dossiers = read_table(spark, small, "dossiers")
    keys = []
    for attempt in range(2):
        J.import_dossiers(dossiers, sink, str(tmp_path / f"run{attempt}"), tables=["company_change"], continue_keys=True)
        keys.append({row[0] for row in sink.read("company_change").select("company_id").distinct().collect()})
    assert len(keys[1]) == 2 * len(keys[0])


def test_child_keys_belong_to_the_company_table_of_the_run(spark, small, monkeypatch):
    folders = []
    monkeypatch.setattr(TQ, "new_run_folder", lambda *a: folders.append(new_run_folder(*a)) or folders[-1])
    change = TQ.company_change(spark, small)
    companies = ParquetTables(spark, f"{folders[0]}/tables").read("company")
    assert change.count() > 0
    assert change.join(companies, change["company_id"] == companies["id"], "left_anti").count() == 0
