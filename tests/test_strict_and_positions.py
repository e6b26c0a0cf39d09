"""The import that null elements stop, and mortgage tables whose rows can be joined."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from nestrel import schemas as S
from nestrel.plans import job_queries as Q

COLUMNS = (
    "table_name id company_id mortgages_pos collateral_pos mortgagee_pos amount cert_no cert_type debt_amount debt_term debut_type "
    "kind name no ownership reg_at reg_org remark scope secure_scope state status"
)


def test_strict_import(spark, scratch):
    def run(name, *dossiers):
        spark.createDataFrame(list(dossiers), S.DOSSIER_SCHEMA).write.parquet(f"{scratch}/{name}/dossiers.parquet")
        return [tuple(row) for row in Q.import_all_strict(spark, f"{scratch}/{name}").collect()]

    # The order is that of the import, not that of the rows.
    late = (None, {"reports": [{"websites": [None]}], "stock_changes": [None]})
    early = ({"mortgages": [{"collateral": [None]}], "punishs": [None]}, None)
    assert run("both", late, early) == [(None, 0, "bus.mortgages.collateral")]
    assert run("late", late) == [(None, 0, "ent.stock_changes")]
    loaded = run("none", ({"changes": [{"item": "x"}], "mortgages": [{"debt_secured": None}]}, {"reports": []}), (None, None))
    assert len(loaded) == 30 and {row[2] for row in loaded} == {None}
    assert {row[0]: row[1] for row in loaded if row[1]} == {"company": 2, "company_change": 1}


def test_mortgage_rows_with_positions(spark, medium):
    found = Q.company_mortgage_tables_with_positions(spark, medium)
    assert found.columns == COLUMNS.split()
    expected = Counter()
    for row in pq.read_table(f"{medium}/dossiers.parquet", columns=["bus"]).to_pylist():
        for at, mortgage in enumerate((row["bus"] or {}).get("mortgages") or []):
            for group, table in (("debt_secured", "company_mortgage_debt_secure"), ("mortgage_reg", "company_mortgage_register")):
                if mortgage and mortgage[group]:
                    expected[table, at, None, None, frozenset(mortgage[group].items())] += 1
            for group, table in (("collateral", "company_mortgage_collateral"), ("mortgagee", "company_mortgagee")):
                for place, item in enumerate((mortgage or {}).get(group) or []):
                    if item:
                        places = (place, None) if group == "collateral" else (None, place)
                        expected[table, at, *places, frozenset(item.items())] += 1
    fields = {
        "company_mortgage_debt_secure": S.DEBT_SECURED_FIELDS, "company_mortgage_register": S.MORTGAGE_REG_FIELDS,
        "company_mortgage_collateral": S.COLLATERAL_FIELDS, "company_mortgagee": S.MORTGAGEE_FIELDS,
    }
    rows = found.collect()
    assert expected == Counter(
        (r["table_name"], r["mortgages_pos"], r["collateral_pos"], r["mortgagee_pos"], frozenset((f, r[f]) for f in fields[r["table_name"]]))
        for r in rows
    )
    assert len({(r["table_name"], r["id"]) for r in rows}) == len(rows)
