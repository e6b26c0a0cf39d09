"""Fields that the declared layout lacks, as further columns."""

from __future__ import annotations

import json
from collections import defaultdict

from nestrel import schemas as S
from nestrel.functions.schema_paths import element_type, type_at
from nestrel.plans import registry as R
from nestrel.plans.open_tables import OPEN_TABLES
from nestrel.plans.raw_queries import import_open_tables

from .test_refresh import ok_dossiers


def elements(value, path: list[str]):
    if isinstance(value, list):
        for one in value:
            yield from elements(one, path)
    elif value is not None and path:
        yield from elements(value.get(path[0]), path[1:])
    elif value is not None:
        yield value


def test_columns_of_a_revised_layout(spark, medium):
    dossiers = [row[3] for row in ok_dossiers(medium)]
    expected = {}
    for mapping in OPEN_TABLES:
        path = f"ent.reports.{mapping.path}" if mapping.entity == R.REPORT else mapping.path
        declared = element_type(type_at(S.DOSSIER_SCHEMA, path)).names
        filled, kinds = defaultdict(int, {name: 0 for name in declared}), defaultdict(set)
        for element in elements(dossiers, path.split(".")):
            for name, value in element.items():
                filled[name] += value is not None
                kinds[name].add(type(value))
        types = {frozenset([int]): "bigint", frozenset([float]): "double", frozenset([int, float]): "double", frozenset([bool]): "boolean"}
        for name, count in filled.items():
            kind = "string" if name in declared else types.get(frozenset(kinds[name] - {type(None)}), "string")
            expected[mapping.name, mapping.renames.get(name, name)] = kind, count
    found = {tuple(row)[:2]: tuple(row)[2:] for row in import_open_tables(spark, medium).collect()}
    assert found == expected
    assert found["company_change", "seq"][0] == "bigint" and found["company_stock_holder", "ratio"][0] == "double"
