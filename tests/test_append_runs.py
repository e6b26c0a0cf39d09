"""Imports appended to a database: each run told apart, and resumed within a table."""

from __future__ import annotations

import pytest
from nestrel.plans import job_queries as Q
from nestrel.plans.jobs import ImportStopped

from .helpers import duck


def test_runs_of_all_tables(spark, medium):
    counts = dict(duck(medium).sql(Q.IMPORT_ROW_COUNTS_SQL).fetchall())
    found = {(row["run"], row["table_name"]): (row["row_count"], row["orphan_rows"]) for row in Q.import_all_to_database(spark, medium).collect()}
    assert found == {(run, name): (rows, 0) for run in (1, 2) for name, rows in counts.items()}
