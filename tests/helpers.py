"""Shared helpers for the tests."""

from __future__ import annotations

import duckdb

INPUT_TABLES = ("dossiers", "staged_reports", "aic_companies", "dossier_lines", "feed_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalize(rows) -> list:
    out = []
    for row in rows:
        out.append(tuple(None if v != v else v for v in row))
    return sorted(out, key=repr)


def same_rows(df, con, sql: str) -> tuple[bool, list, list]:
    got = normalize(tuple(r) for r in df.collect())
    exp = normalize(con.sql(sql).fetchall())
    return got == exp, got, exp
