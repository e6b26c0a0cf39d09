"""Tokenizing and per-second stream counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nestrel.functions.tokens import split_words

SPLITS = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("  \r", ["", "", "\r"]),
    ("  \n", ["", "", "\n"]),
    ("  \u0085", ["", "", "\u0085"]),
    ("a\tb", ["a\tb"]),
    ("a b 　", ["a b", "　"]),
    ("The the, THE", ["The", "the,", "THE"]),
]


def test_split_like_single_space_split(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLITS], "value string")
    got = [r[0] for r in df.select(split_words(F.col("value"))).collect()]
    assert got == [expected for _, expected in SPLITS]


def _feed(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, source string, arrived_at timestamp, value string")
