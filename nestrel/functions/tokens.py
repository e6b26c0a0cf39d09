"""Splitting text lines into words the way the stream word count does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(value: Column) -> Column:
    """Tokens of a line split at every single space (U+0020).

    Empty tokens before or between spaces are kept and trailing empty tokens
    are dropped, so ``''`` gives ``['']``, ``'   '`` gives ``[]``, ``' a'``
    gives ``['', 'a']``, ``'a  b'`` gives ``['a', '', 'b']`` and ``'a  '``
    gives ``['a']``. Tabs, no-break and ideographic spaces do not split, and
    case and punctuation are kept. ``rtrim`` removes only U+0020.
    """
    only_spaces = (value != "") & (F.rtrim(value) == "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(value), " ")
    )


def arrival_second(ts: Column) -> Column:
    """The whole second a timestamp falls in, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1_000_000)))
