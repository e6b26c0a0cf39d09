"""Keyed entities: companies and the annual reports promoted out of them.

Keys are assigned once and the keyed rows are written once (staged), so every
table derived later reads the same keys however often or wherever it is
computed. Staging uses Parquet by default, which keeps the written schema
(fields that are null everywhere survive the round trip) and lets each table
job read only the nested columns it unnests; JSON staging is available and is
read back with the schema it was written with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestrel import schemas as S
from nestrel.operators.keys import with_ordered_key, with_unique_key

UNIQUE = "unique"
ORDERED = "ordered"
PARQUET = "parquet"
JSON = "json"
REPORT_FIELD_NAMES = tuple(name for name, _ in S.REPORT_FIELDS)


def _sort_store(store_path: str) -> str:
    """A fresh folder next to ``store_path`` for the sorted rows of one keying."""
    return f"{store_path}_sorted/{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, path: str, fmt: str = PARQUET) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and read it back with the written schema.

    JSON staging keeps nested rows readable as text; reading it back with the
    schema that was written keeps fields that are null everywhere, which
    inference would drop. Parquet (the default) also lets later jobs read
    single nested fields.
    """
    if fmt == PARQUET:
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)
    if fmt == JSON:
        df.write.mode("overwrite").json(path)
        return df.sparkSession.read.schema(df.schema).json(path)
    raise ValueError(f"unknown staging format {fmt!r}")


def registration_order() -> list[Column]:
    """Companies ordered by registration number, then name, nulls last."""
    return [F.col("bus.base.reg_no").asc_nulls_last(), F.col("bus.base.name").asc_nulls_last()]


def key_companies(
    dossiers: DataFrame,
    store_path: str,
    key_mode: str = UNIQUE,
    offset: int = 0,
    order_by: list[Column] | None = None,
    fmt: str = PARQUET,
) -> DataFrame:
    """Give every dossier row a ``company_id`` (last column) and stage it.

    ``dossiers`` holds the nested root columns (``bus``, ``ent``, or a narrowed
    copy of them); they are staged unchanged.

    Identical dossier rows get different keys. In ``ordered`` mode keys are
    ``offset .. offset+n-1`` following ``order_by`` (registration order by
    default); rows that tie on it are split by their input position.
    Returns the staged companies read back from ``store_path``.
    """
    rows = dossiers
    if key_mode == UNIQUE:
        keyed = with_unique_key(rows, "company_id", offset, first=False)
    elif key_mode == ORDERED:
        order = list(order_by or registration_order())
        tie = rows.withColumn("_tie", F.monotonically_increasing_id())
        keyed = with_ordered_key(
            tie, "company_id", order + [F.col("_tie")], _sort_store(store_path), offset, first=False
        ).drop("_tie")
    else:
        raise ValueError(f"unknown key mode {key_mode!r}")
    return stage(keyed, store_path, fmt)


def promote_reports(
    companies: DataFrame,
    store_path: str,
    key_mode: str = UNIQUE,
    offset: int = 0,
    fmt: str = PARQUET,
) -> DataFrame:
    """Turn every non-null ``ent.reports`` element into a keyed report and stage it.

    The staged layout is ``report_id, company_id`` and then the thirteen report
    fields, still nested. In ``ordered`` mode report keys follow the company key
    and, within a company, run from its last report to its first, the order in
    which the reports were listed when first promoted.
    """
    rows = companies.select(
        "company_id", F.posexplode("ent.reports").alias("_pos", "_report")
    ).where(F.col("_report").isNotNull())
    fields = [F.col(f"_report.{name}").alias(name) for name in REPORT_FIELD_NAMES]
    if key_mode == UNIQUE:
        keyed = rows.select(
            (F.monotonically_increasing_id() + offset).alias("report_id"), "company_id", *fields
        )
    elif key_mode == ORDERED:
        flat = rows.select("company_id", "_pos", *fields)
        keyed = with_ordered_key(
            flat,
            "report_id",
            [F.col("company_id").asc(), F.col("_pos").desc()],
            _sort_store(store_path),
            offset,
        ).drop("_pos")
    else:
        raise ValueError(f"unknown key mode {key_mode!r}")
    return stage(keyed, store_path, fmt)
