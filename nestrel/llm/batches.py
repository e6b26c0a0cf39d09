"""Small helpers that the operators share."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes that a task turns into Python strings at a time.
SLICE_BYTES = 16 << 20


def release_memory() -> None:
    """Hand memory that this process no longer uses back to the system.

    An executor's Python workers serve one task after another. Freed texts leave gaps that the allocators keep, and
    these would add up over the steps of a job.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def text_slices(
    batches: Iterable[pa.RecordBatch], text: str = "text", size: int | None = None
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut record batches so that each part holds about ``size`` bytes of text, by default :data:`SLICE_BYTES`.

    A null text comes out as an empty string; a longer text stays whole.
    """
    most = size or SLICE_BYTES
    for batch in batches:
        release_memory()
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * most / max(most, batch.column(text).nbytes)))
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part, [value or "" for value in part.column(text).to_pylist()]


def sample_texts(docs: DataFrame, count: int, text: str = "text") -> Iterator[str]:
    """At most ``count`` different texts, drawn by a hash of their content; copies take one place together."""
    rows = docs.select(F.xxhash64(text).alias("place"), F.col(text).alias("text"))
    # The places are found first, so that only the texts drawn are shuffled.
    places = [row["place"] for row in rows.select("place").distinct().orderBy("place").limit(count).collect()]
    drawn = rows.where(F.col("place").isin(places)).dropDuplicates(["place"])
    for row in drawn.orderBy("place").limit(count).toLocalIterator():
        yield row["text"]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a variant of it that is no column of ``df`` in any letter case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def held_out(doc_id: Column, parts: int = 4) -> Column:
    """Whether a document belongs to the one of ``parts`` that models never learn from, by default a quarter.

    It does when the crc32 of its id, written as text, leaves 2 when divided by ``parts``.
    A document without an id counts as held out, so nothing is learnt from it.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 2, F.lit(True))
