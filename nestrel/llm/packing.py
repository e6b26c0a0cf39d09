"""Packing documents into training sequences by vector best fit.

A sequence is a bin with three capacities: tokens, documents, and attention
cost (the sum of squared piece lengths, which is what attention within
documents takes). Pieces are placed from the longest to the shortest, each in
the open sequence where it fits in every capacity and leaves the least behind,
measured as the weighted norm of the residual capacities or by a weighted dot
product of piece and residuals.

Only piece lengths are packed. They are dealt to groups of a fixed size, far
more than a sequence holds, so the groups are independent tasks and fill their
sequences about as well as a single one would. Until the places are known, token ids
take two bytes each wherever they fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from nestrel.llm.batches import text_slices, unused_name
from nestrel.llm.encoding import ENCODED_BYTES, shared_encoder, tokenizer_definition
from nestrel.workspace import new_run_folder

#: Pieces that are packed together in one task.
GROUP_PIECES = 16_384
#: Groups have tasks of their own up to this many; beyond it, tasks take several groups in turn.
PACKING_TASKS = 20_000


@dataclass(frozen=True)
class SequenceLimits:
    """What one sequence can hold, and how its residual capacities are weighed against each other.

    With the default limits only tokens bind: no sequence of ``tokens`` tokens holds more than that many
    documents or costs more than their square. With the default weights the free tokens decide, and
    documents and attention cost decide between sequences with equally many free tokens.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] | None = None
    rule: str = "norm"

    def capacities(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)

    def weighing(self) -> np.ndarray:
        # One token more or less changes the squared share by 1 / tokens² at least, the other two together by half of that.
        return np.array(self.weights or (1.0, 0.25 / self.tokens**2, 0.25 / self.tokens**2))


def best_fit(lengths: np.ndarray, limits: SequenceLimits) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number of each piece and its offset there, for pieces of one group.

    Raises ValueError if a piece alone exceeds a capacity.
    """
    capacity, weights = limits.capacities(), limits.weighing()
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1)
    if len(lengths) and (demand > capacity).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    residual = np.empty((3, len(lengths)))  # of the open sequences, a row for each capacity
    number = np.empty(len(lengths), np.int64)
    is_open = made = 0
    smallest = demand.min(0) if len(lengths) else capacity
    for item in order:
        need = demand[item]
        tokens, documents, attention = residual[:, :is_open] >= need[:, None]
        fits = np.flatnonzero(tokens & documents & attention)
        if len(fits):
            scaled = ((residual[:, fits] - need[:, None]) / capacity[:, None]).T
            if limits.rule == "norm":
                chosen = fits[np.argmin((weights * scaled**2).sum(1))]
            else:
                chosen = fits[np.argmin((weights * (scaled + need / capacity) * (need / capacity)).sum(1))]
        else:
            chosen, is_open = is_open, is_open + 1
            residual[:, chosen], number[chosen] = capacity, made
            made += 1
        sequence[item], offset[item] = number[chosen], limits.tokens - residual[0, chosen]
        residual[:, chosen] -= need
        if (residual[:, chosen] < smallest).any():  # nothing fits any more: the last open one takes its place
            is_open -= 1
            residual[:, chosen], number[chosen] = residual[:, is_open], number[is_open]
    return sequence, offset


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int, doc_id: str = "doc_id", text: str = "text",
    narrow: bool = False,
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the token ids of each document in pieces of at most ``max_tokens``.

    A document's ids are those of its whole text followed by ``end_id``, so an empty or null text has one.
    A longer one is cut so that only its first piece is shorter than ``max_tokens``. ``ids`` holds
    little-endian unsigned 32-bit integers; with ``narrow``, 16-bit ones for documents where these suffice.
    """
    definition = tokenizer_definition(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for part, texts in text_slices(batches, size=ENCODED_BYTES):
            row, piece, start, length, ids = [], [], [], [], []
            for at, found in enumerate(encoder.encode(texts)):
                data = found + end
                total, width = len(data) // 4, 4
                if narrow and (wide := np.frombuffer(data, "<u4")).max() < 1 << 16:
                    data, width = wide.astype("<u2").tobytes(), 2
                bounds = [0, *range((total - 1) % max_tokens + 1, total + 1, max_tokens)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    row.append(at)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    ids.append(data[width * a : width * b])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["id", "piece", "start", "length", "ids"],
            )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    cut_up = rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")
    return cut_up.withColumnRenamed("id", doc_id)


def pack_pieces(pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), length: str = "length") -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset``: where each piece stands.

    The pieces of a sequence follow each other from offset 0 without gaps. The rows are first written to
    the session's shared folder, so that each keeps its key when a task is repeated. Only keys and lengths
    are packed; the other columns are joined to the places found.
    """
    spark = pieces.sparkSession
    store = new_run_folder(spark, "pieces")
    key = unused_name(pieces, "_piece_key")
    pieces.withColumn(key, F.monotonically_increasing_id()).write.parquet(store)
    stored = spark.read.parquet(store)
    groups = max(1, -(-stored.count() // GROUP_PIECES))
    dealt = stored.select(
        F.col(key).alias("key"), F.col(length).alias("length"), F.pmod(F.xxhash64(key), F.lit(groups)).cast("int").alias("group")
    )

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), limits)
        number = int(group["group"].iloc[0]) if len(group) else 0
        return pd.DataFrame({"key": group["key"], "sequence_id": (number << 32) + sequence, "offset": offset})

    # Lengths are few bytes, for which Spark would choose few tasks; packing them takes time.
    dealt = dealt.repartition(min(groups, PACKING_TASKS), "group")
    places = dealt.groupBy("group").applyInPandas(pack, "key long, sequence_id long, offset long")
    # The places are small beside the pieces, which therefore needn't be sorted for the join.
    return stored.join(places.withColumnRenamed("key", key).hint("shuffle_hash"), key).drop(key)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, limits: SequenceLimits = SequenceLimits(),
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Cut and pack all documents: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    One row for each piece of each row of ``docs``, with its token ids as :func:`token_pieces` gives them. The
    ids of a sequence are those of its pieces, in the order of ``offset``. An empty table gives no rows.
    """
    packed = pack_pieces(token_pieces(docs, tokenizer, end_id, limits.tokens, doc_id, text, narrow=True), limits)
    return packed.withColumn("ids", _widened("ids", "length"))


@F.pandas_udf(BinaryType())
def _widened(ids: pd.Series, length: pd.Series) -> pd.Series:
    """Token ids in four bytes each; how many they take is told by their number."""
    return pd.Series(
        [
            data if len(data) == 4 * count else np.frombuffer(data, "<u2").astype("<u4").tobytes()
            for data, count in zip(ids, length, strict=True)
        ],
        dtype=object,
    )
