"""Token files: the ids of a corpus, bit-packed, in document order.

A folder of token files is a Parquet dataset with one row for each block:

========== ================================================================
shard      number of the file's part of the corpus; shards follow each other
block      number of the block within its shard
first      ids of the shard before this block
bits       bits that each id takes: the fewest that hold every vocabulary id
doc_ids    the documents in the block, each whole
ends       where each document ends, in ids from the start of the block
payload    the ids, ``bits`` bits each, least significant bit first
========== ================================================================

Every id has the same width, so id ``i`` of a block lies at bit ``i * bits``:
numpy unpacks a whole block at once, or any range of it without the rest.
Parquet is only the container: it lets Spark commit the files on any store,
and readers fetch single blocks by shard and number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestrel.llm.batches import text_slices
from nestrel.llm.encoding import ENCODED_BYTES, shared_encoder, tokenizer_definition

#: A block is closed at the first document that brings it to this many ids.
BLOCK_IDS = 262_144


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack_ids(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of a packed block; only their own bytes are read."""
    if bits == 16:
        return np.frombuffer(payload, "<u2", stop - start, start * 2).astype("<u4")
    low = start * bits
    data = np.frombuffer(payload, np.uint8, -(-stop * bits // 8) - low // 8, low // 8)
    spread = np.unpackbits(data, bitorder="little")[low % 8 :][: (stop - start) * bits].reshape(-1, bits)
    wide = np.zeros((len(spread), 32), np.uint8)
    wide[:, :bits] = spread
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, followed by ``end_id``, and write the ids to the new folder ``path``.

    Documents stand in ascending order of ``doc_id``, null first; equal ids are ordered by their texts. A null
    text counts as empty. An empty table gives a folder without blocks.
    """
    definition = tokenizer_definition(docs.sparkSession, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        bits = max(1, int(max(encoder.vocabulary_size - 1, end_id)).bit_length())
        end = np.array([end_id], "<u4").tobytes()
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def closed() -> pa.RecordBatch:
            ends = np.cumsum([len(data) // 4 for data in held])
            row = {
                "shard": shard, "block": block, "first": first, "bits": bits, "doc_ids": names,
                "ends": ends.tolist(), "payload": pack_ids(np.frombuffer(b"".join(held), "<u4"), bits),
            }
            return pa.RecordBatch.from_pylist([row], layout)

        for part, texts in text_slices(batches, size=ENCODED_BYTES):
            for name, ids in zip(part.column("id").to_pylist(), encoder.encode(texts), strict=True):
                names.append(name)
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield closed()
                    block, first, size, names, held = block + 1, first + size, 0, [], []
        if held:
            yield closed()

    layout = pa.schema(
        [
            ("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("bits", pa.int32()),
            ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("payload", pa.binary()),
        ]
    )
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    # The text's hash lets rows of one id that is very frequent go to several ranges.
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text"), F.col("text")]
    sorted_rows = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    schema = "shard int, block int, first long, bits int, doc_ids array<long>, ends array<long>, payload binary"
    sorted_rows.mapInArrow(write, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the folder ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    # One row for each shard, so the running sum and the broadcast grow with the number of files only.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    placed = blocks.join(F.broadcast(starts), "shard").select(
        (F.col("base") + F.col("first")).alias("start"), "bits", "doc_ids", "ends", "payload"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, bits, names, ends, payload = (batch.column(k)[row].as_py() for k in range(5))
                begins = [0, *ends[:-1]]
                data = unpack_ids(payload, bits, 0, ends[-1]).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, pa.int64()),
                        pa.array(np.array(begins, np.int64) + start),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(begins, ends, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return placed.mapInArrow(read, "doc_id long, start long, ids binary")
