"""How many tokens each document has, counted from its pre-tokens.

A tokenizer encodes each pre-token by itself, so a text's token count is the sum,
over its distinct pre-tokens, of how often one occurs times how many pieces it
has. A task counts the pieces of every distinct pre-token once, keeps them as a
lexicon, and joins the pre-token frequencies of each document to it. The ids of
a document never exist as a whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestrel.llm.batches import text_slices
from nestrel.llm.encoding import ENCODED_BYTES, shared_encoder, tokenizer_definition


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens``: one row for each row of ``docs``.

    ``tokenizer`` is the path of a definition file of the tokenizers library. A null or empty text has no
    bytes and no tokens; repeated rows and null ids are counted like any others. No begin, end or
    padding tokens are added, and nothing is cut off. There is no shuffle.
    """
    definition = tokenizer_definition(docs.sparkSession, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for part, texts in text_slices(batches, size=ENCODED_BYTES):
            tokens = []
            frequencies = [Counter(encoder.cuts(value)) if encoder.is_cuttable(value) else None for value in texts]
            encoder.learn([pieces for pieces in frequencies if pieces])
            pieces_of = encoder.known
            for value, found in zip(texts, frequencies, strict=True):
                if found is None:
                    tokens.append(len(encoder.encode([value])[0]) // 4)
                else:
                    tokens.append(sum(len(pieces_of[piece]) * times for piece, times in found.items()) // 4)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("n_bytes"), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(
        F.col(doc_id).alias("id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text).alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(doc_id), "n_bytes", "n_tokens")
