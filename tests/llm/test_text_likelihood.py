"""Text probabilities against plain counts and an enumeration of all segmentations."""

import glob
import math
import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nestrel.llm import batches, text_likelihood
from nestrel.llm.text_likelihood import Lattice, score_texts
from nestrel.workspace import new_run_folder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["The cat sat.", "the  cat\tran\n", "", None, "A b 中文 😀 the", "x" * 3000, "the cat sat on the mat " * 40, "The cat sat."]


@pytest.fixture(scope="module")
def lattice():
    with open(PATH, "rb") as file:
        return Lattice(file.read(), {400: 7, 1200: 3})


def test_lattice_sums_over_all_segmentations(lattice):
    def ways(text):
        if not text:
            yield 1.0
        for end in range(1, len(text) + 1):
            if text[:end] in lattice.pieces:
                yield from (math.exp(lattice.pieces[text[:end]]) * rest for rest in ways(text[end:]))
            elif end == 1:
                spelled = math.exp(sum(lattice.bytes[b] for b in text[0].encode()))
                yield from (spelled * rest for rest in ways(text[1:]))

    for word in ("the", "straße", "reading", "😀a", "b\x00"):
        assert math.isclose(lattice.log_probability(word), math.log(sum(ways("▁" + word))), rel_tol=1e-9)


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4_000)  # several slices
    rows = [(k, text, k % 3 != 2, "x") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, words string").coalesce(2)
    found = {row["doc_id"]: row for row in score_texts(docs, PATH, F.col("learn")).collect()}
    tokens = [[w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None] for text in TEXTS]
    counts = Counter(word for k, words in enumerate(tokens) if k % 3 != 2 for word in words)
    total = counts.total()
    for k, words in enumerate(tokens):
        row = found[k]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(row["base_score"], base, rel_tol=1e-12)
    assert found[0]["score"] == found[7]["score"] and found[2]["score"] == found[3]["score"] > found[1]["score"] > found[5]["score"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert score_texts(docs.limit(0), PATH, F.lit(True)).count() == 0
    scored = score_texts(docs, PATH, F.lit(None).cast("boolean")).collect()
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"]) for r in scored) == [(1, 0, 0), (3, 0, 0)]
    assert all(r["base_score"] <= 0 > r["score"] for r in scored)


def test_no_task_holds_several_slices(spark, monkeypatch):
    folder = new_run_folder(spark, "one-slice")
    monkeypatch.setattr(text_likelihood, "new_run_folder", lambda *_: folder)
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(2_000)), lambda k: F.hex(F.xxhash64(k, "doc_id"))))
    docs = spark.range(60).select(F.col("id").alias("doc_id")).withColumn("text", words).coalesce(1)
    scored = score_texts(docs, PATH, F.lit(True), slice_bytes=40_000)
    assert "collect_list" not in scored._jdf.queryExecution().toString()
    assert {(r["n_tokens"], r["n_known"]) for r in scored.collect()} == {(2_001, 2_001)}
    files = [pq.ParquetFile(path).metadata for path in glob.glob(f"{folder.removeprefix('file:')}/slices/*.parquet")]
    assert sum(file.num_rows for file in files) == 60
    assert max(file.row_group(k).total_byte_size for file in files for k in range(file.num_row_groups)) < 2_000_000


def test_words_of_a_slice_arrive_in_any_order():
    words = [(1, 2, 5, -2.0), (1, 0, 3, -1.0), (1, 1, 0, -4.0), (2, 0, 3, -1.0)]
    texts = {1: ([7, 8], [2, 2], [0, 2, 0, 1], [1, 3, 1, 1]), 2: ([9], [1], [0], [1])}
    names = ["slice", "place", "count", "score", "ids", "sizes", "places", "times"]
    rows = [(*word, None, None, None, None) for word in words]
    rows.insert(1, (1, text_likelihood._TEXTS, None, None, *texts[1]))
    rows.append((2, text_likelihood._TEXTS, None, None, *texts[2]))
    whole = pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows])
    for size in (1, 2, 6):
        parts = [whole.slice(at, size) for at in range(0, len(rows), size)]
        found = [row for part in text_likelihood._sum_up(iter(parts), 100) for row in part.to_pylist()]
        assert [(row["id"], row["n_tokens"], row["n_known"], row["score"]) for row in found] == [
            (7, 4, 4, -7.0), (8, 2, 1, -5.0), (9, 1, 1, -1.0)
        ]
