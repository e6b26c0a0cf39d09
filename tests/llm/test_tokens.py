"""Token counts, token files and packing against the tokenizers library itself."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from nestrel.llm import encoding
from nestrel.llm.encoding import TextEncoder
from nestrel.llm.packing import SequenceLimits, best_fit, pack_documents, token_pieces
from nestrel.llm.token_counts import count_tokens
from nestrel.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ROWS = [
    (3, "A few words, and a few more.  Two spaces\n\n and lines. "),
    (1, None),
    (2, ""),
    (None, "no id"),
    (5, "<|endoftext|> inside a text <|endoftext|>"),
    (4, "word " * 3000),
    (6, "é 中文 😀 don't 12,5"),
    (6, "é 中文 😀 don't 12,5"),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def docs(spark):
    # An extra column whose name an operator also uses.
    return spark.createDataFrame([(*row, "x") for row in ROWS], "doc_id long, text string, ids string")


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_cut_texts_get_the_ids_of_whole_texts(library):
    random.seed(1)
    parts = [" ", " ", "  ", "\n", "\t", "a", "é", "'s", "12", ".", "\xa0", "　", "\x1c", "\x85", "<|endoftext|>", "word", "\0", "中"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(3000)]
    with open(PATH, encoding="utf-8") as file:
        found = TextEncoder(file.read()).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [ids(library, text) for text in texts]


def test_many_texts_are_cut_in_turn_and_forgotten(library, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED", 50)
    monkeypatch.setattr(encoding, "CUT_AT_ONCE", 200)
    random.seed(2)
    parts = [*"aZéßªµ×1²½.,'*_-\n\t\xa0\x1c\x85", " ", " ", "'ll", "words", "123", "ñandú", "œ", "\n\n", "$$$"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(3000)]
    with open(PATH, encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    found = encoder.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [ids(library, text) for text in texts]
    assert len(encoder.known) < 300


def test_encoding_holds_the_cuts_of_few_texts_at_once():
    words = [f"w{k}" for k in range(1000)]
    texts = [" ".join(words[k:] + words[:k]) for k in range(1000)]
    with open(PATH, encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    encoder.encode(texts[:1])
    tracemalloc.start()
    try:
        size = sum(map(len, encoder.encode(texts)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak - size < 30 << 20


def test_counts(docs, library):
    found = Counter(map(tuple, count_tokens(docs, PATH).collect()))
    assert found == Counter((i, len((t or "").encode()), len(ids(library, t))) for i, t in ROWS)
    assert count_tokens(docs.limit(0), PATH).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_packed_ids_unpack_from_anywhere(bits):
    values = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    payload = pack_ids(values, bits)
    assert len(payload) == -(-len(values) * bits // 8)
    for start, stop in ((0, 1001), (0, 0), (13, 14), (500, 1001)):
        assert unpack_ids(payload, bits, start, stop).tolist() == values[start:stop].tolist()


def test_token_files_hold_documents_in_order(spark, docs, library, scratch):
    write_token_files(docs, scratch, PATH, 0)
    found = sorted(read_token_files(spark, scratch).collect(), key=lambda row: row["start"])
    assert [row["doc_id"] for row in found] == [None, 1, 2, 3, 4, 5, 6, 6]
    expected = Counter((i, tuple([*ids(library, t), 0])) for i, t in ROWS)
    assert Counter((row["doc_id"], tuple(np.frombuffer(row["ids"], "<u4").tolist())) for row in found) == expected
    lengths = [len(row["ids"]) // 4 for row in found]
    assert [row["start"] for row in found] == np.cumsum([0, *lengths[:-1]]).tolist()


def test_token_files_of_an_empty_table(spark, docs, scratch):
    write_token_files(docs.limit(0), scratch, PATH, 0)
    assert read_token_files(spark, scratch).count() == 0


def test_packed_sequences_hold_every_token_once(docs, library):
    pieces = token_pieces(docs, PATH, 2, 1024).collect()
    joined = {}
    for row in sorted(pieces, key=lambda row: row["start"]):
        joined.setdefault(row["doc_id"], []).append(row)
    assert b"".join(row["ids"] for row in joined[4]) == np.array([*ids(library, ROWS[5][1]), 2], "<u4").tobytes()
    assert [row["length"] for row in joined[4]][1:] == [1024] * (len(joined[4]) - 1)

    placed = pack_documents(docs, PATH, 2).toPandas().sort_values(["sequence_id", "offset"])
    held = zip(placed["doc_id"].fillna(-1), placed["start"], map(bytes, placed["ids"]), strict=True)
    assert Counter(held) == Counter((-1 if row["doc_id"] is None else row["doc_id"], row["start"], bytes(row["ids"])) for row in pieces)
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 1024
    assert placed["sequence_id"].nunique() == -(-placed["length"].sum() // 1024)
    assert pack_documents(docs.limit(0), PATH, 2).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_binds(rule):
    lengths = np.random.default_rng(3).integers(1, 60, 500)
    limits = SequenceLimits(100, 4, 4000, (1.0, 0.3, 0.3), rule)
    sequence, offset = best_fit(lengths, limits)
    for number in np.unique(sequence):
        inside = np.flatnonzero(sequence == number)
        inside = inside[np.argsort(offset[inside])]
        held = lengths[inside]
        assert held.sum() <= 100 and len(held) <= 4 and (held**2).sum() <= 4000
        assert offset[inside].tolist() == (np.cumsum(held) - held).tolist()
    # No two sequences could have been one.
    held = np.stack([np.bincount(sequence, x) for x in (lengths, np.ones(500), lengths**2)], 1)
    fits = ((held[:, None] + held[None]) <= (100, 4, 4000)).all(2)
    assert not fits[~np.eye(len(held), dtype=bool)].any()
    with pytest.raises(ValueError):
        best_fit(np.array([101]), limits)


def test_other_capacities_decide_between_equal_free_tokens():
    # One piece of 8 and pieces of 5 and 3 leave two tokens each: the second sequence holds more documents, the first costs more.
    pieces = np.array([8, 5, 3, 2])
    assert best_fit(pieces, SequenceLimits(10, weights=(1.0, 0.001, 0.0)))[0].tolist() == [0, 1, 1, 1]
    assert best_fit(pieces, SequenceLimits(10, weights=(1.0, 0.0, 0.001)))[0].tolist() == [0, 1, 1, 0]
    lengths = np.random.default_rng(4).integers(1, 1025, 4000)
    both = [best_fit(lengths, SequenceLimits(weights=weights))[0] for weights in (None, (1.0, 0.0, 0.0))]
    assert len(np.unique(both[0])) == len(np.unique(both[1])) and (both[0] != both[1]).any()
