"""Benchmark passages in training documents, exact, edited or paraphrased.

Word n-grams of the test items seed the search: where a document holds one, the
stretch of the document that would correspond to the item is aligned with it
by Smith-Waterman on words, so that changed, added and missing words cost score
but don't hide a copy. Every n-gram of an item is a seed, as an edit may have
spared any of them; only a copy without a single intact one is not found. Common
phrases seed in many places, most of which hold too few of the item's words to
reach the least score. Those are left out before the alignment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestrel.llm.batches import text_slices

SEED_WORDS = 4
#: Item text that is sent to the executors at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 8 << 20
#: Words that a task remembers; beyond them it starts afresh.
REMEMBERED = 600_000
#: Stretches of documents that are collected before they are aligned.
WINDOWS = 65_536
MATCH, MISMATCH, GAP = 2, -1, -1

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def normal_word(word: str) -> str:
    """The word in lower case without punctuation around it."""
    return _EDGES.sub("", word).lower()


class Items:
    """A block of test items as word numbers, and their seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        self.ids, self.words = [], []
        for name, text in items:
            words = [word for word in map(normal_word, (text or "").split()) if word]
            if words:
                self.ids.append(name)
                numbers = [self.vocabulary.setdefault(word, len(self.vocabulary) + 1) for word in words]
                self.words.append(np.array(numbers, np.int64))
        #: How many words seeds have: an item shorter than others' seeds is one itself.
        self.widths = sorted({min(SEED_WORDS, len(words)) for words in self.words})
        grams, owner, place = [], [], []
        for item, words in enumerate(self.words):
            found = seeds_of(words, min(SEED_WORDS, len(words)))
            grams.append(found)
            owner.append(np.full(len(found), item))
            place.append(np.arange(len(found)))
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        gram = join(grams, np.uint64)
        order = np.argsort(gram, kind="stable")
        self.gram, self.owner, self.place = gram[order], join(owner, np.int64)[order], join(place, np.int64)[order]
        self.distinct = np.unique(self.gram)


def seeds_of(words: np.ndarray, width: int = SEED_WORDS) -> np.ndarray:
    """A hash of each run of ``width`` word numbers."""
    count = max(0, len(words) - width + 1)
    value = np.full(count, SEED_WORDS - width, np.uint64)
    for k in range(width):
        value = (value ^ (value >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count].astype(np.uint64)
    return value


class Reader:
    """Turns texts into word numbers of the items' vocabulary; words that no item holds are 0."""

    def __init__(self, items: Items):
        self.vocabulary, self.known = items.vocabulary, {}

    def numbers(self, text: str) -> np.ndarray:
        words = text.split()
        try:
            found = list(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > REMEMBERED:
                self.known = {}
            for word in set(words).difference(self.known):
                # Punctuation that stands alone is no word.
                plain = normal_word(word)
                self.known[word] = self.vocabulary.get(plain, 0) if plain else -1
            found = list(map(self.known.__getitem__, words))
        numbers = np.array(found, np.int64)
        return numbers[numbers >= 0]


def common_words(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """How many words of the item each row of ``windows`` holds in any order; no alignment matches more."""
    words, counts = np.unique(item, return_counts=True)
    return sum(np.minimum((windows == word).sum(1), count) for word, count in zip(words, counts, strict=True))


def align(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The best local alignment score of the item with each row of ``windows``."""
    columns = np.arange(windows.shape[1]) * -GAP
    above = np.zeros(windows.shape, np.int32)
    best = np.zeros(len(windows), np.int32)
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[:, 0] = np.maximum(row[:, 0], np.where(windows[:, 0] == word, MATCH, 0))
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(windows[:, 1:] == word, MATCH, MISMATCH))
        # Gaps along the row: the best start to the left, less its distance.
        above = np.maximum.accumulate(row + columns, 1) - columns
        best = np.maximum(best, above.max(1))
    return best


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_score: float = 0.6, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``doc_id, item_id, score``: the test items that each whole text holds a copy of.

    ``score`` is the alignment score as a share of that of a perfect copy, at least ``least_score``. There is one row
    for a row of ``docs`` and an item, for its best copy. Null and empty texts and items match nothing. A benchmark
    beyond :data:`BLOCK_BYTES` is searched in blocks, so what is sent to the executors stays bounded.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.length("text") > 0)
    kind = rows.schema["id"].dataType.simpleString()
    item_kind = benchmark.schema[item_id].dataType.simpleString()
    found = None
    for block in _blocks(benchmark.select(item_id, item_text)):
        part = _search(rows, Items(block), least_score, kind, item_kind)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"id {kind}, item_id {item_kind}, score double")
    return found.withColumnsRenamed({"id": doc_id, "item_id": item_id})


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for name, text in items.toLocalIterator():
        block.append((name, text))
        size += len(text or "")
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(rows: DataFrame, items: Items, least_score: float, kind: str, item_kind: str) -> DataFrame:
    every = rows.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought = every.value
        reader = Reader(sought)
        first = np.searchsorted(sought.gram, sought.distinct)
        size = np.diff(first, append=len(sought.gram))
        lengths = np.array([len(words) for words in sought.words])

        def score(windows: dict[int, list[tuple[int, np.ndarray]]], best: dict[tuple[int, int], float]) -> None:
            for name, held in windows.items():
                words = sought.words[name]
                for cut in range(0, len(held), 4096):
                    some = np.stack([window for _, window in held[cut : cut + 4096]])
                    able = np.flatnonzero(common_words(words, some) / len(words) >= least_score)
                    scores = align(words, some[able]) / (MATCH * len(words))
                    for at, value in zip(able.tolist(), scores.tolist(), strict=True):
                        if value >= least_score:
                            key = held[cut + at][0], name
                            best[key] = max(value, best.get(key, 0))

        for part, texts in text_slices(batches):
            windows: dict[int, list[tuple[int, np.ndarray]]] = {}
            best: dict[tuple[int, int], float] = {}
            waiting = 0
            for row, value in enumerate(texts):
                numbers = reader.numbers(value)
                hits = [_hits(sought.distinct, seeds_of(numbers, width)) for width in sought.widths]
                at, seed = map(np.concatenate, zip(*hits, strict=True)) if hits else _hits(sought.distinct, numbers)
                if not len(at):
                    continue
                repeat = size[seed]
                entry = np.repeat(first[seed], repeat) + np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
                item, start = sought.owner[entry], np.repeat(at, repeat) - sought.place[entry]
                length = lengths[item]
                # Seeds of one copy point to nearly the same start; one window serves them all.
                for name, begin in set(zip(item.tolist(), (start // np.maximum(8, length // 2)).tolist(), strict=True)):
                    half = max(8, len(sought.words[name]) // 2)
                    low = begin * half - half // 2
                    width = len(sought.words[name]) + 2 * half
                    window = np.zeros(width, np.int64)
                    inside = numbers[max(0, low) : max(0, low + width)]
                    window[: len(inside)] = inside
                    windows.setdefault(name, []).append((row, window))
                    waiting += 1
                    if waiting == WINDOWS:
                        score(windows, best)
                        windows, waiting = {}, 0
            score(windows, best)
            keys = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array([row for row, _ in keys], pa.int64())),
                    pa.array([sought.ids[name] for _, name in keys], item_type),
                    pa.array([best[key] for key in keys], pa.float64()),
                ],
                ["id", "item_id", "score"],
            )

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    item_type = to_arrow_type(_parse_datatype_string(item_kind))
    return rows.mapInArrow(search, f"id {kind}, item_id {item_kind}, score double")


def _hits(known: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a text's seeds are known ones, and which."""
    if not len(known) or not len(seeds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(known, seeds), len(known) - 1)
    at = np.flatnonzero(known[place] == seeds)
    return at, place[at]
