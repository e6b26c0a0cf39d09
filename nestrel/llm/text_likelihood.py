"""How likely each text is, summed over all ways to spell it in subword pieces.

A unigram model gives every piece of a vocabulary a probability, and a text that
of its pieces multiplied. A word can be cut into pieces in many ways, so one
segmentation understates its probability; the sum over all of them is found by a
forward pass over the word's lattice: what has been reached at a character is
the sum, over all pieces that end there, of what had been reached where they begin.

The vocabulary is that of an existing tokenizer and stays as it is. How often each piece
occurs in the texts to learn from gives the probabilities. Pieces don't
reach over white space, so a text's probability is the product of its words', and each distinct
word of the corpus goes through its lattice once. Texts are read once, in slices
that list their distinct words; a slice gets the words' figures back by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestrel.llm.batches import text_slices
from nestrel.workspace import new_run_folder

#: Stands for the end of a text among its words, none of which can hold a space.
END = " "
#: Marks the beginning of a word in the vocabulary.
_BEGIN = "▁"
#: Readers decode a row group at a time, and a slice is a row of many megabytes; so it gets a row group of its own.
_SMALL_ROW_GROUPS = {"parquet.block.size": "1048576", "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}
#: Stands for the place of a word in the row that holds a slice's texts.
_TEXTS = -1


class Lattice:
    """Probabilities of words under a unigram model with so many occurrences of each piece."""

    def __init__(self, model: bytes, counts: dict[int, int]):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(len(vocabulary)) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i))]
        # Each piece counts once more than it occurs, so that none is impossible.
        total = math.log(sum(counts.get(i, 0) + 1 for i in ids))
        scores = {i: math.log(counts.get(i, 0) + 1) - total for i in ids}
        self.pieces = {vocabulary.id_to_piece(i): score for i, score in scores.items() if not vocabulary.is_byte(i)}
        self.bytes = {int(vocabulary.id_to_piece(i)[1:-1], 16): score for i, score in scores.items() if vocabulary.is_byte(i)}
        #: All beginnings of pieces, so that a search can stop where no piece goes on; ``None`` if it is no piece itself.
        self.beginnings = {piece[:end]: None for piece in self.pieces for end in range(1, len(piece))} | self.pieces

    def log_probability(self, word: str) -> float:
        """The natural logarithm of the word's probability over all its segmentations.

        A character without a piece of its own is spelled in bytes.
        """
        text, beginnings = _BEGIN + word, self.beginnings
        ways: list[list[float]] = [[] for _ in range(len(text) + 1)]
        reached = 0.0
        for start, character in enumerate(text):
            if start:
                here = ways[start]
                reached = here[0]
                if len(here) > 1:
                    best = max(here)
                    reached = best + math.log(sum([math.exp(way - best) for way in here]))
            if beginnings.get(character) is None:
                ways[start + 1].append(reached + sum(self.bytes[byte] for byte in character.encode()))
            for end in range(start + 1, len(text) + 1):
                score = beginnings.get(text[start:end], 0)
                if score == 0:  # no piece begins like this
                    break
                if score is not None:
                    ways[end].append(reached + score)
        best = max(ways[-1])
        return best + math.log(sum(math.exp(way - best) for way in ways[-1]))


def score_texts(
    docs: DataFrame, vocabulary: str, learn: Column, doc_id: str = "doc_id", text: str = "text", slice_bytes: int | None = None
) -> DataFrame:
    """One row for each row of ``docs``, with base-10 logarithms of its text's probability.

    ``vocabulary`` is the path of a sentencepiece model with byte pieces, and ``learn`` says which rows to learn from. A-Z are read in lower
    case; words are what ASCII white space separates, and each text has one end, which counts as a token.

    * ``n_tokens``, ``n_known``: the text's tokens, and those that occur in the texts learnt from
    * ``train_tokens``: all tokens of the texts learnt from
    * ``base_score``: by the frequencies of whole words, each counted once more than it occurs
    * ``score``: over all segmentations of the words into pieces, and the chance that the text ends where it does

    ``slice_bytes`` is the size of the slices that texts are read in, and bounds what a task holds.
    A null text counts as empty, which has nothing but its end. Rows with equal or null ids are scored like any others.
    """
    spark = docs.sparkSession
    with open(vocabulary, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    rows = docs.select(
        F.col(doc_id).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).cast("binary").alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    store = new_run_folder(spark, "text-words")
    # Written once, so that a slice keeps its name and order when a task is repeated.
    rows.mapInArrow(
        lambda batches: _slices(batches, slice_bytes), f"slice long, words array<string>, learnt array<long>, ids array<{kind}>, sizes array<int>, places array<int>, times array<int>"
    ).write.options(**_SMALL_ROW_GROUPS).parquet(f"{store}/slices")
    slices = spark.read.parquet(f"{store}/slices")
    words = slices.select("slice", F.posexplode(F.arrays_zip("words", "learnt")).alias("place", "word"))

    counts = words.groupBy(F.col("word.words").alias("word")).agg(F.sum("word.learnt").alias("count"))
    counts.write.parquet(f"{store}/counts")
    counts = spark.read.parquet(f"{store}/counts")
    total, distinct, ends = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), F.coalesce(F.sum(F.when(F.col("word") == END, F.col("count"))), F.lit(0))
    ).first()
    # One row for each piece of the vocabulary at most.
    pieces = counts.where((F.col("count") > 0) & (F.col("word") != END)).mapInArrow(
        lambda batches: _count_pieces(batches, model), "piece int, count long"
    ).groupBy("piece").agg(F.sum("count").alias("count"))
    frequencies = spark.sparkContext.broadcast({row["piece"]: row["count"] for row in pieces.collect()})

    ending = (ends + 1) / (total + 2)
    rated = counts.mapInArrow(lambda batches: _rate(batches, model, frequencies, ending), "word string, count long, score double")
    known = words.select("slice", "place", F.col("word.words").alias("word")).join(rated, "word").drop("word")
    # A slice's words and texts arrive together. Sorting can spill, and a task holds one slice at a time. Rows sorted by a
    # single number needn't be compared, so words get their places afterwards.
    lists = ["ids", "sizes", "places", "times"]
    texts = slices.select("slice", F.lit(_TEXTS).alias("place"), *lists)
    # Empty lists, not nulls: for each row handed to Python, Spark goes over all null lists before it in the batch again.
    known = known.withColumns({name: F.array().cast(slices.schema[name].dataType) for name in lists})
    meeting = known.unionByName(texts, allowMissingColumns=True).repartition("slice").sortWithinPartitions("slice")
    scored = meeting.select("slice", "place", "count", "score", *lists).mapInArrow(
        lambda batches: _sum_up(batches, total + distinct + 1),
        f"id {kind}, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select(
        F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def _slices(batches: Iterator[pa.RecordBatch], size: int | None) -> Iterator[pa.RecordBatch]:
    """For each slice of texts its distinct words, and for each text the places of its words among them."""
    first = TaskContext.get().partitionId() << 33
    for slice_number, (part, texts) in enumerate(text_slices(batches, size=size), first):
        number: dict[bytes, int] = {END.encode(): 0}
        places, times, sizes = [], [], []
        for text in texts:
            found = Counter(text.lower().split())
            places.append(0)
            places.extend([number.setdefault(word, len(number)) for word in found])
            times.append(1)
            times.extend(found.values())
            sizes.append(len(found) + 1)
        learn = np.repeat(part.column("learn").to_numpy(zero_copy_only=False), sizes)
        learnt = np.bincount(np.array(places)[learn], np.array(times)[learn], len(number)).astype(np.int64)
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([slice_number], pa.int64()),
                one(pa.array(list(number), pa.binary()).cast(pa.string())),
                one(pa.array(learnt)),
                one(part.column("id")),
                *(one(pa.array(values, pa.int32())) for values in (sizes, places, times)),
            ],
            ["slice", "words", "learnt", "ids", "sizes", "places", "times"],
        )


def _count_pieces(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    """How often each piece occurs in a task's words, as the tokenizer itself cuts them."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_proto=model.value)
    total = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        ids = vocabulary.encode(batch.column("word").to_pylist(), num_threads=1)
        count = np.repeat(batch.column("count").to_numpy(), [len(x) for x in ids])
        np.add.at(total, np.concatenate([np.array(x, np.int64) for x in ids] or [np.zeros(0, np.int64)]), count)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["piece", "count"])


def _rate(batches: Iterator[pa.RecordBatch], model: Broadcast, counts: Broadcast, ending: float) -> Iterator[pa.RecordBatch]:
    """Add each distinct word's score: its lattice, and the chance that a text goes on, or ends."""
    lattice = Lattice(model.value, counts.value)
    going_on = math.log(1 - ending)
    for batch in batches:
        scores = [
            (math.log(ending) if word == END else going_on + lattice.log_probability(word)) / math.log(10)
            for word in batch.column("word").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("word"), batch.column("count"), pa.array(scores, pa.float64())], ["word", "count", "score"]
        )


def _sum_up(batches: Iterator[pa.RecordBatch], total: int) -> Iterator[pa.RecordBatch]:
    """Each text's figures from those of its slice's words. The rows of a slice follow each other, in any order."""
    current, words, texts = None, [], None
    for batch in batches:
        slices, place = batch.column("slice").to_numpy(), batch.column("place").to_numpy()
        count, score = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("count", "score"))
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(slices)]):
            if start < end and slices[start] != current:
                if texts is not None:
                    yield _text_figures(texts, words, total)
                current, words, texts = slices[start], [], None
            held = start + np.flatnonzero(place[start:end] != _TEXTS)
            words.append((place[held], count[held], score[held]))
            if len(held) < end - start:
                texts = batch.slice(start + int(np.argmin(place[start:end])), 1)
    if texts is not None:
        yield _text_figures(texts, words, total)


def _text_figures(texts: pa.RecordBatch, words: list[tuple[np.ndarray, ...]], total: int) -> pa.RecordBatch:
    place, count, score = map(np.concatenate, zip(*words, strict=True))
    counts, scores = np.zeros(len(place), np.int64), np.zeros(len(place))
    counts[place], scores[place] = count, score
    ids, sizes, places, times = (texts.column(name).flatten() for name in ("ids", "sizes", "places", "times"))
    sizes, places, times = sizes.to_numpy(), places.to_numpy(), times.to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    add = lambda x: pa.array(np.add.reduceat(x, starts))
    return pa.RecordBatch.from_arrays(
        [
            ids,
            add(times),
            add(times * (counts > 0)[places]),
            add(times * np.log10((counts + 1) / total)[places]),
            add(times * scores[places]),
        ],
        ["id", "n_tokens", "n_known", "base_score", "score"],
    )
