"""Toxicity scores from averaged subword embeddings.

A word is the average of the vectors of its character n-grams, a text the
average of its words, and a linear softmax turns that into a probability. The
vectors and the softmax are trained together in numpy on labelled texts. As
words have no vectors of their own, a misspelling or a new ending shares most of
its n-grams, and so its vector, with the words that the model has learnt from.

Averages and the softmax's argument are linear, so a trained model is one number
for each n-gram: scoring adds them up and needs no embeddings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestrel.llm.batches import release_memory

BUCKETS = 1 << 18
#: Texts with this chance of being toxic, or more, count as toxic.
TOXIC = 0.3
SHORTEST, LONGEST = 3, 6
#: Standard deviations by which an n-gram's frequency must differ between toxic and clean texts.
DEVIATIONS = 3.0
#: Characters of text that are scored together; a longer text is scored by itself.
SLICE_CHARACTERS = 1 << 18
#: Words that a task remembers; beyond them it starts afresh.
REMEMBERED = 200_000
#: Unseen words whose n-grams are looked up together.
WORDS_AT_ONCE = 8_192

#: Neutral words that every average holds besides the text's own, so that no single word decides a short text.
NEUTRAL = 40

_WORDS = re.compile(r"[^\W_]+")


def word_weights(text: str) -> dict[str, float]:
    """The share of each of the text's words, in lower case, in the average.

    A word counts with the square root of its frequency, so endless repetitions don't drown the rest.
    """
    roots = {word: times**0.5 for word, times in Counter(_WORDS.findall(text.lower())).items()}
    total = sum(roots.values()) + NEUTRAL
    return {word: root / total for word, root in roots.items()}


def word_ngrams(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed character n-grams of each word, marked at both ends, and where each word's begin."""
    if not vocabulary:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.frombuffer("".join(f"<{word}>" for word in vocabulary).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.array([len(word) + 2 for word in vocabulary], np.int64)
    owner = np.repeat(np.arange(len(vocabulary)), lengths)
    left = np.cumsum(lengths)[owner] - np.arange(len(codes))  # characters up to the word's end
    found, owners = [], []
    value = np.zeros(len(codes), np.uint64)
    for n in range(1, LONGEST + 1):
        value[: len(codes) - n + 1] = value[: len(codes) - n + 1] * np.uint64(1_000_003) + codes[n - 1 :]
        if n < SHORTEST:
            continue
        keep = np.flatnonzero(left >= n)  # every word has one at least, as its marks count
        mixed = (value[keep] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        found.append((mixed >> np.uint64(64 - 18)).astype(np.int64))
        owners.append(owner[keep])
    grams, owner = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return grams[order], np.searchsorted(owner[order], np.arange(len(vocabulary)))


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has one number for each n-gram bucket; a text's log-odds are their average plus ``bias``."""

    weights: np.ndarray
    bias: float

    def word_scores(self, vocabulary: list[str]) -> np.ndarray:
        grams, starts = word_ngrams(vocabulary)
        return np.add.reduceat(self.weights[grams], starts) / np.diff(starts, append=len(grams))


def text_shares(texts: list[str], label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How much each n-gram counts in each text: its share of a word, times the word's share of the text.

    Returns n-grams and shares of all texts, one text after the other, and where each text begins. N-grams that
    texts of either label hold equally often, as far as their numbers can tell, are left out: they could only be
    learnt by heart.
    """
    grams, shares, sizes = [], [], []
    for text in texts:
        weights = word_weights(text)
        gram, starts = word_ngrams(list(weights))
        size = np.diff(starts, append=len(gram))
        share = np.bincount(gram, np.repeat(np.array(list(weights.values())) / size, size), BUCKETS)
        kept = np.flatnonzero(share)
        grams.append(kept.astype(np.int32))
        shares.append(share[kept].astype(np.float32))
        sizes.append(len(kept))
    gram, share = np.concatenate(grams), np.concatenate(shares)
    toxic = np.repeat(label, sizes).astype(float)
    held, in_toxic = np.bincount(gram, minlength=BUCKETS), np.bincount(gram, toxic, BUCKETS)
    rate, count = held / len(texts), np.bincount(label, minlength=2)
    difference = in_toxic / count[1] - (held - in_toxic) / count[0]
    chance = np.sqrt(rate * (1 - rate) * (1 / count[0] + 1 / count[1]))
    keep = (np.abs(difference) >= DEVIATIONS * np.maximum(chance, 1e-9))[gram]
    text_of = np.repeat(np.arange(len(texts)), sizes)[keep]
    return gram[keep], share[keep], np.searchsorted(text_of, np.arange(len(texts) + 1))


def train(
    texts: list[str], toxic: list[int], prior: float = 0.5, dimensions: int = 4, steps: int = 300, batch: int = 64,
    rate: float = 0.5, floor: float = 1e-5, seed: int = 7,
) -> ToxicityModel:
    """Train n-gram vectors and softmax together by gradient descent with momentum.

    ``prior`` is the share of toxic texts among those to be scored; the sample may hold more or less.
    """
    label = np.array(toxic, np.int64)
    share_of = (label.sum() + 0.5) / (len(label) + 1)
    shift = np.log(prior / (1 - prior)) - np.log(share_of / (1 - share_of))
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share_of / (1 - share_of)) + shift))
    random = np.random.default_rng(seed)
    gram, share, bounds = text_shares(texts, label)
    # N-grams that were never seen keep a vector of zeros and so don't count.
    vectors = np.zeros((BUCKETS, dimensions), np.float32)
    softmax, bias = random.normal(0, 1, (dimensions, 2)).astype(np.float32), np.zeros(2, np.float32)
    values = (vectors, softmax, bias)
    pace, spread, step = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values], 0
    epochs = max(1, round(steps * batch / len(texts)))
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            where = np.concatenate([np.arange(bounds[text], bounds[text + 1]) for text in chosen])
            count = bounds[chosen + 1] - bounds[chosen]
            owner = np.repeat(np.arange(len(chosen)), count)
            used, weight = gram[where], share[where]
            parts = vectors[used] * weight[:, None]
            bag = np.stack([np.bincount(owner, parts[:, k], len(chosen)) for k in range(dimensions)], 1)
            logits = bag @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            slope = odds / odds.sum(1, keepdims=True)
            slope[np.arange(len(chosen)), label[chosen]] -= 1
            slope /= len(chosen)
            back = slope @ softmax.T
            moved = np.stack([np.bincount(used, back[owner, k] * weight, BUCKETS) for k in range(dimensions)], 1)
            step += 1
            scale = rate * (1 - epoch / epochs) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for value, push, mean, square in zip(values, (moved, bag.T @ slope, slope.sum(0)), pace, spread, strict=True):
                mean += 0.1 * (push - mean)
                square += 0.01 * (push**2 - square)
                value -= scale * mean / (np.sqrt(square) + floor)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0] + shift))


def fit(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
    toxic_texts: int = 1_200, clean_texts: int = 2_400, sample_bytes: int = 12_000_000,
) -> ToxicityModel:
    """Learn from labelled documents: at most so many toxic and clean ones, and about ``sample_bytes`` of text.

    Documents are taken in the order of a hash of their ids, so the same tables give the same sample; each is used
    whole. The share of toxic documents comes from all labels. Labels other than 0 and 1, and null texts, are left out.
    """
    marked = labels.where(F.col(toxic).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(toxic).alias("label"))
    total, found = marked.agg(F.count("*"), F.sum("label")).first()
    held = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    texts, toxics = [], []
    for value, most in ((1, toxic_texts), (0, clean_texts)):
        # Twice as many labels, as some may have no text; their number bounds the broadcast.
        chosen = marked.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(2 * most).select("id").distinct()
        size = 0
        for row in held.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "text").limit(most).toLocalIterator():
            if size < sample_bytes / 2:
                texts.append(row["text"])
                toxics.append(value)
                size += len(row["text"])
    return train(texts, toxics, ((found or 0) + 0.5) / (total + 1))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that each whole text is toxic.

    Null and empty texts, and texts without words, get the score of a text of neutral words.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for batch in batches:
            release_memory()
            chances = []
            for texts in _slices(batch):
                found = [word_weights(text) for text in texts]
                if len(known) > REMEMBERED:
                    known.clear()
                new = list(set(chain.from_iterable(found)).difference(known))
                for at in range(0, len(new), WORDS_AT_ONCE):
                    words = new[at : at + WORDS_AT_ONCE]
                    known.update(zip(words, shared.value.word_scores(words).tolist(), strict=True))
                odds = [sum(known[word] * share for word, share in inside.items()) for inside in found]
                chances.append(1 / (1 + np.exp(-np.clip(shared.value.bias + np.array(odds), -50, 50))))
            yield pd.Series(np.concatenate(chances) if chances else [], dtype=float)

    return rate(text)


def _slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in order, a bounded number of characters at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= SLICE_CHARACTERS:
            yield held
            held, size = [], 0
    if held:
        yield held
