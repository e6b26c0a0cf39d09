"""Language identification with a convolutional network over bytes.

Each byte has a small vector; filters of several widths slide over a window of
fixed length, each keeps its strongest response, and a softmax over those names
the language. A text is cut into windows that cover all of it, the windows of
many texts are computed together, and a text's language is the one with the
highest mean log-probability. Training uses plain numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestrel.llm.batches import text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
#: Windows that are computed together.
BATCH = 512

#: Letters, and signs such as ``²`` that only look like word characters.
_WORD_SIGN = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """``filters[k]`` is a matrix of (width * vector size) by filters; ``top`` maps all filters to languages."""

    languages: list[str]
    vectors: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    top: np.ndarray
    top_bias: np.ndarray

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Log-probabilities of each window, and what training needs to know of the way there."""
        inputs = self.vectors[windows]
        rows, length, size = inputs.shape
        pooled, trace = [], []
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases, strict=True):
            slots = length - width + 1
            steps = (inputs.strides[0], inputs.strides[1], inputs.strides[2])
            seen = np.lib.stride_tricks.as_strided(inputs, (rows, slots, width * size), steps, writeable=False)
            response = seen.reshape(-1, width * size) @ filters
            response = response.reshape(rows, slots, -1)
            pooled.append(np.maximum(response.max(1) + bias, 0))
            trace.append((seen, response))
        features = np.concatenate(pooled, 1)
        logits = features @ self.top + self.top_bias
        logits -= logits.max(1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(1, keepdims=True)), [features, trace]


def text_windows(text: str) -> np.ndarray:
    """The text's bytes in rows of :data:`WINDOW`; the last row is filled up with zeros."""
    data = np.frombuffer(text.encode(), np.uint8)
    out = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), np.uint8)
    out.reshape(-1)[: len(data)] = data
    return out


def train(
    texts: list[str], languages: list[str], size: int = 8, filters: int = 16, steps: int = 400, batch: int = 64,
    rate: float = 0.01, seed: int = 7,
) -> LanguageModel:
    """Train on random windows of the texts, every language drawn equally often."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    data = [[np.frombuffer(t.encode(), np.uint8) for t, l in zip(texts, languages, strict=True) if l == n] for n in names]
    normal = lambda *shape: random.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)
    model = LanguageModel(
        names, random.normal(0, 1, (256, size)).astype(np.float32), [normal(w * size, filters) for w in WIDTHS],
        [np.zeros(filters, np.float32) for _ in WIDTHS], normal(len(WIDTHS) * filters, len(names)),
        np.zeros(len(names), np.float32),
    )
    values = [model.vectors, *model.filters, *model.biases, model.top, model.top_bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        label = random.integers(len(names), size=batch)
        windows = np.zeros((batch, WINDOW), np.uint8)
        for row, name in enumerate(label):
            text = data[name][random.integers(len(data[name]))]
            # Short pieces too, as a text's last window may hold little.
            length = int(random.integers(24, WINDOW + 1))
            start = int(random.integers(max(1, len(text) - length + 1)))
            piece = text[start : start + length]
            windows[row, : len(piece)] = piece
        chance, (features, trace) = model.forward(windows)
        slope = np.exp(chance)
        slope[np.arange(batch), label] -= 1
        slope /= batch
        back = (slope @ model.top.T) * (features > 0)
        to_vectors = np.zeros_like(model.vectors)
        to_filters, to_biases = [], []
        for k, (width, (seen, response)) in enumerate(zip(WIDTHS, trace, strict=True)):
            part = back[:, k * filters : (k + 1) * filters]
            best = response.argmax(1)
            row = np.arange(batch)[:, None]
            chosen = seen[row, best]  # rows, filters, width * size
            to_filters.append(np.einsum("rfd,rf->df", chosen, part))
            to_biases.append(part.sum(0))
            spread = (part[:, :, None] * model.filters[k].T[None]).reshape(batch, filters, width, size)
            for offset in range(width):
                np.add.at(to_vectors, windows[row, best + offset], spread[:, :, offset])
        slopes = [to_vectors, *to_filters, *to_biases, features.T @ slope, slope.sum(0)]
        scale = rate * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for value, grown, m, v in zip(values, slopes, first, second, strict=True):
            m += 0.1 * (grown - m)
            v += 0.001 * (grown**2 - v)
            value -= scale * m / (np.sqrt(v) + 1e-8)
    return model


def has_letter(text: str) -> bool:
    return any(sign[0].isalpha() for sign in _WORD_SIGN.finditer(text))


def fit(
    docs: DataFrame, text: str = "text", language: str = "lang", per_language: int = 300,
) -> LanguageModel | None:
    """Learn from at most ``per_language`` different texts of each language, drawn by a hash of their content.

    Null and empty texts and null languages are left out; without any other row there is nothing to learn, and the result
    is ``None``. All languages are drawn together: one pass finds the hashes, and one the texts.
    """
    rows = docs.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(
        F.col(language).alias("language"), F.xxhash64(text).alias("place"), F.col(text).alias("text")
    )
    key = ["language", "place"]
    order = Window.partitionBy("language").orderBy("place")
    drawn = rows.select(*key).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    # At most per_language rows for each language.
    found = rows.join(F.broadcast(drawn.select(*key)), key).dropDuplicates(key).orderBy(*key).collect()
    return train([row["text"] for row in found], [row["language"] for row in found]) if found else None


def identify(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score``: the language of each whole text, one row for each row of ``docs``.

    ``score`` is the language's share of probability. A text that is null or has no letter gets ``und`` with
    score 0, and so do all texts without a model. There is no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for part, texts in text_slices(batches):
            lettered = [at for at, value in enumerate(texts) if has_letter(value)]
            predicted, score = ["und"] * len(texts), np.zeros(len(texts))
            if lettered and network:
                cut = [text_windows(texts[at]) for at in lettered]
                windows = np.concatenate(cut)
                chance = np.concatenate(
                    [network.forward(windows[at : at + BATCH])[0] for at in range(0, len(windows), BATCH)]
                )
                count = np.array([len(x) for x in cut])
                mean = np.add.reduceat(chance.astype(float), np.cumsum(count) - count) / count[:, None]
                share = np.exp(mean - mean.max(1, keepdims=True))
                share /= share.sum(1, keepdims=True)
                for at, best, value in zip(lettered, share.argmax(1), share.max(1), strict=True):
                    predicted[at], score[at] = network.languages[best], value
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(predicted, pa.string()), pa.array(score)], ["id", "lang_pred", "score"]
            )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(name, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", doc_id)
