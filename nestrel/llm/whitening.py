"""Whitening of embeddings by shifted Cholesky QR.

Whitening turns vectors so that their dimensions are uncorrelated, and scales
them to a variance of 1. The directions are those of the singular vectors of the centred
rows. Forming the covariance and taking its eigenvectors would square the condition
number; a QR factorisation avoids that, and needs nothing but sums over rows:

1. a pass adds up the rows' Gram matrix, whose Cholesky factor R makes the rows
   nearly orthogonal when they are divided by it (a triangular solve);
2. repeating that on the divided rows removes the error that the first, shifted,
   factor left; the third pass brings them to full precision;
3. the product of the factors is the R of the centred rows, and its small singular value
   decomposition gives the components and their variances.

The divided rows are never stored: each pass solves them anew from the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that add up the matrices of all others, and so matrices that reach the driver.
ADDERS = 32
_PASSES = 3


@dataclass(frozen=True)
class Whitening:
    """``axes`` has one unit vector for each component, by falling variance.

    ``sums`` are those of every dimension over the ``count`` vectors learnt from; they are exact for integers.
    ``explained`` is each component's share of the whole variance, and ``identity_error`` the largest difference
    between the whitened vectors' covariance and the identity.
    """

    count: int
    sums: list[float]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Each row's whitened components; NaN where a component has no variance."""
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return (rows - np.array(self.sums, float) / self.count) @ self.axes.T / scale


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its entries are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def fit(vectors: DataFrame, embedding: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn from all usable vectors; at most ``components`` components, and no more than there are dimensions.

    Vectors are learnt from as often as they occur. Where their lengths differ, only those of the most frequent length
    count (the greater one of two). Returns ``None`` if no vector is usable. Sums of integers must fit into 64 bits.
    """
    rows = vectors.select(F.col(embedding).alias("v")).where(usable(F.col("v")))
    sums = rows.select(F.size("v").alias("size"), F.posexplode("v").alias("at", "x")).groupBy("size", "at").agg(
        F.count("*").alias("count"), F.sum("x").alias("sum")
    )
    found = sorted(sums.collect(), key=lambda row: (row["count"], row["size"], -row["at"]), reverse=True)
    if not found:
        return None
    size, count = found[0]["size"], found[0]["count"]
    total = [row["sum"] for row in found if row["size"] == size]
    mean = np.array(total, float) / count
    rows = rows.where(F.size("v") == size)

    factors: list[np.ndarray] = []
    whole = np.eye(size)
    for _ in range(_PASSES):
        gram = _gram(rows, lambda x: _divide(x - mean, factors))
        factor = _cholesky(gram, count, shifted=not factors)
        factors.append(factor)
        whole = factor @ whole
    _, singular, axes = np.linalg.svd(whole)
    variances = singular**2 / count
    # What lies below the rounding error of the largest one is no variance.
    variances[singular <= singular[0] * size * np.finfo(float).eps] = 0
    explained = variances / max(variances.sum(), np.finfo(float).tiny)
    model = Whitening(count, total, axes[:components], variances[:components], explained[:components])
    held = model.variances > 0
    covariance = _gram(rows, lambda x: model.apply(x)[:, held]) / count
    error = float(np.abs(covariance - np.eye(held.sum())).max(initial=0))
    return Whitening(count, total, model.axes, model.variances, model.explained, error)


def whitened(vector: Column, model: Whitening) -> Column:
    """The whitened components of each vector, as ``array<double>``.

    Null for vectors that are not usable or not as long as those that the model learnt from; a component without
    variance is null.
    """

    @F.pandas_udf("array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = pd.Series([None] * len(batch), dtype=object)
            held = np.flatnonzero(batch.notna().to_numpy())
            if len(held):
                found = model.apply(np.stack(batch.iloc[held].to_numpy()).astype(float))
                for at, row in zip(held, np.where(np.isnan(found), None, found), strict=True):
                    out.iat[at] = row
            yield out

    return project(F.when(usable(vector) & (F.size(vector) == len(model.sums)), vector.cast("array<double>")))


def _cholesky(gram: np.ndarray, count: int, shifted: bool) -> np.ndarray:
    """The upper triangular factor of a Gram matrix, shifted so far that rounding can't make it indefinite."""
    size = len(gram)
    shift = 11 * (count * size + size * (size + 1)) * np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass  # dimensions that depend on others; the shift gives them a negligible length
    # For very many rows the bound exceeds what is needed, and would only slow down the convergence.
    return np.linalg.cholesky(gram + min(shift, 1e-8 * max(np.trace(gram), 1e-280)) * np.eye(size)).T


def _divide(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, by substitution."""
    for factor in factors:
        solved = np.empty_like(rows)
        for at in range(len(factor)):
            solved[:, at] = (rows[:, at] - solved[:, :at] @ factor[:at, at]) / factor[at, at]
        rows = solved
    return rows


def _gram(rows: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``yᵀy`` over all rows ``y`` that ``change`` makes of the vectors in column ``v``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("v").flatten().to_numpy(zero_copy_only=False)
                part = change(flat.reshape(batch.num_rows, -1))
                total = total + part.T @ part
        if not isinstance(total, float):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for value in batch.column("sums"):
                total = total + np.frombuffer(value.as_py())
        if not isinstance(total, float):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = rows.select(F.col("v").cast("array<double>").alias("v")).mapInArrow(multiply, "sums binary")
    total = sum(np.frombuffer(row["sums"]) for row in parts.repartition(ADDERS).mapInArrow(add, "sums binary").collect())
    size = round(np.size(total) ** 0.5)
    return np.reshape(total, (size, size))
