"""Near-duplicate embeddings, found with spherical-cap filters.

A filter is a direction on the unit sphere, and a vector passes it if it lies in
the cap around that direction. Similar vectors pass many of the same filters, so
only vectors that share one are compared. For many directions at little cost,
they form a product code: each of a few blocks of dimensions has its own random
codewords, and every combination of codewords is a direction. The inner
product with a direction is the sum of the blocks' products, so the caps that hold
a vector are listed by joining two halves, without trying all combinations.

Every link found is verified by cosine. A pair that shares several filters is
counted at the first one only. A filter that very many vectors pass is cut into
blocks, and every two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestrel.operators.graph import connected_components
from nestrel.workspace import new_run_folder

#: Vectors of one filter that are compared at once.
BLOCK_ROWS = 1_024
#: Vectors of several small filters that are compared at once.
PART_ROWS = 128
_BLOCKS = 4


@dataclass(frozen=True)
class CapFilters:
    """Codewords of each block of dimensions: an array of (blocks, codewords, dimensions of a block).

    A cap reaches from its direction down to an inner product of ``threshold``, or for a vector in a sparse region to
    where ``least`` caps hold it. ``turn`` gives every block a share of all dimensions.
    """

    codewords: np.ndarray
    turn: np.ndarray
    threshold: float
    least: int

    @classmethod
    def random(
        cls, dimensions: int, vectors: int, least_cosine: float = 0.93, recall: float = 0.98, seed: int = 7
    ) -> CapFilters:
        """Filters for about so many vectors, wide enough that a pair at ``least_cosine`` shares one at a rate of ``recall``.

        The more filters there are, the narrower are caps that hold a given number of vectors, and the fewer of them
        a pair shares. The width is therefore found by trying random pairs.
        """
        random = np.random.default_rng(seed)
        width = max(4, -(-dimensions // _BLOCKS))
        count = max(12, round(vectors**0.25))
        turn = np.linalg.qr(random.normal(size=(_BLOCKS * width, dimensions)))[0].T
        words = random.normal(size=(_BLOCKS, count, width))
        words /= np.linalg.norm(words, axis=2, keepdims=True)
        one, other = random_pairs(random, 1_000, dimensions, least_cosine)
        caps = 24
        while True:
            rare = NormalDist().inv_cdf(1 - caps / count**_BLOCKS)
            filters = cls(words, turn, rare / width**0.5, caps // 2)
            if filters.shared(one, other) >= recall:
                return filters
            caps = caps * 5 // 4

    def shared(self, one: np.ndarray, other: np.ndarray) -> float:
        """The share of pairs of unit vectors that at least one cap holds both of."""
        pairs = zip(self.decode(one), self.decode(other), strict=True)
        return float(np.mean([len(np.intersect1d(a, b, assume_unique=True)) > 0 for a, b in pairs]))

    def decode(self, unit: np.ndarray) -> list[np.ndarray]:
        """For each unit vector, the sorted numbers of all filters whose caps hold it."""
        blocks, count, width = self.codewords.shape
        near = np.einsum("nbw,bcw->nbc", (unit @ self.turn).reshape(len(unit), blocks, width), self.codewords)
        first = (near[:, 0, :, None] + near[:, 1, None, :]).reshape(len(unit), -1)
        second = (near[:, 2, :, None] + near[:, 3, None, :]).reshape(len(unit), -1)
        order = np.argsort(-second, 1)
        found = []
        for one, other, place in zip(first, second, order, strict=True):
            falling = -other[place]
            # The best sums lie among the best of either half, which gives the bound for the least number of caps.
            some = min(self.least, len(one))
            top = np.sort((np.partition(one, -some)[-some:, None] - falling[None, :some]).ravel())
            bound = min(self.threshold, top[-self.least])
            reach = np.searchsorted(falling, one - bound, "right")
            left = np.repeat(np.arange(len(one)), reach)
            right = np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach)
            found.append(np.sort(left * count * count + place[right]))
        return found


def random_pairs(
    random: np.random.Generator, count: int, dimensions: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in random directions, and for each another one at ``cosine``; on a line, the same one."""
    one, other = random.normal(size=(2, count, dimensions))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    if dimensions == 1:
        return one, one
    other -= one * (one * other).sum(1, keepdims=True)
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return one, cosine * one + (1 - cosine**2) ** 0.5 * other


def _unit(rows: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    vectors = np.array(pc.list_flatten(rows)).reshape(len(rows), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def link_vectors(
    vectors: DataFrame, least_cosine: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``vec_id, n_links, component_id``: one row for each row of ``vectors``.

    Two rows are linked if they have the same label and a cosine of ``least_cosine`` or more. ``component_id`` is the
    smallest id that a row reaches over links. Rows without a label, and those whose embedding is null, empty or zero,
    or holds a null or a value that is not finite, are linked with nothing. Rows with equal ids count as rows of
    their own. Embeddings of different lengths are never compared.
    """
    spark = vectors.sparkSession
    values = F.col("embedding")
    sound = (
        F.col("label").isNotNull()
        & (F.size(values) > 0)
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(values, lambda x: x != 0)
    )
    given = vectors.select(
        F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"), F.col(label).alias("label")
    )
    # Written once, so that a row keeps its number when a task is repeated.
    store = new_run_folder(spark, "vectors")
    given.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", F.when(sound, values).alias("embedding"), "label"
    ).write.parquet(store)
    stored = spark.read.parquet(store)
    usable = stored.where(values.isNotNull()).select(
        "row", F.xxhash64(F.col("label").cast("string"), F.size(values)).alias("label"), "embedding"
    )
    sizes = usable.groupBy(F.size(values).alias("size")).count().collect()
    filters = spark.sparkContext.broadcast({r["size"]: CapFilters.random(r["size"], r["count"], least_cosine) for r in sizes})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.array(pc.list_value_length(batch.column("embedding")))
            for size in np.unique(length):
                rows = batch.take(pa.array(np.flatnonzero(length == size)))
                for at in range(0, rows.num_rows, 1_024):
                    part = rows.slice(at, 1_024)
                    caps = filters.value[size].decode(_unit(part.column("embedding")))
                    columns = [*part.columns, pa.array(caps, pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "caps"])

    # Written once, as the caps are read twice: to count their vectors, and to bring these together.
    held = new_run_folder(spark, "vector-caps")
    usable.mapInArrow(decode, "row long, label long, embedding array<double>, caps array<long>").write.parquet(held)
    passed = spark.read.parquet(held)
    sharing = passed.select("label", F.explode("caps").alias("cap")).groupBy("label", "cap").count()
    crowded = new_run_folder(spark, "crowded-caps")
    sharing.where(F.col("count") > BLOCK_ROWS).select(
        "label", "cap", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")
    ).write.parquet(crowded)
    # Few caps are crowded. Read from a table, their number is known when the join is planned, and vectors are shuffled
    # for it only where there are too many to broadcast.
    members = (
        passed.select("label", "row", "embedding", "caps", F.posexplode("caps").alias("place", "cap"))
        .select("label", "cap", "row", F.slice("caps", F.lit(1), F.col("place")).alias("earlier"), "embedding")
        .join(spark.read.parquet(crowded), ["label", "cap"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    )
    # A row goes to every pair of blocks that its own block is part of.
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "cap", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "row", "earlier",
        "embedding",
    )
    pair = ["label", "cap", "a", "b"]
    compared = dealt.repartition(*pair).sortWithinPartitions(*pair).mapInArrow(
        lambda batches: _compare(batches, least_cosine), "row long, links long, root long"
    )
    kept = new_run_folder(spark, "vector-links")
    compared.write.parquet(kept)
    links = spark.read.parquet(kept)
    edges = links.where(F.col("row") != F.col("root")).select(F.col("row").alias("src"), F.col("root").alias("dst"))
    counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = connected_components(counts.select(F.col("row").alias("id")), edges).withColumnRenamed("id", "row")
    linked = stored.select("row", "vec_id").join(counts.join(groups, "row"), "row", "left")
    smallest = linked.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return linked.join(smallest, "component", "left").select(
        F.col("vec_id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _compare(batches: Iterator[pa.RecordBatch], least_cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each pair of blocks; equal keys arrive one after the other."""
    held = None
    for batch in batches_and_end(batches):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
        if held is None or not held.num_rows:
            continue
        keys = np.stack([held.column(name).to_numpy() for name in ("label", "cap", "a", "b")], 1)
        first = np.append(True, (keys[1:] != keys[:-1]).any(1))
        group = np.cumsum(first) - 1
        # The last pair of blocks may go on in the next batch.
        end = len(group) if batch is None else np.flatnonzero(first)[-1]
        met = np.flatnonzero(np.bincount(group)[group[:end]] > 1)
        rows, group, held = held.take(pa.array(met)), group[met], held.slice(end)
        out = [_links(rows.slice(a, b - a), group[a:b], least_cosine) for a, b in _parts(rows, group)]
        if out:
            yield pa.RecordBatch.from_pandas(pd.concat(out), preserve_index=False)


def batches_and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _parts(rows: pa.Table, group: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where to cut ``rows`` between groups: most are small, so those up to ``PART_ROWS`` rows are compared at once.

    A larger group is a part of its own, and all vectors of a part have the same length.
    """
    if not len(group):
        return
    length = np.array(pc.list_value_length(rows.column("embedding")))
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    begin = 0
    for start, end in zip(starts, np.append(starts[1:], len(group)), strict=True):
        if start > begin and (end - begin > PART_ROWS or length[start] != length[begin]):
            yield begin, start
            begin = start
    yield begin, len(group)


def _links(rows: pa.Table, group: np.ndarray, least_cosine: float) -> pd.DataFrame:
    """How many links each row has in its group, and the smallest row that it is connected with there."""
    own, number = rows.column("own").to_numpy(), rows.column("row").to_numpy()
    across = rows.column("a").to_numpy() != rows.column("b").to_numpy()
    unit = _unit(rows.column("embedding"))
    near = unit @ unit.T >= least_cosine
    near &= group[:, None] == group[None, :]
    np.fill_diagonal(near, False)
    if across.any():
        near &= ~across[:, None] | (own[:, None] != own[None, :])
    some = np.flatnonzero(near.any(1))
    if len(some):
        near[np.ix_(some, some)] &= ~_share_any(rows.column("earlier").take(pa.array(some)))
    one, other = np.nonzero(np.triu(near))
    links = np.bincount(one, minlength=len(own)) + np.bincount(other, minlength=len(own))
    root = number.copy()
    while len(one):
        lower = np.minimum(root[one], root[other])
        changed = root.copy()
        np.minimum.at(changed, one, lower)
        np.minimum.at(changed, other, lower)
        if (changed == root).all():
            break
        root = changed
    kept = links > 0
    return pd.DataFrame({"row": number[kept], "links": links[kept], "root": root[kept]})


def _share_any(caps: pa.ChunkedArray) -> np.ndarray:
    """For every two lists of caps, whether they have one in common."""
    owner = np.repeat(np.arange(len(caps)), np.array(pc.list_value_length(caps)))
    column = np.unique(np.array(pc.list_flatten(caps)), return_inverse=True)[1]
    common = np.zeros((len(caps), len(caps)), bool)
    for at in range(0, column.max(initial=-1) + 1, 4_096):
        here = (column >= at) & (column < at + 4_096)
        holds = np.zeros((len(caps), min(4_096, column.max() + 1 - at)), np.float32)
        holds[owner[here], column[here] - at] = 1
        common |= holds @ holds.T > 0
    return common
