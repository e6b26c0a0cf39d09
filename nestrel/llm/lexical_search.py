"""Ranked lexical search over an index whose documents are grouped by length.

A term counts more the rarer it is in the corpus, the more often a document holds
it, and the shorter the document. A document's length enters the score only
through a rounded normaliser, so all documents with the same one form a stratum, in which
a term's contribution depends on nothing but its frequency. The index therefore lists, for each stratum, term and
frequency, the documents concerned, and a search works out each contribution once for
the whole list.

A stratum's highest frequency of each term bounds the scores that it can hold. A
search opens the strata with the highest bounds first, until they hold enough
documents for a full result, and then only those whose bound still reaches the lowest score
of that result. The ranking is exact: no stratum that could change it stays closed.

All scores are integers. A term in ``df`` of ``N`` documents weighs ``w = floor(1000 ln((2N + 2) / (2df + 1)))``, and
adds ``w * ((10^9 tf) div (1000 tf + 20 m))`` to a document that holds it ``tf`` times, where the normaliser
``m`` is 100 for a document of average length, 50 for an empty one, and grows in proportion.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestrel.llm.batches import text_slices
from nestrel.workspace import cut_lineage

#: A stratum is cut into blocks of about so many terms and documents at most.
BLOCK_TERMS, BLOCK_DOCS = 1_000_000, 4_096
#: Queries that are searched for together, and their text; further ones follow in another search.
QUERIES, QUERY_BYTES = 1_000, 8 << 20

#: Letters and digits, and all that is not ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same for texts as UTF-8: other bytes become spaces, and A-Z lower case.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repetitions."""
    return text.translate(_TERM_BYTES).split()


def write_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Index all whole texts in a new folder ``path``.

    Each block of a stratum has one row with its documents' ``ids`` in ascending order, and for each term and frequency
    ``tf`` a row with their places in that list, ``docs``. Texts that are null or hold no term are not indexed. Rows with
    equal ids are documents of their own.
    """

    @F.pandas_udf("long")
    def count_terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: len(terms_of(value or b"")))

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text")).withColumn(
        "n", count_terms("text")
    ).where("n > 0")
    lengths = cut_lineage(rows.groupBy("n").agg(F.count("*").alias("docs")))
    count, total = lengths.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum(F.col("n") * F.col("docs")), F.lit(0))).first()
    rows = rows.withColumn("m", F.expr(f"50 + (50 * n * {count}L) div {max(total, 1)}L"))
    # T terms make at most sqrt(2T) different lengths, which bounds this broadcast.
    sizes = lengths.withColumn("m", F.expr(f"50 + (50 * n * {count}L) div {max(total, 1)}L")).groupBy("m").agg(
        F.ceil(F.greatest(F.sum(F.col("n") * F.col("docs")) / BLOCK_TERMS, F.sum("docs") / BLOCK_DOCS)).cast("int").alias("blocks")
    )
    placed = rows.join(F.broadcast(sizes), "m").select(
        "m", F.pmod(F.xxhash64("id", "text"), "blocks").cast("int").alias("block"), "id", "text"
    )
    kind = rows.schema["id"].dataType.simpleString()
    placed.repartition("m", "block").sortWithinPartitions("m", "block", "id").mapInArrow(
        _postings, f"m long, block int, ids array<{kind}>, term string, tf int, docs array<int>"
    ).write.parquet(path)


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index rows of each block; a block's documents arrive one after the other."""
    key, ids = None, []
    lists: dict[tuple[bytes, int], list[int]] = defaultdict(list)

    def block() -> pa.RecordBatch:
        rows = len(lists) + 1
        names = pa.concat_arrays(ids)
        terms = pa.array([None, *(term for term, _ in lists)], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [
                pa.array([key[0]] * rows, pa.int64()),
                pa.array([key[1]] * rows, pa.int32()),
                pa.ListArray.from_arrays(pa.array([0] + [len(names)] * rows, pa.int32()), names, mask=pa.array([False] + [True] * (rows - 1))),
                terms,
                pa.array([None, *(times for _, times in lists)], pa.int32()),
                pa.array([None, *lists.values()], pa.list_(pa.int32())),
            ],
            ["m", "block", "ids", "term", "tf", "docs"],
        )

    count = 0
    for part, texts in text_slices(batches):
        keys = zip(part.column("m").to_pylist(), part.column("block").to_pylist(), strict=True)
        for row, (here, text) in enumerate(zip(keys, texts, strict=True)):
            if here != key:
                if key is not None:
                    yield block()
                key, ids, count = here, [], 0
                lists.clear()
            for posting in Counter(terms_of(text)).items():
                lists[posting].append(count)
            ids.append(part.column("id").slice(row, 1))
            count += 1
    if key is not None:
        yield block()


def search(
    spark: SparkSession, path: str, queries: DataFrame, top: int = 50, query_id: str = "item_id", text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``top`` documents of the index at ``path`` for each query.

    Documents with equal scores are ranked by id; those with a score of 0 are left out, so a query may have fewer. A
    query's terms count once. Rows with the same ``query_id`` are one query, and those without one are left out. The result's document column is called ``doc_id``.
    """
    index = spark.read.parquet(path)
    count = index.agg(F.sum(F.size("ids"))).first()[0] if index.where("ids is not null").head(1) else 0
    found = None
    given = queries.where(F.col(query_id).isNotNull()).select(F.col(query_id).alias("query"), F.col(text).alias("text"))
    for part in _query_blocks(given):
        ranked = _search(index, count, part, given.schema["query"].dataType.simpleString(), top)
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        kinds = given.schema["query"].dataType.simpleString(), index.schema["ids"].dataType.elementType.simpleString()
        found = spark.createDataFrame([], f"query {kinds[0]}, rank int, id {kinds[1]}, score long")
    return found.withColumnsRenamed({"query": query_id, "id": doc_id})


def _query_blocks(queries: DataFrame) -> Iterator[dict[object, set[str]]]:
    """The terms of a bounded number of queries at a time."""
    block: dict[object, set[str]] = {}
    size = 0
    for query, text in queries.orderBy("query").toLocalIterator():
        if query not in block and (len(block) == QUERIES or size > QUERY_BYTES):
            yield block
            block, size = {}, 0
        block.setdefault(query, set()).update(term.decode() for term in terms_of((text or "").encode()))
        size += len(text or "")
    if block:
        yield block


def _impact(tf: str) -> Column:
    return F.expr(f"weight * ((1000000000L * {tf}) div (1000L * {tf} + 20L * m))")


def _search(index: DataFrame, count: int, queries: dict[object, set[str]], kind: str, top: int) -> DataFrame:
    spark = index.sparkSession
    names = spark.createDataFrame(list(enumerate(queries)), f"number int, query {kind}")
    readers: dict[str, list[int]] = defaultdict(list)
    for number, terms in enumerate(queries.values()):
        for term in terms:
            readers[term].append(number)
    # Broadcasts below hold the terms of a bounded block of queries.
    sought = spark.createDataFrame([(term,) for term in readers], "term string")
    postings = index.where("term is not null").join(F.broadcast(sought), "term")
    strata = cut_lineage(postings.groupBy("term", "m").agg(F.max("tf").alias("tf"), F.sum(F.size("docs")).alias("docs")))
    frequency = strata.groupBy("term").agg(F.sum("docs").alias("df")).collect()
    weights = {row["term"]: math.floor(1000 * math.log((2 * count + 2) / (2 * row["df"] + 1))) for row in frequency}
    weighted = spark.createDataFrame(list(weights.items()), "term string, weight long")
    wanted = spark.createDataFrame(
        [(number, term, weight) for term, weight in weights.items() for number in readers[term]], "number int, term string, weight long"
    )
    falling = Window.partitionBy("number").orderBy(F.desc("bound"), "m")
    bounds = cut_lineage(
        strata.join(F.broadcast(wanted), "term")
        .groupBy("number", "m").agg(F.sum(_impact("tf")).alias("bound"), F.max("docs").alias("docs"))
        .withColumn("before", F.coalesce(F.sum("docs").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    impacts = postings.join(F.broadcast(weighted), "term").select("m", "block", "term", _impact("tf").alias("impact"), "docs")
    held = spark.sparkContext.broadcast({term: np.array(numbers) for term, numbers in readers.items()})

    def visit(strata: DataFrame) -> DataFrame:
        """The best documents for each query in each block of the strata opened for it, from a score of ``least``."""
        visitors = strata.groupBy("m").agg(F.collect_list("number").alias("numbers"), F.collect_list("least").alias("least"))
        blocks = index.where("term is null").select("m", "block", "ids").join(visitors, "m")
        rows = impacts.join(visitors.select("m"), "m", "left_semi")
        scored = blocks.unionByName(rows, allowMissingColumns=True).groupBy("m", "block").applyInArrow(
            lambda table: _best(table, held.value, top),
            f"number int, id {index.schema['ids'].dataType.elementType.simpleString()}, score long",
        )
        return scored.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))).where(
            F.col("rank") <= top
        )

    first = cut_lineage(visit(bounds.where(F.col("before") < top).withColumn("least", F.lit(1).cast("long"))))
    least = first.where(F.col("rank") == top).select("number", F.col("score").alias("least"))
    rest = bounds.where(F.col("before") >= top).join(F.broadcast(least), "number", "left").fillna(1, ["least"])
    both = first.unionByName(visit(rest.where(F.col("bound") >= F.col("least")))).drop("rank")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "number").select("query", "rank", "id", "score")


def _best(table: pa.Table, readers: dict[str, np.ndarray], top: int) -> pa.Table:
    """Score a block's documents for all queries that opened its stratum, and keep the best of each."""
    head = table.filter(pc.is_valid(table.column("ids"))).slice(0, 1)
    ids = head.column("ids").combine_chunks().flatten()
    numbers = np.array(head.column("numbers")[0].as_py())
    least = np.array(head.column("least")[0].as_py())
    place = np.full(max(int(numbers.max()), max((int(x.max()) for x in readers.values()), default=0)) + 1, -1)
    place[numbers] = np.arange(len(numbers))
    scores = np.zeros((len(numbers), len(ids)), np.int64)
    postings = table.filter(pc.is_valid(table.column("term"))).combine_chunks()
    docs = postings.column("docs").combine_chunks() if postings.num_rows else pa.array([], pa.list_(pa.int32()))
    flat, ends = docs.flatten().to_numpy(), np.cumsum(docs.value_lengths().to_numpy())
    start = 0
    for term, impact, end in zip(postings.column("term").to_pylist(), postings.column("impact").to_pylist(), ends.tolist(), strict=True):
        rows = place[readers[term]]
        scores[np.ix_(rows[rows >= 0], flat[start:end])] += impact
        start = end
    owner, found = [], []
    for row, values in enumerate(scores):
        bound = max(int(least[row]), 1)
        if len(values) > top:
            bound = max(bound, int(np.partition(values, -top)[-top]))
        able = np.flatnonzero(values >= bound)
        # Documents stand in the order of their ids, so a stable sort settles ties.
        able = able[np.argsort(-values[able], kind="stable")][:top]
        owner.append(np.full(len(able), row))
        found.append(able)
    owner, found = np.concatenate(owner), np.concatenate(found)
    return pa.table({"number": pa.array(numbers[owner], pa.int32()), "id": ids.take(pa.array(found)), "score": scores[owner, found]})
