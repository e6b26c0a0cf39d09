"""The corpus operators applied to a folder of input tables.

Each function takes ``(spark, folder)``, reads ``<name>.parquet`` tables from
the folder and returns one DataFrame. Tokenizer definitions come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestrel.llm import language, lexical_search, personal_data, toxicity, whitening
from nestrel.llm.batches import held_out
from nestrel.llm.decontamination import find_leaks
from nestrel.llm.packing import pack_documents
from nestrel.llm.secrets import BASE_RULES, find_secrets, span_text
from nestrel.llm.shingle_join import link_texts
from nestrel.llm.text_likelihood import score_texts
from nestrel.llm.token_counts import count_tokens
from nestrel.llm.token_files import read_token_files, write_token_files
from nestrel.llm.vector_join import link_vectors
from nestrel.workspace import new_run_folder

#: Ids that close a document: in packed sequences, and in token files.
SEQUENCE_END_ID = 2
FILE_END_ID = 0


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the common kinds' spans, and all spans."""
    found = find_secrets(_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    common = span_text(F.filter("secrets", lambda s: s["kind"].isin(kinds)))
    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(common.cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns find, and all spans."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    by_pattern = F.filter("found", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(span_text(by_pattern).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("found")).alias("spans"),
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return link_texts(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with the same label; the first vector of each group is kept."""
    found = link_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen no held-out document."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that has seen no held-out document."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, exact, edited or paraphrased."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(_table(spark, folder, "documents"), _tokenizer(), SEQUENCE_END_ID)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(_table(spark, folder, "documents"), _tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as bit-packed token files and list what they hold for each document."""
    path = new_run_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, _tokenizer(), FILE_END_ID)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding, on a grid of 1,024 steps for each unit.

    On the grid all sums are integers, so ``deviation``, the squared distance from the mean times the squared number of
    vectors, is exact.
    """
    grid = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    rows = _table(spark, folder, "embeddings").where(whitening.usable(F.col("embedding"))).select("vec_id", grid.alias("x"))
    model = whitening.fit(rows, "x")
    if model is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    sums, shares = F.lit([int(x) for x in model.sums]), F.lit(model.explained.tolist())
    squares = F.zip_with("x", sums, lambda x, s: (model.count * x - s).cast("decimal(19,0)") * (model.count * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
    parts = rows.select(
        "vec_id", deviation.cast("long").alias("deviation"), F.posexplode(whitening.whitened(F.col("x"), model)).alias("at", "whitened")
    )
    return parts.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for the words of each benchmark item."""
    path = new_run_folder(spark, "lexical-index")
    lexical_search.write_index(_table(spark, folder, "documents"), path)
    return lexical_search.search(spark, path, _table(spark, folder, "benchmark"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document, by models that have seen no held-out document (here a seventh of all)."""
    docs = _table(spark, folder, "documents")
    left_out = held_out(F.col("doc_id"), 7)
    scored = score_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ~left_out)
    return scored.withColumn("held_out", left_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
