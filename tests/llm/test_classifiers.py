"""Toxicity and language models on held-out texts. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from nestrel.llm import language, toxicity
from nestrel.llm.batches import held_out, sample_texts

CLEAN = "the river carries boats along green fields while people walk home and talk about weather music and dinner".split()
RUDE = ("blockhead", "numskull", "nincompoop")
SAMPLES = {
    "en": "the house and the garden with their trees were what she thought of when that winter came to this town",
    "de": "das haus und der garten mit den bäumen waren nicht weit von der straße und sie dachte oft an ihren schönen sommer",
    "fr": "la maison et le jardin avec les arbres étaient près de la forêt où elle pensait souvent à cet été où ils étaient là",
}


def texts(count, rude, seed, ending=""):
    draw = random.Random(seed)
    for _ in range(count):
        words = draw.choices(CLEAN, k=draw.randint(15, 120))
        for at in range(0, len(words), 15) if rude else ():
            words[at] = draw.choice(RUDE) + ending
        yield " ".join(words)


def test_toxicity_knows_unseen_spellings(spark):
    rows = [(k, text, k % 2) for k, pair in enumerate(zip(texts(150, False, 1), texts(150, True, 2), strict=True)) for k, text in ((2 * k, pair[0]), (2 * k + 1, pair[1]))]
    docs = spark.createDataFrame([row[:2] for row in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows] + [(900, 1), (901, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    unseen = [(k, text) for k, text in enumerate([*texts(40, False, 3), *texts(40, True, 4, "zz")])]
    odd = [(100, None), (101, ""), (102, "... 123"), (103, " ".join(texts(400, False, 5)))]
    scores = spark.createDataFrame(unseen + odd, "doc_id long, text string").select(
        "doc_id", toxicity.toxicity(F.col("text"), model).alias("score")
    )
    found = {row["doc_id"]: row["score"] for row in scores.collect()}
    assert len(found) == 84 and all(0 <= score <= 1 for score in found.values())
    assert sum((found[k] >= 0.5) == (k >= 40) for k in range(80)) >= 76
    assert found[100] == found[101] and found[103] < 0.5


def test_toxicity_without_examples(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert none.select(toxicity.toxicity(F.col("text"), model)).count() == 0


def test_language_of_held_out_texts(spark):
    draw = random.Random(4)
    rows = []
    for k in range(240):
        name = list(SAMPLES)[k % 3]
        rows.append((k, " ".join(draw.choices(SAMPLES[name].split(), k=draw.randint(8, 150))), name))
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "text", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    odd = spark.createDataFrame([(902, "123 !?", "en"), (None, "", "en")], docs.schema)
    found = {row["doc_id"]: row for row in language.identify(docs.unionByName(odd), model).collect()}
    unseen = [row["doc_id"] for row in docs.where(held_out(F.col("doc_id"))).where("doc_id < 900").collect()]
    assert sum(found[k]["lang_pred"] == rows[k][2] for k in unseen) >= 0.95 * len(unseen) > 20
    assert [found[k]["lang_pred"] for k in (900, 902, None)] == ["und"] * 3
    assert all(0 <= row["score"] <= 1 for row in found.values()) and len(found) == 244


def test_language_without_letters_or_examples(spark):
    docs = spark.createDataFrame([(1, "² ½ ①", "en"), (2, "²a", "en"), (3, "some text", None)], "doc_id long, text string, lang string")
    named = lambda model: {row["doc_id"]: row["lang_pred"] for row in language.identify(docs, model).collect()}
    assert language.fit(docs.where("lang is null")) is None
    assert named(None) == {1: "und", 2: "und", 3: "und"}
    assert named(language.fit(docs)) == {1: "und", 2: "en", 3: "en"}


def test_toxicity_is_the_same_in_slices(spark, monkeypatch):
    model = toxicity.train(["vile awful words", "kind calm words"] * 20, [1, 0] * 20)
    docs = spark.createDataFrame([(k, "vile kind " * k) for k in range(30)] + [(99, None)], "doc_id long, text string").coalesce(1)
    scores = lambda: docs.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect()
    whole = scores()
    monkeypatch.setattr(toxicity, "SLICE_CHARACTERS", 50)
    assert scores() == whole


def test_copies_take_one_place_in_a_sample(spark):
    rows = [(f"text {k}",) for k in range(8) for _ in range(50)]
    docs = spark.createDataFrame(rows, "text string")
    assert sorted(sample_texts(docs, 10)) == [f"text {k}" for k in range(8)]
    assert len(set(sample_texts(docs, 5))) == 5 and not list(sample_texts(docs.limit(0), 5))
