"""Whitening against the eigenvectors of the covariance."""

import numpy as np
from pyspark.sql import functions as F

from nestrel.llm import whitening
from nestrel.llm.queries import whitened_embeddings


def table(spark, rows):
    # An extra column whose name the module also uses.
    return spark.createDataFrame([(k, row, "x") for k, row in enumerate(rows)], "vec_id long, embedding array<double>, v string")


def test_components_and_rows(spark):
    random = np.random.default_rng(5)
    rows = random.normal(size=(400, 6)) * [1, 2, 4, 8, 16, 32] @ random.normal(size=(6, 6)) + 1e5
    bad = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("-inf")], [1.0] * 4]
    vectors = table(spark, rows.tolist() + bad).repartition(7)
    model = whitening.fit(vectors, components=3)
    values, axes = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert model.count == 400
    assert np.allclose(model.variances, values[::-1][:3], rtol=1e-7)
    assert np.allclose(np.abs(model.axes @ axes[:, ::-1][:, :3]), np.eye(3), atol=1e-6)
    assert np.allclose(model.explained, values[::-1][:3] / values.sum(), rtol=1e-6)
    assert model.identity_error < 1e-6
    found = {r["vec_id"]: r["w"] for r in vectors.select("vec_id", whitening.whitened(F.col("embedding"), model).alias("w")).collect()}
    assert np.allclose([found[k] for k in range(400)], (rows - rows.mean(0)) @ model.axes.T / model.variances**0.5, atol=1e-6)
    assert all(found[400 + k] is None for k in range(len(bad)))


def test_ill_conditioned_and_dependent_dimensions(spark):
    random = np.random.default_rng(6)
    rows = random.normal(size=(300, 4)) * [1, 1e-3, 1e-6, 1e-7]
    values = np.linalg.svd(rows - rows.mean(0))[1] ** 2 / 300
    assert np.allclose(whitening.fit(table(spark, rows.tolist())).variances, values, rtol=1e-6)
    dependent = np.concatenate([rows[:, :2], rows[:, :1] + rows[:, 1:2], np.ones((300, 1))], 1)
    model = whitening.fit(table(spark, dependent.tolist()))
    assert (model.variances > 0).tolist() == [True, True, False, False] and model.identity_error < 1e-6
    assert whitening.fit(table(spark, [None, []])) is None
    one = table(spark, [[1.0, 2.0]])
    assert one.select(whitening.whitened(F.col("embedding"), whitening.fit(one))).first()[0] == [None, None]


def test_embeddings_on_the_integer_grid(spark, scratch):
    random = np.random.default_rng(8)
    rows = random.normal(size=(60, 10)).astype("float32")
    given = [(k, row.tolist()) for k, row in enumerate(rows)] + [(60, None), (61, [float("nan")] * 10)]
    spark.createDataFrame(given, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = whitened_embeddings(spark, scratch).toPandas()
    grid = np.floor(1024 * rows.astype(float)).astype(int) + 100_000
    deviation = ((60 * grid - grid.sum(0)) ** 2).sum(1)
    assert found.groupby("vec_id").deviation.first().tolist() == deviation.tolist()
    assert found.component.value_counts().to_dict() == {k: 60 for k in range(1, 9)} and set(found.n) == {60}
    values = np.linalg.eigvalsh(np.cov(grid.T, bias=True))[::-1]
    assert np.allclose(found.groupby("component").explained.first(), values[:8] / values.sum())
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(wide.T @ wide / 60 - np.eye(8)).max() < 1e-9 and found.identity_error.max() < 1e-9
