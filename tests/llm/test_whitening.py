"""Whitening against numpy's eigenvectors of the covariance matrix."""

import os

import numpy as np
import pytest

from debtscope.llm import whitening
from tests.conftest import data_dir


def expected(rows: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    apart = rows - rows.mean(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / len(rows))
    order = np.argsort(-values)[:components]
    return apart @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_components_are_the_eigenvectors(spark):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(500, 6)) @ np.diag([100.0, 30, 10, 1, 0.01, 0.0001]) + 1000
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, v array<double>").repartition(5)
    found = whitening.fit(table, "v", 5)
    out = {r.id: r.whitened for r in whitening.whiten(table, found, "v").collect()}
    wanted, explained = expected(rows, 5)
    got = np.array([out[i] for i in range(len(rows))])
    assert np.abs(np.abs((got * wanted).mean(axis=0)) - 1).max() < 1e-6
    assert found.explained == pytest.approx(explained, rel=1e-6)
    assert whitening.identity_error(table, found, "v") < 1e-6


def test_directions_without_variance_are_left_out(spark):
    draw = np.random.default_rng(5)
    base = draw.integers(-50, 50, size=(40, 2))
    rows = np.column_stack([base, base.sum(axis=1), np.full(40, 7)])  # the third depends on two others, the last is constant
    table = spark.createDataFrame([(r.tolist(),) for r in rows], "v array<long>")
    found = whitening.fit(table, "v")
    assert found.directions.shape == (4, 2)
    assert found.explained.sum() == pytest.approx(1)
    assert whitening.identity_error(table, found, "v") < 1e-9


def test_odd_rows(spark):
    rows = [
        (1, [1, 2], 0.5), (1, [1, 2], 0.5), (2, [4, 1], 0.5), (3, [0, 9], None), (4, None, 0.5), (5, [], 0.5), (6, [1, None], 0.5), (7, [3], 0.5),
    ]
    table = spark.createDataFrame(rows, "id long, v array<int>, whitened double")
    found = whitening.fit(table, "v")
    out = whitening.whiten(table, found, "v")
    assert out.columns == ["id", "v", "whitened", "deviation"]
    assert sorted(r.id for r in out.collect()) == [1, 1, 2, 3]
    assert {r.id: r.deviation for r in out.collect()} == {1: (4 - 6) ** 2 + (8 - 14) ** 2, 2: (4 * 4 - 6) ** 2 + (4 - 14) ** 2, 3: 6**2 + (36 - 14) ** 2}
    same = spark.createDataFrame([([2.0, 3.0],)] * 3 + [([float("nan"), 1.0],)], "v array<double>")
    assert whitening.fit(same, "v").directions.shape == (2, 0)
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same, "v"), "v").collect()] == [[]] * 3
    empty = table.limit(0)
    assert whitening.whiten(empty, whitening.fit(empty, "v"), "v").count() == 0


def test_embeddings(spark):
    folder = data_dir("sf0.001")
    source = {r.vec_id: r.embedding for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()}
    ids = sorted(source)
    fixed = np.floor(np.array([source[i] for i in ids], float) * 1024).astype(np.int64) + 100_000
    wanted, explained = expected(fixed.astype(float), 8)
    out = whitening.whitened_embeddings(spark, folder).toPandas().sort_values(["component", "vec_id"])
    assert len(out) == 8 * len(ids)
    got = out["whitened"].to_numpy().reshape(8, len(ids)).T
    sign = np.sign((got * wanted).sum(axis=0))
    assert np.abs(got - wanted * sign).max() < 1e-6
    assert out["explained"].to_numpy().reshape(8, -1)[:, 0] == pytest.approx(explained)
    apart = fixed * len(ids) - fixed.sum(axis=0)
    assert out["deviation"].tolist()[: len(ids)] == (apart**2).sum(axis=1).tolist()
    assert out["identity_error"].max() < 1e-8
