"""Whitening and exact search against plain numpy, on made-up vectors with odd ones among them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from towerline.llm import metric_search, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, x string, tree int"
ODD = [None, [], [1.0, None] * 4, [math.nan] * 8, [math.inf] + [0.0] * 7, [-math.inf] + [0.0] * 7, [1.0, 2.0]]


def _vectors(count, width=8):
    rng = np.random.default_rng(7)
    made = rng.normal(size=(count, width)) * np.linspace(1, 3, width) + 0.5
    made = np.concatenate([made, made[:count // 4], np.tile(made[5], (count // 3, 1)), np.zeros((2, width))])
    return made.astype(np.float32)


def _frame(spark, vectors):
    rows = [(i, v, 1, "clash", 2) for i, v in enumerate(ODD + [v.tolist() for v in vectors])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _whole(vectors, scale):
    return np.floor(vectors.astype(float) * scale).astype(np.int64)


@pytest.fixture(scope="module")
def made():
    return _vectors(300)


def test_components_of_a_covariance():
    rng = np.random.default_rng(3)
    for width, rank in ((1, 1), (5, 5), (12, 7), (31, 31)):
        part = rng.normal(size=(width, rank)) * np.logspace(0, -2, rank)
        covariance = part @ part.T
        values, units = whitening.principal_components(covariance, width)
        expected, directions = np.linalg.eigh(covariance)
        assert len(values) == rank
        np.testing.assert_allclose(values[:4], expected[::-1][:len(values[:4])], rtol=1e-9)
        np.testing.assert_allclose(np.abs((units * directions[:, ::-1][:, :rank]).sum(axis=0))[:4], 1, rtol=1e-9)


def test_whitening_equals_numpy(spark, made):
    rows = whitening.whiten(_frame(spark, made)).collect()
    x = _whole(made, 256)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    assert sorted((r.vec_id, r.component) for r in rows) == [
        (i + len(ODD), c) for i in range(len(x)) for c in range(1, 5)]
    signs = {}
    for r in rows:
        at, c = r.vec_id - len(ODD), r.component
        assert r.n == n and r.deviation == int(((n * x[at] - sums) ** 2).sum())
        expected = (x[at] - sums / n) @ directions[:, -c] / math.sqrt(values[-c])
        sign = signs.setdefault(c, math.copysign(1, expected * r.whitened)) if abs(expected) > 1e-6 else 1
        assert r.whitened == pytest.approx(sign * expected, abs=1e-9)
        assert r.explained == pytest.approx(values[-c] / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9


def test_whitening_without_spread(spark):
    assert whitening.whiten(_frame(spark, np.ones((5, 8)))).count() == 0
    assert whitening.whiten(_frame(spark, np.ones((0, 8))).where("vec_id < 6")).count() == 0
    assert whitening.whiten(_frame(spark, np.ones((0, 8))).where("vec_id < 0")).count() == 0
    line = whitening.whiten(_frame(spark, np.outer(np.arange(4), np.ones(8)))).collect()
    assert {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)


def test_squares_beyond_a_long():
    assert whitening._squared_lengths(np.array([[1 << 32, 1], [3, 4]])) == [None, 25]
    assert whitening._squared_lengths(np.array([[1 << 31, 0]])) == [1 << 62]


@pytest.mark.parametrize("scale, page_rows", [(64, 512), (2, 512), (64, 20), (2, 20), (10_000_000, 20)])
def test_search_equals_comparing_everything(spark, made, monkeypatch, scale, page_rows):
    monkeypatch.setattr(metric_search, "PAGE_ROWS", page_rows)
    monkeypatch.setattr(metric_search, "PAGE_CHILDREN", 4)
    monkeypatch.setattr(metric_search, "MIN_TREE_ROWS", 100)
    x = _whole(made, scale)
    if page_rows == 20:  # The tree by itself, as workers do not see the smaller pages.
        tree = metric_search.MetricTree(np.arange(len(x)), x.astype(np.int64 if scale > 64 else np.float32), 21)
        for query in x[::7]:
            order = sorted((-int(score), i) for i, score in enumerate((x @ query).tolist()))
            assert tree.search(query.astype(np.int64 if scale > 64 else np.float32)) == order[:21]
        return
    vectors = _frame(spark, made)
    found = {}
    for r in metric_search.best_matches(vectors, vectors.where("vec_id % 20 = 0"), scale=scale).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    asked = [i for i in range(len(x)) if (i + len(ODD)) % 20 == 0]
    assert sorted(found) == [i + len(ODD) for i in asked]
    for i in asked:
        order = sorted((-int(score), j) for j, score in enumerate((x @ x[i]).tolist()) if j != i)[:20]
        assert found[i + len(ODD)] == [(rank, j + len(ODD), -s) for rank, (s, j) in enumerate(order, 1)]


def test_search_in_few_rows(spark, made):
    vectors = _frame(spark, made[:3])
    assert metric_search.best_matches(vectors, vectors).groupBy("query_id").count().select("count").distinct().collect() == [(2,)]
    twice = vectors.unionByName(vectors).unionByName(vectors.withColumn("vec_id", F.lit(None).cast("bigint")))
    assert metric_search.best_matches(twice, twice).count() == 6
    assert metric_search.best_matches(vectors.where("vec_id < 0"), vectors).count() == 0
    assert metric_search.best_matches(vectors, vectors.where("vec_id < 0")).count() == 0
