"""Whitening against numpy's covariance and exact sums. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meadow.llm import whitening

VECTORS = "vec_id long, embedding array<float>, x string, whitened string"


@pytest.mark.parametrize("top", [1, 500, 1 << 40, (1 << 63) - 1])
def test_scatter_is_exact(top):
    x = np.random.default_rng(1).integers(-top, top, (300, 5), endpoint=True)
    whole = x.astype(object)
    sums, products = whitening.scatter(x)
    assert sums.tolist() == whole.sum(axis=0).tolist()
    assert products.tolist() == (whole.T @ whole).tolist()


def test_whitened_vectors_have_unit_covariance(spark):
    chooser = np.random.default_rng(2)
    values = (chooser.normal(size=(400, 6)) @ chooser.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "own column", "own column") for i, v in enumerate(values)]
    odd = [None, [], [None] + [0.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, values[0].tolist(), None, None)]
    grid = whitening.on_grid(spark.createDataFrame(rows, VECTORS))
    assert grid.count() == 401
    distinct = grid.select("x").distinct()
    assert whitening.common_length(distinct) == 6
    learned = whitening.learn_whitening(distinct)
    x = np.unique(np.floor(256 * values.astype(np.float64)).astype(np.int64), axis=0)
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert learned.n == len(x) and learned.sums == x.sum(axis=0).tolist()
    np.testing.assert_allclose(learned.explained, variances[:4] / variances.sum(), rtol=1e-9)
    assert whitening.identity_error(distinct, learned) < 1e-9
    for row in grid.select("x", learned.transform(F.col("x")).alias("found")).collect():
        own = np.array(row.x)
        assert row.found.deviation == int(((len(x) * own - x.sum(axis=0)) ** 2).sum())
        turned = (own - x.mean(axis=0)) @ learned.components / np.sqrt(learned.variances)
        np.testing.assert_allclose(row.found.whitened, turned, atol=1e-9)


def test_tables_without_variance(spark):
    assert whitening.learn_whitening(whitening.on_grid(spark.createDataFrame([], VECTORS))) is None
    same = whitening.on_grid(spark.createDataFrame([(1, [1.0, 2.0], None, None), (2, [1.0, 2.0], None, None)], VECTORS))
    learned = whitening.learn_whitening(same)
    assert len(learned.variances) == 0 and whitening.identity_error(same, learned) == 0.0
    assert [r[0].whitened for r in same.select(learned.transform(F.col("x"))).collect()] == [[], []]
