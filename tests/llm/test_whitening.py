"""Whitened components against a dense decomposition of the covariance."""

import math

import numpy as np
import pytest

from aerofeat.llm.whitening import component_rows, fit_whitening

SCHEMA = "vec_id long, embedding array<double>, n int, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "earlier") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def dense(vectors):
    """All whole vectors, the number and sums of distinct ones, eigenvalues and vectors of their covariance."""
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    return x, n, sums, values[::-1], turned[:, ::-1]


def test_components_equal_those_of_the_covariance(spark):
    draw = np.random.default_rng(2)
    usable = draw.normal(size=(200, 12)) * np.linspace(3, 0.2, 12)
    usable = [*usable.tolist(), *usable[:40].tolist()]  # repeated vectors count once in the fit
    odd = [None, [], [None] * 12, [math.nan] * 12, [1.0] * 11 + [math.inf], [1.0] * 5, [1e300] * 12]
    rows = component_rows(table(spark, usable + odd)).collect()
    x, n, sums, values, turned = dense(usable)
    assert len(rows) == 4 * len(usable)
    for component in range(1, 5):
        own = sorted((r for r in rows if r.component == component), key=lambda r: r.vec_id)
        assert [r.vec_id for r in own] == list(range(len(usable)))
        expected = (x - sums / n) @ turned[:, component - 1] / np.sqrt(values[component - 1])
        got = np.array([r.whitened for r in own])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-10
        assert [r.deviation for r in own] == ((n * x - sums) ** 2).sum(1).tolist()
        assert all(r.n == n and r.identity_error < 1e-10 for r in own)
        assert own[0].explained == pytest.approx(values[component - 1] / values.sum(), rel=1e-12)


def test_equal_variances_are_all_found(spark):
    """Four directions with the same variance, and a fifth with less."""
    axes = np.eye(5) * [2, 2, 2, 2, 1]
    model = fit_whitening(table(spark, [*axes.tolist(), *(-axes).tolist()]).selectExpr("cast(embedding as array<long>) as x"))
    assert model.variances == pytest.approx([0.8] * 4)
    assert model.identity_error < 1e-12 and np.abs(model.components[4]).max() < 1e-12


def test_few_dimensions_and_no_variance(spark):
    line = component_rows(table(spark, [[float(i), 2.0 * i, 1.0] for i in range(6)])).collect()
    assert {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)
    assert component_rows(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert component_rows(table(spark, [[1.0, 2.0]]).limit(0)).count() == 0
    assert component_rows(table(spark, [None, []])).count() == 0


def test_a_deviation_beyond_63_bits_is_null(spark):
    rows = component_rows(table(spark, [[0.0, 1.0], [1e9, 1.0], [0.0, 2.0]])).collect()
    assert all(r.deviation is None for r in rows) and rows
