"""Spectra against numpy's own, and whitened vectors against a plain version."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from indicast.llm import whitening


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 12), st.integers(1, 40), st.sampled_from(["plain", "repeated", "sparse", "uneven"]))
def test_rank_one_updates_follow_the_scatter(seed, d, n, kind):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, d))
    if kind == "repeated":
        rows = rows[rng.integers(0, max(1, n // 5), n)]
    if kind == "sparse":
        rows *= rng.random((n, d)) < 0.2
    if kind == "uneven":
        rows *= 10.0 ** rng.integers(-8, 5, d)
    values, basis = np.zeros(d), np.eye(d)
    for row in rows:
        values, basis = whitening.add_vector(values, basis, row)
    scatter = rows.T @ rows
    size = max(np.abs(scatter).max(), 1e-300)
    assert np.abs(basis.T @ basis - np.eye(d)).max() < 1e-11
    assert np.abs(basis * values @ basis.T - scatter).max() < 1e-11 * size
    assert np.abs(values - np.linalg.eigvalsh(scatter)).max() < 1e-11 * size


def whitened(spark, rows, parts=5, **kw):
    table = spark.createDataFrame(rows, "vec_id long, v array<float>, n string, x int").repartition(parts)
    return whitening.whiten(table, F.col("vec_id"), whitening.fixed_point(F.col("v")), **kw)


def test_whitened_vectors_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(700, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    data[200:450] = data[7]                                      # copies of one vector
    rows = [(i, v.tolist(), "n", 1) for i, v in enumerate(data)]
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0]), (905, [])]
    found = whitened(spark, rows + [(i, v, "n", 1) for i, v in odd]).collect()
    x = np.floor(data.astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    got = np.full((n, 8), np.nan)
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == int(((n * x[r["vec_id"]] - sums) ** 2).sum())
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / np.trace(centred.T @ centred / n), rel=1e-10)
        assert r["identity_error"] < 1e-10
    want = centred @ vectors / np.sqrt(values)
    sign = np.sign((got * want).sum(axis=0))
    assert len(found) == n * 8 and np.abs(got * sign - want).max() < 1e-8


def test_tables_without_variance(spark):
    assert whitened(spark, []).count() == 0
    assert whitened(spark, [(1, None, "n", 1), (2, [], "n", 1)]).count() == 0
    assert whitened(spark, [(i, [1.0, 2.0], "n", 1) for i in range(5)]).count() == 0
    few = whitened(spark, [(None, [1.0, 2.0, 0.0], "n", 1), (2, [3.0, 2.0, 0.0], "n", 1), (3, [1e30, 0.0, 0.0], "n", 1)]).collect()
    assert sorted(r["component"] for r in few) == [1, 1] and {abs(round(r["whitened"], 9)) for r in few} == {1.0}
