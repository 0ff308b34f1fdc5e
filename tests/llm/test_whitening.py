"""Whitening against numpy's eigenvectors, on vectors made up for the test."""

import numpy as np
import pytest

from transitlens.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, vector string, n int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA)


def test_matches_numpy_and_drops_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0.5] @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    points[20:40] = points[20]
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [float("inf"), *[0.0] * 5], [None, *[1.0] * 5]]
    rows = sorted(whitening.whiten(frame(spark, points.tolist() + odd), components=4).collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in rows] == list(range(300))
    x = np.floor(64 * points).astype(int) + 1_000_000
    assert [int(r.deviation) for r in rows] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    centred = x - x.mean(axis=0)
    variance, vectors = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ vectors / np.sqrt(variance))[:, :1:-1]
    found = np.array([r.whitened for r in rows])
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found, expected * signs, atol=1e-8)
    assert np.allclose(found.T @ found / 300, np.eye(4), atol=1e-10) and rows[0].identity_error < 1e-10
    assert np.allclose(rows[0].explained, variance[:1:-1] / variance.sum(), rtol=1e-10)


def test_dimensions_without_variance_have_no_component(spark):
    rows = whitening.whiten(frame(spark, [[1.0, 5.0, 1.0], [2.0, 5.0, 2.0], [4.0, 5.0, 4.0]])).collect()
    assert [len(r.whitened) for r in rows] == [1] * 3 and rows[0].explained == pytest.approx([1.0])
    assert [r.whitened for r in whitening.whiten(frame(spark, [[1.0, 2.0]] * 3)).collect()] == [[]] * 3
    assert whitening.whiten(frame(spark, [])).count() == whitening.whiten(frame(spark, [None])).count() == 0


def test_very_large_entries_keep_exact_deviations(spark):
    points = [[3e8, 1.0], [-2e8, 2.0], [1e300, 3.0]]
    rows = sorted(whitening.whiten(frame(spark, points)).collect(), key=lambda r: r.vec_id)
    x = [[min(2 ** 40, int(64 * a)) + 1_000_000, int(64 * b) + 1_000_000] for a, b in points]
    total = [sum(column) for column in zip(*x, strict=True)]
    assert [int(r.deviation) for r in rows] == [sum((3 * v - s) ** 2 for v, s in zip(row, total, strict=True)) for row in x]


def test_one_sided_jacobi_on_a_nearly_singular_matrix():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(7, 7)))[0]
    variance = np.array([1e6, 1e3, 10, 10, 1, 1e-3, 0])
    found, components = whitening.principal_components(turn * variance @ turn.T)
    assert np.allclose(found[:6], variance[:6], rtol=1e-6)
    assert np.allclose(components @ components.T, np.eye(len(components)), atol=1e-12)
