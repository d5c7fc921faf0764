"""Whitening against exact sums and known eigenvectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ratinglab.llm.whitening import refined_eigenvectors, whiten_vectors


def residual(matrix: np.ndarray) -> tuple[float, float]:
    """How far the eigenvectors are from solving the equation and from being orthonormal."""
    values, axes = refined_eigenvectors(matrix)
    assert (np.diff(values) <= 0).all()
    return np.abs(matrix @ axes - axes * values).max() / max(np.abs(matrix).max(), 1e-300), np.abs(axes.T @ axes - np.eye(len(matrix))).max()


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 100, 40),
        np.r_[np.full(5, 7.0), np.full(5, 7.0 + 1e-9), 3, 2, 1],
        np.r_[1e6, 1 + np.arange(20) * 1e-8],
        np.ones(6),
        np.r_[5, 4, np.zeros(10)],
        np.zeros(3),
    ],
)
def test_eigenvectors_of_clustered_values(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (q * values) @ q.T
    assert max(residual((matrix + matrix.T) / 2)) < 1e-14


def test_close_eigenvalues_are_told_apart():
    # two values that agree to nine digits have axes that single precision can't find
    matrix = np.diag([2.0, 2.0 + 2e-9, 1.0])
    turn = np.linalg.qr(np.array([[1.0, 2, 3], [0, 1, 4], [5, 6, 0]]))[0]
    _, axes = refined_eigenvectors(turn @ matrix @ turn.T)
    assert np.abs(np.abs(turn.T @ axes) - np.eye(3)[:, [1, 0, 2]]).max() < 1e-6


def brute_force(rows: list, size: int) -> tuple[dict, int]:
    kept = [(k, [math.floor(float(c) * 64) + 1_000_000 for c in v]) for k, v in rows if v and len(v) == size and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({tuple(x) for _, x in kept})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    return {k: (x, sum((n * a - s) ** 2 for a, s in zip(x, sums))) for k, x in kept}, n


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 5)) * [3, 2, 1, 1, 0.5]).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [0.0] * 5, [1.0] * 4]
    rows = list(enumerate([*vectors, *odd])) + [(1_000 + i, vectors[0]) for i in range(200)]
    table = spark.createDataFrame([(k, v, "clash", 1) for k, v in rows], "vec_id int, embedding array<float>, key string, x int").repartition(5)
    got = whiten_vectors(table, components=4).collect()
    want, n = brute_force(rows, 5)
    assert n == 301 and len(got) == 4 * len(want)
    assert all(r["n"] == n and int(r["deviation"]) == want[r["vec_id"]][1] for r in got)

    fit = np.array(sorted({tuple(x) for x, _ in want.values()}), float)
    covariance = np.cov(fit.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    found = {(r["vec_id"], r["component"]): r for r in got}
    white = np.array([[found[k, c]["whitened"] for c in range(1, 5)] for k in want])
    first = {tuple(x): i for i, (x, _) in enumerate(want.values())}
    own = white[[first[tuple(x)] for x in fit.astype(int).tolist()]]
    error = np.abs(np.cov(own.T, bias=True) - np.eye(4)).max()
    assert error < 1e-10 and all(r["identity_error"] < 1e-10 for r in got)
    for c in range(4):
        assert found[0, c + 1]["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        # each column is the projection on one unit eigenvector
        axis = np.linalg.lstsq(fit - fit.mean(0), own[:, c] * math.sqrt(values[c]), rcond=None)[0]
        assert np.linalg.norm(axis) == pytest.approx(1) and np.abs(covariance @ axis - values[c] * axis).max() < 1e-6


def test_tables_without_spread_give_no_rows(spark):
    schema = "vec_id bigint, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten_vectors(spark.createDataFrame(rows, schema)).count() == 0
    # large entries and many steps still give exact deviations
    far = [(1, [1e9, -1e9]), (2, [-1e9, 5.0]), (3, [0.25, 1.0])]
    got = {r["vec_id"]: int(r["deviation"]) for r in whiten_vectors(spark.createDataFrame(far, schema), components=1).collect()}
    assert got == {k: d for k, (_, d) in brute_force(far, 2)[0].items()}
