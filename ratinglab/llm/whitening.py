"""Whiten embeddings with eigenvectors that are solved in single precision and refined in a higher one.

The covariance comes from whole numbers that Spark sums up exactly. Its eigenvectors in single precision
are a start, from which each round of the Ogita-Aishima iteration doubles the number of right digits with a
few matrix products. Eigenvalues that lie too close together for it span a subspace, in which a small
problem of its own, shifted to their mean, tells them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.session import materialize

#: Entries become whole numbers: this many steps a unit, moved up by a constant.
STEPS, MOVED = 64, 1_000_000
COMPONENTS = 16
#: Largest entry whose steps a long holds with room to spare.
LARGEST_ENTRY = float(1 << 50)
ROUNDS = 60
WHOLE = "decimal(38,0)"


def rounded_steps(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + F.lit(MOVED).cast("bigint"))


def _products(d: np.ndarray) -> np.ndarray:
    """``d.T @ d`` for whole numbers, exactly."""
    most = int(np.abs(d).max(initial=0))
    if most**2 * max(len(d), 1) < 1 << 53:
        return (d.astype(np.float64).T @ d.astype(np.float64)).astype(np.int64)
    return d.astype(object).T @ d.astype(object)


def _sum_cells(rows: DataFrame, cells, kind: str) -> dict[int, int | float]:
    """Sums over all rows of what ``cells`` makes of a matrix of whole-number vectors: one value per cell, at most
    (dimensions + 1) squared of them. Tasks add up their own part before anything is shuffled."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                own = cells(x)
                total = own if total is None else total + own
        if total is not None:
            flat = total.ravel().tolist()
            values = pa.array([Decimal(v) for v in flat], pa.decimal128(38, 0)) if kind == WHOLE else pa.array(flat, pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(flat)), pa.int32()), values], names=["cell", "value"])

    found = rows.select("x").mapInArrow(partial, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return {r["cell"]: int(r["value"]) if kind == WHOLE else r["value"] for r in found}


def exact_covariance(fit: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, sum per dimension and covariance (divisor: number of rows) of the vectors ``x``.

    Vectors are centred on a whole number next to the mean, so that all products stay small and exact; what is
    left of the mean is taken off in whole numbers too, and each entry is rounded once.
    """
    sums = _sum_cells(fit, lambda x: np.append(x.astype(object).sum(0), len(x)), WHOLE)
    n, sums = sums[size], [sums[i] for i in range(size)]
    centre = np.array([s // n for s in sums], np.int64)
    cells = _sum_cells(fit, lambda x: _products(x - centre), WHOLE)
    rest = [s % n for s in sums]
    exact = [[float(Fraction(n * cells[i * size + j] - rest[i] * rest[j], n * n)) for j in range(size)] for i in range(size)]
    return n, sums, np.array(exact)


def _refine(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One round of the Ogita-Aishima iteration: the change of ``x``, its eigenvalues and which are too close to correct.

    The last value is the size of the largest correction.
    """
    r, s = np.eye(len(a), dtype=a.dtype) - x.T @ x, x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(r))
    off = s - np.diag(values)
    # the matrix itself is known to double precision only
    near = 2 * (np.sqrt((off**2).sum()) + np.sqrt((a**2).sum()) * (np.sqrt((r**2).sum()) + np.finfo(np.float64).eps))
    gap = values[None, :] - values[:, None]
    close = np.abs(gap) <= near
    step = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gap))
    return x @ step, values, close, float(np.abs(step).max())


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns, to double precision."""
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = (matrix / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    noise, last = np.finfo(np.float64).eps * len(a), np.inf
    for _ in range(ROUNDS):
        change, values, close, largest = _refine(a, x)
        order = np.argsort(-values)
        x, close, turned = (x + change)[:, order], close[np.ix_(order, order)], False
        ends = np.flatnonzero(np.append(~np.diag(close, 1), True)) + 1
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            # shifted to their mean, close eigenvalues are far apart for their size
            own = x[:, start:end]
            inner = own.T @ (a @ own - own * values[order][start:end].mean())
            if np.abs(inner - np.diag(np.diag(inner))).max() > noise:
                x[:, start:end] = own @ np.linalg.eigh((inner / np.abs(inner).max()).astype(np.float64))[1][:, ::-1]
                turned = True
        # each round squares the error until only rounding is left
        if not turned and largest > last / 2:
            break
        last = largest
    for _ in range(3):
        x += x @ (np.eye(len(a), dtype=a.dtype) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / (x**2).sum(0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), x[:, order].astype(np.float64)


def whiten_vectors(table: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Embeddings on their main axes, with equal spread along each.

    Entries are rounded down to whole steps of 1/STEPS and moved by MOVED. The axes are fitted on the distinct
    vectors, so that copies carry no weight. Returns one row for each row of ``table`` and component: ``key``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (squared distance from the
    mean in steps, times ``n`` squared, exact, as decimal), ``whitened``, ``explained`` (share of the variance)
    and ``identity_error`` (how far the covariance of the whitened fit vectors is from the identity, one value).

    Vectors take no part if they are null or empty, hold null, non-finite or larger entries than
    LARGEST_ENTRY, or have another length than most. Vectors of zeros and repeated rows do. Components
    without any variance are left out, so that fewer than two distinct vectors give no rows. Other columns
    are ignored.
    """
    sound = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST_ENTRY))
    rows = table.select(table[key].alias("key"), table[vector].alias("vector")).where(F.coalesce(sound, F.lit(False)) & (F.size("vector") > 0))
    most = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = f"`{key}` {table.schema[key].dataType.simpleString()}, component int, n bigint, deviation {WHOLE}, whitened double, explained double, identity_error double"
    if most is None:
        return table.sparkSession.createDataFrame([], schema)
    size = most["size"]
    rows = rows.where(F.size("vector") == size).select("key", rounded_steps(F.col("vector")).alias("x"))
    fit = materialize(rows.select("x").distinct(), "fit-vectors")
    n, sums, covariance = exact_covariance(fit, size)
    values, axes = refined_eigenvectors(covariance)
    used = int((values[:components] > values[0] * size * np.finfo(np.float64).eps).sum())
    if not used:
        return table.sparkSession.createDataFrame([], schema)
    explained = values[:used] / np.trace(covariance)
    scaled = axes[:, :used] / np.sqrt(values[:used])
    centre, rest = np.array([s // n for s in sums], np.int64), [s % n for s in sums]

    def whiten(x: np.ndarray) -> np.ndarray:
        return (x - centre - np.array(rest) / n) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        """Products of the whitened columns with each other and with ones."""
        w = np.column_stack([whiten(x), np.ones(len(x))])
        return w.T @ w

    cells = _sum_cells(fit, moments, "double")
    sum_of = np.array([cells[i] for i in range((used + 1) ** 2)]).reshape(used + 1, used + 1) / n
    error = float(np.abs(sum_of[:-1, :-1] - np.outer(sum_of[-1, :-1], sum_of[-1, :-1]) - np.eye(used)).max())

    def deviations(x: np.ndarray) -> list[Decimal]:
        """Sums of (n x - sums)^2 by way of whole numbers near zero."""
        near = x - centre
        if int(np.abs(near).max(initial=0)) ** 2 * size >= 1 << 53 or int(np.abs(near).max(initial=0)) * n * size >= 1 << 62:
            near = near.astype(object)
        squares, mixed, last = (near * near).sum(1).tolist(), (near @ np.array(rest, near.dtype)).tolist(), sum(r * r for r in rest)
        return [Decimal(n * n * a - 2 * n * b + last) for a, b in zip(squares, mixed, strict=True)]

    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            each, rows_ = np.repeat(np.arange(len(x)), used), len(x) * used
            columns = [
                batch.column("key").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
                pa.array(np.full(rows_, n)),
                pa.array(deviations(x), pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(whiten(x).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(rows_, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(project, schema)
