"""Whitening of vectors: projection on their leading principal components, each scaled to variance 1.

Every partition adds up its vectors and then its products of centred vectors; the parts are summed and
give the covariance.  Householder reflections turn it into a tridiagonal matrix, bisection on its Sturm
counts finds the leading eigenvalues, and inverse iteration their eigenvectors, kept at right angles
within clusters of near eigenvalues.  The projection goes to every task; its size is bounded by the
length of a vector.

Vectors that are null or hold a null or non-finite entry take no part.  All others must have the same
length.  Components without variance are left out, so equal vectors, a single one or none give an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 32
COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
_LARGEST = np.iinfo(np.int64).max


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal Q with ``matrix = Q T Q'``, by Householder reflections."""
    a, n = np.array(matrix, np.float64), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues of the tridiagonal matrix lie below each ``x``."""
    tiny = np.finfo(np.float64).tiny
    squares = np.r_[0.0, off**2]
    pivot, below = np.ones(len(x)), np.zeros(len(x), np.int64)
    for d, s in zip(diagonal, squares):
        pivot = d - x - s / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, largest first, each bisected until no double lies between its bounds."""
    reach = np.r_[np.abs(off), 0] + np.r_[0, np.abs(off)]
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high = np.nextafter(high + np.abs(high) * 1e-15, np.inf)
    above = len(diagonal) - np.arange(1, k + 1)  # eigenvalues smaller than the wanted one
    while True:
        middle = low + (high - low) / 2
        if not ((middle > low) & (middle < high)).any():
            return low
        right = eigenvalues_below(diagonal, off, middle) > above
        low, high = np.where(right, low, middle), np.where(right, middle, high)


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(T - shift) y = right`` by elimination with row exchange; zero pivots become ``least``."""
    n = len(diagonal)
    rows = np.zeros((n, 3))
    rows[:, 0], rows[:-1, 1] = diagonal - shift, off
    y = right.copy()
    for i in range(n - 1):
        below = np.array([off[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            y[i], y[i + 1] = y[i + 1], y[i]
        if rows[i, 0] == 0:
            rows[i, 0] = least
        factor = below[0] / rows[i, 0]
        rows[i + 1] = [below[1] - factor * rows[i, 1], below[2] - factor * rows[i, 2], 0]
        y[i + 1] -= factor * y[i]
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for i in range(n - 1, -1, -1):
        known = rows[i, 1] * y[i + 1] if i + 1 < n else 0.0
        known += rows[i, 2] * y[i + 2] if i + 2 < n else 0.0
        y[i] = (y[i] - known) / rows[i, 0]
    return y


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest eigenvalues with a variance and their unit eigenvectors, one per column."""
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(k, len(diagonal)))
    size = max(np.abs(covariance).sum(axis=1).max(initial=0), np.finfo(np.float64).tiny)
    values = values[values > len(diagonal) * np.finfo(np.float64).eps * size]
    found = np.zeros((len(diagonal), len(values)))
    rng = np.random.default_rng(0)
    for i, value in enumerate(values):
        near = [j for j in range(i) if values[j] - value < 1e-3 * size]
        # Equal eigenvalues get slightly different shifts, or they would lead to the same vector.
        shift = value - 4 * np.finfo(np.float64).eps * size * sum(values[j] == value for j in near)
        y = rng.normal(size=len(diagonal))
        for _ in range(5):
            y = _solve_shifted(diagonal, off, shift, y / np.linalg.norm(y), np.finfo(np.float64).eps * size)
            for _ in range(2):
                y -= found[:, near] @ (found[:, near].T @ y)
        found[:, i] = y / np.linalg.norm(y)
    return values, q @ found


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _added_up(rows: DataFrame, column: str, width: int, per_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``per_batch(matrix of the vectors)`` over all rows; tasks add up first, then ``PARTS`` groups of tasks."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = per_batch(_rows(batch.column(column), np.float64))
                total = own if total is None else total + own
        if total is not None:
            slot = TaskContext.get().partitionId() % PARTS
            yield pa.RecordBatch.from_pydict({"slot": [slot], "total": [total.ravel()]})

    def join(table: pa.Table) -> pa.Table:
        return pa.table({"total": [np.sum(_rows(table["total"].combine_chunks(), np.float64), axis=0)]})

    parts = rows.select(column).mapInArrow(part, "slot long, total array<double>")
    sums = parts.groupBy("slot").applyInArrow(join, "total array<double>").collect()
    return np.sum([r["total"] for r in sums], axis=0).reshape(-1, width)


def whole_entries(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows with a sound vector, its entries c as the integers floor(1024 c) + 100,000 in ``x``."""
    c = F.col(vector_col).cast("array<double>")
    sound = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return rows.filter(c.isNotNull() & (F.size(c) > 0)).filter(sound).withColumn(
        "x", F.transform(c, lambda v: F.floor(v * SCALE) + F.lit(SHIFT))
    )


def whiten(rows: DataFrame, id_col: str, vector_col: str, k: int = COMPONENTS) -> DataFrame:
    """One row per sound vector and component: the whitened value and how much the component explains.

    ``n`` is the number of sound vectors.  ``deviation`` is the sum over dimensions of (n x - S)^2 in
    exact integers, S being the sum of x over all vectors; it is null beyond 64 bits.  ``explained`` is the
    component's share of the variance.  ``identity_error`` is the largest absolute difference between the
    covariance of the whitened vectors and the identity.
    """
    spark = rows.sparkSession
    vectors = whole_entries(rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")), "vector").select("vec_id", "x")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    shape = vectors.agg(F.count("x").alias("n"), F.max(F.size("x")).alias("width"), F.min(F.size("x")).alias("least")).first()
    n, width = shape["n"], shape["width"]
    if not n:
        return spark.createDataFrame([], schema)
    if shape["least"] != width:
        raise ValueError(f"vectors of {shape['least']} and of {width} entries cannot be whitened together")
    sums = vectors.agg(*[F.sum(F.col("x")[i]) for i in range(width)]).first()
    total = np.array(sums, np.int64)
    mean = total / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _added_up(vectors, "x", width, products) / n
    values, components = leading_components((covariance + covariance.T) / 2, k)
    if not len(values):
        return spark.createDataFrame([], schema)
    projection = components / np.sqrt(values)

    def whitened_moments(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ projection
        return np.vstack([w.sum(axis=0), w.T @ w])

    moments = _added_up(vectors, "x", len(values), whitened_moments) / n
    error = float(np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column("x"), np.int64)
            far = x * float(n) - total
            fits = (far**2).sum(axis=1) < 0.99 * _LARGEST
            exact = np.where(fits[:, None], x, 0) * n - np.where(fits[:, None], total, 0)
            w = (x - mean) @ projection
            m = w.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), m))),
                    pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * m, n)),
                    pa.array(np.repeat((exact**2).sum(axis=1), m), mask=np.repeat(~fits, m)),
                    pa.array(w.ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(x) * m, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, schema)
