"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

One pass over the distinct vectors gives their number and sums, a second one their centred
scatter; both are added up inside Spark, so the driver gets numbers by dimension only. A
pivoted Cholesky factor of the covariance is then turned by one-sided Jacobi rotations until
its columns are orthogonal: their squared lengths are the eigenvalues, their directions the
components. The covariance itself is never squared, which keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icecap.llm.common import staged


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Columns L with L @ L.T = matrix; triangular when rows are taken in pivot order.

    Each step takes the largest diagonal entry left, and stops where only rounding is left,
    so a matrix of rank r gives r columns.
    """
    rest = np.array(matrix, dtype=float)
    least = len(rest) * np.finfo(float).eps * max(rest.diagonal(), default=0.0)
    columns = []
    while len(columns) < len(rest):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(rest)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with pairs of columns rotated until every two are orthogonal.

    A sweep pairs each column with every other one; disjoint pairs turn together.
    """
    turned = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    width = turned.shape[1]
    close = max(len(factor), 1) * np.finfo(float).eps
    order = np.arange(width)
    for _ in range(sweeps):
        settled = True
        for _ in range(width - 1):
            left, right = order[:width // 2], order[width // 2:][::-1]
            p, q = turned[:, left], turned[:, right]
            pp, qq, pq = (p * p).sum(axis=0), (q * q).sum(axis=0), (p * q).sum(axis=0)
            skewed = np.abs(pq) > close * np.sqrt(pp * qq)
            if skewed.any():
                settled = False
                ratio = (qq - pp) / np.where(skewed, 2 * pq, 1.0)
                tangent = np.where(ratio >= 0, 1.0, -1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
                tangent = np.where(skewed, tangent, 0.0)
                cosine = 1 / np.hypot(1.0, tangent)
                turned[:, left] = cosine * (p - tangent * q)
                turned[:, right] = cosine * (tangent * p + q)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if settled:
            break
    return turned


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above rounding, falling, and their unit eigenvectors as columns."""
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    lengths = np.sqrt((turned * turned).sum(axis=0))
    order = [i for i in np.argsort(-lengths, kind="stable") if lengths[i] > 0]
    return lengths[order] ** 2, turned[:, order] / lengths[order]


@dataclass
class Whitening:
    """Count and sums of the fit list with its strongest components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def offsets(self, steps: np.ndarray) -> np.ndarray:
        """n * x - S for every vector, exact."""
        return self.n * steps - self.sums

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return self.offsets(steps) / self.n @ self.vectors / np.sqrt(self.values)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _added_up(vectors: DataFrame, width: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over blocks of vectors; each task passes on one total, Spark adds them by place."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(_matrix(batch.column(0), width)).ravel()
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.select("steps").mapInArrow(totals, f"place long, value {kind}").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(map(tuple, sums.collect()))])


def lattice_steps(table: DataFrame, vector_column: str, scale: int, shift: int) -> DataFrame:
    """Rows with a vector of finite numbers only, and ``steps``: each number as floor(scale * c) + shift.

    Vectors of another length than the commonest one (the longest of several) are left out too.
    """
    finite = F.forall(vector_column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = table.where(F.coalesce(finite, F.lit(False)) & (F.size(vector_column) > 0))
    sizes = rows.groupBy(F.size(vector_column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    width = sizes["size"] if sizes else 0
    steps = F.transform(vector_column, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))
    return rows.where(F.size(vector_column) == width).withColumn("steps", steps)


def fit(steps: DataFrame, components: int = 16) -> tuple[Whitening, float] | None:
    """Fit on every distinct vector of ``steps`` once; None when there is none.

    The second value is the largest entry of the whitened vectors' covariance minus the
    identity, measured in a pass of its own.
    """
    distinct = staged(steps.select("steps").distinct(), "vectors")
    first = distinct.first()
    if first is None:
        return None
    width = len(first["steps"])
    counted = _added_up(distinct, width, "long", lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(counted[-1]), counted[:-1]

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _added_up(distinct, width, "double", scatter).reshape(width, width) / n
    values, vectors = principal_components(covariance)
    model = Whitening(n, sums, values[:components], vectors[:, :components], float(covariance.trace()))
    kept = len(model.values)
    if not kept:
        return model, 0.0
    check = _added_up(distinct, width, "double", lambda x: model.whitened(x).T @ model.whitened(x)).reshape(kept, kept)
    return model, float(np.abs(check / n - np.eye(kept)).max())


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 16,
           scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """One row per vector and component: its whitened value and what the fit says of it.

    Returns the id, ``component`` (from 1), ``n``, ``deviation`` (sum of (n * x - S)^2; null
    beyond a long), ``whitened``, ``explained`` (share of the variance) and ``identity_error``.
    Null vectors and those with null or non-finite numbers have no rows. Repeated vectors count
    once in the fit, and each of their rows is returned. Components without variance are left
    out: a table of equal vectors, or an empty one, gives no rows.
    """
    schema = (f"{id_column} {table.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    steps = lattice_steps(table.select(id_column, vector_column), vector_column, scale, shift)
    fitted = fit(steps, components)
    if fitted is None:
        return table.sparkSession.createDataFrame([], schema)
    model, error = fitted
    kept, width = len(model.values), len(model.sums)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            offsets = model.offsets(x)
            fits = (offsets.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-12)
            deviation = np.where(fits[:, None], offsets, 0)
            deviation = pa.array((deviation * deviation).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)), deviation.take(pa.array(each)),
                pa.array(model.whitened(x).ravel()), pa.array(np.tile(model.values / model.trace, len(x))),
                pa.array(np.full(len(each), error))],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return steps.select(id_column, "steps").mapInArrow(rows, schema)
