"""Whitening of embeddings: coordinates along the main components, each with variance one.

Vectors that repeat would pull the components towards them, so the components are fitted to
every distinct vector once.  The fit takes two passes over those: exact sums, then the scatter
of the centred vectors.  Spark sums both; only the scatter, a square of the vectors' length,
comes to one place.

There it is factored by Cholesky's method with pivots, which stops at the scatter's rank.
Rotating pairs of the factor's columns until all are at right angles (Jacobi's method from
one side) leaves columns whose squared lengths are the eigenvalues and whose directions are
the components.  The scatter itself is never diagonalised, which keeps small eigenvalues exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.llm.tables import stored
from towerline.llm.vectors import matrix, whole_vectors
from towerline.sources.tables import read_table

COMPONENTS = 4
SCALE = 256
MAX_SWEEPS = 60
EPS = np.finfo(float).eps


def pivoted_factor(scatter: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to ``scatter`` and as many columns as its rank.

    Rows stay in the order of ``scatter``; the largest remaining diagonal entry leads each step.
    """
    left = scatter.astype(float).copy()
    least = len(left) * EPS * left.diagonal().max(initial=0.0)
    columns = []
    for _ in range(len(left)):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        # What rounding leaves in a finished row must not lead again.
        left[pivot, :] = left[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).T.reshape(len(left), len(columns))


def rotated(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are at right angles.

    In each round every column meets one other, so a round's rotations are done together.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    n = len(columns)
    for _ in range(MAX_SWEEPS):
        turned, circle = False, np.arange(n)
        for _ in range(n - 1):
            p, q = circle[:n // 2], circle[:n // 2 - 1:-1]
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            skewed = np.abs(ab) > EPS * np.sqrt(columns.shape[1] * aa * bb)
            if skewed.any():
                turned = True
                ratio = (bb - aa)[skewed] / (2 * ab[skewed])
                tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
                cos = (1 / np.hypot(1.0, tangent))[:, None]
                sin = cos * tangent[:, None]
                columns[p[skewed]] = cos * a[skewed] - sin * b[skewed]
                columns[q[skewed]] = sin * a[skewed] + cos * b[skewed]
            circle = np.concatenate([circle[:1], circle[-1:], circle[1:-1]])
        if not turned:
            break
    return columns.T


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; zeros are left out."""
    columns = rotated(pivoted_factor(covariance))
    values = (columns * columns).sum(axis=0)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > len(covariance) * EPS * values.max(initial=0.0)]
    units = columns[:, order] / np.sqrt(values[order])
    # Rounding must not decide which way a component points.
    leading = np.abs(units).argmax(axis=0)
    return values[order], units * np.sign(units[leading, np.arange(len(order))])


@dataclass
class Whitening:
    """What was learned: ``sums`` over ``count`` distinct vectors, ``axes`` (components over their deviations)."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.count * x - self.sums) / self.count


def _products(fit: DataFrame, model: Whitening, width: int) -> np.ndarray:
    """The mean product of each pair of coordinates along ``model.axes``, over all centred vectors."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = model.axes.shape[1]
        total = np.zeros((size, size))
        for batch in batches:
            at = model.centred(matrix(batch.column(0), width)) @ model.axes
            total += at.T @ at
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "product"])

    size = model.axes.shape[1]
    means = np.zeros((size, size))
    for i, j, total in (fit.mapInArrow(each, "i bigint, j bigint, product double")
                        .groupBy("i", "j").agg(F.sum("product")).collect()):
        means[i, j] = means[j, i] = total / model.count
    return means


def fit_whitening(rows: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Learn from every distinct ``x`` of ``rows`` once; fewer components if the vectors span fewer."""
    fit = stored(rows.select("x").distinct(), "distinct-vectors")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            count += batch.num_rows
            total += matrix(batch.column(0), width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total), pa.array([count] * width)],
                                         ["i", "total", "count"])

    found = (fit.mapInArrow(sums, "i bigint, total bigint, count bigint")
             .groupBy("i").agg(F.sum("total"), F.sum("count")).orderBy("i").collect())
    model = Whitening(found[0][2] if found else 0, np.array([r[1] for r in found], np.int64), np.eye(width), np.zeros(0))
    if not model.count:
        model.axes = np.zeros((width, 0))
        return model
    covariance = _products(fit, model, width)
    values, units = principal_components(covariance, components)
    model.axes, model.explained = units / np.sqrt(values), values / max(np.trace(covariance), EPS)
    if len(values):
        model.identity_error = float(np.abs(_products(fit, model, width) - np.eye(len(values))).max())
    return model


def _squared_lengths(x: np.ndarray) -> list[int | None]:
    """Exact sums of squares along each row, None beyond a long."""
    if (x.astype(float) ** 2).sum(axis=1).max(initial=0.0) < 2.0 ** 62:
        return (x * x).sum(axis=1).tolist()
    exact = (x.astype(object) ** 2).sum(axis=1)
    return [value if value < 1 << 63 else None for value in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Whitened coordinates of ``vectors`` (``vec_id, embedding``): one row per vector and component.

    Entries are read as floor(scale * c), x below; S are the sums over the n distinct vectors.

    - ``deviation`` is the exact sum of (n * x - S) squared, null if it exceeds a long.
    - ``whitened`` is x - S / n along the component, over its standard deviation.
    - ``explained`` is the component's share of the variance.
    - ``identity_error`` is how far the covariance of ``whitened`` is from the identity at most.

    Vectors that are null or hold null or non-finite entries take no part.  Repeated rows all get their
    coordinates, but count once in the fit.  There are no rows if all vectors are equal or the table is empty.
    """
    whole = whole_vectors(vectors, scale)
    width = whole.width
    model = fit_whitening(whole.rows, width, components)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = model.axes.shape[1]
        for batch in batches:
            x, n = matrix(batch.column(1), width), batch.num_rows
            place = pa.array(np.repeat(np.arange(n), size))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(place),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), n)),
                pa.array(np.full(n * size, model.count)),
                pa.array(_squared_lengths(model.count * x - model.sums), pa.int64()).take(place),
                pa.array((model.centred(x) @ model.axes).ravel()),
                pa.array(np.tile(model.explained, n)),
                pa.array(np.full(n * size, model.identity_error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return whole.rows.mapInArrow(each, f"vec_id {kind}, component int, n bigint, deviation bigint, "
                                       "whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of the ``embeddings`` table."""
    return whiten(read_table(spark, folder, "embeddings"))
