"""Whitening of embeddings by a shifted Cholesky QR decomposition.

The centred vectors form a tall matrix that only executors hold. Each pass adds up its Gram matrix,
which is as small as a vector is wide, and the driver factors that into a triangle R. Solving the
rows against R makes their columns orthogonal; the first pass shifts the diagonal so that the
factor exists for nearly dependent columns too, and two more passes remove the error that is left.
The product of the factors has the singular values and right vectors of the whole matrix, hence
the principal components without squaring its condition.
"""

from __future__ import annotations

import decimal
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.storage import stored

PASSES = 3
#: Singular values below this share of the largest one are rounding errors of dependent columns.
LEAST_SHARE = 1e-10
#: Grid points beyond this are moved to it.
FARTHEST = 1 << 40
_WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
             "explained double, identity_error double")


class Centre:
    """The number and sums of the fitted vectors; subtracts their mean without losing digits."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.floor = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.floor) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[int]:
        """Per vector, the sum of (n * x - sums) ** 2, exact at any size."""
        apart = x - self.floor
        if int(np.abs(apart).max(initial=0) + 1) ** 2 * self.n ** 2 * x.shape[1] >= 1 << 63:
            apart, rest = apart.astype(object), self.rest.astype(object)
        else:
            rest = self.rest
        return ((apart * self.n - rest) ** 2).sum(axis=1).tolist()


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        if batch.num_rows:
            x = _vectors(batch.column(0))
            total = total + np.concatenate([[len(x)], x.sum(axis=0)])
    if not np.isscalar(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)),
                                          pa.array(total)], names=["place", "total"])


def _gram(batches: Iterator[pa.RecordBatch], centre: Centre, factors: list[np.ndarray],
          weights: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """One task's share of the Gram matrix of the centred rows, solved against ``factors`` and
    projected on ``weights``, with the sums of the rows as its last line."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            rows = centre.centred(_vectors(batch.column(0))).T
            for factor in factors:  # row * factor ** -1
                rows = np.linalg.solve(factor.T, rows)
            if weights is not None:
                rows = weights.T @ rows
            total = total + np.vstack([rows @ rows.T, rows.sum(axis=1)])
    if not np.isscalar(total):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
            names=["place", "total"])


def _gram_matrix(fit: DataFrame, centre: Centre, factors: list[np.ndarray],
                 weights: np.ndarray | None = None) -> np.ndarray:
    parts = fit.mapInArrow(functools.partial(_gram, centre=centre, factors=factors,
                                             weights=weights), "place int, total double")
    totals = dict(parts.groupBy("place").agg(F.sum("total")).collect())
    width = len(centre.floor) if weights is None else weights.shape[1]
    matrix = np.array([totals[i] for i in range(len(totals))]).reshape(-1, width)
    return matrix[:-1] - np.outer(matrix[-1], matrix[-1]) / centre.n


def triangular_factor(gram: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """The upper triangle R with R' R = ``gram``; its diagonal is shifted by the rounding error
    that a Gram matrix of ``rows`` rows may hold, if asked for or if there is no factor without."""
    width = len(gram)
    shift = 11 * (rows + width + 1) * width * np.finfo(float).eps * np.linalg.norm(gram, 2)
    while True:
        try:
            return np.linalg.cholesky(gram + shifted * shift * np.eye(width)).T
        except np.linalg.LinAlgError:
            shift, shifted = shift * (10 if shifted else 1), True


def principal_components(fit: DataFrame, centre: Centre) -> tuple[np.ndarray, np.ndarray]:
    """(variances, components as columns) of the vectors ``x`` of ``fit``, largest first."""
    factors, whole = [], np.eye(len(centre.floor))
    for number in range(PASSES):
        gram = _gram_matrix(fit, centre, factors)
        if not gram.any():
            return np.zeros(0), np.zeros((len(gram), 0))
        factors.append(triangular_factor(gram, centre.n, number == 0))
        whole = factors[-1] @ whole
    _, values, vectors = np.linalg.svd(whole)
    used = values > LEAST_SHARE * values[0]
    return values[used] ** 2 / centre.n, vectors[used].T


def _whitened(batches: Iterator[pa.RecordBatch], centre: Centre, weights: np.ndarray,
              explained: np.ndarray, error: float) -> Iterator[pa.RecordBatch]:
    count = weights.shape[1]
    for batch in batches:
        x = _vectors(batch.column(1))
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count)))
        deviations = pa.array(map(decimal.Decimal, centre.deviations(x)), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([
            ids, pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
            pa.array(np.full(len(ids), centre.n)),
            deviations.take(pa.array(np.repeat(np.arange(len(x)), count))),
            pa.array((centre.centred(x) @ weights).ravel()),
            pa.array(np.tile(explained, len(x))), pa.array(np.full(len(ids), error))],
            names=["vec_id", "component", "n", "deviation", "whitened", "explained",
                   "identity_error"])


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = 16, steps: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Projects every vector on the principal components, each scaled to variance one.

    Entries are first put on a grid: ``floor(steps * entry) + shift``. The components are those of
    the distinct grid vectors. Returns, per vector and component: vec_id, component (from 1,
    largest variance first), n (distinct vectors), deviation (n ** 2 times the squared distance
    from their mean, exact), whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the whitened distinct vectors is from the identity
    at most; one value).

    Left out are null vectors, those with null or non-finite entries, and those of another length
    than most (of equally common lengths the larger counts). Directions without variance give no
    component, so an empty table, or one of equal vectors, gives no rows. Repeated rows and null
    ids are projected like any others; other columns are ignored.
    """
    entry = F.col(vector_column)
    usable = ~F.exists(entry, lambda c: c.isNull() | F.isnan(c.cast("double"))
                       | (F.abs(c) == float("inf")))
    grid = F.transform(entry, lambda c: F.greatest(F.lit(-FARTHEST), F.least(
        F.lit(FARTHEST), F.floor(c.cast("double") * steps))) + shift)
    points = stored(vectors.filter(entry.isNotNull() & usable & (F.size(entry) > 0))
                    .select(F.col(id_column).cast("long").alias("vec_id"), grid.alias("x")), "points")
    width = points.groupBy(F.size("x").alias("width")).count().orderBy(
        F.desc("count"), F.desc("width")).first()
    if width is None:
        return _no_rows(points)
    points = points.filter(F.size("x") == width["width"])
    fit = stored(points.select("x").distinct(), "fitted-points")
    totals = dict(fit.mapInArrow(_column_sums, "place int, total long").groupBy("place")
                  .agg(F.sum("total")).collect())
    centre = Centre(totals[0], [totals[i] for i in range(1, len(totals))])
    variances, directions = principal_components(fit, centre)
    if not len(variances):
        return _no_rows(points)
    weights = (directions / np.sqrt(variances))[:, :components]
    covariance = _gram_matrix(fit, centre, [], weights) / centre.n
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return points.mapInArrow(functools.partial(
        _whitened, centre=centre, weights=weights, error=error,
        explained=(variances / variances.sum())[:components]), _WHITENED)


def _no_rows(frame: DataFrame) -> DataFrame:
    return frame.sparkSession.createDataFrame([], _WHITENED)
