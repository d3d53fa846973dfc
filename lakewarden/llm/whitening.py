"""Whitening of embeddings by shifted CholeskyQR.

Vectors are put on a grid of whole numbers, so that equal ones can be told apart
from close ones and sums are exact. The centred rows are never held together:
each pass over the table adds up one small Gram matrix, whose triangular factor
makes the rows more orthogonal for the next pass. The product of the factors is the
R of a QR decomposition, and its singular vectors are the whitening components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.sources.tables import materialize

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
#: Entries are held within so many steps of zero, far beyond any embedding.
MOST_STEPS = float(1 << 40)
#: A direction that varies less than this share of the strongest one has no variance.
_NOISE = 1e-11
_LONG = (1 << 63) - 1
_RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, "
    "identity_error double, squared_distance double"
)


@dataclass
class Whitening:
    """What a fit learned: ``n`` distinct vectors with the exact ``sums`` of each
    dimension, and one column of ``projection`` per component."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(vector: Column) -> Column:
    """Entries as whole steps, floored and shifted by OFFSET."""
    return F.transform(
        vector,
        lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS_PER_UNIT, F.lit(MOST_STEPS)), F.lit(-MOST_STEPS))).cast("long") + OFFSET,
    )


def _usable(vector: Column) -> Column:
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False)) & (F.size(vector) > 0)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _scaled_deviation(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exact: as 64-bit numbers where they fit, else as Python's."""
    largest = max(abs(int(x.max())), abs(int(x.min()))) if len(x) else 0
    if 2 * n * largest <= _LONG and max(map(abs, sums)) <= _LONG // 2:
        return n * x - np.array(sums, np.int64)
    return n * x.astype(object) - np.array(sums, object)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    return _scaled_deviation(x, n, sums).astype(np.float64) / n


def _sums(fit: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, [0] * width
        for batch in batches:
            x = _matrix(batch.column(0), width)
            count += len(x)
            total = [a + int(b) for a, b in zip(total, x.sum(0))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width + 1), pa.int32()), pa.array([str(v) for v in total + [count]], pa.string())], ["place", "total"]
        )

    parts = fit.mapInArrow(add, "place int, total string")
    found = {r["place"]: int(r["total"]) for r in parts.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    return found.get(width, 0), [found.get(k, 0) for k in range(width)]


def _gram(fit: DataFrame, n: int, sums: list[int], factor: np.ndarray) -> np.ndarray:
    """AᵀA for the centred rows times ``factor``; each task returns one small matrix."""
    width, out = factor.shape
    row, column = np.triu_indices(out)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((out, out))
        for batch in batches:
            a = _centred(_matrix(batch.column(0), width), n, sums) @ factor
            total += a.T @ a
        yield pa.RecordBatch.from_arrays(
            [pa.array(row.astype(np.int32)), pa.array(column.astype(np.int32)), pa.array(total[row, column])], ["i", "j", "value"]
        )

    cells = fit.mapInArrow(multiply, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    gram = np.zeros((out, out))
    for cell in cells.collect():  # out * (out + 1) / 2 rows, whatever the size of the table
        gram[cell["i"], cell["j"]] = gram[cell["j"], cell["i"]] = cell["value"]
    return gram


def fit_whitening(vectors: DataFrame, vector: str, width: int, components: int) -> Whitening | None:
    """Learn from each distinct grid vector of ``vectors`` once; None without any."""
    fit = materialize(vectors.groupBy(vector).agg(F.count("*").alias("copies")).select(vector), "distinct_vectors")
    n, sums = _sums(fit, width)
    if n == 0:
        return None
    r, inverse, unit = np.eye(width), np.eye(width), np.finfo(float).eps / 2
    for turn in range(3):
        gram = _gram(fit, n, sums, inverse)
        size = np.trace(gram)
        if size == 0:
            r = np.zeros((width, width))
            break
        # The first shift keeps the factorisation from failing on rows that are nearly dependent.
        shift = (11 * (n * width + width * (width + 1)) if turn == 0 else 8 * width) * unit
        upper = np.linalg.cholesky(gram + min(shift, 1e-3) * size * np.eye(width)).T
        r = upper @ r
        inverse = np.linalg.solve(upper.T, inverse.T).T
    _, scales, directions = np.linalg.svd(r)
    taken = min(components, width)
    real = scales[:taken] > _NOISE * scales[0]
    projection = np.zeros((width, taken))
    projection[:, real] = directions[:taken].T[:, real] * np.sqrt(n) / scales[:taken][real]
    projection[:, ~real] = np.nan
    explained = np.where(real, scales[:taken] ** 2, 0) / max((scales**2).sum(), np.finfo(float).tiny)
    error = 0.0
    if real.any():
        error = float(np.abs(_gram(fit, n, sums, projection[:, real]) / n - np.eye(real.sum())).max())
    return Whitening(n, sums, projection, explained, error)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """One row per usable vector and component, from the strongest component down.

    ``whitened`` is the centred grid vector projected on the component and divided by
    its standard deviation, ``explained`` the component's share of the whole
    variance, and ``identity_error`` the largest difference between the covariance of
    the whitened distinct vectors and the identity. ``deviation`` is the exact sum of
    squares of n * x - sums, null where it needs more than 64 bits;
    ``squared_distance`` is the same over n², always given.

    Vectors that are null or empty, or hold null or non-finite entries, are left out,
    and so are those of another length than most (the shorter one in a tie). Repeated
    vectors count once in the fit and are all returned; null ids stay null. A
    component without variance has a null ``whitened`` and explains 0.
    """
    usable = vectors.where(_usable(F.col(vector))).select(F.col(id_col).cast("long").alias("vec_id"), on_grid(F.col(vector)).alias("x"))
    lengths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.col("count").desc(), "width").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    width = lengths["width"]
    usable = usable.where(F.size("x") == width)
    model = fit_whitening(usable, "x", width, components)
    taken = len(model.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _scaled_deviation(_matrix(batch.column("x"), width), model.n, model.sums)
            centred = away.astype(np.float64) / model.n
            distance = (centred**2).sum(1)
            if distance.max(initial=0) * model.n**2 < _LONG / 2:
                squares = pa.array((away**2).sum(1), pa.int64())
            else:
                exact = (away.astype(object) ** 2).sum(1)
                squares = pa.array([v if v <= _LONG else None for v in exact], pa.int64())
            rows = np.repeat(np.arange(len(away)), taken)
            white = (centred @ model.projection).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, taken + 1, dtype=np.int32), len(away))),
                    pa.array(np.full(len(rows), model.n, np.int64)),
                    squares.take(pa.array(rows)),
                    pa.array(white, mask=np.isnan(white)),
                    pa.array(np.tile(model.explained, len(away))),
                    pa.array(np.full(len(rows), model.identity_error)),
                    pa.array(distance[rows]),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error", "squared_distance"],
            )

    return usable.mapInArrow(project, _RESULT)
