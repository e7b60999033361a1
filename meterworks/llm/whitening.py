"""Whitening of embeddings on their principal components, with an exact covariance.

A covariance of two dimensions follows from variances alone: twice cov(a, b) is
var(a + b) - var(a) - var(b). So every dimension and every sum of two dimensions only needs
the sum of its squares, which whole numbers give exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP = 64
SHIFT = 1_000_000
# Beyond this, doubles no longer hold every whole number.
LARGEST = float(1 << 52)
SLICE = 2000
# Components with less variance than this share of the first can't be told from rounding.
LEAST = 1e-10

RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


class Fit(NamedTuple):
    """What whitening needs of the distinct vectors: their number, sums and components."""

    n: int
    centre: np.ndarray
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def whitened_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, components: int = 16
) -> DataFrame:
    """Each vector's coordinates on the first principal components, scaled to variance 1.

    An entry c counts as the whole number floor(64 c) + 1000000. Mean and covariance are those
    of the distinct vectors of such numbers (divisor: their number ``n``). One row per input
    row and component, numbered from 1 by falling variance: ``n``; ``deviation``, the sum over
    dimensions of (n x - sum)^2, or null where a long can't hold it; ``whitened``, the
    coordinate; ``explained``, the component's share of all variance; ``identity_error``, how
    far the covariance of the coordinates is from the identity, the same in all rows.

    Vectors that are null, empty or hold null or non-finite entries are left out, and so are
    those that don't have the commonest length (of equally common ones, the largest). Entries
    count as 2^46 at most, either sign. Components without variance are left out; equal
    vectors alone give no rows. Ids may be null or repeated.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(vector, lambda c: F.floor(
        F.greatest(F.least(c.cast("double") * STEP, F.lit(LARGEST)), F.lit(-LARGEST))) + SHIFT)
    rows = vectors.where(finite & (F.size(vector) > 0)).select(F.col(id_col).alias("id"), steps.alias("x"))

    fit = _fit(rows, components)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], f"{id_col} {kind}, {RESULT}")
    # One number for each dimension and component.
    model = vectors.sparkSession.sparkContext.broadcast(fit)
    rows = rows.where(F.size("x") == len(fit.centre))
    out = rows.mapInArrow(lambda batches: _whiten(batches, model.value), f"id {kind}, {RESULT}")
    return out.withColumnRenamed("id", id_col)


def _fit(rows: DataFrame, components: int) -> Fit | None:
    centre = _centre(rows)
    if centre is None:
        return None
    distinct = rows.where(F.size("x") == len(centre)).select("x").distinct()
    parts = distinct.mapInArrow(lambda batches: _squares(batches, centre), "item int, total decimal(38,0)")
    found = {row["item"]: int(row["total"]) for row in parts.groupBy("item").agg(F.sum("total").alias("total")).collect()}
    size = len(centre)
    n, sums = found[0], [found[1 + i] for i in range(size)]
    pairs = zip(*np.triu_indices(size), strict=True)
    squares = {(int(i), int(j)): found[1 + size + k] for k, (i, j) in enumerate(pairs)}
    # n^2 times the variance of each dimension, then of each sum of two dimensions.
    own = [n * squares[i, i] - sums[i] ** 2 for i in range(size)]
    covariance = np.diag([v / n**2 for v in own])
    for (i, j), total in squares.items():
        if i < j:
            both = n * total - (sums[i] + sums[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)

    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    kept = values > LEAST * max(values[0], 0.0)
    if not kept.any():
        return None
    values, directions = values[kept], directions[:, kept]
    directions = directions * np.where(directions[np.abs(directions).argmax(0), range(len(values))] < 0, -1, 1)
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max()
    return Fit(n, centre, sums, scaled, values / np.trace(covariance), float(error))


def _centre(rows: DataFrame) -> np.ndarray | None:
    """Whole numbers near the mean of the vectors of the commonest length.

    Any centre gives the same covariance; a near one keeps the squares small.
    """
    parts = rows.mapInArrow(_totals, "size int, n long, totals array<double>")
    parts = parts.select("size", "n", F.posexplode("totals").alias("dimension", "total"))
    means = parts.groupBy("size", "dimension").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"))
    means = means.groupBy("size").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("dimension", "mean"))).alias("means"))
    first = means.orderBy(F.desc("n"), F.desc("size")).select("means.mean").first()
    return None if first is None else np.rint(np.array(first["mean"])).astype(np.int64)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of rows with vectors of one length, and those vectors as a matrix."""
    for batch in batches:
        sizes = batch.column("x").value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            same = batch.filter(pa.array(sizes == size))
            for start in range(0, len(same), SLICE):
                part = same.slice(start, SLICE)
                yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(part), size)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, tuple[int, np.ndarray]] = {}
    for _, x in _matrices(batches):
        n, total = found.get(x.shape[1], (0, 0.0))
        found[x.shape[1]] = n + len(x), total + x.sum(0, dtype=np.float64)
    if found:
        columns = [pa.array(found, pa.int32()), pa.array([n for n, _ in found.values()], pa.int64()),
                   pa.array([total for _, total in found.values()], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["size", "n", "totals"])


def _safe(x: np.ndarray, largest: int) -> np.ndarray:
    """The numbers as they are if ``largest`` fits 64 bits, else as Python's unbounded ones."""
    return x if largest < 1 << 63 else x.astype(object)


def _squares(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of vectors, sum of each dimension, and sum of squares of each pair's sum, all centred.

    The pair of a dimension with itself stands for that dimension alone.
    """
    size = len(centre)
    totals = np.zeros(1 + size + size * (size + 1) // 2, object)
    for _, x in _matrices(batches):
        x = x - centre
        x = _safe(x, 4 * len(x) * int(np.abs(x).max()) ** 2)
        squares = []
        for i in range(size):
            pair = x[:, i:] + x[:, i : i + 1]
            pair[:, 0] = x[:, i]
            squares.append((pair * pair).sum(0))
        totals += np.concatenate(([len(x)], x.sum(0), *squares)).astype(object)
    if totals[0]:
        total = pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), total], ["item", "total"])


def _whiten(batches: Iterator[pa.RecordBatch], fit: Fit) -> Iterator[pa.RecordBatch]:
    k = len(fit.explained)
    sums = np.array(fit.sums, object)
    for part, x in _matrices(batches):
        x = x - fit.centre
        largest = fit.n * int(np.abs(x).max()) + max(map(abs, fit.sums))
        x = _safe(x, x.shape[1] * largest**2)
        away = fit.n * x - (sums if x.dtype == object else sums.astype(np.int64))
        deviation = pa.array([d if d < 1 << 63 else None for d in (away * away).sum(1).tolist()], pa.int64())
        whitened = (away / fit.n).astype(np.float64) @ fit.directions
        row = pa.array(np.repeat(np.arange(len(x)), k))
        columns = [
            part.column("id").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
            pa.array(np.full(len(row), fit.n)), deviation.take(row), pa.array(whitened.ravel()),
            pa.array(np.tile(fit.explained, len(x))), pa.array(np.full(len(row), fit.identity_error)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", *(c.split()[0] for c in RESULT.split(", "))])
