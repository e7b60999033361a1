"""Near-duplicate embeddings by filters of spherical caps."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.blocks import assign_blocks, gather_tasks, roots, tasks
from meterworks.llm.components import connected_components
from meterworks.llm.vectors import matrix, usable
from meterworks.session import scratch_path

# Each code joins every word for one half of the space to every word for the other half.
CODES = 6
WORDS = 64
SMALL = 16


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *,
    cosine: float = 0.93,
) -> DataFrame:
    """Links between vectors of one label whose cosine is ``cosine`` or more.

    One row per input row: the id, ``n_links`` (other vectors it is linked with),
    ``component_id`` (smallest id reachable, itself included) and ``kept`` (whether that is
    its own id). Vectors that are null, zero or hold null or non-finite components, and rows
    without a label or id, are linked with nothing. Vectors of different lengths are never
    compared. Rows that repeat both id and vector are one vector; an id that repeats with
    another vector counts there as one more.

    Equal vectors of a label are first reduced to one with their number. Each is decoded to
    all filter directions whose cap holds it, and two are compared where they share a filter,
    which pairs right at 0.93 miss about once in 200. A pair that shares several is counted in
    the first only. The number of filters grows with the rows of the largest label while a
    vector lies in some 24 to 80 of them, so unrelated vectors rarely meet in tables of any
    size. Filters with over 1,000 vectors are split into blocks that are compared two by two;
    a block sends on counts and one link per vector to its component there, never its pairs.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("first"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    good = F.col("first").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))
    # Two hashes name a vector with its label, so that only these travel where copies are looked up.
    rows = rows.select("first", "vector", F.when(good, F.xxhash64("label", F.size("vector"))).alias("label"),
                       F.when(good, F.xxhash64("label", "vector")).alias("id"),
                       F.when(good, F.xxhash64(F.lit(1), "vector", "label")).alias("twin"))
    good = rows.where("id is not null")
    largest = good.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    words = max(WORDS, math.ceil(3 * math.sqrt(largest)))

    points = good.groupBy("id", "twin").agg(
        F.count_distinct("first").alias("copies"), F.min("first").alias("first"), F.any_value("label").alias("label"),
        F.any_value("vector").cast("array<double>").alias("vector"))
    path = scratch_path(spark, "filters")
    schema = f"id long, twin long, copies long, first {kind}, label long, vector array<double>, filters array<long>"
    points.mapInArrow(lambda batches: _decode(batches, words), schema).write.parquet(path)
    points = spark.read.parquet(path)

    # Vectors are fetched only for the filters in which they aren't alone.
    met = assign_blocks(points.select("id", "twin", "label", F.explode("filters").alias("filter")), "label", "filter")
    met = met.join(points.drop("label"), ["id", "twin"])
    found = gather_tasks(met).mapInArrow(
        lambda batches: _compare(batches, cosine), f"id long, twin long, first {kind}, links long, root {kind}")
    path = scratch_path(spark, "vector-links")
    found.write.parquet(path)
    found = spark.read.parquet(path)

    groups = connected_components(found.where("first != root"), "first", "root").withColumnRenamed("id", "first")
    counts = found.groupBy("id", "twin").agg(F.sum("links").alias("links"))
    points = (
        points.select("id", "twin", "copies", "first").join(counts, ["id", "twin"], "left").join(groups, "first", "left")
        .select("id", "twin", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                F.coalesce("component_id", "first").alias("component"))
    )
    component = F.coalesce("component", "first")
    return rows.select("first", "id", "twin").join(points, ["id", "twin"], "left").select(
        F.col("first").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("first")).alias("kept"))


@lru_cache(CODES)
def directions(size: int, code: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation of the space, and unit code words for each half of it."""
    random = np.random.default_rng([size, code])
    rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
    half = max(1, size // 2)
    drawn = [random.standard_normal((words, n)) for n in (half, size - half)]
    return rotation, *(w / np.maximum(np.linalg.norm(w, axis=1, keepdims=True), 1e-12) for w in drawn)


@lru_cache
def cap_limit(size: int, words: int) -> float:
    """The cosine with a filter's direction from which a vector lies in its cap.

    A random vector then lies in 24 caps for 64 words, and in 6 more for each doubling, which
    makes up for caps that get smaller. In a few dimensions caps can't be small enough for that
    and still hold both vectors of a pair, so the limit ends at 0.75.
    """
    share = (math.log2(words) - 2) / words**2
    angle = np.linspace(0, np.pi / 2, 200_001)[1:]
    density = np.sin(angle) ** max(size - 2, 0)
    within = np.cumsum(density) / density.sum() / 2
    return min(float(np.cos(angle[np.searchsorted(within, share)])), 0.75)


def caps(unit: np.ndarray, words: int = WORDS) -> list[np.ndarray]:
    """All filters of each unit vector: pairs of code words whose joint direction is near it."""
    size = unit.shape[1]
    limit = cap_limit(size, words)
    row, filters = [], []
    for code in range(CODES):
        rotation, first, second = directions(size, code, words)
        turned = unit @ rotation
        a = turned[:, : first.shape[1]] @ first.T / np.sqrt(2)
        b = turned[:, first.shape[1] :] @ second.T / np.sqrt(2)
        # Only words that reach the limit with the best partner can be part of a filter.
        i, j = np.nonzero(a >= limit - b.max(1, keepdims=True))
        k, partner = np.nonzero(b[i] >= limit - a[i, j][:, None])
        row.append(i[k])
        filters.append((code * words + j[k]) * words + partner)
        # A vector outside all caps of this code still gets the nearest one.
        none = np.setdiff1d(np.arange(len(unit)), i[k])
        row.append(none)
        filters.append((code * words + a[none].argmax(1)) * words + b[none].argmax(1))
    row, filters = np.concatenate(row), np.concatenate(filters)
    order = np.lexsort((filters, row))
    return np.split(filters[order], np.cumsum(np.bincount(row, minlength=len(unit)))[:-1])


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _decode(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    step = max(1, min(2000, 400_000 // words))
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            same = batch.filter(pa.array(sizes == size))
            for start in range(0, len(same), step):
                part = same.slice(start, step)
                found = caps(_unit(matrix(part.column("vector"))), words)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, pa.list_(pa.int64()))], [*part.schema.names, "filters"])


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for group, meet in tasks(batches, lambda rows, sizes: _has_near_pair(rows, sizes, cosine)):
        unit, own = _unit(matrix(group["vector"])), group["first"].to_numpy()
        near = (unit @ unit.T >= cosine) & meet
        has = near.any(1)
        if has.any():
            links = (near & ~_shared_before(group, has, near)) @ group["copies"].to_numpy()
            columns = [group[name].to_numpy() for name in ("id", "twin")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[has]) for x in (*columns, own, links, roots(near, own))], ["id", "twin", "first", "links", "root"])


def _has_near_pair(rows: pa.Table, sizes: np.ndarray, cosine: float) -> np.ndarray:
    """Which tasks hold a near pair, or too many rows to tell here.

    Most filters hold a few unrelated vectors, so each row is compared with the next, the one
    after that and so on, over all tasks at once.
    """
    out = sizes > SMALL
    task = np.repeat(np.arange(len(sizes)), sizes)
    lengths = rows["vector"].combine_chunks().value_lengths().to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero((lengths == length) & ~out[task])
        if not len(at):
            continue
        unit, own = _unit(matrix(rows["vector"].take(pa.array(at)))), task[at]
        for step in range(1, sizes[own].max()):
            i = np.flatnonzero(own[step:] == own[:-step])
            near = np.einsum("ij,ij->i", unit[i], unit[i + step]) >= cosine - 1e-9
            out[own[i[near]]] = True
    return out


def _shared_before(group: pa.Table, has: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Which pairs also share a filter with a smaller number, where they are counted instead."""
    out = np.zeros(near.shape, bool)
    at = np.flatnonzero(has)
    filters = group["filters"].combine_chunks().take(pa.array(at))
    flat = filters.flatten().to_numpy()
    row = np.repeat(np.arange(len(at)), filters.value_lengths().to_numpy())
    before = flat < group["filter"][0].as_py()
    names, column = np.unique(flat[before], return_inverse=True)
    member = np.zeros((len(at), len(names)), np.float32)
    member[row[before], column] = 1
    out[np.ix_(at, at)] = member @ member.T > 0
    return out
