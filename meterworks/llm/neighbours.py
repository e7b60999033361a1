"""Nearest vectors by inner product, through stable random projections in a kd-tree."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.llm.vectors import usable
from meterworks.session import scratch_path

DIMENSIONS = 8
LEAF = 64
ROWS = 16_384
QUERIES = 4_096
# Regions at most, and sampled rows for each, from which their borders are drawn.
REGIONS = 1_024
SAMPLED = 16


def nearest_vectors(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", *, k: int = 20,
    confidence: float = 0.97,
) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each vector that ``is_query`` selects.

    Rows: ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the inner product in
    double precision; ties go to the smaller id. Fewer vectors give fewer rows. Vectors that
    are null, zero or hold null or non-finite components, and rows without an id, take no
    part, and neither do vectors of another length than the query's. All rows with the
    query's id count as the query itself; an id that repeats is otherwise one row each.

    Vectors are projected to 8 random dimensions. The upper levels of a kd-tree, drawn from up
    to 16,384 sampled rows, divide them into regions, and each region has its own kd-tree (or
    several, one for every 16,384 rows). A query first searches the region nearest to it.
    From the ``k``-th best score found there, it goes on to those regions, and in each tree to
    those leaves, that can still matter, and verifies all that they hold. It stops where the
    next one is so far that, by the chi-square distribution of projected distances, it holds a
    better neighbour with a probability below 1 - ``confidence``. To turn largest inner products
    into smallest distances, vectors get one more component that makes their lengths equal.
    So regions are skipped where vectors form clusters and have similar lengths; among unrelated
    directions nothing is near, and a query visits nearly all of them.
    Of equal vectors, only those with the ``k`` + 1 smallest ids can be in a result and are kept.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("query"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total = rows.agg(F.count("*").alias("n"), F.max(norm).alias("longest")).first()
    longest = total["longest"] or 0.0
    levels = min(math.ceil(math.log2(max(1, total["n"] / ROWS))), int(math.log2(REGIONS)))
    sample = rows.orderBy(F.xxhash64("id", "vector")).limit(SAMPLED << levels if levels else 0).select("vector").collect()
    regions = Regions([np.array(row.vector) for row in sample], levels, longest, chi_square_quantile(confidence))

    equal = Window.partitionBy(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).orderBy("id")
    data = rows.select("id", "vector", "size", F.dense_rank().over(equal).alias("place")).where(F.col("place") <= k + 1)
    path = scratch_path(spark, "regions")
    data.drop("place").mapInPandas(regions.place_rows, f"id {kind}, vector array<double>, size int, region int").write.parquet(path)
    data = spark.read.parquet(path)
    queries = rows.where("query").select(F.col("id").alias("query_id"), "vector", "size")

    def search(key: tuple, data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(data) and len(queries):
            tree = Tree(np.stack(data["vector"]), data["id"].to_numpy(), confidence, longest)
            for own, vector, least in zip(queries["query_id"], queries["vector"], queries["least"], strict=True):
                ids, scores = tree.search(vector, own, k, least)
                out.append(pd.DataFrame({"query_id": own, "id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def visited(queries: DataFrame, first: bool) -> DataFrame:
        """What the queries (with the score that a result must reach) find in their nearest, or in all other regions."""
        schema = f"query_id {kind}, vector array<double>, size int, least double, region int"
        visits = queries.mapInPandas(lambda frames: regions.place_queries(frames, first), schema)
        left, right = _meet(data, visits)
        keys = ["size", "region", "block", "part"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, f"query_id {kind}, id {kind}, score double")

    path = scratch_path(spark, "nearest-region")
    best(visited(queries.withColumn("least", F.lit(float("-inf"))), True)).write.parquet(path)
    found = spark.read.parquet(path)
    least = found.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    queries = queries.join(least, "query_id", "left").fillna(float("-inf"), "least")
    found = best(found.drop("rank").unionByName(visited(queries, False)))
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _meet(data: DataFrame, visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal both sides of each region out to tasks of bounded size in which every row meets every query."""
    keys = ["size", "region"]
    blocks = data.groupBy(*keys).agg(F.ceil(F.count("*") / ROWS).cast("int").alias("blocks"))
    parts = visits.groupBy(*keys).agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("parts"))
    counts = blocks.join(parts, keys)

    def spread(rows: DataFrame, own: str, others: str, *names: str) -> DataFrame:
        rows = rows.join(counts, keys).withColumn(names[0], F.pmod(F.xxhash64(rows.columns[0], "vector"), own).cast("int"))
        return rows.withColumn(names[1], F.explode(F.sequence(F.lit(0), F.col(others) - 1))).drop("blocks", "parts")

    return spread(data, "blocks", "parts", "block", "part"), spread(visits, "parts", "blocks", "part", "block")


def projection(size: int) -> np.ndarray:
    """Random directions for vectors of ``size`` components and the one that makes their lengths equal."""
    return np.random.default_rng(size).standard_normal((size + 1, DIMENSIONS))


def project(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Projected vectors, of which none is longer than the root of ``longest``."""
    rest = np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
    return np.column_stack((vectors, rest)) @ projection(vectors.shape[1])


class Regions:
    """The upper levels of a kd-tree over projected vectors; each region is a box, open at the outside."""

    def __init__(self, sample: list[np.ndarray], levels: int, longest: float, limit: float) -> None:
        self.longest, self.limit, self.cuts = longest, limit, []
        points = np.concatenate([np.zeros((0, DIMENSIONS)), *(project(x[None], longest) for x in sample)])
        parts = [points]
        self.low, self.high = np.full((1, DIMENSIONS), -np.inf), np.full((1, DIMENSIONS), np.inf)
        for _ in range(levels):
            axis = np.array([np.ptp(part, 0).argmax() if len(part) else 0 for part in parts])
            cut = np.array([np.median(part[:, i]) if len(part) else 0.0 for part, i in zip(parts, axis, strict=True)])
            self.cuts.append((axis, cut))
            parts = [half for part, i, x in zip(parts, axis, cut, strict=True) for half in (part[part[:, i] < x], part[part[:, i] >= x])]
            self.low, self.high = np.repeat(self.low, 2, 0), np.repeat(self.high, 2, 0)
            both = np.arange(len(cut)) * 2
            self.high[both, axis] = np.minimum(self.high[both, axis], cut)
            self.low[both + 1, axis] = np.maximum(self.low[both + 1, axis], cut)

    def place_rows(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby("size"):
                points = project(np.stack(part["vector"]), self.longest)
                region = np.zeros(len(part), np.int64)
                for axis, cut in self.cuts:
                    region = 2 * region + (points[np.arange(len(part)), axis[region]] >= cut[region])
                yield part.assign(region=region)

    def place_queries(self, frames: Iterator[pd.DataFrame], first: bool) -> Iterator[pd.DataFrame]:
        """Each query with its nearest region, or with every other one that may hold a better result."""
        for frame in frames:
            for size, part in frame.groupby("size"):
                queries = np.stack(part["vector"])
                points = queries @ projection(size)[:-1]
                far = np.zeros((len(part), len(self.low)))
                for low, high, x in zip(self.low.T, self.high.T, points.T, strict=True):
                    far += np.maximum(0, np.maximum(low - x[:, None], x[:, None] - high)) ** 2
                nearest = far.argmin(1)
                if first:
                    yield part.assign(region=nearest)
                    continue
                reach = self.limit * np.maximum(self.longest + (queries**2).sum(1) - 2 * part["least"].to_numpy(), 0)
                visit = far <= reach[:, None]
                visit[np.arange(len(part)), nearest] = False
                row, region = np.nonzero(visit)
                yield part.iloc[row].assign(region=region)


class Tree:
    """A kd-tree over projected vectors; leaves are equal stretches of the sorted rows.

    Equal vectors are one row with all their ids, so that a search finds all of them or none.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, confidence: float, longest: float) -> None:
        # Adding zero makes negative zeros positive, so that equal vectors have equal bytes.
        whole = np.ascontiguousarray(vectors + 0.0).view(f"V{8 * vectors.shape[1]}").ravel()
        _, first, same = np.unique(whole, return_index=True, return_inverse=True)
        by_vector = np.lexsort((ids, same))
        vectors, members = vectors[first], np.split(ids[by_vector], np.cumsum(np.bincount(same))[:-1])
        self.longest, self.projection = longest, projection(vectors.shape[1])
        points = project(vectors, longest)
        parts = [np.arange(len(vectors))]
        while len(parts[0]) > LEAF:
            parts = [half for part in parts for half in self._halves(points, part)]
        order = np.concatenate(parts)
        self.vectors, self.members = vectors[order], [members[i] for i in order]
        self.smallest, self.largest = (np.array([own[end] for own in self.members], ids.dtype) for end in (0, -1))
        self.edges = np.concatenate(([0], np.cumsum([len(part) for part in parts])))
        self.low = np.stack([points[part].min(0) for part in parts])
        self.high = np.stack([points[part].max(0) for part in parts])
        self.limit = chi_square_quantile(confidence)

    @staticmethod
    def _halves(points: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = points[part]
        axis = (own.max(0) - own.min(0)).argmax()
        order = np.argpartition(own[:, axis], len(part) // 2)
        return part[order[: len(part) // 2]], part[order[len(part) // 2 :]]

    def search(self, query: np.ndarray, own: object, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows for a query, of those that score ``least`` or more."""
        point = query @ self.projection[:-1]
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        far = (gap**2).sum(1)
        leaves = np.argsort(far)
        base = self.longest + query @ query
        # The product's rounding can put equal scores in any order around the last place.
        margin = len(query) * 2.0**-52 * base
        at, scores, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while done < len(leaves) and far[leaves[done]] <= self.limit * max(base - 2 * least, 0):
            take = leaves[done : done + step]
            rows = np.concatenate([np.arange(self.edges[i], self.edges[i + 1]) for i in take])
            rows = rows[(self.smallest[rows] != own) | (self.largest[rows] != own)]
            found = self.vectors[rows] @ query
            good = found >= least - margin
            at, scores = np.append(at, rows[good]), np.append(scores, found[good])
            if len(scores) >= k:
                least = max(least, np.partition(scores, len(scores) - k)[len(scores) - k])
            done, step = done + step, step * 2
        at = at[scores >= least - margin]
        # One sum for each pair, so that a score doesn't depend on the block it was found in.
        ids = [self.members[i][self.members[i] != own][:k] for i in at]
        exact = np.repeat([math.fsum(self.vectors[i] * query) for i in at], [len(x) for x in ids])
        ids = np.concatenate([self.smallest[:0], *ids])
        best = np.lexsort((ids, -exact))[:k]
        return ids[best], exact[best]


def chi_square_quantile(p: float) -> float:
    """Quantile of the chi-square distribution with as many degrees as projected dimensions."""
    low, high = 0.0, 200.0
    for _ in range(60):
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(DIMENSIONS // 2))
        low, high = (x, high) if 1 - tail < p else (low, x)
    return low
