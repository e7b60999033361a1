"""Near-duplicate documents by circulant MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.blocks import deal_blocks, roots, tasks
from meterworks.llm.components import connected_components
from meterworks.llm.words import mix, runs_in_texts, sequence_hashes, slices, split_words
from meterworks.session import scratch_path

BANDS = 30
ROWS = 5


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles overlap by ``percent`` or more.

    One row per input row: the id, ``n_shingles``, ``component_id`` (smallest id reachable
    over links, itself included) and ``kept`` (whether that is the row's own id).

    Words are lower-cased in A-Z. A text of fewer words has one shingle, the whole of it. A
    text that is null or has no word has none and is linked with nothing, and neither is a
    row without an id (its component is null and it is kept). Rows that repeat an id count
    as one document that is like any of their texts.

    Documents with equal sets are first reduced to one, by a hash of the set. The others
    become candidates when they agree in one of 30 bands of 5 signature coordinates, which
    misses a pair at 0.8 about once in 150,000. Each bucket's members are first compared with
    its smallest id. Documents in buckets that this leaves with several components are then
    all compared with each other, in blocks of 1,000 sets, of which only links come out. So no
    candidate is left out, and no group of copies is written out as pairs.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    path = scratch_path(spark, "signatures")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n long, s1 long, s2 long, bands array<long>"
    texts.mapInArrow(lambda batches: _signatures(batches, width), schema).write.parquet(path)
    rows = spark.read.parquet(path)

    sets = (
        rows.where("n > 0 and id is not null").groupBy("n", "s1", "s2")
        .agg(F.min(F.struct("id", "bands")).alias("first")).select("n", "s1", "s2", "first.*")
    )
    members = sets.select("id", "n", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("id").alias("lead"), F.count("*").alias("size")).where("size > 1")
    shared = members.join(buckets.drop("size"), "band").checkpoint()
    found = texts.join(shared.select("id").distinct(), "id", "left_semi").checkpoint()

    sizes = shared.select(F.col("id").alias("lead"), F.col("n").alias("lead_n")).distinct()
    stars = shared.where("id > lead").select("lead", "id", "n").distinct().join(sizes, "lead")
    stars = stars.select(F.col("lead").alias("a"), F.col("id").alias("b"), "n", F.col("lead_n").alias("m"))
    links = _confirmed(stars, found, width, percent).checkpoint()
    groups = connected_components(links, "a", "b")

    # Buckets that still hold several components: documents that such buckets connect are an area.
    placed = shared.drop("lead").join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id"))
    mixed = placed.groupBy("band").agg(F.min("group").alias("x"), F.max("group").alias("y"), F.min("id").alias("lead"))
    mixed = placed.join(mixed.where("x < y"), "band").select("id", "lead").distinct()
    areas = connected_components(mixed, "id", "lead").withColumnRenamed("component_id", "area")
    sets_of = found.join(areas, "id").mapInArrow(
        lambda batches: _sets(batches, width), f"id {kind}, area {kind}, shingles array<long>")
    across = deal_blocks(sets_of, "area").select("id", "shingles", "left", "right", "task")
    links = links.unionByName(across.mapInArrow(lambda batches: _alike(batches, percent), f"a {kind}, b {kind}"))
    groups = connected_components(links, "a", "b")

    placed = sets.select("n", "s1", "s2", "id").join(groups, "id", "left").select(
        "n", "s1", "s2", F.coalesce("component_id", "id").alias("group"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("group", "id"))
    return rows.join(placed, ["n", "s1", "s2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The input rows without those that are near copies of a document with a smaller id."""
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    copies = groups.where(~F.col("kept")).select(id_col).distinct()
    return docs.join(copies, id_col, "left_anti").select(docs.columns)


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the text that each belongs to."""
    words = split_words(texts, lower=True)
    starts = runs_in_texts(words, width)
    hashes = sequence_hashes(words.hashes, width)[starts]
    owner = words.text_of_word()[starts]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = counts[short].astype(np.uint64)
        for i in range(width - 1):
            has = counts[short] > i
            whole[has] = mix(whole[has] ^ words.hashes[words.first[short[has]] + i])
        hashes, owner = np.concatenate((hashes, whole)), np.concatenate((owner, short))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def _permute(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A permutation of the 32-bit integers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(a)
    x ^= x >> np.uint32(13)
    x *= np.uint32(b)
    x ^= x >> np.uint32(16)
    return x


def band_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Band keys (sets by bands) of the sets that begin at ``first``.

    The first permutation places each element on a circle of 2^32 points. Coordinate k is the
    smallest value that the second one, turned by k points, gives to an element.
    """
    place = _permute((hashes >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    keys = np.zeros((len(first), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(first), band, np.uint64)
        for k in range(band * ROWS, (band + 1) * ROWS):
            least = np.minimum.reduceat(_permute(place + np.uint32(k), 0xCC9E2D51, 0x1B873593), first)
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least)
        keys[:, band] = key
    return keys


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            hashes, owner = _shingles(part.column("text"), width)
            n = np.bincount(owner, minlength=len(part))
            full = np.flatnonzero(n)
            s1, s2 = np.zeros(len(part), np.uint64), np.zeros(len(part), np.uint64)
            keys = np.zeros((0, BANDS), np.uint64)
            if len(full):
                first = np.concatenate(([0], np.cumsum(n[full])[:-1]))
                s1[full] = np.add.reduceat(hashes, first)
                s2[full] = np.add.reduceat(mix(hashes ^ np.uint64(0xD6E8FEB86659FD93)), first)
                keys = band_keys(hashes, first)
            offsets = np.concatenate(([0], np.cumsum((n > 0) * BANDS))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n, pa.int64()), pa.array(s1.view(np.int64)), pa.array(s2.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))],
                ["id", "n", "s1", "s2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            hashes, owner = _shingles(part.column("text"), width)
            offsets = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("area"), sets], ["id", "area", "shingles"])


def _alike(batches: Iterator[pa.RecordBatch], percent: int, columns: int = 4096) -> Iterator[pa.RecordBatch]:
    """Links of each task's sets to the smallest id that they reach there."""
    for task, meet in tasks(batches):
        sets, own = task["shingles"].combine_chunks(), task["id"].to_numpy()
        size = sets.value_lengths().to_numpy()
        _, shingle, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = np.cumsum(times > 1) - 1
        row, column = (x[times[shingle] > 1] for x in (np.repeat(np.arange(len(own)), size), common[shingle]))
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(own), len(own)), np.float32)
        # A stretch of shingles at a time, as very long texts may share millions.
        for start in range(0, (times > 1).sum(), columns):
            a, b = np.searchsorted(column, (start, start + columns))
            has = np.zeros((len(own), columns), np.float32)
            has[row[a:b], column[a:b] - start] = 1
            both += has @ has.T
        near = (100 * both >= percent * (size[:, None] + size - both)) & meet
        root = roots(near, own)
        linked = root != own
        if linked.any():
            yield pa.RecordBatch.from_arrays([pa.array(root[linked]), pa.array(own[linked])], ["a", "b"])


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b; with set sizes n, m) whose full sets are similar enough."""
    pairs = pairs.where(f"100 * least(n, m) >= {int(percent)} * greatest(n, m)").select("a", "b")
    both = (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")
    )

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text_a")):
                part = batch.slice(start, stop - start)
                (h, i), (g, j) = _shingles(part.column("text_a"), width), _shingles(part.column("text_b"), width)
                hashes, owner = np.concatenate((h, g)), np.concatenate((i, j))
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                twice = owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])]
                common = np.bincount(twice, minlength=len(part))
                union = np.bincount(owner, minlength=len(part)) - common
                yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    kind = pairs.schema["a"].dataType.simpleString()
    return both.mapInArrow(similar, f"a {kind}, b {kind}").distinct()
