"""Removal of long word sequences that an earlier document already has.

Windows of 50 words are counted exactly without shuffling each one: consecutive windows
with the same minimiser (smallest hash among their runs of 10 words) travel as one packed
string, and equal windows have equal minimisers and so meet in the same bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.words import Words, mix, runs_in_texts, sequence_hashes, slices, split_words, whole_groups
from meterworks.session import scratch_path

WINDOW = 50
SEED = 10
# Runs of 10 words in a window, and so the windows that one place of a minimiser can serve.
SPAN = WINDOW - SEED + 1


def deduplicate_substrings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, crowded: int = 1000
) -> DataFrame:
    """The same rows with repeated passages cut out of the text, plus ``n_words`` and ``n_removed``.

    Every word goes that is covered by a window of 50 consecutive words which also occurs in
    a document with a smaller id. All windows are judged on the input texts. White space
    between the words that stay is left as it is.

    Null texts stay null and have no words. Rows without an id take no part and stay as they
    are, as do texts of fewer than 50 words. Rows that repeat an id don't affect each other.
    Input columns named ``n_words`` or ``n_removed`` are replaced.

    Texts with the same words are first reduced to the one with the smallest id. Only packed
    strings whose minimiser occurs under two ids or more are made at all. Where more than
    ``crowded`` of them share a minimiser, equal strings are reduced to those of the smallest
    id, and the windows of what remains are spread one by one, so that no bucket outgrows a
    task. Both go by 128-bit hashes and are combined before the shuffle.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    texts = texts.where("id is not null")
    kind = docs.schema[id_col].dataType.simpleString()

    path = scratch_path(spark, "minimisers")
    texts.mapInArrow(_minimisers, f"id {kind}, key long, n long, t1 long, t2 long, seeds array<long>").write.parquet(path)
    rows = spark.read.parquet(path).where(f"n >= {WINDOW}")
    firsts = rows.groupBy("n", "t1", "t2").agg(F.min(F.struct("id", "key", "seeds")).alias("first"))
    copies = (
        rows.join(firsts.select("n", "t1", "t2", F.col("first.id").alias("first")), ["n", "t1", "t2"])
        .where("id > first").select("id", "key", F.lit(0).alias("start"), F.col("n").cast("int").alias("stop"))
    )

    seeds = firsts.select("first.id", "first.key", F.explode("first.seeds").alias("seed"))
    common = seeds.groupBy("seed").agg(F.min("id").alias("x"), F.max("id").alias("y"), F.count("*").alias("size"))
    common = common.where("x < y").select("seed", (F.col("size") > crowded).alias("crowded"))
    wanted = seeds.distinct().join(common, "seed").groupBy("id", "key").agg(
        F.collect_list(F.when(~F.col("crowded"), F.col("seed"))).alias("seeds"),
        F.collect_list(F.when(F.col("crowded"), F.col("seed"))).alias("crowded"))
    spans = f"id {kind}, key long, start int, stop int"
    packed = texts.join(wanted, ["id", "key"]).mapInArrow(
        _pack, f"{spans}, bucket long, packed binary, crowded boolean")
    path = scratch_path(spark, "packed-windows")
    packed.write.parquet(path)
    packed = spark.read.parquet(path)

    found = packed.where("not crowded").select("bucket", "id", "key", "start", "packed")
    found = found.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_repeated, spans)

    full = packed.where("crowded").drop("bucket", "crowded").withColumns(
        {"one": F.xxhash64("packed"), "two": F.xxhash64(F.lit(1), "packed")})
    least = full.groupBy("one", "two").agg(F.min("id").alias("first"))
    full = full.join(least, ["one", "two"]).select("id", "key", "start", "stop", "first", "packed")
    path = scratch_path(spark, "spread-windows")
    full.mapInArrow(_spread, f"{spans}, one long, two long").write.parquet(path)
    spread = spark.read.parquet(path)
    equal = spread.where("one is null").select("id", "key", "start", "stop")
    single = spread.where("one is not null")
    least = single.groupBy("one", "two").agg(F.min("id").alias("first"))
    single = single.join(least, ["one", "two"]).where("id > first").select("id", "key", "start", "stop")
    covered = copies.unionByName(found).unionByName(equal).unionByName(single).groupBy("id", "key").agg(
        F.collect_list("start").alias("start"), F.collect_list("stop").alias("stop"))

    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    at = names.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("row").field(text_col)):
                part = batch.slice(start, stop - start)
                # flatten(), unlike field(), respects the slice.
                columns = dict(zip([f.name for f in part.column("row").type], part.column("row").flatten(), strict=True))
                text, n, removed = _cut(columns[text_col], part.column("start"), part.column("stop"))
                arrays = [columns[c] for c in names]
                arrays[at] = text
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(n), pa.array(removed)], [*names, "n_words", "n_removed"])

    schema = docs.select(names).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    for field in schema:
        field.nullable = True
    return keyed.join(covered, ["id", "key"], "left").select("row", "start", "stop").mapInArrow(cut, schema)


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start of each window, and its minimiser."""
    runs = sequence_hashes(words.hashes, SEED)
    width = 1
    while width * 2 <= SPAN:
        runs = np.minimum(runs[:-width], runs[width:])
        width *= 2
    if width < SPAN:
        runs = np.minimum(runs[: width - SPAN], runs[SPAN - width :])
    starts = runs_in_texts(words, WINDOW)
    return starts, runs[starts] if len(starts) else np.zeros(0, np.uint64)


def _pieces(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive windows with one minimiser: first window, number of windows, minimiser."""
    starts, least = _windows(words)
    if not len(starts):
        return starts, starts, least
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (np.diff(starts) != 1)
    index = np.arange(len(starts))
    new |= (index - np.maximum.accumulate(np.where(new, index, 0))) % SPAN == 0
    first = np.flatnonzero(new)
    return starts[first], np.diff(np.append(first, len(starts))), least[first]


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            words = split_words(part.column("text"))
            n, owner = np.diff(words.first), words.text_of_word()
            place = (np.arange(len(owner)) - words.first[owner]).astype(np.uint64)
            placed = mix(words.hashes + mix(place))
            t1, t2 = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
            if len(owner):
                t1[n > 0] = np.add.reduceat(placed, words.first[:-1][n > 0])
                t2[n > 0] = np.add.reduceat(mix(placed ^ np.uint64(0xD6E8FEB86659FD93)), words.first[:-1][n > 0])
            first, _, seeds = _pieces(words)
            offsets = np.searchsorted(first, words.first).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("key"), pa.array(n), _longs(t1), _longs(t2),
                 pa.ListArray.from_arrays(pa.array(offsets), _longs(seeds))],
                ["id", "key", "n", "t1", "t2", "seeds"])


def _among(owner: np.ndarray, seeds: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each text's seed is in that text's list."""
    wanted = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.uint64)
    # Both are hashes already; a text's number makes equal seeds of different texts differ.
    return np.isin(seeds ^ mix(owner.astype(np.uint64)), wanted ^ mix(text))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed strings of each text's wanted minimisers."""
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            words = split_words(part.column("text"))
            first, n, seeds = _pieces(words)
            owner = words.text_of_word()[first]
            crowded = _among(owner, seeds, part.column("crowded"))
            own = crowded | _among(owner, seeds, part.column("seeds"))
            at, size, text = first[own], n[own] + WINDOW - 1, owner[own]
            offsets = np.concatenate(([0], np.cumsum(size)))
            flat = np.arange(offsets[-1]) + np.repeat(at - offsets[:-1], size)
            packed = pa.Array.from_buffers(pa.binary(), len(at), [
                None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(words.hashes[flat].tobytes())])
            at -= words.first[text]
            yield _ranges(part, text, at, at + size, bucket=_longs(seeds[own]), packed=packed, crowded=pa.array(crowded[own]))


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole ranges of strings that a smaller id also has, and the other strings' windows by hash."""
    for batch in batches:
        again = pc.greater(batch.column("id"), batch.column("first"))
        equal, rest = batch.filter(again), batch.filter(pc.invert(again))
        if len(equal):
            none = pa.nulls(len(equal), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(equal.column(c) for c in ("id", "key", "start", "stop")), none, none],
                ["id", "key", "start", "stop", "one", "two"])
        if not len(rest):
            continue
        words, row, inner, at = _unpacked(rest.column("packed"))
        one = sequence_hashes(words, WINDOW)[at]
        two = sequence_hashes(mix(words ^ np.uint64(0xD6E8FEB86659FD93)), WINDOW)[at]
        # A word said a thousand times gives equal windows in a row, which are one range.
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(row) != 0) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(at)) - 1
        offset = rest.column("start").to_numpy()[row[begin]]
        yield _ranges(rest, row[begin], offset + inner[begin], offset + inner[last] + WINDOW,
                      one=_longs(one[begin]), two=_longs(two[begin]))


def _unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of packed strings, and each window's string, place in it and place among all words."""
    size = pc.binary_length(packed).to_numpy() // 8
    words = np.frombuffer(b"".join(packed.to_pylist()), np.uint64)
    n = size - WINDOW + 1
    row = np.repeat(np.arange(len(n)), n)
    inner = np.arange(n.sum()) - (np.cumsum(n) - n)[row]
    return words, row, inner, inner + (np.cumsum(size) - size)[row]


def _ranges(rows: pa.RecordBatch, own: np.ndarray, start: np.ndarray, stop: np.ndarray, **more: pa.Array) -> pa.RecordBatch:
    """Word ranges of the rows at ``own``."""
    ids, keys = (rows.column(c).take(pa.array(own)) for c in ("id", "key"))
    return pa.RecordBatch.from_arrays(
        [ids, keys, pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), *more.values()],
        ["id", "key", "start", "stop", *more])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges whose windows also occur under a smaller id; the rows come sorted by bucket."""
    for rows, ends in whole_groups(batches, "bucket"):
        yield from _compare(rows, ends)


def _compare(rows: pa.Table, ends: np.ndarray, block: int = 2000) -> Iterator[pa.RecordBatch]:
    start = 0
    while start < len(rows):
        stop = int(ends[max(np.searchsorted(ends, start, side="right"), np.searchsorted(ends, start + block, side="right") - 1)])
        part = rows.slice(start, stop - start).combine_chunks().to_batches()[0]
        start = stop
        words, row, inner, at = _unpacked(part.column("packed"))
        windows = np.lib.stride_tricks.sliding_window_view(words, WINDOW)[at]
        _, same = np.unique(np.ascontiguousarray(windows).view(f"V{8 * WINDOW}").ravel(), return_inverse=True)
        _, rank = np.unique(part.column("id").to_numpy(), return_inverse=True)
        first = np.full(len(same), len(rank))
        np.minimum.at(first, same, rank[row])
        hit = np.flatnonzero(rank[row] > first[same])
        if not len(hit):
            continue
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)
        begin, last = hit[new], hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1]
        offset = part.column("start").to_numpy()[row[begin]]
        yield _ranges(part, row[begin], offset + inner[begin], offset + inner[last] + WINDOW)


def _cut(texts: pa.Array, start: pa.Array, stop: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without the given word ranges, and their numbers of words and of removed words."""
    words = split_words(texts)
    n, removed = np.diff(words.first), np.zeros(len(texts), np.int64)
    if start.null_count == len(start):
        return texts, n, removed
    out = texts.to_pylist()
    for i in np.flatnonzero(start.is_valid().to_numpy(zero_copy_only=False)):
        depth = np.zeros(n[i] + 1, np.int64)
        np.add.at(depth, start[i].values.to_numpy(), 1)
        np.add.at(depth, stop[i].values.to_numpy(), -1)
        gone = np.cumsum(depth) > 0
        removed[i] = gone.sum()
        begin = words.begin[words.first[i] : words.first[i + 1]]
        base = begin[0]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone[:-1], [False])).astype(np.int8)))
        text = words.data[base : words.end[words.first[i + 1] - 1]].tobytes()
        # Kept stretches lie between the removed ones, which end where the next word begins.
        cuts = [0, *(int(begin[e] - base) if e < len(begin) else len(text) for e in edges), len(text)]
        out[i] = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)).decode().rstrip(" \t\n\v\f\r")
    return pa.array(out, texts.type), n, removed
