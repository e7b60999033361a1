"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.session import scratch_path

# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
END = 0
GROUP = 8192

_encodings: dict[int, object] = {}


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, ranks_path: str | None = None,
    capacity: int = 2048, max_documents: int | None = None, max_attention: int | None = None, keep_ids: bool = False,
) -> DataFrame:
    """Place every document's tokens in as few sequences of ``capacity`` tokens as it can.

    One row per piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and, with ``keep_ids``, the piece's ``ids``. A document is its
    tokens followed by id 0; a null or empty text is that id alone. Only documents longer than
    a sequence are cut, into full pieces after a shorter first one. Rows with a null or a
    repeated id are documents of their own. A special token's mark in a text is that token.

    A sequence also holds at most ``max_documents`` pieces, and pieces whose squared lengths
    (the cost of attention within each) add up to at most ``max_attention``. By default
    neither can bind. Pieces are placed longest first, each into the sequence that fits it
    best under all three limits.

    ``ranks_path`` is the vocabulary's rank file, by default ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names; special tokens are those of the JSON file of the same name
    beside it, if there is one. Only piece lengths are shuffled, in random groups of
    about 8,000, which are packed independently.
    """
    spark = docs.sparkSession
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = spark.sparkContext.broadcast((file.read(), _special_tokens(path)))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    path = scratch_path(spark, "pieces")
    found = texts.mapInArrow(lambda batches: _pieces(batches, ranks, capacity, keep_ids), schema + ", ids array<int>" * keep_ids)
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    groups = max(1, round(pieces.count() / GROUP))
    limits = (capacity, max_documents or capacity, max_attention or capacity**2)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["group"].iloc[0])
        # A fixed order gives the same sequences when a task runs again.
        rows = rows.sort_values(["length", "id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        bins, offset = best_fit(rows["length"].to_numpy(), limits)
        return rows.drop(columns="group").assign(sequence_id=(group << 32) + bins, offset=offset)

    group = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)).alias("group")
    places = pieces.drop("ids").select("*", group).groupBy("group")
    placed = places.applyInPandas(pack, f"{schema}, row long, sequence_id long, offset long")
    if keep_ids:
        placed = placed.join(pieces.select("row", "ids"), "row")
    placed = placed.drop("row")
    return placed.withColumnRenamed("id", id_col)


def token_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of each whole sequence, from pieces packed with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def best_fit(lengths: np.ndarray, limits: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each piece and its offset there, for lengths in descending order.

    Every bin has room left in tokens, documents and attention cost. Among the bins with
    enough of each, a piece goes where the weighted norm of what would remain is smallest.
    """
    caps = np.array(limits, float)
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / caps
    # Each residual counts by how much of its capacity pieces take on average.
    weight = np.maximum(demand.mean(0), 1e-9)
    if (demand > 1 + 1e-12).any():
        raise ValueError("a piece is larger than an empty sequence")
    room = np.ones((3, len(lengths)))
    used = np.zeros(len(lengths), np.int64)
    bins, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = int((lengths >= limits[0]).sum())
    count = full
    bins[:full] = np.arange(full)
    for i in range(full, len(lengths)):
        need = demand[i]
        left = [room[k, full:count] - need[k] for k in range(3)]
        fits = (left[0] > -1e-9) & (left[1] > -1e-9) & (left[2] > -1e-9)
        norm = np.where(fits, sum((weight[k] * left[k]) ** 2 for k in range(3)), np.inf)
        best = full + int(norm.argmin()) if len(norm) else count
        if best == count or not fits[best - full]:
            best = count
            count += 1
        bins[i], offset[i] = best, used[best]
        used[best] += lengths[i]
        room[:, best] -= need
    return bins, offset


def _pieces(batches: Iterator[pa.RecordBatch], ranks, capacity: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(ranks)
    for batch in batches:
        rows, piece, start, length, crc, ids = [], [], [], [], [], []
        for row, text in enumerate(batch.column("text")):
            tokens = np.append(_token_ids(encoding, text.as_py() or ""), END).astype("<u4")
            first = len(tokens) % capacity or capacity
            edges = [0, *range(min(first, len(tokens)), len(tokens) + 1, capacity)]
            for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                rows.append(row)
                piece.append(k)
                start.append(a)
                length.append(b - a)
                crc.append(zlib.crc32(tokens[a:b].tobytes()))
                if keep_ids:
                    ids.append(tokens[a:b].astype(np.int32))
        columns = {
            "id": batch.column("id").take(pa.array(rows, pa.int64())), "piece": pa.array(piece, pa.int32()),
            "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
        }
        if keep_ids:
            columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
        yield pa.RecordBatch.from_pydict(columns)


def _token_ids(encoding, text: str) -> np.ndarray:
    """Ids of a text. Long white space is encoded by itself, as matching it exhausts the splitting pattern's stack."""
    parts, done = [], 0
    for run in LONG_SPACE.finditer(text):
        # The last character belongs to what follows, if that is plain text.
        apart = run.end() == len(text) or text.startswith(tuple(encoding.special_tokens_set), run.end())
        stop = run.end() - (not apart)
        parts.append(encoding.encode_to_numpy(text[done : run.start()], allowed_special="all"))
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : stop]), np.uint32))
        done = stop
    return np.concatenate([*parts, encoding.encode_to_numpy(text[done:], allowed_special="all")])


def _special_tokens(ranks_path: str) -> dict[str, int]:
    path = os.path.splitext(ranks_path)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def _encoding(ranks):
    """The vocabulary, built once in each Python worker."""
    import tiktoken

    if ranks.value is not None and id(ranks.value) not in _encodings:
        lines, special = ranks.value
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        _encodings.clear()
        _encodings[id(ranks.value)] = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens=special)
    return _encodings[id(ranks.value)]
