"""Encoding texts to the ids of a sentence-piece BPE model, and back, with NumPy.

Texts are split before each run of spaces, which no piece crosses. Every different word of
a stretch of text is merged once, all words side by side in flat arrays.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.words import range_hashes, ranges, slices, text_bytes

SPACE = "▁"  # how pieces write a space
NONE = np.int64(1 << 40)
CACHED_WORDS = 300_000  # in each task; beyond that, it starts over


class Merges(NamedTuple):
    """A model's merges. Symbols are pieces by their id, then characters that aren't pieces."""

    pairs: np.ndarray  # sorted: left symbol * 2^32 + right symbol
    result: np.ndarray  # symbol that a pair makes
    rank: np.ndarray  # the lower, the earlier a pair is merged
    symbols: np.ndarray  # by code point: symbol, or -1
    characters: np.ndarray  # by symbol beyond the pieces: code point
    byte_ids: np.ndarray
    pieces: list[bytes]  # by id: the bytes that it stands for


def load_merges(model: bytes) -> Merges:
    """Read pieces and scores of a model, and list each way to make a piece of two symbols."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = model.vocab_size()
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)]
    symbols = {model.id_to_piece(i): i for i in range(n) if not special[i]}
    pieces = [(text, i) for text, i in symbols.items() if len(text) > 1]
    scores = np.array([-model.get_score(i) for i in range(n)])
    _, ranks = np.unique(scores, return_inverse=True)
    characters = sorted({c for text, _ in pieces for c in text} - symbols.keys())
    symbols |= {c: n + k for k, c in enumerate(characters)}
    made = sorted(
        (symbols[text[:k]] << 32 | symbols[text[k:]], i, int(ranks[i]))
        for text, i in pieces for k in range(1, len(text)) if text[:k] in symbols and text[k:] in symbols)
    pairs, result, rank = (np.array(x, np.int64).reshape(-1) for x in (zip(*made, strict=True) if made else ((), (), ())))
    by_character = np.full(0x110000, -1, np.int64)
    for text, i in symbols.items():
        if len(text) == 1:
            by_character[ord(text)] = i
    by_character[ord(" ")] = by_character[ord(SPACE)]
    byte_ids = np.zeros(256, np.int64)
    texts = []
    for i in range(n):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            texts.append(bytes([int(piece[1:-1], 16)]))
        else:
            texts.append(b"" if model.is_control(i) else piece.replace(SPACE, " ").encode())
    return Merges(pairs, result, rank, by_character, np.array([ord(c) for c in characters], np.int64), byte_ids, texts)


def merge_words(words: list[str], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and how many each has.

    Each round finds the pair with the lowest rank in every word and merges it wherever it
    stands there, from the left. Where that opens a merge with a neighbour that comes no
    later, the rest of the word waits for the next round, so that the result is that of
    merging one pair at a time.
    """
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    symbol = merges.symbols[points]
    # A character in no piece never merges; it is kept as its code point, made negative.
    symbol = np.where(symbol < 0, -1 - points, symbol)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    pair = _pairs(symbol[:-1], symbol[1:], word[:-1] == word[1:], merges)
    pair = np.append(pair, -1) if len(symbol) else pair
    while len(symbol):
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        rank = np.where(pair >= 0, merges.rank[pair], NONE) if len(merges.rank) else np.full(len(pair), NONE)
        best = np.minimum.reduceat(rank, first)
        open_ = best < NONE
        size = np.diff(np.append(first, len(symbol)))
        if not open_.all():
            over = np.repeat(~open_, size)
            done.append((word[over], symbol[over]))
            keep = ~over
            word, symbol, pair, rank = word[keep], symbol[keep], pair[keep], rank[keep]
            best, size = best[open_], size[open_]
            if not len(symbol):
                break
        at = _places(word, symbol, pair, np.flatnonzero(rank == np.repeat(best, size)), merges)
        symbol[at] = merges.result[pair[at]]
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        changed = np.zeros(len(symbol), bool)
        changed[at] = True
        word, symbol, pair, changed = word[keep], symbol[keep], pair[keep], changed[keep]
        again = np.flatnonzero(changed | np.append(changed[1:], False))
        right = np.minimum(again + 1, len(symbol) - 1)
        pair[again] = _pairs(symbol[again], symbol[right], (word[again] == word[right]) & (right > again), merges)
    if not done:
        return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
    word, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    return _with_bytes(word[order], symbol[order], len(words), merges)


def _places(word: np.ndarray, symbol: np.ndarray, pair: np.ndarray, at: np.ndarray, merges: Merges) -> np.ndarray:
    """Those of the lowest-ranking pairs that merge before anything else does in their word."""
    # Different pairs may share a rank; only the leftmost pair of a word has its turn.
    new = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
    lead = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    other = pair[at] != pair[at[lead]]
    if other.any():
        stop = np.full(len(at), len(at))
        np.minimum.at(stop, lead[other], np.flatnonzero(other))
        keep = np.arange(len(at)) < stop[lead]
        at, new = at[keep], new[keep]
    # Of overlapping places (aaa) every other one merges, from the left.
    start = new | np.concatenate(([True], np.diff(at) != 1))
    run = np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))
    keep = (np.arange(len(at)) - run) % 2 == 0
    at, new = at[keep], new[keep]
    if new.all():
        return at
    made, last = merges.result[pair[at]], len(symbol) - 1
    left = np.where(np.concatenate(([False], np.diff(at) == 2)), made, symbol[at - 1])
    right = np.minimum(at + 2, last)
    before = _pairs(left, made, (at > 0) & (word[at - 1] == word[at]), merges)
    after = _pairs(made, symbol[right], (at + 2 <= last) & (word[right] == word[at]), merges)
    own = merges.rank[pair[at]]
    sooner = ((before >= 0) & (merges.rank[before] <= own)) | ((after >= 0) & (merges.rank[after] <= own))
    # A place merges unless one to its left in the same word opened a sooner merge.
    opened = np.cumsum(sooner) - sooner
    lead = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    return at[opened == opened[lead]]


def _pairs(left: np.ndarray, right: np.ndarray, together: np.ndarray, merges: Merges) -> np.ndarray:
    """Number of each pair in the list of merges, or -1."""
    out = np.full(len(left), -1, np.int64)
    valid = np.flatnonzero(together & (left >= 0) & (right >= 0))
    key = left[valid] << 32 | right[valid]
    at = np.minimum(np.searchsorted(merges.pairs, key), max(len(merges.pairs) - 1, 0))
    if len(merges.pairs):
        out[valid] = np.where(merges.pairs[at] == key, at, -1)
    return out


def _with_bytes(word: np.ndarray, symbol: np.ndarray, n: int, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that aren't pieces by the ids of their UTF-8 bytes."""
    known = len(merges.pieces)
    odd = np.flatnonzero((symbol < 0) | (symbol >= known))
    if len(odd):
        points = np.where(symbol[odd] < 0, -1 - symbol[odd], merges.characters[np.maximum(symbol[odd] - known, 0)] if len(merges.characters) else 0)
        encoded = [chr(point).encode() for point in points]
        size = np.ones(len(symbol), np.int64)
        size[odd] = [len(x) for x in encoded]
        start = np.cumsum(size) - size
        word, symbol = np.repeat(word, size), np.repeat(symbol, size)
        at = np.repeat(start[odd] - np.cumsum(size[odd]) + size[odd], size[odd]) + np.arange(size[odd].sum())
        symbol[at] = merges.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
    return symbol, np.bincount(word, minlength=n)


class Encoder:
    """Encodes texts word by word, and remembers the words it has met."""

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.start, self.count, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        # The model puts a space before every text that isn't empty.
        empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty))
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        space = data == 0x20
        begins = space & ~np.concatenate(([False], space[:-1]))
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        begin = np.flatnonzero(begins)
        end = np.append(begin[1:], len(data))
        _, first, word = np.unique(range_hashes(data, begin, end), return_index=True, return_inverse=True)
        if _same_bytes(data, begin, end, first[word]):
            slot = self._slots([data[begin[i] : end[i]].tobytes() for i in first])[word]
        else:  # different words share a hash
            slot = self._slots([data[a:b].tobytes() for a, b in zip(begin, end, strict=True)])
        count = self.count[slot]
        before = np.cumsum(count) - count
        ids = self.ids[np.repeat(self.start[slot] - before, count) + np.arange(count.sum())]
        return ids.astype(np.int32), np.append(before, count.sum())[np.searchsorted(begin, offsets)]

    def _slots(self, words: list[bytes]) -> np.ndarray:
        """Where the ids of each word are kept; new words are merged first."""
        if len(self.slots) > CACHED_WORDS:
            self._forget()
        new = list(dict.fromkeys(word for word in words if word not in self.slots))
        if new:
            ids, count = merge_words([word.decode() for word in new], self.merges)
            self.slots.update(zip(new, range(len(self.count), len(self.count) + len(new)), strict=True))
            self.start = np.append(self.start, len(self.ids) + np.cumsum(count) - count)
            self.count, self.ids = np.append(self.count, count), np.append(self.ids, ids)
        return np.array([self.slots[word] for word in words], np.int64)


def _same_bytes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, like: np.ndarray) -> bool:
    """Whether each range has the bytes of the range with the number in ``like``; the ranges follow one another."""
    size = end - begin
    if (size != size[like]).any():
        return False
    other = np.repeat(begin[like] - begin, size) + np.arange(begin[0] if len(begin) else 0, end[-1] if len(end) else 0)
    return bool((data[other] == data[begin[0] : end[-1]]).all())


def decode_ids(ids: np.ndarray, pieces: list[bytes]) -> str:
    """The text of the ids, without the space that encoding puts first."""
    text = b"".join([pieces[i] for i in ids.tolist()])
    return text.removeprefix(b" ").decode("utf-8", "replace")


def _model(docs: DataFrame, path: str | None) -> Broadcast:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(load_merges(file.read()))


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "ids", *, model_path: str | None = None) -> DataFrame:
    """The input rows with the text's ids in ``ids_col`` (replaced if it exists).

    Gives what the sentencepiece library gives for the model, without begin or end ids. A null
    or empty text has no ids. ``model_path`` is by default ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names; the model must be BPE with byte fallback that adds a
    space before texts and otherwise leaves them as they are. Rows are handled one by one,
    so repeated rows and null ids need no rule.
    """
    model = _model(docs, model_path)
    names = [c for c in docs.columns if c != ids_col]
    schema = docs.select(*names, F.array(F.lit(0)).alias(ids_col)).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value)
        for batch in batches:
            for start, stop in slices(batch.column(text_col)):
                part = batch.slice(start, stop - start)
                ids, offsets = encoder.encode(part.column(text_col))
                ids = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), ids], [*names, ids_col])

    return docs.mapInArrow(encode, schema)


def decode_texts(docs: DataFrame, ids_col: str = "ids", text_col: str = "text", *, model_path: str | None = None) -> DataFrame:
    """The input rows with the text of the ids in ``text_col`` (replaced if it exists).

    Null ids give an empty text. Bytes that are no valid UTF-8 become replacement characters.
    """
    model = _model(docs, model_path)
    names = [c for c in docs.columns if c != text_col]
    schema = docs.select(*names, F.lit("").alias(text_col)).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch.column(ids_col)), 0).to_numpy(zero_copy_only=False)
            for start, stop in ranges(lengths * np.int64(4)):
                part = batch.slice(start, stop - start)
                flat = part.column(ids_col).flatten().to_numpy(zero_copy_only=False)
                stops = np.cumsum(lengths[start:stop])
                starts = np.concatenate(([0], stops[:-1]))
                texts = [decode_ids(flat[a:b], model.value.pieces) for a, b in zip(starts, stops, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(texts, pa.string())], [*names, text_col])

    return docs.mapInArrow(decode, schema)
