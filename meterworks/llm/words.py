"""Words of a text column as flat NumPy arrays of 64-bit hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Those six bytes never occur inside a multi-byte
UTF-8 character, so the bytes of a text can be split without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
# Words are hashed as polynomials in two bases modulo a prime, which has no weak inputs as powers of 2 have.
_PRIME = (1 << 31) - 1
_BASES = (0x5BD1E995 % _PRIME, 0x2C1B3C6D)


class Words(NamedTuple):
    """Words of consecutive texts; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit (in place)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _reduced(x: np.ndarray) -> np.ndarray:
    """The numbers modulo the prime (in place)."""
    for _ in range(2):
        high = x >> np.uint64(31)
        x &= np.uint64(_PRIME)
        x += high
    x[x == _PRIME] = 0
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = _reduced(out[:more] * np.uint64(pow(base, done, _PRIME)))
        done += more
    return out


_tables: dict[int, np.ndarray] = {}


def _table(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo the prime; the usual length is kept, longer ones are made anew."""
    if n > 2 * SLICE_BYTES:
        return _powers(base, n)
    if base not in _tables:
        _tables[base] = _powers(base, 2 * SLICE_BYTES)
    return _tables[base]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about a megabyte each, so that work arrays stay small.

    A longer text gets a range of its own.
    """
    if len(texts):
        yield from ranges(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))


def ranges(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about a megabyte each, from the bytes of every row."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield start, stop
        start = stop


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of the texts; ``lower`` first maps A-Z to a-z."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    inside = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begin = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hashes = range_hashes(_LOWER[data] if lower else data, begin, end)
    return Words(hashes, np.searchsorted(begin, offsets), begin, end, data)


def range_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each range; equal bytes have equal hashes wherever they stand."""
    plain, out = data.astype(np.uint64) + np.uint64(1), np.zeros(len(begin), np.uint64)
    for base in _BASES:
        values = plain * _table(base, len(data))[: len(data)]
        if len(data) >= 1 << 24:  # else the sum of products below 2^40 fits
            values = _reduced(values)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=total[1:])
        own = _reduced(total[end] - total[begin]) * _table(pow(base, -1, _PRIME), len(data))[begin]
        out = out << np.uint64(31) | _reduced(own)
    return mix(out)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, from batches sorted by ``key``, and where each group ends."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        keys = rows[key].to_numpy()
        ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        # The last group may go on in the next batch.
        whole = int(ends[-1]) if len(ends) else 0
        held = rows.slice(whole)
        if whole:
            yield rows.slice(0, whole), ends
    if held is not None:
        yield held, np.array([len(held)])


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words, by the run's first word."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out *= np.uint64(_BASE)
        out += hashes[i : i + n]
    return mix(out)


def runs_in_texts(words: Words, width: int) -> np.ndarray:
    """First words of all runs of ``width`` words that lie within one text."""
    starts = np.arange(max(0, len(words.hashes) - width + 1))
    last = np.repeat(words.first[1:], np.diff(words.first))[: len(starts)] - width
    return starts[starts <= last]
