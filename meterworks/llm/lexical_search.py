"""Ranked search for the terms of many items at once, by scanning the documents' text.

One automaton finds the terms of all items. No index of the documents is built: a first scan
counts what the weights need, a second one scores, and each task hands on only its best
documents of every item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bytes of a term become themselves or a small letter, all others a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Scores of so many pairs of document and item are held at once.
CELLS = 2_000_000
# What is counted besides the numbered terms.
DOCUMENTS, LENGTHS = -1, -2


class Items(NamedTuple):
    """Terms of a block of items; term ``i`` is in ``item[first[i]:first[i + 1]]``, ``times`` each."""

    ids: pa.Array
    terms: list[str]
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray


def ranked_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, item_col: str = "item_id",
    item_text_col: str = "text", top: int = 10, block_bytes: int = 4 << 20,
) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item id, ``rank``, document id, ``score``.

    Terms are runs of letters, digits and characters outside ASCII; only A-Z are lower-cased.
    A document's score sums, over the item's terms with repeats, the term's weight by its
    rarity times its frequency, which counts less the more often it occurs and the longer the
    document is. All but the logarithm is whole-number arithmetic. Equal scores go by
    ascending document id.

    Texts without terms, null ones included, score nothing and are no documents in the
    counts. Items without matches have no rows. Rows that repeat an item's id are one item with the
    terms of all its different texts. Rows that repeat a document's id are documents of their
    own; those without an id are counted, but never ranked.

    Items are searched in blocks of about ``block_bytes`` of text, which bounds what is sent to
    the executors. Each block scans the documents twice.
    """
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    found = [_search(texts, items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k), top) for k in range(blocks)]
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"item": item_col, "id": id_col})


def _search(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    table = _items(items.groupBy("item").agg(F.collect_set("text").alias("texts")).toArrow())
    block = context.broadcast(table)
    parts = docs.select("text").mapInArrow(lambda batches: _count(batches, block.value), "term int, n long")
    counts = {row["term"]: row["n"] for row in parts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n, length = counts.get(DOCUMENTS, 0), counts.get(LENGTHS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(table.terms))], np.int64)
    statistics = context.broadcast((n, length, weights))

    kinds = {field.name: field.dataType.simpleString() for field in [*items.schema, *docs.schema]}
    best = docs.where("id is not null").mapInArrow(
        lambda batches: _score(batches, block.value, *statistics.value, top),
        f"item_no int, item {kinds['item']}, id {kinds['id']}, score long")
    order = Window.partitionBy("item_no").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item", "rank", "id", "score")


def term_text(text: str) -> str:
    """The text's terms with spaces around each; every other character is a space."""
    return f" {text.encode().translate(_TERM_BYTES).decode()} "


def _items(table: pa.Table) -> Items:
    terms: dict[str, int] = {}
    found = []
    for number, texts in enumerate(table["texts"].to_pylist()):
        counts = Counter(term for text in texts for term in term_text(text).split(" ") if term)
        found += [(terms.setdefault(term, len(terms)), number, n) for term, n in counts.items()]
    term, item, times = np.array(sorted(found), np.int64).reshape(-1, 3).T
    return Items(table["item"].combine_chunks(), list(terms), np.searchsorted(term, np.arange(len(terms) + 1)), item, times)


def _finder(terms: list[str]):
    """An automaton that finds terms only where spaces guard both their ends."""
    import ahocorasick

    finder = ahocorasick.Automaton()
    finder.add_word("\0", 0)  # not in any searched text, but there must be a word
    for i, term in enumerate(terms):
        finder.add_word(f" {term} ", i)
    finder.make_automaton()
    return finder


def _matches(batch: pa.RecordBatch, finder) -> Iterator[tuple[int, Counter]]:
    """How many terms each text has, and how often each of the items' terms."""
    for text in batch.column("text"):
        text = term_text(text.as_py())
        space = np.frombuffer(text.encode(), np.uint8) == 32
        yield int(np.count_nonzero(space[:-1] & ~space[1:])), Counter(map(itemgetter(1), finder.iter(text)))


def _count(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """Documents with each term, documents with any term, and the terms of all of them."""
    finder, found = _finder(items.terms), Counter()
    for batch in batches:
        for n, terms in _matches(batch, finder):
            if n:
                found.update(terms.keys())
                found[DOCUMENTS] += 1
                found[LENGTHS] += n
    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], ["term", "n"])


def _score(
    batches: Iterator[pa.RecordBatch], items: Items, documents: int, length: int, weights: np.ndarray, top: int
) -> Iterator[pa.RecordBatch]:
    """The best documents of each item among a task's rows."""
    finder, n_items = _finder(items.terms), len(items.ids)
    best, worst = None, np.ones(n_items, np.int64)
    for whole in batches:
        for start in range(0, len(whole), max(1, CELLS // max(1, n_items))):
            batch = whole.slice(start, max(1, CELLS // max(1, n_items)))
            row, term, times, norm = [], [], [], []
            for i, (n, terms) in enumerate(_matches(batch, finder)):
                row += [i] * len(terms)
                term += terms.keys()
                times += terms.values()
                norm += [25 + 75 * n * documents // length] * len(terms) if terms else []
            if not row:
                continue
            row, term, times, norm = (np.array(x, np.int64) for x in (row, term, times, norm))
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm))
            # Deal each match out to the items that have its term.
            width = items.first[term + 1] - items.first[term]
            match = np.repeat(np.arange(len(term)), width)
            place = np.arange(len(match)) - np.repeat(np.cumsum(width) - width, width) + items.first[term][match]
            scores = np.zeros((len(batch), n_items), np.int64)
            np.add.at(scores, (row[match], items.item[place]), value[match] * items.times[place])
            row, item = np.nonzero(scores >= worst)
            found = pd.DataFrame({"item_no": item, "score": scores[row, item]})
            found["id"] = batch.column("id").take(pa.array(row)).to_pandas()
            best = found if best is None else pd.concat([best, found])
            best = best.sort_values(["item_no", "score", "id"], ascending=[True, False, True])
            place = best.groupby("item_no").cumcount()
            best = best[place < top]
            last = best[place[place < top] == top - 1]
            worst[last["item_no"]] = last["score"]
    if best is not None:
        ids = pa.array(best["id"], batch.schema.field("id").type)
        columns = [pa.array(best["item_no"], pa.int32()), items.ids.take(pa.array(best["item_no"])), ids, pa.array(best["score"], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["item_no", "item", "id", "score"])
