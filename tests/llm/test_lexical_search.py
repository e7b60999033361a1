"""Ranked search against a plain computation; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from meterworks.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
ODD = ["", None, " ", "--- !", "É é ab 　", "ab" * 5000, "A_b a'b", "a\0b", "ab ab,ab", "ß ẞ İ"]


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _ranked(docs, items, top):
    docs = [(i, _terms(text)) for i, text in docs]
    docs = [(i, terms) for i, terms in docs if terms]
    n, length = len(docs), sum(sum(terms.values()) for _, terms in docs)
    df = Counter(term for _, terms in docs for term in terms)
    out = []
    for item, text in items:
        scores = []
        for i, terms in docs:
            m = 25 + 75 * sum(terms.values()) * n // length
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t, times in _terms(text).items())
            if score:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def test_ranking_equals_plain_computation(spark):
    rng = random.Random(5)
    words = ["ab", "AB", "a", "b", "é", "ba-ab", "x1", "日本", "a'b", "zz.", "ß", *(f"w{i}" for i in range(40))]
    def text():
        return rng.choice(" \n,").join(rng.choice(words) for _ in range(rng.randint(1, 30)))

    docs = [(i, text()) for i in range(400)] + [(400 + i, t) for i, t in enumerate(ODD)] + [(500 + i, "ab w1 zz") for i in range(30)]
    items = [(i, text()) for i in range(25)] + [(30 + i, t) for i, t in enumerate(ODD)] + [(50, "w1 w1"), (51, "unheard of")]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, item string").repartition(6)
    table = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    for top, block_bytes in ((10, 1 << 20), (3, 2000)):
        result = ranked_documents(frame, table, top=top, block_bytes=block_bytes)
        assert result.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, result.collect())) == _ranked(docs, items, top)


def test_search_without_documents_items_or_ids(spark):
    docs = spark.createDataFrame([("x", "a b"), (None, "a"), ("y", "c")], "doc_id string, text string")
    items = spark.createDataFrame([(None, "A"), (2, None)], "item_id int, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in ranked_documents(docs, items).collect()] == [(None, 1, "x")]
    assert ranked_documents(docs.limit(0), items).collect() == []
    assert ranked_documents(docs, items.limit(0)).collect() == []
