"""Removal of repeated text against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterworks.llm import neighbours
from meterworks.llm.embedding_dedup import caps, near_duplicate_vectors
from meterworks.llm.line_dedup import deduplicate_lines
from meterworks.llm.minhash_dedup import drop_near_duplicates, near_duplicate_groups
from meterworks.llm.neighbours import nearest_vectors
from meterworks.llm.substring_dedup import deduplicate_substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, row string"


def corpus() -> list[tuple]:
    rng = random.Random(3)

    def new(n: int) -> list[str]:
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    shared = new(70)
    docs = [" ".join(new(rng.randint(1, 200))) for _ in range(20)]
    docs += [" ".join(new(20) + shared + new(30)) for _ in range(8)]
    base = new(160)
    for edits in (1, 2, 4, 6, 9, 12):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
        docs.append("\t".join(copy))
    docs += [docs[0], docs[0], " ".join(base), "same " * 300, "x " + "same " * 120, "", None, " \n ", "Ünï cödé"]
    rows = [(i, text, "kept?", None) for i, text in enumerate(docs)]
    return [*rows, rows[3], (None, docs[0], "kept?", None)]


def test_substrings_match_brute_force(spark):
    rows = corpus()
    # Made-up words that end in or consist of white space which doesn't separate words.
    odd = ["own\u00a0", "\u3000", "\x85\u2028\x1c\x1f"]
    rows += [(100 + n, " ".join(odd[:n]) + " \n" + " ".join(WORD.findall(rows[20][1])[20:90]), "kept?", None) for n in (1, 2, 3)]
    first = {}
    words = {i: WORD.findall(t or "") for i, t, *_ in rows if i is not None}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    for crowded in (1000, 1):
        docs = spark.createDataFrame(rows, SCHEMA)
        got = deduplicate_substrings(docs, crowded=crowded).collect()
        assert len(got) == len(rows)
        for row in got:
            if row.doc_id is None:
                assert row.text == rows[0][1] and row.n_removed == 0
                continue
            own, gone = words[row.doc_id], set()
            for k in range(len(own) - 49):
                if first[tuple(own[k : k + 50])] < row.doc_id:
                    gone.update(range(k, k + 50))
            assert (row.n_words, row.n_removed) == (len(own), len(gone))
            assert WORD.findall(row.text or "") == [w for k, w in enumerate(own) if k not in gone]


def test_near_duplicates_match_brute_force(spark):
    rows = corpus()
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        if i is not None:
            sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (row.component_id == row.doc_id)
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == {None, *(i for i in sets if group[i] == i)}


def test_lines(spark):
    rows = [(1, "a\nb\nc\nd", "", ""), (2, "x\na\nb\nc\nd\ny", "", ""), (3, "a\nb", "", ""), (4, "r\n" * 9 + "end", "", ""),
            (5, None, "", ""), (6, "", "", ""), (None, "a\nb\nc\nd", "", ""), (1, "a\nb\nc\nd", "", "")]
    got = {(r.doc_id, r.text, r.lines_removed) for r in deduplicate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, "a\nb\nc\nd", 0), (2, "x\ny", 4), (3, "a\nb", 0), (4, "r\nr\nr\nend", 6), (5, None, 0), (6, "", 0),
                   (None, "a\nb\nc\nd", 0)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert deduplicate_lines(docs).count() == deduplicate_substrings(docs).count() == near_duplicate_groups(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(vectors).count() == 0
    assert nearest_vectors(vectors, F.lit(True)).count() == 0


@pytest.mark.parametrize("block", [neighbours.ROWS, 300])
def test_nearest_of_equal_vectors_have_the_smallest_ids(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "ROWS", block)
    rng = np.random.default_rng(8)
    kinds = rng.standard_normal((7, 64))
    data = {int(i): kinds[n % 7] for n, i in enumerate(rng.permutation(1001))}
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in data.items()], "vec_id long, embedding array<double>")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        got = nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect()
    finally:
        spark.conf.set(coalesce, before)
    for query in range(0, 1001, 20):
        scores = {i: math.fsum(x * data[query]) for i, x in data.items() if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:20]
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == best


def test_vectors_near_the_limit(spark):
    rng = np.random.default_rng(5)
    rows, pairs = [], 600
    for i in range(pairs):
        x, y = rng.standard_normal((2, 64))
        x /= np.linalg.norm(x)
        y -= (y @ x) * x
        y /= np.linalg.norm(y)
        cosine = 0.931 if i % 2 else 0.929
        rows += [(2 * i, x.tolist(), 1), (2 * i + 1, (3 * (cosine * x + np.sqrt(1 - cosine**2) * y)).tolist(), 1)]
    odd = [None, [0.0] * 64, [float("nan")] * 64, [None] * 64]
    rows += [(10_000 + i, x, 1) for i, x in enumerate(odd)] + [(10_010, rows[2][1], 2), (10_011, rows[2][1], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(vectors).collect()}
    assert len(got) == len(rows)
    linked = {i for i, r in got.items() if r.n_links}
    assert all(i < 2 * pairs and i // 2 % 2 for i in linked)
    assert len(linked) >= 0.98 * pairs
    nearest = nearest_vectors(vectors, F.col("vec_id") % 50 == 0, k=5).collect()
    data = {i: np.array(x) for i, x, _ in rows if x not in odd}
    hits = 0
    for query in {r.query_id for r in nearest}:
        best = sorted((i for i in data if i != query), key=lambda i: (-(data[i] @ data[query]), i))[:5]
        hits += len({r.vec_id for r in nearest if r.query_id == query} & set(best))
    assert hits >= 0.9 * len(nearest)


def test_equal_vectors_count_as_links(spark):
    x = np.random.default_rng(6).standard_normal(64)
    near = x + 0.1 * np.random.default_rng(7).standard_normal(64)
    rows = [(i, x.tolist(), 1) for i in range(10, 3010)] + [(5, near.tolist(), 1), (7, near.tolist(), 1), (7, near.tolist(), 1)]
    rows += [(1, x.tolist(), 2), (None, x.tolist(), 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(rows)
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == {
        (1, 0, 1, True), (None, 0, None, True), (5, 3001, 5, True), (7, 3001, 5, False), *((i, 3001, 5, False) for i in range(10, 3010))}


@pytest.mark.parametrize("words", [64, 300, 900])
def test_filters_of_larger_tables_still_catch_pairs(words):
    rng = np.random.default_rng(words)
    x, y = rng.standard_normal((2, 1000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1)[:, None] * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    left, right = caps(x, words), caps(0.93 * x + math.sqrt(1 - 0.93**2) * y, words)
    shared = sum(len(np.intersect1d(a, b)) > 0 for a, b in zip(left, right, strict=True))
    unrelated = sum(len(np.intersect1d(a, b)) > 0 for a, b in zip(left, left[1:], strict=False))
    assert shared >= 980 and unrelated <= 3000 / words
    assert np.mean([len(own) for own in left]) < 80


def test_queries_visit_only_regions_that_can_matter(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS", 250)
    rng = np.random.default_rng(9)
    table = np.repeat(rng.standard_normal((80, 64)), 50, 0)
    table += 0.1 * rng.standard_normal(table.shape)
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    visits = []
    meet = neighbours._meet

    def counted(data, queries):
        visits.append(queries.count())
        return meet(data, queries)

    monkeypatch.setattr(neighbours, "_meet", counted)
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(table)], "vec_id long, embedding array<double>")
    got = nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 4000, 20):
        scores = np.where(np.arange(4000) == query, -np.inf, table @ table[query])
        hits += len({r.vec_id for r in got if r.query_id == query} & set(np.argsort(-scores)[:20].tolist()))
    assert len(got) == 4000 and hits >= 0.9 * len(got)
    # There are 16 regions and 200 queries.
    assert visits[0] == 200 and sum(visits) < 200 * 16 / 2
