"""Every query over a whole table folder against a plain computation of what it returns."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from meterworks.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def vectors(spark, sf0001):
    return {r.vec_id: (r.label, np.array(r.embedding, float)) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _groups(nodes, links):
    """Smallest node that each one reaches."""
    lead = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lead[a], lead[b])
            changed |= lead[a] != low or lead[b] != low
            lead[a] = lead[b] = low
    return lead


def test_repeated_passages(spark, sf0001, docs):
    first, out = {}, {}
    words = {i: WORD.findall(text) for i, text in docs.items()}
    for i in sorted(words):
        own = words[i]
        gone = set()
        windows = [tuple(own[k : k + 50]) for k in range(len(own) - 49)]
        for k, window in enumerate(windows):
            if first.get(window, i) < i:
                gone.update(range(k, k + 50))
        for window in windows:
            first.setdefault(window, i)
        out[i] = (len(own), len(gone), _sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages(spark, sf0001).collect()}
    assert got == out and any(removed for _, removed, _ in out.values())


def test_near_duplicate_documents(spark, sf0001, docs):
    lower = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for i, text in docs.items():
        own = WORD.findall(text.translate(lower))
        sets[i] = {tuple(own[k : k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    ids = sorted(i for i in sets if sets[i])
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1 :] if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    lead = _groups(sets, links)
    rows = {r.doc_id: r for r in queries.near_duplicate_documents(spark, sf0001).collect()}
    assert links and {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {
        i: (len(sets[i]), lead[i], lead[i] == i) for i in sets}


def test_near_duplicate_embeddings(spark, sf0001, vectors):
    ids = sorted(vectors)
    unit = np.stack([vectors[i][1] / np.linalg.norm(vectors[i][1]) for i in ids])
    near = np.argwhere(np.triu(unit @ unit.T >= 0.93, 1))
    links = [(ids[a], ids[b]) for a, b in near if vectors[ids[a]][0] is not None and vectors[ids[a]][0] == vectors[ids[b]][0]]
    lead, count = _groups(vectors, links), defaultdict(int)
    for pair in links:
        for i in pair:
            count[i] += 1
    rows = queries.near_duplicate_embeddings(spark, sf0001).where("vec_id is not null").collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows if r.vec_id in vectors} == {i: (count[i], lead[i]) for i in vectors}


def test_nearest_embeddings(spark, sf0001, vectors):
    ids = np.array(sorted(vectors))
    table = np.stack([vectors[i][1] for i in ids])
    found = defaultdict(set)
    for row in queries.nearest_embeddings(spark, sf0001).collect():
        found[row.query_id].add(row.vec_id)
    hits = total = 0
    for i in ids[ids % 20 == 0]:
        scores = np.where(ids == i, -np.inf, table @ vectors[i][1])
        hits += len(found[i] & set(ids[np.argsort(-scores)[:20]].tolist()))
        total += 20
    assert total and hits / total >= 0.9


def test_encoded_documents(spark, sf0001, docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in queries.encoded_documents(spark, sf0001).collect():
        ids = model.encode(docs[row.doc_id])
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), _sha(",".join(map(str, ids))), _sha(model.decode(ids)))


def test_packed_documents(spark, sf0001, docs, tokenizer):
    rows = queries.packed_documents(spark, sf0001).collect()
    held, ends = defaultdict(int), defaultdict(list)
    for row in rows:
        ids = np.array([*tokenizer.encode(docs[row.doc_id], add_special_tokens=False).ids, 0], "<u4")
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
        held[row.sequence_id] += row.length
        ends[row.sequence_id].append((row.offset, row.offset + row.length))
    assert all(b[0] == a[1] for own in ends.values() for a, b in zip(sorted(own), sorted(own)[1:], strict=False))
    assert max(held.values()) <= 2048 and len(held) <= -(-sum(held.values()) // 2048) + 1


def test_pipeline_keeps_every_token_of_what_stays(spark, sf0001, docs, tokenizer):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    ids = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(row.ids) == row.length and len(ids[row.doc_id]) == row.start
        ids[row.doc_id] += row.ids
    texts = {i: tokenizer.decode(own[:-1], skip_special_tokens=False) for i, own in ids.items()}
    assert ids.keys() <= docs.keys() and len(ids) > 0.7 * len(docs)
    # Most documents have nothing that an earlier one has, and come through unchanged.
    assert sum(text == docs[i] for i, text in texts.items()) > 0.6 * len(texts)
    assert all(len(text) <= len(docs[i]) for i, text in texts.items())
