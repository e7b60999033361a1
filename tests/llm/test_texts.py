"""Scores, page text, packing and the piece codec; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from meterworks.llm.html_text import extract_text, main_text
from meterworks.llm.packing import best_fit, pack_documents, token_sequences
from meterworks.llm.piece_codec import decode_texts, encode_texts
from meterworks.llm.quality import quality_scores
from meterworks.llm.toxicity import _Clauses, toxicity_scores
from meterworks.llm.words import split_words

ODD = ["", None, " ", "  a  b ", "\n\t", "日本語 ▁ 😀 é", "<s> <|endoftext|>", "a  <|endoftext|>  b<|endoftext|><|endoftext|>",
       "aaaa" * 40, " " * 40, "ab" * 3000]


@pytest.mark.parametrize(("score", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_held_out_accuracy(spark, data_root, score, label):
    folder = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(str(folder / f"{name}.parquet")) for name in ("documents", "labels"))
    got = score(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert got["score"].between(0, 1).all()
    assert (got["predicted"] == got[label]).mean() > 0.97


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(ODD)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (toxicity_scores, quality_scores):
        assert score(docs, labels).count() == len(ODD)


def test_page_text(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="side-bar ad">Buy</div><div id=main><h1>A title</h1><p>First &amp; long <b>para</b>graph,<br>with words
    <p>Second one</div><div class="comments"><p>Nice article, I read it all twice</div><footer>&copy; 2026</footer>"""
    assert main_text(page) == "A title\nFirst & long paragraph, with words\nSecond one"
    pages = spark.createDataFrame([(None, page), (1, None), (1, ""), (2, "<p>cut <b"), (3, "plain")], "page_id long, html string")
    assert [r.text for r in extract_text(pages).collect()][1:] == ["", "", "cut", "plain"]


@pytest.mark.parametrize("tag", ["div", "article", "main"])
def test_page_text_keeps_short_blocks_around_the_densest(tag):
    body = "\n".join(f"{i} " + "long paragraph " * 20 for i in range(10))
    paragraphs = "".join(f"<p>{line}</p>" for line in body.split("\n"))
    page = f"""<body><div><a href=/a>Home</a> <a href=/b>Contact</a></div><{tag}><h1>A title</h1><p>Short lead</p>Own text
    <div>{paragraphs}</div><section><h2>Note</h2><p>Few words</p></section><div class="ad">Buy</div></{tag}></body>"""
    lines = [line.strip() for line in body.split("\n")]
    assert main_text(page).split("\n") == ["A title", "Short lead", "Own text", *lines, "Note", "Few words"]


@pytest.mark.parametrize("start", [
    '<div class="post has-comments">', '<div class="content no-sidebar">', '<div id="layout-sidebar-right">', "<form>",
    '<div class="sidebar">', "<article><form>",
])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_page_text_survives_wrappers_named_like_asides(start, inner):
    text = "Some words of the article. " * 9
    page = f"""<body><nav><a href=/>Home</a></nav>{start}<{inner}><h1>A title</h1><p>{text}</p></{inner}>
    <div class="share">Tell others</div>"""
    assert main_text(page) == f"A title\n{text.strip()}"


def test_page_text_leaves_out_long_asides():
    long = "<p>" + "Others have much to say. " * 40 + "</p>"
    article = "<article><h1>A title</h1><p>Some words of the article</p>{}</article>"
    for page in (article.format(f'<div class="comments">{long}</div>'), article.format("") + f'<div class="cookie">{long}</div>',
                 article.format("") + f"<aside>{long}</aside>"):
        assert main_text(f"<body>{page}</body>") == "A title\nSome words of the article"


@pytest.mark.parametrize("aside", ['<div class="header">', '<div id="site-header">', '<div class="topbar">', '<div class="advert-box">', '<p class="user-comments">'])
def test_page_text_leaves_out_named_parts(aside):
    text = "Some words of the page. " * 30
    assert main_text(f"<body>{aside}Not of the text</div></p><div><h1>A title</h1><p>{text}</p></div></body>") == f"A title\n{text.strip()}"


def test_page_text_of_open_elements_takes_linear_time():
    start = time.time()
    assert main_text("<div>" * 100_000 + "deep") == main_text("<ul><li>" * 50_000 + "deep") == "deep"
    assert time.time() - start < 20


def test_codec_equals_library(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab thein\n .é日😀▁<>0x") for _ in range(rng.randint(1, 80))) for _ in range(500)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    for row in decode_texts(encode_texts(docs), text_col="decoded").collect():
        want = model.encode(row.text or "")
        assert (row.ids, row.decoded) == (want, model.decode(want))


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(ODD)], "doc_id long, text string")
    pieces = pack_documents(docs, capacity=64, keep_ids=True).cache()
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in enumerate(ODD):
        own = [r for r in rows if r.doc_id == i]
        assert [t for r in own for t in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in own[1:])
    sequences = {r.sequence_id: r.ids for r in token_sequences(pieces).collect()}
    assert all(sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows)
    assert max(map(len, sequences.values())) <= 64


def test_long_white_space_gets_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    space = " " * 1_200_000
    texts = [space, f"a{space}b", f"{space}<|endoftext|>{space}\n", "\n" * 30_000 + "\u3000" * 3 + "x", "\x1c" * 20_000 + " x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = {i: [] for i in range(len(texts))}
    for row in sorted(pack_documents(docs, keep_ids=True).collect(), key=lambda r: r.piece):
        ids[row.doc_id] += row.ids
    for i, text in enumerate(texts):
        assert ids[i] == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_packing_needs_hardly_more_sequences_than_tokens_fill():
    rng = np.random.default_rng(3)
    lengths = np.sort(np.minimum(rng.lognormal(5.5, 1, 8000).astype(int) + 1, 2048))[::-1]
    bins, _ = best_fit(lengths, (2048, 2048, 2048**2))
    assert bins.max() + 1 <= np.ceil(lengths.sum() / 2048) + 1


def test_best_fit_respects_every_limit():
    lengths = np.sort(np.random.default_rng(2).integers(1, 100, 500))[::-1]
    bins, offset = best_fit(lengths, (100, 3, 6000 + 4000))
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 10_000
        assert sorted(offset[bins == b]) == sorted(np.cumsum(own) - own)


@pytest.mark.parametrize(("score", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_scores_learn_from_long_texts(spark, score, label):
    """All labelled texts are long; the words are made up."""
    rng = random.Random(6)
    good, bad = ([f"{a}{b}" for a in start for b in ("bram", "dolt", "fenk", "gosp", "hurl")] for start in (("mi", "na", "so"), ("xu", "zor", "qua")))
    docs, labels = [], []
    for i in range(120):
        kind = i % 2
        words = rng.choices(good if kind == (label == "quality") else bad, k=4000)
        docs.append((i, "you " + ". you ".join(words)))
        labels.append((i, kind, kind))
    got = score(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = got.where("held_out").collect()
    assert len(rows) > 10 and all(r.predicted == r.doc_id % 2 for r in rows)


def test_threats_in_any_form_and_short_insults():
    clauses = _Clauses({"ass": 5.0})
    assert all(clauses.weigh(f"he {verb} you") > 0 for verb in ("kills", "killed", "stabbed", "beating"))
    assert clauses.weigh("i assume you know") == clauses.weigh("a stable for you") == 0
    assert clauses.weigh("you ass") > 0


def test_words_that_differ_in_a_regular_way_stay_apart(spark):
    """Sums of powers modulo a power of 2 are equal for these two words, whatever the base."""
    import sentencepiece

    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts = [one, one.translate({97: 98, 98: 97}), f"{one} {one.translate({97: 98, 98: 97})} {one}"]
    assert len(set(split_words(pa.array(texts)).hashes.tolist())) == 2
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert all(row.ids == model.encode(row.text) for row in encode_texts(docs).collect())


def test_codec_when_hashes_are_equal(monkeypatch):
    from meterworks.llm import piece_codec

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = piece_codec.Encoder(piece_codec.load_merges(file.read()))
    texts = pa.array(["one two three two", "", "six one tow"])
    ids, offsets = encoder.encode(texts)
    monkeypatch.setattr(piece_codec, "range_hashes", lambda data, begin, end: (end - begin).astype(np.uint64))
    again = encoder.encode(texts)
    assert ids.tolist() == again[0].tolist() and offsets.tolist() == again[1].tolist()


def test_codec_keeps_few_words():
    """A task with ever new words starts its memory over, and the ids stay right."""
    from meterworks.llm import piece_codec

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = piece_codec.Encoder(piece_codec.load_merges(file.read()))
    texts = pa.array(["one two three two"])
    ids = encoder.encode(texts)[0].tolist()
    encoder.slots |= {b"%d" % i: 0 for i in range(400_000)}  # made-up words
    assert encoder.encode(texts)[0].tolist() == ids
    assert len(encoder.slots) == 3
