"""Personal data in texts; all names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from meterworks.llm.private_data import KINDS, base_spans, private_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _plain(text):
    return {kind: [m.span() for m in re.finditer(PATTERNS[kind], text) if _passes(kind, m[0])] for kind in KINDS}


def test_base_spans_equal_plain_patterns():
    rng = random.Random(7)
    pieces = [*"0123456789.-+ @_a(é", "a@b.c", "1.2.3.4", "4111111111111111", "+1 (415) 555-0109", "256.", "0001.", "\n", "x@y", " 4111 1111 1111 1111"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        assert base_spans(text) == _plain(text), text


@pytest.mark.parametrize("text", ["a" * 3_000_000, "1" * 3_000_000, "1." * 1_500_000, "+1" + " " * 3_000_000, "a@" * 1_500_000, "1 " * 500_000])
def test_long_texts_take_linear_time(text):
    start = time.time()
    base_spans(text)
    assert time.time() - start < 20


def test_spans_of_documents(spark):
    texts = {
        1: "Mail a.b@mail.example.com or call (617) 555-0143 today.", 2: None, 3: "", 4: "é 😀 192.0.2.7\nno sign here",
        5: "Write to tom.smith (at) example.org now", 6: "charged to card 3787 344936 71000 yesterday",
        7: "Invoice 20250611 of 14 May 2025 lists 350 items, version 2.11.4, 7415236985214563 and 4845168114407321.",
        8: "nothing " * 1000 + "\n" + "7 " * 3000,
    }
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], "doc_id long, text string, base string, id string")
    rows = {r.doc_id: r for r in private_spans(frame).collect()}
    assert rows[1].base == ["email:5:25"] and rows[1].spans == ["email:5:25", "phone:34:48"]
    assert (rows[1].n_email, rows[1].n_phone) == (1, 0)
    assert rows[4].spans == rows[4].base == ["ip:4:13"]
    assert rows[5].spans == ["email:9:35"] and rows[5].base == []
    assert rows[6].spans == ["card:16:33"]
    assert all(rows[i].spans == [] for i in (2, 3, 7, 8))
    assert private_spans(frame.limit(0)).collect() == []


def test_held_out_sentences(spark):
    """Sentences with other words and numbers than the training table's."""
    marked = [
        "You may phone 0117 496 0221 until noon|phone:14:27", "Please ring (020) 7946 0417 instead|phone:12:27", "Questions? Tel. 01 99 00 11 22|phone:16:30",
        "Reach us via help (at) club.example.org|email:13:39", "blocked 2001:db8:99::b2 for an hour|ip:8:23",
        "My card 3742 454554 00126 expired|card:8:25", "In 1987 about 45,000 people lived there.|", "The train at 17:20 reaches platform 11.|",
        "Order 8812 of 3 May has 12 parts.|", "Release 7.2.19 came after 41 days.|", "They won 3-2 in 2019 and 4-1 in 2021.|",
        "hash 59b79a44c83160ff605db5295c3f1b8f59a30bf7 differs|", "Nr. 6390215847713302 fehlt im Lager|",
    ]
    texts, wanted = zip(*(line.split("|") for line in marked), strict=True)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: ",".join(r.spans) for r in private_spans(frame).collect()}
    right = [found[i] == want for i, want in enumerate(wanted)]
    assert sum(right) >= 11, [(texts[i], found[i]) for i, ok in enumerate(right) if not ok]
    assert all(ok for ok, want in zip(right, wanted, strict=True) if not want)
