"""Personal data in texts: exact patterns, and a conditional random field for other spellings.

The field labels words by their shapes and those of their neighbours. It is trained on a
small table of labelled sentences and decoded for all lines of many texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.private_examples import EXAMPLES
from meterworks.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
SCHEMA = ", ".join([*(f"n_{kind} long" for kind in KINDS), "base array<string>", "spans array<string>"])

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number's digits are only tried from their start, which keeps long runs of digits linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def private_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, examples: str = EXAMPLES
) -> DataFrame:
    """Personal data in every whole text, as ``kind:start:end`` in code points, end exclusive.

    One row per input row: the id; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, how many
    spans the patterns find; ``base``, those spans by kind in that order, then by start; and
    ``spans``, the same with what the conditional random field adds where no pattern
    matches: numbers without a country code, masked addresses, IPv6, cards of 15 digits.

    ``examples`` has a labelled sentence in each line, with spans written ``{kind:...}``.
    Null and empty texts have no spans. Ids may be null or repeated.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    # As small as the table it was trained on.
    model = docs.sparkSession.sparkContext.broadcast(Tagger(examples))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(lambda batches: _find(batches, model.value), f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_col)


def base_spans(text: str) -> dict[str, list[Span]]:
    """Matches of each kind's pattern from left to right, without those that fail its check."""
    return {
        "email": _emails(text),
        "ip": [m.span() for m in IP.finditer(text) if all(_at_most_255(part) for part in m[0].split("."))],
        "card": [m.span() for m in CARD.finditer(text) if 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits)],
        "phone": [m.span() for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15],
    }


def _emails(text: str) -> list[Span]:
    """Looks back from each @, since a search for what precedes one may pass a long text many times."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    return found


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or "0") <= 255


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is right for the others, as on payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


# Labels of words: outside, and the first or a later word of each kind.
LABELS = ("", *(f"{place}{kind}" for kind in KINDS for place in "BI"))
ALLOWED = np.array([[not b or b[0] == "B" or a[1:] == b[1:] for b in LABELS] for a in LABELS])
FIRST = np.array([not b or b[0] == "B" for b in LABELS])
NEVER = -1e4

WORD = re.compile(r"\S+")
# Lines without any of these have no personal data of the four kinds.
SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]")
RUN = re.compile(r"[0-9]+|[a-z]+|[A-Z]+|[^\W\d_]+")
ALNUM = re.compile(r"\w+")
NUMBER = re.compile(r"[0-9()+./-]*[0-9][0-9()+./-]*")
MARK = re.compile(r"\{(\w+):([^{}]*)\}")
AROUND = ".,;:!?\"'<>{}|*#$%&="
NEIGHBOURS = (-2, -1, 0, 1, 2)


def shapes(word: str) -> list[str]:
    """A word's shape with and without lengths of digits, its punctuation, and its letters if it has nothing else."""
    def run(match: re.Match, length: bool) -> str:
        first = match[0][0]
        return f"d{min(len(match[0]), 9) if length else ''}" if first.isdigit() else "X" if first.isupper() else "x"

    word = word[:60].strip(AROUND)
    out = [RUN.sub(lambda m: run(m, True), word)[:30], "~" + RUN.sub(lambda m: run(m, False), word)[:30],
           "-" + ALNUM.sub("w", word)[:30]]
    return [*out, "=" + word.lower()] if word.isalpha() else out


def number_groups(words: list[str]) -> list[str]:
    """For each word of a run of numbers, how many digits the run has and whether they pass a card's check."""
    out, run = [""] * len(words), []
    for i, word in enumerate([*words, ""]):
        if NUMBER.fullmatch(word.strip(AROUND)):
            run.append(i)
        elif run:
            digits = "".join(_digits(words[k][:60]) for k in run[:20])
            card = 13 <= len(digits) <= 19 and luhn(digits)
            for k in run:
                out[k] = f"{min(len(digits), 20)}{'card' if card else ''}"
            run = []
    return out


class Tagger:
    """Linear-chain conditional random field over words, trained when it is made."""

    def __init__(self, examples: str, steps: int = 300, rate: float = 0.1, ridge: float = 0.01) -> None:
        lines = [_labelled(line) for line in examples.strip().splitlines()]
        self.features: dict[tuple[int, str], int] = {}
        for words, _ in lines:
            for place, own in self._named(words):
                self.features.setdefault((place, own), len(self.features))
        self.weights = np.zeros((len(self.features) + 1, len(LABELS)))
        self.steps = np.where(ALLOWED, 0.0, NEVER)
        self._train(lines, steps, rate, ridge)
        self.cache: dict[str, np.ndarray] = {}

    @staticmethod
    def _named(words: list[str]) -> Iterator[tuple[int, str]]:
        for word in words:
            for place in NEIGHBOURS:
                yield from ((place, shape) for shape in shapes(word))
        yield from ((9, group) for group in number_groups(words))

    def _train(self, lines: list, steps: int, rate: float, ridge: float) -> None:
        """Adam on the likelihood of the lines' labels, all lines at a time."""
        longest = max((len(words) for words, _ in lines), default=0)
        count = np.zeros((len(lines), longest, len(self.features) + 1), np.float32)
        real, gold = np.zeros((len(lines), longest), bool), np.zeros((len(lines), longest), int)
        for i, (words, labels) in enumerate(lines):
            real[i, : len(words)], gold[i, : len(words)] = True, labels
            for k, word in enumerate(words):
                for place in NEIGHBOURS:
                    if 0 <= k - place < len(words):
                        for shape in shapes(word):
                            count[i, k - place, self.features[place, shape]] += 1
            for k, group in enumerate(number_groups(words)):
                count[i, k, self.features[9, group]] += 1
        target = np.eye(len(LABELS))[gold] * real[..., None]
        pairs = (target[:, :-1, :, None] * target[:, 1:, None, :]).sum((0, 1))
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (self.weights, self.steps)]
        for step in range(1, steps + 1):
            each, both = _marginals(count @ self.weights, self.steps, real)
            slopes = (np.einsum("itf,itk->fk", count, each - target, optimize=True) + ridge * self.weights,
                      np.where(ALLOWED, both - pairs + ridge * self.steps, 0))
            for x, slope, moment in zip((self.weights, self.steps), slopes, moments, strict=True):
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.999 * moment[1] + 0.001 * slope**2
                x -= rate * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)

    def _scores(self, words: list[str]) -> np.ndarray:
        """Each word's score for each label."""
        own = np.stack([self._word(word) for word in words])
        out = own[:, 2].copy()
        for k, place in enumerate(NEIGHBOURS):
            if place and abs(place) < len(words):
                at, to = (slice(place, None), slice(None, -place)) if place > 0 else (slice(None, place), slice(-place, None))
                out[to] += own[at, k]
        return out + self.weights[[self.features.get((9, group), -1) for group in number_groups(words)]]

    def _word(self, word: str) -> np.ndarray:
        """What a word adds to the labels of its neighbours and itself, by their place."""
        if word not in self.cache:
            if len(self.cache) > 50_000:
                self.cache.clear()
            self.cache[word] = np.stack([
                self.weights[[self.features.get((place, shape), -1) for shape in shapes(word)]].sum(0) for place in NEIGHBOURS])
        return self.cache[word]

    def label(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of all lines' words."""
        order = sorted(range(len(lines)), key=lambda i: len(lines[i]))
        out: list[np.ndarray] = [np.zeros(0, int)] * len(lines)
        while order:
            longest = len(lines[order[-1]])
            batch = [order.pop() for _ in range(min(len(order), max(1, 20_000 // max(1, longest))))]
            scores = np.zeros((len(batch), longest, len(LABELS)))
            for row, i in enumerate(batch):
                if lines[i]:
                    scores[row, : len(lines[i])] = self._scores(lines[i])
            for i, best in zip(batch, viterbi(scores, self.steps, [len(lines[i]) for i in batch]), strict=True):
                out[i] = best
        return out


def viterbi(scores: np.ndarray, steps: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """The best label sequence of each line; lines are padded to one length."""
    rows, longest, _ = scores.shape
    if not longest:
        return [np.zeros(0, int)] * rows
    back = np.zeros(scores.shape, np.int8)
    total = np.zeros_like(scores)
    total[:, 0] = scores[:, 0] + np.where(FIRST, 0, NEVER)
    for t in range(1, longest):
        both = total[:, t - 1, :, None] + steps
        back[:, t] = both.argmax(1)
        total[:, t] = both.max(1) + scores[:, t]
    out = np.zeros((rows, longest), int)
    last = np.array(lengths) - 1
    ends = total[np.arange(rows), last].argmax(1)
    for t in range(longest - 1, -1, -1):
        following = back[np.arange(rows), t + 1, out[:, t + 1]] if t + 1 < longest else ends
        out[:, t] = np.where(t == last, ends, following)
    return [out[i, :n] for i, n in enumerate(lengths)]


def _marginals(scores: np.ndarray, steps: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each word's label, and expected number of each pair of labels in a row."""
    rows, longest, _ = scores.shape
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0] + np.where(FIRST, 0, NEVER)
    for t in range(1, longest):
        ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + steps, 1) + scores[:, t]
    for t in range(longest - 2, -1, -1):
        following = _log_sum(steps + (behind[:, t + 1] + scores[:, t + 1])[:, None, :], 2)
        behind[:, t] = np.where(real[:, t + 1, None], following, 0)
    total = _log_sum(ahead + behind, 2)
    each = np.exp(ahead + behind - total[..., None]) * real[..., None]
    pair = ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None, :] - total[:, 1:, None, None]
    return each, (np.exp(np.where(real[:, 1:, None, None], pair, NEVER))).sum((0, 1))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _labelled(line: str) -> tuple[list[str], list[int]]:
    """Words of a line with marked spans, and the number of each one's label."""
    text, spans, done = "", [], 0
    for mark in MARK.finditer(line):
        text += line[done : mark.start()]
        spans.append((len(text), len(text) + len(mark[2]), mark[1]))
        text += mark[2]
        done = mark.end()
    text += line[done:]
    words, labels = [], []
    for word in WORD.finditer(text):
        words.append(word[0])
        kind = next((kind for start, end, kind in spans if word.start() < end and start < word.end()), "")
        first = kind and not any(start < word.start() < end for start, end, _ in spans)
        labels.append(LABELS.index(("B" if first else "I") + kind if kind else ""))
    return words, labels


def _found(text: str, start: int, words: list[re.Match], labels: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Spans of consecutive labelled words, without punctuation around them."""
    at = np.flatnonzero(labels)
    for i in at:
        if LABELS[labels[i]][0] != "B":
            continue
        end = i + 1
        while end < len(labels) and labels[end] and LABELS[labels[end]][0] == "I":
            end += 1
        a, b = start + words[i].start(), start + words[end - 1].end()
        own = text[a:b]
        a, own = a + len(own) - len(own.lstrip(AROUND)), own.strip(AROUND)
        if own.endswith(")") and "(" not in own:
            own = own[:-1]
        if own:
            yield LABELS[labels[i]][1:], a, a + len(own)


def _find(batches: Iterator[pa.RecordBatch], tagger: Tagger) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start, stop in slices(whole.column("text")):
            batch = whole.slice(start, stop - start)
            texts = [text.as_py() or "" for text in batch.column("text")]
            base = [base_spans(text) for text in texts]
            lines = [(row, at, list(WORD.finditer(line))) for row, text in enumerate(texts) for at, line in _signed_lines(text)]
            added: list[list[tuple[str, int, int]]] = [[] for _ in texts]
            for (row, at, words), labels in zip(lines, tagger.label([[w[0] for w in words] for _, _, words in lines]), strict=True):
                added[row] += _found(texts[row], at, words, labels)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), *(pa.array([len(own[kind]) for own in base], pa.int64()) for kind in KINDS),
                pa.array([_written(own) for own in base], pa.list_(pa.string())),
                pa.array([_written(_joined(own, more)) for own, more in zip(base, added, strict=True)], pa.list_(pa.string())),
            ], ["id", *(column.split()[0] for column in SCHEMA.split(", "))])


def _signed_lines(text: str) -> Iterator[tuple[int, str]]:
    """Lines that may have personal data, and where they start."""
    done = 0
    while sign := SIGN.search(text, done):
        start = text.rfind("\n", done, sign.start()) + 1 or done
        end = text.find("\n", sign.end())
        done = len(text) if end < 0 else end
        yield start, text[start:done]


def _joined(base: dict[str, list[Span]], added: list[tuple[str, int, int]]) -> dict[str, list[Span]]:
    """The base spans and those added ones that overlap none of them."""
    taken = sorted(span for own in base.values() for span in own)
    starts, ends = [a for a, _ in taken], np.maximum.accumulate([0, *(b for _, b in taken)])
    out = {kind: list(own) for kind, own in base.items()}
    for kind, a, b in added:
        if ends[np.searchsorted(starts, b)] <= a:
            out[kind].append((a, b))
    return {kind: sorted(own) for kind, own in out.items()}


def _written(spans: dict[str, list[Span]]) -> list[str]:
    return [f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind]]
