"""Toxicity by a weighted finite-state grammar over clauses.

Words of a clause are first marked as insults, threats, people addressed, negations or
verbs of speech. A chain of small transducers then reads the marked clause; each passes it
on with the weights of its insults and threats changed by what stands near them.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.labels import fit_logistic, logistic, scored, training_sample

# Function words of the grammar in English, German, French and Spanish.
TARGETS = """you your yours yourself u he she they them him her his their
du dich dir dein deine ihr euch sie tu toi ton ta te vous votre vos
usted ustedes tú ti tus vosotros""".split()
NEGATIONS = "not never no isn't aren't wasn't don't nicht nie kein keine pas jamais aucun nunca jamás ningún".split()
SPEECH = """said says say called calls wrote writes claimed quoted alleged sagte sagt nannte schrieb behauptete
dit disait appelle écrit prétend dijo dice llamó escribió""".split()
THREATS = """kill kills killed killing hurt hurts hurting beat beats beating punch punches punched punching
stab stabs stabbed stabbing shoot shoots shooting shot destroy destroys destroyed destroying
strangle strangles strangled strangling
töten töte tötet getötet umbringen umbringe umbringt umgebracht schlagen schlage schlägt schlug verprügeln verprügle verprügelt
tuer tue tues tuez tuera tué frapper frappe frappes frappez frappé détruire détruis détruit détruira
matar mato mata mató mataré golpear golpeo golpea golpeó destruir destruyo destruye destruyó""".split()

WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*")
CLAUSE = re.compile(r"[.!?;:\n]")
STEM = range(4, 11)


class Scope(NamedTuple):
    """A transducer whose state is how many more words its trigger reaches.

    It copies the clause and multiplies the weight of what it meets in reach by ``factor``,
    and of everything else by ``outside``. ``both`` also lets it read from the end.
    """

    trigger: str
    reach: int
    factor: float
    outside: float = 1.0
    both: bool = False
    only: str = "insult threat"

    def __call__(self, marks: list[str], weights: list[float]) -> list[float]:
        near = self._reached(marks)
        if self.both:
            near = [a or b for a, b in zip(near, reversed(self._reached(marks[::-1])), strict=True)]
        return [w * (self.factor if r else self.outside) if m and m in self.only else w
                for m, w, r in zip(marks, weights, near, strict=True)]

    def _reached(self, marks: list[str]) -> list[bool]:
        state, out = 0, []
        for mark in marks:
            out.append(state > 0)
            state = self.reach if mark == self.trigger else max(0, state - 1)
        return out


# A threat counts only near whom it is meant for; an insult counts more there. What is
# negated hardly counts, what is reported counts less.
GRAMMAR = (
    Scope("target", 3, 2.0, outside=0.0, both=True, only="threat"),
    Scope("target", 3, 1.5, both=True, only="insult"),
    Scope("negation", 3, 0.3),
    Scope("speech", 12, 0.5),
)


def toxicity_scores(docs: DataFrame, labels: DataFrame, *, per_class: int = 3000, threshold: float = 0.5) -> DataFrame:
    """Score every whole text from 0 (harmless) to 1 (toxic).

    Stems of insults and their weights are learned from at most ``per_class`` labelled texts
    of each kind: beginnings of words that toxic texts have far more often than others. The
    grammar turns them into a weight for each clause, and the weights' sum becomes a
    probability by logistic regression on labelled texts that the stems were not taken from.

    Null and empty texts have no clause and get the lowest score. Repeated ids are scored
    row by row; a row without an id is never held out.
    """
    sample, counts = training_sample(docs, labels, "toxic", per_class=per_class)
    fitting, rest = sample[sample["part"] != 0], sample[sample["part"] == 0]
    grammar = _Clauses(insult_stems(fitting["text"], fitting["label"].to_numpy()))
    weights = fit_logistic(grammar.features(rest["text"]), rest["label"].to_numpy(), counts)
    model = docs.sparkSession.sparkContext.broadcast((insult_stems(sample["text"], sample["label"].to_numpy()), weights))
    held: list[_Clauses] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        stems, weights = model.value
        if not held:
            held.append(_Clauses(stems))
        return pd.Series(logistic(held[0].features(texts) @ weights[:-1] + weights[-1]))

    return scored(docs, score, threshold)


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The input rows without the documents that are scored as toxic. Rows without an id stay, whatever their text."""
    toxic = toxicity_scores(docs, labels, **options).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def insult_stems(texts: pd.Series, toxic: np.ndarray) -> dict[str, float]:
    """Beginnings of words (4 to 10 letters, or the whole word) that mark toxic texts.

    Counts a stem once for each different word that a text has with it. The weight is the
    log-odds of its frequency in toxic and other texts. A stem needs three toxic texts, and
    counts that chance doesn't explain (a log-likelihood ratio of 30).
    """
    seen, in_texts, words = (Counter(), Counter()), Counter(), [1, 1]
    for text, kind in zip(texts, toxic, strict=True):
        found = set(WORD.findall(text.lower()))
        words[kind] += len(found)
        own = [stem for word in found for stem in {word, *(word[:n] for n in STEM if n < len(word))} if len(stem) > 2]
        seen[kind].update(own)
        if kind:
            in_texts.update(set(own))
    share = words[1] / sum(words)
    out = {}
    for stem, n in in_texts.items():
        if n < 3:
            continue
        bad, good = seen[1][stem], seen[0][stem]
        expected = (bad + good) * share
        ratio = 2 * (bad * np.log(bad / expected) + (good * np.log(good / (bad + good - expected)) if good else 0))
        weight = np.log((bad + 0.5) / words[1]) - np.log((good + 0.5) / words[0])
        if weight > 3 and ratio > 30:
            out[stem] = float(weight)
    return dict(sorted(out.items()))


class _Clauses:
    """Finds the clauses that have an insult or a threat, and weighs them."""

    def __init__(self, stems: dict[str, float]) -> None:
        import ahocorasick

        self.stems = stems
        self.marks = dict.fromkeys(TARGETS, "target") | dict.fromkeys(NEGATIONS, "negation")
        self.marks |= dict.fromkeys(SPEECH, "speech") | dict.fromkeys(THREATS, "threat")
        self.finder = ahocorasick.Automaton()
        for stem in (*stems, *THREATS):
            self.finder.add_word(stem, len(stem))
        self.finder.make_automaton()

    def features(self, texts: pd.Series) -> np.ndarray:
        return np.log(np.array([[self.weigh(text.lower())] for text in texts]).reshape(-1, 1) + 0.1)

    def weigh(self, text: str) -> float:
        total, done = 0.0, 0
        for last, size in self.finder.iter(text):
            start = last - size + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            begin = max(text.rfind(mark, done, start) for mark in ".!?;:\n") + 1 or done
            end = CLAUSE.search(text, last)
            done = end.end() if end else len(text)
            total += self.clause(text[begin:done])
        return total

    def clause(self, clause: str) -> float:
        marks, weights = [], []
        for word in WORD.findall(clause):
            stem = next((word[:n] for n in (len(word), *reversed(STEM)) if n <= len(word) and word[:n] in self.stems), None)
            marks.append("insult" if stem else self.marks.get(word, ""))
            weights.append(self.stems[stem] if stem else 3.0 if marks[-1] == "threat" else 0.0)
        for transducer in GRAMMAR:
            weights = transducer(marks, weights)
        return sum(weights)
