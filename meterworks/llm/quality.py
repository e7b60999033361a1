"""Text quality by how well a text compresses with dictionaries of good and of bad text."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.labels import fit_logistic, logistic, scored, training_sample

LEVEL = 3
# Texts are cut into pieces of so many bytes where they are too few to train a dictionary from.
PIECE = 1000


def quality_scores(
    docs: DataFrame, labels: DataFrame, *, per_class: int = 3000, dictionary_bytes: int = 110_000, threshold: float = 0.3
) -> DataFrame:
    """Score every whole text between 0 (like text labelled bad) and 1 (like text labelled good).

    Two zstandard dictionaries are trained, one from good and one from bad labelled texts. A
    text is compressed with each; the difference of the two sizes per byte of text, together
    with the smaller size and the length that it depends on, becomes a probability by
    logistic regression on labelled texts that neither dictionary has seen.

    At most ``per_class`` labelled texts of each kind are learned from. A null text counts as
    empty; empty texts get the score that the regression gives to a text of one byte.
    Repeated ids are scored row by row; a row without an id is never held out.
    """
    spark = docs.sparkSession
    sample, counts = training_sample(docs, labels, "quality", per_class=per_class)
    fitting, rest = sample[sample["part"] != 0], sample[sample["part"] == 0]
    dictionaries = [_dictionary(fitting.loc[fitting["label"] == k, "text"], dictionary_bytes) for k in (1, 0)]
    weights = fit_logistic(_features(rest["text"], _compressors(dictionaries)), rest["label"].to_numpy(), counts)
    model = spark.sparkContext.broadcast((dictionaries, weights))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        dictionaries, weights = model.value
        features = _features(texts, _compressors(dictionaries))
        return pd.Series(logistic(features @ weights[:-1] + weights[-1]))

    return scored(docs, score, threshold)


def _dictionary(texts: pd.Series, size: int) -> bytes:
    import zstandard

    texts = [text.encode() for text in texts]
    pieces = [text[i : i + PIECE] for text in texts for i in range(0, len(text), PIECE)]
    for samples in (texts, pieces):
        try:
            return zstandard.train_dictionary(size, samples).as_bytes()
        except zstandard.ZstdError:  # too few samples to choose from
            pass
    return b"\n".join(texts)


def _compressors(dictionaries: list[bytes]) -> list:
    import zstandard

    return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d)) for d in dictionaries]


def _features(texts: pd.Series, compressors: list) -> np.ndarray:
    sizes = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        data = text.encode() or b" "
        sizes[i] = [*(len(c.compress(data)) for c in compressors), len(data)]
    good, bad, n = sizes.reshape(-1, 3).T
    gain, rate, length = (bad - good) / n, np.minimum(good, bad) / n, np.log(n)
    return np.column_stack((gain, rate, gain**2, rate**2, gain * rate, n**-0.5, length, gain * length, rate * length))
