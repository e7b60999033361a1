"""Bounded training samples of labelled documents, and calibration of scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str) -> Column:
    """Whether a document is in the fifth whose labels are never learned from."""
    fold = F.crc32(F.col(id_col).cast("string")) % FOLDS
    return F.coalesce(fold == 0, F.lit(False))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, *, per_class: int
) -> tuple[pd.DataFrame, dict[int, int]]:
    """At most ``per_class`` texts of each label on the driver, and how many rows have each label.

    Takes labelled documents outside the held-out fifth by the order of a hash of their id,
    with their whole texts, however long. The result has ``text``, ``label``
    and ``part``, a random number from 0 to 2 that splits fitting from calibration.
    """
    rows = labels.where(~held_out("doc_id") & F.col(label).isin(0, 1)).select(
        "doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("order"))
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    first = [rows.where(F.col("label") == k).orderBy("order", "doc_id").limit(per_class) for k in (0, 1)]
    # The sample's size is bounded by its limits, so it may be sent to every executor.
    sample = F.broadcast(first[0].unionByName(first[1]))
    texts = docs.select("doc_id", "text").where("text != ''").join(sample, "doc_id")
    texts = texts.select("text", "label", F.pmod(F.shiftright("order", 7), F.lit(3)).alias("part"), "order").toPandas()
    return texts.sort_values(["order", "text"]).drop(columns="order").reset_index(drop=True), counts


def fit_logistic(features: np.ndarray, label: np.ndarray, counts: dict[int, int], ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, intercept last, for the labels' true frequencies.

    With labels of one kind only, or none, the score is the same for every text.
    """
    weights = np.zeros(features.shape[1] + 1)
    total = sum(counts.values())
    share = (counts.get(1, 0) + 0.5) / (total + 1)
    weights[-1] = np.log(share / (1 - share))
    if len(set(label)) < 2:
        return weights
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack(((features - mean) / scale, np.ones(len(features))))
    importance = np.where(label == 1, share / label.mean(), (1 - share) / (1 - label.mean())) / len(label)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-9

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((importance * (np.logaddexp(0, z) - label * z)).sum() + (penalty * w * w).sum() / 2)

    for _ in range(50):
        p = logistic(x @ weights)
        slope = x.T @ (importance * (p - label)) + penalty * weights
        curve = x.T @ (x * (importance * p * (1 - p))[:, None]) + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curve, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    slopes = weights[:-1] / scale
    return np.append(slopes, weights[-1] - slopes @ mean)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def scored(docs: DataFrame, score, threshold: float) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted``, with ``score`` a pandas UDF of the text."""
    rows = docs.select("doc_id", held_out("doc_id").alias("held_out"), score(F.coalesce("text", F.lit(""))).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
