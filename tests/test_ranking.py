"""Distributed order statistics against brute force on skewed groups."""

from __future__ import annotations

import numpy as np
import pandas as pd

from meterworks.operators.ranking import ecdf_points, exact_percentiles, rank_within_groups


def skewed(spark, seed=3):
    rng = np.random.default_rng(seed)
    hot = pd.DataFrame({"g": 0, "v": rng.integers(0, 500, 20000).astype(float)})
    cold = pd.DataFrame({"g": rng.integers(1, 40, 3000), "v": rng.normal(50, 10, 3000).round(2)})
    pdf = pd.concat([hot, cold, pd.DataFrame({"g": [99], "v": [7.0]})], ignore_index=True)
    return pdf, spark.createDataFrame(pdf).repartition(7)


def test_exact_percentiles_match_numpy(spark):
    pdf, df = skewed(spark)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v").collect()}
    for g, vals in pdf.groupby("g")["v"]:
        expected = np.percentile(vals.to_numpy(), [50, 90, 95, 99])
        r = got[g]
        assert r.n == len(vals)
        assert np.allclose([r.p50, r.p90, r.p95, r.p99], expected, rtol=0, atol=1e-9)


def test_ranks_are_dense_positions(spark):
    pdf, df = skewed(spark, seed=5)
    ranked = rank_within_groups(df, ["g"], ["v"]).toPandas()
    for g, part in ranked.groupby("g"):
        assert sorted(part["_before"]) == list(range(len(part)))
        assert (part["_group_total"] == len(part)).all()
        srt = part.sort_values("_before")["v"].to_numpy()
        assert (np.diff(srt) >= 0).all()


def test_ecdf_with_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 3.0), ("b", 2.0)], "k string, v double")
    pts = sorted((r.k, r.rank, r.x, r.y) for r in ecdf_points(df, ["k"], "v").collect())
    assert pts == [("a", 1, 1.0, 1 / 3), ("a", 2, 1.0, 2 / 3), ("a", 3, 3.0, 1.0), ("b", 1, 2.0, 1.0)]
