"""Plug CSV validation, late lines and counter restarts against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from meterworks.operators.plug_lines import counter_resets, late_lines, work_counter_resets
from meterworks.sources.plug_csv import BadPlugLinesError, line_error_counts, parse_plug_lines

SCHEMA = "file_name string, line_no bigint, line string"
# Made-up plug lines, including damaged ones.
LINES = [
    ("f1", 1, "id,timestamp,value,property,plug_id,household_id,house_id"),
    ("f1", 2, "1,100,10.0,1,0,0,1"),
    ("f1", 3, "2,200, 1e1 ,0,0,0,1\r"),
    ("f1", 4, "3,50,abc,1,0,0,1"),
    ("f1", 5, "4,60,NaN,1,0,0,1"),
    ("f1", 6, "5,70,1.0,1,3.0,0,1"),
    ("f1", 7, "6,80,1.0,1,0,0"),
    ("f1", 8, ""),
    ("f1", 9, "7,150,2.5,2,0,0,1"),
    ("f2", 1, "8,300,5.0,0,1,2,3\r"),
    ("f2", 2, "9,100,6.0,0,1,2,3\r"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def test_parse_quarantines_with_reasons(spark, lines, tmp_path):
    q = str(tmp_path / "q")
    good = parse_plug_lines(lines, "quarantine", q)
    assert sorted((r.file_name, r.line_no, r.value, r.property) for r in good.collect()) == [
        ("f1", 2, 10.0, 1), ("f1", 3, 10.0, 0), ("f1", 9, 2.5, 2), ("f2", 1, 5.0, 0), ("f2", 2, 6.0, 0)]
    bad = {r.line_no: r.reason for r in spark.read.parquet(q).collect()}
    assert bad == {1: "bad_value", 4: "bad_value", 5: "bad_value", 6: "bad_integer", 7: "field_count", 8: "field_count"}


def test_fail_mode_raises(lines):
    with pytest.raises(BadPlugLinesError):
        parse_plug_lines(lines)


def test_error_counts(lines):
    got = {(r.file_name, r.reason): r.lines for r in line_error_counts(lines).collect()}
    assert got == {("f1", "bad_value"): 3, ("f1", "bad_integer"): 1, ("f1", "field_count"): 2}


def test_late_lines_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    for f in range(3):
        ts = np.cumsum(rng.integers(0, 50, 400)) - rng.integers(0, 300, 400) * (rng.random(400) < 0.1)
        rows += [(f"f{f}", i + 1, f"{i},{t},1.0,1,0,0,1") for i, t in enumerate(ts)]
    rows.append(("f0", 999, "x,notanumber,1,1,0,0,1"))
    out = late_lines(spark.createDataFrame(rows, SCHEMA), block_lines=37)
    got = sorted((r.file_name, r.line_no, r.lateness_s) for r in out.collect())
    expected = []
    for f in ("f0", "f1", "f2"):
        best = None
        for name, no, line in sorted(r for r in rows if r[0] == f):
            t = line.split(",")[1]
            if not t.lstrip("-").isdigit():
                continue
            t = int(t)
            if best is not None and best - t > 0:
                expected.append((name, no, best - t))
            best = t if best is None else max(best, t)
    assert got == sorted(expected)


def test_counter_resets_brute_force(spark):
    rng = np.random.default_rng(2)
    parts = []
    for plug in range(4):
        n = 5000 if plug == 0 else 50
        v = np.cumsum(rng.random(n))
        v[rng.random(n) < 0.02] = 0.0
        parts.append(pd.DataFrame({"house_id": 1, "household_id": 0, "plug_id": plug,
                                   "timestamp": np.arange(n) * 10, "value": v}))
    pdf = pd.concat(parts, ignore_index=True)
    out = {r.plug_id: r for r in counter_resets(spark.createDataFrame(pdf.sample(frac=1, random_state=1)), 6).collect()}
    for plug, g in pdf.groupby("plug_id"):
        v = g.sort_values(["timestamp", "value"])["value"].to_numpy()
        d = np.diff(v)
        assert out[plug].n_readings == len(v)
        assert out[plug].resets == int((d < 0).sum())
        assert np.isclose(out[plug].work_used, np.where(d < 0, v[1:], d).sum())


def test_counter_resets_carry_over_batches(spark):
    """One task reads many small batches, with plugs that end at, within and after a batch."""
    values = [3.0, 5.0, 1.0, 4.0, 4.0, 2.0, 9.0]
    rows = [(1, 0, plug, t, v) for plug in range(5) for t, v in enumerate(values[: plug + 3])]
    readings = spark.createDataFrame(rows, "house_id long, household_id long, plug_id long, timestamp long, value double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        out = sorted(counter_resets(readings, 1).select("plug_id", "n_readings", "resets", "work_used").collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [tuple(r) for r in out] == [(0, 3, 1, 3.0), (1, 4, 1, 6.0), (2, 5, 1, 6.0), (3, 6, 2, 8.0), (4, 7, 2, 15.0)]


def test_duplicate_lines_count_once(spark):
    rows = [("f", 1, "1,10,5.0,0,0,0,1"), ("f", 2, "2,20,7.0,0,0,0,1"), ("f", 3, "2,20,7.0,0,0,0,1"),
            ("f", 4, "3,30,1.0,0,0,0,1")]
    r = work_counter_resets(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r.n_readings, r.resets, r.work_used) == (3, 1, 3.0)
