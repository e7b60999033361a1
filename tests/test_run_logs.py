"""Timing reports: per-file headers, first-row labels, exact and approximate percentiles, ECDF."""

from __future__ import annotations

import numpy as np
import pytest

from meterworks.operators import run_logs as RL

SCHEMA = "source_csv string, line_no bigint, line string"


def lines_of(files: dict[str, list[str]]):
    return [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]


FILES = {
    "results_a.csv": ["maps,reduces,executors,iter_total_s,mapreduce_s"]
    + [f"{10 if i == 1 else 20},{2 if i == 1 else 3},5,{i},{i / 2}" for i in range(1, 11)],
    "results_b.csv": ["MapReduce_S, ITER_TOTAL_S ,M", "1,1,50", "2,2,50", "2,2,50", "4,4,50", "oops,oops,50"],
    "results_c.csv": ["iter_total_s,mapreduce_s", " 3 , 3 "],
    "results_d.csv": ["iter_total_s,mapreduce_s"],
    "results_e.csv": ["maps,reduces,executors,iter_total_s,mapreduce_s", ",2,5,1,1"],
}


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(lines_of(FILES), SCHEMA)


def test_labels_from_first_row(lines):
    labels, skipped = RL.label_files(lines)
    assert {r.source_csv: r.experiment for r in labels.collect()} == {
        "results_a.csv": "M10_R2_E5", "results_b.csv": "M50", "results_c.csv": "exp"}
    assert {r.source_csv: r.reason for r in skipped.collect()} == {
        "results_d.csv": "no_data", "results_e.csv": "bad_label_cell"}


def test_iteration_percentiles_match_numpy(lines):
    report, _ = RL.iteration_time_report(lines)
    got = {r.experiment: r for r in report.collect()}
    assert got["M10_R2_E5"].n_iters == 10
    expected = np.percentile(np.arange(1, 11), [50, 90, 95, 99])
    assert np.allclose([got["M10_R2_E5"][k] for k in ("p50", "p90", "p95", "p99")], expected)
    assert got["M50"].n_iters == 4
    assert np.allclose([got["M50"][k] for k in ("p50", "p90", "p95", "p99")], [2.0, 3.4, 3.7, 3.94])
    assert got["exp"].n_iters == 1 and got["exp"].p99 == 3.0


def test_ecdf_positions(lines):
    pts = [r for r in RL.run_ecdf(lines).collect() if r.experiment == "M50" and r.metric == "iter_total_s"]
    assert sorted((r.rank, r.x, r.y) for r in pts) == [(1, 1.0, 0.25), (2, 2.0, 0.5), (3, 2.0, 0.75), (4, 4.0, 1.0)]


def test_union_by_name(lines):
    long = RL.union_run_logs(lines)
    names = {r.column_name for r in long.select("column_name").distinct().collect()}
    assert names == {"maps", "reduces", "executors", "iter_total_s", "mapreduce_s", "m"}
    b_first = {r.column_name: r.cell for r in long.where("source_csv = 'results_b.csv' AND line_no = 2").collect()}
    assert b_first["iter_total_s"] == "1" and b_first["maps"] is None and b_first["m"] == "50"


def test_missing_timing_column_fails(spark):
    bad = spark.createDataFrame(lines_of({"results_x.csv": ["m,iter_total_s", "1,2"]}), SCHEMA)
    with pytest.raises(RL.MissingTimingColumnError):
        RL.normalize_run_log_columns(bad)


def test_approx_percentiles_rank_bound(spark):
    rng = np.random.default_rng(7)
    values = rng.gamma(2.0, 3.0, 3000).round(3)
    files = {"results_big.csv": ["m,iter_total_s,mapreduce_s"] + [f"1,{v},{v}" for v in values]}
    out = RL.approx_run_percentiles(spark.createDataFrame(lines_of(files), SCHEMA)).first()
    srt = np.sort(values)
    n = len(values)
    for p, name in [(0.5, "p50"), (0.9, "p90"), (0.95, "p95"), (0.99, "p99")]:
        target = max(1, int(np.ceil(p * n)))
        ranks = np.flatnonzero(srt == out[name]) + 1
        assert ranks.size and np.min(np.abs(ranks - target)) <= max(1, 0.01 * n)


def test_report_csv_round_trip(spark, lines, tmp_path):
    from meterworks.plans.run_logs import read_report_csv, write_report_csv

    report, _ = RL.iteration_time_report(lines)
    path = write_report_csv(report, str(tmp_path / "report"))
    back = read_report_csv(spark, path).orderBy("line_no").collect()
    assert [r.experiment for r in back] == ["M10_R2_E5", "M50", "exp"]
    assert [r.line_no for r in back] == [2, 3, 4]


def test_label_cells_of_any_size(spark):
    from meterworks.operators.run_logs import label_files

    rows = [(f, n, line) for f, cell in (("a", "1e30"), ("b", "1e300"), ("c", "4.9"))
            for n, line in ((1, "maps,iter_total_s"), (2, f"{cell},1.5"))]
    labels, skipped = label_files(spark.createDataFrame(rows, "source_csv string, line_no long, line string"))
    assert {r.source_csv: r.experiment for r in labels.collect()}["c"] == "M4"
    assert {r.source_csv for r in labels.collect()} == {"a", "c"}
    assert [r.source_csv for r in skipped.collect()] == ["b"]
