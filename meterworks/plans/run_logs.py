"""Timing-report queries over the lines of per-experiment timing CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators import run_logs as RL
from meterworks.session import scratch_path
from meterworks.sources.tables import read_table

LINES_TABLE = "run_log_lines"
REPORT_COLUMNS = ["experiment", "n_iters", "p50", "p90", "p95", "p99"]
log = logging.getLogger(__name__)


def run_log_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LINES_TABLE)


def parse_run_logs(spark: SparkSession, base: str) -> DataFrame:
    return RL.parse_run_logs(run_log_lines(spark, base))


def normalize_run_log_columns(spark: SparkSession, base: str) -> DataFrame:
    return RL.normalize_run_log_columns(run_log_lines(spark, base))


def coerce_timings(spark: SparkSession, base: str, column: str = "iter_total_s") -> DataFrame:
    return RL.coerce_timings(run_log_lines(spark, base), column)


def label_runs(spark: SparkSession, base: str, skipped_location: str | None = None) -> DataFrame:
    """Experiment label per file; files left out are written with a reason to `skipped_location`."""
    labels, skipped = RL.label_files(run_log_lines(spark, base))
    skipped.write.mode("append").parquet(skipped_location or scratch_path(spark, "skipped-runs"))
    return labels


def union_run_logs(spark: SparkSession, base: str) -> DataFrame:
    return RL.union_run_logs(run_log_lines(spark, base))


def run_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return RL.run_percentiles(run_log_lines(spark, base), "mapreduce_s", "n")


def approx_run_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return RL.approx_run_percentiles(run_log_lines(spark, base), "iter_total_s", "n_iters")


def run_ecdf(spark: SparkSession, base: str) -> DataFrame:
    return RL.run_ecdf(run_log_lines(spark, base))


def write_report_csv(report: DataFrame, path: str) -> str:
    """Write the report as one CSV file with a header, rows in ascending experiment order.

    The report has one row per experiment, so a single writer task is enough.
    """
    report.select(*REPORT_COLUMNS).orderBy("experiment").coalesce(1).write.mode("overwrite").option(
        "header", "true"
    ).csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """The written report file, one row per data line with `line_no` counted from 2 (after the header)."""
    text = spark.read.format("text").option("wholetext", "true").option("pathGlobFilter", "*.csv").load(path)
    lines = text.select(F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("pos", "line"))
    data = lines.where(F.col("pos") > 0).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), F.split("line", ",", -1).alias("f")
    )
    return data.select(
        "line_no",
        F.col("f")[0].alias("experiment"),
        F.col("f")[1].try_cast("bigint").alias("n_iters"),
        *[F.col("f")[i + 2].try_cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p95", "p99"])],
    )


def run_time_report(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Iteration-time percentiles per experiment, saved as CSV; skipped files are logged."""
    report, skipped = RL.iteration_time_report(run_log_lines(spark, base))
    for row in skipped.collect():
        log.warning("skipped timing file %s: %s", row.source_csv, row.reason)
    write_report_csv(report, path or scratch_path(spark, "report"))
    return report


def write_report_csv_query(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the iteration-time report as CSV and return the file read back."""
    report, _ = RL.iteration_time_report(run_log_lines(spark, base))
    path = write_report_csv(report, path or scratch_path(spark, "report"))
    return read_report_csv(spark, path)
