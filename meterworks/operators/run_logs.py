"""Per-experiment timing reports from timing CSV lines.

Input is `(source_csv, line_no, line)`: line 1 of each file is its header,
later lines are data. Header names are trimmed and compared in lower case;
cells are trimmed. A file's experiment label comes from its first data row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.binding import bind
from meterworks.functions.numbers import finite_double, strip_space
from meterworks.operators.ranking import approx_percentiles, ecdf_points, exact_percentiles
from meterworks.session import checkpoint_root

TIMING_COLUMNS = ["iter_total_s", "mapreduce_s"]
# Configuration columns: (long name, short name, label letter).
CONFIG_COLUMNS = [("maps", "m", "M"), ("reduces", "r", "R"), ("executors", "e", "E")]
PCTS = (0.5, 0.9, 0.95, 0.99)


class MissingTimingColumnError(ValueError):
    """Raised when no usable file has one of the required timing columns."""


def _cells(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1), lambda c: strip_space(c))


def with_headers(lines: DataFrame) -> DataFrame:
    """Data lines joined to their file's header: `(source_csv, line_no, names, cells)`.

    Only files that have both a header and at least one data line remain. The
    header table has one row per file and joins on the file name.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "source_csv", F.transform(_cells(F.col("line")), lambda n: F.lower(n)).alias("names")
    )
    data = lines.where(F.col("line_no") > 1).select("source_csv", "line_no", _cells(F.col("line")).alias("cells"))
    return data.join(headers, "source_csv")


def column_index(names: Column, *candidates: str) -> Column:
    """1-based position of the first candidate name the header has (earlier candidates win), else 0."""
    idx = F.lit(0).cast("long")
    for name in reversed(candidates):
        pos = F.array_position(names, name)
        idx = F.when(pos > 0, pos).otherwise(idx)
    return idx


def cell(names: Column, cells: Column, *candidates: str) -> Column:
    """Trimmed cell under the first present candidate column; NULL when absent or empty."""
    idx = column_index(names, *candidates)
    value = F.when(idx > 0, F.try_element_at(cells, idx.cast("int")))
    return F.when(value != "", value)


def parse_run_logs(lines: DataFrame) -> DataFrame:
    """One row per data line with the configuration and timing cells as text."""
    df = with_headers(lines)
    n, c = F.col("names"), F.col("cells")
    return df.select(
        "source_csv",
        "line_no",
        cell(n, c, "maps", "m").alias("maps"),
        cell(n, c, "reduces", "r").alias("reduces"),
        cell(n, c, "executors", "e").alias("executors"),
        cell(n, c, "iter_total_s").alias("iter_total_s"),
        cell(n, c, "mapreduce_s").alias("mapreduce_s"),
    )


def file_columns(lines: DataFrame) -> DataFrame:
    """Per file with data: its lower-case column names in header order and its number of data lines."""
    df = with_headers(lines)
    return df.groupBy("source_csv").agg(F.first("names").alias("columns"), F.count(F.lit(1)).alias("n_rows"))


def require_timing_columns(columns: DataFrame, required: list[str] | None = None) -> None:
    """Fail unless, for each required timing column, some listed file has it."""
    required = required or TIMING_COLUMNS
    row = columns.agg(*[F.max(F.array_contains("columns", name)).alias(name) for name in required]).collect()[0]
    missing = [name for name in required if not row[name]]
    if missing:
        raise MissingTimingColumnError(f"no timing file has column(s): {', '.join(missing)}")


def normalize_run_log_columns(lines: DataFrame) -> DataFrame:
    """Per-file lower-cased columns and row counts, after checking both timing columns exist."""
    columns = file_columns(lines).select("source_csv", "columns", F.col("n_rows").cast("bigint"))
    require_timing_columns(columns)
    return columns


def coerce_timings(lines: DataFrame, column: str = "iter_total_s") -> DataFrame:
    """Data lines whose cell in `column` is a finite decimal number, as `value`."""
    df = with_headers(lines)
    df = bind(df, {"cell": cell(F.col("names"), F.col("cells"), column.lower())})
    df = bind(df, {"value": finite_double(F.col("cell"))})
    return df.select("source_csv", "line_no", "value").where(F.col("value").isNotNull())


def union_run_logs(lines: DataFrame) -> DataFrame:
    """Long form of all files stacked by column name: `(source_csv, line_no, column_name, cell)`.

    The set of column names is header metadata, read once (like a CSV reader
    reads a header); each data line then yields one row per name, NULL where
    its file lacks the column or the cell is empty.
    """
    df = with_headers(lines)
    universe = sorted(r.n for r in df.select(F.explode("names").alias("n")).distinct().collect())
    if not universe:
        return df.select("source_csv", "line_no", F.lit(None).cast("string").alias("column_name"),
                         F.lit(None).cast("string").alias("cell")).where(F.lit(False))
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), cell(F.col("names"), F.col("cells"), n).alias("cell"))
                      for n in universe])
    return df.select("source_csv", "line_no", F.inline(pairs))


def label_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labels, skipped): each file's experiment label from its first data row.

    Present configuration columns give M<n>, R<n>, E<n> (n truncated to an
    integer) joined by `_`; none gives `exp`. A present cell that is empty, not
    a number or of more than 38 digits leaves the file out; `skipped` lists such files with a reason.
    """
    df = with_headers(lines)
    first = df.groupBy("source_csv").agg(F.min_by(F.struct("names", "cells"), F.col("line_no")).alias("row"))
    # One step for each column keeps the generated code small.
    places = {f"{letter}_at": column_index(F.col("row.names"), long, short) for long, short, letter in CONFIG_COLUMNS}
    first = bind(first, places)
    letters = [letter for _, _, letter in CONFIG_COLUMNS]
    first = bind(first, {letter: F.when(F.col(f"{letter}_at") > 0, F.try_element_at("row.cells", F.col(f"{letter}_at").cast("int")))
                         for letter in letters})
    first = bind(first, {letter: finite_double(F.col(letter)) for letter in letters})
    first = bind(first, {letter: (F.col(letter) - F.col(letter) % 1).try_cast("decimal(38,0)") for letter in letters})
    bad = reduce(Column.__or__, [(F.col(f"{letter}_at") > 0) & F.col(letter).isNull() for letter in letters])
    label = F.concat_ws("_", *[F.concat(F.lit(letter), F.col(letter).cast("string")) for letter in letters])
    labelled = first.select("source_csv", F.when(label == "", F.lit("exp")).otherwise(label).alias("experiment"),
                            bad.alias("_bad"))
    labels = labelled.where(~F.col("_bad")).select("source_csv", "experiment")
    skipped = labelled.where(F.col("_bad")).select("source_csv", F.lit("bad_label_cell").alias("reason"))
    no_data = (
        lines.groupBy("source_csv").agg(F.max("line_no").alias("_last"))
        .where(F.col("_last") <= 1)
        .select("source_csv", F.lit("no_data").alias("reason"))
    )
    return labels, skipped.unionByName(no_data)


def labelled_timings(lines: DataFrame, column: str, labels: DataFrame | None = None) -> DataFrame:
    """Finite values of a timing column with their file's experiment: `(experiment, value)`."""
    if labels is None:
        labels, _ = label_files(lines)
    return coerce_timings(lines, column).join(labels, "source_csv").select("experiment", "value")


def _per_experiment(labels: DataFrame, stats: DataFrame, count_name: str) -> DataFrame:
    """Every labelled experiment, with its statistics or a zero count and NULL percentiles."""
    experiments = labels.select("experiment").distinct()
    out = experiments.join(stats, "experiment", "left")
    return out.select(
        "experiment",
        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        *[f"p{int(p * 100)}" for p in PCTS],
    )


def run_percentiles(lines: DataFrame, column: str = "mapreduce_s", count_name: str = "n",
                    labels: DataFrame | None = None) -> DataFrame:
    """Count and exact p50, p90, p95, p99 of a timing column per experiment (linear, position (n-1)p)."""
    if labels is None:
        labels, _ = label_files(lines)
    stats = exact_percentiles(labelled_timings(lines, column, labels), ["experiment"], "value", PCTS, count_name)
    return _per_experiment(labels, stats, count_name)


def approx_run_percentiles(lines: DataFrame, column: str = "iter_total_s", count_name: str = "n_iters",
                           accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate percentiles of a timing column per experiment."""
    labels, _ = label_files(lines)
    stats = approx_percentiles(labelled_timings(lines, column, labels), ["experiment"], "value", PCTS, accuracy,
                               count_name)
    return _per_experiment(labels, stats, count_name)


def run_ecdf(lines: DataFrame) -> DataFrame:
    """ECDF points per experiment and timing column: `(experiment, metric, rank, x, y)`."""
    labels, _ = label_files(lines)
    frames = [labelled_timings(lines, m, labels).withColumn("metric", F.lit(m)) for m in TIMING_COLUMNS]
    values = frames[0].unionByName(frames[1])
    return ecdf_points(values, ["experiment", "metric"], "value").select("experiment", "metric", "rank", "x", "y")


def iteration_time_report(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, skipped): n_iters and iter_total_s percentiles per experiment, after the column check."""
    labels, skipped = label_files(lines)
    # Small and used several times: one row for each file.
    checkpoint_root(lines.sparkSession)
    labels = labels.checkpoint()
    kept = file_columns(lines).join(labels.select("source_csv"), "source_csv")
    require_timing_columns(kept)
    return run_percentiles(lines, "iter_total_s", "n_iters", labels), skipped
