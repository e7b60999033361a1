"""Headerless plug CSV: `id,timestamp,value,property,plug_id,household_id,house_id`.

Lines are validated field by field with built-in expressions, so every line is
checked even when a later step prunes its columns (a schema-driven CSV read
would silently accept an empty number as NULL and skip checks on pruned
columns). Input is a DataFrame of lines: `file_name`, `line_no`, `line`, which
is what `read_plug_lines` produces from raw files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.binding import bind
from meterworks.functions.numbers import finite_double, strict_int, strict_long
from meterworks.session import scratch_path
from meterworks.sources.text_lines import read_numbered_lines

FIELDS = ["id", "timestamp", "value", "property", "plug_id", "household_id", "house_id"]

REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"
REASON_BAD_INTEGER = "bad_integer"


class BadPlugLinesError(ValueError):
    """Raised when a load in fail mode meets a line it cannot parse."""


def read_plug_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw plug CSV files as `(file_name, line_no, line)`; large files are read in splits."""
    return read_numbered_lines(spark, path)


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add `_f`, the comma-split fields of the line without its trailing CR."""
    return df.withColumn("_f", F.split(strip_cr(F.col(line_col)), ",", -1))


def typed_fields(f: Column) -> dict[str, Column]:
    """Typed columns from the field array; NULL where a field does not parse."""
    return {
        "id": f[0],
        "timestamp": f[1],
        "value": finite_double(f[2]),
        "property": strict_int(f[3]),
        "plug_id": strict_long(f[4]),
        "household_id": strict_long(f[5]),
        "house_id": strict_long(f[6]),
    }


def line_error(n_fields: Column, typed: dict[str, Column]) -> Column:
    """The first failing check of a split line, or NULL for a good line."""
    ints_ok = (
        typed["property"].isNotNull() & typed["plug_id"].isNotNull()
        & typed["household_id"].isNotNull() & typed["house_id"].isNotNull()
    )
    return (
        F.when(n_fields != 7, F.lit(REASON_FIELD_COUNT))
        .when(typed["value"].isNull(), F.lit(REASON_BAD_VALUE))
        .when(~ints_ok, F.lit(REASON_BAD_INTEGER))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with their typed fields and `reason` (NULL when good).

    Each field is parsed once (bound per row) and the reason is read off the
    parsed values, so a line costs one pass of the number checks.
    """
    df = split_fields(lines)
    f = F.col("_f")
    good = F.size(f) == 7
    df = bind(df, {name: F.when(good, c) for name, c in typed_fields(f).items()})
    typed = {name: F.col(name) for name in FIELDS}
    return df.select(*lines.columns, *FIELDS, line_error(F.size("_f"), typed).alias("reason"))


def sorted_out(lines: DataFrame) -> DataFrame:
    """`classify_lines`, with the text of bad lines only."""
    return classify_lines(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def bad_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_plug_lines(lines: DataFrame, on_error: str = "fail", quarantine_path: str | None = None) -> DataFrame:
    """Typed readings from plug CSV lines, each line parsed once into a table.

    on_error="fail": any bad line raises BadPlugLinesError.
    on_error="quarantine": bad lines (file_name, line_no, line, reason) are written
    to `quarantine_path` and only good lines are returned.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    if on_error == "quarantine" and not quarantine_path:
        raise ValueError("quarantine mode needs quarantine_path")
    spark = lines.sparkSession
    staged = scratch_path(spark, "plug-lines")
    sorted_out(lines).write.parquet(staged)
    classified = spark.read.parquet(staged)
    bad = bad_lines(classified)
    if on_error == "fail":
        first_bad = bad.select("file_name", "line_no", "reason").limit(1).collect()
        if first_bad:
            row = first_bad[0]
            raise BadPlugLinesError(f"bad plug line {row.file_name}:{row.line_no} ({row.reason})")
    else:
        bad.write.mode("append").parquet(quarantine_path)
    keep = [c for c in lines.columns if c != "line"]
    return classified.where(F.col("reason").isNull()).select(*keep, *FIELDS)


def good_plug_readings(lines: DataFrame) -> DataFrame:
    """Only the good lines, typed; bad lines are skipped silently."""
    keep = [c for c in lines.columns if c != "line"]
    return classify_lines(lines).where(F.col("reason").isNull()).select(*keep, *FIELDS)


def line_error_counts(lines: DataFrame) -> DataFrame:
    """Bad lines per file and reason: `(file_name, reason, lines)`."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
