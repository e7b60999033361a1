"""Lines of text files with their exact numbers, read in splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.session import scratch_path

# Files that arrive late keep their old times; by default a stream passes over those that are over a week old.
MAX_FILE_AGE = "36500d"

PLACED = ["_metadata.file_path AS file_path", "_metadata.file_name AS file_name", "_metadata.file_block_start AS split_start",
          "value AS line"]


def read_numbered_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every line of the files at `path` as `(file_name, line_no, line)`, numbered from 1 in each file.

    Large files are read by many tasks. Lines end at a line feed; an empty file has
    none. The lines are written once to the checkpoint folder, see `number_lines`.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return number_lines(reader.text(path).selectExpr(*PLACED), scratch_path(spark, "lines"))


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they arrive, for `number_lines` to number batch by batch.

    A batch has whole files, each read in splits.
    """
    reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).selectExpr(*PLACED)


def number_lines(lines: DataFrame, staged: str) -> DataFrame:
    """`(file_name, line_no, line)` of lines that come with their file and split.

    A line's number is its place in its split plus the lines of the splits
    before it. The lines are first written to `staged`, so that counts and
    places come from the same splits even if executors change.
    """
    lines.withColumn("row", F.monotonically_increasing_id()).write.parquet(staged)
    lines = lines.sparkSession.read.parquet(staged)
    split = ["file_path", "split_start"]
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*split).agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n")).select(
        *split, "first_row", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(splits, split).select(
        "file_name", (F.col("row") - F.col("first_row") + F.col("before") + 1).alias("line_no"), "line")
