"""Streaming reads of tables and raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterworks.sources.text_lines import MAX_FILE_AGE

TABLE_DEPTH = 10  # folders between the given one and a table, at most; path patterns need a number


def stream_table(spark: SparkSession, base: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every table named `<name>.parquet` at or below `base`, be it one file or a folder of files.

    New files that appear (for example `<base>/<day>/<name>.parquet`, or another
    file in such a folder) are picked up by later micro-batches; progress is kept
    in the query's checkpoint, so a restart continues where it stopped.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folders = ",".join("*/" * depth for depth in range(TABLE_DEPTH + 1))
    return reader.parquet(f"{base.rstrip('/')}/{{{folders}}}{name}.parquet")


def stream_folder(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Stream every file that lands in a folder."""
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
