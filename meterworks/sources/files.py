"""Finding, removing and completing files on whichever storage Spark uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob, hidden ones included; none if its folder doesn't exist."""
    path, files = _file_system(spark, pattern)
    return [found.getPath().toString() for found in files.globStatus(path) or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only intermediate ones that they wrote themselves before."""
    path, files = _file_system(spark, path)
    files.delete(path, True)


def write_batch(rows: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Append a streaming batch's rows to the table at `path`, in a folder of its own, exactly once.

    Nothing is ever rewritten, so that other streams can follow the table: a batch
    that runs again after a failure adds only rows whose `keys` aren't there yet.
    """
    spark, folder = rows.sparkSession, f"{path}/batch={batch_id}"
    if matching_paths(spark, f"{folder}/_SUCCESS"):
        return
    if matching_paths(spark, f"{folder}/part-*"):
        rows = rows.join(spark.read.parquet(folder).select(*keys), keys, "left_anti")
    rows.write.mode("append").parquet(folder)
