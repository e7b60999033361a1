"""A changelog table fed by a stateful streaming query in update mode.

After each micro-batch the groups whose state changed are written to
`<path>/_batch=<id>`, replacing that folder, so a batch replayed after a
failure rewrites the same rows (the write is idempotent). Every 20th batch
writes all groups instead, so reading the current state takes at most 20
folders however long the query has run. The current value of every group is
its row from the highest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FULL_EVERY = 20


def changelog_writer(path: str, keys: list[str], then: Callable[[SparkSession, int], None] | None = None):
    """foreachBatch function that stores one batch's updated groups, then calls `then` with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % FULL_EVERY == 0:
            earlier = read_changelog(spark, path, before=batch_id)
            batch = _latest(earlier.unionByName(batch.withColumn("_batch", F.lit(batch_id))), keys)
        batch.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")
        if then is not None:
            then(spark, batch_id)

    return write


def read_changelog(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The last full batch and the changes since, with the batch id as column `_batch`.

    Only finished batches count, and only those below `before` where it is given.
    """
    finished = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_batch=*/_SUCCESS")
    files = finished.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    ids = [int(f.getPath().getParent().getName().split("=")[1]) for f in files.globStatus(finished)]
    ids = [i for i in ids if before is None or i < before]
    full = max((i for i in ids if i % FULL_EVERY == 0), default=0)
    return spark.read.option("basePath", path).parquet(*[f"{path}/_batch={i}" for i in ids if i >= full])


def current_state(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Latest row of every group."""
    return _latest(read_changelog(spark, path), keys)


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in keys and c != "_batch"]
    latest = F.max_by(F.struct(*values), F.col("_batch")).alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_completion(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
