"""A store whose files follow the order of arrival, so that the newest documents are in known files.

Each collection is cut into stretches of `_id`, kept as `shard=<name>/file_no=<n>` with one
file each. The table of files, below `_files`, says which stretch each one holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from meterworks.operators.ranking import number_sorted_rows
from meterworks.schemas import STORED_COLUMNS, STORED_DOCUMENT
from meterworks.session import scratch_path

FILES = "_files"
ARRANGED = StructType([*STORED_DOCUMENT.fields, StructField("file_no", IntegerType())])


def write_by_arrival(docs: DataFrame, location: str, largest: int = 10_000) -> None:
    """Write every document once, in files of exactly `largest` documents but for each collection's newest.

    Sorting and numbering spread over all tasks, however large one collection is.
    """
    spark = docs.sparkSession
    order = ["shard", "_id"]
    ranged = docs.select(*STORED_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = number_sorted_rows(ranged, ["shard"], scratch_path(spark, "by-arrival"))
    rows = rows.withColumn("file_no", (F.floor(F.col("_before") / largest) + 1).cast("int")).drop("_before")
    rows = rows.repartition("shard", "file_no").sortWithinPartitions("shard", "file_no", "_id")
    rows.write.partitionBy("shard", "file_no").parquet(location)
    files = _read(spark, location).groupBy("shard", "file_no").agg(
        F.min("_id").alias("first_id"), F.max("_id").alias("last_id"), F.count(F.lit(1)).alias("documents"))
    files.coalesce(1).write.parquet(f"{location}/{FILES}")


def arranged_files(spark: SparkSession, location: str) -> DataFrame:
    """What each file of the store holds."""
    return spark.read.parquet(f"{location}/{FILES}")


def newest_documents(spark: SparkSession, location: str, n: int = 5, shards: list[str] | None = None) -> DataFrame:
    """The newest `n` documents by `_id`, of the named collections or all; opens only files that can hold them."""
    files = arranged_files(spark, location)
    if shards is not None:
        files = files.where(F.col("shard").isin(*shards))
    newer = Window.orderBy(F.desc("first_id")).rowsBetween(Window.unboundedPreceding, 0)
    # A document is among the newest n only if fewer than n lie in files that start after it.
    enough = files.withColumn("held", F.sum("documents").over(newer)).where(F.col("held") >= n)
    bound = enough.agg(F.max("first_id")).first()[0]
    needed = files if bound is None else files.where(F.col("last_id") >= bound)
    places = F.lit(False)
    for row in needed.groupBy("shard").agg(F.collect_list("file_no").alias("numbers")).collect():
        places = places | ((F.col("shard") == row["shard"]) & F.col("file_no").isin(*row["numbers"]))
    return _read(spark, location).where(places).orderBy(F.desc("_id")).limit(n).select(*STORED_COLUMNS)


def _read(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(ARRANGED).parquet(location)
