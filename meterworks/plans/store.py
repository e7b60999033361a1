"""Queries over the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators import store_ops as S
from meterworks.session import scratch_path
from meterworks.sources import arrival
from meterworks.sources import store as store_io
from meterworks.sources.tables import read_table

STORE_TABLE = "shard_docs"
RESTORED_TABLE = "restored_docs"


def stored_docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, STORE_TABLE)


def read_collection(spark: SparkSession, base: str, name: str = "readings_shard1", location: str | None = None,
                    fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """One collection: from a stored dataset at `location` (any format), else from the store table."""
    store = store_io.read_store(spark, location, fmt, options) if location else stored_docs(spark, base)
    return store_io.read_collection(store, name)


def union_shards(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    return store_io.union_shards(stored_docs(spark, base), names)


def filter_documents(spark: SparkSession, base: str, equals: dict | None = None) -> DataFrame:
    return store_io.filter_documents(stored_docs(spark, base), equals or {"source": "csv-replay"})


def append_to_shards(spark: SparkSession, base: str, location: str | None = None,
                     split_at: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """Append the documents to a fresh store in two batches split by ingest time, and read it back."""
    location = location or scratch_path(spark, "store")
    docs = stored_docs(spark, base)
    cut = F.to_timestamp(F.lit(split_at))
    store_io.write_shards(docs.where(F.col("ingest_ts") < cut), location)
    store_io.write_shards(docs.where(~(F.col("ingest_ts") < cut) | F.col("ingest_ts").isNull()), location)
    return store_io.read_store(spark, location)


def assign_shard(spark: SparkSession, base: str, n: int = 5, prefix: str = "readings_shard",
                 names: list[str] | None = None) -> DataFrame:
    return S.assign_shard(stored_docs(spark, base).select("_id"), n, prefix, names)


def shard_counts(spark: SparkSession, base: str, prefix: str = "readings_shard") -> DataFrame:
    return S.shard_counts(stored_docs(spark, base), prefix)


def latest_documents(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return S.latest_documents(stored_docs(spark, base), n)


def latest_for_source(spark: SparkSession, base: str, source: str = "csv-replay",
                      shard: str = "readings_shard1") -> DataFrame:
    return S.latest_for_source(stored_docs(spark, base), source, shard)


def reconcile_copy(spark: SparkSession, base: str, expected: list[str] | None = None) -> DataFrame:
    """Source counts from the store table, target counts from the restored listing."""
    return S.reconcile_counts(stored_docs(spark, base), read_table(spark, base, RESTORED_TABLE), expected)


def copy_shards(source: DataFrame, target_location: str, name_glob: str = "readings_shard*") -> DataFrame:
    """Copy matching collections of `source` over the stored dataset at `target_location`; return its listing."""
    store_io.copy_collections(source, target_location, name_glob)
    spark = source.sparkSession
    return store_io.read_store(spark, target_location).select("_id", "shard", "sensorType", "ingest_ts")


def copy_store_table(spark: SparkSession, base: str, target_location: str,
                     name_glob: str = "readings_shard*") -> DataFrame:
    return copy_shards(stored_docs(spark, base), target_location, name_glob)


def repair_copy(source: DataFrame, target_location: str, name_glob: str = "readings_shard*") -> DataFrame:
    """Repair the matching collections of the stored copy at `target_location`.

    Returns each document that had to be inserted, replaced or deleted: `_id`,
    `action`, and its collection at the source (for `delete`, at the copy). A
    second run finds nothing.
    """
    spark = source.sparkSession
    source = store_io.matching(source, name_glob)
    found = scratch_path(spark, "differences")
    S.copy_differences(source, store_io.matching(store_io.read_store(spark, target_location), name_glob)).write.parquet(found)
    differences = spark.read.parquet(found)
    store_io.repair_collections(source, target_location, differences)
    return differences.select("_id", "action", F.coalesce("shard", "target_shard").alias("shard"))


def arrange_by_arrival(docs: DataFrame, location: str, largest: int = 10_000) -> DataFrame:
    """Write documents as a new store of few files, each an unbroken stretch of its collection by `_id`.

    Returns one row per file: `shard`, `file_no` from 1, `first_id`, `last_id` and `documents`.
    """
    arrival.write_by_arrival(docs, location, largest)
    return arrival.arranged_files(docs.sparkSession, location)


def arrange_store_by_arrival(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    return arrange_by_arrival(stored_docs(spark, base), location or scratch_path(spark, "arranged-store"))


# Reference SQL (DuckDB dialect, tables as views by name) stating what the queries return.
UNION_SHARDS_SQL = """
SELECT * FROM shard_docs WHERE shard IN
  ('readings_shard1', 'readings_shard2', 'readings_shard3', 'readings_shard4', 'readings_shard5')"""

READ_COLLECTION_SQL = "SELECT * FROM shard_docs WHERE shard = 'readings_shard1'"

FILTER_DOCUMENTS_SQL = "SELECT * FROM shard_docs WHERE source = 'csv-replay'"

APPEND_TO_SHARDS_SQL = "SELECT * FROM shard_docs"

SHARD_COUNTS_SQL = """
SELECT shard, count(*) AS docs FROM shard_docs WHERE starts_with(shard, 'readings_shard') GROUP BY shard"""

LATEST_DOCUMENTS_SQL = """
SELECT _id, ts, sensorType, value FROM shard_docs
WHERE shard IN ('readings_shard1', 'readings_shard2', 'readings_shard3', 'readings_shard4', 'readings_shard5')
ORDER BY _id DESC LIMIT 5"""

LATEST_FOR_SOURCE_SQL = """
SELECT * FROM shard_docs WHERE source = 'csv-replay' AND shard = 'readings_shard1' ORDER BY _id DESC LIMIT 1"""

RECONCILE_COPY_SQL = """
WITH names(shard) AS (VALUES ('readings_shard1'), ('readings_shard2'), ('readings_shard3'),
                             ('readings_shard4'), ('readings_shard5')),
     s AS (SELECT shard, count(*) AS c FROM shard_docs GROUP BY shard),
     d AS (SELECT shard, count(*) AS c FROM restored_docs GROUP BY shard)
SELECT names.shard, coalesce(s.c, 0) AS src_count, coalesce(d.c, 0) AS dst_count,
       coalesce(d.c, 0) > 0 AS present, coalesce(d.c, 0) > 0 AND coalesce(d.c, 0) = coalesce(s.c, 0) AS ok
FROM names LEFT JOIN s USING (shard) LEFT JOIN d USING (shard)"""

STREAM_SHARD_COUNTS_SQL = "SELECT shard, count(*) AS docs FROM shard_docs GROUP BY shard"

COPY_SHARDS_SQL = """
SELECT _id, shard, sensorType, ingest_ts FROM shard_docs WHERE shard LIKE 'readings\\_shard%' ESCAPE '\\'
UNION ALL
SELECT _id, shard, sensorType, ingest_ts FROM restored_docs
WHERE shard NOT IN (SELECT DISTINCT shard FROM shard_docs WHERE shard LIKE 'readings\\_shard%' ESCAPE '\\')"""
