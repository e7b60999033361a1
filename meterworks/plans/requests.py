"""Queries over bodies posted to the store's HTTP routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators import requests as R
from meterworks.operators.store_ops import stored_documents
from meterworks.session import prepare, scratch_path
from meterworks.sources.store import write_shards
from meterworks.sources.tables import read_table

REQUESTS_TABLE = "ingest_requests"


def ingest_requests(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, REQUESTS_TABLE)


def apply_defaults(spark: SparkSession, base: str) -> DataFrame:
    return R.document_view(R.single_documents(ingest_requests(spark, base)), "request_id", "was_object").select(
        "request_id", "was_object", "ts", "sensor_type"
    )


def explode_batches(spark: SparkSession, base: str) -> DataFrame:
    return R.document_view(R.bulk_documents(ingest_requests(spark, base)), "request_id", "pos", "n_fields")


def ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.ingest_counts(ingest_requests(spark, base))


def http_ingest(spark: SparkSession, base: str, store_location: str | None = None,
                responses_location: str | None = None) -> DataFrame:
    """Store every document the routes accept, and write each request's status and stored count.

    Returns one row per stored document.
    """
    docs = R.request_documents(ingest_requests(spark, base))
    docs = R.document_view(docs, *docs.columns).withColumnRenamed("ts", "shown_ts")
    # Each document is made once; the store and the returned rows are read from this table.
    staged = scratch_path(spark, "request-documents")
    stored_documents(docs, keep=["request_id", "pos", "sensor_type", "shown_ts"]).write.parquet(staged)
    docs = spark.read.parquet(staged)
    write_shards(docs, store_location or scratch_path(spark, "store"))
    ingest_counts(spark, base).write.mode("append").parquet(responses_location or scratch_path(spark, "responses"))
    return docs.select("request_id", "pos", "sensor_type", F.col("shown_ts").alias("ts"), "shard")
