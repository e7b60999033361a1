"""Streaming jobs run over a table folder until all present files are processed.

Each function starts the query with an available-now trigger, waits for it,
and returns the result as a batch DataFrame read from the query's output.
Running it again with the same `work_dir` resumes from the checkpoint and
processes only files added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterworks.plans.messages import ingest_view
from meterworks.plans.publish import PLUG_OUTPUT
from meterworks.schemas import ENVELOPE, STORED_DOCUMENT
from meterworks.session import prepare, scratch_path
from meterworks.sources.store import read_store
from meterworks.sources.text_lines import stream_lines
from meterworks.streaming import aggregates as A
from meterworks.streaming.changelog import run_to_completion
from meterworks.streaming.ingest import stream_csv_to_topics, stream_ingest
from meterworks.streaming.sources import stream_folder, stream_table

PLUG_LINE = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                        StructField("line", StringType())])


def _docs(spark: SparkSession, base: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, base, "shard_docs", STORED_DOCUMENT, max_files)


def stream_avg_load_per_plug(spark: SparkSession, base: str, work_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    work_dir = work_dir or scratch_path(spark, "stream-avg-load")
    run_to_completion(A.avg_load_per_plug_stream(_docs(spark, base, max_files), f"{work_dir}/out", f"{work_dir}/cp"))
    return A.avg_load_per_plug_result(spark, f"{work_dir}/out")


def stream_work_per_house(spark: SparkSession, base: str, work_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    work_dir = work_dir or scratch_path(spark, "stream-work")
    run_to_completion(A.work_per_house_stream(_docs(spark, base, max_files), f"{work_dir}/out", f"{work_dir}/cp"))
    return A.work_per_house_result(spark, f"{work_dir}/out")


def stream_shard_counts(spark: SparkSession, base: str, work_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    work_dir = work_dir or scratch_path(spark, "stream-shards")
    run_to_completion(A.shard_counts_stream(_docs(spark, base, max_files), f"{work_dir}/out", f"{work_dir}/cp"))
    return A.shard_counts_result(spark, f"{work_dir}/out")


def hourly_load_stream(spark: SparkSession, base: str, work_dir: str | None = None, lateness: str = "10 minutes",
                       max_files: int | None = None) -> DataFrame:
    work_dir = work_dir or scratch_path(spark, "stream-hourly")
    lines = stream_table(spark, base, "plug_lines", PLUG_LINE, max_files)
    run_to_completion(A.hourly_load_stream(lines, f"{work_dir}/out", f"{work_dir}/cp", lateness))
    return A.hourly_load_result(spark, f"{work_dir}/out")


def message_ingest_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                          topics: list[str] | None = None, pattern: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Continuous ingest of the message log; returns one row per stored record."""
    prepare(spark)
    work_dir = work_dir or scratch_path(spark, "stream-ingest")
    env = stream_table(spark, base, "envelopes", ENVELOPE, max_files)
    for q in stream_ingest(env, f"{work_dir}/store", f"{work_dir}/rejects", f"{work_dir}/normalized",
                           f"{work_dir}/cp", topics, pattern):
        run_to_completion(q)
    return ingest_view(spark.read.parquet(f"{work_dir}/normalized"))


def stored_by_stream(spark: SparkSession, work_dir: str) -> DataFrame:
    """The documents a `message_ingest_stream` run stored."""
    return read_store(spark, f"{work_dir}/store")


def plug_files_to_store(spark: SparkSession, files: str, work_dir: str | None = None, device_id: str = "gw-replay",
                        source: str = "csv-replay", max_files: int | None = None) -> DataFrame:
    """Plug CSV files from a folder through the message log into the store, as they arrive.

    Returns one row per stored document: its place in the log, its message's
    fields and its shard. The store, the log, and the bad lines with their
    reasons are below `work_dir` (`store`, `log`, `quarantine`).
    """
    prepare(spark)
    work_dir = work_dir or scratch_path(spark, "stream-files")
    lines = stream_lines(spark, files, max_files)
    for q in stream_csv_to_topics(lines, f"{work_dir}/log", f"{work_dir}/quarantine", f"{work_dir}/messages",
                                  f"{work_dir}/cp/load", device_id, source):
        run_to_completion(q)
    log = stream_folder(spark, f"{work_dir}/log", ENVELOPE)
    for q in stream_ingest(log, f"{work_dir}/store", f"{work_dir}/rejects", f"{work_dir}/normalized", f"{work_dir}/cp/ingest"):
        run_to_completion(q)
    origin = "_meta struct<kafka: struct<topic: string, partition: int, offset: bigint>>"
    doc = F.from_json("doc", f"id string, timestamp string, {origin}")
    return stored_by_stream(spark, work_dir).withColumn("d", doc).select(
        "d._meta.kafka.*", F.col("sensorType").alias("sensor_type"), "d.id", "d.timestamp", "value", "property", "plug_id",
        "household_id", "house_id", "shard")


def plug_csv_stream(spark: SparkSession, base: str, work_dir: str | None = None, device_id: str = "gw-replay",
                    source: str = "csv-replay", topic_mode: str = "shared", topic: str = "telemetry",
                    max_files: int | None = None) -> DataFrame:
    """Continuous plug CSV load; returns the published message rows."""
    work_dir = work_dir or scratch_path(spark, "stream-csv")
    lines = stream_table(spark, base, "plug_lines", PLUG_LINE, max_files)
    for q in stream_csv_to_topics(lines, f"{work_dir}/log", f"{work_dir}/quarantine", f"{work_dir}/messages",
                                  f"{work_dir}/cp", device_id, source, topic_mode, topic):
        run_to_completion(q)
    return spark.read.parquet(f"{work_dir}/messages").where("reason is null").select(*PLUG_OUTPUT)
