"""Running aggregates over stored documents and plug CSV lines.

Spark keeps the running state (sums and counts, extremes, window state) in
the query's checkpoint and resumes from it after a stop; updated groups are
published to a changelog table after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.energy import LOAD, PLUG, WORK, select_measurements
from meterworks.sources.plug_csv import good_plug_readings
from meterworks.functions.numbers import strict_long
from meterworks.streaming.changelog import changelog_writer, current_state, run_to_completion

HOUR_PART = ["house_id", "window_start", "arrived"]


def _start(agg: DataFrame, write, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def avg_load_per_plug_stream(docs: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start the running mean load per plug; returns the streaming query."""
    load = select_measurements(docs, LOAD)
    agg = load.groupBy(*PLUG).agg(F.sum("value").alias("load_sum"), F.count(F.lit(1)).alias("load_n"))
    return _start(agg, changelog_writer(out_path, PLUG), checkpoint, available_now)


def avg_load_per_plug_result(spark: SparkSession, out_path: str) -> DataFrame:
    state = current_state(spark, out_path, PLUG)
    return state.select(*PLUG, (F.col("load_sum") / F.col("load_n")).alias("avg_load"))


def work_per_house_stream(docs: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start the running work per house; returns the streaming query.

    The extremes are kept per plug, below `<out_path>/plugs`. After every batch
    the houses that have an updated plug are published with their new total,
    below `<out_path>/houses`.
    """
    plugs, houses = f"{out_path}/plugs", f"{out_path}/houses"

    def publish_houses(spark: SparkSession, batch_id: int) -> None:
        updated = spark.read.parquet(f"{plugs}/_batch={batch_id}").select("house_id").distinct()
        state = current_state(spark, plugs, PLUG).join(updated, "house_id", "left_semi")
        totals = state.groupBy("house_id").agg(F.sum(F.col("work_max") - F.col("work_min")).alias("total_work_Wh"))
        totals.write.mode("overwrite").parquet(f"{houses}/_batch={batch_id}")

    work = select_measurements(docs, WORK)
    agg = work.groupBy(*PLUG).agg(F.min("value").alias("work_min"), F.max("value").alias("work_max"))
    return _start(agg, changelog_writer(plugs, PLUG, publish_houses), checkpoint, available_now)


def work_per_house_result(spark: SparkSession, out_path: str) -> DataFrame:
    return current_state(spark, f"{out_path}/houses", ["house_id"])


def shard_counts_stream(docs: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start the running document count per collection."""
    agg = docs.groupBy("shard").agg(F.count(F.lit(1)).alias("docs"))
    return _start(agg, changelog_writer(out_path, ["shard"]), checkpoint, available_now)


def shard_counts_result(spark: SparkSession, out_path: str) -> DataFrame:
    return current_state(spark, out_path, ["shard"]).select("shard", F.col("docs").cast("bigint"))


def hourly_load_stream(lines: DataFrame, out_path: str, checkpoint: str, lateness: str = "10 minutes",
                       available_now: bool = True):
    """Start the mean load per house and clock hour by the readings' own timestamps.

    Every reading counts in its hour, however late its line arrives. State is
    kept per minute of arrival and dropped `lateness` after that, as no more
    lines can arrive then; reading the result adds up these parts of an hour.
    """
    readings = good_plug_readings(lines).where(F.col("property") == LOAD)
    readings = readings.withColumn("event_time", F.timestamp_seconds(strict_long(F.col("timestamp"))))
    readings = readings.where(F.col("event_time").isNotNull())
    readings = readings.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", lateness)
    hour = F.date_trunc("hour", "event_time").alias("window_start")
    agg = readings.groupBy("house_id", hour, F.window("arrived", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("load_sum")
    )
    agg = agg.select("house_id", "window_start", F.col("w.start").alias("arrived"), "n", "load_sum")
    return _start(agg, changelog_writer(out_path, HOUR_PART), checkpoint, available_now)


def hourly_load_result(spark: SparkSession, out_path: str) -> DataFrame:
    parts = current_state(spark, out_path, HOUR_PART)
    hours = parts.groupBy("house_id", "window_start").agg(F.sum("n").alias("n"), F.sum("load_sum").alias("load_sum"))
    return hours.select("house_id", "window_start", F.col("n").cast("bigint"),
                        (F.col("load_sum") / F.col("n")).alias("avg_load"))


__all__ = [
    "avg_load_per_plug_stream",
    "avg_load_per_plug_result",
    "work_per_house_stream",
    "work_per_house_result",
    "shard_counts_stream",
    "shard_counts_result",
    "hourly_load_stream",
    "hourly_load_result",
    "run_to_completion",
]
