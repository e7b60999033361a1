"""Operators over message-log records (envelopes): subscription, redelivery and offset checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.schemas import ENVELOPE_COLUMNS

IDENTITY = ["topic", "partition", "offset"]


def topic_filter(topics: list[str] | None = None, pattern: str | None = None):
    """Subscription predicate: a regex matched at the start of the topic wins over an exact list."""
    if pattern:
        return F.col("topic").rlike(f"^(?:{pattern})")
    topics = ["telemetry", "plugs"] if topics is None else topics
    if not topics:
        return F.lit(False)
    return F.col("topic").isin(*topics)


def select_topics(env: DataFrame, topics: list[str] | None = None, pattern: str | None = None,
                  starting: str = "earliest") -> DataFrame:
    """Records of the subscribed topics.

    `starting="earliest"` reads the whole retained log; `"latest"` only what
    arrives after subscribing, which for a finished log is nothing.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    selected = env.where(topic_filter(topics, pattern))
    return selected if starting == "earliest" else selected.where(F.lit(False))


def dedupe_redeliveries(env: DataFrame) -> DataFrame:
    """Each record once: deliveries sharing topic, partition and offset are one record.

    A repeat is already dropped in the task that reads it whenever both copies are there.
    """
    return env.dropDuplicates(IDENTITY).select(*ENVELOPE_COLUMNS)


def offset_audit(env: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct offsets, repeats, offset range and gaps.

    Two aggregation levels: per (topic, partition, offset) to count deliveries,
    then per (topic, partition); both combine partial results map-side.
    """
    per_offset = env.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("_deliveries"))
    per_part = per_offset.groupBy("topic", "partition").agg(
        F.sum("_deliveries").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return per_part.select(
        "topic",
        "partition",
        "records",
        "distinct_offsets",
        (F.col("records") - F.col("distinct_offsets")).alias("repeats"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("gaps"),
    )
