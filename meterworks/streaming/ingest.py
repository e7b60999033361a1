"""Continuous ingest: message log -> store, and plug CSV lines -> message log.

Each record or line is parsed once, by a first query that appends it to a
table of its own. The outputs are further queries over that table, each with
its own checkpoint, so batch sizes, stops and restarts lose and repeat nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators import message_log as L
from meterworks.plans.messages import accepted_documents, ingest_rows, reject_table
from meterworks.plans.publish import keyed_values, plug_messages
from meterworks.session import scratch_path
from meterworks.sources.files import remove_folder, write_batch
from meterworks.sources.message_log import publish_to_files
from meterworks.sources.plug_csv import bad_lines, sorted_out
from meterworks.sources.text_lines import number_lines
from meterworks.streaming.changelog import run_to_completion
from meterworks.streaming.sources import stream_folder


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _append(df: DataFrame, path: str, checkpoint: str, available_now: bool, partition_by: tuple[str, ...] = ()):
    """Append a stream to a table; Spark's list of finished batches keeps replayed ones out."""
    return _start(df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by), checkpoint, available_now)


def _parsed(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> tuple[list, DataFrame]:
    """Start appending `df` to the table at `path`; returns that query and a stream of the table."""
    query = _append(df, path, checkpoint, available_now)
    if available_now:
        run_to_completion(query)
    return [query], stream_folder(df.sparkSession, path, df.schema)


def stream_ingest(envelopes: DataFrame, store_path: str, rejects_path: str, rows_path: str, checkpoint: str,
                  topics: list[str] | None = None, pattern: str | None = None, available_now: bool = True) -> list:
    """Start the ingest of a stream of log records; returns its streaming queries.

    `envelopes` comes from Kafka, or from envelope files read with
    `maxFilesPerTrigger` to bound each batch. Every record is normalised once,
    into the table at `rows_path` (see `ingest_rows`). From there documents go
    to the store, partitioned by shard, and rejects to their own table.
    """
    selected = envelopes.where(L.topic_filter(topics, pattern)) if (topics is not None or pattern) else envelopes
    started, rows = _parsed(ingest_rows(selected), rows_path, f"{checkpoint}/rows", available_now)
    return [
        *started,
        _append(accepted_documents(rows), store_path, f"{checkpoint}/store", available_now, ("shard",)),
        _append(reject_table(rows), rejects_path, f"{checkpoint}/rejects", available_now),
    ]


def stream_csv_to_topics(lines: DataFrame, log_path: str, quarantine_path: str, messages_path: str, checkpoint: str,
                         device_id: str = "gw-replay", source: str = "csv-replay", topic_mode: str = "shared",
                         topic: str = "telemetry", available_now: bool = True) -> list:
    """Start the plug CSV load over a stream of lines; returns its streaming queries.

    `lines` is a table's `(file_name, line_no, line)`, or `stream_lines` of the CSV
    files themselves, which are numbered batch by batch.

    Every line is parsed once, into the table at `messages_path`: its fields,
    and the message or the reason why it is bad. Good lines are published onto
    the message log at `log_path`, one publish per batch; bad ones go to the
    quarantine table.
    """
    def parsed(numbered: DataFrame) -> DataFrame:
        return plug_messages(sorted_out(numbered), device_id, source, topic_mode, topic)

    def parse_files(batch: DataFrame, batch_id: int) -> None:
        staged = scratch_path(batch.sparkSession, "lines")
        write_batch(parsed(number_lines(batch, staged)), messages_path, batch_id, ["file_name", "line_no"])
        remove_folder(batch.sparkSession, staged)

    if "line_no" in lines.columns:
        started, rows = _parsed(parsed(lines), messages_path, f"{checkpoint}/lines", available_now)
    else:
        started = [_start(lines.writeStream.foreachBatch(parse_files), f"{checkpoint}/lines", available_now)]
        if available_now:
            run_to_completion(started[0])
        schema = parsed(lines.select("file_name", F.lit(0).cast("long").alias("line_no"), "line")).schema
        rows = stream_folder(lines.sparkSession, messages_path, schema)
    publisher = hashlib.md5(checkpoint.encode()).hexdigest()[:12]

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A batch that Spark runs again is the same publish, which only adds what is missing.
        publish_to_files(batch, log_path, f"{publisher}-{batch_id}")

    good = keyed_values(rows.where(F.col("reason").isNull()))
    return [
        *started,
        _start(good.writeStream.foreachBatch(publish), f"{checkpoint}/log", available_now),
        _append(bad_lines(rows), quarantine_path, f"{checkpoint}/quarantine", available_now),
    ]
