"""Loading plug CSV lines and sensor readings onto the message log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators import publish as P
from meterworks.schemas import ENVELOPE_COLUMNS
from meterworks.session import scratch_path
from meterworks.sources import message_log as log_io
from meterworks.sources.plug_csv import FIELDS, parse_plug_lines as parse_lines, read_plug_lines
from meterworks.sources.tables import read_table

LINES_TABLE = "plug_lines"
PLUG_OUTPUT = ["file_name", "line_no", "key", "topic", *FIELDS, "device_id", "source"]


def plug_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LINES_TABLE)


def parse_plug_lines(spark: SparkSession, base: str, on_error: str = "fail",
                     quarantine_location: str | None = None, csv_files: bool = False) -> DataFrame:
    """Typed readings of the good lines; bad lines fail the job or go to a quarantine table."""
    lines = read_plug_lines(spark, base) if csv_files else plug_lines(spark, base)
    quarantine = quarantine_location or (scratch_path(spark, "quarantine") if on_error == "quarantine" else None)
    return parse_lines(lines, on_error, quarantine)


def parse_good_plug_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings of the good lines, with the bad ones set aside in a quarantine table."""
    return parse_plug_lines(spark, base, "quarantine")


def tag_provenance(spark: SparkSession, base: str, device_id: str = "gw-replay", source: str = "csv-replay") -> DataFrame:
    readings = parse_plug_lines(spark, base, "quarantine")
    return P.tag_provenance(readings, device_id, source).select("file_name", "line_no", "id", "device_id", "source")


def first_records(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    return P.first_records(plug_lines(spark, base), n, ["file_name", "line_no"])


def plug_messages(readings: DataFrame, device_id: str, source: str, topic_mode: str, topic: str) -> DataFrame:
    """Keyed plug messages with the fields their JSON value carries."""
    df = P.tag_provenance(readings, device_id, source)
    df = P.route_topic(P.message_key(df), topic_mode, topic)
    return df.withColumn("message", P.encode_value(P.PLUG_MESSAGE_FIELDS))


def keyed_values(messages: DataFrame) -> DataFrame:
    """What the message log takes of plug messages."""
    return messages.select(F.col("key").cast("binary").alias("key"), F.col("message").alias("value"), "topic")


def plug_csv_load(spark: SparkSession, base: str, device_id: str = "gw-replay", source: str = "csv-replay",
                  topic_mode: str = "shared", topic: str = "telemetry", on_error: str = "fail",
                  log_location: str | None = None, quarantine_location: str | None = None,
                  csv_files: bool = False) -> DataFrame:
    """Validate plug lines, publish one keyed JSON message per good line, return the published rows.

    `base` holds the table of lines or, with `csv_files`, is the path of raw CSV files.
    """
    readings = parse_plug_lines(spark, base, on_error, quarantine_location, csv_files)
    messages = plug_messages(readings, device_id, source, topic_mode, topic)
    log_io.write_topics(keyed_values(messages), log_location or scratch_path(spark, "log"))
    return messages.select(*PLUG_OUTPUT)


def load_good_plug_lines(spark: SparkSession, base: str) -> DataFrame:
    """The plug CSV load with bad lines set aside in a quarantine table."""
    return plug_csv_load(spark, base, on_error="quarantine")


def publish_messages(spark: SparkSession, base: str, topic: str = "telemetry", log_location: str | None = None,
                     compression: str | None = "zstd") -> DataFrame:
    """Publish sensor readings keyed by sensor type on one topic and read the log back."""
    readings = read_table(spark, base, "sensor_readings")
    df = P.encode_messages(P.message_key(readings, "sensor"))
    messages = df.select(F.col("key").cast("binary").alias("key"), "value", F.lit(topic).alias("topic"))
    log_location = log_location or scratch_path(spark, "log")
    log_io.write_topics(messages, log_location, compression=compression)
    return log_io.read_topics(spark, log_location)


def publish_in_runs(readings: DataFrame, log_location: str, runs: int = 3, job: str = "sensor-readings") -> DataFrame:
    """Publish sensor readings in successive runs onto a log that may already hold records.

    Each reading's topic is its sensor type and its key the device; a hash of the
    reading picks its run. Repeating the job onto the same log, after a failure
    or not, publishes nothing twice. Returns the new records, with their `run` from 1.
    """
    spark = readings.sparkSession
    keyed = P.encode_messages(P.route_topic(P.message_key(readings, "device"), "per-sensor"))
    keyed = keyed.select(F.col("key").cast("binary").alias("key"), "value", "topic")
    own = F.pmod(F.xxhash64("key", "value", "topic"), F.lit(runs))
    ranges = []
    for run in range(runs):
        log_io.write_topics(keyed.where(own == run), log_location, publish=f"{job}-{run + 1}")
        ranges.append(log_io.published_ranges(spark, log_location, f"{job}-{run + 1}").withColumn("run", F.lit(run + 1)))
    log = log_io.read_topics(spark, log_location).join(reduce(DataFrame.unionByName, ranges), ["topic", "partition"])
    log = log.where((F.col("offset") >= F.col("first_offset")) & (F.col("offset") < F.col("next_offset")))
    return log.select(*ENVELOPE_COLUMNS, "run")


# Reference SQL (DuckDB dialect, tables as views by name) stating what the queries return.
FIRST_RECORDS_SQL = "SELECT file_name, line_no, line FROM plug_lines ORDER BY file_name, line_no LIMIT 1000"
