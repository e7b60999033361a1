"""Queries over typed sensor readings, the sensor catalog and profile overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import publish as P
from meterworks.operators import sensors as SN
from meterworks.session import scratch_path
from meterworks.sources.tables import read_table


def _inputs(spark: SparkSession, base: str):
    return (
        read_table(spark, base, "sensor_readings"),
        read_table(spark, base, "sensor_catalog"),
        read_table(spark, base, "sensor_profiles"),
    )


def enrich_sensor_readings(spark: SparkSession, base: str, rejects_location: str | None = None) -> DataFrame:
    """Readings with their range and unit; rejected readings are written to their own table."""
    accepted, rejected = SN.enrich_sensor_readings(*_inputs(spark, base))
    rejected.write.mode("append").parquet(rejects_location or scratch_path(spark, "sensor-rejects"))
    return accepted


def sensor_range_violations(spark: SparkSession, base: str) -> DataFrame:
    return SN.sensor_range_violations(*_inputs(spark, base))


def sensor_readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def message_key(spark: SparkSession, base: str, strategy: str = "sensor") -> DataFrame:
    return P.message_key(sensor_readings(spark, base), strategy).select("sensorType", "device_id", "ts", "key")


def route_topic(spark: SparkSession, base: str, mode: str = "shared", topic: str = "telemetry") -> DataFrame:
    return P.route_topic(sensor_readings(spark, base), mode, topic).select("sensorType", "device_id", "ts", "topic")


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    df = P.message_key(sensor_readings(spark, base), "sensor")
    return P.encode_messages(df).select("sensorType", "device_id", "ts", "key", "value")
