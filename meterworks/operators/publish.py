"""Turning readings into keyed messages for the message log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLUG_MESSAGE_FIELDS = ["id", "timestamp", "value", "property", "plug_id", "household_id", "house_id", "device_id", "source"]
SENSOR_MESSAGE_FIELDS = ["sensorType", "value", "units", "ts", "device_id", "source"]
PLUG_TOPIC = "plugs"


def tag_provenance(df: DataFrame, device_id: str = "gw-replay", source: str = "csv-replay") -> DataFrame:
    """Stamp every row with the producing device and source."""
    return df.withColumns({"device_id": F.lit(device_id), "source": F.lit(source)})


def plug_key() -> Column:
    """`house_id-household_id-plug_id` in decimal."""
    return F.concat_ws("-", F.col("house_id").cast("string"), F.col("household_id").cast("string"),
                       F.col("plug_id").cast("string"))


def row_hex_id(df: DataFrame) -> Column:
    """8 lowercase hex digits derived from all of a row's values: equal rows, equal ids."""
    return F.substring(F.md5(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})), 1, 8)


def message_key(df: DataFrame, strategy: str = "sensor") -> DataFrame:
    """Add `key`: the sensor name, the device id, or a short hex id; plug readings use the plug triple."""
    if {"house_id", "household_id", "plug_id"} <= set(df.columns):
        return df.withColumn("key", plug_key())
    if strategy == "sensor":
        key = F.col("sensorType")
    elif strategy == "device":
        key = F.col("device_id")
    elif strategy == "random":
        key = row_hex_id(df)
    else:
        raise ValueError("strategy must be 'sensor', 'device' or 'random'")
    return df.withColumn("key", key)


def route_topic(df: DataFrame, mode: str = "shared", topic: str = "telemetry") -> DataFrame:
    """Add `topic`: one shared topic, or per sensor (plug readings go to `plugs`)."""
    if mode == "shared":
        return df.withColumn("topic", F.lit(topic))
    if mode != "per-sensor":
        raise ValueError("mode must be 'shared' or 'per-sensor'")
    if "sensorType" in df.columns:
        return df.withColumn("topic", F.col("sensorType"))
    return df.withColumn("topic", F.lit(PLUG_TOPIC))


def encode_value(fields: list[str]) -> Column:
    """UTF-8 JSON object of the named columns; NULL fields are written as JSON null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"}).cast("binary")


def encode_messages(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add binary `value` with the reading's fields as JSON (NaN stays NaN for `decode_messages`)."""
    fields = fields or (SENSOR_MESSAGE_FIELDS if "sensorType" in df.columns else PLUG_MESSAGE_FIELDS)
    return df.withColumn("value", encode_value(fields))


def decode_messages(df: DataFrame, schema) -> DataFrame:
    """Fields of JSON message values under `schema` (the inverse of `encode_messages`)."""
    parsed = F.from_json(F.col("value").cast("string"), schema, {"allowNonNumericNumbers": "true"})
    return df.withColumn("decoded", parsed)


def first_records(df: DataFrame, n: int = 1000, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows in the given order, or all rows when n <= 0.

    Tables have no order of their own, so the caller names it; an ordered
    limit keeps only n rows per task before the final merge.
    """
    if n <= 0:
        return df
    return df.orderBy(*(order_by or [])).limit(n)
