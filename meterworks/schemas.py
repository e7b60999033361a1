"""Schemas of the stored tables."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A stored document: `doc` is the whole JSON document, the other columns are
# typed copies of its fields (NULL when absent or of the wrong kind), kept for
# column pruning and predicate pushdown. `shard` is the collection name.
STORED_DOCUMENT = StructType(
    [
        StructField("_id", StringType()),
        StructField("ingest_ts", TimestampType()),
        StructField("shard", StringType()),
        StructField("sensorType", StringType()),
        StructField("ts", StringType()),
        StructField("value", DoubleType()),
        StructField("device_id", StringType()),
        StructField("source", StringType()),
        StructField("house_id", LongType()),
        StructField("household_id", LongType()),
        StructField("plug_id", LongType()),
        StructField("property", IntegerType()),
        StructField("doc", StringType()),
    ]
)

STORED_COLUMNS = [f.name for f in STORED_DOCUMENT.fields]

# A record of the message log, as a consumer receives it.
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# A typed sensor reading.
SENSOR_READING = StructType(
    [
        StructField("sensorType", StringType()),
        StructField("value", DoubleType()),
        StructField("units", StringType()),
        StructField("ts", StringType()),
        StructField("device_id", StringType()),
        StructField("source", StringType()),
    ]
)
