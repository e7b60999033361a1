"""Message encoding, publishing to the log, and sensor catalog enrichment."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from meterworks.operators import publish as P
from meterworks.operators import sensors as SN
from meterworks.schemas import SENSOR_READING

READINGS = [
    ("room.temp", 20.0, "C", "2026-03-01T00:00:00Z", "d1", "p1"),
    ("room.temp", 50.0, "C", "2026-03-01T00:00:01Z", "d1", "p2"),
    ("tank.level", 1.0, "m", "2026-03-01T00:00:02Z", "d2", "p1"),
    ("tank.level", 1.0, "m", "2026-03-01T00:00:03Z", "d2", "p3"),
    ("air.µg", float("nan"), "µg/m³", "2026-03-01T00:00:04Z", "d3", "p1"),
    ("room.temp", None, "C", "2026-03-01T00:00:05Z", "d1", "p4"),
]
CATALOG = [("room.temp", 5.0, 35.0, "C")]
PROFILES = [("p2", "room.temp", 1.0, 1, 0.0, None, None), ("p1", "tank.level", 1.0, 1, 0.0, 2.0, "m"),
            ("p3", "tank.level", 1.0, 1, None, None, "m")]


def test_encode_decode_round_trip(spark):
    df = spark.createDataFrame(READINGS, SENSOR_READING)
    enc = P.encode_messages(P.message_key(df))
    assert {r.key for r in enc.collect()} == {"room.temp", "tank.level", "air.µg"}
    texts = [bytes(r.value).decode("utf-8") for r in enc.collect()]
    assert all(set(json.loads(t.replace("NaN", "null"))) == set(P.SENSOR_MESSAGE_FIELDS) for t in texts)
    back = P.decode_messages(enc, SENSOR_READING).select("decoded.*")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert back.where(F.isnan("value")).count() == 1


def test_keys_and_topics(spark):
    df = spark.createDataFrame(READINGS, SENSOR_READING)
    hex_keys = [r.key for r in P.message_key(df, "random").collect()]
    assert all(len(k) == 8 and int(k, 16) >= 0 for k in hex_keys)
    assert hex_keys == [r.key for r in P.message_key(df, "random").collect()]
    assert {r.topic for r in P.route_topic(df, "per-sensor").collect()} == {"room.temp", "tank.level", "air.µg"}
    plug = spark.createDataFrame([(1, 5, 0)], "house_id long, household_id long, plug_id long")
    assert P.message_key(plug).first().key == "1-5-0"
    assert P.route_topic(plug, "per-sensor").first().topic == "plugs"


def test_publish_offsets_are_gap_free(spark, sf001, tmp_path):
    from meterworks.plans.publish import publish_messages

    log = publish_messages(spark, sf001, log_location=str(tmp_path / "log"))
    n = spark.read.parquet(f"{sf001}/sensor_readings.parquet").count()
    assert log.count() == n
    per = log.groupBy("topic", "partition").agg(F.count("*").alias("c"), F.min("offset").alias("lo"),
                                                 F.max("offset").alias("hi"), F.countDistinct("offset").alias("d"))
    assert all(r.lo == 0 and r.hi == r.c - 1 and r.d == r.c for r in per.collect())
    assert log.groupBy("key").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0


def test_catalog_enrichment(spark):
    readings = spark.createDataFrame(READINGS, SENSOR_READING)
    catalog = spark.createDataFrame(CATALOG, "name string, lo double, hi double, units string")
    profiles = spark.createDataFrame(PROFILES, "profile string, name string, hz double, burst int, lo double, "
                                               "hi double, units string")
    accepted, rejected = SN.enrich_sensor_readings(readings, catalog, profiles)
    got = sorted((r.sensorType, r.source, r.lo, r.hi, r.cat_units) for r in accepted.collect())
    assert got == [("room.temp", "p1", 5.0, 35.0, "C"), ("room.temp", "p2", 0.0, 35.0, "C"),
                   ("room.temp", "p4", 5.0, 35.0, "C"), ("tank.level", "p1", 0.0, 2.0, "m")]
    assert sorted((r.sensorType, r.source) for r in rejected.collect()) == [("air.µg", "p1"), ("tank.level", "p3")]
    viol = sorted((r.source, r.side) for r in SN.sensor_range_violations(readings, catalog, profiles).collect())
    assert viol == [("p2", "above")]
