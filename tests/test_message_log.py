"""A log that several jobs publish onto, one after the other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from meterworks.plans.publish import load_good_plug_lines, publish_in_runs, publish_messages
from meterworks.sources import message_log as L


def assert_offsets_whole(log):
    """Offsets of every topic partition start at 0 and have no gap or repeat."""
    parts = log.groupBy("topic", "partition").agg(F.min("offset").alias("a"), F.max("offset").alias("b"),
                                                  F.count(F.lit(1)).alias("n"), F.countDistinct("offset").alias("d"))
    for row in parts.collect():
        assert (row.a, row.b + 1, row.d) == (0, row.n, row.n)


def test_publish_that_broke_off_is_completed(spark, tmp_path, monkeypatch):
    log = str(tmp_path / "log")
    messages = spark.range(200).select(F.col("id").cast("string").cast("binary").alias("key"),
                                       F.col("id").cast("string").cast("binary").alias("value"), F.lit("t").alias("topic"))
    messages = messages.unionByName(messages.limit(3).withColumn("key", F.lit(None).cast("binary")))
    L.publish_to_files(messages, log, "one")
    whole = L._numbered

    def part(spark, home):
        """Write some of the records, then fail."""
        rows = whole(spark, home)
        rows.where("offset % 3 = 0").write.mode("append").partitionBy("topic").parquet(log)
        raise RuntimeError("lost")

    monkeypatch.setattr(L, "_numbered", part)
    with pytest.raises(RuntimeError):
        L.publish_to_files(messages, log, "two")
    monkeypatch.setattr(L, "_numbered", whole)
    for publish in ("two", "two", "one", "three"):
        L.publish_to_files(messages, log, publish)
    records = L.read_topics(spark, log)
    assert records.count() == 609
    assert records.groupBy("value").count().where("count % 3 != 0").count() == 0
    assert_offsets_whole(records)


def test_runs_continue_an_existing_log(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    old = spark.read.parquet(f"{sf0001}/envelopes.parquet")
    readings = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    old.write.partitionBy("topic").parquet(log)
    new = publish_in_runs(readings, log)
    first = sorted(map(tuple, new.select("topic", "partition", "offset", "run").collect()))
    assert len(first) == readings.count() and {r[3] for r in first} == {1, 2, 3}
    again = publish_in_runs(readings, log)
    assert sorted(map(tuple, again.select("topic", "partition", "offset", "run").collect())) == first
    ends = {(r.topic, r.partition): r.end for r in old.groupBy("topic", "partition").agg(F.max("offset").alias("end")).collect()}
    expected = dict(ends)
    runs = {}
    for topic, partition, offset, run in first:
        assert offset == expected.get((topic, partition), -1) + 1
        expected[topic, partition] = offset
        assert runs.get((topic, partition), 1) <= run
        runs[topic, partition] = run
    assert L.read_topics(spark, log).count() == old.count() + len(first)
