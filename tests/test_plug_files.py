"""Plug CSV files that arrive while their stream stops and starts again."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterworks.plans import streams
from meterworks.plans.publish import PLUG_OUTPUT, plug_csv_load
from meterworks.sources.files import write_batch
from meterworks.sources.plug_csv import read_plug_lines

HEADER = "id,timestamp,value,property,plug_id,household_id,house_id"


def _write(folder, names, lines=400):
    """Files of made-up lines, some of them bad."""
    folder.mkdir(exist_ok=True)
    for k, name in enumerate(names):
        rows = [f"{i},{1_700_000_000 + i},{i}.5,1,{i % 3},1,{k}" if i % 50 else "bad" for i in range(lines)]
        (folder / name).write_bytes("".join(f"{row}\r\n" for row in [HEADER, *rows]).encode())


def test_stream_of_files_equals_batch(spark, tmp_path):
    live, work = tmp_path / "live", str(tmp_path / "work")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        _write(live, ["a.csv", "b.csv"])
        first = streams.plug_files_to_store(spark, str(live), work, max_files=1)
        assert first.count() == 2 * 392
        _write(live, ["c.csv", "d.csv"])
        result = streams.plug_files_to_store(spark, str(live), work)
        messages = spark.read.parquet(f"{work}/messages").where("reason is null").select(*PLUG_OUTPUT)
        batch = plug_csv_load(spark, str(live), on_error="quarantine", csv_files=True)
        assert messages.exceptAll(batch).count() == 0 and batch.exceptAll(messages).count() == 0
        fields = ["id", "timestamp", "value", "property", "plug_id", "household_id", "house_id"]
        assert sorted(map(tuple, result.select(*fields).collect())) == sorted(map(tuple, batch.select(*fields).collect()))
        assert result.select("topic", "partition", "offset").distinct().count() == result.count() == 4 * 392
        bad = spark.read.parquet(f"{work}/quarantine")
        assert bad.count() == 4 * 9 and bad.where("reason is null or line_no is null").count() == 0
        lines = read_plug_lines(spark, str(live))
        numbers = lines.groupBy("file_name").agg(F.min("line_no").alias("a"), F.max("line_no").alias("b"), F.count_distinct("line_no").alias("n"))
        assert {(r.a, r.b, r.n) for r in numbers.collect()} == {(1, 401, 401)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_batch_that_broke_off_is_completed(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(50).withColumn("x", F.col("id") * 2)
    for batch_id in (0, 1):
        write_batch(rows, path, batch_id, ["id"])
    rows.where("id % 7 = 0").write.parquet(f"{path}/batch=2")
    (tmp_path / "table" / "batch=2" / "_SUCCESS").unlink()
    for _ in range(2):
        write_batch(rows, path, 2, ["id"])
    assert spark.read.parquet(path).groupBy("batch").count().where("count = 50").count() == 3
