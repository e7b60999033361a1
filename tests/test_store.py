"""The document store: placement, newest documents, appends, copies and reconciliation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterworks.operators import store_ops as S
from meterworks.schemas import STORED_DOCUMENT
from meterworks.sources import store as io

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def docs(spark):
    # 120 documents over five shards; ts runs opposite to arrival order.
    rows = []
    for i in range(120):
        rows.append((f"{i:017d}-t-00-{i:012d}", dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(seconds=i),
                     f"readings_shard{i % 5 + 1}", "s", f"2026-03-02T00:00:{119 - i:03d}Z", float(i), "d",
                     "csv-replay" if i % 2 else "sim", 1, 0, i % 3, 1, "{}"))
    return spark.createDataFrame(rows, STORED_DOCUMENT)


def test_latest_documents_clamps_n(docs):
    for n, want in [(0, 1), (5, 5), (500, 100)]:
        ids = [r._id for r in S.latest_documents(docs, n).collect()]
        assert ids == [f"{i:017d}-t-00-{i:012d}" for i in range(119, 119 - want, -1)]


def test_latest_for_source_and_plug(docs):
    assert S.latest_for_source(docs, "csv-replay", "readings_shard5").first()._id.startswith(f"{119:017d}")
    assert S.latest_for_source(docs, "nobody").count() == 0
    latest = {r.plug_id: r._id for r in S.latest_per_plug(docs).collect()}
    assert latest == {p: f"{i:017d}-t-00-{i:012d}" for p, i in [(0, 117), (1, 118), (2, 119)]}


def test_union_shards_names(docs):
    assert io.union_shards(docs, []).count() == 0
    assert io.union_shards(docs, ["readings_shard1", "readings_shard1"]).count() == 24
    assert io.union_shards(docs, [" readings_shard1"]).count() == 0


def test_assign_shard_is_even_and_repeatable(spark):
    ids = spark.range(20000).select(F.format_string("id-%d", "id").alias("_id"))
    a = S.assign_shard(ids)
    counts = {r.new_shard: r["count"] for r in a.groupBy("new_shard").count().collect()}
    assert set(counts) == {f"readings_shard{i}" for i in range(1, 6)}
    assert all(0.9 * 4000 <= c <= 1.1 * 4000 for c in counts.values())
    assert a.exceptAll(S.assign_shard(ids)).count() == 0
    assert {r.new_shard for r in S.assign_shard(ids, n=1).collect()} == {"readings"}


def test_append_and_copy(spark, docs, tmp_path):
    store = str(tmp_path / "store")
    io.write_shards(docs.where("value < 60"), store)
    io.write_shards(docs.where("value >= 60"), store)
    back = io.read_store(spark, store)
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0

    target = str(tmp_path / "target")
    stale = docs.where("shard IN ('readings_shard1', 'readings_shard2')").withColumn("_id", F.concat("_id", F.lit("-old")))
    io.write_shards(stale.union(docs.where("shard = 'readings_shard3'").limit(3)), target)
    io.write_shards(docs.limit(2).withColumn("shard", F.lit("other")), target)
    io.copy_collections(docs.where("shard != 'readings_shard2'"), target)
    after = io.read_store(spark, target)
    by_shard = {r.shard: r["count"] for r in after.groupBy("shard").count().collect()}
    assert by_shard == {"readings_shard1": 24, "readings_shard2": 24, "readings_shard3": 24,
                        "readings_shard4": 24, "readings_shard5": 24, "other": 2}
    assert after.where("shard = 'readings_shard1' AND _id LIKE '%-old'").count() == 0
    assert after.where("shard = 'readings_shard2' AND _id LIKE '%-old'").count() == 24

    rec = {r.shard: (r.src_count, r.dst_count, r.present, r.ok)
           for r in S.reconcile_counts(docs.where("shard != 'readings_shard4'"), after).collect()}
    assert rec["readings_shard4"] == (0, 24, True, False)
    assert rec["readings_shard1"] == (24, 24, True, True)
