"""Repair of a copy, the store by arrival, the daily energy job and daily summaries; all rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from meterworks.operators import load_sketches as LS
from meterworks.plans import energy, energy_refresh
from meterworks.plans.plug_lines import period_load_percentiles
from meterworks.plans.store import arrange_by_arrival, repair_copy
from meterworks.schemas import STORED_COLUMNS, STORED_DOCUMENT
from meterworks.sources.arrival import newest_documents
from meterworks.sources.store import read_store, write_shards


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    start = dt.datetime(2026, 3, 1, 22, tzinfo=dt.UTC)
    rows = []
    for i in range(1500):
        row = dict.fromkeys(STORED_COLUMNS)
        row |= {"_id": f"{i:06d}", "ingest_ts": start + dt.timedelta(minutes=5 * i), "doc": f"d{i}", "sensorType": rng.choice(["a", None]),
                "shard": "readings_shard1" if i % 3 else rng.choice(["readings_shard2", "readings_shard3", "other: x"])}
        if i % 7:
            row |= {"house_id": i % 3, "household_id": 0, "plug_id": i % 2, "property": i % 5 % 3, "value": rng.choice([1.0, 4.5, float("nan"), None])}
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, STORED_DOCUMENT).repartition(6).cache()


def _files(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_repair_touches_only_what_differs(spark, docs, tmp_path):
    target = tmp_path / "target"
    damaged = docs.where("shard != 'readings_shard3' AND NOT (shard = 'readings_shard1' AND _id < '000100')")
    moved = docs.where("shard = 'readings_shard2'").limit(4).replace("readings_shard2", "readings_shard1", "shard")
    stale = docs.limit(5).selectExpr("concat('x', _id) AS _id", *STORED_COLUMNS[1:]).replace(
        ["readings_shard1", "readings_shard2", "readings_shard3", "other: x"], "readings_shard9", "shard")
    write_shards(damaged.join(moved, "_id", "left_anti").unionByName(moved).unionByName(stale), str(target))
    before = _files(target)
    result = repair_copy(docs, str(target)).collect()
    actions = defaultdict(set)
    for row in result:
        actions[row.action].add((row["_id"], row.shard))
    source = {r["_id"]: r.shard for r in docs.collect()}
    lost = {(i, s) for i, s in source.items() if s == "readings_shard3" or (s == "readings_shard1" and i < "000100")}
    assert actions == {"insert": lost, "replace": {(r["_id"], "readings_shard2") for r in moved.collect()},
                       "delete": {(r["_id"], "readings_shard9") for r in stale.collect()}}
    stored = read_store(spark, str(target))
    assert stored.exceptAll(docs).count() == 0 and docs.exceptAll(stored).count() == 0
    after = _files(target)
    assert repair_copy(docs, str(target)).count() == 0 and _files(target) == after
    untouched = {path for path in before if "other" in str(path)}
    assert untouched and all(after[path] == before[path] for path in untouched)


def test_store_by_arrival(spark, docs, tmp_path):
    location = str(tmp_path / "store")
    files = arrange_by_arrival(docs, location, largest=100).collect()
    by_shard = defaultdict(list)
    for row in sorted(files, key=lambda r: (r.shard, r.file_no)):
        by_shard[row.shard].append(row)
    for shard, own in by_shard.items():
        ids = sorted(r["_id"] for r in docs.where(f"shard = '{shard}'").collect())
        assert [r.file_no for r in own] == list(range(1, len(own) + 1))
        assert [(r.first_id, r.last_id, r.documents) for r in own] == [
            (ids[i], ids[min(i + 100, len(ids)) - 1], min(100, len(ids) - i)) for i in range(0, len(ids), 100)]
    assert len(list((tmp_path / "store").glob("shard=*/*/part-*"))) == len(files)
    stored = spark.read.parquet(location).select(*STORED_COLUMNS)
    assert stored.exceptAll(docs).count() == 0 and stored.count() == docs.count()
    assert newest_documents(spark, location, 10_000).count() == 1500
    # Files that can't hold the newest documents are not opened: here they are no Parquet files any more.
    for row in files:
        if row.last_id < "001200":
            for path in (tmp_path / "store").glob(f"shard={row.shard.replace(':', '%3A')}/file_no={row.file_no}/*part-*"):
                path.write_bytes(b"damaged for the test")
    assert [r["_id"] for r in newest_documents(spark, location, 30).collect()] == [f"{i:06d}" for i in range(1499, 1469, -1)]
    assert newest_documents(spark, location, 3, ["readings_shard1"]).count() == 3


def test_daily_runs_equal_full_runs(spark, docs, tmp_path):
    base, location = tmp_path / "tables", str(tmp_path / "results")
    shards = [f"readings_shard{i}" for i in range(1, 6)]
    docs.where("ingest_ts < '2026-03-04'").write.parquet(str(base / "shard_docs.parquet"))
    first = energy_refresh.daily_energy_refresh(spark, str(base), location).collect()
    files = _files(tmp_path / "results")
    energy_refresh.daily_energy_refresh(spark, str(base), location)
    assert _files(tmp_path / "results") == files
    docs.where("ingest_ts >= '2026-03-04'").write.mode("append").parquet(str(base / "shard_docs.parquet"))
    runs = sorted(energy_refresh.daily_energy_refresh(spark, str(base), location).collect())
    assert len(first) == 3 and runs[:3] == sorted(first) and len(runs) == 7
    for run in runs:
        until = docs.where(f"ingest_ts < date_add('{run.run_date}', 1)").where(docs["shard"].isin(shards))
        want = energy.E.energy_summary(until, 12).first()
        assert (run.avg_count, run.twh_count) == (want.avg_count, want.twh_count)
        for name in ("overall_avg_load", "overall_total_work_Wh"):
            assert run[name] is want[name] is None or math.isclose(run[name], want[name], abs_tol=1e-9)
    assert sum(run.new_docs for run in runs) == docs.where(docs["shard"].isin(shards)).count()
    load = energy.E.select_measurements(docs.where(docs["shard"].isin(shards)))
    full = {tuple(r)[:3]: r.avg_load for r in energy.E.avg_load_per_plug(load).collect()}
    kept = {tuple(r)[:3]: r.avg_load for r in spark.read.parquet(f"{location}/avg_load_per_plug").collect()}
    assert kept.keys() == full.keys() and all(math.isclose(kept[k], full[k]) for k in kept)


def test_period_percentiles_stay_within_their_rank(spark, tmp_path):
    rng = random.Random(8)
    start = int(dt.datetime(2026, 2, 20, tzinfo=dt.UTC).timestamp())
    rows, values = [], defaultdict(list)
    for i in range(60_000):
        plug, ts = (0 if i % 10 else rng.randrange(1, 6)), start + rng.randrange(30 * 86400)
        value = round(rng.expovariate(0.01), 2)
        rows.append(("f", i, f"{i},{ts},{value},1,{plug},0,0"))
        day = dt.datetime.fromtimestamp(ts, dt.UTC).date()
        monday = day - dt.timedelta(day.weekday())
        month = day.replace(day=1)
        values[plug, monday, monday + dt.timedelta(6)].append(value)
        values[plug, month, (month + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)].append(value)
    (tmp_path / "t").mkdir()
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "t" / "plug_lines.parquet"))
    got = {(r.plug_id, r.first_day, r.last_day): r for r in period_load_percentiles(spark, str(tmp_path / "t")).collect()}
    assert got.keys() == values.keys()
    for key, own in values.items():
        own.sort()
        assert got[key].n == len(own)
        for p in LS.PERCENTILES:
            value, wanted = got[key][f"p{round(p * 100)}"], math.ceil(p * len(own))
            ranks = [i + 1 for i, v in enumerate(own) if v == value]
            assert ranks and min(abs(rank - wanted) for rank in ranks) <= max(1, 0.01 * len(own))
