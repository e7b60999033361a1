"""Streaming jobs equal their batch results across batch sizes and restarts."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from meterworks.plans import energy, streams


def split_table(src_dir: str, name: str, dst, parts: int):
    """Write table `name` as `parts` files `<dst>/bNN/<name>.parquet`; returns their folders."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    folders = []
    for i in range(parts):
        folder = dst / f"b{i:02d}"
        folder.mkdir(parents=True)
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), folder / f"{name}.parquet")
        folders.append(folder)
    return folders


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def staged(tmp_path, sf001):
    """Half of the files present now, the rest moved in before the restart."""
    def make(name):
        all_dir = tmp_path / "all"
        folders = split_table(sf001, name, all_dir, 4)
        live = tmp_path / "live"
        live.mkdir()
        for f in folders[:2]:
            f.rename(live / f.name)
        def release():
            for f in folders[2:]:
                f.rename(live / f.name)
        return str(live), release
    return make


def test_avg_load_stream_resumes(spark, sf001, staged, tmp_path):
    live, release = staged("shard_docs")
    work = str(tmp_path / "work")
    first = streams.stream_avg_load_per_plug(spark, live, work, max_files=1).count()
    release()
    out = streams.stream_avg_load_per_plug(spark, live, work, max_files=1)
    expected = energy.avg_load_per_plug(spark, sf001)
    got = dict(((r[0], r[1], r[2]), r[3]) for r in rows(out, "house_id", "household_id", "plug_id", "avg_load"))
    want = dict(((r[0], r[1], r[2]), r[3]) for r in rows(expected, "house_id", "household_id", "plug_id", "avg_load"))
    assert 0 < first <= len(want)
    assert got.keys() == want.keys()
    assert all(np.isclose(got[k], want[k], rtol=1e-12) for k in want)


def test_work_and_count_streams_resume(spark, sf001, staged, tmp_path):
    live, release = staged("shard_docs")
    w1, w2 = str(tmp_path / "w1"), str(tmp_path / "w2")
    streams.stream_work_per_house(spark, live, w1)
    streams.stream_shard_counts(spark, live, w2)
    release()
    work = rows(streams.stream_work_per_house(spark, live, w1, max_files=1), "house_id", "total_work_Wh")
    want = rows(energy.total_work_per_house(spark, sf001), "house_id", "total_work_Wh")
    assert [h for h, _ in work] == [h for h, _ in want] and np.allclose([v for _, v in work], [v for _, v in want])
    counts = rows(streams.stream_shard_counts(spark, live, w2), "shard", "docs")
    from meterworks.plans.store import stored_docs

    assert counts == rows(stored_docs(spark, sf001).groupBy("shard").count(), "shard", "count")


def test_each_batch_publishes_its_houses(spark, tmp_path, monkeypatch):
    """One file per batch; every second batch writes all groups, and later reads start there."""
    from pyspark.sql import functions as F

    from meterworks.schemas import STORED_DOCUMENT
    from meterworks.streaming import changelog

    monkeypatch.setattr(changelog, "FULL_EVERY", 2)
    live, work = tmp_path / "live", str(tmp_path / "work")
    for i, (house, value) in enumerate([(1, 1.0), (2, 1.0), (1, 4.0), (2, 6.0)]):
        row = {"_id": str(i), "shard": "s", "house_id": house, "household_id": 0, "plug_id": 0, "property": 0, "value": value}
        (live / f"b{i}").mkdir(parents=True)
        pq.write_table(spark.createDataFrame([row], STORED_DOCUMENT).toArrow(), live / f"b{i}" / "shard_docs.parquet")
        out = streams.stream_work_per_house(spark, str(live), work, max_files=1)
    assert rows(out, "house_id", "total_work_Wh") == [(1, 3.0), (2, 5.0)]
    houses = spark.read.parquet(f"{work}/out/houses").groupBy("_batch").agg(F.sort_array(F.collect_list("house_id")).alias("h"))
    assert rows(houses, "_batch", "h") == [(0, [1]), (1, [2]), (2, [1, 2]), (3, [2])]


def test_csv_stream_and_hourly_load(spark, sf001, staged, tmp_path):
    from meterworks.plans.publish import plug_csv_load

    live, release = staged("plug_lines")
    w1, w2 = str(tmp_path / "csv"), str(tmp_path / "hourly")
    streams.plug_csv_stream(spark, live, w1, max_files=1)
    streams.hourly_load_stream(spark, live, w2)
    release()
    out = streams.plug_csv_stream(spark, live, w1, max_files=1)
    batch = plug_csv_load(spark, sf001, on_error="quarantine", log_location=str(tmp_path / "log"), quarantine_location=str(tmp_path / "q"))
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
    hourly = streams.hourly_load_stream(spark, live, w2)
    assert hourly.groupBy().sum("n").first()[0] == batch.where("property = 1").count()


FOLDER_STREAMS = [
    (streams.hourly_load_stream, "plug_lines"),
    (streams.message_ingest_stream, "envelopes"),
    (streams.plug_csv_stream, "plug_lines"),
    (streams.stream_avg_load_per_plug, "shard_docs"),
    (streams.stream_shard_counts, "shard_docs"),
    (streams.stream_work_per_house, "shard_docs"),
]


@pytest.mark.parametrize(("stream", "name"), FOLDER_STREAMS)
def test_table_in_several_files(spark, sf0001, tmp_path, stream, name):
    """A table that is a folder of files gives what the same table in one file gives, a later file included."""
    table = pq.read_table(f"{sf0001}/{name}.parquet")
    folder, half = tmp_path / "live" / f"{name}.parquet", table.num_rows // 2
    folder.mkdir(parents=True)
    for part in (table.slice(0, half), table.slice(half)):
        pq.write_table(part, folder / f"part-{len(list(folder.iterdir()))}.parquet")
        out = stream(spark, str(tmp_path / "live"), str(tmp_path / "work"))
    got, want = (sorted(map(tuple, df.collect()), key=repr) for df in (out, stream(spark, sf0001)))
    assert len(got) == len(want) > 0
    assert all(a == pytest.approx(b) if isinstance(a, float) else a == b
               for x, y in zip(got, want, strict=True) for a, b in zip(x, y, strict=True))
