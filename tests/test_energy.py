"""Energy aggregates: worked plug readings, empty input, and the plans Spark builds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterworks.operators import energy as E

# Plug readings: (id, timestamp, value, property, plug_id, household_id, house_id).
# Row 9 restarts a counter, row 10 is a plug's only work reading, row 11 has an unknown property.
F1_ROWS = [
    ("1", "1700000001", 10.0, 1, 0, 0, 1),
    ("2", "1700000002", 20.0, 1, 0, 0, 1),
    ("3", "1700000001", 60.0, 1, 0, 1, 1),
    ("4", "1700000001", 30.0, 1, 0, 0, 2),
    ("5", "1700000001", 100.0, 0, 0, 0, 1),
    ("6", "1700000002", 103.5, 0, 0, 0, 1),
    ("7", "1700000001", 50.0, 0, 0, 1, 1),
    ("8", "1700000002", 52.0, 0, 0, 1, 1),
    ("9", "1700000003", 1.0, 0, 0, 1, 1),
    ("10", "1700000001", 7.0, 0, 0, 0, 2),
    ("11", "1700000001", 999.0, 2, 0, 0, 2),
]
SCHEMA = "id string, timestamp string, value double, property int, plug_id bigint, household_id bigint, house_id bigint"


@pytest.fixture()
def readings(spark):
    extra = [("12", "1", None, 1, 0, 0, 1), ("13", "1", float("nan"), 1, 0, 0, 1), ("14", "1", 5.0, 1, None, 0, 1)]
    return spark.createDataFrame(F1_ROWS + extra, SCHEMA)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_avg_load_per_plug(readings):
    out = E.avg_load_per_plug(E.select_measurements(readings, E.LOAD))
    assert rows(out, "house_id", "household_id", "plug_id", "avg_load") == [(1, 0, 0, 15.0), (1, 1, 0, 60.0), (2, 0, 0, 30.0)]


def test_work_per_plug_and_house(readings):
    work = E.select_measurements(readings, E.WORK)
    assert rows(E.work_per_plug(work), "house_id", "household_id", "plug_id", "work_delta") == [
        (1, 0, 0, 3.5), (1, 1, 0, 51.0), (2, 0, 0, 0.0)]
    assert rows(E.total_work_per_house(work), "house_id", "total_work_Wh") == [(1, 54.5), (2, 0.0)]


def test_global_figures(readings):
    assert E.overall_avg_load(E.select_measurements(readings, E.LOAD)).first()[0] == 30.0
    assert E.overall_work_range(E.select_measurements(readings, E.WORK)).first()[0] == 102.5
    summary = E.energy_summary(readings).first().asDict()
    assert summary == {"avg_count": 3, "twh_count": 2, "overall_avg_load": 30.0, "overall_total_work_Wh": 102.5}


def test_empty_input_gives_null_figures(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert E.overall_avg_load(E.select_measurements(empty)).first()[0] is None
    assert E.overall_work_range(E.select_measurements(empty, E.WORK)).first()[0] is None
    summary = E.energy_summary(empty).first().asDict()
    assert summary == {"avg_count": 0, "twh_count": 0, "overall_avg_load": None, "overall_total_work_Wh": None}


def test_top_work_houses_ties_by_house(spark):
    data = [("1", "1", v, 0, 0, 0, h) for h, v in [(3, 0.0), (3, 5.0), (1, 0.0), (1, 5.0), (2, 1.0), (2, 2.0)]]
    out = E.top_work_houses(E.select_measurements(spark.createDataFrame(data, SCHEMA), E.WORK), k=2)
    assert rows(out, "rank", "house_id", "total_work_Wh") == [(1, 1, 5.0), (2, 3, 5.0)]


def test_load_mean_plan_stays_in_the_jvm(spark, sf001):
    from meterworks.plans.energy import avg_load_per_plug

    plan = avg_load_per_plug(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(house_id)" in plan
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<value:double,house_id:bigint,household_id:bigint,plug_id:bigint,property:int>" in plan


def test_energy_job_writes_both_tables(spark, sf0001, tmp_path):
    from meterworks.plans.energy import energy_job

    out = str(tmp_path / "results")
    first = energy_job(spark, sf0001, out_location=out).first()
    energy_job(spark, sf0001, out_location=out)
    avg = spark.read.parquet(f"{out}/avg_load_per_plug")
    house = spark.read.parquet(f"{out}/total_work_per_house")
    assert avg.count() == 2 * first.avg_count
    assert house.count() == 2 * first.twh_count
    energy_job(spark, sf0001, out_location=out, mode="overwrite")
    assert spark.read.parquet(f"{out}/avg_load_per_plug").count() == first.avg_count


def test_energy_job_iterations_write_their_timings(spark, sf0001, tmp_path):
    from meterworks.plans.energy import avg_load_per_plug, energy_job_iterations

    out = str(tmp_path / "runs")
    table = energy_job_iterations(spark, sf0001, runs=2, out_location=out)
    plugs = table.groupBy("house_id", "household_id", "plug_id").count().collect()
    assert {r["count"] for r in plugs} == {2} and len(plugs) <= avg_load_per_plug(spark, sf0001).count()
    timings = sorted(spark.read.parquet(f"{out}/run_timings").collect())
    assert [t.run for t in timings] == [1, 2]
    assert all(min(t.read_s, t.avg_load_s, t.total_work_s) > 0 for t in timings)


def test_energy_job_reads_only_named_shards(spark, sf0001, tmp_path):
    from meterworks.plans.energy import energy_job

    out = energy_job(spark, sf0001, shards=[], out_location=str(tmp_path / "r")).first().asDict()
    assert out == {"avg_count": 0, "twh_count": 0, "overall_avg_load": None, "overall_total_work_Wh": None}


def test_cast_measurements_rules(spark, tmp_path):
    from meterworks.plans.energy import cast_measurements

    docs = [
        ("a", '{"house_id": 1, "household_id": "2", "plug_id": 3.7, "property": 1.0, "value": "4.5"}'),
        ("b", '{"house_id": 1, "household_id": 2, "plug_id": 3, "property": 1.9, "value": 4.5}'),
        ("c", '{"house_id": 1, "household_id": 2, "plug_id": 3, "property": 0, "value": "NaN"}'),
        ("d", '{"house_id": -1.5, "household_id": 2, "plug_id": 3, "property": 0, "value": -2}'),
        ("g", '{"house_id": 9007199254740993, "household_id": 2.9, "plug_id": 3e2, "property": 0, "value": 1}'),
        ("e", '{"sensorType": "pool.ph", "value": 7.1}'),
        ("f", '{"House_id": 1, "household_id": 2, "plug_id": 3, "property": 0, "value": 1}'),
    ]
    base = tmp_path / "tables"
    spark.createDataFrame(docs, "_id string, doc string").write.parquet(str(base / "shard_docs.parquet"))
    out = rows(cast_measurements(spark, str(base)), "_id", "house_id", "household_id", "plug_id", "property", "value")
    assert out == [("a", 1, 2, 3, 1, 4.5), ("d", -1, 2, 3, 0, -2.0), ("g", 2**53 + 1, 2, 300, 0, 1.0)]


def test_odd_tables_run(spark, odd_dir):
    from meterworks.plans.energy import energy_summary, plug_load_percentiles

    assert energy_summary(spark, odd_dir).count() == 1
    pct = plug_load_percentiles(spark, odd_dir).collect()
    assert all(r.p50 <= r.p90 <= r.p95 <= r.p99 for r in pct)
