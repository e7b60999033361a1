"""The energy job and the queries derived from stored plug readings."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions import json_values as J
from meterworks.functions.binding import bind
from meterworks.functions.numbers import finite_double, is_finite, strict_int, strict_long
from meterworks.operators import energy as E
from meterworks.operators.ranking import approx_percentiles, exact_percentiles
from meterworks.operators.store_ops import latest_per_plug as latest_per_plug_op
from meterworks.session import prepare, scratch_path
from meterworks.sources.store import DEFAULT_SHARDS, read_store, union_shards, write_results
from meterworks.sources.tables import read_table

STORE_TABLE = "shard_docs"


def stored_docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, STORE_TABLE)


def select_measurements(spark: SparkSession, base: str, prop: int = E.LOAD) -> DataFrame:
    return E.select_measurements(stored_docs(spark, base), prop)


def _id_number(v):
    """A JSON number truncated toward zero, or text holding an integer, as bigint."""
    kind = J.json_kind(v)
    return (
        # Whole numbers above 2^53 are exact only as bigint.
        F.when(kind == J.NUMBER, F.coalesce(F.try_variant_get(v, "$", "bigint"), F.try_variant_get(v, "$", "double").try_cast("bigint")))
        .when(kind == J.STRING, strict_long(F.variant_get(v, "$", "string")))
    )


def cast_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Plug fields read from each stored document's JSON and converted; unconvertible documents dropped."""
    prepare(spark)
    docs = bind(stored_docs(spark, base).select("_id", "doc"), {"v": F.try_parse_json("doc")})
    v = F.col("v")
    value_v = J.field(v, "value")
    number = F.try_variant_get(value_v, "$", "double")
    value = (
        F.when((J.json_kind(value_v) == J.NUMBER) & is_finite(number), number)
        .when(J.json_kind(value_v) == J.STRING, finite_double(F.variant_get(value_v, "$", "string")))
    )
    prop_v = J.field(v, "property")
    prop_num = F.try_variant_get(prop_v, "$", "double")
    prop = (
        F.when((J.json_kind(prop_v) == J.NUMBER) & (prop_num == F.floor(prop_num)), prop_num.try_cast("int"))
        .when(J.json_kind(prop_v) == J.STRING, strict_int(F.variant_get(prop_v, "$", "string")))
    )
    out = bind(
        docs,
        {
            "house_id": _id_number(J.field(v, "house_id")),
            "household_id": _id_number(J.field(v, "household_id")),
            "plug_id": _id_number(J.field(v, "plug_id")),
            "property": prop,
            "value": value,
        },
    )
    return out.where(
        F.col("house_id").isNotNull() & F.col("household_id").isNotNull() & F.col("plug_id").isNotNull()
        & F.col("property").isNotNull() & F.col("value").isNotNull()
    ).select("_id", "house_id", "household_id", "plug_id", "property", "value")


def avg_load_per_plug(spark: SparkSession, base: str) -> DataFrame:
    return E.avg_load_per_plug(select_measurements(spark, base, E.LOAD))


def work_per_plug(spark: SparkSession, base: str) -> DataFrame:
    return E.work_per_plug(select_measurements(spark, base, E.WORK))


def total_work_per_house(spark: SparkSession, base: str) -> DataFrame:
    return E.total_work_per_house(select_measurements(spark, base, E.WORK))


def overall_avg_load(spark: SparkSession, base: str) -> DataFrame:
    return E.overall_avg_load(select_measurements(spark, base, E.LOAD))


def overall_work_range(spark: SparkSession, base: str) -> DataFrame:
    return E.overall_work_range(select_measurements(spark, base, E.WORK))


def energy_summary(spark: SparkSession, base: str) -> DataFrame:
    return E.energy_summary(stored_docs(spark, base))


def top_work_houses(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return E.top_work_houses(select_measurements(spark, base, E.WORK), k)


def latest_per_plug(spark: SparkSession, base: str) -> DataFrame:
    return latest_per_plug_op(stored_docs(spark, base))


def plug_load_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact count and p50..p99 of load per plug; a hot plug is split across tasks (see ranking)."""
    return exact_percentiles(select_measurements(spark, base, E.LOAD), E.PLUG, "value")


def approx_plug_load_percentiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    return approx_percentiles(select_measurements(spark, base, E.LOAD), E.PLUG, "value", accuracy=accuracy)


def save_results(spark: SparkSession, base: str, mode: str = "append", location: str | None = None) -> DataFrame:
    """Save the mean load per plug twice in `mode` to a fresh location and read it back."""
    location = location or scratch_path(spark, "results")
    result = avg_load_per_plug(spark, base)
    path = ""
    for _ in range(2):
        path = write_results(result, location, "avg_load_per_plug", mode)
    return spark.read.parquet(path)


AVG_TABLE = "avg_load_per_plug"
HOUSE_TABLE = "total_work_per_house"
TIMINGS_TABLE = "run_timings"
TIMINGS_SCHEMA = "run int, read_s double, avg_load_s double, total_work_s double"


def run_energy_job(readings: DataFrame, out_location: str, mode: str = "append") -> tuple[DataFrame, dict]:
    """One run of the energy job over stored readings.

    Scans the readings once into per-plug totals (kept in memory: one row per
    plug), writes both result tables in `mode`, and returns the summary row
    and the seconds spent reading, on the load mean and on the work sum.
    """
    t0 = time.perf_counter()
    totals = E.plug_totals(readings).persist()
    totals.count()
    t1 = time.perf_counter()
    write_results(E.avg_load_from_totals(totals), out_location, AVG_TABLE, mode)
    t2 = time.perf_counter()
    write_results(E.work_per_house_from_totals(totals), out_location, HOUSE_TABLE, mode)
    t3 = time.perf_counter()
    summary = E.summary_from_totals(totals)
    summary = summary.sparkSession.createDataFrame(summary.collect(), summary.schema)
    totals.unpersist()
    return summary, {"read_s": t1 - t0, "avg_load_s": t2 - t1, "total_work_s": t3 - t2}


def energy_job(spark: SparkSession, base: str, shards: list[str] | None = None, mode: str = "append",
               out_location: str | None = None) -> DataFrame:
    """Energy job over the named shards: two result tables written, one summary row returned."""
    out_location = out_location or scratch_path(spark, "energy")
    readings = union_shards(stored_docs(spark, base), DEFAULT_SHARDS if shards is None else shards)
    summary, _ = run_energy_job(readings, out_location, mode)
    return summary


def energy_job_iterations(spark: SparkSession, base: str, runs: int = 3, out_location: str | None = None) -> DataFrame:
    """Run the energy job `runs` times in append mode; returns the accumulated mean-load table.

    The seconds that each run took are appended to the table `run_timings` beside the results.
    """
    out_location = out_location or scratch_path(spark, "energy-runs")
    readings = union_shards(stored_docs(spark, base), DEFAULT_SHARDS)
    for run in range(1, runs + 1):
        _, seconds = run_energy_job(readings, out_location, "append")
        timing = spark.createDataFrame([{"run": run, **seconds}], TIMINGS_SCHEMA)
        write_results(timing, out_location, TIMINGS_TABLE, "append")
    return spark.read.parquet(f"{out_location}/{AVG_TABLE}")


def store_view(spark: SparkSession, location: str) -> DataFrame:
    return read_store(spark, location)


# Reference SQL (DuckDB dialect, tables as views by name) stating what the queries return.
_VALID = """house_id IS NOT NULL AND household_id IS NOT NULL AND plug_id IS NOT NULL
  AND property IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)"""

SELECT_MEASUREMENTS_SQL = f"""
SELECT house_id, household_id, plug_id, value FROM shard_docs WHERE {_VALID} AND property = 1"""

AVG_LOAD_PER_PLUG_SQL = f"""
SELECT house_id, household_id, plug_id, avg(value) AS avg_load
FROM shard_docs WHERE {_VALID} AND property = 1 GROUP BY ALL"""

WORK_PER_PLUG_SQL = f"""
SELECT house_id, household_id, plug_id, max(value) - min(value) AS work_delta
FROM shard_docs WHERE {_VALID} AND property = 0 GROUP BY ALL"""

TOTAL_WORK_PER_HOUSE_SQL = f"""
SELECT house_id, sum(d) AS total_work_Wh FROM (
  SELECT house_id, max(value) - min(value) AS d FROM shard_docs
  WHERE {_VALID} AND property = 0 GROUP BY house_id, household_id, plug_id) GROUP BY house_id"""

OVERALL_AVG_LOAD_SQL = f"""
SELECT avg(value) AS overall_avg_load FROM shard_docs WHERE {_VALID} AND property = 1"""

OVERALL_WORK_RANGE_SQL = f"""
SELECT max(value) - min(value) AS overall_total_work_Wh FROM shard_docs WHERE {_VALID} AND property = 0"""

ENERGY_SUMMARY_SQL = f"""
SELECT
  (SELECT count(*) FROM (SELECT DISTINCT house_id, household_id, plug_id FROM shard_docs
     WHERE {_VALID} AND property = 1)) AS avg_count,
  (SELECT count(DISTINCT house_id) FROM shard_docs WHERE {_VALID} AND property = 0) AS twh_count,
  round_even((SELECT avg(value) FROM shard_docs WHERE {_VALID} AND property = 1), 6) AS overall_avg_load,
  round_even((SELECT max(value) - min(value) FROM shard_docs WHERE {_VALID} AND property = 0), 6)
    AS overall_total_work_Wh"""

TOP_WORK_HOUSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_work_Wh DESC, house_id) AS INTEGER) AS rank, house_id, total_work_Wh
FROM ({TOTAL_WORK_PER_HOUSE_SQL}) ORDER BY total_work_Wh DESC, house_id LIMIT 10"""

LATEST_PER_PLUG_SQL = """
SELECT house_id, household_id, plug_id, arg_max(_id, _id) AS _id, arg_max(property, _id) AS property,
       arg_max(value, _id) AS value, arg_max(ts, _id) AS ts
FROM shard_docs WHERE house_id IS NOT NULL AND household_id IS NOT NULL AND plug_id IS NOT NULL GROUP BY ALL"""

PLUG_LOAD_PERCENTILES_SQL = f"""
SELECT house_id, household_id, plug_id, count(*) AS n,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90,
       quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM shard_docs WHERE {_VALID} AND property = 1 GROUP BY ALL"""

SAVE_RESULTS_SQL = f"""
SELECT * FROM ({AVG_LOAD_PER_PLUG_SQL}) UNION ALL SELECT * FROM ({AVG_LOAD_PER_PLUG_SQL})"""

_AVG_LOAD_IN_SHARDS_SQL = AVG_LOAD_PER_PLUG_SQL.replace(
    "property = 1", "property = 1 AND shard IN ('readings_shard1', 'readings_shard2', 'readings_shard3', "
    "'readings_shard4', 'readings_shard5')")

ENERGY_JOB_ITERATIONS_SQL = f"""
SELECT * FROM ({_AVG_LOAD_IN_SHARDS_SQL}) UNION ALL SELECT * FROM ({_AVG_LOAD_IN_SHARDS_SQL})
UNION ALL SELECT * FROM ({_AVG_LOAD_IN_SHARDS_SQL})"""

ENERGY_JOB_SQL = ENERGY_SUMMARY_SQL.replace("shard_docs", "(SELECT * FROM shard_docs WHERE shard IN "
                                             "('readings_shard1','readings_shard2','readings_shard3',"
                                             "'readings_shard4','readings_shard5'))")
