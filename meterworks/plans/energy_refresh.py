"""The energy job after each day's ingest, reading only that day's documents.

Per plug the job keeps sums, counts and extremes of all readings so far, one
table for each finished day. A day's run adds its documents to the table of
the day before, and every figure follows from the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators import energy as E
from meterworks.plans.energy import AVG_TABLE, HOUSE_TABLE, stored_docs
from meterworks.session import scratch_path
from meterworks.sources.files import matching_paths
from meterworks.sources.store import union_shards, write_results

TOTALS = "plug_totals"
RUNS = "daily_runs"
FIGURES = """new_docs bigint, avg_count bigint, twh_count bigint, overall_avg_load double, sum_work_Wh double,
overall_total_work_Wh double"""


def daily_energy_refresh(spark: SparkSession, base: str, location: str | None = None, names: list[str] | None = None) -> DataFrame:
    """Run the energy job for every day of ingest that has documents, oldest first, but for finished ones.

    Returns a row for each run: the day, its documents, and the figures over all
    documents up to then. The tables `avg_load_per_plug` and
    `total_work_per_house` below `location` follow the last run.
    """
    location = location or scratch_path(spark, "daily-energy")
    docs = union_shards(stored_docs(spark, base), names)
    day = F.floor(F.unix_seconds("ingest_ts") / 86400)
    days = [dt.date(1970, 1, 1) + dt.timedelta(row["day"]) for row in docs.select(day.alias("day")).distinct().collect()]
    for run_date in sorted(days):
        refresh_energy(docs, run_date, location)
    runs = spark.read.schema(f"{FIGURES}, run_date date").parquet(f"{location}/{RUNS}")
    return runs.select("run_date", *[c for c in runs.columns if c != "run_date"])


def refresh_energy(docs: DataFrame, run_date: dt.date, location: str) -> bool:
    """Take in the documents that were stored on `run_date` (UTC) and bring the result tables up to date.

    Days are run in order. Repeating a finished day, or running an earlier one, does nothing and returns False;
    repeating one that broke off completes it.
    """
    spark = docs.sparkSession
    finished = sorted(path.split("run_date=")[1][:10] for path in matching_paths(spark, f"{location}/{RUNS}/run_date=*/_SUCCESS"))
    if finished and run_date.isoformat() <= finished[-1]:
        return False
    start = dt.datetime.combine(run_date, dt.time(), dt.UTC)
    new = docs.where((F.col("ingest_ts") >= F.lit(start)) & (F.col("ingest_ts") < F.lit(start + dt.timedelta(1))))
    totals = _totals(new)
    if finished:
        earlier = spark.read.schema(totals.schema).parquet(f"{location}/{TOTALS}/run_date={finished[-1]}").withColumn("new_docs", F.lit(0).cast("long"))
        totals = _merged(totals.unionByName(earlier))
    path = f"{location}/{TOTALS}/run_date={run_date}"
    totals.write.mode("overwrite").parquet(path)
    totals = spark.read.schema(totals.schema).parquet(path)
    write_results(E.avg_load_from_totals(totals), location, AVG_TABLE, "overwrite")
    write_results(E.work_per_house_from_totals(totals), location, HOUSE_TABLE, "overwrite")
    _summary(totals).coalesce(1).write.mode("overwrite").parquet(f"{location}/{RUNS}/run_date={run_date}")
    return True


def _totals(docs: DataFrame) -> DataFrame:
    """Per plug, or for all documents that belong to none, their number and what the figures need."""
    load, work = (F.when(E.valid_reading() & (F.col("property") == kind), F.col("value")) for kind in (E.LOAD, E.WORK))
    return docs.groupBy(*E.PLUG).agg(
        F.count(F.lit(1)).alias("new_docs"), F.sum(load).alias("load_sum"), F.count(load).alias("load_n"),
        F.min(work).alias("work_min"), F.max(work).alias("work_max"), F.count(work).alias("work_n"))


def _merged(totals: DataFrame) -> DataFrame:
    ways = {"new_docs": F.sum, "load_sum": F.sum, "load_n": F.sum, "work_min": F.min, "work_max": F.max, "work_n": F.sum}
    return totals.groupBy(*E.PLUG).agg(*[way(name).alias(name) for name, way in ways.items()])


def _summary(totals: DataFrame) -> DataFrame:
    return totals.agg(
        F.sum("new_docs").alias("new_docs"), F.count_if(F.col("load_n") > 0).alias("avg_count"),
        F.count_distinct(F.when(F.col("work_n") > 0, F.col("house_id"))).alias("twh_count"),
        F.try_divide(F.sum("load_sum"), F.sum("load_n")).alias("overall_avg_load"),
        F.sum(F.col("work_max") - F.col("work_min")).alias("sum_work_Wh"),
        (F.max("work_max") - F.min("work_min")).alias("overall_total_work_Wh"))
