"""Load percentiles of any period from one small summary per plug and day.

A summary is a KLL sketch: of a fixed size at most, and mergeable, so a day is
read once and every later question costs no more than the summaries it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators.energy import LOAD, PLUG
from meterworks.operators.plug_time import timed_readings, utc_day
from meterworks.operators.ranking import percentile_name

# Keeps ranks within about a quarter of a percent, also after merging.
SKETCH_SIZE = 1600
PERCENTILES = (0.5, 0.9, 0.95, 0.99)


def daily_load_sketches(lines: DataFrame) -> DataFrame:
    """Per plug and UTC day, the number of load readings `n` and their `sketch`.

    Tasks summarise what they read before anything is shuffled.
    """
    load = timed_readings(lines).where(F.col("property") == LOAD)
    return load.groupBy(*PLUG, utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def weeks_and_months(sketches: DataFrame) -> DataFrame:
    """Every week from Monday to Sunday and every calendar month that has readings, as `first_day` and `last_day`."""
    monday = F.date_trunc("week", "day").cast("date")
    month = F.trunc("day", "month")
    periods = F.array(F.struct(monday.alias("first_day"), F.date_add(monday, 6).alias("last_day")),
                      F.struct(month.alias("first_day"), F.last_day("day").alias("last_day")))
    return sketches.select(F.inline(periods)).distinct()


def period_percentiles(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Count and approximate percentiles of load per plug in each period that has readings of it.

    `periods` is a small table of first and last days, both included; they may overlap.
    """
    inside = (F.col("day") >= F.col("first_day")) & (F.col("day") <= F.col("last_day"))
    days = sketches.select("day").distinct().join(F.broadcast(periods), inside)
    merged = sketches.join(days, "day").groupBy(*PLUG, "first_day", "last_day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    quantiles = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, PERCENTILES)))
    merged = merged.withColumn("q", quantiles)
    return merged.select(*PLUG, "first_day", "last_day", "n", *[F.col("q")[i].alias(percentile_name(p)) for i, p in enumerate(PERCENTILES)])
