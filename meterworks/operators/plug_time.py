"""Each plug's readings in time order, and what follows from a reading and the one before.

Readings are first reduced to one row per plug and second, so that a plug has
at most `SLICE_S` rows in a slice of time. Windows run within slices; what
crosses their borders is handed over in a table with one row per slice. A
plug or house with a large share of all readings is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterworks.functions.numbers import strict_long
from meterworks.operators.energy import LOAD, PLUG, WORK
from meterworks.sources.plug_csv import good_plug_readings

SLICE_S = 3600
DAY_S = 86400


def timed_readings(lines: DataFrame) -> DataFrame:
    """Readings of the good lines, with `timestamp` in Unix seconds; lines without a whole one are left out."""
    readings = good_plug_readings(lines).withColumn("timestamp", strict_long(F.col("timestamp")))
    return readings.where(F.col("timestamp").isNotNull())


def utc_day(timestamp: Column) -> Column:
    """The UTC date of Unix seconds."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(timestamp / DAY_S).cast("int"))


def with_previous(seconds: DataFrame, keys: list[str], values: list[str], slice_s: int = SLICE_S) -> DataFrame:
    """Add `previous`, the `timestamp` and `values` of the row before within `keys`, or NULL.

    Needs at most one row per key and second.
    """
    row = F.struct("timestamp", *values)
    rows = seconds.withColumn("_slice", F.floor(F.col("timestamp") / slice_s))
    within = Window.partitionBy(*keys, "_slice").orderBy("timestamp")
    slices = Window.partitionBy(*keys).orderBy("_slice")
    edges = rows.groupBy(*keys, "_slice").agg(F.max_by(row, F.col("timestamp")).alias("_last"))
    edges = edges.select(*keys, "_slice", F.lag("_last").over(slices).alias("_edge"))
    rows = rows.withColumn("_before", F.lag(row).over(within)).join(edges, [*keys, "_slice"])
    return rows.withColumn("previous", F.coalesce("_before", "_edge")).drop("_slice", "_before", "_edge")


def house_daily_energy(lines: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Energy per house and UTC day from work counters, counting on across restarts.

    A reading adds its value minus the one before, or its whole value where that
    is smaller (a restart from 0), to its own day. A plug's first reading adds nothing.
    """
    work = timed_readings(lines).where(F.col("property") == WORK)
    # Within a second values count in ascending order, so only the least and the greatest matter.
    seconds = work.groupBy(*PLUG, "timestamp").agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
    rows = with_previous(seconds, PLUG, ["greatest"], slice_s)
    step = F.col("least") - F.col("previous.greatest")
    used = F.coalesce(F.when(step < 0, F.col("least")).otherwise(step), F.lit(0.0)) + F.col("greatest") - F.col("least")
    plugs = rows.groupBy(*PLUG, utc_day(F.col("timestamp")).alias("day")).agg(F.sum(used).alias("used"))
    return plugs.groupBy("house_id", "day").agg(F.count(F.lit(1)).alias("plugs"), F.sum("used").alias("energy_used"))


def plug_power_gaps(lines: DataFrame, threshold: int = 21600, slice_s: int = SLICE_S) -> DataFrame:
    """Times of more than `threshold` seconds without any reading of a plug.

    A gap that reaches to the latest reading of all plugs is open.
    """
    seconds = timed_readings(lines).select(*PLUG, "timestamp").distinct()
    closed = with_previous(seconds, PLUG, [], slice_s).select(
        *PLUG, F.col("previous.timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"), F.lit(False).alias("is_open"))
    last = seconds.groupBy(*PLUG).agg(F.max("timestamp").alias("gap_start"))
    latest = last.agg(F.max("gap_start")).scalar()
    gaps = closed.unionByName(last.select("*", latest.alias("gap_end"), F.lit(True).alias("is_open")))
    gaps = gaps.withColumn("gap_s", F.col("gap_end") - F.col("gap_start")).where(F.col("gap_s") > threshold)
    return gaps.select(*PLUG, "gap_start", "gap_end", "gap_s", "is_open")


def house_peak_load(lines: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Each house's highest load over all its plugs together, and a second in which it drew that.

    A plug draws the value read until its next reading, and 0 before the first;
    of several readings in a second the largest counts.
    """
    load = timed_readings(lines).where(F.col("property") == LOAD)
    seconds = load.groupBy(*PLUG, "timestamp").agg(F.max("value").alias("value"))
    change = F.col("value") - F.coalesce("previous.value", F.lit(0.0))
    changes = with_previous(seconds, PLUG, ["value"], slice_s).groupBy("house_id", "timestamp").agg(F.sum(change).alias("change"))

    # Each slice's total change and highest running sum give the peak, wherever it lies.
    changes = changes.withColumn("_slice", F.floor(F.col("timestamp") / slice_s))
    within = Window.partitionBy("house_id", "_slice").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("load", F.sum("change").over(within))
    slices = running.groupBy("house_id", "_slice").agg(F.sum("change").alias("total"), F.max(F.struct("load", "timestamp")).alias("top"))
    earlier = Window.partitionBy("house_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    tops = slices.select("house_id", F.col("top.timestamp").alias("second"),
                         (F.col("top.load") + F.coalesce(F.sum("total").over(earlier), F.lit(0.0))).alias("load"))
    return tops.groupBy("house_id").agg(F.max(F.struct("load", "second")).alias("peak")).select(
        "house_id", F.col("peak.load").alias("peak_load"), F.timestamp_seconds("peak.second").alias("peak_at"))
