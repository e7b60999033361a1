"""Energy figures from plug readings.

A plug is the triple (house_id, household_id, plug_id); household and plug
numbers repeat across houses. `property` 1 marks a load reading in W and 0 a
reading of the accumulating work counter. Every aggregate here is a plain
hash aggregation, so Spark combines partial results map-side before the
shuffle and a hot plug never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PLUG = ["house_id", "household_id", "plug_id"]
MEASUREMENT = PLUG + ["value"]
LOAD = 1
WORK = 0


def valid_reading() -> Column:
    """All five fields present and the value a number (not NaN)."""
    return (
        F.col("house_id").isNotNull()
        & F.col("household_id").isNotNull()
        & F.col("plug_id").isNotNull()
        & F.col("property").isNotNull()
        & F.col("value").isNotNull()
        & ~F.isnan("value")
    )


def select_measurements(df: DataFrame, prop: int = LOAD) -> DataFrame:
    """Readings of one property with all fields present: `(house_id, household_id, plug_id, value)`.

    Non-plug documents lack the ids and drop out here. The filter references
    only scan columns, so it is pushed into the Parquet reader.
    """
    return df.where(valid_reading() & (F.col("property") == F.lit(prop))).select(*MEASUREMENT)


def avg_load_per_plug(load: DataFrame) -> DataFrame:
    """Unweighted mean of each plug's load readings."""
    return load.groupBy(*PLUG).agg(F.avg("value").alias("avg_load"))


def work_per_plug(work: DataFrame) -> DataFrame:
    """Spread of each plug's work counter: max minus min, whatever the time order.

    A counter restart is not detected (see `work_counter_resets`); one reading gives 0.
    """
    return work.groupBy(*PLUG).agg((F.max("value") - F.min("value")).alias("work_delta"))


def total_work_per_house(work: DataFrame) -> DataFrame:
    """Sum of the plug counter spreads of each house, named `total_work_Wh` (no unit conversion)."""
    return (
        work_per_plug(work)
        .groupBy("house_id")
        .agg(F.sum("work_delta").alias("total_work_Wh"))
    )


def overall_avg_load(load: DataFrame) -> DataFrame:
    """Mean of all load readings (not a mean of plug means); NULL when there are none."""
    return load.agg(F.avg("value").alias("overall_avg_load"))


def overall_work_range(work: DataFrame) -> DataFrame:
    """Largest minus smallest work value over all plugs together; NULL when empty.

    This mixes the counters of different plugs: it is a range, not a sum of houses.
    """
    return work.agg((F.max("value") - F.min("value")).alias("overall_total_work_Wh"))


def plug_totals(readings: DataFrame) -> DataFrame:
    """One pass over valid readings: per plug, load sum/count and work min/max.

    This is the small intermediate every energy output derives from, so a job
    that needs several outputs scans the readings once.
    """
    is_load = F.col("property") == F.lit(LOAD)
    is_work = F.col("property") == F.lit(WORK)
    return (
        readings.where(valid_reading() & F.col("property").isin(LOAD, WORK))
        .groupBy(*PLUG)
        .agg(
            F.sum(F.when(is_load, F.col("value"))).alias("load_sum"),
            F.count(F.when(is_load, F.lit(1))).alias("load_n"),
            F.min(F.when(is_work, F.col("value"))).alias("work_min"),
            F.max(F.when(is_work, F.col("value"))).alias("work_max"),
            F.count(F.when(is_work, F.lit(1))).alias("work_n"),
        )
    )


def avg_load_from_totals(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("load_n") > 0).select(
        *PLUG, (F.col("load_sum") / F.col("load_n")).alias("avg_load")
    )


def work_per_house_from_totals(totals: DataFrame) -> DataFrame:
    return (
        totals.where(F.col("work_n") > 0)
        .groupBy("house_id")
        .agg(F.sum(F.col("work_max") - F.col("work_min")).alias("total_work_Wh"))
    )


def summary_from_totals(totals: DataFrame, scale: int = 6) -> DataFrame:
    """One row: plug and house counts of the two result tables, and the two global figures.

    The figures are rounded half-even to `scale` decimals and NULL without readings.
    """
    load_sum = F.sum(F.when(F.col("load_n") > 0, F.col("load_sum")))
    load_n = F.sum("load_n")
    return totals.agg(
        F.count_if(F.col("load_n") > 0).cast("bigint").alias("avg_count"),
        F.count_distinct(F.when(F.col("work_n") > 0, F.col("house_id"))).cast("bigint").alias("twh_count"),
        F.bround(F.when(load_n > 0, load_sum / load_n), scale).alias("overall_avg_load"),
        F.bround(F.max("work_max") - F.min("work_min"), scale).alias("overall_total_work_Wh"),
    )


def energy_summary(readings: DataFrame, scale: int = 6) -> DataFrame:
    """Summary row of the energy job from raw readings, in one scan."""
    return summary_from_totals(plug_totals(readings), scale)


def top_work_houses(work: DataFrame, k: int = 10) -> DataFrame:
    """The k houses with the largest total work, ties broken by smaller house_id.

    Spark plans the ordered limit as a top-k per partition followed by a merge,
    so only k rows per task reach the final step.
    """
    ranked = total_work_per_house(work).orderBy(F.desc("total_work_Wh"), F.asc("house_id")).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("total_work_Wh"), F.asc("house_id"))).cast("int").alias("rank"),
        "house_id",
        "total_work_Wh",
    )
