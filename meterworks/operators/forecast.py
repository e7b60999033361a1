"""Hourly house load forecasts from plug load readings.

House load in an hour is the sum over its plugs of each plug's mean load in
that hour. The forecast for each of the next `horizon` hours after a house's
last observed hour is a seasonal profile: the exponentially weighted mean of
the house's load at the same hour of day on earlier days (weight
`decay ** days_back`), which favours recent days and copes with gaps.
Everything is a grouped aggregate or an equi-join on (house, hour of day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLUG = ["house_id", "household_id", "plug_id"]


def house_hourly_load(load: DataFrame) -> DataFrame:
    """`(house_id, hour, load)`: per clock hour, the sum of the plugs' mean loads.

    `load` has the plug ids, `event_time` (timestamp) and `value`.
    """
    hour = F.date_trunc("hour", F.col("event_time"))
    per_plug = load.groupBy(*PLUG, hour.alias("hour")).agg(F.avg("value").alias("plug_load"))
    return per_plug.groupBy("house_id", "hour").agg(F.sum("plug_load").alias("load"))


def forecast_house_load(load: DataFrame, horizon: int = 24, decay: float = 0.8) -> DataFrame:
    """Forecast rows `(house_id, forecast_hour, step, forecast_load, days_used)` per house.

    `step` runs 1..horizon after the house's last observed hour; `days_used`
    counts earlier days with a reading at that hour of day. Houses without a
    reading at some hour of day get NULL there.
    """
    hourly = house_hourly_load(load)
    last = hourly.groupBy("house_id").agg(F.max("hour").alias("last_hour"))
    hist = hourly.join(last, "house_id")
    days_back = F.floor((F.unix_seconds("last_hour") - F.unix_seconds("hour")) / 86400)
    weight = F.pow(F.lit(decay), days_back)
    profile = (
        hist.withColumn("hod", F.hour(F.col("hour")))
        .withColumn("_w", weight)
        .groupBy("house_id", "hod")
        .agg(
            (F.sum(F.col("_w") * F.col("load")) / F.sum("_w")).alias("forecast_load"),
            F.count(F.lit(1)).alias("days_used"),
        )
    )
    steps = last.select("house_id", "last_hour", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    steps = steps.withColumn("forecast_hour", F.timestamp_seconds(F.unix_seconds("last_hour") + F.col("step") * 3600))
    steps = steps.withColumn("hod", F.hour("forecast_hour"))
    out = steps.join(profile, ["house_id", "hod"], "left")
    return out.select(
        "house_id",
        "forecast_hour",
        F.col("step").cast("int").alias("step"),
        "forecast_load",
        F.coalesce("days_used", F.lit(0)).cast("bigint").alias("days_used"),
    )
