"""Sensor readings against the sensor catalog and the producing profile's overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators.joins import join_dimension

NOT_IN_CATALOG = "not_in_catalog_incomplete_override"


def _with_ranges(readings: DataFrame, catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Readings with the catalog's and the profile's lo, hi and units beside them."""
    prof = (
        profiles.dropDuplicates(["profile", "name"])
        .select(
            F.col("profile").alias("_p_profile"),
            F.col("name").alias("_p_name"),
            F.col("lo").alias("_p_lo"),
            F.col("hi").alias("_p_hi"),
            F.col("units").alias("_p_units"),
        )
    )
    cat = catalog.dropDuplicates(["name"]).select(
        F.col("name").alias("_c_name"),
        F.col("lo").alias("_c_lo"),
        F.col("hi").alias("_c_hi"),
        F.col("units").alias("_c_units"),
    )
    df = join_dimension(
        readings, prof, (F.col("source") == F.col("_p_profile")) & (F.col("sensorType") == F.col("_p_name"))
    )
    df = join_dimension(df, cat, F.col("sensorType") == F.col("_c_name"))
    return df.withColumns(
        {
            "lo": F.coalesce("_p_lo", "_c_lo"),
            "hi": F.coalesce("_p_hi", "_c_hi"),
            "cat_units": F.coalesce("_p_units", "_c_units"),
            "_in_catalog": F.col("_c_name").isNotNull(),
        }
    )


def enrich_sensor_readings(readings: DataFrame, catalog: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): readings with lo, hi and cat_units; override wins field by field.

    A sensor missing from the catalog needs a profile row setting all three
    (0 and empty text count as set); otherwise it is rejected with a reason.
    """
    df = _with_ranges(readings, catalog, profiles)
    complete = F.col("lo").isNotNull() & F.col("hi").isNotNull() & F.col("cat_units").isNotNull()
    ok = F.col("_in_catalog") | complete
    cols = ["sensorType", "source", "device_id", "ts", "value", "units", "lo", "hi", "cat_units"]
    accepted = df.where(ok).select(*cols)
    rejected = df.where(~ok).select(*readings.columns, F.lit(NOT_IN_CATALOG).alias("reject_reason"))
    return accepted, rejected


def sensor_range_violations(readings: DataFrame, catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Readings below lo (`below`) or above hi (`above`); the bounds themselves are inside.

    Readings without both bounds, and NULL or NaN values, are left out.
    """
    df = _with_ranges(readings, catalog, profiles)
    v = F.col("value")
    df = df.where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & v.isNotNull() & ~F.isnan(v))
    side = F.when(v < F.col("lo"), F.lit("below")).when(v > F.col("hi"), F.lit("above"))
    return (
        df.withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select("sensorType", "source", "device_id", "ts", "value", "lo", "hi", "side")
    )
