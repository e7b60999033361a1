"""Queries over raw plug CSV lines: load checks, late lines, counter restarts, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.numbers import strict_long
from meterworks.operators import forecast as FC
from meterworks.operators import load_sketches as LS
from meterworks.operators import plug_lines as PL
from meterworks.operators import plug_time as PT
from meterworks.session import scratch_path
from meterworks.sources.plug_csv import good_plug_readings, line_error_counts
from meterworks.sources.tables import read_table

LINES_TABLE = "plug_lines"


def plug_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LINES_TABLE)


def plug_line_errors(spark: SparkSession, base: str) -> DataFrame:
    return line_error_counts(plug_lines(spark, base))


def late_plug_lines(spark: SparkSession, base: str) -> DataFrame:
    return PL.late_lines(plug_lines(spark, base))


def work_counter_resets(spark: SparkSession, base: str) -> DataFrame:
    return PL.work_counter_resets(plug_lines(spark, base))


def house_load_forecast(spark: SparkSession, base: str, horizon: int = 24, decay: float = 0.8) -> DataFrame:
    """Next `horizon` hours of load per house from the good load lines."""
    readings = good_plug_readings(plug_lines(spark, base)).where(F.col("property") == 1)
    load = readings.withColumn("event_time", F.timestamp_seconds(strict_long(F.col("timestamp"))))
    load = load.where(F.col("event_time").isNotNull())
    return FC.forecast_house_load(load, horizon, decay)


def house_daily_energy(spark: SparkSession, base: str) -> DataFrame:
    return PT.house_daily_energy(plug_lines(spark, base))


def plug_power_gaps(spark: SparkSession, base: str, threshold: int = 21600) -> DataFrame:
    return PT.plug_power_gaps(plug_lines(spark, base), threshold)


def house_peak_load(spark: SparkSession, base: str) -> DataFrame:
    return PT.house_peak_load(plug_lines(spark, base))


def period_load_percentiles(spark: SparkSession, base: str, periods: DataFrame | None = None, location: str | None = None) -> DataFrame:
    """Approximate load percentiles per plug and period, by default every week and month.

    The daily summaries are written to `location`; periods are answered from them alone.
    """
    location = location or scratch_path(spark, "load-sketches")
    LS.daily_load_sketches(plug_lines(spark, base)).write.parquet(location)
    sketches = spark.read.parquet(location)
    return LS.period_percentiles(sketches, LS.weeks_and_months(sketches) if periods is None else periods)


# Reference SQL (DuckDB dialect, tables as views by name) stating what the queries return.
_FIELDS = "string_split(regexp_replace(line, '\\r$', ''), ',')"

LATE_PLUG_LINES_SQL = f"""
WITH t AS (
  SELECT file_name, line_no, TRY_CAST(trim(f[2]) AS BIGINT) AS ts, f[2] AS raw_ts
  FROM (SELECT file_name, line_no, {_FIELDS} AS f FROM plug_lines) WHERE len(f) = 7),
v AS (SELECT * FROM t WHERE ts IS NOT NULL AND regexp_full_match(raw_ts, '\\s*[+-]?[0-9]+\\s*')),
w AS (SELECT file_name, line_no, ts,
             max(ts) OVER (PARTITION BY file_name ORDER BY line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM v)
SELECT file_name, line_no, ts AS "timestamp", prev_max - ts AS lateness_s FROM w WHERE prev_max - ts > 0"""


_READINGS = f"""
WITH parts AS (SELECT {_FIELDS} AS f FROM plug_lines),
texts AS (SELECT f FROM parts WHERE len(f) = 7
          AND regexp_full_match(f[3], '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
          AND len(list_filter(f[4:7] || [f[2]], lambda x: NOT regexp_full_match(x, '\\s*[+-]?[0-9]+\\s*'))) = 0),
readings AS (
  SELECT CAST(trim(f[7]) AS BIGINT) AS house_id, CAST(trim(f[6]) AS BIGINT) AS household_id, CAST(trim(f[5]) AS BIGINT) AS plug_id,
         CAST(trim(f[4]) AS INT) AS property, CAST(trim(f[2]) AS BIGINT) AS ts, CAST(trim(f[3]) AS DOUBLE) AS value FROM texts)"""

HOUSE_DAILY_ENERGY_SQL = _READINGS + """,
steps AS (SELECT *, value - lag(value) OVER (PARTITION BY house_id, household_id, plug_id ORDER BY ts, value) AS step
          FROM readings WHERE property = 0)
SELECT house_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(DISTINCT (household_id, plug_id)) AS plugs,
       sum(CASE WHEN step IS NULL THEN 0 WHEN step < 0 THEN value ELSE step END) AS energy_used
FROM steps GROUP BY ALL"""

PLUG_POWER_GAPS_SQL = _READINGS + """,
ends AS (SELECT house_id, household_id, plug_id, ts AS gap_start,
                lead(ts) OVER (PARTITION BY house_id, household_id, plug_id ORDER BY ts) AS following FROM readings),
gaps AS (SELECT * EXCLUDE following, coalesce(following, (SELECT max(ts) FROM readings)) AS gap_end, following IS NULL AS is_open FROM ends)
SELECT house_id, household_id, plug_id, gap_start, gap_end, gap_end - gap_start AS gap_s, is_open
FROM gaps WHERE gap_end - gap_start > 21600"""

HOUSE_PEAK_LOAD_SQL = _READINGS + """,
seconds AS (SELECT house_id, household_id, plug_id, ts, max(value) AS value FROM readings WHERE property = 1 GROUP BY ALL),
changes AS (SELECT house_id, ts, value - coalesce(lag(value) OVER (PARTITION BY house_id, household_id, plug_id ORDER BY ts), 0) AS change
            FROM seconds),
loads AS (SELECT house_id, ts, sum(sum(change)) OVER (PARTITION BY house_id ORDER BY ts) AS load FROM changes GROUP BY house_id, ts)
SELECT house_id, max(load) AS peak_load, make_timestamp(arg_max(ts, load) * 1000000) AS peak_at FROM loads GROUP BY house_id"""
