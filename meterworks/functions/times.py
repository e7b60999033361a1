"""Timestamp text in the formats the store writes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_iso_text(ts: Column) -> Column:
    """`YYYY-MM-DDTHH:MM:SS.ffffffZ` in UTC, the fraction left out when it is zero.

    Counts from the epoch in time without a zone, so the session's zone and its
    clock changes have no part in it.
    """
    micros = F.unix_micros(ts)
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    zero = F.lit(0)
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)
    whole = F.translate(F.substring(utc.cast("string"), 1, 19), " ", "T")
    fraction = F.pmod(micros, F.lit(1_000_000))
    text = F.when(fraction == 0, "").otherwise(F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0")))
    return F.concat(whole, text, F.lit("Z"))


def arrival_id(ts: Column, *parts: Column) -> Column:
    """A sortable arrival id: zero-padded epoch microseconds, then the given parts joined by `-`.

    Text order equals arrival order for times after 1970, and the parts make
    the id unique per record.
    """
    micros = F.lpad(F.unix_micros(ts).cast("string"), 17, "0")
    return F.concat_ws("-", micros, *parts)
