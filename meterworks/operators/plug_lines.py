"""Checks and counter analysis over raw plug CSV lines, in file and time order.

Order-dependent steps avoid one window per file or per plug (a single file or
plug can hold a large share of all lines):

* file order uses fixed blocks of line numbers: the running maximum inside a
  block is a window over at most `block_lines` rows, and the maxima of earlier
  blocks come from a small per-block table;
* time order per plug uses range partitioning on (plug, timestamp, value);
  each task summarises its slice of every plug and the slices are stitched
  together in partition order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from meterworks.functions.numbers import strict_long
from meterworks.sources.plug_csv import classify_lines, split_fields, strip_cr

PLUG = ["house_id", "household_id", "plug_id"]


def late_lines(lines: DataFrame, block_lines: int = 65536) -> DataFrame:
    """Lines whose timestamp is below the largest timestamp of earlier lines of the same file.

    Only lines with 7 fields and an integer timestamp take part. Returns
    `(file_name, line_no, timestamp, lateness_s)` for lateness above 0.
    """
    df = split_fields(lines)
    df = df.where(F.size("_f") == 7).select("file_name", "line_no", strict_long(F.col("_f")[1]).alias("timestamp"))
    df = df.where(F.col("timestamp").isNotNull()).withColumn("_block", F.floor((F.col("line_no") - 1) / block_lines))
    blocks = df.groupBy("file_name", "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier_blocks = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "_block", F.max("_block_max").over(earlier_blocks).alias("_prev_blocks_max"))
    in_block = Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_prev_in_block", F.max("timestamp").over(in_block))
    df = df.join(blocks, ["file_name", "_block"], "left")
    earlier = F.greatest("_prev_blocks_max", "_prev_in_block")
    return (
        df.withColumn("lateness_s", earlier - F.col("timestamp"))
        .where(F.col("lateness_s") > 0)
        .select("file_name", "line_no", "timestamp", "lateness_s")
    )


_SLICE_SCHEMA = StructType(
    [
        StructField("_pid", IntegerType(), False),
        StructField("house_id", LongType()),
        StructField("household_id", LongType()),
        StructField("plug_id", LongType()),
        StructField("n", LongType()),
        StructField("resets", LongType()),
        StructField("work", DoubleType()),
        StructField("first_value", DoubleType()),
        StructField("last_value", DoubleType()),
    ]
)


def _slice_summaries(batches):
    """Per task: for each plug slice, count, restarts, work used, and first and last value.

    Only one batch is held at a time; the last plug's summary is carried into the next.
    """
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    held = None
    for pdf in batches:
        if pdf.empty:
            continue
        part = _batch_summaries(pdf, pid)
        if held is not None:
            if all(held.at[0, c] == part.at[0, c] for c in PLUG):
                _prepend(part, held)
            else:
                yield held
        yield part.iloc[:-1]
        held = part.iloc[-1:].reset_index(drop=True)
    if held is not None:
        yield held


def _prepend(part: pd.DataFrame, held: pd.DataFrame) -> None:
    """Add the earlier readings of the plug that `part` begins with."""
    before, after = held.at[0, "last_value"], part.at[0, "first_value"]
    part.at[0, "n"] += held.at[0, "n"]
    part.at[0, "resets"] += held.at[0, "resets"] + int(after < before)
    part.at[0, "work"] += held.at[0, "work"] + (after if after < before else after - before)
    part.at[0, "first_value"] = held.at[0, "first_value"]


def _batch_summaries(pdf: pd.DataFrame, pid: int) -> pd.DataFrame:
    """One row for each plug of a batch in (plug, time) order."""
    key = pdf[PLUG].to_numpy()
    v = pdf["value"].to_numpy(dtype=np.float64)
    same_plug = np.zeros(len(pdf), dtype=bool)
    same_plug[1:] = (key[1:] == key[:-1]).all(axis=1)
    prev = np.roll(v, 1)
    drop = same_plug & (v < prev)
    step = np.where(same_plug, np.where(v < prev, v, v - prev), 0.0)
    starts = ~same_plug
    gid = np.cumsum(starts) - 1
    first_idx = np.flatnonzero(starts)
    last_idx = np.r_[first_idx[1:] - 1, len(pdf) - 1]
    return pd.DataFrame(
        {
            "_pid": np.int32(pid),
            "house_id": pdf["house_id"].to_numpy()[first_idx],
            "household_id": pdf["household_id"].to_numpy()[first_idx],
            "plug_id": pdf["plug_id"].to_numpy()[first_idx],
            "n": np.bincount(gid).astype(np.int64),
            "resets": np.bincount(gid, weights=drop.astype(np.float64)).astype(np.int64),
            "work": np.bincount(gid, weights=step),
            "first_value": v[first_idx],
            "last_value": v[last_idx],
        }
    )


def counter_resets(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per plug: readings, work-counter restarts and work used counting across restarts.

    Readings are ordered by timestamp, then value. A pair where the later value
    is smaller is a restart and contributes the later value (counting from 0);
    otherwise the pair contributes the increase.

    A task reads one contiguous slice of the (plug, time) order, a batch at a
    time; `partitions` defaults to `spark.sql.shuffle.partitions`.
    """
    spark = readings.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*PLUG, "timestamp", "value"]
    ranged = readings.select(*PLUG, "timestamp", "value").repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    slices = ranged.mapInPandas(_slice_summaries, _SLICE_SCHEMA)
    by_pid = Window.partitionBy(*PLUG).orderBy("_pid")
    prev_last = F.lag("last_value").over(by_pid)
    first = F.col("first_value")
    joined = slices.select(
        "*",
        F.when(prev_last.isNull(), F.lit(0)).when(first < prev_last, F.lit(1)).otherwise(F.lit(0)).alias("_edge_reset"),
        F.when(prev_last.isNull(), F.lit(0.0)).when(first < prev_last, first).otherwise(first - prev_last).alias("_edge_work"),
    )
    return joined.groupBy(*PLUG).agg(
        F.sum("n").cast("bigint").alias("n_readings"),
        (F.sum("resets") + F.sum("_edge_reset")).cast("bigint").alias("resets"),
        (F.sum("work") + F.sum("_edge_work")).alias("work_used"),
    )


def work_counter_resets(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Counter restarts per plug from good plug lines of property 0; identical lines count once."""
    readings = classify_lines(lines).where(F.col("reason").isNull() & (F.col("property") == 0))
    readings = readings.withColumn("timestamp", strict_long(F.col("timestamp"))).where(F.col("timestamp").isNotNull())
    # The other columns follow from the text, so this keeps one row for each text.
    unique = readings.select(strip_cr(F.col("line")).alias("text"), *PLUG, "timestamp", "value").distinct()
    return counter_resets(unique, partitions)
