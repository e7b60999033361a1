"""Order statistics within groups, without sorting a whole group in one task.

A window `PARTITION BY g ORDER BY v` sends every row of a group to one task,
so one hot group (a plug with a third of all readings) becomes one huge sort.
Here the rows are range-partitioned on (g, v) instead, so a large group is
split across many tasks:

1. `repartitionByRange(P, g..., v...)` and a sort within each partition;
2. per partition, a running sum of weights within each group (`mapInPandas`,
   vectorised per Arrow batch) tagged with the partition id;
3. the result is checkpointed, so partition ids stay fixed for what follows;
4. per (partition, group) totals give each partition's offset within its group
   (a window over at most P rows per group) and the group's total;
5. offset + running sum = the number (or weight) of rows before each row.

Percentiles first collapse rows to (group, value, count), so ties never weigh
on one task and the ranked table has one row per distinct value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from meterworks.session import checkpoint_root


def _partition_prefix(keys: list[str], weight: str):
    """mapInPandas body: per partition in its row order, weight of earlier rows of the same group.

    Rows of one group are contiguous when the partition is sorted by the keys;
    for unsorted partitions the running sum is still per group, in row order.
    """

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            w = pdf[weight].astype("int64")
            grouped = w.groupby([pdf[k] for k in keys], sort=False)
            local = grouped.cumsum() - w
            if carry:
                start = pd.Series(list(zip(*[pdf[k] for k in keys]))).map(carry).fillna(0).astype("int64")
                local = local + start.to_numpy()
            totals = grouped.sum()
            for key, total in totals.items():
                key = key if isinstance(key, tuple) else (key,)
                carry[key] = carry.get(key, 0) + int(total)
            out = pdf.copy()
            out["_pid"] = np.int32(pid)
            out["_local_before"] = local.to_numpy(dtype=np.int64)
            yield out

    return run


def _add_offsets(local: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """Join each row to the total weight of its group in earlier partitions."""
    parts = local.groupBy("_pid", *keys).agg(F.sum(weight).alias("_part_total"))
    by_pid = Window.partitionBy(*keys).orderBy("_pid")
    parts = parts.select(
        "_pid",
        *keys,
        F.coalesce(F.sum("_part_total").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_part_offset"),
        F.sum("_part_total").over(Window.partitionBy(*keys)).alias("_group_total"),
    )
    out = local.join(parts, ["_pid", *keys])
    out = out.withColumn("_before", (F.col("_part_offset") + F.col("_local_before")).cast("long"))
    return out.drop("_pid", "_local_before", "_part_offset").withColumn("_group_total", F.col("_group_total").cast("long"))


def number_sorted_rows(rows: DataFrame, keys: list[str], staged: str) -> DataFrame:
    """Add `_before`, the number of rows of the same group before each one, in the rows' present order.

    Every task's rows must come sorted by `keys` first, and its groups after those
    of the tasks before it, as range partitioning leaves them. The rows are written to `staged`
    with their place in their task; counts per task give the rest.
    """
    spark = rows.sparkSession
    rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(staged)
    # The upper bits of a row's number are its task's.
    rows = spark.read.parquet(staged).withColumn("_task", F.shiftright("_row", 33))
    counts = rows.groupBy(*keys, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = rows.join(counts, [*keys, "_task"])
    return numbered.withColumn("_before", F.col("_earlier") + F.col("_row") - F.col("_first")).drop(
        "_row", "_task", "_first", "_n", "_earlier")


def rank_within_groups(df: DataFrame, keys: list[str], order: list[str], weight: str | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Add `_before` (total weight of the group's rows ordered before this row) and `_group_total`.

    Rows are ordered by `order` within each group of `keys` (which must be
    non-NULL); rows equal in `order` are ordered arbitrarily. `weight` is an
    integer column (1 per row when omitted).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if weight is None:
        df = df.withColumn("_w", F.lit(1).cast("long"))
        weight = "_w"
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *keys, *order).sortWithinPartitions(*keys, *order)
    schema = StructType(
        ranged.schema.fields
        + [StructField("_pid", IntegerType(), False), StructField("_local_before", LongType(), False)]
    )
    local = ranged.mapInPandas(_partition_prefix(keys, weight), schema).checkpoint(eager=True)
    out = _add_offsets(local, keys, weight)
    return out.drop("_w") if weight == "_w" else out


def percentile_name(p: float) -> str:
    return f"p{int(round(p * 100))}"


def exact_percentiles(df: DataFrame, keys: list[str], value: str, pcts: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99),
                      count_name: str = "n") -> DataFrame:
    """Count and linearly interpolated percentiles per group (position (n-1)p, as NumPy's default).

    One row per group with at least one non-NULL value; NULL values are ignored.
    """
    vc = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = rank_within_groups(vc, keys, [value], weight="_c")
    n = F.col("_group_total")
    start = F.col("_before")
    end = F.col("_before") + F.col("_c") - 1
    aggs = [F.first(n).alias(count_name)]
    picks = {}
    for p in pcts:
        pos = (n - 1) * F.lit(p)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        name = percentile_name(p)
        picks[name] = (pos, lo)
        aggs.append(F.min(F.when((start <= lo) & (lo <= end), F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when((start <= hi) & (hi <= end), F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.first(pos).alias(f"_{name}_pos"))
    needed = F.lit(False)
    for p in pcts:
        pos = (n - 1) * F.lit(p)
        for r in (F.floor(pos), F.ceil(pos)):
            needed = needed | ((start <= r) & (r <= end))
    picked = ranked.where(needed).groupBy(*keys).agg(*aggs)
    outs = []
    for p in pcts:
        name = percentile_name(p)
        a, b, pos = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_pos")
        t = pos - F.floor(pos)
        # NumPy's linear interpolation: a + (b-a)t, computed from b for t >= 0.5.
        interp = F.when(t >= 0.5, b - (b - a) * (1 - t)).otherwise(a + (b - a) * t)
        outs.append(F.when(a == b, a).otherwise(interp).alias(name))
    return picked.select(*keys, F.col(count_name).cast("bigint").alias(count_name), *outs)


def approx_percentiles(df: DataFrame, keys: list[str], value: str, pcts: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99),
                       accuracy: int = 10000, count_name: str = "n") -> DataFrame:
    """Count and approximate percentiles per group from mergeable quantile sketches.

    Each result is one of the group's values whose rank is within n/accuracy
    of the exact rank; the sketch per group has bounded size, so partial
    aggregation keeps the shuffle small even for a hot group.
    """
    q = F.percentile_approx(F.col(value), list(pcts), accuracy)
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    )
    return agg.select(
        *keys,
        F.col(count_name).cast("bigint").alias(count_name),
        *[F.col("_q")[i].alias(percentile_name(p)) for i, p in enumerate(pcts)],
    )


def ecdf_points(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Empirical CDF points per group: `rank` 1..n by position, `x` the value, `y` = rank/n.

    Equal values get different ranks. A row id breaks ties in the range
    partitioning, so many equal values still spread over tasks.
    """
    rows = df.where(F.col(value).isNotNull()).withColumn("_tie", F.monotonically_increasing_id())
    ranked = rank_within_groups(rows, keys, [value, "_tie"])
    rank = (F.col("_before") + 1).cast("bigint")
    return ranked.select(
        *keys,
        rank.alias("rank"),
        F.col(value).alias("x"),
        (rank / F.col("_group_total")).alias("y"),
    )
