"""All pairs within groups, compared a block of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.words import whole_groups

BLOCK = 1000


def deal_blocks(rows: DataFrame, *group: str) -> DataFrame:
    """Deal the rows (with an ``id``) of each group out to tasks in which every two of them meet."""
    return gather_tasks(assign_blocks(rows, *group))


def gather_tasks(rows: DataFrame) -> DataFrame:
    """Bring the rows of each ``task`` together, one task after the other."""
    return rows.repartition("task").sortWithinPartitions("task")


def assign_blocks(rows: DataFrame, *group: str) -> DataFrame:
    """Name the tasks of each row, so that every two rows of a group share one.

    A group of up to 1,000 rows is one task. A larger one is split into blocks at random, and
    every two blocks are a task. ``left`` and ``right`` tell which of a task's two blocks a row
    is of, and both hold where a block meets itself. Rows that are alone in their group are
    left out.
    """
    blocks = rows.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1").select(
        *group, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = rows.join(blocks, list(group)).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({
        "left": F.col("own") <= F.col("other"), "right": F.col("own") >= F.col("other"),
        "task": F.xxhash64(*group, F.least("own", "other"), F.greatest("own", "other")),
    }).drop("own", "other", "blocks")


def tasks(
    batches: Iterator[pa.RecordBatch], worthwhile: Callable[[pa.Table, np.ndarray], np.ndarray] | None = None
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Each task's rows, and a matrix of which two of them are to be compared there.

    ``worthwhile`` may look at many tasks at once (their rows, and the number of each) and tell
    which of them can have a result; the others are skipped.
    """
    for rows, ends in whole_groups(batches, "task"):
        starts, ends = np.array([0, *ends[:-1]]), np.array(ends)
        if worthwhile and len(ends):
            chosen = worthwhile(rows, ends - starts)
            starts, ends = starts[chosen], ends[chosen]
        for start, stop in zip(starts.tolist(), ends.tolist(), strict=True):
            task = rows.slice(start, stop - start)
            left, right = (task[side].to_numpy() for side in ("left", "right"))
            if stop - start < 2 or not left.any() or not right.any():
                continue
            ids = task["id"].to_numpy()
            meet = ids[:, None] != ids
            if not left.all() or not right.all():
                meet &= left[:, None] != left  # pairs within a block meet in that block's own task
            yield task, meet


def roots(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the pairs of a symmetric matrix."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    i, j = np.nonzero(near)
    while True:
        least = rank.copy()
        np.minimum.at(least, i, rank[j])
        if (least == rank).all():
            return ids[order][rank]
        rank = least
