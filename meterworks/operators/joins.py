"""Joins against dimension tables, broadcast only when their size is checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every task.
BROADCAST_MAX_ROWS = 100_000


def join_dimension(facts: DataFrame, dim: DataFrame, on: Column, how: str = "left",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join facts to a dimension; broadcast the dimension when it has at most `max_rows` rows.

    The row count is measured (one small job over the dimension), so the
    broadcast stays bounded however the dimension grows; above the limit the
    join falls back to a shuffle join planned by Spark.
    """
    small = dim.limit(max_rows + 1).count() <= max_rows
    return facts.join(F.broadcast(dim) if small else dim, on, how)
