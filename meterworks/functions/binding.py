"""Evaluate expensive expressions once per row.

A filter above a chain of projections is pushed down with every alias
replaced by its defining expression. For deeply nested variant expressions
that multiplies their size at each level. `bind` computes a set of columns in
a one-row lateral view (`inline(array(struct(...)))`), which the optimizer
treats as generator output: later predicates and projections refer to the
bound values instead of re-inlining their expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add (or replace) `columns`, each evaluated exactly once per row."""
    keep = [c for c in df.columns if c not in columns]
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select(*keep, F.inline(packed))
