"""Removal of passages of lines that an earlier document already has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 3


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows with repeated line passages cut out of the text, plus ``lines_removed``.

    Every three consecutive lines form a window. Where a window occurs more than once in
    the table, its first occurrence (smallest id, then first position) stays and the lines
    of all others go; overlapping windows are merged, so longer passages go as a whole. An
    occurrence that overlaps the first one in the same document doesn't count, so that a
    line repeated many times in a row keeps its first three.

    Null and empty texts and texts of fewer than three lines have no window and stay as
    they are. So do rows without an id, which take no part. Rows that repeat an id and its
    text count as one document. An input column named ``lines_removed`` is replaced.

    Windows are compared by 128 bits of hash. Only built-in functions are used: counts are
    combined before the shuffle, and the text itself is shuffled once.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    windows = _windows(rows)
    first = (
        windows.groupBy("h1", "h2")
        .agg(F.min(F.struct("id", "text_key", "pos")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    other = F.col("id") != F.col("first.id")
    apart = F.col("pos") >= F.col("first.pos") + WIDTH
    at = F.col("pos")
    repeated = (
        windows.join(first, ["h1", "h2"])
        .where(other | ((F.col("text_key") == F.col("first.text_key")) & apart))
        .groupBy("id", "text_key")
        .agg(F.array_distinct(F.flatten(F.collect_list(F.array(*[at + i for i in range(WIDTH)])))).alias("gone"))
    )
    joined = rows.drop("text").join(repeated, ["id", "text_key"], "left")
    original = F.col("row")[text_col]
    joined = joined.select("row", "gone", F.when(F.col("gone").isNotNull(), F.split(original, "\n")).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = F.array_join(F.transform(left, lambda i: F.col("lines")[i]), "\n")
    return joined.select(
        *[(F.when(F.col("gone").isNull(), original).otherwise(text) if c == text_col else F.col("row")[c]).alias(c)
          for c in docs.columns if c != "lines_removed"],
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("lines_removed"),
    )


def _windows(rows: DataFrame) -> DataFrame:
    lines = rows.select("id", "text_key", F.split("text", "\n").alias("lines"))
    lines = lines.where(F.col("id").isNotNull() & (F.size("lines") >= WIDTH))
    n = F.size("lines") - (WIDTH - 1)
    shifted = [F.slice("lines", i + 1, n).alias(f"l{i}") for i in range(WIDTH)]
    window = [F.col(f"window.l{i}") for i in range(WIDTH)]
    return (
        lines.select("id", "text_key", F.posexplode(F.arrays_zip(*shifted)).alias("pos", "window"))
        .select("id", "text_key", "pos", F.xxhash64(*window).alias("h1"),
                F.xxhash64(F.lit(1), *reversed(window)).alias("h2"))
    )
