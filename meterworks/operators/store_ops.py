"""Operators over stored documents: shard placement, counts, newest documents, reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions import json_values as J
from meterworks.functions.binding import bind
from meterworks.schemas import STORED_COLUMNS
from meterworks.sources.store import DEFAULT_SHARDS

PLUG = ["house_id", "household_id", "plug_id"]


def shard_names(n: int = 5, prefix: str = "readings_shard", names: list[str] | None = None) -> list[str]:
    """Configured collection names: an explicit list, else prefix1..prefixN, or `readings` when N is 1."""
    if names:
        return list(names)
    if n < 1:
        raise ValueError("need at least one shard")
    if n == 1:
        return ["readings"]
    return [f"{prefix}{i}" for i in range(1, n + 1)]


def shard_for(identity: list[Column], names: list[str]) -> Column:
    """The collection for a record: a hash of its identity picks one of `names`.

    The choice is repeatable (retries land in the same collection) and even,
    since a 64-bit hash spreads distinct identities uniformly.
    """
    bucket = F.pmod(F.xxhash64(*identity), F.lit(len(names)))
    return F.element_at(F.array(*[F.lit(n) for n in names]), (bucket + 1).cast("int"))


def assign_shard(df: DataFrame, n: int = 5, prefix: str = "readings_shard", names: list[str] | None = None,
                 id_col: str = "_id") -> DataFrame:
    """Add `new_shard`, chosen from `_id` alone."""
    return df.withColumn("new_shard", shard_for([F.col(id_col)], shard_names(n, prefix, names)))


def shard_counts(store: DataFrame, prefix: str = "readings_shard") -> DataFrame:
    """Documents per collection whose name starts with `prefix` (case-sensitive)."""
    return (
        store.where(F.col("shard").startswith(prefix))
        .groupBy("shard")
        .agg(F.count(F.lit(1)).alias("docs"))
    )


def clamp_n(n: int, low: int = 1, high: int = 100) -> int:
    return max(low, min(high, int(n)))


def latest_documents(store: DataFrame, n: int = 5, shards: list[str] | None = None) -> DataFrame:
    """The newest n documents (n clamped to 1..100) by `_id` across the configured shards.

    `_id` sorts in arrival order. The ordered limit plans as a per-task top-n
    followed by a merge of at most n rows per task.
    """
    shards = DEFAULT_SHARDS if shards is None else shards
    return (
        store.where(F.col("shard").isin(*shards))
        .orderBy(F.desc("_id"))
        .limit(clamp_n(n))
        .select("_id", "ts", "sensorType", "value")
    )


def latest_for_source(store: DataFrame, source: str = "csv-replay", shard: str = "readings_shard1") -> DataFrame:
    """The newest whole document of one source in one shard, or no row."""
    return (
        store.where((F.col("source") == F.lit(source)) & (F.col("shard") == F.lit(shard)))
        .orderBy(F.desc("_id"))
        .limit(1)
    )


def latest_per_plug(store: DataFrame) -> DataFrame:
    """The newest document of each plug by `_id`.

    Each task keeps one candidate per plug before the shuffle, so the hot plug
    never gathers its rows in one place.
    """
    newest = F.max_by(F.struct("_id", "property", "value", "ts"), F.col("_id"))
    return (
        store.where(F.col("house_id").isNotNull() & F.col("household_id").isNotNull() & F.col("plug_id").isNotNull())
        .groupBy(*PLUG)
        .agg(newest.alias("d"))
        .select(*PLUG, "d._id", "d.property", "d.value", "d.ts")
    )


def reconcile_counts(source: DataFrame, target: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Per expected collection: source and target counts, presence, and whether they agree.

    Both sides are aggregated before the join, so the join sees one row per
    collection; the expected names are a small literal table.
    """
    expected = DEFAULT_SHARDS if expected is None else list(dict.fromkeys(expected))
    spark = source.sparkSession
    names = spark.createDataFrame([(n,) for n in expected], "shard string")
    src = source.where(F.col("shard").isin(*expected)).groupBy("shard").agg(F.count(F.lit(1)).alias("src_count"))
    dst = target.where(F.col("shard").isin(*expected)).groupBy("shard").agg(F.count(F.lit(1)).alias("dst_count"))
    out = names.join(src, "shard", "left").join(dst, "shard", "left")
    src_count = F.coalesce("src_count", F.lit(0)).cast("bigint")
    dst_count = F.coalesce("dst_count", F.lit(0)).cast("bigint")
    return out.select(
        "shard",
        src_count.alias("src_count"),
        dst_count.alias("dst_count"),
        (dst_count > 0).alias("present"),
        ((dst_count > 0) & (dst_count == src_count)).alias("ok"),
    )


def copy_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Documents in which a copy differs from its source, paired by `_id`.

    `action` is `insert`, `delete` or `replace` (another collection, sensor type or
    store time), `shard` the document's collection at the source, and
    `target_shard` the one it is in now; either is NULL on the side that lacks it.
    """
    fields = ["shard", "sensorType", "ingest_ts"]
    left = source.select("_id", F.struct(*fields).alias("s"))
    right = target.select("_id", F.struct(*fields).alias("t"))
    action = (
        F.when(F.col("t").isNull(), F.lit("insert")).when(F.col("s").isNull(), F.lit("delete"))
        .when(~F.col("s").eqNullSafe(F.col("t")), F.lit("replace"))
    )
    rows = left.join(right, "_id", "full").withColumn("action", action).where(F.col("action").isNotNull())
    return rows.select("_id", "action", F.col("s.shard").alias("shard"), F.col("t.shard").alias("target_shard"))


def stored_documents(df: DataFrame, doc_col: str = "document", keep: Sequence[str] = ()) -> DataFrame:
    """The stored columns from a map<string,variant> document plus `_id`, `ingest_ts` and `shard`.

    Columns to `keep` come after them.

    The typed copies are NULL when the document lacks the field or holds no
    value of the right kind there; `doc` is the whole document as JSON text.
    """
    m = F.col(doc_col)
    whole = {"house_id": "bigint", "household_id": "bigint", "plug_id": "bigint", "property": "int"}
    # Bound in turn: one step for all fields would be too long for the JVM to compile.
    df = bind(df, {f"_{name}": J.text_value(m[name]) for name in ("sensorType", "ts", "device_id", "source")})
    df = bind(df, {f"_{name}": J.number_value(m[name]) for name in ("value", *whole)})
    number = {name: F.col(f"_{name}") for name in whole}  # one with a fraction does not convert
    df = bind(df, {f"_{name}": F.when(number[name] == F.floor(number[name]), F.try_variant_get(m[name], "$", sql_type))
                   for name, sql_type in whole.items()})
    df = bind(df, {"_doc": F.to_json(F.to_variant_object(m))})
    own = ["_id", "ingest_ts", "shard"]
    return df.select(*[c if c in own else F.col(f"_{c}").alias(c) for c in STORED_COLUMNS], *keep)
