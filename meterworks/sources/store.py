"""The document store: named collections kept as one Parquet dataset partitioned by `shard`.

Each collection is one `shard=<name>` folder, so reading a few collections is
partition pruning and appending to a collection never rewrites the others.
Other formats (for example a document-database connector, when it is on the
classpath) are reached through `fmt` and `options`, which pass through unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.schemas import STORED_COLUMNS, STORED_DOCUMENT
from meterworks.session import scratch_path

DEFAULT_SHARDS = [f"readings_shard{i}" for i in range(1, 6)]


def read_store(spark: SparkSession, location: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """All stored documents at `location`, in the stored column order."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "parquet":
        reader = reader.schema(STORED_DOCUMENT).option("basePath", location)
    return reader.load(location).select(*STORED_COLUMNS)


def read_collection(store: DataFrame, name: str) -> DataFrame:
    """One named collection; an unknown name gives an empty table with the same columns."""
    return store.where(F.col("shard") == F.lit(name))


def union_shards(store: DataFrame, names: list[str] | None = None) -> DataFrame:
    """UNION ALL of the named collections, duplicates kept; no names gives an empty table.

    One scan with an IN filter on `shard`, which prunes partitions of a stored
    dataset and row groups of a single file.
    """
    names = DEFAULT_SHARDS if names is None else list(dict.fromkeys(names))
    if not names:
        return store.where(F.lit(False))
    return store.where(F.col("shard").isin(*names))


def filter_documents(store: DataFrame, equals: dict[str, object]) -> DataFrame:
    """Documents whose named columns equal the given values; NULL equals nothing."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return store.where(cond)


def write_shards(docs: DataFrame, location: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append documents to their collections; earlier rows are never rewritten."""
    (
        docs.select(*STORED_COLUMNS)
        .write.format(fmt)
        .options(**(options or {}))
        .mode("append")
        .partitionBy("shard")
        .save(location)
    )


def write_results(df: DataFrame, location: str, name: str, mode: str = "append", fmt: str = "parquet",
                  options: dict | None = None) -> str:
    """Save a result table as `<location>/<name>` in append or overwrite mode; returns its path."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    path = f"{location.rstrip('/')}/{name}"
    df.write.format(fmt).options(**(options or {})).mode(mode).save(path)
    return path


def glob_regex(pattern: str) -> str:
    """A Java regex matching whole names against a glob: `*` any text, `?` one character; case-sensitive."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^(?s)" + "".join(out) + "$"


def matching(store: DataFrame, name_glob: str) -> DataFrame:
    """The documents of all collections whose names match a glob."""
    return store.where(F.col("shard").rlike(glob_regex(name_glob)))


def repair_collections(source: DataFrame, target_location: str, differences: DataFrame) -> None:
    """Bring a stored copy in line with its source where they differ, see `copy_differences`.

    Only collections with a difference are written anew: documents that agree come
    from the copy itself, only the others from the source. A collection that is
    left without documents stays as an empty one.
    """
    spark = source.sparkSession
    shards = differences.select(F.explode(F.array("shard", "target_shard")).alias("shard")).where("shard is not null").distinct()
    names = [row["shard"] for row in shards.collect()]
    if not names:
        return
    kept = read_store(spark, target_location).where(F.col("shard").isin(*names)).join(differences, "_id", "left_anti")
    missing = source.join(differences.where("action != 'delete'"), "_id", "left_semi")
    staged = scratch_path(spark, "repaired")
    kept.select(*STORED_COLUMNS).unionByName(missing.select(*STORED_COLUMNS)).write.parquet(staged)
    repaired = spark.read.parquet(staged)
    _replace_collections(repaired, target_location)
    left = {row["shard"] for row in repaired.select("shard").distinct().collect()}
    folder = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for name in sorted(set(names) - left):
        repaired.limit(0).drop("shard").write.mode("overwrite").parquet(f"{target_location}/shard={folder(name)}")


def _replace_collections(docs: DataFrame, location: str, fmt: str = "parquet") -> None:
    """Write each collection in `docs` in place of what the store has of it, and leave the others."""
    writer = docs.select(*STORED_COLUMNS).write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("shard").save(location)


def copy_collections(source: DataFrame, target_location: str, name_glob: str = "readings_shard*",
                     fmt: str = "parquet") -> None:
    """Copy the source collections matching `name_glob` to a stored dataset, replacing each whole.

    Dynamic partition overwrite replaces exactly the `shard=` folders the copy
    writes; collections the copy does not touch stay as they were.
    """
    _replace_collections(matching(source, name_glob), target_location, fmt)
