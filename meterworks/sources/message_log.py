"""The message log: a Kafka topic set, or envelope files partitioned by topic.

Records have the envelope columns `key, value, topic, partition, offset,
timestamp`. Against Kafka, partition and offset come from the broker. The
file-backed log assigns them itself: the partition from a hash of the key
(equal keys share a partition), and offsets that go on where the last publish
onto the same topic partition ended.

Beside its records the log keeps, below `_publishes`, the end of every topic
partition after each publish. Those ends are settled before any record is
written, so a publish that broke off can be repeated under its name: it
writes just the records that are missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.operators.message_log import select_topics
from meterworks.schemas import ENVELOPE, ENVELOPE_COLUMNS
from meterworks.sources.files import matching_paths, remove_folder

N_PARTITIONS = 5
PUBLISHES = "_publishes"
TOPIC_PARTITION = ["topic", "partition"]


def key_partition(n_partitions: int = N_PARTITIONS):
    """Partition of a record from its key bytes; NULL keys share partition 0's hash of NULL."""
    return F.pmod(F.xxhash64(F.col("key")), F.lit(n_partitions)).cast("int")


def publish_to_files(messages: DataFrame, location: str, publish: str | None = None,
                     n_partitions: int = N_PARTITIONS, options: dict | None = None) -> None:
    """Append `(key, value, topic)` rows to the log at `location`, without touching earlier records.

    In each topic partition the new offsets start one above the highest so far,
    or at 0, and follow input order without gaps or repeats. `publish` names
    this publish: repeating one that was finished does nothing, repeating one
    that broke off completes it. One job at a time may publish onto a log.

    The messages are written twice: first with their place in their task, from
    which counts per task give every offset, however busy one topic partition is.
    """
    spark = messages.sparkSession
    location = location.rstrip("/")
    publish = publish or uuid.uuid4().hex
    books = finished_publishes(spark, location)
    retried = publish in books
    home = books[publish] if retried else f"{location}/{PUBLISHES}/{len(books):010d}-{publish}"
    if retried:
        if not matching_paths(spark, f"{home}/rows/_SUCCESS"):
            return
    else:
        _stage(messages, home, n_partitions)
        _settle_offsets(spark, home, log_ends(spark, location))
    records = _numbered(spark, home)
    if retried:
        records = records.join(read_topics(spark, location), [*TOPIC_PARTITION, "offset"], "left_anti")
    writer = records.select(*ENVELOPE_COLUMNS).write.options(**(options or {}))
    writer.mode("append").partitionBy("topic").parquet(location)
    if not retried:
        remove_folder(spark, f"{home}/rows")


def finished_publishes(spark: SparkSession, location: str) -> dict[str, str]:
    """Folder of every publish whose offsets are settled, by its name, oldest first."""
    marks = matching_paths(spark, f"{location.rstrip('/')}/{PUBLISHES}/*/ends/_SUCCESS")
    homes = sorted(mark.removesuffix("/ends/_SUCCESS") for mark in marks)
    return {home.rsplit("/", 1)[1].split("-", 1)[1]: home for home in homes}


def log_ends(spark: SparkSession, location: str) -> DataFrame:
    """`next_offset` of every topic partition; read from the records only before the first publish."""
    books = finished_publishes(spark, location)
    if books:
        return spark.read.parquet(f"{list(books.values())[-1]}/ends")
    if not matching_paths(spark, f"{location.rstrip('/')}/*"):
        return spark.createDataFrame([], "topic string, partition int, next_offset bigint")
    return read_topics(spark, location).groupBy(*TOPIC_PARTITION).agg((F.max("offset") + 1).alias("next_offset"))


def published_ranges(spark: SparkSession, location: str, publish: str) -> DataFrame:
    """First offset of a finished publish in each topic partition, and the one after its last."""
    offsets = spark.read.parquet(f"{finished_publishes(spark, location)[publish]}/offsets")
    return offsets.groupBy(*TOPIC_PARTITION).agg(
        F.min("first_offset").alias("first_offset"), F.max(F.col("first_offset") + F.col("n")).alias("next_offset"))


def _stage(messages: DataFrame, home: str, n_partitions: int) -> None:
    """Write the messages so that each task's rows of a topic partition have consecutive numbers."""
    rows = messages.select("key", "value", "topic", key_partition(n_partitions).alias("partition"))
    rows = rows.withColumn("arrival", F.monotonically_increasing_id())
    rows = rows.sortWithinPartitions(*TOPIC_PARTITION, "arrival").drop("arrival")
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    # The upper bits of a row's number are its task's.
    rows.withColumn("task", F.shiftright("row", 33)).write.mode("overwrite").parquet(f"{home}/rows")


def _settle_offsets(spark: SparkSession, home: str, ends: DataFrame) -> None:
    """Write the first offset of every task's rows, then the log's new ends."""
    counts = spark.read.parquet(f"{home}/rows").groupBy(*TOPIC_PARTITION, "task").agg(
        F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*TOPIC_PARTITION).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("c")
    same = F.col("c.topic").eqNullSafe(F.col("e.topic")) & (F.col("c.partition") == F.col("e.partition"))
    first = F.coalesce("next_offset", F.lit(0)) + F.col("before")
    counts.join(ends.alias("e"), same, "left").select("c.topic", "c.partition", "task", "first_row", "n", first.alias("first_offset")) \
        .write.mode("overwrite").parquet(f"{home}/offsets")
    added = spark.read.parquet(f"{home}/offsets").select(*TOPIC_PARTITION, (F.col("first_offset") + F.col("n")).alias("next_offset"))
    ends.unionByName(added).groupBy(*TOPIC_PARTITION).agg(F.max("next_offset").alias("next_offset")) \
        .coalesce(1).write.mode("overwrite").parquet(f"{home}/ends")


def _numbered(spark: SparkSession, home: str) -> DataFrame:
    rows, tasks = spark.read.parquet(f"{home}/rows").alias("r"), spark.read.parquet(f"{home}/offsets").alias("o")
    same = (F.col("r.topic").eqNullSafe(F.col("o.topic")) & (F.col("r.partition") == F.col("o.partition"))
            & (F.col("r.task") == F.col("o.task")))
    offset = F.col("first_offset") + F.col("row") - F.col("first_row")
    return rows.join(tasks, same).select("key", "value", "r.topic", "r.partition", offset.alias("offset"),
                                         F.current_timestamp().alias("timestamp"))


def write_topics(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None,
                 acks: str = "all", compression: str | None = None, retries: int | None = None,
                 linger_ms: int | None = None, publish: str | None = None) -> None:
    """Publish keyed messages `(key, value, topic)`.

    fmt="kafka": `target` is the bootstrap server list; acknowledgement,
    retries, linger and compression become producer options and `topic`
    routes each row. fmt="parquet": `target` is the folder of a file-backed
    log, see `publish_to_files`.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("kafka.bootstrap.servers", target)
        opts.setdefault("kafka.acks", acks)
        if compression:
            opts.setdefault("kafka.compression.type", compression)
        if retries is not None:
            opts.setdefault("kafka.retries", str(retries))
        if linger_ms is not None:
            opts.setdefault("kafka.linger.ms", str(linger_ms))
        messages.select("key", "value", "topic").write.format("kafka").options(**opts).save()
        return
    if fmt != "parquet":
        raise ValueError(f"fmt must be 'kafka' or 'parquet', not {fmt!r}")
    if compression:
        opts.setdefault("compression", compression)
    publish_to_files(messages, target, publish, options=opts)


def subscription_options(topics: list[str] | None = None, pattern: str | None = None,
                         starting: str = "earliest") -> dict[str, str]:
    """Kafka source options that subscribe to topics and name the starting point.

    A pattern matches at the start of a topic's name and wins over a list;
    Kafka itself matches whole names, so the rest of the name is allowed for.
    Without either, every topic is read.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    if pattern or topics is None:
        return {"subscribePattern": f"(?:{pattern or ''}).*", "startingOffsets": starting}
    if not topics:
        raise ValueError("name at least one topic or a pattern")
    return {"subscribe": ",".join(topics), "startingOffsets": starting}


def read_topics(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                topics: list[str] | None = None, pattern: str | None = None) -> DataFrame:
    """The retained log as envelope records: all topics, or those of a list or pattern."""
    if fmt == "kafka":
        opts = {"kafka.bootstrap.servers": source, **subscription_options(topics, pattern), **(options or {})}
        return spark.read.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)
    log = spark.read.format(fmt).schema(ENVELOPE).options(**(options or {})).load(source).select(*ENVELOPE_COLUMNS)
    return log if topics is None and not pattern else select_topics(log, topics, pattern)


def stream_topics(spark: SparkSession, servers: str, topics: list[str] | None = None, pattern: str | None = None,
                  starting: str = "latest", options: dict | None = None) -> DataFrame:
    """Kafka records as they arrive; a restarted query goes on from its checkpoint, not from `starting`."""
    opts = {"kafka.bootstrap.servers": servers, **subscription_options(topics, pattern, starting), **(options or {})}
    return spark.readStream.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)
