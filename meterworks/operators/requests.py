"""Documents posted to the store's HTTP routes: defaults, bulk batches and request outcomes.

The `single` route stores one document per request; the `bulk` route takes a
JSON array and stores one document per object element. Bodies are parsed
with the same strict JSON rules as message payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions import json_values as J
from meterworks.functions.binding import bind
from meterworks.functions.times import arrival_id, utc_iso_text
from meterworks.operators.store_ops import shard_for, shard_names

SINGLE = "single"
BULK = "bulk"
UNKNOWN_SENSOR = "unknown"


def _empty_map() -> Column:
    return F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<variant>"))


def with_defaults(doc: Column, now_text: Column) -> Column:
    """The store's defaults on a map<string,variant> document.

    An absent `ts` becomes `now_text`; an absent `sensorType` becomes the value
    of `sensor_type` when that key exists (any type), else `unknown`. Keys that
    are present with JSON null stay null.
    """
    ts_default = F.when(~J.has_key(doc, "ts"), F.create_map(F.lit("ts"), J.variant_of_text(now_text)))
    sensor = F.when(J.has_key(doc, "sensor_type"), doc["sensor_type"]).otherwise(J.variant_of_text(F.lit(UNKNOWN_SENSOR)))
    st_default = F.when(~J.has_key(doc, "sensorType"), F.create_map(F.lit("sensorType"), sensor))
    return F.map_concat(doc, F.coalesce(ts_default, _empty_map()), F.coalesce(st_default, _empty_map()))


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add `parsed` (variant or NULL) and `body_kind` (JSON kind, NULL when not JSON)."""
    df = J.parse_one_json(requests, "parsed", F.col("body"))
    return bind(df, {"body_kind": J.json_kind(F.col("parsed"))})


def single_documents(requests: DataFrame) -> DataFrame:
    """One document per `single` request: the object body, or an empty document, with defaults.

    Adds `was_object`, `pos` (0) and `document`.
    """
    df = parse_bodies(requests.where(F.col("route") == SINGLE))
    was_object = F.coalesce(F.col("body_kind") == J.OBJECT, F.lit(False))
    df = bind(df, {"was_object": was_object})
    doc = F.when(F.col("was_object"), J.as_map(F.col("parsed"))).otherwise(_empty_map())
    return bind(df, {"pos": F.lit(0), "n_fields": F.size(doc), "document": with_defaults(doc, utc_iso_text(F.col("received_at")))})


def bulk_documents(requests: DataFrame) -> DataFrame:
    """One document per object element of each `bulk` array body, with defaults.

    Adds `pos` (the element's 0-based index), `n_fields` (its keys before
    defaults) and `document`. Non-array bodies give no rows.
    """
    df = parse_bodies(requests.where(F.col("route") == BULK))
    df = df.where(F.col("body_kind") == J.ARRAY)
    items = F.try_variant_get(F.col("parsed"), "$", "array<variant>")
    df = df.select(*requests.columns, F.posexplode(items).alias("pos", "element"))
    df = bind(df, {"element_kind": J.json_kind(F.col("element"))})
    df = df.where(F.col("element_kind") == J.OBJECT)
    doc = J.as_map(F.col("element"))
    df = bind(df, {"_doc": doc})
    return bind(
        df,
        {
            "pos": F.col("pos").cast("int"),
            "n_fields": F.size(F.col("_doc")),
            "document": with_defaults(F.col("_doc"), utc_iso_text(F.col("received_at"))),
        },
    ).drop("_doc", "element", "element_kind")


def document_view(df: DataFrame, *leading: str) -> DataFrame:
    """`ts` and `sensor_type` of each document as display text."""
    v = F.to_variant_object(F.col("document"))
    return df.select(
        *leading,
        J.display_text(J.field(v, "ts")).alias("ts"),
        J.display_text(J.field(v, "sensorType")).alias("sensor_type"),
    )


def ingest_counts(requests: DataFrame) -> DataFrame:
    """Status and number of stored documents for every request.

    single: 200 and 1, whatever the body. bulk: 400 and 0 unless the body is a
    JSON array, else 200 and its number of object elements. Counting happens
    inside each row's array, so no shuffle is needed.
    """
    df = parse_bodies(requests)
    items = F.try_variant_get(F.col("parsed"), "$", "array<variant>")
    n_objects = F.size(F.filter(items, lambda e: J.json_kind(e) == F.lit(J.OBJECT)))
    is_array = F.coalesce(F.col("body_kind") == J.ARRAY, F.lit(False))
    single = F.col("route") == SINGLE
    return df.select(
        "request_id",
        "route",
        F.when(single | is_array, F.lit(200)).otherwise(F.lit(400)).alias("status"),
        F.when(single, F.lit(1)).when(is_array, n_objects).otherwise(F.lit(0)).cast("bigint").alias("inserted"),
    )


def request_documents(requests: DataFrame, n: int = 5, prefix: str = "readings_shard",
                      names: list[str] | None = None) -> DataFrame:
    """Every document the store keeps from the requests, with `_id`, `ingest_ts` and `shard`.

    `_id` orders by receipt time, then request id and position; the shard
    depends only on request id and position, so a replayed request lands in
    the same place.
    """
    cols = ["request_id", "received_at", "pos", "document"]
    docs = single_documents(requests).select(*cols).unionByName(bulk_documents(requests).select(*cols))
    names = shard_names(n, prefix, names)
    return docs.withColumns(
        {
            "_id": arrival_id(
                F.col("received_at"),
                F.lit("http"),
                F.lpad(F.col("request_id").cast("string"), 19, "0"),
                F.lpad(F.col("pos").cast("string"), 10, "0"),
            ),
            "ingest_ts": F.col("received_at"),
            "shard": shard_for([F.col("request_id"), F.col("pos")], names),
        }
    )
