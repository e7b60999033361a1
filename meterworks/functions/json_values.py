"""JSON payloads as variants.

Payloads are parsed with the strict rules message consumers apply: the text
must be exactly one JSON document (whitespace around it allowed, no trailing
text, no NaN or Infinity), and of duplicate keys the last one wins (which needs
`spark.sql.variant.allowDuplicateKeys=true`, set by `meterworks.session`).
Spark's parser stops after the first value, so the text is parsed inside a
two-element array whose second element is a marker: anything left over after
the payload breaks the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.binding import bind

_END_MARK = "~meterworks:end-of-payload~"

OBJECT = "object"
ARRAY = "array"
NUMBER = "number"
BOOLEAN = "boolean"
STRING = "string"
NULL = "null"


def parse_one_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add `name`: the variant of a text that is exactly one JSON document, else SQL NULL.

    JSON `null` parses to a variant null (see `json_kind`). Every text is parsed once.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))
    df = bind(df, {"_items": F.try_variant_get(wrapped, "$", "array<variant>")})
    items = F.col("_items")
    whole = (F.array_size(items) == 2) & (F.try_variant_get(items[1], "$", "string") == F.lit(_END_MARK))
    return bind(df, {name: F.when(whole, items[0])}).drop("_items")


# Leading word of `schema_of_variant` -> JSON kind.
_KIND_BY_TYPE = {
    "OBJECT": OBJECT,
    "ARRAY": ARRAY,
    "STRING": STRING,
    "BOOLEAN": BOOLEAN,
    "VOID": NULL,
    "BIGINT": NUMBER,
    "INT": NUMBER,
    "SMALLINT": NUMBER,
    "TINYINT": NUMBER,
    "DOUBLE": NUMBER,
    "FLOAT": NUMBER,
    "DECIMAL": NUMBER,
}
_NUMBER_TYPE = rf"^({'|'.join(name for name, kind in _KIND_BY_TYPE.items() if kind == NUMBER)})\b"


def json_kind(v: Column) -> Column:
    """object, array, number, boolean, string or null for a variant; SQL NULL for SQL NULL.

    The variant is referenced once, so the expression stays small when `v` is large.
    """
    lookup = F.create_map(*[F.lit(x) for pair in _KIND_BY_TYPE.items() for x in pair])
    head = F.substring_index(F.substring_index(F.schema_of_variant(v), "<", 1), "(", 1)
    return F.try_element_at(lookup, head)


def field(v: Column, name: str) -> Column:
    """The variant under key `name` (SQL NULL when absent, variant null when JSON null)."""
    return F.try_variant_get(v, "$" + _path_key(name), "variant")


def _path_key(name: str) -> str:
    if name.replace("_", "").isalnum():
        return "." + name
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"['{escaped}']"


def display_text(v: Column) -> Column:
    """Text shown for a JSON value: text as is, JSON null as NULL, anything else as JSON text."""
    kind = json_kind(v)
    return (
        F.when(kind == STRING, F.variant_get(v, "$", "string"))
        .when(kind == NULL, F.lit(None).cast("string"))
        .otherwise(F.to_json(v))
    )


def as_map(v: Column) -> Column:
    """A JSON object as map<string, variant> (SQL NULL for non-objects)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def has_key(m: Column, name: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(name)), F.lit(False))


def text_value(v: Column) -> Column:
    """The JSON value as text when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def number_value(v: Column) -> Column:
    """The JSON value as double when it is a JSON number, else NULL."""
    return F.when(F.schema_of_variant(v).rlike(_NUMBER_TYPE), F.try_variant_get(v, "$", "double"))


def variant_of_text(text: Column) -> Column:
    """A JSON string variant holding the text."""
    return F.variant_get(F.to_variant_object(F.struct(text.alias("s"))), "$.s", "variant")
