"""JSON column envelopes: `{"type": ..., "batch_id": ..., "data": [...]}` in UTF-8 bytes.

Decoding parses each value once into a VARIANT (`try_parse_json`) and reads every member
from it, so validation, typed lists and compact text all stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three column types of a record, and the list column each one fills.
ENVELOPE_TYPES = ("name", "score", "nationality")
LIST_COLUMNS = {"name": "names", "score": "scores", "nationality": "nationalities"}


def value_text(value: Column) -> Column:
    """The value bytes as text, or null when they are not valid UTF-8."""
    return F.when(F.call_function("is_valid_utf8", value), value.cast("string"))


def parse_value(value: Column) -> Column:
    """VARIANT of a value; null for a tombstone, invalid UTF-8, empty or malformed JSON.

    The parser ignores whatever follows the first JSON value. So the text is parsed as the first
    element of a list whose second is the text's own hash: only a single, complete value leaves
    the hash in its place.
    """
    text, mark = value_text(value), F.xxhash64(value)
    listed = F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")))
    return F.get(F.transform(F.array(listed), lambda v: F.when(
        F.call_function("try_variant_get", v, F.lit("$[1]"), F.lit("bigint")) == mark,
        F.call_function("variant_get", v, F.lit("$[0]")))), 0)


def variant_kind(v: Column) -> Column:
    """Schema name of a VARIANT, such as `OBJECT<...>`, `ARRAY<...>`, `STRING`, `BIGINT`."""
    return F.call_function("schema_of_variant", v)


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object; null-safe (false for nulls)."""
    return F.coalesce(variant_kind(v).startswith("OBJECT<"), F.lit(False))


def member(v: Column, name: str) -> Column:
    """Member `name` of a parsed object as a VARIANT (null when absent)."""
    return F.call_function("variant_get", v, F.lit(f"$.{name}"))


def member_as(v: Column, name: str, type_name: str) -> Column:
    """Member `name` cast to a Spark type, null when absent or not castable."""
    return F.call_function("try_variant_get", v, F.lit(f"$.{name}"), F.lit(type_name))


def is_text(v: Column) -> Column:
    return F.coalesce(variant_kind(v) == "STRING", F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(variant_kind(v).startswith("ARRAY<"), F.lit(False))


def compact_json(v: Column) -> Column:
    """A VARIANT as compact JSON text; null for an absent member or a JSON null."""
    return F.when(v.isNotNull() & ~F.call_function("is_variant_null", v), F.to_json(v))


def envelope_type(v: Column) -> Column:
    """The `type` member as text (numbers print as their JSON text), null when absent."""
    return F.when(~F.call_function("is_variant_null", member(v, "type")),
                  member_as(v, "type", "string"))


def envelope_batch_id(v: Column) -> Column:
    """The `batch_id` member, 0 when absent (a single unnamed batch)."""
    return F.coalesce(member_as(v, "batch_id", "bigint"), F.lit(0).cast("bigint"))


def elements_fit(data: Column, type_name: Column) -> Column:
    """Every element is null, or text for names and nationalities, or an integer for scores.

    The merged schema of the whole list decides in one pass: all integers (nulls merge
    away) give ARRAY<BIGINT>, all text ARRAY<STRING>, only nulls or none ARRAY<VOID>; any
    other element type, or a mix, gives something else.
    """
    kind = variant_kind(data)
    wanted = F.when(type_name == "score", F.lit("ARRAY<BIGINT>")).otherwise(F.lit("ARRAY<STRING>"))
    return (kind == wanted) | (kind == "ARRAY<VOID>")


def text_list(data: Column) -> Column:
    return F.call_function("try_variant_get", data, F.lit("$"), F.lit("array<string>"))


def int_list(data: Column) -> Column:
    return F.call_function("try_variant_get", data, F.lit("$"), F.lit("array<bigint>"))


def encode_envelope(type_name: str, batch_id: Column, data: Column) -> Column:
    """UTF-8 JSON bytes of one envelope; a null list is written as `"data": null`."""
    body = F.struct(F.lit(type_name).alias("type"), batch_id.cast("bigint").alias("batch_id"),
                    data.alias("data"))
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")


def encode_key(type_name: str) -> Column:
    return F.encode(F.lit(type_name), "UTF-8")


def envelope_message(type_text: Column, data_text: Column) -> Column:
    """`Type: <type>, Data: <data>`; null when either part is null (concat propagates null)."""
    return F.concat(F.lit("Type: "), type_text, F.lit(", Data: "), data_text)
