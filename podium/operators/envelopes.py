"""Column envelopes: decode, validate, route, assemble, zip by position, and publish.

A topic carries one message per column of a batch: `{"type", "batch_id", "data": [...]}`.
Messages are decoded once into a VARIANT; routing keeps the three record types; assembly
pivots each batch's latest message per type into three lists (one aggregate on batch_id,
partially combined before the shuffle); the positional join explodes the lists into records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions import envelopes as env
from podium.operators.ranking import numbered

TYPES = env.ENVELOPE_TYPES


def _fields_once(parsed: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """Derive `fields` from the parsed VARIANT `_v` in one generator step.

    Filters on the derived columns stay above the generator, so the optimizer cannot push
    them below the parse and repeat it: each value is parsed exactly once.
    """
    return parsed.select(*keep, F.inline(F.array(F.struct(*fields))))


def decode(topic: DataFrame, fail_on_malformed: bool = False) -> DataFrame:
    """Decode every message: partition, offset, value, is_object, type, batch_id, data.

    `data` stays a VARIANT. With `fail_on_malformed`, any non-null value that is not a UTF-8
    JSON object raises when its `type` is read, failing the whole query.
    """
    parsed = topic.select("partition", "offset", "value", env.parse_value(F.col("value")).alias("_v"))
    obj = env.is_object(F.col("_v"))
    type_text = env.envelope_type(F.col("_v"))
    if fail_on_malformed:
        # Both columns every consumer reads raise on a malformed message, so no filter
        # order can skip the check.
        bad = F.col("value").isNotNull() & ~obj
        error = F.raise_error(F.concat(
            F.lit("malformed message at partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string")))
        type_text = F.when(bad, error).otherwise(type_text)
        obj = F.when(bad, error.cast("boolean")).otherwise(obj)
    return _fields_once(parsed, ["partition", "offset", "value"], [
        obj.alias("is_object"), type_text.alias("type"),
        F.when(obj, env.envelope_batch_id(F.col("_v"))).alias("batch_id"),
        env.member(F.col("_v"), "data").alias("data")])


def decode_text(decoded: DataFrame) -> DataFrame:
    """partition, offset, type, data as compact JSON text; tombstones skipped."""
    return decoded.where(F.col("value").isNotNull()).select(
        "partition", "offset", "type", env.compact_json(F.col("data")).alias("data"))


def messages(decoded: DataFrame) -> DataFrame:
    """`Type: <type>, Data: <data>` for every JSON-object message, all types included."""
    return decoded.where(F.col("is_object")).select(
        "partition", "offset",
        env.envelope_message(F.col("type"), env.compact_json(F.col("data"))).alias("message"))


def route(decoded: DataFrame) -> DataFrame:
    """Messages whose type is exactly `name`, `score` or `nationality`, others dropped."""
    return decoded.where(F.col("is_object") & F.col("type").isin(*TYPES))


def routed_text(routed: DataFrame) -> DataFrame:
    return routed.select("partition", "offset", "type", "batch_id",
                         env.compact_json(F.col("data")).alias("data"))


def typed(routed: DataFrame, *others: str) -> DataFrame:
    """Routed messages with the data as a typed list: text_data or int_data."""
    return routed.select(
        "partition", "offset", "type", "batch_id", *others,
        F.when(F.col("type") != "score", env.text_list(F.col("data"))).alias("text_data"),
        F.when(F.col("type") == "score", env.int_list(F.col("data"))).alias("int_data"))


def assemble(typed_messages: DataFrame) -> DataFrame:
    """One row per batch: names, scores, nationalities from each type's latest message.

    The latest message (highest offset) wins even when it has no data, leaving that list
    null. max_by combines partially, so a batch with many retries is reduced map-side.
    """
    latest = F.struct("offset", "partition")

    def pick(type_name: str, column: str) -> Column:
        return F.max_by(F.col(column), F.when(F.col("type") == type_name, latest))

    return typed_messages.groupBy("batch_id").agg(
        pick("name", "text_data").alias("names"),
        pick("score", "int_data").alias("scores"),
        pick("nationality", "text_data").alias("nationalities"))


def complete(batches: DataFrame) -> DataFrame:
    """Batches whose three lists are all present and non-empty."""
    lists = ("names", "scores", "nationalities")
    cond = F.lit(True)
    for c in lists:
        cond = cond & F.col(c).isNotNull() & (F.size(c) > 0)
    return batches.where(cond)


def positional_join(batches: DataFrame) -> DataFrame:
    """Zip each batch's lists by position, stopping at the shortest; nulls kept.

    Output: batch_id, pos, name, score, nationality. A batch with a null list gives nothing.
    """
    present = batches.where(F.col("names").isNotNull() & F.col("scores").isNotNull()
                            & F.col("nationalities").isNotNull())
    shortest = F.least(F.size("names"), F.size("scores"), F.size("nationalities"))
    zipped = F.slice(F.arrays_zip("names", "scores", "nationalities"), 1, shortest)
    return (present.select("batch_id", F.posexplode(zipped).alias("pos", "r"))
            .select("batch_id", "pos", F.col("r.names").alias("name"),
                    F.col("r.scores").alias("score"), F.col("r.nationalities").alias("nationality")))


def with_record_order(records: DataFrame) -> DataFrame:
    """Add `record_order`, one number ordered like (batch_id, pos).

    pos is a list index (0 to 2^31 - 1), so batch_id * 2^31 + pos orders exactly like the
    pair for every BIGINT batch_id; DECIMAL(38,0) holds it without overflow. A single
    numeric order key keeps group minima in hash aggregates instead of sort-based ones.
    """
    order = (F.col("batch_id").cast("decimal(38,0)") * F.lit(2 ** 31).cast("decimal(38,0)")
             + F.col("pos").cast("decimal(38,0)")).cast("decimal(38,0)")
    return records.withColumn("record_order", order)


def records_from_topic(topic: DataFrame, fail_on_malformed: bool = False) -> DataFrame:
    """Topic to records: decode, route, assemble, keep complete batches, zip by position."""
    decoded = decode(topic, fail_on_malformed)
    return positional_join(complete(assemble(typed(route(decoded)))))


# --- validation -----------------------------------------------------------------------

def reasons(decoded: DataFrame, check_elements: bool = True) -> DataFrame:
    """Decoded messages with `reason`: the first fault, or null for a valid message.

    Faults in order: malformed (empty, not UTF-8, not a JSON object), no_type (type absent or
    not text), unknown_type, no_data (data absent or not an array), and, with
    `check_elements`, bad_element (an element of the wrong JSON type). Tombstones are valid.
    """
    data = F.col("data")
    type_var = F.col("_type_kind")
    reason = (F.when(F.col("value").isNull(), F.lit(None))
              .when(~F.col("is_object"), F.lit("malformed"))
              .when(type_var.isNull() | (type_var != "STRING"), F.lit("no_type"))
              .when(~F.col("type").isin(*TYPES), F.lit("unknown_type"))
              .when(~env.is_array(data), F.lit("no_data")))
    if check_elements:
        reason = reason.when(~env.elements_fit(data, F.col("type")), F.lit("bad_element"))
    return decoded.withColumn("reason", reason.otherwise(F.lit(None)))


def decode_checked(topic: DataFrame,
                   keep: Sequence[str] = ("partition", "offset", "value")) -> DataFrame:
    """decode() plus the JSON kind of the type member, needed by `reasons`; `keep` names the
    topic's own columns to keep."""
    parsed = topic.select(*keep, env.parse_value(F.col("value")).alias("_v"))
    obj = env.is_object(F.col("_v"))
    return _fields_once(parsed, list(keep), [
        obj.alias("is_object"), env.envelope_type(F.col("_v")).alias("type"),
        F.when(obj, env.variant_kind(env.member(F.col("_v"), "type"))).alias("_type_kind"),
        F.when(obj, env.envelope_batch_id(F.col("_v"))).alias("batch_id"),
        env.member(F.col("_v"), "data").alias("data")])


def quarantine(topic: DataFrame, check_elements: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split a topic into (valid routed messages, rejected rows of partition, offset, reason)."""
    checked = reasons(decode_checked(topic), check_elements)
    rejected = checked.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")
    valid = checked.where(F.col("reason").isNull() & F.col("value").isNotNull()).drop("reason",
                                                                                      "_type_kind")
    return valid, rejected


def checked(topic: DataFrame) -> DataFrame:
    """The topic's messages, all their columns unchanged, with `reason`."""
    return reasons(decode_checked(topic, topic.columns)).select(*topic.columns, "reason")


def checked_lists(topic: DataFrame) -> DataFrame:
    """Typed lists of all column messages, with the `reason` of those that a leaderboard can't use:
    malformed, typeless or dataless ones. If they are left out, an earlier valid message wins its
    batch and type. Other types and tombstones are no columns and give no row."""
    decoded = reasons(decode_checked(topic), check_elements=False)
    unusable = F.coalesce(F.col("reason").isin("malformed", "no_type", "no_data"), F.lit(False))
    return typed(decoded.where(unusable | F.col("type").isin(*TYPES)), "reason")


# --- encoding ---------------------------------------------------------------------------

def encode_batches(batches: DataFrame) -> DataFrame:
    """Three keyed messages per batch: batch_id, type, key (type in UTF-8), value (JSON)."""
    msgs = F.array(*[
        F.struct(F.lit(t).alias("type"), env.encode_key(t).alias("key"),
                 env.encode_envelope(t, F.col("batch_id"), F.col(env.LIST_COLUMNS[t])).alias("value"))
        for t in TYPES])
    return batches.select("batch_id", F.inline(msgs))


def batch_records(records: DataFrame, width: int = 100) -> DataFrame:
    """Group records into batches of `width` consecutive seq values, lists in seq order.

    A batch holds at most `width` distinct seq values (plus their copies), which bounds the
    size of every collected list.
    """
    # Floor division in integers: exact for every BIGINT seq, negative ones included.
    batch_id = F.expr(f"(seq - pmod(seq, {int(width)})) div {int(width)}")
    rows = records.withColumn("batch_id", batch_id).groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "name", "score", "nationality"))).alias("rows"))
    return rows.select(
        "batch_id",
        F.transform("rows", lambda r: r["name"]).alias("names"),
        F.transform("rows", lambda r: r["score"]).alias("scores"),
        F.transform("rows", lambda r: r["nationality"]).alias("nationalities"))


def as_topic(messages: DataFrame, topic: str, start: int = 0, partitions: int = 3) -> DataFrame:
    """Keyed messages as rows of a topic kept in files, with a Kafka source's columns. Equal keys
    share a partition; offsets rise from `start` with the batches."""
    return numbered(messages, "batch_id", "type").select(
        "key", "value", F.lit(topic).alias("topic"),
        F.pmod(F.hash("key"), F.lit(partitions)).alias("partition"),
        (F.col("place") + F.lit(start - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def publish(messages: DataFrame, target: dict[str, str]) -> None:
    """Append messages to a topic: to the Parquet folder `path`, or to Kafka with the options
    given (servers and topic), which places them by key."""
    if "path" in target:
        messages.write.mode("append").parquet(target["path"])
    else:
        messages.select("key", "value").write.format("kafka").options(**target).save()
