"""Health of a topic. Per partition: volume, offset gaps, retried copies and late messages. Per
batch: list elements that reach no record.

A message is late when its producer timestamp lies before that of some earlier offset in
its partition. Finding that needs the running maximum timestamp in offset order. A topic
partition can hold a large share of all messages, so offsets are cut into ranges of
`offset_span`: the running maximum is taken inside each (partition, range), and the maximum
of all earlier ranges comes from a table of one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators import envelopes


def late_messages(topic: DataFrame, offset_span: int = 1 << 16) -> DataFrame:
    """partition, offset, timestamp, late (timestamp before that of an earlier offset)."""
    msgs = topic.select("partition", "offset", "timestamp").withColumn(
        "span", F.floor(F.col("offset") / F.lit(offset_span)).cast("bigint"))
    inside = Window.partitionBy("partition", "span").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    within = msgs.withColumn("before_in_span", F.max("timestamp").over(inside))
    spans = msgs.groupBy("partition", "span").agg(F.max("timestamp").alias("span_max"))
    earlier = Window.partitionBy("partition").orderBy("span").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = spans.select("partition", "span", F.max("span_max").over(earlier).alias("before_span"))
    joined = within.join(prior, ["partition", "span"])
    latest_before = F.greatest("before_in_span", "before_span")
    return joined.select("partition", "offset", "timestamp",
                         F.coalesce(F.col("timestamp") < latest_before, F.lit(False)).alias("late"))


def partition_report(topic: DataFrame, offset_span: int = 1 << 16) -> DataFrame:
    """One row per topic partition: messages, tombstones, first_offset, last_offset,
    missing_offsets (gaps in the offset range), retried (messages repeating the key and value
    of an earlier offset) and late."""
    copies = (topic.where(F.col("value").isNotNull())
              .groupBy("partition", F.md5("key"), F.md5("value")).agg(F.count("*").alias("n"))
              .groupBy("partition").agg(F.sum(F.col("n") - 1).alias("retried")))
    volume = topic.groupBy("partition").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    late = late_messages(topic, offset_span).groupBy("partition").agg(
        F.count_if("late").alias("late"))
    return (volume.join(copies, "partition", "left").join(late, "partition", "left")
            .select("partition", "messages", "tombstones", "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))
                    .alias("missing_offsets"),
                    F.coalesce(F.col("retried"), F.lit(0)).cast("bigint").alias("retried"),
                    F.coalesce(F.col("late"), F.lit(0)).cast("bigint").alias("late")))


def loss_by_batch(valid: DataFrame) -> DataFrame:
    """Batches whose latest valid lists are missing or differ in length: the lengths `names`,
    `scores` and `nationalities`, the `records` they give and the elements `lost`. Only the
    lists' lengths are shuffled."""
    typed = envelopes.typed(valid)
    latest = F.struct("offset", "partition")

    def length(type_name: str, column: str) -> Column:
        return F.max_by(F.size(column), F.when(F.col("type") == type_name, latest))

    lengths = [F.col(c) for c in ("names", "scores", "nationalities")]
    sizes = typed.groupBy("batch_id").agg(
        length("name", "text_data").alias("names"), length("score", "int_data").alias("scores"),
        length("nationality", "text_data").alias("nationalities"))
    missing = lengths[0].isNull() | lengths[1].isNull() | lengths[2].isNull()
    total = sum((F.coalesce(c, F.lit(0)).cast("long") for c in lengths), F.lit(0).cast("long"))
    return (sizes.where(missing | (lengths[0] != lengths[1]) | (lengths[1] != lengths[2]))
            .where(F.coalesce(*lengths).isNotNull())
            .withColumn("records", F.when(missing, 0).otherwise(F.least(*lengths)))
            .select("batch_id", *lengths, "records", (total - 3 * F.col("records")).alias("lost")))
