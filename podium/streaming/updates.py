"""What a stream knows about each key, appended to Parquet as it changes and reduced on reading.

Spark's state store holds the latest row of every key; a micro-batch appends the keys that it
touched. Rows carry the value that orders them, so a replayed or partly written micro-batch adds
copies that change nothing, and readers on any host need only the folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.sources.tables import read_if_present


class UpdateLog:
    """Rows of (key, values); of a key's rows the one with the greatest `order` counts, or with
    the least if `first`."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str], order: str,
                 first: bool = False):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema)
        self.key, self.order, self.first = list(key), order, first

    def append(self, rows: DataFrame) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """The current row of every key."""
        rows = read_if_present(self.spark, self.schema, self.path)
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return self.reduce(rows)

    def reduce(self, rows: DataFrame) -> DataFrame:
        """One row for each key of `rows`, combined partially before the shuffle."""
        values = [c for c in self.schema.fieldNames() if c not in self.key]
        pick = F.min_by if self.first else F.max_by
        return rows.groupBy(*self.key).agg(
            pick(F.struct(*values), F.col(self.order)).alias("row")).select(
            *self.key, *(F.col(f"row.{c}").alias(c) for c in values))


def latest(stream: DataFrame, log: UpdateLog) -> DataFrame:
    """Streaming state of the log's keys: in each micro-batch, those whose current row came with
    it. A row that changes nothing, such as a late or repeated one, is not among them."""
    now = F.current_timestamp()  # one instant for the whole micro-batch, the same if it is replayed
    values = [c for c in log.schema.fieldNames() if c not in log.key]
    pick = F.min_by if log.first else F.max_by
    held = stream.withColumn("arrived", now).groupBy(*log.key).agg(
        pick(F.struct(*values, "arrived"), F.col(log.order)).alias("row"))
    return held.where(F.col("row.arrived") == now).select(
        *log.key, *(F.col(f"row.{c}").alias(c) for c in values))


def follow(changed: DataFrame, log: UpdateLog,
           publish: Callable[[DataFrame, int], None] | None = None):
    """Writer of a streaming aggregate: each micro-batch's changed rows go to the log, then
    `publish` may bring results up to date before the micro-batch counts as done."""
    def write(rows: DataFrame, epoch: int) -> None:
        rows = rows.withColumn("epoch", F.lit(epoch).cast("bigint")).persist()
        try:
            log.append(rows)
            if publish is not None:
                publish(rows, epoch)
        finally:
            rows.unpersist()

    return changed.writeStream.outputMode("update").foreachBatch(write)
