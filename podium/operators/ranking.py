"""Places in an order over a whole table, without gathering its rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import fresh_dir

_PART_BITS = 33  # monotonically_increasing_id keeps a row's place within its partition below these


def numbered(frame: DataFrame, *order: Column | str, name: str = "place") -> DataFrame:
    """Add the long column `name`: 1, 2, 3, ... over all rows in `order`.

    Rows are dealt out by ranges of the order and sorted within them; a row's number is its place
    in its range plus the rows of all earlier ranges. Only the ranges' sizes, one row for each
    partition, meet in one task. The sorted rows are written below the shared folder, so both
    readings see the same ranges. Rows that tie in `order` are numbered in any order.
    """
    if name in frame.columns:
        raise ValueError(f"the table already has a column {name}")
    spark, path = frame.sparkSession, fresh_dir(frame.sparkSession, "numbered")
    row = F.struct(*(frame[f"`{c}`"] for c in frame.columns)).alias("row")
    ordered = (frame.repartitionByRange(*order).sortWithinPartitions(*order)
               .select(row, F.monotonically_increasing_id().alias("at")))
    ordered.write.parquet(path)
    rows = (spark.read.schema(ordered.schema).parquet(path)
            .withColumn("part", F.shiftright("at", _PART_BITS)))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("part").count()
              .select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    inside = F.col("at").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    return rows.join(F.broadcast(before), "part").select(
        *(F.col(f"row.`{c}`").alias(c) for c in frame.columns),
        (F.col("before") + inside + 1).alias(name))
