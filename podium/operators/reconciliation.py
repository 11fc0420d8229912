"""Where two sources of athletes disagree, name by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _by_name(rows: DataFrame, order: str, side: str) -> DataFrame:
    """Each name's first row in `order`; null names are left out. Combined before the shuffle."""
    first = F.min_by(F.struct("nationality", F.col("score").cast("bigint").alias("score")), order)
    return rows.where("name is not null").groupBy("name").agg(first.alias(side))


def reconcile(feed: DataFrame, table: DataFrame, feed_order: str = "seq",
              table_order: str = "id") -> DataFrame:
    """One row per name that only one side has (`feed_only`, `table_only`) or whose nationality or
    score differ (`differs`), with both sides' values. Two nulls are equal."""
    both = _by_name(feed, feed_order, "feed").join(_by_name(table, table_order, "table"), "name",
                                                   "full_outer")
    status = (F.when(F.col("table").isNull(), "feed_only").when(F.col("feed").isNull(), "table_only")
              .when(~F.col("feed").eqNullSafe(F.col("table")), "differs"))
    return both.withColumn("status", status).where("status is not null").select(
        "name", "status",
        F.col("feed.nationality").alias("feed_nationality"), F.col("feed.score").alias("feed_score"),
        F.col("table.nationality").alias("table_nationality"),
        F.col("table.score").alias("table_score"))
