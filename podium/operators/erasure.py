"""Carry deletions in the player table through to stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators import changes as ch


def erased_names(players: DataFrame, changes: DataFrame, snapshot_at: str) -> DataFrame:
    """Names of deleted players that no current player has."""
    deleted = changes.where("op = 'd'").select("before.name").where("name is not null").distinct()
    return deleted.join(ch.current_state(players, changes, snapshot_at), "name", "left_anti")


def cleaned_batches(batches: DataFrame, erased: DataFrame) -> DataFrame:
    """Column batches without the positions whose name is erased; null lists stay null. Only the
    erased positions are shuffled with the batches."""
    gone = (batches.select("batch_id", F.posexplode("names").alias("at", "name"))
            .join(erased, "name").groupBy("batch_id").agg(F.collect_set("at").alias("gone")))
    return batches.join(gone, "batch_id", "left").select("batch_id", *(
        F.when(F.col("gone").isNull(), F.col(c)).otherwise(
            F.filter(c, lambda _, at: ~F.array_contains("gone", at))).alias(c)
        for c in ("names", "scores", "nationalities")))


def cleaned_records(records: DataFrame, erased: DataFrame) -> DataFrame:
    """Score records without those of an erased name."""
    return records.join(erased, "name", "left_anti").select(*records.columns)
