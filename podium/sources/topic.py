"""Bounded reads of a topic: from a consumer group's saved positions to the end present at
the start of the run, then save where the run stopped.

Positions are stored as small versioned Parquet folders in a shared location, one row per
topic partition, so the next run (from any host) continues after the last message read.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.tables import read_if_present

POSITIONS = "partition int, next_offset bigint"


class BoundedTopicRead:
    """One bounded run. `frame` holds partition, offset, key and value of every message from
    the saved positions (or the earliest) up to the end present when the run started.
    Call `commit()` once the frame has been processed to save the new positions."""

    def __init__(self, spark: SparkSession, topic: DataFrame, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.run = (self._latest_run() or 0) + 1
        saved = self._saved()
        # One row per topic partition: the end of each partition as the run starts.
        ends = topic.groupBy("partition").agg(F.max("offset").alias("end_offset")).collect()
        self.ends = {r["partition"]: r["end_offset"] for r in ends}
        # One literal range for each topic partition, which the file scan can use to skip data.
        unread = F.lit(False)
        for p, end in self.ends.items():
            unread |= ((F.col("partition") == p)
                       & F.col("offset").between(saved.get(p, -1), end))
        self.frame = topic.where(unread).select("partition", "offset", "key", "value")
        self.next_positions = {p: e + 1 for p, e in self.ends.items()}
        for p, nxt in saved.items():
            self.next_positions.setdefault(p, nxt)

    def _runs(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{POSITIONS}, run int", f"{self.state_dir}/positions")

    def _latest_run(self) -> int | None:
        runs = self._runs()
        if runs is None:
            return None
        return runs.agg(F.max("run")).collect()[0][0]

    def _saved(self) -> dict[int, int]:
        runs = self._runs()
        if runs is None:
            return {}
        latest = runs.where(F.col("run") == self.run - 1).collect()
        return {r["partition"]: r["next_offset"] for r in latest}

    def commit(self) -> None:
        rows = [(p, o) for p, o in sorted(self.next_positions.items())]
        (self.spark.createDataFrame(rows, POSITIONS).coalesce(1).write
         .parquet(f"{self.state_dir}/positions/run={self.run}"))

    def kafka_starting_offsets(self, topic_name: str) -> str:
        """The saved positions as a Kafka `startingOffsets` JSON value."""
        return json.dumps({topic_name: {str(p): o for p, o in self.next_positions.items()}})


def read_kafka_bounded(spark: SparkSession, topic_name: str, options: dict[str, str],
                       starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka batch read from the given offsets to the latest present at planning time."""
    reader = (spark.read.format("kafka").option("subscribe", topic_name)
              .option("startingOffsets", starting_offsets).option("endingOffsets", "latest"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
