"""Whole results of a stream, written anew and switched over when complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.sources.tables import read_if_present


def _attempt(version: int) -> str:
    return f"v={version}-{uuid.uuid4().hex[:12]}"


class VersionedResult:
    """Whole small results (one row per group, a top-k list) written anew per micro-batch.

    Each batch writes `<root>/<name>/v=<batch id>-<attempt>` and then a commit row naming
    it; readers take the latest committed version, so a half-written one is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, name: str, df: DataFrame, version: int) -> str:
        path = f"{self.root}/{name}/{_attempt(version)}"
        df.write.parquet(path)
        return path

    def commit(self, version: int, paths: dict[str, str]) -> None:
        rows = [(version, name, path) for name, path in paths.items()]
        (self.spark.createDataFrame(rows, "version bigint, name string, path string")
         .coalesce(1).write.parquet(f"{self.root}/commits/{_attempt(version)}"))

    def read(self, name: str, schema: T.StructType | str) -> DataFrame:
        path = self.latest(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def latest(self, name: str) -> str | None:
        """Folder of the latest committed version, None when there is none."""
        commits = read_if_present(self.spark, "version bigint, name string, path string",
                                  f"{self.root}/commits")
        if commits is None:
            return None
        return (commits.where(F.col("name") == name)
                .agg(F.max_by("path", F.struct("version", "path")).alias("path")).first()["path"])

    def once(self, name: str, rows: DataFrame) -> DataFrame:
        """`rows`, written by the first run that finishes writing them; later runs read those."""
        if self.latest(name) is None:
            self.commit(0, {name: self.write(name, rows, 0)})
        return self.read(name, rows.schema)
