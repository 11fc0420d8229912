"""Reading the player table snapshot from a database or from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.tables import PLAYERS


def read_players_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                      lower_id: int, upper_id: int, partitions: int) -> DataFrame:
    """Read the table in `partitions` parallel id ranges; connection settings come from the
    caller (never stored here). Record the log position before reading: changes after it are
    replayed on top, and whole row images make any overlap harmless."""
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=partitions, properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PLAYERS.fields])
