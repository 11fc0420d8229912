"""Schemas of the five score tables and a schema-checked Parquet reader."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Row records of the score feed, in feed order `seq` (rows sharing a seq are copies).
SCORE_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("nationality", T.StringType()),
])

# The columns a Kafka source exposes; the topic stored as files keeps the same shape.
SCORE_TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Three parallel lists per batch, aligned by position.
COLUMN_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("scores", T.ArrayType(T.LongType())),
    T.StructField("nationalities", T.ArrayType(T.StringType())),
])

# One row of the player table; also the shape of a change event's row images.
PLAYER_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("score", T.IntegerType()),
])
PLAYERS = PLAYER_ROW

# Change log of the player table: log position, commit time, kind and whole row images.
PLAYER_CHANGES = T.StructType([
    T.StructField("lsn", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("before", PLAYER_ROW),
    T.StructField("after", PLAYER_ROW),
])

SCHEMAS = {
    "score_records": SCORE_RECORDS,
    "score_topic": SCORE_TOPIC,
    "column_batches": COLUMN_BATCHES,
    "players": PLAYERS,
    "player_changes": PLAYER_CHANGES,
}


def table_path(folder: str, name: str) -> str:
    """Location of table `name` inside an input folder (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table with its declared schema (column pruning and filters reach the scan)."""
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_if_present(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame | None:
    """Parquet rows below `path`, or None when nothing was ever written there. Every other
    failure is raised, since taking it for an empty table would lose what is stored."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
