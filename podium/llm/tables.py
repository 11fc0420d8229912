"""Reading corpus tables and cutting lineage through the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import fresh_dir


#: A million 8-byte ids take some 20 MB as a hash table.
BROADCAST_IDS = 1 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows written once below the shared folder and read back, so that later steps neither
    recompute them nor lose them with an executor."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose `doc_id` is not in `gone`; rows without an id stay. Up to BROADCAST_IDS
    ids go to every task, so that the texts are filtered where they are read; more are joined."""
    gone = stored(gone.select("doc_id").where("doc_id is not null").distinct(), "dropped-ids")
    ids = F.broadcast(gone) if gone.count() <= BROADCAST_IDS else gone
    return docs.join(ids, "doc_id", "left_anti").select(*(docs[f"`{c}`"] for c in docs.columns))


def attached(docs: DataFrame, found: DataFrame) -> DataFrame:
    """`docs` nested in `doc`, with the other columns of `found`, which has one row for a `doc_id` at
    most. Up to BROADCAST_IDS of its ids go to every task: then only documents with such a row are
    shuffled to meet it, and the others stay where they are read."""
    found = stored(found.withColumnRenamed("doc_id", "found_id"), "found")
    whole, ids = nested(docs), found.select("found_id")
    doc_id = F.col("doc.doc_id") == F.col("found_id")
    if ids.count() > BROADCAST_IDS:
        return whole.join(found, doc_id, "left").drop("found_id")
    others = whole.join(F.broadcast(ids), doc_id, "left_anti")
    return (whole.join(F.broadcast(ids), doc_id, "left_semi").join(found, doc_id).drop("found_id")
            .unionByName(others, allowMissingColumns=True))


def sha256_of_text(column: str) -> Column:
    """Lowercase hex SHA-256 of the text's UTF-8 bytes; null counts as empty."""
    return F.sha2(F.encode(F.coalesce(F.col(column), F.lit("")), "UTF-8"), 256)


def nested(docs: DataFrame) -> DataFrame:
    """All columns in one struct `doc`, so that columns joined to them cannot clash."""
    return docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"))


def unnested(frame: DataFrame, docs: DataFrame, **results: Column) -> DataFrame:
    """The columns of `docs` again, in their order; a result replaces the column of its name."""
    own = [results.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]
    return frame.select(*own, *(v.alias(k) for k, v in results.items() if k not in docs.columns))


def remainder(divisor: int) -> Column:
    """crc32 of the document id's decimal text modulo `divisor`, for fixed held-out folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor
