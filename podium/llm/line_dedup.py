"""Drop lines that an earlier document already holds.

Two Bloom filters go over every line first: one for lines seen once, one for lines seen again.
Only lines that the second filter suspects are shuffled; there they are confirmed exactly and the
smallest document id holding each line keeps it. Partial filters of the tasks merge without
losing a repeat, because a line that two tasks saw once has all its bits in both.

A line's key is the line without surrounding ASCII white space, A-Z in lower case. Keys shorter
than `min_chars` code points are never dropped.

Defined results: null text counts as one empty line; rows without a document id neither lose lines
nor make others lose theirs; rows that share an id count as one document; an empty table gives an
empty table; all other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.tables import attached, read, sha256_of_text, stored, unnested

FILTER_BITS = 1 << 26
SEGMENT_BYTES = 1 << 16
SPACE = b" \t\n\v\f\r"


def line_keys(text: bytes) -> list[bytes]:
    """Key of each line of a UTF-8 text. Lower-casing bytes changes A-Z only."""
    return [line.strip(SPACE) for line in text.lower().split(b"\n")]


def _digests(text: bytes | None, min_chars: int) -> set[bytes]:
    """128-bit digests of the document's distinct keys that are long enough to drop."""
    return {xxhash.xxh3_128_digest(k) for k in set(line_keys(text or b""))
            if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars)}


def _places(digests: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each digest, given as pairs of 64-bit numbers."""
    return digests[:, 0] % np.uint64(bits), digests[:, 1] % np.uint64(bits)


def _has(bitmap: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _set(bitmap: np.ndarray, place: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, place >> np.uint64(3),
                     np.left_shift(1, place & np.uint64(7)).astype(np.uint8))


def repeat_filter(docs: DataFrame, min_chars: int, bits: int = FILTER_BITS) -> np.ndarray:
    """Bitmap holding every line key that at least two documents have, and a few others.

    It takes `bits / 8` bytes whatever the corpus size. About 16 bits per distinct line keep false
    suspicions near one percent; a filter that is too small only lets more lines be shuffled.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            found = b"".join(d for t in texts for d in _digests(t.as_py(), min_chars))
            pairs = np.frombuffer(found, np.uint64).reshape(-1, 2)
            _, first, count = np.unique(pairs[:, 0], return_index=True, return_counts=True)
            a, b = _places(pairs[first], bits)
            again = (count > 1) | (_has(once, a) & _has(once, b))
            for place in (a, b):
                _set(twice, place[again])
                _set(once, place)
        yield from _segments(once, twice)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for k, one, two in zip(*(c.to_pylist() for c in batch.columns)):
                one, two = np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)
                if k in merged:
                    before = merged[k]
                    merged[k] = [before[0] | one, before[1] | two | (before[0] & one)]
                else:
                    merged[k] = [one, two]
        if merged:
            yield pa.RecordBatch.from_arrays(
                [pa.array(merged, pa.int32()), pa.array([v[0].tobytes() for v in merged.values()]),
                 pa.array([v[1].tobytes() for v in merged.values()])], ["segment", "once", "twice"])

    schema = "segment int, once binary, twice binary"
    parts = docs.where("doc_id is not null").select("text").mapInArrow(build, schema)
    merged = parts.repartition("segment").mapInArrow(merge, schema)
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in merged.select("segment", "twice").toLocalIterator():
        bitmap[row.segment * SEGMENT_BYTES:][:len(row.twice)] = np.frombuffer(row.twice, np.uint8)
    return bitmap


def _segments(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(once), SEGMENT_BYTES):
        if once[k:k + SEGMENT_BYTES].any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([k // SEGMENT_BYTES], pa.int32()),
                 pa.array([once[k:k + SEGMENT_BYTES].tobytes()]),
                 pa.array([twice[k:k + SEGMENT_BYTES].tobytes()])], ["segment", "once", "twice"])


def repeated_lines(docs: DataFrame, min_chars: int, bits: int = FILTER_BITS) -> DataFrame:
    """(doc_id, line_keys): per document, digests of the lines an earlier document holds."""
    spark = docs.sparkSession
    suspects_of = spark.sparkContext.broadcast(repeat_filter(docs, min_chars, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = suspects_of.value
        for batch in batches:
            ids, keys = [], []
            texts = batch.column(1).cast(pa.binary())
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                own = b"".join(_digests(text.as_py(), min_chars))
                a, b = _places(np.frombuffer(own, np.uint64).reshape(-1, 2), bits)
                for i in np.flatnonzero(_has(bitmap, a) & _has(bitmap, b)):
                    ids.append(doc_id)
                    keys.append(own[16 * i:16 * i + 16])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["line_doc", "line_key"])

    found = stored(docs.where("doc_id is not null")
                   .select(F.col("doc_id").cast("long"), "text")
                   .mapInArrow(suspects, "line_doc long, line_key binary"), "suspected-lines")
    # written first, so that the join shuffles both sides and can split a very common line
    confirmed = stored(found.groupBy("line_key")
                       .agg(F.min("line_doc").alias("first_doc"), F.max("line_doc").alias("last_doc"))
                       .where("first_doc < last_doc").drop("last_doc"), "confirmed-lines")
    return (found.join(confirmed, "line_key").where("line_doc > first_doc")
            .groupBy(F.col("line_doc").alias("doc_id")).agg(F.collect_set("line_key").alias("line_keys")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10,
                        bits: int = FILTER_BITS) -> DataFrame:
    """The documents with repeated lines removed from `text`, and a struct column `line_dedup`
    (n_lines before dropping, n_dropped)."""
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, drops):
            lines = (text or "").split("\n")
            keep = lines
            if drop is not None and len(drop):
                gone = set(map(bytes, drop))
                keep = [x for x, key in zip(lines, line_keys(text.encode()))
                        if xxhash.xxh3_128_digest(key) not in gone]
            rows.append(("\n".join(keep), len(lines), len(lines) - len(keep)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    done = (attached(docs, repeated_lines(docs, min_chars, bits))
            .select("doc", kept("doc.text", "line_keys").alias("lines")))
    return unnested(done, docs, text=F.col("lines.text"), line_dedup=F.struct(
        F.col("lines.n_lines"), F.col("lines.n_dropped")))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and the digest of what stays."""
    docs = drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "line_dedup.n_lines", "line_dedup.n_dropped",
                       sha256_of_text("text").alias("kept_sha256"))
