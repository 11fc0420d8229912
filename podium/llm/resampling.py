"""Importance resampling: draw the documents that look most like a target text collection.

Runs of up to `longest` words are hashed into buckets. A bucket's gain is the log of how much more
common it is in the target than in the corpus; a document's weight is the sum of its features'
gains. Adding Gumbel noise, fixed by the document's id, to each weight and taking the highest
scores draws documents without replacement with odds in proportion to their importance.

Inside a task each batch's features are interned in one open-addressed table, whose slots hold the
feature's bucket and count; the slots of a document's occurrences then gather its gains. Between
tasks only bucket counts are added up. Long texts are read in pieces of bounded size.

Words are runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z
lower-cased. Defined results: null and empty texts have no words and weight 0; documents with too
few words are never drawn; repeated rows are drawn separately; an empty target or table is no error;
rows without an id share one noise value.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.bytesets import LOWER, Block, blocks
from podium.llm.interning import Strings, intern
from podium.llm.tables import nested, read, stored, unnested
from podium.operators.ranking import numbered

PIECE_BYTES = 1 << 20
BUCKETS = 10_000
SCALE = 1000

#: Bytes of words after lower-casing: 0-9, a-z and everything beyond ASCII.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _pieces(block: Block) -> Iterator[Block]:
    """The block itself, or a long text in pieces that end between words."""
    if block.rows > 1 or len(block.data) <= 2 * PIECE_BYTES:
        yield block
        return
    start, size = 0, len(block.data)
    while start < size:
        end = min(start + PIECE_BYTES, size)
        while end < size and IS_WORD[LOWER[block.data[end]]]:
            ahead = ~IS_WORD[LOWER[block.data[end:end + PIECE_BYTES]]]
            end += int(ahead.argmax()) if ahead.any() else len(ahead)
        yield Block(block.first_row, block.data[start:end], np.array([0, end - start]))
        start = end


def _features(column: pa.Array, buckets: int,
              longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per piece: the table's buckets and counts by slot, then each occurrence's slot and row.
    A run of words that goes on into the next piece of a long text is counted there."""
    for block in blocks(column, PIECE_BYTES):
        carried = np.zeros(0, np.uint8)  # the last words of the text's previous piece
        for piece in _pieces(block):
            held = int(np.count_nonzero(carried == 0x20))
            data = np.insert(LOWER[piece.data], piece.offsets[1:], 0x20)
            data = np.concatenate([carried, data])
            offsets = piece.offsets + np.arange(len(piece.offsets)) + len(carried)
            offsets[0] = 0
            inside = IS_WORD[data]
            begins, kept = inside.copy(), inside.copy()
            begins[1:] &= ~inside[:-1]
            kept[1:] |= inside[:-1]
            rows = np.searchsorted(offsets, np.flatnonzero(begins), side="right") - 1
            line = np.where(inside, data, 0x20).astype(np.uint8)[kept]  # one space after each word
            ends = np.flatnonzero(line == 0x20)
            starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)].astype(np.int64)
            runs = [[], [], []]
            for size in range(1, longest + 1):
                first = np.arange(max(0, held + 1 - size), len(ends) - size + 1)
                first = first[rows[first] == rows[first + size - 1]]
                for part, found in zip(runs, (starts[first], ends[first + size - 1], rows[first])):
                    part.append(found)
            strings = Strings(line, np.concatenate(runs[0]), np.concatenate(runs[1]))
            slots, owners = intern(strings)
            bucket = np.zeros(len(owners), np.int64)
            for slot in np.flatnonzero(owners >= 0):
                bucket[slot] = zlib.crc32(strings[owners[slot]]) % buckets
            yield (bucket, np.bincount(slots, minlength=len(owners)), slots,
                   np.concatenate(runs[2]) + block.first_row)
            tail = starts[max(0, len(starts) - longest + 1):]
            carried = line[tail[0]:] if len(tail) else np.zeros(0, np.uint8)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """Features of all texts by bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for bucket, count, _, _ in _features(batch.column(0), buckets, longest):
                total += np.bincount(bucket, weights=count, minlength=buckets).astype(np.int64)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in (texts.select("text").mapInArrow(counted, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the log of its share of the target over its share of the corpus, each bucket
    counted once more than seen, in whole thousandths."""
    own, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log((t + 1) * own / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        features, weights = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        words = features if longest == 1 else np.zeros(len(texts), np.int64)
        for bucket, _, slots, rows in _features(texts, len(shared.value), longest):
            np.add.at(features, rows, 1)
            np.add.at(weights, rows, shared.value[bucket][slots])
        if longest > 1:
            for _, _, _, rows in _features(texts, len(shared.value), 1):
                np.add.at(words, rows, 1)
        return pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(weights)],
                                          ["n_words", "n_features", "weight"])

    done = nested(docs).select("doc", weigh("doc.text").alias("found"))
    return unnested(done, docs, n_words=F.col("found.n_words"),
                    n_features=F.col("found.n_features"), weight=F.col("found.weight"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
              buckets: int = BUCKETS, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Per document its `n_features`, `weight` and `score`, and its `rank` among those drawn:
    `percent` of the documents with enough words. Undrawn documents have no rank."""
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.left(drawn, F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-SCALE * F.log(-F.log(share)))
    scored = stored(weighted(docs.select("doc_id", "text"), gain, longest).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible")), "importance")
    wanted = scored.where("eligible").count() * percent // 100
    placed = numbered(scored, F.desc("eligible"), F.desc("score"), F.asc("doc_id"))
    return placed.select("doc_id", "n_features", "weight", "score", F.when(
        F.col("eligible") & (F.col("place") <= wanted), F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of `documents` drawn for their likeness to the `benchmark` texts, by words."""
    return resampled(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
