"""Quality scores from supervised subword embeddings.

Words, pairs of neighbouring words and stretches of characters are hashed into buckets, each with a
learned vector. A document is the average of its features' vectors, and a softmax layer on top
gives the classes' probabilities. Vectors and layer are trained by stochastic gradient descent. Both
are linear up to the softmax, so after training each bucket is worth one number, and scoring a text
is an average of table entries.

Training reads at most about `sample` labelled documents, chosen by a hash of their id; scoring
reads every whole text. Case and punctuation count, for they tell prose from junk.

Defined results: null text counts as empty; a text without features gets the score of the training
labels' mean; without any labels every score is 0.5; rows with a null label teach nothing; an empty
table gives an empty table; all other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.bytesets import Block, SubstringHash, blocks, mix, sum_by_row
from podium.llm.tables import nested, read, remainder, unnested

BUCKET_BITS = 18
STRETCHES = (3, 5)
SAMPLE = 4000


def features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, document) arrays: words, neighbouring words, then character stretches."""
    digest, shift = SubstringHash(block.data), np.uint64(64 - BUCKET_BITS)
    starts, ends, rows = block.words()
    words = digest(starts, ends)
    yield words >> shift, rows
    pair = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    pair[words[:-1] == words[1:]] = 0  # a repeated word is one feature, whichever word it is
    same = rows[:-1] == rows[1:]
    yield pair[same] >> shift, rows[:-1][same]
    for size in STRETCHES:
        at = np.arange(max(0, len(block.data) - size + 1))
        rows = block.row_of(at)
        inside = at + size <= block.offsets[rows + 1]
        yield digest(at, at + size)[inside] >> shift, rows[inside]


def _counted(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each document's distinct buckets with their share of its features."""
    parts = list(features(block))
    key = np.concatenate([(rows.astype(np.uint64) << np.uint64(32)) | bucket
                          for bucket, rows in parts])
    keys, counts = np.unique(key, return_counts=True)
    edges = np.searchsorted(keys, np.arange(block.rows + 1, dtype=np.uint64) << np.uint64(32))
    for a, b in zip(edges, edges[1:]):
        yield ((keys[a:b] & np.uint64(0xFFFFFFFF)).astype(np.int32),
               (counts[a:b] / max(1, counts[a:b].sum())).astype(np.float32))


def fit(buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, size: int = 8,
        epochs: int = 12, rate: float = 1.0, seed: int = 7) -> tuple[np.ndarray, float]:
    """Each bucket's worth in log odds of label 1 against 0, and the constant term."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.3, (1 << BUCKET_BITS, size)).astype(np.float32)
    layer, bias = rng.normal(0, 0.3, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for k in rng.permutation(len(labels)):
            own, share = buckets[k], shares[k]
            mean = share @ vectors[own]
            odds = np.exp((z := mean @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[labels[k]] -= 1
            # a mean over thousands of features moves little, hence the larger step for vectors
            vectors[own] -= (20 * step * share)[:, None] * (layer @ error)[None, :]
            layer -= step * np.outer(mean, error)
            bias -= np.float32(0.1) * step * error
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def train(labelled: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Model from (doc_id, text, label 0 or 1)."""
    known = labelled.where("label in (0, 1)").select("doc_id", "text", F.col("label").cast("int"))
    total = known.count()
    some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
                       < (1 << 20) * min(1.0, sample / max(1, total)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(a.tobytes(), b.tobytes()) for block in blocks(batch.column(0))
                     for a, b in _counted(block)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([a for a, _ in found], pa.binary()),
                 pa.array([b for _, b in found], pa.binary())], ["label", "buckets", "shares"])

    rows = some.select("text", "label").mapInArrow(
        counted, "label int, buckets binary, shares binary").toArrow()
    if not len(rows):
        return np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    return fit([np.frombuffer(x, np.int32) for x in rows["buckets"].to_pylist()],
               [np.frombuffer(x, np.float32) for x in rows["shares"].to_pylist()],
               rows["label"].to_numpy())


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Add `score`, the probability of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        worth, constant = shared.value
        out = np.zeros(len(texts))
        for block in blocks(texts):
            total, count = np.zeros(block.rows), np.zeros(block.rows)
            for bucket, rows in features(block):
                total += sum_by_row(worth[bucket], rows, block.rows)
                count += np.bincount(rows, minlength=block.rows)
            out[block.first_row:][:block.rows] = total / np.maximum(count, 1) + constant
        return pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))))

    done = nested(docs).select("doc", scored("doc.text").alias("found"))
    return unnested(done, docs, score=F.col("found"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels, by document id, is held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(remainder(3) != 1)
    model = train(docs.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    return score(docs, model).select(
        "doc_id", (remainder(3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
