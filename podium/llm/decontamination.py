"""Find training documents that hold passages of benchmark items, copied, edited or paraphrased.

A passage is aligned with an item word by word (Smith-Waterman: a match counts one, a differing or
missing word takes one off); the score is the best alignment's share of the item's length. Which
passages to align is told by the items' word pairs. An alignment that reaches the least score keeps
a known number of the item's pairs whole, since each pair it breaks costs a point. So some pairs can
be left out, the most frequent ones in the corpus, and the rest, the rare ones, are the seeds: a
passage is aligned with an item only if it has as many of the item's seeds as every good alignment
must. No alignment with the least score is missed, however often a passage was copied.

Words are runs of characters other than ASCII white space, in lower case. Defined results: null
and empty texts hold nothing; items of one word cannot be found, and others only where at least one
of their pairs occurs; repeated items are found each; documents that share an id are scored together
and the best score stands; empty tables give no findings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.bytesets import SubstringHash, blocks, mix
from podium.llm.tables import read, stored, without

GRAM = 2
FILTER_BITS = 1 << 24


def _word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: its first row, the word hashes, and each word's row within the block."""
    for block in blocks(pa.compute.utf8_lower(column)):
        starts, ends, rows = block.words()
        yield block.first_row, SubstringHash(block.data)(starts, ends), rows


def _grams(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n-gram at each word where one fits into the document, and these words."""
    count = max(0, len(words) - GRAM + 1)
    at = np.flatnonzero(rows[:count] == rows[GRAM - 1:])
    hashes = np.zeros(len(at), np.uint64)
    for k in range(GRAM):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + words[at + k])
    return hashes.view(np.int64), at


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """(item, item_id, words, grams): hashes of each item's words, and of its n-grams in order.
    `item` numbers the rows."""
    @F.arrow_udf("struct<words:array<bigint>,grams:array<bigint>>")
    def hashed(texts: pa.Array) -> pa.Array:
        words = [np.zeros(0, np.int64)] * len(texts)
        grams = list(words)
        for first, found, rows in _word_hashes(texts):
            gram, at = _grams(found, rows)
            for k in np.unique(rows):
                words[first + k] = found[rows == k].view(np.int64)
                grams[first + k] = gram[rows[at] == k]
        return pa.StructArray.from_arrays([pa.array(words, pa.list_(pa.int64())),
                                           pa.array(grams, pa.list_(pa.int64()))],
                                          ["words", "grams"])

    found = benchmark.select("item_id", hashed("text").alias("h"))
    return found.select(F.monotonically_increasing_id().alias("item"), "item_id", "h.words",
                        "h.grams")


def frequencies(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """(gram, n): how often each of the n-grams, and perhaps a few others, occurs in all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(grams))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.zeros(0, np.int64)]
            for _, words, rows in _word_hashes(batch.column(0)):
                found, _ = _grams(words, rows)
                held.append(found[_marked(shared.value, found)])
            gram, n = np.unique(np.concatenate(held), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n)], ["gram", "n"])

    return (docs.select("text").mapInArrow(counted, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def rare_seeds(docs: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """(item, gram, weight, needed): each item's seeds, with how often the item has them, and the
    summed weight that a passage needs. An alignment with m matches and e errors has at most e + 1
    runs of matching words, so at least m - e - 1 whole pairs, which is its score less one."""
    kept = F.greatest(F.ceil(least * F.size("words")) - 1, F.lit(1))
    pairs = items.select("item", kept.alias("kept"), F.explode("grams").alias("gram"))
    common = Window.partitionBy("item").orderBy(F.desc_nulls_last("n"), "gram")
    ranked = pairs.join(frequencies(docs, pairs), "gram", "left").withColumn(
        "rank", F.row_number().over(common))
    left_out = F.floor(F.col("kept") / 2)
    return (ranked.where(F.col("rank") > left_out).groupBy("item", "gram")
            .agg(F.count("*").alias("weight"), F.first(F.col("kept") - left_out).alias("needed")))


def _bitmap(grams: DataFrame) -> np.ndarray:
    """Bitmap of fixed size in which every n-gram has its bit."""
    words = grams.groupBy(F.expr(f"int(shiftright(gram & {FILTER_BITS - 1}, 5)) as word")).agg(
        F.expr("bit_or(shiftleft(1L, int(gram & 31))) as bits")).toArrow()
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def _marked(bitmap: np.ndarray, grams: np.ndarray) -> np.ndarray:
    bit = grams.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bitmap[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & 1 == 1


def passages(docs: DataFrame, seeds: DataFrame, span: int, fewest: int) -> DataFrame:
    """(doc_id, words, grams): stretches with at least `fewest` different seeds. They reach `span`
    words around their seeds, the most that an alignment covers, so that it lies whole in one of
    them, and overlap where a longer stretch is cut."""
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(seeds))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column(0), []
            for first, words, rows in _word_hashes(batch.column(1)):
                grams, at = _grams(words, rows)
                hit = _marked(shared.value, grams)
                grams, at = grams[hit], at[hit]
                # a stretch ends where its text does, before a wide gap, or at a few spans
                ends = (np.diff(rows[at]) != 0) | (np.diff(at) > span)
                begins = np.concatenate([[0], np.flatnonzero(ends) + 1])[:len(at)]
                for begin, end in zip(begins, [*begins[1:], len(at)]):
                    row = rows[at[begin]]
                    low, high = np.searchsorted(rows, [row, row + 1])
                    while begin < end:
                        stop = begin + np.searchsorted(at[begin:end], at[begin] + 4 * span, "right")
                        a, b = max(low, at[begin] - span), min(high, at[stop - 1] + span + GRAM)
                        inside = slice(*np.searchsorted(at, [a, b - GRAM + 1]))
                        found = np.unique(grams[inside])
                        if len(found) >= fewest:
                            out.append((ids[first + int(row)].as_py(), words[a:b].view(np.int64),
                                        found))
                        begin = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[0] for o in out], pa.int64()),
                 pa.array([o[1] for o in out], pa.list_(pa.int64())),
                 pa.array([o[2] for o in out], pa.list_(pa.int64()))], ["doc_id", "words", "grams"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, words array<long>, grams array<long>")


def alignment_scores(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each pair, a match counting one, a change or gap minus one."""
    best = np.zeros(len(items), np.int32)
    order = np.argsort([len(p) for p in passages], kind="stable")
    for some in np.array_split(order, max(1, len(order) // 256)):
        if not len(some):
            continue
        wide, tall = max(len(passages[k]) for k in some), max(len(items[k]) for k in some)
        text, item = np.zeros((len(some), wide), np.int64), np.ones((len(some), tall), np.int64)
        for row, k in enumerate(some):
            text[row, :len(passages[k])] = passages[k]
            item[row, :len(items[k])] = items[k]
        above, steps = np.zeros((len(some), wide + 1), np.int32), np.arange(wide + 1)
        for k in range(tall):
            match = np.where(text == item[:, k:k + 1], 1, -1)
            here = np.maximum(above - 1, 0)
            here[:, 1:] = np.maximum(here[:, 1:], above[:, :-1] + match)
            above = np.maximum.accumulate(here + steps, axis=1) - steps
            best[some] = np.maximum(best[some], above.max(axis=1))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, item_id, score) for each document and item whose best alignment reaches `least`
    of the item's length."""
    items = stored(benchmark_words(benchmark).where(F.size("grams") > 0), "benchmark-words")
    seeds = stored(rare_seeds(docs, items, least), "benchmark-seeds")
    longest = items.select(F.max(F.size("words"))).first()[0] or 0
    span = math.ceil((2 - least) * longest)  # a match for every word, and as many errors as may be
    fewest = seeds.groupBy("item").agg(F.ceil(F.first("needed") / F.max("weight")).alias("n")).agg(
        F.min("n")).first()[0] or 1
    found = stored(passages(docs, seeds, span, fewest).withColumn("passage", F.uuid()), "passages")
    pairs = (found.select("passage", F.explode("grams").alias("gram")).join(seeds, "gram")
             .groupBy("passage", "item").agg(F.sum("weight").alias("weight"),
                                             F.first("needed").alias("needed"))
             .where("weight >= needed").select("passage", "item"))

    @F.pandas_udf("double")
    def aligned(texts: pd.Series, words: pd.Series) -> pd.Series:
        scores = alignment_scores(list(texts), list(words))
        return pd.Series(scores / np.array([len(w) for w in words], float))

    return (pairs.join(found.select("passage", "doc_id", F.col("words").alias("text")), "passage")
            .join(items.select("item", "item_id", "words"), "item")
            .select("doc_id", "item_id", aligned("text", "words").alias("score"))
            .groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))
            .where(F.col("score") >= least))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark passage; rows without an id stay."""
    return without(docs, contaminated(docs, benchmark, least))


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the alignment score."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
