"""Language identification by prediction by partial matching.

Each language has a byte context tree of up to three preceding bytes. A context predicts the next
byte from what followed it in training; bytes it never saw get an escape probability, shared out as
the next shorter context predicts, without the bytes already accounted for. The code length of a
text is the sum of -log2 of these probabilities; the language with the shortest code wins. The
statistics are frozen after training, so all code lengths are tabulated once and a text is scored by
table lookups.

Training may use a bounded number of documents per language (`docs_per_language`); prediction reads
every whole text.

Defined results: a text that is null or has no letter is `und` with score 0; rows without a language
teach nothing; without any training rows every text is `und`; ties go to the language that sorts
first; an empty table gives an empty table; all other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.bytesets import Block, blocks
from podium.llm.tables import nested, read, remainder, unnested

ORDER = 3
UNKNOWN = "und"


def _codes(block: Block) -> np.ndarray:
    """Each byte with the three before it as one 32-bit number; spaces precede a document."""
    data, starts = block.data.astype(np.uint32), block.offsets[:-1]
    code = data.copy()
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 0x20, np.uint32)
        before[back:] = data[:-back] if back < len(data) else before[back:]
        for k in range(back):
            edge = starts + k
            before[edge[edge < block.offsets[1:]]] = 0x20
        code |= before << np.uint32(8 * back)
    return code


@dataclass
class ContextTrees:
    """Tabulated code lengths: `bits[context * symbols + byte's symbol]` has one value for each
    language; `deepest` maps three symbols to the longest context that training knew."""

    languages: list[str]
    symbol: np.ndarray
    deepest: np.ndarray
    bits: np.ndarray

    def lengths(self, block: Block) -> np.ndarray:
        """Bits that each document takes under each language."""
        out = np.zeros((block.rows, len(self.languages)))
        if not len(block.data):
            return out
        size = int(self.symbol.max()) + 1
        codes = _codes(block)
        symbols = [self.symbol[(codes >> np.uint32(8 * k)) & np.uint32(255)]
                   for k in range(ORDER + 1)]
        context = self.deepest[(symbols[3] * size + symbols[2]) * size + symbols[1]]
        taken = self.bits[context * size + symbols[0]]
        full = np.flatnonzero(np.diff(block.offsets))
        out[full] = np.add.reduceat(taken, block.offsets[:-1][full], axis=0, dtype=np.float64)
        return out


def _predicted(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of one order's contexts: seen bytes by count, the rest by escape."""
    total = counts.sum(axis=-1, keepdims=True)
    kinds = (counts > 0).sum(axis=-1, keepdims=True)
    left = np.where(counts > 0, 0, shorter)
    escape = kinds / np.maximum(total + kinds, 1) / np.maximum(left.sum(-1, keepdims=True), 1e-12)
    return np.where(total > 0, np.where(counts > 0, counts / np.maximum(total + kinds, 1),
                                        escape * left), shorter)


def grow_trees(languages: list[str], code: np.ndarray, language: np.ndarray, count: np.ndarray,
               least: int = 16) -> ContextTrees:
    """Context trees from counts of four-byte stretches. Contexts seen fewer than `least` times
    over all languages are left to the next shorter one."""
    seen = np.zeros(256, bool)
    for k in range(ORDER + 1):
        seen[(code >> (8 * k)) & 255] = True
    size = int(seen.sum()) + 1
    symbol = np.full(256, size - 1)
    symbol[seen] = np.arange(size - 1)
    parts = [symbol[(code >> (8 * k)) & 255] for k in range(ORDER + 1)]
    tables, deepest = [np.full((1, len(languages), size), 1 / size)], np.zeros(1, np.int64)
    first = 0
    for order in range(ORDER + 1):
        context = np.zeros(len(code), np.int64)
        for k in range(order, 0, -1):
            context = context * size + parts[k]
        known = np.flatnonzero(np.bincount(context, count, size ** order) >= least)
        place = np.full(size ** order, -1)
        place[known] = np.arange(len(known))
        counts, own = np.zeros((len(known), len(languages), size)), place[context] >= 0
        np.add.at(counts, (place[context[own]], language[own], parts[0][own]), count[own])
        shorter = np.tile(deepest, size ** order // len(deepest)) if order else deepest
        tables.append(_predicted(counts, np.concatenate(tables)[shorter[known]]))
        first = sum(map(len, tables[:-1]))
        deepest = np.where(place >= 0, place + first, shorter)
    bits = -np.log2(np.maximum(np.concatenate(tables), 1e-12)).astype(np.float32)
    bits = np.ascontiguousarray(bits.transpose(0, 2, 1)).reshape(len(bits) * size, len(languages))
    return ContextTrees(languages, symbol, deepest.astype(np.int32), bits)


def train(labelled: DataFrame, docs_per_language: int = 1500) -> ContextTrees:
    """Trees from (doc_id, text, lang). At most about `docs_per_language` documents of each
    language are read, chosen by a hash of their id."""
    known = labelled.where("lang is not null and text is not null")
    share = known.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share"))
    # one row for each language, as in the trees themselves
    sample = (known.select("doc_id", "lang", "text").join(F.broadcast(share), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            for block in blocks(batch.column(1)):
                lang = names.indices.to_numpy()[block.first_row:][:block.rows].astype(np.int64)
                key = (np.repeat(lang, np.diff(block.offsets)) << 32) | _codes(block)
                keys, counts = np.unique(key, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF),
                     pa.array(counts)], ["lang", "code", "n"])

    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow().combine_chunks())
    languages = sorted(counts["lang"].unique().to_pylist())
    order = {name: k for k, name in enumerate(languages)}
    language = np.array([order[x] for x in counts["lang"].to_pylist()], np.int64)
    return grow_trees(languages, counts["code"].to_numpy(), language, counts["n"].to_numpy())


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add `lang_pred` and `score`, the winner's share of probability among all languages."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang:string,score:double>")
    def best(texts: pa.Array) -> pa.Array:
        trees, names, scores = shared.value, [], []
        for block in blocks(texts):
            bits = trees.lengths(block)
            least = bits.argmin(axis=1)
            lead = bits - bits.min(axis=1, keepdims=True)
            scores.append(1 / np.exp2(-np.minimum(lead, 1000)).sum(axis=1))
            names.extend(trees.languages[k] for k in least)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))],
            ["lang", "score"])

    lettered = F.coalesce(F.col("doc.text").rlike(r"\p{L}"), F.lit(False))
    if not trees.languages:
        lettered, guess = F.lit(False), F.lit(None).cast("struct<lang:string,score:double>")
    else:
        # else a filter on the result would have every text read twice
        guess = best.asNondeterministic()("doc.text")
    done = nested(docs).select("doc", lettered.alias("lettered"), guess.alias("guess"))
    return unnested(done, docs,
                    lang_pred=F.when(F.col("lettered"), F.col("guess.lang")).otherwise(UNKNOWN),
                    score=F.when(F.col("lettered"), F.col("guess.score")).otherwise(0.0))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with `lang` set to the language found. Trees are
    trained on the documents' own `lang` values."""
    found = identify(docs, train(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*(F.col("lang_pred").alias(c) if c == "lang" else F.col(f"`{c}`")
                          for c in docs.columns))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them, by id, is held out of training."""
    docs = read(spark, folder, "documents")
    trees = train(docs.where(remainder(3) != 1))
    return identify(docs.select("doc_id", "text"), trees).select(
        "doc_id", (remainder(3) == 1).alias("held_out"), "lang_pred", "score")
