"""Word n-gram language model in a compressed trie.

The first level is the vocabulary: hashes of all training words with their counts. An entry of each
further level is a context, named by its place in the level before, and the word that followed it.
A level is an Elias-Fano sequence: its high bits are monotone pointers from every context to its
successors, its low bits the successors' places in the vocabulary, searched within their context
only. Each entry has its discounted probability in 8 bits on a logarithmic scale. Level files are
mapped into memory. Every word sequence of the training texts is kept, also those seen once.

The probability of a word is its discounted share after the words before it plus the context's left
share times the word's probability after one word less; the shortest has the word's smoothed
frequency. The left share follows from the number of successors, which the pointers tell. Every text
ends with an end mark, which is also the context of its first word. Words are runs of characters
other than ASCII white space, A-Z in lower case.

Defined results: null text counts as empty and has one token, its end; unknown words have the
smoothed frequency of a count of zero; without training texts only the smoothed frequency counts; an
empty table gives an empty table; all other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.bytesets import SubstringHash, blocks, sum_by_row
from podium.llm.eliasfano import Level, count_level
from podium.llm.tables import nested, read, remainder, unnested

END = np.uint64(0x656E64)
ORDER = 3
DISCOUNT = 0.75
BLOCK = 1 << 20
_U = np.uint64
_LOWEST = -9.0
_SHARES = np.concatenate([[0.0], 10 ** (_LOWEST * (1 - np.arange(1, 256) / 255))])


def _quantised(share: np.ndarray) -> np.ndarray:
    """Nearest of 255 steps between 10^-9 and 1."""
    step = 255 * (1 - np.log10(np.maximum(share, 1e-9)) / _LOWEST)
    return np.clip(np.rint(step), 1, 255).astype(np.uint8)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block: first row, number of rows, token hashes with each text's end, and their rows."""
    for block in blocks(texts, BLOCK):
        block = block.lowered()
        starts, ends, rows = block.words()
        after = np.searchsorted(rows, np.arange(block.rows), side="right")
        yield (block.first_row, block.rows,
               np.insert(SubstringHash(block.data)(starts, ends), after, END),
               np.insert(rows, after, np.arange(block.rows)))


@dataclass
class Trie:
    """Levels of a model; `total` counts the training tokens."""

    levels: list[Level]
    total: int

    @property
    def bits(self) -> int:
        """Bits of a place in the vocabulary."""
        return max(1, self.levels[0].count.bit_length())

    def _words(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vocabulary place and training count of each token."""
        own, back = np.unique(tokens, return_inverse=True)
        place, count = self.levels[0].find(own)
        return place[back], count[back]

    def _numbers(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where context and word are both known, and their numbers in the next level."""
        known = np.flatnonzero((context >= 0) & (word >= 0))
        return known, (context[known].astype(_U) << _U(self.bits)) | word[known].astype(_U)

    def next_numbers(self, tokens: np.ndarray) -> np.ndarray:
        """Each token after its context as a number of the level that isn't there yet."""
        word = place = self._words(tokens)[0]
        context = self._before(tokens, place, 1)
        for order, level in enumerate(self.levels[1:], 2):
            known, number = self._numbers(context, word)
            place = np.full(len(tokens), -1)
            place[known] = level.find(number)[0]
            context = self._before(tokens, place, order)
        return self._numbers(context, word)[1]

    def _before(self, tokens: np.ndarray, place: np.ndarray, order: int) -> np.ndarray:
        """Place of the words before each token. A text's first word has the end mark before it and
        nothing else."""
        if order == 1:
            return np.concatenate([self.levels[0].find(np.array([END]))[0], place[:-1]])
        return np.where(np.concatenate([[END], tokens[:-1]]) == END, -1,
                        np.concatenate([[-1], place[:-1]]))

    def log10(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's training count, smoothed frequency and probability in context, as log10."""
        word, seen = self._words(tokens)
        alone = (seen + 1.0) / (self.total + self.levels[0].count + 1)
        end = self.levels[0].find(np.array([END]))[1]
        chance, context = alone.copy(), self._before(tokens, word, 1)
        times = np.concatenate([end, seen[:-1]]).astype(float)  # how often the context occurred
        for order, level in enumerate(self.levels[1:], 2):
            known, number = self._numbers(context, np.maximum(word, 0))
            own, back = np.unique(number, return_inverse=True)
            found, step, alike = level.search(own)
            cut = np.flatnonzero(np.isin(own >> _U(self.bits), level.cut_contexts(self.bits)))
            start = own[cut] >> _U(self.bits) << _U(self.bits)
            alike[cut] = level.below(start + _U(1 << self.bits)) - level.below(start)
            place, share, after = np.full(len(tokens), -1), *np.zeros((2, len(tokens)))
            place[known], share[known], after[known] = found[back], _SHARES[step][back], alike[back]
            place[word < 0], share[word < 0] = -1, 0  # looked up only for their context
            left = np.where(after > 0, DISCOUNT * after / np.maximum(times, 1), 1.0)
            chance = share + np.minimum(left, 1.0) * chance
            here = np.rint(share * times + DISCOUNT)  # the count that the share was made from
            context = self._before(tokens, place, order)
            times = np.concatenate([[0.0], here[:-1]])
        return seen, np.log10(alone), np.log10(chance)


def _range_bounds(places: int, hot: dict[int, int], limit: int, parts: int, bits: int,
                  words: int) -> list[int]:
    """Numbers at which ranges of a level begin: contexts evenly, and the successors of each very
    common context in several ranges of its own."""
    bounds = {(k * places // parts) << bits for k in range(1, parts)}
    for place, count in hot.items():
        pieces = count // limit
        if not pieces:
            continue
        bounds |= {(place << bits) + k * words // (pieces + 1) for k in range(pieces + 1)}
        bounds.add((place + 1) << bits)
    return sorted(bounds - {0})


def _with_next_level(docs: DataFrame, trie: Trie, hot: dict[int, int],
                     parts: int) -> tuple[Trie, dict[int, int]]:
    """The trie with one level more, and that level's very common entries. `hot` has those of the
    level before: their successors may lie in several ranges, so their counts are looked up."""
    shared, bits = docs.sparkSession.sparkContext.broadcast(trie), trie.bits

    def numbers(texts: pa.Array) -> Iterator[np.ndarray]:
        return (shared.value.next_numbers(tokens) for _, _, tokens, _ in _tokens(texts))

    def steps(number: np.ndarray, counts: np.ndarray) -> np.ndarray:
        context, back = np.unique(number >> _U(bits), return_inverse=True)
        times = np.bincount(back, counts)
        for k in np.flatnonzero(np.isin(context, np.array(list(hot), _U))):
            times[k] = hot[int(context[k])]
        return _quantised((counts - DISCOUNT) / times[back])

    bounds = _range_bounds(trie.levels[-1].count, hot, 1 + trie.total // parts, parts, bits,
                           trie.levels[0].count)
    level, common, _ = count_level(docs, numbers, steps, "uint8", "word-sequences", bounds, bits)
    return Trie([*trie.levels, level], trie.total), common


def train(docs: DataFrame, order: int = ORDER) -> Trie:
    """Trie of all given texts, for sequences of up to `order` words."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def words(texts: pa.Array) -> Iterator[np.ndarray]:
        return (tokens for _, _, tokens, _ in _tokens(texts))

    vocabulary, hot, total = count_level(
        docs, words, lambda _, counts: counts, "int64", "vocabulary",
        [k * (1 << 64) // parts for k in range(1, parts)])
    trie = Trie([vocabulary], total)
    while len(trie.levels) < order:
        trie, hot = _with_next_level(docs, trie, hot, parts)
    return trie


def score(docs: DataFrame, trie: Trie) -> DataFrame:
    """Add `lm`: n_tokens, n_known (tokens seen in training), base_score (log10 probability from
    smoothed frequencies alone) and score (log10 probability from the model)."""
    shared = docs.sparkSession.sparkContext.broadcast(trie)

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>")
    def scored(texts: pa.Array) -> pa.Array:
        out = np.zeros((4, len(texts)))
        for first, count, tokens, rows in _tokens(texts):
            seen, alone, model = shared.value.log10(tokens)
            for k, values in enumerate((np.ones(len(tokens)), seen > 0, alone, model)):
                out[k, first:first + count] = sum_by_row(values, rows, count)
        return pa.StructArray.from_arrays(
            [pa.array(out[0].astype(np.int64)), pa.array(out[1].astype(np.int64)),
             pa.array(out[2]), pa.array(out[3])], ["n_tokens", "n_known", "base_score", "score"])

    done = nested(docs).select("doc", scored("doc.text").alias("found"))
    return unnested(done, docs, lm=F.col("found"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of them, by id, is held out of training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    trie = train(docs.where(F.coalesce(remainder(7) != 2, F.lit(True))))
    return score(docs, trie).select(
        "doc_id", (remainder(7) == 2).alias("held_out"), "lm.n_tokens", "lm.n_known",
        F.lit(trie.total).cast("long").alias("train_tokens"), "lm.base_score", "lm.score")
