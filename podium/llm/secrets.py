"""Find credentials in texts, with a random forest to remove false positives.

Candidates are runs of at least twelve letters, digits and the signs common in keys, with a digit
among them, whatever is assigned to a name such as password or api_key, of any length and with any
signs, and the password in an address such as scheme://user:password@host. In NAME=value the value is the candidate and the name a word next to it. A quoted value and
a run inside it can both be candidates. Commit ids, checksums, addresses and card numbers look the
same, so every candidate is judged by its length, its transitions between kinds of characters, how
much of it is dictionary words, whether it is part of a path or address, and the words next to it. The
forest learns from labelled findings; so does the dictionary, from the words of their texts.

Training may use a bounded number of labelled findings (`sample`); scanning reads every whole text.

Defined results: null and empty texts hold no candidates; repeated rows are scanned each; labelled
findings with a null text, value or label, or a value not in the text, teach nothing; without labels of both kinds nothing can be
told apart, and every candidate has score 1; empty tables give no findings.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import stored

SAMPLE = 20_000
DICTIONARY = 50_000
NEIGHBOURS = 64
AROUND = 48

_RUN = re.compile(r"[A-Za-z0-9+/_=.~-]{12,}")
_PART = re.compile(r"[^=]+(?:=+$)?")
_CREDENTIAL = re.compile(r"pass(?:w|phrase|\b)|pwd|token|key|secret|credential", re.I)
#: A whole name with its sign; whatever their length, each is read once.
_NAMED = re.compile(r"""(?<![\w-])([\w-]++)["'\]]{0,2}[ \t]*+[:=]{1,2}>?[ \t]*+""")
#: A quoted value, or one up to white space or the next name=value of a list.
_VALUE = re.compile(r""""((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'"""
                    r"""|["']?((?:(?![;&,][\w.-]++=)[^\s])++)""")
_IN_ADDRESS = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")
_DIGIT = re.compile(r"[0-9]")
_LETTERS = re.compile(r"[A-Za-z]{4,}")
_WORD = re.compile(r"[^\W\d_]+")
_KIND = np.full(256, 3)
_KIND[ord("a"):ord("z") + 1] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2


def spans(text: str) -> list[tuple[int, int]]:
    """Begin and end of every candidate, in order."""
    found = set()
    for run in _RUN.finditer(text):
        if not _DIGIT.search(run.group()):
            continue
        for part in _PART.finditer(run.group()):
            value = part.group().rstrip(".")
            named = part.start() > 0
            if value and (named or len(value) >= 12 and _DIGIT.search(value)):
                found.add((run.start() + part.start(), run.start() + part.start() + len(value)))
    names = [n for n in _NAMED.finditer(text) if _CREDENTIAL.search(n.group(1))]
    others = {n.start() for n in names}
    for name in names:
        match = _VALUE.match(text, name.end())
        if match is None or match.lastindex == 3 and match.start(3) in others:
            continue
        begin, end = match.span(match.lastindex)
        if match.lastindex == 3:
            end = begin + len(match.group(3).rstrip("\"',;."))
        if end > begin:
            found.add((begin, end))
    found.update(match.span(1) for match in _IN_ADDRESS.finditer(text))
    return sorted(found)


def features(text: str, begin: int, end: int, dictionary: frozenset[str]) -> list[float]:
    """What the forest knows of the candidate text[begin:end]."""
    value = text[begin:end]
    kinds = _KIND[np.frombuffer(value.encode(), np.uint8)]
    transitions = np.bincount(kinds[:-1] * 4 + kinds[1:], minlength=16) / max(1, len(kinds) - 1)
    covered = sum(len(w) for w in _LETTERS.findall(value) if w.lower() in dictionary)
    before, after = text[max(0, begin - AROUND):begin], text[end:end + AROUND]
    near = np.zeros(NEIGHBOURS)
    for word in _WORD.findall(before)[-3:] + _WORD.findall(after)[:1]:
        near[crc32(word.lower().encode()) % NEIGHBOURS] = 1
    path = [value.count("/"), value.count("."), before.endswith((":", "@")) or "//" in value,
            after.startswith(("@", ":", "?"))]
    return [len(value), *transitions, covered / len(value), *map(float, path), *near]


def candidates(texts: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Add `begin` (in code points), `value` and `features`, with one row for each candidate."""
    shared = texts.sparkSession.sparkContext.broadcast(dictionary)

    @F.pandas_udf("array<struct<begin:bigint,value:string,features:array<double>>>")
    def found(column: pd.Series) -> pd.Series:
        return pd.Series([[
            {"begin": begin, "value": text[begin:end],
             "features": features(text, begin, end, shared.value)}
            for begin, end in spans(text or "")] for text in column])

    return texts.select("*", F.explode(found("text")).alias("found")).select(
        *texts.columns, "found.*")


def examples(labelled: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """(label, features) of every labelled value, wherever it is a candidate in its text, or else
    where it first occurs."""
    shared = labelled.sparkSession.sparkContext.broadcast(dictionary)

    @F.pandas_udf("array<array<double>>")
    def found(texts: pd.Series, values: pd.Series) -> pd.Series:
        out = []
        for text, value in zip(texts, values):
            begins = ([b for b, e in spans(text) if text[b:e] == value]
                      or [text.find(value)] * (value != "" and value in text))
            out.append([features(text, b, b + len(value), shared.value) for b in begins])
        return pd.Series(out)

    return labelled.select("label", F.explode(found("text", "labelled")).alias("features"))


@dataclass
class SecretModel:
    dictionary: frozenset[str]
    forest: RandomForestClassificationModel | None


def train(labelled: DataFrame, sample: int = SAMPLE) -> SecretModel:
    """Model from labelled findings (text, value, is_secret): a text, the candidate in it that was
    looked at, and the verdict. About `sample` of them are used, chosen by a hash."""
    known = labelled.select("text", F.col("value").alias("labelled"),
                            F.col("is_secret").cast("double").alias("label")).dropna()
    share = min(1.0, sample / max(1, known.count()))
    some = stored(known.where(F.pmod(F.xxhash64("text", "labelled"), F.lit(1 << 20))
                              < share * (1 << 20)), "labelled-findings")
    words = (some.select(F.explode(F.array_distinct(F.expr(
        r"regexp_extract_all(lower(text), '[a-z]{4,}', 0)"))).alias("word"))
        .groupBy("word").count().where("count > 1")
        .orderBy(F.desc("count"), "word").limit(DICTIONARY))
    dictionary = frozenset(r.word for r in words.collect())
    rows = stored(examples(some, dictionary)
                  .select("label", array_to_vector("features").alias("features")), "findings")
    if rows.select("label").distinct().count() < 2:
        return SecretModel(dictionary, None)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40,
                                    maxDepth=8, featureSubsetStrategy="onethird", seed=7)
    return SecretModel(dictionary, forest.fit(rows.coalesce(8)))


def scan(docs: DataFrame, model: SecretModel) -> DataFrame:
    """(doc_id, begin, value, score): every candidate with its probability of being a secret."""
    found = candidates(docs.select("doc_id", "text"), model.dictionary).drop("text")
    if model.forest is None:
        return found.drop("features").withColumn("score", F.lit(1.0))
    judged = model.forest.transform(found.withColumn("features", array_to_vector("features")))
    return judged.select("doc_id", "begin", "value",
                         vector_to_array("probability")[1].alias("score"))
