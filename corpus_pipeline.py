"""Prepare the `documents` table for training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written and read again as
the next stage's documents. Documents whose language cannot be told go, then lines that an earlier
document holds, then all but one of each group of near copies, then documents that hold benchmark
items; what is left is tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm.decontamination import without_benchmark
from podium.llm.language import in_known_language
from podium.llm.line_dedup import drop_repeated_lines
from podium.llm.simhash import one_of_each_group
from podium.llm.tables import read, stored
from podium.llm.tokens import token_digests


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_known_language(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_lines(docs).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs, words=3, distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, read(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return token_digests(docs)


STAGES = [
    ("language identification", language_id),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-documents")
    return STAGES[-1][1](spark, docs, sf_dir)
