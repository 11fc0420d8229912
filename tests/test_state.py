"""State kept between runs: update logs, whole results and bounded topic reads."""

import tempfile

import pytest
from pyspark.sql import functions as F

from podium.sources.tables import read_table
from podium.sources.topic import BoundedTopicRead
from podium.streaming.results import VersionedResult
from podium.streaming.updates import UpdateLog
from tests.conftest import data_dir

SCHEMA = "id bigint, ord bigint, alive boolean, v string"


def log(spark, first=False):
    return UpdateLog(spark, f"{tempfile.mkdtemp(prefix='podium-log-')}/rows", SCHEMA, ["id"], "ord",
                     first)


def current(updates):
    return sorted(tuple(r[c] for c in ("id", "ord", "alive", "v")) for r in updates.read().collect())


def test_replayed_and_older_rows_change_nothing(spark):
    rows = log(spark)
    assert current(rows) == []
    rows.append(spark.createDataFrame([(1, 9, False, None), (2, 9, True, "new")], SCHEMA))
    late = spark.createDataFrame([(1, 3, True, "old"), (2, 4, True, "old"), (3, 1, True, "c")], SCHEMA)
    rows.append(late)
    rows.append(late)
    assert current(rows) == [(1, 9, False, None), (2, 9, True, "new"), (3, 1, True, "c")]


def test_first_row_of_a_dominant_key(spark):
    rows = log(spark, first=True)
    rows.append(spark.range(50_000).select(
        F.when(F.col("id") % 10 < 9, 1).otherwise(F.col("id")).alias("id"), F.col("id").alias("ord"),
        F.lit(True).alias("alive"), F.lit("x").alias("v")))
    assert rows.read().count() == 5001
    assert rows.read().where("id = 1").first().ord == 0


def test_unreadable_state_is_not_taken_for_empty(spark):
    import os
    rows = log(spark)
    os.makedirs(rows.path)
    with open(f"{rows.path}/part-0.parquet", "w") as file:
        file.write("damaged for this test")
    with pytest.raises(Exception):
        rows.read().collect()


def test_bounded_reads_resume_after_the_saved_positions(spark):
    stored = read_table(spark, data_dir("sf0.01"), "score_topic")
    state = tempfile.mkdtemp(prefix="podium-positions-")
    first = BoundedTopicRead(spark, stored.where("offset < 100"), state)
    n1 = first.frame.count()
    first.commit()
    second = BoundedTopicRead(spark, stored, state)
    n2 = second.frame.count()
    assert second.frame.where("offset < 100").count() == 0
    second.commit()
    third = BoundedTopicRead(spark, stored, state)
    assert third.frame.count() == 0
    assert n1 + n2 == stored.count()


def test_only_a_finished_first_write_counts(spark):
    result = VersionedResult(spark, tempfile.mkdtemp(prefix="podium-once-"))
    result.write("lines", spark.range(2), 0)  # an interrupted run never gets to its commit
    assert result.once("lines", spark.range(5)).count() == 5
    assert result.once("lines", spark.range(9)).count() == 5


def test_messages_of_a_failed_bounded_run_are_read_again(spark):
    stored = read_table(spark, data_dir("sf0.001"), "score_topic")
    state = tempfile.mkdtemp(prefix="podium-positions-")
    failed = BoundedTopicRead(spark, stored, state).frame.count()  # ends before its commit
    assert BoundedTopicRead(spark, stored, state).frame.count() == failed == stored.count()
