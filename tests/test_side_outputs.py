"""Tables and files that jobs write beside the rows they return."""

import os

from pyspark.sql import functions as F

from podium.operators import envelopes
from podium.operators.quarantine import set_aside
from podium.plans import jobs
from podium.plans.sql import load
from podium.sources.tables import read_table
from tests.compare import same
from tests.conftest import data_dir
from tests.test_streaming import rows

SOURCE = data_dir("odd")


def test_faulty_rows_go_aside_and_valid_ones_pass_on(spark, tmp_path):
    checked = spark.createDataFrame([(1, None, "a"), (2, "bad", "b"), (3, None, None)],
                                    "id long, reason string, text string")
    valid, faulty = set_aside(checked, f"{tmp_path}/rows")
    assert rows(valid) == [(1, "a"), (3, None)]
    assert [tuple(r) for r in faulty.collect()] == [(2, "bad", "b")]
    valid, faulty = set_aside(checked.limit(0), f"{tmp_path}/none")
    assert valid.count() == faulty.count() == 0


def test_messages_keep_their_columns(spark, tmp_path):
    found = jobs.envelope_quarantine(spark, SOURCE, f"{tmp_path}/messages")
    ok, message = same(found, SOURCE, load("envelope_quarantine"))
    assert ok, message
    topic = read_table(spark, SOURCE, "score_topic")
    written = spark.read.parquet(f"{tmp_path}/messages")
    assert rows(written.select(*topic.columns)) == rows(topic)
    assert written.where("not valid").count() == found.count() > 0


def test_changes_keep_their_columns(spark, tmp_path):
    found = jobs.change_event_quarantine(spark, SOURCE, f"{tmp_path}/changes")
    log = read_table(spark, SOURCE, "player_changes").distinct()
    written = spark.read.parquet(f"{tmp_path}/changes")
    assert written.count() == log.count()
    assert written.where("valid = true").count() == log.count() - found.count()


def test_report_sets_messages_aside(spark, tmp_path):
    jobs.validated_leaderboard_report(spark, SOURCE, f"{tmp_path}/lists").collect()
    aside = spark.read.parquet(f"{tmp_path}/lists").where("not valid")
    _, faulty = envelopes.quarantine(read_table(spark, SOURCE, "score_topic"))
    wanted = faulty.where(F.col("reason").isin("malformed", "no_type", "no_data"))
    assert rows(aside.select("partition", "offset", "reason")) == rows(wanted)
    assert wanted.count() > 0


def test_changelog_lines_as_text_in_log_order(spark, tmp_path):
    found = jobs.changelog_sink(spark, SOURCE, f"{tmp_path}/log").orderBy("lsn", "step").collect()
    files = sorted(f for f in os.listdir(f"{tmp_path}/log") if f.endswith(".txt"))
    text = "".join(open(f"{tmp_path}/log/{f}", encoding="utf-8", newline="").read() for f in files)
    assert text == "".join(r.line + "\n" for r in found)


def test_published_records_come_back(spark, tmp_path):
    jobs.envelope_publish(spark, SOURCE, 7, {"path": f"{tmp_path}/topic"})
    messages = envelopes.as_topic(spark.read.parquet(f"{tmp_path}/topic"), "scores", 100)
    assert messages.agg(F.min("offset")).first()[0] == 100
    assert messages.groupBy("key").agg(F.count_distinct("partition").alias("n")).where("n > 1").count() == 0
    records = envelopes.records_from_topic(messages)
    stored = read_table(spark, SOURCE, "score_records").select("name", "score", "nationality")
    assert rows(records.select(*stored.columns)) == rows(stored)
