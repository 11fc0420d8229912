"""Leaderboards kept current from the topic of column messages.

A streaming aggregate holds each batch's latest lists in Spark's state store, complete or not. A
micro-batch appends the batches that it touched, corrections included, to an update log; results
follow from the log before the micro-batch counts as done, so a stop at any point loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import envelopes
from podium.operators.timeline import timeline
from podium.plans import report
from podium.session import fresh_dir
from podium.sources.tables import SCORE_TOPIC
from podium.streaming.results import VersionedResult
from podium.streaming.runner import file_stream, run_until_caught_up, table_glob
from podium.streaming.updates import UpdateLog, follow

BATCHES = ("batch_id bigint, names array<string>, scores array<bigint>, "
           "nationalities array<string>, epoch bigint")
TIMELINE = ("batch_id bigint, athletes bigint, best_nationality string, best_average double, "
            "top_three array<string>, epoch bigint")


def batch_log(spark: SparkSession, work: str) -> UpdateLog:
    """The latest lists of every batch, in the work folder of a topic job."""
    return UpdateLog(spark, f"{work}/batches", BATCHES, ["batch_id"], "epoch")


def timeline_log(spark: SparkSession, work: str) -> UpdateLog:
    return UpdateLog(spark, f"{work}/timeline", TIMELINE, ["batch_id"], "epoch")


def current_timeline(spark: SparkSession, work: str) -> DataFrame:
    """The rows that a timeline job has published, each in its latest form."""
    return timeline_log(spark, work).read().where("athletes is not null").drop("epoch")


def _topic(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return file_stream(spark, table_glob(folder, "score_topic"), SCORE_TOPIC,
                       max_files_per_trigger=max_files)


def follow_timeline(topic: DataFrame, work: str, once: bool = True) -> None:
    """Keep the timeline of a topic stream current. A touched batch changes its own row and those
    of all later batches; only these are written again. A batch that a correction left incomplete
    loses its row."""
    spark = topic.sparkSession
    batches, rows = batch_log(spark, work), timeline_log(spark, work)

    def publish(touched: DataFrame, epoch: int) -> None:
        earliest = touched.agg(F.min("batch_id")).first()[0]
        if earliest is None:
            return
        current = batches.read()
        found = timeline(envelopes.positional_join(envelopes.complete(current)))
        later = current.where(F.col("batch_id") >= earliest).select("batch_id")
        rows.append(later.join(found, "batch_id", "left")
                    .withColumn("epoch", F.lit(epoch).cast("bigint")))

    valid, _ = envelopes.quarantine(topic)  # a wrong element makes a whole list unusable here
    run_until_caught_up(follow(envelopes.assemble(envelopes.typed(valid)), batches, publish),
                        f"{work}/checkpoint", available_now=once)


def follow_report(topic: DataFrame, work: str, once: bool = True) -> None:
    """Keep the report lines of a topic stream current, and set its unusable messages aside."""
    spark = topic.sparkSession
    batches, results = batch_log(spark, work), VersionedResult(spark, f"{work}/results")

    def publish(touched: DataFrame, epoch: int) -> None:
        if touched.isEmpty():
            return
        records = envelopes.positional_join(envelopes.complete(batches.read()))
        board = report.build(envelopes.with_record_order(records), order=("record_order",))
        results.commit(epoch, {
            "report": results.write("report", report.report_lines(board), epoch)})

    lists = envelopes.checked_lists(topic)
    rejected = lists.where("reason is not null").select("partition", "offset", "reason")
    run_until_caught_up(rejected.writeStream.format("parquet"),
                        f"{work}/quarantine-checkpoint", f"{work}/quarantine", once)
    run_until_caught_up(
        follow(envelopes.assemble(lists.where("reason is null")), batches, publish),
        f"{work}/checkpoint", available_now=once)


def leaderboard_report_stream(spark: SparkSession, folder: str, work: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Report lines kept current from the topic; batches may complete across micro-batches."""
    work = work.rstrip("/") if work else fresh_dir(spark, "leaderboard_report_stream")
    follow_report(_topic(spark, folder, max_files), work)
    return VersionedResult(spark, f"{work}/results").read(
        "report", "section string, position int, line string")


def stream_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """The messages a report stream set aside: partition, offset, reason."""
    return spark.read.schema("partition int, offset bigint, reason string").parquet(
        f"{work}/quarantine")


def leaderboard_timeline(spark: SparkSession, folder: str, work: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """How the leaderboard stood after each complete batch of the topic: athletes so far, best
    nationality with its average, and the top three."""
    work = work.rstrip("/") if work else fresh_dir(spark, "leaderboard_timeline")
    follow_timeline(_topic(spark, folder, max_files), work)
    return current_timeline(spark, work)
