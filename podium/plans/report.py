"""The leaderboard report: one line per group, the best group, and the top three.

Lines are rows of (section, position, line): section `group` with positions in group order,
then `best` and `top` at position 1. The whole report is one Spark plan; the name shuffle of
deduplication is computed once and reused by the statistics and the top-k branch.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.labels import best_group_line, one_decimal, score_label, top_k_line
from podium.operators import leaderboard as lb
from podium.sources.tables import read_table


@dataclass
class Leaderboard:
    kept: DataFrame
    stats: DataFrame
    leaders: DataFrame
    top: DataFrame
    order: Sequence[str] = lb.ORDER

    @property
    def summary(self) -> DataFrame:
        return lb.group_summary(self.stats, self.leaders, order=self.order)


def build(records: DataFrame, order: Sequence[str] = lb.ORDER, k: int = 3,
          tiebreak: Sequence[Column] = ()) -> Leaderboard:
    """Deduplicate records by name, then compute group statistics, leaders and the top k."""
    kept = lb.first_per_name(records, order=order, tiebreak=tiebreak)
    stats = lb.group_stats(kept, order=order)
    leaders = lb.group_leaders(kept, k=max(k, 1), order=order)
    top = lb.top_k(stats, leaders, k=k, order=order)
    return Leaderboard(kept, stats, leaders, top, tuple(order))


def report_lines(board: Leaderboard, group: str = lb.GROUP) -> DataFrame:
    """section STRING, position INT, line STRING; no rows when no score is present."""
    # One row per group: the window's single partition is bounded by the group count.
    groups = board.summary.select(
        F.lit("group").alias("section"),
        F.row_number().over(Window.orderBy("group_seq")).cast("int").alias("position"),
        F.concat(F.coalesce(F.col(group), F.lit("None")), F.lit(": Avg="),
                 one_decimal(F.col("average_score")), F.lit(", Top="),
                 F.col("top_player")).alias("line"))
    best = lb.best_group(board.stats, group).select(
        F.lit("best").alias("section"), F.lit(1).alias("position"),
        best_group_line(F.col(group), F.col("average_score")).alias("line"))
    labels = board.top.agg(F.array_sort(F.collect_list(
        F.struct("rank", score_label(F.col(lb.NAME), F.col(lb.SCORE)).alias("label")))).alias("e"))
    top = labels.where(F.size("e") > 0).select(
        F.lit("top").alias("section"), F.lit(1).alias("position"),
        top_k_line(F.transform("e", lambda x: x["label"])).alias("line"))
    return groups.unionByName(best).unionByName(top)


def write_lines(lines: DataFrame, path: str, fmt: str = "parquet",
                mode: str = "errorifexists") -> None:
    """Write report lines to a new folder; `text` writes only the line column, in report
    order (the report is a few lines per group, so one ordered file is small)."""
    if fmt == "text":
        (lines.orderBy(F.expr("case section when 'group' then 0 when 'best' then 1 else 2 end"),
                       "position")
         .coalesce(1).select("line").write.mode(mode).text(path))
    else:
        lines.write.mode(mode).format(fmt).save(path)


def main(argv: Sequence[str] | None = None) -> None:
    """Command line: `python -m podium.plans.report --source records|topic|batches ...`.

    Topic messages come from the input folder or, with `--kafka-topic`, from Kafka's earliest
    offsets to the end present at the start."""
    from podium.plans import jobs
    from podium.session import build_session, fresh_dir
    from podium.sources.topic import read_kafka_bounded

    parser = argparse.ArgumentParser(description="Write the leaderboard report lines.")
    parser.add_argument("--source", choices=["records", "topic", "batches", "validated-topic"],
                        default="records")
    parser.add_argument("--input", help="folder holding the input table")
    parser.add_argument("--kafka-topic", help="read the messages of this topic instead")
    parser.add_argument("--option", action="append", default=[], help="Kafka option key=value")
    parser.add_argument("--output", required=True, help="folder for the report lines")
    parser.add_argument("--format", default="parquet", help="parquet, json, csv or text")
    parser.add_argument("--quarantine",
                        help="folder for the decoded messages, rejected ones aside (validated-topic)")
    args = parser.parse_args(argv)
    if not (args.input or (args.kafka_topic and "topic" in args.source)):
        parser.error("give --input, or --kafka-topic for a topic source")
    spark = build_session("podium-report")
    if args.source == "records":
        lines = jobs.records_report(spark, args.input)
    elif args.source == "batches":
        lines = jobs.batches_leaderboard(spark, args.input)
    else:
        topic = (read_kafka_bounded(spark, args.kafka_topic, dict(o.split("=", 1) for o in args.option))
                 if args.kafka_topic else read_table(spark, args.input, "score_topic"))
        lines = (jobs.topic_report(topic) if args.source == "topic" else
                 jobs.validated_topic_report(topic, args.quarantine or fresh_dir(spark, "quarantine")))
    write_lines(lines, args.output, args.format)


if __name__ == "__main__":
    main()
