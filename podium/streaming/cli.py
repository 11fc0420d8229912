"""Command line for the long-running streaming jobs.

    python -m podium.streaming.cli echo --source /data/topic --sink /out/echo \\
        --checkpoint /shared/echo [--source-format kafka --topic athlete-scores \\
        --option kafka.bootstrap.servers=host:9092] [--sink-format console]

    python -m podium.streaming.cli change-feed --players /data/players.parquet \\
        --changes /data/changes --sink /out/feed --checkpoint /shared/feed \\
        [--changes-format kafka --topic player-changes --option kafka.bootstrap.servers=...]
        [--players-format jdbc --players-option url=... --players-option dbtable=players]

    python -m podium.streaming.cli timeline|report --source /data/topic --work /shared/board
    python -m podium.streaming.cli dedup|leaderboard --source /data/records --work /shared/records
    python -m podium.streaming.cli sync-table --players /data/players --changes /data/changes \\
        --work /shared/copy
    python -m podium.streaming.cli sync-topic --players /data/players --changes /data/changes \\
        --work /shared/sync [--target path=/data/topic | --target topic=athlete-scores \\
        --target kafka.bootstrap.servers=host:9092]

With `--sink-format text` each change becomes one line of text. A work folder holds a job's
checkpoint, its state and its results; starting again with the same one goes on where the job
stopped. Every command takes `--once` to process what is present and stop; without it the job keeps
running and picks up new rows as they arrive.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from podium.session import build_session
from podium.operators.changes import events_from_messages
from podium.sources.tables import PLAYER_CHANGES, PLAYERS, SCORE_RECORDS, SCORE_TOPIC
from podium.streaming import jobs
from podium.streaming.players_topic import follow_players
from podium.streaming.runner import file_stream, kafka_stream, run_until_caught_up
from podium.streaming.topic_boards import follow_report, follow_timeline
from podium.streaming.results import VersionedResult


def _options(pairs: Sequence[str]) -> dict[str, str]:
    return dict(p.split("=", 1) for p in pairs)


def _topic_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.source_format == "kafka":
        return kafka_stream(spark, args.topic, _options(args.option))
    return file_stream(spark, args.source, SCORE_TOPIC, fmt=args.source_format)


def _change_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.changes_format == "kafka":
        return events_from_messages(kafka_stream(spark, args.topic, _options(args.option)))
    return file_stream(spark, args.changes, PLAYER_CHANGES, fmt=args.changes_format)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Jobs that keep their results in a work folder."""
    work = args.work.rstrip("/")
    if args.job in ("timeline", "report"):
        follow = {"timeline": follow_timeline, "report": follow_report}[args.job]
        follow(_topic_stream(spark, args), work, args.once)
    elif args.job in ("dedup", "leaderboard"):
        follow = {"dedup": jobs.follow_firsts, "leaderboard": jobs.follow_leaderboard}[args.job]
        follow(file_stream(spark, args.source, SCORE_RECORDS, fmt=args.source_format), work,
               args.once)
    else:
        players = file_stream(spark, args.players, PLAYERS, fmt=args.players_format)
        log = _change_stream(spark, args)
        if args.job == "sync-table":
            jobs.follow_players_table(players, log, work, args.snapshot_at, args.once)
        else:
            target = _options(args.target) or {"path": f"{work}/topic"}
            follow_players(players, log, target, f"{work}/checkpoint", args.snapshot_at,
                           once=args.once)
    if not args.once:
        spark.streams.awaitAnyTermination()


def _write(lines: DataFrame, args: argparse.Namespace):
    if args.sink_format == "text":
        lines = lines.select("line")
    writer = lines.writeStream.format(args.sink_format)
    if args.sink_format == "console":
        writer = writer.option("truncate", "false").option("numRows", str(2 ** 31 - 1))
        path = None
    else:
        path = args.sink
    query = run_until_caught_up(writer, args.checkpoint, path, available_now=args.once)
    if not args.once:
        query.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    says = {"echo": "echo topic messages as `Type: ..., Data: ...` lines",
            "change-feed": "snapshot, then every later change, as lines",
            "timeline": "how the leaderboard stood after each batch of the topic",
            "report": "the leaderboard report over the topic's messages",
            "dedup": "the first record of every name",
            "leaderboard": "group summary and top three over score records",
            "sync-table": "a copy of the player table",
            "sync-topic": "the player table as column messages on a topic"}
    commands = {name: sub.add_parser(name, help=text) for name, text in says.items()}
    for name in ("echo", "timeline", "report", "dedup", "leaderboard"):
        commands[name].add_argument("--source", help="folder of input files")
        commands[name].add_argument("--source-format", default="parquet")
    for name in ("change-feed", "sync-table", "sync-topic"):
        p = commands[name]
        p.add_argument("--players", help="player table location (files)")
        p.add_argument("--players-format", default="parquet", help="parquet, or jdbc (change-feed)")
        p.add_argument("--changes", help="folder of change-event files")
        p.add_argument("--changes-format", default="parquet",
                       help="parquet, json, or kafka (JSON events on --topic)")
        p.add_argument("--snapshot-at", default=jobs.PLAYERS_SNAPSHOT_AT)
    commands["change-feed"].add_argument("--players-option", action="append", default=[],
                                         help="option key=value of the player table's reader")
    commands["sync-topic"].add_argument("--target", action="append", default=[],
                                        help="path=<folder>, or Kafka's options as key=value")
    for name, p in commands.items():
        if name in ("echo", "change-feed"):
            p.add_argument("--sink", help="output folder")
            p.add_argument("--sink-format", default="parquet", help="parquet, json, text or console")
            p.add_argument("--checkpoint", required=True, help="shared checkpoint folder")
        else:
            p.add_argument("--work", required=True, help="shared folder for state and results")
        p.add_argument("--topic", help="Kafka topic to subscribe to")
        p.add_argument("--option", action="append", default=[], help="source option key=value")
        p.add_argument("--once", action="store_true", help="process what is present, then stop")
    args = parser.parse_args(argv)
    spark = build_session(f"podium-{args.job}")
    if args.job == "echo":
        _write(jobs.echo_lines(_topic_stream(spark, args)), args)
    elif args.job == "change-feed":
        if args.players_format == "jdbc":
            players = spark.read.format("jdbc").options(
                **_options(args.players_option)).load()
        else:
            players = spark.read.schema(PLAYERS).parquet(args.players)
        # Kept as committed versions, so a restart after an interrupted start writes it again.
        VersionedResult(spark, f"{args.sink}/snapshot").once("lines", jobs.snapshot_lines(players))
        stream = _change_stream(spark, args)
        args.sink = f"{args.sink}/changes"
        _write(jobs.change_lines(stream, args.snapshot_at), args)
    else:
        _follow(spark, args)


if __name__ == "__main__":
    main()
