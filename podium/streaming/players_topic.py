"""Publish the player table as column messages, and again whatever later changes touch.

Players are put into batches of `width` neighbouring ids. Each batch's players, deleted ones
included, are the state of one streaming group, so late and replayed changes find what they would
otherwise undo. A micro-batch publishes three messages for every batch whose lists it changed; a
batch that lost its last player gets empty lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from podium.operators import changes, envelopes
from podium.session import fresh_dir
from podium.sources.tables import PLAYER_CHANGES, PLAYERS, SCORE_TOPIC, read_if_present
from podium.streaming.runner import file_stream, run_until_caught_up, table_glob

WIDTH = 100
_ROW = ("phase", "lsn", "step", "alive", "name", "score", "nationality")
_LISTS = "batch_id bigint, names array<string>, scores array<bigint>, nationalities array<string>"
_EPOCH_BITS = 40  # offsets of one micro-batch's messages lie below these bits


def _lists(players: dict[int, tuple]) -> tuple[list, list, list]:
    """Names, scores and nationalities of the players present, in id order."""
    live = [players[k][4:] for k in sorted(players) if players[k][3]]
    return [r[0] for r in live], [r[1] for r in live], [r[2] for r in live]


def _plain(value):
    return None if pd.isna(value) else value


def republished(key: tuple, frames: Iterator[pd.DataFrame],
                state: GroupState) -> Iterator[pd.DataFrame]:
    """One batch of players: take in its new actions, and return its lists if they changed."""
    players = {r[0]: tuple(r[1:]) for r in state.get[0]} if state.exists else {}
    before = _lists(players)
    for frame in frames:
        actions = zip(*(frame[column].tolist() for column in ("id", *_ROW)))
        for player, phase, lsn, step, alive, name, score, nationality in actions:
            if player not in players or players[player][:3] < (phase, lsn, step):
                players[player] = (phase, lsn, step, alive, _plain(name),
                                   None if pd.isna(score) else int(score), _plain(nationality))
    state.update(([(k, *v) for k, v in players.items()],))
    after = _lists(players)
    if after != before:
        yield pd.DataFrame({"batch_id": [int(key[0])], "names": [after[0]], "scores": [after[1]],
                            "nationalities": [after[2]]})


def changed_batches(players: DataFrame, log: DataFrame, snapshot_at: str,
                    width: int = WIDTH) -> DataFrame:
    """Stream of (batch_id, names, scores, nationalities) for each batch that changed, from a
    stream of the table's rows and one of its changes."""
    actions = changes.actions(players, changes.after_snapshot(log, snapshot_at, distinct=False))
    batch = F.expr(f"(id - pmod(id, {int(width)})) div {int(width)}")
    rows = actions.where("id is not null").select(
        batch.alias("batch_id"), "id", F.col("ord.phase").alias("phase"),
        F.coalesce("lsn", F.lit(-1)).alias("lsn"), F.col("ord.step").alias("step"), "alive",
        "name", F.col("score").cast("bigint").alias("score"), "nationality")
    state = ("players array<struct<id:bigint,phase:int,lsn:bigint,step:int,alive:boolean,"
             "name:string,score:bigint,nationality:string>>")
    return rows.groupBy("batch_id").applyInPandasWithState(
        republished, _LISTS, state, "update", GroupStateTimeout.NoTimeout)


def follow_players(players: DataFrame, log: DataFrame, target: dict[str, str], checkpoint: str,
                   snapshot_at: str, width: int = WIDTH, once: bool = True) -> None:
    """Publish the changed batches of both streams to `target`: the `path` of a topic folder, or
    the options of a Kafka topic."""
    def write(batches: DataFrame, epoch: int) -> None:
        if "path" not in target:
            envelopes.publish(envelopes.encode_batches(batches), target)
            return
        # Numbering the messages reads them twice. Kept on disk, the groups' states are worked out once.
        batches.persist(StorageLevel.DISK_ONLY)
        try:
            messages = envelopes.encode_batches(batches)
            envelopes.publish(envelopes.as_topic(messages, target.get("topic", "players"),
                                                 epoch << _EPOCH_BITS), target)
        finally:
            batches.unpersist()

    stream = changed_batches(players, log, snapshot_at, width)
    run_until_caught_up(stream.writeStream.outputMode("update").foreachBatch(write), checkpoint,
                        available_now=once)


def published(spark: SparkSession, topic: str) -> DataFrame:
    """The lists of every batch with a player left, from the last messages of a topic folder."""
    messages = read_if_present(spark, SCORE_TOPIC, topic)
    if messages is None:
        return spark.createDataFrame([], _LISTS)
    return envelopes.complete(envelopes.assemble(envelopes.typed(
        envelopes.route(envelopes.decode(messages)))))


def players_topic_sync(spark: SparkSession, folder: str, work: str | None = None,
                       max_files: int | None = None, width: int = WIDTH,
                       snapshot_at: str = "2026-08-01 00:00:00") -> DataFrame:
    """The player table as the column messages published for it, one row per batch of ids."""
    work = work.rstrip("/") if work else fresh_dir(spark, "players_topic_sync")
    players = file_stream(spark, table_glob(folder, "players"), PLAYERS)
    log = file_stream(spark, table_glob(folder, "player_changes"), PLAYER_CHANGES,
                      max_files_per_trigger=max_files)
    follow_players(players, log, {"path": f"{work}/topic"}, f"{work}/checkpoint", snapshot_at, width)
    return published(spark, f"{work}/topic")
