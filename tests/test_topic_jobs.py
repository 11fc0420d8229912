"""Jobs that follow or feed the topic: the leaderboard's timeline, and the published player table."""

import json

import pytest
from pyspark.sql import functions as F

from podium.operators import envelopes
from podium.operators.timeline import timeline
from podium.plans.sql import load
from podium.sources.tables import PLAYER_CHANGES, PLAYERS, SCORE_TOPIC, read_table
from podium.streaming.players_topic import players_topic_sync, published
from podium.streaming.topic_boards import leaderboard_timeline
from tests.compare import same
from tests.conftest import data_dir
from tests.test_streaming import land, rows


def messages(spark, columns, first_offset=0):
    """Made-up column messages (type, batch_id, data)."""
    return spark.createDataFrame(
        [(t.encode(), json.dumps({"type": t, "batch_id": b, "data": d}).encode(), "athlete-scores", 0,
          first_offset + k, None, 0) for k, (t, b, d) in enumerate(columns)], SCORE_TOPIC)


def whole(batch, names, scores, nationalities):
    return [("name", batch, names), ("score", batch, scores), ("nationality", batch, nationalities)]


@pytest.mark.parametrize("width", [1, 5, 1024])
def test_timeline_equals_every_prefix_computed_anew(spark, width):
    folder = data_dir("odd")
    valid, _ = envelopes.quarantine(read_table(spark, folder, "score_topic"))
    records = envelopes.positional_join(envelopes.complete(envelopes.assemble(envelopes.typed(valid))))
    ok, message = same(timeline(records, width), folder, load("leaderboard_timeline"))
    assert ok, message
    assert timeline(records.limit(0), width).collect() == []


def test_timeline_follows_the_topic_across_restarts(spark, tmp_path):
    source = data_dir("sf0.001")
    parts = [spark.read.schema(SCORE_TOPIC).parquet(p) for p in split_table_of(spark, source, tmp_path)]
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{tmp_path}/part-{k}")
    work = f"{tmp_path}/work"
    for k in (2, 0, 1):
        land([f"{tmp_path}/part-{k}"], tmp_path, "score_topic")
        found = leaderboard_timeline(spark, str(tmp_path), work=work)
    ok, message = same(found, source, load("leaderboard_timeline"))
    assert ok, message


def split_table_of(spark, source, folder):
    stored = read_table(spark, source, "score_topic")
    stored.withColumn("part", F.pmod(F.xxhash64("offset"), F.lit(3))).write.partitionBy("part").parquet(
        f"{folder}/staged")
    return [f"{folder}/staged/part={k}" for k in range(3)]


def test_timeline_corrects_later_rows(spark, tmp_path):
    first = whole(5, ["Ann", "Bo"], [9, None], ["X", "Y"]) + whole(7, ["Ann", "Cy"], [1, 4], ["Y", None])
    early = whole(-3, ["Ann"], [2], ["X"])
    emptied = [("name", 5, [])]
    work, seen = f"{tmp_path}/work", []
    for k, part in enumerate((first, early, emptied)):
        messages(spark, part, 100 * k).coalesce(1).write.parquet(f"{tmp_path}/part-{k}")
        land([f"{tmp_path}/part-{k}"], tmp_path, "score_topic")
        found = leaderboard_timeline(spark, str(tmp_path), work=work)
        seen.append(sorted(tuple(r) for r in found.collect()))
    assert seen[0] == [(5, 2, "X", 9.0, ["Ann (9)"]), (7, 3, "X", 9.0, ["Ann (9)", "Cy (4)"])]
    assert seen[1] == [(-3, 1, "X", 2.0, ["Ann (2)"]), (5, 2, "X", 2.0, ["Ann (2)"]),
                       (7, 3, None, 4.0, ["Cy (4)", "Ann (2)"])]
    assert seen[2] == [seen[1][0], (7, 2, None, 4.0, ["Cy (4)", "Ann (2)"])]


def test_only_touched_batches_are_published_again(spark, tmp_path):
    """Made-up players: one batch loses its last player, one is renamed, one stays as it is."""
    from datetime import datetime
    players = [(5, "Ann", "X", 1), (105, "Bo", None, None), (250, None, "Y", 3), (251, "Cy", "Y", 4)]
    after, before = datetime(2026, 8, 2), datetime(2026, 7, 2)
    log = [(1, before, "d", players[3], None), (7, after, "d", players[0], None),
           (8, after, "u", players[1], (105, "Bob", None, 7)), (8, after, "u", players[1], (105, "Bob", None, 7))]
    spark.createDataFrame(players, PLAYERS).coalesce(1).write.parquet(f"{tmp_path}/staged-players")
    land([f"{tmp_path}/staged-players"], tmp_path, "players")
    spark.createDataFrame(log[:1], PLAYER_CHANGES).coalesce(1).write.parquet(f"{tmp_path}/staged-a")
    spark.createDataFrame(log[1:], PLAYER_CHANGES).coalesce(1).write.parquet(f"{tmp_path}/staged-b")
    work = f"{tmp_path}/work"
    land([f"{tmp_path}/staged-a"], tmp_path, "player_changes")
    first = players_topic_sync(spark, str(tmp_path), work=work)
    assert rows(first.select("batch_id", F.size("names"))) == [(0, 1), (1, 1), (2, 2)]
    sent = spark.read.parquet(f"{work}/topic").count()
    land([f"{tmp_path}/staged-b"], tmp_path, "player_changes")
    second = sorted(tuple(r) for r in players_topic_sync(spark, str(tmp_path), work=work).collect())
    assert second == [(1, ["Bob"], [7], [None]), (2, [None, "Cy"], [3, 4], ["Y", "Y"])]
    topic = spark.read.parquet(f"{work}/topic")
    assert topic.count() == sent + 6 and topic.select("partition", "offset").distinct().count() == sent + 6
    assert published(spark, f"{tmp_path}/never-written").collect() == []


def test_players_are_taken_in_once(spark, tmp_path, monkeypatch):
    """Made-up players in two batches: publishing must not work out a batch's state again."""
    from podium.streaming import players_topic

    taken, whole_batch = spark.sparkContext.accumulator(0), players_topic.republished

    def counted(key, frames, state):
        taken.add(1)
        return whole_batch(key, frames, state)

    monkeypatch.setattr(players_topic, "republished", counted)
    spark.createDataFrame([(5, "Ann", "X", 1), (105, "Bo", None, None)], PLAYERS).coalesce(1).write.parquet(
        f"{tmp_path}/players.parquet")
    spark.createDataFrame([], PLAYER_CHANGES).coalesce(1).write.parquet(f"{tmp_path}/player_changes.parquet")
    found = players_topic_sync(spark, str(tmp_path), work=f"{tmp_path}/work")
    assert rows(found) == [(0, ["Ann"], [1], ["X"]), (1, ["Bo"], [None], [None])]
    assert taken.value == 2


def test_the_last_action_on_a_player_counts_whatever_the_order():
    """Made-up actions on one batch: unordered, repeated and late ones, and null names and scores."""
    import pandas as pd

    from podium.streaming.players_topic import republished

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    columns = ["batch_id", "id", "phase", "lsn", "step", "alive", "name", "score", "nationality"]
    state = State()

    def lists(*frames):
        found = list(republished((0,), iter(pd.DataFrame(f, columns=columns) for f in frames), state))
        return [tuple(frame.iloc[0]) for frame in found]

    renamed = (0, 7, 1, 5, 1, True, None, None, "Y")
    assert lists([renamed, (0, 7, 1, 5, 0, False, "Ann", 3, "X"), (0, 7, 0, -1, 1, True, "Ann", 3, "X"), renamed],
                 [(0, 2, 0, -1, 1, True, "Bo", 4, None)]) == [(0, ["Bo", None], [4, None], [None, "Y"])]
    assert lists([(0, 7, 1, 4, 0, False, "Ann", 3, "X"), renamed]) == []
    assert lists([(0, 2, 1, 9, 0, False, "Bo", 4, None), (0, 7, 1, 6, 0, False, None, None, "Y")]) == [
        (0, [], [], [])]
