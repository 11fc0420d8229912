"""Laws the jobs keep on the stored tables."""

import pytest
from pyspark.sql import functions as F

from podium.operators import changes
from podium.operators import leaderboard as lb
from podium.plans import jobs, report
from podium.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_group_members_and_ungroup_cover_every_kept_record_once(spark, scale):
    records = read_table(spark, data_dir(scale), "score_records")
    board = report.build(records)
    names = records.select("name").distinct().count()
    sizes = lb.group_members(board.kept).select(F.sum(F.size("members"))).collect()[0][0]
    assert sizes == names
    flat = lb.ungroup(board.kept, board.stats).drop("group_seq")
    assert sorted(map(tuple, flat.collect()), key=str) == sorted(
        map(tuple, board.kept.select("seq", "name", "score", "nationality").collect()), key=str)


@pytest.mark.parametrize("k", [1, 5, 40])
def test_top_k_equals_a_full_sort(spark, k):
    records = read_table(spark, data_dir("sf0.01"), "score_records")
    board = report.build(records, k=k)
    kept = [r for r in board.kept.collect() if r.score is not None]
    first_seen = {}
    for r in sorted(board.kept.collect(), key=lambda r: r.seq):
        first_seen.setdefault(r.nationality, r.seq)
    want = sorted(kept, key=lambda r: (-r.score, first_seen[r.nationality], r.seq))[:k]
    got = board.top.orderBy("rank").collect()
    assert [r.seq for r in got] == [r.seq for r in want]
    assert [r.rank for r in got] == list(range(1, len(want) + 1))
    ranged = lb.best_records(board.kept, board.stats, k).orderBy("rank").collect()
    assert [tuple(r) for r in ranged] == [tuple(r) for r in got]


def test_top_k_of_any_size(spark):
    found = jobs.top_k(spark, data_dir("sf0.001"), k=10_000_000)
    kept = jobs.dedup_first(spark, data_dir("sf0.001")).where("score is not null").count()
    assert found.count() == found.agg(F.max("rank")).first()[0] == kept


def test_replay_dedup_is_idempotent(spark):
    log = read_table(spark, data_dir("odd"), "player_changes")
    once = changes.replay_dedup(log)
    assert once.count() == log.select("lsn").distinct().count()
    assert sorted(map(str, changes.replay_dedup(once).collect())) == sorted(map(str, once.collect()))
