"""Daily standings, losses on the topic, and the size of the deduplication state."""

import datetime as dt

from podium.operators import leaderboard as lb
from podium.operators.reconciliation import reconcile
from podium.operators.standings import daily_standings
from podium.sources.tables import PLAYER_CHANGES, PLAYERS
from podium.plans.sql import load

AT = "2026-08-01 00:00:00"


def _at(day: int) -> dt.datetime:
    return dt.datetime(2026, 8, day, 12, tzinfo=dt.timezone.utc)


def test_standings_follow_the_lowest_id_of_a_name(spark):
    players = spark.createDataFrame([(1, "Ann", "X", 9), (2, "Ann", "Y", 5), (3, "Bo", "Y", 4)],
                                    "id long, name string, nationality string, score long")
    players = players.select(*[f.name for f in PLAYERS.fields])
    changes = spark.createDataFrame([
        (1, _at(2), "d", (1, "Ann", "X", 9), None),
        (2, _at(4), "c", None, (1, "Ann", "X", 1)),
        (2, _at(4), "c", None, (1, "Ann", "X", 1))],
        "lsn long, ts timestamp, op string, before struct<id:long,name:string,nationality:string,"
        "score:long>, after struct<id:long,name:string,nationality:string,score:long>")
    changes = changes.select(*[f.name for f in PLAYER_CHANGES.fields])
    got = {(r.day.day, r.nationality): (r.average_score, r.top_player, r.place, r.moved)
           for r in daily_standings(players, changes, AT).collect()}
    assert got == {(2, "Y"): (4.5, "Ann (5)", 1, None), (4, "Y"): (4.0, "Bo (4)", 1, 0),
                   (4, "X"): (1.0, "Ann (1)", 2, None)}
    assert daily_standings(players, changes.limit(0), AT).count() == 0


def test_lowest_row_of_each_name_over_time(spark):
    """Made-up holdings of names: some are given up, taken again, or shared by many ids; null is a name."""
    import random

    from podium.operators.standings import _counted

    pick, first = random.Random(5), dt.date(2026, 8, 1)
    held = []

    def day(n):
        return None if n is None else first + dt.timedelta(n)

    for player in range(300):
        begin = pick.choice([0, 0, 0, pick.randrange(12)])
        end = pick.choice([None, begin + pick.randint(1, 8)])
        name = pick.choice(["Ann", None, f"N{player % 40}", f"N{player % 40}"])
        held.append((player, begin, end, name, pick.choice(["X", None]), pick.choice([3, None])))
    rows = spark.createDataFrame([(k, day(a), day(b), *row) for k, a, b, *row in held],
                                 "id long, day date, until date, name string, nationality string, score int")
    want = {}
    for player, begin, end, name, *rest in held:
        for n in range(begin, 20 if end is None else end):
            want.setdefault((name, n), (player, *rest))
    counted = _counted(rows)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2
    found = [((r.row.name, n), (r.row.id, r.row.nationality, r.row.score)) for r in counted.collect()
             for n in range((r.day - first).days, 20 if r.until is None else (r.until - first).days)]
    assert len(found) == len(want) and dict(found) == want


def test_standings_with_repeated_players_and_changes(spark):
    """Made-up rows that come twice, a change on the first day, and one whose day is later than the next's."""
    players = spark.createDataFrame([(1, "Ann", "X", 9), (1, "Ann", "X", 9), (2, None, None, 5), (3, "Bo", "X", None)],
                                    PLAYERS)
    log = [(5, _at(2), "u", (1, "Ann", "X", 9), (1, "Ann", "X", 4)), (7, _at(2), "u", (1, "Ann", "X", 4), (1, "Ann", "X", 6)),
           (9, _at(3), "d", (2, None, None, 5), None), (8, _at(4), "c", None, (2, "Late", None, 1))]
    got = sorted((r.day.day, r.nationality or "", r.average_score, r.top_player, r.place, r.moved)
                 for r in daily_standings(players, spark.createDataFrame(log * 2, PLAYER_CHANGES), AT).collect())
    assert got == [(2, "", 5.0, "None (5)", 2, None), (2, "X", 6.0, "Ann (6)", 1, None),
                   (3, "X", 6.0, "Ann (6)", 1, 0), (4, "X", 6.0, "Ann (6)", 1, 0)]


def test_reconciliation_treats_nulls_as_equal(spark):
    feed = spark.createDataFrame([(2, "Ann", 1, None), (1, "Ann", None, None), (3, None, 1, "X")],
                                 "seq long, name string, score long, nationality string")
    table = spark.createDataFrame([(5, "Ann", None, None), (6, "Bo", None, None)],
                                  "id long, name string, score long, nationality string")
    assert [tuple(r) for r in reconcile(feed, table).collect()] == [
        ("Bo", "table_only", None, None, None, None)]


def test_names_held_across_ranges(spark):
    kept = spark.createDataFrame([(s,) for s in (-1, 0, 1, 25, 26, 99)], "seq long")
    got = sorted(tuple(r) for r in lb.names_held(kept, width=10, span=2).collect())
    assert got == [(-1, 1, 1), (0, 2, 3), (2, 2, 5), (9, 1, 6)]
