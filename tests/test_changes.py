"""Change-feed operators: the seed session of five rows and three changes, key changes,
and replay checked against a sequential plain-Python replay of the stored log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from podium.operators import changes
from podium.plans import jobs
from podium.sources.tables import PLAYER_CHANGES, PLAYERS, read_table
from tests.conftest import data_dir

AT = "2026-08-01 00:00:00"
T0 = dt.datetime(2026, 8, 1)


def seed(spark):
    players = spark.createDataFrame(
        [(1, "Alex", "Austria", 7), (2, "Peter", "US", 2), (3, "Josef", "US", 8),
         (4, "Max", "Austria", 4), (5, "Peter", "US", 2)], PLAYERS)
    t = T0 + dt.timedelta(hours=1)
    log = spark.createDataFrame([
        (10, t, "c", None, (6, "Mary", "Italy", 9)),
        (11, t, "u", (1, "Alex", "Austria", 7), (1, "Alex", "Austria", 10)),
        (12, t, "d", (2, "Peter", "US", 2), None),
        (12, t, "d", (2, "Peter", "US", 2), None),   # a replayed copy
    ], PLAYER_CHANGES)
    return players, log


def test_change_feed_lines(spark):
    players, log = seed(spark)
    events = changes.initial(players, log, AT)
    lines = changes.changelog_lines(changes.changelog(events)).collect()
    ordered = sorted(lines, key=lambda r: (r.lsn is not None, r.lsn or 0, r.step, r.id))
    assert [r.line for r in ordered] == [
        "+I[1, Alex, Austria, 7]", "+I[2, Peter, US, 2]", "+I[3, Josef, US, 8]",
        "+I[4, Max, Austria, 4]", "+I[5, Peter, US, 2]", "+I[6, Mary, Italy, 9]",
        "-U[1, Alex, Austria, 7]", "+U[1, Alex, Austria, 10]", "-D[2, Peter, US, 2]"]


def test_current_state_and_its_leaderboard(spark):
    players, log = seed(spark)
    current = changes.current_state(players, log, AT)
    assert sorted(r.id for r in current.collect()) == [1, 3, 4, 5, 6]
    board = {r.nationality: (r.average_score, r.top_player, r.is_best)
             for r in jobs.leaderboard_of_table(current).collect()}
    assert board == {"Austria": (7.0, "Alex (10)", False), "US": (5.0, "Josef (8)", False),
                     "Italy": (9.0, "Mary (9)", True)}


def test_key_change_moves_the_row(spark):
    players = spark.createDataFrame([], PLAYERS)
    t = T0 + dt.timedelta(hours=1)
    log = spark.createDataFrame([(1, t, "c", None, (2, "A", "X", 1)),
                                 (2, t, "u", (2, "A", "X", 1), (9, "A", "X", 1))], PLAYER_CHANGES)
    assert [r.id for r in changes.current_state(players, log, AT).collect()] == [9]


def test_audit_names_the_first_fault_of_a_change(spark):
    players, _ = seed(spark)
    t = T0 + dt.timedelta(hours=1)
    alex, josef, new = (1, "Alex", "Austria", 7), (3, "Josef", "US", 8), (9, "Eve", None, None)
    log = spark.createDataFrame([
        (1, t, "u", alex, (1, "Alex", "Austria", 8)),
        (2, t, "u", alex, (1, "Alex", "Austria", 9)),          # differs from what lsn 1 left
        (3, t, "c", None, new), (4, t, "d", new, None), (5, t, "d", new, None),  # missing
        (5, t, "d", new, None),                                # a replayed copy
        (6, t, "c", None, josef),                              # exists
        (7, t, "u", josef, (4, "Josef", "US", 8)),             # moves to an id that is taken
        (8, t, "u", None, josef), (9, t, "d", josef, None),    # lacks an image, but counts
        (10, T0, "d", (77, None, None, None), None)], PLAYER_CHANGES)
    for span in (1, 3, 1 << 16):
        found = {r.lsn: (r.id, r.fault) for r in changes.audit(players, log, AT, span).collect()}
        assert found == {2: (1, "differs"), 5: (9, "missing"), 6: (3, "exists"), 7: (4, "exists")}


def test_older_changes_in_the_snapshot_are_not_replayed(spark):
    players, _ = seed(spark)
    log = spark.createDataFrame([(1, T0, "d", (1, "Alex", "Austria", 7), None)], PLAYER_CHANGES)
    assert changes.current_state(players, log, AT).count() == 5


def test_quarantine_reasons(spark):
    t = T0 + dt.timedelta(hours=1)
    row = (1, "A", "X", 1)
    log = spark.createDataFrame([
        (1, t, "x", None, row), (2, t, "c", row, row), (3, t, "u", None, row),
        (4, t, "d", None, None), (5, t, "c", None, (None, "A", "X", 1)), (6, t, "d", row, None),
        (7, t, "C", None, row)], PLAYER_CHANGES)
    valid, rejected = changes.quarantine(log)
    assert {r.lsn: r.reason for r in rejected.collect()} == {
        1: "bad_op", 2: "bad_images", 3: "bad_images", 4: "bad_images", 5: "null_key",
        7: "bad_op"}
    assert [r.lsn for r in valid.collect()] == [6]


def python_replay(players, log, until=None):
    """Apply distinct changes after the snapshot in lsn order, one at a time."""
    table = {p["id"]: p for p in players}
    seen = {}
    for c in log:
        seen[c["lsn"]] = c
    for lsn in sorted(seen):
        c = seen[lsn]
        ts = c["ts"].replace(tzinfo=None)
        if ts <= T0 or (until is not None and ts > until):
            continue
        if c["op"] in ("u", "d") and c["before"] is not None:
            table.pop(c["before"]["id"], None)
        if c["op"] in ("c", "u") and c["after"] is not None:
            table[c["after"]["id"]] = c["after"]
    return {(r["id"], r["name"], r["nationality"], r["score"]) for r in table.values()
            if r["id"] is not None}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_matches_sequential_application(spark, scale):
    players = read_table(spark, data_dir(scale), "players")
    log = read_table(spark, data_dir(scale), "player_changes")
    p_rows = [r.asDict(recursive=True) for r in players.collect()]
    l_rows = [r.asDict(recursive=True) for r in log.collect()]
    current = {tuple(r) for r in changes.current_state(players, log, AT).collect()}
    assert current == python_replay(p_rows, l_rows)
    mid = dt.datetime(2026, 8, 15)
    as_of = {tuple(r) for r in changes.current_state(players, log, AT,
                                                     until="2026-08-15 00:00:00").collect()}
    assert as_of == python_replay(p_rows, l_rows, until=mid)
    open_versions = {(r.id, r.name, r.nationality, r.score)
                     for r in changes.versions(players, log, AT).where(F.col("valid_to").isNull())
                     .collect()}
    assert open_versions == current


def test_changelog_row_count_law(spark):
    log = read_table(spark, data_dir("sf0.01"), "player_changes")
    counts = {r.op: r.events for r in changes.op_counts(log).collect()}
    rows = changes.changelog(changes.replay_dedup(log)).count()
    assert rows == counts.get("c", 0) + 2 * counts.get("u", 0) + counts.get("d", 0)


@pytest.mark.parametrize("span", [1, 7, 1 << 40])
def test_versions_do_not_depend_on_the_lsn_range_width(spark, span):
    players = read_table(spark, data_dir("sf0.001"), "players")
    log = read_table(spark, data_dir("sf0.001"), "player_changes")
    base = changes.versions(players, log, AT, lsn_span=1 << 20).collect()
    got = changes.versions(players, log, AT, lsn_span=span).collect()
    assert sorted(map(str, got)) == sorted(map(str, base))


def test_change_events_from_topic_messages(spark):
    import json
    # Made-up change events as a producer would publish them.
    values = [
        {"lsn": 1, "ts": "2026-08-01T01:00:00.000000+00:00", "op": "c", "before": None,
         "after": {"id": 7, "name": "Zoë", "nationality": "X", "score": 5}},
        {"lsn": 2, "ts": "2026-08-01T02:00:00.000000+00:00", "op": "d",
         "before": {"id": 7, "name": "Zoë", "nationality": "X", "score": 5}, "after": None},
    ]
    msgs = spark.createDataFrame([(json.dumps(v).encode(),) for v in values] + [(None,)],
                                 "value binary")
    events = changes.events_from_messages(msgs)
    rows = sorted(events.collect(), key=lambda r: r.lsn)
    assert [(r.lsn, r.op, r.ts) for r in rows] == [
        (1, "c", dt.datetime(2026, 8, 1, 1)), (2, "d", dt.datetime(2026, 8, 1, 2))]
    assert rows[0].after.name == "Zoë" and rows[1].after is None
    players = spark.createDataFrame([], PLAYERS)
    assert changes.current_state(players, events, AT).count() == 0
    broken = spark.createDataFrame([(b"{not json",)], "value binary")  # made up: a corrupt value
    with pytest.raises(Exception):
        changes.events_from_messages(broken).collect()
