"""Leaderboard operators on the five sample records and on the edge cases of ordering,
ties, nulls and rounding."""

import pytest
from pyspark.sql import functions as F

from podium.functions.labels import one_decimal, score_label
from podium.operators import leaderboard as lb
from podium.plans import report

SCHEMA = "seq bigint, name string, score bigint, nationality string"
SAMPLE = [(0, "Alex", 7, "Austria"), (1, "Peter", 2, "US"), (2, "Josef", 8, "US"),
          (3, "Max", 4, "Austria"), (4, "Peter", 2, "US")]


def records(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def board_of(spark, rows, partitions=None):
    df = records(spark, rows)
    if partitions:
        df = df.repartition(partitions)
    return report.build(df)


def lines(board):
    order = {"group": 0, "best": 1, "top": 2}
    rows = board and report.report_lines(board).collect()
    return [r.line for r in sorted(rows, key=lambda r: (order[r.section], r.position))]


def test_dedup_keeps_first_record_in_order(spark):
    kept = lb.first_per_name(records(spark, SAMPLE)).orderBy("seq").collect()
    assert [(r.seq, r.name) for r in kept] == [(0, "Alex"), (1, "Peter"), (2, "Josef"), (3, "Max")]


def test_group_members(spark):
    members = {r.nationality: [m.name for m in r.members]
               for r in lb.group_members(lb.first_per_name(records(spark, SAMPLE))).collect()}
    assert members == {"Austria": ["Alex", "Max"], "US": ["Peter", "Josef"]}


def test_average_top_and_summary(spark):
    board = board_of(spark, SAMPLE)
    avg = {r.nationality: r.average_score for r in lb.group_average(board.stats).collect()}
    assert avg == pytest.approx({"Austria": 5.5, "US": 5.0})
    top = {r.nationality: (r.name, r.score) for r in lb.group_top(board.leaders).collect()}
    assert top == {"Austria": ("Alex", 7), "US": ("Josef", 8)}
    summary = {(r.nationality, r.average_score, r.top_player)
               for r in board.summary.collect()}
    assert summary == {("Austria", 5.5, "Alex (7)"), ("US", 5.0, "Josef (8)")}


def test_overall_summary(spark):
    board = board_of(spark, SAMPLE)
    row = lb.overall_summary(board.stats, board.top).collect()
    assert len(row) == 1
    assert (row[0].best_group.nationality, row[0].best_group.average_score) == ("Austria", 5.5)
    assert row[0].top_three_individuals == ["Josef (8)", "Alex (7)", "Max (4)"]


def test_report_lines_of_the_sample(spark):
    assert lines(board_of(spark, SAMPLE)) == [
        "Austria: Avg=5.5, Top=Alex (7)", "US: Avg=5.0, Top=Josef (8)",
        "Best Group: Austria (Avg=5.5)", "Top Three: Josef (8), Alex (7), Max (4)"]


@pytest.mark.parametrize("partitions", [None, 1, 7])
def test_conflicting_duplicate_keeps_first_whatever_it_holds(spark, partitions):
    rows = [(0, "A", 1, "X"), (1, "A", 9, "Y"), (2, "a", 3, "X")]
    board = board_of(spark, rows, partitions)
    assert {(r.seq, r.name) for r in board.kept.collect()} == {(0, "A"), (2, "a")}
    assert [r.nationality for r in board.stats.collect()] == ["X"]


@pytest.mark.parametrize("partitions", [None, 3])
def test_ties_go_to_group_order_then_record_order(spark, partitions):
    rows = [(0, "A", 1, "X"), (1, "B", 5, "Y"), (2, "C", 5, "X"), (3, "D", 5, "Y"),
            (4, "E", 5, "X")]
    board = board_of(spark, rows, partitions)
    top = {r.nationality: r.name for r in lb.group_top(board.leaders).collect()}
    assert top == {"X": "C", "Y": "B"}
    assert [r.name for r in board.top.orderBy("rank").collect()] == ["C", "E", "B"]


def test_tied_groups_with_fewer_than_three_rows(spark):
    board = board_of(spark, [(0, "A", 4, "Z"), (1, "B", 4, "M")])
    assert [r.nationality for r in lb.best_group(board.stats).collect()] == ["Z"]
    assert [r.name for r in board.top.orderBy("rank").collect()] == ["A", "B"]


def test_dropped_duplicate_never_sets_group_order(spark):
    board = board_of(spark, [(0, "A", 1, "X"), (1, "A", 1, "Z"), (2, "B", 4, "Y"), (3, "C", 4, "Z")])
    assert [r.nationality for r in lb.best_group(board.stats).collect()] == ["Y"]


def test_one_decimal_rounds_the_binary_value_half_to_even(spark):
    values = [5.25, 2.75, 0.35, 0.45, 1234.25, -0.04, 5.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(one_decimal(F.col("x")).alias("t")).collect()]
    assert got == [f"{v:.1f}" for v in values] == ["5.2", "2.8", "0.3", "0.5", "1234.2",
                                                   "-0.0", "5.5"]


def test_label_prints_score_in_its_own_type(spark):
    df = spark.createDataFrame([("A", 7, 7.0, 10000000), (None, None, None, None)],
                               "name string, i bigint, d double, big bigint")
    got = df.select(score_label(F.col("name"), F.col("i")).alias("a"),
                    score_label(F.col("name"), F.col("d")).alias("b"),
                    score_label(F.col("name"), F.col("big")).alias("c")).collect()
    assert tuple(got[0]) == ("A (7)", "A (7.0)", "A (10000000)")
    assert tuple(got[1]) == ("None (None)", "None (None)", "None (None)")


def test_null_scores_never_rank(spark):
    board = board_of(spark, [(0, "A", None, "X"), (1, "B", 4, "X")])
    assert lines(board) == ["X: Avg=4.0, Top=B (4)", "Best Group: X (Avg=4.0)", "Top Three: B (4)"]


def test_null_name_is_one_name(spark):
    board = board_of(spark, [(0, None, 1, "X"), (1, None, 2, "X")])
    assert lines(board)[0] == "X: Avg=1.0, Top=None (1)"


def test_group_with_only_null_scores_has_no_line(spark):
    board = board_of(spark, [(0, "A", None, "Q"), (1, "B", 3, "X")])
    assert lines(board) == ["X: Avg=3.0, Top=B (3)", "Best Group: X (Avg=3.0)", "Top Three: B (3)"]
    assert {r.nationality: r.average_score for r in lb.group_average(board.stats).collect()} == {
        "Q": None, "X": 3.0}


def test_empty_input_gives_no_rows(spark):
    board = board_of(spark, [])
    assert report.report_lines(board).count() == 0
    assert lb.overall_summary(board.stats, board.top).count() == 0
    assert board.summary.count() == 0


def test_null_nationality_is_a_group_everywhere(spark):
    rows = [(0, "A", 9, None), (1, "B", 2, "X"), (2, "C", 9, None)]
    board = board_of(spark, rows)
    assert [r.name for r in board.top.orderBy("rank").collect()] == ["A", "C", "B"]
    ungrouped = {(r.name, r.group_seq) for r in lb.ungroup(board.kept, board.stats).collect()}
    assert ungrouped == {("A", 0), ("B", 1), ("C", 0)}
    assert lines(board)[0] == "None: Avg=9.0, Top=A (9)"


def test_ranking_and_best_flag(spark):
    rows = [(0, "A", 5, "X"), (1, "B", 9, "Y"), (2, "C", 5, "Z")]
    board = board_of(spark, rows)
    ranks = [(r.rank, r.nationality) for r in lb.group_ranking(board.stats).orderBy("rank").collect()]
    assert ranks == [(1, "Y"), (2, "X"), (3, "Z")]
    flags = {r.nationality: r.is_best
             for r in lb.with_best_flag(board.summary).collect()}
    assert flags == {"X": False, "Y": True, "Z": False}


def test_dedup_is_idempotent_and_order_free(spark):
    rows = [(i, f"n{i % 7}", i % 11, f"g{i % 3}") for i in range(60)]
    once = lb.first_per_name(records(spark, rows))
    twice = lb.first_per_name(once)
    shuffled = lb.first_per_name(records(spark, list(reversed(rows))).repartition(5))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())
