"""Standings from a player table and its change feed: of the nationalities day by day, and of all
athletes.

For the days, the table is never rebuilt for each day. An id's row, the row that counts for a name, and a
nationality's figures each become intervals of days in which nothing changes. Intervals with the
same bounds are combined before they are spread over their days, so that most players, who never
change, cost one row each whatever the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.labels import score_label
from podium.operators import changes as ch
from podium.operators import leaderboard as lb
from podium.operators.ranking import numbered


def utc_day(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def _until_next(rows: DataFrame, key: str) -> DataFrame:
    """Add `until`, the day of the key's next row."""
    return rows.withColumn("until", F.lead("day").over(Window.partitionBy(key).orderBy("day")))


def _row_intervals(players: DataFrame, later: DataFrame, first_day: Column) -> DataFrame:
    """(id, day, until, name, nationality, score): the rows that each id has at the days' ends.
    A change counts from its day on, unless one with a higher lsn is already in."""
    acts = (ch.actions(players, later).where(F.col("id").isNotNull())
            .withColumn("day", F.coalesce(utc_day(F.col("ts")), first_day)))
    row = F.struct("ord", "alive", "name", "nationality", "score")
    # An id may have many changes in a day, but only one row in the table.
    last = (acts.where("ord.phase > 0").groupBy("id", "day").agg(F.max(row).alias("row"))
            .unionByName(acts.where("ord.phase = 0").select("id", "day", row.alias("row"))))
    so_far = F.max("row").over(Window.partitionBy("id").orderBy("day"))
    return (_until_next(last.withColumn("row", so_far), "id")
            .where("row.alive and (until is null or day < until)")
            .select("id", "day", "until", "row.name", "row.nationality", "row.score"))


def _counted(rows: DataFrame) -> DataFrame:
    """(day, until, row): each name's lowest-id row over time.

    Rows that a lower id outlasts from their first day on never count. Of the others, the lowest is
    found for each day on which one of them begins or ends."""
    held = rows.groupBy("name", "day", "until").agg(
        F.min(F.struct("id", "nationality", "score")).alias("row"))
    same_name = Window.partitionBy("name")
    lasting = F.min(F.when(F.col("until").isNull(), F.col("row.id"))).over(same_name.orderBy("day"))
    turns = F.array_union(F.collect_set("day").over(same_name), F.collect_set("until").over(same_name))
    at_turn = (held.withColumn("lasting", lasting).where("lasting is null or row.id <= lasting")
               .withColumn("turns", turns).select("name", "day", "until", "row", F.explode("turns").alias("turn"))
               .where("day <= turn and (until is null or turn <= until)"))
    # A row's end counts as a turn without it, so that a name nobody has any more ends too.
    lowest = at_turn.groupBy("name", F.col("turn").alias("day")).agg(
        F.min(F.when(F.col("until").isNull() | (F.col("turn") < F.col("until")), F.col("row"))).alias("row"))
    return _until_next(lowest, "name").where("row is not null").select(
        "day", "until", F.struct("row.id", "name", "row.nationality", "row.score").alias("row"))


def daily_standings(players: DataFrame, changes: DataFrame, snapshot_at: str) -> DataFrame:
    """One row per UTC day with a change after the snapshot and nationality with a score: day,
    nationality, average_score, top_player, place, and `moved`, the places gained since the listed
    day before (null when the nationality had none). No such change gives an empty table."""
    later = ch.after_snapshot(changes, snapshot_at, distinct=False)
    days = later.select(utc_day(F.col("ts")).alias("day")).distinct()
    first, last = days.agg(F.min("day"), F.max("day")).first()
    first_day, last_day = F.lit(first).cast("date"), F.lit(last).cast("date")

    best_first = F.when(F.col("row.score").isNotNull(), F.struct("row.score", -F.col("row.id")))
    periods = (_counted(_row_intervals(players, later, first_day))
               .groupBy("row.nationality", "day", "until").agg(
                   F.sum("row.score").alias("total"), F.count("row.score").alias("scored"),
                   F.min("row.id").alias("lowest_id"), F.max(best_first).alias("best"),
                   F.max_by("row", best_first).alias("top")))
    final_day = F.coalesce(F.date_sub("until", 1), last_day)
    daily = (periods.withColumn("day", F.explode(F.sequence("day", final_day)))
             .groupBy("day", "nationality").agg(
                 F.sum("total").alias("total"), F.sum("scored").alias("scored"),
                 F.min("lowest_id").alias("lowest_id"), F.max_by("top", "best").alias("top"))
             .where("scored > 0")
             .withColumn("average_score", F.col("total").cast("double") / F.col("scored")))

    # one row per listed day, so a window over all of them is small
    listed = days.withColumn("day_before", F.lag("day").over(Window.orderBy("day")))
    place = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("average_score"), "lowest_id"))
    before = Window.partitionBy("nationality").orderBy("day")
    return (daily.join(listed, "day").withColumn("place", place)
            .withColumn("moved", F.when(F.lag("day").over(before) == F.col("day_before"),
                                        F.lag("place").over(before) - F.col("place")))
            .select("day", "nationality", "average_score",
                    score_label(F.col("top.name"), F.col("top.score")).alias("top_player"),
                    "place", "moved"))


def placed_athletes(table: DataFrame) -> DataFrame:
    """(name, nationality, score, place, national_place) of a player table's athletes with a score.
    A name counts once, by its lowest id. Places go by score, then by the lowest id of the
    nationality, then by id. All rows are ordered by ranges: no task ranks a whole nationality."""
    kept = lb.first_per_name(table, order=("id",))
    groups = kept.groupBy(F.col("nationality").alias("of")).agg(F.min("id").alias("first_id"))
    scored = kept.where("score is not null").join(groups, F.expr("nationality <=> of")).drop("of")
    overall = numbered(scored, F.desc("score"), "first_id", "id")
    within = numbered(overall, "first_id", "place", name="in_order")
    starts = within.groupBy("first_id").agg(F.min("in_order").alias("start"))
    return within.join(starts, "first_id").select(
        "name", "nationality", "score", "place",
        (F.col("in_order") - F.col("start") + 1).alias("national_place"))


def athlete_standings(before: DataFrame, now: DataFrame) -> DataFrame:
    """Every athlete's places in the table `now`, and `moved`: the places gained since the table
    `before`, null for those who had none."""
    old = placed_athletes(before).select(F.col("name").alias("old_name"), F.col("place").alias("old"))
    return placed_athletes(now).join(old, F.expr("name <=> old_name"), "left").select(
        "name", "nationality", "score", "place", "national_place",
        (F.col("old") - F.col("place")).alias("moved"))
