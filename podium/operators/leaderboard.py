"""Leaderboard operators over score records.

Records are rows of (order columns, name, score, group). The order columns, usually `seq`,
make the feed order explicit: deduplication keeps each name's first record, groups are
ordered by their first kept record, and every tie goes to the earlier record.

Shuffles: deduplication hashes on the name (a row_number window whose partial limit runs
before the exchange, so a name repeated millions of times reaches the exchange once per map
partition). Group statistics are one hash aggregate with map-side partial aggregation, so a
nationality holding a large share of rows never gathers its rows in one task. Each group's
leaders (its top k) come from one window whose partial limit keeps k rows per group and map
partition. Everything after those two passes works on one row per group, or k per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.labels import score_label
from podium.operators.ranking import numbered

NAME, SCORE, GROUP = "name", "score", "nationality"
ORDER = ("seq",)


def order_key(order: Sequence[str]) -> Column:
    """One comparable value for the record order: the column itself, or a struct of several."""
    cols = [F.col(c) for c in order]
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def first_per_name(records: DataFrame, name: str = NAME, order: Sequence[str] = ORDER,
                   tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Keep each name's first record in `order` (null is one name; names compare exactly).

    Later records of a name are dropped whatever they hold. `tiebreak` orders records that
    share the order columns; copies of one record may share it freely.
    """
    w = Window.partitionBy(name).orderBy(*[F.col(c).asc() for c in order], *tiebreak)
    return (records.withColumn("_first", F.row_number().over(w))
            .where(F.col("_first") == 1).drop("_first"))


def group_stats(kept: DataFrame, group: str = GROUP, score: str = SCORE,
                order: Sequence[str] = ORDER) -> DataFrame:
    """One row per group of kept records: the group, `group_seq` (its first record's order
    key), `average_score` (mean of non-null scores, null when there are none) and `scored`
    (their count). A hash aggregate, combined partially before the shuffle."""
    return kept.groupBy(group).agg(
        F.min(order_key(order)).alias("group_seq"),
        F.avg(score).alias("average_score"),
        F.count(score).alias("scored"),
    )


def group_leaders(kept: DataFrame, k: int = 3, group: str = GROUP, name: str = NAME,
                  score: str = SCORE, order: Sequence[str] = ORDER) -> DataFrame:
    """Each group's k best kept records by score, the earliest first on ties, numbered by
    `place` from 1. Records with a null score never place.

    The window's partial limit keeps at most k rows per group and map partition before the
    shuffle, so a group holding a large share of all rows costs no more than a small one.
    """
    w = Window.partitionBy(group).orderBy(F.desc(score), *[F.asc(c) for c in order])
    return (kept.where(F.col(score).isNotNull())
            .select(group, *order, name, score, F.row_number().over(w).alias("place"))
            .where(F.col("place") <= k))


def partial_stats(kept: DataFrame, by: Sequence[str], group: str = GROUP, score: str = SCORE,
                  order: Sequence[str] = ORDER) -> DataFrame:
    """Group statistics of each part of the kept records (parts named by `by`): the exact
    integer sum and count of scores and the first order key, combined by `combine_stats`."""
    return kept.groupBy(*by, group).agg(
        F.sum(score).alias("total"), F.count(score).alias("scored"),
        F.min(order_key(order)).alias("group_seq"))


def combine_stats(parts: DataFrame, group: str = GROUP) -> DataFrame:
    """Statistics of the whole from those of its parts; the mean is the exact sum over the
    count, as `group_stats` computes it."""
    total, scored = F.sum("total"), F.sum("scored")
    return parts.groupBy(group).agg(
        F.min("group_seq").alias("group_seq"),
        F.when(scored > 0, total.cast("double") / scored.cast("double")).alias("average_score"),
        scored.cast("bigint").alias("scored"))


def partial_leaders(kept: DataFrame, by: Sequence[str], k: int = 3, group: str = GROUP,
                    name: str = NAME, score: str = SCORE,
                    order: Sequence[str] = ORDER) -> DataFrame:
    """Each part's top k per group; the top k of the whole lie among them."""
    w = Window.partitionBy(*by, group).orderBy(F.desc(score), *[F.asc(c) for c in order])
    return (kept.where(F.col(score).isNotNull())
            .select(*by, group, *order, name, score, F.row_number().over(w).alias("place"))
            .where(F.col("place") <= k).drop("place"))


def _with_group_order(leaders: DataFrame, stats: DataFrame, group: str) -> DataFrame:
    # Only groups with a score have leaders. Reading `scored` also keeps every branch of a
    # report scanning the same columns, so they share one shuffle of the kept records.
    group_order = scored_groups(stats).select(
        F.col(group).alias("_g"), F.col("group_seq").alias("_gseq"), "average_score")
    return leaders.join(group_order, leaders[group].eqNullSafe(group_order["_g"])).drop("_g")


def group_average(stats: DataFrame, group: str = GROUP) -> DataFrame:
    return stats.select(group, "average_score")


def _firsts(leaders: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    # An aggregate over the (at most k per group) leaders rather than a `place = 1` filter,
    # which the optimizer would turn into a second, separately shuffled window.
    first = F.min_by(F.struct(*order, NAME, SCORE), F.col("place")).alias("_first")
    return (leaders.groupBy(group).agg(first)
            .select(group, *[F.col(f"_first.{c}").alias(c) for c in (*order, NAME, SCORE)]))


def group_top(leaders: DataFrame, group: str = GROUP, order: Sequence[str] = ORDER) -> DataFrame:
    """The top record of each group that has a non-null score."""
    return _firsts(leaders, group, order).select(group, *order, NAME, SCORE)


def group_summary(stats: DataFrame, leaders: DataFrame, group: str = GROUP,
                  order: Sequence[str] = ORDER) -> DataFrame:
    """Average and labelled top scorer of every group having a non-null score."""
    firsts = _with_group_order(_firsts(leaders, group, order), stats, group)
    return firsts.select(group, "average_score",
                         score_label(F.col(NAME), F.col(SCORE)).alias("top_player"),
                         F.col("_gseq").alias("group_seq"))


def scored_groups(stats: DataFrame) -> DataFrame:
    """Groups with at least one score (those with an average).

    Testing `scored` and reading `average_score` and `group_seq` makes every consumer of the
    statistics need the same three columns, so one aggregate serves them all.
    """
    return stats.where(F.col("scored") > 0)


def best_group(stats: DataFrame, group: str = GROUP) -> DataFrame:
    """The group with the highest unrounded average; the earliest group wins exact ties."""
    return (scored_groups(stats)
            .orderBy(F.desc("average_score"), F.asc("group_seq"))
            .limit(1).select(group, "average_score"))


def with_best_flag(summary: DataFrame) -> DataFrame:
    """Add `is_best`, true only on the best group (one row per group is the input's bound)."""
    w = Window.orderBy(F.desc("average_score"), F.asc("group_seq"))
    return summary.withColumn("is_best", F.row_number().over(w) == 1)


def group_ranking(stats: DataFrame, group: str = GROUP) -> DataFrame:
    """All groups with an average, ranked from 1 by average descending, then group order, however
    many there are."""
    ranked = numbered(scored_groups(stats), F.desc("average_score"), F.asc("group_seq"), name="rank")
    return ranked.select(F.col("rank").cast("int"), group, "average_score", "group_seq")


def top_k(stats: DataFrame, leaders: DataFrame, k: int = 3, group: str = GROUP,
          name: str = NAME, score: str = SCORE, order: Sequence[str] = ORDER) -> DataFrame:
    """The k best kept records: score descending, then group order, then record order.

    Within one group the group order is constant, so the global top k is found among each
    group's own top k (`group_leaders`, at most k rows per group). Output: rank (1..k), the
    order columns, name, score, group.
    """
    joined = _with_group_order(leaders.where(F.col("place") <= k), stats, group)
    ranking = [F.desc(score), F.asc("_gseq"), *[F.asc(c) for c in order]]
    best = joined.orderBy(*ranking).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("rank"),
                       *order, name, score, group)


def best_records(kept: DataFrame, stats: DataFrame, k: int, group: str = GROUP, name: str = NAME,
                 score: str = SCORE, order: Sequence[str] = ORDER) -> DataFrame:
    """The rows of `top_k` for a k of any size: all kept records are ordered by ranges."""
    scored = _with_group_order(kept.where(F.col(score).isNotNull()), stats, group)
    ranked = numbered(scored, F.desc(score), F.asc("_gseq"), *[F.asc(c) for c in order], name="rank")
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int"), *order, name, score, group)


def overall_summary(stats: DataFrame, top: DataFrame, group: str = GROUP) -> DataFrame:
    """One row: `best_group` (nationality, average_score) and the top labels in rank order.

    Zero rows when no group has an average. Both inputs hold at most a handful of rows.
    """
    best = best_group(stats, group).select(
        F.struct(F.col(group).alias("nationality"), "average_score").alias("best"),
        F.lit(None).cast("struct<rank:int,label:string>").alias("entry"))
    entries = top.select(
        F.lit(None).cast("struct<nationality:string,average_score:double>").alias("best"),
        F.struct("rank", score_label(F.col(NAME), F.col(SCORE)).alias("label")).alias("entry"))
    packed = best.unionByName(entries).agg(
        F.max("best").alias("best_group"),
        F.array_sort(F.collect_list("entry")).alias("entries"))
    return (packed.where(F.col("best_group").isNotNull())
            .select("best_group",
                    F.transform("entries", lambda e: e["label"]).alias("top_three_individuals")))


def group_members(kept: DataFrame, group: str = GROUP, name: str = NAME, score: str = SCORE,
                  order: str = "seq") -> DataFrame:
    """Each group with its kept records nested in record order.

    The output holds a whole group in one array value by definition, so keep it off the
    path of the statistics (they come from `group_stats`, which never builds these lists).
    """
    return kept.groupBy(group).agg(
        F.min(order).alias("group_seq"),
        F.array_sort(F.collect_list(F.struct(order, name, score))).alias("members"))


def ungroup(kept: DataFrame, stats: DataFrame, group: str = GROUP) -> DataFrame:
    """Every kept record with its group's order; (group_seq, seq) carries the flattened order.

    The group table has one row per group; adaptive execution broadcasts it when it is small
    and otherwise falls back to a sort-merge join with skew splitting.
    """
    group_order = stats.select(F.col(group).alias("_g"), "group_seq")
    return (kept.join(group_order, kept[group].eqNullSafe(group_order["_g"]))
            .select("group_seq", "seq", NAME, SCORE, group))


def names_held(kept: DataFrame, width: int, span: int = 1 << 16) -> DataFrame:
    """(block, new_names, names_held): first records per block of `width` seq values, and their
    running total. Blocks are summed in ranges of `span`, so no task runs over all of them."""
    block = F.expr(f"(seq - pmod(seq, {int(width)})) div {int(width)}")
    blocks = (kept.groupBy(block.alias("block")).agg(F.count("*").alias("new_names"))
              .withColumn("range", F.floor(F.col("block") / span)))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocks.groupBy("range").agg(F.sum("new_names").alias("own"))
              .select("range", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before")))
    inside = F.sum("new_names").over(Window.partitionBy("range").orderBy("block"))
    return blocks.withColumn("inside", inside).join(before, "range").select(
        "block", "new_names", (F.col("inside") + F.col("before")).alias("names_held"))
