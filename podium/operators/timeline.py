"""The leaderboard as it stood after each batch: a prefix scan over the ordered batches.

Batches are numbered and cut into ranges. What a range adds to each nationality is summed first;
one pass per nationality over its ranges carries the running totals and best records on to the
ranges that follow. Each range then starts from what was carried to it and goes through its own
batches in order, so all ranges are worked on at once and no task sees all batches.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from podium.functions.labels import score_label
from podium.operators import leaderboard as lb
from podium.operators.ranking import numbered

TOP = 3
_BEST = pa.list_(pa.struct({  # `down` is the score negated
    "down": pa.int64(), "place": pa.int64(), "pos": pa.int32(), "name": pa.string()}))
_CARRIED = pa.schema({
    "range": pa.int64(), "nationality": pa.string(), "athletes": pa.int64(), "scored": pa.int64(),
    "total": pa.int64(), "place": pa.int64(), "pos": pa.int32(), "best": _BEST})
_ROW = pa.schema({
    "place": pa.int64(), "athletes": pa.int64(), "best_nationality": pa.string(),
    "best_average": pa.float64(),
    "top": pa.list_(pa.struct({"name": pa.string(), "score": pa.int64()}))})


def _best(records: list[dict]) -> list[dict]:
    """The highest scores, the earliest record first on ties."""
    return heapq.nsmallest(TOP, records, key=lambda r: (r["down"], r["place"], r["pos"]))


class _Group:
    """Running totals of one nationality, with its first record's place and position."""

    def __init__(self, first: tuple[int, int]):
        self.first, self.athletes, self.scored, self.total, self.best = first, 0, 0, 0, []

    def add(self, row: dict) -> None:
        self.athletes += row["athletes"]
        self.scored += row["scored"]
        self.total += row["total"] or 0
        self.best = _best(self.best + row["best"])


def _carry(last: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per nationality: its totals after each range, repeated for every range that starts from
    them (up to `last`)."""
    def carried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: r["range"])
        group = _Group((rows[0]["place"], rows[0]["pos"]))
        for row, following in zip(rows, [*(r["range"] for r in rows[1:]), last]):
            group.add(row)
            ahead = range(row["range"] + 1, following + 1)
            now = {"nationality": row["nationality"], "athletes": group.athletes,
                   "scored": group.scored, "total": group.total, "place": group.first[0],
                   "pos": group.first[1], "best": group.best}
            for k in range(0, len(ahead), 1024):
                yield pa.RecordBatch.from_pylist([{"range": r} | now for r in ahead[k:k + 1024]], _CARRIED)

    return carried


def _after_each_batch(added: pa.Table, carried: pa.Table) -> pa.Table:
    """One range: its batches in order, from what earlier ranges carried to it."""
    groups: dict[str | None, _Group] = {}
    averages: list[tuple] = []  # a heap; an entry counts while it is its group's latest
    top: list[tuple] = []
    athletes = 0

    def add(row: dict) -> None:
        nonlocal top, athletes
        group = groups.setdefault(row["nationality"], _Group((row["place"], row["pos"])))
        group.add(row)
        athletes += row["athletes"]
        if group.scored:
            heapq.heappush(averages, (-(group.total / group.scored), group.first,
                                      group.scored, group.total, row["nationality"]))
        top = heapq.nsmallest(TOP, top + [
            (r["down"], group.first, r["place"], r["pos"], r["name"]) for r in row["best"]],
            key=lambda r: r[:4])

    for row in carried.to_pylist():
        add(row)
    out, rows = [], sorted(added.to_pylist(), key=lambda r: r["place"])
    for k, row in enumerate(rows):
        if row["athletes"]:
            add(row)
        if k + 1 < len(rows) and rows[k + 1]["place"] == row["place"]:
            continue
        while averages and averages[0][2:4] != (groups[averages[0][4]].scored,
                                                groups[averages[0][4]].total):
            heapq.heappop(averages)
        best = averages[0] if averages else None
        out.append({"place": row["place"], "athletes": athletes,
                    "best_nationality": best and best[4], "best_average": best and -best[0],
                    "top": [{"name": r[4], "score": -r[0]} for r in top]})
    return pa.Table.from_pylist(out, _ROW)


def timeline(records: DataFrame, width: int = 1024) -> DataFrame:
    """Per batch of `records` (batch_id, pos, name, score, nationality), over the records kept from
    it and all earlier batches: athletes, best_nationality, best_average and top_three.

    `width` batches make a range; the result does not depend on it. A range starts from one row for
    each nationality seen before it.
    """
    batches = numbered(records.select("batch_id").distinct(), "batch_id")
    kept = lb.first_per_name(records, order=("batch_id", "pos"))
    ranged = F.expr(f"(place - 1) div {int(width)}").alias("range")
    best = F.collect_list(F.when(F.col("score").isNotNull(), F.struct(
        (-F.col("score")).alias("down"), "place", "pos", "name")))
    added = (kept.join(batches, "batch_id").groupBy("place", "nationality").agg(
        F.count("*").alias("athletes"), F.count("score").alias("scored"),
        F.sum("score").alias("total"), F.min("pos").alias("pos"),
        F.slice(F.array_sort(best), 1, TOP).alias("best")))
    every = batches.select("place").join(added, "place", "left").select("*", ranged)
    last = batches.agg(F.max(ranged)).first()[0] or 0
    first = F.min(F.struct("place", "pos"))
    carried = (added.groupBy(ranged, "nationality").agg(
        *(F.sum(c).alias(c) for c in ("athletes", "scored", "total")),
        first["place"].alias("place"), first["pos"].alias("pos"),
        F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, TOP).alias("best"))
        .groupBy("nationality").applyInArrow(_carry(last), from_arrow_schema(_CARRIED)))
    found = every.groupBy("range").cogroup(carried.groupBy("range")).applyInArrow(
        _after_each_batch, from_arrow_schema(_ROW))
    return found.join(batches, "place").select(
        "batch_id", "athletes", "best_nationality", "best_average",
        F.transform("top", lambda r: score_label(r["name"], r["score"])).alias("top_three"))
