"""Change-feed operators: snapshot, changelog expansion, replay into the current table,
point-in-time state, version history and validation.

A change event is (lsn, ts, op, before, after) with whole row images; `op` is `c` (insert,
after only), `u` (update, both; the key may change) or `d` (delete, before only). A snapshot
of the table is taken at an instant; changes committed after it are applied in lsn order.

Replays share an lsn and are exact copies, so they are removed with a hash aggregate on the
whole row. Replay into the current table is a per-id `max_by` on (lsn, step): every action
overwrites its id completely, so the last action decides. It combines partially on the map
side, so an id that takes a large share of all changes is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.changes import row_line

ROW_FIELDS = ("id", "name", "nationality", "score")
OPS = ("c", "u", "d")


def _row_type(changes: DataFrame) -> str:
    return changes.schema["after"].dataType.simpleString()


def events_from_messages(messages: DataFrame, schema: str | None = None) -> DataFrame:
    """Change events carried as JSON values on a topic (`{"lsn", "ts", "op", "before",
    "after"}`), decoded with the declared event schema; a value that is not such a JSON
    object fails the query rather than silently becoming an empty event."""
    from podium.sources.tables import PLAYER_CHANGES
    event = F.from_json(F.col("value").cast("string"), schema or PLAYER_CHANGES,
                        {"mode": "FAILFAST", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"})
    return (messages.where(F.col("value").isNotNull()).select(event.alias("e"))
            .select("e.lsn", "e.ts", "e.op", "e.before", "e.after"))


def replay_dedup(changes: DataFrame) -> DataFrame:
    """One row per lsn: copies sharing an lsn collapse into one."""
    return changes.distinct()


def snapshot(players: DataFrame) -> DataFrame:
    """Every table row as a snapshot insert: op `r`, id, name, nationality, score."""
    return players.select(F.lit("r").alias("op"), *ROW_FIELDS)


def snapshot_events(players: DataFrame, row_type: str) -> DataFrame:
    """Table rows as change events: lsn and ts null, op `r`, after = the row."""
    return players.select(
        F.lit(None).cast("bigint").alias("lsn"), F.lit(None).cast("timestamp").alias("ts"),
        F.lit("r").alias("op"), F.lit(None).cast(row_type).alias("before"),
        F.struct(*ROW_FIELDS).cast(row_type).alias("after"))


def after_snapshot(changes: DataFrame, snapshot_at: str | Column,
                   until: str | Column | None = None, distinct: bool = True) -> DataFrame:
    """Changes committed after the snapshot instant (and at or before `until`), replays
    removed unless `distinct` is false (for consumers that copies cannot affect)."""
    at = F.lit(snapshot_at).cast("timestamp") if isinstance(snapshot_at, str) else snapshot_at
    cond = F.col("ts") > at
    if until is not None:
        end = F.lit(until).cast("timestamp") if isinstance(until, str) else until
        cond = cond & (F.col("ts") <= end)
    later = changes.where(cond)
    return replay_dedup(later) if distinct else later


def initial(players: DataFrame, changes: DataFrame, snapshot_at: str) -> DataFrame:
    """The snapshot as `r` events, then the distinct changes committed after it."""
    later = after_snapshot(changes, snapshot_at)
    return snapshot_events(players, _row_type(changes)).unionByName(later)


def _image(op: Column) -> Column:
    return (F.when(op.isin("c", "u"), F.col("after"))
            .when(op == "d", F.col("before")))


def passthrough(changes: DataFrame) -> DataFrame:
    """One row per lsn with the image it leaves (c, u) or removes (d), flattened."""
    image = _image(F.col("op"))
    return replay_dedup(changes).select("lsn", "ts", "op",
                                        *[image[f].alias(f) for f in ROW_FIELDS])


def changelog(events: DataFrame) -> DataFrame:
    """Expand events into changelog rows: lsn, step, kind, id, name, nationality, score.

    `c` and `r` give `+I` (step 1), `u` gives `-U` (step 0) and `+U` (step 1), `d` gives
    `-D` (step 0). Stateless: a generator over each event, no shuffle.
    """
    op = F.col("op")
    entries = F.array(
        F.struct(F.lit(0).alias("step"),
                 F.when(op == "u", "-U").when(op == "d", "-D").alias("kind"),
                 F.col("before").alias("image")),
        F.struct(F.lit(1).alias("step"),
                 F.when(op.isin("c", "r"), "+I").when(op == "u", "+U").alias("kind"),
                 F.col("after").alias("image")))
    present = F.filter(entries, lambda e: e["kind"].isNotNull())
    return (events.select("lsn", F.inline(present))
            .select("lsn", "step", "kind", *[F.col(f"image.{f}").alias(f) for f in ROW_FIELDS]))


def changelog_lines(log: DataFrame) -> DataFrame:
    """`<kind>[id, name, nationality, score]` with `null` for nulls: lsn, step, id, line."""
    return log.select("lsn", "step", "id",
                      row_line(F.col("kind"), *[F.col(f) for f in ROW_FIELDS]).alias("line"))


def actions(players: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Per-id actions: id, ord (snapshot first, then lsn, then step), ts, alive, row fields.

    `-U`/`-D` remove an id (alive false); `+I`/`+U` and snapshot rows set it.
    """
    entries = F.array(
        F.struct(F.lit(0).alias("step"), F.col("op").isin("u", "d").alias("keep"),
                 F.lit(False).alias("alive"), F.col("before").alias("image")),
        F.struct(F.lit(1).alias("step"), F.col("op").isin("c", "u").alias("keep"),
                 F.lit(True).alias("alive"), F.col("after").alias("image")))
    log = changes.select("lsn", "ts", F.inline(F.filter(entries, lambda e: e["keep"])))
    moved = log.select(
        F.col("image.id").alias("id"),
        F.struct(F.lit(1).alias("phase"), F.col("lsn"), F.col("step")).alias("ord"),
        "lsn", "ts", "alive", *[F.col(f"image.{f}").alias(f) for f in ROW_FIELDS[1:]])
    if players is None:
        return moved
    seeded = players.select(
        "id", F.struct(F.lit(0).alias("phase"), F.lit(None).cast("bigint").alias("lsn"),
                       F.lit(1).alias("step")).alias("ord"),
        F.lit(None).cast("bigint").alias("lsn"), F.lit(None).cast("timestamp").alias("ts"),
        F.lit(True).alias("alive"), *ROW_FIELDS[1:])
    return seeded.unionByName(moved)


def current_state(players: DataFrame, changes: DataFrame, snapshot_at: str,
                  until: str | None = None) -> DataFrame:
    """The table the snapshot plus the later changes describe: id, name, nationality, score.

    Replayed copies share their (lsn, step) and carry the same row, so the last action per
    id is the same with or without them; no separate dedup shuffle is needed.
    """
    acts = actions(players, after_snapshot(changes, snapshot_at, until, distinct=False))
    latest = acts.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct("alive", *ROW_FIELDS[1:]), F.col("ord")).alias("last"))
    return (latest.where(F.col("last.alive"))
            .select("id", *[F.col(f"last.{f}").alias(f) for f in ROW_FIELDS[1:]]))


def versions(players: DataFrame, changes: DataFrame, snapshot_at: str,
             lsn_span: int = 1 << 16) -> DataFrame:
    """Each row version with its validity: id, name, nationality, score, valid_from,
    valid_to, opened_lsn. A version ends at the next action on its id (a close, or an open
    that replaces it); snapshot versions have no start and no opening lsn.

    An id's history is cut into lsn ranges of `lsn_span`, so an id that takes a large share
    of all changes is spread over many window partitions. The next action inside a range
    comes from `lead`; the last version of a range ends at the first action of the id's next
    non-empty range, looked up in a table of one row per (id, range).
    """
    acts = (actions(players, after_snapshot(changes, snapshot_at)).where(F.col("id").isNotNull())
            .withColumn("span", F.coalesce(F.floor(F.col("lsn") / F.lit(lsn_span)),
                                           F.lit(-1)).cast("bigint")))
    inside = acts.withColumn(
        "next_ts", F.lead("ts").over(Window.partitionBy("id", "span").orderBy("ord")))
    firsts = acts.groupBy("id", "span").agg(F.min_by("ts", F.col("ord")).alias("first_ts"))
    following = firsts.select(
        "id", "span",
        F.lead("first_ts").over(Window.partitionBy("id").orderBy("span")).alias("after_span"))
    opened = inside.where(F.col("alive")).join(following, ["id", "span"], "left")
    return opened.select(
        "id", *ROW_FIELDS[1:], F.col("ts").alias("valid_from"),
        F.when(F.col("next_ts").isNotNull(), F.col("next_ts"))
        .otherwise(F.col("after_span")).alias("valid_to"),
        F.col("lsn").alias("opened_lsn"))


def audit(players: DataFrame, changes: DataFrame, snapshot_at: str,
          lsn_span: int = 1 << 16) -> DataFrame:
    """Changes that don't fit the table as the log had left it, which tells where the log has lost
    some: lsn, ts, id and fault. `missing`: the row to replace or delete isn't there. `differs`: it is
    there with other values. `exists`: the id to insert is taken.

    Each image is compared with the last action on its id before it. As in `versions`, an id's
    history is cut into lsn ranges, so that one that takes a large share of all changes is spread
    over many window partitions. Faulty changes count as made; one that lacks an image its op needs
    counts as far as it goes and is never reported."""
    op, row = F.col("op"), F.struct(*ROW_FIELDS[1:])
    whole = ((~op.isin("u", "d") | F.col("before").isNotNull())
             & (~op.isin("c", "u") | F.col("after").isNotNull()))
    later = after_snapshot(changes, snapshot_at).withColumn("whole", whole)
    images = F.array(
        F.struct(F.lit(0).alias("step"), op.isin("u", "d").alias("made"), F.col("before").alias("image")),
        F.struct(F.lit(1).alias("step"), op.isin("c", "u").alias("made"), F.col("after").alias("image")))
    made = F.filter(images, lambda e: e["made"] & e["image"].isNotNull())
    log = later.select("lsn", "ts", "whole", F.inline(made)).select(
        "lsn", "ts", "whole", "step", "image.*")
    start = players.select(F.lit(None).cast("bigint").alias("lsn"), F.lit(None).cast("timestamp").alias("ts"),
                           F.lit(False).alias("whole"), F.lit(1).alias("step"), *ROW_FIELDS)
    span = F.coalesce(F.floor(F.col("lsn") / lsn_span), F.lit(-1)).cast("bigint")
    acts = start.unionByName(log).select(
        "lsn", "ts", "whole", "step", "id", row.alias("row"), span.alias("span"),
        F.struct((F.col("step") == 1).alias("there"), row.alias("row")).alias("left"))
    known = acts.where("id is not null")
    inside = known.withColumn("found", F.lag("left").over(
        Window.partitionBy("id", "span").orderBy("lsn", "step")))
    lasts = known.groupBy("id", "span").agg(F.max_by("left", F.struct("lsn", "step")).alias("last"))
    earlier = lasts.select("id", "span", F.lag("last").over(
        Window.partitionBy("id").orderBy("span")).alias("earlier"))
    compared = (inside.join(earlier, ["id", "span"])
                .withColumn("found", F.coalesce("found", "earlier")).drop("earlier")
                .unionByName(acts.where("id is null"), allowMissingColumns=True))
    there = F.coalesce(F.col("found.there"), F.lit(False))
    fault = (F.when((F.col("step") == 0) & ~there, "missing")
             .when((F.col("step") == 0) & ~F.col("found.row").eqNullSafe(F.col("row")), "differs")
             .when((F.col("step") == 1) & there, "exists"))
    faults = compared.where("whole").withColumn("fault", fault).where("fault is not null")
    return (faults.groupBy("lsn", "ts").agg(F.min_by(F.struct("id", "fault"), "step").alias("first"))
            .select("lsn", "ts", "first.id", "first.fault"))


def op_counts(changes: DataFrame) -> DataFrame:
    """Distinct events per op value."""
    return (replay_dedup(changes.select("lsn", "op")).groupBy("op")
            .agg(F.count("*").alias("events")))


def check(changes: DataFrame) -> DataFrame:
    """Distinct changes with `reason`: bad_op, bad_images, null_key, or null when valid."""
    op, before, after = F.col("op"), F.col("before"), F.col("after")
    fits = (F.when(op == "c", before.isNull() & after.isNotNull())
            .when(op == "u", before.isNotNull() & after.isNotNull())
            .otherwise(before.isNotNull() & after.isNull()))
    null_key = ((before.isNotNull() & before["id"].isNull())
                | (after.isNotNull() & after["id"].isNull()))
    reason = (F.when(~op.isin(*OPS), F.lit("bad_op"))
              .when(~fits, F.lit("bad_images"))
              .when(null_key, F.lit("null_key")))
    return replay_dedup(changes).withColumn("reason", reason)


def quarantine(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid changes, rejected rows of lsn and reason)."""
    checked = check(changes)
    return (checked.where(F.col("reason").isNull()).drop("reason"),
            checked.where(F.col("reason").isNotNull()).select("lsn", "reason"))


def latest_per_key(rows: DataFrame, key: str, order: Column, values: list[str],
                   deleted: Column) -> DataFrame:
    """Replay upserts and deletes: per key, the row with the greatest `order`, dropped when
    it is a delete. One partially combined aggregate; no window over a hot key."""
    last = rows.groupBy(key).agg(
        F.max_by(F.struct(deleted.alias("_deleted"), *values), order).alias("_last"))
    return (last.where(~F.col("_last._deleted"))
            .select(key, *[F.col(f"_last.{v}").alias(v) for v in values]))
