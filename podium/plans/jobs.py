"""Batch jobs over an input folder holding the score tables.

Each job takes (spark, folder) and returns a DataFrame; nothing is collected. The folder
holds one Parquet table per name (`score_records.parquet`, `score_topic.parquet`, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import labels
from podium.operators import changes, envelopes
from podium.operators import leaderboard as lb
from podium.operators import erasure, misspellings, quality, reconciliation, standings
from podium.operators.quarantine import set_aside
from podium.plans import report
from podium.session import fresh_dir
from podium.sources.tables import read_table


#: Up to so many leaders are ranked in one task.
FEW = 1000


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_records")


def _board(spark: SparkSession, folder: str, k: int = 3) -> report.Leaderboard:
    return report.build(_records(spark, folder), k=k)


# --- deduplication and grouping --------------------------------------------------------

def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's first record by seq: seq, name, score, nationality."""
    return lb.first_per_name(_records(spark, folder)).select("seq", "name", "score",
                                                             "nationality")


def group_members(spark: SparkSession, folder: str) -> DataFrame:
    """Each nationality's kept records nested in seq order, with the group's first seq."""
    return lb.group_members(lb.first_per_name(_records(spark, folder)))


def group_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per nationality over deduplicated records."""
    return lb.group_average(_board(spark, folder).stats)


def group_top(spark: SparkSession, folder: str) -> DataFrame:
    """Top scorer per nationality, the earliest record winning ties."""
    return lb.group_top(_board(spark, folder).leaders).select("nationality", "seq", "name",
                                                               "score")


def group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Average, labelled top scorer and first-seen order of each nationality."""
    return _board(spark, folder).summary


def best_group(spark: SparkSession, folder: str) -> DataFrame:
    """The nationality with the highest average; the first-seen group wins ties."""
    return lb.best_group(_board(spark, folder).stats)


def group_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All nationalities ranked by average score, then first-seen order."""
    return lb.group_ranking(_board(spark, folder).stats)


def top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k highest-scoring kept records with their rank."""
    board = _board(spark, folder, k=min(k, FEW))
    if k <= FEW:
        return board.top
    return lb.best_records(board.kept, board.stats, k)


def overall_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Best nationality with its average, and the labels of the three best records."""
    board = _board(spark, folder)
    return lb.overall_summary(board.stats, board.top)


def ungroup(spark: SparkSession, folder: str) -> DataFrame:
    """Kept records with their group's first seq, the flattened group-by-group order."""
    board = _board(spark, folder)
    return lb.ungroup(board.kept, board.stats)


# --- text of the report ----------------------------------------------------------------

def score_label(spark: SparkSession, folder: str) -> DataFrame:
    """`<name> (<score>)` for every stored record, repeats included."""
    records = _records(spark, folder)
    return records.select("seq", labels.score_label(F.col("name"), F.col("score")).alias("label"))


def group_line(spark: SparkSession, folder: str) -> DataFrame:
    """One report line per nationality with a non-null score."""
    summary = _board(spark, folder).summary
    return summary.select("group_seq", "nationality",
                          F.concat(labels.text_or_none(F.col("nationality")), F.lit(": Avg="),
                                   labels.one_decimal(F.col("average_score")), F.lit(", Top="),
                                   F.col("top_player")).alias("line"))


def best_group_line(spark: SparkSession, folder: str) -> DataFrame:
    lines = report.report_lines(_board(spark, folder))
    return lines.where(F.col("section") == "best").select("line")


def top_k_line(spark: SparkSession, folder: str) -> DataFrame:
    lines = report.report_lines(_board(spark, folder))
    return lines.where(F.col("section") == "top").select("line")


def records_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report lines over the row-shaped score feed."""
    return report.report_lines(_board(spark, folder))


# --- data quality and estimates ---------------------------------------------------------

def duplicate_names_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_names(_records(spark, folder))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_duplicates(_records(spark, folder))


def name_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.name_variants(_records(spark, folder))


def nationality_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Nationalities that differ only in case, white space or Unicode form, which the
    leaderboard treats as separate groups: normalized, variants, records, first_seq."""
    return quality.name_variants(_records(spark, folder), column="nationality")


def group_leaders(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each nationality's k best kept records: nationality, place, seq, name, score."""
    board = _board(spark, folder, k)
    return board.leaders.select("nationality", F.col("place").cast("int").alias("place"),
                                "seq", "name", "score")


def misspelt_names_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of normalized names one character apart, with the records of each."""
    return misspellings.one_character_apart(_records(spark, folder))


def approx_distinct_athletes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_names(_records(spark, folder))


def approx_score_median(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_median_score(lb.first_per_name(_records(spark, folder)))


# --- topic and column batches -----------------------------------------------------------

def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_topic")


def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "column_batches")


# Records zipped from batches are ordered by (batch_id, pos), carried as one number.
BATCH_ORDER = ("record_order",)


def topic_partition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, tombstones, offset range and gaps, retried copies and
    messages whose producer time lies before that of an earlier offset."""
    from podium.operators import topic_health
    return topic_health.partition_report(_topic(spark, folder))


def topic_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Batches that lack a column or whose columns differ in length, with the elements lost."""
    from podium.operators import topic_health
    return topic_health.loss_by_batch(envelopes.quarantine(_topic(spark, folder))[0])


def envelope_route(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the three record types with their batch and compact data text."""
    return envelopes.routed_text(envelopes.route(envelopes.decode(_topic(spark, folder))))


def envelope_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """One row per batch with each type's latest list."""
    decoded = envelopes.decode(_topic(spark, folder))
    return envelopes.assemble(envelopes.typed(envelopes.route(decoded)))


def envelope_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Column batches whose three lists are present and non-empty."""
    return envelopes.complete(_batches(spark, folder))


def positional_join(spark: SparkSession, folder: str) -> DataFrame:
    """Column batches zipped into records by position."""
    return envelopes.positional_join(_batches(spark, folder))


def envelope_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Column batches as keyed JSON messages, one per column."""
    return envelopes.encode_batches(_batches(spark, folder))


def envelope_publish(spark: SparkSession, folder: str, width: int = 100,
                     target: dict[str, str] | None = None) -> DataFrame:
    """Score records as keyed JSON messages, per batch of `width` seq values. They are published
    to `target` (see envelopes.publish), a new folder below the shared one by default."""
    messages = envelopes.encode_batches(envelopes.batch_records(_records(spark, folder), width))
    target = target or {"path": fresh_dir(spark, "envelope_publish")}
    envelopes.publish(messages, target)
    if "path" not in target:
        return messages
    return spark.read.schema(messages.schema).parquet(target["path"])


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the complete batches on the topic; unreadable messages are skipped."""
    return envelopes.records_from_topic(_topic(spark, folder))


def envelope_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Invalid topic messages with the first reason that applies. All messages are written to
    `output` (a new folder below the shared one by default), the valid ones unchanged."""
    _, faulty = set_aside(envelopes.checked(_topic(spark, folder)),
                          output or fresh_dir(spark, "envelope_quarantine"))
    return faulty.select("partition", "offset", "reason")


def envelope_message(spark: SparkSession, folder: str) -> DataFrame:
    """`Type: <type>, Data: <data>` for every JSON-object message."""
    return envelopes.messages(envelopes.decode(_topic(spark, folder)))


def envelope_decode_text(spark: SparkSession, folder: str) -> DataFrame:
    """Type and compact data text of every message; a malformed message fails the query."""
    return envelopes.decode_text(envelopes.decode(_topic(spark, folder), fail_on_malformed=True))


def envelope_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lists of the record messages; a malformed message fails the query."""
    decoded = envelopes.decode(_topic(spark, folder), fail_on_malformed=True)
    return envelopes.typed(envelopes.route(decoded)).select(
        "partition", "offset", "type", "batch_id", "text_data", "int_data")


def _record_lines(records: DataFrame) -> DataFrame:
    return report.report_lines(report.build(envelopes.with_record_order(records),
                                            order=BATCH_ORDER))


def topic_report(topic: DataFrame) -> DataFrame:
    """Report lines over a topic's messages; a malformed one fails the job."""
    return _record_lines(envelopes.records_from_topic(topic, fail_on_malformed=True))


def validated_topic_report(topic: DataFrame, output: str) -> DataFrame:
    """Report lines over a topic's valid messages. The decoded messages are written to the new
    folder `output`, invalid ones aside with their reason."""
    valid, _ = set_aside(envelopes.checked_lists(topic), output)
    return _record_lines(envelopes.positional_join(envelopes.complete(envelopes.assemble(valid))))


def leaderboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines over the topic; a malformed message fails the job."""
    return topic_report(_topic(spark, folder))


def validated_leaderboard_report(spark: SparkSession, folder: str,
                                 output: str | None = None) -> DataFrame:
    """Report lines over the valid messages, invalid ones set aside in `output` (a new folder below
    the shared one by default)."""
    return validated_topic_report(_topic(spark, folder),
                                  output or fresh_dir(spark, "validated_leaderboard_report"))


def batches_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines over column batches zipped by position."""
    return _record_lines(envelopes.positional_join(envelopes.complete(_batches(spark, folder))))


# --- player table and its change log -----------------------------------------------------

# The player table extract is taken at this instant; its change log runs past it.
PLAYERS_SNAPSHOT_AT = "2026-08-01 00:00:00"
# Default instant for rebuilding the table as it stood at a point in time.
STATE_AS_OF = "2026-08-15 00:00:00"


def _players(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "players")


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "player_changes")


def cdc_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every player row as a snapshot insert (op `r`)."""
    return changes.snapshot(_players(spark, folder))


def cdc_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The change log with replayed copies removed, one row per lsn."""
    return changes.replay_dedup(_changes(spark, folder))


def cdc_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    """Each change with the row image it leaves or removes, flattened."""
    return changes.passthrough(_changes(spark, folder))


def cdc_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changes expanded into +I, -U, +U and -D rows."""
    return changes.changelog(changes.replay_dedup(_changes(spark, folder)))


def changelog_sink(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Kind-tagged text line of every changelog row: lsn, step, line. The lines alone are written
    as text files to `output` (a new folder below the shared one by default), in log order."""
    log = changes.changelog(changes.replay_dedup(_changes(spark, folder)))
    lines = changes.changelog_lines(log).select("lsn", "step", "line")
    (lines.repartitionByRange("lsn", "step").sortWithinPartitions("lsn", "step").select("line")
     .write.text(output or fresh_dir(spark, "changelog")))
    return lines


def cdc_initial(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot as `r` events followed by the changes committed after it."""
    return changes.initial(_players(spark, folder), _changes(spark, folder), PLAYERS_SNAPSHOT_AT)


def cdc_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current player table: snapshot plus later changes, one row per live id."""
    return changes.current_state(_players(spark, folder), _changes(spark, folder),
                                 PLAYERS_SNAPSHOT_AT)


def cdc_state_as_of(spark: SparkSession, folder: str, as_of: str = STATE_AS_OF) -> DataFrame:
    """The player table as it stood at `as_of` (not before the snapshot instant)."""
    return changes.current_state(_players(spark, folder), _changes(spark, folder),
                                 PLAYERS_SNAPSHOT_AT, until=as_of)


def player_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every player row with its validity interval."""
    return changes.versions(_players(spark, folder), _changes(spark, folder), PLAYERS_SNAPSHOT_AT)


def cdc_op_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct change events per op."""
    return changes.op_counts(_changes(spark, folder))


def change_event_quarantine(spark: SparkSession, folder: str,
                            output: str | None = None) -> DataFrame:
    """Structurally faulty changes with the first reason that applies. All changes are written to
    `output` (a new folder below the shared one by default), the valid ones unchanged."""
    _, faulty = set_aside(changes.check(_changes(spark, folder)),
                          output or fresh_dir(spark, "change_event_quarantine"))
    return faulty.select("lsn", "reason")


def cdc_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard of the current player table (record order = id), marking the best group."""
    current = changes.current_state(_players(spark, folder), _changes(spark, folder),
                                    PLAYERS_SNAPSHOT_AT)
    return leaderboard_of_table(current)


def leaderboard_of_table(rows: DataFrame, order: str = "id") -> DataFrame:
    """Group summary with `is_best` over a keyed table, its key serving as record order."""
    return lb.with_best_flag(report.build(rows, order=(order,), k=1).summary)


def daily_standings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Standings of the nationalities at the end of every day with a change, written as a table to
    `output` (a new folder below the shared one by default) and read back."""
    output = output or fresh_dir(spark, "daily_standings")
    found = standings.daily_standings(_players(spark, folder), _changes(spark, folder),
                                      PLAYERS_SNAPSHOT_AT)
    found.write.parquet(output)
    return spark.read.schema(found.schema).parquet(output)


def athlete_standings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Places of all athletes in the current player table, overall and within the nationality, with
    the places gained since the snapshot; written as a table to `output` (a new folder below the
    shared one by default) and read back."""
    output = output or fresh_dir(spark, "athlete_standings")
    found = standings.athlete_standings(_players(spark, folder), cdc_current_state(spark, folder))
    found.write.parquet(output)
    return spark.read.schema(found.schema).parquet(output)


def change_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that don't fit the player table as the log had left it."""
    return changes.audit(_players(spark, folder), _changes(spark, folder), PLAYERS_SNAPSHOT_AT)


def athlete_erasure(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Column batches without the athletes deleted from the player table. They and the score records
    without these athletes are written as `batches` and `records` below `output` (a new folder below
    the shared one by default)."""
    output = output or fresh_dir(spark, "athlete_erasure")
    erased = erasure.erased_names(_players(spark, folder), _changes(spark, folder),
                                  PLAYERS_SNAPSHOT_AT)
    batches = erasure.cleaned_batches(_batches(spark, folder), erased)
    erasure.cleaned_records(_records(spark, folder), erased).write.parquet(f"{output}/records")
    batches.write.parquet(f"{output}/batches")
    return spark.read.schema(batches.schema).parquet(f"{output}/batches")


def feed_table_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Names that only the score feed or only the current player table has, or whose nationality
    or score differ between them."""
    return reconciliation.reconcile(_records(spark, folder), cdc_current_state(spark, folder))


def topic_scan_bounded(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Messages from the saved positions (the earliest when none) to the end present at the
    start. They are written first, then the new positions are saved for the next run, so a run
    that fails is read again."""
    from podium.sources.topic import BoundedTopicRead

    run = BoundedTopicRead(spark, _topic(spark, folder),
                           state_dir or fresh_dir(spark, "topic_scan_bounded"))
    output = fresh_dir(spark, "topic_scan_output")
    run.frame.write.parquet(output)
    run.commit()
    return spark.read.schema(run.frame.schema).parquet(output)
