"""podium: leaderboard analytics on Spark.

Score feeds arrive as row records, as column-shaped JSON messages on a topic, or as
column batches; the player table arrives as a snapshot plus a change log. podium turns
them into deduplicated records, per-nationality summaries, rankings, report lines, a
changelog and the current table, as DataFrame and Structured Streaming jobs.

Layout:
    sources/    declared schemas and readers for tables, topics and change logs
    functions/  column expressions: labels, number formatting, JSON envelopes, change lines
    operators/  DataFrame -> DataFrame transforms (dedup, grouping, ranking, CDC replay, ...)
    plans/      batch jobs that read input folders and chain operators
    streaming/  Structured Streaming jobs with checkpoints and idempotent state tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
