"""Declared schemas and readers. Nothing is inferred: every read names its schema."""

from podium.sources.tables import (
    COLUMN_BATCHES,
    PLAYER_CHANGES,
    PLAYER_ROW,
    PLAYERS,
    SCORE_RECORDS,
    SCORE_TOPIC,
    read_table,
    table_path,
)

__all__ = [
    "COLUMN_BATCHES", "PLAYER_CHANGES", "PLAYER_ROW", "PLAYERS", "SCORE_RECORDS", "SCORE_TOPIC",
    "read_table", "table_path",
]
