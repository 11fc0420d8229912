"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["score_records", "score_topic", "column_batches", "players", "player_changes",
          "events", "customer", "nation"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def same(df, folder: str, sql: str) -> tuple[bool, str]:
    got = rows_of(df)
    want = Counter(tuple(_norm(v) for v in r) for r in duck(folder, sql))
    if got == want:
        return True, ""
    missing = list((want - got).items())[:5]
    extra = list((got - want).items())[:5]
    return False, f"rows {sum(got.values())} vs {sum(want.values())}; missing {missing}; extra {extra}"
