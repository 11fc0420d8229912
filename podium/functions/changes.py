"""Text lines of a changelog, as a print sink shows them: `+I[7, Kial Shoth, Brenvia, 5]`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def row_line(kind: Column, *fields: Column) -> Column:
    """`<kind>[f1, f2, ...]`; a null field prints `null`, text prints as stored."""
    return F.concat(kind, F.lit("["), F.concat_ws(", ", *[_field(f) for f in fields]),
                    F.lit("]"))
