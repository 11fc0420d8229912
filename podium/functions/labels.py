"""Text of the leaderboard report: labels, one-decimal averages and report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_none(c: Column) -> Column:
    """The value as text, or `None` when it is null (how the report prints missing values)."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def score_label(name: Column, score: Column) -> Column:
    """`<name> (<score>)`; the score prints in its own type, so a BIGINT 7 prints `7`."""
    return F.concat(text_or_none(name), F.lit(" ("), text_or_none(score), F.lit(")"))


def one_decimal(x: Column) -> Column:
    """One decimal, rounding the exact binary value half to even, no thousands separators.

    `format_number` with a pattern uses java.text.DecimalFormat (HALF_EVEN on the exact
    double), which prints 5.25 as 5.2, 2.75 as 2.8 and -0.04 as -0.0.
    """
    return F.call_function("format_number", x, F.lit("0.0"))


def group_line(group: Column, average: Column, top_label: Column) -> Column:
    """`<nationality>: Avg=<average>, Top=<label>`."""
    return F.concat(text_or_none(group), F.lit(": Avg="), one_decimal(average),
                    F.lit(", Top="), top_label)


def best_group_line(group: Column, average: Column) -> Column:
    """`Best Group: <nationality> (Avg=<average>)`."""
    return F.concat(F.lit("Best Group: "), text_or_none(group), F.lit(" (Avg="),
                    one_decimal(average), F.lit(")"))


def top_k_line(labels: Column) -> Column:
    """`Top Three: <label>, <label>, <label>`."""
    return F.concat(F.lit("Top Three: "), F.array_join(labels, ", "))
