"""Column expressions shared by the operators. All are built-in Spark expressions."""

from podium.functions.labels import (
    best_group_line,
    group_line,
    one_decimal,
    score_label,
    text_or_none,
    top_k_line,
)

__all__ = ["best_group_line", "group_line", "one_decimal", "score_label", "text_or_none",
           "top_k_line"]
