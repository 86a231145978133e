"""Column expressions shared by the operators; all are built-in Spark functions, so they
stay inside whole-stage code generation."""

from tidemark.functions.compare import all_equal_null_safe, any_changed
from tidemark.functions.text import concat_text, tolerance_text
from tidemark.functions.time import (
    TIMESTAMP_MASKS,
    end_of_month,
    end_ts,
    minus_second,
    month_end,
    month_index,
    now,
    parse_timestamp,
    ts_lit,
)

__all__ = [
    "TIMESTAMP_MASKS",
    "all_equal_null_safe",
    "any_changed",
    "concat_text",
    "end_of_month",
    "end_ts",
    "minus_second",
    "month_end",
    "month_index",
    "now",
    "parse_timestamp",
    "tolerance_text",
    "ts_lit",
]
