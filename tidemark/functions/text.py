"""Text helpers for report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_text(*parts: Column) -> Column:
    """Concatenate, treating NULL parts as empty text."""
    return F.concat_ws("", *parts)


def tolerance_text(p: Column) -> Column:
    """A decimal written without a leading zero or trailing zeros: 0.20 -> '.2', 1.00 -> '1'."""
    s = p.cast("string")
    s = F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")).otherwise(s)
    return F.regexp_replace(F.regexp_replace(s, r"^0\.", "."), r"^-0\.", "-.")
