"""Null-safe row comparison: NULL against a value is a change, two NULLs are not."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_equal_null_safe(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal under null-safe equality (never NULL itself)."""
    if len(left) != len(right):
        raise ValueError("column lists differ in length")
    if not left:
        return F.lit(True)
    return reduce(lambda a, b: a & b, (lc.eqNullSafe(rc) for lc, rc in zip(left, right)))


def any_changed(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any tracked column differs, comparing NULLs null-safely."""
    return ~all_equal_null_safe(left, right)
