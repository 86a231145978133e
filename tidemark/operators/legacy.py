"""Histories that another job kept, mended into histories that follow this library's rules.

The other job recorded first and changed versions rightly, but not deletions.  At every load
that lacked a key it ended *all* rows of that key, closed ones too, and added one tombstone
for each different row it had; and it never noticed when a key came back.  What can be
trusted is therefore when each live version began and when the key was first missing.  The
mended history is made from these times alone.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import all_equal_null_safe, end_ts, minus_second
from tidemark.operators.history import quarantined_rows
from tidemark.schemas import Versioned

LIVE = "coalesce(is_deleted, 0) = 0"


def mended_history(rows: DataFrame, spec: Versioned) -> DataFrame:
    """One version per row, each ending one second before the next of its key.

    Of the tombstones that follow a live version only the first stays, with that version's
    attributes; it is open unless a live version begins later.  Repeated rows count once.
    Rows without a key or a start, live rows of one key that begin together but differ, and
    tombstones of keys that never were live are left out (see :func:`unusable_rows`).
    """
    key, tracked = spec.key, list(spec.tracked)
    row = F.when(F.expr(LIVE), F.struct(*tracked))
    begun = (
        rows.where(F.col(key).isNotNull() & F.col("effective_from").isNotNull())
        .groupBy(key, "effective_from")
        .agg(F.min(row).alias("_row"), F.max(row).alias("_other"))
        .where(all_equal_null_safe([F.col(f"_row.{c}") for c in tracked], [F.col(f"_other.{c}") for c in tracked]))
    )
    by_key = Window.partitionBy(key).orderBy("effective_from")
    deleted = F.col("_row").isNull()
    versions = begun.withColumn("_before", F.lag("_row").over(by_key)).where(~deleted | F.col("_before").isNotNull())
    next_start = F.lead("effective_from").over(by_key)
    return versions.select(
        key,
        *[F.when(deleted, F.col(f"_before.{c}")).otherwise(F.col(f"_row.{c}")).alias(c) for c in tracked],
        "effective_from",
        F.coalesce(minus_second(next_start), end_ts()).alias("effective_to"),
        deleted.cast("int").alias("is_deleted"),
    )


def unusable_rows(rows: DataFrame, spec: Versioned) -> DataFrame:
    """The live rows that :func:`mended_history` leaves out, with the ``reason``: ``null_key`` or
    ``conflicting_key`` (different rows that begin together)."""
    return quarantined_rows(rows.where(LIVE), replace(spec, load_col="effective_from"))
