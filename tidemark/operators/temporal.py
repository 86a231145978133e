"""Temporal joins: dated events to intervals, as-of lookups into histories, and pairing a
series with its previous period.

Every join here has an equality key, so Spark can hash-partition or broadcast it and test
the time range as a residual condition; none of them compares all pairs of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import end_ts, minus_second, month_index


def to_intervals(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    keep: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Each event holds from its time until one second before the key's next event; the
    last holds until END.  Neighbours with equal values are not merged, and every input
    row (repeats included) gives one interval.  Ties on ``ts`` are ordered by
    ``tie_break`` (ascending, NULL first) so the result is deterministic; of two events at
    the same instant the first gets an interval that ends before it starts.

    Columns: ``keys..., keep..., effective_from, effective_to``.
    """
    order = [F.col(ts).asc(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return events.select(
        *keys,
        *keep,
        F.col(ts).cast("timestamp_ntz").alias("effective_from"),
        F.coalesce(minus_second(F.lead(ts).over(w)), end_ts()).alias("effective_to"),
    )


def valid_at(history: DataFrame, live_only: bool = True) -> DataFrame:
    """History rows that can match an as-of lookup (live versions unless ``live_only`` is off)."""
    return history.where(F.col("is_deleted") == 0) if live_only else history


def join_as_of(
    facts: DataFrame,
    history: DataFrame,
    on: Sequence[tuple[str, str]],
    at: Column,
    take: dict[str, str] | None = None,
    how: str = "inner",
    live_only: bool = True,
) -> DataFrame:
    """Attach the history version valid at ``at`` (``effective_from <= at <= effective_to``).

    ``on`` pairs a fact column with a history column; ``take`` maps history columns to
    output names.  ``how`` is ``inner`` (facts without a version drop), ``left`` (they keep
    NULLs) or ``left_semi`` (facts are only filtered).  With ``live_only`` tombstones never
    match; the filter sits on the history side, so for a left join it acts as part of the
    join condition.
    """
    take = take or {}
    needed = {h for _, h in on} | set(take) | {"effective_from", "effective_to"}
    h = valid_at(history, live_only).select(*[F.col(c).alias(f"_h_{c}") for c in sorted(needed)])
    cond = [facts[f] == F.col(f"_h_{hc}") for f, hc in on]
    cond += [F.col("_h_effective_from") <= at, at <= F.col("_h_effective_to")]
    joined = facts.join(h, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select(*facts.columns, *[F.col(f"_h_{c}").alias(alias) for c, alias in take.items()])


def join_prior_period(
    series: DataFrame,
    keys: Sequence[str],
    ts: str,
    take: dict[str, str],
    min_days: int = 27,
    max_days: int = 32,
    current: DataFrame | None = None,
) -> DataFrame:
    """Pair each row of ``current`` (default: the series itself) with every row of
    ``series`` on the same keys dated strictly more than ``min_days`` and less than
    ``max_days`` days earlier; rows without such a partner keep one row with NULLs.

    The band is shorter than a month, so a partner's calendar month is one of the two
    months its band touches.  Each series row is therefore offered under at most two month
    buckets and the join is an equi-join on ``keys + month``: work stays linear in the
    series length instead of comparing every pair of periods of a key, and a key with a
    long or heavy history spreads over many buckets.
    """
    if max_days - min_days >= 28:
        raise ValueError("band must be shorter than a month for month bucketing")
    cur = (current if current is not None else series).withColumn("_bucket", month_index(F.col(ts)))
    lo = F.col(ts) + F.make_dt_interval(F.lit(min_days))
    hi = F.col(ts) + F.make_dt_interval(F.lit(max_days))
    prior = series.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        F.col(ts).alias("_p_ts"),
        *[F.col(c).alias(f"_p_{c}") for c in take],
        F.explode(F.array_distinct(F.array(month_index(lo), month_index(hi)))).alias("_p_bucket"),
    )
    cond = [cur[k] == F.col(f"_p_{k}") for k in keys]
    cond += [
        cur["_bucket"] == F.col("_p_bucket"),
        F.col(ts) > F.col("_p_ts") + F.make_dt_interval(F.lit(min_days)),
        F.col(ts) < F.col("_p_ts") + F.make_dt_interval(F.lit(max_days)),
    ]
    joined = cur.join(prior, cond, "left")
    out_cols = [c for c in cur.columns if c != "_bucket"]
    return joined.select(*out_cols, F.col("_p_ts").alias(f"prior_{ts}"), *[F.col(f"_p_{c}").alias(a) for c, a in take.items()])


def join_same_period(left: DataFrame, right: DataFrame, keys: Sequence[str], take: dict[str, str]) -> DataFrame:
    """Left equi-join of two series on their keys and date; several rows on either side give
    every combination."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(c).alias(f"_r_{c}") for c in take])
    cond = [left[k] == F.col(f"_r_{k}") for k in keys]
    joined = left.join(r, cond, "left")
    return joined.select(*left.columns, *[F.col(f"_r_{c}").alias(a) for c, a in take.items()])
