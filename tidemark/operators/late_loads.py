"""Loads that arrive out of order, and what was known when.

:func:`splice_load` works one past load into a finished history.  Only keys whose state at the
load differs from what the history says are *touched*; their versions are derived anew, all
others pass through.  The result is the history that a build over all loads would give.

:func:`known_versions` adds a second time axis to a history: when each version was known.  Its
rows tell what the history said at any time, also before a late load changed it.

:func:`with_partial_loads` makes two states of each load addressable that never were current:
the load without its deletions, and its deletions alone.  They tell which part of a load made
a report change.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import all_equal_null_safe, end_ts, minus_second, ts_lit
from tidemark.operators.history import as_of, build_history, rows_per_load
from tidemark.schemas import Versioned

SECOND = timedelta(seconds=1)
#: How long before a load its two partial states can be looked up.  Versions end a second before
#: a load, so nothing else is valid at these instants but versions that the load leaves alone.
DELETIONS_ONLY, CHANGES_ONLY = timedelta(milliseconds=500), timedelta(milliseconds=250)


def touched_keys(history: DataFrame, snapshot: DataFrame, spec: Versioned, at: datetime) -> DataFrame:
    """Keys whose state in ``snapshot``, the load of ``at``, differs from the version valid then:
    the key, ``_live`` (whether the load has it) and its attributes in the load.

    Keys that are NULL or have different rows in the load are quarantined and so not touched."""
    key, tracked = spec.key, list(spec.tracked)
    rows = rows_per_load(snapshot, spec, [key]).select(F.col(key).alias("_skey"), "_n", F.struct(*tracked).alias("_row"))
    valid = as_of(history, at, live_only=False).select(F.col(key).alias("_okey"), F.struct("is_deleted", *tracked).alias("_o"))
    both = valid.join(rows, F.col("_okey") == F.col("_skey"), "full_outer")
    in_load, was_live = F.col("_skey").isNotNull(), F.coalesce(F.col("_o.is_deleted") == 0, F.lit(False))
    same = all_equal_null_safe([F.col(f"_o.{c}") for c in tracked], [F.col(f"_row.{c}") for c in tracked])
    differs = F.when(in_load, (F.col("_n") == 1) & ~(was_live & same)).otherwise(was_live)
    return both.where(differs).select(F.coalesce("_okey", "_skey").alias(key), in_load.alias("_live"), *[F.col(f"_row.{c}").alias(c) for c in tracked])


def splice_load(
    history: DataFrame,
    snapshot: DataFrame,
    spec: Versioned,
    at: datetime,
    later_loads: Sequence[datetime],
    quarantined: DataFrame,
) -> DataFrame:
    """``history`` as if ``snapshot``, the load of ``at``, had come on time.

    ``later_loads`` are the times of the loads after ``at`` that the history holds, and
    ``quarantined`` the keys kept out of one of them, with its time in ``spec.load_col``: such a
    load says nothing about the key, so the late load's state lasts until the next one."""
    key, tracked = spec.key, list(spec.tracked)
    touched = touched_keys(history, snapshot, spec, at)
    silent = quarantined.where(F.col(spec.load_col) > ts_lit(at)).groupBy(key).agg(F.collect_set(spec.load_col).alias("_silent"))
    loads = F.array(*map(ts_lit, sorted(later_loads))).cast("array<timestamp_ntz>")
    heard = F.when(F.col("_silent").isNull(), loads).otherwise(F.array_except(loads, "_silent"))
    touched = touched.join(silent, key, "left").withColumn("_next", F.get(heard, F.lit(0))).drop("_silent")

    none = [F.lit(None).cast(history.schema[c].dataType).alias(c) for c in tracked]
    old = history.select(key, *tracked, "effective_from", "effective_to", (F.col("is_deleted") == 0).alias("_live"))
    old = old.join(touched.select(key, "_next"), key)
    earlier = old.where(F.col("effective_from") < ts_lit(at)).select(key, *tracked, F.col("effective_from").alias("_at"), "_live")
    late = touched.select(key, *tracked, ts_lit(at).alias("_at"), "_live")
    later = old.where(F.col("effective_to") >= F.col("_next")).select(
        key, *tracked, F.greatest("effective_from", "_next").alias("_at"), "_live"
    )
    # A key that only a load after the next one brought was missing from the next one.
    seen_next = later.join(touched.select(key, "_next"), key).where(F.col("_at") == F.col("_next"))
    missing = touched.where(F.col("_next").isNotNull()).join(seen_next.select(key), key, "left_anti")
    missing = missing.select(key, *none, F.col("_next").alias("_at"), F.lit(False).alias("_live"))
    states = earlier.unionByName(late).unionByName(later).unionByName(missing)
    rest = history.select(*spec.history_columns).join(touched.select(key), key, "left_anti")
    return rest.select(*spec.history_columns).unionByName(_versions(states, spec))


def _versions(states: DataFrame, spec: Versioned) -> DataFrame:
    """Versions from states ``(key, attributes, _at, _live)`` that follow each other."""
    key, tracked = spec.key, list(spec.tracked)
    by_key = Window.partitionBy(key).orderBy("_at")
    same = all_equal_null_safe([F.col(c) for c in tracked], [F.lag(c).over(by_key) for c in tracked])
    repeated = (F.lag("_live").over(by_key) == F.col("_live")) & (~F.col("_live") | same)
    kept = states.withColumn("_repeated", F.coalesce(repeated, F.lit(False))).where(~F.col("_repeated"))
    return kept.select(
        key,
        # A deletion carries the attributes of the live version that it ends.
        *[F.when(F.col("_live"), F.col(c)).otherwise(F.lag(c).over(by_key)).alias(c) for c in tracked],
        F.col("_at").alias("effective_from"),
        F.coalesce(minus_second(F.lead("_at").over(by_key)), end_ts()).alias("effective_to"),
        (~F.col("_live")).cast("int").alias("is_deleted"),
    )


def known_versions(snapshots: DataFrame, spec: Versioned, arrivals: Mapping[datetime, datetime]) -> DataFrame:
    """Every version that the history of ``snapshots`` ever held, with ``known_from`` and
    ``known_to``, the unbroken time in which it held the version so.

    Loads arrive at their own time, but for those in ``arrivals``, which maps a load to a later
    time; it is then worked in as if it had been on time.  At any whole second, the rows known
    then are the history over the loads that had arrived."""
    late = sorted((arrival, load) for load, arrival in arrivals.items() if arrival > load)
    starts = [datetime(1, 1, 1), *sorted({arrival for arrival, _ in late})]
    rows = None
    for start, end in zip(starts, [*starts[1:], None]):
        missing = [ts_lit(load) for arrival, load in late if arrival > start]
        present = snapshots.where(~F.col(spec.load_col).isin(missing)) if missing else snapshots
        known = _known_in_order(build_history(present, spec), spec)
        last = ts_lit(end - SECOND) if end else end_ts()
        known = known.withColumns({"known_from": F.greatest("known_from", ts_lit(start)), "known_to": F.least("known_to", last)})
        known = known.where(F.col("known_from") <= F.col("known_to"))
        rows = known if rows is None else rows.unionByName(known)
    return _joined(rows, spec.history_columns)


def _known_in_order(history: DataFrame, spec: Versioned) -> DataFrame:
    """What was known when, if each load arrived at its own time: a version is open until the
    load that ends it."""
    known = lambda end, since, until: F.struct(end.alias("effective_to"), since.alias("known_from"), until.alias("known_to"))
    start, end = F.col("effective_from"), F.col("effective_to")
    after = (end + F.expr("INTERVAL 1 SECOND")).cast("timestamp_ntz")
    phases = F.when(end == end_ts(), F.array(known(end, start, end_ts()))).otherwise(F.array(known(end_ts(), start, end), known(end, after, end_ts())))
    others = [c for c in spec.history_columns if c != "effective_to"]
    return history.select(*others, F.explode(phases).alias("_k")).select(*others, "_k.*").select(*spec.history_columns, "known_from", "known_to")


def _joined(rows: DataFrame, version: list[str]) -> DataFrame:
    """Joins times in which the same version was known without a break."""
    order = Window.partitionBy(*version).orderBy("known_from")
    breaks = F.coalesce(minus_second(F.col("known_from")) > F.lag("known_to").over(order), F.lit(True))
    rows = rows.withColumn("_break", breaks.cast("int")).withColumn("_span", F.sum("_break").over(order))
    spans = rows.groupBy(*version, "_span").agg(F.min("known_from").alias("known_from"), F.max("known_to").alias("known_to"))
    return spans.drop("_span")


def as_known(known: DataFrame, valid_at: datetime | Column, known_at: datetime | Column) -> DataFrame:
    """Live versions valid at one time, as they were known at another."""
    t = known_at if isinstance(known_at, Column) else ts_lit(known_at)
    return as_of(known.where((F.col("known_from") <= t) & (t <= F.col("known_to"))), valid_at)


def with_partial_loads(history: DataFrame, spec: Versioned) -> DataFrame:
    """``history`` with each load's partial states: ``CHANGES_ONLY`` before a load, keys missing
    from it keep their version; ``DELETIONS_ONLY`` before it, only missing keys are deleted."""
    key, tracked = spec.key, list(spec.tracked)
    by_key = Window.partitionBy(key).orderBy("effective_from")
    before = F.lag(F.struct(*tracked, (F.col("is_deleted") == 0).alias("live"))).over(by_key)
    own, live = F.struct(*tracked), F.col("is_deleted") == 0
    previous = F.struct(*[F.col(f"_before.{c}").alias(c) for c in tracked])
    at = lambda ahead: (F.col("effective_from") - F.lit(ahead)).cast("timestamp_ntz")
    changed = F.struct(F.when(live, own).otherwise(previous).alias("row"), at(CHANGES_ONLY).alias("at"))
    deleted = F.when(live & F.col("_before.live"), F.struct(previous.alias("row"), at(DELETIONS_ONLY).alias("at")))
    states = history.withColumn("_before", before).select(key, F.explode(F.array_compact(F.array(changed, deleted))).alias("_s"))
    partial = states.select(
        key, *[F.col(f"_s.row.{c}").alias(c) for c in tracked],
        F.col("_s.at").alias("effective_from"), F.col("_s.at").alias("effective_to"), F.lit(0).alias("is_deleted"),
    )
    return history.select(*spec.history_columns).unionByName(partial)


__all__ = ["CHANGES_ONLY", "DELETIONS_ONLY", "as_known", "known_versions", "splice_load", "touched_keys", "with_partial_loads"]
