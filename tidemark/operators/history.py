"""Type-2 slowly changing dimensions with logical deletes.

A *snapshot* is a full copy of a source, stamped with its load time. A *history* keeps,
per key, versions ``(attributes, effective_from, effective_to, is_deleted)``: validity is
closed at both ends, a version ends one second before its successor starts, an open
version ends at END, and a deletion is an open *tombstone* row with ``is_deleted = 1``
carrying the last live attributes.

Rules for one load at time T, per key, with O its open version (if any):

=============  ===========  ==============================================
O              in the load  result
=============  ===========  ==============================================
none           yes          new live version from T
live           equal        keep
live           different    close O at T - 1 s; new live version from T
live           absent       close O at T - 1 s; tombstone from T
tombstone      absent       keep
tombstone      yes          close O at T - 1 s; new live version from T
=============  ===========  ==============================================

Within a load, identical repeated rows count once, rows with a NULL key are ignored, and
a key with two different rows is *quarantined* for that load: its open version stays as
it is.  Attributes compare null-safely and exactly.

Two ways to compute histories are offered and agree with each other:

* :func:`build_history` derives the whole history of a stack of loads in one pass: one
  shuffle by key, then window functions over each key's loads.  It is what a backfill or
  a rebuild uses, and costs one sort per key instead of one join per load.
* :func:`apply_snapshot` applies one load to an existing history with one full outer join
  against the open rows only; closed rows pass through untouched.  It is what the monthly
  job uses.

:func:`key_timeline` exposes the per-key, per-load state sequence that both the one-pass
builder and the change classification are made from.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import all_equal_null_safe, end_ts, minus_second, ts_lit
from tidemark.schemas import Versioned
from tidemark.session import materialize, new_workspace

PRESENT, ABSENT, QUARANTINED = "P", "A", "Q"


# ---------------------------------------------------------------------------------------
# Loads and validation
# ---------------------------------------------------------------------------------------


def load_index(snapshots: DataFrame, load_col: str = "update_date", loads: DataFrame | None = None) -> DataFrame:
    """Number the distinct load times in order: columns ``(_li, _load)``, ``_li`` from 0.

    Loads are a control list that grows by one row per run (monthly), so the list is read
    to the driver and turned into a small local table.  Joins must name it as the side to broadcast:
    Spark doesn't know its size and would rather send the snapshots through the driver.  ``loads`` may
    list the loads explicitly (column ``_load``), for example when a load can be empty.
    """
    src = loads if loads is not None else snapshots.select(F.col(load_col).alias("_load"))
    times = [
        r[0]
        for r in src.where(F.col("_load").isNotNull()).distinct().orderBy("_load").collect()
    ]
    rows = [(i, t) for i, t in enumerate(times)]
    return snapshots.sparkSession.createDataFrame(rows, "_li int, _load timestamp_ntz")


def distinct_load_rows(snapshots: DataFrame, spec: Versioned) -> DataFrame:
    """Distinct rows of each load with a non-NULL key: ``key, tracked..., load``."""
    cols = [spec.key, *spec.tracked, spec.load_col]
    return snapshots.where(F.col(spec.key).isNotNull()).select(*cols).distinct()


def rows_per_load(snapshots: DataFrame, spec: Versioned, by: list[str]) -> DataFrame:
    """One row per ``by`` group (a key, or a key and load) with ``_n`` = 1 when all its
    rows are identical and 2 when they conflict, and the row's attributes.

    The smallest and largest row of each group are kept with ``min``/``max`` of the row
    struct; both combine on the map side, so repeated rows of a hot key collapse before
    the shuffle and no group is ever gathered whole into one task.
    """
    tracked = list(spec.tracked)
    row = F.struct(*[F.col(c) for c in tracked])
    agg = snapshots.where(F.col(spec.key).isNotNull()).groupBy(*by).agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    same = all_equal_null_safe([F.col(f"_lo.{c}") for c in tracked], [F.col(f"_hi.{c}") for c in tracked])
    return agg.select(
        *by,
        F.when(same, F.lit(1)).otherwise(F.lit(2)).alias("_n"),
        *[F.col(f"_lo.{c}").alias(c) for c in tracked],
    )


def validate_snapshots(snapshots: DataFrame, spec: Versioned) -> DataFrame:
    """Problems per load: ``null_key`` (rows with a NULL key, counted) and ``conflicting_key``
    (a key with two or more different rows; ``n_rows`` is its number of distinct rows).

    Columns: ``table_name, update_date, key_value, rule, n_rows``.
    """
    load = F.col(spec.load_col)
    nulls = (
        snapshots.where(F.col(spec.key).isNull())
        .groupBy(load.alias("update_date"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit(spec.table).alias("table_name"),
            "update_date",
            F.lit(None).cast("bigint").alias("key_value"),
            F.lit("null_key").alias("rule"),
            "n_rows",
        )
    )
    conflicts = (
        distinct_load_rows(snapshots, spec)
        .groupBy(load.alias("update_date"), F.col(spec.key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit(spec.table).alias("table_name"),
            "update_date",
            F.col("key_value").cast("bigint"),
            F.lit("conflicting_key").alias("rule"),
            "n_rows",
        )
    )
    return nulls.unionByName(conflicts)


def quarantined_rows(snapshots: DataFrame, spec: Versioned) -> DataFrame:
    """The snapshot rows kept out of versioning, with the reason (``null_key`` or
    ``conflicting_key``); repeated rows stay repeated so the quarantine is a faithful copy."""
    key = F.col(spec.key)
    conflicting = (
        distinct_load_rows(snapshots, spec)
        .groupBy(spec.key, spec.load_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(spec.key, spec.load_col, F.lit(True).alias("_conflict"))
    )
    flagged = snapshots.join(conflicting, [spec.key, spec.load_col], "left")
    return flagged.where(key.isNull() | F.col("_conflict")).select(
        *snapshots.columns,
        F.when(key.isNull(), F.lit("null_key")).otherwise(F.lit("conflicting_key")).alias("reason"),
    )


# ---------------------------------------------------------------------------------------
# Per-key state timeline
# ---------------------------------------------------------------------------------------


def key_timeline(
    snapshots: DataFrame,
    spec: Versioned,
    every_load: bool = True,
    loads: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """State of every key at every load from its first appearance on.

    Returns ``(timeline, load_table)``.  ``timeline`` has columns ``key, _li, _kind,
    tracked...`` where ``_kind`` is ``P`` (present, with its row), ``Q`` (quarantined) or
    ``A`` (absent, attributes NULL).  With ``every_load=False`` only the first load of each
    absence is emitted, which is all a history needs.  ``load_table`` maps ``_li`` to the
    load time ``_load``.
    """
    key, tracked = spec.key, list(spec.tracked)
    li = load_index(snapshots, spec.load_col, loads)
    max_li = li.count() - 1
    # Number the loads first (a join with the small load table), then reduce each key and
    # load to one row; aggregating first and joining afterwards made a far slower plan.
    numbered = snapshots.join(F.broadcast(li.withColumnRenamed("_load", spec.load_col)), spec.load_col)
    rows = rows_per_load(numbered, spec, [key, "_li"])
    by_key = Window.partitionBy(key).orderBy("_li")
    rows = (
        rows.withColumn("_prev", F.lag("_li").over(by_key))
        .withColumn("_next", F.lead("_li").over(by_key))
        .withColumn("_max", F.lit(max_li))
    )
    # Each row stands for its own state and for the absences that follow it: the loads
    # skipped before its next appearance, or after its last one.  Only (load, kind) pairs
    # are generated, with built-in array functions; the attributes stay plain columns.
    none = F.array().cast("array<int>")
    gap = F.col("_prev").isNotNull() & (F.col("_li") - F.col("_prev") > 1)
    trailing = F.col("_next").isNull() & (F.col("_li") < F.col("_max"))
    if every_load:
        gap_loads = F.when(gap, F.sequence(F.col("_prev") + 1, F.col("_li") - 1)).otherwise(none)
        tail_loads = F.when(trailing, F.sequence(F.col("_li") + 1, F.col("_max"))).otherwise(none)
    else:
        gap_loads = F.when(gap, F.array(F.col("_prev") + 1)).otherwise(none)
        tail_loads = F.when(trailing, F.array(F.col("_li") + 1)).otherwise(none)
    absences = F.concat(gap_loads, tail_loads)
    state_type = "array<struct<_li:int,_kind:string>>"
    absent_states = F.arrays_zip(absences, F.array_repeat(F.lit(ABSENT), F.size(absences))).cast(state_type)
    own_kind = F.when(F.col("_n") > 1, F.lit(QUARANTINED)).otherwise(F.lit(PRESENT))
    own_state = F.array(F.struct(F.col("_li").cast("int").alias("_li"), own_kind.alias("_kind"))).cast(state_type)
    exploded = rows.select(key, *tracked, F.explode(F.concat(own_state, absent_states)).alias("_s"))
    kind = F.col("_s._kind")
    timeline = exploded.select(
        key,
        F.col("_s._li").alias("_li"),
        kind.alias("_kind"),
        *[F.when(kind == PRESENT, F.col(c)).alias(c) for c in tracked],
    )
    return timeline, li


# ---------------------------------------------------------------------------------------
# One-pass history
# ---------------------------------------------------------------------------------------


def build_history(
    snapshots: DataFrame,
    spec: Versioned,
    loads: DataFrame | None = None,
    with_reason: bool = False,
) -> DataFrame:
    """The full history of a stack of loads (column ``spec.load_col`` tells loads apart).

    The first load seeds every key it holds; each later load is applied by the rules in
    the module docstring.  With ``with_reason`` a column ``_opened_by`` tells why each
    version was opened: ``initial``, ``new``, ``changed``, ``reopened`` or ``deleted``
    (for tombstones).
    """
    timeline, li = key_timeline(snapshots, spec, every_load=False, loads=loads)
    # Written first: planning the comparisons below on top of the timeline's own plan takes
    # far longer than the work itself.
    timeline = materialize(timeline, f"{new_workspace(snapshots.sparkSession, 'timeline')}/{spec.table}")
    return _versions(timeline, [r["_load"] for r in li.orderBy("_li").collect()], spec, with_reason)


def build_history_from_spans(rows: DataFrame, spec: Versioned, loads: Sequence[datetime]) -> DataFrame:
    """The history that :func:`build_history` gives, from rows that each stand for a span of
    successive loads: those numbered ``_first`` to ``_last`` (from 0) in ``loads``."""
    key, tracked = spec.key, list(spec.tracked)
    rows = rows.where(F.col(key).isNotNull()).select(key, *tracked, "_first", "_last", (F.col("_last") + 1).alias("_after"))
    # A key's state can only change at a load where one of its spans begins or has just ended.  Rows
    # are dealt out by key once: the window and the grouping below share that shuffle.
    by_key = Window.partitionBy(key)
    turns = F.array_union(F.collect_set("_first").over(by_key), F.collect_set("_after").over(by_key))
    held = F.filter("_turns", lambda k: k.between(F.col("_first"), F.col("_last")))
    at = F.explode(F.concat(held, F.filter(F.array("_after"), lambda k: k < len(loads))))
    rows = rows.withColumn("_turns", turns).withColumn("_li", at)
    row = F.when(F.col("_li") <= F.col("_last"), F.struct(*tracked))
    states = rows.groupBy(key, "_li").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = all_equal_null_safe([F.col(f"_lo.{c}") for c in tracked], [F.col(f"_hi.{c}") for c in tracked])
    kind = F.when(F.col("_lo").isNull(), ABSENT).when(same, PRESENT).otherwise(QUARANTINED)
    timeline = states.withColumn("_kind", kind).select(key, "_li", "_kind", *[F.when(F.col("_kind") == PRESENT, F.col(f"_lo.{c}")).alias(c) for c in tracked])
    timeline = materialize(timeline, f"{new_workspace(rows.sparkSession, 'timeline')}/{spec.table}")
    return _versions(timeline, loads, spec)


def _versions(timeline: DataFrame, loads: Sequence[datetime], spec: Versioned, with_reason: bool = False) -> DataFrame:
    """The versions that a timeline of states opens and closes."""
    key, tracked = spec.key, list(spec.tracked)
    by_key = Window.partitionBy(key).orderBy("_li")
    before = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    ev = timeline.where(F.col("_kind") != QUARANTINED)
    # An absence before the key's first live row opens nothing.
    ev = ev.withColumn("_seen", F.max((F.col("_kind") == PRESENT).cast("int")).over(before)).where(
        F.col("_seen") == 1
    )
    prev_kind = F.lag("_kind").over(by_key)
    changed_attrs = ~all_equal_null_safe([F.col(c) for c in tracked], [F.lag(c).over(by_key) for c in tracked])
    ev = ev.withColumn("_pk", prev_kind).withColumn("_ch", changed_attrs)
    versions = ev.where(
        F.col("_pk").isNull() | (F.col("_pk") != F.col("_kind")) | ((F.col("_kind") == PRESENT) & F.col("_ch"))
    )
    is_tomb = F.col("_kind") == ABSENT
    versions = versions.select(
        key,
        "_li",
        "_kind",
        "_pk",
        F.lead("_li").over(by_key).alias("_next_li"),
        # A tombstone carries the attributes of the live version it follows.
        *[F.when(is_tomb, F.lag(c).over(by_key)).otherwise(F.col(c)).alias(c) for c in tracked],
    )
    # Load times are looked up by number, not joined: there are far fewer loads than versions.
    times = F.array(*map(ts_lit, loads)).cast("array<timestamp_ntz>")
    out = versions.withColumns({"effective_from": F.get(times, F.col("_li")), "_end": minus_second(F.get(times, F.col("_next_li")))})
    cols = [
        key,
        *tracked,
        F.col("effective_from").cast("timestamp_ntz").alias("effective_from"),
        F.coalesce(F.col("_end"), end_ts()).alias("effective_to"),
        is_tomb.cast("int").alias("is_deleted"),
    ]
    if with_reason:
        reason = (
            F.when(is_tomb, F.lit("deleted"))
            .when(F.col("_pk").isNull() & (F.col("_li") == 0), F.lit("initial"))
            .when(F.col("_pk").isNull(), F.lit("new"))
            .when(F.col("_pk") == ABSENT, F.lit("reopened"))
            .otherwise(F.lit("changed"))
        )
        cols.append(reason.alias("_opened_by"))
    return out.select(*cols)


def empty_history(snapshot: DataFrame, spec: Versioned) -> DataFrame:
    """A history without versions, with the columns and types of ``snapshot``."""
    return snapshot.limit(0).select(
        spec.key,
        *spec.tracked,
        F.lit(None).cast("timestamp_ntz").alias("effective_from"),
        F.lit(None).cast("timestamp_ntz").alias("effective_to"),
        F.lit(None).cast("int").alias("is_deleted"),
    )


def initial_history(snapshot: DataFrame, spec: Versioned, as_of: datetime | Column | None = None) -> DataFrame:
    """Seed a history from one load: every non-quarantined row becomes an open, live version
    from ``as_of`` (by default the row's own load time)."""
    start = (as_of if isinstance(as_of, Column) else ts_lit(as_of)) if as_of is not None else F.col(spec.load_col)
    per_key = rows_per_load(snapshot.withColumn("_from", start), spec, [spec.key, "_from"])
    return per_key.where(F.col("_n") == 1).select(
        spec.key,
        *spec.tracked,
        F.col("_from").cast("timestamp_ntz").alias("effective_from"),
        end_ts().alias("effective_to"),
        F.lit(0).alias("is_deleted"),
    )


# ---------------------------------------------------------------------------------------
# Incremental application of one load
# ---------------------------------------------------------------------------------------


def apply_snapshot(history: DataFrame, snapshot: DataFrame, spec: Versioned, as_of: datetime) -> DataFrame:
    """Apply one full load, stamped ``as_of``, to a history and return the new history.

    Only open rows take part in the full outer join; closed rows are unioned back
    untouched.  A change that is not later than the start of the open version it would
    close fails the job, since it would invert that version.
    """
    key, tracked = spec.key, list(spec.tracked)
    t = ts_lit(as_of)
    per_key = rows_per_load(snapshot, spec, [key])
    snap = per_key.select(key, "_n", F.struct(*[F.col(c) for c in tracked]).alias("_row"))
    is_open = F.col("effective_to") == end_ts()
    closed = history.where(~is_open).select(*spec.history_columns)
    open_rows = history.where(is_open).select(*spec.history_columns)

    o = open_rows.select(F.col(key).alias("_okey"), F.struct(*spec.history_columns).alias("_o"))
    s = snap.select(F.col(key).alias("_skey"), "_n", "_row")
    j = o.join(s, F.col("_okey") == F.col("_skey"), "full_outer")

    has_o = F.col("_okey").isNotNull()
    has_s = F.col("_skey").isNotNull()
    quarantined = F.coalesce(F.col("_n") > 1, F.lit(False))
    present = has_s & ~quarantined
    live = F.col("_o.is_deleted") == 0
    equal = all_equal_null_safe([F.col(f"_o.{c}") for c in tracked], [F.col(f"_row.{c}") for c in tracked])
    close = has_o & ~quarantined & ((live & present & ~equal) | (live & ~has_s) | (~live & present))
    new_live = present & (~has_o | ~live | ~equal)
    tomb = has_o & live & ~has_s

    def version(k, attrs, start, stop, deleted):
        return F.struct(
            k.alias(key),
            *[a.alias(c) for a, c in zip(attrs, tracked)],
            start.cast("timestamp_ntz").alias("effective_from"),
            stop.cast("timestamp_ntz").alias("effective_to"),
            deleted.cast("int").alias("is_deleted"),
        )

    o_attrs = [F.col(f"_o.{c}") for c in tracked]
    s_attrs = [F.col(f"_row.{c}") for c in tracked]
    o_from = F.col("_o.effective_from")
    guarded_end = F.when(
        o_from >= t,
        F.raise_error(F.lit(f"load at {as_of} is not later than an open version it would close")),
    ).otherwise(minus_second(t))
    candidates = F.array(
        F.when(has_o & ~close, version(F.col("_okey"), o_attrs, o_from, F.col("_o.effective_to"), F.col("_o.is_deleted"))),
        F.when(close, version(F.col("_okey"), o_attrs, o_from, guarded_end, F.col("_o.is_deleted"))),
        F.when(new_live, version(F.col("_skey"), s_attrs, t, end_ts(), F.lit(0))),
        F.when(tomb, version(F.col("_okey"), o_attrs, t, end_ts(), F.lit(1))),
    )
    emitted = j.select(F.inline(F.filter(candidates, lambda v: v.isNotNull())))
    return closed.unionByName(emitted)


# ---------------------------------------------------------------------------------------
# Reading histories
# ---------------------------------------------------------------------------------------


def current(history: DataFrame) -> DataFrame:
    """Open, live versions."""
    return history.where((F.col("effective_to") == end_ts()) & (F.col("is_deleted") == 0))


def as_of(history: DataFrame, at: datetime | Column, live_only: bool = True) -> DataFrame:
    """Versions valid at ``at`` (both bounds inclusive)."""
    t = at if isinstance(at, Column) else ts_lit(at)
    valid = (F.col("effective_from") <= t) & (t <= F.col("effective_to"))
    if live_only:
        valid = valid & (F.col("is_deleted") == 0)
    return history.where(valid)


def classify_changes(snapshots: DataFrame, spec: Versioned, loads: DataFrame | None = None) -> DataFrame:
    """For each load after the first and each key with an open version before it or a row in
    it: ``new``, ``unchanged``, ``changed``, ``deleted``, ``still_deleted``, ``reopened`` or
    ``quarantined``, judged against the history of the earlier loads.

    Columns: ``update_date, key, change``.
    """
    key, tracked = spec.key, list(spec.tracked)
    timeline, li = key_timeline(snapshots, spec, every_load=True, loads=loads)
    by_key = Window.partitionBy(key).orderBy("_li")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    kind = F.col("_kind")
    # The open version before this load is the last non-quarantined state, provided the
    # key has been present at some point (an absence before that opened nothing).
    last_state = F.last(
        F.when(kind != QUARANTINED, F.struct(kind.alias("k"), *[F.col(c) for c in tracked])),
        ignorenulls=True,
    ).over(earlier)
    seen = F.max((kind == PRESENT).cast("int")).over(earlier)
    t = timeline.withColumn("_last", last_state).withColumn("_seen", F.coalesce(seen, F.lit(0)))
    equal = all_equal_null_safe([F.col(c) for c in tracked], [F.col(f"_last.{c}") for c in tracked])
    open_kind = F.when(F.col("_seen") == 1, F.col("_last.k"))
    change = (
        F.when(kind == QUARANTINED, F.lit("quarantined"))
        .when(open_kind.isNull() & (kind == PRESENT), F.lit("new"))
        .when((open_kind == PRESENT) & (kind == PRESENT) & equal, F.lit("unchanged"))
        .when((open_kind == PRESENT) & (kind == PRESENT), F.lit("changed"))
        .when((open_kind == PRESENT) & (kind == ABSENT), F.lit("deleted"))
        .when((open_kind == ABSENT) & (kind == ABSENT), F.lit("still_deleted"))
        .when((open_kind == ABSENT) & (kind == PRESENT), F.lit("reopened"))
    )
    out = t.where(F.col("_li") > 0).select(key, "_li", change.alias("change")).where(F.col("change").isNotNull())
    return out.join(F.broadcast(li), "_li").select(
        F.col("_load").cast("timestamp_ntz").alias("update_date"), key, "change"
    )


def diff_neighbouring_loads(snapshots: DataFrame, spec: Versioned, loads: DataFrame | None = None) -> DataFrame:
    """Compare each load with the one just before it, raw (not against the history):
    ``inserted``, ``deleted``, ``changed`` or ``quarantined`` (in either load); unchanged
    keys give no row.  Columns: ``update_date, key, change``."""
    key, tracked = spec.key, list(spec.tracked)
    timeline, li = key_timeline(snapshots, spec, every_load=True, loads=loads)
    by_key = Window.partitionBy(key).orderBy("_li")
    kind = F.col("_kind")
    prev_li = F.lag("_li").over(by_key)
    # Before a key's first appearance it was absent.
    prev_kind = F.when(prev_li == F.col("_li") - 1, F.lag("_kind").over(by_key)).otherwise(F.lit(ABSENT))
    t = timeline.withColumn("_pk", prev_kind)
    prev_attrs = [F.lag(c).over(by_key) for c in tracked]
    t = t.select("*", *[p.alias(f"_p_{c}") for p, c in zip(prev_attrs, tracked)])
    equal = all_equal_null_safe([F.col(c) for c in tracked], [F.col(f"_p_{c}") for c in tracked])
    pk = F.col("_pk")
    change = (
        F.when((kind == QUARANTINED) | (pk == QUARANTINED), F.lit("quarantined"))
        .when((kind == PRESENT) & (pk == ABSENT), F.lit("inserted"))
        .when((kind == ABSENT) & (pk == PRESENT), F.lit("deleted"))
        .when((kind == PRESENT) & (pk == PRESENT) & ~equal, F.lit("changed"))
    )
    out = t.where(F.col("_li") > 0).select(key, "_li", change.alias("change")).where(F.col("change").isNotNull())
    return out.join(F.broadcast(li), "_li").select(F.col("_load").cast("timestamp_ntz").alias("update_date"), key, "change")


def integrity_violations(history: DataFrame, key: str, table_name: str) -> DataFrame:
    """Versions breaking the history rules: ``open_count`` (a key without exactly one open
    version; reported at its latest start), ``inverted`` (start after end),
    ``gap_or_overlap`` (a start not one second after the previous version's end) and
    ``double_tombstone``.  Columns: ``table_name, key_value, rule, effective_from``."""
    by_key = Window.partitionBy(key).orderBy("effective_from")
    h = history.select(
        F.col(key).alias("key_value"),
        "effective_from",
        "effective_to",
        "is_deleted",
        F.lag("effective_to").over(by_key).alias("_prev_to"),
        F.lag("is_deleted").over(by_key).alias("_prev_del"),
    )
    inverted = h.where(F.col("effective_from") > F.col("effective_to")).select(
        "key_value", F.lit("inverted").alias("rule"), "effective_from"
    )
    gaps = h.where(
        F.col("_prev_to").isNotNull() & (F.col("effective_from") != (F.col("_prev_to") + F.expr("INTERVAL 1 SECOND")))
    ).select("key_value", F.lit("gap_or_overlap").alias("rule"), "effective_from")
    double = h.where((F.col("is_deleted") == 1) & (F.col("_prev_del") == 1)).select(
        "key_value", F.lit("double_tombstone").alias("rule"), "effective_from"
    )
    open_count = (
        history.groupBy(F.col(key).alias("key_value"))
        .agg(
            F.sum((F.col("effective_to") == end_ts()).cast("int")).alias("_open"),
            F.max("effective_from").alias("effective_from"),
        )
        .where(F.col("_open") != 1)
        .select("key_value", F.lit("open_count").alias("rule"), "effective_from")
    )
    out = inverted.unionByName(gaps).unionByName(double).unionByName(open_count)
    return out.select(
        F.lit(table_name).alias("table_name"),
        F.col("key_value").cast("bigint").alias("key_value"),
        "rule",
        F.col("effective_from").cast("timestamp_ntz").alias("effective_from"),
    )


def keys_of(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct key set of a load (kept beside an incremental extract to judge deletions)."""
    return df.select(*cols).distinct()
