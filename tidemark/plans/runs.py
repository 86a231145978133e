"""Run jobs: the first run, the monthly run, backfills, and the versioned report history.

**Store layout.**  A store is a folder holding published *states*.  Each run writes a
complete new state folder and then swaps the pointer file ``_CURRENT`` to it, so readers
see either the state before the run or the state after it, never a mix, and a run that
stops part-way leaves the published state untouched.  Histories are split in two:

* closed versions are append-only *segments*, one per run and table, written once and
  never rewritten; a state's manifest lists the segments that belong to it;
* open versions (one per key) form a small table rewritten by every run.

A monthly run therefore joins the new load only against open rows and writes only the
versions it closed plus the new open table: its cost follows the size of the current
dimension, not of the accumulated history.  A run whose as-of time is not later than the
published state's changes nothing, so repeating a finished run is harmless, and
restarting a stopped one redoes it from the untouched published state.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import end_ts, now, ts_lit
from tidemark.operators import history as H
from tidemark.plans import supervision as S
from tidemark.plans.backfill import each_run, report_spans
from tidemark.plans.config import DEFAULT, SupervisionConfig
from tidemark.plans.inputs import prepared
from tidemark.schemas import DIMENSIONS, REPORT_COLUMNS, REPORT_HISTORY_V, Versioned
from tidemark.session import materialize, new_workspace, work_deleted
from tidemark.sources import fs

SCHEMA_NAME = "TIDEMARK"
FIRST_RUN = datetime(2022, 12, 31)
LAST_LOAD = datetime(2024, 12, 1)
PUBLISHED_AT = datetime(2024, 6, 15)
HISTORY_TABLES = (*DIMENSIONS, REPORT_HISTORY_V)


class RunStopped(RuntimeError):
    """Raised by a run asked to stop after a given step (used to exercise restarts)."""


class LoadNotUsable(ValueError):
    """Raised before anything is written when a run's load is missing or already passed."""


class StoreExists(RuntimeError):
    """Raised when a first run finds an existing store."""


def _stamp_name(t: datetime) -> str:
    return t.strftime("%Y%m%dT%H%M%S")


# ---------------------------------------------------------------------------------------
# Store
# ---------------------------------------------------------------------------------------


@dataclass
class Store:
    spark: SparkSession
    root: str

    @property
    def pointer(self) -> str:
        return f"{self.root}/_CURRENT"

    def manifest(self) -> dict | None:
        name = fs.read_text(self.spark, self.pointer)
        if not name:
            return None
        return json.loads(fs.read_text(self.spark, f"{self.root}/states/{name.strip()}/manifest.json"))

    def new_state(self, as_of: datetime) -> str:
        return f"{_stamp_name(as_of)}-{uuid.uuid4().hex[:8]}"

    def state_path(self, state: str) -> str:
        return f"{self.root}/states/{state}"

    def segment_path(self, table: str, as_of: datetime) -> str:
        return f"{self.root}/segments/{table}/{_stamp_name(as_of)}-{uuid.uuid4().hex[:8]}"

    def history(self, manifest: dict, table: str) -> DataFrame:
        paths = [*manifest["segments"][table], f"{self.state_path(manifest['state'])}/open/{table}"]
        return self.spark.read.parquet(*paths)

    def table(self, manifest: dict, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.state_path(manifest['state'])}/{name}")

    def publish(self, manifest: dict) -> None:
        path = f"{self.state_path(manifest['state'])}/manifest.json"
        fs.write_text_atomic(self.spark, path, json.dumps(manifest))
        fs.write_text_atomic(self.spark, self.pointer, manifest["state"])


def write_history(store: Store, state: str, spec: Versioned, history: DataFrame, as_of: datetime, segments: list[str]) -> list[str]:
    """Write a history as (new closed segment, open table); returns the segment list.  The
    history is computed once, written whole to a work folder of the state, split from there,
    and the work folder deleted."""
    is_open = F.col("effective_to") == end_ts()
    work = f"{store.state_path(state)}/_work/{spec.table}"
    whole = materialize(history.select(*spec.history_columns), work)
    materialize(whole.where(is_open), f"{store.state_path(state)}/open/{spec.table}")
    seg = store.segment_path(spec.table, as_of)
    materialize(whole.where(~is_open), seg)
    fs.delete_own(store.spark, work)
    return [*segments, seg]


def published_at(manifest: dict) -> datetime:
    """The time of the latest report in the report history: that of the last monthly run, or of
    a repair after it."""
    return max(datetime.fromisoformat(manifest[k]) for k in ("as_of", "reported_at") if k in manifest)


def _watermarks(spark: SparkSession, stamps: dict[str, object]) -> DataFrame:
    """Control rows ``(schema_name, table_name, update_date)``; values may be columns."""
    rows = None
    for name, value in stamps.items():
        one = spark.range(1).select(
            F.lit(SCHEMA_NAME).alias("schema_name"),
            F.lit(name).alias("table_name"),
            (value if not isinstance(value, datetime) else ts_lit(value)).cast("timestamp_ntz").alias("update_date"),
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


def register_watermarks(existing: DataFrame | None, spark: SparkSession, names, at: datetime) -> DataFrame:
    """Add a watermark row at ``at`` for each table that has none yet."""
    new = _watermarks(spark, {n: at for n in names})
    if existing is None:
        return new
    return existing.unionByName(new.join(existing.select("table_name"), "table_name", "left_anti"))


def advance_watermarks(existing: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace each table's watermark by its latest change (``latest``: table_name,
    update_date) without ever moving it back."""
    j = existing.join(latest.withColumnRenamed("update_date", "_new"), "table_name", "left")
    return j.select(
        "schema_name", "table_name",
        F.greatest(F.col("update_date"), F.coalesce(F.col("_new"), F.col("update_date"))).alias("update_date"),
    )


def latest_changes(histories: dict[str, DataFrame]) -> DataFrame:
    out = None
    for spec in HISTORY_TABLES:
        one = histories[spec.table].agg(F.max("effective_from").alias("update_date")).select(
            F.lit(spec.watermark_name).alias("table_name"), "update_date"
        )
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------------------------------
# Jobs on a store
# ---------------------------------------------------------------------------------------


def bootstrap(spark: SparkSession, t: S.Tables, root: str, run_time: datetime | None = None, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """First run at ``run_time``, or now: create empty histories from the snapshots' schemas,
    seed the four dimension histories from the first load, build the category
    intervals, compute the first report over facts received before ``run_time``, seed the
    report history and register one watermark per versioned table.  Refuses an existing
    store."""
    store = Store(spark, root)
    if fs.exists(spark, store.pointer):
        raise StoreExists(f"a store already exists at {root}")
    run_time = run_time or now()
    state = store.new_state(run_time)
    sp = store.state_path(state)
    segments: dict[str, list[str]] = {}
    hist: dict[str, DataFrame] = {}
    for spec in DIMENSIONS:
        snaps = getattr(t, spec.table)
        first = snaps.where(F.col(spec.load_col) == snaps.agg(F.min(spec.load_col)).scalar())
        materialize(H.quarantined_rows(first, spec), f"{sp}/quarantine/{spec.table}")
        segments[spec.table] = write_history(
            store, state, spec, H.empty_history(snaps, spec).unionByName(H.initial_history(first, spec)), run_time, []
        )
        hist[spec.table] = store.history({"state": state, "segments": segments}, spec.table)
    intervals = materialize(S.category_intervals(t.categorization), f"{sp}/category_intervals")
    h = S.Histories(hist["company"], hist["licenses"], hist["curators"], hist["form_lines"], intervals)
    with work_deleted(spark):
        report = materialize(
            S.trigger_report(t, h, run_time, S.Schedule((run_time,), (S.END,)), cfg), f"{sp}/report"
        )
    materialize(H.quarantined_rows(report, REPORT_HISTORY_V), f"{sp}/quarantine/{REPORT_HISTORY_V.table}")
    segments[REPORT_HISTORY_V.table] = write_history(
        store, state, REPORT_HISTORY_V, H.initial_history(report, REPORT_HISTORY_V, run_time), run_time, []
    )
    marks = register_watermarks(None, spark, [s.watermark_name for s in HISTORY_TABLES], run_time)
    materialize(marks, f"{sp}/watermarks")
    store.publish({"state": state, "as_of": run_time.isoformat(), "segments": segments})
    return store.table(store.manifest(), "report")


@contextmanager
def _deleted_if_stopped(store: Store, state: str, segments: dict[str, list[str]], before: dict[str, list[str]]) -> Iterator[None]:
    """Deletes the tables of a new state when the run that writes them stops: no state that is
    published reads them, and a restarted run writes its own."""
    try:
        yield
    except BaseException:
        for path in [store.state_path(state), *(p for table, paths in segments.items() for p in paths if p not in before[table])]:
            fs.delete_own(store.spark, path)
        raise


def run_month(
    spark: SparkSession,
    t: S.Tables,
    root: str,
    as_of: datetime | None = None,
    cfg: SupervisionConfig = DEFAULT,
    stop_after: str | None = None,
) -> DataFrame:
    """Monthly run at ``as_of``, the update time of one load (by default the latest one that
    isn't later than now): apply that load to the four
    dimension histories, rebuild the category intervals, recompute the whole report over
    facts received before ``as_of``, version it into the report history, advance the
    watermarks, then publish everything at once.  Returns the run's report.

    ``stop_after`` names a step (``dimensions``, ``intervals``, ``report``,
    ``report_history``, ``watermarks``) after which the run stops unpublished.
    """
    store = Store(spark, root)
    prev = store.manifest()
    if prev is None:
        raise RuntimeError("no published state; run the first run before monthly runs")
    as_of = as_of or max((x for x in load_times(t) if x <= now()), default=now())
    published = published_at(prev)
    if as_of == datetime.fromisoformat(prev["as_of"]):
        # Already applied: a repeated run changes nothing.
        return store.table(prev, "report")
    if as_of <= published:
        raise LoadNotUsable(f"the store is already at {published}, later than {as_of}")
    for spec in DIMENSIONS:
        if getattr(t, spec.table).where(F.col(spec.load_col) == ts_lit(as_of)).isEmpty():
            raise LoadNotUsable(f"{spec.table} has no load of {as_of}")

    def checkpoint(step: str) -> None:
        if stop_after == step:
            raise RunStopped(step)

    state = store.new_state(as_of)
    sp = store.state_path(state)
    segments: dict[str, list[str]] = {}
    hist: dict[str, DataFrame] = {}
    with _deleted_if_stopped(store, state, segments, prev["segments"]):
        for spec in DIMENSIONS:
            load = getattr(t, spec.table).where(F.col(spec.load_col) == ts_lit(as_of))
            materialize(H.quarantined_rows(load, spec), f"{sp}/quarantine/{spec.table}")
            open_rows = store.spark.read.parquet(f"{store.state_path(prev['state'])}/open/{spec.table}")
            applied = H.apply_snapshot(open_rows, load, spec, as_of)
            segments[spec.table] = write_history(store, state, spec, applied, as_of, prev["segments"][spec.table])
            hist[spec.table] = store.history({"state": state, "segments": segments}, spec.table)
        checkpoint("dimensions")
        intervals = materialize(S.category_intervals(t.categorization), f"{sp}/category_intervals")
        checkpoint("intervals")
        h = S.Histories(hist["company"], hist["licenses"], hist["curators"], hist["form_lines"], intervals)
        with work_deleted(spark):
            report = materialize(S.trigger_report(t, h, as_of, S.Schedule.single(as_of), cfg), f"{sp}/report")
        checkpoint("report")
        materialize(H.quarantined_rows(report, REPORT_HISTORY_V), f"{sp}/quarantine/{REPORT_HISTORY_V.table}")
        prev_open = store.spark.read.parquet(f"{store.state_path(prev['state'])}/open/{REPORT_HISTORY_V.table}")
        applied = H.apply_snapshot(prev_open, report, REPORT_HISTORY_V, as_of)
        segments[REPORT_HISTORY_V.table] = write_history(store, state, REPORT_HISTORY_V, applied, as_of, prev["segments"][REPORT_HISTORY_V.table])
        hist[REPORT_HISTORY_V.table] = store.history({"state": state, "segments": segments}, REPORT_HISTORY_V.table)
        checkpoint("report_history")
        marks = advance_watermarks(store.table(prev, "watermarks"), latest_changes(hist))
        materialize(marks, f"{sp}/watermarks")
        checkpoint("watermarks")
    store.publish({**prev, "state": state, "as_of": as_of.isoformat(), "segments": segments})
    return store.table(store.manifest(), "report")


# ---------------------------------------------------------------------------------------
# Backfill: many runs in one plan
# ---------------------------------------------------------------------------------------


def load_times(t: S.Tables) -> list[datetime]:
    """The distinct load times of the dimension snapshots, ascending (a control list that
    grows by one per month)."""
    loads = None
    for spec in DIMENSIONS:
        one = getattr(t, spec.table).select(F.col(spec.load_col).alias("_load"))
        loads = one if loads is None else loads.unionByName(one)
    rows = loads.where(F.col("_load").isNotNull()).distinct().orderBy("_load").collect()
    return [r[0] for r in rows]


def run_schedule(t: S.Tables, first_run: datetime = FIRST_RUN, upto: datetime | None = None) -> S.Schedule:
    """The runs a monthly job would have made: the first run at ``first_run`` on the first
    load, then one run at each later load's time (up to ``upto``)."""
    loads = load_times(t)
    later = [x for x in loads[1:] if upto is None or x <= upto]
    return S.Schedule((first_run, *later), (loads[0], *later))


def report_backfill(t: S.Tables, h: S.Histories, schedule: S.Schedule, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Every run's report in one plan, each stamped with its run time."""
    return each_run(report_spans(t, h, schedule, cfg), schedule)


def report_history_from_runs(spark: SparkSession, reports: DataFrame, schedule: S.Schedule) -> DataFrame:
    """The report history after all runs of ``schedule``, derived in one pass; a run with an
    empty report still counts as a load."""
    loads = schedule.runs_frame(spark).select(F.col("_run").alias("_load"))
    return H.build_history(reports, REPORT_HISTORY_V, loads=loads)


def report_history_from_spans(spans: DataFrame, schedule: S.Schedule) -> DataFrame:
    """The same history from the rows of :func:`report_spans`, without repeating them for each run."""
    return H.build_history_from_spans(spans, REPORT_HISTORY_V, schedule.run_times)


def quarantined_reports(spans: DataFrame, schedule: S.Schedule) -> DataFrame:
    """The report rows that each run keeps out of the report history, with the reason."""
    key = REPORT_HISTORY_V.key
    earlier = Window.partitionBy(key).orderBy("_first", "_last").rowsBetween(Window.unboundedPreceding, -1)
    # Rows of a key can only conflict in a run where their spans meet.  Such keys are sought without
    # the rows' texts, so that whole rows are dealt out for these keys alone.
    meets = spans.select(key, "_first", "_last").withColumn("_meets", F.max("_last").over(earlier) >= F.col("_first"))
    keys = materialize(meets.where("_meets").select(key, "_meets").distinct(), f"{new_workspace(spans.sparkSession, 'conflicts')}/keys")
    suspects = spans.join(keys, key, "left").where(F.col("_meets") | F.col(key).isNull())
    return H.quarantined_rows(each_run(suspects, schedule), REPORT_HISTORY_V)


def seed_store(spark: SparkSession, t: S.Tables, h: S.Histories, root: str, upto: datetime, cfg: SupervisionConfig = DEFAULT) -> dict:
    """Publish the state that the first run and the monthly runs up to ``upto`` leave
    behind, computed in one pass instead of run by run."""
    store = Store(spark, root)
    if fs.exists(spark, store.pointer):
        raise StoreExists(f"a store already exists at {root}")
    schedule = run_schedule(t, upto=upto)
    last_run = schedule.run_times[-1]
    state = store.new_state(last_run)
    sp = store.state_path(state)
    segments: dict[str, list[str]] = {}
    hist: dict[str, DataFrame] = {}
    for spec in DIMENSIONS:
        snaps = getattr(t, spec.table).where(F.col(spec.load_col) <= ts_lit(upto))
        with work_deleted(spark):
            segments[spec.table] = write_history(store, state, spec, H.build_history(snaps, spec), last_run, [])
        hist[spec.table] = store.history({"state": state, "segments": segments}, spec.table)
    materialize(S.category_intervals(t.categorization), f"{sp}/category_intervals")
    with work_deleted(spark):
        spans = materialize(report_spans(t, h, schedule, cfg), f"{sp}/_backfill")
    in_last = spans.where(F.col("_last") == schedule.size - 1).withColumn("_first", F.col("_last"))
    materialize(each_run(in_last, schedule), f"{sp}/report")
    with work_deleted(spark):
        segments[REPORT_HISTORY_V.table] = write_history(
            store, state, REPORT_HISTORY_V, report_history_from_spans(spans, schedule), last_run, []
        )
    fs.delete_own(spark, f"{sp}/_backfill")
    hist[REPORT_HISTORY_V.table] = store.history({"state": state, "segments": segments}, REPORT_HISTORY_V.table)
    first = register_watermarks(None, spark, [s.watermark_name for s in HISTORY_TABLES], schedule.run_times[0])
    materialize(advance_watermarks(first, latest_changes(hist)), f"{sp}/watermarks")
    manifest = {"state": state, "as_of": last_run.isoformat(), "segments": segments}
    store.publish(manifest)
    return manifest


# ---------------------------------------------------------------------------------------
# Queries over runs
# ---------------------------------------------------------------------------------------


def _previous_load(t: S.Tables, as_of: datetime) -> datetime:
    earlier = [x for x in load_times(t) if x < as_of]
    if not earlier:
        raise ValueError("no load before the run")
    return earlier[-1]


def bootstrap_run(spark: SparkSession, folder: str, run_time: datetime = FIRST_RUN) -> DataFrame:
    """The first run on a new store; returns its report."""
    t = S.Tables.read(spark, folder)
    return bootstrap(spark, t, new_workspace(spark, "store"), run_time)


def watermark_register(spark: SparkSession, folder: str, run_time: datetime = FIRST_RUN) -> DataFrame:
    """The watermark rows a first run registers."""
    t = S.Tables.read(spark, folder)
    root = new_workspace(spark, "store")
    bootstrap(spark, t, root, run_time)
    store = Store(spark, root)
    return store.table(store.manifest(), "watermarks")


def _store_before(spark: SparkSession, folder: str, as_of: datetime) -> tuple[S.Tables, str]:
    t, h = prepared(spark, folder)
    root = new_workspace(spark, "store")
    seed_store(spark, t, h, root, _previous_load(t, as_of))
    return t, root


def monthly_run(spark: SparkSession, folder: str, as_of: datetime = LAST_LOAD) -> DataFrame:
    """The monthly run at ``as_of`` on the state left by all earlier runs; returns its report."""
    t, root = _store_before(spark, folder, as_of)
    return run_month(spark, t, root, as_of)


def monthly_run_restart(spark: SparkSession, folder: str, as_of: datetime = LAST_LOAD, stop_after: str = "report") -> DataFrame:
    """A monthly run stopped after ``stop_after``, started again, then repeated once more;
    returns the report history, which equals that of one uninterrupted run."""
    t, root = _store_before(spark, folder, as_of)
    try:
        run_month(spark, t, root, as_of, stop_after=stop_after)
    except RunStopped:
        pass
    run_month(spark, t, root, as_of)
    run_month(spark, t, root, as_of)
    store = Store(spark, root)
    return store.history(store.manifest(), REPORT_HISTORY_V.table)


def watermark_advance(spark: SparkSession, folder: str, as_of: datetime = LAST_LOAD) -> DataFrame:
    """Watermarks after the monthly runs of all loads."""
    t, root = _store_before(spark, folder, as_of)
    run_month(spark, t, root, as_of)
    store = Store(spark, root)
    return store.table(store.manifest(), "watermarks")


def report_backfill_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """The report of every run a monthly job would have made, stacked."""
    t, h = prepared(spark, folder)
    return report_backfill(t, h, run_schedule(t))


def trigger_history(spark: SparkSession, folder: str) -> DataFrame:
    """The report history over all runs, written with the quarantined report rows."""
    t, h = prepared(spark, folder)
    schedule = run_schedule(t)
    base = new_workspace(spark, "trigger-history")
    with work_deleted(spark):
        spans = materialize(report_spans(t, h, schedule), f"{base}/reports")
    with work_deleted(spark):
        materialize(quarantined_reports(spans, schedule), f"{base}/quarantine")
        history = materialize(report_history_from_spans(spans, schedule), f"{base}/history")
    fs.delete_own(spark, f"{base}/reports")
    return history


def restatements(history: DataFrame) -> DataFrame:
    """Live versions whose directly preceding version is live too: changed report rows."""
    w = Window.partitionBy("trg_num").orderBy("effective_from")
    h = history.select(
        "trg_num", "effective_from", "is_deleted", "trg_wasvalue", "trg_nowvalue", "trig",
        F.lag("is_deleted").over(w).alias("_pd"),
        F.lag("trg_wasvalue").over(w).alias("old_wasvalue"),
        F.lag("trg_nowvalue").over(w).alias("old_nowvalue"),
        F.lag("trig").over(w).alias("old_trig"),
    )
    return h.where((F.col("is_deleted") == 0) & (F.col("_pd") == 0)).select(
        "trg_num",
        F.col("effective_from").alias("restated_at"),
        "old_wasvalue", F.col("trg_wasvalue").alias("new_wasvalue"),
        "old_nowvalue", F.col("trg_nowvalue").alias("new_nowvalue"),
        "old_trig", F.col("trig").alias("new_trig"),
    )


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows whose values or outcome changed between runs."""
    return restatements(trigger_history(spark, folder))


def report_as_published(spark: SparkSession, folder: str, at: datetime = PUBLISHED_AT) -> DataFrame:
    """The report as it stood at ``at``, from the report history."""
    h = trigger_history(spark, folder)
    return H.as_of(h, at).select(*[c for c in REPORT_COLUMNS if c != "update_date"])


def run_diff(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per trigger key: ``added``, ``removed`` or ``changed`` (its set of distinct rows
    differs); unchanged keys give no row.  Rows compare null-safely, ignoring update_date."""
    cols = [c for c in REPORT_COLUMNS if c != "update_date"]
    both = earlier.select(*cols, F.lit(1).alias("_side")).unionByName(later.select(*cols, F.lit(2).alias("_side")))
    # Dealt out by key once, for both groupings; grouping first would hold a whole file's rows in a task.
    rows = both.repartition("trg_num").groupBy(*cols).agg(F.min("_side").alias("_lo"), F.max("_side").alias("_hi"))
    j = rows.groupBy("trg_num").agg(
        F.max((F.col("_lo") == 1).cast("int")).alias("_in1"),
        F.max((F.col("_hi") == 2).cast("int")).alias("_in2"),
        # Rows seen in only one report make the key changed when it occurs in both.
        F.count_if(F.col("_lo") == F.col("_hi")).alias("_one"),
    )
    out = (
        F.when(F.col("_in1") == 0, F.lit("added"))
        .when(F.col("_in2") == 0, F.lit("removed"))
        .when(F.col("_one") > 0, F.lit("changed"))
    )
    return j.select("trg_num", out.alias("change")).where(F.col("change").isNotNull())


def report_run_diff(spark: SparkSession, folder: str, earlier: datetime = datetime(2024, 11, 1), later: datetime = LAST_LOAD) -> DataFrame:
    """Compare the reports of two consecutive runs."""
    t, h = prepared(spark, folder)
    work = new_workspace(spark, "run-diff")
    with work_deleted(spark):
        reports = materialize(report_backfill(t, h, S.Schedule((earlier, later), (earlier, later))), f"{work}/reports")
    return run_diff(
        reports.where(F.col("update_date") == ts_lit(earlier)), reports.where(F.col("update_date") == ts_lit(later))
    )


def append_report(spark: SparkSession, archive: str, report: DataFrame, run_time: datetime) -> bool:
    """Append one run's report to the archive at most once: the rows are written to a
    private folder and renamed into the run's slot, which a repeated run finds taken.
    Returns whether rows were appended."""
    slot = f"{archive}/run={_stamp_name(run_time)}"
    if fs.exists(spark, slot):
        return False
    staging = f"{archive}/_staging/{uuid.uuid4().hex}"
    report.select(*REPORT_COLUMNS).write.parquet(staging)
    return fs.rename(spark, staging, slot)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.option("basePath", archive).parquet(f"{archive}/run=*").select(*REPORT_COLUMNS)


def report_append(spark: SparkSession, folder: str, runs: tuple[datetime, ...] = (datetime(2024, 11, 1), LAST_LOAD)) -> DataFrame:
    """Append the reports of consecutive runs to an empty archive (each run once, even if
    repeated) and return the archive."""
    t, h = prepared(spark, folder)
    work, archive = new_workspace(spark, "reports"), new_workspace(spark, "archive")
    with work_deleted(spark):
        reports = materialize(report_backfill(t, h, S.Schedule(runs, runs)), f"{work}/r")
    for run in runs:
        one = reports.where(F.col("update_date") == ts_lit(run))
        append_report(spark, archive, one, run)
        append_report(spark, archive, one, run)
    return read_archive(spark, archive)
