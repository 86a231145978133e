"""Jobs for loads that come late and for reports that changed afterwards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import ts_lit
from tidemark.operators import history as H
from tidemark.operators import late_loads as L
from tidemark.plans import runs
from tidemark.plans import supervision as S
from tidemark.plans.backfill import each_run, report_spans
from tidemark.plans.config import DEFAULT, SupervisionConfig
from tidemark.plans.inputs import load_times_of, prepared
from tidemark.plans.reporting import REPORT_AS_OF
from tidemark.schemas import COMPANY_V, DIMENSIONS, REPORT_COLUMNS, REPORT_HISTORY_V
from tidemark.session import materialize, new_workspace, work_deleted

LATE_LOAD = datetime(2024, 7, 1)
LATE_ARRIVAL = datetime(2024, 12, 15)
REPORT_ROW = [c for c in REPORT_COLUMNS if c != "update_date"]


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows of both reports for every trigger key whose rows differ between them,
    with ``state`` ``before`` or ``after``.  ``update_date`` is ignored."""
    both = before.select(*REPORT_ROW, F.lit("before").alias("state")).unionByName(after.select(*REPORT_ROW, F.lit("after").alias("state")))
    # Dealt out by key once: the grouping and the window share that shuffle.
    rows = both.repartition("trg_num").groupBy(*REPORT_ROW).agg(F.collect_set("state").alias("_states"))
    differs = F.max(F.size("_states") < 2).over(Window.partitionBy("trg_num"))
    return rows.withColumn("_differs", differs).where("_differs").select(F.explode("_states").alias("state"), *REPORT_ROW)


def repair_late_load(
    spark: SparkSession, t: S.Tables, root: str, load: datetime, as_of: datetime, cfg: SupervisionConfig = DEFAULT
) -> DataFrame:
    """Works the load of ``load``, which came after later ones, into the store's dimension
    histories, recomputes the report over every fact row, versions it at ``as_of`` and
    publishes everything at once.  Returns the report rows that the load changed (see
    :func:`changed_rows`).

    A load that has been worked in already changes nothing and gives no rows.  A run that stops
    part-way leaves the published state as it was."""
    store = runs.Store(spark, root)
    prev = store.manifest()
    if prev is None:
        raise RuntimeError("no published state; run the first run before repairs")
    if load.isoformat() in prev.get("late_loads", []):
        report = store.table(prev, "report")
        return changed_rows(report, report)
    published = runs.published_at(prev)
    if not load < datetime.fromisoformat(prev["as_of"]) or as_of <= published:
        raise runs.LoadNotUsable(f"a repair needs a load before {prev['as_of']} and a time after {published}")
    state = store.new_state(as_of)
    path = store.state_path(state)
    manifest = {**prev, "state": state, "reported_at": as_of.isoformat(), "late_loads": [*prev.get("late_loads", []), load.isoformat()]}
    manifest["segments"] = dict(prev["segments"])
    before, after = {}, {}
    for spec in DIMENSIONS:
        loads = getattr(t, spec.table)
        late = loads.where(F.col(spec.load_col) == ts_lit(load))
        if late.isEmpty():
            raise runs.LoadNotUsable(f"{spec.table} has no load of {load}")
        later = loads.where((F.col(spec.load_col) > ts_lit(load)) & (F.col(spec.load_col) <= ts_lit(datetime.fromisoformat(prev["as_of"]))))
        materialize(H.quarantined_rows(late, spec), f"{path}/quarantine/{spec.table}")
        before[spec.table] = store.history(prev, spec.table)
        spliced = L.splice_load(before[spec.table], late, spec, load, load_times_of(later), H.quarantined_rows(later, spec))
        # Closed versions of touched keys change, so the closed versions get a new segment.
        manifest["segments"][spec.table] = runs.write_history(store, state, spec, spliced, as_of, [])
        after[spec.table] = store.history(manifest, spec.table)
    intervals = materialize(S.category_intervals(t.categorization), f"{path}/category_intervals")
    reports = []
    for name, tables in (("report_before", before), ("report", after)):
        with work_deleted(spark):
            report = S.trigger_report(t, S.Histories(**tables, categories=intervals), as_of, cfg=cfg)
            reports.append(materialize(report, f"{path}/{name}"))
    name = REPORT_HISTORY_V.table
    materialize(H.quarantined_rows(reports[1], REPORT_HISTORY_V), f"{path}/quarantine/{name}")
    open_rows = spark.read.parquet(f"{store.state_path(prev['state'])}/open/{name}")
    versioned = H.apply_snapshot(open_rows, reports[1], REPORT_HISTORY_V, as_of)
    manifest["segments"][name] = runs.write_history(store, state, REPORT_HISTORY_V, versioned, as_of, prev["segments"][name])
    latest = runs.latest_changes({**after, name: store.history(manifest, name)})
    materialize(runs.advance_watermarks(store.table(prev, "watermarks"), latest), f"{path}/watermarks")
    store.publish(manifest)
    return changed_rows(*reports)


def store_without(spark: SparkSession, t: S.Tables, root: str, load: datetime) -> None:
    """The store that the monthly runs of all loads but ``load`` leave behind."""
    others = t.replace(**{s.table: getattr(t, s.table).where(F.col(s.load_col) != ts_lit(load)) for s in DIMENSIONS})
    work = new_workspace(spark, "histories")
    built = S.Histories.build(others).__dict__
    h = S.Histories(**{name: materialize(df, f"{work}/{name}") for name, df in built.items()})
    runs.seed_store(spark, others, h, root, runs.load_times(others)[-1])


def late_load_repair(spark: SparkSession, folder: str, load: datetime = LATE_LOAD, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """What changes in the report when the load of ``load`` arrives after all others."""
    t = S.Tables.read(spark, folder)
    root = new_workspace(spark, "store")
    store_without(spark, t, root, load)
    return repair_late_load(spark, t, root, load, as_of)


# --- why report rows were restated ---------------------------------------------------------


def restated_rows(history: DataFrame) -> DataFrame:
    """Versions that follow an earlier one of their trigger key: ``trg_num``, ``restated_at`` and
    ``change`` (``withdrawn``, ``returned`` after that, or ``changed``)."""
    before = F.lag("is_deleted").over(Window.partitionBy("trg_num").orderBy("effective_from"))
    change = F.when(F.col("is_deleted") == 1, "withdrawn").when(F.col("_before") == 1, "returned").otherwise("changed")
    rows = history.select("trg_num", "effective_from", "is_deleted", before.alias("_before")).where(F.col("_before").isNotNull())
    return rows.select("trg_num", F.col("effective_from").alias("restated_at"), change.alias("change"))


def restatement_reasons(t: S.Tables, h: S.Histories, schedule: S.Schedule, reports: DataFrame, history: DataFrame, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Which part of a run's news, alone, changes a restated row of the run before.

    ``reports`` and ``history`` are those of ``schedule``.  Three more reports are computed for
    each run, all runs in one plan: the run before with the facts received since, with the new
    load but without its deletions, and with its deletions alone."""
    runs_, loads = schedule.run_times, schedule.load_times
    following = F.map_from_arrays(F.array(*map(ts_lit, runs_[:-1])), F.array(*map(ts_lit, runs_[1:])))
    partial = S.Histories(**{s.table: L.with_partial_loads(getattr(h, s.table), s) for s in DIMENSIONS}, categories=h.categories)
    work = new_workspace(reports.sparkSession, "partial-loads")
    partial = S.Histories(**{name: materialize(df, f"{work}/{name}") for name, df in partial.__dict__.items()})
    next_run = lambda df: df.withColumn("restated_at", F.element_at(following, F.col("update_date")))
    parts = {
        "base": next_run(reports.where(F.col("update_date") < ts_lit(runs_[-1]))),
        "late_filing": runs.report_backfill(t, h, S.Schedule(runs_[1:], loads[:-1]), cfg).withColumn("restated_at", F.col("update_date")),
        "dimension_change": next_run(runs.report_backfill(t, partial, S.Schedule(runs_[:-1], tuple(x - L.CHANGES_ONLY for x in loads[1:])), cfg)),
        "tombstone": next_run(runs.report_backfill(t, partial, S.Schedule(runs_[:-1], tuple(x - L.DELETIONS_ONLY for x in loads[1:])), cfg)),
    }
    restated = materialize(restated_rows(history), f"{work}/restated")
    key = ["trg_num", "restated_at"]
    keys = restated.select("trg_num").distinct()
    stacked = None
    for name, rows in parts.items():
        rows = rows.join(keys, "trg_num", "left_semi")  # before rows are repeated for each run
        rows = rows.select("restated_at", *REPORT_ROW, F.lit(name).alias("_part")).join(restated.select(*key), key, "left_semi")
        stacked = rows if stacked is None else stacked.unionByName(rows)
    has = lambda name: F.max(F.col("_part") == name)
    rows = stacked.groupBy("restated_at", *REPORT_ROW).agg(*[has(name).alias(name) for name in parts])
    reasons = list(parts)[1:]
    differs = rows.groupBy(*key).agg(*[F.max(F.col(name) != F.col("base")).alias(name) for name in reasons])
    return restated.join(differs, key, "left").select("trg_num", "restated_at", "change", *[F.coalesce(r, F.lit(False)).alias(r) for r in reasons])


def report_restatement_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Each restated report row with the news that caused it: late filings, changed dimensions or
    deletions."""
    t, h = prepared(spark, folder)
    schedule = runs.run_schedule(t)
    base = new_workspace(spark, "restatements")
    spans = materialize(report_spans(t, h, schedule), f"{base}/reports")
    history = materialize(runs.report_history_from_spans(spans, schedule), f"{base}/history")
    return restatement_reasons(t, h, schedule, each_run(spans, schedule), history)


# --- what was known when -------------------------------------------------------------------


def dimension_as_known(
    spark: SparkSession, folder: str, late: datetime = LATE_LOAD, arrival: datetime = LATE_ARRIVAL, valid_at: datetime = LATE_LOAD
) -> DataFrame:
    """The firm register's versions with the time in which they were known, when the load of
    ``late`` arrives at ``arrival``.  The firms valid at ``valid_at``, as known just before that
    arrival, are written beside it."""
    t = S.Tables.read(spark, folder)
    base = new_workspace(spark, "register-as-known")
    known = materialize(L.known_versions(t.company, COMPANY_V, {late: arrival}), f"{base}/versions")
    materialize(L.as_known(known, valid_at, arrival - L.SECOND), f"{base}/before_arrival")
    return known
