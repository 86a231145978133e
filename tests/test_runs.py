"""Runs: the incremental monthly run and the first run agree with the one-plan backfill,
stores refuse a second first run, restarts and repeats change nothing, and the archive
takes each run once."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.functions import ts_lit
from tidemark.plans import runs
from tidemark.plans.inputs import prepared
from tidemark.schemas import REPORT, REPORT_COLUMNS, REPORT_HISTORY_V

LAST = datetime(2024, 12, 1)


def bag(df, cols=None):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


@pytest.fixture(scope="module")
def backfill(spark, small):
    t, h = prepared(spark, small)
    return runs.report_backfill(t, h, runs.run_schedule(t)).cache()


def test_monthly_run_equals_backfill_run(spark, small, backfill, scratch):
    t, h = prepared(spark, small)
    runs.seed_store(spark, t, h, scratch, datetime(2024, 11, 1))
    report = runs.run_month(spark, t, scratch, LAST)
    assert bag(report, REPORT_COLUMNS) == bag(backfill.where(F.col("update_date") == ts_lit(LAST)), REPORT_COLUMNS)


def test_first_run_equals_backfill_run(spark, small, backfill, scratch):
    t, _ = prepared(spark, small)
    report = runs.bootstrap(spark, t, scratch, runs.FIRST_RUN)
    first = backfill.where(F.col("update_date") == ts_lit(runs.FIRST_RUN))
    assert bag(report, REPORT_COLUMNS) == bag(first, REPORT_COLUMNS)
    with pytest.raises(runs.StoreExists):
        runs.bootstrap(spark, t, scratch, runs.FIRST_RUN)


def test_restart_and_repeat_change_nothing(spark, small, scratch):
    t, h = prepared(spark, small)
    clean, broken = f"{scratch}/clean", f"{scratch}/broken"
    for root in (clean, broken):
        runs.seed_store(spark, t, h, root, datetime(2024, 11, 1))
    runs.run_month(spark, t, clean, LAST)
    before = runs.Store(spark, broken).manifest()
    with pytest.raises(runs.RunStopped):
        runs.run_month(spark, t, broken, LAST, stop_after="report_history")
    assert runs.Store(spark, broken).manifest() == before  # nothing published by the stopped run
    runs.run_month(spark, t, broken, LAST)
    runs.run_month(spark, t, broken, LAST)
    for as_of in (datetime(2024, 10, 1), datetime(2024, 12, 2)):  # already passed; no such load
        with pytest.raises(runs.LoadNotUsable):
            runs.run_month(spark, t, broken, as_of)
    a, b = runs.Store(spark, clean), runs.Store(spark, broken)
    for spec in (*runs.DIMENSIONS, REPORT_HISTORY_V):
        assert bag(a.history(a.manifest(), spec.table)) == bag(b.history(b.manifest(), spec.table))
    assert bag(a.table(a.manifest(), "watermarks")) == bag(b.table(b.manifest(), "watermarks"))


def test_store_history_equals_one_pass_history(spark, small, backfill, scratch):
    t, h = prepared(spark, small)
    runs.seed_store(spark, t, h, scratch, datetime(2024, 11, 1))
    runs.run_month(spark, t, scratch, LAST)
    store = runs.Store(spark, scratch)
    incremental = store.history(store.manifest(), REPORT_HISTORY_V.table)
    one_pass = runs.report_history_from_runs(spark, backfill, runs.run_schedule(t))
    assert bag(incremental, REPORT_HISTORY_V.history_columns) == bag(one_pass, REPORT_HISTORY_V.history_columns)
    marks = {r["table_name"]: r["update_date"] for r in store.table(store.manifest(), "watermarks").collect()}
    assert set(marks) == {"COMPANY", "LICENSES", "CURATORS", "FORM_LINES", "REPORT_HISTORY"}
    assert marks["REPORT_HISTORY"] == one_pass.agg(F.max("effective_from")).first()[0]


def test_archive_takes_each_run_once(spark, small, backfill, scratch):
    one = backfill.where(F.col("update_date") == ts_lit(LAST))
    assert runs.append_report(spark, scratch, one, LAST)
    assert not runs.append_report(spark, scratch, one, LAST)
    assert bag(runs.read_archive(spark, scratch)) == bag(one, REPORT_COLUMNS)


def test_run_diff(spark):
    cols = ", ".join(
        f"{c} {'timestamp_ntz' if c in ('dates', 'update_date') else 'bigint' if c == 'inn' else 'int' if c == 'trig' else 'decimal(22,2)' if c in ('trg_wasvalue', 'trg_nowvalue', 'abs_ch') else 'decimal(28,4)' if c == 'otn_ch' else 'string'}"
        for c in REPORT_COLUMNS
    )

    def row(key, trig):
        return tuple(
            key if c == "trg_num" else trig if c == "trig" else None for c in REPORT_COLUMNS
        )

    earlier = spark.createDataFrame([row("a", 0), row("b", 0), row("c", 0), row("c", 0)], cols)
    later = spark.createDataFrame([row("b", 1), row("c", 0), row("d", 0)], cols)
    got = {r["trg_num"]: r["change"] for r in runs.run_diff(earlier, later).collect()}
    assert got == {"a": "removed", "b": "changed", "d": "added"}


def test_run_diff_needs_one_shuffle(spark):
    report = spark.createDataFrame([], REPORT)
    plan = runs.run_diff(report, report)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
