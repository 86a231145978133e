"""Plan checks: the report needs no cartesian or nested-loop join, evaluates no Python,
and reads only the columns it uses."""

from __future__ import annotations

from tidemark.plans import backfill, reporting, runs, supervision
from tidemark.plans.inputs import prepared
from tidemark.session import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_cartesian_or_python(spark, small):
    plan = _plan(reporting.report_over_everything(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_filings_scan_reads_only_needed_columns(spark, small):
    df = reporting.own_funds_series(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "own_funds" in line and "ReadSchema" in line]
    assert scans and all("received_at" not in s for s in scans)


def test_report_rows_are_dealt_out_before_repeated_ones_are_dropped(spark, small):
    t, h = prepared(spark, small)
    rows = supervision.stages(t, h, supervision.Schedule.everything()).enriched
    plan = _plan(rows)
    # read from the result down, the first shuffle is the one that deals the rows out
    first = next(line for line in plan.splitlines() if "Exchange" in line)
    assert "REPARTITION_BY_COL" in first


def test_filings_are_read_once_for_all_pairs_of_a_report(spark, small):
    t, h = prepared(spark, small)
    for rows in (reporting.report_over_everything(spark, small), backfill.report_spans(t, h, runs.run_schedule(t))):
        read = rows.inputFiles()
        assert read and not [f for f in read if f.endswith(("/own_funds.parquet", "/min_funds.parquet", "/client_counts.parquet"))]


def test_distinct_rows_are_found_without_hash_tables(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (1, None, 2), (None, None, None), (None, None, None), (1, "b", 2)], "x int, y string, z int")
    found = supervision.distinct_sorted(rows, ["y"])
    assert "Aggregate" not in _plan(found) and found.columns == rows.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.distinct().collect()))


def test_keys_in_conflict_are_sought_without_whole_rows(spark, small, scratch):
    t, h = prepared(spark, small)
    schedule = runs.run_schedule(t)
    spans = materialize(backfill.report_spans(t, h, schedule), f"{scratch}/spans")
    assert "Window" not in _plan(runs.quarantined_reports(spans, schedule))
