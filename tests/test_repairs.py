"""Reasons for restated rows, and a load that comes late, on tables made up here."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from made_tables import BROKERAGE, tables
from tidemark.operators import history as H
from tidemark.plans import repairs, runs
from tidemark.plans import supervision as S
from tidemark.schemas import DIMENSIONS, FIRST_LOAD, REPORT, REPORT_COLUMNS
from tidemark.session import materialize

LOADS = [FIRST_LOAD, datetime(2023, 1, 1), datetime(2023, 2, 1)]
RESTATED = datetime(2023, 2, 1)


def bag(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def t(spark):
    """Six firms with client counts dated after all loads, so that each load matters to them."""

    def firms(load):
        renamed = {1, 4} if load == LOADS[2] else set()
        gone = {LOADS[1]: {6}, LOADS[2]: {2}}.get(load, set())
        return [(i, 100 + i, f"Firm {i}{' AG' if i in renamed else ''}") for i in range(1, 7) if i not in gone]

    early, late = datetime(2022, 12, 1), datetime(2023, 1, 15)
    counts = [(100 + i, BROKERAGE, 500, datetime(2023, 2, 28), early) for i in range(1, 7)]
    counts += [(106, BROKERAGE, 500, datetime(2023, 1, 20), early)]
    counts += [(100 + i, BROKERAGE, 400, datetime(2023, 1, 31), late) for i in (3, 4)]
    return tables(spark, LOADS, firms, client_counts=counts)


def test_reasons_name_each_part_of_the_news(spark, t, scratch):
    h, schedule = S.Histories.build(t), runs.run_schedule(t)
    reports = materialize(runs.report_backfill(t, h, schedule), f"{scratch}/reports")
    history = materialize(runs.report_history_from_runs(spark, reports, schedule), f"{scratch}/history")
    found = {tuple(r) for r in repairs.restatement_reasons(t, h, schedule, reports, history).collect()}
    key = "ТР_10{}_2023_2_КБО".format
    assert found == {
        (key(1), RESTATED, "changed", False, True, False),
        (key(2), RESTATED, "withdrawn", False, False, True),
        (key(3), RESTATED, "changed", True, False, False),
        (key(4), RESTATED, "changed", True, True, False),
        (key(6), LOADS[1], "withdrawn", False, False, True),
        (key(6).replace("_2_", "_1_"), LOADS[1], "withdrawn", False, False, True),
        (key(6), RESTATED, "returned", False, True, False),
    }


def test_repaired_store_equals_one_with_all_loads_in_order(spark, t, scratch):
    as_of = datetime(2023, 3, 1)
    repairs.store_without(spark, t, scratch, LOADS[1])
    store = runs.Store(spark, scratch)
    before = store.manifest()
    with pytest.raises(runs.LoadNotUsable):
        repairs.repair_late_load(spark, t, scratch, datetime(2023, 1, 2), as_of)
    assert store.manifest() == before
    changed = repairs.repair_late_load(spark, t, scratch, LOADS[1], as_of).collect()
    after = store.manifest()
    histories = {}
    for spec in DIMENSIONS:
        histories[spec.table] = H.build_history(getattr(t, spec.table), spec)
        assert bag(store.history(after, spec.table), spec.history_columns) == bag(histories[spec.table], spec.history_columns)
    report = S.trigger_report(t, S.Histories(**histories, categories=S.category_intervals(t.categorization)), as_of)
    assert bag(store.table(after, "report"), REPORT_COLUMNS) == bag(report, REPORT_COLUMNS)
    # Firm 6 is missing from the late load, and one of its counts is dated before the next.
    assert [(r["state"], r["trg_num"]) for r in changed] == [("before", "ТР_106_2023_1_КБО")]
    assert repairs.repair_late_load(spark, t, scratch, LOADS[1], as_of).isEmpty() and store.manifest() == after


def test_changed_rows_show_both_sides(spark):
    def report(rows):
        df = spark.createDataFrame(rows, "trg_num string, curator string")
        return df.selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in REPORT_COLUMNS if c not in df.columns])

    before = report([("same", None), ("same", None), ("more", "A"), ("gone", "A"), ("other", "A")])
    after = report([("same", None), ("more", "A"), ("more", "B"), ("new", "A"), ("other", "a")])
    found = Counter((r["state"], r["trg_num"], r["curator"]) for r in repairs.changed_rows(before, after).collect())
    assert found == Counter([
        ("before", "more", "A"), ("after", "more", "A"), ("after", "more", "B"), ("before", "gone", "A"),
        ("after", "new", "A"), ("before", "other", "A"), ("after", "other", "a"),
    ])


def test_changed_rows_are_found_with_one_shuffle(spark):
    report = spark.createDataFrame([], REPORT)
    plan = repairs.changed_rows(report, report)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
