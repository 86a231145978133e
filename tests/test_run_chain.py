"""A first run and three monthly runs, one after the other, on made-up tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest
from made_tables import BROKERAGE, tables
from tidemark import session
from tidemark.functions import now
from tidemark.operators import history as H
from tidemark.plans import runs
from tidemark.plans import supervision as S
from tidemark.schemas import DIMENSIONS, FIRST_LOAD, REPORT_HISTORY_V

MONTHS = [datetime(2023, m, 1) for m in (1, 2, 3)]


def made(spark):
    """Firm 2 is renamed, firm 3 leaves and returns, firm 4 is new; some counts come late."""

    def firms(load):
        names = {1: "One", 2: "Two" if load < MONTHS[1] else "Two AG", 3: "Three", 4: "Four"}
        gone = {3} if load == MONTHS[1] else {4} if load == FIRST_LOAD else set()
        return [(i, 100 + i, name) for i, name in names.items() if i not in gone]

    counts = [(100 + i, BROKERAGE, 10 * i + m, datetime(2022, m, 28), datetime(2022, 12, 1)) for i in (1, 2, 3, 4) for m in (10, 11)]
    counts += [(101, BROKERAGE, 500, datetime(2022, 11, 28), datetime(2023, 1, 20))]
    return tables(spark, [FIRST_LOAD, *MONTHS], firms, client_counts=counts)


def bag(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_chain_of_runs_equals_one_pass(spark, scratch):
    t = made(spark)
    runs.bootstrap(spark, t, scratch, runs.FIRST_RUN)
    for month in MONTHS[:-1]:
        runs.run_month(spark, t, scratch, month)
    runs.run_month(spark, t, scratch)  # without a time: the latest load
    store = runs.Store(spark, scratch)
    state = store.manifest()
    assert state["as_of"] == MONTHS[-1].isoformat()
    built = {spec.table: H.build_history(getattr(t, spec.table), spec) for spec in DIMENSIONS}
    for spec in DIMENSIONS:
        assert bag(store.history(state, spec.table), spec.history_columns) == bag(built[spec.table], spec.history_columns)
    schedule = runs.run_schedule(t)
    reports = runs.report_backfill(t, S.Histories(**built, categories=S.category_intervals(t.categorization)), schedule)
    want = bag(runs.report_history_from_runs(spark, reports, schedule), REPORT_HISTORY_V.history_columns)
    assert len(want) > 4
    assert bag(store.history(state, REPORT_HISTORY_V.table), REPORT_HISTORY_V.history_columns) == want


def test_a_store_keeps_only_its_published_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "shared_dir", lambda _: f"{scratch}/shared")  # other tests may use the usual one
    t, root = made(spark), f"{scratch}/store"
    files = lambda path: set(os.listdir(path.removeprefix("file:")))
    built = {spec.table: H.build_history(getattr(t, spec.table), spec) for spec in DIMENSIONS}
    before = files(f"{scratch}/shared/tidemark")
    manifest = runs.seed_store(spark, t, S.Histories(**built, categories=S.category_intervals(t.categorization)), root, MONTHS[1])
    segments = {table: files(f"{root}/segments/{table}") for table in manifest["segments"]}
    with pytest.raises(runs.RunStopped):
        runs.run_month(spark, t, root, MONTHS[2], stop_after="report_history")
    assert files(f"{root}/states") == {manifest["state"]}
    assert {table: files(f"{root}/segments/{table}") for table in manifest["segments"]} == segments
    assert "_backfill" not in files(f"{root}/states/{manifest['state']}")
    assert files(f"{scratch}/shared/tidemark") == before


def test_first_run_without_a_time_is_stamped_now(spark, scratch):
    before = now()
    report = runs.bootstrap(spark, made(spark), scratch)
    stamps = {r[0] for r in report.select("update_date").distinct().collect()}
    assert len(stamps) == 1 and before <= stamps.pop() <= now()


def test_empty_history_has_the_columns_and_types_of_its_snapshot(spark):
    t = made(spark)
    for spec in DIMENSIONS:
        snapshot = getattr(t, spec.table)
        empty = H.empty_history(snapshot, spec)
        built = H.initial_history(snapshot, spec)
        assert empty.isEmpty() and [(f.name, f.dataType) for f in empty.schema] == [(f.name, f.dataType) for f in built.schema]
