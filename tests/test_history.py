"""Type-2 history: the hand-derived scenario, edge cases and properties over random
snapshot sequences (the one-pass builder must equal loading one snapshot at a time)."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidemark.operators import history as H
from tidemark.schemas import END, Versioned

SPEC = Versioned("items", "k", ("v",))
T0, T1, T2, T3 = datetime(1900, 12, 31), datetime(2022, 2, 1), datetime(2022, 3, 1), datetime(2022, 4, 1)
S = timedelta(seconds=1)
SCHEMA = "k bigint, v string, update_date timestamp_ntz"


def loads_df(spark, loads):
    rows = [(k, v, t) for t, snap in loads for k, v in snap]
    return spark.createDataFrame(rows, SCHEMA)


def versions(df):
    return Counter(tuple(r) for r in df.select("k", "v", "effective_from", "effective_to", "is_deleted").collect())


def iterated(spark, loads, scratch):
    """Reference: apply the loads one at a time, cutting lineage after each."""
    first_t, first = loads[0]
    cur = H.initial_history(spark.createDataFrame([(k, v, first_t) for k, v in first], SCHEMA), SPEC)
    for i, (t, snap) in enumerate(loads[1:]):
        snapshot = spark.createDataFrame([(k, v, t) for k, v in snap], SCHEMA)
        path = f"{scratch}/step{i}"
        H.apply_snapshot(cur, snapshot, SPEC, t).write.parquet(path)
        cur = spark.read.parquet(path)
    return cur


SCENARIO = [
    (T0, [(1, "A"), (2, "A"), (3, "A"), (4, "A")]),
    (T1, [(1, "A"), (2, "B"), (3, None), (5, "A")]),
    (T2, [(1, "A"), (3, None), (4, "A"), (5, "A")]),
    (T3, [(1, "A"), (3, None), (4, "A"), (5, "A")]),
]
EXPECTED = Counter(
    [
        (1, "A", T0, END, 0),
        (2, "A", T0, T1 - S, 0),
        (2, "B", T1, T2 - S, 0),
        (2, "B", T2, END, 1),
        (3, "A", T0, T1 - S, 0),
        (3, None, T1, END, 0),
        (4, "A", T0, T1 - S, 0),
        (4, "A", T1, T2 - S, 1),
        (4, "A", T2, END, 0),
        (5, "A", T1, END, 0),
    ]
)


def test_scenario_one_pass(spark):
    got = versions(H.build_history(loads_df(spark, SCENARIO), SPEC))
    assert got == EXPECTED


def test_scenario_incremental(spark, scratch):
    assert versions(iterated(spark, SCENARIO, scratch)) == EXPECTED


def test_replaying_a_load_changes_nothing(spark, scratch):
    h = iterated(spark, SCENARIO, scratch)
    last_t, last = SCENARIO[-1]
    again = H.apply_snapshot(h, spark.createDataFrame([(k, v, last_t) for k, v in last], SCHEMA), SPEC, last_t)
    assert versions(again) == versions(h)


def test_empty_snapshot_tombstones_every_live_key(spark):
    loads = [(T0, [(1, "A"), (2, None)])]
    h = H.initial_history(loads_df(spark, loads), SPEC)
    empty = spark.createDataFrame([], SCHEMA)
    got = versions(H.apply_snapshot(h, empty, SPEC, T1))
    assert got == Counter([(1, "A", T0, T1 - S, 0), (1, "A", T1, END, 1), (2, None, T0, T1 - S, 0), (2, None, T1, END, 1)])


def test_null_and_conflicting_keys_are_quarantined(spark):
    loads = [
        (T0, [(1, "A"), (2, "A"), (None, "x")]),
        # key 2 has two different rows in this load; a repeated identical row is fine
        (T1, [(1, "A"), (1, "A"), (2, "B"), (2, "C"), (None, "y")]),
        (T2, [(1, "A"), (2, "B")]),
    ]
    df = loads_df(spark, loads)
    got = versions(H.build_history(df, SPEC))
    assert got == Counter([(1, "A", T0, END, 0), (2, "A", T0, T2 - S, 0), (2, "B", T2, END, 0)])
    problems = Counter(tuple(r) for r in H.validate_snapshots(df, SPEC).select("update_date", "key_value", "rule", "n_rows").collect())
    assert problems == Counter([(T0, None, "null_key", 1), (T1, None, "null_key", 1), (T1, 2, "conflicting_key", 2)])
    q = H.quarantined_rows(df, SPEC).groupBy("reason").count().collect()
    assert dict((r[0], r[1]) for r in q) == {"null_key": 2, "conflicting_key": 2}


def test_change_classification(spark):
    cls = H.classify_changes(loads_df(spark, SCENARIO), SPEC)
    got = sorted((r["update_date"], r["k"], r["change"]) for r in cls.collect())
    assert got == sorted(
        [
            (T1, 1, "unchanged"), (T1, 2, "changed"), (T1, 3, "changed"), (T1, 4, "deleted"), (T1, 5, "new"),
            (T2, 1, "unchanged"), (T2, 2, "deleted"), (T2, 3, "unchanged"), (T2, 4, "reopened"), (T2, 5, "unchanged"),
            (T3, 1, "unchanged"), (T3, 2, "still_deleted"), (T3, 3, "unchanged"), (T3, 4, "unchanged"), (T3, 5, "unchanged"),
        ]
    )


def test_neighbour_diff(spark):
    diff = H.diff_neighbouring_loads(loads_df(spark, SCENARIO), SPEC)
    got = sorted((r["update_date"], r["k"], r["change"]) for r in diff.collect())
    assert got == sorted(
        [(T1, 2, "changed"), (T1, 3, "changed"), (T1, 4, "deleted"), (T1, 5, "inserted"), (T2, 2, "deleted"), (T2, 4, "inserted")]
    )


def test_change_not_later_than_open_version_fails(spark):
    h = H.initial_history(loads_df(spark, [(T1, [(1, "A")])]), SPEC)
    earlier = spark.createDataFrame([(1, "B", T0)], SCHEMA)
    with pytest.raises(Exception):
        H.apply_snapshot(h, earlier, SPEC, T0).collect()


def test_integrity_check_finds_broken_histories(spark):
    broken = spark.createDataFrame(
        [
            (1, "A", T0, T1, 0),  # overlaps the next version
            (1, "B", T1, END, 0),
            (2, "A", T2, T1, 0),  # inverted, and no open version
            (3, "A", T0, T1 - S, 1),
            (3, "A", T1, END, 1),  # tombstone after tombstone
        ],
        "k bigint, v string, effective_from timestamp_ntz, effective_to timestamp_ntz, is_deleted int",
    )
    got = sorted((r["key_value"], r["rule"]) for r in H.integrity_violations(broken, "k", "items").collect())
    assert got == sorted([(1, "gap_or_overlap"), (2, "inverted"), (2, "open_count"), (3, "double_tombstone")])


def random_loads(seed: int, n_loads: int = 6, n_keys: int = 8):
    rnd = random.Random(seed)
    times = [T0] + [datetime(2022, 1, 1) + timedelta(days=31 * i) for i in range(1, n_loads)]
    out = []
    for t in times:
        snap = []
        for k in range(n_keys):
            r = rnd.random()
            if r < 0.25:
                continue  # absent
            v = rnd.choice(["a", "b", None])
            snap.append((k, v))
            if rnd.random() < 0.1:
                snap.append((k, v))  # repeated identical row
            if rnd.random() < 0.05:
                snap.append((k, "conflict"))  # a second, different row quarantines the key
        if rnd.random() < 0.3:
            snap.append((None, "orphan"))
        out.append((t, snap))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_properties_over_random_sequences(spark, scratch, seed):
    loads = random_loads(seed)
    df = loads_df(spark, loads)
    one_pass = H.build_history(df, SPEC)
    assert versions(one_pass) == versions(iterated(spark, loads, f"{scratch}/{seed}"))
    # exactly one open version per key; no gaps, overlaps or inversions
    assert H.integrity_violations(one_pass, "k", "items").count() == 0
    # the live versions as of each load equal that load's non-quarantined rows
    for t, snap in loads:
        keys = {}
        for k, v in snap:
            if k is not None:
                keys.setdefault(k, set()).add(v)
        clean = {(k, next(iter(vs))) for k, vs in keys.items() if len(vs) == 1}
        live = {(r["k"], r["v"]) for r in H.as_of(one_pass, t).collect()}
        quarantined = {k for k, vs in keys.items() if len(vs) > 1}
        assert {x for x in live if x[0] not in quarantined} == clean


def test_first_load_keys_are_not_new(spark):
    h = H.build_history(loads_df(spark, SCENARIO), SPEC, with_reason=True)
    reasons = {(r["k"], r["effective_from"]): r["_opened_by"] for r in h.collect()}
    assert reasons[(1, T0)] == "initial"
    assert reasons[(5, T1)] == "new"
    assert reasons[(2, T1)] == "changed"
    assert reasons[(4, T2)] == "reopened"
    assert reasons[(2, T2)] == "deleted"


def test_current_and_as_of(spark):
    h = H.build_history(loads_df(spark, SCENARIO), SPEC)
    assert Counter((r["k"], r["v"]) for r in H.current(h).collect()) == Counter([(1, "A"), (3, None), (4, "A"), (5, "A")])
    at_t1 = Counter((r["k"], r["v"]) for r in H.as_of(h, T1).collect())
    assert at_t1 == Counter([(1, "A"), (2, "B"), (3, None), (5, "A")])
    assert H.as_of(h, T2 - S).where(F.col("k") == 4).count() == 0


def test_empty_history_has_the_columns_and_types_of_a_real_one(spark):
    snapshot = spark.createDataFrame([(1, "A", T0)], SCHEMA)
    empty = H.empty_history(snapshot, SPEC)
    types = lambda df: [(f.name, f.dataType) for f in df.schema.fields]
    assert empty.isEmpty() and types(empty) == types(H.initial_history(snapshot, SPEC)) and empty.columns == SPEC.history_columns


def test_snapshots_are_not_gathered_in_the_driver(spark):
    snapshots = loads_df(spark, [(T1, [(1, "a")]), (T2, [(1, "b")])])
    for rows in (H.key_timeline(snapshots, SPEC)[0], H.classify_changes(snapshots, SPEC), H.diff_neighbouring_loads(snapshots, SPEC)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join Inner" in line]
        assert joins and all("strategy=broadcast" in line for line in joins)  # the list of loads, named by a hint
