"""Late loads: a spliced history equals the one built from all loads, what was known at any
time equals the history over the loads that had arrived, and partial loads differ from whole
ones only in deletions.  All rows are made up here."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidemark.functions import ts_lit
from tidemark.operators import history as H
from tidemark.operators import late_loads as L
from tidemark.schemas import Versioned
from tidemark.session import materialize

SPEC = Versioned("t", "k", ("v", "w"))
LOADS = [datetime(2024, m, 1) for m in range(1, 9)]
COLUMNS = SPEC.history_columns


def bag(df, columns=COLUMNS):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def stack(spark, tmp_path_factory):
    """Many keys with every mix of present, absent, changed and conflicting rows over the loads."""
    draw, rows = random.Random(3), []
    for key in [*range(400), None]:
        for load in LOADS:
            state = draw.choice("AAABC--Q")
            for value in {"-": [], "Q": ["A", "B"]}.get(state, [state] * draw.choice([1, 2])):
                rows.append((key, value if value != "C" else None, 1, load))
    return spark.createDataFrame(rows, "k long, v string, w int, update_date timestamp_ntz").cache()


@pytest.mark.parametrize("late", [LOADS[0], LOADS[3], LOADS[6], LOADS[7]])
def test_spliced_history_equals_history_of_all_loads(spark, stack, scratch, late):
    others = stack.where(F.col("update_date") != ts_lit(late))
    history = materialize(H.build_history(others, SPEC), f"{scratch}/history")
    load = stack.where(F.col("update_date") == ts_lit(late))
    later = [x for x in LOADS if x > late]
    quarantined = H.quarantined_rows(others, SPEC)
    spliced = materialize(L.splice_load(history, load, SPEC, late, later, quarantined), f"{scratch}/spliced")
    assert bag(spliced) == bag(H.build_history(stack, SPEC))
    assert L.touched_keys(spliced, load, SPEC, late).isEmpty()  # a second time there is nothing to do


def test_known_versions_equal_histories_of_arrived_loads(spark, stack, scratch):
    arrivals = {LOADS[2]: datetime(2024, 6, 10), LOADS[4]: datetime(2024, 12, 1)}
    known = materialize(L.known_versions(stack, SPEC, arrivals), f"{scratch}/known")
    for at in (LOADS[0], datetime(2024, 6, 9, 23, 59, 59), datetime(2024, 6, 10), LOADS[6], datetime(2025, 1, 1)):
        arrived = [x for x in LOADS if arrivals.get(x, x) <= at]
        then = known.where((F.col("known_from") <= ts_lit(at)) & (ts_lit(at) <= F.col("known_to")))
        want = H.build_history(stack.where(F.col("update_date").isin([ts_lit(x) for x in arrived])), SPEC)
        assert bag(then) == bag(want), at
        assert bag(L.as_known(known, LOADS[1], at)) == bag(H.as_of(want, LOADS[1]))
    # One row for each version and unbroken time.
    twice = known.alias("a").join(known.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in COLUMNS])
    assert twice.where("b.known_from = a.known_to + INTERVAL 1 SECOND").isEmpty()


def test_partial_loads(spark):
    first, second = LOADS[:2]
    rows = [(1, "A", first), (2, "A", first), (3, "A", first), (1, "B", second), (3, "A", second), (4, "A", second)]
    stack = spark.createDataFrame([(k, v, 1, t) for k, v, t in rows], "k long, v string, w int, update_date timestamp_ntz")
    history = L.with_partial_loads(H.build_history(stack, SPEC), SPEC)
    live = lambda at: {(r["k"], r["v"]) for r in H.as_of(history, at).collect()}
    assert live(second - timedelta(seconds=1)) == {(1, "A"), (2, "A"), (3, "A")}
    assert live(second - L.DELETIONS_ONLY) == {(1, "A"), (3, "A")}
    assert live(second - L.CHANGES_ONLY) == {(1, "B"), (2, "A"), (3, "A"), (4, "A")}
    assert live(second) == {(1, "B"), (3, "A"), (4, "A")}
