"""Reports of many runs at once: rows stand for spans of runs."""

import random
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tidemark.operators import history as H
from tidemark.plans import backfill, runs
from tidemark.plans import supervision as S
from tidemark.plans.inputs import prepared
from tidemark.schemas import COMPANY_V
from tidemark.session import materialize


def test_spans_give_every_runs_report_without_repeating_it(spark, small, scratch):
    t, h = prepared(spark, small)
    schedule = runs.run_schedule(t)
    spans = materialize(backfill.report_spans(t, h, schedule), f"{scratch}/spans")
    want = materialize(S.trigger_report(t, h, None, schedule), f"{scratch}/runs")
    got = backfill.each_run(spans, schedule)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert spans.count() * 5 < want.count()


def test_partners_and_the_runs_without_one(spark):
    rows = "x string, _first int, _last int, _other_first int, _other_last int, y string"
    joined = spark.createDataFrame(
        [("a", 2, 9, 0, 3, "p"), ("a", 2, 9, 6, 7, "q"), ("b", 1, 4, None, None, None), ("c", 1, 4, 5, 8, "r"), ("d", 3, 4, 0, 9, "s")], rows
    )
    got = {tuple(r) for r in backfill._beside(joined, ["x"], ["y"]).collect()}
    assert got == {("a", "p", 2, 3), ("a", None, 4, 5), ("a", "q", 6, 7), ("a", None, 8, 9), ("b", None, 1, 4), ("c", None, 1, 4), ("d", "s", 3, 4)}


def test_history_from_spans(spark):
    loads = [datetime(2024, m, 1) for m in range(1, 7)]
    # eight versions: firm 1 changes and vanishes, 2 conflicts with itself for two loads, 3 returns, 4 has gone unseen at first
    rows = [(1, "a", 0, 1), (1, "b", 2, 3), (2, "a", 0, 5), (2, "b", 2, 3), (3, "a", 0, 0), (3, "a", 4, 5), (4, "a", 3, 5), (None, "a", 0, 5)]
    spans = spark.createDataFrame(rows, "id long, name string, _first int, _last int").withColumns({c: F.lit(None).cast(k) for c, k in (("inn", "long"), ("address", "string"), ("type", "string"))})
    each = spans.withColumn("_k", F.explode(F.sequence("_first", "_last")))
    each = each.withColumn("update_date", F.get(F.array(*map(F.lit, loads)), F.col("_k")).cast("timestamp_ntz"))
    got, want = H.build_history_from_spans(spans, COMPANY_V, loads), H.build_history(each, COMPANY_V)
    assert got.count() == 8 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_merged_spans_cover_the_same_runs_without_grouping(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1, None]), first, first + rnd.randrange(3)) for first in (rnd.randrange(30) for _ in range(40))]
    merged = backfill.merge_spans(spark.createDataFrame(rows, "name string, value int, _first int, _last int"))
    assert "Aggregate" not in merged._jdf.queryExecution().executedPlan().toString()
    want = []
    for row in {r[:2] for r in rows}:
        runs_ = {k for r in rows if r[:2] == row for k in range(r[2], r[3] + 1)}
        firsts = sorted(k for k in runs_ if k - 1 not in runs_)
        want += [(*row, first, next(k for k in range(first, 99) if k + 1 not in runs_)) for first in firsts]
    assert Counter(map(tuple, merged.collect())) == Counter(want)
