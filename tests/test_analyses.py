"""Analyses of the report and the filings, against reference SQL and on rows made up here."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from made_tables import OWN_LINE, tables
from oracle import compare, duck
from tidemark.plans import analyses, analyses_sql
from tidemark.plans import supervision as S
from tidemark.plans.config import DEFAULT, OWN_FUNDS, SHORTFALL_NAME
from tidemark.schemas import FIRST_LOAD
from tidemark.session import materialize

JOBS = {
    "shortfall_episodes": analyses.shortfall_episodes_of_firms,
    "department_workload_trend": analyses.department_workload_trend,
    "filing_reconciliation": analyses.filing_reconciliation,
    "unlicensed_activity": analyses.firms_without_licence,
    "dimension_history_with_quarantine": analyses.quarantine_of_dimensions,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_on_odd_rows(spark, odd, name):
    got, want, missing, extra = compare(JOBS[name](spark, odd), duck(odd), analyses_sql.QUERIES[name])
    assert got and (missing, extra) == ([], []), f"{name}: {got} rows against {want}"


def day(month: int, of: int = 28) -> datetime:
    return datetime(2022 + (month - 1) // 12, (month - 1) % 12 + 1, of)


def test_a_month_without_a_row_ends_an_episode(spark):
    rows = [(7, day(m), SHORTFALL_NAME, 1, Decimal(-m)) for m in (1, 2, 2, 4, 12, 13)] + [(7, day(3), SHORTFALL_NAME, 0, Decimal(5))]
    rows += [(None, day(1), SHORTFALL_NAME, 1, Decimal(-1)), (8, day(14), OWN_FUNDS, 1, Decimal(-1)), (9, day(14, 1), SHORTFALL_NAME, 1, Decimal(-3))]
    report = spark.createDataFrame(rows, "inn long, dates timestamp_ntz, trg_name string, trig int, abs_ch decimal(22,2)")
    found = sorted(tuple(r) for r in analyses.shortfall_episodes(report).collect())
    assert found == [
        (7, datetime(2022, 1, 31), datetime(2022, 2, 28), 2, 2, False), (7, datetime(2022, 4, 30), datetime(2022, 4, 30), 1, 4, False),
        (7, datetime(2022, 12, 31), datetime(2023, 1, 31), 2, 13, False), (9, datetime(2023, 2, 28), datetime(2023, 2, 28), 1, 3, True),
    ]
    assert analyses.shortfall_episodes(report.limit(0)).count() == 0


def test_quiet_months_count_zero(spark):
    rows = [("A", day(1), 1), ("A", day(1), 1), ("A", day(3), 0), ("B", day(2), 1)]
    report = spark.createDataFrame(rows, "department string, dates timestamp_ntz, trig int")
    found = sorted(tuple(r)[:1] + tuple(r)[2:] for r in analyses.workload_trend(report).orderBy("month_end").collect() if r["department"] == "A")
    assert sorted(found, key=str) == sorted([("A", 2, None), ("A", 0, -2), ("A", 0, 0)], key=str)
    assert analyses.workload_trend(report.limit(0)).count() == 0


def test_worklists_name_every_person_once(spark):
    curators = ["Ann B. (part time); Cid  D.;Ann B.", "-", " ; (nobody)", "Cid  D.", "Eve"]
    rows = [(str(i), c, 1) for i, c in enumerate(curators)] + [("3", "Cid  D.", 1), ("9", "Eve", 0)]
    report = spark.createDataFrame(rows, "trg_num string, curator string, trig int")
    report = report.select("*", *[F.lit(None).cast("string").alias(c) for c in analyses.WORKLIST if c not in report.columns])
    found = sorted((r["trg_num"], r["person"]) for r in analyses.worklists(report).collect())
    assert found == [("0", "Ann B."), ("0", "Cid  D."), ("1", None), ("2", None), ("3", "Cid  D."), ("4", "Eve")]


def test_corrections_replace_only_what_they_hold(spark, scratch):
    january, february, received = datetime(2022, 1, 31), datetime(2022, 2, 28), datetime(2022, 3, 1)
    filed = lambda firm, form, value, dates=february, line=OWN_LINE: (firm, form, line, Decimal(value), dates, received)
    own = [filed(firm, 10 * firm, 500, january) for firm in (1, 2)] + [filed(firm, 10 * firm + 1, 500) for firm in (1, 2)]
    own += [filed(1, 12, 400), filed(1, 13, 100)]  # of two corrections, the later one counts
    own += [filed(2, 22, 1, line=1005)]  # a correction without the own-funds line
    own += [filed(3, 32, 50), filed(3, 33, 60)]  # never filed but as a correction; the other form has no version
    t = tables(
        spark, [FIRST_LOAD], lambda load: [(i, 100 + i, f"Firm {i}") for i in (1, 2, 3)], own_funds=own, min_funds=[filed(1, 14, 200)],
        report_forms=[(f, 0) for f in (10, 11, 14, 20, 21)] + [(12, 1), (13, 2), (22, 1), (32, 1), (33, None)],
    )
    h = S.Histories.build(t)
    reports = [materialize(S.trigger_report(t, h, received, cfg=replace(DEFAULT, use_corrections=x)), f"{scratch}/{x}") for x in (False, True)]
    found = {tuple(r) for r in analyses.correction_effects(*reports).collect()}
    assert found == {("ТР_101_2022_2_РСС", OWN_FUNDS, 0, 1), ("ТР_101_2022_2_МРСС", SHORTFALL_NAME, 0, 1), ("ТР_103_2022_2_РСС", OWN_FUNDS, None, 1)}
