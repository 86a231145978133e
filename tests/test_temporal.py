"""As-of joins, prior-period pairing, intervals and the report's selection rules on small
hand-built tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tidemark.operators.temporal import join_as_of, join_prior_period, to_intervals
from tidemark.plans import supervision as S
from tidemark.plans.config import BROKERAGE, OWN_FUNDS
from tidemark.schemas import END, INPUT_SCHEMAS

SEC = timedelta(seconds=1)
FIRST = datetime(1900, 12, 31)


def tables(spark, **rows) -> S.Tables:
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in INPUT_SCHEMAS.items()}
    return S.Tables(**frames)


HIST = "k bigint, v string, effective_from timestamp_ntz, effective_to timestamp_ntz, is_deleted int"


def test_as_of_bounds_are_inclusive_and_tombstones_never_match(spark):
    h = spark.createDataFrame(
        [(1, "a", datetime(2022, 1, 1), datetime(2022, 1, 31, 23, 59, 59), 0), (1, "a", datetime(2022, 2, 1), END, 1)],
        HIST,
    )
    facts = spark.createDataFrame(
        [(1, datetime(2022, 1, 1)), (1, datetime(2022, 1, 31, 23, 59, 59)), (1, datetime(2022, 2, 10)), (1, None)],
        "k bigint, d timestamp_ntz",
    )
    inner = join_as_of(facts, h, [("k", "k")], F.col("d"), take={"v": "v"})
    assert sorted(r["d"] for r in inner.collect()) == [datetime(2022, 1, 1), datetime(2022, 1, 31, 23, 59, 59)]
    left = join_as_of(facts, h, [("k", "k")], F.col("d"), take={"v": "v"}, how="left")
    assert left.count() == 4
    assert left.where(F.col("d") == datetime(2022, 2, 10)).first()["v"] is None


def test_prior_period_band(spark):
    base = datetime(2022, 3, 31)
    rows = [(1, base - timedelta(days=g), D(g)) for g in (27, 28, 31, 32)] + [(1, base, D(0))]
    series = spark.createDataFrame(rows, "inn bigint, dates timestamp_ntz, value decimal(22,4)")
    cur = series.where(F.col("dates") == base)
    paired = join_prior_period(series, ["inn"], "dates", {"value": "prior"}, current=cur)
    assert sorted(r["prior"] for r in paired.collect()) == [D(28), D(31)]


def test_prior_period_skipped_month_has_no_partner(spark):
    series = spark.createDataFrame(
        [(1, datetime(2022, 1, 31), D(1)), (1, datetime(2022, 3, 31), D(3)), (None, datetime(2022, 2, 28), D(2)), (None, datetime(2022, 3, 31), D(3))],
        "inn bigint, dates timestamp_ntz, value decimal(22,4)",
    )
    paired = join_prior_period(series, ["inn"], "dates", {"value": "prior"})
    got = {(r["inn"], r["dates"]): r["prior"] for r in paired.collect()}
    assert got[(1, datetime(2022, 3, 31))] is None
    assert got[(None, datetime(2022, 3, 31))] is None  # a NULL key never matches


def test_intervals_from_events(spark):
    ev = spark.createDataFrame(
        [(1, "Малые", datetime(2022, 1, 1)), (1, "Крупные", datetime(2022, 3, 1)), (2, "B", datetime(2022, 1, 1)), (2, "A", datetime(2022, 1, 1))],
        "inn bigint, category string, dates timestamp_ntz",
    )
    got = Counter(tuple(r) for r in to_intervals(ev, ["inn"], "dates", keep=["category"], tie_break=["category"]).collect())
    assert got == Counter(
        [
            (1, "Малые", datetime(2022, 1, 1), datetime(2022, 2, 28, 23, 59, 59)),
            (1, "Крупные", datetime(2022, 3, 1), END),
            (2, "A", datetime(2022, 1, 1), datetime(2021, 12, 31, 23, 59, 59)),
            (2, "B", datetime(2022, 1, 1), END),
        ]
    )


def _dims(spark, firms, licences):
    company = [(fid, inn, f"firm {fid}", "addr", "АО", FIRST) for fid, inn in firms]
    lic = [(10 * fid + i, fid, t, FIRST) for fid, types in licences.items() for i, t in enumerate(types)]
    return company, lic


def test_dealer_only_exclusion_cases(spark):
    # firm 1: credit, dealer only -> excluded; firm 2: credit, dealer and broker; firm 3: dealer, not credit
    company, lic = _dims(spark, [(1, 101), (2, 102), (3, 103)], {1: ["PT_DL"], 2: ["PT_DL", "PT_BR"], 3: ["PT_DL"]})
    t = tables(spark, company=company, licenses=lic, credit_org=[(101,), (102,), (101,), (None,)])
    h = S.Histories.build(t)
    assert [r["inn"] for r in S.dealer_only_exclusion(t, h).collect()] == [101]
    # a broker licensee with a NULL inn empties the list (NOT IN is null-aware)
    company2, lic2 = _dims(spark, [(1, 101), (2, 102), (3, 103), (4, None)], {1: ["PT_DL"], 2: ["PT_DL", "PT_BR"], 3: ["PT_DL"], 4: ["PT_BR"]})
    t2 = tables(spark, company=company2, licenses=lic2, credit_org=[(101,), (102,)])
    assert S.dealer_only_exclusion(t2, S.Histories.build(t2)).count() == 0


def test_distinct_counts_are_summed(spark):
    d = datetime(2022, 1, 31)
    company, lic = _dims(spark, [(1, 101)], {1: ["PT_BR"]})
    counts = [(101, "Брокерская деятельность", c, d, d) for c in (5, 5, 7, None)]
    counts += [(101, "Брокерская деятельность ", 100, d, d), (101, None, 100, d, d)]  # dropped: trailing space, NULL
    t = tables(spark, company=company, licenses=lic, client_counts=counts)
    st = S.stages(t, S.Histories.build(t), S.Schedule.everything())
    rows = st.clients.collect()
    assert [(r["trg_name"], r["value"]) for r in rows] == [(BROKERAGE, 12)]


def test_defaults_and_routing(spark):
    d0, d1 = datetime(2022, 1, 31), datetime(2022, 2, 28)
    company, lic = _dims(spark, [(1, 101), (2, 102)], {1: ["PT_BR"], 2: ["PT_BR"]})
    forms = [(1, 0), (2, 0)]
    lines = [(1001, "Размер собственных средств", FIRST)]
    own = [(fid, fid, 1001, D(1000), d, d + timedelta(days=5)) for fid in (1, 2) for d in (d0, d1)]
    curators = [(102, "Кто-то", None, "D2", FIRST)]
    t = tables(spark, company=company, licenses=lic, report_forms=forms, form_lines=lines, own_funds=own, curators=curators)
    report = S.trigger_report(t, S.Histories.build(t), datetime(2025, 1, 1))
    rows = {(r["inn"], r["dates"]): r for r in report.where(F.col("trg_name") == OWN_FUNDS).collect()}
    a = rows[(101, d1)]
    assert (a["curator"], a["department"], a["category"], a["trg_dep"], a["sign"]) == ("-", "ДИФР", "Малые", "-", "НФО")
    b = rows[(102, d1)]
    assert (b["curator"], b["department"], b["trg_dep"]) == ("Кто-то", "D2", "ВВГУ")
    assert a["trg_num"] == "ТР_101_2022_2_РСС"
    assert rows[(101, d0)]["trg_wasvalue"] == D("0.00")  # no December filing: missing is zero
    assert a["trg_wasvalue"] == D("1000.00") and a["trig"] == 0


def test_cutoff_applies_to_the_current_side_only(spark):
    d0, d1 = datetime(2021, 12, 31), datetime(2022, 1, 31)
    company, lic = _dims(spark, [(1, 7700000001)], {1: ["PT_SC"]})
    own = [(1, 1, 1001, D(v), d, d) for v, d in ((100, d0), (150, d1))]
    t = tables(
        spark, company=company, licenses=lic, report_forms=[(1, 0)],
        form_lines=[(1001, "Размер собственных средств", FIRST)], own_funds=own,
    )
    report = S.trigger_report(t, S.Histories.build(t), datetime(2025, 1, 1)).where(F.col("trg_name") == OWN_FUNDS)
    rows = report.collect()
    assert [(r["dates"], r["trg_wasvalue"], r["trg_nowvalue"]) for r in rows] == [(d1, D("100.00"), D("150.00"))]
    assert rows[0]["trg_num"] == "ТР_7700000001_2022_1_РСС"


@pytest.mark.parametrize("how", ["inner", "left"])
def test_as_of_join_keeps_repeated_facts(spark, how):
    h = spark.createDataFrame([(1, "a", FIRST, END, 0)], HIST)
    facts = spark.createDataFrame([(1, datetime(2022, 1, 1))] * 3, "k bigint, d timestamp_ntz")
    assert join_as_of(facts, h, [("k", "k")], F.col("d"), take={"v": "v"}, how=how).count() == 3
