"""Alerts over time and the shortfall forecast, on filings made up here."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from made_tables import BROKERAGE, OWN_LINE, tables
from tidemark.plans import forecast, timeline
from tidemark.plans import supervision as S
from tidemark.schemas import FIRST_LOAD

MONTHS = [datetime(2022, 1, 31), datetime(2022, 2, 28), datetime(2022, 3, 31)]
DAYS = [datetime(2022, 4, d) for d in (1, 2, 4, 7, 8)]


def test_changes_equal_a_report_for_every_day(spark, scratch):
    draw = random.Random(5)
    arrival = lambda: draw.choice(DAYS) + timedelta(seconds=draw.randrange(86_400))
    money = lambda: draw.choice([None, *map(Decimal, (0, 100, 101, 250, 10**9))])
    filed = lambda: (draw.randint(1, 4), 1, OWN_LINE, money(), draw.choice(MONTHS), arrival())
    counts = [(100 + draw.randint(1, 4), BROKERAGE, draw.choice([None, 1, 5, 50, 900]), draw.choice(MONTHS), arrival()) for _ in range(40)]
    own = [filed() for _ in range(40)]
    t = tables(
        spark, [FIRST_LOAD], lambda load: [(i, 100 + i if i < 4 else None, f"Firm {i}") for i in (1, 2, 3, 4)],
        own_funds=own + own[:5], min_funds=[filed() for _ in range(25)], client_counts=counts, report_forms=[(1, 0)],
    )
    h = S.Histories.build(t)
    ends = tuple(d.replace(hour=0) + timedelta(days=1) for d in DAYS)
    reports = S.trigger_report(t, h, None, S.Schedule(ends, (S.END,) * len(ends)))
    up = {(r["trg_num"], r["update_date"]) for r in reports.where("trig = 1").select("trg_num", "update_date").collect()}
    want = set()
    for key in {k for k, _ in up}:
        state = 0
        for day, end in zip(DAYS, ends, strict=True):
            if ((key, end) in up) != state:
                state = 1 - state
                want.add((key, day.date(), state))
    found = [tuple(r) for r in timeline.alert_changes(t, h).collect()]
    assert sorted(found) == sorted(want) and any(not fired for *_, fired in found)


@pytest.fixture(scope="module")
def months(spark):
    """Firms that stay short for exactly two months, and mostly fall short from a small margin."""
    draw, rows = random.Random(1), []
    for firm in range(200):
        short = [False, False]
        for month in range(24_270, 24_302):
            margin = draw.choice([0.02, 3.0])
            now = short[-1] and not short[-2] or not short[-1] and bool(rows) and rows[-1][3] == 0.02 and draw.random() < 0.5
            rows.append((firm, month, now, -0.3 if now else margin))
            short.append(now)
    return spark.createDataFrame(rows, "inn long, month int, short boolean, margin double")


def test_forecast_beats_the_plain_share(months):
    rows = forecast.forecast_shortfalls(months).collect()
    assert len(rows) == 200 * 13 and all(0 <= r["p_short"] <= 1 for r in rows)
    known = [r for r in rows if r["is_short"] is not None]
    assert len(known) == 200 * 13 and {r["month_end"] for r in rows} >= {datetime(2024, 1, 31), datetime(2025, 1, 31)}
    share = {w: sum(r["is_short"] for r in known if r["was_short"] == w) / sum(r["was_short"] == w for r in known) for w in (True, False)}
    error = lambda guess: sum((guess(r) - r["is_short"]) ** 2 for r in known) / len(known)
    assert error(lambda r: r["p_short"]) < 0.8 * error(lambda r: share[r["was_short"]])


def test_later_months_do_not_change_a_forecast(months):
    target = datetime(2024, 6, 1)
    number = target.year * 12 + target.month
    whole, cut = ({r["inn"]: r["p_short"] for r in forecast.forecast_shortfalls(m, target, target).collect()} for m in (months, months.where(months.month < number)))
    assert whole == cut and len(cut) == 200


def test_only_months_with_both_values_are_measured(spark):
    series = lambda *rows: spark.createDataFrame(rows, "inn long, dates timestamp_ntz, value decimal(20,2)")
    own = series((1, MONTHS[0], Decimal(5)), (1, MONTHS[0], Decimal(50)), (1, MONTHS[1], None), (2, MONTHS[0], Decimal(20)), (None, MONTHS[0], Decimal(1)))
    least = series((1, MONTHS[0], Decimal(10)), (1, MONTHS[1], Decimal(10)), (2, MONTHS[0], Decimal(10)), (2, MONTHS[1], Decimal(10)), (None, MONTHS[0], Decimal(2)))
    january = 2022 * 12 + 1
    assert {tuple(r) for r in forecast.measured_months(own, least).collect()} == {(1, january, True, -0.5), (2, january, False, 1.0)}
    assert forecast.forecast_shortfalls(forecast.measured_months(own.limit(0), least)).count() == 0
