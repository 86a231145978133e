"""Jobs over filings, on made-up tables: firm 1 is licensed twice, firm 2 for something else, firm
3 leaves the register, firm 9 was never in it."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from made_tables import BROKERAGE, OWN_LINE, tables
from tidemark.plans import reporting, runs
from tidemark.schemas import END, FIRST_LOAD, INPUT_SCHEMAS
from tidemark.session import new_workspace

LOADS = [FIRST_LOAD, datetime(2024, 2, 1)]
JANUARY, FEBRUARY, MARCH, APRIL = datetime(2024, 1, 31), datetime(2024, 2, 29), datetime(2024, 3, 31), datetime(2024, 4, 30)
MID_MARCH, RECEIVED = datetime(2024, 3, 15), datetime(2024, 5, 1)


def filing(firm, value, dates, line=OWN_LINE):
    return firm, 1, line, None if value is None else Decimal(value), dates, RECEIVED


LICENSED = [filing(1, 10, JANUARY), filing(1, 10, JANUARY), filing(1, 12, JANUARY), filing(1, None, APRIL)]
OTHERS = [
    filing(2, 5, JANUARY), filing(3, 7, MID_MARCH), filing(3, 7, None), filing(9, 7, JANUARY), filing(9, 7, JANUARY),
    filing(None, 7, JANUARY),
]


@pytest.fixture(scope="module")
def folder(spark):
    def firms(load):
        return [(i, 100 + i, f"Firm {i}") for i in (1, 2, 3) if i != 3 or load == FIRST_LOAD]

    licences = [(1, 1, "PT_DL"), (2, 1, "PT_BR"), (3, 2, "other"), (4, 3, "PT_BR")]
    t = tables(
        spark, LOADS, firms,
        licenses=[(*row, load) for load in LOADS for row in licences],
        curators=[(101, "Someone", None, "Elsewhere", load) for load in LOADS],
        categorization=[(101, "Крупные", datetime(2024, 3, 1))],
        credit_org=[(102,)],
        report_forms=[(1, 0)],
        own_funds=LICENSED + OTHERS,
        min_funds=[filing(1, None, JANUARY, 7), filing(1, 3, JANUARY, 8)],
        client_counts=[(101, BROKERAGE, n, at, RECEIVED) for n, at in ((100, JANUARY), (110, FEBRUARY), (99, MARCH))],
    )
    path = new_workspace(spark, "filings")
    for name in INPUT_SCHEMAS:
        getattr(t, name).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (reporting.licensed_filings, LICENSED),
        (
            reporting.unmatched_filings,
            [(3, MID_MARCH, "no_valid_version", 1), (3, None, "null_date", 1), (9, JANUARY, "unknown_firm", 2), (None, JANUARY, "unknown_firm", 1)],
        ),
        (reporting.missing_filings, [(101, FEBRUARY), (101, MARCH)]),
        (reporting.conflicting_filings, [("own_funds", 101, JANUARY, 2), ("minimum_funds", 101, JANUARY, 2)]),
        (reporting.approx_distinct_filers, [(JANUARY, 3.0), (MARCH, 1.0), (APRIL, 1.0)]),
    ],
)
def test_rows(spark, folder, job, expected):
    assert Counter(tuple(r) for r in job(spark, folder).collect()) == Counter(expected)


def test_roster(spark, folder):
    got = {r["id"]: tuple(r)[1:] for r in reporting.supervision_roster(spark, folder).collect()}
    assert got == {
        1: (101, "Firm 1", ["PT_BR", "PT_DL"], "Someone", "Elsewhere", "Крупные", "НФО"),
        2: (102, "Firm 2", ["other"], "-", "ДИФР", "Малые", "КО"),
    }


def test_quantiles_of_change(spark, folder):
    got = {r["trg_name"]: tuple(r)[1:] for r in reporting.approx_change_quantiles(spark, folder).collect()}
    assert got["Клиенты на БО"] == (2, 0.1, 0.1, 0.1)


def test_restatements(spark):
    first, second, third = (datetime(2024, m, 1) for m in (1, 2, 3))
    rows = [
        ("restated", 1, 2, 0, first, second, 0), ("restated", 1, 3, 1, second, END, 0),
        ("returned", 1, 2, 0, first, second, 0), ("returned", 1, 2, 0, second, third, 1), ("returned", 1, 9, 0, third, END, 0),
        ("kept", 1, 2, 0, first, END, 0),
    ]
    names = "trg_num string, trg_wasvalue int, trg_nowvalue int, trig int, effective_from timestamp_ntz, effective_to timestamp_ntz, is_deleted int"
    got = runs.restatements(spark.createDataFrame(rows, names)).collect()
    assert [tuple(r) for r in got] == [("restated", second, 1, 1, 2, 3, 0, 1)]
