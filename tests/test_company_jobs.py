"""Jobs over a folder of tables, on a register of four firms: one stays, one changes, one
leaves and comes back, one is new."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidemark.plans import dimensions, runs
from tidemark.plans.supervision import sort_report
from tidemark.schemas import END, INPUT_SCHEMAS

T0, T1, T2 = datetime(1900, 12, 31), datetime(2024, 11, 1), datetime(2024, 12, 1)
SECOND = timedelta(seconds=1)
JANUARY = datetime(2022, 1, 31)
BROKERAGE = "Брокерская деятельность"


def firm(number, name, load):
    return number, 100 + number, name, None, "firm", load


ROWS = {
    "company": [
        *(firm(k, "A", T0) for k in (1, 2, 3)),
        firm(1, "A", T1),
        firm(2, "B", T1),
        firm(1, "A", T2),
        firm(2, "B", T2),
        firm(3, "A", T2),
        firm(4, "A", T2),
    ],
    "curators": [(101, "x", "d", None, T1), (101, "x", "d", None, T2), (102, "y", "d", None, T2), (None, "z", "d", None, T2)],
    "client_counts": [
        (101, BROKERAGE, 7, JANUARY, T1),
        (101, BROKERAGE, 7, None, T1),
        (101, "other", 7, JANUARY, T1),
        (None, BROKERAGE, 7, JANUARY, T1),
        (102, BROKERAGE, 7, JANUARY, T1),
    ],
}


@pytest.fixture(scope="module")
def folder(spark):
    from tidemark.session import new_workspace

    path = new_workspace(spark, "four-firms")
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame(ROWS.get(name, []), schema).write.parquet(f"{path}/{name}.parquet")
    return path


def versions(df):
    return Counter(tuple(r) for r in df.select("id", "name", "effective_from", "effective_to", "is_deleted").collect())


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (dimensions.scd2_close_changed, [(2, "A", T0, T1 - SECOND, 0), (3, "A", T1, T2 - SECOND, 1)]),
        (dimensions.scd2_changed_versions, [(2, "B", T1, END, 0), (3, "A", T2, END, 0)]),
        (dimensions.scd2_tombstones, [(3, "A", T0, T1 - SECOND, 0), (3, "A", T1, T2 - SECOND, 1)]),
        (dimensions.scd2_new_keys, [(4, "A", T2, END, 0)]),
    ],
)
def test_versions_by_reason(spark, folder, job, expected):
    assert versions(job(spark, folder)) == Counter(expected)


def test_extract_begins_at_the_latest_recorded_change(spark, folder):
    got = Counter((r["id"], r["update_date"]) for r in dimensions.incremental_extract(spark, folder, T2).collect())
    assert got == Counter([(1, T1), (2, T1), (1, T2), (2, T2), (3, T2), (4, T2)])


def test_correction_changes_only_the_matching_row(spark, folder):
    got = dimensions.client_count_correction(spark, folder, firm_id=1, dates=JANUARY, clients=15)
    want = [(101, BROKERAGE, 15, JANUARY, T1), *ROWS["client_counts"][1:]]
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)


def test_removal_keeps_rows_without_a_number(spark, folder):
    got = dimensions.curator_removal(spark, folder, firm_id=2)
    assert Counter(r["curator"] for r in got.collect()) == Counter(["x", "z"])


def test_watermarks_are_registered_once(spark):
    first = runs.register_watermarks(None, spark, ["A", "B"], T1)
    again = runs.register_watermarks(first, spark, ["B", "C"], T2)
    assert {(r["table_name"], r["update_date"]) for r in again.collect()} == {("A", T1), ("B", T1), ("C", T2)}
    assert again.count() == 3


def test_report_order(spark):
    rows = [("b", 1), ("a", None), ("a", 2), ("B", 5), ("a", 1)]
    got = sort_report(spark.createDataFrame(rows, "trg_name string, inn bigint").repartition(3, F.rand(1)))
    assert [tuple(r) for r in got.collect()] == [("B", 5), ("a", 1), ("a", 2), ("a", None), ("b", 1)]
