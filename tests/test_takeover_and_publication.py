"""Mending an earlier system's histories, and publishing the report's history to a database, on
rows made up here."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from tidemark.operators.legacy import mended_history, unusable_rows
from tidemark.plans.runs import RunStopped
from tidemark.plans.takeover import take_over
from tidemark.schemas import CURATORS_V, DIMENSIONS, END, INPUT_SCHEMAS, REPORT, REPORT_HISTORY_V

JAN, FEB, MAR, APR = (datetime(2024, m, 1) for m in range(1, 5))
JAN_END, FEB_END, MAR_END = (datetime(2024, m, d, 23, 59, 59) for m, d in ((1, 31), (2, 29), (3, 31)))
KEPT = "inn bigint, curator string, department string, other_dep string, effective_from timestamp_ntz, effective_to timestamp_ntz, is_deleted int"


def bag(df, columns=None):
    return Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def kept_rows(spark):
    return spark.createDataFrame(
        [
            (1, "A", None, None, JAN, END, 0),
            # changed in February, missing in March and April
            (2, "A", None, None, JAN, MAR_END, 0),
            (2, "B", "x", None, FEB, MAR_END, 0),
            (2, "A", None, None, MAR, MAR_END, 1),
            (2, "B", "x", None, MAR, MAR_END, 1),
            (2, "A", None, None, APR, END, 1),
            (2, "B", "x", None, APR, END, 1),
            # repeated, differing, without a key, deleted without ever being live
            (3, "C", None, None, JAN, END, 0),
            (3, "C", None, None, JAN, END, 0),
            (4, "D", None, None, JAN, END, 0),
            (4, "E", None, None, JAN, END, 0),
            (None, "F", None, None, JAN, END, 0),
            (5, "G", None, None, FEB, END, 1),
        ],
        KEPT,
    )


def test_mended_history(spark):
    assert bag(mended_history(kept_rows(spark), CURATORS_V)) == Counter([
        (1, "A", None, None, JAN, END, 0),
        (2, "A", None, None, JAN, JAN_END, 0),
        (2, "B", "x", None, FEB, FEB_END, 0),
        (2, "B", "x", None, MAR, END, 1),
        (3, "C", None, None, JAN, END, 0),
    ])
    assert bag(unusable_rows(kept_rows(spark), CURATORS_V), ["curator", "reason"]) == Counter(
        [("D", "conflicting_key"), ("E", "conflicting_key"), ("F", "null_key")]
    )


def test_returned_keys_open_again(spark, scratch):
    kept, loads = {}, {}
    for spec in DIMENSIONS:
        load = spark.createDataFrame([], INPUT_SCHEMAS[spec.table])
        kept[spec.table] = load.selectExpr(spec.key, *spec.tracked, "update_date AS effective_from", "update_date AS effective_to", "0 AS is_deleted")
        loads[spec.table] = spark.createDataFrame([tuple(None for _ in load.columns[:-1]) + (APR,)], load.schema)
    kept["curators"] = kept_rows(spark)
    load = [(1, "A", None, None, APR), (2, "A", None, None, APR)]
    loads["curators"] = spark.createDataFrame(load, INPUT_SCHEMAS["curators"])
    got = take_over(kept, loads, scratch)
    assert bag(got, ["table_name", "key_value", "inn", "curator", "effective_from", "effective_to", "is_deleted"]) == Counter([
        ("curators", 1, None, "A", JAN, END, 0),
        ("curators", 2, None, "A", JAN, JAN_END, 0),
        ("curators", 2, None, "B", FEB, FEB_END, 0),
        ("curators", 2, None, "B", MAR, MAR_END, 1),
        ("curators", 2, None, "A", APR, END, 0),
        ("curators", 3, None, "C", JAN, MAR_END, 0),
        ("curators", 3, None, "C", APR, END, 1),
    ])
    loads["curators"] = loads["curators"].limit(0)
    with pytest.raises(ValueError, match="empty"):
        take_over(kept, loads, f"{scratch}/empty")


def report_history(spark):
    """Versions of made-up report rows after runs in January, February and March."""
    versions = [
        ("kept", "Фирма  «А» ", JAN, END, 0),
        ("empty text", "", JAN, END, 0),
        ("null", None, JAN, END, 0),
        ("closed before", "a", JAN, JAN_END, 0),
        ("closed before", "b", FEB, END, 0),
        ("changed", "a", JAN, FEB_END, 0),
        ("changed", "A", MAR, END, 0),
        ("withdrawn", "a", FEB, FEB_END, 0),
        ("withdrawn", "a", MAR, END, 1),
        ("new", "я" * 3000, MAR, END, 0),
    ]
    df = spark.createDataFrame(versions, "trg_num string, name string, effective_from timestamp_ntz, effective_to timestamp_ntz, is_deleted int")
    rest = [f"CAST({'1.25' if 'decimal' in f.dataType.simpleString() else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in REPORT if f.name not in (*df.columns, "update_date")]
    return df.selectExpr("*", *rest).select(*REPORT_HISTORY_V.history_columns)
