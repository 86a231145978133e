"""Comparing a job's rows with a reference SQL statement run by DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "company", "licenses", "curators", "form_lines", "categorization", "credit_org",
    "report_forms", "own_funds", "min_funds", "client_counts",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, con, sql: str) -> tuple[int, int, list, list]:
    """(spark rows, reference rows, missing from spark, extra in spark), first few of each."""
    got = bag(df.collect())
    cur = con.execute(sql)
    want = bag(cur.fetchall())
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    return sum(got.values()), sum(want.values()), missing, extra
