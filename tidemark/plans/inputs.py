"""Reading the job's inputs from a folder and preparing the dimension histories once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.supervision import Histories, Tables
from tidemark.session import materialize, new_workspace
from tidemark.sources import fs

_PREPARED: dict[tuple[str, str, str], dict[str, str]] = {}
SOURCES = ("company", "licenses", "curators", "form_lines", "categorization")


def prepared(spark: SparkSession, folder: str) -> tuple[Tables, Histories]:
    """Inputs of ``folder`` and their histories over all loads.

    The histories are derived once per application and state of the source files, and kept as
    Parquet in the shared folder, so every job that joins facts to them reads short, sized
    tables; when a new load arrives, they are derived anew.
    """
    t = Tables.read(spark, folder)
    state = "".join(fs.fingerprint(spark, f"{folder}/{name}.parquet") for name in SOURCES)
    key = (spark.sparkContext.applicationId, os.path.abspath(folder), state)
    paths = _PREPARED.get(key)
    if paths is None:
        base = new_workspace(spark, "histories")
        h = Histories.build(t)
        paths = {}
        for name in ("company", "licenses", "curators", "form_lines", "categories"):
            paths[name] = f"{base}/{name}"
            materialize(getattr(h, name), paths[name])
        _PREPARED[key] = paths
    return t, Histories(**{n: spark.read.parquet(p) for n, p in paths.items()})


def load_at(df: DataFrame, when, col: str = "update_date") -> DataFrame:
    """Rows of one load."""
    from tidemark.functions import ts_lit

    return df.where(F.col(col) == ts_lit(when))


def first_load(df: DataFrame, col: str = "update_date") -> DataFrame:
    """Rows of the earliest load."""
    return df.where(F.col(col) == df.agg(F.min(col)).scalar())


def latest_load(df: DataFrame, col: str = "update_date") -> DataFrame:
    """Rows of the latest load."""
    return df.where(F.col(col) == df.agg(F.max(col)).scalar())


def load_times_of(df: DataFrame, col: str = "update_date") -> list:
    """Distinct load times of a snapshot table, ascending.  Loads are a control list
    that grows by one per run."""
    rows = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).collect()
    return [r[0] for r in rows]
