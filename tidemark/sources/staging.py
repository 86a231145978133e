"""Staging locations that a run replaces wholesale.

A staging location is a folder with a pointer file naming the version that is current.
A write puts the new rows in a fresh version folder and then swaps the pointer, so a
reader sees either the previous load in full or the new one in full, never a mix or an
empty folder (overwriting a folder in place would expose both).  Superseded versions that
the same writer created are removed after the swap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import ts_lit
from tidemark.plans.inputs import load_times_of
from tidemark.plans.supervision import Tables
from tidemark.session import new_workspace
from tidemark.sources import fs


class StagingArea:
    """A replace-on-write location for one snapshot table."""

    def __init__(self, spark: SparkSession, root: str, kept: int = 2):
        """``kept``: how many replaced versions stay for readers that began before a swap."""
        self.spark = spark
        self.kept = kept
        self.root = root
        self._written: list[str] = []

    @property
    def pointer(self) -> str:
        return f"{self.root}/_CURRENT"

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the staging contents atomically."""
        version = f"v-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{version}")
        fs.write_text_atomic(self.spark, self.pointer, version)
        self._written.append(version)
        # the version before stays for those who are reading it
        for old in self._written[: -1 - self.kept]:
            fs.delete_own(self.spark, f"{self.root}/{old}")
        self._written = self._written[-1 - self.kept :]

    def read(self) -> DataFrame:
        version = fs.read_text(self.spark, self.pointer)
        if not version:
            raise FileNotFoundError(f"nothing staged at {self.root}")
        return self.spark.read.parquet(f"{self.root}/{version.strip()}")


def snapshot_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every company load in update order, each write replacing the previous one;
    returns the staging contents after the last write."""
    company = Tables.read(spark, folder).company
    area = StagingArea(spark, new_workspace(spark, "staging-company"))
    for load in load_times_of(company):
        area.replace(company.where(F.col("update_date") == ts_lit(load)))
    return area.read()
