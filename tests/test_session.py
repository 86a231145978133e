"""Writing intermediate tables."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from tidemark.session import SHUFFLE_CLEANUP, materialize


def _shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    return {f for folder in folders for _, _, files in os.walk(folder.getPath()) for f in files if f.startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark, scratch):
    before = _shuffle_files(spark)
    rows = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.sum("id").alias("s"))
    written = materialize(rows, f"{scratch}/sums")
    end = time.monotonic() + 20
    while _shuffle_files(spark) - before and time.monotonic() < end:  # executors delete them on their own
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None
    # the same rows can still be computed again
    assert sorted(written.collect()) == sorted(materialize(rows, f"{scratch}/again").collect()) == sorted(rows.collect())
