"""Session helpers: where jobs may write, and how they cut lineage.

Jobs write only under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session, never a machine-local temporary folder).  Each job run takes a
fresh sub-folder, so nothing it writes can collide with another run.  Long plans are cut by
writing an intermediate table there and reading it back, which also gives the optimizer
real file sizes for its join decisions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import fs


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    path = f"{shared_dir(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"
    taken = _TAKEN.get()
    if taken is not None:
        taken.append(path)
    return path


#: The folders taken so far in the innermost block of :func:`work_deleted`.
_TAKEN: ContextVar[list[str] | None] = ContextVar("taken", default=None)


@contextmanager
def work_deleted(spark: SparkSession) -> Iterator[None]:
    """Deletes the folders that were taken by :func:`new_workspace` inside the block when it ends.  A
    result that reads them must be written elsewhere by then."""
    taken: list[str] = []
    outer = _TAKEN.set(taken)
    try:
        yield
    finally:
        _TAKEN.reset(outer)
        for path in taken:
            fs.delete_own(spark, path)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Spark otherwise keeps a query's shuffle files until the driver happens to collect garbage, so
    a job of many steps would hold those of all steps at once."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back (lineage cut).  The write's
    shuffle files are deleted when it ends."""
    with _shuffles_freed(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
