"""Snapshot loads arriving as a stream, versioned into a history batch by batch.

Every micro-batch holds one or more complete loads.  ``foreachBatch`` applies them in load
order to the open versions that the previous batch left (the first load seeds them).  Each
load writes one part: the versions that it closed, which are never written again, and all
open versions.  So a load costs what the current snapshot costs, however long the history.

A batch is committed by swapping a pointer that lists its parts.  Each attempt writes parts
of its own, so a batch that stopped before its commit is simply applied again.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.functions import end_ts, ts_lit
from tidemark.operators import history as H
from tidemark.schemas import Versioned
from tidemark.sources import fs


class HistoryWriter:
    """``foreachBatch`` sink maintaining the history of one snapshot table."""

    def __init__(self, spark: SparkSession, spec: Versioned, root: str):
        self.spark, self.spec, self.root = spark, spec, root

    @property
    def pointer(self) -> str:
        return f"{self.root}/_COMMITTED"

    def committed(self) -> dict | None:
        text = fs.read_text(self.spark, self.pointer)
        return json.loads(text) if text else None

    def _read(self, parts: list[str], schema: StructType) -> DataFrame:
        kinds = StructType(schema.fields).add("_part", "string").add("_open", "boolean")
        paths = [f"{self.root}/_part={p}" for p in parts]
        return self.spark.read.schema(kinds).option("basePath", self.root).parquet(*paths)

    def history(self) -> DataFrame:
        """The closed versions of all parts and the open ones of the last."""
        c = self.committed()
        if c is None:
            raise FileNotFoundError("no history committed yet")
        rows = self._read(c["parts"], StructType.fromJson(c["schema"]))
        return rows.where(~F.col("_open") | (F.col("_part") == c["parts"][-1])).drop("_part", "_open")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        c = self.committed()
        if c is not None and c["batch"] >= batch_id:
            return
        load_time = F.col(self.spec.load_col)
        loads = [r[0] for r in batch.where(load_time.isNotNull()).select(load_time).distinct().orderBy(load_time).collect()]
        schema = H.empty_history(batch, self.spec).schema
        parts = list(c["parts"]) if c else []
        last = datetime.fromisoformat(c["last_load"]) if c else None
        for load in loads:
            if last is not None and load <= last:
                continue
            rows = batch.where(load_time == ts_lit(load))
            if parts:
                before = self._read(parts[-1:], schema).where("_open").drop("_part", "_open")
                after = H.apply_snapshot(before, rows, self.spec, load)
            else:
                after = H.initial_history(rows, self.spec)
            part = f"b{batch_id:08d}-{load:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
            split = after.withColumn("_open", F.col("effective_to") == end_ts())
            split.write.partitionBy("_open").parquet(f"{self.root}/_part={part}")
            parts.append(part)
            last = load
        if last is None:
            return
        commit = {"batch": batch_id, "parts": parts, "last_load": last.isoformat(), "schema": schema.jsonValue()}
        fs.write_text_atomic(self.spark, self.pointer, json.dumps(commit))


def snapshot_stream_history(
    snapshots: DataFrame,
    writer: HistoryWriter,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Version a stream of complete snapshot loads into ``writer``'s history."""
    w = snapshots.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if wait and available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q
