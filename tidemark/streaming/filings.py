"""Filings arriving as streams.

Filings arrive in ``received_at`` order and may be months late, so no watermark bounds
them: a late filing must still count.  The dimension histories are static for a stream's
lifetime, so qualification is a stream-static join.  Each job checkpoints its progress;
restarted from the checkpoint it neither loses nor double-counts a row.

* :func:`own_funds_stream` keeps the distinct own-funds rows in a streaming
  de-duplication (state store) and appends each new row once to a Parquet sink;
* :func:`client_count_stream` keeps the distinct (firm, date, activity, count) tuples the
  same way; the summed counts are an aggregate over that sink;
* :func:`trigger_stream` re-evaluates the report after every micro-batch for the firms
  whose filings arrived in it and publishes a new report version.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans import supervision as S
from tidemark.plans.config import DEFAULT, SupervisionConfig
from tidemark.schemas import REPORT, REPORT_COLUMNS
from tidemark.sources import fs

EVERYTHING = S.Schedule.everything()


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def own_funds_stream(
    filings: DataFrame,
    t: S.Tables,
    h: S.Histories,
    sink: str,
    checkpoint: str,
    cfg: SupervisionConfig = DEFAULT,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Maintain the own-funds series from a stream of filing rows.

    Rows qualify by stream-static joins against the histories (so a filing months late is
    judged like any other), and ``dropDuplicates`` keeps each distinct
    ``(dates, inn, name, value)`` once across all batches.
    """
    series = S.own_funds_series(t.replace(own_funds=filings), h, EVERYTHING, cfg).drop(S.RUN)
    writer = series.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _finish(writer.start(), wait and available_now)


def client_tuples(counts: DataFrame, t: S.Tables, h: S.Histories, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Distinct ``(dates, inn, name, trg_name, value)`` tuples of qualifying client counts;
    works on batch and streaming inputs alike."""
    names = dict(cfg.activities)
    metric = None
    for activity, name in cfg.activities:
        cond = F.col("bo_du_dep") == activity
        metric = F.when(cond, F.lit(name)) if metric is None else metric.when(cond, F.lit(name))
    r = counts.where(F.col("bo_du_dep").isin(*names) & F.col("dates").isNotNull())
    at = F.col("dates")
    from tidemark.operators.temporal import join_as_of

    r = join_as_of(r, h.company, [("inn", "inn")], at, take={"id": "_cid", "name": "name"})
    lic = h.licenses.where(F.col("lic_type").isin(*cfg.client_licences))
    r = join_as_of(r, lic, [("_cid", "id")], at, how="left_semi")
    return r.select(
        "dates", "inn", "name", metric.alias("trg_name"), F.coalesce(F.col("clients"), F.lit(0)).alias("value")
    ).dropDuplicates()


def sum_client_tuples(tuples: DataFrame) -> DataFrame:
    """Client counts per firm, activity and date from distinct tuples."""
    return tuples.groupBy("dates", "trg_name", "inn", "name").agg(F.sum("value").cast("bigint").alias("value"))


def client_count_stream(
    counts: DataFrame,
    t: S.Tables,
    h: S.Histories,
    sink: str,
    checkpoint: str,
    cfg: SupervisionConfig = DEFAULT,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Maintain the distinct client-count tuples from a stream; an equal count arriving
    again later is kept once.  Read the counts with :func:`read_client_counts`."""
    tuples = client_tuples(counts, t, h, cfg)
    writer = tuples.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _finish(writer.start(), wait and available_now)


def read_client_counts(spark: SparkSession, sink: str) -> DataFrame:
    return sum_client_tuples(spark.read.parquet(sink))


class ReportPublisher:
    """Keeps a published trigger report current as filings arrive (``foreachBatch``).

    Filed rows and report rows are kept in ``buckets`` partitions by firm.  A micro-batch adds its
    rows under its batch id (a replayed batch rewrites only its own slot, so it is never counted
    twice), evaluates the firms (inns) that it touches over all their facts, and writes only the
    report partitions of these firms.  A list of the current folder of each partition is then
    swapped in, so readers see the report before or after a batch."""

    SOURCES = {"own_funds": "id", "min_funds": "id", "client_counts": "inn"}

    def __init__(
        self, spark: SparkSession, t: S.Tables, h: S.Histories, root: str, as_of: datetime,
        cfg: SupervisionConfig = DEFAULT, buckets: int = 64,
    ):
        self.spark, self.t, self.h, self.root, self.as_of, self.cfg, self.buckets = spark, t, h, root, as_of, cfg, buckets

    @property
    def pointer(self) -> str:
        return f"{self.root}/_CURRENT"

    def _bucket(self, firm: str) -> Column:
        return F.pmod(F.xxhash64(firm), F.lit(self.buckets)).cast("int")

    def buckets_of(self, firms: DataFrame) -> list[int]:
        """The partitions of ``firms`` (one column), at most ``buckets`` numbers."""
        return [r[0] for r in firms.select(self._bucket(firms.columns[0])).distinct().collect()]

    def facts(self, source: str, firms: DataFrame) -> DataFrame:
        """The rows of ``source`` received so far for ``firms``, read from their partitions."""
        schema, firm = getattr(self.t, source).schema, self.SOURCES[source]
        path = f"{self.root}/facts/{source}"
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema)}, _bucket int, _batch long").parquet(path)
        rows = rows.where(F.col("_bucket").isin(self.buckets_of(firms)))
        return rows.join(firms, rows[firm].eqNullSafe(firms[firm]), "left_semi").select(*schema.names)

    def partitions(self) -> dict[str, str]:
        """The current folder of each report partition that has been written."""
        return json.loads(fs.read_text(self.spark, self.pointer) or "{}")

    def _report_of(self, buckets: list[str]) -> DataFrame:
        paths = [path for bucket, path in self.partitions().items() if bucket in buckets]
        return self.spark.read.schema(REPORT).parquet(*paths) if paths else self.spark.createDataFrame([], REPORT)

    def report(self) -> DataFrame:
        return self._report_of(list(self.partitions()))

    def _touched_inns(self, batch: DataFrame) -> DataFrame:
        by_id = batch.where(F.col("_source") != "client_counts").select("id").distinct()
        from_ids = by_id.join(self.h.company.select("id", "inn"), "id").select("inn")
        direct = batch.where(F.col("_source") == "client_counts").select("inn")
        return from_ids.unionByName(direct).distinct()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for source, firm in self.SOURCES.items():
            rows = batch.where(F.col("_source") == source).select(*getattr(self.t, source).schema.names)
            rows = rows.withColumns({"_bucket": self._bucket(firm), "_batch": F.lit(batch_id)})
            # One file for each firm partition, more for one that holds a large firm.
            rows.hint("rebalance", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "_bucket", "_batch"
            ).parquet(f"{self.root}/facts/{source}")
        touched = self._touched_inns(batch).persist()
        # A report row depends on the facts of its own inn alone (series, prior month, minimum
        # and enrichment are all per inn), so all other firms' rows stay valid.
        ids = self.h.company.join(touched, self.h.company["inn"].eqNullSafe(touched["inn"]), "left_semi").select("id").distinct().persist()
        facts = {source: self.facts(source, touched if firm == "inn" else ids) for source, firm in self.SOURCES.items()}
        fresh = S.trigger_report(self.t.replace(**facts), self.h, self.as_of, cfg=self.cfg)
        fresh = fresh.join(touched, fresh["inn"].eqNullSafe(touched["inn"]), "left_semi")
        changed = [str(b) for b in self.buckets_of(touched)]
        previous = self._report_of(changed)
        kept = previous.join(touched, previous["inn"].eqNullSafe(touched["inn"]), "left_anti")
        version = f"{self.root}/reports/v{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        rows = kept.unionByName(fresh).select(*REPORT_COLUMNS).withColumn("_bucket", self._bucket("inn"))
        rows.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(version)
        current = {b: path for b, path in self.partitions().items() if b not in changed}
        current |= {b: f"{version}/_bucket={b}" for b in changed if fs.exists(self.spark, f"{version}/_bucket={b}")}
        fs.write_text_atomic(self.spark, self.pointer, json.dumps(current))
        for df in (touched, ids, batch):
            df.unpersist()


def tag_filings(own_funds: DataFrame, min_funds: DataFrame, client_counts: DataFrame) -> DataFrame:
    """The three filing streams as one, each row tagged with its source; columns that a
    source lacks are NULL."""
    own = own_funds.select(
        F.lit("own_funds").alias("_source"), "id", "form_id", "line_id", "value", "dates", "received_at",
        F.lit(None).cast("bigint").alias("inn"), F.lit(None).cast("string").alias("bo_du_dep"), F.lit(None).cast("bigint").alias("clients"),
    )
    mins = min_funds.select(
        F.lit("min_funds").alias("_source"), "id", "form_id", "line_id", "value", "dates", "received_at",
        F.lit(None).cast("bigint").alias("inn"), F.lit(None).cast("string").alias("bo_du_dep"), F.lit(None).cast("bigint").alias("clients"),
    )
    clients = client_counts.select(
        F.lit("client_counts").alias("_source"), F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("bigint").alias("form_id"),
        F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("decimal(22,4)").alias("value"), "dates", "received_at",
        "inn", "bo_du_dep", "clients",
    )
    return own.unionByName(mins).unionByName(clients)


def trigger_stream(
    tagged: DataFrame,
    publisher: ReportPublisher,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Keep the published report current while filings stream in (see
    :class:`ReportPublisher`)."""
    writer = tagged.writeStream.foreachBatch(publisher).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _finish(writer.start(), wait and available_now)
