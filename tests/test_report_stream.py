"""The published report under arriving filings, which are made up here."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from made_tables import BROKERAGE, tables
from tidemark.plans import supervision as S
from tidemark.schemas import FIRST_LOAD
from tidemark.session import materialize
from tidemark.streaming.filings import ReportPublisher, tag_filings


def test_a_batch_touches_only_its_firms_partitions(spark, scratch):
    first, second, as_of = datetime(2022, 1, 31), datetime(2022, 2, 28), datetime(2022, 4, 1)
    counts = [(100 + i, BROKERAGE, 50 * i, dates, dates) for i in range(1, 9) for dates in (first, second)]
    t = tables(spark, [FIRST_LOAD], lambda load: [(i, 100 + i, f"Firm {i}") for i in range(1, 9)], client_counts=counts)
    built = S.Histories.build(t).__dict__
    h = S.Histories(**{name: materialize(df, f"{scratch}/histories/{name}") for name, df in built.items()})
    publisher = ReportPublisher(spark, t, h, f"{scratch}/published", as_of, buckets=5)
    filed = tag_filings(t.own_funds, t.min_funds, t.client_counts)
    late = (F.col("inn") == 103) & (F.col("dates") == second)
    publisher(filed.where(~late), 0)
    before = publisher.partitions()
    publisher(filed.where(late), 1)
    publisher(filed.where(late), 1)  # replayed after a stop before its commit
    after = publisher.partitions()
    (touched,) = publisher.buckets_of(spark.createDataFrame([(103,)], "inn long"))
    assert {b for b in after if after[b] != before.get(b)} == {str(touched)} and len(before) > 1
    facts = publisher.facts("client_counts", spark.createDataFrame([(103,)], "inn long"))
    assert facts.count() == 2 and re.search(r"PartitionFilters: \[[^]]*_bucket", facts._jdf.queryExecution().toString())
    want = S.trigger_report(t, h, as_of)
    assert Counter(map(tuple, publisher.report().collect())) == Counter(map(tuple, want.collect()))
