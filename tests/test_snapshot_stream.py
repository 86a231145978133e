"""A history kept by a stream of loads: the same versions as the one-pass history, also when
a batch stops before its commit, and no closed version written twice."""

from __future__ import annotations

import pytest
from test_history import EXPECTED, SCENARIO, SPEC, loads_df, versions

from tidemark.sources import fs
from tidemark.streaming.snapshots import HistoryWriter


def test_batch_stopped_before_its_commit_is_applied_again(spark, scratch, monkeypatch):
    writer = HistoryWriter(spark, SPEC, f"{scratch}/history")
    writer(loads_df(spark, SCENARIO[:2]), 0)
    before = versions(writer.history())

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(fs, "write_text_atomic", stop)
        with pytest.raises(OSError, match="stopped"):
            writer(loads_df(spark, SCENARIO[2:]), 1)
    assert versions(writer.history()) == before

    again = HistoryWriter(spark, SPEC, f"{scratch}/history")
    again(loads_df(spark, SCENARIO[2:]), 1)
    again(loads_df(spark, SCENARIO[2:]), 1)  # committed already
    assert versions(again.history()) == EXPECTED


def test_closed_versions_are_written_once(spark, scratch):
    writer = HistoryWriter(spark, SPEC, f"{scratch}/history")
    for i, load in enumerate(SCENARIO):
        writer(loads_df(spark, [load]), i)
    written = spark.read.parquet(f"{scratch}/history").where("NOT _open")
    assert versions(written) == EXPECTED - versions(writer.history().where("effective_to = timestamp_ntz'2999-12-31'"))
