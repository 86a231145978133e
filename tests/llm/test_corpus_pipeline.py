"""Stages of the corpus pipeline, on texts made up here."""

from __future__ import annotations

import corpus_pipeline
from tidemark.llm import simhash
from tidemark.session import materialize


def test_near_duplicates_go_however_the_documents_are_split(spark, scratch, monkeypatch):
    texts = [f"{word} stands alone in text {i} about {word}s and nothing else" for i, word in enumerate("ant bee cat dog eel fox gnu hen".split())]
    rows = [(i, text) for i, text in enumerate(texts + texts[:4])]
    docs = materialize(spark.createDataFrame(rows, "doc_id long, text string").repartition(6, "doc_id"), f"{scratch}/documents")
    find, setting = simhash.near_duplicates, "spark.sql.files.minPartitionNum"

    def find_then_split_otherwise(*args, **kwargs):
        groups = materialize(find(*args, **kwargs), f"{scratch}/groups")
        spark.conf.set(setting, 64)
        return groups

    monkeypatch.setattr(simhash, "near_duplicates", find_then_split_otherwise)
    spark.conf.set(setting, 1)
    try:
        kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    finally:
        spark.conf.unset(setting)
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_stages_keep_clean_documents_and_all_columns(spark, scratch):
    told = lambda i: f"words {i} about river {i * 7} and stone {i * 13} under cloud {i * 31}"
    plain, bad = [told(i) for i in range(40)], [f"grubsnout {told(i)} grubsnout" for i in range(40, 60)]
    item = "which lantern did the quiet miller carry over seven frozen bridges"
    texts = [*plain, *bad, f"well {item} indeed", plain[3], None, "", "zanzibar quokka"]
    rows = [(i, text, i, -i, str(i)) for i, text in enumerate(texts)]
    docs = materialize(spark.createDataFrame(rows, "doc_id long, text string, toxicity int, _row int, leaks string"), f"{scratch}/documents")
    spark.createDataFrame([(i, int(i >= 40)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "zanzibar quokka")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = materialize(stage(spark, left, scratch), f"{scratch}/{name}")
        assert left.schema == docs.schema
        if name == "toxicity":
            assert sorted(r["doc_id"] for r in left.collect()) == [*range(40), *range(60, 65)]
    found = sorted(tuple(r) for r in left.collect())
    assert set(found) <= set(rows)
    assert [r[0] for r in found] == [*range(40), 62]
    assert all(corpus_pipeline.STAGES[k][1](spark, docs.limit(0), scratch).count() == 0 for k in range(3))
