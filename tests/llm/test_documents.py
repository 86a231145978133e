"""Operators on documents, against brute force, round trips and held-out labels.  All texts
are made up here, odd ones included: null, empty, repeated, very long, clashing columns."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import components, decontamination, segmentation, sharding, simhash, token_store, toxicity, winnowing
from tidemark.session import new_workspace

WORDS = [a + b for a in "ka lo mi ru te vo sha pel".split() for b in "n r st la mo ti qua".split()]
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
SCHEMA = "doc_id long, text string, shard int, toxicity int, leaks int, fingerprint string"


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i) for i in range(40)] + [None, "", " \n ", "one", prose(3), prose(3) + " more", prose(99, 30_000), "é漢☃ <|im_end|> ▁x"]
    texts += ["don't A's a.'s <|endoftext|> x<|endoftext|>.", "e\u0301a ÀÉ\u0301 ÿŸ", "İ ΑΣ. ß ẞ Ã¤ ä, _a_ a_b `x` ~~ [x]  \t\tb"]
    rows = [(i, t, 0, 0, 0, "x") for i, t in enumerate(texts)] + [(5, prose(5), 0, 0, 0, "x"), (None, prose(7), 0, 0, 0, "x")]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_components(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 50), (7, 7), (60, 50)], "a long, b long")
    found = dict(tuple(r) for r in components.connected_components(chain).collect())
    assert found == {i: 1 for i in range(1, 31)} | {40: 40, 50: 40, 60: 40}


def test_fingerprint_bits():
    text = "A b\tc  d"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    assert simhash.simhash_of(text) == hashes[0] & hashes[1]
    assert simhash.simhash_of(None) == simhash.simhash_of(" \n") == 0
    assert simhash.simhash_of("x Y") == xxhash.xxh64_intdigest(b"x y", 42)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_equal_all_pairs(spark, distance):
    draw = random.Random(distance)
    values = {draw.getrandbits(64) for _ in range(30)}
    for x in list(values):
        values |= {x ^ sum(1 << b for b in draw.sample(range(64), n)) for n in (1, 2, 3, 4)}
    signed = [x - (1 << 64) if x >> 63 else x for x in values]
    found = simhash.linked_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), distance)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    assert {tuple(r) for r in found.collect()} == want


def test_fingerprints_at_their_anchors_are_not_gathered_in_the_driver(spark):
    plan = simhash.linked_fingerprints(spark.range(100).toDF("fingerprint"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates(docs, none):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    by_id = {r["doc_id"]: r["component_id"] for r in found}
    assert by_id[44] == 3 and by_id[41] == by_id[42] == by_id[40] == 40 and by_id[None] == 7
    assert simhash.near_duplicates(none).count() == 0


def test_winnowing_keeps_shared_runs(spark):
    shared = prose(1, 20)
    rows = spark.createDataFrame([(prose(2, 50) + " " + shared + " " + prose(3, 9), prose(4, 33) + " " + shared)], "a string, b string")
    a, b = rows.select(winnowing.winnow("a"), winnowing.winnow("b")).first()
    assert {x >> 32 for x in a} & {x >> 32 for x in b}


def test_short_edited_texts_share_a_hash(spark):
    rows = spark.createDataFrame([(prose(i, 8) + " " + prose(i + 100, 5), prose(i, 8) + " " + prose(i + 200, 5)) for i in range(50)], "a string, b string")
    assert rows.where(winnowing.likeness(winnowing.winnow("a"), winnowing.winnow("b")) > 0).count() == 50


def test_winnowing_windows(spark):
    text = "x x x x x x x x x x " + prose(8, 60)
    rows = spark.createDataFrame([(text,), ("a b",), ("",), (None,)], "text string").coalesce(1)
    every = rows.select(winnowing.winnow("text", 2, 1)).first()[0]
    kept = [r[0] for r in rows.select(winnowing.winnow("text", 2, 4)).collect()]
    want = dict.fromkeys(min(every[i : i + 4]) for i in range(len(every) - 3))
    assert kept[0] == list(want) and len(kept[1]) == 1 and kept[2] == kept[3] == []
    assert rows.select(winnowing.positions(winnowing.winnow("text", 2, 4))).first()[0][0] == 3  # the rightmost of equals
    same = rows.withColumn("f", winnowing.winnow("text")).select(winnowing.likeness("f", "f")).collect()
    assert [r[0] for r in same] == [1.0] * 4


def test_shards_are_even_and_slots_gapless(docs, none):
    found = sharding.shard_rows(docs, ["doc_id", "text"], 7).collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(found) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(n))
    assert sharding.shard_rows(none, ["doc_id"], 7).count() == 0


def test_a_further_shard_moves_few_rows():
    cells = {c: 10 for c in range(sharding.CELLS)}

    def owners(shards: int) -> dict:
        return {(c, r): s for c, a, b, s, _ in sharding.place(cells, shards, slack=0.2) for r in range(a, b)}

    before, after = owners(20), owners(21)
    assert sum(before[k] != after[k] for k in before) < 0.12 * len(before)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_token_shards_round_trip(spark, docs, none):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    for rows in (docs, none):
        out = new_workspace(spark, "test-tokens")
        records = token_store.write_shards(rows, out, file, 1)
        index = token_store.build_index(records, f"{out}/index")
        found = token_store.read_documents(token_store.look_up(records, index), records, out).orderBy("start").collect()
        want, start = [], 0
        for doc_id, text in sorted(((r["doc_id"], r["text"] or "") for r in rows.collect()), key=lambda x: (x[0] is not None, x[0] or 0, x[1])):
            ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
            want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        assert [tuple(r) for r in found] == want
    strangers = spark.createDataFrame([(10_000 + i, 0) for i in range(500)], "doc_id long, copy int")
    assert token_store.look_up(strangers, token_store.build_index(token_store.write_shards(docs, f"{out}/2", file, 1), f"{out}/2/index")).count() == 0


def test_perfect_hash_is_minimal():
    draw = np.random.default_rng(1)
    h1, h2 = draw.integers(0, 1 << 63, (2, 5000)).astype(np.uint64)
    assert sorted(token_store.slots(token_store.build_levels(h1, h2), h1, h2)) == list(range(5000))


def test_toxicity_finds_held_out_rows(spark, docs, none):
    bad = ["idiot", "scum", "moron", "worthless", "pathetic", "zorgified", "zorglings"]
    draw = random.Random(5)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        rows.append((i, prose(i, 40) + (" " + " ".join(draw.sample(bad, 3)) if toxic else ""), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic").where(~toxicity.held_out())
    scored = toxicity.score_toxicity(table, labels, ~toxicity.held_out()).where(toxicity.held_out()).collect()
    assert scored and all((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored)
    for odd in (docs, none):  # no labels at all
        scores = toxicity.score_toxicity(odd, labels.limit(0), F.lit(True)).select("toxicity").collect()
        assert len(scores) == odd.count() and all(0 <= r[0] <= 1 for r in scores)


def test_label_model_finds_the_accuracy_of_made_up_votes():
    draw = np.random.default_rng(5)
    n, share = 200_000, 0.1
    toxic = draw.random(n) < share
    right, wrong = np.array([0.6, 0.4, 0.3, 0.5, 0.5]), np.array([0.02, 0.01, 0.05, 0.01, 0.01])
    votes = draw.random((n, 5)) < np.where(toxic[:, None], right, wrong)
    votes[:, 4] = votes[:, 3]  # an echo
    model = toxicity.LabelModel.fit(n, votes.T.astype(float) @ votes, share)
    assert np.allclose(model.weights, np.log(right / wrong), atol=0.4)
    assert model.groups[3] == model.groups[4] and len(set(model.groups)) == 4
    both = model.log_odds(np.array([0b11000, 0b01000]))
    assert both[0] == pytest.approx(both[1], abs=0.1)


def test_every_label_counts_and_word_lists_decide_without(spark):
    rows = [(i, prose(i, 30) + (" zorgified" if i % 100 == 0 else ""), int(i % 100 == 0)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic").where("doc_id < 1000")  # ten toxic ones
    scored = toxicity.score_toxicity(table.drop("toxic"), labels, F.lit(True), other_rows=400).join(table.select("doc_id", "toxic"), "doc_id")
    means = dict(tuple(r) for r in scored.where("doc_id >= 1000").groupBy("toxic").avg("toxicity").select("toxic", "avg(toxicity)").collect())
    assert means[1] > means[0] + 0.3
    # insults made up for the test
    insulting = [(i, prose(i, 30) + (" you are an idiot, pathetic scum!!" if i % 10 == 0 else "")) for i in range(500)]
    scored = toxicity.score_toxicity(spark.createDataFrame(insulting, "doc_id long, text string"), labels.limit(0), F.lit(True)).collect()
    assert min(r["toxicity"] for r in scored if r["doc_id"] % 10 == 0) > max(r["toxicity"] for r in scored if r["doc_id"] % 10)


def test_common_subsequence():
    assert decontamination.common_subsequence("a b c d e".split(), "x a c y e b".split()) == 3
    assert decontamination.common_subsequence([], ["a"]) == 0


def test_leaks(spark, docs, none):
    items = [(1, prose(1000, 30)), (2, prose(1001, 50)), (2, prose(1001, 50)), (3, None), (None, "x"), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = prose(1001, 50).split()
    changed[10:13] = ["other", "words"]
    planted = spark.createDataFrame([(900, prose(3, 300) + " " + prose(1000, 30) + " " + prose(4)), (901, " ".join(changed)), (902, prose(77))], "doc_id long, text string")
    both = docs.select("doc_id", "text", "leaks").unionByName(planted, allowMissingColumns=True)
    found = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in decontamination.mark_leaks(both, benchmark).collect()}
    assert {k: v for k, v in found.items() if v} == {900: [1], 901: [2]}
    assert decontamination.mark_leaks(none, benchmark).count() == 0
    assert decontamination.mark_leaks(planted, benchmark.limit(0)).where(F.size("leaks") > 0).count() == 0


def test_short_items_are_found(spark):
    docs = spark.createDataFrame([(0, "a zanzibar quokka sleeps"), (1, "a quokka sleeps in zanzibar"), (2, "zanzibar"), (3, prose(3))], "doc_id long, text string")
    for others in ([], [(9, prose(8, 30))]):
        benchmark = spark.createDataFrame([(1, "Zanzibar quokka"), *others], "item_id long, text string")
        found = decontamination.mark_leaks(docs, benchmark).select("doc_id", F.inline("leaks"))
        assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(0, 1)]


def test_a_changed_last_sentence_does_not_hide_a_leak(spark):
    item = prose(1002, 40) + ". Zik zak."
    docs = spark.createDataFrame([(1, f"{prose(5)} {prose(1002, 40)}. Zik other. {prose(6)}"), (2, f"{prose(5)} {prose(1002, 40)}"), (3, prose(7))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")

    def found(items):
        return {r["doc_id"] for r in decontamination.mark_leaks(docs, items).where(F.size("leaks") > 0).collect()}

    assert found(benchmark) == found(benchmark.withColumn("answer", F.lit(None).cast("string"))) == {1, 2}
    assert found(benchmark.withColumn("answer", F.lit("zik zak"))) == set()


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_segmentations_are_distinct_and_lossless(docs, none):
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rows = segmentation.sample_segmentations(docs, file, samples=3).collect()
    assert all(r["lossless"] for r in rows) and {r["sample"] for r in rows} == {0, 1, 2}
    own = [tuple(r["ids"]) for r in rows if r["doc_id"] == 8]
    assert len(set(own)) == 3
    again = segmentation.sample_segmentations(docs.repartition(3), file, samples=3).where("doc_id = 8").orderBy("sample").collect()
    assert [tuple(r["ids"]) for r in again] == own
    assert segmentation.sample_segmentations(none, file).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_samples_follow_the_chances():
    lattices = segmentation.Lattices(segmentation.Pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model")))
    seeds = np.arange(4000).astype(np.uint64) * np.uint64(7919)
    found = segmentation.sample(lattices, ["the ab"] * 4000, seeds, 1)
    seen = Counter((tuple(own[0][0].tolist()), round(own[0][1], 6)) for own in found)
    for (_, log), n in seen.most_common(2):
        assert abs(n / 4000 - np.exp(log)) < 0.03
