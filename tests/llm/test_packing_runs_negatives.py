"""Packing, periodic runs and hard negatives against brute force and round trips.  All texts,
votes and vectors are made up here, odd ones included."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives, packing, periodic_runs
from tidemark.llm.packing import Limits, Packer, Piece

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
WORDS = "ka lo mi ru te vo sha pel nir stam".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


# --- packing ---------------------------------------------------------------------------


@pytest.mark.parametrize("cut", [True, False])
def test_sequences_keep_all_limits_and_every_token(cut):
    draw = random.Random(4)
    texts = [Piece(i, 0, n, draw.randrange(n + 1)) for i, n in enumerate(draw.choices(range(1, 90), k=2000) + [5000, 1, 256])]
    limits = Limits(tokens=256, segments=6, loss_tokens=100)
    packer = Packer(limits, cut, waiting=100)
    sequences = [s for t in texts for s in packer.add(t)] + list(packer.finish())
    for s in sequences:
        assert sum(p.length for p in s) <= 256 and len(s) <= 6 and sum(p.loss for p in s) <= 100
    places = defaultdict(list)
    for p in (p for s in sequences for p in s):
        places[p.text].append((p.start, p.length))
    for t in texts:
        end = 0
        for start, length in sorted(places[t.text]):
            assert start == end and length > 0
            end += length
        assert end == t.length
    if not cut:
        assert all(len(places[t.text]) == 1 for t in texts if t.length <= 256 and t.loss <= 100)
        # No packing needs fewer sequences than the fullest of the three limits asks for.
        least = max(sum(t.length for t in texts) / 256, len(texts) / 6, sum(t.loss for t in texts) / 100)
        assert len(sequences) <= 1.1 * math.ceil(least)


def test_heuristic_prefers_what_agrees_with_the_room_left():
    packer = Packer(Limits(tokens=10, segments=2, loss_tokens=10), cut=False)
    sizes = [Piece("long prompt", 0, 6, 6), Piece("answer", 0, 4, 0), Piece("long answer", 0, 6, 0), Piece("prompt", 0, 4, 4)]
    found = [s for p in sizes for s in packer.add(p)] + list(packer.finish())
    assert [{p.text for p in s} for s in found] == [{"long answer", "answer"}, {"long prompt", "prompt"}]


def test_gaps_are_filled_and_the_last_sequence_is_parted():
    packer = Packer(Limits(tokens=64, segments=64, loss_tokens=64))
    lengths = [sum(p.length for p in s) for s in [*packer.add(Piece("a", 0, 40)), *packer.add(Piece("b", 0, 45)), *packer.finish()]]
    assert lengths == [64, 16, 4, 1]


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizers")
def test_packed_texts_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = [prose(i, i % 50) for i in range(60)] + [None, "", " \n", prose(1, 9000), "é漢☃", prose(5, 30), prose(5, 30)]
    docs = spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate(texts)] + [(None, "one", "x", -1)], "doc_id long, text string, ids string, start int")
    rows = packing.pack_texts(docs, path, end_id=2).collect()
    encode = lambda text: Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["length"] == len(r["ids"]) // 4
    for i, text in [*enumerate(texts), (None, "one")]:
        assert [x for _, ids in sorted(found[i]) for x in ids] == encode(text)
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
        padding += 0 if end & (end - 1) == 0 else 4096 - end
    assert padding < 16 * len(sequences)
    assert packing.pack_texts(docs.limit(0), path, end_id=2).count() == 0
    (row,) = packing.pack_texts(docs.where("doc_id = 5"), path, 2, prompt_column="ids").collect()
    assert row["n_loss"] == len(encode(texts[5])) and row["length"] == row["n_loss"] + len(encode("x")) - 1


# --- periodic runs -----------------------------------------------------------------------


def runs_by_comparison(words: list[int], least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i > start and i - start + p >= max(least, 2 * p):
                found.setdefault((start, i - start + p), p)
            i += i == start
    return sorted((s, n, p) for (s, n), p in found.items())


def test_cover_holds_every_difference():
    m = periodic_runs.COVER
    assert {(a - b) % m for a in periodic_runs.SAMPLED for b in periodic_runs.SAMPLED} == set(range(m))


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_comparison_of_all_words(least):
    draw = random.Random(least)
    for _ in range(300):
        n, letters = draw.randrange(250), draw.choice([1, 2, 3, 40])
        words = [draw.randint(1, letters) for _ in range(n)]
        if n > 5 and draw.random() < 0.6:
            start = draw.randrange(n)
            period = draw.randint(1, max(1, (n - start) // 2))
            words[start:] = [words[start + (i - start) % period] for i in range(start, n)]
            words[draw.randrange(n)] = 1
        found = periodic_runs.find_runs(np.array(words, np.int64), least)
        assert sorted(map(tuple, found.tolist())) == runs_by_comparison(words, least)


def test_long_texts_are_looked_at_in_parts(monkeypatch):
    words = np.tile(np.arange(1, 1001), 4)
    words[3500] = 9
    whole = periodic_runs.find_runs(words).tolist()
    monkeypatch.setattr(periodic_runs, "PAIRS_AT_ONCE", 3000)
    assert periodic_runs.find_runs(words).tolist() == whole == [[0, 3500, 1000]]


def test_texts_are_collapsed(spark):
    song = "so we row " * 5 + "home"
    rows = [(1, song), (1, song), (2, None), (3, ""), (4, " a\tb\x0bc d "), (None, "ha " * 40_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    found = docs.select("doc_id", periodic_runs.periodic_runs("text").alias("x")).select("doc_id", "x.collapsed", "x.runs").collect()
    assert [(r["doc_id"], r["collapsed"], [tuple(x) for x in r["runs"]]) for r in found] == [
        (1, "so we row home", [(0, 15, 3)]), (1, "so we row home", [(0, 15, 3)]), (2, "", []), (3, "", []),
        (4, "a b c d", []), (None, "ha", [(0, 40_000, 1)]),
    ]
    summary = {r["doc_id"]: r for r in periodic_runs.run_summaries(docs).collect()}
    assert tuple(summary[1])[1:6] == (1, 0, 15, 3, 5000) and tuple(summary[2])[1:6] == (0, None, None, None, None)
    assert periodic_runs.run_summaries(docs.limit(0)).count() == 0


# --- hard negatives ----------------------------------------------------------------------


@pytest.mark.parametrize(("dims", "largest"), [(1, 1), (64, 300), (700, 2**20), (2500, 1000)])
def test_products_are_exact(dims, largest):
    draw = np.random.default_rng(dims)
    a, b = draw.integers(-largest, largest + 1, (5, dims)), draw.integers(-largest, largest + 1, (9, dims))
    a[0], b[0] = largest, -largest
    numbers = hard_negatives.Residues(dims, largest**2 * dims)
    assert (numbers.products(numbers.split(a), numbers.split(b)) == a @ b.T).all()


def test_scores_beyond_64_bits_are_refused():
    with pytest.raises(ValueError):
        hard_negatives.Residues(64, 2**62)


def negatives_by_comparison(rows, anchors):
    found = set()
    for a, label, x in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y, strict=False)), b, other) for b, other, y in rows if b != a)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(b, -m) for m, b, other in scored if other != label and -50 * minus <= -100 * m <= -95 * minus]
            found |= {(a, positive, rank, b, -minus, score) for rank, (b, score) in enumerate(near[:3], 1)}
    return found


def test_negatives_equal_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 10)
    draw = random.Random(8)
    rows = [(i, draw.randrange(3), [draw.randint(-2, 4) / 4 for _ in range(6)]) for i in range(200)]
    rows += [(200 + i, 0, rows[i][2]) for i in range(20)] + [(300, 7, [1.0] * 6), (301, 1, []), (302, 1, [2.0])]
    odd = [(None, 1, [1.0]), (400, None, [1.0]), (401, 1, None), (402, 1, [None, 1.0]), (403, 1, [math.nan]), (404, 1, [-math.inf])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:5]], "id long, label int, vector array<float>, cell int")
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 7 == 0)
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    got = [tuple(r) for r in found.collect()]
    assert Counter(got) == Counter(negatives_by_comparison(whole, {i for i, _, _ in rows if i % 7 == 0}))
    assert got and hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
