"""Benchmark passages in documents, paraphrases included, by latent semantic retrieval.

Documents are read as overlapping passages, weighted by term frequency and rarity over the
terms of the benchmark.  A randomised singular value decomposition of all passages, from one
distributed product with random directions, gives the latent space.  Benchmark items are
folded in: what the space lacks of them is added to it, so that an item that few documents
hold is found like any other.  Passages near an item there are candidates.  A candidate
counts if most of the item's words are in the document in the same order, and, where the
benchmark has answers, most of its answer's words too.

A benchmark is a set of queries: it is held by every task, in blocks of items, while the
documents stay where they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP = 32  # a passage has two steps, and half of it is also in the next
LEAST_TERMS = 3  # in a passage, unless a short item needs fewer
WORD = re.compile(r"\w+")
LEAKS = "array<struct<item_id: long, cosine: double, overlap: double>>"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with a bit for each word of ``a``."""
    where: dict[str, int] = {}
    for i, w in enumerate(a):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        if match := where.get(w):
            kept = row & match
            row = (row + kept | row - kept) & full
    return len(a) - row.bit_count()


@dataclass(frozen=True)
class Item:
    item_id: int
    words: list[str]
    answer: list[str]

    @classmethod
    def of(cls, item_id: int, text: str, answer: str | None = None) -> Item:
        """An item without an answer is judged by its text alone."""
        return cls(item_id, words_of(text), words_of(answer))


def least_terms(items: list[Item], min_overlap: float) -> int:
    """How many different terms a passage has at least if it holds one of the items."""
    least = LEAST_TERMS
    for item in items:
        held = np.cumsum([n for _, n in Counter(item.words).most_common(LEAST_TERMS)])
        least = min(least, int(np.searchsorted(held, min_overlap * len(item.words))) + 1)
    return least


@dataclass(frozen=True)
class Passages:
    """Of the passages of some texts that have terms enough: text, first step and terms."""

    text: np.ndarray
    step: np.ndarray
    starts: np.ndarray  # of each passage within terms
    terms: np.ndarray
    held: list[np.ndarray]  # by text, all terms in it

    @classmethod
    def of(cls, texts: pd.Series, terms: dict[str, int], least: int = LEAST_TERMS) -> Passages:
        found, places, base, firsts, held = [], [], 0, [], []
        for text in texts:
            words = words_of(text)
            firsts.append(base)
            own = np.fromiter(map(terms.get, words, repeat(-1)), np.int64, len(words))
            at = np.flatnonzero(own >= 0)
            held.append(np.unique(own[at]))
            if len(at) >= least:
                places.append(at // STEP + base + 1)
                found.append(own[at])
            base += len(words) // STEP + 2  # no passage reaches into the next text
        if not found:
            none = np.empty(0, np.int64)
            return cls(none, none, none, none, held)
        step, term = np.concatenate(places), np.concatenate(found)
        keys = np.unique(np.concatenate([step, step - 1]) * len(terms) + np.concatenate([term, term]))
        passage, term = keys // len(terms), keys % len(terms)
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        sizes = np.diff(starts, append=len(passage))
        enough = sizes >= least
        kept = np.repeat(enough, sizes)
        starts, sizes = starts[enough], sizes[enough]
        text = np.searchsorted(firsts, passage[starts], side="right") - 1
        return cls(text, passage[starts] - np.array(firsts)[text] - 1, np.cumsum(sizes) - sizes, term[kept], held)

    def project(self, basis: np.ndarray) -> np.ndarray:
        """The sum of each passage's rows of ``basis``: first terms of all, then second ones."""
        sizes = np.diff(self.starts, append=len(self.terms))
        total, open_ = basis[self.terms[self.starts]], np.arange(len(sizes))
        for k in range(1, int(sizes.max(initial=0))):
            open_ = open_[sizes[open_] > k]
            total[open_] += basis[self.terms[self.starts[open_] + k]]
        return total


def choose_terms(items: list[Item], documents: int, counts: dict[str, int], common: float = 0.02, least: int = 8) -> tuple[list[str], np.ndarray]:
    """The items' words that few documents have, of each item the rarest ``least`` at any
    rate, and their weights."""
    chosen: dict[str, None] = {}
    for item in items:
        rare = sorted(set(item.words), key=lambda w: (counts.get(w, 0), w))
        chosen |= dict.fromkeys(w for i, w in enumerate(rare) if i < least or counts.get(w, 0) <= common * documents)
    weights = np.array([np.log((documents + 2) / (counts.get(w, 0) + 1)) for w in chosen])
    return list(chosen), np.maximum(weights, 0.01)


def term_repeats(items: list[Item], terms: dict[str, int]) -> np.ndarray:
    repeats = np.zeros((len(terms), len(items)), np.uint16)
    for i, item in enumerate(items):
        for word, n in Counter(item.words).items():
            if word in terms:
                repeats[terms[word], i] = min(n, 65535)
    return repeats


def latent_space(product: np.ndarray, directions: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of a matrix A, from A'A times random directions."""
    shift = 1e-8 * max(np.linalg.norm(product), 1e-8)
    product = product + shift * directions
    inner = directions.T @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    good = values > 1e-10 * max(values.max(), 1e-300)
    left, size, _ = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return left[:, :rank][:, size[:rank] ** 2 > 2 * shift]


@dataclass(frozen=True)
class Searcher:
    """Finds the items of one block."""

    items: list[Item]
    terms: dict[str, int]
    basis: np.ndarray  # weighted terms by latent directions
    queries: np.ndarray  # items there, of length 1
    repeats: np.ndarray  # terms by items: how often each item says each term
    min_cosine: float
    min_overlap: float
    least: int  # terms of a passage

    @classmethod
    def fit(cls, texts: DataFrame, items: list[Item], min_cosine: float, min_overlap: float, rank: int = 32) -> Searcher:
        vocabulary = {w for item in items for w in item.words}

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen, n = Counter(), 0
            for batch in batches:
                for text in batch["text"]:
                    seen.update(vocabulary.intersection(words_of(text)))
                n += len(batch)
            yield pd.DataFrame({"term": pd.Series([None, *seen], dtype=object), "n": [n, *seen.values()]})

        counts = {r[0]: r[1] for r in texts.mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n")).collect()}
        names, weights = choose_terms(items, counts.pop(None, 0), counts)
        terms, least = {w: i for i, w in enumerate(names)}, least_terms(items, min_overlap)
        directions = np.random.default_rng(7).standard_normal((len(names), rank + 8))
        weighted = directions * weights[:, None]

        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(weighted)
            for batch in batches:
                passages = Passages.of(batch["text"], terms, least)
                if len(passages.starts):
                    sizes = np.diff(passages.starts, append=len(passages.terms))
                    rows = np.repeat(passages.project(weighted), sizes, axis=0)
                    order = np.argsort(passages.terms, kind="stable")
                    own, first = np.unique(passages.terms[order], return_index=True)
                    total[own] += np.add.reduceat(rows[order], first, axis=0)
            used = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame({"term": used, "row": pd.Series(list(total[used]), dtype=object)})

        sums = texts.mapInPandas(multiply, "term int, row array<double>").groupBy("term")
        product = np.zeros_like(weighted)
        for r in sums.agg(*(F.sum(F.col("row")[i]) for i in range(rank + 8))).collect():  # a row for each term
            product[r[0]] = r[1:]
        space = latent_space(product * weights[:, None], directions, rank)

        queries = np.zeros((len(items), len(names)))
        for i, item in enumerate(items):
            own = [terms[w] for w in set(item.words) if w in terms]
            queries[i, own] = weights[own]
        queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-12)
        missing = queries - queries @ space @ space.T
        left, size, right = np.linalg.svd(missing, full_matrices=False)
        space = np.hstack([space, right[size > 1e-6].T])
        return cls(items, terms, (space * weights[:, None]).astype(np.float32), (queries @ space).astype(np.float32), term_repeats(items, terms), min_cosine, min_overlap, least)

    def find(self, texts: pd.Series) -> list[dict[int, tuple[float, float]]]:
        """By text, the items found: item id, cosine and share of its words."""
        found: list[dict[int, tuple[float, float]]] = [{} for _ in texts]
        passages = Passages.of(texts, self.terms, self.least)
        words: tuple[int, list[str], set[str]] = (-1, [], set())
        sizes = np.array([len(x.words) for x in self.items])
        others = sizes - self.repeats.sum(axis=0, dtype=np.int64)  # words that aren't terms
        judged, possible = -1, np.zeros(len(self.items), bool)
        for at in range(0, len(passages.starts), 8192):
            end = min(at + 8192, len(passages.starts))
            last = passages.starts[end] if end < len(passages.starts) else len(passages.terms)
            part = Passages(passages.text[at:end], passages.step[at:end], passages.starts[at:end] - passages.starts[at], passages.terms[passages.starts[at] : last], passages.held)
            latent = part.project(self.basis)
            cosines = latent @ self.queries.T / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
            for p, q in zip(*np.nonzero(cosines >= self.min_cosine), strict=True):
                text, item = int(part.text[p]), self.items[q]
                if judged != text:  # the text's terms rule most items out without its words
                    held = self.repeats[passages.held[text]].sum(axis=0, dtype=np.int64)
                    judged, possible = text, others + held >= self.min_overlap * sizes
                if not possible[q] or item.item_id in found[text]:
                    continue
                if words[0] != text:
                    own = words_of(texts.iloc[text])
                    words = (text, own, set(own))
                if sum(map(words[2].__contains__, item.words)) < self.min_overlap * len(item.words):
                    continue  # not even the whole text has them
                first, around = int(part.step[p]) * STEP, len(item.words)
                near = words[1][max(0, first - around) : first + 2 * STEP + around]
                if sum(map(set(near).__contains__, item.words)) < self.min_overlap * len(item.words):
                    continue  # no subsequence can be longer than that
                overlap = common_subsequence(item.words, near) / len(item.words)
                if overlap >= self.min_overlap and common_subsequence(item.answer, near) >= self.min_overlap * len(item.answer):
                    found[text][item.item_id] = (float(cosines[p, q]), overlap)
        return found


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    min_cosine: float = 0.25,
    min_overlap: float = 0.75,
    items_per_block: int = 1000,
) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items (``item_id``, ``cosine``, ``overlap``) that
    each text holds, by id; an empty array for clean, empty and null texts.

    ``benchmark`` has ``item_id``, ``text`` and, if it likes, ``answer``.  Items without words
    or without an id are left out; repeated ones count once.  A column ``leaks`` is replaced."""
    asked = benchmark.select("item_id", "text", *(c for c in ["answer"] if c in benchmark.columns))
    items = [Item.of(*row) for row in asked.where("item_id IS NOT NULL AND text IS NOT NULL").distinct().orderBy("item_id", "text").toLocalIterator()]
    items = [x for x in items if x.words]
    texts = docs.select(F.coalesce(text_column, F.lit("")).alias("text"))
    blocks = [items[i : i + items_per_block] for i in range(0, len(items), items_per_block)]
    searchers = [Searcher.fit(texts, block, min_cosine, min_overlap) for block in blocks]

    @F.pandas_udf(LEAKS)
    def leaks(batch: pd.Series) -> pd.Series:
        found: list[dict[int, tuple[float, float]]] = [{} for _ in batch]
        for searcher in searchers:
            for own, more in zip(found, searcher.find(batch), strict=True):
                own.update(more)
        return pd.Series([[{"item_id": k, "cosine": c, "overlap": o} for k, (c, o) in sorted(x.items())] for x in found], dtype=object)

    return docs.drop("leaks").withColumn("leaks", leaks(F.coalesce(text_column, F.lit(""))))


def leaked_benchmark_items(spark, folder: str) -> DataFrame:
    """A row for each document and benchmark item that it holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.select("doc_id", F.inline("leaks"))
