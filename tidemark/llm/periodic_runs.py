"""Periodic runs of words: stretches that repeat themselves at least once.

A run with period p holds two neighbours of the grid 0, p, 2p, ...  For each pair of such
neighbours, the words that agree from there on, forwards and backwards, give the run's ends.
All grids of n words together have about n log n points.

How far two places agree is found with a difference cover: of any two places, both are sampled
after less than ``COVER`` steps.  Those few words are compared one by one; only sampled
suffixes are sorted, and the least common prefix between two of them, from a sparse table,
gives the rest.  Most texts are settled by the first words and need no sorting.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A perfect difference set: every difference modulo 31 occurs between two members.
COVER, SAMPLED = 31, (0, 1, 3, 8, 12, 18)
#: Pairs of places looked at in one go, which bounds the memory that a long text needs.
PAIRS_AT_ONCE = 1 << 20


def _steps_to_samples() -> np.ndarray:
    """For a place and a distance, both modulo ``COVER``: steps until both places are sampled."""
    steps = np.full((COVER, COVER), COVER)
    for a in SAMPLED:
        for b in SAMPLED:
            for place in range(COVER):
                steps[place, (b - a) % COVER] = min(steps[place, (b - a) % COVER], (a - place) % COVER)
    return steps


STEPS = _steps_to_samples()


class CommonPrefixes:
    """Lengths of the longest common prefixes of suffixes of ``words`` (numbers from 1)."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.padded = np.concatenate([words, np.zeros(2 * COVER, words.dtype)])

    @functools.cached_property
    def _index(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The rank of each sampled place and the sparse table over neighbours' prefixes."""
        places = np.flatnonzero(np.isin(np.arange(self.n + 1) % COVER, SAMPLED))
        m = len(places)
        at = np.full(self.n + COVER + 1, m)
        at[places] = np.arange(m)
        windows = self.padded[places[:, None] + np.arange(COVER)]
        text = np.ascontiguousarray(windows.astype(">u4")).view(f"S{4 * COVER}").ravel()
        rank = np.unique(text, return_inverse=True)[1]
        # Places as far apart as the cover is long are sampled alike, so ranks of twice the
        # length come from pairs of ranks.
        ranks, followers = [np.append(rank, -1)], [np.append(at[places + COVER], m)]
        while rank.max() + 1 < m:
            last, after = ranks[-1], followers[-1]
            rank = np.unique(last[:-1] * (m + 1) + last[after[:-1]] + 1, return_inverse=True)[1]
            ranks.append(np.append(rank, -1))
            followers.append(after[after])
        order = np.argsort(rank)
        a, b = order[:-1], order[1:]
        common = np.zeros(m - 1, np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            same = ranks[level][a] == ranks[level][b]
            common += same * (COVER << level)
            a, b = np.where(same, followers[level][a], a), np.where(same, followers[level][b], b)
        common += (windows[a] != windows[b]).argmax(axis=1)
        table = [common]
        while 2 << (len(table) - 1) < m:
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        place_rank = np.full(self.n + 1, -1)
        place_rank[places] = rank
        return place_rank, table

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words agree from ``i`` and ``j`` on, for places ``i`` < ``j`` up to the end."""
        steps = STEPS[i % COVER, (j - i) % COVER]
        found = np.zeros(len(i), np.int64)
        open_ = np.arange(len(i))
        for k in range(COVER):
            a, b = i[open_] + k, j[open_] + k
            open_ = open_[(k < steps[open_]) & (b < self.n) & (self.padded[a] == self.padded[np.minimum(b, self.n)])]
            if not len(open_):
                break
            found[open_] = k + 1
        synced = np.flatnonzero((found == steps) & (j + steps < self.n))
        if len(synced):
            place_rank, table = self._index
            a, b = place_rank[i[synced] + steps[synced]], place_rank[j[synced] + steps[synced]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp((high - low).astype(float))[1] - 1
            rest = np.empty(len(synced), np.int64)
            for k in np.unique(level):
                of = level == k
                rest[of] = np.minimum(table[k][low[of]], table[k][high[of] - (1 << k)])
            found[synced] += rest
        return found


def _grid_pairs(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Neighbouring grid points for each period up to half of ``n``: place and period."""
    low = 1
    while low <= n // 2:
        periods = np.arange(low, min(n // 2, low + PAIRS_AT_ONCE) + 1)
        counts = (n - 1) // periods
        ends = np.cumsum(counts)
        taken = max(1, int(np.searchsorted(ends, PAIRS_AT_ONCE, side="right")))
        periods, counts, ends = periods[:taken], counts[:taken], ends[:taken]
        period = np.repeat(periods, counts)
        yield (np.arange(ends[-1]) - np.repeat(ends - counts, counts)) * period, period
        low += taken


def find_runs(words: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs of ``words`` (numbers from 1), as rows of start, length and smallest period in
    ascending order.  A run is at least ``least`` words and twice its period long, and no word
    beside it continues the period."""
    n = len(words)
    forward, backward = CommonPrefixes(words), CommonPrefixes(words[::-1])
    found = [np.empty((0, 3), np.int64)]
    for place, period in _grid_pairs(n) if n >= least else ():
        alike = words[place] == words[place + period]
        place, period = place[alike], period[alike]
        after = forward.lengths(place, place + period)
        before = backward.lengths(n - place - period, n - place)
        length = before + period + after
        long = length >= np.maximum(least, 2 * period)
        runs = np.column_stack([place - before, length, period])[long]
        found.append(np.unique(runs, axis=0) if len(runs) else runs)
    runs = np.concatenate(found)
    # A multiple of a run's period gives the same stretch again.
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay when every run is cut down to its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:n] == 0


def periodic_runs(text: Column | str, least: int = 12) -> Column:
    """For each text a struct of its ``runs`` (``start``, ``length`` and ``period``, in words from
    0) and ``collapsed``, the text with each run cut down to its first period.

    Words are what ASCII white space parts, compared exactly; in ``collapsed`` one blank parts
    them.  Null and empty texts have no runs and an empty ``collapsed``."""

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        all_runs, collapsed = [], []
        for value in texts:
            words = (value or "").encode().split()
            numbers: dict[bytes, int] = {}
            ids = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.int64, len(words))
            runs = find_runs(ids, least)
            if len(runs):
                words = [words[i] for i in np.flatnonzero(kept_words(len(words), runs))]
            all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
            collapsed.append(b" ".join(words).decode())
        return pd.DataFrame({"runs": all_runs, "collapsed": collapsed})

    return find(text)


def run_summaries(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): the number of runs, the longest one (the
    first of equals; nulls without any) and checksums of all runs and of the collapsed text.
    Repeated rows and null ids stay; other columns are ignored."""
    found = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(order)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["start"]).alias("start"),
        longest["length"].alias("length"),
        (-longest["period"]).alias("period"),
        F.expr("1000 * array_max(runs.length)").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).withColumn("exponent_milli", F.expr("exponent_milli div period"))
