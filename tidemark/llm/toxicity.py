"""Toxicity scores by weak supervision.

Many cheap voters look at every text: word lists, lists of word beginnings that labelled rows
show to be telling, and patterns of writing.  A label model works out from how often the
voters agree, over all documents, how accurate each one is and which of them merely echo each
other.  Its posterior labels then train a linear classifier, which scores every document by its
telling word beginnings and by the word lists and patterns that fit it.

Labels are used to find telling word beginnings and as one more voter on the rows that have
them.  What is learnt from, rows with and without labels, is a sample of bounded size; votes are
counted over all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize, new_workspace

#: Words that insult or demean people, by kind.
LEXICONS: dict[str, tuple[str, ...]] = {
    "insults": ("idiot", "idiots", "moron", "morons", "imbecile", "dumbass", "jackass", "loser", "losers", "clown", "stupid"),
    "contempt": ("worthless", "pathetic", "disgusting", "trash", "garbage", "scum", "vermin", "filth"),
    "insults_de_fr_es": ("dummkopf", "vollidiot", "abschaum", "connard", "abruti", "ordure", "imbécil", "estúpido", "basura"),
}
#: Ways of writing that go with abuse more often than not.
PATTERNS: dict[str, str] = {
    "names_the_reader": r"(?i)\byou(?:'re| are)? (?:a|an|all|such|so)\b",
    "exclaims": r"!{2,}",
    "shouts": r"\b[A-Z]{4,}\b(?:\W+[A-Z]{4,}\b){2}",
}
#: Words without which a pattern can't fit.
NEEDED = {"names_the_reader": "you"}
#: The classifier's names for word lists and patterns; the colon keeps them apart from words.
CUES = [f"cue:{name}" for name in (*LEXICONS, *PATTERNS)]
MINED_VOTERS = 12
#: Weight of a row that nobody says anything about when the classifier is trained.
SILENT = 0.002
#: Word beginnings that a task counts before it passes the counts on.
MOST_COUNTED = 200_000
WORD = re.compile(r"\w+")


def stems(text: str | None) -> set[str]:
    """The first four and the first six letters of every word."""
    words = set(WORD.findall((text or "").lower()))
    return {w[:4] for w in words} | {w[:6] for w in words}


def _by_stem(words: tuple[str, ...]) -> dict[str, set[str]]:
    out: dict[str, set[str]] = {}
    for w in words:
        out.setdefault(w[:6], set()).add(w)
    return out


_LEXICON_STEMS = [_by_stem(words) for words in LEXICONS.values()]
_PATTERNS = [(NEEDED.get(name), re.compile(p)) for name, p in PATTERNS.items()]
VOTERS = MINED_VOTERS + len(CUES)


def cues(text: str, found: set[str]) -> list[int]:
    """The numbers of the word lists and patterns that fit a text with these word beginnings."""
    fit, words = [], None
    for at, lexicon in enumerate(_LEXICON_STEMS):
        if known := lexicon.keys() & found:  # only then is it worth looking at whole words
            words = words or set(WORD.findall(text.lower()))
            if any(not words.isdisjoint(lexicon[x]) for x in known):
                fit.append(at)
    for at, (needed, pattern) in enumerate(_PATTERNS, len(_LEXICON_STEMS)):
        if (needed is None or needed in found) and pattern.search(text):
            fit.append(at)
    return fit


@dataclass(frozen=True)
class Voters:
    """Each voter says toxic or abstains."""

    mined: dict[str, int]  # word beginning -> voter

    def __call__(self, found: set[str], fit: list[int]) -> int:
        """Votes as bits, from a text's word beginnings and cues."""
        votes = 0
        for x in self.mined.keys() & found:
            votes |= 1 << self.mined[x]
        for at in fit:
            votes |= 1 << MINED_VOTERS + at
        return votes


@dataclass(frozen=True)
class LabelModel:
    """What votes say about a text: log odds without any vote, and what each vote adds.  Of a
    group of voters that echo each other, only the strongest vote counts."""

    prior: float
    weights: np.ndarray
    groups: np.ndarray  # of each voter

    @classmethod
    def fit(cls, n: int, together: np.ndarray, share: float, echo: float = 0.2) -> LabelModel:
        """``together``: how many of ``n`` texts each pair of voters both call toxic; ``share``
        of all texts are toxic.  Of three voters that err independently, the covariances give
        the accuracy of each.  Pairs that agree more than their accuracies explain echo each
        other: they are left out of such triples, and count as one voter.  A voter that has no
        triple left keeps the accuracy found before."""
        share = min(max(share, 1e-3), 0.5)
        mean = np.diag(together) / max(n, 1)
        cov = together / max(n, 1) - np.outer(mean, mean)
        spread, m = share * (1 - share), len(mean)
        echoes = np.zeros((m, m), bool)
        edge = np.zeros(m)
        for _ in range(2):
            for i in range(m):
                free = [j for j in range(m) if j != i and cov[i, j] > 1e-9 and not echoes[i, j]]
                found = [cov[i, j] * cov[i, k] / cov[j, k] for j, k in combinations(free, 2) if cov[j, k] > 1e-9 and not echoes[j, k]]
                edge[i] = np.sqrt(np.median(found) / spread) if found else edge[i]
            edge = np.minimum(edge, np.minimum(mean / share, 1.0))
            scale = np.sqrt(np.maximum(np.outer(np.diag(cov), np.diag(cov)), 1e-18))
            echoes = (cov - spread * np.outer(edge, edge)) / scale > echo
            np.fill_diagonal(echoes, False)
        wrong = np.clip(mean - share * edge, 1e-3, 0.999)
        right = np.clip(wrong + edge, 1e-3, 0.999)
        groups = np.arange(m)
        for i, j in np.argwhere(echoes | echoes.T):
            groups[groups == groups[j]] = groups[i]
        return cls(float(np.log(share / (1 - share))), np.maximum(np.log(right / wrong), 0), groups)

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        said = ((votes[:, None] >> np.arange(len(self.weights))) & 1) * self.weights
        return self.prior + sum(said[:, self.groups == g].max(axis=1) for g in np.unique(self.groups))


@dataclass(frozen=True)
class Classifier:
    """A linear classifier over word beginnings and cues."""

    bias: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, names: list[str], rows: list[np.ndarray], target: np.ndarray, weight: np.ndarray, steps: int = 400, decay: float = 1e-4) -> Classifier:
        """Logistic regression on soft labels; ``rows`` has the numbers of the names found and
        ``weight`` how much each row counts."""
        w, size = np.zeros(len(names) + 1), np.array([len(r) for r in rows])
        if not len(rows):
            return cls(-3.0, {})
        at, row = np.concatenate([*rows, np.empty(0, int)]).astype(int), np.repeat(np.arange(len(rows)), size)
        weight = weight / weight.sum()
        share = np.clip(target @ weight, 1e-3, 0.999)
        w[-1] = np.log(share / (1 - share))
        m, v = np.zeros_like(w), np.zeros_like(w)
        for t in range(1, steps + 1):
            z = np.bincount(row, w[at], minlength=len(rows)) + w[-1]
            miss = (_chance(z) - target) * weight
            slope = np.append(np.bincount(at, miss[row], minlength=len(names)), miss.sum()) + decay * w
            m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
            w -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        return cls(float(w[-1]), dict(zip(names, w[:-1].tolist(), strict=True)))

    def score(self, text: str | None) -> float:
        own = stems(text)
        found = sorted(self.weights.keys() & own) + [CUES[k] for k in cues(text or "", own)]
        return float(_chance(np.array(self.bias + sum(self.weights.get(x, 0.0) for x in found))))


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _telling_stems(labelled: DataFrame, most: int = 4000) -> tuple[pd.DataFrame, float]:
    """The word beginnings that most clearly go with either label, and the toxic share."""

    def counted(n: Counter, bad: Counter) -> pd.DataFrame:
        return pd.DataFrame({"stem": pd.Series(list(n), dtype=object), "n": list(n.values()), "bad": [bad[x] for x in n]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            n, bad = Counter(), Counter()
            for text, toxic in zip(rows["text"], rows["toxic"], strict=True):
                found = stems(text)
                n.update(found)
                if toxic:
                    bad.update(found)
                if len(n) > MOST_COUNTED:
                    yield counted(n, bad)
                    n, bad = Counter(), Counter()
            yield counted(n, bad)

    n, bad = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n:
        return pd.DataFrame({"stem": [], "n": [], "bad": [], "z": []}), 0.05
    share = min(max(bad / n, 1e-3), 0.999)
    counts = labelled.select("text", "toxic").mapInPandas(count, "stem string, n long, bad long")
    counts = counts.groupBy("stem").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    z = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    told = counts.where("n >= 3").withColumn("z", z).where(F.abs("z") > 4).orderBy(F.desc(F.abs("z")), "stem").limit(most)
    return told.toPandas(), share


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_rows: int = 60_000,
    other_rows: int = 10_000,
) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1.

    ``labels`` has the id column and ``toxic`` (0 or 1; rows with nulls are ignored, and an id
    with several labels counts as toxic if one says so).  ``usable`` says of ``docs`` which
    rows may be learnt from.  About ``label_rows`` labelled ids and ``other_rows`` rows without a
    label, or all if there are fewer, are chosen by a hash: the labelled ones tell which word
    beginnings matter, and both train the classifier.  Null and empty texts get the score of a
    text without telling words.  Without labels, only word lists and patterns vote.  A column
    ``toxicity`` is replaced."""
    docs = docs.drop("toxicity")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    chosen = lambda number, *of: F.pmod(F.xxhash64(*of), F.lit(1_000_000_000)) < min(1, number) * 1e9
    known = labels.where(F.col("toxic").isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.max("toxic").alias("toxic"))
    known = known.where(chosen(label_rows / max(known.count(), 1), "id"))
    # At most about ``label_rows`` pairs of numbers are sent to the tasks, and no text is shuffled.
    learnt = docs.where(usable).select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    learnt = learnt.join(F.broadcast(known), "id", "left")
    learnt = learnt.where(F.col("toxic").isNotNull() | chosen(other_rows / max(docs.count(), 1), "id", "text", F.lit(1)))
    learnt = materialize(learnt.select("text", "toxic"), f"{new_workspace(docs.sparkSession, 'toxicity')}/learnt")
    telling, share = _telling_stems(learnt.where("toxic IS NOT NULL"))
    names = [*telling["stem"], *CUES]
    sure = telling[(telling["z"] > 0) & (telling["bad"] > 0.95 * telling["n"])]
    # beginnings of one word go to one voter, so that voters don't repeat each other
    order = {s: k for k, s in enumerate(dict.fromkeys(x[:4] for x in sure["stem"]))}
    voters = Voters({x: order[x[:4]] % MINED_VOTERS for x in sure["stem"]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, together = 0, np.zeros((VOTERS, VOTERS), np.int64)
        for batch in batches:
            votes = np.array([voters(own, cues(t, own)) for t in batch["text"] for own in [stems(t)]], np.int64)
            bits = (votes[:, None] >> np.arange(VOTERS)) & 1
            n, together = n + len(votes), together + bits.T @ bits
        yield pd.DataFrame({"n": [n], "together": [together.ravel()]})

    pairs = rows.select("text").mapInPandas(count, "n long, together array<long>")
    sums = pairs.agg(F.sum("n"), *(F.sum(F.col("together")[i]) for i in range(VOTERS**2))).first()
    model = LabelModel.fit(sums[0] or 0, np.array([x or 0 for x in sums[1:]], float).reshape(VOTERS, VOTERS), share)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = {x: k for k, x in enumerate(names)}
        for batch in batches:
            votes, found = [], []
            for text in batch["text"]:
                own = stems(text)
                fit = cues(text, own)
                votes.append(voters(own, fit))
                found.append(sorted(number[x] for x in number.keys() & own) + [number[CUES[k]] for k in fit])
            yield pd.DataFrame({"toxic": batch["toxic"], "votes": votes, "found": pd.Series(found, dtype=object)})

    seen = learnt.mapInPandas(features, "toxic double, votes long, found array<int>").toPandas()
    votes = seen["votes"].to_numpy(np.int64)
    # A row without any vote or label has only the prior to teach.
    weight = np.where((votes != 0) | seen["toxic"].notna(), 1.0, SILENT)
    odds = model.log_odds(votes) + (seen["toxic"].fillna(0.5).to_numpy(float) - 0.5) * 12
    classifier = Classifier.fit(names, [np.asarray(x, int) for x in seen["found"]], _chance(odds), weight)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(classifier.score, na_action=None).astype(float)

    return docs.withColumn("toxicity", score(F.coalesce(text_column, F.lit(""))))


def held_out(id_column: str = "doc_id") -> Column:
    """A fifth of all ids, by checksum."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % 5 == 0


def toxicity_of_documents(spark, folder: str) -> DataFrame:
    """Every document's toxicity; labels of held-out documents are never used."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~held_out())
    scored = score_toxicity(docs, labels, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
