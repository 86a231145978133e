"""Hard negatives: vectors of another label that an anchor finds nearly as close as its own.

Vectors are made of integers, and scores are exact inner products.  They are computed with
fast float32 matrix products in a residue number system: each component is reduced modulo
several small primes, the products of the remainders stay below 2**24, where float32 is exact,
and Chinese remaindering puts the signed score together again.

Anchors and rows are dealt into blocks by hash, and every block of anchors meets every block of
rows in a task of its own.  A task hands on only the few best rows of each anchor.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize, new_workspace

ROWS_PER_BLOCK, ANCHORS_PER_BLOCK = 4096, 16384
#: Anchors whose scores with a block of rows are held at a time.
ANCHORS_AT_ONCE = 256
#: Components multiplied before remainders are taken again.
WIDTH = 1024
LOWEST = np.iinfo(np.int64).min


class Residues:
    """Exact inner products of integer vectors with ``dims`` components, whose absolute values
    are at most ``bound``."""

    def __init__(self, dims: int, bound: int):
        self.width = max(1, min(dims, WIDTH))
        largest = 2 * math.isqrt((2**24 - 1) // self.width) + 1
        self.primes: list[int] = []
        candidate = min(largest, 4095)
        while math.prod(self.primes) <= 2 * bound:
            if all(candidate % d for d in range(2, math.isqrt(candidate) + 1)):
                self.primes.append(candidate)
            candidate -= 1
        if math.prod(self.primes) >= 2**62:
            raise ValueError("scores may not fit into 64 bits")

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The remainders of int64 ``vectors`` for each prime, from -p/2 to p/2."""
        return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in self.primes]

    def products(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Signed scores of all rows of ``left`` with all rows of ``right``."""
        score, scale = np.zeros((len(left[0]), len(right[0])), np.int64), 1
        for p, a, b in zip(self.primes, left, right, strict=True):
            rest = np.zeros(score.shape, np.int64)
            for k in range(0, a.shape[1], self.width):
                rest += (a[:, k : k + self.width] @ b[:, k : k + self.width].T).astype(np.int64)
            # The score so far is right modulo ``scale``; a multiple of it makes it right for p.
            score += (rest - score) % p * pow(scale, -1, p) % p * scale
            scale *= p
        score[score > scale // 2] -= scale
        return score


def _vectors(table: pa.Table, dims: int) -> np.ndarray:
    """The column ``vector`` as a matrix; missing components at the end are zero."""
    column = table.column("vector").combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def best_of_rows(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The places (row, column) of the ``n`` highest allowed scores of each row; of equal scores
    the first column counts as higher."""
    left = np.where(allowed, scores, LOWEST)
    rows, found = np.arange(len(left)), []
    for _ in range(min(n, left.shape[1])):
        best = left.argmax(axis=1)
        real = left[rows, best] > LOWEST
        if not real.any():
            break
        found.append((rows[real], best[real]))
        left[rows, best] = LOWEST
    if not found:
        return np.array([], np.int64), np.array([], np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _cells(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int):
    """Both tables dealt into blocks, repeated for each block of the other."""
    a, r = n_anchors // ANCHORS_PER_BLOCK + 1, n_rows // ROWS_PER_BLOCK + 1

    def deal(table: DataFrame, own: int, other: int, cell) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")
        return table.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(other - 1)), lambda x: cell(block, x)))).groupBy("cell")

    return deal(rows, r, a, lambda own, x: own * a + x).cogroup(deal(anchors, a, r, lambda own, x: x * a + own))


def _tiles(numbers: Residues, dims: int, rows: pa.Table, anchors: pa.Table):
    """The rows' ids and labels in ascending order of ids, and for some anchors at a time their
    place and scores."""
    rows = rows.sort_by("id")
    ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
    right = numbers.split(_vectors(rows, dims))
    for start in range(0, anchors.num_rows, ANCHORS_AT_ONCE):
        some = anchors.slice(start, ANCHORS_AT_ONCE)
        yield ids, labels, some, numbers.products(numbers.split(_vectors(some, dims)), right)


def _table(columns: list[list[np.ndarray]], names: str) -> pa.Table:
    names = [c.split()[0] for c in names.split(", ")]
    if not columns:
        return pa.table({n: pa.array([], pa.int64()) for n in names})
    return pa.table({n: pa.array(np.concatenate(c), pa.int64()) for n, c in zip(names, zip(*columns, strict=True), strict=True)})


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    scale: int = 256,
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """The hard negatives of each anchor and each of its positives.

    ``rows`` has ``id``, ``label`` and ``vector``; ``anchors`` is true for those that ask.  Each
    component becomes its integer part after multiplication with ``scale``.  An anchor's positives
    are the ``n_positives`` best-scored other rows of its label.  Its negatives for a positive are
    the ``n_negatives`` best rows of other labels whose scores lie in ``window``, in hundredths of
    the positive's score; a negative score has an empty window.  Smaller ids win ties.

    Rows with a null id, label, vector or component, or a component that isn't finite, take no
    part.  Of rows that share an id, the one with the greatest label, then vector, counts.  Short
    and empty vectors are as if filled up with zeros.  Other columns are ignored."""
    spark = rows.sparkSession
    work = new_workspace(spark, "hard-negatives")
    component = F.col("vector")
    broken = F.exists(component, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    whole = F.transform(component, lambda x: F.floor(x.cast("double") * scale))
    usable = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector", F.coalesce(anchors, F.lit(False)).alias("asks"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & component.isNotNull()).where(~broken)
    usable = usable.groupBy("id").agg(F.max(F.struct("label", whole.alias("vector"), "asks")).alias("x")).select("id", "x.*")
    usable = materialize(usable, f"{work}/rows")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    facts = usable.agg(
        F.count("*").alias("rows"), F.count_if("asks").alias("anchors"), F.max(F.size("vector")).alias("dims"), F.max(norm).alias("norm")
    ).first()
    dims = facts["dims"] or 0
    numbers = Residues(dims, int((facts["norm"] or 0) * 1.000001) + 1)
    asking = usable.where("asks").drop("asks")
    usable = usable.drop("asks")
    sizes = facts["rows"], facts["anchors"]

    positives = "anchor_id long, positive_id long, positive_score long"

    def find_positives(block: pa.Table, some: pa.Table) -> pa.Table:
        found = []
        for ids, labels, part, scores in _tiles(numbers, dims, block, some):
            own, kind = part.column("id").to_numpy(), part.column("label").to_numpy()
            a, r = best_of_rows(scores, (kind[:, None] == labels) & (own[:, None] != ids), n_positives)
            found.append((own[a], ids[r], scores[a, r]))
        return _table(found, positives)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = _cells(usable, asking, *sizes).applyInArrow(find_positives, positives)
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n_positives)
    asked = best.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    asking = materialize(asking.join(asked, "id").withColumns({"positive_ids": F.col("positives.positive_id"), "bounds": F.col("positives.positive_score")}).drop("positives"), f"{work}/anchors")

    negatives = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    low, high = window

    def find_negatives(block: pa.Table, some: pa.Table) -> pa.Table:
        found = []
        for ids, labels, part, scores in _tiles(numbers, dims, block, some):
            own, kind = part.column("id").to_numpy(), part.column("label").to_numpy()
            other = kind[:, None] != labels
            partners, bounds = part.column("positive_ids").to_pylist(), part.column("bounds").to_pylist()
            for k in range(n_positives):
                has = np.array([i for i, b in enumerate(bounds) if len(b) > k], np.int64)
                if not len(has):
                    break
                bound = np.array([bounds[i][k] for i in has])
                partner = np.array([partners[i][k] for i in has])
                # Whole scores s with low * bound <= 100 * s <= high * bound.
                least, most = -(-low * bound // 100), high * bound // 100
                near = scores[has]
                a, r = best_of_rows(near, other[has] & (near >= least[:, None]) & (near <= most[:, None]), n_negatives)
                found.append((own[has][a], partner[a], bound[a], ids[r], near[a, r]))
        return _table(found, negatives)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = _cells(usable, asking, *sizes).applyInArrow(find_negatives, negatives).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n_negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
