"""Near-duplicate texts by SimHash fingerprints and anchor-point covering.

A fingerprint has 64 bits.  Two fingerprints at most three bits apart differ in at most one
bit in one of their halves, so each half is searched for a distance of one.  The anchors of
a half are the words of the perfect Hamming code of length 31: its covering radius is one,
so every half lies within one bit of exactly one anchor, its home.  A half within one bit of
another therefore lies within two bits of the other's home.  Each fingerprint is sent to its
two homes and, as a partner, to all anchors within two bits (16 at most in each half);
partners meet at an anchor and their whole fingerprints are compared there.

Copies of a text share one fingerprint and are folded into one row before the search.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import materialize, new_workspace

CODE_LENGTH = 31
#: Bits within a half that the code leaves out; they still count in the comparison.
HALF_MASK = (1 << CODE_LENGTH) - 1


def simhash_of(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The unsigned fingerprint of one text: a bit is set if it is set in over half of the
    XXH64 hashes of its word shingles.  A text without words (or null) has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):  # a long text is counted in pieces
        part = hashes[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """``simhash_of`` as a column (bigint holding the 64 bits)."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = (simhash_of(t, shingle_words, seed) for t in texts)
        return pd.Series(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return fingerprint(text)


def _flips(distance: int) -> list[list[int]]:
    """By syndrome: the bit flips that lead from a half to the anchors within ``distance``."""
    table = []
    for syndrome in range(CODE_LENGTH + 1):
        flips = [0] if syndrome == 0 else [1 << (syndrome - 1)]
        if syndrome and distance >= 2:
            pairs = ((i, i ^ syndrome) for i in range(1, CODE_LENGTH + 1))
            flips += [1 << (i - 1) | 1 << (j - 1) for i, j in pairs if i < j]
        table.append(flips)
    return table


def _anchors(half: Column, distance: int) -> Column:
    """Anchors within ``distance`` (1 or 2) of a half; within 1 there is exactly one."""
    checks = [sum(1 << (i - 1) for i in range(1, CODE_LENGTH + 1) if i >> b & 1) for b in range(5)]
    syndrome = sum(((F.bit_count(half.bitwiseAND(F.lit(m))) % 2) * (1 << b) for b, m in enumerate(checks)), F.lit(0))
    table = F.array(*(F.array(*(F.lit(x).cast("long") for x in row)) for row in _flips(distance)))
    return F.transform(F.element_at(table, syndrome.cast("int") + 1), lambda m: half.bitwiseXOR(m))


def _at_anchors(fingerprints: DataFrame, distance: int, name: str) -> DataFrame:
    """A row for each fingerprint, half and anchor within ``distance`` of that half."""
    x = F.col("fingerprint")
    halves = F.array(*(
        F.struct(F.lit(k).alias("half"), _anchors(F.shiftrightunsigned(x, 32 * k).bitwiseAND(F.lit(HALF_MASK)), distance).alias("anchors"))
        for k in (0, 1)
    ))
    rows = fingerprints.select(x.alias(name), F.explode(halves).alias("h"))
    return rows.select(name, "h.half", F.explode("h.anchors").alias("anchor"))


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints at most ``max_distance`` (0 to 3) bits
    apart.  ``fingerprints`` has one row for each distinct value, in column ``fingerprint``."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    home = _at_anchors(fingerprints, 1, "a")
    # Up to 32 rows for each fingerprint, which Spark's size estimate doesn't count: it would take a
    # large table for a small one and gather it in the driver to broadcast it.
    near = _at_anchors(fingerprints, 2, "b").hint("merge")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return home.join(near, ["half", "anchor"]).where((F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``fingerprint`` (bigint) and ``component_id``,
    the smallest id reachable over links of at most ``max_distance`` bits.

    Null and empty texts have fingerprint 0 and link like any other.  Rows with a null id take
    part; the component of a group without any id is null.  Other columns are ignored."""
    work = new_workspace(docs.sparkSession, "simhash")
    marked = docs.select(F.col(id_column).alias("id"), simhash(text_column, shingle_words).alias("fingerprint"))
    marked = materialize(marked, f"{work}/marked")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), f"{work}/distinct")
    groups = connected_components(linked_fingerprints(distinct, max_distance))
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    labelled = materialize(labelled.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), f"{work}/labelled")
    first = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(labelled.join(first, "component").select("fingerprint", "component_id"), f"{work}/named")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Every document with its fingerprint as hex digits and the smallest id of its group."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
