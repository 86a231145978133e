"""Document fingerprints by winnowing.

A text's words are hashed in runs of ``gram`` words.  Of every ``window`` runs in a row, the
one with the least hash is kept, the rightmost of equals, with its position.  Two texts that
share ``gram + window - 1`` words in a row therefore share at least one kept hash; the window
is small so that this also holds for texts of a sentence or two.

Arrays are combined with shifted copies of themselves: a run of four words is two runs of
two, and the least of four hashes is the lesser of two leasts of two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST = (1 << 32) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _shifted(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def _hash_runs(hashes: Column, length: int) -> Column:
    """Hashes of the runs of ``length`` elements that begin at each element."""

    def grown(runs: Column, size: int) -> Column:
        if size == length:
            return runs
        if 2 * size <= length:
            return _with(F.zip_with(runs, _shifted(runs, size), lambda a, b: F.xxhash64(a, b)), lambda x: grown(x, 2 * size))
        return _with(F.zip_with(runs, _shifted(hashes, size), lambda a, b: F.xxhash64(a, b)), lambda x: grown(x, size + 1))

    return grown(hashes, 1)


def _window_minima(values: Column, length: int) -> Column:
    """The least of the ``length`` values that begin at each one."""

    def grown(least: Column, size: int) -> Column:
        if size == length:
            return least
        by = min(size, length - size)
        return _with(F.zip_with(least, _shifted(least, by), lambda a, b: F.least(a, b)), lambda x: grown(x, size + by))

    return grown(values, 1)


def winnow(text: Column | str, gram: int = 5, window: int = 4) -> Column:
    """The fingerprint: kept hashes in text order, each as one positive bigint that holds 31
    bits of hash and then ``LAST`` less the position, so that the least is also the rightmost.

    Words are lower-cased and parted by white space.  A text of fewer than ``gram`` words is
    one run; a null text or one without words has an empty fingerprint."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\S+)"), 1)

    def of_hashes(hashes: Column) -> Column:
        count = F.greatest(F.size(hashes) - (gram - 1), F.least(F.size(hashes), F.lit(1)))
        runs = F.slice(_hash_runs(hashes, gram), 1, count)
        packed = F.transform(runs, lambda h, i: F.shiftleft(h.bitwiseAND(F.lit((1 << 31) - 1)), 32).bitwiseOR(F.lit(LAST) - i))
        return _with(packed, of_runs)

    def of_runs(packed: Column) -> Column:
        count = F.greatest(F.size(packed) - (window - 1), F.least(F.size(packed), F.lit(1)))
        return F.array_distinct(F.slice(_window_minima(packed, window), 1, count))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def hashes(fingerprint: Column | str) -> Column:
    return F.transform(fingerprint, lambda x: F.shiftright(x, 32))


def positions(fingerprint: Column | str) -> Column:
    """The number of the first word (from 0) of each kept run."""
    return F.transform(fingerprint, lambda x: F.lit(LAST) - x.bitwiseAND(F.lit(LAST)))


def as_text(fingerprint: Column | str) -> Column:
    """Kept hashes as eight hex digits each."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(F.shiftright(x, 32)), 8, "0")), "")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Shared hashes over all hashes of two fingerprints, from 0 to 1; 1 for two empty ones."""
    return _with(
        F.struct(hashes(a).alias("a"), hashes(b).alias("b")),
        lambda x: _with(
            F.struct(F.size(F.array_intersect(x["a"], x["b"])).alias("both"), F.size(F.array_union(x["a"], x["b"])).alias("all")),
            lambda n: F.when(n["all"] == 0, 1.0).otherwise(n["both"] / F.greatest(n["all"], F.lit(1))),
        ),
    )
