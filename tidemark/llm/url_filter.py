"""URL verdicts from host and path rules and a list of blocked URLs.

The list may be long.  Its canonical URLs are summed up in a blocked Bloom filter: every URL
sets one bit in each of the eight 64-bit words of one block.  The filter has a fixed largest
size, so it can always be broadcast; beyond its capacity it only lets more URLs through.
What passes the filter is joined to the list itself, which removes the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS = 8
BLOCK_BITS = 64 * WORDS
#: Query parameters that say where a visitor came from, not what the page is.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid)="


@dataclass(frozen=True)
class Rule:
    """``action`` (allow or block) for the URLs of a host and its subdomains whose path starts
    with ``path``.  Written as one string, ``example.org/news/``."""

    action: str
    host: str
    path: str

    @classmethod
    def parse(cls, action: str, text: str) -> Rule:
        host, slash, path = text.partition("/")
        return cls(action, host, slash + path)

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column | str) -> Column:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty
    for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column | str) -> Column:
    """From behind the host to ``?``, ``#`` or the end; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column | str) -> Column:
    """Host without ``www.``, path without a last slash, and the query's parameters in order,
    without tracking.  Scheme and fragment are left out."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(
        F.regexp_replace(host_of(url), r"^www\.", ""),
        F.regexp_replace(path_of(url), r"/$", ""),
        F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""),
    )


def _bits(canonical: Column) -> list[Column]:
    """Which bit of each word stands for a URL."""
    h = F.xxhash64(canonical, F.lit("bits"))
    return [F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]


def _power(bit: Column) -> Column:
    return F.element_at(F.array(*(F.lit(x if x < 1 << 63 else -(1 << 63)) for x in (1 << i for i in range(64)))), bit + 1)


def bloom_filter(canonical: DataFrame, bits_per_url: int = 12, max_bytes: int = 32 << 20) -> tuple[DataFrame, int]:
    """The blocks (``block``, ``w0`` to ``w7``) that have bits, and the number of blocks.
    ``canonical`` has distinct URLs in column ``canonical``."""
    wanted = -(-canonical.count() * bits_per_url // BLOCK_BITS)
    blocks = max(1, min(wanted, max_bytes * 8 // BLOCK_BITS))
    marked = canonical.select(F.pmod(F.xxhash64("canonical"), F.lit(blocks)).alias("block"), *(_power(b).alias(f"w{i}") for i, b in enumerate(_bits(F.col("canonical")))))
    return marked.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS))), blocks


def mark_listed(pages: DataFrame, listed: DataFrame, url_column: str = "url", bits_per_url: int = 12, max_filter_bytes: int = 32 << 20) -> DataFrame:
    """``pages`` with boolean ``listed``: whether the URL's canonical form is that of one in
    column ``url`` of ``listed``.  Null URLs are never listed, on either side."""
    known = listed.where("url IS NOT NULL").select(canonical_url("url").alias("canonical"))
    known = known.withColumn("hash", F.xxhash64("canonical")).distinct().select("canonical")
    blocks, n = bloom_filter(known, bits_per_url, max_filter_bytes)
    rows = pages.drop("listed").withColumn("_canonical", F.when(F.col(url_column).isNotNull(), canonical_url(url_column)))
    blocks = blocks.withColumnsRenamed({"block": "_block"} | {f"w{i}": f"_w{i}" for i in range(WORDS)})
    hit = F.lit(True)
    for i, bit in enumerate(_bits(F.col("_canonical"))):
        hit = hit & (F.col(f"_w{i}").bitwiseAND(_power(bit)) != 0)
    probed = rows.join(F.broadcast(blocks), F.pmod(F.xxhash64("_canonical"), F.lit(n)) == F.col("_block"), "left")
    probed = probed.withColumn("_possible", F.coalesce(F.col("_canonical").isNotNull() & hit, F.lit(False)))
    kept = [c for c in pages.columns if c != "listed"]
    clear = probed.where("NOT _possible").select(*kept, F.lit(False).alias("listed"))
    known = known.withColumn("_known", F.lit(True)).withColumnRenamed("canonical", "_canonical")
    exact = probed.where("_possible").join(known, "_canonical", "left")
    return clear.unionByName(exact.select(*kept, F.coalesce("_known", F.lit(False)).alias("listed")))


def judge_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``listed``, ``rule`` (the longest that fits, else
    null) and ``verdict``: the rule's action, else block for listed URLs and allow for others.
    Of fitting rules of one length, a block comes first."""
    ordered = sorted(rules, key=lambda r: (-len(str(r)), r.action != "block", str(r)))
    marked = mark_listed(pages.drop("host", "path", "rule", "verdict"), listed, url_column)
    marked = marked.withColumns({"host": host_of(url_column), "path": path_of(url_column)})
    fits = [r.fits(F.col("host"), F.col("path")) for r in ordered]
    by_rule = [F.when(fit, F.lit(str(r))) for fit, r in zip(fits, ordered, strict=True)]
    actions = [F.when(fit, F.lit(r.action)) for fit, r in zip(fits, ordered, strict=True)]
    default = F.when(F.col("listed"), "block").otherwise("allow")
    return marked.withColumns({"rule": F.coalesce(*by_rule, F.lit(None).cast("string")), "verdict": F.coalesce(*actions, default)})
