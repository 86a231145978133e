"""Main text of web pages, by site style trees.

The pages of a host are laid over each other: elements with the same path of names and
classes become one node, which remembers how its children were laid out and what it said on
each page.  A node that looks and reads alike on page after page tells nothing about any of
them.  Its importance is the entropy of its layouts and of its contents, and branches of low
importance are cut from every page of the host.  Below each node, every block of text is a
leaf of its own, so that a notice is also found beside a story in elements of the same names.

Elements that declare a role, by name or class, need no statistics: menus, footers, adverts,
forms and the like are never part of the text, and where a page marks an article, the text is
what stands in it.  This also covers hosts with too few pages to compare.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize, new_workspace

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|</?(?:[a-zA-Z][^>]*)?\Z""", re.S
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PART = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp".split())
#: Elements that are never part of an article's text.
ASIDE = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
#: Parts of class names, ids and roles that say the same.
ASIDE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer form masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted related "
    "replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset("article main".split())
#: An element that a new one of the same kind ends.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BLOCKS_END_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


@dataclass
class Element:
    name: str
    path: str
    aside: bool
    article: bool


@dataclass
class Page:
    """The blocks of text outside of declared asides: path, text, and whether in an article."""

    blocks: list[tuple[str, str, bool]] = field(default_factory=list)
    layouts: dict[str, list[str]] = field(default_factory=dict)

    @property
    def marked(self) -> bool:
        return any(article for _, _, article in self.blocks)

    def text(self, noise: frozenset[str] = frozenset()) -> str:
        marked = self.marked
        kept = (t for path, t, article in self.blocks if article or not marked)
        if noise:
            kept = (t for path, t, article in self.blocks if (article or not marked) and not _inside(_leaf(path, t), noise))
        return "\n".join(kept)


def _checksum(*texts: str) -> int:
    return zlib.crc32("\n".join(texts).encode("utf-8", "surrogatepass"))


def _leaf(path: str, text: str) -> str:
    """The path of a block of text; no element's name begins with #."""
    return f"{path}/#{_checksum(text)}"


def _inside(path: str, noise: frozenset[str]) -> bool:
    parts = path.split("/")
    return any("/".join(parts[:i]) in noise for i in range(1, len(parts) + 1))


def parse(source: str | None) -> Page:
    """Reads any text as HTML; what is left open or cut off at the end does no harm."""
    page, stack, said, at = Page(), [Element("", "", False, False)], [], 0
    source = source or ""

    def flush() -> None:
        text = " ".join(html.unescape("".join(said)).split())
        said.clear()
        block = next(e for e in reversed(stack) if e.name not in INLINE)
        if text and not stack[-1].aside:
            page.blocks.append((block.path, text, block.article))

    def close(k: int) -> None:
        if any(e.name not in INLINE for e in stack[k:]):
            flush()
        del stack[k:]

    while found := MARKUP.search(source, at):
        said.append(source[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if found[1]:
            k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), 0)
            if k:
                close(k)
            continue
        if name == "br":
            said.append(" ")
        if name in BLOCKS_END_P or name in ENDS:
            ended = ENDS.get(name, set()) | ({"p"} if name in BLOCKS_END_P else set())
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name in ended:
                    close(k)
                elif stack[k].name not in INLINE:
                    break
        if name not in INLINE:
            flush()
        above = stack[-1]
        classes = sorted({x for m in NAMED.finditer(found[3]) for x in PART.findall((m[1] or m[2] or m[3] or "").lower())}) if found[3] else []
        shown = name if not classes else f"{name}.{'.'.join(classes)}"
        page.layouts.setdefault(above.path, []).append(shown)
        if name in VOID:
            continue
        aside = above.aside or name in ASIDE or name == "header" and not above.article
        aside = aside or name not in ("html", "body", "article", "main") and not ASIDE_NAMES.isdisjoint(classes)
        aside = aside or name == "article" and not {"comment", "comments", "ad", "promo"}.isdisjoint(classes)
        path = above.path if name in INLINE else f"{above.path}/{shown}".lstrip("/")
        if aside and not above.aside:
            flush()
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        stack.append(Element(name, path, aside, above.article or name in ARTICLE))
    said.append(source[at:])
    close(1)
    flush()
    return page


def observe(page: Page) -> list[tuple[str, int, int, list[int]]]:
    """For each node of a page that has text: path, and checksums of its layout, of its content
    and of each block in it."""
    content: dict[str, list[str]] = {}
    for path, text, _ in page.blocks:
        content.setdefault(path, []).append(text)
    return [
        (path, _checksum(*dict.fromkeys(page.layouts.get(path, []))), _checksum(*texts), sorted({_checksum(t) for t in texts}))
        for path, texts in content.items()
    ]


def noisy_branches(nodes: pd.DataFrame, least_importance: float, decay: float = 0.9) -> list[str]:
    """Of one host's nodes (``path``, ``pages``, ``layout`` and ``content`` importance), the
    topmost of low importance.  A node's importance is that of its layout, for a share of
    1 - ``decay``, and else the mean over its own content and its children."""
    own = {r.path: r for r in nodes.itertuples()}
    paths = sorted({"/".join(p.split("/")[:i]) for p in own for i in range(1, p.count("/") + 2)}, key=lambda p: -p.count("/"))
    below: dict[str, list[tuple[float, int]]] = {}
    worth: dict[str, float] = {}
    for path in paths:
        parts = below.get(path, [])
        node = own.get(path)
        if node:
            parts = [*parts, (node.content, node.pages)]
        mean = sum(x * n for x, n in parts) / sum(n for _, n in parts)
        worth[path] = (1 - decay) * node.layout + decay * mean if node else mean
        below.setdefault(path.rpartition("/")[0], []).append((worth[path], max(n for _, n in parts)))
    low = {p for p, x in worth.items() if x < least_importance}
    return sorted(p for p in low if p.rpartition("/")[0] not in low)


def host_noise(pages: DataFrame, least_importance: float = 0.2, least_pages: int = 8) -> DataFrame:
    """``host`` and ``noise``, the paths of its low branches and leaves, for hosts that have any.

    A leaf's importance falls from 1, if one page says it, to 0, if all pages with its node do.
    Pages with equal text count once, so copies of an article don't make it look like a menu.
    ``pages`` has ``host`` and ``html``."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, source in zip(batch["host"], batch["html"], strict=True):
                page = parse(source)
                whole = _checksum(page.text())
                rows += [(host, whole, *x) for x in observe(page)]
            yield pd.DataFrame(rows, columns=["host", "page", "path", "layout", "content", "blocks"]).astype({"host": object, "path": object})

    seen = pages.select("host", "html").mapInPandas(look, "host string, page long, path string, layout long, content long, blocks array<long>").distinct()
    whole = F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in ("layout", "content")))
    blocks = F.transform("blocks", lambda x: F.struct(F.lit("block").alias("kind"), x.alias("value")))
    kinds = seen.select("host", "path", F.inline(F.concat(whole, blocks)))
    counts = kinds.groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"))
    counts = materialize(counts, f"{new_workspace(pages.sparkSession, 'pages')}/counts")
    sums = counts.where("kind != 'block'").groupBy("host", "path", "kind").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeated"))
    # 1 if every page differs, 0 if all are alike
    differ = F.when(F.col("pages") > 1, 1 - F.col("repeated") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
    nodes = sums.groupBy("host", "path").agg(F.max("pages").alias("pages"), *(F.max(F.when(F.col("kind") == k, differ)).alias(k) for k in ("layout", "content")))

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        low = noisy_branches(rows, least_importance)
        return pd.DataFrame({"host": pd.Series([rows["host"].iloc[0]] * len(low), dtype=object), "path": pd.Series(low, dtype=object)})

    nodes = nodes.where(F.col("pages") >= least_pages)
    branches = nodes.groupBy("host").applyInPandas(judge, "host string, path string")
    said = counts.where((F.col("kind") == "block") & (F.col("n") >= least_pages)).join(nodes.select("host", "path", "pages"), ["host", "path"])
    leaves = said.where(1 - F.log("n") / F.log("pages") < least_importance).select("host", F.concat("path", F.lit("/#"), F.col("value").cast("string")).alias("path"))
    return branches.unionByName(leaves).groupBy("host").agg(F.collect_list("path").alias("noise"))


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``: the article's blocks, one to a line, without markup.

    Null and empty pages, and pages of nothing but asides, have an empty text.  Pages without
    a URL are compared with each other.  A column ``text`` is replaced."""
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^.*?://([^/?#]*)", 1)), F.lit(""))
    noise = materialize(host_noise(pages.select(host.alias("host"), F.col(html_column).alias("html"))), f"{new_workspace(pages.sparkSession, 'pages')}/noise")
    noise = noise.select(F.col("host").alias("_host"), F.col("noise").alias("_noise"))

    @F.pandas_udf("string")
    def text(sources: pd.Series, low: pd.Series) -> pd.Series:
        none = frozenset()
        return pd.Series([parse(s).text(none if n is None else frozenset(n)) for s, n in zip(sources, low, strict=True)], dtype=object)

    joined = pages.drop("text").withColumn("_host", host).join(noise, "_host", "left")
    return joined.withColumn("text", text(F.col(html_column), "_noise")).drop("_host", "_noise")


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page."""
    found = extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
