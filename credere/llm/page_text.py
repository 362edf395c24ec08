"""The main text of web pages, found with the style tree of their sites.

The pages of a host are merged into one tree: equal branches (same tags and classes on the way down) become
one node, which knows how often each arrangement and each text occurred in it. A branch that looks and reads
the same on all pages is a template; one that differs from page to page is content. Branches of low importance
are removed from every page. Where HTML itself says what a branch is (``<nav>``, ``<article>``, an advert's
class), that decides, since a host may have only one page.
"""

from __future__ import annotations

import hashlib
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.llm.common import saved
from credere.sources import read_table

THRESHOLD = 0.2  # branches of less importance are templates
DECAY = 0.9  # the more arrangements a branch has, the less its texts add to its importance

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th caption figcaption summary address".split())
SILENT = frozenset("script style template noscript iframe object svg math canvas audio video map head title textarea select button".split())
SIDE = frozenset("nav footer aside form menu dialog".split())
MAIN = frozenset("article main".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu menubar form".split())
# Words of class and id attributes that name what is not main text.
SIDE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
                       "header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo promoted "
                       "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
CLOSES = {tag: frozenset([tag]) for tag in ("li", "tr", "option")} | dict.fromkeys(("dt", "dd"), frozenset(["dt", "dd"])) | dict.fromkeys(("td", "th"), frozenset(["td", "th"]))
HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "tr": {"table"}}


def _words(attributes: dict) -> list[str]:
    """Class and id words without digits, which often only count."""
    named = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    return [w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()) if w]


class _Element:
    __slots__ = ("tag", "mark", "branch", "linked")

    def __init__(self, tag: str, mark: str, branch: str):
        self.tag, self.mark, self.branch = tag, mark, branch


class PageBlocks(HTMLParser):
    """Collects the text blocks of a page: (mark, branch, tag, text, linked).

    ``branch`` names the container by the tags and classes on the way to it. ``mark`` is ``main`` inside a declared main text,
    ``open`` where nothing is declared, and blocks of side branches are left out. A class can only suggest a side
    branch, so a main text declared further inside still counts.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", "open", "")]
        self.blocks, self.parts, self.links, self.linked = [], [], 0, 0
        self.feed(html or "")
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            container = next(e for e in reversed(self.open) if e.tag not in PROSE)
            if self.open[-1].mark in ("main", "open"):
                self.blocks.append((self.open[-1].mark, container.branch, self.open[-1].tag, text, 2 * self.linked > len(text)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self._end_block()
        if tag in VOID:
            return
        closes = CLOSES.get(tag, frozenset())
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in HOLDS.get(tag, ()):
                break
            if self.open[i].tag in closes:
                del self.open[i:]
                break
        if self.open[-1].tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):  # they hold no blocks
            self.open.pop()
        above = self.open[-1]
        attributes = dict(attrs)
        words = [] if tag in ("html", "body") else _words(attributes)
        self.open.append(_Element(tag, self._mark(tag, attributes, words, above), f"{above.branch}/{'.'.join([tag, *words])}"))

    def _mark(self, tag: str, attributes: dict, words: list[str], above: _Element) -> str:
        role = (attributes.get("role") or "").lower()
        suggested = not SIDE_WORDS.isdisjoint(words)
        if above.mark == "side" or tag in SIDE or tag in SILENT or role in SIDE_ROLES or "hidden" in attributes:
            return "side"
        if tag == "header" and above.mark != "main":
            return "side"
        if (tag in MAIN or role in MAIN or attributes.get("itemprop") == "articleBody") and not suggested:
            return "main"
        return "suggested" if suggested and tag != "header" or above.mark == "suggested" else above.mark

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash at the end of a start tag means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._end_block()
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.linked += len(data)


def _branches(html: str | None) -> tuple[list[tuple], dict[str, list[tuple]]]:
    """The blocks that can be main text, and those of them whose branch the site has to judge, by branch.

    If a page declares its main text, nothing outside counts, and what stands directly in it is no template.
    """
    blocks = PageBlocks(html).blocks
    declared = any(b[0] == "main" for b in blocks)
    blocks = [b for b in blocks if (b[0] == "main") == declared]
    judged: dict[str, list[tuple]] = {}
    for block in blocks:
        if not declared or not re.search(r"/(article|main)[^/]*$", block[1]):
            judged.setdefault(block[1], []).append(block)
    return blocks, judged


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _judged_branches(html: str | None) -> list[tuple]:
    """Digests of each judged branch of a page, of the kinds of its blocks in order, and of its texts."""
    return [(_digest(branch), _digest(" ".join(b[2] for b in blocks)), sorted({_digest(b[3]) for b in blocks}))
            for branch, blocks in _branches(html)[1].items()]


def main_text(html: str | None, templates=()) -> str:
    """The text of a page without the given template branches, one block a line.

    Outside a declared main text, a branch that consists of links is a menu.
    """
    blocks, judged = _branches(html)
    left_out = {branch for branch, inside in judged.items() if _digest(branch) in templates or (inside[0][0] == "open" and all(b[4] for b in inside))}
    return "\n".join(b[3] for b in blocks if b[1] not in left_out)


def site_tree(branches: DataFrame) -> DataFrame:
    """(host, page, branch, arrangement, texts), one row for a branch of a page -> (host, branch, importance).

    The importance of a branch seen on m pages joins two entropies in base m: that of its arrangements, and how far
    each text is from being on every page. A branch of a single page is important.
    """
    node = ["host", "branch"]
    looks = (branches.groupBy(*node, "arrangement").agg(F.count(F.lit(1)).alias("k"))
             .groupBy(*node).agg(F.sum("k").alias("m"), F.count(F.lit(1)).alias("looks"), F.sum(F.col("k") * F.log("k")).alias("repeated")))
    reads = (branches.select(*node, F.explode("texts").alias("t")).groupBy(*node, "t").agg(F.count(F.lit(1)).alias("k"))
             .groupBy(*node).agg(F.avg(F.log("k")).alias("spread")))
    arrangement = 1 - F.col("repeated") / (F.col("m") * F.log("m"))
    weight = F.pow(F.lit(DECAY), F.col("looks"))
    importance = (1 - weight) * arrangement + weight * (1 - F.col("spread") / F.log("m"))
    return looks.join(reads, node).select(*node, F.when(F.col("m") > 1, importance).otherwise(1.0).alias("importance"))


def host_of(url: str) -> Column:
    """The host a URL names, in lower case; empty if it names none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``main_text`` added (replacing a column of that name).

    Copies of a page on one host count once in its tree. Null and empty pages give an empty text, pages without a
    host share one tree, and an empty table stays empty.
    """
    key = F.md5(F.concat_ws("\n", host_of("url"), F.coalesce(F.col("html"), F.lit(""))))
    judged = F.udf(_judged_branches, "array<struct<branch: long, arrangement: long, texts: array<long>>>", useArrow=True)
    branches = saved(pages.select(key.alias("page"), host_of("url").alias("host"), F.explode(judged("html")).alias("b"))
                     .select("page", "host", "b.*").dropDuplicates(["page", "branch"]), "page-branches")
    templates = site_tree(branches).filter(F.col("importance") < THRESHOLD)
    left_out = (branches.join(templates, ["host", "branch"]).groupBy("page").agg(F.collect_set("branch").alias("_templates"))
                .withColumnRenamed("page", "_page"))

    @F.pandas_udf("string")
    def text(html: pd.Series, left: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, () if t is None else set(t)) for h, t in zip(html, left)], dtype=object)

    return (pages.drop("main_text").withColumn("_page", key).join(left_out, "_page", "left")
            .withColumn("main_text", text("html", "_templates")).drop("_page", "_templates"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    text = F.col("main_text")
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
