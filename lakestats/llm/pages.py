"""Main text of web pages by equivalence-class template deduction.

Every page is cut into tokens: its markup paths and its text blocks. Tokens
with the same occurrence vector over the pages of a host form an equivalence
class; classes of enough tokens and pages are valid and nest, by their number
of pages, into the template of the host. Text blocks of the template (menus,
notices) are constants, the others are slots. An element marked as the article
is one slot, also where its passages repeat on other pages. The slots of the
article, less those whose markup names a menu, form, advert, comment or the
like, are the main text.

Null or empty pages give an empty text; a null address is a host of its own.
Repeated rows are extracted each; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from lakestats.llm.batches import bound_batches
from lakestats.operators import skew
from lakestats.session import work_dir

#: A template class spans at least so many pages, this share of the host's
#: pages, and so many tokens.
MIN_PAGES = 8
MIN_SHARE = 0.6
MIN_TOKENS = 2

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED = frozenset("script style noscript template head title nav footer aside form button select "
                    "textarea svg iframe object canvas audio video dialog menu".split())
ARTICLE = frozenset(("article", "main"))
#: Parts of class names, ids and roles of elements that are no article text.
BOILERPLATE = frozenset(
    "ad ads adsense advert advertisement advertising sponsor sponsored promo promotion banner menu "
    "nav navbar navigation breadcrumb breadcrumbs sidebar complementary contentinfo cookie cookies "
    "consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup "
    "login share sharing social related recommended comment comments reply replies disqus footer "
    "copyright pagination pager toolbar".split())
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_boilerplate(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in SKIPPED or tag == "header" and not in_article:
        return True
    if tag in ARTICLE or tag in ("html", "body"):
        return False
    for key, value in attrs:
        if key == "hidden":
            return True
        if key in ("class", "id", "role") and value:
            for name in value.split():
                parts = [p.lower() for p in _PARTS.findall(name)]
                if parts and parts[0] not in ("with", "has", "no", "is") and (
                        BOILERPLATE.intersection(parts) or not in_article and "header" in parts):
                    return True
    return False


class _Blocks(HTMLParser):
    """Text blocks in page order, as (markup path, text, in article, boilerplate)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, bool, bool]] = []
        self.open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
        self.data: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.data).split())
        self.data.clear()
        if text:
            self.blocks.append((self.open[-1][1], text, *self.open[-1][2:]))

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in ("br", "wbr"):
                self.data.append(" " if tag == "br" else "")
            elif tag == "hr":
                self.flush()
            return
        _, path, article, dropped = self.open[-1]
        drops = _is_boilerplate(tag, attrs, article)
        if tag not in INLINE or drops:
            self.flush()
            if tag not in INLINE:
                self.close_paragraph()
            _, path, article, dropped = self.open[-1]
        self.open.append((tag, path if tag in INLINE else f"{path}/{tag}",
                          article or tag in ARTICLE, dropped or drops))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path"):
            self.handle_endtag(tag)

    def close_paragraph(self) -> None:
        """A block ends an open paragraph, with what was left open inside it."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == "p":
                del self.open[k:]
                return
            if self.open[k][0] not in INLINE:
                return

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                if tag not in INLINE or self.open[k][3] != self.open[k - 1][3]:
                    self.flush()
                del self.open[k:]
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def handle_data(self, data):
        self.data.append(data)

    def parse_html_declaration(self, i):
        if self.rawdata.startswith("<![", i):  # marked sections are comments in HTML
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)


def blocks_of(html: str | None) -> list[tuple[str, str, bool, bool]]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def _hash(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value) >> 1


def _tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per page its tokens, each with its part of the occurrence vector: a hash
    of the page and of how often the token occurs there."""
    for frame in frames:
        rows = []
        for host, html in zip(frame["host"], frame["html"]):
            page = _hash(html)
            counts = Counter({0: 1})  # token 0 is on every page
            for path, text, _, _ in blocks_of(html):
                counts[_hash(path)] += 1
                counts[_hash(text)] += 1
            rows += [(host, token, _hash(f"{page}:{n}")) for token, n in counts.items()]
        yield pd.DataFrame(rows, columns=["host", "token", "vector"])


def host_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))


def templates(pages: DataFrame) -> DataFrame:
    """Per host the tokens of its template.

    Tokens are counted with partial sums, so one host may hold most pages. Only those
    on ``MIN_SHARE`` of the host's pages form classes: few, however many pages there are.
    """
    seen = (pages.where("html is not null").select(host_of(F.col("url")).alias("host"), "html")
            .mapInPandas(_tokens, "host string, token long, vector long")
            .groupBy("host", "token")
            .agg(F.bit_xor("vector").alias("vector"), F.count(F.lit(1)).alias("pages"))
            .where(F.col("pages") >= MIN_PAGES))
    path = work_dir(pages.sparkSession, "page-tokens")
    seen.write.parquet(path)
    seen = pages.sparkSession.read.parquet(path)
    whole = seen.where(F.col("token") == 0).select("host", F.col("pages").alias("all"))
    classes = (seen.join(whole, "host").where(F.col("pages") >= MIN_SHARE * F.col("all"))
               .groupBy("host", "vector", "pages").agg(F.collect_list("token").alias("tokens"))
               .where(F.size("tokens") >= MIN_TOKENS))
    return classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def main_text(html: str | None, template: set[int]) -> str:
    """The slots of the article; of the whole page if it marks no article."""
    slots = [(text, article) for _, text, article, dropped in blocks_of(html)
             if not dropped and (article or _hash(text) not in template)]
    if any(article for _, article in slots):
        slots = [slot for slot in slots if slot[1]]
    return "\n".join(text for text, _ in slots)


def _extract(html: pd.Series, template: pd.Series) -> pd.Series:
    return pd.Series([main_text(h, set() if t is None else set(t))
                      for h, t in zip(html, template)], dtype=object)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page its main text and the length of it.

    Pages meet the template of their host in a join; those of hosts with many pages
    are dealt over several tasks, each with a copy of the template."""
    bound_batches(pages.sparkSession)
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    hot = skew.hot_keys(rows, "host")
    salted = skew.salt_rows(rows, "host", hot, skew.DEFAULT_SALTS, by=["page_id", "url"])
    copies = skew.replicate_hot(templates(pages), "host", hot, skew.DEFAULT_SALTS)
    found = salted.join(copies, ["host", skew.SALT], "left").select(
        "page_id", "url", F.pandas_udf(_extract, "string")("html", "template").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
