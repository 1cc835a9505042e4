"""Main text of web pages, by removing what the pages of a site have in common.

Menus, notices and footers are the same on many pages of a host.  Every element
is hashed with all that it holds, Spark counts on how many different pages of a
host each hash occurs, and elements that recur are cut out.  Furniture of small
hosts recurs too seldom; it is told by its markup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marketforge.llm.html import FURNITURE, LAYOUT, PROSE, REGION, Page, read_page
from marketforge.llm.text import as_columns, map_rows
from marketforge.sources.stored import materialize

#: Up to this many recurring hashes (8 bytes each) are sent to every task; more are joined to the pages.
MAX_SENT = 8_000_000
#: Copies of the recurring hashes in that join, so that no task looks up all pages with the same menu.
SALTS = 16
PAGES_AT_ONCE = 64


@dataclass(frozen=True)
class TemplateRules:
    """An element on at least ``min_pages`` different pages of a host belongs to the site."""

    min_pages: int = 5


def host_of(url: str | None) -> str:
    """Host of an address in lower case, without user and port; empty if there is none."""
    _, found, rest = (url or "").partition("://")
    for end in "/?#":
        rest = rest.partition(end)[0]
    return rest.rpartition("@")[2].partition(":")[0].lower() if found else ""


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def template_keys(page: Page, host: str) -> list[int]:
    """Hash of each element with its host, or 0 where the element can't be a template.

    The article itself, what lies around it, and the sentences in it are never one.
    """
    elements = page.elements
    around = [False] * len(elements)
    for place in range(len(elements) - 1, 0, -1):
        element = elements[place]
        around[place] = around[place] or element.kind == REGION
        around[element.parent] = around[element.parent] or around[place]
    seed = xxh3_64_intdigest(host.encode())
    return [_signed(xxh3_64_intdigest(element.tag.encode() + element.content.to_bytes(8, "little"), seed))
            if host and element.has_text and place and element.tag not in ("html", "body") and not around[place]
            and not (element.in_region and element.tag in PROSE) else 0
            for place, element in enumerate(elements)]


def subject(page: Page) -> int:
    """Hash of a page's title, first heading and first paragraph: copies of one article share it."""
    firsts = {}
    for block, owner in zip(page.blocks, page.owners):
        tag = page.elements[owner].tag
        if tag in ("h1", "p"):
            firsts.setdefault(tag, block)
    return _signed(xxh3_64_intdigest("\n".join((page.title, firsts.get("h1", ""), firsts.get("p", ""))).encode()))


def main_text(page: Page, keys: list[int], recurring: set[int]) -> tuple[str, int]:
    """Text of the article, and how many elements were cut out as templates."""
    cut, inside, templates = [False] * len(keys), [False] * len(keys), 0
    for place, (key, element) in enumerate(zip(keys, page.elements)):
        above = place > 0 and cut[element.parent]
        template = not above and key in recurring
        templates += template
        cut[place] = above or template or element.kind in (FURNITURE, LAYOUT)
        inside[place] = not cut[place] and (element.kind == REGION or place > 0 and inside[element.parent])
    only_inside = any(inside)
    return " ".join(block for block, owner in zip(page.blocks, page.owners)
                    if not cut[owner] and (inside[owner] or not only_inside)), templates


def list_elements(pages: DataFrame) -> DataFrame:
    """``page, subject, key`` of every element that may be a template; equal pages have equal hashes."""
    def batches(source):
        for batch in source:
            for page_hash, url, html in zip(batch["page"], batch["url"], batch["html"]):
                page = read_page(html)
                keys = np.unique(np.array(template_keys(page, host_of(url)), np.int64))
                keys = keys[keys != 0]
                yield np.full(len(keys), page_hash), np.full(len(keys), subject(page)), keys

    return map_rows(pages.select(_page_hash(), "url", "html"), "page long, subject long, key long", batches)


def _page_hash():
    return F.xxhash64("url", "html").alias("page")


def recurring_keys(elements: DataFrame, rules: TemplateRules) -> DataFrame:
    """``key`` of the elements on enough pages with different subjects."""
    return (elements.select("key", "subject").distinct().groupBy("key").count()
            .where(F.col("count") >= rules.min_pages).select("key"))


def with_templates(pages: DataFrame, site: DataFrame) -> DataFrame:
    """``pages`` with the recurring hashes found on each (``recurring``), for sets too large to send."""
    salted = site.select("key", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    found = (list_elements(pages).select("page", "key", F.pmod("page", F.lit(SALTS)).cast("int").alias("salt"))
             .join(salted, ["key", "salt"], "left_semi").groupBy("page").agg(F.collect_set("key").alias("recurring")))
    return pages.withColumn("page", _page_hash()).join(found, "page", "left")


def extract_articles(pages: DataFrame, rules: TemplateRules = TemplateRules(), max_sent: int = MAX_SENT) -> DataFrame:
    """Main text of each row of ``page_id, url, html``: ``page_id, url, text, n_chars, n_templates``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space.  If a page marks its
    article, only text inside it is taken.  A null or empty page, and one without
    article text, gives an empty text.  ``n_templates`` counts the elements that were
    cut out because they recur.  Copies of one article count as one page, so an article
    that a site repeats stays.  Pages without a host are judged by their markup
    alone.  Repeated rows and ids each get a row; other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    site = materialize(recurring_keys(list_elements(pages), rules), "site_templates")
    sent = None
    if site.count() <= max_sent:
        sent = pages.sparkSession.sparkContext.broadcast(np.sort(site.toPandas()["key"].to_numpy(np.int64)))
    else:
        pages = with_templates(pages, site)

    def extract(url: str | None, html: str | None, recurring: list[int] | None) -> tuple[str, int, int]:
        page = read_page(html)
        keys = template_keys(page, host_of(url))
        if sent is not None and len(sent.value):
            spots = np.searchsorted(sent.value, keys).clip(max=len(sent.value) - 1)
            recurring = [key for key, known in zip(keys, sent.value[spots]) if key == known]
        text, templates = main_text(page, keys, set(recurring or ()))
        return text, len(text), templates

    def batches(source):
        for batch in source:
            nothing = [None] * len(batch["url"])
            columns = batch["url"], batch["html"], batch.get("recurring", nothing)
            for lo in range(0, len(nothing), PAGES_AT_ONCE):
                part = slice(lo, lo + PAGES_AT_ONCE)
                rows = [extract(*row) for row in zip(*(column[part] for column in columns))]
                yield [batch["page_id"][part], batch["url"][part], *as_columns(rows, 3)]

    return map_rows(pages, "page_id long, url string, text string, n_chars long, n_templates long", batches)
