"""Main text of web pages, by a style tree merged from all pages of a host.

Each page is cut into blocks of text.  A block's branch is the path of tags and
classes above it.  The pages of one host are merged into one tree that records,
for each branch, how varied its content is from page to page.  Branches whose
entropy is low beside that of the host's most varied branch repeat a template
and are removed.  How a branch is presented counts too: menus, page headers,
footers, sidebars, notices, adverts, forms and comments differ from page to page,
so they go by their tags, roles and class names.  What stands in an article is never
removed as a repetition, and an article inside a wrapper with such a name stays.  A
page that consists of one such part only is kept.

Defined cases: null or empty html gives an empty text; unclosed and crossed
tags are closed where their parent ends; copies of a page count
once; a host with few different pages is cleaned by presentation only.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.llm.text import map_columns, read_table, saved, text_or_empty
from saleyard.operators.joins import checked_broadcast

MIN_PAGES = 8  # a branch on fewer pages of its host is not judged by its content
LOW = 0.3  # of the entropy of the host's most varied branch

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)/?>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")
_LAYOUT = re.compile(r"(?i)(?:has|have|with|without|no|is|show|hide)[-_]")  # "has-sidebar" tells about the page, not of a sidebar

# Tags whose content is never text of the page, and those that hold no content.
_UNSEEN = frozenset("script style noscript template iframe object svg math canvas audio video textarea select head title".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags inside a line; they neither end a block nor make a branch.
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
strike strong sub sup time tt u var wbr img""".split())
# Blocks that hold text rather than other parts of the page; they don't make a branch either.
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead tfoot caption figcaption br hr pre address".split())

# What a part of the page is for, by tag, by role and by words of its class or id.
_ASIDE_TAGS = frozenset("nav footer aside form button dialog menu fieldset".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
_ASIDE_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie
cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login
sidebar side menu nav navbar navigation breadcrumb breadcrumbs pagination pager comment comments disqus replies reply respond
share sharing social related recommended recommendations footer foot masthead toolbar search widget widgets""".split())
_PAGE_TOP = frozenset("header topbar".split())  # inside an article, a header holds its title
# Articles inside these are other articles, or by readers.
_OTHERS = frozenset("""nav footer aside comment comments disqus replies respond related recommended recommendations ad ads advert
adverts advertisement sponsored promo""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())  # their id is a link target, named by what they say


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): (m[2] or "").strip("\"'") for m in _ATTRIBUTE.finditer(text)} if text else {}


def _purpose(tag: str, attributes: dict[str, str], in_article: bool) -> frozenset[str] | None:
    """The words that say what a part beside the main text is for; None for the main text."""
    if tag in ("main", "body", "html") or (tag in _HEADINGS and "hidden" not in attributes):
        return None
    words = {n.lower() for key in ("class", "id") for name in attributes.get(key, "").split() if not _LAYOUT.match(name) for n in _NAME.findall(name)}
    words |= {tag, attributes.get("role", "").lower()}
    named = words & _ASIDE_NAMES - _ASIDE_TAGS if tag in _INLINE else words & (_ASIDE_NAMES | _ASIDE_TAGS | _ASIDE_ROLES)
    unseen = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return frozenset(words) if named or unseen or (not in_article and words & _PAGE_TOP) else None


@dataclass
class _Part:
    """An open element: its branch, whether it is in an article, how many parts beside the main text it is in, and
    whether any of these holds other articles."""

    tag: str
    branch: str = ""
    in_article: bool = False
    aside: int = 0
    others: bool = False


def _closed_by(stack: list[_Part], tag: str, closing: bool) -> int:
    """Where the stack is cut by a tag that closes open elements: its own, or those that can't hold it."""
    for at in range(len(stack) - 1, 0, -1):
        open_tag = stack[at].tag
        if open_tag == tag and (closing or tag in _TEXT_BLOCKS):
            return at
        if open_tag == "p" and not closing and tag not in _INLINE:
            return at
        if open_tag not in _INLINE and open_tag not in _TEXT_BLOCKS and (not closing or tag in _INLINE or tag in _TEXT_BLOCKS):
            break
    return len(stack)


def all_blocks(html: str) -> Iterator[tuple[_Part, str]]:
    """Every block of text with the part of the page that it stands in."""
    stack, parts, at, end = [_Part("")], [], 0, len(html)

    def block() -> Iterator[tuple[_Part, str]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield stack[-1], text

    while at < end:
        found = _TAG.search(html, at)
        parts.append(html[at:found.start() if found else end])
        if not found:
            break
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        closing, text = bool(found[1] or found[4]), found[3] or found[6] or ""
        if tag in _UNSEEN:
            if not closing and not text.endswith("/"):
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else (end if tag in ("script", "style") else at)
            continue
        attributes = {} if closing else _attributes(text)
        above = stack[-1]
        words = None if closing else _purpose(tag, attributes, above.in_article)
        inline = tag in _INLINE
        if inline and words is None and not any(p.tag in _INLINE for p in stack[1:]):
            continue  # most inline tags change nothing
        cut = _closed_by(stack, tag, closing) if closing or not inline else len(stack)
        if not inline or words is not None or (closing and cut < len(stack)):
            yield from block()
        if cut < len(stack):
            del stack[cut:]
            above = stack[-1]
        if closing or tag in _EMPTY:
            continue
        article = tag in ("article", "main")
        part = _Part(tag, above.branch, above.in_article or article, above.aside, above.others)
        if not inline and tag not in _TEXT_BLOCKS:
            part.branch += ">" + tag + "".join("." + n for n in sorted(_NAME.findall(attributes.get("class", "")))[:4])
        if words is not None:
            part.aside, part.others = above.aside + 1, above.others or bool(words & _OTHERS)
        elif article and not above.others:
            part.aside = 0
        if inline or words is not None or tag not in _TEXT_BLOCKS:
            stack.append(part)
    yield from block()


def blocks(html: str) -> list[tuple[str, bool, str]]:
    """(branch, whether it is in an article, text) of every block that isn't beside the main text."""
    found = list(all_blocks(html))
    level = min((part.aside for part, _ in found if not part.others), default=0)  # 0, unless a wrapper has such a name
    return [(part.branch, part.in_article, text) for part, text in found if part.aside == level and not part.others]


def _digest(texts: Iterable[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(texts).encode("utf-8", "replace")) - 2**63


def _branches(host: pa.Array, html: pa.Array) -> Iterator[dict]:
    """The content of each branch that could repeat a template, one row per page and branch.

    ``page`` is a hash of all the page's content, by which copies are known.
    """
    rows, names, contents, copies = [], [], [], []
    for row, page in enumerate(html.to_pylist()):
        found: dict[str, list[str]] = {}
        for branch, in_article, text in blocks(page):
            found.setdefault("" if in_article else branch, []).append(text)
        whole = _digest(f"{branch}\n{text}" for branch, texts in found.items() for text in texts)
        for branch, texts in found.items():
            rows.append(row)
            names.append(branch)
            contents.append(_digest(texts))
            copies.append(whole)
    yield {"host": host.take(pa.array(rows, pa.int64())), "page": copies, "branch": names, "content": contents}


def template_branches(pages: DataFrame) -> DataFrame:
    """(host, branches): those whose content hardly changes between the pages of the host."""
    # Copies of a page are one page: what they share is no template.
    seen = map_columns(pages.select("host", "html"), "host string, page long, branch string, content long", _branches).distinct()
    # Equal contents are counted first, so that a host with very many pages is spread over all tasks.
    counts = seen.groupBy("host", "branch", "content").agg(F.count(F.lit(1)).alias("n"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    varied = saved(counts.groupBy("host", "branch").agg(F.sum("n").alias("pages"), entropy.alias("entropy")), "branches")
    most = varied.groupBy("host").agg(F.max("entropy").alias("most"))
    return (varied.where((F.col("pages") >= MIN_PAGES) & (F.col("branch") != "")).join(most, "host")
            .where(F.col("entropy") < LOW * F.col("most"))
            .groupBy("host").agg(F.collect_set("branch").alias("branches")))


def main_text(html: str, template: set[str]) -> str:
    return " ".join(text for branch, in_article, text in blocks(html) if in_article or branch not in template)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", text_or_empty(F.col("html")).alias("html"), host.alias("host"))

    def extract(page_id: pa.Array, url: pa.Array, html: pa.Array, branches: pa.Array) -> Iterator[dict]:
        yield {"page_id": page_id, "url": url,
               "text": [main_text(h, set(b or ())) for h, b in zip(html.to_pylist(), branches.to_pylist())]}

    known = pages.join(checked_broadcast(saved(template_branches(pages), "templates")), "host", "left")
    return map_columns(known.select(F.col("page_id").cast("long"), "url", "html", "branches"),
                       "page_id long, url string, text string", extract)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
