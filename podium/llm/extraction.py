"""Main text of web pages, by the distribution of text over lines.

Markup is stripped to lines, one for each block of the page. Text in elements that serve the site
and not the article (menus, page headers, footers, sidebars, notices, adverts, forms, comments of
readers) counts as nothing. The text lengths are summed over windows of neighbouring lines; the
article begins where the sums surge and ends where they dive for the last time, and every line
between is kept. Where a page marks its article, all other lines count as nothing and any text is a
surge, so that very short articles stay whole; elsewhere text in links doesn't count.

White space inside a block becomes one space, a line break too. Defined results: null and empty
pages, and pages with nothing but furniture, have an empty text; markup that is cut off or wrongly
nested is read as far as it goes; repeated rows and all other columns pass through unchanged.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.tables import nested, read, unnested

WINDOW = 3
SURGE = 80  # characters in a window
EDGE = 20  # characters of a line that can begin or end an article without marks

_ATTRIBUTES = r"""((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe|xmp)\b" + _ATTRIBUTES
    + r">.*?(?:</\1\b[^>]*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)" + _ATTRIBUTES + r">"
    r"|<[!?/][^>]*+>|<[a-z!?/][^>]*+\Z", re.I | re.S)
_NAMED = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li
    main menu nav ol p pre search section summary table tbody tfoot thead tr ul""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Opening one of the first ends an open one, unless one of the second was opened in between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
         "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

_FURNITURE = frozenset("nav footer aside menu dialog template button select svg canvas object "
                       "search datalist".split())
#: Words in an element's class, id or role that say what it is for.
_SERVING = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo
    promotion banner cookie cookies consent gdpr notice notices alert popup modal overlay newsletter
    subscribe signup login sidebar complementary nav navbar navigation menu breadcrumb breadcrumbs
    footer contentinfo masthead toolbar pagination pager share sharing social related recommended
    comment comments disqus respond replies widget search""".split())
_STATES = ("has", "with", "no", "is", "without")  # as in "has-sidebar", which isn't a sidebar
_ARTICLE_NAMES = frozenset("""articlebody article-body article-content post-body post-content
    entry-content story-body main-content""".split())


class _Open(NamedTuple):
    """An open element, with what holds for text inside it."""

    name: str
    served: int  # 2: furniture, 1: a form, which may also span a whole page, 0: neither
    mark: int  # 2: in an article, 1: in the main part, 0: anywhere
    link: bool


def _named(attributes: str) -> set[str]:
    return {word.lower() for found in _NAMED.findall(attributes) for word in
            "".join(found[1:]).split()}


def _opened(name: str, attributes: str, around: _Open) -> _Open:
    served, mark = around.served, around.mark
    names = _named(attributes) if "=" in attributes else set()
    if name == "article" or names & _ARTICLE_NAMES:
        served, mark = served if served == 2 else 0, 2
    elif name == "main" or "main" in names:
        served, mark = served if served == 2 else 0, max(mark, 1)
    if name in _FURNITURE or (name == "header" and not mark):
        served = 2
    elif names and name not in ("html", "body", "main"):
        parts = (re.split("[-_]+", word) for word in names)
        if any(p[0] not in _STATES and not _SERVING.isdisjoint((p[0], p[-1])) for p in parts):
            served = 2
    if name == "form":
        served = max(served, 1)
    return _Open(name, served, mark, around.link or name == "a")


def _close(stack: list[_Open], names: set[str], within: set[str] | frozenset[str]) -> None:
    """End the innermost open element of these names, if none of `within` lies inside it."""
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].name in names:
            del stack[k:]
            return
        if stack[k].name in within:
            return


class _Line(NamedTuple):
    text: str
    size: int  # characters outside links
    mark: int
    heading: bool


def lines(html: str) -> list[_Line]:
    """The page's blocks in order; furniture leaves empty lines."""
    out, stack = [], [_Open("", 0, 0, False)]
    pieces, linked, heading, mark, end = [], 0, False, 0, 0

    def take(text: str) -> None:
        nonlocal linked, mark
        if text and not text.isspace():
            now = stack[-1]
            mark = max(mark, now.mark)
            if now.served:
                text = ""
            elif now.link:
                linked += len(text)
        pieces.append(text)

    def finish() -> None:
        nonlocal pieces, linked, heading, mark
        if pieces:
            text = " ".join("".join(pieces).split())
            out.append(_Line(text, max(0, len(text) - linked), mark, heading))
        pieces, linked, heading, mark = [], 0, False, 0

    for found in _MARKUP.finditer(html):
        if found.start() > end:
            take(unescape(html[end:found.start()]))
        end = found.end()
        name = (found[4] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            finish()
        elif name in ("br", "td", "th"):
            pieces.append(" ")
        if found[3]:
            _close(stack, {name}, frozenset())
        elif name not in _VOID:
            if name in _BLOCKS:
                _close(stack, {"p"}, _BLOCKS - {"p"})
            if name in _ENDS:
                _close(stack, *_ENDS[name])
            stack.append(_opened(name, found[5], stack[-1]))
            heading = heading or name in _HEADINGS
    take(unescape(html[end:]))
    finish()
    return out


def main_text(html: str | None) -> str:
    """The article's blocks, one to a line."""
    page = lines(html or "")
    mark = max((line.mark for line in page if line.text), default=0)
    sizes = [(len(line.text) if mark else line.size) if line.mark == mark else 0 for line in page]
    total = [0, *accumulate(sizes), *[sum(sizes)] * (WINDOW - 1)]
    sums = [total[k + WINDOW] - total[k] for k in range(len(page))]
    surge = 1 if mark else max(1, min(SURGE, max(sums, default=0)))
    high = [k for k, size in enumerate(sums) if size >= surge]
    if not high:
        return ""
    edge = 1 if mark else min(EDGE, max(sizes))
    inside = [k for k in range(high[0], min(high[-1] + WINDOW, len(page)))
              if sizes[k] >= edge or (sizes[k] and page[k].heading)]
    return "\n".join(line.text for line in page[inside[0]:inside[-1] + 1]
                     if line.text and line.mark == mark)


def extracted(pages: DataFrame) -> DataFrame:
    """Add `text`, the main text of `html`."""
    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in column], pa.string())

    done = nested(pages).select("doc", extract("doc.html").alias("found"))
    return unnested(done, pages, text=F.col("found"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extracted(read(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
