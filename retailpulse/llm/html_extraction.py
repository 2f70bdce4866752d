"""Extracting the main text of web pages.

*Markup* tells most of it: scripts, menus, adverts, forms, comment sections
and the like are left out by element, class or role, and an ``article``
element holds exactly the main text.

*Page differencing* decides for pages without an ``article``.  Pages of a host
are sorted by URL path, and each is compared with the neighbour whose path is
nearest.  Their lines are aligned by the longest common subsequence; lines that
both have are the site's template and are deleted.  A neighbour that shares
nearly everything is a copy, and says nothing about the template.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from retailpulse.llm.batches import with_text_columns

#: Two pages that share this part of their text are copies of one another.
COPY_SHARE = 0.8

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>|<[!?][^>]*>""",
    re.S)
#: Elements whose content is not markup.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "xmp"}
#: Elements that never belong to the main text.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head", "object"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table",
    "tbody", "tfoot", "thead", "tr", "ul",
}
#: Elements that separate words but stay in their block.
SPACES = {"br", "td", "th", "img", "input"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end where their next sibling begins.
OPTIONAL_END = {"p", "li", "dt", "dd", "option", "tr"}

NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
#: Parts of class names and ids that mark what surrounds an article.
SURROUNDS = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "commentlist", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright",
    "disclaimer", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo", "promotion", "recommended", "related",
    "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "teaser", "teasers", "toolbar", "topbar", "widget",
}
#: Elements that hold text rather than other blocks.
TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "blockquote", "pre", "span", "a", "em", "strong", "b", "i"}
#: With one of these, a name describes the layout around the text.
LAYOUT = {"has", "no", "with", "without", "wrapper", "container", "layout"}


def surrounds_article(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is outside the main text, with all it contains."""
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    if HIDDEN.search(attributes):
        return True
    for found in NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            if in_article and tag in TEXT:  # where ``ad-hoc`` or ``social-history`` name the text itself
                if name.lower() in SURROUNDS:
                    return True
                continue
            parts = {p.lower() for p in NAME_PARTS.findall(name)}
            if parts & SURROUNDS and not parts & LAYOUT:
                return True
            if parts == {"header"}:
                return True
    return False


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """The lines of a page that may be main text, and whether an article element holds them.

    A line is a block's text with its white space reduced to single spaces.
    """
    html = html or ""
    lines: list[tuple[int, str]] = []
    parts: list[str] = []
    at = article = main = 0
    skipped, depth = "", 0  # the surrounding element being left out, and its nesting

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((2 if article else 1 if main else 0, text))
        parts.clear()

    last = html.rfind(">") + 1  # no tag ends behind it
    while tag := TAG.search(html, at, last):
        if not skipped:
            parts.append(html[at : tag.start()])
        at = tag.end()
        if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            at = len(html)
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        closing = bool(tag[1] or tag[4])
        attributes = tag[3] or tag[6] or ""
        if name in RAW:
            if not closing and not (name == "svg" and attributes.endswith("/")):
                end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if skipped:
            sibling = skipped in OPTIONAL_END and name in BLOCKS  # ends an element that was never closed
            if name == skipped and not sibling:
                depth += -1 if closing else 1
            if depth and not sibling:
                continue
            ended, skipped = skipped, ""
            if closing and name == ended:
                continue
        if name in BLOCKS:
            close_block()
        elif name in SPACES:
            parts.append(" ")
        if closing:
            if name == "article":
                article = max(0, article - 1)
            elif name == "main":
                main = max(0, main - 1)
        elif name not in VOID and surrounds_article(name, attributes, article > 0):
            if not attributes.endswith("/"):
                skipped, depth = name, 1
        elif name == "article":
            article += 1
        elif name == "main":
            main += 1
    if not skipped:
        parts.append(html[at:].partition("<!--")[0])
    close_block()
    best = max((level for level, _ in lines), default=0)
    return [text for level, text in lines if level == best], best == 2


def common_lines(mine: list[str], other: list[str]) -> set[int]:
    """Places in ``mine`` of a longest common subsequence with ``other``."""
    places: dict[str, list[int]] = {}
    for k, line in enumerate(other):
        places.setdefault(line, []).append(k)
    # The smallest end in ``other`` of a common subsequence of each length, and its last step.
    ends: list[int] = []
    steps: list[tuple] = []
    for k, line in enumerate(mine):
        for place in reversed(places.get(line, ())):
            length = bisect_left(ends, place)
            step = (k, steps[length - 1] if length else None)
            if length == len(ends):
                ends.append(place)
                steps.append(step)
            else:
                ends[length], steps[length] = place, step
    found, step = set(), steps[-1] if steps else None
    while step:
        found.add(step[0])
        step = step[1]
    return found


def without_template(lines: list[str], neighbours: list[list[str]]) -> list[str]:
    """The lines left after deleting those shared with the first neighbour that is not a copy."""
    total = sum(map(len, lines))
    for other in neighbours:
        shared = common_lines(lines, other)
        if sum(len(lines[k]) for k in shared) < COPY_SHARE * total:
            return [line for k, line in enumerate(lines) if k not in shared]
    return lines


def _compare_neighbours(names: list[str], kinds: list[pa.DataType]):
    """For batches of pages sorted by host and path: finish each page's text."""

    def text(page: dict, around: list[dict | None]) -> str:
        lines = page["_lines"]
        if not page["_marked"] and page["_host"]:
            near = [p for p in around if p and p["_host"] == page["_host"]]
            near.sort(key=lambda p: -len(os.path.commonprefix([p["_path"], page["_path"]])))
            lines = without_template(lines, [p["_lines"] for p in near])
        return "\n".join(lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pages() -> Iterator[dict]:
            for batch in batches:
                for start in range(0, batch.num_rows, 64):
                    yield from batch.slice(start, 64).to_pylist()

        def finished(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

        before, page, rows = None, None, []
        for after in pages():
            if page is not None:
                rows.append([*(page[n] for n in names[:-1]), text(page, [before, after])])
                if len(rows) == 256:
                    yield finished(rows)
                    rows = []
            before, page = page, after
        if page is not None:
            rows.append([*(page[n] for n in names[:-1]), text(page, [before, None])])
        if rows:
            yield finished(rows)

    return run


def extract_main_text(df: DataFrame, html_col: str = "html", url_col: str = "url",
                      keep: list[str] | None = None) -> DataFrame:
    """Replace each page's markup by its main text, in a column ``text``.

    Blocks are joined by line breaks in page order.  A null or empty page, or
    one that holds only surroundings, has an empty text.  Pages without a URL
    are not compared.  Pages are dealt out by ranges of host and path, so a
    large host spreads over many tasks; the first and last page of a range have
    one neighbour.  A column already called ``text`` is replaced.
    """
    kept = [c for c in (keep if keep is not None else df.columns) if c.lower() not in ("text", html_col.lower())]
    new = T.StructType([T.StructField("_lines", T.ArrayType(T.StringType())), T.StructField("_marked", T.BooleanType())])
    url = F.coalesce(F.col(url_col), F.lit(""))
    located = df.withColumn("_host", F.lower(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1))) \
        .withColumn("_path", F.regexp_extract(url, r"^\w+://[^/?#]*([^?#]*)", 1))
    lines = with_text_columns(located, html_col, new, lambda: lambda pages: list(zip(*map(page_lines, pages))),
                              [*kept, "_host", "_path"])
    schema = T.StructType([f for f in lines.schema.fields if f.name in kept] + [T.StructField("text", T.StringType())])
    order = ["_host", "_path", F.hash(*[F.col(f"`{c}`") for c in kept])] if kept else ["_host", "_path"]
    placed = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.mapInArrow(_compare_neighbours(schema.names, [to_arrow_type(f.dataType) for f in schema.fields]), schema)
