"""Extract the main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines over which text lengths are summed.
WINDOW = 3
#: A window with so much text outside links marks a surge; on pages with less, the fullest window does.
SURGE = 80
#: Elements whose content is never shown as text.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title", "xmp", "noembed"}
#: Elements that stand beside an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "select", "button", "dialog", "menu", "object"}
#: Whole class names, ids and roles that mark such elements too.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    "ad-banner", "ad-container", "comments-area", "cookie-banner", "cookie-notice", "related-posts", "site-footer",
    "site-header", "social-share",
}
#: Elements that don't end a block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
MAIN = {"article", "main"}

_TAG = re.compile(r"""<(?:!--|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)>|[!?][^>]*>)""")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")


def _is_aside(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    if name in ("html", "body", *MAIN, *VOID):
        return False
    names = (n for groups in _NAMES.findall(attributes) for n in "".join(groups).lower().replace("_", "-").split())
    return not ASIDE_NAMES.isdisjoint(names)


def _tags(page: str) -> list[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of every tag; comments, scripts and the like are one tag."""
    found, at, last = [], 0, page.rfind(">") + 1  # no tag starts after it, so none is looked for there
    while tag := _TAG.search(page, at, last):
        at, name = tag.end(), (tag[2] or "").lower()
        if tag[0] == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
        elif name in RAW and not tag[1]:
            end = re.compile(rf"(?i)</{name}\b[^>]*>").search(page, at)
            at = end.end() if end else len(page)
        found.append((tag.start(), at, bool(tag[1]), name, tag[3] or ""))
    return found


def _closing_tags(tags: list[tuple[int, int, bool, str, str]]) -> dict[int, int]:
    """Which tag closes which, by their places; tags that are never closed are left out."""
    opened, closing = defaultdict(list), {}
    for i, (_, _, closes, name, _) in enumerate(tags):
        if not closes:
            opened[name].append(i)
        elif opened[name]:
            closing[opened[name].pop()] = i
    return closing


def page_lines(page: str) -> list[tuple[str, int]]:
    """The lines of a page without markup, and how much text each has outside links.

    A line is a block of text. What stands beside an article leaves no trace,
    so the text on its two sides stays together. A linked headline counts as
    text, not as a link.
    """
    comment = page.find("<!--", page.rfind(">") + 1)  # one that never ends
    page = page[:comment] if comment >= 0 else page
    tags, lines, parts = _tags(page), [], []
    closing_tags, at, i, linked, link, aside, headline = _closing_tags(tags), 0, 0, 0, False, False, False

    def end_line() -> None:
        nonlocal linked, link
        line = " ".join(unescape("".join(parts)).split())
        if line:
            lines.append((line, max(0, len(line) - linked)))
        parts.clear()
        linked, link = 0, False  # a link that is never closed ends with its line

    while i < len(tags):
        start, end, closing, name, attributes = tags[i]
        if not aside:
            parts.append(page[at:start])
            linked += len(" ".join(unescape(parts[-1]).split())) if link and not headline else 0
        at = end
        if name in MAIN:
            # An article ends what was left open before it and is never closed.
            if not aside or not closing:
                end_line()
                aside = False
        elif aside or not name or name in RAW:
            pass
        elif not closing and _is_aside(name, attributes):
            end_line()
            aside = i not in closing_tags
            if not aside:
                i = closing_tags[i]
                at = tags[i][1]
        elif name == "a":
            link = not closing
        elif name not in INLINE:
            end_line()
            headline = name == "h1" and not closing
        i += 1
    if not aside:
        parts.append(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks, joined by line feeds.

    Text lengths outside links are summed over sliding windows of lines. A
    stretch of text begins where the sum leaves zero and ends at the dive back
    to zero, as in a list of links. It is kept if the sums surge within it.
    """
    lines = page_lines(page or "")
    if not any(n for _, n in lines):
        lines = [(line, len(line)) for line, _ in lines]
    sums = [sum(n for _, n in lines[i : i + WINDOW]) for i in range(len(lines))]
    surge, kept, start = min(SURGE, max(sums, default=0)), [], 0
    while start < len(lines):
        if not lines[start][1]:
            start += 1
            continue
        dive = next((i for i in range(start, len(lines)) if not sums[i]), len(lines))
        if max(sums[start:dive]) >= surge:
            kept += [line for line, _ in lines[start:dive]]
        start = dive
    return "\n".join(kept)


def extract_text(html: Column) -> Column:
    """The main text of each page; empty if it has none or the page is null."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return extract(html)
