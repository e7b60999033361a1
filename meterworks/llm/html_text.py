"""Main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-zA-Z][^>]*(?:>|$)",
    re.S,
)
ATTRIBUTE = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements without an end tag, and elements whose content is not markup.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title noscript iframe template svg xmp".split())
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr""".split())
# What the start of an element ends, when still open, and what shields it from that.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SHIELDS = set("ul ol dl table select body".split())

# Parts of a page beside its main text, by element and by whole name in class, id or role.
ASIDE = set("nav footer aside form button select menu dialog".split()) | RAW
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs
consent cookie cookies footer masthead menu modal nav navbar navigation newsletter notice notices popup promo
promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget
advert-box ad-box ad-banner ad-container ad-slot ad-wrapper cookie-banner cookie-consent cookie-notice main-menu main-nav main-navigation
nav-menu newsletter-signup page-footer related-articles related-links related-posts share-buttons side-bar site-footer
site-nav site-navigation social-links social-share top-nav widget-area""".split())
# These hold the title of an article when they stand within it.
HEADER_NAMES = set("header page-header site-header top-bar topbar".split())
COMMENT_NAMES = set("user-comments reader-comments comment comments comment-form comment-list comments-area comments-section disqus disqus_thread".split())
MAIN = set("html body article main".split())
CONTENT = {"article", "main"}
TITLED = CONTENT | {"h1"}


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The input rows with the page's main text in ``text_col`` (replaced if it exists).

    Blocks are joined by a line feed, in page order, with their white space reduced to single
    spaces. A null or empty page, or one without text, gives an empty text. Each row is
    handled alone, so repeated rows and null ids need no rule.
    """

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page or ""))

    return pages.withColumn(text_col, text(html_col))


class _Tree:
    """Elements in page order, so that a parent always stands before its children."""

    def __init__(self) -> None:
        self.tag, self.parent, self.aside = ["html"], [0], [False]
        self.comments = [False]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.open: Counter[str] = Counter()  # open elements by tag

    def read(self, page: str) -> _Tree:
        stack, block, at, size = [0], 0, 0, len(page)
        while at < size:
            found = TOKEN.search(page, at)
            if text := page[at : found.start() if found else size]:
                self.texts.append((stack[-1], block, html.unescape(text)))
            if not found:
                break
            at = found.end()
            if not found["tag"]:
                continue
            tag = found["tag"].lower()
            if tag == "br":
                self.texts.append((stack[-1], block, " "))
                continue
            if tag not in INLINE:
                block += 1
            if found["end"]:
                self._close(stack, {tag}, set())
                continue
            if tag in ENDS:
                self._close(stack, ENDS[tag], SHIELDS)
            elif tag not in INLINE:
                self._close(stack, {"p"}, SHIELDS | {"td", "th"})
            self._open(stack, tag, found["attributes"])
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else size
            if tag in VOID or tag in RAW or found["attributes"].endswith("/") and tag in INLINE:
                self._end(stack, len(stack) - 1)
        self._settle()
        return self

    def _open(self, stack: list[int], tag: str, attributes: str) -> None:
        outside = not (self.open["article"] or self.open["main"])
        aside = tag in ASIDE or tag == "header" and outside
        comments = False
        if attributes and tag not in MAIN:
            names = " ".join(value.strip("\"'") for value in ATTRIBUTE.findall(attributes)).lower().split()
            comments = not COMMENT_NAMES.isdisjoint(names)
            aside = aside or comments or not ASIDE_NAMES.isdisjoint(names) or outside and not HEADER_NAMES.isdisjoint(names)
        self.aside.append(aside)
        self.comments.append(comments)
        self.parent.append(stack[-1])
        self.tag.append(tag)
        stack.append(len(self.tag) - 1)
        self.open[tag] += 1

    def _settle(self) -> None:
        """Clear the mark of asides that wrap the main text, and pass the others on to all within.

        A wrapper holds all articles and main elements of the page, or most of its text outside
        links while no article stands beside it. Comments can be longer than what they are
        about, so they are a wrapper only when no other text is left.
        """
        if not any(self.aside):
            return
        n = len(self.tag)
        chars, articles, within = [0] * n, [0] * n, [False] * n
        link = [tag == "a" for tag in self.tag]
        for i in range(1, n):
            up = self.parent[i]
            link[i] |= link[up]
            within[i] = within[up] or self.tag[up] in CONTENT
            articles[i] = self.tag[i] in CONTENT and not within[i]
        for node, _, text in self.texts:
            if not link[node]:
                chars[node] += len("".join(text.split()))
        for i in range(n - 1, 0, -1):
            chars[self.parent[i]] += chars[i]
            articles[self.parent[i]] += articles[i]
        for i in range(1, n):
            if self.aside[i]:
                most = chars[i] == chars[0] if self.comments[i] else 2 * chars[i] > chars[0]
                beside = articles[0] and not articles[i] and not within[i]
                wraps = articles[0] and articles[i] == articles[0] or chars[i] and most and not beside
                self.aside[i] = not wraps
            self.aside[i] |= self.aside[self.parent[i]]

    def _close(self, stack: list[int], tags: set[str], shields: set[str]) -> None:
        """End the innermost open element of these, and all within it."""
        if not any(self.open[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = self.tag[stack[depth]]
            if tag in tags:
                self._end(stack, depth)
                return
            if tag in shields:
                return

    def _end(self, stack: list[int], depth: int) -> None:
        for element in stack[depth:]:
            self.open[self.tag[element]] -= 1
        del stack[depth:]


def main_text(page: str) -> str:
    """The text around the subtree with the largest sum of densities.

    An element's density is its characters per tag, reduced by how much of it is link text.
    Everything in the outermost article or main element around that subtree belongs to the
    text, however short. On a page without such an element, that is everything but lists of
    links. Of what lies outside, titles, other articles and parts as dense as the least dense
    element between the body and the subtree belong to it too.
    """
    tree = _Tree().read(page)
    n = len(tree.tag)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for node, _, text in tree.texts:
        if not tree.aside[node]:
            chars[node] += len("".join(text.split()))
    in_link = [tag == "a" for tag in tree.tag]
    for i in range(1, n):
        in_link[i] |= in_link[tree.parent[i]]
        if in_link[i]:
            link_chars[i] = chars[i]
    for i in range(n - 1, 0, -1):
        if not tree.aside[i]:
            up = tree.parent[i]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + 1
            link_tags[up] += link_tags[i] + (tree.tag[i] == "a")
    if not chars[0]:
        return ""
    share = link_chars[0] / chars[0]
    density = [_density(*x, share) if x[0] else 0.0 for x in zip(chars, tags, link_chars, link_tags, strict=True)]
    sums = [0.0] * n
    for i in range(1, n):
        sums[tree.parent[i]] += density[i]
    best = max(range(n), key=lambda i: (sums[i], -i)) if max(sums) else 0

    path = {best}
    threshold, node = density[best], best
    while node:
        node = tree.parent[node]
        path.add(node)
        if tree.tag[node] != "html":
            threshold = min(threshold, density[node])
    around = min((i for i in path if tree.tag[i] in CONTENT), default=0)
    whole, kept = [False] * n, [not around] + [False] * (n - 1)
    for i in range(n):
        if tree.aside[i]:
            continue
        up = tree.parent[i]
        beside = up in path and i not in path and density[i] >= threshold
        whole[i] = whole[up] or i == best or beside or tree.tag[i] in TITLED
        links = i not in path and link_tags[i] > 1 and 2 * link_chars[i] > chars[i]
        kept[i] = whole[i] or kept[up] and not links

    blocks: dict[int, list[str]] = {}
    for node, block, text in tree.texts:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _density(chars: int, tags: int, link_chars: int, link_tags: int, share: float) -> float:
    """Composite text density; ``share`` is the part of the whole page's text that is links."""
    tags, plain = max(tags, 1), max(chars - link_chars, 1)
    links = max(link_chars, 1)
    base = math.log(math.log(chars / plain * links + share * chars + math.e))
    return max(0.0, chars / tags * math.log(max(1.0, chars / links * tags / max(link_tags, 1))) / base)
