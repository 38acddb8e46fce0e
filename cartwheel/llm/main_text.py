"""The main text of web pages, found by composite text density.

A page becomes a tree of its block elements. Each node's density is its
characters per tag, raised where few of the characters are links and lowered
where many are (Sun, Song and Liao, "DOM based content extraction via text
density"). Menus are short and full of links, articles are neither. The subtree
whose children have the largest densities together is the article. Beside the
path from it up to the body, only headings and subtrees at least as dense as
the thinnest node of that path belong to it too.

What the markup itself calls a menu, an advert, a comment and so on never takes
part, so that a page with one short sentence gives that sentence.
"""

from __future__ import annotations

import html
import re
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a tag, or a declaration. What is never closed reaches to the end of the page.
MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)
      | <[!?/][^>]*>?""", re.DOTALL | re.IGNORECASE | re.VERBOSE)

#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe"}

#: Elements without content or end tag.
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: Elements within a line of text. They are no nodes of the tree.
PHRASE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var"}

#: A start tag closes an open element of these kinds, if it is the innermost block.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
          "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}

#: Elements that hold no article.
NO_ARTICLE = {"head", "nav", "footer", "aside", "form", "noscript", "template", "button", "select", "dialog", "svg",
              "object", "audio", "video", "canvas"}

#: Classes, ids and roles that name something other than the article.
NAMED_NOISE = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:"(?:[^"]*\s)?|'(?:[^']*\s)?|)
        (?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|comments?|respond|
           disqus|sidebar|complementary|menu|nav|navbar|navigation|breadcrumbs?|contentinfo|search|share|sharing|
           social|newsletter|subscribe|subscription|related)(?=["'\s_>-]|\Z)""", re.IGNORECASE | re.VERBOSE)

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLES = {"article", "main"}


class Page:
    """The block elements of a page in page order, as parallel lists.

    ``lines`` holds the text between two block boundaries with its element.
    Text in elements marked as noise isn't kept, only counted.
    """

    def __init__(self, source: str):
        self.tags, self.parents, self.noise = ["body"], [-1], [False]
        self.chars, self.link_chars, self.links = [0], [0], [0]
        self.lines: list[tuple[int, str]] = []
        self._open, self._pieces, self._in_link = [0], [], False
        self._open_tags = {"body": 1}
        self._read(source)

    def _read(self, source: str) -> None:
        place, end_of_raw = 0, None
        while True:
            found = MARKUP.search(source, place)
            self._text(source[place:found.start() if found else len(source)])
            if not found:
                break
            place = found.end()
            if not (tag := (found["tag"] or "").lower()):
                continue
            if tag in RAW and not found["end"]:
                end_of_raw = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(source, place)
                place = end_of_raw.start() if end_of_raw else len(source)
            elif tag == "br":
                self._pieces.append(" ")
            elif tag in PHRASE:
                if tag == "a":
                    self._in_link = not found["end"]
                    self.links[self._open[-1]] += self._in_link
            elif tag in VOID:
                self._end_line()
            elif found["end"]:
                self._close(tag)
            elif tag not in ("html", "body"):
                self._start(tag, found["attributes"])
        self._end_line()

    def _text(self, text: str) -> None:
        if not text:
            return
        text, node = html.unescape(text), self._open[-1]
        n = len(text) if not text.isspace() else 0
        self.chars[node] += n
        if self._in_link:
            self.link_chars[node] += n
        if not self.noise[node]:
            self._pieces.append(text)

    def _end_line(self) -> None:
        if line := " ".join("".join(self._pieces).split()):
            self.lines.append((self._open[-1], line))
        self._pieces = []

    def _start(self, tag: str, attributes: str) -> None:
        self._end_line()
        self._in_link = False
        while self.tags[self._open[-1]] in CLOSES.get(tag, {"p"}):
            self._pop()
        inside_article = any(self._open_tags.get(name) for name in ARTICLES)
        noise = tag in NO_ARTICLE or (tag == "header" and not inside_article) or (
            tag != "main" and "=" in attributes and NAMED_NOISE.search(attributes) is not None)
        if tag in ARTICLES and not noise and self._open_tags.get("form"):
            # Some pages are one large form.
            for node in self._open:
                if self.tags[node] == "form":
                    self.noise[node] = False
        parent = self._open[-1]
        self._open.append(len(self.tags))
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1
        self.tags.append(tag)
        self.parents.append(parent)
        self.noise.append(noise or self.noise[parent])
        for counts in (self.chars, self.link_chars, self.links):
            counts.append(0)

    def _close(self, tag: str) -> None:
        self._end_line()
        if tag != "body" and self._open_tags.get(tag):
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self.tags[self._open.pop()]
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag


def densities(page: Page) -> tuple[list[float], list[float]]:
    """Each node's composite text density, and the sum over its children.

    Text directly in a node counts as one more child. Noise has density 0.
    """
    n = len(page.tags)
    chars, link_chars, links, tags = page.chars[:], page.link_chars[:], page.links[:], [1] * n
    useful = [0 if noise else c for c, noise in zip(page.chars, page.noise, strict=True)]
    for node in range(n - 1, 0, -1):
        parent = page.parents[node]
        for counts in (chars, link_chars, links, tags, useful):
            counts[parent] += counts[node]
    linked = link_chars[0] / chars[0] if chars[0] else 0

    def density(c: int, lc: int, t: int, lt: int) -> float:
        if not c:
            return 0.0
        if not linked:
            return c / t
        base = log(c / max(c - lc, 1) * lc + linked * c + e)
        return c / t * max(log(c / max(lc, 1) * t / max(lt, 1)), 0) / log(base)

    found, sums = [0.0] * n, [0.0] * n
    for node in range(n - 1, -1, -1):
        if not page.noise[node]:
            found[node] = density(useful[node], min(link_chars[node], useful[node]), tags[node] + links[node],
                                  links[node])
            sums[node] += density(page.chars[node], page.link_chars[node], 1 + page.links[node], page.links[node])
            if node:
                sums[page.parents[node]] += found[node]
    return found, sums


def article_nodes(page: Page) -> set[int]:
    """The topmost nodes of the article."""
    density, sums = densities(page)
    best = max(range(len(sums)), key=sums.__getitem__)
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    articles = [node for node in path if page.tags[node] == "article"]
    if articles:
        # An article is one piece, however its sections differ.
        return {articles[-1]}
    threshold = min(density[node] for node in path[:-1] or path)
    on_path = set(path)
    return {best} | {
        node for node in range(1, len(sums))
        if page.parents[node] in on_path and node not in on_path and page.parents[node] != best
        and not page.noise[node] and (density[node] >= threshold or page.tags[node] in HEADINGS)}


def main_text(source: str | None) -> str:
    """The article of one page, one line per block; empty if there is none."""
    page = Page(source or "")
    if not page.lines:
        return ""
    top = article_nodes(page)
    inside = [False] * len(page.tags)
    for node, parent in enumerate(page.parents):
        inside[node] = not page.noise[node] and (node in top or (node > 0 and inside[parent]))
    return "\n".join(line for node, line in page.lines if inside[node])


def extract_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add ``text``, the main text of the page in the column ``source``.

    White space within a block becomes one space, character references are
    decoded, and blocks are joined in page order by a line break. A null, empty
    or textless page gives the empty text. Rows are independent, so repeated
    ones give repeated results, and an input column named ``text`` is replaced.
    """
    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        return sources.map(main_text).astype(object)

    return pages.withColumn("text", extract(F.coalesce(source, F.lit(""))))
