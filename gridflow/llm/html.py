"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block element with text becomes a line; menus,
forms, notices and the like are left out, unless they turn out to hold the
article itself.  Where a marked article holds most of the text, only its lines
count.  Text lengths are then summed over a sliding window of lines: the article
begins with the unbroken text that leads to a surge of the sum, it ends where
the sum falls to nothing, and the text in between is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines in a window, and the text that a window has at a surge.
WINDOW = 3
SURGE = 86

_TAG = re.compile(
    r"<!--.*?(?:-->|(?P<open_comment>\Z))"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title|select)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|(?P<open_raw>\Z))"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<end2>/?)(?P<name2>[a-z][^\s/>]*+)(?P<attributes2>[^>]*+)>|<[!?][^>]*+>",
    re.S | re.I,
)
_HINT = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|display\s*:\s*none""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = frozenset("br td th img".split())
# Elements that never hold article text, and header, which does only inside an article.
BOILERPLATE = frozenset("aside button dialog footer form head menu nav".split())
# Words in a class, id or role that mark such elements.
HINTS = frozenset(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification overlay pager "
    "pagination popup promo promotion reactions recommended related replies reply respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Words of readers' answers, which can be longer than the article.
ANSWERS = frozenset("comment comments disqus reactions replies reply respond".split())
# Elements that hold no article even if a page has little other text.
NEVER = frozenset("aside button dialog footer menu nav".split())
# Share of the text that makes an element the page's frame, and the same for readers' answers.
FRAME, ANSWERS_FRAME = 0.5, 0.9
OUTSIDE_HINTS = frozenset("header masthead topbar".split())
_SAME = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}


def _frame_share(name: str, attributes: str, in_article: bool) -> float:
    """0 for plain elements; for those that look like boilerplate, the share of
    the text above which they are a frame around the article instead."""
    if name in BOILERPLATE or name == "header" and not in_article:
        return 1.0 if name in NEVER else FRAME
    if not attributes or name in ("body", "html", "main"):
        return 0.0
    words = {w for m in _HINT.findall(attributes) for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", m).lower())}
    if words & ANSWERS:
        return ANSWERS_FRAME
    return FRAME if words & HINTS or words & OUTSIDE_HINTS and not in_article or _HIDDEN.search(_HINT.sub("", attributes)) else 0.0


class _Page:
    """The elements of a page, parents first, and its text in order."""

    def __init__(self, html: str):
        self.names, self.parents, self.shares, self.own = [""], [0], [0.0], [0]
        # (text, element, length outside of links); no text where a line ends.
        self.parts: list[tuple[str | None, int, int]] = []
        stack, opened = [0], Counter()
        links = at = 0
        # No tag begins after the last ">"; looking for one there would take quadratic time.
        for tag in chain(_TAG.finditer(html, 0, html.rfind(">") + 1), [None]):
            if part := html[at : tag.start()] if tag else html[at:].partition("<!--")[0]:
                weight = 0 if links else len(part.strip())
                self.own[stack[-1]] += weight
                self.parts.append((part, stack[-1], weight))
            if not tag:
                break
            at = tag.end() if tag["open_comment"] is None and tag["open_raw"] is None else len(html)
            name, ending = (tag["name"] or tag["name2"] or "").lower(), tag["end"] or tag["end2"]
            if not name:
                continue
            if name in BLOCKS:
                self.parts.append((None, 0, 0))
            elif name in SPACES:
                self.parts.append((" ", stack[-1], 0))
            depth = None
            if ending:
                if opened[name]:
                    depth = next(i for i in range(len(stack) - 1, 0, -1) if self.names[stack[i]] == name)
            elif (name in BLOCKS or name in _SAME) and name not in VOID:
                ends = {"p"} if name not in _SAME else {"p", name, *({"dt", "dd"} if name in ("dt", "dd") else ())}
                for i in range(len(stack) - 1, 0, -1) if any(opened[e] for e in ends) else ():
                    open_name = self.names[stack[i]]
                    if open_name in ends:
                        depth = i
                        break
                    if open_name in BLOCKS and (name not in _SAME or open_name in _SAME[name]):
                        break
            if depth is not None:
                for element in stack[depth:]:
                    opened[self.names[element]] -= 1
                links = opened["a"]
                del stack[depth:]
            if not ending and name not in VOID:
                attributes = tag["attributes"] or tag["attributes2"] or ""
                self.shares.append(_frame_share(name, attributes, opened["article"] + opened["main"] > 0))
                self.names.append(name)
                self.parents.append(stack[-1])
                self.own.append(0)
                stack.append(len(self.names) - 1)
                opened[name] += 1
                links = opened["a"]
        self.parts.append((None, 0, 0))
        self.held = self.own.copy()
        for i in range(len(self.held) - 1, 0, -1):
            self.held[self.parents[i]] += self.held[i]

    def inside(self, starts) -> list[bool]:
        """Whether each element is, or lies in, one for which ``starts`` holds."""
        out = [False]
        for i in range(1, len(self.names)):
            out.append(out[self.parents[i]] or starts(i))
        return out

    def article(self) -> int | None:
        """The marked element with the most text, if no more text lies outside
        of marked elements and boilerplate."""
        for kind in ("article", "main"):
            marked = [i for i, name in enumerate(self.names) if name == kind]
            if not marked:
                continue
            best = max(marked, key=self.held.__getitem__)
            around = self.around(best)
            other = self.inside(lambda i: self.names[i] == kind or self.shares[i] > 0 and i not in around)
            if self.held[best] >= sum(n for n, out in zip(self.own, other) if not out):
                return best
        return None

    def around(self, element: int) -> set[int]:
        """The element and all that it lies in."""
        out = {element}
        while element:
            out.add(element := self.parents[element])
        return out

    def boilerplate(self) -> list[bool]:
        """Whether each element is left out."""
        if not any(self.shares):
            return [False] * len(self.names)
        best = self.article()
        around = set() if best is None else self.around(best)
        within = self.inside(lambda i: best is None or i == best)
        whole = self.held[best or 0]
        return self.inside(lambda i: self.shares[i] > 0 and i not in around and not (within[i] and self.held[i] > self.shares[i] * whole))


def lines(html: str) -> list[tuple[str, int, bool]]:
    """(text, length outside of links, in a marked article) of each line with text."""
    page = _Page(html)
    skipped, marked = page.boilerplate(), page.inside(lambda i: page.names[i] in ("article", "main"))
    out, text, weight, inside = [], [], 0, False
    for part, element, length in page.parts:
        if part is None:
            if text and (line := " ".join(unescape("".join(text)).split())):
                out.append((line, weight, inside))
            text, weight = [], 0
        elif not skipped[element]:
            text.append(part)
            weight += length
            inside = marked[element]
    return out


def main_text(html: str | None) -> str:
    """The article's blocks, joined by blank lines; "" when there is none.

    Text in links counts only inside of a marked article that holds most of
    the page's text.  A surge needs a window of some length, less on short pages.
    """
    found = lines(html or "")
    marked = [(text, weight) for text, weight, inside in found if inside]
    if marked and 2 * sum(weight for _, weight in marked) >= sum(weight for _, weight, _ in found):
        found = [(text, len(text), True) for text, _ in marked]
    weights = np.array([weight for _, weight, _ in found], int)
    ahead = np.convolve(weights, np.ones(WINDOW, int))[WINDOW - 1 :] if found else weights
    surge = min(SURGE, ahead.max(initial=0) // 2)
    kept, first, reading = [], 0, False
    for at, total in enumerate(ahead):
        if total == 0 or not reading and weights[at] == 0:
            first, reading = at + 1, False
        elif reading or total > surge:
            kept += found[first : at + 1]
            first, reading = at + 1, True
    return "\n\n".join(text for text, _, _ in kept)


def extract_text(df: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of column ``html`` as the string column ``name``;
    null pages have an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return df.withColumn(name, extract(F.col(html)))
