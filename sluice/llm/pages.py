"""The main text of web pages, by the distribution of text over lines.

The markup is stripped, and the page's own lines and its blocks become lines of text; what names
itself as menu, header, footer, advert, form or comment leaves empty lines behind. Text lengths (link
text does not count) are summed over a window that slides over the lines. Where the sum surges over a
threshold a run of text begins, and where it dives below it the run ends. The run with most text
is the article's core. An article or main element around it bounds the article; without one, the article
reaches from the first to the last text in the same place of the page as the core's, however short.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .workers import prepare

#: Lines of the sliding window, and the characters in it that make a run (half of the page's fullest window, if that is less).
WINDOW, DENSE = 3, 80

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""")
_COMMENT = re.compile(r"<!--.*?(?:-->|\Z)", re.S)
#: Elements whose text is not shown or not read as text. The first two reach to their closing tag or, without one,
#: to the end of the page, as browsers read them; the others are left out only if they are closed.
_CODE, _UNSEEN = ("script", "style"), (
    "title", "noscript", "template", "iframe", "object", "svg", "canvas", "textarea", "select", "button")
_PAIRS = {name: re.compile(rf"<{name}\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<!/)>.*?(?:</{name}\s*>{end})", re.S | re.I)
          for names, end in ((_CODE, r"|\Z"), (_UNSEEN, "")) for name in names}
_CLOSING = {name: re.compile(rf"</{name}\s*>", re.I) for name in _UNSEEN}
_BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead title tr ul".split())
#: Blocks that hold one paragraph or line: what lies in them has the place of the block around them.
_LEAVES = frozenset("br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre summary td th title tr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("aside dialog footer form menu nav".split())
_NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|foot(?:er)?|gdpr|"
    r"masthead|menu|nav(?:bar|igation)?|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|search|share|sharing|"
    r"side-?bar|skip-?link|social|sponsor\w*|subscribe|widget)(?![a-z])", re.I)
_BODY_NAMES = re.compile(r"(?<![a-z])(?:article|content|entry|main|post|story)(?![a-z])", re.I)


#: Words that stand beside those above in the name of such a part. In an article only names made of both count, so
#: that "share-buttons" goes and "share-price" stays.
_PART_WORDS = re.compile(
    r"(?:area|articles?|bar|block|bottom|box|btn|buttons?|cell|container|group|inner|inline|items?|js|left|link|links|list|mid|posts?|"
    r"right|section|slot|stories|thread|top|unit|wrap|wrapper|\d+)\Z", re.I)
#: What an id must name to count in an article, where ids are mostly made from headings.
_ASIDE_IDS = re.compile(r"(?:ads?|comments?|disqus|newsletter|repl(?:y|ies)|side-?bar)\Z", re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def _without_unseen(page: str) -> str:
    page = _COMMENT.sub("", page)
    for name in _CODE:
        page = _PAIRS[name].sub("\n", page)
    for name in _UNSEEN:
        end = max((m.end() for m in _CLOSING[name].finditer(page)), default=0)  # nothing behind it is closed
        page = _PAIRS[name].sub("\n", page[:end]) + page[end:] if end else page
    return page


def _beside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element lies beside the article's text: by its kind, or by how it is named."""
    if name in _ASIDE or name == "header" and not in_article:
        return True
    if not attributes or name in _HEADINGS or name in ("html", "body", "article", "main"):
        return False
    if not in_article:
        names = " ".join(x.strip("\"'") for x in _NAMED.findall(attributes))
        return bool(_ASIDE_NAMES.search(names) and not _BODY_NAMES.search(names))
    for kind, value in _ATTRIBUTE.findall(attributes):
        for token in value.strip("\"'").split():
            words = [w for w in re.split(r"[-_]+", token) if w]
            aside = [bool(_ASIDE_NAMES.fullmatch(w)) for w in words]
            if any(aside) and all(a or _PART_WORDS.match(w) for a, w in zip(aside, words)) and (
                    kind.lower() != "id" or _ASIDE_IDS.match(token)):
                return True
    return False


@dataclass
class Line:
    text: str
    weight: int
    article: int  # number of the article or main element around it, 0 outside of any
    place: int = 0  # number of the block around it; blocks side by side with the same name and class are one place
    heading: bool = False

    @property
    def linked(self) -> bool:
        return 2 * self.weight < len(self.text)


def lines(page: str) -> list[Line]:
    """The lines and blocks of a page; parts beside the article become ``WINDOW`` empty lines."""
    page = _without_unseen(page)
    out: list[Line] = []
    text, linked, link, article, articles = [], 0, 0, [0], 0
    skip, depth, at = "", 0, 0  # the element being left out, and how many of its name are open
    around, places = [("", 0)], {}  # names and places of the open blocks; numbers of the places
    heading = False

    def end_line() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append(Line(joined, max(len(joined) - linked, 0), article[-1], around[-1][1], heading))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        if not part or skip:
            return
        for i, piece in enumerate(part.split("\n")):
            if i:
                end_line()
                if not piece.strip():
                    out.append(Line("", 0, 0))
            text.append(piece)
            linked += len(piece.strip()) if link else 0

    for m in _TAG.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        closing, attributes = bool(m[1] or m[4]), m[3] or m[6] or ""
        if skip:
            if name == skip and not attributes.endswith("/"):
                depth += -1 if closing else 1
                skip = skip if depth else ""
            continue
        if name in _BLOCKS:
            end_line()
            heading = heading if name == "br" else not closing and name in _HEADINGS
            if closing and any(name == x for x, _ in around):
                while around.pop()[0] != name:
                    pass
        if name == "a":
            link = 0 if closing else 1
        elif name in ("article", "main"):
            if closing:
                article = article[:-1] or [0]
            else:
                articles += 1
                article.append(article[-1] or articles)
        if closing or name in _VOID or attributes.endswith("/"):
            continue
        if _beside(name, attributes, bool(article[-1])):
            end_line()
            out += [Line("", 0, 0)] * WINDOW
            skip, depth = name, 1
        elif name in _BLOCKS and name not in _LEAVES:
            look = around[-1][1], name, "".join(_CLASS.findall(attributes)).strip("\"'")
            around.append((name, places.setdefault(look, len(places) + 1)))
    add(page[at:])
    end_line()
    return out


def _runs(found: list[Line]) -> list[range]:
    """Where the text in the window surges over the threshold, up to where it dives below it."""
    weights = [0] * (WINDOW // 2) + [x.weight for x in found] + [0] * (WINDOW // 2)
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(found))]
    least = max(min(DENSE, max(sums, default=0) / 2), 1)
    runs, start = [], None
    for i, n in enumerate([*sums, 0]):
        if n >= least and start is None:
            start = i
        elif n < least and start is not None:
            runs.append(range(start, i))
            start = None
    return runs


def _article(found: list[Line], runs: list[range], core: range) -> list[Line]:
    """The article's lines on a page that does not mark it."""
    mass: Counter[int] = Counter()
    for i in core:
        mass[found[i].place] += found[i].weight
    home = max(mass, key=mass.__getitem__)
    own = {i for i, x in enumerate(found) if x.text and x.place == home and not x.linked}
    for run in runs:  # another part of the article has several paragraphs, a notice has one
        paragraphs = [i for i in run if found[i].weight >= DENSE / 2]
        own.update(paragraphs if len(paragraphs) > 1 else ())
    own = own or set(core)
    first, last = min(own), max(own)
    before = [i for i in range(first) if found[i].text][-2:]  # a title may lie in a block of its own, over a line such as the date
    first = min([i for i in before if found[i].heading and not found[i].linked], default=first)
    return [x for x in found[first:last + 1] if x.place == home or not x.linked]


def main_text(page: str | None) -> str:
    """The article's lines in page order, joined by spaces."""
    found = lines(page or "")
    runs = _runs(found)
    if runs:
        core = max(runs, key=lambda run: sum(found[i].weight for i in run))
        inside = {found[i].article for i in core if found[i].weight} - {0}
        found = [x for x in found if x.article in inside] if inside else _article(found, runs, core)
    return " ".join(x.text for x in found if x.text)


def extract(pages: DataFrame, page: str | Column = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text; empty where the page is NULL or has no text."""
    prepare(pages)

    @F.pandas_udf("string")
    def run(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in batch], dtype=object)

    return pages.withColumn(out, run(page))
