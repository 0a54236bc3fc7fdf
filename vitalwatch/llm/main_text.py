"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page is read as a flat list of text blocks. Each has its number of words and
the share of them inside links, those of its two neighbours, and whether an
enclosing element names itself an article or page furniture. The tree is
trained on the labelled blocks below: links beside other links are a menu, a
link between plain paragraphs is one of them.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SILENT = frozenset("script style noscript template head title textarea select option button svg annotation annotation-xml iframe object canvas audio video".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msup msub msubsup munder mover munderover mstyle mpadded mphantom mfenced menclose".split()
)
FURNITURE = frozenset("nav footer aside form menu dialog header".split())
MAIN = frozenset("article main".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|header|masthead|cookies?|consent|notice|popup|modal|"
    r"comments?|respond|disqus|related|newsletter|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names of furniture that also occur around content, such as a share price or search results.
_DOUBTFUL_NAME = re.compile(r"(?:^|[\s_-])(?:share|social|search|login)(?:$|[\s_-])", re.IGNORECASE)
#: Names that say what a layout has or lacks, not what the element is, and names of elements whose articles are replies or teasers.
_LAYOUT_NAME = re.compile(r"(?<!\S)(?:has|with|without|no)[_-]\S+", re.IGNORECASE)
_ASIDE_NAME = re.compile(r"(?<!\S)(?:(?:\S*[_-])?comments?(?:[_-](?:area|list|section))?|respond|disqus\S*|related\S*)(?!\S)", re.IGNORECASE)
_ASIDE = frozenset("nav footer aside menu dialog".split())
_SPACE = re.compile(r"\s+")

#: What may stand in a head; any other element ends it.
_IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes script style template".split())
_ENDS_P = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr "
    "li main menu nav ol p pre search section summary table ul".split()
)
_CELLS, _ROWS = frozenset("td th caption colgroup".split()), frozenset("tr td th caption colgroup".split())
_PARTS = _ROWS | frozenset("thead tbody tfoot".split())
#: Elements that a start tag ends if their own end tag was left out, and those that it doesn't reach out of.
_IMPLIED = {
    "body": (frozenset(["head"]), frozenset()),
    "li": (frozenset(["li"]), frozenset("ul ol menu dir table td th article section".split())),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), frozenset("dl ul ol table td th article section".split()))),
    **dict.fromkeys(("td", "th"), (_CELLS, frozenset(["tr", "table"]))),
    "tr": (_ROWS, frozenset(["table"])),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_PARTS, frozenset(["table"]))),
    "option": (frozenset(["option"]), frozenset("select datalist optgroup".split())),
    "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select"])),
}
_P = frozenset(["p"]), frozenset("button object template table caption td th".split())

#: words, link share; the same of the block before and after (0 for none); furniture, in an article; kept
LABELLED = """
 1 0.0   0 0.0   0 0.0  0 1  1
 3 0.0   2 1.0   2 1.0  0 1  1
90 0.0  30 0.3   0 0.0  0 1  1
 3 0.3  12 1.0   0 0.0  0 1  1
90 0.3  30 0.3   2 1.0  0 1  1
 1 0.7  40 0.0   2 1.0  0 1  0
 3 0.7  12 1.0  12 1.0  0 1  0
 6 0.7   3 0.0   3 0.0  0 1  1
 6 0.7  30 0.3  30 0.3  0 1  1
 9 0.7   3 0.0   2 1.0  0 1  0
25 0.7   2 1.0  40 0.0  0 1  0
25 1.0   2 1.0   3 0.0  0 1  0
90 1.0   2 1.0  12 1.0  0 1  0
90 1.0   0 0.0  30 0.3  0 1  1
 1 0.0  30 0.3  12 1.0  0 0  1
 1 0.0   2 1.0  12 1.0  0 0  0
 1 0.0   2 1.0  40 0.0  0 0  1
 3 0.0  12 1.0   2 1.0  0 0  0
 6 0.0   2 1.0  12 1.0  0 0  1
 1 0.3   3 0.0   2 1.0  0 0  1
 3 0.3  12 1.0  40 0.0  0 0  1
 3 0.3   2 1.0   2 1.0  0 0  0
 3 0.3   0 0.0  12 1.0  0 0  1
 9 0.3   2 1.0  12 1.0  0 0  1
 3 0.7  30 0.3  30 0.3  0 0  0
90 0.7   0 0.0   0 0.0  0 0  1
 1 1.0   0 0.0  40 0.0  0 0  0
 9 0.3  30 0.3  12 1.0  1 1  1
90 0.7   3 0.0   0 0.0  1 1  0
25 1.0   3 0.0   2 1.0  1 1  0
 3 0.0   3 0.0   0 0.0  1 0  0
25 0.3   2 1.0   3 0.0  1 0  1
 9 0.7   0 0.0  30 0.3  1 0  0
25 0.7  30 0.3  40 0.0  1 0  0
25 1.0  40 0.0  40 0.0  1 0  0
 1 0.7   0 0.0  40 0.0  2 1  0
 9 0.7  40 0.0   2 1.0  2 1  0
 9 0.7  12 1.0   2 1.0  2 1  0
 3 1.0  30 0.3  12 1.0  2 1  0
 3 0.0  40 0.0  12 1.0  2 0  0
25 0.0  40 0.0   3 0.0  2 0  0
90 0.0  12 1.0  30 0.3  2 0  0
 6 0.3   2 1.0  40 0.0  2 0  0
25 0.3  12 1.0   2 1.0  2 0  0
"""


class _Open(NamedTuple):
    """An open element; all but the tag also hold for what is inside it."""

    tag: str = ""
    silent: bool = False
    furniture: int = 0  # number of the innermost furniture element, 0 for none
    article: int = 0  # the same for article and main elements
    aside: bool = False


class _Blocks(HTMLParser):
    """Collects (text, linked words, furniture element, article element) of each block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.open: list[_Open] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where the elements of a tag lie in ``open``
        self.blocks_open: list[int] = []  # the same for all but inline elements
        self.around, self.doubtful = [0], [False]  # of each furniture element, the one around it, and whether its name is doubtful
        self.articles = [_Open()]

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            inside = self.open[-1] if self.open else _Open()
            self.blocks.append((text, self.linked, inside.furniture, inside.article))
        self.parts, self.linked = [], 0

    def _close_from(self, k: int) -> None:
        for element in self.open[k:]:
            self.places[element.tag].pop()
        del self.open[k:]
        while self.blocks_open and self.blocks_open[-1] >= k:
            self.blocks_open.pop()

    def _end_implied(self, ended: frozenset[str], borders: frozenset[str]) -> None:
        """End the outermost of the ``ended`` elements that are open within the nearest border."""
        there = [places for tag in ended if (places := self.places.get(tag))]
        if there:
            border = max((places[-1] for tag in borders if (places := self.places.get(tag))), default=-1)
            inside = [places[k] for places in there if (k := bisect(places, border)) < len(places)]
            if inside:
                self._close_from(min(inside))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        elif tag == "br":
            self.parts.append(" ")
        if self.open and self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self._close_from(len(self.open) - 1)
        if tag in _ENDS_P:
            self._end_implied(*_P)
        if tag in _IMPLIED:
            self._end_implied(*_IMPLIED[tag])
        if tag in VOID:
            return
        _, silent, furniture, article, aside = self.open[-1] if self.open else _Open()
        named = _LAYOUT_NAME.sub("", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        certain = tag in FURNITURE or _FURNITURE_NAME.search(named)
        if tag not in ("html", "body", "article", "main") and (certain or _DOUBTFUL_NAME.search(named)):
            self.around.append(furniture)
            self.doubtful.append(not certain)
            furniture = len(self.around) - 1
        if tag not in ("html", "body", "main"):
            aside = aside or tag in _ASIDE or bool(_ASIDE_NAME.search(named))
        if tag in MAIN:
            article = len(self.articles)
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks_open.append(len(self.open))
        self.open.append(_Open(tag, silent or tag in SILENT, furniture, article, aside))
        if tag in MAIN:
            self.articles.append(self.open[-1])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        places = self.places.get(tag)
        if places and not (tag in INLINE and self.blocks_open and places[-1] < self.blocks_open[-1]):
            self._close_from(places[-1])

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].tag == "head" and data.strip():
            self._close_from(len(self.open) - 1)
        if not (self.open and self.open[-1].silent):
            self.parts.append(data)
            if self.places.get("a"):
                self.linked += len(data.split())

    def close(self) -> None:
        super().close()
        self._end_block()

    def wrappers(self) -> set[int]:
        """The furniture elements around the page's main article, and 0.

        That article has more words of its own than any other, and than all
        text outside articles and furniture; replies and teasers don't count.
        """
        own, free = [0] * len(self.articles), 0
        for text, linked, furniture, article in self.blocks:
            words = max(len(text.split()) - linked, 0)
            if article and furniture == self.articles[article].furniture and not self.articles[article].aside:
                own[article] += words
            elif not article and not furniture:
                free += words
        most = max(range(len(own)), key=own.__getitem__)
        found, k = {0}, self.articles[most].furniture if own[most] > free else 0
        while k:
            found.add(k)
            k = self.around[k]
        return found


def page_blocks(html: str | None) -> list[list]:
    """[text, linked words, furniture, in an article] of each text block, in page order; null has none.

    Furniture is 2, 1 if all names that say so are doubtful, or 0. What wraps the
    page's main article is none, whatever its name.
    """
    parser = _Blocks()
    parser.feed((html or "").removesuffix("<"))  # a page cut off there has begun a tag, not a text
    parser.close()
    wrappers, degree = parser.wrappers(), [0]
    for k in range(1, len(parser.around)):
        degree.append(0 if k in wrappers else max(degree[parser.around[k]], 1 if parser.doubtful[k] else 2))
    return [[text, linked, degree[furniture], article > 0] for text, linked, furniture, article in parser.blocks]


def _features(blocks: list[list]) -> np.ndarray:
    words = np.array([len(b[0].split()) for b in blocks], float)
    share = np.minimum(np.array([b[1] for b in blocks]) / words, 1)
    around = lambda x: (np.concatenate([[0], x[:-1]]), np.concatenate([x[1:], [0]]))
    (before, after), (share_before, share_after) = around(words), around(share)
    flags = np.array([b[2:] for b in blocks], float).T
    return np.stack([words, share, before, share_before, after, share_after, *flags], 1)


def _grow(x: np.ndarray, y: np.ndarray) -> tuple | bool:
    """(feature, limit, tree up to it, tree above) by least Gini impurity, until leaves are pure."""
    best = None
    for k in range(x.shape[1]):
        values = np.unique(x[:, k])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, k] <= limit
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, k, limit, low
    if best is None or not 0 < y.sum() < len(y):
        return bool(y.mean() > 0.5)
    _, k, limit, low = best
    return k, limit, _grow(x[low], y[low]), _grow(x[~low], y[~low])


@functools.cache
def block_tree() -> tuple | bool:
    """The tree trained on the labelled blocks."""
    rows = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return _grow(rows[:, :-1], rows[:, -1])


def _decide(tree: tuple | bool, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    k, limit, low, high = tree
    return np.where(x[:, k] <= limit, _decide(low, x), _decide(high, x))


def main_text(html: str | None) -> str:
    """The blocks that the tree keeps, joined by a blank line; empty if there is none."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    keep = _decide(block_tree(), _features(blocks))
    return "\n\n".join(b[0] for b, k in zip(blocks, keep, strict=True) if k)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html, any others).

    Null and empty html has an empty text. Repeated rows are returned each time,
    and an empty table gives an empty result.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [main_text(h) for h in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"].astype("Int64"), "url": frame["url"], "text": text, "n_chars": [len(t) for t in text]})

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
