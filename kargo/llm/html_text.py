"""Main text of web pages: a decision tree over flat text blocks.

A page is cut into blocks wherever an element starts or ends that is not part of
running text.  A block is described by its words and the share of them inside
links, by the same of the blocks before and after it, and by what the elements
around it are for.  A decision tree, trained on the labelled parts in
``page_samples``, tells main text from menus, notices, adverts and the like.

Character references are decoded, white space in a block becomes one space, and
the blocks that stay are joined in page order by line ends.  Tags are found in one
pass over the page, so the time grows with its length whatever is left open in it.

Defined cases: a null or empty page has an empty text; an open comment, tag,
script or style reaches to the end of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kargo.llm.page_samples import PAGES

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

# Elements within running text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements whose content is no markup, and elements that are never read.
RAW = {name: re.compile(f"</{name}", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp")}
UNREAD = frozenset("button canvas datalist math noscript object select svg template".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNNESTED = frozenset("dd dt li option p td th tr".split())  # a new one ends the open one
MAIN = frozenset(["article", "main"])
ASIDE = frozenset("aside dialog footer menu nav".split())
# Words in the class, id or role of an element that holds no main text, or holds it.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login menu nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
MAIN_WORDS = frozenset("article content entry main post story".split())
LAYOUT_WORDS = frozenset("has no with without".split())


@dataclass
class Block:
    text: str
    words: int
    linked: int
    in_main: bool
    in_aside: bool
    heading: bool
    start: int


@dataclass(frozen=True)
class Place:
    """What the open elements around a block are for."""

    in_main: bool = False
    in_aside: bool = False
    unread: bool = False
    lasting: bool = False  # in an aside that main text inside does not end

    def inside(self, name: str, attributes: str, first: bool) -> Place:
        """The place within a further element; ``first`` if no text came before it."""
        if self.unread or name in UNREAD:
            return Place(unread=True)
        words = set()
        if name not in ("html", "body") and "=" in attributes:
            words = set(re.findall("[a-z]+", " ".join(NAMED.findall(attributes)).lower()))
        if name in ASIDE:
            return Place(self.in_main, True, lasting=True)
        if name in MAIN:
            return Place(True, self.lasting, lasting=self.lasting)
        named_aside = LAYOUT_WORDS.isdisjoint(words) and not ASIDE_WORDS.isdisjoint(words)
        if named_aside or (name == "header" and not self.in_main) or (name == "form" and not first):
            return Place(self.in_main, True, lasting=self.lasting)
        if not MAIN_WORDS.isdisjoint(words) and not self.in_aside:
            return Place(True, lasting=self.lasting)
        return self


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page that hold a word, in page order."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked, in_link, heading, start, at = 0, False, False, 0, 0
    around = [("", Place())]  # open elements that can hold blocks
    open_names: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal linked, parts
        words = unescape("".join(parts)).split() if parts else []
        place = around[-1][1]
        if words and not place.unread:
            blocks.append(Block(" ".join(words), len(words), linked, place.in_main, place.in_aside, heading, start))
        parts, linked = [], 0

    while at < len(page):
        tag = MARKUP.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            if not parts:
                start = at
            parts.append(text)
            if in_link:
                linked += len(text.split())
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not tag["end"]
            elif name == "br":
                parts.append(" ")
            continue
        close_block()
        in_link = False
        if name in RAW:
            if not tag["end"]:
                end = RAW[name].search(page, at)
                at = end.start() if end else len(page)
        elif tag["end"]:
            while open_names[name]:
                closed, _ = around.pop()
                open_names[closed] -= 1
                if closed == name:
                    break
            heading = False
        elif name not in EMPTY:
            if name in UNNESTED and around[-1][0] == name:
                around.pop()
                open_names[name] -= 1
            heading = len(name) == 2 and name[0] == "h" and name[1].isdigit()
            around.append((name, around[-1][1].inside(name, tag["attributes"], not blocks)))
            open_names[name] += 1
    close_block()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: what surrounds it, and words and link density of itself, the one before and the one after."""
    around = np.array([-1 if b.in_aside else int(b.in_main) for b in blocks], float).reshape(-1, 1)
    heading = np.array([b.heading for b in blocks], float).reshape(-1, 1)
    own = np.array([(b.words, min(1.0, b.linked / b.words)) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    return np.hstack([around, own, np.vstack([edge, own[:-1]])[: len(own)], np.vstack([own[1:], edge])[: len(own)], heading])


@dataclass
class DecisionTree:
    """Splits by one feature each; a leaf holds the share of main text among its samples."""

    share: float
    feature: int = 0
    limit: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, depth: int = 8, least: int = 1) -> DecisionTree:
        """Split where the Gini impurity falls most, down to ``depth`` levels and ``least`` samples a leaf."""
        share, best = float(labels.mean()), None
        if depth and 0 < share < 1:
            for feature in range(rows.shape[1]):
                values = np.unique(rows[:, feature])
                for limit in (values[1:] + values[:-1]) / 2:
                    low = rows[:, feature] < limit
                    sides = labels[low], labels[~low]
                    if min(map(len, sides)) >= least:
                        impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
                        if best is None or impurity < best[0] - 1e-12:
                            best = impurity, feature, limit, low
        if best is None:
            return cls(share)
        _, feature, limit, low = best
        grow = lambda side: cls.fit(rows[side], labels[side], depth - 1, least)
        return cls(share, feature, float(limit), grow(low), grow(~low))

    def is_main(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(rows), self.share > 0.5)
        low = rows[:, self.feature] < self.limit
        out = np.empty(len(rows), bool)
        out[low], out[~low] = self.low.is_main(rows[low]), self.high.is_main(rows[~low])
        return out


def trained_tree(pages: list[list[tuple[bool, str]]] = PAGES) -> DecisionTree:
    """Decision tree for pages whose parts are labelled."""
    rows, labels = [], []
    for parts in pages:
        blocks = blocks_of("".join(part for _, part in parts))
        ends = np.cumsum([len(part) for _, part in parts])
        rows.append(features(blocks))
        labels += [parts[int(np.searchsorted(ends, block.start, "right"))][0] for block in blocks]
    return DecisionTree.fit(np.vstack(rows), np.array(labels, float))


def page_text(page: str | None, tree: DecisionTree) -> str:
    blocks = blocks_of(page or "")
    return "\n".join(b.text for b, main in zip(blocks, tree.is_main(features(blocks))) if main) if blocks else ""


def main_text(page: Column, tree: DecisionTree | None = None) -> Column:
    """Main text of each page; ``tree`` defaults to that of the built-in samples."""
    tree = tree or trained_tree()

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(page.as_py(), tree) for page in pages], pa.string())

    return extract(page)
