"""The main text of web pages by a linear-chain conditional random field.

A page becomes a sequence of leaf blocks: runs of text without a block-level tag
inside.  Each block has features of its ancestors (tags, words of class, id and
role) and of its text (length, share of links, punctuation).  The field has one
weight for each feature and one for each pair of neighbouring labels, and
Viterbi's algorithm finds the likeliest labels of a page.

Training pages are the hand-labelled ones and a bounded sample of the given pages.
In the latter an ``article`` or ``main`` element says what the main text is.
Each of these is also seen without that element, so that pages that lack it can be
read too.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.llm.batches import text_slices
from bidflow.llm.labelled_pages import PAGES
from bidflow.session import ship_code

#: Pages of the table that the field is trained on, at most.
FIT_PAGES = 300

_MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is no markup; it goes on to their end tag.
_RAW = frozenset("script style title textarea iframe".split())
_UNSEEN = frozenset("template noscript select option svg object".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of the given kinds, up to the nearest of ``_SCOPES``.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
_ENDS |= dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot"})
_SCOPES = frozenset("ul ol menu dl table article aside footer header main nav section".split())
_MAIN, _ASIDE = {"article", "main"}, {"nav", "aside", "footer", "header", "form"}
#: Elements that are nested deeper count as the one at this depth.
MAX_DEPTH = 512


@dataclass(frozen=True)
class Place:
    """An element that holds blocks, with the tags and attribute words of it and all around it."""

    tag: str = ""
    around: Place | None = None
    tags: frozenset[str] = frozenset()
    words: frozenset[str] = frozenset()
    depth: int = 0

    def inside(self, tag: str, words: set[str]) -> Place:
        if self.depth == MAX_DEPTH:
            return self
        # equal sets are shared, so a long row of nested elements takes little memory
        tags = self.tags if tag in self.tags else self.tags | {tag}
        return Place(tag, self, tags, self.words if words <= self.words else self.words | words, self.depth + 1)


@dataclass
class Block:
    text: str
    place: Place
    linked: int = 0  # characters inside links
    marked: bool = False  # labelled as main text by hand


@dataclass
class _Open:
    """An open element; an unseen one has the place of the seen ones around it."""

    tag: str
    place: Place
    unseen: bool
    marked: bool


@dataclass
class _Reader:
    """Collects the leaf blocks of one page."""

    blocks: list[Block] = field(default_factory=list)
    stack: list[_Open] = field(default_factory=lambda: [_Open("", Place(), False, False)])
    open: Counter[str] = field(default_factory=Counter)  # tags on the stack
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self, piece: str) -> None:
        if piece and not self.stack[-1].unseen:
            self.parts.append(piece)
            if self.open["a"]:
                self.linked += len(piece)

    def close_block(self) -> None:
        if self.parts:
            text = " ".join(html.unescape("".join(self.parts)).split())
            if text:
                self.blocks.append(Block(text, self.stack[-1].place, self.linked, self.stack[-1].marked))
        self.parts, self.linked = [], 0

    def end(self, at: int) -> None:
        """Close the elements from this position of the stack on."""
        self.open.subtract(x.tag for x in self.stack[at:])
        del self.stack[at:]

    def end_open(self, kinds: frozenset[str]) -> None:
        """Close the innermost elements, as far as they are of these kinds or inline."""
        at = len(self.stack) - 1
        while any(self.open[kind] for kind in kinds):
            if self.stack[at].tag in kinds:
                self.end(at)
            elif self.stack[at].tag not in _INLINE:
                break
            at -= 1

    def end_item(self, kinds: set[str]) -> None:
        """Close an open item or cell, which needs no end tag."""
        at = len(self.stack) - 1
        while any(self.open[kind] for kind in kinds) and self.stack[at].tag not in _SCOPES:
            if self.stack[at].tag in kinds:
                self.end(at)
                break
            at -= 1

    def open_tag(self, tag: str, attributes: str) -> None:
        block = tag not in _INLINE and tag not in _UNSEEN
        if block or tag == "option":  # options often have no end tag
            self.end_open(frozenset({"option"}))
        if block and not self.stack[-1].unseen:
            self.close_block()
            self.end_open(_CLOSED_BY_BLOCK)  # a block ends an open paragraph
            self.end_item(_ENDS.get(tag, set()))
        if tag == "br" and not self.stack[-1].unseen:
            self.parts.append(" ")
        if tag not in _EMPTY:
            around = self.stack[-1]
            place, unseen = around.place, around.unseen or tag in _UNSEEN
            if block and not unseen:
                found = " ".join("".join(m[1:]) for m in _ATTRIBUTE.findall(attributes)) if attributes else ""
                place = place.inside(tag, set(re.findall("[a-z]+", found.lower())))
            self.stack.append(_Open(tag, place, unseen, around.marked or (not unseen and "data-main" in attributes)))
            self.open[tag] += 1

    def close_tag(self, tag: str) -> None:
        opened = len(self.stack)
        for at in range(len(self.stack) - 1, 0, -1) if self.open[tag] else ():
            if self.stack[at].tag == tag:
                opened = at
                break
            if tag in _INLINE and self.stack[at].tag not in _INLINE:
                break
        outside = opened < len(self.stack) and not self.stack[opened].unseen
        if tag not in _INLINE and (outside or not self.stack[-1].unseen):
            self.close_block()
        self.end(opened)


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without scripts, styles, titles and comments in the markup."""
    reader, at = _Reader(), 0
    while found := _MARKUP.search(page, at):
        reader.text(page[at : found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if found[1]:
            reader.close_tag(tag)
        elif tag in _RAW:
            if not found[0].endswith("/>"):
                end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag and not (tag in _UNSEEN and found[0].endswith("/>")):
            reader.open_tag(tag, found[3])
    reader.text(page[at:])
    reader.close_block()
    return reader.blocks


def features(block: Block, hidden: frozenset[str] = frozenset()) -> list[str]:
    """Names of a block's features, as if ``hidden`` tags weren't there."""
    place, text = block.place, block.text
    nearest = place
    while nearest.tag in hidden:
        nearest = nearest.around
    return [
        "any",
        *(f"in {tag}" for tag in place.tags - hidden),
        f"tag {nearest.tag}",
        *(f"word {w}" for w in place.words),
        f"length {min(8, len(text).bit_length())}",
        f"links {min(4, 4 * block.linked // len(text))}",
        f"stops {text[-1] in '.!?:'} {',' in text}",
    ]


@dataclass
class Field:
    """Weights of features for main text, and of neighbouring labels (before, after)."""

    weights: dict[str, float] = field(default_factory=dict)
    pairs: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, page: list[list[str]]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in names) for names in page]

    def decode(self, page: list[list[str]]) -> list[int]:
        """The likeliest labels: 1 for main text."""
        best, back = (0.0, 0.0), []
        for at, score in enumerate(self.scores(page)):
            if not at:
                best = 0.0, score
                continue
            ways = [[best[a] + self.pairs[a][b] for a in (0, 1)] for b in (0, 1)]
            back.append([int(w[1] > w[0]) for w in ways])
            best = max(ways[0]), max(ways[1]) + score
        label = int(best[1] > best[0])
        labels = [label]
        for step in reversed(back):
            label = step[label]
            labels.append(label)
        return labels[::-1] if page else []

    def learn(self, page: list[list[str]], labels: list[int], rate: float) -> None:
        """One step up the gradient of the labels' log-likelihood."""
        scores, n = self.scores(page), len(page)
        ahead, behind = [(0.0, scores[0])], [(0.0, 0.0)] * n
        for t in range(1, n):
            ahead.append(tuple(_log_sum(*(ahead[-1][a] + self.pairs[a][b] for a in (0, 1))) + b * scores[t] for b in (0, 1)))
        for t in range(n - 2, -1, -1):
            behind[t] = tuple(_log_sum(*(self.pairs[a][b] + b * scores[t + 1] + behind[t + 1][b] for b in (0, 1))) for a in (0, 1))
        total = _log_sum(*ahead[-1])
        change = [[0.0, 0.0], [0.0, 0.0]]
        for t in range(1, n):
            for a in (0, 1):
                for b in (0, 1):
                    chance = math.exp(ahead[t - 1][a] + self.pairs[a][b] + b * scores[t] + behind[t][b] - total)
                    change[a][b] += (labels[t - 1] == a and labels[t] == b) - chance
        for t in range(n):
            step = rate * (labels[t] - math.exp(ahead[t][1] + behind[t][1] - total))
            for name in page[t]:
                self.weights[name] = self.weights.get(name, 0.0) * (1 - rate / 1000) + step
        for a in (0, 1):
            for b in (0, 1):
                self.pairs[a][b] += rate * change[a][b]


def _log_sum(a: float, b: float) -> float:
    top = max(a, b)
    return top + math.log(math.exp(a - top) + math.exp(b - top))


def fit(pages: list[str], epochs: int = 20, rate: float = 0.1) -> Field:
    """Train on the hand-labelled pages and on those of ``pages`` that mark their main text."""
    examples = []
    for page in PAGES:
        blocks = leaf_blocks(page)
        examples += [([features(b) for b in blocks], [int(b.marked) for b in blocks])] * 5
    for blocks in map(leaf_blocks, pages):
        labels = [int(bool(b.place.tags & _MAIN) and not b.place.tags & _ASIDE) for b in blocks]
        if any(labels):
            examples += [([features(b, hidden) for b in blocks], labels) for hidden in (frozenset(), frozenset(_MAIN))]
    model = Field()
    for epoch in range(epochs):
        for page, labels in examples:
            model.learn(page, labels, rate / (1 + epoch))
    return model


def train(pages: DataFrame, max_pages: int = FIT_PAGES) -> Field:
    """Fit on at most ``max_pages`` different pages (``html``), those that hash lowest.

    The hashes are chosen first, so only these pages reach the driver.
    """
    hashed = pages.filter("html IS NOT NULL").select(F.xxhash64("html").alias("hash"), "html")
    lowest = [r.hash for r in hashed.select("hash").distinct().orderBy("hash").limit(max_pages).collect()]
    if not lowest:
        return fit([])
    sample = hashed.filter(F.col("hash") <= lowest[-1]).groupBy("hash").agg(F.any_value("html").alias("html"))
    return fit([r.html for r in sorted(sample.collect())])


def main_text(page: str, model: Field) -> str:
    blocks = leaf_blocks(page)
    return "\n".join(b.text for b, main in zip(blocks, model.decode([features(b) for b in blocks])) if main)


def extract(pages: DataFrame, model: Field, id_col: str = "page_id") -> DataFrame:
    """``id_col``, url and text of every row: the main blocks, joined by line feeds.

    Null or empty ``html`` gives empty text.
    """
    spark = pages.sparkSession
    ship_code(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [main_text(x, model) for x in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("id"), "url", F.col("html").cast("string").alias("html"))
    types = [rows.schema[c].dataType.simpleString() for c in ("id", "url")]
    return rows.mapInArrow(run, f"id {types[0]}, url {types[1]}, text string").withColumnRenamed("id", id_col)
