"""Extract the main text of web pages from flat text blocks.

A page becomes a flat list of text blocks.  Each block is described by its word count, its link
density (the share of its words inside links), the same two figures of the blocks before and
after it, and the kind of container that encloses it.  A decision tree for each kind, trained here
on the small table ``LABELLED``, tells article text from the rest.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shredkit.llm.batches import small_batches

# elements that begin and end a block of text
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# elements whose text readers never see as prose
SILENT = frozenset("script style noscript template head title svg math iframe object select option textarea button datalist".split())
CONTAINERS = frozenset(
    "article aside body details dialog div dl fieldset figure footer form header main menu nav ol search section table td ul li".split()
)
AROUND = frozenset("nav aside footer form menu search dialog fieldset header".split())
# words in class, id and role attributes that name page furniture, and those that name the article
AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline complementary "
    "consent contentinfo cookie cookies footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo promotion recommended related search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments discussion disqus replies reply respond".split())
COMMENTS = -2  # the zone of reader comments, which an article element inside doesn't leave
ARTICLE_NAMES = frozenset("article main story articlebody entry post".split())


class Block(NamedTuple):
    text: str
    zone: int  # 1 inside an article, -1 inside page furniture, 0 elsewhere
    words: int
    links: float  # share of words inside links


class Blocks(HTMLParser):
    """Collects the text blocks of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.anchors = 0
        self.silent: list[str] = []
        self.open: list[tuple[str, int]] = []

    def close_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            zone = max(-1, self.open[-1][1]) if self.open else 0
            self.blocks.append(Block(" ".join(words), zone, len(words), min(1.0, self.linked / len(words))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in SILENT:
            self.silent.append(tag)
            return
        if tag in BLOCKS:
            self.close_block()
            if tag == "body":
                self.silent = []  # an unclosed head ends here
        if tag == "a":
            self.anchors += 1
        elif tag == "br":
            self.parts.append(" ")
        if tag in CONTAINERS:
            self.open.append((tag, self.zone(tag, attrs)))

    def zone(self, tag, attrs) -> int:
        outer = self.open[-1][1] if self.open else 0
        if outer == COMMENTS:
            return COMMENTS
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        whole, parts = set(named.split()), set(re.split(r"[\W_]+", named))
        if (whole if tag in ("article", "main", "body") else parts) & COMMENT_NAMES:
            return COMMENTS
        if tag in ("article", "main"):
            return 1
        if tag == "header" and outer == 1 and not parts & AROUND_NAMES:
            return 1  # an article's own heading
        if tag in AROUND or tag != "body" and parts & AROUND_NAMES:
            return -1
        return 1 if outer == 0 and parts & ARTICLE_NAMES else outer

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCKS:
            self.close_block()
        elif tag == "br":
            self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag in SILENT:
            if tag in self.silent:
                del self.silent[self.silent.index(tag) :]
            return
        if tag in BLOCKS:
            self.close_block()
        if tag == "a":
            self.anchors = max(0, self.anchors - 1)
        if tag in CONTAINERS:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            if self.anchors:
                self.linked += len(data.split())


def page_blocks(html: str) -> list[Block]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.close_block()
    return parser.blocks


# zone, words, links; words and links of the block before and of the one after; whether it is article text.
# The rows are typical blocks of news pages, blogs, forums and shops.
LABELLED = (
    (1, 9, 0.0, 6, 1.0, 60, 0.0, 1),
    (1, 60, 0.0, 9, 0.0, 45, 0.02, 1),
    (1, 1, 0.0, 45, 0.0, 80, 0.0, 1),
    (1, 3, 0.0, 3, 0.0, 12, 0.0, 1),
    (1, 25, 0.3, 40, 0.0, 2, 0.0, 1),
    (1, 8, 1.0, 50, 0.0, 50, 0.0, 1),
    (1, 2, 0.0, 1, 1.0, 0, 0.0, 1),
    (1, 150, 0.05, 0, 0.0, 12, 0.0, 1),
    (1, 2, 0.0, 1, 1.0, 2, 1.0, 1),
    (1, 5, 0.0, 3, 0.0, 4, 1.0, 1),
    (1, 4, 0.0, 0, 0.0, 0, 0.0, 1),
    (-1, 1, 1.0, 0, 0.0, 1, 1.0, 0),
    (-1, 3, 1.0, 1, 1.0, 12, 0.0, 0),
    (-1, 12, 0.0, 1, 1.0, 9, 0.0, 0),
    (-1, 80, 0.0, 60, 0.0, 70, 0.0, 0),
    (-1, 20, 0.1, 45, 0.0, 0, 0.0, 0),
    (-1, 150, 0.05, 12, 0.0, 14, 0.0, 0),
    (-1, 5, 0.0, 80, 0.0, 60, 0.0, 0),
    (-1, 35, 0.0, 3, 0.0, 3, 0.0, 0),
    (0, 60, 0.0, 8, 0.0, 45, 0.0, 1),
    (0, 45, 0.1, 60, 0.0, 30, 0.0, 1),
    (0, 30, 0.0, 5, 1.0, 40, 0.0, 1),
    (0, 100, 0.2, 2, 1.0, 3, 1.0, 1),
    (0, 8, 0.0, 4, 1.0, 60, 0.0, 1),
    (0, 6, 0.0, 60, 0.0, 45, 0.0, 1),
    (0, 4, 0.0, 30, 0.0, 35, 0.0, 1),
    (0, 20, 0.0, 25, 0.0, 22, 0.0, 1),
    (0, 60, 0.0, 45, 0.0, 0, 0.0, 1),
    (0, 35, 0.0, 50, 0.0, 0, 0.0, 1),
    (0, 14, 0.1, 40, 0.0, 0, 0.0, 1),
    (0, 18, 0.0, 30, 0.0, 3, 1.0, 1),
    (0, 40, 0.0, 55, 0.0, 4, 0.0, 1),
    (0, 12, 0.0, 60, 0.0, 3, 0.0, 1),
    (0, 25, 0.2, 5, 0.0, 6, 0.0, 1),
    (0, 20, 0.0, 4, 0.0, 0, 0.0, 1),
    (0, 30, 0.0, 5, 0.0, 0, 0.0, 1),
    (0, 12, 0.0, 5, 0.0, 3, 0.0, 1),
    (0, 10, 0.0, 3, 0.0, 2, 1.0, 1),
    (0, 6, 0.0, 45, 0.0, 0, 0.0, 1),
    (0, 5, 0.0, 40, 0.0, 6, 0.0, 1),
    (0, 3, 0.0, 30, 0.0, 2, 1.0, 1),
    (0, 4, 0.0, 40, 0.0, 5, 1.0, 1),
    (0, 5, 0.0, 12, 0.0, 9, 1.0, 1),
    (0, 10, 0.0, 5, 0.0, 6, 1.0, 1),
    (0, 20, 0.0, 3, 0.0, 4, 1.0, 1),
    (0, 40, 0.0, 12, 0.5, 30, 0.0, 1),
    (0, 15, 0.0, 4, 0.5, 5, 1.0, 1),
    (0, 9, 0.0, 40, 0.0, 0, 0.0, 1),
    (0, 5, 0.0, 11, 0.0, 0, 0.0, 1),
    (0, 5, 0.0, 10, 0.0, 2, 1.0, 1),
    (0, 7, 0.0, 12, 0.0, 3, 1.0, 1),
    (0, 8, 0.0, 25, 0.0, 2, 1.0, 1),
    (0, 7, 0.0, 3, 1.0, 3, 0.0, 1),
    (0, 4, 0.0, 2, 1.0, 50, 0.0, 1),
    (0, 3, 0.0, 0, 0.0, 30, 0.0, 1),
    (0, 5, 0.0, 0, 0.0, 40, 0.0, 1),
    (0, 2, 0.0, 1, 1.0, 20, 0.0, 1),
    (0, 6, 0.0, 4, 0.0, 12, 0.0, 1),
    (0, 6, 0.0, 0, 0.0, 5, 0.0, 1),
    (0, 4, 0.0, 6, 0.0, 5, 0.0, 1),
    (0, 2, 1.0, 0, 0.0, 2, 1.0, 0),
    (0, 3, 1.0, 2, 1.0, 60, 0.0, 0),
    (0, 15, 0.9, 60, 0.0, 3, 1.0, 0),
    (0, 40, 0.8, 2, 1.0, 2, 1.0, 0),
    (0, 6, 0.0, 2, 1.0, 2, 1.0, 0),
    (0, 5, 0.0, 3, 0.5, 4, 1.0, 0),
    (0, 7, 0.0, 5, 0.0, 0, 0.0, 0),
    (0, 4, 0.5, 40, 0.0, 0, 0.0, 0),
    (0, 3, 0.0, 2, 1.0, 0, 0.0, 0),
    (0, 5, 0.0, 4, 0.0, 0, 0.0, 0),
    (0, 6, 0.0, 3, 1.0, 0, 0.0, 0),
    (0, 4, 0.0, 6, 0.0, 0, 0.0, 0),
    (0, 2, 0.0, 0, 0.0, 2, 1.0, 0),
    (0, 4, 0.0, 5, 0.0, 2, 1.0, 0),
)


def grow(rows, depth: int = 8):
    """A tree of ``(feature, limit, at most, above)`` with verdicts as leaves, by least Gini impurity."""
    yes = sum(r[-1] for r in rows)
    if yes in (0, len(rows)) or not depth:
        return 2 * yes >= len(rows)

    def impurity(part):
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            parts = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
            score = impurity(parts[0]) + impurity(parts[1])
            if best is None or score < best[0]:
                best = score, feature, limit, parts
    if best is None:
        return 2 * yes >= len(rows)
    return best[1], best[2], grow(best[3][0], depth - 1), grow(best[3][1], depth - 1)


@lru_cache(maxsize=3)
def tree(zone: int):
    """Each zone has its own tree, so that rows of one zone never decide in another."""
    return grow([row for row in LABELLED if row[0] == zone])


def is_article(features) -> bool:
    node = tree(features[0])
    while not isinstance(node, bool):
        node = node[2] if features[node[0]] <= node[1] else node[3]
    return node


def main_text(html: str | None) -> str:
    """The article text of one page, one line per block; empty if there is none."""
    blocks = page_blocks(html or "")
    none = Block("", 0, 0, 0.0)
    around = [none, *blocks, none]
    return "\n".join(
        b.text for a, b, c in zip(around, around[1:], around[2:]) if is_article((*b[1:], *a[2:], *c[2:]))
    )


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text``: the main text of every page, one output row per input row.

    NULL or empty HTML gives an empty text.  Other columns of ``pages`` are left out.
    """
    pages = pages.select(id_col, url_col, pages[html_col].cast("string").alias("_html"))
    kinds = [f.dataType.simpleString() for f in pages.schema]

    def run(batches):
        for batch in small_batches(batches):
            texts = pa.array([main_text(html) for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], [id_col, url_col, "text"])

    return pages.mapInArrow(run, f"`{id_col}` {kinds[0]}, `{url_col}` {kinds[1]}, text string")
