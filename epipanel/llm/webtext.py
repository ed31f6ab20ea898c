"""Main text of web pages from flat text blocks.

A page is cut into text blocks; a decision tree tells content from boilerplate by
the word counts and link densities of a block and its neighbours and by the kind
of element around it.  The tree is grown from the small labelled table below.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "around")

# Blocks labelled by hand.  Words and link density (0 to 1) of the block, of the
# one before and of the one after; around: -1 inside an element for page
# furniture, 1 inside an article or main element, 0 elsewhere; content or not.
LABELLED_BLOCKS = [
    (2, 1.0, 0, 0.0, 2, 1.0, -1, False),
    (1, 1.0, 1, 1.0, 1, 1.0, -1, False),
    (4, 1.0, 3, 1.0, 5, 0.0, -1, False),
    (9, 0.0, 2, 1.0, 14, 0.0, -1, False),
    (35, 0.0, 1, 1.0, 12, 0.0, -1, False),
    (60, 0.0, 80, 0.0, 0, 0.0, -1, False),
    (12, 0.1, 90, 0.0, 0, 0.0, -1, False),
    (25, 0.0, 40, 0.0, 30, 0.0, -1, False),
    (5, 0.0, 50, 0.0, 5, 0.0, -1, False),
    (7, 0.0, 3, 1.0, 95, 0.0, -1, False),
    (30, 0.0, 70, 0.0, 85, 0.0, -1, False),
    (14, 0.0, 60, 0.0, 50, 0.0, -1, False),
    (80, 0.0, 60, 0.0, 70, 0.0, -1, False),
    (1, 1.0, 1, 1.0, 75, 0.0, -1, False),
    (8, 0.0, 9, 0.0, 60, 0.0, 1, True),
    (70, 0.0, 8, 0.0, 65, 0.0, 1, True),
    (2, 0.0, 60, 0.0, 75, 0.0, 1, True),
    (1, 0.0, 0, 0.0, 0, 0.0, 1, True),
    (3, 0.0, 2, 1.0, 9, 0.0, 1, True),
    (5, 0.0, 3, 0.0, 4, 0.0, 1, True),
    (4, 0.0, 3, 0.0, 2, 0.0, 1, True),
    (12, 0.0, 3, 0.0, 2, 0.0, 1, True),
    (2, 0.0, 12, 0.0, 3, 0.0, 1, True),
    (3, 0.0, 14, 0.0, 1, 0.0, 1, True),
    (45, 0.2, 30, 0.0, 12, 0.0, 1, True),
    (30, 0.3, 45, 0.0, 0, 0.0, 1, True),
    (6, 1.0, 50, 0.0, 6, 1.0, 1, False),
    (3, 1.0, 6, 1.0, 4, 1.0, 1, False),
    (40, 0.0, 12, 0.0, 55, 0.0, 0, True),
    (22, 0.0, 4, 0.0, 2, 0.0, 0, True),
    (20, 0.0, 2, 0.0, 0, 0.0, 0, True),
    (24, 0.0, 25, 0.0, 20, 0.0, 0, True),
    (4, 0.0, 14, 0.0, 23, 0.0, 0, True),
    (2, 0.0, 23, 0.0, 20, 0.0, 0, True),
    (90, 0.1, 40, 0.0, 60, 0.0, 0, True),
    (28, 0.0, 3, 1.0, 44, 0.0, 0, True),
    (6, 0.0, 50, 0.0, 70, 0.0, 0, True),
    (7, 0.0, 4, 0.0, 48, 0.0, 0, True),
    (18, 0.0, 60, 0.0, 3, 0.0, 0, True),
    (3, 0.0, 2, 1.0, 2, 1.0, 0, False),
    (5, 0.0, 3, 0.0, 4, 0.0, 0, False),
    (4, 0.0, 3, 0.0, 2, 0.0, 0, False),
    (12, 0.0, 3, 0.0, 2, 0.0, 0, False),
    (3, 0.0, 14, 0.0, 1, 0.0, 0, False),
    (8, 0.9, 40, 0.0, 5, 0.8, 0, False),
    (25, 0.8, 20, 0.7, 22, 0.9, 0, False),
    (12, 1.0, 60, 0.0, 11, 1.0, 0, False),
    (4, 0.5, 3, 1.0, 2, 0.0, 0, False),
]

# Elements whose content is never text of the page.
_UNSEEN = "script|style|noscript|template|title|svg|iframe|object|textarea|select|button"
# A head may lack its end tag; then only the elements above are taken out of it.
_HEAD = r"<head(?=[\s>])(?:[^<]|<(?!body\b|/head\b))*+</head\s*>"
_SKIP = re.compile(rf"<!--.*?(?:-->|\Z)|{_HEAD}|<({_UNSEEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.I | re.S)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>")
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav header footer aside form menu dialog".split())
_MAIN = frozenset("article main".split())
_HINT = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# "has-sidebar" or "layout-with-sidebar" tells what else is on the page, not what the element is.
_NAMED_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!with[_-])(?<!\bno[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)


def text_blocks(page: str) -> list[tuple[str, int, float, int]]:
    """Blocks of a page in order: text, words, link density and what surrounds it (see ``LABELLED_BLOCKS``)."""
    page = _SKIP.sub(" ", page)
    found: list[tuple[str, int, float, list[_Element]]] = []
    parts: list[str] = []
    linked, link_depth = 0, 0
    opened: list[_Element] = []
    main_began = False

    def close_block() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            found.append((" ".join(words), len(words), min(1.0, linked / len(words)), opened.copy()))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if link_depth:
            linked += len(text.split())

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            add(page[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name in _INLINE:
            if name == "a":
                link_depth = max(0, link_depth - 1) if closing else 1
            elif name == "br":
                parts.append(" ")
            if name not in ("span", "a") or not attributes:
                continue
        if name not in _INLINE:
            close_block()
            link_depth = 0
        if closing:
            for depth in range(len(opened) - 1, -1, -1):
                if opened[depth].name == name:
                    del opened[depth:]
                    break
        elif name not in _VOID and name not in _INLINE and not attributes.endswith("/"):
            if name in _MAIN:
                # What holds the main element or the page's first article is a wrapper, whatever its
                # name.  Later articles can be comments or teasers, so there the name counts.
                if name == "main" or not main_began:
                    for element in opened:
                        if element.only_named:
                            element.kind = 0
                main_began |= all(element.kind != -1 for element in opened)
            in_main = any(element.kind == 1 for element in opened)
            opened.append(_Element(name, attributes, in_main))
    if at < len(page):
        add(page[at:].partition("<")[0] if re.match(r"[^<]*<[a-zA-Z/!][^>]*\Z", page[at:]) else page[at:])
    close_block()
    return [(*block, _around(elements)) for *block, elements in found]


class _Element:
    """An open element: ``kind`` is -1 for page furniture, 1 for an article or main element, else 0."""

    __slots__ = ("kind", "name", "only_named")

    def __init__(self, name: str, attributes: str, in_main: bool):
        self.name, self.kind, self.only_named = name, int(name in _MAIN), False
        if name in ("html", "head", "body") or name in _MAIN or (name == "header" and in_main):
            return
        if name in _FURNITURE:
            self.kind = -1
        elif attributes and any(_NAMED_FURNITURE.search("".join(filter(None, hint))) for hint in _HINT.findall(attributes)):
            self.kind, self.only_named = -1, True


def _around(elements: list[_Element]) -> int:
    """Furniture inside an article is furniture; an article's own header is not."""
    kinds = {element.kind for element in elements}
    return -1 if -1 in kinds else int(1 in kinds)


def neighbour_features(blocks: list[tuple[str, int, float, int]]) -> np.ndarray:
    """One row per block with the columns of ``FEATURES``."""
    own = np.array([block[1:3] for block in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    around = np.array([[block[3]] for block in blocks], float).reshape(-1, 1)
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), around])


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A binary decision tree by Gini impurity: (feature, threshold, left, right) or a label."""
    if depth == 0 or labels.all() or not labels.any():
        return bool(labels.mean() >= 0.5)
    best = None
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            left = features[:, feature] <= threshold
            impurity = sum(side.size * side.mean() * (1 - side.mean()) for side in (labels[left], labels[~left]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(threshold), left)
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold, left = best
    return feature, threshold, grow_tree(features[left], labels[left], depth - 1), grow_tree(features[~left], labels[~left], depth - 1)


def train_block_tree(labelled: list[tuple] = LABELLED_BLOCKS) -> tuple | bool:
    table = np.array([row[:-1] for row in labelled], float)
    return grow_tree(table, np.array([row[-1] for row in labelled], float))


def predict(tree: tuple | bool, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    feature, threshold, left, right = tree
    return np.where(features[:, feature] <= threshold, predict(left, features), predict(right, features))


def main_text(page: str | None, tree: tuple | bool) -> str:
    """The content blocks of a page joined by an empty line; empty if there are none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    return "\n\n".join(block[0] for block, content in zip(blocks, predict(tree, neighbour_features(blocks)), strict=True) if content)


def extract_text(pages: DataFrame, *, labelled: list[tuple] = LABELLED_BLOCKS) -> DataFrame:
    """``pages`` with ``html`` replaced by its main ``text`` and the text's code points ``n_chars``.

    Every row gives one row; a null or empty ``html``, or one without content, has
    an empty text.  Existing columns named ``text`` or ``n_chars`` are replaced.
    """
    tree = train_block_tree(labelled)
    pages = pages.drop("text", "n_chars")
    kept = [c for c in pages.columns if c != "html"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [main_text(page, tree) for page in rows.column("html").to_pylist()]
                columns = [*(rows.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "text", "n_chars"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema if f.name != "html")
    return pages.mapInArrow(extract, f"{fields}text string, n_chars long")
