"""Main text of web pages by a linear-chain conditional random field over their leaf blocks.

A block's features are the elements that enclose it, its length, punctuation
and share of links. The field weighs them together with the roles of the
neighbouring blocks, and the Viterbi path through a page says which blocks
belong to the article. Weights are learned from labelled layouts in which
texts of the pages at hand are set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.batches import map_texts
from shoplake.llm.html_blocks import Block, Element, leaf_blocks
from shoplake.llm.page_layouts import LayoutMaker


def own_features(block: Block) -> list[str]:
    """What a block's text and the words of its innermost element say."""
    words = block.text.count(" ") + 1
    return [*("in " + w for w in (block.inside.words if block.inside else ())), f"words {min(words.bit_length(), 6)}", f"links {round(3 * block.linked)}",
            f"end {block.text[-1] if block.text[-1] in '.!?:,' else ''}", "©" if "©" in block.text else "no ©"]


def block_features(block: Block) -> list[str]:
    """A block's own features and the words of all enclosing elements."""
    found, element = own_features(block), block.inside
    while element:
        found += element.new
        element = element.around
    return found


@dataclass(frozen=True)
class BlockField:
    """Weights of a field with the labels 0 (other) and 1 (article)."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def enclosing(self, element: Element | None, known: dict[Element | None, float]) -> float:
        """The weight of all words around a block; ``known`` keeps that of each element for the blocks to come."""
        way = []
        while element not in known:
            way.append(element)
            element = element.around
        for inner in reversed(way):
            known[inner] = known[inner.around] + sum(self.weights.get(w, 0.0) for w in inner.new)
        return known[way[0] if way else element]

    def decode(self, blocks: Sequence[Block]) -> list[int]:
        """The labels of the most probable path (Viterbi); on a tie, label 0."""
        best, back, known = (0.0, 0.0), [], {None: 0.0}
        for block in blocks:
            fit = self.enclosing(block.inside, known) + sum(self.weights.get(f, 0.0) for f in own_features(block))
            ways = [[best[a] + self.moves[a][b] for a in (0, 1)] for b in (0, 1)]
            back.append([int(w[1] > w[0]) for w in ways])
            best = max(ways[0]), max(ways[1]) + fit
        labels = [int(best[1] > best[0])]
        for choice in back[:0:-1]:
            labels.append(choice[labels[-1]])
        return labels[::-1] if blocks else []


def train_field(pages: Sequence[tuple[Sequence[Block], Sequence[int]]], steps: int = 300, rate: float = 0.3, ridge: float = 1e-3) -> BlockField:
    """Maximise the likelihood of the labels by AdaGrad steps over all pages at once."""
    pages = [p for p in pages if p[0]]
    names: dict[str, int] = {}
    width, count = max(len(b) for b, _ in pages), len(pages)
    owner, feature, label, real = [], [], np.zeros((count, width), int), np.zeros((count, width), bool)
    for row, (blocks, labels) in enumerate(pages):
        label[row, :len(blocks)], real[row, :len(blocks)] = labels, True
        for place, block in enumerate(blocks):
            found = [names.setdefault(f, len(names)) for f in block_features(block)]
            feature += found
            owner += [row * width + place] * len(found)
    owner, feature = np.array(owner), np.array(feature)
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    seen = [np.full(len(names), 1e-8), np.full((2, 2), 1e-8)]
    pair = real[:, 1:]
    wanted = np.array([[(pair & (label[:, :-1] == a) & (label[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(steps):
        emit = np.zeros((count, width, 2))
        emit[..., 1] = np.bincount(owner, weights[feature], count * width).reshape(count, width)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, width):
            ahead[:, t] = emit[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
        for t in range(width - 2, -1, -1):
            onward = np.logaddexp.reduce(moves + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], onward, 0)
        joint = ahead + behind
        share = np.exp(joint[..., 1] - np.logaddexp.reduce(joint, axis=2)) * real
        total = np.logaddexp.reduce(joint[:, 0], axis=1)[:, None, None, None]
        moved = np.exp(ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None, :] - total) * pair[..., None, None]
        slopes = (np.bincount(feature, (label * real - share).ravel()[owner], len(names)) / count - ridge * weights,
                  (wanted - moved.sum(axis=(0, 1))) / count - ridge * moves)
        for values, slope, past in zip((weights, moves), slopes, seen):
            past += slope ** 2
            values += rate * slope / np.sqrt(past)
    return BlockField({n: float(weights[i]) for n, i in names.items()}, tuple(tuple(map(float, m)) for m in moves))


def train_on_layouts(pages: DataFrame, sample: int = 200, layouts: int = 1500, page_id: str = "page_id", html: str = "html") -> BlockField:
    """Learn from ``layouts`` labelled pages that hold texts of at most ``sample`` pages, those whose ids hash lowest."""
    ids = [r[0] for r in pages.select(page_id).orderBy(F.xxhash64(page_id), page_id).limit(sample).collect() if r[0] is not None]
    read = pages.where(F.col(page_id).isin(ids)).select(html).collect() if ids else []
    maker = LayoutMaker(sorted({b.text for r in read for b in leaf_blocks(r[0] or "")}))
    return train_field([(leaf_blocks(page), labels) for page, labels in (maker.page() for _ in range(layouts))])


def main_text(html: str, field: BlockField) -> str:
    """The article's blocks, joined by line feeds; empty if there is none."""
    blocks = leaf_blocks(html)
    return "\n".join(b.text for b, label in zip(blocks, field.decode(blocks)) if label)


def extract_articles(pages: DataFrame, field: BlockField, keep: Sequence[str] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The ``keep`` columns and the ``text`` of every page; NULL and empty pages have an empty text."""
    return map_texts(pages, keep, html, lambda texts, _: [[main_text(t, field) for t in texts]], [pa.field("text", pa.string())])
