"""Cutting a web page into its leaf blocks of text, each with what encloses it."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript svg iframe object canvas".split())
#: What can stand in a head. Anything else ends a head that was left open.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
#: Drawings and formulas, in which a tag can close itself, up to an element that holds HTML again.
FOREIGN, HTML_AGAIN = frozenset(("svg", "math")), frozenset(("foreignobject", "annotation-xml"))
#: An opening tag of a key closes an open element of its values, up to the nearest list, table or container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = frozenset("ul ol dl table select body".split())
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])|[^A-Za-z]+")


@dataclass(frozen=True, eq=False, slots=True)
class Element:
    """An open element: its tag and the words of its class, id and role, those that nothing ``around`` it has, and what encloses it."""

    words: tuple[str, ...]
    new: tuple[str, ...]
    around: Element | None


@dataclass(frozen=True)
class Block:
    """A leaf block: its text, the share of it in links, and the innermost element that encloses it."""

    text: str
    linked: float
    inside: Element | None


def _names(attributes: list[tuple[str, str | None]]) -> tuple[str, ...]:
    words = (w.lower() for key, value in attributes if key in ("class", "id", "role") and value for w in CAMEL.split(value))
    return tuple(dict.fromkeys("." + (w[:-1] if len(w) > 3 and w.endswith("s") else w) for w in words if w))


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Element | None]] = []
        self.depths: dict[str, list[int]] = defaultdict(list)  # where elements of a tag are open
        self.held: Counter[str] = Counter()  # the words of all open elements
        self.unseen = self.links = self.linked = 0
        self.parts: list[str] = []
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(Block(text, min(1.0, self.linked / len(text)), self.innermost()))
        self.parts, self.linked = [], 0

    def innermost(self) -> Element | None:
        return self.open[-1][1] if self.open else None

    def nearest(self, tags: Iterable[str]) -> int:
        """The depth of the innermost open element of these tags, or -1."""
        return max((self.depths[t][-1] for t in tags if self.depths[t]), default=-1)

    def push(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        words, element = (tag, *_names(attributes)), self.innermost()
        if tag not in INLINE or len(words) > 1:  # plain inline elements say nothing about a block
            element = Element(words, tuple(w for w in words if not self.held[w]), element)
            self.held.update(words)
        self.depths[tag].append(len(self.open))
        self.open.append((tag, element))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def pop_to(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, element = self.open.pop()
            self.depths[tag].pop()
            if element is not self.innermost():
                self.held.subtract(element.words)
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"

    def end_open_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.pop_to(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.end_open_head()
        if tag not in INLINE:
            self.end_block()
            if tag == "body":  # ends a head that was left open
                self.pop_to(0)
            depth = self.nearest(CLOSES.get(tag, {"p"}))
            if depth > self.nearest(HOLDS):
                self.pop_to(depth)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            self.push(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        foreign = self.nearest(FOREIGN) > self.nearest(HTML_AGAIN)
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN or foreign:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        depth = self.nearest((tag,))
        if depth >= 0:
            if any(e[0] not in INLINE for e in self.open[depth:]):
                self.end_block()
            self.pop_to(depth)

    def handle_data(self, data):
        if self.unseen and data.strip():
            self.end_open_head()
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, character references decoded and white space collapsed; scripts and the head are left out."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks
