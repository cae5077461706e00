"""Listing cards of one search-result page, found with the standard
library's HTML parser.

This is the per-row helper of the extraction job: it turns one page into
its cards and the raw text of each card's fields.  Everything after that
(validation, ids, locations, numbers, page cut-off) is done by Spark.

A card is an element whose data-testid contains "listing", or whose class
list holds "listing-card" or "search-listing-card".  Each field is the first
descendant, in document order, that meets its condition; an empty first
match does not fall through to a later one.  Text is every text node,
entities decoded, each stripped, empty ones skipped, joined by one space;
scripts, styles and comments are skipped.
"""

from __future__ import annotations

import html
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))

CARD_CLASSES = ("listing-card", "search-listing-card")
CARD_TESTID = "listing"

# Field conditions: (tags, class, data-testid substring).
FIELDS = {
    "title": (("h2", "h3"), "title", "title"),
    "location_text": ((), "location", "location"),
    "type_text": ((), "property-type", "type"),
    "price_text": ((), "price", "price"),
    "area_text": ((), "area", "area"),
    "bedrooms_text": ((), "bedrooms", "bedroom"),
    "bathrooms_text": ((), "bathrooms", "bathroom"),
}
FIELD_NAMES = ("href",) + tuple(FIELDS)


class _Node:
    __slots__ = ("tag", "attrs", "children", "classes", "testid")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]]):
        self.tag = tag
        self.attrs = {k: ("" if v is None else v) for k, v in attrs}
        self.children: list = []
        self.classes = self.attrs.get("class", "").split()
        self.testid = self.attrs.get("data-testid", "")


class _Comment(str):
    pass


class _RawText(str):
    pass


class _TreeBuilder(HTMLParser):
    """Builds a light element tree; unclosed and void tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", [])
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, attrs)
        self.stack[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, attrs))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        top = self.stack[-1]
        top.children.append(_RawText(data) if top.tag in RAW_TEXT_ELEMENTS else data)

    def handle_comment(self, data):
        self.stack[-1].children.append(_Comment(data))


def parse(page: str) -> _Node:
    """The element tree of one page."""
    builder = _TreeBuilder()
    builder.feed(page or "")
    builder.close()
    return builder.root


def _elements(node: _Node):
    """Descendant elements of `node` in document order (node excluded)."""
    stack = [c for c in reversed(node.children) if isinstance(c, _Node)]
    while stack:
        n = stack.pop()
        yield n
        stack.extend(c for c in reversed(n.children) if isinstance(c, _Node))


def is_card(node: _Node) -> bool:
    """Whether the element is a listing card."""
    return CARD_TESTID in node.testid or any(c in node.classes for c in CARD_CLASSES)


def text_of(node: _Node) -> str:
    """Text nodes below the element, stripped and joined by one space;
    scripts, styles and comments skipped."""
    parts: list[str] = []
    stack = list(reversed(node.children))
    while stack:
        c = stack.pop()
        if isinstance(c, _Node):
            stack.extend(reversed(c.children))
        elif isinstance(c, (_Comment, _RawText)):
            continue
        else:
            s = c.strip()
            if s:
                parts.append(s)
    return " ".join(parts)


def serialize(node: _Node) -> str:
    """The element and its descendants as HTML text."""
    out: list[str] = []

    def emit(n):
        if isinstance(n, _Comment):
            out.append(f"<!--{n}-->")
        elif isinstance(n, _RawText):
            out.append(str(n))
        elif isinstance(n, str):
            out.append(html.escape(n, quote=False))
        else:
            attrs = "".join(f' {k}="{html.escape(v)}"' for k, v in n.attrs.items())
            out.append(f"<{n.tag}{attrs}>")
            if n.tag not in VOID_ELEMENTS:
                for c in n.children:
                    emit(c)
                out.append(f"</{n.tag}>")

    emit(node)
    return "".join(out)


def _matches(node: _Node, tags, cls, testid) -> bool:
    return node.tag in tags or cls in node.classes or testid in node.testid


def card_fields(card: _Node) -> dict[str, str | None]:
    """Raw text of the link and the seven fields of one card."""
    found: dict[str, str | None] = {name: None for name in FIELD_NAMES}
    pending = set(FIELD_NAMES)
    for node in _elements(card):
        if "href" in pending and node.tag == "a" and "href" in node.attrs:
            found["href"] = node.attrs["href"]
            pending.discard("href")
        for name, (tags, cls, testid) in FIELDS.items():
            if name in pending and _matches(node, tags, cls, testid):
                found[name] = text_of(node)
                pending.discard(name)
        if not pending:
            break
    return found


def page_cards(page: str, with_html: bool = True):
    """(card_idx, card_html, fields) for every card of the page, in the
    order of their start tags; nested cards count separately."""
    root = parse(page)
    idx = 0
    for node in _elements(root):
        if is_card(node):
            yield idx, (serialize(node) if with_html else None), card_fields(node)
            idx += 1
