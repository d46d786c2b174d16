"""Read an HTML page as blocks of text, each with its place in the page."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

#: Comments and elements whose content is never text of the page.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title|select|object|math)"
                    r"\b[^>]*>.*?(?:</\1\s*>|\Z)", re.I | re.S)
#: Tags, whose quoted values may hold '>', and a tag that the end of the page cuts off.
TAG = re.compile(r"(</?[a-z](?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>|<[!?][^>]*+>|</?[a-z][^>]*+\Z)", re.I)
NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
CONTAINERS = frozenset("body main article section div nav header footer aside form menu dialog".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around the article, by name and by words in class, id and role.
AROUND = frozenset("nav footer aside form menu dialog head button".split())
AROUND_WORDS = re.compile(
    r"\b(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|pagination|pager|footer|contentinfo|sidebar"
    r"|complementary|widget|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|comment\w*|disqus|repl(?:y|ies)|shar(?:e|ing)"
    r"|social|related|recommended|newsletter|subscribe|signup|login|search)\b")
HEADER_WORDS = re.compile(r"\b(?:header|masthead|topbar)\b")


@dataclass(frozen=True)
class Element:
    """What a start tag says about its element."""

    name: str
    place: str
    around: bool
    header: bool


@lru_cache(20_000)
def _element(tag: str) -> Element:
    name = NAME.match(tag)[1].lower()
    words = " ".join(v.strip("\"'") for v in LABEL.findall(tag)).lower()
    words = re.sub(r"\d{3,}", "0", words)  # as in "post-1234"
    spaced = re.sub(r"[-_]", " ", words)
    if name in ("body", "main", "article") or re.search(r"\b(?:with|has|no)\b", spaced):
        # Such words describe the whole page, or what the article is not.
        around = name == "article" and bool(re.search(r"\bcomment", spaced))
        return Element(name, f"{name}.{words}" if words else name, around, False)
    return Element(name, f"{name}.{words}" if words else name, name in AROUND or bool(AROUND_WORDS.search(spaced)),
                   name == "header" or bool(HEADER_WORDS.search(spaced)))


@dataclass
class Block:
    """Text between two block-level tags, as written, with the containers
    around it from the outside in, and how much of it is links."""

    place: tuple[str, ...]
    text: str
    linked: int


class _Open:
    """The elements that are open at some point of a page."""

    def __init__(self, forms: bool):
        self.names: list[str] = []
        self.hidden_from: int | None = None
        self.places: list[tuple[int, str]] = []
        self.forms = forms

    def close(self, name: str) -> None:
        """Close the nearest open element of that name and all within it; an
        inline or paragraph end never closes a container."""
        for at in range(len(self.names) - 1, -1, -1):
            if self.names[at] == name:
                self.cut(at)
                return
            if self.names[at] in CONTAINERS and name not in CONTAINERS:
                return

    def cut(self, at: int) -> None:
        del self.names[at:]
        while self.places and self.places[-1][0] >= at:
            self.places.pop()
        if self.hidden_from is not None and self.hidden_from >= at:
            self.hidden_from = None

    def open(self, element: Element) -> bool:
        """Open an element; returns whether it is a container in sight."""
        name = element.name
        if name == "body":
            self.cut(0)
        if name not in INLINE:
            # A paragraph ends where another block starts, a list item where the next one does.
            while self.names and (self.names[-1] == "p" or self.names[-1] in INLINE or self.names[-1] == name == "li"):
                self.cut(len(self.names) - 1)
        around = element.around and not (self.forms and name == "form")
        if element.header and not any(p.startswith(("article", "main")) for _, p in self.places):
            around = True
        if around and self.hidden_from is None:
            self.hidden_from = len(self.names)
        shown = self.hidden_from is None
        if name in CONTAINERS and shown:
            self.places.append((len(self.names), element.place))
        if name not in INLINE or around:
            self.names.append(name)
        return name in CONTAINERS and shown


def read_page(page: str | None, forms: bool = False) -> tuple[list[Block], list[tuple[str, ...]]]:
    """The blocks of a page and the place of every container, in page order.

    Menus, page headers and footers, sidebars, adverts, notices, forms and
    comments are left out where their tags name them as such.  If no text and
    no article is outside a form, forms are read like any other container.
    """
    parts = TAG.split(UNSEEN.sub("", page or ""))
    around, blocks, containers = _Open(forms), [], []
    text: list[str] = []
    linked, in_link = 0, False

    def end_block() -> None:
        nonlocal linked
        if text:
            joined = "".join(text)
            text.clear()
            if not joined.isspace():
                blocks.append(Block(tuple(p for _, p in around.places), joined, linked))
        linked = 0

    for at, part in enumerate(parts):
        if not at % 2:
            if part and around.hidden_from is None:
                text.append(part)
                linked += len(part) if in_link else 0
            continue
        if part[1] in "!?" or (part[-1] != ">"):
            continue
        closing = part[1] == "/"
        name = NAME.match(part)[1].lower()
        if name == "a":
            in_link = not closing
            continue
        if name in VOID:
            if name in ("br", "hr"):
                text.append("\n") if name == "br" else end_block()
            continue
        if name not in INLINE:
            end_block()
        if closing:
            around.close(name)
        elif around.open(_element(part)):
            containers.append(tuple(p for _, p in around.places))
    end_block()
    marked = any(p[-1].startswith(("article", "main")) for p in containers)
    if not blocks and not marked and not forms and page and "<form" in page.lower():
        return read_page(page, forms=True)
    return blocks, containers


def plain_text(written: str) -> str:
    """Decode character references and turn white space into single spaces."""
    return " ".join((unescape(written) if "&" in written else written).split())
