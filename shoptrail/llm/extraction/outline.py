"""Parse an HTML page into a tree of layout elements and their text blocks.

A node is keyed by its host and its path of tags, ids and classes, so the same part of a template
has the same key on every page. Sibling containers are distinguished by position, while sibling
paragraphs, list items and similar elements share one node. Inline markup does not create nodes.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_TEXT_BLOCK_TAGS = HEADING_TAGS | _parse_name_set(
    "p li dt dd pre blockquote figure figcaption caption summary"
)
_CONTAINER_TAGS = _parse_name_set(
    """div section article main header footer nav aside form table thead tbody tfoot tr td th ul ol
    dl menu address details dialog fieldset center hgroup"""
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_DOCUMENT_TAGS = _parse_name_set("html head body")
_IGNORED_TAGS = _parse_name_set(
    "script style title noscript template svg iframe object canvas select textarea"
)

# Open elements that each start tag implicitly closes, since their end tags are optional in HTML.
_IMPLIED_END_TAGS = {
    "li": _parse_name_set("li"),
    "dt": _parse_name_set("dt dd"),
    "dd": _parse_name_set("dt dd"),
    "td": _parse_name_set("td th"),
    "th": _parse_name_set("td th"),
    "tr": _parse_name_set("td th tr"),
}

# Tags, and keywords in classes, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = _parse_name_set("nav aside footer menu dialog button label")
_BOILERPLATE_KEYWORDS = _parse_name_set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pagination sidebar complementary widget footer masthead
    contentinfo cookie cookies consent notice popup modal newsletter subscribe share social related
    comment comments replies"""
)
# Modifier classes that describe a state or topic rather than the element itself.
_CLASS_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|tag|category)[-_]\S*|[-_](?:with|and)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DIGITS_PATTERN = re.compile("[0-9]+")
# Eight digits already exceed the maximum code point, and int() raises on thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Node:
    """A layout element and its page-level features.

    Nodes have the same `shape` if their paths differ only in sibling position.
    """

    key: int
    shape: int
    tag: str
    names: str
    parent: Node | None
    furniture: bool = False
    in_article: bool = False
    layout: list[str] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_chars: int = 0


@dataclass
class Outline:
    """A page's nodes, parents first, and its text blocks in document order."""

    nodes: list[Node]
    blocks: list[tuple[Node, str]]


def fingerprint(text: str) -> int:
    """Return a 63-bit hash that ignores numbers, since templates fill in dates and counts."""
    return _hash(_DIGITS_PATTERN.sub("0", text))


def parse_outline(host: str, html: str) -> Outline:
    """Parse a page into an outline, tolerating malformed HTML."""
    parser = _OutlineParser(host)
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    nodes = list(parser.nodes.values())
    for node in nodes[1:]:
        node.furniture |= node.parent.furniture
    return Outline(nodes, parser.blocks)


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


class _OutlineParser(HTMLParser):
    def __init__(self, host: str) -> None:
        super().__init__(convert_charrefs=True)
        root = Node(_hash(host), 0, "body", "", None)
        self.nodes = {root.key: root}
        self.blocks: list[tuple[Node, str]] = []
        self._open = [(root, Counter())]
        self._open_tags = Counter()
        self._unseen: list[str] = []
        self._text: list[str] = []
        self._landmarks: set[str] = set()
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.append(tag)
        elif tag in _IGNORED_TAGS:
            self._unseen.append(tag)
        elif tag in _VOID_TAGS:
            self._text.append(" " if tag in ("br", "hr") else "")
        elif tag not in _DOCUMENT_TAGS:
            self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
            self._start(tag, {name: (value or "").lower() for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.pop()
            return
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._flush()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._text.append(data)
            if self._in_link:
                self._open[-1][0].link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class raises on unknown kinds."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing. Discard a truncated trailing tag or comment so it is not read as text."""
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._flush()

    def _start(self, tag: str, attrs: dict[str, str]) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS
        while is_block and self._open[-1][0].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop()
        parent, sibling_counts = self._open[-1]
        names = " ".join(
            attrs[name] for name in ("id", "class", "role") if name in attrs
        )
        is_boilerplate = _is_boilerplate(tag, names, attrs, parent.in_article)
        if not (is_block or is_boilerplate or self._open_tags[tag]):
            return

        self._flush()
        label = (
            f"{tag} {_DIGITS_PATTERN.sub('0', names)}{' furniture' * is_boilerplate}"
        )
        sibling_counts[label] += tag in _CONTAINER_TAGS
        key = _hash(f"{label} {sibling_counts[label]}", parent.key)
        is_main = tag == "main" or attrs.get("role") == "main"
        if key not in self.nodes:
            shape = _hash(f"{label} {attrs.get('class', '')}", parent.shape)
            in_article = parent.in_article or is_main or tag == "article"
            self.nodes[key] = Node(
                key, shape, tag, names, parent, is_boilerplate, in_article
            )
        # Per the HTML standard, a nested article is a comment on the outer article.
        self.nodes[key].furniture |= tag == "article" and self._open_tags[tag] > 0
        parent.layout.append(label)
        self._open.append((self.nodes[key], Counter()))
        self._open_tags[tag] += 1
        if is_main or (tag == "h1" and (parent.in_article or self._open_tags["form"])):
            self._clear_wrappers(tag)

    def _clear_wrappers(self, landmark: str) -> None:
        """Clear the boilerplate flag on ancestors of the first main element or title.

        This overrides any boilerplate keywords in their ids, classes or roles.
        """
        if landmark not in self._landmarks and not any(
            map(self._open_tags.get, _BOILERPLATE_TAGS)
        ):
            self._landmarks.add(landmark)
            for node, _ in self._open:
                node.furniture &= not (
                    self._open[-1][0].in_article or node.tag == "form"
                )

    def _pop(self) -> str:
        self._flush()
        node, _ = self._open.pop()
        self._open_tags[node.tag] -= 1
        self._in_link &= node.tag not in _CONTAINER_TAGS
        return node.tag

    def _flush(self) -> None:
        block = " ".join("".join(self._text).split())
        self._text.clear()
        if block:
            node = self._open[-1][0]
            node.blocks.append(block)
            self.blocks.append((node, block))


def _is_boilerplate(
    tag: str, names: str, attrs: dict[str, str], in_article: bool
) -> bool:
    if tag in _BOILERPLATE_TAGS or tag == "form" or "hidden" in attrs:
        return True
    if attrs.get("aria-hidden") == "true" or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    ):
        return True
    words = (
        re.findall("[a-z]+", _CLASS_MODIFIER_PATTERN.sub("", names)) if names else ()
    )
    if (tag == "header" or "header" in words) and not in_article:
        return True
    return not _BOILERPLATE_KEYWORDS.isdisjoint(words)
