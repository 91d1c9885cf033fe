"""Parse a web page into its visible text blocks and the element tree that contains them."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from eventimpact.llm.html_names import BOILERPLATE_KIND_BY_NAME, extract_element_names

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Block-level elements, void elements, and elements whose content is not rendered as page text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_CONTROL_TAGS = frozenset(["button", "input", "select", "textarea"])
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An element that delimits text blocks and contains the leaves from ``first`` to ``end`` (exclusive).

    ``box`` is its container: the nearest ancestor-or-self with multiple leaves, skipping single-leaf wrappers.
    """

    tag: str
    names: frozenset[str]
    parent: "Element | None"
    first: int
    end: int = 0
    box: "Element | None" = None
    has_control: bool = False

    def places(self) -> range:
        """Return the positions of this element's leaves in the page."""
        return range(self.first, self.end)


class Leaf(NamedTuple):
    """A block's text (character references decoded, whitespace collapsed) and its enclosing element."""

    text: str
    n_words: int
    linked_share: float
    element: Element

    def prose(self) -> float:
        """Return the number of characters outside links."""
        return len(self.text) * (1 - self.linked_share)

    def is_sentence(self) -> bool:
        """Return whether the text ends with terminal punctuation or a closing quote."""
        return self.text[-1] in '.!?"”。'


class Page(NamedTuple):
    """Leaves and elements in document order. The first element is the root."""

    leaves: list[Leaf]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse a full page, tolerating malformed or deeply nested HTML."""
    parser = _LeafParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    for element in parser.elements:
        element.box = (
            element.parent.box
            if element.parent and len(element.places()) < 2
            else element
        )
    for element in reversed(parser.elements[1:]):
        element.parent.has_control |= element.has_control and not element.places()
    return Page(parser.leaves, parser.elements)


class _LeafParser(HTMLParser):
    """Collects leaves and elements in document order, implicitly closing unclosed tags as a browser would."""

    def __init__(self) -> None:
        super().__init__()
        self.leaves: list[Leaf] = []
        self.elements = [Element("html", frozenset(), None, 0)]
        self._block = self.elements[0]
        self._open: list[tuple[str, bool, bool, bool]] = []
        self._open_tags: Counter = Counter()
        self._pieces: list[str] = []
        self._linked = self._linking = self._hiding = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._hiding:
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(self._block.tag)
        attributes = dict(attrs)
        if (
            tag in _CONTROL_TAGS
            and not self._hiding
            and attributes.get("type") not in ("hidden", "checkbox")
        ):
            self._block.has_control = True
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        names = (
            extract_element_names(tag, attributes, tag in HEADINGS)
            if attributes
            else frozenset([tag])
        )
        is_hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        is_block = not self._hiding and (
            tag in _BLOCK_TAGS or (not is_hidden and self._is_inline_furniture(names))
        )
        if is_block:
            self._end_leaf()
            self._block = Element(
                tag if tag in _BLOCK_TAGS else "inline",
                names,
                self._block,
                len(self.leaves),
            )
            self.elements.append(self._block)
        is_link = tag == "a" and self._leads_away(attributes.get("href"))
        self._open.append((tag, is_block, is_hidden, is_link))
        self._open_tags[tag] += 1
        self._hiding += is_hidden
        self._linking += is_link

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self.handle_data(" " if tag in ("p", "br") else "")
            return
        while self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._linking else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()
        self._end_leaf()
        self._block.end = len(self.leaves)

    def _is_inline_furniture(self, names: frozenset[str]) -> bool:
        """Check for boilerplate names, except in code, where a class like "comment" is just syntax highlighting."""
        return not (
            BOILERPLATE_KIND_BY_NAME.keys().isdisjoint(names)
            or self._open_tags["pre"]
            or self._open_tags["code"]
        )

    def _leads_away(self, href: str | None) -> bool:
        """Return whether an anchor counts as a link. Heading permalinks and anchors without an ``href`` do not."""
        return href is not None and not (
            href.startswith("#") and self._block.tag in HEADINGS
        )

    def _pop(self) -> str:
        tag, is_block, is_hidden, is_link = self._open.pop()
        if is_block:
            self._end_leaf()
            self._block.end = len(self.leaves)
            self._block = self._block.parent
        self._open_tags[tag] -= 1
        self._hiding -= is_hidden
        self._linking -= is_link
        return tag

    def _end_leaf(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            self.leaves.append(
                Leaf(text, len(words), min(1.0, self._linked / len(text)), self._block)
            )
        self._pieces, self._linked = [], 0
