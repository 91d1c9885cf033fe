"""Text and structure heuristics for detecting boilerplate that a page's markup does not identify.

No cue is conclusive on its own: an article may quote what someone "wrote:", or list steps that look like replies.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

from eventimpact.llm.html_leaves import HEADINGS, Element, Leaf, Page

# Common headings of boilerplate sections, mostly in English.
CAPTIONS = {
    "comments": "comments|comment|responses|replies|leave a reply|leave a comment|join the discussion|have your say"
    "|kommentare|commentaires|comentarios",
    "advert": "advertisement|advert|ad|ads|sponsored|promoted|anzeige|werbung|publicité|publicidad",
    "sidebar": "related|more|most read|most popular|popular|trending|recent|latest|recommended|read next"
    "|you may also like|you might also like|about us|about the author|share this|follow us",
    "form": "newsletter|subscribe|sign up|sign in|log in",
}

_CAPTION = re.compile(
    rf"[\W\d]*(?:readers?'? |user |our |top )?(?:{'|'.join(CAPTIONS.values())})"
    r"(?: articles| content| links| news| posts| stories)?[\W\d]*"
    r"|\d+ (?:comments|replies|responses|thoughts) (?:on|to) .*",
    re.IGNORECASE,
)
_BYLINE_PATTERN = re.compile(
    r"(?:says|said|wrote|writes|replied|commented):?$"
    r"|\b(?:minute|hour|day|week|month|year)s? ago\b|^reply\b|^posted by",
    re.IGNORECASE,
)
_ADVERT_PREFIX = re.compile(rf"(?:{CAPTIONS['advert']}) ?[:|–—]", re.IGNORECASE)
_BYLINE_PREFIX = re.compile(
    r"(?:\S{1,30} ){1,3}(?:says|said|wrote|writes|replied|commented):"
)

_MAX_LABEL_CHARS = 80
# Maximum number of leaves in an advert, sign-up form, teaser or single reply.
_SMALL_CONTAINER_LEAVES = 5
_TABULAR_TAGS = frozenset("dl ol table tbody td thead tr ul".split())


def find_cues(page: Page) -> dict[int, set[str]]:
    """Map leaf positions to their cue names, omitting leaves with no cues."""
    detectors = {
        "captioned": _find_captioned_sections,
        "labelled": _find_labelled_containers,
        "signed": _find_byline_containers,
        "attributed": _find_attributed_leaves,
        "interactive": _find_containers_with_controls,
        "serial": _find_repeated_containers,
    }
    cues = defaultdict(set)
    for cue, detector in detectors.items():
        for pos in detector(page):
            cues[pos].add(cue)
    return dict(cues)


def _find_captioned_sections(page: Page) -> Iterator[int]:
    """Yield the leaf positions of sections with a heading such as "12 Comments".

    A section ends at the next heading of the same or a higher level, or at the end of its container.
    """
    heading_tag, end = "", 0
    for pos, leaf in enumerate(page.leaves):
        tag = leaf.element.tag
        if tag in HEADINGS and (pos >= end or tag <= heading_tag):
            heading_tag = tag
            end = leaf.element.box.end if tag != "h1" and _is_caption(leaf) else 0
        if pos < end:
            yield pos


def _find_labelled_containers(page: Page) -> Iterator[int]:
    """Yield the positions of labels like "Advertisement", small containers starting with one, and ad-prefixed text."""
    for pos, leaf in enumerate(page.leaves):
        if leaf.element.tag not in (*HEADINGS, "li", "td", "th") and _is_caption(leaf):
            container = leaf.element.box
            yield from (
                container.places()
                if container.first == pos and _is_small_container(container, page)
                else [pos]
            )
        elif _ADVERT_PREFIX.match(leaf.text):
            yield pos


def _find_byline_containers(page: Page) -> Iterator[int]:
    """Yield the leaf positions of small containers that start or end with a byline or timestamp."""
    for pos, leaf in enumerate(page.leaves):
        container = leaf.element.box
        if (
            pos in (container.first, container.end - 1)
            and _is_label(leaf)
            and _BYLINE_PATTERN.search(leaf.text)
        ):
            yield from (
                container.places() if _is_small_container(container, page) else []
            )


def _find_attributed_leaves(page: Page) -> Iterator[int]:
    return (
        pos for pos, leaf in enumerate(page.leaves) if _BYLINE_PREFIX.match(leaf.text)
    )


def _find_containers_with_controls(page: Page) -> Iterator[int]:
    """Yield the leaf positions of small containers with a button or input field.

    Code blocks are excluded because their control is just a copy button.
    """
    for element in page.elements:
        if element.has_control and _is_small_container(element, page):
            yield from (
                pos for pos in element.places() if page.leaves[pos].element.tag != "pre"
            )


def _find_repeated_containers(page: Page) -> Iterator[int]:
    """Yield the leaf positions of similar sibling containers starting with a name or link, e.g. replies or teasers."""
    groups = defaultdict(list)
    for element in page.elements[1:]:
        if (
            element.box is element
            and element.tag not in _TABULAR_TAGS
            and _is_small_container(element, page)
        ):
            first_leaf = page.leaves[element.first]
            if first_leaf.linked_share > 0.5 or (
                _is_label(first_leaf) and first_leaf.element.tag not in ("h2", "h3")
            ):
                groups[element.parent, element.tag, first_leaf.element.tag].append(
                    element
                )
    return (
        pos
        for group in groups.values()
        if len(group) > 1
        for container in group
        for pos in container.places()
    )


def _is_label(leaf: Leaf) -> bool:
    return len(leaf.text) <= _MAX_LABEL_CHARS and not leaf.is_sentence()


def _is_caption(leaf: Leaf) -> bool:
    return _is_label(leaf) and bool(_CAPTION.fullmatch(leaf.text))


def _is_small_container(container: Element, page: Page) -> bool:
    """Return whether a container could be a minor page component: it has few leaves and no ``h1``."""
    is_minor = (
        container.tag not in ("html", "body", "main")
        and len(container.places()) <= _SMALL_CONTAINER_LEAVES
    )
    return is_minor and all(
        page.leaves[pos].element.tag != "h1" for pos in container.places()
    )
