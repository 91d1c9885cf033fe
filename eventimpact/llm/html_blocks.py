"""Parse a web page into a sequence of leaf blocks with ancestor, position and text features."""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from itertools import accumulate
from typing import NamedTuple

from eventimpact.llm.crf import TRANSITION_PREFIX
from eventimpact.llm.html_cues import find_cues
from eventimpact.llm.html_leaves import HEADINGS, Element, Leaf, Page, parse_page
from eventimpact.llm.html_names import (
    CONTENT_NAMES,
    BOILERPLATE_KIND_BY_NAME,
    ARTICLE_NAMES,
)

# Phrases commonly found in footers and notices.
BOILERPLATE_PHRASES = "©|copyright|rights reserved|use cookies|uses cookies|privacy policy|terms of use|subscribe|read more"

_BOILERPLATE_PATTERN = re.compile(BOILERPLATE_PHRASES)
_BOILERPLATE_TAGS = ("aside", "footer", "header", "nav")
_TITLE_FACTOR = 4


class Block(NamedTuple):
    """A block's text (character references decoded, whitespace collapsed) and its feature names."""

    text: str
    features: frozenset[str]


def parse_blocks(html: str) -> list[Block]:
    """Parse a full page into blocks in linear time."""
    page = parse_page(html)
    features_by_element = _ancestor_features(page)
    contexts = [features_by_element[leaf.element] for leaf in page.leaves]
    return [
        Block(
            leaf.text,
            (
                context.union(pos_features, _text_features(leaf))
                if pos_features
                else _boilerplate_features(context)
            ),
        )
        for leaf, context, pos_features in zip(
            page.leaves, contexts, _position_features(page, contexts)
        )
    ]


def _boilerplate_features(context: frozenset[str]) -> frozenset[str]:
    """Return only boilerplate features for a block excluded by its markup, even if its text resembles an article."""
    return frozenset(
        [
            "block",
            "set apart",
            *(feature for feature in context if feature.startswith("furniture")),
        ]
    )


def _text_features(leaf: Leaf) -> list[str]:
    tag = f"tag:{leaf.element.tag}"
    length = f"words:{min(leaf.n_words.bit_length(), 7)}"
    link_density = f"linked:{round(3 * leaf.linked_share)}"
    ending = "sentence" if leaf.is_sentence() else "fragment"
    return [
        "block",
        tag,
        length,
        link_density,
        ending,
        f"{link_density}, {length}",
        f"{link_density}, {tag}",
    ]


def _ancestor_features(page: Page) -> dict[Element, frozenset[str]]:
    """Map each element to its tag and role features, including those inherited from its ancestors."""
    boilerplate = _find_named_boilerplate(page)
    wrappers = set(_find_content_wrappers(page, boilerplate))
    contexts = {page.elements[0]: frozenset()}
    for element in page.elements[1:]:
        features = [] if element.tag in ("html", "body") else [f"under:{element.tag}"]
        if element in boilerplate and element not in wrappers:
            features += [
                "furniture",
                *(f"furniture:{kind}" for kind in boilerplate[element]),
            ]
        elif features and not element.names.isdisjoint(CONTENT_NAMES):
            features.append("content")
        contexts[element] = contexts[element.parent].union(features)
    return contexts


def _find_named_boilerplate(page: Page) -> dict[Element, set[str]]:
    """Map elements to the boilerplate kinds their names indicate. An article header holding its title is exempt."""
    boilerplate, article_elements = {}, set()
    for element in page.elements[1:]:
        if element.tag in ("html", "body"):
            continue
        if (
            element.parent in article_elements
            or element.tag == "main"
            or not element.names.isdisjoint(ARTICLE_NAMES)
        ):
            article_elements.add(element)
        names = element.names
        if "header" in names and element in article_elements:
            first_leaves = page.leaves[
                element.first : min(element.end, element.first + 3)
            ]
            names = (
                names - {"header"}
                if any(leaf.element.tag in HEADINGS for leaf in first_leaves)
                else names
            )
        if kinds := {
            BOILERPLATE_KIND_BY_NAME[name]
            for name in names
            if name in BOILERPLATE_KIND_BY_NAME
        }:
            boilerplate[element] = kinds
    return boilerplate


def _find_content_wrappers(
    page: Page, boilerplate: dict[Element, set[str]]
) -> Iterator[Element]:
    """Yield boilerplate-named elements that wrap the article, such as a page-wide form or a ``sidebar-left`` grid.

    A wrapper contains either the page title and more non-link text than is found outside boilerplate, or the first
    landmark and most of the page's non-link text.
    """
    depths = {page.elements[0]: 0}
    definite_boilerplate = set()
    for element in page.elements[1:]:
        depths[element] = depths[element.parent] + (element in boilerplate)
        is_definite = element in boilerplate and (
            element.tag in _BOILERPLATE_TAGS or "header" in boilerplate[element]
        )
        if is_definite or element.parent in definite_boilerplate:
            definite_boilerplate.add(element)
    landmarks = [
        element for element in page.elements if element.tag in ("h1", "main", "article")
    ]
    titles = (
        element
        for element in landmarks
        if element.tag != "article" and element not in definite_boilerplate
    )
    title = min(titles, key=depths.get, default=None)

    cum_chars = [0, *accumulate(leaf.prose() for leaf in page.leaves)]
    non_boilerplate_chars = sum(
        leaf.prose() for leaf in page.leaves if not depths[leaf.element]
    )
    for element, kinds in boilerplate.items():
        element_chars = cum_chars[element.end] - cum_chars[element.first]
        positions = element.places()
        has_landmark = (
            landmarks[0].first in positions if landmarks else element.tag == "form"
        )
        if title and title.first in positions and element_chars > non_boilerplate_chars:
            yield element
        elif (
            has_landmark
            and 2 * element_chars > cum_chars[-1]
            and element.tag not in _BOILERPLATE_TAGS
        ):
            if not non_boilerplate_chars or kinds.isdisjoint(("comments", "header")):
                yield element


def _position_features(
    page: Page, contexts: list[frozenset[str]]
) -> Iterator[list[str]]:
    """Yield each leaf's position features, or an empty list if the markup excludes it from the content."""
    leaves, cues = page.leaves, find_cues(page)
    non_boilerplate = {
        pos: leaf for pos, leaf in enumerate(leaves) if "furniture" not in contexts[pos]
    }
    candidates = {pos: leaf for pos, leaf in non_boilerplate.items() if pos not in cues}
    markup_kind, content = _find_marked_content(page, contexts, candidates)
    candidates = {pos: leaf for pos, leaf in candidates.items() if pos in content}
    core = _find_core_region(candidates.values())
    longest_pos = max(
        (pos for pos in candidates if pos in core),
        key=lambda pos: leaves[pos].prose(),
        default=0,
    )
    title_region = _find_titled_region(candidates, core)
    title_container = (
        _find_title_container(
            leaves[title_region.start].element, title_region.start, core
        )
        if title_region
        else range(0)
    )

    cum_links = [0, *accumulate(leaf.linked_share > 0.5 for leaf in leaves)]
    for pos, leaf in enumerate(leaves):
        if pos not in non_boilerplate or pos not in content:
            yield []
            continue
        title_relation = f"{_relative_position(pos, title_region)} titled part"
        core_relation = f"{_relative_position(pos, core)} core"
        if pos in cues:
            qualifiers = ("anywhere", markup_kind, title_relation, core_relation)
            transition = (
                "same cue" if cues[pos] & cues.get(pos - 1, set()) else "broken"
            )
            yield [
                TRANSITION_PREFIX + transition,
                *(
                    f"{cue}, {qualifier}"
                    for cue in cues[pos]
                    for qualifier in qualifiers
                ),
            ]
            continue
        container = leaf.element.box
        longest_element = leaves[longest_pos].element
        is_small_print = leaf.n_words < 40 and bool(
            _BOILERPLATE_PATTERN.search(leaf.text.lower())
        )
        yield [
            markup_kind,
            title_relation,
            core_relation,
            f"{markup_kind}, {title_relation}, {core_relation}",
            f"{_relative_position(pos, title_container)} headed box",
            (
                f"{leaf.element.tag}, {title_relation}"
                if leaf.element.tag in HEADINGS
                else "no heading"
            ),
            (
                "alone"
                if len(candidates) == 1
                else "longest" if pos == longest_pos else "not longest"
            ),
            f"{TRANSITION_PREFIX}{_container_relation(leaves[pos - 1].element, leaf.element) if pos - 1 in candidates else 'broken'}",
            f"box of longest:{container is longest_element.box}, its parent:{leaf.element.parent is longest_element.parent}",
            f"ancestors of longest:{contexts[pos] == contexts[longest_pos]}, {core_relation}",
            f"tag of longest:{leaf.element.tag == longest_element.tag}, {leaf.element.tag in ('p', 'div')}",
            f"{'first' if pos == 0 else 'last' if pos == len(leaves) - 1 else 'inner'} leaf, {core_relation}",
            f"linked siblings:{math.ceil(3 * (cum_links[container.end] - cum_links[container.first]) / len(container.places()))}",
            f"small print, {markup_kind}" if is_small_print else "no small print",
            (
                "closing small print"
                if is_small_print and pos == len(leaves) - 1
                else "no closing small print"
            ),
        ]


def _container_relation(left: Element, right: Element) -> str:
    if left.parent is right.parent:
        return "siblings"
    return "same box" if left.box is right.box else "other box"


def _relative_position(pos: int, region: range) -> str:
    return (
        "no"
        if not region
        else "before" if pos < region.start else "in" if pos in region else "after"
    )


def _find_marked_content(
    page: Page, contexts: list[frozenset[str]], candidates: dict[int, Leaf]
) -> tuple[str, Collection[int]]:
    """Return the kind of markup that identifies the page's content and the leaf positions it covers.

    Prefer the longest ``article`` with a title. Otherwise fall back to all leaves inside an ``article``, then to
    those inside an element named as content, including any immediately preceding title. Each fallback must cover
    a minimum fraction of the non-link text.
    """
    all_positions = range(len(page.leaves))
    cum_chars = [
        0,
        *accumulate(
            candidates[pos].prose() if pos in candidates else 0 for pos in all_positions
        ),
    ]
    cum_titles = [
        0,
        *accumulate(
            pos in candidates and candidates[pos].element.tag == "h1"
            for pos in all_positions
        ),
    ]
    if articles := [
        elem
        for elem in page.elements
        if elem.tag == "article" and cum_titles[elem.end] > cum_titles[elem.first]
    ]:
        longest = max(
            articles,
            key=lambda article: cum_chars[article.end] - cum_chars[article.first],
        )
        return "in article", {
            pos
            for part in _iter_article_parts(longest, page, candidates)
            for pos in part.places()
        }

    for markup_kind, feature, min_fraction in (
        ("in article", "under:article", 0.1),
        ("in content", "content", 0.25),
    ):
        marked = {pos for pos in all_positions if feature in contexts[pos]}
        marked_candidates = [pos for pos in candidates if pos in marked]
        if (
            sum(candidates[pos].prose() for pos in marked_candidates)
            > min_fraction * cum_chars[-1]
        ):
            prev_pos = max(
                (pos for pos in candidates if pos < marked_candidates[0]),
                default=marked_candidates[0],
            )
            lacks_title = candidates[marked_candidates[0]].element.tag not in (
                "h1",
                "h2",
            )
            return markup_kind, (
                marked | {prev_pos}
                if lacks_title and candidates[prev_pos].element.tag == "h1"
                else marked
            )
    return "nothing marked", all_positions


def _iter_article_parts(
    article: Element, page: Page, candidates: dict[int, Leaf]
) -> Iterator[Element]:
    """Yield the article and any later sibling articles that start with a sentence rather than a heading."""
    yield article
    for element in page.elements:
        if (
            element.tag == "article"
            and element.parent is article.parent
            and element.first >= article.end
        ):
            first_leaf = candidates.get(element.first)
            if (
                first_leaf
                and first_leaf.is_sentence()
                and first_leaf.element.tag not in HEADINGS
            ):
                yield element


def _find_core_region(leaves: Collection[Leaf]) -> range:
    """Return the leaf positions of the container with the most non-link text.

    Text in child containers gets half weight, and containers with a title are boosted.
    """
    scores: Counter = Counter()
    for leaf in leaves:
        container = leaf.element.box
        scores[container] += leaf.prose()
        if container.parent:
            scores[container.parent.box] += leaf.prose() / 2
    for container in {leaf.element.box for leaf in leaves if leaf.element.tag == "h1"}:
        scores[container] *= _TITLE_FACTOR
    return max(scores, key=scores.get).places() if scores else range(0)


def _find_title_container(title: Element, title_pos: int, core: range) -> range:
    """Return the leaf positions of the smallest container that starts with the title and covers the core region.

    The range is empty if there is no such container, as when the title is surrounded by boilerplate.
    """
    container = title.box
    while (
        container.parent and container.first == title_pos and container.end < core.stop
    ):
        container = container.parent
    return container.places() if container.first == title_pos else range(0)


def _find_titled_region(candidates: dict[int, Leaf], core: range) -> range:
    """Return the leaf positions from the title to the end of its container.

    The title is the last ``h1`` before the core region ends, or else a leading ``h2``. An ``h1`` separated from
    that ``h2`` by links is treated as the site name.
    """
    first_pos, min_title_pos = next((pos for pos in candidates if pos in core), 0), 0
    if candidates and candidates[first_pos].element.tag == "h2":
        min_title_pos = max(
            (
                pos + 1
                for pos in candidates
                if pos < first_pos and candidates[pos].linked_share > 0.5
            ),
            default=0,
        )
    titles = [
        pos
        for pos, leaf in candidates.items()
        if leaf.element.tag == "h1" and min_title_pos <= pos < core.stop
    ]
    titles = titles or [
        pos
        for pos, leaf in candidates.items()
        if leaf.element.tag == "h2" and pos <= first_pos
    ]
    if not titles:
        return range(0)
    container = candidates[titles[-1]].element.box
    return range(
        next(pos for pos in titles if candidates[pos].element.box is container),
        container.end,
    )
