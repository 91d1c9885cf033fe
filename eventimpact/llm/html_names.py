"""Infer the purpose of HTML elements from their classes, ids and roles."""

import re
from functools import lru_cache

# Keywords that commonly identify boilerplate in tags, classes, ids and roles, grouped by kind.
BOILERPLATE_NAMES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar",
    "header": "header masthead topbar banner",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail complementary widget related recommended popular trending share sharing social",
    "notice": "notice cookie cookies consent gdpr alert alertdialog popup modal dialog disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
}
BOILERPLATE_KIND_BY_NAME = {
    name: kind for kind, names in BOILERPLATE_NAMES.items() for name in names.split()
}

# Names that identify a single article, and the broader set that identifies content containers.
ARTICLE_NAMES = ("article", "entry", "post", "story")
CONTENT_NAMES = (*ARTICLE_NAMES, "content", "main")

# Common prefixes and suffixes in compound names such as "topnav" and "adbox".
_AFFIXES = "|".join(
    "area bar block bottom box container global left links list main page panel right section site slot sub top "
    "unit user wrap wrapper".split()
)
_KNOWN_NAME = re.compile(
    f"(?:{_AFFIXES})?({'|'.join([*BOILERPLATE_KIND_BY_NAME, *CONTENT_NAMES])})(?:{_AFFIXES})?"
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "no-ads" or "category-social" describe an element's state or topic rather than its purpose.
_STATE_OR_TOPIC = re.compile(
    "(has|is|no|with|without|tag|category)[-_].*|.*[-_](open|closed|enabled|disabled|free)"
)


def extract_element_names(
    tag: str, attributes: dict[str, str | None], is_heading: bool
) -> frozenset[str]:
    """Return the tag and any known names in its attributes. A heading's id is ignored, as it just repeats its text."""
    labels = [
        attributes.get("class"),
        attributes.get("role"),
        attributes.get("itemprop"),
    ]
    if not is_heading:
        labels.append(attributes.get("id"))
    if tag in ("div", "section"):
        labels += (attributes.get("aria-label") or "").split()[-1:]
        labels += ("ad" for name in attributes if f"{name}-".startswith("data-ad-"))
    return _match_known_names(tag, " ".join(filter(None, labels)))


@lru_cache(maxsize=4096)
def _match_known_names(tag: str, labels: str) -> frozenset[str]:
    semantic_labels = " ".join(
        label for label in labels.split() if not _STATE_OR_TOPIC.fullmatch(label)
    )
    matches = (
        _KNOWN_NAME.fullmatch(part.lower())
        for part in _NAME_PART.findall(semantic_labels)
    )
    return frozenset([tag, *(match[1] for match in matches if match)])
