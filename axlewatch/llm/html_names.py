"""Heuristics for classifying HTML elements by their class, id and role attributes."""

import re

BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select svg".split()
)
ARTICLE_TAGS = frozenset({"main", "article", "h1"})

# Keywords that sites commonly use to name boilerplate and article elements.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer header hidden login masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAMING_ATTRIBUTE = re.compile(
    r"\s(?:class|id|role|style|(?:aria-)?hidden)\b", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as "has-sidebar" or "tag-social" describe the page's layout or topic, not the element itself.
_MODIFIER = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_names(attributes: str) -> str:
    """Extract the classes, id and role from a tag's ``attributes``, adding ``hidden`` if it is not displayed.

    Numeric suffixes, as in ``post-17`` or on the id of an element that also has a class, are stripped because
    they identify individual records rather than positions in the template.
    """
    if not _NAMING_ATTRIBUTE.search(attributes):
        return ""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes, element_id, role = (
        values.get(attribute, "") for attribute in ("class", "id", "role")
    )
    names = [classes, element_id.rstrip("0123456789") if classes else element_id, role]
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    ):
        names.append("hidden")
    return " ".join(
        re.sub(r"(?<![^\W_])\d+\b", "", _MODIFIER.sub("", " ".join(names))).split()
    )


def has_boilerplate_name(names: str) -> bool:
    """Return whether ``names`` indicate boilerplate such as a menu, ad or comment."""
    return bool(names) and any(
        word.lower() in _BOILERPLATE_WORDS for word in _WORD.findall(names)
    )


def contains_article(tags: set[str]) -> bool:
    """Return whether the ``ARTICLE_TAGS`` among an element's ``tags`` indicate that it contains the whole article."""
    return "main" in tags or {"article", "h1"} <= tags


def has_article_name(names: str) -> bool:
    """Return whether ``names`` indicate the main content."""
    return any(word.lower() in _ARTICLE_WORDS for word in _WORD.findall(names))
