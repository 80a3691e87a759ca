"""Identify the text slots that hold a page's article, using the wrapper induced for its host.

The article is the container with the most non-link, non-template text, averaged over the host's pages.
Averaging across pages means a short article is still detected next to a long sidebar.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

from axlewatch.llm.html_names import (
    BOILERPLATE_TAGS,
    contains_article,
    has_article_name,
    has_boilerplate_name,
)
from axlewatch.llm.wrappers import (
    ANY_BOX,
    ANY_PROSE,
    GROUP,
    PROSE_TAGS,
    TEXT,
    Term,
    align,
)

# Tables may be used for page layout, so their cells are treated as separate containers.
_BODY_TEXT_TAGS = PROSE_TAGS - {"table"} | {
    "h1",
    "li",
    "dt",
    "dd",
    "figcaption",
    ANY_PROSE,
}
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())

# Score multipliers for a container that has an article-like name, has a headline, or is a repeated record.
_ARTICLE_NAME_FACTOR = 4
_HEADLINE_FACTOR = 4
_RECORD_FACTOR = 0.25
# Minimum weight for constant text, since all pages of a host may be duplicates of one article.
_MIN_DISTINCT_RATIO = 0.1
# Within the article, a slot is template text if its distinct ratio is below this fraction of the body text's,
# or if it is mostly links.
_TEMPLATE_DISTINCT_RATIO = 0.4
_MENU_LINK_DENSITY = 0.7

Path = tuple[Term, ...]


def _is_boilerplate(term: Term) -> bool:
    """Return whether a term is marked as boilerplate and does not wrap the article (as a page-wide form would)."""
    if term.tag not in BOILERPLATE_TAGS and not has_boilerplate_name(term.names):
        return False
    return not contains_article({node.tag for node in term.walk()})


def _is_body_text(term: Term) -> bool:
    """Return whether a term is prose, a section, or a repeated block that contains only prose."""
    if term.is_record_group():
        return all(
            _is_body_text(child) for record in term.body for child in record.body
        )
    return term.tag in _BODY_TEXT_TAGS or term.tag in (GROUP, "section")


def _is_comment_section(term: Term) -> bool:
    """Return whether a container holds repeated blocks, or list items with fields such as author and message."""
    groups = [child for child in term.body if child.is_record_group()]
    return any(
        group.body[0].tag in ("div", "article")
        or group.body[0].tag == "li"
        and not _is_body_text(group)
        for group in groups
    )


def own_slots(container: Term) -> Iterator[Term]:
    """Yield a container's body text slots, excluding those of nested containers."""
    for term in container.body:
        if term.tag == TEXT:
            yield term
        elif term.tag == ANY_BOX:
            continue
        elif (
            container.is_record_group() or _is_body_text(term)
        ) and not _is_boilerplate(term):
            yield from own_slots(term)


def _distinct_ratio(slot: Term) -> float:
    return slot.distinct_texts() / slot.occurrences


def _count_content_chars(slots: Iterable[Term]) -> float:
    """Count non-link characters across all occurrences of ``slots``, weighted by each slot's distinct ratio."""
    return sum(
        (slot.chars - slot.link_chars) * max(_distinct_ratio(slot), _MIN_DISTINCT_RATIO)
        for slot in slots
    )


class ArticleFinder:
    """Extracts the article from the ``texts`` of one ``page`` expression.

    Terms missing from the ``wrapper`` fall back to page-level statistics.
    """

    def __init__(self, page: Term, texts: Sequence[str], wrapper: Term):
        self._texts = texts
        self._on_host: dict[Term, Term] = {}
        self._untallied: set[Term] = set()
        self._match(page, wrapper)
        _, self._path = max(
            self._claims((page,), 1.0, False, False), key=lambda candidate: candidate[0]
        )
        slots = list(own_slots(self._known(self._path[-1])))
        self._prose_variety = (
            _distinct_ratio(max(slots, key=lambda slot: slot.chars)) if slots else 1.0
        )

    def article(self) -> str:
        """Return the article's texts, joined in document order."""
        positions = [
            position
            for root in self._extent()
            for position in self._collect(root, root.tag == "h1")
        ]
        return " ".join(self._texts[position] for position in sorted(positions))

    def _match(self, term: Term, host_term: Term) -> None:
        self._on_host[term] = host_term
        pairs = [
            (host_child, page_child)
            for host_child, page_child in align(host_term, term)
            if page_child
        ]
        term.body = [page_child for _, page_child in pairs]
        for host_child, page_child in pairs:
            if host_child:
                self._match(page_child, host_child)
        unmatched = [page_child for host_child, page_child in pairs if not host_child]
        if unmatched and all(
            host_child.tag != ANY_PROSE for host_child in host_term.body
        ):
            self._untallied.update(
                node for page_child in unmatched for node in page_child.walk()
            )

    def _known(self, term: Term) -> Term:
        return self._on_host.get(term, term)

    def _prose_chars(self, container: Term) -> float:
        """Return mean content characters per occurrence on the host, or in this page's unmatched slots if greater."""
        host_term = self._known(container)
        unmatched = (
            [slot for slot in own_slots(container) if slot in self._untallied]
            if self._untallied
            else []
        )
        return max(
            _count_content_chars(own_slots(host_term)) / host_term.occurrences,
            _count_content_chars(unmatched) / container.occurrences,
        )

    def _is_aside(self, term: Term) -> bool:
        """Return whether a term is marked as boilerplate or starts with a short heading such as "Comments"."""
        if term.tag in ("div", "section") and term.body and term.body[0].tag == GROUP:
            slots = [
                (min(slot.places), block.tag)
                for block in term.body[0].body
                for slot in block.body
                if slot.places
            ]
            position, tag = min(slots, default=(0, ""))
            if (
                tag in _SUBHEADINGS
                and self._texts[position].count(" ") < 2
                and has_boilerplate_name(self._texts[position])
            ):
                return True
        return _is_boilerplate(term)

    def _claims(
        self, path: Path, factor: float, has_name_boost: bool, has_headline: bool
    ) -> Iterator[tuple[float, Path]]:
        """Yield (score, path) for each candidate container at or below the last term of ``path``."""
        term = path[-1]
        if not has_name_boost and has_article_name(f"{term.tag} {term.names}"):
            factor = factor * _ARTICLE_NAME_FACTOR
            has_name_boost = True
        if term.is_record_group():
            factor *= _RECORD_FACTOR
        elif term.tag != GROUP:
            has_headline |= any(child.tag == "h1" for child in term.body)
            yield factor * (
                _HEADLINE_FACTOR if has_headline else 1
            ) * self._prose_chars(term), path
        for previous, child in pairwise([term, *term.body]):
            if child.tag not in _BODY_TEXT_TAGS and not self._is_aside(child):
                yield from self._claims(
                    (*path, child), factor, has_name_boost, previous.tag == "h1"
                )

    def _extent(self) -> list[Term]:
        """Return the enclosing ``article`` element, or else the best container, its headline and same-name siblings."""
        if articles := [term for term in self._path if term.tag == "article"]:
            return articles[-1:]
        *ancestors, best = self._path
        siblings = [
            term
            for parent in ancestors[-1:]
            for term in parent.body
            if term is not best
        ]
        return [
            best,
            *[
                term
                for term in siblings
                if term.tag == "h1" or best.names and term.names == best.names
            ],
        ]

    def _collect(self, term: Term, is_embedded: bool) -> Iterator[int]:
        """Yield text positions of plain prose and of embedded blocks other than menus, template text and comments."""
        for child in term.body:
            if child.tag == TEXT:
                slot = self._known(child)
                may_be_menu = (
                    is_embedded and term.tag != "h1" or term.tag in ("li", "td", "html")
                )
                is_menu = (
                    may_be_menu and slot.link_chars > _MENU_LINK_DENSITY * slot.chars
                )
                if not is_menu and not (
                    is_embedded
                    and _distinct_ratio(slot)
                    < _TEMPLATE_DISTINCT_RATIO * self._prose_variety
                ):
                    yield from child.places
            elif child.tag == GROUP or child in self._path:
                yield from self._collect(child, is_embedded)
            elif (term.tag, child.tag) == ("article", "header"):
                yield from self._collect(
                    Term(
                        "header", body=[part for part in child.body if part.tag == "h1"]
                    ),
                    True,
                )
            elif not self._is_aside(child) and not _is_comment_section(child):
                yield from self._collect(
                    child,
                    is_embedded or child.tag in ("div", "h1") or bool(child.names),
                )
