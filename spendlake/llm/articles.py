"""Identify the wrapper fields that contain the article and extract its text from each page.

A field aggregates the same template position across many pages. The article is the field with the
longest average page-specific prose, which works even on a page whose article is shorter than its ad.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from spendlake.llm.html_tokens import CONTAINER_TAGS, Element, Page, TextBlock
from spendlake.llm.wrappers import Field

# Tags and class, id or role keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright disqus foot
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget
    """.split())
_CONTENT_TAGS = frozenset({"article", "main"})
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())

# Score multipliers for boilerplate and content, plus a bonus so empty content containers still score.
_FURNITURE_FACTOR = 0.001
_CONTENT_FACTOR = 3
_CONTENT_CHARS = 20

# Text that recurs on other pages keeps a small weight, since those pages may be duplicates.
_RECURRING_FACTOR = 0.1

# A sibling of the best container is part of the article if it exceeds this fraction of its score.
_PART_SHARE = 0.5

# Drop a container within an article if over this fraction of its text is links or recurs elsewhere.
_CLUTTER_SHARE = 0.7

# Drop a regular paragraph only if it appears on at least this fraction and this number of pages.
_TEMPLATE_SHARE, _TEMPLATE_PAGES = 0.9, 5


@dataclass
class _FieldCharCounts:
    """A field's character counts across all pages. `prose` excludes links and nested containers."""

    chars: int = 0
    linked: int = 0
    recurring: int = 0
    prose: float = 0
    has_title: bool = False


class ArticleExtractor:
    """Extracts article text from the pages that a wrapper was inferred from."""

    def __init__(self, wrapper: Field) -> None:
        self._wrapper = wrapper
        self._tallies: dict[Field, _FieldCharCounts] = {}
        self._field_of: dict[Element, Field] = {}
        self._template_texts: set[TextBlock] = set()
        self._tally(wrapper)

        self._scores = dict(self._scored_boxes(wrapper, 1.0))
        self._bodies: dict[int, list[Element]] = {}
        for container in sorted(self._scores, key=self._scores.get, reverse=True):
            elements_by_page = defaultdict(list)
            for element in container.tokens:
                elements_by_page[element.page].append(element)
            for page, elements in elements_by_page.items():
                self._bodies.setdefault(page, elements)

    def read(self, page: Page) -> str:
        """Return the page's article text, one block per line."""
        best_elements = self._bodies[page.root.page]
        bodies = best_elements + self._further_parts(best_elements[0])
        bodies_and_ancestors = {
            element for body in bodies for element in _iter_self_and_ancestors(body)
        }
        start, end = self._extent(bodies)
        body_counts = self._tallies[self._field_of[bodies[0]]]
        # If the pages are duplicates of each other, recurring text does not indicate a template.
        pages_differ = 2 * body_counts.recurring < body_counts.chars

        def iter_content_blocks(element: Element) -> Iterator[TextBlock]:
            for child in element.children:
                if isinstance(child, TextBlock):
                    if not (pages_differ and child in self._template_texts):
                        yield child
                elif child in bodies_and_ancestors or not self._is_clutter(
                    child, pages_differ
                ):
                    yield from iter_content_blocks(child)
                elif child.hints != "hidden":
                    for title in filter(_is_title, child.children):
                        yield from iter_content_blocks(title)

        content_blocks = set(iter_content_blocks(page.root))
        return "\n".join(
            block.text for block in page.texts[start:end] if block in content_blocks
        )

    def _further_parts(self, body: Element) -> list[Element]:
        threshold = _PART_SHARE * self._scores[self._field_of[body]]
        siblings = body.parent.children if body.parent else []
        return [
            node
            for node in siblings
            if self._scores.get(self._field_of.get(node), 0) > threshold
        ]

    def _tally(self, field: Field) -> _FieldCharCounts:
        if field.is_text:
            return self._tally_texts(field.tokens)
        self._field_of.update(dict.fromkeys(field.tokens, field))
        counts = self._tallies[field] = _FieldCharCounts(
            has_title=field.tokens[0].tag in ("h1", "main")
        )
        for child in field.inner():
            child_counts = self._tally(child)
            counts.chars += child_counts.chars
            counts.linked += child_counts.linked
            counts.recurring += child_counts.recurring
            counts.has_title |= child_counts.has_title
            counts.prose += 0 if _is_container(child, field) else child_counts.prose
        return counts

    def _tally_texts(self, blocks: Sequence[TextBlock]) -> _FieldCharCounts:
        page_frequency = Counter(
            text for text, _ in {(token.text, token.page) for token in blocks}
        )
        min_template_pages = max(
            _TEMPLATE_PAGES, _TEMPLATE_SHARE * len(self._wrapper.tokens)
        )
        counts = _FieldCharCounts()
        for token in blocks:
            n_chars = len(token.text)
            n_pages = page_frequency[token.text]
            counts.chars += n_chars
            counts.linked += token.linked
            counts.recurring += n_chars if n_pages > 1 else 0
            counts.prose += (n_chars - token.linked) * (
                _RECURRING_FACTOR if n_pages > 1 else 1
            )
            if n_pages >= min_template_pages:
                self._template_texts.add(token)
        return counts

    def _scored_boxes(
        self, field: Field, factor: float, parent: Field | None = None
    ) -> Iterator[tuple[Field, float]]:
        """Yield each container with its mean prose length, weighted by its own and ancestor markup."""
        mean_prose = self._tallies[field].prose / len(field.tokens)
        if self._is_furniture(field.tokens[0]):
            factor *= _FURNITURE_FACTOR
        elif _matches_tag_or_hint(field.tokens[0], _CONTENT_TAGS, _CONTENT_WORDS):
            factor = factor * _CONTENT_FACTOR
            mean_prose = mean_prose + _CONTENT_CHARS
        if parent is None:
            # Rank the root above its boilerplate so a page without an article yields no text.
            yield field, mean_prose + 0.5
        elif _is_container(field, parent):
            yield field, factor * mean_prose
        for child in field.inner():
            if not child.is_text:
                yield from self._scored_boxes(child, factor, field)

    def _is_furniture(self, element: Element) -> bool:
        """Check for boilerplate markup, unless the element wraps the title and most of the text."""
        counts = self._tallies[self._field_of[element]]
        wraps_content = (
            counts.has_title and 2 * counts.chars > self._tallies[self._wrapper].chars
        )
        return not wraps_content and _matches_tag_or_hint(
            element, _BOILERPLATE_TAGS, _BOILERPLATE_WORDS
        )

    def _is_clutter(self, element: Element, pages_differ: bool) -> bool:
        if element.hints == "hidden":
            return True
        if _is_title(element):
            return False
        counts = self._tallies[self._field_of[element]]
        threshold = _CLUTTER_SHARE * counts.chars
        is_standalone = element.name or element.tag in ("div", "section")
        return bool(
            self._is_furniture(element)
            or (is_standalone or element.tag in ("ul", "ol"))
            and counts.linked > threshold
            or is_standalone
            and pages_differ
            and counts.recurring > threshold
        )

    @staticmethod
    def _extent(bodies: Sequence[Element]) -> tuple[int, int]:
        """Return the text block range of `bodies`, extended to their enclosing article or title."""
        start = min(body.start for body in bodies)
        end = max(body.end for body in bodies)
        ancestors = list(_iter_self_and_ancestors(bodies[0]))
        for ancestor in ancestors:
            if ancestor.tag == "article":
                return min(start, ancestor.start), max(end, ancestor.end)
        for ancestor in ancestors[:2]:
            headers = (child for child in ancestor.children if _is_article_head(child))
            candidates = (
                token for element in (ancestor, *headers) for token in element.children
            )
            if titles := list(filter(_is_title, candidates)):
                return min(start, titles[-1].start), end
        return start, end


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _is_title(token: Element | TextBlock) -> bool:
    return isinstance(token, Element) and token.tag == "h1"


def _is_article_head(token: Element | TextBlock) -> bool:
    return isinstance(token, Element) and _matches_tag_or_hint(
        token, frozenset({"hgroup"}), _CONTENT_WORDS
    )


def _matches_tag_or_hint(
    element: Element, tags: frozenset[str], keywords: frozenset[str]
) -> bool:
    if element.tag in tags:
        return True
    return bool(element.hints) and not keywords.isdisjoint(
        re.findall("[a-z]+", element.hints)
    )


def _is_container(field: Field, parent: Field) -> bool:
    """Check whether a field is a separate region. Repeated single-block elements are paragraphs."""
    if field.is_text:
        return False
    first = field.tokens[0]
    if _matches_tag_or_hint(first, _BOILERPLATE_TAGS, _BOILERPLATE_WORDS):
        return True
    are_paragraphs = len(field.tokens) > len(parent.tokens) and all(
        element.end - element.start <= 1 for element in field.tokens
    )
    return first.tag in CONTAINER_TAGS and not are_paragraphs
