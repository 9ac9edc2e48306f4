"""Parse a page into a token tree of block elements and the text blocks between their tags.

Inline markup is flattened into the text. Malformed HTML is repaired as in browsers, in linear time.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav search "
    "section td".split()
)
_PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary table tbody tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr", "body", "html"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)

# Elements whose content is never extracted. An unclosed code tag consumes the rest of the page.
_CODE_TAGS = frozenset({"script", "style"})
_SKIPPED_TAGS = _CODE_TAGS | frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Deeper elements are flattened into their ancestor at this depth; their text is preserved.
_MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d{3,}")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class TextBlock:
    """A block of text. `linked` is the number of its characters that are inside links."""

    page: int
    text: str
    linked: int

    @property
    def key(self) -> str:
        return "#link" if 2 * self.linked > len(self.text) else "#text"


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning the page's text blocks from `start` to `end` (exclusive)."""

    page: int
    tag: str
    name: str = ""
    hints: str = ""
    parent: "Element | None" = None
    start: int = 0
    end: int = 0
    children: list["Element | Text"] = field(default_factory=list)

    @property
    def is_anonymous(self) -> bool:
        return not self.name and self.tag in ("div", "section", "td")

    @property
    def key(self) -> str:
        """The key used to align tokens. Anonymous containers are keyed by tag and first child."""
        if self.is_anonymous and self.children:
            first = self.children[0]
            return (
                f"{self.tag}>{first.key if isinstance(first, TextBlock) else first.tag}"
            )
        return f"{self.tag}.{self.name}" if self.name else self.tag


class Page:
    """A parsed page with its `root` element and all its `texts` in document order."""

    def __init__(self, page_index: int, html: str) -> None:
        self.root = Element(page_index, "body")
        self.texts: list[TextBlock] = []
        self._open = [("", self.root)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[str] = []
        self._linked = 0

        in_link = False
        for text, tag, attributes in _scan_markup(html):
            if text:
                self._add_run(text, in_link)
            if tag == "a":
                in_link = attributes is not None and "href" in attributes.lower()
            elif tag in _BREAK_TAGS:
                self._end_text()
            elif tag in _PROSE_TAGS or tag in CONTAINER_TAGS:
                self._end_text()
                if attributes is not None:
                    self._start_element(tag, attributes)
                elif self._open_tags[tag]:
                    in_link = False
                    while self._end_element() != tag:
                        pass
        self._end_text()
        while self._open:
            self._end_element()

    def _add_run(self, text: str, in_link: bool) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self._runs.append(text)
        self._linked += len(text.strip()) if in_link else 0

    def _end_text(self) -> None:
        if text := " ".join("".join(self._runs).split()):
            self.texts.append(
                TextBlock(self.root.page, text, min(self._linked, len(text)))
            )
            self._open[-1][1].children.append(self.texts[-1])
        self._runs, self._linked = [], 0

    def _start_element(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end_element()
        element = parent = self._open[-1][1]
        if len(self._open) < _MAX_DEPTH:
            element = Element(
                parent.page,
                tag,
                *_extract_name_and_hints(attributes),
                parent,
                len(self.texts),
            )
            parent.children.append(element)
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def _end_element(self) -> str:
        tag, element = self._open.pop()
        self._open_tags[tag] -= 1
        element.end = len(self.texts)
        return tag


def _scan_markup(html: str) -> Iterator[tuple[str, str | None, str | None]]:
    """Yield (text, next tag, attributes) for each text run. Attributes are None for end tags."""
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    unclosed_tags = set()
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        tag = tag and tag.lower()
        if (
            tag
            and not closing_slash
            and tag not in unclosed_tags
            and _should_skip(tag, attributes)
        ):
            end_tag_pattern = re.compile(
                rf"</{re.escape(tag)}(?![^\s/>])[^>]*>?", re.IGNORECASE
            )
            if end_match := end_tag_pattern.search(html, position):
                position, tag = end_match.end(), None
            elif tag in _CODE_TAGS:
                position = len(html)
            else:
                unclosed_tags.add(tag)
        yield text, tag, None if closing_slash else attributes
    yield html[position:], None, None


def _should_skip(tag: str, attributes: str) -> bool:
    if tag in _SKIPPED_TAGS:
        return not attributes.endswith("/")
    is_inline = not (tag in _PROSE_TAGS or tag in CONTAINER_TAGS or tag in _BREAK_TAGS)
    may_be_hidden = is_inline and ("hidden" in attributes or "none" in attributes)
    return (
        may_be_hidden
        and tag not in _VOID_TAGS
        and _is_hidden(_parse_attributes(attributes))
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }


def _is_hidden(parsed_attrs: dict[str, str]) -> bool:
    return "hidden" in parsed_attrs or bool(
        _INVISIBLE_STYLE.search(parsed_attrs.get("style", ""))
    )


def _extract_name_and_hints(attributes: str) -> tuple[str, str]:
    """Return an element's name, stripped of serial numbers, and its semantic attribute hints."""
    if not attributes:
        return "", ""
    parsed_attrs = _parse_attributes(attributes)
    hints = [
        parsed_attrs[name]
        for name in ("class", "id", "role", "itemprop")
        if parsed_attrs.get(name)
    ]
    name = ".".join(_SERIAL_NUMBER.sub("", hints[0]).split()) if hints else ""
    if _is_hidden(parsed_attrs):
        return f"{name}[hidden]", "hidden"
    return name, " ".join(hints)
