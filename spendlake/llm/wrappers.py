"""Infer the template (wrapper) of similar pages as a union-free regular expression.

Follows Crescenzi et al. (VLDB 2001). The wrapper is initialized from the first page. Each
subsequent page is aligned with it, and every mismatch generalizes the wrapper: recurring tokens
become a repeated group, tokens present on only one side become an optional group, and differing
text becomes a data slot. Because tags nest, token streams are aligned one level at a time.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from spendlake.llm.html_tokens import Element, Page, TextBlock

Token = Element | TextBlock

# Up to this many anonymous siblings with the same key may be distinct layout containers.
# Above this threshold they are treated as a list.
_MAX_LAYOUT_CONTAINERS = 3

# Groups to search in each direction to resolve a mismatch before treating the token as new.
_MAX_SEARCH_DISTANCE = 200


@dataclass(eq=False)
class Field:
    """A wrapper symbol with its matched tokens and nested groups."""

    key: str
    tokens: list[Token] = field(default_factory=list)
    groups: list["Group"] = field(default_factory=list)

    @property
    def is_text(self) -> bool:
        return self.key.startswith("#")

    def inner(self) -> Iterator["Field"]:
        for group in self.groups:
            yield from group.fields.values()

    def __str__(self) -> str:
        if not self.is_text:
            return f"<{self.key}>{''.join(map(str, self.groups))}</>"
        texts = {token.text for token in self.tokens}
        return repr(texts.pop()) if len(texts) == 1 else self.key


@dataclass(eq=False)
class Group:
    """Consecutive fields that are optional or repeated as a unit."""

    fields: dict[str, Field]
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        # In a multi-field group, any field may be missing from a given repetition.
        quantifier = "?" if len(self.fields) > 1 else ""
        body = "".join(f"{child}{quantifier}" for child in self.fields.values())
        if self.repeated:
            return f"({body}){'*' if self.optional else '+'}"
        return f"({body})?" if self.optional else body


def infer_wrapper(pages: Sequence[Page]) -> Field:
    """Infer a wrapper that matches all `pages`, assigning every token to one of its fields."""
    wrapper = Field("body", [page.root for page in pages])
    stack = [wrapper]
    while stack:
        parent = stack.pop()
        for i, element in enumerate(parent.tokens):
            _align(parent.groups, element.children, is_first=i == 0)
        stack.extend(child for child in parent.inner() if not child.is_text)
    return wrapper


def _align(groups: list[Group], tokens: Sequence[Token], is_first: bool) -> None:
    """Align `tokens` with `groups`, generalizing the groups in place on each mismatch."""
    keys = [token.key for token in tokens]
    counts = Counter(keys)
    cursor = 0
    for token, key in zip(tokens, keys):
        in_repeat = (
            cursor and groups[cursor - 1].repeated and key in groups[cursor - 1].fields
        )
        if not in_repeat:
            lookback = _MAX_SEARCH_DISTANCE
            if isinstance(token, Element) and token.is_anonymous:
                lookback = (
                    lookback
                    if counts[key] > _MAX_LAYOUT_CONTAINERS
                    else int(not is_first)
                )
            cursor = _find_next_group(groups, cursor, key, lookback, is_first) + 1
        groups[cursor - 1].fields[key].tokens.append(token)
    for group in groups[cursor:]:
        group.optional = True


def _find_next_group(
    groups: list[Group], cursor: int, key: str, lookback: int, is_first: bool
) -> int:
    """Return the index of the next token's group, updating `groups` to resolve any mismatch."""
    if cursor < len(groups) and key in groups[cursor].fields:
        return cursor
    if (start := _find_repeat_start(groups, cursor, key, lookback)) is not None:
        repeated_groups = groups[start:cursor]
        fields = {
            name: child
            for group in repeated_groups
            for name, child in group.fields.items()
        }
        optional = all(group.optional for group in repeated_groups)
        groups[start:cursor] = [Group(fields, optional, repeated=True)]
        return start
    for i in range(cursor + 1, min(len(groups), cursor + _MAX_SEARCH_DISTANCE)):
        if key in groups[i].fields:
            for skipped in groups[cursor:i]:
                skipped.optional = True
            return i
    groups.insert(cursor, Group({key: Field(key)}, optional=not is_first))
    return cursor


def _find_repeat_start(
    groups: list[Group], cursor: int, key: str, lookback: int
) -> int | None:
    """Return the start index of the duplicate-free run of groups that `key` repeats, if any."""
    seen: set[str] = set()
    for start in reversed(range(max(0, cursor - lookback), cursor)):
        if not seen.isdisjoint(groups[start].fields):
            break
        seen.update(groups[start].fields)
        if key in seen:
            return start
    return None
