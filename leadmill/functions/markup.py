"""Parse HTML pages into outlines: the page text and a flat list of selected elements.

Spark expressions cannot handle arbitrarily deep nesting, so this step runs in Python on Arrow
batches. The parser is site-agnostic; downstream Spark expressions interpret the elements.
The module imports nothing from this package, so the package need not be installed on executors.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from html import unescape
from itertools import accumulate

import pyarrow as pa

# ``pos`` is the element's index in the list, and the next ``span`` entries are its descendants.
# Each name in ``classes`` has a space on both sides. Only ``a`` elements have an ``href``. Element text is
# stored as an offset and length into ``body_text``, so the outline's size stays linear at any nesting depth.
OUTLINE_SCHEMA = (
    "title string, text_before_body string, body_text string, elements array<struct<pos: int, span: int, "
    "tag: string, classes: string, href: string, text_start: int, text_length: int, ancestors: array<int>>>"
)
_ELEMENT_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("pos", "span")]
    + [(name, pa.string()) for name in ("tag", "classes", "href")]
    + [(name, pa.int32()) for name in ("text_start", "text_length")]
    + [("ancestors", pa.list_(pa.int32()))]
)
_OUTLINE_FIELDS = [
    *(
        pa.field(name, pa.string())
        for name in ("title", "text_before_body", "body_text")
    ),
    pa.field("elements", pa.list_(_ELEMENT_TYPE)),
]

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?:>|\Z)"""
# From the HTML standard: text-only elements, with and without character reference decoding.
_ESCAPABLE_TEXT_TAGS = ("title", "textarea")
_RAW_TEXT_TAGS = ("script", "style", "iframe", "noembed", "noframes", "xmp")
_UNPARSED_ELEMENT_PATTERN = "|".join(
    rf"{name}(?=[\s/>])(?:[^<]++|<(?!/{name}[\s/>]))*+[^>]*+>?"
    for name in (*_RAW_TEXT_TAGS, *_ESCAPABLE_TEXT_TAGS)
)
_TOKEN = re.compile(
    rf"(<(?:/[^>]*+>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?|(?i:(?=[sinxt])(?:{_UNPARSED_ELEMENT_PATTERN}))"
    rf"|[a-zA-Z]{_TAG_REST}))",
    re.ASCII | re.DOTALL,
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*)({_TAG_REST})")
_TEMPLATE = re.compile(r"<(/?)template[\s/>]", re.ASCII | re.IGNORECASE)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""", re.ASCII
)
_ENTITY = re.compile(r"&#?\w+;")
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# From the HTML standard: void elements, the open elements that each start tag implicitly closes, and
# the scope boundaries that stop the search for an element to close.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = (
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main nav ol p pre section table ul"
).split()
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, {"p"}),
    "a": {"a"},
    "li": {"p", "li"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"tr"},
}
_SCOPE_TAGS = frozenset((*_BLOCK_TAGS, "button", "menu")) - {"address", "div", "p"}
_EXCLUDED_TAGS = frozenset((None, "html", "head", "body", "script", "style"))
SKIP, OPEN, CLOSE, TEXT = range(4)
_SLICE_ROWS = 128


@dataclass(frozen=True)
class ElementSelector:
    """Selects elements by tag, by class, or as the nearest ancestors of links whose href contains a marker."""

    tags: frozenset[str] = frozenset()
    classes: frozenset[str] = frozenset()
    link_marker: str = ""
    link_ancestors: int = 0


@dataclass(slots=True)
class Token:
    """A tag, a comment, or an entire text-only element."""

    action: int
    tag: str | None
    classes: str = ""
    href: str | None = None
    wanted: bool = False
    text: str = ""
    # Raw attribute values, keyed by lowercase name.
    attributes: dict[str, str] | None = None


def decode_entities(text: str) -> str:
    """Decode HTML entities. Long numeric ones are truncated first, as Python rejects thousands of digits."""
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


def _normalize_text(text: str) -> str:
    return " ".join((decode_entities(text) if "&" in text else text).split())


def _join_non_empty(texts: list[str]) -> str:
    return " ".join(filter(None, texts))


def _decode_attribute_value(written: str) -> str:
    """Unquote a value and decode only complete entities, since "&copy=1" in a URL is a query parameter."""
    value = written[1:-1] if written.startswith(('"', "'")) else written
    if value.count("&") == value.count("&amp;"):
        return value.replace("&amp;", "&")
    return _ENTITY.sub(lambda entity: decode_entities(entity[0]), value)


def read_token(written: str, selection: ElementSelector = ElementSelector()) -> Token:
    """Parse a raw tag, comment or text-only element into a ``Token``."""
    match = _TAG.match(written)
    tag = match[2].lower() if match else None
    if tag in _EXCLUDED_TAGS:
        return Token(SKIP, tag)
    if match[1]:
        return Token(CLOSE, tag)
    if tag in _ESCAPABLE_TEXT_TAGS or tag in _RAW_TEXT_TAGS:
        content = written[match.end() :].rsplit("</", 1)[0]
        return Token(
            TEXT,
            tag,
            text=(
                _normalize_text(content)
                if tag in _ESCAPABLE_TEXT_TAGS
                else " ".join(content.split())
            ),
        )
    attributes = {
        name.lower(): value for name, value in reversed(_ATTRIBUTE.findall(match[3]))
    }
    classes = (
        _decode_attribute_value(attributes["class"]).split()
        if "class" in attributes
        else ()
    )
    href = (
        _decode_attribute_value(attributes["href"])
        if tag == "a" and "href" in attributes
        else None
    )
    is_selected = tag in selection.tags or not selection.classes.isdisjoint(classes)
    return Token(
        OPEN, tag, f" {' '.join(classes)} ", href, is_selected, attributes=attributes
    )


def tokenize_html(page: str) -> list[str]:
    """Split a page into alternating raw text segments and tokens, dropping inert ``template`` content.

    Token n lies between text segments n and n + 1. Tokens 0 and 1 represent the html and body
    elements, which, as in a browser, exist regardless of the page's markup.
    """
    parts = ["", "<html>", "", "<html>", *_TOKEN.split(page)]
    if not _TEMPLATE.search(page):
        return parts
    filtered_parts, depth = [""], 0
    for raw_token, text in zip(parts[1::2], parts[2::2], strict=True):
        if template_match := _TEMPLATE.match(raw_token):
            depth = max(depth - 1, 0) if template_match[1] else depth + 1
        if not depth:
            filtered_parts += [raw_token, text]
    return filtered_parts


def _depth_after_implied_ends(tag: str, open_tags: list[str], num_closable: int) -> int:
    """Return the stack depth after this start tag implicitly closes elements that have no end tag."""
    depth = len(open_tags)
    for index in reversed(range(depth)):
        if not num_closable or open_tags[index] in _SCOPE_TAGS:
            break
        if open_tags[index] in _IMPLIED_END_TAGS[tag]:
            depth, num_closable = index, num_closable - 1
    return depth


def resolve_nesting(
    tokens: list[Token], selection: ElementSelector = ElementSelector()
) -> tuple[dict[int, int], dict[int, list[int]]]:
    """Return each element's end index and each matching link's nearest ancestors, both keyed by token index."""
    end_indices = {}
    ancestors = {}
    open_indices = [0, 1]
    open_tags = ["html", "body"]
    open_counts = defaultdict(int)

    def close_to_depth(depth: int, end_index: int) -> None:
        while len(open_indices) > depth:
            end_indices[open_indices.pop()] = end_index
            open_counts[open_tags.pop()] -= 1

    for index, token in enumerate(tokens):
        tag = token.tag
        if token.action == OPEN:
            if tag in _IMPLIED_END_TAGS and (
                num_closable := sum(
                    map(open_counts.__getitem__, _IMPLIED_END_TAGS[tag])
                )
            ):
                close_to_depth(
                    _depth_after_implied_ends(tag, open_tags, num_closable), index
                )
            if token.href and selection.link_marker in token.href:
                ancestors[index] = open_indices[: -selection.link_ancestors - 1 : -1]
            if tag not in _VOID_TAGS:
                open_indices.append(index)
                open_tags.append(tag)
                open_counts[tag] += 1
        elif token.action == CLOSE and open_counts[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag, end_indices[open_indices.pop()] = open_tags.pop(), index
                open_counts[closed_tag] -= 1
    close_to_depth(0, len(tokens))
    return end_indices, ancestors


class PageOutlineParser:
    """Parses pages into outlines for one selector. Parsed tags are cached because they repeat frequently."""

    def __init__(self, selection: ElementSelector):
        self._selection = selection
        self._token = lru_cache(maxsize=4096)(partial(read_token, selection=selection))

    def outline(self, page: str) -> tuple:
        """Parse a page into a row matching ``OUTLINE_SCHEMA``."""
        parts = tokenize_html(page)
        texts = [text and _normalize_text(text) for text in parts[::2]]
        tokens = list(map(self._token, parts[1::2]))

        titles, head_texts = [], []
        for index, token in [
            pair for pair in enumerate(tokens) if pair[1].action == TEXT
        ]:
            if token.tag == "title":
                titles.append(token.text)
            if (
                token.tag == "title"
                and not any(texts[: index + 1])
                and Token(SKIP, "body") not in tokens[:index]
            ):
                head_texts.append(token.text)
            else:
                texts[index] = _join_non_empty([texts[index], token.text])
        return (
            titles[0] if titles else None,
            _join_non_empty(head_texts),
            _join_non_empty(texts),
            self._elements(tokens, texts),
        )

    def _elements(self, tokens: list[Token], texts: list[str]) -> list[tuple]:
        end_indices, ancestors = resolve_nesting(tokens, self._selection)
        selected = sorted(
            {index for index, token in enumerate(tokens) if token.wanted}.union(
                *ancestors.values()
            )
        )
        text_starts = list(accumulate([len(text) + 1 if text else 0 for text in texts]))
        elements = []
        for pos, index in enumerate(selected):
            token, end_index = tokens[index], end_indices.get(index, index)
            span = bisect_left(selected, end_index, pos + 1) - pos - 1
            ancestor_positions = (
                [bisect_left(selected, ancestor) for ancestor in ancestors[index]]
                if index in ancestors
                else None
            )
            length = max(text_starts[end_index] - text_starts[index] - 1, 0)
            elements.append(
                (
                    pos,
                    span,
                    token.tag,
                    token.classes,
                    token.href,
                    text_starts[index],
                    length,
                    ancestor_positions,
                )
            )
        return elements


def outline_batches(
    batches: Iterator[pa.RecordBatch], column: str, selection: ElementSelector
) -> Iterator[pa.RecordBatch]:
    """Append the outline of the HTML in ``column`` to each row. Intended for use with ``mapInArrow``."""
    parser = PageOutlineParser(selection)
    for input_batch in batches:
        # Process small slices to limit the number of pages held in Python memory.
        for start in range(0, len(input_batch), _SLICE_ROWS):
            batch = input_batch.slice(start, _SLICE_ROWS)
            rows = [parser.outline(page or "") for page in batch[column].to_pylist()]
            for field, values in zip(
                _OUTLINE_FIELDS, zip(*rows, strict=True), strict=True
            ):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch
