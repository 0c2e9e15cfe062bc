"""Parse a web page into text blocks and hashed DOM subtrees.

Markup alone identifies much of the boilerplate, whether or not it repeats (see ``page_signs``). Those blocks
are dropped here, along with link lists. Ambiguous blocks, and unmarked boilerplate that repeats across a
site, are resolved by comparing pages in ``site_templates``.
"""

from __future__ import annotations

import re
from collections.abc import Container
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import xxhash
from pyspark import cloudpickle

from leadmill.functions import markup
from leadmill.functions.markup import (
    OPEN,
    Token,
    decode_entities,
    resolve_nesting,
    read_token,
    tokenize_html,
)
from leadmill.llm.page_signs import (
    ARTICLE,
    BLOCK_TAGS,
    CHROME,
    DOUBTFUL,
    HEADINGS,
    MAIN,
    PLAIN,
    ElementSignals,
    find_article,
    extract_signals,
)

cloudpickle.register_pickle_by_value(markup)

_PROSE_TAGS = HEADINGS | frozenset("p pre blockquote".split())
_CELL_TAGS = frozenset("caption dd dt figcaption td th".split())
_CODE_TAGS = frozenset("code pre".split())
_STRUCTURE_TAGS = frozenset(
    "article details dl figure main ol section table ul".split()
)
_WORD_CHARACTER = re.compile(r"\w")


class TextBlock(NamedTuple):
    """The text between two block boundaries, with the strongest content role among its enclosing elements.

    ``is_loose`` means nothing marks it as content: no role, and no paragraph, heading, list, table or section.
    """

    text: str
    role: int
    is_loose: bool
    is_link: bool
    is_heading: bool


class Subtree(NamedTuple):
    """A block-level element, with the hash of its tags and text and the index range of the blocks it contains."""

    hash: int
    in_article: bool
    blocks: range


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack, with the state inherited from its ancestors."""

    tag: str
    at: int
    end: int
    first_block: int = 0
    role: int = PLAIN
    in_chrome: bool = False
    in_doubt: bool = False
    in_header: bool = False
    in_heading: bool = False
    in_link: bool = False
    in_code: bool = False
    in_prose: bool = False
    in_structure: bool = False
    continues_body: bool = False
    content: list[str] = field(default_factory=list)


def text_hash(text: str) -> int:
    """Return a hash of the text that fits in Spark's signed 64-bit long."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


class ParsedPage:
    """A page's text ``blocks``, excluding marked boilerplate, and all block-level ``subtrees`` that contain text.

    After the page's primary ``article`` element, only further articles and sections of the main content are
    kept. Those that start with a link are treated as teasers and excluded.
    """

    def __init__(
        self, tokens: list[Token], signals: list[ElementSignals], texts: list[str]
    ):
        self.blocks: list[TextBlock] = []
        self.subtrees: list[Subtree] = []
        self._teasers: list[range] = []
        self._open = [_OpenElement("body", 0, len(tokens) + 1)]
        self._run: list[str] = []
        self._unlinked: list[str] = []
        self._links = 0
        self._first_title: int | None = None
        self._is_past_body = False

        end_indices, _ = resolve_nesting(tokens)
        self._article = find_article(tokens, signals, end_indices)
        for index, (token, token_signals, text) in enumerate(
            zip(tokens, signals, texts[1:], strict=True)
        ):
            self._close(index)
            if token.tag in BLOCK_TAGS:
                self._end_block()
            if token.action == OPEN and (end := end_indices.get(index)):
                self._enter(token, token_signals, index, end)
            if text:
                self._read(decode_entities(text) if "&" in text else text)
        self._close(len(tokens))
        self._end_block()

    def _enter(
        self, token: Token, signals: ElementSignals, start: int, end: int
    ) -> None:
        parent, tag = self._open[-1], token.tag
        role = min(signals.role, parent.role)
        in_content = parent.role <= MAIN
        is_boilerplate = (
            signals.inside > DOUBTFUL if in_content else signals.outside >= DOUBTFUL
        )
        is_header = (
            signals.is_header_inside if in_content else signals.is_header_outside
        )
        if (is_boilerplate or is_header) and signals.outside < CHROME:
            if parent.in_code or any(
                start <= anchor < end for anchor in self._article.anchors
            ):
                is_boilerplate = is_header = False
            elif self._article.title and start <= self._article.title < end:
                is_boilerplate = False
        is_content_heading = tag in HEADINGS and role <= MAIN
        is_continuation = self._is_past_body and (
            signals.role == ARTICLE or tag == "section" and in_content
        )
        self._links += token.href is not None
        self._open.append(
            _OpenElement(
                tag,
                start,
                end,
                len(self.blocks),
                role,
                in_chrome=parent.in_chrome or is_boilerplate,
                in_doubt=(parent.in_doubt or in_content and signals.inside == DOUBTFUL)
                and start != self._article.body,
                in_header=(parent.in_header or is_header) and not is_content_heading,
                in_heading=parent.in_heading or tag in HEADINGS,
                in_link=parent.in_link or token.href is not None,
                in_code=parent.in_code or tag in _CODE_TAGS,
                in_prose=parent.in_prose
                or tag in _PROSE_TAGS
                or role == ARTICLE
                and tag in _CELL_TAGS,
                in_structure=parent.in_structure or tag in _STRUCTURE_TAGS,
                continues_body=parent.continues_body or is_continuation,
                content=[] if tag in BLOCK_TAGS else parent.content,
            )
        )

    def _read(self, text: str) -> None:
        element = self._open[-1]
        element.content.append(text)
        if (
            not element.in_chrome
            and not element.in_header
            and (element.continues_body or not self._is_past_body)
        ):
            self._run.append(text)
            if not element.in_link:
                self._unlinked.append(text)

    def _is_menu(self, text: str, is_link: bool) -> bool:
        """Return whether the current block is a navigation menu.

        In prose, a menu must be a paragraph with several links and no other words. Elsewhere, any link-only
        block qualifies, and outside an article so does a block that is mostly link text.
        """
        element = self._open[-1]
        if element.in_prose:
            return is_link and self._links > 1 and element.tag == "p"
        return (
            is_link
            or element.role != ARTICLE
            and 2 * len(" ".join("".join(self._unlinked).split())) < len(text)
        )

    def _end_block(self) -> None:
        """Flush the buffered text as a block, unless it is empty or a menu."""
        if self._run and (text := " ".join("".join(self._run).split())):
            element = self._open[-1]
            has_links = len(self._unlinked) < len(self._run)
            is_link = has_links and not any(map(_WORD_CHARACTER.search, self._unlinked))
            if not (has_links and self._is_menu(text, is_link)):
                if element.tag == "h1" and self._first_title is None:
                    self._first_title = len(self.blocks)
                is_loose = (
                    element.role > MAIN
                    and not element.in_prose
                    and not element.in_structure
                )
                self.blocks.append(
                    TextBlock(text, element.role, is_loose, is_link, element.in_heading)
                )
        self._run, self._unlinked, self._links = [], [], 0

    def _close(self, index: int) -> None:
        """Close the elements that end at token ``index``. Each block element's hash feeds into its parent's hash."""
        while (element := self._open[-1]).end <= index:
            if element.tag in BLOCK_TAGS:
                self._end_block()
                block_range = range(element.first_block, len(self.blocks))
                if content := " ".join("".join(element.content).split()):
                    in_article = element.role == ARTICLE and not element.in_doubt
                    digest = text_hash(f"<{element.tag} {in_article}>{content}")
                    self.subtrees.append(Subtree(digest, in_article, block_range))
                    self._open[-2].content.append(f"<{digest}>")
                if element.at == self._article.body:
                    self._is_past_body = not all(
                        block.is_heading for block in self.blocks[block_range.start :]
                    )
                elif (
                    element.continues_body
                    and element.tag in ("article", "section")
                    and block_range
                ):
                    self._teasers += (
                        [block_range] if self.blocks[block_range.start].is_link else []
                    )
            self._open.pop()

    def main_text(self, template_hashes: Container[int] = ()) -> str:
        """Return the page text after removing teasers and the subtrees in ``template_hashes``.

        Loose text before the first title is dropped as the site header. If the page has a primary ``article``
        element, so is all text there without a content role. If nothing remains, fall back to the article's
        blocks, since an article that repeats across a site is a duplicate rather than a template.
        """
        coverage_deltas = [0] * (len(self.blocks) + 1)
        for block_range in (
            *self._teasers,
            *(
                subtree.blocks
                for subtree in self.subtrees
                if subtree.hash in template_hashes
            ),
        ):
            coverage_deltas[block_range.start] += 1
            coverage_deltas[block_range.stop] -= 1
        title_index = self._first_title or 0
        has_body = self._is_past_body
        texts = [
            block.text
            for index, (block, removal_count) in enumerate(
                zip(self.blocks, accumulate(coverage_deltas))
            )
            if not removal_count
            and not (
                index < title_index
                and (block.is_loose or has_body and block.role == PLAIN)
            )
        ]
        return " ".join(
            texts or (block.text for block in self.blocks if block.role == ARTICLE)
        )


class PageParser:
    """HTML page parser that caches parsed tags, since the same tags occur frequently."""

    def __init__(self) -> None:
        self._read = lru_cache(maxsize=4096)(
            lambda raw_tag: (token := read_token(raw_tag), extract_signals(token))
        )

    def parse(self, html: str) -> ParsedPage:
        """Parse a full page, tolerating malformed markup."""
        parts = tokenize_html(html.removeprefix("\N{BYTE ORDER MARK}"))
        tokens, signals = map(list, zip(*map(self._read, parts[1::2]), strict=True))
        return ParsedPage(tokens, signals, parts[::2])
