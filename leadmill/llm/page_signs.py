"""Classify HTML elements by tag, class, id and role, and locate a page's article.

Boilerplate (page chrome) is everything around the article: navigation, ads, forms, comments. Tags are trusted,
but attribute names are only hints. A name never marks the article or its ancestors as boilerplate. Inside the
article, it applies only if all its words are boilerplate or layout terms: ``share-buttons``, not ``related-work``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from leadmill.functions.markup import OPEN, Token

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# From the HTML standard: elements that start a new block of text.
BLOCK_TAGS = HEADINGS | frozenset("""
    address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav noscript object select svg video".split()
)

# Keywords commonly used in class names, ids and roles to label the parts of a page.
_COMMENT_WORDS = frozenset("comment comments".split())
_STRONG_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset("""
    ad ads advert adverts advertisement sponsored promo nav navbar breadcrumb breadcrumbs pagination footer
    contentinfo sidebar complementary newsletter signup popup teaser teasers""".split())
# These can also be a section's topic, and ids are often generated from headings.
_AMBIGUOUS_BOILERPLATE_WORDS = frozenset("""
    reply replies sponsor banner navigation menu widget related recommended share sharing social subscribe login
    search cookie cookies consent notice alert modal dialog""".split())
_BOILERPLATE_WORDS = (
    _STRONG_BOILERPLATE_WORDS | _AMBIGUOUS_BOILERPLATE_WORDS | {"discussion"}
)
_HEADER_WORDS = frozenset("header masthead".split())
_ARTICLE_WORDS = frozenset("article articlebody post entry story".split())
_MAIN_WORDS = frozenset("main content".split())
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    """
    site page main top bottom left right side inner inline area bar block box container list section slot unit wrap
    wrapper form button buttons icons link links articles posts stories user reader""".split()
)
# Names such as has-sidebar, tag-social or comments-open describe a state or topic, not the element's purpose.
_STATE_PREFIXES = frozenset("has is no with without tag category".split())
_STATE_SUFFIXES = frozenset("open closed enabled disabled".split())
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Content roles, from the strongest article signal to none.
ARTICLE, MAIN, PLAIN = range(3)
# Boilerplate levels, from no signal to the strongest.
CLEAN, DOUBTFUL, NAMED, COMMENTS, CHROME = range(5)


class ElementSignals(NamedTuple):
    """An element's content role, plus its boilerplate level and header flag when outside or inside the content."""

    role: int = PLAIN
    outside: int = CLEAN
    inside: int = CLEAN
    is_header_outside: bool = False
    is_header_inside: bool = False


def _names(token: Token) -> list[tuple[str, set[str]]]:
    """Return an (attribute, words) pair for each name that describes the element's purpose."""
    return [
        (attribute, set(words))
        for attribute in _NAMING_ATTRIBUTES
        for name in token.attributes.get(attribute, "").split()
        if (words := [word.lower() for word in _NAME_WORD.findall(name)])
        and words[0] not in _STATE_PREFIXES
        and words[-1] not in _STATE_SUFFIXES
    ]


def extract_signals(token: Token) -> ElementSignals:
    """Extract the content and boilerplate signals from a start tag."""
    if token.action != OPEN:
        return ElementSignals()
    is_hidden = "hidden" in token.attributes or _HIDDEN_STYLE.search(
        token.attributes.get("style", "")
    )
    if is_hidden or token.tag in _BOILERPLATE_TAGS:
        return ElementSignals(PLAIN, CHROME, CHROME)
    outside_level, inside_level = (
        (DOUBTFUL, NAMED) if token.tag == "form" else (CLEAN, CLEAN)
    )
    all_words = {token.tag}
    is_header = token.tag == "header"
    for attribute, words in _names(token):
        all_words |= words
        is_header |= (
            bool(words & _HEADER_WORDS) and words <= _HEADER_WORDS | _LAYOUT_WORDS
        )
        if words & _BOILERPLATE_WORDS:
            level = (
                DOUBTFUL
                if words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
                else COMMENTS if words & _COMMENT_WORDS else NAMED
            )
            is_anchor = attribute == "id" and (
                token.tag in HEADINGS or not words & _STRONG_BOILERPLATE_WORDS
            )
            outside_level = max(outside_level, level)
            inside_level = max(
                inside_level, DOUBTFUL if is_anchor or "discussion" in words else level
            )
    role_words = all_words if token.tag in BLOCK_TAGS else set()
    role = (
        ARTICLE
        if role_words & _ARTICLE_WORDS
        else MAIN if role_words & _MAIN_WORDS else PLAIN
    )
    return ElementSignals(
        role, outside_level, inside_level, bool(all_words & _HEADER_WORDS), is_header
    )


class Landmark(NamedTuple):
    """An element spanning tokens ``at`` to ``end``, with its own signals merged with those of its ancestors."""

    tag: str
    at: int
    end: int
    suspicion: int = CLEAN
    role: int = PLAIN
    in_header: bool = False


class Article(NamedTuple):
    """Token indices of a page's ``title`` and content ``anchors``, whose ancestors are never boilerplate by name.

    ``body`` is the index of the page's primary ``article`` element, if one is identified with confidence.
    """

    title: int | None
    anchors: list[int]
    body: int | None


def _find_landmarks(
    tokens: list[Token], signals: list[ElementSignals], end_indices: dict[int, int]
) -> dict[str, list[Landmark]]:
    """Collect ``h1``, ``p``, ``article`` and ``main`` elements outside comment sections and definite boilerplate."""
    landmarks: dict[str, list[Landmark]] = {
        "h1": [],
        "p": [],
        "article": [],
        "main": [],
    }
    stack = [Landmark("html", 0, len(tokens))]
    default_signals = ElementSignals()
    for index, (token, token_signals) in enumerate(zip(tokens, signals, strict=True)):
        if index in end_indices and (
            token.tag in landmarks or token_signals != default_signals
        ):
            while stack[-1].end <= index:
                stack.pop()
            parent = stack[-1]
            level = max(parent.suspicion, token_signals.outside)
            role = min(parent.role, token_signals.role)
            stack.append(
                Landmark(
                    token.tag,
                    index,
                    end_indices[index],
                    level,
                    role,
                    parent.in_header or token_signals.is_header_outside,
                )
            )
            if token.tag in landmarks and level <= NAMED:
                landmarks[token.tag].append(stack[-1])
    return landmarks


def find_article(
    tokens: list[Token], signals: list[ElementSignals], end_indices: dict[int, int]
) -> Article:
    """Locate the article from the page structure alone, without using text length.

    The title is the ``h1`` with the lowest boilerplate level, preferring one inside the content. The body is the
    ``article`` element that encloses the title, or else one that follows it with no paragraph in between.
    """
    landmarks = _find_landmarks(tokens, signals, end_indices)
    titles = (
        element
        for element in landmarks["h1"]
        if element.role <= MAIN or not element.in_header
    )
    title = min(
        titles,
        key=lambda element: (element.role == PLAIN, element.suspicion, element.role),
        default=None,
    )
    start = title.at if title else 0
    paragraphs = [
        element
        for element in landmarks["p"]
        if element.at > start and element.suspicion <= DOUBTFUL
    ]
    text_start = next(
        (
            element.at
            for element in paragraphs
            if element.suspicion == CLEAN and not element.in_header
        ),
        len(tokens),
    )
    enclosing_articles = [
        element
        for element in reversed(landmarks["article"])
        if element.at < start < element.end
    ]
    following_articles = [
        element for element in landmarks["article"] if start < element.at < text_start
    ]
    body = min(
        enclosing_articles[:1] or following_articles,
        key=lambda element: element.suspicion,
        default=None,
    )

    candidate_articles = [
        element for element in landmarks["article"] if element.suspicion <= DOUBTFUL
    ]
    anchors = [*([body] if body else candidate_articles[:1]), *landmarks["main"][:1]]
    if not anchors and not title and all(element.suspicion for element in paragraphs):
        anchors = paragraphs[:1]
    is_confident = body and body.suspicion <= DOUBTFUL
    return Article(
        title and title.at,
        [element.at for element in anchors],
        body.at if is_confident else None,
    )
