"""Parse the HTML of stored web pages once and classify each capture as usable or unusable."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from leadmill.frames import add_pushdown_barrier, add_columns, project
from leadmill.functions import markup, urls
from leadmill.functions.geo import URL_COUNTRY_ALIASES, lookup_market
from leadmill.functions.sql import case_when, literal
from leadmill.functions.text import KeywordSet, extract, contains_keyword
from leadmill.settings import Category

cloudpickle.register_pickle_by_value(markup)

# Phrases that identify a bot-check interstitial, in the page title or near the start of the body.
INTERSTITIAL_TITLES = KeywordSet(
    ("just a moment", "attention required", "checking your browser")
)
INTERSTITIAL_OPENINGS = KeywordSet(
    ("checking your browser", "verify you are human", "needs to review the security")
)
OPENING_LENGTH = 600

# Selectors for the registry's result grid and the directory's agency cards.
GRID_ROW, GRID_CELL = "grid-row", "grid-cell"
PROFILE_PATH = "/profile/"
CARD_CLASS = "provider-list-item"
CARD_TITLE_CLASS = "provider__title"
CARD_HIGHLIGHT_CLASS = "provider__highlights-item"
CARD_TAGLINE_CLASSES = (
    "provider__description-text",
    "provider__description",
    "provider-description",
)
CARD_SEARCH_DEPTH = 6

IS_PROFILE_PAGE = f"contains(url, '{PROFILE_PATH}')"

_SELECTION = markup.ElementSelector(
    tags=frozenset(("a", GRID_ROW, GRID_CELL)),
    classes=frozenset(
        (CARD_CLASS, CARD_TITLE_CLASS, CARD_HIGHLIGHT_CLASS, *CARD_TAGLINE_CLASSES)
    ),
    link_marker=PROFILE_PATH,
    link_ancestors=CARD_SEARCH_DEPTH,
)


def inside(element: str) -> str:
    """Return an expression for the element's descendants in the ``elements`` column, in document order."""
    return f"slice(elements, {element}.pos + 2, {element}.span)"


def text_of(element: str) -> str:
    """Return an expression for the text of an element in the ``elements`` column."""
    return f"substr(body_text, {element}.text_start + 1, {element}.text_length)"


def is_link(element: str) -> str:
    """Return a predicate that checks whether the element is an ``a`` tag with an href."""
    return f"{element}.href IS NOT NULL"


def is_profile_link(element: str) -> str:
    """Return a predicate that checks whether the element links to an agency profile."""
    return f"contains({element}.href, '{PROFILE_PATH}')"


def has_class(element: str, *class_names: str) -> str:
    """Return a predicate that checks whether the element has any of the given CSS classes."""
    return (
        "("
        + " OR ".join(
            f"contains({element}.classes, ' {name} ')" for name in class_names
        )
        + ")"
    )


def filter_html_captures(captures: DataFrame) -> DataFrame:
    """Return the HTML captures, excluding file downloads."""
    return captures.filter("content_type = 'text/html'")


def parse_pages(captures: DataFrame) -> DataFrame:
    """Parse each HTML capture and set its ``status`` to ``ok``, ``interstitial`` (a bot check) or ``empty``.

    Filter the captures first, because predicates are not pushed down through ``mapInArrow``.
    """
    pages = project(
        filter_html_captures(captures),
        "ord",
        "url",
        "fetched_at",
        body="make_valid_utf8(body)",
    )
    pages = pages.mapInArrow(
        partial(markup.outline_batches, column="body", selection=_SELECTION),
        f"ord bigint, url string, fetched_at timestamp_ntz, body string, {markup.OUTLINE_SCHEMA}",
    )
    body_prefix = f"left(body_text, {OPENING_LENGTH})"
    status = case_when(
        [
            (contains_keyword("title", INTERSTITIAL_TITLES), "'interstitial'"),
            (contains_keyword(body_prefix, INTERSTITIAL_OPENINGS), "'interstitial'"),
            (f"{IS_PROFILE_PAGE} AND body_text <> ''", "'ok'"),
            (
                f"exists(elements, e -> e.tag = '{GRID_ROW}' OR {is_profile_link('e')})",
                "'ok'",
            ),
        ],
        otherwise="'empty'",
    )
    return add_pushdown_barrier(add_columns(pages, status=status), "status")


def filter_unusable_captures(pages: DataFrame) -> DataFrame:
    """Return interstitial and empty pages with their full body, so they can be inspected and refetched."""
    return project(
        pages.filter("status <> 'ok'"), "ord", "url", "status", "fetched_at", "body"
    )


def tag_listing_pages(pages: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Add the agency ``category`` and ``page_country`` derived from each row's ``url``."""
    category = case_when(
        [
            (IS_PROFILE_PAGE, "string(NULL)"),
            *(
                (f"contains(url, {literal(c.url_marker)})", literal(c.name))
                for c in categories
            ),
        ]
    )
    country_pattern = "|".join(
        re.escape(alias)
        for aliases in URL_COUNTRY_ALIASES.values()
        for alias in aliases
    )
    country_segment = extract(
        f"lower({urls.path('url')})", rf"/({country_pattern})(?:/|\z)"
    )
    return add_columns(
        pages,
        category=category,
        page_country=lookup_market(country_segment, URL_COUNTRY_ALIASES),
    )
