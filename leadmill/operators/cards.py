"""Extract agency data from the directory's listing cards and profile pages.

Each page is parsed within a single row, so extraction needs no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from leadmill.frames import (
    add_pushdown_barrier,
    add_columns,
    first_per_key,
    lookup,
    project,
)
from leadmill.functions import urls
from leadmill.functions.geo import parse_card_location
from leadmill.functions.numbers import YEAR_PATTERN
from leadmill.functions.sql import (
    case_when,
    first_non_null,
    find_first,
    literal,
    struct,
)
from leadmill.functions.text import WORD_END, extract, matches, pieces
from leadmill.operators.pages import (
    CARD_CLASS,
    CARD_HIGHLIGHT_CLASS,
    CARD_TAGLINE_CLASSES,
    CARD_TITLE_CLASS,
    IS_PROFILE_PAGE,
    PROFILE_PATH,
    has_class,
    inside,
    is_link,
    is_profile_link,
    text_of,
)
from leadmill.settings import Sites

PROFILE_FIELDS = (
    "linkedin_url",
    "facebook_url",
    "twitter_url",
    "instagram_url",
    "founded_year",
    "hq_full_address",
)

# Fallback for pages without card elements: a card exceeds CARD_MIN_LENGTH and contains one of these phrases.
CARD_PHRASES = ("Visit Website", "reviews", "/ hr", "Min. project", "Min project")
CARD_MIN_LENGTH = 60
TAGLINE_LENGTH = 300

# The address on a profile page is terminated by a team size or one of these headings.
ADDRESS_ENDINGS = ("Year founded", "Founded", "Languages", "Locations", "Timezones")
ADDRESS_LENGTH_RANGE = (8, 120)

_REVIEW_COUNT_PATTERN = f"(?<![0-9])([0-9]++) (?i:reviews?){WORD_END}"
_RATING_AND_REVIEWS_PATTERN = rf"([0-5](?:\.[0-9])?) {_REVIEW_COUNT_PATTERN}"


def _is_visit_link(element: str) -> str:
    return (
        f"({is_link(element)} AND contains(lower({text_of(element)}), 'visit website'))"
    )


def _company_struct(block: str, link: str, name: str) -> str:
    slug = f"regexp_extract({link}.href, '{PROFILE_PATH}([^/?#]*)', 1)"
    return struct(block=block, slug=slug, name=name)


def _companies_in_card_elements(card_elements: str) -> str:
    link = find_first(inside("r"), f"e -> {is_profile_link('e')}")
    heading = find_first(inside("r"), f"e -> {has_class('e', CARD_TITLE_CLASS)}")
    card_parts = f"transform({card_elements}, r -> {struct(block='r.pos', link=link, heading=heading)})"
    company = _company_struct(
        "p.block", "p.link", text_of("coalesce(p.heading, p.link)")
    )
    return f"transform({card_parts}, p -> {company})"


def _companies_around_links() -> str:
    text = text_of("elements[up]")
    has_phrase = " OR ".join(
        f"contains({text}, {literal(phrase)})" for phrase in CARD_PHRASES
    )
    exceeds_min_length = f"substr({text}, {CARD_MIN_LENGTH + 1}, 1) <> ''"
    card_ancestor = find_first(
        "link.ancestors", f"up -> {exceeds_min_length} AND ({has_phrase})"
    )
    company = _company_struct(
        f"coalesce({card_ancestor}, link.ancestors[0])", "link", text_of("link")
    )
    return (
        f"transform(filter(elements, e -> {is_profile_link('e')}), link -> {company})"
    )


def _parse_block(block: str, sites: Sites) -> str:
    """Build a struct expression of a block element's parsed fields and its entries in ``_cards``."""
    descendants, text = inside(block), text_of(block)
    tagline = find_first(descendants, f"e -> {has_class('e', *CARD_TAGLINE_CLASSES)}")
    highlights = f"filter({descendants}, e -> {has_class('e', CARD_HIGHLIGHT_CLASS)})"
    visit_link = find_first(descendants, f"e -> {_is_visit_link('e')}")
    redirect_url = literal(f"r.{sites.directory}/redirect")
    redirect_link = find_first(
        descendants,
        f"e -> contains(e.href, {redirect_url}) OR contains(e.href, 'provider_website=')",
    )
    return struct(
        cards=f"filter(_cards, card -> card.company.block = {block}.pos)",
        rating=extract(text, _RATING_AND_REVIEWS_PATTERN),
        review_count=f"coalesce({extract(text, _RATING_AND_REVIEWS_PATTERN, 2)}, {extract(text, _REVIEW_COUNT_PATTERN)})",
        tagline=f"nullif(left({text_of(tagline)}, {TAGLINE_LENGTH}), '')",
        highlights=f"transform({highlights}, e -> {text_of('e')})",
        visit_href=f"coalesce({visit_link}.href, {redirect_link}.href)",
    )


def find_cards(pages: DataFrame, sites: Sites) -> DataFrame:
    """Add ``has_card_elements`` and ``blocks`` to parsed pages.

    A block is the part of a listing that describes an agency: a card element or, on pages without
    any, the nearest card-like ancestor of a profile link. Each block lists its companies, so a
    block shared by many links is parsed and stored only once.
    """
    card_elements = (
        f"filter(elements, e -> e.tag = 'li' AND {has_class('e', CARD_CLASS)})"
    )
    companies = case_when(
        [
            (f"status <> 'ok' OR {IS_PROFILE_PAGE}", "NULL"),
            ("has_card_elements", _companies_in_card_elements("_roots")),
        ],
        otherwise=_companies_around_links(),
    )
    first_with_slug = struct(
        card_no="at + 1", company="_named[int(array_position(_slugs, slug)) - 1]"
    )
    pages = add_columns(
        pages,
        _roots=card_elements,
        has_card_elements="size(_roots) > 0",
        _named=f"filter({companies}, c -> c.slug <> '' AND c.name <> '')",
        _slugs="_named.slug",
        _cards=f"transform(array_distinct(_slugs), (slug, at) -> {first_with_slug})",
    )
    blocks = f"transform(array_distinct(_cards.company.block), b -> {_parse_block('elements[b]', sites)})"
    return add_columns(add_pushdown_barrier(pages, "_cards"), blocks=blocks).drop(
        "_roots", "_named", "_slugs", "_cards"
    )


def _classify_highlight(text: str) -> str:
    is_range = matches(text, r"^[0-9,]++ ?- ?[0-9,]++\z")
    return case_when(
        [
            (matches(text, f"/ ?(?i:hr){WORD_END}"), "'hourly_rate'"),
            (
                matches(f"replace({text}, ' ', '')", r"^\$[0-9,]++\+?\z"),
                "'min_project_size'",
            ),
            (
                f"{text} = '1,000+' OR lower({text}) = 'freelancer' OR {is_range}",
                "'team_size'",
            ),
            (f"contains({text}, ',')", "'location'"),
        ]
    )


def extract_listing_cards(pages: DataFrame, sites: Sites) -> DataFrame:
    """Explode ``blocks`` into one row per page and agency, with the fields parsed from the card.

    Highlights are unlabeled, so each is classified by its format and the first of each class is used.
    A card's website is either a redirect target (``redirect_site``) or a direct link (``direct_site``).
    """

    def get_highlight(highlight_class: str) -> str:
        return (
            f"get(highlights, int(array_position(_classes, '{highlight_class}')) - 1)"
        )

    page_columns = ("ord", "url", "fetched_at", "has_card_elements")
    blocks = project(
        add_pushdown_barrier(pages, "blocks"), *page_columns, "inline(blocks)"
    )
    is_direct = f"{matches('visit_href', '(?i)^https?://')} AND {urls.is_external_url('visit_href', sites.directory)}"
    blocks = add_columns(
        blocks,
        _classes=f"transform(highlights, item -> {_classify_highlight('item')})",
        hourly_rate=get_highlight("hourly_rate"),
        min_project_size=f"replace({get_highlight('min_project_size')}, ' ', '')",
        team_size=get_highlight("team_size"),
        _parts=pieces(get_highlight("location"), ","),
        **parse_card_location("_parts"),
        redirect_site=urls.extract_redirect_target("visit_href", sites.directory),
        direct_site=f"if({is_direct}, visit_href, NULL)",
    )
    cards = project(
        blocks,
        "* EXCEPT (cards, highlights, visit_href, _classes, _parts)",
        "inline(cards)",
    )
    return project(
        cards,
        "* EXCEPT (company)",
        slug="company.slug",
        company_name="company.name",
        source_url=f"concat({literal(f'https://{sites.directory}{PROFILE_PATH}')}, company.slug)",
    )


def _extract_social_link(
    prefixes: list[str], handle_chars: str, excluded_brand: str
) -> str:
    """Extract the first social URL from the raw HTML, since scripts contain it before links are rendered."""
    # Matching the literal first and its left boundary afterwards lets Java's regex engine skip ahead.
    alternatives = "|".join(
        rf"{prefix}(?<![\p{{L}}0-9-]{{1,2}}{prefix})"
        for prefix in map(re.escape, prefixes)
    )
    prefix_pattern = (
        f"(?:{alternatives})" if len(prefixes) > 1 else alternatives or "(?!)"
    )
    matched_url = extract(
        "body",
        f"{prefix_pattern}(?!{handle_chars}*?(?i:{re.escape(excluded_brand)})){handle_chars}+",
        0,
    )
    return f"concat('https://www.', {matched_url})"


def find_profiles(pages: DataFrame, sites: Sites) -> DataFrame:
    """Add a ``profile`` struct to parsed pages: the extracted fields for valid profile pages, otherwise null."""
    handle_chars = "[A-Za-z0-9_%.-]"
    twitter_handle_chars = "[A-Za-z0-9_]"
    brand = sites.directory_brand
    text = "concat_ws(' ', text_before_body, body_text)"
    address_end = f"[0-9]++ ?- ?[0-9]|(?:{'|'.join(ADDRESS_ENDINGS)}){WORD_END}"
    visit_links = f"filter(elements, e -> {_is_visit_link('e')})"
    redirect_targets = f"transform({visit_links}, link -> {urls.extract_redirect_target('link.href', sites.directory)})"
    profile = struct(
        linkedin_url=_extract_social_link(
            [f"{sites.network}/company/"], handle_chars, brand
        ),
        facebook_url=_extract_social_link(
            [f"{host}/" for host in sites.facebook], handle_chars, brand
        ),
        twitter_url=_extract_social_link(
            [f"{host}/" for host in sites.twitter], twitter_handle_chars, brand
        ),
        instagram_url=_extract_social_link(
            [f"{host}/" for host in sites.instagram], handle_chars, brand
        ),
        founded_year=extract(text, f"Founded ({YEAR_PATTERN})"),
        address=f"trim(BOTH ' ,' FROM {extract(text, f'Headquarters (.*?) (?:{address_end})')})",
        profile_site=first_non_null(redirect_targets),
    )
    return add_columns(
        pages, profile=f"if(status = 'ok' AND {IS_PROFILE_PAGE}, {profile}, NULL)"
    )


def extract_profile_fields(pages: DataFrame) -> DataFrame:
    """Return one row per valid profile page, with its ``PROFILE_FIELDS`` and linked website."""
    min_length, max_length = ADDRESS_LENGTH_RANGE
    is_valid_address = f"length(address) BETWEEN {min_length} AND {max_length} AND contains(address, ',')"
    profiles = project(
        pages.filter(f"status = 'ok' AND {IS_PROFILE_PAGE}"), "ord", "url", "profile.*"
    )
    return add_columns(
        profiles, hq_full_address=f"if({is_valid_address}, address, NULL)"
    ).drop("address")


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest capture of each profile page, keyed by ``source_url``."""
    latest = first_per_key(profiles, ["url"], ["ord DESC"])
    return project(latest, "* EXCEPT (ord, url)", source_url="url")


def resolve_websites(cards: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``website`` and its source, ``found_by``, trying the redirect link, direct link and profile page in order."""
    source_columns = {
        "redirect": "redirect_site",
        "direct": "direct_site",
        "profile": "profile_site",
    }
    profile_sites = project(get_latest_profiles(profiles), "source_url", "profile_site")
    return add_columns(
        lookup(cards, profile_sites, ["source_url"]),
        website=f"coalesce({', '.join(source_columns.values())})",
        found_by=case_when(
            (f"{column} IS NOT NULL", literal(source))
            for source, column in source_columns.items()
        ),
    ).drop(*source_columns.values())
