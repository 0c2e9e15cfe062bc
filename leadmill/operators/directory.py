"""Build the raw agency directory from listing cards, enrich it and sample it by quota."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_pushdown_barrier,
    add_columns,
    first_per_key,
    conform_to_schema,
    lookup,
    add_row_number,
    project,
    sort,
    top_n_per_key,
)
from leadmill.functions.geo import country_to_market
from leadmill.functions.sql import map_lookup
from leadmill.functions.text import blank_to_null, clean, is_not_blank, trim
from leadmill.operators.cards import (
    PROFILE_FIELDS,
    get_latest_profiles,
    resolve_websites,
)
from leadmill.operators.pages import tag_listing_pages
from leadmill.runtime import materialize
from leadmill.schemas import SCHEMAS
from leadmill.settings import Category


def build_directory_records(
    cards: DataFrame, profiles: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Return each agency's first card from a categorized page, conformed to the raw directory schema."""
    categorized = tag_listing_pages(cards, categories).filter("category IS NOT NULL")
    first_cards = resolve_websites(
        first_per_key(categorized, ["source_url"], ["ord"]), profiles
    )
    records = add_columns(
        first_cards,
        hq_country="coalesce(page_country, country)",
        scraped_at="fetched_at",
    )
    return conform_to_schema(records, SCHEMAS["directory_raw"], "card_no")


def is_pending(force: bool = False) -> str:
    """Build a predicate for directory rows with a profile URL and, unless ``force`` is set, only blank profile fields."""
    blank_checks = (
        [] if force else [f"NOT {is_not_blank(name)}" for name in PROFILE_FIELDS]
    )
    return " AND ".join([is_not_blank("source_url"), *blank_checks])


def enrich_directory(
    directory: DataFrame, profiles: DataFrame, force: bool = False
) -> DataFrame:
    """Set all ``PROFILE_FIELDS`` of pending rows from their latest profile page, and add an ``outcome`` column."""
    latest_profiles = project(
        get_latest_profiles(profiles),
        _wanted="source_url",
        _page=f"struct({', '.join(PROFILE_FIELDS)})",
    )
    with_join_key = add_columns(
        directory, _wanted=f"if({is_pending(force)}, source_url, NULL)"
    )
    return add_or_replace_columns(
        lookup(with_join_key, latest_profiles, ["_wanted"]),
        **{
            name: f"if(_page IS NULL, {blank_to_null(name)}, _page.{name})"
            for name in PROFILE_FIELDS
        },
        outcome="if(_wanted IS NULL, 'skipped', if(_page IS NULL, 'no_page', 'enriched'))",
    ).drop("_wanted", "_page")


def filter_target_markets(directory: DataFrame) -> DataFrame:
    """Return the agencies in a target market, with the market as ``country`` and a trimmed ``category``."""
    agencies = project(
        directory,
        "ord",
        "source_url",
        category=clean("category"),
        _text=trim("hq_country"),
        country=country_to_market("_text"),
    )
    return add_pushdown_barrier(agencies.drop("_text"), "country").filter(
        "country IS NOT NULL"
    )


def sample_by_quota(directory: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Select the first agencies in each category, splitting its target evenly across its countries.

    Any remainder goes to the countries seen first. A category with no configured target defaults to
    the total target divided by the number of categories in the data.
    """
    eligible = filter_target_markets(
        directory.filter(is_not_blank("source_url"))
    ).filter("category IS NOT NULL")
    candidates = materialize(first_per_key(eligible, ["source_url"], ["ord"]))
    first_ords = aggregate(candidates, ["category", "country"], first_ord="min(ord)")

    # There is one row per category and market, so each window partition has at most four rows.
    segments = project(
        first_ords,
        "category",
        "country",
        _countries="count(*) OVER (PARTITION BY category)",
        _turn="row_number() OVER (PARTITION BY category ORDER BY first_ord)",
    ).withColumn(
        "_categories",
        aggregate(first_ords, categories="count(DISTINCT category)").scalar(),
    )
    targets = {category.name: category.target for category in categories}
    quotas = project(
        segments,
        "category",
        "country",
        _target=f"coalesce({map_lookup('category', targets)}, {sum(targets.values())} div _categories)",
        quota="int(_target div _countries + if(_turn <= _target % _countries, 1, 0))",
    ).drop("_target")

    # Limit by the largest quota so that each task emits at most that many rows per segment.
    (max_quota,) = aggregate(quotas, largest="coalesce(max(quota), 0)").first()
    ranked = top_n_per_key(
        candidates, ["category", "country"], ["ord"], max_quota, "pick_no"
    )
    return ranked.join(quotas, ["category", "country"]).filter("pick_no <= quota")


def plan_top_up(
    directory: DataFrame, scraped_agencies: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Return the scraped agencies missing from the directory, flagging as ``taken`` those within the category limits."""
    existing_urls = directory.select("source_url").distinct()
    new_agencies = scraped_agencies.filter("hq_country IS NOT NULL").join(
        existing_urls, "source_url", "left_anti"
    )
    ranked = add_row_number(
        new_agencies, ["ord", "card_no"], "pick_no", within=["category", "hq_country"]
    )
    target = map_lookup(
        "category", {category.name: category.target for category in categories}
    )
    country_limit = map_lookup(
        "category", {category.name: category.country_limit for category in categories}
    )
    return add_columns(
        lookup(
            ranked, aggregate(directory, ["category"], _held="count(*)"), ["category"]
        ),
        held="coalesce(_held, 0)",
        cap=f"int(greatest(0, least({country_limit}, {target} - held)))",
        taken="pick_no <= cap",
    ).drop("_held")


def append_agencies(directory: DataFrame, agencies: DataFrame) -> DataFrame:
    """Append agencies to the directory. Their ``ord`` continues from the current maximum and may have gaps."""
    max_ord = aggregate(directory, last="coalesce(max(ord), 0)").scalar()
    ordered = sort(agencies, ["ord", "card_no"]).withColumn("_last", max_ord)
    numbered = add_or_replace_columns(
        ordered, ord="_last + 1 + monotonically_increasing_id()"
    )
    return directory.union(project(numbered, *directory.columns))
