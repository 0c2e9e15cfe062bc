"""Build the ranked company master from raw registry and directory rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadmill.frames import (
    add_or_replace_columns,
    add_pushdown_barrier,
    add_columns,
    first_per_key,
    concat_in_blocks,
    concat_ordered,
    add_row_number,
    project,
    top_n_rows,
    union,
)
from leadmill.functions import numbers
from leadmill.functions.geo import country_to_market
from leadmill.functions.sql import case_when, is_in, literal, map_lookup
from leadmill.functions.text import clean
from leadmill.operators.domains import SuffixList
from leadmill.settings import Category, IdealCustomer, Sites

DETAIL_COLUMNS = (
    "company_name",
    "website",
    "company_type",
    "source_url",
    "hq_country",
    "hq_city",
    "hq_region",
    "hq_regions",
    "hq_full_address",
    "headcount_bucket",
    "revenue_bucket",
    "industries_or_category",
    "primary_industry",
    "description",
    "founded_year",
    "linkedin_url",
    "facebook_url",
    "twitter_url",
    "instagram_url",
    "last_funding_type",
    "last_funding_amount",
    "last_funding_date",
    "founders",
    "num_founders",
    "cb_rank",
    "growth_score_tier",
    "operating_status",
    "min_project_size",
    "hourly_rate",
    "rating",
    "review_count",
)
MASTER_COLUMNS = (
    "company_no",
    "company_id",
    "company_name",
    "domain",
    "website",
    "company_type",
    "source",
    "ord",
    "source_url",
    "country",
    "hq_city",
    "hq_region",
    "hq_regions",
    "hq_full_address",
    "headcount_bucket",
    "headcount_min",
    "headcount_max",
    "revenue_bucket",
    "revenue_min",
    "revenue_max",
    "industries_or_category",
    "primary_industry",
    "description",
    "founded_year",
    "linkedin_url",
    "facebook_url",
    "twitter_url",
    "instagram_url",
    "last_funding_type",
    "last_funding_amount",
    "last_funding_date",
    "founders",
    "num_founders",
    "cb_rank",
    "growth_score_tier",
    "operating_status",
    "min_project_size",
    "hourly_rate",
    "rating",
    "review_count",
    "priority_score",
    "notes",
)
COMPLETE_PROFILE_COLUMNS = (
    "linkedin_url",
    "website",
    "headcount_bucket",
    "founded_year",
    "company_type",
    "country",
)
HAS_COMPLETE_PROFILE = " AND ".join(
    f"{name} IS NOT NULL" for name in COMPLETE_PROFILE_COLUMNS
)

# Maps each company-fit column on a lead to its source column in the master.
FIT_COLUMNS = {
    "headcount_min": "headcount_min",
    "headcount_max": "headcount_max",
    "revenue_estimate": "revenue_bucket",
    "cb_rank": "cb_rank",
    "company_priority": "priority_score",
}

# The registry has the lower source_rank and wins ties. item_no orders rows from the same page.
FIRST_SEEN_ORDER = ("source_rank", "ord", "item_no")
PRIORITY_ORDER = (
    "priority_score DESC",
    "coalesce(review_count, 0) DESC",
    *FIRST_SEEN_ORDER,
)

_COMPANY_ID = "format_string('c%04d', company_no)"
_DUPLICATE_NOTE = (
    "concat('dup:', source, if(source = 'directory' AND industries_or_category IS NOT NULL, "
    "concat('(', industries_or_category, ')'), ''))"
)
_NOTE_SEPARATOR = "; "
_NUMBER_PARSERS = {
    "founded_year": lambda text: f"int({numbers.extract_year(text)})",
    "num_founders": numbers.to_int,
    "review_count": numbers.to_int,
    "rating": numbers.to_double,
}


def _conform(
    raw: DataFrame,
    source: str,
    source_rank: int,
    /,
    *passthrough_columns: str,
    **overrides: str,
) -> DataFrame:
    input_columns = set(raw.columns)
    detail_exprs = {
        name: _NUMBER_PARSERS.get(name, clean)(
            name if name in input_columns else "string(NULL)"
        )
        for name in DETAIL_COLUMNS
    }
    return project(
        raw,
        "ord",
        "scraped_at",
        *passthrough_columns,
        source=literal(source),
        source_rank=(
            "source_rank" if "source_rank" in input_columns else str(source_rank)
        ),
        item_no="item_no" if "item_no" in input_columns else "0",
        **(detail_exprs | overrides),
    )


def conform_companies(
    registry: DataFrame,
    directory: DataFrame,
    categories: Sequence[Category],
    *passthrough_columns: str,
) -> DataFrame:
    """Union both sources into one typed schema, trimming text, nulling blanks and keeping ``passthrough_columns``."""
    agency_types = {category.name: category.company_type for category in categories}
    registry = _conform(
        registry,
        "registry",
        0,
        *passthrough_columns,
        company_type="'B2B SaaS'",
        headcount_bucket=clean("employee_range"),
        revenue_bucket=clean("revenue_range"),
        industries_or_category=clean("industries"),
    )
    directory = _conform(
        directory,
        "directory",
        1,
        *passthrough_columns,
        company_type=map_lookup(clean("category"), agency_types),
        headcount_bucket=clean("team_size"),
        industries_or_category=clean("category"),
        description=clean("tagline"),
    )
    return registry.union(directory)


def add_country(companies: DataFrame) -> DataFrame:
    """Add ``country``: the target market of the headquarters, or null."""
    return add_columns(companies, country=country_to_market("hq_country"))


def add_size_ranges(companies: DataFrame) -> DataFrame:
    """Add numeric bounds for the headcount and revenue labels."""
    headcount_min, headcount_max = numbers.parse_headcount_bounds(
        "headcount_bucket", "_numbers"
    )
    revenue_min, revenue_max = numbers.parse_revenue_bounds("revenue_bucket")
    return add_columns(
        companies,
        _numbers=numbers.extract_numbers("headcount_bucket"),
        headcount_min=headcount_min,
        headcount_max=headcount_max,
        revenue_min=revenue_min,
        revenue_max=revenue_max,
    ).drop("_numbers")


def screen_companies(
    conformed: DataFrame, suffixes: SuffixList, ideal_customer: IdealCustomer
) -> DataFrame:
    """Add domain, country, size ranges and ``reject_reason`` (the first failed check, or null)."""
    companies = add_size_ranges(
        add_country(suffixes.add_root_domains(conformed, domain="website"))
    )
    headcount_overlaps = f"headcount_max >= {ideal_customer.min_headcount} AND headcount_min <= {ideal_customer.max_headcount}"
    reject_reason = case_when(
        [
            ("domain IS NULL", "'no_domain'"),
            (f"{is_in('country', ideal_customer.countries)} IS NOT TRUE", "'country'"),
            (f"({headcount_overlaps}) IS NOT TRUE", "'headcount'"),
        ]
    )
    return add_pushdown_barrier(
        add_columns(companies, reject_reason=reject_reason), "reject_reason"
    )


def filter_valid_companies(screened: DataFrame) -> DataFrame:
    """Return the rows that passed screening."""
    return screened.filter("reject_reason IS NULL").drop("reject_reason")


def get_first_per_domain(kept: DataFrame) -> DataFrame:
    """Return one row per domain, preferring registry rows and then the first seen."""
    return first_per_key(kept, ["domain"], FIRST_SEEN_ORDER)


def select_duplicate_note_inputs(kept: DataFrame) -> DataFrame:
    """Select only the columns needed to build duplicate notes."""
    return project(kept, "domain", *FIRST_SEEN_ORDER, note=_DUPLICATE_NOTE)


def duplicate_notes(note_inputs: DataFrame) -> DataFrame:
    """Return ``duplicate_count`` and the ordered ``notes`` for each domain that has duplicates."""
    concatenated = concat_ordered(
        note_inputs, "domain", "note", _NOTE_SEPARATOR, ["source_rank"], ["item_no"]
    )
    # The first entry belongs to the row that deduplication keeps, so strip it from the notes.
    notes_after_first = (
        f"substr(text, length(first_entry) + {len(_NOTE_SEPARATOR) + 1})"
    )
    return project(
        concatenated.filter("entries > 1"),
        "domain",
        duplicate_count="entries - 1",
        notes=notes_after_first,
    )


def build_duplicate_note_chunks(kept: DataFrame, size: int) -> DataFrame:
    """Build ``duplicate_notes`` as numbered chunks of at most ``size`` entries, to handle arbitrarily large domains."""
    chunks = concat_in_blocks(
        kept,
        "domain",
        _DUPLICATE_NOTE,
        _NOTE_SEPARATOR,
        FIRST_SEEN_ORDER,
        size,
        skipped=1,
    )
    return chunks.withColumnRenamed("text", "notes")


def _join_duplicate_notes(deduplicated: DataFrame, notes: DataFrame) -> DataFrame:
    return add_or_replace_columns(
        deduplicated.join(notes, "domain", "left"),
        duplicate_count="coalesce(duplicate_count, 0)",
    )


def dedupe_companies(kept: DataFrame) -> DataFrame:
    """Deduplicate by domain and list the dropped rows in ``notes``. Fields are never merged across rows."""
    return _join_duplicate_notes(
        get_first_per_domain(kept), duplicate_notes(select_duplicate_note_inputs(kept))
    )


def add_priority(companies: DataFrame, ideal_customer: IdealCustomer) -> DataFrame:
    """Add a ``priority_score`` from 1 to 4, based on headcount, revenue and traction."""
    headcount_in_range = f"headcount_min >= {ideal_customer.min_headcount} AND headcount_max <= {ideal_customer.max_headcount}"
    revenue_in_range = f"revenue_min >= {ideal_customer.min_revenue} AND revenue_max <= {ideal_customer.max_revenue}"
    has_traction = f"if(source = 'registry', last_funding_type IS NOT NULL, review_count >= {ideal_customer.min_reviews})"
    score = f"if({headcount_in_range}, 2, 1) + if({revenue_in_range}, 1, 0) + if({has_traction}, 1, 0)"
    return add_or_replace_columns(companies, priority_score=score)


def assign_company_ids(scored: DataFrame) -> DataFrame:
    """Add ``company_no`` and ``company_id`` in priority order. Unlike ``domain``, they are not stable as data grows."""
    return add_columns(
        add_row_number(scored, PRIORITY_ORDER, "company_no"), company_id=_COMPANY_ID
    )


def top_companies(scored: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` companies by priority with their IDs, avoiding a full sort."""
    top = top_n_rows(scored, PRIORITY_ORDER, size, "company_no")
    return add_or_replace_columns(
        top, company_no="bigint(company_no)", company_id=_COMPANY_ID
    )


def build_master(kept: DataFrame, ideal_customer: IdealCustomer) -> DataFrame:
    """Deduplicate, score and assign IDs to the rows that passed screening. Reads ``kept`` twice.

    Heavily duplicated domains have very long notes, so notes are joined last to keep them out of the sort.
    """
    ranked = assign_company_ids(
        add_priority(get_first_per_domain(kept), ideal_customer)
    )
    return _join_duplicate_notes(
        ranked, duplicate_notes(select_duplicate_note_inputs(kept))
    )


def merge_into_master(
    master: DataFrame,
    touched: DataFrame,
    kept: DataFrame,
    ideal_customer: IdealCustomer,
) -> DataFrame:
    """Upsert the ``touched`` domains into the master and reassign company IDs.

    ``kept`` must contain all valid rows for those domains. A touched domain with none is deleted.
    """
    unchanged = master.join(touched, "domain", "left_anti")
    existing_notes = project(
        unchanged.filter("notes IS NOT NULL"), "domain", "duplicate_count", "notes"
    )
    merged = union(
        [
            unchanged.drop("company_no", "company_id", "duplicate_count", "notes"),
            add_priority(get_first_per_domain(kept), ideal_customer),
        ]
    )
    return _join_duplicate_notes(
        assign_company_ids(merged),
        union([existing_notes, duplicate_notes(select_duplicate_note_inputs(kept))]),
    )


def filter_complete_profiles(master: DataFrame, sites: Sites) -> DataFrame:
    """Return the people-search pool: companies with complete profiles, ``searchable`` if they have a company page."""
    company_page_prefix = literal(f"{sites.network}/company")
    return add_columns(
        master.filter(HAS_COMPLETE_PROFILE),
        searchable=f"contains(lower(linkedin_url), {company_page_prefix})",
    )


def company_fit(master: DataFrame) -> DataFrame:
    """Select the ``FIT_COLUMNS`` for each domain."""
    return project(master, "domain", **FIT_COLUMNS)


def detect_master_changes(old_master: DataFrame, master: DataFrame) -> DataFrame:
    """Return each company in the refreshed master with its previous ID and most significant ``change``."""
    before = project(old_master, "domain", old="struct(company_id, source, ord, notes)")
    change = case_when(
        [
            ("old IS NULL", "'added'"),
            ("old.source <> source OR old.ord <> ord", "'replaced'"),
            ("NOT (old.notes <=> notes)", "'noted'"),
            ("old.company_id <> company_id", "'renumbered'"),
        ],
        otherwise="'unchanged'",
    )
    return project(
        master.join(before, "domain", "left"),
        "domain",
        "company_id",
        "old.company_id AS old_company_id",
        "source",
        "ord",
        "priority_score",
        "notes",
        change=change,
    )
