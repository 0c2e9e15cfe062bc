"""Jobs that ingest captured pages and downloads into raw registry and directory tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import first_per_key, project
from leadmill.operators import cards, directory, pages, registry, reports
from leadmill.plans.run import Run
from leadmill.schemas import build_schema
from leadmill.settings import DEFAULTS, Settings, Sites
from leadmill.sources.csv_files import read_csv

_REGISTRY_LINK_COLUMNS = (
    "ord row_no company_name source_url website linkedin_url facebook_url".split()
)
_REGISTRY_DETAIL_COLUMNS = """
    hq_regions employee_range industries primary_industry description founded_year company_type
    last_funding_type last_funding_amount last_funding_date founders num_founders cb_rank
    growth_confidence growth_score_tier operating_status""".split()
_IMPORT_COLUMNS = """
    ord row_no company_name source_url website linkedin_url hq_city hq_region hq_country
    employee_range revenue_range industries primary_industry description founded_year company_type
    last_funding_type last_funding_amount last_funding_date founders growth_confidence
    growth_score_tier operating_status""".split()
_CARD_COLUMNS = "ord slug card_no company_name rating review_count tagline".split()
_HIGHLIGHT_COLUMNS = (
    "ord slug hourly_rate min_project_size team_size hq_city hq_region country".split()
)
_LISTING_COLUMNS = """
    source_url ord company_name website category hq_city hq_region hq_country team_size
    min_project_size hourly_rate rating review_count tagline scraped_at""".split()
_SPREADSHEET_SCHEMA = build_schema(
    "ord company_name website hq_country employee_range description founded_year "
    "last_funding_amount founders notes scraped_at"
)

_CAPTURE_STATUS_COLUMNS = (
    "ord",
    "url",
    "status",
    "fetched_at",
    "if(status = 'ok', NULL, body) AS body",
)


def extract_pages(captures: DataFrame, sites: Sites, *sources: str) -> DataFrame:
    """Return one row per HTML capture with its status and any extracted registry or directory content.

    The body is kept only for unusable pages.
    """
    parsed = pages.parse_pages(captures)
    columns = list(_CAPTURE_STATUS_COLUMNS)
    if "registry" in sources:
        parsed = registry.find_grids(parsed)
        columns += ["grid"]
    if "directory" in sources:
        parsed = cards.find_profiles(cards.find_cards(parsed, sites), sites)
        columns += ["has_card_elements", "blocks", "profile"]
    return project(parsed, *columns)


def extracted_pages(run: Run, *sources: str) -> DataFrame:
    """Run ``extract_pages`` on unprocessed captures, append the result and return the full stored table."""
    table = f"extracted_pages/{'_and_'.join(sources)}"
    new_captures = run.warehouse.unseen(
        table, pages.filter_html_captures(run.inputs.spread("site_captures")), ["ord"]
    )
    run.warehouse.append(
        table, extract_pages(new_captures, run.settings.sites, *sources)
    )
    return run.warehouse.load(table)


def quarantine_captures(run: Run, triaged: DataFrame) -> DataFrame:
    """Add bot checks and empty pages to ``set_aside/captures``, once each."""
    unusable = first_per_key(
        pages.filter_unusable_captures(triaged), ["ord"], ["fetched_at"]
    )
    return run.warehouse.append_unseen("set_aside/captures", unusable, ["ord"])


def ingest_grids(run: Run, extracted: DataFrame) -> DataFrame:
    """Append new companies to ``registry_from_grids`` and return the full table."""
    records = registry.build_grid_records(
        registry.extract_grid_rows(extracted, run.settings.sites)
    )
    return run.warehouse.append_unseen("registry_from_grids", records, ["record_key"])


def ingest_listings(run: Run, extracted: DataFrame) -> DataFrame:
    """Append new agencies to ``directory_from_listings`` and return the full table."""
    agency_cards = cards.extract_listing_cards(extracted, run.settings.sites)
    profiles = cards.extract_profile_fields(extracted)
    records = directory.build_directory_records(
        agency_cards, profiles, run.settings.categories
    )
    return run.warehouse.append_unseen(
        "directory_from_listings", records, ["source_url"]
    )


def import_exports(
    run: Run, file_name: str | None = None, latest_only: bool = False
) -> DataFrame:
    """Overwrite ``registry_from_exports`` with the records from all downloads, or from a selected one."""
    files = registry.select_export_files(
        run.table("site_captures"), file_name, latest_only
    )
    return run.warehouse.save(
        "registry_from_exports", registry.import_exports(files, run.settings.sites)
    )


def _cards(run: Run) -> DataFrame:
    listings = run.inputs.spread("site_captures").filter(f"NOT {pages.IS_PROFILE_PAGE}")
    sites = run.settings.sites
    return cards.extract_listing_cards(
        cards.find_cards(pages.parse_pages(listings), sites), sites
    )


def _extract_profile_fields(run: Run) -> DataFrame:
    profiles = run.inputs.spread("site_captures").filter(pages.IS_PROFILE_PAGE)
    return cards.extract_profile_fields(
        cards.find_profiles(pages.parse_pages(profiles), run.settings.sites)
    )


def capture_triage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every captured page as ok, interstitial or empty, and quarantine the unusable ones.

    Writes ``capture_triage`` and ``set_aside/captures``, the list of pages to refetch.
    """
    run = Run(spark, input_dir, output_dir)
    triaged = project(
        pages.parse_pages(run.inputs.spread("site_captures")), *_CAPTURE_STATUS_COLUMNS
    )
    triaged = run.warehouse.save("capture_triage", triaged)
    quarantine_captures(run, triaged)
    return project(triaged, "ord", "url", "status")


def listing_page_tags(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the agency category and country from the URL of every captured page."""
    captures = pages.filter_html_captures(Run(spark, input_dir).table("site_captures"))
    tagged = pages.tag_listing_pages(captures, settings.categories)
    return project(tagged, "ord", "url", "category", country="page_country")


def registry_grid_rows(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract every company row from the captured registry result pages, including duplicates."""
    captures = registry.filter_grid_candidates(
        Run(spark, input_dir).inputs.spread("site_captures")
    )
    rows = registry.extract_grid_rows(
        registry.find_grids(pages.parse_pages(captures)), settings.sites
    )
    return project(rows, *_REGISTRY_LINK_COLUMNS, "location", *_REGISTRY_DETAIL_COLUMNS)


def registry_grid_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally load registry result pages into a raw table, deduplicating companies across runs.

    Appends to ``registry_from_grids``. Pages and companies that are already stored are skipped, so
    the job is idempotent and can be interrupted, rerun or given more captures at any time.
    """
    run = Run(spark, input_dir, output_dir, settings)
    extracted = extracted_pages(run, "registry")
    companies, _ = run.together(
        lambda: ingest_grids(run, extracted),
        lambda: quarantine_captures(run, extracted),
    )
    location_columns = ("hq_city", "hq_region", "hq_country")
    return project(
        companies,
        "record_key",
        *_REGISTRY_LINK_COLUMNS,
        *location_columns,
        *_REGISTRY_DETAIL_COLUMNS,
        "scraped_at",
    )


def registry_export_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    file_name: str | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Import downloaded registry CSV files, each with its own headers, into the raw schema.

    Writes ``registry_from_exports``. ``file_name`` or ``latest_only`` selects a single download.
    """
    return project(
        import_exports(
            Run(spark, input_dir, output_dir, settings), file_name, latest_only
        ),
        *_IMPORT_COLUMNS,
    )


def registry_csv_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    bom: bool = True,
) -> DataFrame:
    """Export the raw registry as CSV, then read the files back and return the result.

    Writes ``exports/registry``, with a BOM for spreadsheets or without one for uploads.
    """
    run = Run(spark, input_dir, output_dir)
    path = run.warehouse.export(
        "registry", run.table("registry_raw"), _SPREADSHEET_SCHEMA.names, bom=bom
    )
    return read_csv(spark, path, _SPREADSHEET_SCHEMA)


def listing_cards(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract name, rating, reviews and tagline from the agency cards on listing pages."""
    agency_cards = _cards(Run(spark, input_dir, settings=settings))
    return project(agency_cards.filter("has_card_elements"), *_CARD_COLUMNS)


def listing_cards_fallback(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract agency cards from the markup around profile links on listing pages that have no card elements."""
    agency_cards = _cards(Run(spark, input_dir, settings=settings))
    return project(agency_cards.filter("NOT has_card_elements"), *_CARD_COLUMNS)


def card_highlights(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each card's unlabelled highlights as rate, minimum project size, team size or location."""
    return project(
        _cards(Run(spark, input_dir, settings=settings)), *_HIGHLIGHT_COLUMNS
    )


def card_websites(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each card's website by unwrapping tracking links, falling back to the agency's profile page."""
    run = Run(spark, input_dir, settings=settings)
    resolved = cards.resolve_websites(_cards(run), _extract_profile_fields(run))
    return project(resolved, "ord", "slug", "website", "found_by")


def profile_page_fields(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract social links, founding year and street address from agency profile pages."""
    profiles = _extract_profile_fields(Run(spark, input_dir, settings=settings))
    return project(profiles, "ord", "url", *cards.PROFILE_FIELDS)


def directory_listing_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally load agency listing pages into a raw table, deduplicating agencies across runs.

    Appends to ``directory_from_listings`` and writes ``reports/agencies_by_segment``. Pages and
    agencies that are already stored are skipped, so the job can be interrupted and rerun safely.
    """
    run = Run(spark, input_dir, output_dir, settings)
    extracted = extracted_pages(run, "directory")
    agencies, _ = run.together(
        lambda: ingest_listings(run, extracted),
        lambda: quarantine_captures(run, extracted),
    )
    run.report(
        "agencies_by_segment", reports.counts(agencies, "category", "hq_country")
    )
    return project(agencies, *_LISTING_COLUMNS)


def directory_profile_enrich(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    force: bool = False,
) -> DataFrame:
    """Enrich agencies that have no profile fields yet from their captured profile pages.

    Writes ``directory_enriched``. A later run over the same directory resumes from that table and
    retries only the rows still pending; ``force`` refreshes every row that has a profile URL.
    """
    run = Run(spark, input_dir, output_dir, settings)
    fingerprint = run.inputs.fingerprint(["directory_raw"])
    existing = run.warehouse.load("directory_enriched", fingerprint)
    agencies = run.table("directory_raw") if existing is None else existing
    enriched = directory.enrich_directory(agencies, _extract_profile_fields(run), force)
    enriched = run.warehouse.save("directory_enriched", enriched, fingerprint)
    return project(enriched, "ord", "source_url", "outcome", *cards.PROFILE_FIELDS)


def directory_quota_sample(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Downsample the directory to each category's target, stratified evenly so that no country dominates."""
    agencies = Run(spark, input_dir).table("directory_raw")
    sample = directory.sample_by_quota(agencies, settings.categories)
    return project(
        sample, "ord", "source_url", "category", "country", "quota", "pick_no"
    )


def directory_top_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append newly captured agencies to the directory, up to each category's target.

    Writes ``directory_topped_up`` and returns the decision for every candidate.
    """
    run = Run(spark, input_dir, output_dir, settings)
    existing = run.table("directory_raw")
    candidates = directory.build_directory_records(
        _cards(run), _extract_profile_fields(run), settings.categories
    )
    decisions = directory.plan_top_up(existing, candidates, settings.categories)
    run.warehouse.save(
        "directory_topped_up",
        directory.append_agencies(existing, decisions.filter("taken")),
    )
    return project(
        decisions,
        "source_url",
        "category",
        "hq_country",
        "pick_no",
        "held",
        "cap",
        "taken",
    )
