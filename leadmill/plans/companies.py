"""Jobs that clean, screen, merge and rank companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import add_columns, conform_to_schema, project, sort, union
from leadmill.functions.sql import literal, literal_list
from leadmill.operators import cards, companies, directory, identity, reports
from leadmill.plans import captures
from leadmill.plans.run import Run
from leadmill.runtime import materialize
from leadmill.schemas import SCHEMAS
from leadmill.settings import DEFAULTS, Settings

COMPANY_INPUTS = ("registry_raw", "directory_raw", "suffix_rules")
# Maximum entries per row for lists that are written in blocks.
BLOCK_SIZE = 1000

_RANGE_COLUMNS = "headcount_min headcount_max revenue_min revenue_max".split()
_SCREENED_COLUMNS = (
    "source ord domain country headcount_min headcount_max reject_reason".split()
)
_SHORTLIST_COLUMNS = """
    company_no company_id company_name domain company_type country headcount_bucket review_count
    priority_score""".split()
_POOL_COLUMNS = """
    domain company_no company_id company_name website linkedin_url headcount_bucket founded_year
    company_type country priority_score searchable""".split()
_CAPTURED_COLUMNS = """
    company_no company_id domain company_name source source_url company_type country headcount_min
    headcount_max founded_year linkedin_url review_count priority_score notes""".split()
_COMBINED_COLUMNS = """
    company_no company_id domain company_name source origin ord source_url website company_type country
    hq_full_address headcount_bucket headcount_min headcount_max revenue_bucket founded_year
    linkedin_url last_funding_type review_count priority_score notes""".split()

# (table, origin) pairs for the combined tables, in deduplication precedence order.
_ORIGINS = (
    ("registry_raw", "raw"),
    ("registry_raw", "export"),
    ("registry_raw", "grid"),
    ("directory_raw", "raw"),
    ("directory_raw", "top_up"),
)


def load_conformed_companies(run: Run) -> DataFrame:
    """Load both raw company sources into a common schema. One of the two may be missing."""
    sources = run.inputs.any_of("registry_raw", "directory_raw")
    return companies.conform_companies(*sources, run.settings.categories)


def load_screened_companies(run: Run) -> DataFrame:
    """Load every raw company row with its ideal customer profile (ICP) screening result."""
    return companies.screen_companies(
        load_conformed_companies(run), run.suffixes, run.settings.customer
    )


def build_deduplicated_companies(run: Run, rows: DataFrame | None = None) -> DataFrame:
    """Build the master rows without IDs or notes, from the screened ``rows`` if given or else from the input."""
    deduped_df = companies.get_first_per_domain(
        companies.filter_valid_companies(
            load_screened_companies(run) if rows is None else rows
        )
    )
    return companies.add_priority(deduped_df, run.settings.customer)


def build_company_pool(run: Run) -> DataFrame:
    """Return the deduplicated companies that have a complete profile, without IDs."""
    return companies.filter_complete_profiles(
        build_deduplicated_companies(run), run.settings.sites
    )


def build_companies_with_ids(
    run: Run, *detail_columns: str, rows: DataFrame | None = None
) -> DataFrame:
    """Assign IDs to the deduplicated companies, keeping only the required and requested columns for the sort."""
    required_columns = (
        "domain",
        "priority_score",
        "review_count",
        *companies.FIRST_SEEN_ORDER,
    )
    selected_columns = dict.fromkeys(
        [*required_columns, *companies.COMPLETE_PROFILE_COLUMNS, *detail_columns]
    )
    return companies.assign_company_ids(
        project(build_deduplicated_companies(run, rows), *selected_columns)
    )


def build_pool_with_ids(
    run: Run, *detail_columns: str, rows: DataFrame | None = None
) -> DataFrame:
    """Build the company pool with its master IDs and the requested detail columns."""
    return companies.filter_complete_profiles(
        build_companies_with_ids(run, *detail_columns, rows=rows), run.settings.sites
    )


def master_of(run: Run, screened_rows: DataFrame) -> DataFrame:
    """Build the full company master. Materialize ``screened_rows`` first, since it is read twice."""
    master_df = companies.build_master(
        companies.filter_valid_companies(screened_rows), run.settings.customer
    )
    return project(master_df, *companies.MASTER_COLUMNS)


def export_shortlist(run: Run, master_df: DataFrame, name: str) -> None:
    """Export the top-ranked companies in the master as CSV."""
    size = run.settings.customer.shortlist_size
    shortlist_df = sort(
        master_df.filter(f"company_no <= {size}"), ["company_no"]
    ).limit(size)
    run.warehouse.export(name, shortlist_df, master_df.columns, bom=True)


def _build_master_with_note_blocks(run: Run, screened_rows: DataFrame) -> DataFrame:
    run.warehouse.save(
        "company_notes",
        companies.build_duplicate_note_chunks(
            companies.filter_valid_companies(screened_rows), BLOCK_SIZE
        ),
    )
    master_df = add_columns(
        companies.assign_company_ids(build_deduplicated_companies(run, screened_rows)),
        notes="string(NULL)",
    )
    return project(master_df, *companies.MASTER_COLUMNS)


def _screen_sources(
    run: Run, registry_df: DataFrame, directory_df: DataFrame
) -> DataFrame:
    conformed_df = companies.conform_companies(
        registry_df, directory_df, run.settings.categories
    )
    return companies.screen_companies(conformed_df, run.suffixes, run.settings.customer)


def _tag_origin(
    rows: DataFrame, table: str, origin: str, item_no: str = "0"
) -> DataFrame:
    source_rank = _ORIGINS.index((table, origin))
    rows = add_columns(
        rows, origin=literal(origin), source_rank=str(source_rank), item_no=item_no
    )
    return conform_to_schema(rows, SCHEMAS[table], "origin", "source_rank", "item_no")


def _combine_registry_sources(run: Run, extracted_df: DataFrame) -> DataFrame:
    imported_df, grids_df = run.together(
        lambda: captures.import_exports(run),
        lambda: captures.ingest_grids(run, extracted_df),
    )
    existing_df = union(
        [
            _tag_origin(run.table("registry_raw"), "registry_raw", "raw"),
            _tag_origin(imported_df, "registry_raw", "export", "row_no"),
        ]
    )
    new_df = grids_df.join(
        project(existing_df, record_key="source_url").distinct(),
        "record_key",
        "left_anti",
    )
    return union([existing_df, _tag_origin(new_df, "registry_raw", "grid", "row_no")])


def _combine_directory_sources(run: Run, extracted_df: DataFrame) -> DataFrame:
    existing_df = run.table("directory_raw")
    top_up_df = directory.plan_top_up(
        existing_df,
        captures.ingest_listings(run, extracted_df),
        run.settings.categories,
    )
    directory_df = union(
        [
            _tag_origin(existing_df, "directory_raw", "raw"),
            _tag_origin(
                top_up_df.filter("taken"), "directory_raw", "top_up", "card_no"
            ),
        ]
    )
    return directory.enrich_directory(
        directory_df, cards.extract_profile_fields(extracted_df)
    )


def root_domains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the registrable domain from every company website and indexed email address."""
    run = Run(spark, input_dir)
    addresses_df = union(
        [
            project(
                run.table("registry_raw"), "ord", source="'registry'", address="website"
            ),
            project(
                run.table("directory_raw"),
                "ord",
                source="'directory'",
                address="website",
            ),
            project(
                run.table("email_index"),
                "ord",
                source="'email'",
                address="email_address",
            ),
        ]
    )
    domains_df = run.suffixes.add_root_domains(addresses_df, domain="address")
    return project(domains_df, "source", "ord", "domain")


def conformed_companies(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the registry and the directory into a common schema with trimmed, typed values."""
    conformed_df = load_conformed_companies(Run(spark, input_dir, settings=settings))
    return project(conformed_df, "source", "ord", *companies.DETAIL_COLUMNS)


def company_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each raw company's free-text country to US, UK, CA, AU or null."""
    companies_df = companies.add_country(
        load_conformed_companies(Run(spark, input_dir))
    )
    return project(companies_df, "source", "ord", "country")


def company_size_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each raw company's headcount and revenue labels into numeric bounds."""
    companies_df = companies.add_size_ranges(
        load_conformed_companies(Run(spark, input_dir))
    )
    return project(companies_df, "source", "ord", *_RANGE_COLUMNS)


def icp_screen(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Screen every raw company against the ideal customer profile and return its reject reason, if any."""
    return project(
        load_screened_companies(Run(spark, input_dir, settings=settings)),
        *_SCREENED_COLUMNS,
    )


def company_dedupe(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate valid companies by domain, preferring the registry, and list the dropped rows in ``notes``."""
    valid_df = companies.filter_valid_companies(
        load_screened_companies(Run(spark, input_dir, settings=settings))
    )
    required_columns = (
        "domain",
        "source",
        "industries_or_category",
        *companies.FIRST_SEEN_ORDER,
    )
    deduped_df = companies.dedupe_companies(
        materialize(project(valid_df, *required_columns))
    )
    return project(deduped_df, "domain", "source", "ord", "duplicate_count", "notes")


def duplicate_note_blocks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    size: int = BLOCK_SIZE,
) -> DataFrame:
    """List each domain's dropped duplicates in numbered blocks, to support any number of duplicates per domain.

    Writes ``company_notes``. Concatenating a domain's blocks in order with "; " gives its notes in the master.
    """
    run = Run(spark, input_dir, output_dir, settings)
    screened_df = run.stage(
        "screened_companies", COMPANY_INPUTS, lambda: load_screened_companies(run)
    )
    return run.warehouse.save(
        "company_notes",
        companies.build_duplicate_note_chunks(
            companies.filter_valid_companies(screened_df), size
        ),
    )


def company_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    notes_in_blocks: bool = False,
) -> DataFrame:
    """Build the company master: screen, deduplicate and score both sources, then assign IDs.

    Writes ``company_master``, its top-ranked companies as ``exports/top_companies``, ``reports/company_drops``, and
    ``screened_companies``, which has every raw row with its domain and screening result. If a domain has too many
    duplicates to fit in one value, set ``notes_in_blocks`` to leave ``notes`` null and write ``company_notes`` instead.
    """
    run = Run(spark, input_dir, output_dir, settings)
    screened_df = run.stage(
        "screened_companies", COMPANY_INPUTS, lambda: load_screened_companies(run)
    )
    build_master = _build_master_with_note_blocks if notes_in_blocks else master_of
    master_df, _ = run.together(
        lambda: run.warehouse.save("company_master", build_master(run, screened_df)),
        lambda: run.report(
            "company_drops", reports.summarize_screening_outcomes(screened_df)
        ),
    )
    export_shortlist(run, master_df, "top_companies")
    return master_df


def company_top_cut(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Shortlist the highest-priority companies, 180 by default, for paid enrichment."""
    scored_df = build_deduplicated_companies(Run(spark, input_dir, settings=settings))
    return project(
        companies.top_companies(scored_df, settings.customer.shortlist_size),
        *_SHORTLIST_COLUMNS,
    )


def complete_profile_companies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select the master companies whose profiles are complete enough for a people search.

    Writes ``company_pool`` with all master columns.
    """
    run = Run(spark, input_dir, output_dir, settings)
    pool_df = companies.filter_complete_profiles(
        master_of(run, materialize(load_screened_companies(run))), settings.sites
    )
    return project(run.warehouse.save("company_pool", pool_df), *_POOL_COLUMNS)


def captures_to_company_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a ranked company master directly from captured web pages.

    Appends to the two extracted raw tables, as the ingest jobs do, and writes
    ``captured_company_master``. A restart skips pages that were already extracted.
    """
    run = Run(spark, input_dir, output_dir, settings)
    extracted_df = captures.extracted_pages(run, "registry", "directory")
    registry_df, directory_df, _ = run.together(
        lambda: captures.ingest_grids(run, extracted_df),
        lambda: captures.ingest_listings(run, extracted_df),
        lambda: captures.quarantine_captures(run, extracted_df),
    )
    directory_df = directory.enrich_directory(
        directory_df, cards.extract_profile_fields(extracted_df)
    )
    screened_df = materialize(
        _screen_sources(
            run,
            add_columns(registry_df, item_no="row_no"),
            add_columns(directory_df, item_no="card_no"),
        )
    )
    return project(
        run.warehouse.save("captured_company_master", master_of(run, screened_df)),
        *_CAPTURED_COLUMNS,
    )


def all_sources_company_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the master and the pool from the raw tables plus imports, grids, top-ups and profile pages.

    Raw rows take precedence, then imported rows, then rows extracted from pages. Writes ``registry``,
    ``directory``, ``screened_companies``, ``company_master`` and ``company_pool`` under ``combined/``, and
    ``reports/combined_company_drops``. A restart skips already extracted pages and adds no duplicate rows.
    """
    run = Run(spark, input_dir, output_dir, settings)
    save = run.warehouse.save
    extracted_df = captures.extracted_pages(run, "registry", "directory")
    registry_df, directory_df, _ = run.together(
        lambda: save("combined/registry", _combine_registry_sources(run, extracted_df)),
        lambda: save(
            "combined/directory", _combine_directory_sources(run, extracted_df)
        ),
        lambda: captures.quarantine_captures(run, extracted_df),
    )
    screened_df = save(
        "combined/screened_companies", _screen_sources(run, registry_df, directory_df)
    )

    def save_master() -> DataFrame:
        full_master_df = companies.build_master(
            companies.filter_valid_companies(screened_df), settings.customer
        )
        origin_expr = (
            f"array({literal_list(name for _, name in _ORIGINS)})[source_rank]"
        )
        saved_df = save(
            "combined/company_master",
            project(full_master_df, *companies.MASTER_COLUMNS, origin=origin_expr),
        )
        save(
            "combined/company_pool",
            companies.filter_complete_profiles(saved_df, settings.sites),
        )
        return saved_df

    master_df, _ = run.together(
        save_master,
        lambda: run.report(
            "combined_company_drops", reports.summarize_screening_outcomes(screened_df)
        ),
    )
    return project(
        master_df, *_COMBINED_COLUMNS, in_pool=companies.HAS_COMPLETE_PROFILE
    )


def company_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster raw rows into company entities by shared domains and company pages, including across rebrands."""
    run = Run(spark, input_dir)
    return identity.cluster_companies(
        run.suffixes.add_root_domains(load_conformed_companies(run), domain="website")
    )
