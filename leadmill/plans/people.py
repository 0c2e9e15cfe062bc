"""Jobs that turn provider data into qualified decision makers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import project, sort
from leadmill.operators import backlog, payloads, people, reports
from leadmill.plans.companies import build_pool_with_ids, build_company_pool
from leadmill.plans.run import Run
from leadmill.runtime import materialize
from leadmill.schemas import SCHEMAS
from leadmill.settings import DEFAULTS, Settings
from leadmill.sources.inputs import choose_files, read_company_list

PEOPLE_INPUTS = ("employee_searches", "provider_items")

_ITEM_COLUMNS = (
    "ord full_name title linkedin_url provider_email seniority company_site".split()
)
_FEED_COLUMNS = """
    ord person_no domain company_name full_name title linkedin_url location seniority_rank
    has_vp_of_sales""".split()
_EXPORT_COLUMNS = """
    ord company_id domain full_name title linkedin_url provider_email seniority_rank
    has_vp_of_sales""".split()
_QUALIFIED_COLUMNS = """
    source ord person_no company_id company_name domain website company_type country
    headcount_bucket founded_year company_linkedin_url full_name title seniority_rank is_sales
    excluded_vp_sales is_contact person_linkedin_url company_qualified""".split()


def quarantine_payloads(run: Run, validated_items: DataFrame) -> DataFrame:
    """Add unreadable provider items to ``set_aside/payloads``, once each, with their status."""
    malformed_items = project(
        payloads.filter_unreadable(validated_items),
        *SCHEMAS["provider_items"].names,
        "status",
    )
    return run.warehouse.append_unseen(
        "set_aside/payloads", malformed_items.distinct(), ["ord"]
    )


def _build_feed_people(run: Run, searches: DataFrame) -> DataFrame:
    return people.flatten_searches(
        people.get_first_searches(searches), run.settings.titles
    )


def load_validated_items(run: Run) -> DataFrame:
    """Load the provider items with their validation status; empty if only the employee feed exists."""
    _, items = run.inputs.any_of(*PEOPLE_INPUTS)
    return payloads.validate_payloads(items)


def identify_provider_people(run: Run, validated_items: DataFrame) -> DataFrame:
    """Extract people from validated items and add their employer domain and identity key. Duplicates are kept."""
    return people.add_item_identity(
        payloads.people_fields(validated_items), run.suffixes
    )


def _load_people_sources(
    run: Run, identified: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the people from the feed and from the export, each deduplicated. One source may be missing."""
    searches, items = run.inputs.any_of(*PEOPLE_INPUTS)
    export = (
        identify_provider_people(run, payloads.validate_payloads(items))
        if identified is None
        else identified
    )
    return _build_feed_people(run, searches), project(
        people.dedupe_export_items(export), *people.SHARED_COLUMNS
    )


def load_classified_people(run: Run, companies: DataFrame) -> DataFrame:
    """Load and classify all people from the feed, plus those from the export who work at the given companies."""
    feed, export = _load_people_sources(run)
    return people.classify_people(
        feed, people.filter_by_company_domain(export, companies), run.settings.titles
    )


def build_pool_and_people(
    run: Run, build_pool: Callable[[], DataFrame], identified: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build a company pool and materialize its classified people. The export is read while the pool is built."""
    feed, export = _load_people_sources(run, identified)
    companies, items = run.together(build_pool, lambda: materialize(export))
    classified = people.classify_people(
        feed, people.filter_by_company_domain(items, companies), run.settings.titles
    )
    return companies, materialize(classified)


def payload_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw provider JSON, describe each item's structure and quarantine malformed items.

    Writes ``payloads/people``, ``payloads/profiles`` and ``set_aside/payloads``.
    """
    run = Run(spark, input_dir, output_dir)
    items = payloads.describe_shapes(
        payloads.validate_payloads(run.table("provider_items"))
    )
    items = materialize(items)
    run.together(
        lambda: run.warehouse.save(
            "payloads/people", payloads.readable(items, "people")
        ),
        lambda: run.warehouse.save(
            "payloads/profiles", payloads.readable(items, "profiles")
        ),
        lambda: quarantine_payloads(run, items),
    )
    return project(
        items, "ord", "run_id", "kind", "status", "field_names", "position_count"
    )


def people_item_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalise people export items, whose field names vary between runs, to a fixed schema."""
    validated_items = payloads.validate_payloads(
        Run(spark, input_dir).table("provider_items")
    )
    return project(payloads.people_fields(validated_items), *_ITEM_COLUMNS)


def feed_decision_makers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flatten employee search responses into people, with their title at the company and a seniority rank.

    Appends to ``feed_people``, skipping companies that already have rows in it.
    """
    run = Run(spark, input_dir, output_dir, settings)
    new_searches = run.warehouse.unseen(
        "feed_people", run.table("employee_searches"), ["domain"]
    )
    run.warehouse.append(
        "feed_people", project(_build_feed_people(run, new_searches), *_FEED_COLUMNS)
    )
    return run.warehouse.load("feed_people")


def export_decision_makers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    company_file: str | None = None,
    batch_files: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the people export and keep the people who work at the target companies.

    Target companies come from the CSV ``company_file``, falling back to ``batch_files`` if all of them
    exist, then to the company pool. Appends new identities to ``export_items`` and writes ``export_people``
    and ``reports/export_matches``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    files = choose_files(spark, company_file, batch_files)
    validated_items = payloads.validate_payloads(run.table("provider_items"))
    deduped_items = people.dedupe_export_items(
        identify_provider_people(run, validated_items)
    )
    companies, items, _ = run.together(
        lambda: read_company_list(spark, files) if files else build_pool_with_ids(run),
        lambda: run.warehouse.append_unseen(
            "export_items", deduped_items, ["identity"]
        ),
        lambda: quarantine_payloads(run, validated_items),
    )
    matched_people = people.select_export_decision_makers(
        items, companies, settings.titles
    )
    stored_people, _ = run.together(
        lambda: run.warehouse.save(
            "export_people", project(matched_people, *_EXPORT_COLUMNS)
        ),
        lambda: run.report(
            "export_matches", reports.summarize_company_matches(items, companies)
        ),
    )
    return stored_people


def people_search_filter(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter bulk people data by the search criteria for seniority level, title and company."""
    run = Run(spark, input_dir, settings=settings)
    searches, items = run.inputs.any_of(*PEOPLE_INPUTS)
    export = identify_provider_people(run, payloads.validate_payloads(items))
    candidates = people.select_search_candidates(
        _build_feed_people(run, searches),
        export,
        build_company_pool(run),
        settings.search,
    )
    return project(
        candidates, "source", "ord", "person_no", "domain", "full_name", "title"
    )


def qualified_people(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Combine both people sources, classify every title and flag the companies with a sales team.

    Writes ``people``, sorted with qualified companies first, then by company and seniority.
    """
    run = Run(spark, input_dir, output_dir, settings)
    companies, classified = build_pool_and_people(
        run, lambda: build_pool_with_ids(run, *people.COMPANY_DETAILS)
    )
    all_people = people.qualify_people(classified, companies)
    sorted_people = sort(all_people, ["company_qualified DESC", *people.COMPANY_ORDER])
    return run.warehouse.save("people", project(sorted_people, *_QUALIFIED_COLUMNS))


def qualified_contacts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the decision makers at qualified companies, each with the company's profile.

    Writes ``qualified_contacts``, using the schema of the ``contacts`` input, and
    ``reports/companies_without_contacts``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    companies, classified = build_pool_and_people(
        run, lambda: build_pool_with_ids(run, *people.COMPANY_DETAILS)
    )
    stored_contacts, _ = run.together(
        lambda: run.warehouse.save(
            "qualified_contacts",
            people.select_contacts(people.qualify_people(classified, companies)),
        ),
        lambda: run.report(
            "companies_without_contacts",
            people.find_companies_without_contacts(classified, companies),
        ),
    )
    return stored_contacts.withColumnRenamed("ord", "contact_no")


def companies_without_contacts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the qualified companies whose people were all filtered out by the contact rules."""
    run = Run(spark, input_dir, settings=settings)
    companies = build_pool_with_ids(run)
    return people.find_companies_without_contacts(
        load_classified_people(run, companies), companies
    )


def pending_enrichment(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the backlog of pending people searches, email lookups and profile fetches."""
    run = Run(spark, input_dir, settings=settings)
    return backlog.build_backlog(
        build_company_pool(run),
        *_load_people_sources(run),
        run.table("contacts"),
        run.table("directory_raw"),
    )
