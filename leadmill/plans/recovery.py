"""Jobs that backfill missing emails from external search results and follow-up research."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import project, sort
from leadmill.operators import identity, recovery, reports, scoring
from leadmill.operators.leads import get_lead_accounts
from leadmill.plans.companies import BLOCK_SIZE, build_company_pool
from leadmill.plans.leads import (
    load_current_leads,
    build_accounts_from_contacts,
    build_leads_from_contacts,
    ensure_leads_stored,
    update_leads,
)
from leadmill.plans.run import Run
from leadmill.plans.signals import with_signals
from leadmill.runtime import materialize
from leadmill.settings import DEFAULTS, Settings

CONTACT_COLUMNS = """
    domain company_name has_sales_leader contact_name contact_title contact_seniority
    contact_linkedin_url email email_status email_source dm_source is_primary_contact""".split()

# Columns of each CSV export, in output order.
ALTERNATE_COLUMNS = """
    company_name domain website country contact_name contact_title contact_seniority
    contact_linkedin_url is_primary_contact hiring_signal tech_stack_tier funding_intent
    qualification_notes""".split()
WORKLIST_COLUMNS = """
    source ord company_name domain website country contact_name contact_title contact_linkedin_url
    email email_status hiring_signal tech_stack_tier tech_stack_tools funding_intent
    qualification_notes""".split()
EXPANSION_COLUMNS = """
    company_name domain website country headcount founded_year last_funding_type
    last_funding_amount full_name title person_linkedin_url contact_status email
    email_status""".split()

_EMAIL_CHECK_COLUMNS = (
    "ord company_name email email_domain company_domain outcome".split()
)
_BEST_CONTACT_COLUMNS = """
    company_name ord contact_name contact_title contact_seniority contact_linkedin_url
    email""".split()


def _load_aliases(run: Run) -> DataFrame:
    return recovery.extract_alias_edges(run.table("web_research"))


def first_pass(run: Run, companies: DataFrame) -> DataFrame:
    """Return the validated first-pass result for each account that has one."""
    return recovery.validate_first_pass(
        run.table("found_people"), companies, _load_aliases(run), run.suffixes
    )


def second_pass(run: Run) -> DataFrame:
    """Return all second-pass results with their validation outcome."""
    return recovery.validate_second_pass(
        run.table("found_people"), _load_aliases(run), run.suffixes
    )


def apply_first_pass(run: Run, leads: DataFrame) -> DataFrame:
    """Merge the accepted first-pass emails into the leads and add each search's ``outcome``."""
    return recovery.merge_primary_emails(
        leads, first_pass(run, build_accounts_from_contacts(run))
    )


def _contacts_after_first_pass(run: Run) -> DataFrame:
    columns = (
        "ord",
        "domain",
        "company_name",
        "contact_name",
        "contact_title",
        "email",
        "is_primary_contact",
    )
    return materialize(
        project(apply_first_pass(run, build_leads_from_contacts(run)), *columns)
    )


def run_recovery_passes(run: Run, leads: DataFrame) -> list[DataFrame]:
    """Return the leads merged with the first pass and the validated second-pass results, both materialized."""
    merged_leads = apply_first_pass(run, leads)
    second_pass_results = second_pass(run)
    return run.together(
        lambda: materialize(merged_leads), lambda: materialize(second_pass_results)
    )


def _update_with_coverage(run: Run, leads: DataFrame) -> DataFrame:
    with run.reporting(
        "email_coverage", leads, reports.lead_coverage_metrics()
    ) as observed_leads:
        return update_leads(run, observed_leads)


def _score_gap_contacts(run: Run) -> DataFrame:
    """Score the contacts of companies that still have no email after the first pass."""
    leads = ensure_leads_stored(run)
    leads_with_signals, first_pass_results = run.together(
        lambda: with_signals(run, leads),
        lambda: materialize(first_pass(run, get_lead_accounts(leads))),
    )
    gap_companies = recovery.gap_companies(
        recovery.merge_primary_emails(leads, first_pass_results)
    )
    gap_contacts = recovery.select_gap_contacts(leads_with_signals, gap_companies)
    return materialize(scoring.score_leads(gap_contacts, run.settings.weights))


def recovery_primary_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge first-pass emails into the primary contacts, rejecting addresses at other companies.

    Updates ``leads``. Writes the reports ``first_pass_results`` (with the email and company domains),
    ``first_pass_outcomes``, ``email_gaps`` and ``email_coverage``. Coverage metrics are collected during the write.
    """
    run = Run(spark, input_dir, output_dir, settings)
    leads = load_current_leads(run)
    first_pass_results = run.report(
        "first_pass_results", first_pass(run, build_accounts_from_contacts(run))
    )
    merged_leads = _update_with_coverage(
        run, recovery.merge_primary_emails(leads, first_pass_results)
    )
    run.together(
        lambda: run.report(
            "first_pass_outcomes", reports.counts(first_pass_results, "outcome")
        ),
        lambda: run.report("email_gaps", recovery.gap_companies(merged_leads)),
    )
    return project(merged_leads, "ord", *CONTACT_COLUMNS, "outcome")


def gap_alternates_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the alternate contacts of companies that still have no email after the first pass.

    Writes ``exports/gap_alternates`` and ``reports/gaps_without_alternates``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    gap_contacts = _score_gap_contacts(run)
    alternates = project(
        gap_contacts.filter("NOT is_primary_contact"), "ord", *ALTERNATE_COLUMNS
    )
    sorted_alternates = sort(alternates, ["company_name", "domain", "ord"])
    run.together(
        lambda: run.warehouse.export(
            "gap_alternates", sorted_alternates, ALTERNATE_COLUMNS, bom=False
        ),
        lambda: run.report(
            "gaps_without_alternates",
            recovery.find_gaps_without_alternates(gap_contacts),
        ),
    )
    return alternates


def gap_alternate_lists(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the alternate contacts for each company that has no email after the first pass."""
    return recovery.build_alternate_lists(
        _contacts_after_first_pass(Run(spark, input_dir, settings=settings))
    )


def gap_alternate_blocks(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    size: int = BLOCK_SIZE,
) -> DataFrame:
    """List the alternate contacts for each company without an email, in numbered fixed-size chunks."""
    return recovery.build_alternate_chunks(
        _contacts_after_first_pass(Run(spark, input_dir, settings=settings)), size
    )


def gaps_without_alternates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the companies that have no email after the first pass and no alternate contacts."""
    run = Run(spark, input_dir, settings=settings)
    return recovery.find_gaps_without_alternates(
        apply_first_pass(run, build_leads_from_contacts(run))
    )


def retry_worklist(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List alternate contacts and newly researched people at companies without an email, for a second pass.

    Writes ``exports/retry_worklist``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    worklist = recovery.retry_worklist(
        _score_gap_contacts(run), run.table("found_people")
    )
    run.warehouse.export("retry_worklist", worklist, WORKLIST_COLUMNS, bom=False)
    return project(worklist, *WORKLIST_COLUMNS)


def first_pass_email_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each lead company's first-pass email without merging it, showing the email and company root domains."""
    run = Run(spark, input_dir)
    return project(
        first_pass(run, build_accounts_from_contacts(run)),
        "domain",
        "email",
        "email_domain",
        "company_domain",
        "outcome",
    )


def recovered_email_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate second-pass emails against the company's domain and its known aliases."""
    return project(second_pass(Run(spark, input_dir)), *_EMAIL_CHECK_COLUMNS)


def best_recovered_contacts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select each company's top-ranked contact with an accepted second-pass email, preferring founders."""
    best_contacts = recovery.select_best_recovered(
        second_pass(Run(spark, input_dir)), settings.titles
    )
    return project(best_contacts, *_BEST_CONTACT_COLUMNS)


def recovery_contact_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply both passes and upsert each company's top-ranked second-pass contact as its primary contact.

    Updates ``leads``; a rerun inserts no rows. Writes the reports ``second_pass_rejections``,
    ``upsert_actions``, ``email_gaps`` and ``email_coverage``. Coverage metrics are collected during the write.
    """
    run = Run(spark, input_dir, output_dir, settings)
    merged_leads, second_pass_results = run_recovery_passes(
        run, load_current_leads(run)
    )
    best_contacts = recovery.select_best_recovered(second_pass_results, settings.titles)
    updated_leads = _update_with_coverage(
        run, recovery.upsert_contacts(merged_leads, best_contacts)
    )
    run.together(
        lambda: run.report(
            "second_pass_rejections", second_pass_results.filter("outcome = 'rejected'")
        ),
        lambda: run.report("upsert_actions", reports.counts(updated_leads, "action")),
        lambda: run.report("email_gaps", recovery.gap_companies(updated_leads)),
    )
    return project(updated_leads, "origin", "ord", *CONTACT_COLUMNS, "action")


def expansion_contacts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join the pool companies that have no contact yet to researched founders.

    Writes ``exports/expansion``, ready for email lookup, and ``reports/expansion_status``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    candidates = recovery.expansion_contacts(
        build_company_pool(run),
        run.table("contacts"),
        run.table("found_people"),
        run.suffixes,
    )
    candidates = materialize(project(candidates, *EXPANSION_COLUMNS))
    run.together(
        lambda: run.warehouse.export(
            "expansion", candidates, EXPANSION_COLUMNS, bom=False
        ),
        lambda: run.report(
            "expansion_status", reports.counts(candidates, "contact_status")
        ),
    )
    return candidates


def domain_alias_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the transitive closure of domain aliases, mapping old email domains to all reachable company domains."""
    return identity.compute_alias_closure(_load_aliases(Run(spark, input_dir)))
