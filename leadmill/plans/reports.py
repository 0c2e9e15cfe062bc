"""Reporting jobs that summarise a load: ingested rows, dropped rows and missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import aggregate, add_columns, project, union
from leadmill.functions.text import blank_to_null
from leadmill.functions.urls import company_key, person_key
from leadmill.measured import ObservedDataFrame
from leadmill.operators import (
    companies,
    directory,
    people,
    recovery,
    reports,
    research,
    scoring,
)
from leadmill.operators.posts import POST_URL
from leadmill.plans.companies import (
    build_company_pool,
    load_screened_companies,
    build_deduplicated_companies,
)
from leadmill.plans.exports import scored_leads
from leadmill.plans.leads import (
    build_accounts_from_contacts,
    build_leads_from_contacts,
    look_up_contact_emails,
    ensure_leads_stored,
)
from leadmill.plans.people import load_classified_people
from leadmill.plans.recovery import apply_first_pass, first_pass, second_pass
from leadmill.plans.run import Run
from leadmill.plans.signals import with_signals
from leadmill.runtime import materialize
from leadmill.settings import DEFAULTS, Settings


def funnel_of(
    run: Run,
    raw: DataFrame,
    master: DataFrame,
    everyone: DataFrame,
    enriched_contacts: DataFrame,
) -> DataFrame:
    """Build the funnel report from the screened companies, the master, all people and the email-enriched contacts."""
    qualified_people = everyone.filter("company_qualified")
    return reports.build_funnel(
        {
            "raw": raw,
            "clean": master,
            "complete": companies.filter_complete_profiles(master, run.settings.sites),
            "searched": everyone,
            "qualified": qualified_people,
            "contacts": qualified_people.filter("is_contact"),
            "emailed": enriched_contacts.filter("email IS NOT NULL"),
        }
    )


def _load_feed_deliveries(run: Run) -> DataFrame:
    common_columns = ("ord", "posted_date", "landed_at")
    job_postings = run.table("job_postings")
    posts = run.table("profile_posts")
    return union(
        [
            project(
                job_postings,
                *common_columns,
                feed="'jobs'",
                key=company_key("company_url"),
                item=blank_to_null("url"),
            ),
            project(
                posts,
                *common_columns,
                feed="'posts'",
                key=person_key("target_url"),
                item=POST_URL,
            ),
        ]
    )


def company_drop_ledger(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count raw company rows by source and outcome: kept, or the reason they were dropped."""
    return reports.summarize_screening_outcomes(
        load_screened_companies(Run(spark, input_dir, settings=settings))
    )


def company_crosstab(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count master companies by type and country, with row, column and grand totals."""
    master = build_deduplicated_companies(Run(spark, input_dir, settings=settings))
    return reports.crosstab(
        master, "company_type", "country", settings.customer.countries
    )


def directory_crosstab(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count scraped agencies in the target markets by category and country, to identify sparse segments."""
    agencies = directory.filter_target_markets(
        Run(spark, input_dir).table("directory_raw")
    )
    return reports.crosstab(
        agencies, "category", "country", settings.customer.countries
    )


def value_distribution(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows per country, size, category, priority and status, as a sanity check on a load."""
    run = Run(spark, input_dir, settings=settings)
    return reports.compute_value_distribution(
        {
            "registry_raw": project(
                run.table("registry_raw"), "hq_country", "employee_range"
            ),
            "directory_raw": project(
                run.table("directory_raw"), "hq_country", "category", "team_size"
            ),
            "company_master": project(
                build_deduplicated_companies(run), "priority_score"
            ),
            "contacts": project(run.table("contacts"), "email_status", "dm_source"),
        }
    )


def field_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the completeness of the website, company page, profile URL and email columns."""
    run = Run(spark, input_dir, settings=settings)
    return reports.compute_field_coverage(
        {
            "registry_raw": project(
                run.table("registry_raw"), "website", "linkedin_url"
            ),
            "directory_raw": project(
                run.table("directory_raw"), "website", "linkedin_url"
            ),
            "company_master": project(
                build_deduplicated_companies(run), "linkedin_url"
            ),
            "contacts": project(run.table("contacts"), "person_linkedin_url", "email"),
        }
    )


def qualification_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise how many companies and people pass qualification."""
    run = Run(spark, input_dir, settings=settings)
    return reports.qualification_summary(
        people.aggregate_company_staffing(
            load_classified_people(run, build_company_pool(run))
        )
    )


def email_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare email coverage as stored, after the index lookup and after each recovery pass.

    The lead table is built once. Upstream metrics are observed during the two writes that the second pass
    already requires, ``coverage/first_pass`` and ``coverage/second_pass``.
    """
    run = Run(spark, input_dir, settings=settings)
    count_metric = {"contact_count": "count(*)"}
    leads = apply_first_pass(
        run,
        add_columns(
            build_leads_from_contacts(run), old_email="email", old_status="email_status"
        ),
    )
    observed_stored = ObservedDataFrame(
        leads, count_metric | reports.lead_coverage_metrics("old_email", "old_status")
    )
    observed_first_pass = ObservedDataFrame(
        observed_stored.rows,
        count_metric | reports.lead_coverage_metrics() | reports.SEARCH_OUTCOME_METRICS,
    )
    observed_second_pass = ObservedDataFrame(
        second_pass(run), reports.SEARCH_OUTCOME_METRICS
    )
    merged_leads, second_pass_results = run.together(
        lambda: run.warehouse.save(
            "coverage/first_pass",
            observed_first_pass.rows.drop("old_email", "old_status"),
        ),
        lambda: run.warehouse.save("coverage/second_pass", observed_second_pass.rows),
    )
    updated_leads = recovery.upsert_contacts(
        merged_leads,
        recovery.select_best_recovered(second_pass_results, settings.titles),
    )
    return union(
        [
            add_columns(
                observed_stored.report(stage="'stored'"),
                **dict.fromkeys(reports.SEARCH_OUTCOME_METRICS, "0L"),
            ),
            add_columns(
                reports.summarize_lookup_coverage(
                    look_up_contact_emails(run, run.table("contacts"))
                ),
                stage="'lookup'",
            ),
            observed_first_pass.report(stage="'round1'"),
            aggregate(
                updated_leads,
                stage="'round2'",
                **count_metric,
                **reports.lead_coverage_metrics(),
                **observed_second_pass.values(),
            ),
        ]
    )


def alias_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rejected emails by company and email domain, to identify domain aliases worth researching."""
    run = Run(spark, input_dir)
    enriched_contacts = look_up_contact_emails(run, run.table("contacts"))
    rejections = reports.collect_email_rejections(
        enriched_contacts,
        first_pass(run, build_accounts_from_contacts(run)),
        second_pass(run),
    )
    return recovery.find_alias_candidates(
        materialize(rejections), recovery.extract_alias_edges(run.table("web_research"))
    )


def signal_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count lead companies per buying signal and tier."""
    run = Run(spark, input_dir, settings=settings)
    return reports.summarize_signals(with_signals(run, ensure_leads_stored(run)))


def score_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise lead scores and letter tiers, for all contacts and for the final list of primary contacts."""
    score_groups = materialize(
        reports.count_score_groups(
            scored_leads(Run(spark, input_dir, settings=settings))
        )
    )
    return reports.score_summary(
        {
            "contacts": scoring.add_priority(score_groups),
            "companies": scoring.add_priority(
                score_groups.filter("is_primary_contact")
            ),
        }
    )


def lead_funnel(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows and companies at each stage from the raw scrape to a verified email."""
    run = Run(spark, input_dir, settings=settings)
    master = materialize(
        project(
            build_deduplicated_companies(run),
            "domain",
            *companies.COMPLETE_PROFILE_COLUMNS,
        )
    )
    classified_people = load_classified_people(
        run, companies.filter_complete_profiles(master, settings.sites)
    )
    all_people = people.flag_companies(
        materialize(classified_people), company_qualified="is_sales"
    )
    enriched_contacts = look_up_contact_emails(
        run, people.filter_decision_makers(all_people)
    )
    return funnel_of(
        run, load_screened_companies(run), master, all_people, enriched_contacts
    )


def unmatched_research(spark: SparkSession, input_dir: str) -> DataFrame:
    """List manually entered findings that match no lead company, so that they are not silently dropped."""
    run = Run(spark, input_dir)
    return research.find_unmatched_findings(
        run.table("web_research"), build_accounts_from_contacts(run)
    )


def research_name_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest a lead company for each unmatched, probably misspelled, company name in the research findings."""
    run = Run(spark, input_dir)
    accounts = materialize(
        project(build_accounts_from_contacts(run), "domain", "company_name")
    )
    unmatched_findings = research.find_unmatched_findings(
        run.table("web_research"), accounts
    )
    return research.suggest_companies(unmatched_findings, accounts)


def approx_feed_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct companies, profiles and items delivered by the paid feeds."""
    return reports.estimate_feed_cardinality(
        _load_feed_deliveries(Run(spark, input_dir))
    )


def approx_feed_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate ingestion delay quantiles for job postings and posts, to tune lookback windows and refresh rates."""
    return reports.compute_delay_quantiles(_load_feed_deliveries(Run(spark, input_dir)))
