"""Jobs that score the lead table and export it as ranked CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import add_row_number, project, sort
from leadmill.operators import recovery, reports, scoring
from leadmill.plans.leads import ensure_leads_stored
from leadmill.plans.run import Run
from leadmill.plans.signals import with_signals
from leadmill.runtime import materialize
from leadmill.settings import DEFAULTS, Settings

# The columns of each CSV file, in order.
CONSOLIDATED_COLUMNS = """
    rank lead_score tier company_name domain website company_type country hq_city hq_region
    headcount founded_year last_funding_type last_funding_amount last_funding_date
    company_linkedin_url contact_name contact_title contact_seniority contact_linkedin_url
    hiring_signal hiring_job_title hiring_source hiring_job_url tech_stack_signal tech_stack_tier
    tech_stack_tools funding_intent new_sales_hire_signal new_sales_hire_tier new_sales_hire_role
    linkedin_post_signal linkedin_post_topic linkedin_post_date linkedin_post_url
    qualification_notes email email_status""".split()
FINAL_COLUMNS = """
    rank priority_score lead_score company_name domain website company_type country headcount
    founded_year last_funding_type last_funding_amount last_funding_date company_linkedin_url
    contact_name contact_title contact_seniority contact_linkedin_url email email_status
    hiring_signal hiring_job_title hiring_source tech_stack_tier tech_stack_tools funding_intent
    new_sales_hire_tier new_sales_hire_role linkedin_post_topic linkedin_post_url lead_score_tier
    qualification_notes""".split()
ALL_CONTACTS_COLUMNS = """
    priority_score lead_score lead_score_tier qualification_notes company_name domain website
    company_type country hq_city hq_region headcount founded_year industries company_linkedin_url
    last_funding_type last_funding_amount last_funding_date has_sales_leader contact_name
    contact_title contact_seniority contact_linkedin_url email email_status email_source
    is_primary_contact dm_source hiring_signal hiring_job_title hiring_source hiring_job_url
    tech_stack_signal tech_stack_tier tech_stack_tools funding_intent funding_recency_months
    new_sales_hire_signal new_sales_hire_tier new_sales_hire_role new_sales_hire_start
    linkedin_post_signal linkedin_post_topic linkedin_post_date linkedin_post_url
    linkedin_post_snippet""".split()

SCORE_COLUMNS = (
    "ord",
    "domain",
    "is_primary_contact",
    "lead_score",
    "qualification_notes",
)
_GAP_COLUMNS = """
    gap_no ord priority_score lead_score lead_score_tier company_name domain website contact_name
    contact_title contact_seniority contact_linkedin_url qualification_notes""".split()
_TOP_ACCOUNT_COLUMNS = """
    rank domain ord company_name contact_name is_primary_contact lead_score hiring_signal
    tech_stack_tier funding_intent new_sales_hire_tier linkedin_post_topic""".split()


def scored_leads(run: Run) -> DataFrame:
    """Return the shared lead table with current signals and scores."""
    return scoring.score_leads(
        with_signals(run, ensure_leads_stored(run)), run.settings.weights
    )


def export_consolidated(
    run: Run,
    scored_df: DataFrame,
    tiebreak_order: Sequence[str] = scoring.TIEBREAK_ORDER,
) -> DataFrame:
    """Write the ranked primary contacts and the count per tier, and return the exported rows."""
    ranked_df = project(
        scoring.rank_primary_contacts(scored_df, tiebreak_order), *CONSOLIDATED_COLUMNS
    )
    run.together(
        lambda: run.warehouse.export(
            "consolidated", ranked_df, CONSOLIDATED_COLUMNS, bom=True
        ),
        lambda: run.report("leads_by_tier", reports.summarize_tiers(ranked_df)),
    )
    return ranked_df


def export_all_contacts(run: Run, materialized_scores_df: DataFrame) -> DataFrame:
    """Write the all-contacts upload file and its score report, and return the exported rows."""
    ranked_df = scoring.rank_contacts(scoring.add_priority(materialized_scores_df))
    with run.reporting(
        "all_contacts",
        ranked_df,
        reports.SCORE_DISTRIBUTION_METRICS | reports.LETTER_TIER_METRICS,
    ) as observed_df:
        run.warehouse.export(
            "all_contacts", observed_df, ALL_CONTACTS_COLUMNS, bom=False
        )
    return project(ranked_df, "row_no", "ord", *ALL_CONTACTS_COLUMNS)


def lead_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every lead from 0 to 100 on intent and fit, and explain each score in notes.

    Writes ``scored_leads``, highest score first, and ``reports/score_spread`` from metrics collected during that write.
    """
    run = Run(spark, input_dir, output_dir, settings)
    with run.reporting(
        "score_spread",
        sort(scored_leads(run), scoring.SCORE_ORDER),
        reports.SCORE_DISTRIBUTION_METRICS,
    ) as observed_df:
        scored_df = run.warehouse.save("scored_leads", observed_df)
    return project(scored_df, *SCORE_COLUMNS)


def consolidated_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export one ranked primary contact per company, with a 70-100 score, tier, signals and email.

    Writes the CSV ``exports/consolidated`` and ``reports/leads_by_tier``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    return export_consolidated(run, scored_leads(run))


def final_lead_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the best lead per company with its raw score, rescaled score and letter tier.

    Writes the CSV ``exports/final_leads``. Score, tier and email coverage metrics are collected
    during that write and saved as ``reports/final_leads``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    ranked_df = scoring.rank_companies(
        scoring.select_best_lead_per_company(scored_leads(run))
    )
    metrics = (
        reports.SCORE_DISTRIBUTION_METRICS
        | reports.LETTER_TIER_METRICS
        | reports.company_coverage_metrics()
    )
    with run.reporting("final_leads", ranked_df, metrics) as observed_df:
        run.warehouse.export("final_leads", observed_df, FINAL_COLUMNS, bom=True)
    return project(ranked_df, *FINAL_COLUMNS)


def all_contacts_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export every scored contact with all signals, for upload to an outreach tool.

    Writes ``exports/all_contacts``. Score and tier metrics are collected during that write and saved as
    ``reports/all_contacts``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    return export_all_contacts(run, materialize(scored_leads(run)))


def email_gap_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the primary contact of every company that has no email, for an external email search.

    Writes ``exports/email_gaps``, highest score first, with the schema and score scale of the all-contacts file.
    """
    run = Run(spark, input_dir, output_dir, settings)
    contacts_df = scoring.add_priority(materialize(scored_leads(run)))
    gaps_df = recovery.select_gap_contacts(
        contacts_df, recovery.gap_companies(contacts_df)
    )
    gaps_df = add_row_number(
        gaps_df.filter("is_primary_contact"), scoring.SCORE_ORDER, "gap_no"
    )
    run.warehouse.export("email_gaps", gaps_df, ALL_CONTACTS_COLUMNS, bom=False)
    return project(gaps_df, *_GAP_COLUMNS)


def top_accounts(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    size: int = 15,
) -> DataFrame:
    """Return the top accounts, ranked by their highest-scoring contact, primary or not."""
    scored_df = scored_leads(Run(spark, input_dir, settings=settings))
    return project(scoring.select_top_accounts(scored_df, size), *_TOP_ACCOUNT_COLUMNS)
