"""End-to-end pipelines, each with a single entry point.

Every stage is checkpointed with a fingerprint of the settings and its input tables. An interrupted run
resumes after its last completed stage, and new input recomputes only the stages that depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import aggregate, add_or_replace_columns, project, union
from leadmill.operators import (
    companies,
    emails,
    people,
    recovery,
    reports,
    research,
    scoring,
)
from leadmill.operators.leads import LEAD_COLUMNS, get_lead_accounts, build_leads
from leadmill.plans.companies import (
    COMPANY_INPUTS,
    master_of,
    build_pool_with_ids,
    load_screened_companies,
    build_deduplicated_companies,
)
from leadmill.plans.exports import (
    ALL_CONTACTS_COLUMNS,
    export_all_contacts,
    export_consolidated,
)
from leadmill.plans.landed import load_responses, load_items
from leadmill.plans.leads import (
    LOOKUP_INPUTS,
    SHEET_PLACEHOLDERS,
    look_up_contact_emails,
    load_stored_lookup,
)
from leadmill.plans.people import (
    PEOPLE_INPUTS,
    identify_provider_people,
    build_pool_and_people,
    quarantine_payloads,
    load_validated_items,
)
from leadmill.plans.recovery import CONTACT_COLUMNS, first_pass, second_pass
from leadmill.plans.reports import funnel_of
from leadmill.plans.run import Run
from leadmill.plans.signals import (
    SIGNAL_INPUTS,
    SignalScope,
    load_matched_items,
    load_tenures,
    with_signals,
)
from leadmill.runtime import materialize
from leadmill.settings import DEFAULTS, Settings
from leadmill.skew import salted_lookup

_RAW_INPUTS = (*COMPANY_INPUTS, *PEOPLE_INPUTS)
_RECOVERY_INPUTS = ("found_people", "web_research", "suffix_rules")

# Break ranking ties by the position of the company's first row, which recovery does not change.
_TIEBREAK_COLUMNS = ["company_ord"]
_RANKED_COLUMNS = """
    rank lead_score tier domain company_name contact_name contact_title contact_seniority
    hiring_signal tech_stack_tier funding_intent new_sales_hire_tier linkedin_post_topic
    qualification_notes email email_status""".split()
_EVIDENCE_OUTPUT_COLUMNS = """
    rank lead_score tier domain company_name contact_name contact_title contact_seniority hiring_signal
    job_count hiring_job_title hiring_date tech_stack_tier funding_intent new_sales_hire_tier
    linkedin_post_topic linkedin_post_url qualification_notes email email_status""".split()
_FIT_OUTPUT_COLUMNS = """
    row_no ord priority_score lead_score lead_score_tier qualification_notes company_name domain
    headcount headcount_min headcount_max revenue_estimate cb_rank company_priority has_sales_leader
    contact_name contact_title contact_seniority contact_linkedin_url email email_status email_source
    is_primary_contact""".split()

# The columns of each CSV file, in order.
FIT_SHEET_COLUMNS = [*LEAD_COLUMNS[1:], *SHEET_PLACEHOLDERS, *companies.FIT_COLUMNS]
_AFTER_HEADCOUNT_INDEX = ALL_CONTACTS_COLUMNS.index("headcount") + 1
FIT_UPLOAD_COLUMNS = [
    *ALL_CONTACTS_COLUMNS[:_AFTER_HEADCOUNT_INDEX],
    *("headcount_min", "headcount_max", "revenue_estimate"),
    *ALL_CONTACTS_COLUMNS[_AFTER_HEADCOUNT_INDEX:],
]


class _StagedInputs(NamedTuple):
    """Screened companies and validated provider items, checkpointed so that each input is read once.

    When two rankings are built, they also share the parsed ``identified`` people and ``tenures``, and the
    email index in ``addresses``.
    """

    companies: DataFrame
    items: DataFrame
    identified: DataFrame | None = None
    tenures: DataFrame | None = None
    addresses: emails.EmailIndex | None = None


class _LeadSheet(NamedTuple):
    """Contacts after email lookup, their lead table, and the fingerprint of their inputs (``basis``)."""

    looked_up: DataFrame
    leads: DataFrame
    basis: str


def _stage_inputs(run: Run) -> _StagedInputs:
    return _StagedInputs(
        *run.together(
            lambda: run.stage(
                "screened_companies",
                COMPANY_INPUTS,
                lambda: load_screened_companies(run),
            ),
            lambda: run.stage(
                "flow/provider_items",
                ["provider_items"],
                lambda: load_validated_items(run),
            ),
        )
    )


def _parse_items(run: Run, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse people and tenures from validated items. Each output row depends only on its source item."""
    return project(
        identify_provider_people(run, items), "identity", *people.SHARED_COLUMNS
    ), load_tenures(run, items)


def _stage_inputs_for_reuse(run: Run) -> _StagedInputs:
    raw = _stage_inputs(run)
    shared_dfs = (
        *_parse_items(run, raw.items),
        *emails.reduce_index(run.table("email_index")),
    )
    identified_df, tenures_df, *index_dfs = run.together(
        *(partial(materialize, df) for df in shared_dfs)
    )
    return raw._replace(
        identified=identified_df,
        tenures=tenures_df,
        addresses=emails.EmailIndex(*index_dfs),
    )


def _add_incremental_rows(
    run: Run, raw: _StagedInputs, incremental_run: Run
) -> _StagedInputs:
    """Extend the staged inputs to cover the full input, screening and parsing only the incremental rows."""
    screened_df, items_df = run.together(
        lambda: run.stage(
            "screened_companies",
            COMPANY_INPUTS,
            lambda: union([raw.companies, load_screened_companies(incremental_run)]),
        ),
        lambda: run.stage(
            "flow/provider_items",
            ["provider_items"],
            lambda: union([raw.items, load_validated_items(incremental_run)]),
        ),
    )
    # Repartition first: the incremental items span few files, and parsing costs far more than the shuffle.
    num_partitions = int(run.spark.conf.get("spark.sql.shuffle.partitions"))
    identified_df, tenures_df = _parse_items(
        incremental_run,
        items_df.filter(incremental_run.inputs.shown("provider_items")).repartition(
            num_partitions, "ord"
        ),
    )
    return _StagedInputs(
        screened_df,
        items_df,
        union([raw.identified, identified_df]),
        union([raw.tenures, tenures_df]),
        raw.addresses,
    )


def _build_sheet(run: Run, looked_up_df: DataFrame, fingerprint: str) -> _LeadSheet:
    leads_df = run.stage(
        "flow/leads",
        [],
        lambda: build_leads(looked_up_df, run.settings.titles),
        fingerprint,
    )
    return _LeadSheet(looked_up_df, leads_df, fingerprint)


def _build_sheet_with_emails(
    run: Run,
    contacts: DataFrame,
    contact_inputs: Sequence[str],
    email_index: emails.EmailIndex | None = None,
) -> _LeadSheet:
    input_tables = (*contact_inputs, *LOOKUP_INPUTS)
    looked_up_df = run.stage(
        "flow/emailed_contacts",
        input_tables,
        lambda: look_up_contact_emails(run, contacts, email_index),
    )
    return _build_sheet(run, looked_up_df, run.inputs.fingerprint(input_tables))


def _build_sheet_from_inputs(run: Run, raw: _StagedInputs) -> _LeadSheet:
    """Build the lead sheet. It needs only the pool with IDs, so it never blocks on the master's duplicate notes."""

    def build_qualified_people() -> DataFrame:
        identified_df = (
            identify_provider_people(run, raw.items)
            if raw.identified is None
            else raw.identified
        )
        pool_df, classified_df = build_pool_and_people(
            run,
            lambda: build_pool_with_ids(
                run, *people.COMPANY_DETAILS, rows=raw.companies
            ),
            identified_df,
        )
        return people.qualify_people(classified_df, pool_df)

    people_df = run.stage("flow/people", _RAW_INPUTS, build_qualified_people)
    contacts_df = run.stage(
        "flow/contacts", _RAW_INPUTS, lambda: people.select_contacts(people_df)
    )
    return _build_sheet_with_emails(run, contacts_df, _RAW_INPUTS, raw.addresses)


def _score_sheet(
    run: Run,
    sheet: _LeadSheet,
    raw: _StagedInputs | None = None,
    remembers: bool = True,
    keeps_matches: bool = False,
) -> DataFrame:
    """Attach signals, apply both recovery passes and score the result."""
    leads_df, fingerprint = sheet.leads, sheet.basis
    items_df, tenures_df = (raw.items, raw.tenures) if raw else (None, None)
    scope = SignalScope(
        "flow/signals", fingerprint, items_df, remembers, keeps_matches, tenures_df
    )
    with_signals_df, first_pass_df, second_pass_df = run.together(
        lambda: run.stage(
            "flow/leads_with_signals",
            SIGNAL_INPUTS,
            lambda: with_signals(run, leads_df, scope=scope),
            fingerprint,
            remembers,
        ),
        lambda: run.stage(
            "flow/first_pass",
            _RECOVERY_INPUTS,
            lambda: first_pass(run, get_lead_accounts(leads_df)),
            fingerprint,
        ),
        lambda: run.stage(
            "flow/second_pass", _RECOVERY_INPUTS, lambda: second_pass(run)
        ),
    )

    def recover_and_score() -> DataFrame:
        best_contacts_df = recovery.select_best_recovered(
            second_pass_df, run.settings.titles
        )
        recovered_df = recovery.upsert_contacts(
            recovery.merge_primary_emails(with_signals_df, first_pass_df),
            best_contacts_df,
        )
        return scoring.score_leads(recovered_df, run.settings.weights)

    input_tables = (*SIGNAL_INPUTS, *_RECOVERY_INPUTS)
    unmatched_df = research.find_unmatched_findings(
        run.table("web_research"), get_lead_accounts(leads_df)
    )
    scored_df, _, _ = run.together(
        lambda: run.stage(
            "flow/scored_leads", input_tables, recover_and_score, fingerprint, remembers
        ),
        lambda: run.report(
            "rejected_emails",
            reports.collect_email_rejections(
                sheet.looked_up, first_pass_df, second_pass_df
            ),
        ),
        lambda: run.report("unmatched_research", unmatched_df),
    )
    return scored_df


def _export_ranked_leads(run: Run, scored_df: DataFrame) -> DataFrame:
    return project(
        export_consolidated(run, scored_df, _TIEBREAK_COLUMNS), *_RANKED_COLUMNS
    )


def _write_master_and_quarantine(run: Run, raw: _StagedInputs) -> None:
    """Write the full company master and the quarantined rows. The leads depend on neither."""
    rejected_df = raw.companies.filter("reject_reason IS NOT NULL")
    run.together(
        lambda: run.stage(
            "company_master", COMPANY_INPUTS, lambda: master_of(run, raw.companies)
        ),
        lambda: run.stage("set_aside/companies", COMPANY_INPUTS, lambda: rejected_df),
        lambda: quarantine_payloads(run, raw.items),
    )


def _run_ranking_pipeline(
    run: Run,
    raw: _StagedInputs | None = None,
    remembers: bool = True,
    keeps_matches: bool = False,
) -> DataFrame:
    raw = raw or _stage_inputs(run)

    def rank_and_export() -> DataFrame:
        sheet = _build_sheet_from_inputs(run, raw)
        scored_df = _score_sheet(run, sheet, raw, remembers, keeps_matches)
        funnel_stages = (
            raw.companies,
            build_deduplicated_companies(run, raw.companies),
            run.warehouse.load("flow/people"),
            sheet.looked_up,
        )
        return run.together(
            lambda: _export_ranked_leads(run, scored_df),
            lambda: export_all_contacts(run, scored_df),
            lambda: run.report("funnel", funnel_of(run, *funnel_stages)),
        )[0]

    return run.together(
        rank_and_export, lambda: _write_master_and_quarantine(run, raw)
    )[0]


def raw_to_lead_sheet(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build qualified leads, with validated emails and a primary contact, from raw companies and people.

    Checkpoints ``screened_companies`` and, under ``flow/``, people, contacts, contacts with emails and leads.
    """
    run = Run(spark, input_dir, output_dir, settings)
    return project(
        _build_sheet_from_inputs(run, _stage_inputs(run)).leads,
        "ord AS contact_no",
        *CONTACT_COLUMNS,
    )


def contacts_to_ranked_leads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the ranked lead list from the contact file via email lookup, signals, recovery and scoring.

    Checkpoints the lead table after each step under ``flow/``. Writes ``exports/consolidated`` and the
    reports ``rejected_emails``, ``unmatched_research`` and ``leads_by_tier``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    return _export_ranked_leads(
        run,
        _score_sheet(
            run, _build_sheet_with_emails(run, run.table("contacts"), ["contacts"])
        ),
    )


def raw_to_ranked_leads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full pipeline from raw companies, people and signals to the ranked lead list.

    Writes the outputs of ``raw_to_lead_sheet`` and ``contacts_to_ranked_leads``, as well as ``company_master``,
    ``exports/all_contacts``, ``reports/funnel``, and the rejected companies and malformed payloads
    under ``set_aside/``. Recency is measured from ``settings.as_of``.
    """
    return _run_ranking_pipeline(Run(spark, input_dir, output_dir, settings))


def landed_to_ranked_leads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest raw provider lines and build the ranked lead list from them together with the stored tables.

    Landed rows are ordered after all stored rows. Writes the outputs of the two ``landed_`` ingest jobs and
    ``raw_to_ranked_leads``, and every matched job posting and profile post as ``job_hits`` and ``post_hits`` under
    ``flow/signals``. A rerun parses only new lines and recomputes only the stages downstream of their tables.
    Signals are derived from the current input only, so the result does not depend on how lines were batched.
    """
    ingest_run = Run(spark, input_dir, output_dir, settings)
    run = Run(spark, input_dir, ingest_run.warehouse.folder.path, settings)
    ingest_run.together(
        lambda: load_items(ingest_run), lambda: load_responses(ingest_run)
    )
    ranked_df = _run_ranking_pipeline(run, remembers=False, keeps_matches=True)

    leads_df = run.warehouse.load("flow/leads_with_signals")
    scope = SignalScope(
        "flow/signals", run.inputs.fingerprint((*_RAW_INPUTS, *LOOKUP_INPUTS))
    )
    job_hits_df, _ = (
        load_matched_items(run, leads_df, scope, name)
        for name in ("job_hits", "post_hits")
    )
    details_df = project(
        leads_df.filter("first_choice"),
        "domain",
        "hiring_job_title",
        "hiring_date",
        "linkedin_post_url",
    )
    details_df = details_df.join(
        aggregate(job_hits_df, ["domain"], job_count="count(*)"), "domain", "left"
    )
    return project(
        add_or_replace_columns(
            ranked_df.join(details_df, "domain"), job_count="coalesce(job_count, 0)"
        ),
        *_EVIDENCE_OUTPUT_COLUMNS,
    )


def ranked_leads_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    since: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh the ranked list and report which accounts were added, removed or changed.

    Writes the outputs of ``raw_to_ranked_leads``, recomputing only the stages with new input, as well as
    ``reports/changed_accounts`` and ``refresh/ranked_leads``, the baseline for the next refresh. The first
    refresh builds its baseline from rows that arrived before ``since``, by default the start of the as-of month.
    Signals are derived from the current input only, so the list always matches a full recompute. A refresh
    with no changes leaves the previous report in place.
    """
    run = Run(spark, input_dir, output_dir, settings)
    baseline_df = run.warehouse.load("refresh/ranked_leads")
    raw = None
    if baseline_df is None:
        baseline_run, incremental_run = run.split(since or settings.month_start)
        raw = _stage_inputs_for_reuse(baseline_run)
        scored_df = _score_sheet(
            baseline_run,
            _build_sheet_from_inputs(baseline_run, raw),
            raw,
            remembers=False,
        )
        baseline_df = run.warehouse.save(
            "refresh/ranked_leads",
            project(
                scoring.rank_primary_contacts(scored_df, _TIEBREAK_COLUMNS),
                *_RANKED_COLUMNS,
            ),
        )
        raw = _add_incremental_rows(run, raw, incremental_run)
    current_df = _run_ranking_pipeline(run, raw, remembers=False)
    diff_df = scoring.diff_rankings(baseline_df, current_df)
    changed_df = materialize(diff_df.filter("change <> 'unchanged'"))
    if not changed_df.isEmpty() or not run.warehouse.paths("reports/changed_accounts"):
        run.report("changed_accounts", changed_df)
    run.warehouse.save("refresh/ranked_leads", current_df)
    return diff_df


def lead_fit_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    from_lookup: bool = False,
) -> DataFrame:
    """Export scored, email-enriched contacts with their company's size range, revenue, rank and priority.

    Writes ``exports/lead_sheet_with_fit`` and ``exports/all_contacts_with_fit``. With ``from_lookup``, it
    reuses the contacts saved by ``email_enrichment`` instead of repeating the email lookup.
    """
    run = Run(spark, input_dir, output_dir, settings)

    def build_leads_with_signals() -> DataFrame:
        if from_lookup:
            sheet = _build_sheet(run, *load_stored_lookup(run))
        else:
            sheet = _build_sheet_with_emails(run, run.table("contacts"), ["contacts"])
        return with_signals(
            run, sheet.leads, scope=SignalScope("flow/signals", sheet.basis)
        )

    leads_df, fit_df = run.together(
        build_leads_with_signals,
        lambda: run.stage(
            "flow/company_fit",
            COMPANY_INPUTS,
            lambda: companies.company_fit(build_deduplicated_companies(run)),
        ),
    )
    scored_df = materialize(
        scoring.score_leads(
            salted_lookup(leads_df, fit_df, ["domain"]), settings.weights
        )
    )
    ranked_df = scoring.rank_contacts(scoring.add_priority(scored_df))
    sheet_df = project(scored_df, *LEAD_COLUMNS, *companies.FIT_COLUMNS)
    run.together(
        lambda: run.warehouse.export(
            "lead_sheet_with_fit", sheet_df, FIT_SHEET_COLUMNS, bom=False
        ),
        lambda: run.warehouse.export(
            "all_contacts_with_fit", ranked_df, FIT_UPLOAD_COLUMNS, bom=False
        ),
    )
    return project(ranked_df, *_FIT_OUTPUT_COLUMNS)
