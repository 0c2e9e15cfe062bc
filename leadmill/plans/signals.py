"""Jobs that detect buying signals and write them to the shared lead table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import add_or_replace_columns, project
from leadmill.operators import hiring, payloads, posts, reports, research, signals
from leadmill.operators.leads import (
    get_lead_accounts,
    select_post_targets,
    select_tenure_targets,
)
from leadmill.operators.signals import (
    COMPANY_SIGNALS,
    HIRING,
    NEW_LEADER,
    POST,
    TECH_STACK,
    Signal,
)
from leadmill.plans.leads import (
    load_current_leads,
    build_accounts_from_contacts,
    build_leads_from_contacts,
    get_leads_fingerprint,
    ensure_leads_stored,
    update_leads,
)
from leadmill.plans.people import quarantine_payloads
from leadmill.plans.run import Run
from leadmill.runtime import materialize
from leadmill.settings import DEFAULTS, Settings
from leadmill.sources.keyed_table import KeyedTable

SIGNAL_INPUTS = ("job_postings", "profile_posts", "provider_items", "web_research")
SIGNAL_NAMES = (*(signal.name for signal in COMPANY_SIGNALS), "funding")

JOB_HIT_COLUMNS = ("ord", "domain", "company_name", "title", "posted_day", "url")
FEED_HIRING_COLUMNS = ("job_count", "hiring_job_title", "hiring_date", "hiring_job_url")
_POST_HIT_COLUMNS = (
    "ord",
    "domain",
    "contact_name",
    "tier",
    "posted_day",
    "url",
    "snippet",
)


class SignalScope(NamedTuple):
    """Output location and options for computing a lead table's signals.

    Attributes:
        folder: Warehouse folder for the signal tables.
        basis: Fingerprint of the inputs that the lead table was built from.
        items: Validated provider items, if already materialized.
        remembers: Whether to retain a new-leader hit until the company has a newer one.
        keeps_matches: Whether to store matches with ``load_matched_items`` and derive signals from them.
        tenures: Role tenures for the provider items, if already parsed.
    """

    folder: str
    basis: str
    items: DataFrame | None = None
    remembers: bool = True
    keeps_matches: bool = False
    tenures: DataFrame | None = None


def _match_job_adverts(run: Run, companies: DataFrame) -> DataFrame:
    recent_adverts = hiring.filter_recent_adverts(
        run.table("job_postings"), run.settings.signals, run.settings.as_of
    )
    return hiring.match_adverts(recent_adverts, hiring.resolve_page_owners(companies))


def _build_job_hits(run: Run, companies: DataFrame) -> DataFrame:
    return project(_match_job_adverts(run, companies), *JOB_HIT_COLUMNS).distinct()


def _load_latest_posts(run: Run, targets: DataFrame | None = None) -> DataFrame:
    rules = run.settings.signals
    deliveries = posts.classify_deliveries(
        run.table("profile_posts"), rules, run.settings.as_of, targets
    )
    return posts.get_latest_posts(posts.dedupe_deliveries(deliveries), rules)


def _build_post_hits(run: Run, leads: DataFrame) -> DataFrame:
    targets = materialize(select_post_targets(leads, run.settings.sites))
    return project(
        posts.match_posts(_load_latest_posts(run, targets), targets), *_POST_HIT_COLUMNS
    )


def load_matched_items(
    run: Run, leads: DataFrame, scope: SignalScope, name: str
) -> DataFrame:
    """Load or build the scope's ``job_hits`` or ``post_hits`` table, tagging each item as stored or landed."""
    input_table, build_hits = {
        "job_hits": (
            "job_postings",
            lambda: _build_job_hits(run, get_lead_accounts(leads)),
        ),
        "post_hits": ("profile_posts", lambda: _build_post_hits(run, leads)),
    }[name]
    return run.stage(
        f"{scope.folder}/{name}",
        [input_table],
        lambda: run.inputs.with_origin(input_table, build_hits()),
        scope.basis,
    )


def load_tenures(run: Run, validated_items: DataFrame | None = None) -> DataFrame:
    """Return each profile's primary role and tenure in months, from ``validated_items`` or else the input table."""
    if validated_items is None:
        validated_items = payloads.validate_payloads(run.table("provider_items"))
    return payloads.role_tenure(
        validated_items, run.settings.titles, run.settings.as_of
    )


def _find_hiring(run: Run, leads: DataFrame, scope: SignalScope) -> DataFrame:
    companies = get_lead_accounts(leads)
    adverts = (
        load_matched_items(run, leads, scope, "job_hits")
        if scope.keeps_matches
        else _match_job_adverts(run, companies)
    )
    research_summary = hiring.summarize_hiring_research(
        run.table("web_research"), companies
    )
    return hiring.merge_hiring(
        research_summary, hiring.select_best_adverts(adverts, run.settings.signals)
    )


def _find_posts(run: Run, leads: DataFrame, scope: SignalScope) -> DataFrame:
    hits = (
        load_matched_items(run, leads, scope, "post_hits")
        if scope.keeps_matches
        else _build_post_hits(run, leads)
    )
    return posts.select_best_posts(hits)


def _find_new_leaders(run: Run, leads: DataFrame, scope: SignalScope) -> DataFrame:
    rules = run.settings.signals
    targets = select_tenure_targets(leads, run.settings.sites, run.settings.titles)
    tenures = load_tenures(run, scope.items) if scope.tenures is None else scope.tenures
    recent_appointments = signals.filter_recent_appointments(tenures, rules)
    hits = signals.get_latest_appointments(
        signals.match_appointments(recent_appointments, targets), rules
    )
    existing_hits = (
        run.warehouse.load(f"{scope.folder}/{NEW_LEADER.name}")
        if scope.remembers
        else None
    )
    return hits if existing_hits is None else signals.upsert_hits(existing_hits, hits)


def _find_tech_stacks(run: Run, companies: DataFrame) -> DataFrame:
    return signals.classify_tech_stacks(
        run.table("web_research"), companies, run.settings.signals
    )


def with_signals(
    run: Run,
    leads: DataFrame,
    refresh: Sequence[str] = SIGNAL_NAMES,
    scope: SignalScope | None = None,
) -> DataFrame:
    """Add the signals named in ``refresh``, plus any missing ones, to stored leads.

    ``scope`` defaults to that of the shared lead table. Each company signal is a stage in the scope's
    folder. Stages run concurrently and are rebuilt only if their own inputs changed since the last run.
    """
    scope = scope or SignalScope("signals", get_leads_fingerprint(run))
    if unknown := set(refresh) - set(SIGNAL_NAMES):
        raise ValueError(f"Unknown signals: {', '.join(sorted(unknown))}")

    # Map each signal to its input tables (besides the leads) and its build function.
    builders = {
        HIRING: (
            ["job_postings", "web_research"],
            lambda: _find_hiring(run, leads, scope),
        ),
        POST: (["profile_posts"], lambda: _find_posts(run, leads, scope)),
        NEW_LEADER: (["provider_items"], lambda: _find_new_leaders(run, leads, scope)),
        TECH_STACK: (
            ["web_research"],
            lambda: _find_tech_stacks(run, get_lead_accounts(leads)),
        ),
    }

    def stage_signal(signal: Signal) -> DataFrame:
        input_tables, build = builders[signal]
        return run.stage(
            f"{scope.folder}/{signal.name}",
            input_tables,
            build,
            scope.basis,
            scope.remembers,
        )

    existing_columns = set(leads.columns)
    signals_to_stage = [
        signal
        for signal in COMPANY_SIGNALS
        if signal.name in refresh or signal.flag not in existing_columns
    ]
    signal_dfs = run.together(
        *(partial(stage_signal, signal) for signal in signals_to_stage)
    )
    enriched_leads = signals.attach_signals(
        leads, dict(zip(signals_to_stage, signal_dfs, strict=True))
    )
    if "funding" in refresh or not existing_columns.issuperset(signals.FUNDING_COLUMNS):
        return signals.add_funding(
            enriched_leads, run.settings.signals, run.settings.as_of
        )
    return enriched_leads


def _apply_signal(
    run: Run, leads: DataFrame, signal: Signal, hits: DataFrame, table_name: str
) -> DataFrame:
    """Save one signal's hits, update the lead table and return the signal for every account."""
    hits = run.warehouse.save(f"signals/{table_name}", hits)
    updated_leads = update_leads(run, signals.attach_signals(leads, {signal: hits}))
    return signals.expand_to_all_accounts(
        hits, get_lead_accounts(updated_leads), signal
    )


def _report_unmatched(run: Run, companies: DataFrame, name: str, *kinds: str) -> None:
    run.report(
        name,
        research.find_unmatched_findings(run.table("web_research"), companies, kinds),
    )


def job_hits(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join recent outbound-sales job adverts to lead companies on company page, never on name."""
    run = Run(spark, input_dir, settings=settings)
    return _build_job_hits(run, build_accounts_from_contacts(run))


def recent_posts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each profile's ten latest posts from the last three months, deduplicating redeliveries."""
    latest_posts = _load_latest_posts(Run(spark, input_dir, settings=settings))
    return project(latest_posts, "ord", "person_key", "post_no", "posted_day", "url")


def post_hits(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the primary contacts' recent posts that show buying intent, tiered by topic."""
    run = Run(spark, input_dir, settings=settings)
    return _build_post_hits(run, build_leads_from_contacts(run))


def role_tenure(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each person's tenure in their primary role, in months, from profile payloads."""
    return load_tenures(Run(spark, input_dir, settings=settings))


def hiring_feed_signal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag companies hiring for outbound sales according to the job feed, and attach their best advert.

    Updates ``leads`` and writes all matched adverts to ``job_hits``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    leads = ensure_leads_stored(run)
    adverts = run.warehouse.save(
        "job_hits", _build_job_hits(run, get_lead_accounts(leads))
    )
    result = _apply_signal(
        run,
        leads,
        HIRING,
        hiring.select_best_adverts(adverts, settings.signals),
        "hiring_feed",
    )
    result = add_or_replace_columns(result, job_count="coalesce(job_count, 0)")
    return project(result, "domain", HIRING.flag, *FEED_HIRING_COLUMNS)


def hiring_signal_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge hiring evidence from web research, the keep list and the job feed by precedence.

    Updates ``leads`` and writes ``reports/unmatched_hiring_research``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    leads = ensure_leads_stored(run)
    companies = get_lead_accounts(leads)
    scope = SignalScope("signals", get_leads_fingerprint(run))
    result, _ = run.together(
        lambda: _apply_signal(
            run, leads, HIRING, _find_hiring(run, leads, scope), HIRING.name
        ),
        lambda: _report_unmatched(
            run, companies, "unmatched_hiring_research", "hiring", "keep"
        ),
    )
    return project(result, "domain", *HIRING.columns)


def post_signal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag companies whose primary contact recently posted about cold email or outbound sales.

    Updates ``leads`` and writes all matched posts to ``post_hits``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    leads = ensure_leads_stored(run)
    hits = run.warehouse.save("post_hits", _build_post_hits(run, leads))
    result = _apply_signal(run, leads, POST, posts.select_best_posts(hits), POST.name)
    return project(result, "domain", *POST.columns)


def new_leader_signal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag companies that appointed a sales leader within the last twelve months.

    Updates ``leads``. Providers miss profiles at random, so a hit that any job has written to
    ``signals/new_leader`` is retained until the company has a new one. Malformed items are
    quarantined in ``set_aside/payloads``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    leads, validated_items = run.together(
        lambda: ensure_leads_stored(run),
        lambda: materialize(payloads.validate_payloads(run.table("provider_items"))),
    )
    hits = _find_new_leaders(
        run, leads, SignalScope("signals", get_leads_fingerprint(run), validated_items)
    )
    result, _ = run.together(
        lambda: _apply_signal(run, leads, NEW_LEADER, hits, NEW_LEADER.name),
        lambda: quarantine_payloads(run, validated_items),
    )
    return project(result, "domain", *NEW_LEADER.columns, "months")


def tech_stack_signal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Attach researched sales tools to companies, tiered by whether they run outbound sequences.

    Updates ``leads`` and writes ``reports/unmatched_tool_research``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    leads = ensure_leads_stored(run)
    companies = get_lead_accounts(leads)
    result, _ = run.together(
        lambda: _apply_signal(
            run, leads, TECH_STACK, _find_tech_stacks(run, companies), TECH_STACK.name
        ),
        lambda: _report_unmatched(run, companies, "unmatched_tool_research", "tools"),
    )
    return project(result, "domain", *TECH_STACK.columns)


def funding_signal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tier each lead's company by funding recency, parsing dates in mixed formats.

    Updates ``leads`` and writes ``reports/funding_intent``, which counts companies per tier.
    """
    run = Run(spark, input_dir, output_dir, settings)
    leads_with_funding = signals.add_funding(
        load_current_leads(run), settings.signals, settings.as_of
    )
    leads = update_leads(run, leads_with_funding)
    run.report(
        "funding_intent",
        reports.counts(leads.filter("is_primary_contact"), "funding_intent"),
    )
    return project(leads, "ord", "domain", *signals.FUNDING_COLUMNS)


def lead_signals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    refresh: Sequence[str] = SIGNAL_NAMES,
) -> DataFrame:
    """Attach all five buying signals to every lead.

    Updates ``leads``. Set ``refresh`` to a subset of hiring, post, new_leader, tech_stack and funding
    to refresh only those signals; the others keep their existing values.
    """
    run = Run(spark, input_dir, output_dir, settings)
    leads = update_leads(run, with_signals(run, ensure_leads_stored(run), refresh))
    signal_columns = (name for signal in COMPANY_SIGNALS for name in signal.columns)
    return project(
        leads,
        "ord",
        "domain",
        "is_primary_contact",
        *signal_columns,
        *signals.FUNDING_COLUMNS,
    )


def hiring_signal_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    weeks: int = 12,
    only_date: date | None = None,
) -> DataFrame:
    """Backfill the job feed's hiring signal at weekly intervals to show when companies started hiring.

    Writes ``hiring_history``, partitioned by date. Pass ``only_date`` to overwrite just that partition.
    """
    run = Run(spark, input_dir, output_dir, settings)
    weekly_dates = [
        settings.as_of - timedelta(weeks=weeks_ago) for weeks_ago in range(weeks)
    ]
    backfill_dates = [only_date] if only_date else weekly_dates
    page_owners = hiring.resolve_page_owners(build_accounts_from_contacts(run))
    history_table = KeyedTable(
        run.warehouse, "hiring_history", ["as_of"], partition_by=["as_of"]
    )
    history_table.upsert(
        hiring.build_hiring_history(
            run.table("job_postings"), page_owners, settings.signals, backfill_dates
        ),
        touched=project(
            spark.range(1), as_of=f"explode({hiring.day_array(backfill_dates)})"
        ),
    )
    weekly_history = history_table.read().filter(
        f"array_contains({hiring.day_array(weekly_dates)}, as_of)"
    )
    columns = (
        "as_of",
        "domain",
        "job_count",
        "hiring_job_title",
        "hiring_date",
        "newly_hiring",
    )
    return project(
        hiring.flag_newly_hiring(weekly_history, min(weekly_dates)), *columns
    )
