"""Compute the new-leader, tech-stack and funding signals, and join any signal to the lead table.

A company signal is a narrow table with one row per domain that has a hit. Signals are independent
of each other, so they can be refreshed separately and in any order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_columns,
    first_per_key,
    lookup,
    project,
    union,
)
from leadmill.functions import dates
from leadmill.functions.sql import case_when, literal_list
from leadmill.functions.text import blank_to_null, pieces
from leadmill.operators.leads import rekey_by_domain, get_latest_findings_by_name
from leadmill.settings import SignalRules
from leadmill.skew import salted_lookup


@dataclass(frozen=True)
class Signal:
    """A company signal's columns in the lead table: a flag, and detail columns that are null when it is false."""

    name: str
    flag: str
    details: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The flag column followed by the detail columns."""
        return (self.flag, *self.details)


HIRING = Signal(
    "hiring",
    "hiring_signal",
    ("hiring_job_title", "hiring_job_url", "hiring_date", "hiring_source"),
)
POST = Signal(
    "post",
    "linkedin_post_signal",
    (
        "linkedin_post_topic",
        "linkedin_post_date",
        "linkedin_post_url",
        "linkedin_post_snippet",
    ),
)
NEW_LEADER = Signal(
    "new_leader",
    "new_sales_hire_signal",
    (
        "new_sales_hire_tier",
        "new_sales_hire_name",
        "new_sales_hire_role",
        "new_sales_hire_start",
    ),
)
TECH_STACK = Signal(
    "tech_stack", "tech_stack_signal", ("tech_stack_tools", "tech_stack_tier")
)
COMPANY_SIGNALS = (HIRING, POST, NEW_LEADER, TECH_STACK)

FUNDING_COLUMNS = ("funding_recency_months", "funding_intent")


def attach_signals(
    leads: DataFrame, hits_by_signal: Mapping[Signal, DataFrame]
) -> DataFrame:
    """Join signals to all of a company's rows, overwriting any existing values for those signals.

    The signal tables are aggregated to one row per domain first, so the leads are joined only once.
    """
    if not hits_by_signal:
        return leads
    columns = [name for signal in hits_by_signal for name in signal.columns]
    company_signals = union(
        project(hits, "domain", *signal.details, **{signal.flag: "true"})
        for signal, hits in hits_by_signal.items()
    )
    if len(hits_by_signal) > 1:
        company_signals = aggregate(
            company_signals, ["domain"], **{name: f"max({name})" for name in columns}
        )
    flags = {
        signal.flag: f"coalesce({signal.flag}, false)" for signal in hits_by_signal
    }
    return add_or_replace_columns(
        salted_lookup(leads.drop(*columns), company_signals, ["domain"]), **flags
    )


def carry_forward_signals(
    leads: DataFrame, previous_leads: DataFrame, rules: SignalRules, as_of: date
) -> DataFrame:
    """Copy the signals of a previous lead table to a new one. Funding, if present, is recomputed per row."""
    previous_columns = set(previous_leads.columns)
    companies = previous_leads.filter("is_primary_contact")
    hits_by_signal = {
        signal: companies.filter(signal.flag)
        for signal in COMPANY_SIGNALS
        if signal.flag in previous_columns
    }
    enriched = attach_signals(leads, hits_by_signal)
    return (
        add_funding(enriched, rules, as_of)
        if previous_columns.issuperset(FUNDING_COLUMNS)
        else enriched
    )


def expand_to_all_accounts(
    hits: DataFrame, companies: DataFrame, signal: Signal
) -> DataFrame:
    """Left join a signal table to all accounts and flag those that have a hit."""
    joined = companies.select("domain").join(
        add_columns(hits, _hit="true"), "domain", "left"
    )
    return add_columns(joined, **{signal.flag: "_hit IS NOT NULL"}).drop("_hit")


def upsert_hits(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert hits by domain, keeping existing hits only for companies that have no update."""
    return union(
        [updates, existing.join(updates.select("domain"), "domain", "left_anti")]
    )


def filter_recent_appointments(tenures: DataFrame, rules: SignalRules) -> DataFrame:
    """Keep people who started their role at most ``rules.med_tenure_months`` months ago."""
    return tenures.filter(f"months <= {rules.med_tenure_months}")


def match_appointments(appointments: DataFrame, targets: DataFrame) -> DataFrame:
    """Inner join appointments to the tracked sales leaders, adding their name and company domain."""
    return lookup(appointments, targets.drop("ord"), ["person_key"], "inner")


def get_latest_appointments(
    hits: DataFrame, rules: SignalRules, *leading_sort_keys: str
) -> DataFrame:
    """Return the most recent appointment per domain with the signal's columns, keeping the first seen on ties.

    ``leading_sort_keys`` take precedence over the default ordering.
    """
    hits = project(
        hits, "domain", "run_id", "ord", "months", "contact_name", "role", "start_text"
    )
    return add_columns(
        first_per_key(hits, ["domain"], [*leading_sort_keys, "months", "ord"]),
        new_sales_hire_tier=f"if(months <= {rules.high_tenure_months}, 'HIGH', 'MED')",
        new_sales_hire_name="contact_name",
        new_sales_hire_role="role",
        new_sales_hire_start="start_text",
    )


def classify_tech_stacks(
    research: DataFrame, companies: DataFrame, rules: SignalRules
) -> DataFrame:
    """Return each researched account's tools and tier: HIGH with an outbound sequencer, MED with only a CRM."""

    def uses_any(tools: tuple[str, ...]) -> str:
        return f"arrays_overlap(_tools, array({literal_list(tool.lower() for tool in tools)}))"

    findings = get_latest_findings_by_name(
        research,
        "tools",
        tech_stack_tools=blank_to_null("tools"),
        _tools=pieces("lower(tools)", ",/"),
        tech_stack_tier=case_when(
            [
                (uses_any(rules.sequencer_tools), "'HIGH'"),
                (uses_any(rules.crm_tools), "'MED'"),
            ]
        ),
    )
    return rekey_by_domain(findings.drop("_tools"), companies)


def add_funding(leads: DataFrame, rules: SignalRules, as_of: date) -> DataFrame:
    """Add the calendar months since each row's last funding, and the intent tier derived from them."""
    return add_columns(
        leads.drop(*FUNDING_COLUMNS),
        _written=dates.normalize_whitespace("last_funding_date"),
        _funded=dates.parse_date("_written", dates.FUNDING_DATE_FORMATS),
        funding_recency_months=dates.months_since(
            "year(_funded)", "month(_funded)", as_of
        ),
        funding_intent=case_when(
            [
                (f"funding_recency_months <= {rules.high_funding_months}", "'HIGH'"),
                (f"funding_recency_months <= {rules.med_funding_months}", "'MED'"),
            ]
        ),
    ).drop("_written", "_funded")
