"""Build the hiring signal, which identifies companies recruiting for outbound sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_pushdown_barrier,
    add_columns,
    first_per_key,
    project,
)
from leadmill.functions.dates import parse_iso_date
from leadmill.functions.sql import literal_list
from leadmill.functions.text import blank_to_null, is_not_blank, contains_keyword
from leadmill.functions.urls import company_key
from leadmill.operators.leads import rekey_by_domain
from leadmill.settings import SignalRules
from leadmill.skew import salted_lookup


def resolve_page_owners(companies: DataFrame) -> DataFrame:
    """Deduplicate accounts by company key, keeping the last listed when several share a page."""
    owners = first_per_key(
        add_pushdown_barrier(companies, "company_key"),
        ["company_key"],
        ["company_ord DESC"],
    )
    return project(owners, "company_key", "domain", "company_name")


def filter_recent_adverts(
    adverts: DataFrame, rules: SignalRules, *as_of_dates: date
) -> DataFrame:
    """Return outbound-sales adverts in the lookback range covering all given dates. Duplicates are kept."""
    start_date = min(as_of_dates) - timedelta(days=rules.job_days)
    # Compare the ISO string rather than the parsed date so that Parquet can skip row groups.
    is_recent = f"posted_date >= '{start_date}' AND posted_date < '{max(as_of_dates) + timedelta(days=1)}'"
    recent_adverts = project(
        adverts.filter(
            f"{is_recent} AND {contains_keyword('title', rules.job_titles)}"
        ),
        "ord",
        "title",
        "landed_at",
        posted_day=parse_iso_date("posted_date"),
        url=blank_to_null("url"),
        company_key=company_key("company_url"),
    )
    return add_pushdown_barrier(recent_adverts, "posted_day", "company_key").dropna(
        subset=["posted_day", "company_key"]
    )


def match_adverts(recent_adverts: DataFrame, owners: DataFrame) -> DataFrame:
    """Join adverts to accounts on company key, because the advertised company name is unreliable."""
    return salted_lookup(recent_adverts, owners, ["company_key"], "inner").drop(
        "company_key"
    )


def advert_sort_key(rules: SignalRules) -> str:
    """Return a struct expression whose maximum is the best advert: core title, then latest, then first seen."""
    is_core = contains_keyword("title", rules.core_job_titles)
    return f"struct({is_core} AS is_core, posted_day, ~ord AS earliness, title, url)"


def advert_details(best_advert: str) -> dict[str, str]:
    """Return the hiring signal's column expressions, read from an ``advert_sort_key`` struct."""
    return {
        "hiring_job_title": f"{best_advert}.title",
        "hiring_date": f"{best_advert}.posted_day",
        "hiring_job_url": f"{best_advert}.url",
        "hiring_source": "'feed'",
    }


def select_best_adverts(
    matched_adverts: DataFrame, rules: SignalRules, keys: Sequence[str] = ("domain",)
) -> DataFrame:
    """Return the distinct advert count and the details of the best advert for each key."""
    best_adverts = aggregate(
        matched_adverts,
        keys,
        job_count="count(DISTINCT ord)",
        best=f"max({advert_sort_key(rules)})",
    )
    return project(best_adverts, *keys, "job_count", **advert_details("best"))


def summarize_hiring_research(research: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the latest ``finding`` and the ``keep`` flag for each manually researched account."""
    hiring_research = research.filter(
        f"kind IN ('hiring', 'keep') AND {is_not_blank('company_name')}"
    )
    by_name = aggregate(
        hiring_research,
        ["company_name"],
        keep="bool_or(kind = 'keep')",
        finding="max_by(struct(job_title, job_url, found_on), if(kind = 'hiring', ord, NULL))",
    )
    return rekey_by_domain(by_name, companies)


def merge_hiring(research_summary: DataFrame, feed_signals: DataFrame) -> DataFrame:
    """Return the accounts confirmed as hiring by research. The feed adds details but cannot confirm an account."""

    def finding_or_feed(finding_field: str, feed_column: str) -> str:
        return f"if(finding IS NULL, {feed_column}, {blank_to_null(f'finding.{finding_field}')})"

    return project(
        research_summary.join(feed_signals, "domain", "left"),
        "domain",
        "hiring_date",
        hiring_job_title=finding_or_feed("job_title", "hiring_job_title"),
        hiring_job_url=finding_or_feed("job_url", "hiring_job_url"),
        hiring_source=f"if(keep, 'feed', {blank_to_null('finding.found_on')})",
    )


def day_array(days: Sequence[date]) -> str:
    """Return a SQL array of the distinct dates in ascending order."""
    return f"array({literal_list(sorted(set(days)))})"


def build_hiring_history(
    adverts: DataFrame, owners: DataFrame, rules: SignalRules, days: Sequence[date]
) -> DataFrame:
    """Compute the feed's point-in-time hiring signal for each date in a single pass over the adverts.

    An advert counts only from the date it landed, so late-arriving data does not change earlier snapshots.
    """
    is_active_on_day = f"datediff(day, posted_day) BETWEEN 0 AND {rules.job_days} AND date(landed_at) <= day"
    matched_adverts = add_columns(
        match_adverts(filter_recent_adverts(adverts, rules, *days), owners),
        as_of=f"explode(filter({day_array(days)}, day -> {is_active_on_day}))",
    )
    return select_best_adverts(matched_adverts, rules, ["as_of", "domain"])


def flag_newly_hiring(history: DataFrame, earliest_date: date) -> DataFrame:
    """Add ``newly_hiring``: true if there was no signal a week earlier, and null on the earliest date."""
    # A domain has one row per date, so the window partitions are small.
    previous_date = "lag(as_of) OVER (PARTITION BY domain ORDER BY as_of)"
    is_new = f"NOT ({previous_date} <=> date_sub(as_of, 7))"
    return add_columns(
        history, newly_hiring=f"if(as_of > DATE '{earliest_date}', {is_new}, NULL)"
    )
