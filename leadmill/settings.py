"""User-configurable pipeline settings, as frozen dataclasses with working defaults.

Derive variants with ``dataclasses.replace``, for example ``replace(DEFAULTS, as_of=date.today())``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, is_dataclass, replace
from datetime import date, datetime
from typing import Any

from leadmill.functions.text import KeywordSet
from leadmill.functions.titles import TitleRules


@dataclass(frozen=True)
class IdealCustomer:
    """Ideal customer profile (ICP) criteria. Revenue only affects priority; it never disqualifies a company."""

    countries: tuple[str, ...] = ("US", "UK", "CA", "AU")
    min_headcount: int = 11
    max_headcount: int = 200
    min_revenue: int = 500_000
    max_revenue: int = 20_000_000
    min_reviews: int = 5
    shortlist_size: int = 180


@dataclass(frozen=True)
class Sites:
    """Hostnames of the sites that the data comes from or links to."""

    registry: str = "registry.test"
    directory: str = "directory.test"
    network: str = "worknet.test"
    facebook: tuple[str, ...] = ("friendfold.test",)
    twitter: tuple[str, ...] = ("chirpline.test", "x.test")
    instagram: tuple[str, ...] = ("snapgrove.test",)
    # Identifies the directory's own social accounts, which appear on every agency profile.
    directory_brand: str = "directory"


@dataclass(frozen=True)
class Category:
    """An agency category with its listing URL marker and agency quotas."""

    name: str
    url_marker: str
    company_type: str
    target: int
    country_limit: int


CATEGORIES = (
    Category(
        "digital-marketing", "digital-marketing", "Digital Marketing Agency", 1600, 400
    ),
    Category("lead-generation", "lead-generation", "Lead Generation Agency", 1600, 400),
    Category("sales-consulting", "sales-outsourcing", "Sales Consulting", 800, 200),
)


@dataclass(frozen=True)
class PeopleSearch:
    """Seniority and title filters that the decision-maker search uses for each people provider."""

    feed_levels: tuple[str, ...] = ("C-Team", "VP", "Director", "Manager")
    export_seniorities: tuple[str, ...] = (
        "owner",
        "founder",
        "c_suite",
        "vp",
        "head",
        "director",
        "manager",
    )
    export_titles: KeywordSet = KeywordSet(
        (
            "founder",
            "ceo",
            "head of sales",
            "vp sales",
            "vp of sales",
            "sales director",
            "head of growth",
            "vp growth",
            "revops manager",
            "revenue operations manager",
        )
    )


@dataclass(frozen=True)
class SignalRules:
    """Lookback windows and keyword lists for the five buying signals."""

    job_days: int = 30
    job_titles: KeywordSet = KeywordSet(
        (
            "sales development representative",
            "business development representative",
            "sdr",
            "bdr",
            "outbound",
            "growth",
            "gtm",
            "go to market",
        )
    )
    core_job_titles: KeywordSet = KeywordSet(
        (
            "sdr",
            "bdr",
            "outbound",
            "sales development",
            "business development representative",
        )
    )

    post_months: int = 3
    posts_per_profile: int = 10
    high_post_topics: KeywordSet = KeywordSet(
        (
            "cold email",
            "cold outreach",
            "cold call",
            "deliverabilit",
            "email warm",
            "email sequenc",
            "inbox placement",
            "spam folder",
            "sender reputation",
            "domain reputation",
            "bounce rate",
            "open rate",
            "reply rate",
            "land in the inbox",
            "primary inbox",
        )
    )
    med_post_topics: KeywordSet = KeywordSet(
        (
            "prospect",
            "pipeline generation",
            "lead generation",
            "sales engagement",
            "sales development",
            "sales cadence",
            "scaling sales",
            "scaling outbound",
            "book meetings",
            "booking meetings",
            "book more meetings",
            "booking more meetings",
            "go to market",
            "go to-market",
            "go-to market",
            "go-to-market",
            "outreach sequence",
        ),
        words=("outbound", "sdr", "bdr", "gtm"),
    )

    high_tenure_months: int = 6
    med_tenure_months: int = 12

    high_funding_months: int = 12
    med_funding_months: int = 24

    sequencer_tools: tuple[str, ...] = (
        "Sendlark",
        "Cadenzo",
        "Reachwick",
        "Mailtrellis",
        "Pitchloom",
        "Dripvane",
    )
    crm_tools: tuple[str, ...] = ("Dealnook", "Clientorium", "Callmarrow", "Tablewren")


@dataclass(frozen=True)
class TierPoints:
    """Points for a signal's HIGH and MED tiers."""

    high: int
    med: int


@dataclass(frozen=True)
class ScoreWeights:
    """Lead score weights: up to 55 points for intent and up to 45 for fit."""

    hiring: int = 15
    tech_stack: TierPoints = TierPoints(12, 4)
    new_leader: TierPoints = TierPoints(10, 6)
    funding: TierPoints = TierPoints(8, 4)
    post: TierPoints = TierPoints(10, 3)
    email: int = 15
    sales_leader: int = 20
    founder: int = 15
    sales_growth: int = 15
    other_seniority: int = 5
    company_has_leader: int = 10
    cap: int = 100


@dataclass(frozen=True)
class Settings:
    """All parameters of a run. Recency is always measured from ``as_of``, never from the system clock."""

    as_of: date = date(2026, 9, 11)
    customer: IdealCustomer = IdealCustomer()
    sites: Sites = Sites()
    categories: tuple[Category, ...] = CATEGORIES
    search: PeopleSearch = PeopleSearch()
    titles: TitleRules = TitleRules()
    signals: SignalRules = SignalRules()
    weights: ScoreWeights = ScoreWeights()
    # Options for streaming file sources. They affect micro-batching but not results, so they are
    # excluded from the repr used to fingerprint completed stages.
    stream_options: Mapping[str, str] = field(
        default_factory=lambda: {"maxBytesPerTrigger": str(256 * 2**30)}, repr=False
    )
    # Bucket count for new keyed tables, at most 1024. Also has no effect on results. Use one bucket per few GB.
    store_buckets: int = field(default=8, repr=False)

    @property
    def month_start(self) -> datetime:
        """Midnight on the first day of the ``as_of`` month."""
        return datetime(self.as_of.year, self.as_of.month, 1)


DEFAULTS = Settings()


def apply_overrides(current: Any, overrides: Any) -> Any:
    """Return the settings, or a nested setting, with parsed JSON overrides applied recursively.

    An object overrides only the fields it names. A list replaces the whole list, converting each entry.
    """
    if is_dataclass(current):
        return replace(
            current,
            **{
                name: apply_overrides(getattr(current, name), value)
                for name, value in overrides.items()
            },
        )
    if isinstance(current, date):
        return date.fromisoformat(overrides)
    if isinstance(current, tuple):
        return tuple(
            _coerce_entry(current[0] if current else None, entry) for entry in overrides
        )
    return overrides


def _coerce_entry(example: Any, data: Any) -> Any:
    if is_dataclass(example):
        return type(example)(
            **{
                name: apply_overrides(getattr(example, name), value)
                for name, value in data.items()
            }
        )
    return (
        tuple(map(_coerce_entry, example, data)) if isinstance(example, tuple) else data
    )
