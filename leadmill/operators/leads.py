"""Build the lead table and the derived views used for signal matching and email recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_pushdown_barrier,
    add_columns,
    first_per_key,
    lookup,
    project,
)
from leadmill.functions.sql import coalesce, literal
from leadmill.functions.text import blank_to_null, clean, is_not_blank, contains_keyword
from leadmill.functions.titles import (
    SALES_LEADER,
    SENIORITY_LABELS,
    TitleRules,
    seniority_label,
    seniority_rank,
)
from leadmill.functions.urls import company_key, person_key
from leadmill.settings import Sites
from leadmill.skew import salted_lookup

LEAD_COLUMNS = (
    "ord",
    "domain",
    "company_name",
    "website",
    "company_type",
    "country",
    "hq_city",
    "hq_region",
    "headcount",
    "founded_year",
    "industries",
    "company_linkedin_url",
    "last_funding_type",
    "last_funding_amount",
    "last_funding_date",
    "has_sales_leader",
    "contact_name",
    "contact_title",
    "contact_seniority",
    "contact_linkedin_url",
    "email",
    "email_status",
    "email_source",
    "dm_source",
    "is_primary_contact",
)
_COPIED_TEXT_COLUMNS = (
    "company_name",
    "website",
    "company_type",
    "country",
    "hq_city",
    "hq_region",
    "headcount",
    "industries",
    "company_linkedin_url",
    "last_funding_type",
    "last_funding_amount",
    "last_funding_date",
    "dm_source",
)
# Maps the lead table's contact columns to expressions over the input tables' person columns.
PERSON_COLUMNS = {
    "contact_name": blank_to_null("full_name"),
    "contact_title": blank_to_null("title"),
    "contact_linkedin_url": blank_to_null("person_linkedin_url"),
}


def build_leads(contacts: DataFrame, titles: TitleRules) -> DataFrame:
    """Build the ``LEAD_COLUMNS`` for every contact, with one primary contact per company domain.

    The primary contact is chosen by having an email, then by seniority, then by input order.
    Three extra columns stay unchanged when email recovery adds contacts and reassigns the primary:
    ``origin`` distinguishes input contacts from added ones, ``company_ord`` is the ``ord`` of the
    company's first row, and ``first_choice`` flags the primary contact chosen here.
    """
    leads = project(
        contacts,
        "ord",
        "domain",
        "founded_year",
        **{name: blank_to_null(name) for name in _COPIED_TEXT_COLUMNS},
        **PERSON_COLUMNS,
        email=clean("email"),
        email_status=f"if({is_not_blank('email')}, {blank_to_null('email_status')}, NULL)",
        _rank=seniority_rank("title", titles.qualify),
    )
    # A scalar min per priority tier allows a hash aggregate; a min over structs would require a sort.
    min_ord_per_tier = (
        f"min(if(email {null_check} AND _rank = {rank}, ord, NULL))"
        for null_check in ("IS NOT NULL", "IS NULL")
        for rank in sorted(SENIORITY_LABELS)
    )
    companies = aggregate(
        leads,
        ["domain"],
        company_ord="min(ord)",
        has_sales_leader=f"bool_or(_rank = {SALES_LEADER})",
        _primary_ord=coalesce(min_ord_per_tier),
    )
    return project(
        salted_lookup(leads, companies, ["domain"]),
        "* EXCEPT (_rank, _primary_ord)",
        origin="'contacts'",
        contact_seniority=seniority_label("_rank"),
        email_source="if(email IS NULL, NULL, 'index')",
        is_primary_contact="ord = _primary_ord",
        first_choice="ord = _primary_ord",
    )


def _project_accounts(first_rows: DataFrame) -> DataFrame:
    return project(
        first_rows,
        "domain",
        company_ord="ord",
        company_name=blank_to_null("company_name"),
        company_key=company_key("company_linkedin_url"),
    )


def get_contact_accounts(contacts: DataFrame) -> DataFrame:
    """Return one account per domain, using the name and company key of its first row; later rows may differ."""
    return _project_accounts(first_per_key(contacts, ["domain"], ["ord"]))


def get_lead_accounts(leads: DataFrame) -> DataFrame:
    """Derive the ``get_contact_accounts`` result from a lead table. No shuffle is needed if the table is stored."""
    return _project_accounts(leads.filter("origin = 'contacts' AND ord = company_ord"))


def get_latest_findings_by_name(
    findings: DataFrame, kind: str, /, **columns: str
) -> DataFrame:
    """Select ``columns`` from the latest finding of a kind per company name, since later entries are corrections."""
    named_findings = findings.filter(
        f"kind = {literal(kind)} AND {is_not_blank('company_name')}"
    )
    return project(
        first_per_key(named_findings, ["company_name"], ["ord DESC"]),
        "company_name",
        **columns,
    )


def rekey_by_domain(by_name: DataFrame, companies: DataFrame) -> DataFrame:
    """Re-key a table with one row per company name by domain, joining to every account with that exact name."""
    account_names = project(companies, "domain", "company_name")
    return lookup(account_names, by_name, ["company_name"], "inner").drop(
        "company_name"
    )


def _filter_with_person_key(leads: DataFrame, sites: Sites) -> DataFrame:
    url_column = "contact_linkedin_url"
    with_profile = leads.filter(
        f"contains(lower({url_column}), {literal(f'{sites.network}/in')})"
    )
    keyed = add_pushdown_barrier(
        add_columns(with_profile, person_key=person_key(url_column)), "person_key"
    )
    return keyed.filter("person_key IS NOT NULL")


def _dedupe_by_person_key(targets: DataFrame) -> DataFrame:
    targets = project(targets, "person_key", "ord", "domain", "contact_name")
    return first_per_key(targets, ["person_key"], ["ord DESC"])


def select_post_targets(leads: DataFrame, sites: Sites) -> DataFrame:
    """Select the profiles to monitor for posts: ``first_choice`` contacts, deduplicated by person key."""
    return _dedupe_by_person_key(
        _filter_with_person_key(leads.filter("first_choice"), sites)
    )


def select_tenure_targets(
    leads: DataFrame, sites: Sites, titles: TitleRules
) -> DataFrame:
    """Select the profiles to monitor for tenure: sales leaders in the input contacts, deduplicated by person key."""
    leaders = leads.filter(
        f"origin = 'contacts' AND {contains_keyword('contact_title', titles.leader)}"
    )
    return _dedupe_by_person_key(
        first_per_key(
            _filter_with_person_key(leaders, sites), ["contact_linkedin_url"], ["ord"]
        )
    )
