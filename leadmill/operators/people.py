"""Combine people from the employee feed and the people export, and select decision makers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_pushdown_barrier,
    add_columns,
    first_per_key,
    lookup,
    add_row_number,
    project,
    union,
)
from leadmill.functions.sql import find_first, is_in
from leadmill.functions.text import (
    blank_to_null,
    clean,
    is_not_blank,
    concat_non_null,
    contains_keyword,
)
from leadmill.functions.titles import (
    SALES_LEADER,
    TitleRules,
    role_flags,
    seniority_rank,
)
from leadmill.operators.domains import SuffixList
from leadmill.schemas import SCHEMAS
from leadmill.settings import PeopleSearch
from leadmill.skew import salted_lookup

# Person columns common to the feed and the export.
SHARED_COLUMNS = ("ord", "domain", "full_name", "title", "linkedin_url")

# Company columns joined from the pool onto each person.
COMPANY_DETAILS = (
    "company_name",
    "linkedin_url",
    "website",
    "company_type",
    "country",
    "hq_city",
    "hq_region",
    "headcount_bucket",
    "founded_year",
    "industries_or_category",
    "last_funding_type",
    "last_funding_amount",
    "last_funding_date",
)

# "feed" sorts after "export", so descending order puts feed rows first.
FIRST_SEEN_ORDER = ("source DESC", "ord", "person_no")
COMPANY_ORDER = (
    "company_no IS NULL",
    "company_no",
    "domain",
    "seniority_rank",
    *FIRST_SEEN_ORDER,
)


def get_first_searches(searches: DataFrame) -> DataFrame:
    """Return the first non-empty employee search for each domain."""
    return first_per_key(searches.filter("size(results) > 0"), ["domain"], ["ord"])


def _title_at_searched_company(person_col: str) -> str:
    is_company_job = f"job.company_linkedin_url = company_linkedin_url AND {is_not_blank('job.job_title')}"
    company_job = find_first(f"{person_col}.experiences", f"job -> {is_company_job}")
    latest_title = blank_to_null(f"get({person_col}.experiences, 0).job_title")
    return f"coalesce({company_job}.job_title, {latest_title}, {person_col}.headline)"


def flatten_searches(searches: DataFrame, title_rules: TitleRules) -> DataFrame:
    """Explode search results into one row per person, with their title at the searched company."""
    rank = seniority_rank(_title_at_searched_company("person"), title_rules.discovery)
    searches = add_columns(
        searches, has_vp_of_sales=f"exists(results, person -> {rank} = {SALES_LEADER})"
    )
    people = project(
        searches, "* EXCEPT (results)", "posexplode(results) AS (position, person)"
    )
    fallback_name = concat_non_null(
        " ", clean("person.first_name"), clean("person.last_name")
    )
    return project(
        people.filter("person IS NOT NULL"),
        "ord",
        "domain",
        "has_vp_of_sales",
        "person.job_level",
        person_no="position + 1",
        company_name=clean("company_name"),
        full_name=f"coalesce({clean('person.full_name')}, {fallback_name})",
        title=clean(_title_at_searched_company("person")),
        linkedin_url=clean("person.linkedin_url"),
        location=concat_non_null(
            ", ", clean("person.location.city"), clean("person.location.country_code")
        ),
        seniority_rank=seniority_rank("title", title_rules.discovery),
    )


def add_item_identity(items: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Add the employer's ``domain`` and the ``identity`` key used to deduplicate export items."""
    items = add_columns(
        items, identity="coalesce(linkedin_url, provider_email, payload)"
    )
    return suffixes.add_root_domains(items, domain="company_site")


def dedupe_export_items(items: DataFrame) -> DataFrame:
    """Deduplicate export items by ``identity``, keeping the first occurrence."""
    return first_per_key(items, ["identity"], ["ord"])


def flag_companies(people: DataFrame, /, **conditions: str) -> DataFrame:
    """Add flags that are true on all of a domain's rows if the condition holds for any of them."""
    flags = {name: f"bool_or({condition})" for name, condition in conditions.items()}
    return salted_lookup(people, aggregate(people, ["domain"], **flags), ["domain"])


def select_export_decision_makers(
    items: DataFrame, companies: DataFrame, title_rules: TitleRules
) -> DataFrame:
    """Return export items at the given companies, with company ID, seniority rank and sales-leader flag."""
    ranked = add_columns(
        items, seniority_rank=seniority_rank("title", title_rules.discovery)
    )
    leader_flags = aggregate(
        ranked, ["domain"], has_vp_of_sales=f"bool_or(seniority_rank = {SALES_LEADER})"
    )
    company_lookup = project(companies, "domain", "company_id").join(
        leader_flags, "domain"
    )
    return salted_lookup(ranked, company_lookup, ["domain"], "inner")


def filter_by_company_domain(people: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the people whose domain appears in ``companies``."""
    return lookup(people, companies.select("domain"), ["domain"], "left_semi")


def union_people(feed: DataFrame, export: DataFrame) -> DataFrame:
    """Union both sources into one schema, tagged by ``source``. Emails from the export are dropped."""
    combined = union(
        [
            project(
                feed, *SHARED_COLUMNS, "person_no", "company_name", source="'feed'"
            ),
            project(export, *SHARED_COLUMNS, person_no="1", source="'export'"),
        ]
    )
    return combined.withColumnRenamed("linkedin_url", "person_linkedin_url")


def select_search_candidates(
    feed: DataFrame, items: DataFrame, pool: DataFrame, search: PeopleSearch
) -> DataFrame:
    """Filter bulk data to the people who match each provider's decision-maker search criteria."""
    feed = feed.filter(is_in("job_level", search.feed_levels))
    items = items.filter(
        f"{is_in('seniority', search.export_seniorities)} AND {contains_keyword('title', search.export_titles)}"
    )
    companies = project(pool, "domain", "searchable")
    candidates = salted_lookup(
        union_people(feed, items), companies, ["domain"], "inner"
    )
    return candidates.filter("searchable OR source = 'export'")


def classify_people(
    feed: DataFrame, export: DataFrame, title_rules: TitleRules
) -> DataFrame:
    """Deduplicate people by domain and name, preferring the feed, and add seniority rank and role flags."""
    people = union_people(feed, export).filter(is_not_blank("domain"))
    flags = role_flags("title", title_rules)
    classified = add_columns(
        first_per_key(people, ["domain", "full_name"], FIRST_SEEN_ORDER),
        seniority_rank=seniority_rank("title", title_rules.qualify),
        **flags,
    )
    return add_pushdown_barrier(classified, *flags)


def qualify_people(classified: DataFrame, pool: DataFrame) -> DataFrame:
    """Add ``company_qualified`` (true if any employee is in sales) and left-join company details from the pool."""
    profiles = project(pool, "domain", "company_no", "company_id", *COMPANY_DETAILS)
    profiles = profiles.withColumnsRenamed(
        {"linkedin_url": "company_linkedin_url", "company_name": "_pool_name"}
    )
    companies = aggregate(classified, ["domain"], company_qualified="bool_or(is_sales)")
    people = salted_lookup(
        classified, companies.join(profiles, "domain", "left"), ["domain"]
    )
    return add_or_replace_columns(
        people, company_name="coalesce(company_name, _pool_name)"
    ).drop("_pool_name")


def filter_decision_makers(qualified: DataFrame) -> DataFrame:
    """Return eligible contacts at qualified companies, with email columns initialized to null."""
    contacts = qualified.filter("company_qualified AND is_contact")
    return add_columns(contacts, email="string(NULL)", email_status="string(NULL)")


def select_contacts(qualified: DataFrame) -> DataFrame:
    """Return decision makers in the contacts schema, numbered with the top-ranked companies first."""
    contacts = add_or_replace_columns(
        add_row_number(filter_decision_makers(qualified), COMPANY_ORDER, "contact_no"),
        ord="contact_no",
        headcount="headcount_bucket",
        industries="industries_or_category",
        dm_source="source",
    )
    return project(contacts, *SCHEMAS["contacts"].names)


def aggregate_company_staffing(classified: DataFrame) -> DataFrame:
    """Count people by role and seniority for each domain, and flag whether the company qualifies."""
    return aggregate(
        classified,
        ["domain"],
        people="count(*)",
        sales_people="count_if(is_sales)",
        company_qualified="bool_or(is_sales)",
        has_leader=f"bool_or(seniority_rank = {SALES_LEADER})",
        excluded_vps="count_if(excluded_vp_sales)",
        contact_count="if(bool_or(is_sales), count_if(is_contact), 0)",
        **{
            f"rank_{rank}": f"if(bool_or(is_sales), count_if(is_contact AND seniority_rank = {rank}), 0)"
            for rank in (1, 2, 3)
        },
    )


def find_companies_without_contacts(
    classified: DataFrame, pool: DataFrame
) -> DataFrame:
    """Return qualified companies where the contact rules exclude every person."""
    without_contacts = aggregate_company_staffing(classified).filter(
        "company_qualified AND contact_count = 0"
    )
    with_ids = without_contacts.join(
        project(pool, "domain", "company_id"), "domain", "left"
    )
    return project(with_ids, "domain", "company_id", "people", "excluded_vps")
