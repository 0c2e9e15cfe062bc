"""Recover missing emails: build retry worklists and merge external search results into the leads.

The first pass returns an email for a company's primary contact. The second pass returns any people
at the company, and the highest-ranked one becomes its primary contact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_pushdown_barrier,
    add_columns,
    first_per_key,
    concat_in_blocks,
    concat_ordered,
    lookup,
    project,
    union,
)
from leadmill.functions.sql import case_when, is_in, literal_list
from leadmill.functions.text import blank_to_null, clean, is_not_blank
from leadmill.functions.titles import OTHER, TitleRules, seniority_label, seniority_rank
from leadmill.functions.urls import person_key
from leadmill.operators.domains import SuffixList
from leadmill.operators.leads import (
    PERSON_COLUMNS,
    get_lead_accounts,
    rekey_by_domain,
    get_latest_findings_by_name,
)
from leadmill.operators.people import flag_companies
from leadmill.skew import SaltedKeys, salted_lookup

RECOVERED_STATUS = "VALID (recovery)"

_ALTERNATE_LABEL = (
    "concat(coalesce(contact_name, ''), ' (', coalesce(contact_title, ''), ')')"
)


def extract_alias_edges(research: DataFrame) -> DataFrame:
    """Return the distinct alias mappings from ``email_domain`` to ``company_domain``."""
    domain_columns = {
        name: f"lower({clean(name)})" for name in ("email_domain", "company_domain")
    }
    return (
        add_pushdown_barrier(
            project(research.filter("kind = 'alias'"), **domain_columns),
            *domain_columns,
        )
        .dropna()
        .distinct()
    )


def find_alias_candidates(rejected: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count rejected emails (``refusals``) per company and email domain, excluding known aliases.

    ``companies_sharing`` counts the companies with rejections at that email domain. It is usually one
    for a company's own secondary domain and very high for a free email provider.
    """
    pair_keys = ["company_domain", "email_domain"]
    rejection_counts = aggregate(
        rejected.dropna(subset=pair_keys), pair_keys, refusals="count(*)"
    )
    company_counts = aggregate(
        rejection_counts, ["email_domain"], companies_sharing="count(*)"
    )
    candidates = lookup(
        rejection_counts.join(aliases, pair_keys, "left_anti"),
        company_counts,
        ["email_domain"],
    )
    return project(candidates, *pair_keys, "refusals", "companies_sharing")


def validate_email_domains(
    results: DataFrame,
    aliases: DataFrame,
    suffixes: SuffixList,
    join_fn: Callable[..., DataFrame] = salted_lookup,
) -> DataFrame:
    """Set ``email`` to null unless its root domain matches the row's ``domain`` or a known alias.

    Adds both root domains and an ``outcome``: accepted, rejected or not_found. Aliases are directional
    and not transitive. If there is only one row per company, ``join_fn`` can be an unsalted join.
    """
    rows = suffixes.add_root_domains(
        results, email_domain="email", company_domain="domain"
    )
    rows = join_fn(
        rows, add_columns(aliases, _alias="true"), ["email_domain", "company_domain"]
    )
    domain_matches = "email_domain = company_domain OR _alias"
    outcome = case_when(
        [(domain_matches, "'accepted'"), (is_not_blank("email"), "'rejected'")],
        "'not_found'",
    )
    return add_or_replace_columns(
        rows, outcome=outcome, email=f"if({domain_matches}, {clean('email')}, NULL)"
    ).drop("_alias")


def validate_first_pass(
    found: DataFrame, companies: DataFrame, aliases: DataFrame, suffixes: SuffixList
) -> DataFrame:
    """Validate each account's latest first-pass result against the account's domain."""
    results = rekey_by_domain(
        get_latest_findings_by_name(found, "round1", email="email"), companies
    )
    validated = validate_email_domains(results, aliases, suffixes, lookup)
    return add_or_replace_columns(
        validated, outcome="if(outcome = 'accepted', 'added', outcome)"
    )


def validate_second_pass(
    found: DataFrame, aliases: DataFrame, suffixes: SuffixList
) -> DataFrame:
    """Validate every second-pass result against its own ``domain`` column."""
    return validate_email_domains(found.filter("kind = 'round2'"), aliases, suffixes)


def _recovered_email_columns(condition: str, email: str) -> dict[str, str]:
    return {
        "email": f"if({condition}, {email}, email)",
        "email_status": f"if({condition}, '{RECOVERED_STATUS}', email_status)",
        "email_source": f"if({condition}, 'recovery', email_source)",
    }


def merge_primary_emails(leads: DataFrame, validated: DataFrame) -> DataFrame:
    """Merge first-pass emails into each company's ``first_choice`` contact and add the ``outcome``."""
    results = project(validated, "outcome", _sought="domain", _email="email")
    keyed_leads = add_columns(
        leads.drop("outcome"), _sought="if(first_choice, domain, NULL)"
    )
    merged = add_or_replace_columns(
        lookup(keyed_leads, results, ["_sought"]),
        **_recovered_email_columns("_email IS NOT NULL", "_email"),
    )
    return merged.drop("_sought", "_email")


def select_best_recovered(validated: DataFrame, titles: TitleRules) -> DataFrame:
    """Select the accepted second-pass person with the highest recovery title priority per company name."""
    rank_priority = literal_list([*(rank for rank, _ in titles.recovery), OTHER])
    people = project(
        validated.filter(f"outcome = 'accepted' AND {is_not_blank('company_name')}"),
        "company_name",
        "ord",
        "email",
        **PERSON_COLUMNS,
        _rank=seniority_rank("title", titles.recovery),
        contact_seniority=seniority_label("_rank"),
    )
    order_by = [f"array_position(array({rank_priority}), _rank)", "ord"]
    return first_per_key(people, ["company_name"], order_by).drop("_rank")


def upsert_contacts(leads: DataFrame, recovered: DataFrame) -> DataFrame:
    """Upsert each recovered person as their company's only primary contact, and add each row's ``action``.

    People are matched by profile, or by email if they have no profile. Unmatched people are inserted
    using the company's first row as a template. The upsert is idempotent: a rerun inserts no rows.
    """
    person_columns = ("ord", *PERSON_COLUMNS, "contact_seniority")
    recovered = project(
        rekey_by_domain(recovered, get_lead_accounts(leads)),
        "domain",
        _winner=f"struct(email, {', '.join(person_columns)})",
        _key=person_key("contact_linkedin_url"),
    )
    is_same_person = (
        f"if(_key IS NULL, lower(email) = lower(_winner.email), "
        f"{person_key('contact_linkedin_url')} = _key)"
    )
    salted_domains = SaltedKeys(leads, ["domain"])
    upserts = aggregate(
        salted_domains.lookup(leads, recovered, "inner"),
        ["domain"],
        _winner="any_value(_winner)",
        _match=f"min(if({is_same_person}, struct(origin, ord), NULL))",
    )
    is_template = "_winner IS NOT NULL AND _match IS NULL AND origin = 'contacts' AND ord = company_ord"
    rows = add_columns(
        salted_domains.lookup(leads, upserts),
        _added=f"explode(if({is_template}, array(false, true), array(false)))",
    )
    rows = add_columns(rows, _chosen="_added OR struct(origin, ord) <=> _match")
    return add_or_replace_columns(
        rows,
        **{name: f"if(_added, _winner.{name}, {name})" for name in person_columns},
        **{name: f"if(_added, 'recovery', {name})" for name in ("origin", "dm_source")},
        **_recovered_email_columns("_chosen", "_winner.email"),
        first_choice="first_choice AND NOT _added",
        is_primary_contact="if(_winner IS NULL, is_primary_contact, _chosen)",
        action=case_when(
            [
                ("_added", "'inserted'"),
                ("_chosen", "'updated'"),
                ("_winner IS NOT NULL AND is_primary_contact", "'demoted'"),
            ],
            otherwise="'kept'",
        ),
    ).drop("_winner", "_match", "_added", "_chosen")


def carry_forward_emails(
    leads: DataFrame, previous_leads: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Copy emails obtained from the given ``sources`` from a previous lead table into a new one.

    An email is restored to the contact with the same company, name and profile, if they are still listed.
    Only recovered emails overwrite an existing address. Contacts inserted by recovery are retained while
    their company is still listed. Restored contacts keep their primary and first-choice roles.
    """
    roles = ("is_primary_contact", "first_choice")
    email_columns = ("email", "email_status", "email_source")
    person_key = "to_json(array(contact_name, contact_linkedin_url))"
    found = add_columns(
        previous_leads.filter(is_in("email_source", sources)),
        _person=person_key,
        _listed="origin = 'contacts'",
    )
    current_keys = project(leads, "domain", "ord", _person=person_key, _listed="true")
    found = lookup(
        found,
        add_columns(current_keys, _same_row="ord"),
        ["domain", "_person", "ord", "_listed"],
    )
    found = lookup(
        found,
        aggregate(current_keys, ["domain", "_person"], _first_row="min(ord)"),
        ["domain", "_person"],
    )

    updates = project(
        found.filter("_first_row IS NOT NULL"),
        "domain",
        ord="coalesce(_same_row, _first_row)",
        _old=f"struct({', '.join([*roles, *email_columns])})",
    )
    should_restore = (
        "_old IS NOT NULL AND (email IS NULL OR _old.email_source = 'recovery')"
    )
    restored = add_or_replace_columns(
        lookup(
            leads,
            aggregate(updates, ["domain", "ord"], _old="max(_old)"),
            ["domain", "ord"],
        ),
        **{
            name: f"if({should_restore}, _old.{name}, {name})" for name in email_columns
        },
        **{f"_was_{role}": f"{should_restore} AND _old.{role}" for role in roles},
    )
    company_columns = ("company_ord", "has_sales_leader")
    inserts = found.filter("_first_row IS NULL AND NOT _listed").drop(*company_columns)
    inserts = lookup(
        inserts,
        project(leads.filter("ord = company_ord"), "domain", *company_columns),
        ["domain"],
        "inner",
    )
    rows = union(
        [
            restored,
            project(
                inserts, *leads.columns, **{f"_was_{role}": role for role in roles}
            ),
        ]
    )
    rows = flag_companies(rows, **{f"_held_{role}": f"_was_{role}" for role in roles})
    return project(
        add_or_replace_columns(
            rows, **{role: f"if(_held_{role}, _was_{role}, {role})" for role in roles}
        ),
        *leads.columns,
    )


def gap_companies(leads: DataFrame) -> DataFrame:
    """Return companies where no contact has an email, with a count of their non-primary contacts."""
    companies = aggregate(
        leads,
        ["domain"],
        company_name="min_by(company_name, ord)",
        alternate_count="count_if(NOT is_primary_contact)",
        _emails="count(email)",
    )
    return companies.filter("_emails = 0").drop("_emails")


def find_gaps_without_alternates(leads: DataFrame) -> DataFrame:
    """Return the ``gap_companies`` that have no alternate contacts."""
    return gap_companies(leads).filter("alternate_count = 0").drop("alternate_count")


def select_gap_contacts(leads: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return all lead rows for the given ``gap_companies``."""
    return salted_lookup(
        leads.filter("email IS NULL"), gaps.select("domain"), ["domain"], "left_semi"
    )


def build_alternate_lists(leads: DataFrame) -> DataFrame:
    """Return the ``gap_companies`` with their alternate contacts concatenated as "name (title)" in listed order."""
    gaps = gap_companies(leads)
    alternates = select_gap_contacts(leads, gaps).filter("NOT is_primary_contact")
    alternate_lists = project(
        concat_ordered(alternates, "domain", _ALTERNATE_LABEL, "; "),
        "domain",
        alternates="text",
    )
    return gaps.join(alternate_lists, "domain", "left")


def build_alternate_chunks(leads: DataFrame, size: int) -> DataFrame:
    """Build alternate lists in numbered chunks of at most ``size`` people, to handle arbitrarily large companies."""
    alternates = select_gap_contacts(leads, gap_companies(leads)).filter(
        "NOT is_primary_contact"
    )
    return concat_in_blocks(
        alternates, "domain", _ALTERNATE_LABEL, "; ", ["ord"], size
    ).withColumnRenamed("text", "alternates")


def retry_worklist(gaps: DataFrame, found: DataFrame) -> DataFrame:
    """Union the untried contacts from ``select_gap_contacts`` with newly researched people at the same companies."""
    researched = project(
        found.filter("kind = 'new_person'"),
        "ord",
        "domain",
        **PERSON_COLUMNS,
        email=clean("email"),
        email_status="status",
        source="'new founder/CEO'",
    )
    person_columns = [name for name in researched.columns if name != "domain"]
    companies = gaps.filter("is_primary_contact").drop(*person_columns)
    worklist = union(
        [
            add_columns(
                gaps.filter("NOT is_primary_contact"), source="'alternate contact'"
            ),
            salted_lookup(researched, companies, ["domain"], "inner"),
        ]
    )
    return add_or_replace_columns(
        worklist, email_status="if(email IS NULL, 'needs_waterfall', email_status)"
    )


def expansion_contacts(
    pool: DataFrame, contacts: DataFrame, found: DataFrame, suffixes: SuffixList
) -> DataFrame:
    """Return pool companies without a contact, left-joined to their most recently researched founder."""
    researched = project(
        found.filter("kind = 'founder'"),
        "ord",
        site="domain",
        **{
            name: blank_to_null(name)
            for name in ("full_name", "title", "person_linkedin_url", "status")
        },
    )
    researched = suffixes.add_root_domains(researched, domain="site")
    founders = first_per_key(researched, ["domain"], ["ord DESC"]).withColumnRenamed(
        "ord", "founder_ord"
    )
    without_contacts = pool.join(
        contacts.select("domain").distinct(), "domain", "left_anti"
    )
    return add_columns(
        without_contacts.join(founders, "domain", "left"),
        headcount="headcount_bucket",
        contact_status="if(site IS NULL, 'no-match', status)",
        email="string(NULL)",
        email_status="string(NULL)",
    )
