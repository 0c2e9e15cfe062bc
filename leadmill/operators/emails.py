"""Look up contact emails in an index, accepting only addresses that match the company domain."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_pushdown_barrier,
    add_columns,
    lookup,
    project,
)
from leadmill.functions.sql import case_when
from leadmill.functions.text import blank_to_null, clean, extract, is_not_blank, trim
from leadmill.functions.urls import person_key
from leadmill.operators.domains import SuffixList

_NAME_JOIN_KEYS = ("_first", "_last", "_employer")


class EmailIndex(NamedTuple):
    """Lookup tables built by ``reduce_index``. Their keys are unique, so joins cannot duplicate contacts."""

    by_profile: DataFrame
    by_name: DataFrame


def _first_email_per_key(
    index: DataFrame, keys: Mapping[str, str], name: str
) -> DataFrame:
    """Return the first email per key as struct column ``name``, dropping rows with a null in any key column."""
    entries = project(
        index.filter(is_not_blank("email_address")),
        "ord",
        "email_address",
        "email_status",
        **keys,
    )
    keyed = add_pushdown_barrier(entries, *keys).dropna(subset=list(keys))
    return aggregate(
        keyed, list(keys), **{name: "min_by(struct(email_address, email_status), ord)"}
    )


def reduce_index(index: DataFrame) -> EmailIndex:
    """Deduplicate a provider's index to one email per profile and one per name and employer."""
    name_key_exprs = (
        f"lower({trim(column)})" for column in ("first_name", "last_name", "org_domain")
    )
    return EmailIndex(
        _first_email_per_key(
            index, {"_person": person_key("person_linkedin_url")}, "_by_profile"
        ),
        _first_email_per_key(
            index, dict(zip(_NAME_JOIN_KEYS, name_key_exprs, strict=True)), "_by_name"
        ),
    )


def lookup_emails(
    contacts: DataFrame, index: EmailIndex, suffixes: SuffixList
) -> DataFrame:
    """Fill in ``email`` and ``email_status`` for contacts without an email.

    Contacts are matched by profile, falling back to first name, last name and domain. An address at
    another domain usually means the person has changed employer, so it is rejected. Only its root
    domain is kept, in ``other_domain``; the company's root domain is in ``company_domain``.
    ``matched_by`` records which join key matched. Rerunning this on its own output looks up only the
    contacts that still have no email.
    """
    first_name = extract("_name", r"(?U)^(\S++)\s")
    last_name = extract("_name", r"(?U)\s(\S++)\z")
    df = add_columns(
        contacts,
        _kept=clean("email"),
        _person=f"if(_kept IS NULL, {person_key('person_linkedin_url')}, NULL)",
        _name=f"if(_kept IS NULL, lower({trim('full_name')}), NULL)",
        _first=first_name,
        _last=last_name,
        _employer=f"lower({trim('domain')})",
    )
    df = lookup(
        lookup(df, index.by_profile, ["_person"]), index.by_name, _NAME_JOIN_KEYS
    )
    df = suffixes.add_root_domains(
        add_columns(df, _find="coalesce(_by_profile, _by_name)"),
        _found_at="_find.email_address",
        _works_at="if(_find IS NULL, NULL, domain)",
    )
    domains_match = "_found_at = _works_at"
    df = add_or_replace_columns(
        df,
        email=f"coalesce(_kept, if({domains_match}, {trim('_find.email_address')}, NULL))",
        email_status=case_when(
            [
                ("_kept IS NOT NULL", "email_status"),
                ("_find IS NULL", "'not_found'"),
                (
                    domains_match,
                    f"coalesce({blank_to_null('_find.email_status')}, 'VALID')",
                ),
            ],
            otherwise="concat('other_domain:', coalesce(_found_at, ''))",
        ),
        matched_by=case_when(
            [
                (
                    "_kept IS NOT NULL",
                    "matched_by" if "matched_by" in contacts.columns else "'kept'",
                ),
                ("_by_profile IS NOT NULL", "'profile'"),
                ("_by_name IS NOT NULL", "'name'"),
            ]
        ),
        other_domain=f"if({domains_match}, NULL, _found_at)",
        company_domain="_works_at",
    )
    return project(
        df,
        *dict.fromkeys(
            [*contacts.columns, "matched_by", "other_domain", "company_domain"]
        ),
    )


def add_lookup_outcomes(lookup_results: DataFrame) -> DataFrame:
    """Add each lookup's ``outcome``: added, rejected or not_found, or null if no lookup was needed."""
    outcome = case_when(
        [
            ("matched_by IS NULL", "'not_found'"),
            ("matched_by = 'kept'", "NULL"),
            ("email IS NULL", "'rejected'"),
        ],
        otherwise="'added'",
    )
    return add_columns(lookup_results, outcome=outcome)


def employer_moves(lookup_results: DataFrame, contacts: DataFrame) -> DataFrame:
    """Aggregate rejected emails by domain, counting the contacts who moved there and the companies they left."""
    pair_counts = aggregate(
        lookup_results.filter("other_domain IS NOT NULL"),
        ["other_domain", "domain"],
        movers="count(*)",
    )
    moves = aggregate(
        pair_counts,
        ["other_domain"],
        contact_count="sum(movers)",
        from_companies="count(*)",
        top_origin="min_by(domain, struct(-movers, domain))",
    )
    lead_domains = project(contacts, other_domain="domain", _known="true").distinct()
    return project(
        moves.join(lead_domains, "other_domain", "left"),
        "other_domain AS new_domain",
        "contact_count",
        "from_companies",
        "top_origin",
        is_lead_company="_known IS NOT NULL",
    )
