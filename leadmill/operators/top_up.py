"""Append contacts from other sources, skipping people already present and leaving existing rows unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_columns,
    conform_to_schema,
    lookup,
    add_row_number,
    project,
    union,
)
from leadmill.functions.sql import literal
from leadmill.functions.urls import person_key
from leadmill.runtime import materialize
from leadmill.schemas import SCHEMAS

# Within a company, either key identifies a person. Null names match each other, but null profile keys do not.
_IDENTITY_KEYS = {
    "_name": "to_json(array(full_name))",
    "_profile": person_key("person_linkedin_url"),
}


def get_founder_contacts(expansion: DataFrame) -> DataFrame:
    """Return the named founders of ``expansion_contacts`` in the contacts schema, followed by ``contact_status``."""
    founders = add_or_replace_columns(
        expansion.filter("full_name IS NOT NULL"),
        ord="founder_ord",
        industries="industries_or_category",
        company_linkedin_url="linkedin_url",
        dm_source="'founder'",
    )
    return conform_to_schema(founders, SCHEMAS["contacts"], "contact_status")


def filter_new_candidates(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop candidates that match an ``existing`` contact at the same company by name or by profile."""
    for key_col, key_expr in _IDENTITY_KEYS.items():
        existing_keys = project(existing, "domain", **{key_col: key_expr}).distinct()
        candidates = lookup(
            add_columns(candidates, **{key_col: key_expr}),
            existing_keys,
            ["domain", key_col],
            "left_anti",
        ).drop(key_col)
    return candidates


def append_new_contacts(
    contacts: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Append each source in order, deduplicating it against the contacts and all earlier sources.

    Duplicates within a source are kept. Contacts keep their ``ord`` and new rows continue it without gaps.
    ``origin`` names each row's source, and ``origin_ord`` is its ``ord`` in that source.
    """
    contacts = add_columns(contacts, origin="'contacts'", origin_ord="ord")
    additions = []
    for source_index, (origin, candidates) in enumerate(sources.items()):
        new_contacts = filter_new_candidates(candidates, union([contacts, *additions]))
        additions.append(
            materialize(
                add_columns(
                    new_contacts,
                    origin=literal(origin),
                    origin_ord="ord",
                    _turn=str(source_index),
                )
            )
        )
    (max_ord,) = aggregate(contacts, last="coalesce(max(ord), 0)").first()
    numbered = add_row_number(union(additions), ["_turn", "ord"], "_place")
    return union(
        [
            contacts,
            add_or_replace_columns(numbered, ord=f"{max_ord}L + _place").drop(
                "_turn", "_place"
            ),
        ]
    )
