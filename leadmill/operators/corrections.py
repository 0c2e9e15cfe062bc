"""Detect changes to previously loaded raw company rows and report their effect on the master."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_columns,
    first_per_key,
    project,
)
from leadmill.functions.sql import case_when, literal
from leadmill.functions.text import is_not_blank
from leadmill.operators.companies import HAS_COMPLETE_PROFILE, MASTER_COLUMNS

# Rows with the same source URL are versions of one record. Rows without one are keyed by ord.
_RECORD_KEY = (
    f"if({is_not_blank('source_url')}, concat('url ', source_url), concat('ord ', ord))"
)
_COMPARED_COLUMNS = {
    name: name for name in ("company_id", "source", "ord", "priority_score")
} | {"in_pool": HAS_COMPLETE_PROFILE}
_DISPLAY_COLUMNS = "company_name website company_type country headcount_bucket founded_year linkedin_url hq_full_address notes"


def first_versions(raw: DataFrame) -> DataFrame:
    """Return the earliest version of each record."""
    return first_per_key(
        add_columns(raw, _record=_RECORD_KEY), ["_record"], ["ord"]
    ).drop("_record")


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Return the latest version of each record, including blank values, with the ``ord`` of its first version."""
    records = add_columns(raw, _record=_RECORD_KEY)
    first_ords = aggregate(records, ["_record"], _place="min(ord)")
    latest = first_per_key(records, ["_record"], ["ord DESC"]).join(
        first_ords, "_record"
    )
    return project(add_or_replace_columns(latest, ord="_place"), *raw.columns)


def with_row_hash(df: DataFrame, salt: str) -> DataFrame:
    """Add ``row_hash``, a hash of ``salt`` and all of the row's values."""
    return add_columns(
        df,
        row_hash=f"substring(unhex(sha2(concat({literal(salt)}, to_json(struct(*))), 256)), 1, 16)",
    )


def find_changed_hashes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the hashes found on only one side. Added ones have ``is_new`` set; removed ones keep their other columns."""
    current_hashes = project(current, "row_hash", is_new="true").distinct()
    joined = current_hashes.join(
        add_columns(previous, _was_known="true"), "row_hash", "full"
    )
    return add_or_replace_columns(
        joined.filter("is_new IS NULL OR _was_known IS NULL"),
        is_new="_was_known IS NULL",
    ).drop("_was_known")


def diff_corrected_companies(old_master: DataFrame, master: DataFrame) -> DataFrame:
    """Return each domain in either master with its most significant ``change`` and its old and new values."""
    attributes = f"struct({', '.join(name for name in MASTER_COLUMNS if name not in ('company_no', 'company_id'))})"
    before = project(
        old_master,
        "domain",
        old_facts=attributes,
        **{f"old_{name}": sql for name, sql in _COMPARED_COLUMNS.items()},
    )
    after = project(
        master,
        "domain",
        *_DISPLAY_COLUMNS.split(),
        facts=attributes,
        **_COMPARED_COLUMNS,
    )
    change = case_when(
        [
            ("old_facts IS NULL", "'added'"),
            ("facts IS NULL", "'dropped'"),
            ("old_source <> source OR old_ord <> ord", "'replaced'"),
            ("old_facts <> facts", "'corrected'"),
            ("old_company_id <> company_id", "'renumbered'"),
        ],
        otherwise="'unchanged'",
    )
    compared_columns = (
        f"{prefix}{name}" for name in _COMPARED_COLUMNS for prefix in ("", "old_")
    )
    return project(
        after.join(before, "domain", "full"),
        "domain",
        f"{change} AS change",
        *compared_columns,
        *_DISPLAY_COLUMNS.split(),
    )
