"""Find manually entered findings whose company name matches no account, and suggest fuzzy matches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_pushdown_barrier,
    add_columns,
    lookup,
    project,
)
from leadmill.functions.sql import case_when, is_in
from leadmill.functions.text import replace_all
from leadmill.skew import salted_lookup

# Variants at least this long are hashed before the shuffle, so total key size grows linearly with name length.
_DIGEST_LENGTH = 64


def find_unmatched_findings(
    research: DataFrame,
    companies: DataFrame,
    kinds: tuple[str, ...] = ("hiring", "keep", "tools"),
) -> DataFrame:
    """Return findings of the given kinds that would be dropped because their company name matches no account."""
    findings = project(
        research.filter(is_in("kind", kinds)), "ord", "kind", "company_name"
    )
    company_names = companies.select("company_name").distinct()
    return project(
        salted_lookup(findings, company_names, ["company_name"], "left_anti"),
        *findings.columns,
    )


def _add_normalized_name(df: DataFrame) -> DataFrame:
    normalized_name = replace_all("lower(company_name)", r"[^\p{L}0-9]+")
    return add_pushdown_barrier(
        add_columns(df, plain=f"nullif({normalized_name}, '')"), "plain"
    )


def _spellings(names: DataFrame) -> DataFrame:
    """Explode each normalized name into itself (``place`` 0) and its single-character deletion variants.

    ``place`` is the position of the deleted character. Deleting either of two identical adjacent
    characters gives the same ``spelling``; only the first is flagged ``is_new``.
    """
    # Repartition explicitly so that the small input is not coalesced into a few tasks before the explode.
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = names.filter("plain IS NOT NULL").repartition(num_partitions, "plain")
    return add_columns(
        add_columns(names, place="explode(sequence(0, length(plain)))"),
        _text="if(place = 0, plain, overlay(plain, '', place, 1))",
        spelling=f"if(length(_text) < {_DIGEST_LENGTH}, _text, sha2(_text, 256))",
        is_new="place < 2 OR substr(plain, place, 1) <> substr(plain, place - 1, 1)",
    ).drop("_text")


def suggest_companies(findings: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each finding's closest account within edit distance 1, and the number of such candidates.

    Uses symmetric delete matching on normalized names. Two names match if they share a variant: both
    unchanged, both with a deletion at the same position, or one unchanged and one with a deletion.
    Accounts are pre-aggregated by variant and position before the join, so name pairs are never
    enumerated, however many accounts share a name. Each candidate is counted exactly once, except
    that an exact match also joins at every deletion position; the count subtracts those duplicates.
    """
    findings = _add_normalized_name(findings)
    # Spark's size estimate ignores the rows added by the explode, so force a shuffle join to avoid a broadcast.
    finding_variants = _spellings(findings.select("plain").distinct()).hint(
        "shuffle_hash"
    )
    account_names = aggregate(
        _add_normalized_name(companies),
        ["plain"],
        accounts="count(*)",
        best="min(struct(domain, company_name))",
    )
    variant_index = aggregate(
        add_pushdown_barrier(_spellings(account_names), "spelling").join(
            finding_variants.select("spelling"), "spelling", "left_semi"
        ),
        ["spelling", "place"],
        accounts="sum(accounts)",
        new_accounts="sum(if(is_new, accounts, 0))",
        best="min(best)",
    ).withColumnRenamed("place", "known_place")
    joined = finding_variants.join(
        variant_index.hint("shuffle_hash"), "spelling"
    ).filter("place = known_place OR 0 IN (place, known_place)")
    is_exact_match = "place = 0 AND known_place = 0"
    candidate_count = case_when(
        [
            (is_exact_match, "accounts * (1 - length(plain))"),
            ("place = 0", "new_accounts"),
            ("place = known_place OR is_new", "accounts"),
        ],
        otherwise=0,
    )
    matches = aggregate(
        joined,
        ["plain"],
        candidates=f"sum({candidate_count})",
        closest=f"min(struct(if({is_exact_match}, 0, 1) AS distance, best))",
    )
    return project(
        lookup(findings, matches, ["plain"]),
        "ord",
        "company_name",
        suggested_domain="closest.best.domain",
        suggested_name="closest.best.company_name",
        distance="closest.distance",
        candidate_count="coalesce(candidates, 0)",
    )
