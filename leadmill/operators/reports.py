"""Summary reports for a pipeline run. Counts are exact and never null unless a name indicates an estimate."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_pushdown_barrier,
    add_columns,
    lookup,
    project,
    union,
)
from leadmill.functions.dates import parse_iso_date
from leadmill.functions.sql import literal, literal_list, struct
from leadmill.functions.text import clean, is_not_blank
from leadmill.operators.emails import add_lookup_outcomes
from leadmill.operators.recovery import RECOVERED_STATUS

BLANK = "(blank)"
SCORE_THRESHOLDS = (70, 50, 30)
DELAY_PERCENTILES = (50, 90, 99)

_SCORE_BANDS = {
    "leads": "true",
    **{f"at_least_{score}": f"lead_score >= {score}" for score in SCORE_THRESHOLDS},
    "emailed_50": "email IS NOT NULL AND lead_score >= 50",
}
_SCORE_RANGE = {"min_score": "min(lead_score)", "max_score": "max(lead_score)"}
_LETTER_TIER_CONDITIONS = {
    name: f"lead_score_tier = '{letter}'"
    for name, letter in {
        "tier_a_plus": "A+",
        "tier_a": "A",
        "tier_b": "B",
        "tier_c": "C",
    }.items()
}
_VALID_STATUSES = literal_list(["VALID", RECOVERED_STATUS])

# These aggregates need no grouping, so they can be collected as metrics while a table is written.
SCORE_DISTRIBUTION_METRICS = {
    name: f"count_if({condition})" for name, condition in _SCORE_BANDS.items()
} | _SCORE_RANGE
LETTER_TIER_METRICS = {
    name: f"count_if({condition})"
    for name, condition in _LETTER_TIER_CONDITIONS.items()
}
SEARCH_OUTCOME_METRICS = {
    "added": "count_if(outcome IN ('added', 'accepted'))",
    "rejected": "count_if(outcome = 'rejected')",
    "not_found": "count_if(outcome = 'not_found')",
}
# Counts of contacts that matched the email index and of contacts with a usable address.
LOOKUP_METRICS = {
    "contacts": "count(*)",
    "matched": "count_if(matched_by IN ('profile', 'name'))",
    "emailed": "count(email)",
    "valid": "count_if(email IS NOT NULL AND email_status = 'VALID')",
}

# 2**14 registers give distinct counts a standard error under 1% in 8 KB per group.
_HLL_LG_CONFIG_K = 14


def _sum_or_zero(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)"


def _aggregate_to_rows(df: DataFrame, row_structs: Iterable[str]) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single pass, even if the input is empty."""
    return project(
        aggregate(df, lines=f"array({', '.join(row_structs)})"), "inline(lines)"
    )


def counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows grouped by the given columns."""
    return aggregate(df, columns, row_count="count(*)")


def summarize_screening_outcomes(screened: DataFrame) -> DataFrame:
    """Count rows per source and screening outcome. The five outcomes add up to ``rows_in``."""
    sources = ("registry", "directory")
    grouped = aggregate(
        add_columns(screened, kept_domain="if(reject_reason IS NULL, domain, NULL)"),
        ["reject_reason", "kept_domain"],
        **{source: f"count_if(source = '{source}')" for source in sources},
    )

    def build_summary_row(source: str, keep_condition: str) -> str:
        def count_rejected(reason: str) -> str:
            return _sum_or_zero(f"if(reject_reason = '{reason}', {source}, 0)")

        rows_out = f"count_if(reject_reason IS NULL AND {keep_condition})"
        rows_passed = _sum_or_zero(f"if(reject_reason IS NULL, {source}, 0)")
        return struct(
            source=literal(source),
            rows_in=_sum_or_zero(source),
            no_domain=count_rejected("no_domain"),
            bad_country=count_rejected("country"),
            bad_headcount=count_rejected("headcount"),
            duplicates=f"{rows_passed} - {rows_out}",
            rows_out=rows_out,
        )

    return _aggregate_to_rows(
        grouped,
        [
            build_summary_row("registry", "registry > 0"),
            build_summary_row("directory", "registry = 0"),
        ],
    )


def crosstab(df: DataFrame, row: str, column: str, values: Sequence[str]) -> DataFrame:
    """Count rows by ``row`` for each listed value of ``column``, with a total column and a Total row."""
    count_exprs = {
        value.lower(): f"count_if({column} = {literal(value)})" for value in values
    }
    pivoted = aggregate(
        project(df, column, **{row: f"coalesce({row}, '{BLANK}')"}),
        [row],
        **count_exprs,
    )
    totals = aggregate(
        pivoted,
        **{row: "'Total'"},
        **{name: _sum_or_zero(f"`{name}`") for name in count_exprs},
    )
    return add_columns(
        pivoted.union(totals), total=" + ".join(f"`{name}`" for name in count_exprs)
    )


def compute_value_distribution(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per trimmed value for every column of each named DataFrame."""

    def unpivot(name: str, df: DataFrame) -> DataFrame:
        pairs = ", ".join(
            f"{literal(column)}, string({column})" for column in df.columns
        )
        stacked = project(df, f"stack({len(df.columns)}, {pairs}) AS (field, raw)")
        value = f"coalesce({clean('raw')}, '{BLANK}')"
        return project(stacked, "field", dataset=literal(name), value=value)

    return counts(
        union(unpivot(*entry) for entry in datasets.items()),
        "dataset",
        "field",
        "value",
    )


def compute_field_coverage(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count and percentage of non-blank values for every column of each named DataFrame."""

    def count_non_blank(name: str, df: DataFrame) -> DataFrame:
        pairs = ", ".join(
            f"{literal(column)}, count_if({is_not_blank(column)})"
            for column in df.columns
        )
        totals = aggregate(
            df, dataset=literal(name), total_rows="count(*)", filled=f"map({pairs})"
        )
        return project(
            totals, "dataset", "total_rows", "explode(filled) AS (field, filled_rows)"
        )

    return project(
        union(count_non_blank(*entry) for entry in datasets.items()),
        "dataset",
        "field",
        "total_rows",
        "filled_rows",
        filled_pct="try_divide(100 * filled_rows, total_rows)",
    )


def summarize_company_matches(people: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row counting people whose domain is null, unmatched or matched to a company."""
    company_domains = project(companies, "domain", known="true")
    return aggregate(
        lookup(counts(people, "domain"), company_domains, ["domain"]),
        people=_sum_or_zero("row_count"),
        no_domain=_sum_or_zero("if(domain IS NULL, row_count, 0)"),
        unknown_company=_sum_or_zero(
            "if(domain IS NOT NULL AND known IS NULL, row_count, 0)"
        ),
        matched=_sum_or_zero("if(known, row_count, 0)"),
    )


def qualification_summary(company_counts: DataFrame) -> DataFrame:
    """Roll up per-company counts into one row of totals for companies and people that pass qualification."""
    return aggregate(
        company_counts,
        companies_searched="count(*)",
        companies_qualified="count_if(company_qualified)",
        companies_with_leader="count_if(has_leader)",
        companies_with_contact="count_if(contact_count > 0)",
        people=_sum_or_zero("people"),
        contacts_kept=_sum_or_zero("contact_count"),
        people_dropped=_sum_or_zero("if(company_qualified, people - contact_count, 0)"),
        **{name: _sum_or_zero(name) for name in ("rank_1", "rank_2", "rank_3")},
    )


def collect_email_rejections(
    lookup_results: DataFrame, first_pass: DataFrame, second_pass: DataFrame
) -> DataFrame:
    """Return the company and email root domains of each rejected address, by ``step``. Addresses are never kept."""
    rejected = add_lookup_outcomes(lookup_results).filter("outcome = 'rejected'")
    domain_columns = ("company_domain", "email_domain")
    return union(
        [
            project(
                rejected,
                "ord",
                "company_domain",
                step="'lookup'",
                email_domain="other_domain",
            ),
            project(
                first_pass.filter("outcome = 'rejected'"),
                *domain_columns,
                step="'first_pass'",
            ),
            project(
                second_pass.filter("outcome = 'rejected'"),
                "ord",
                *domain_columns,
                step="'second_pass'",
            ),
        ]
    )


def contact_coverage_metrics(
    email_col: str = "email", status_col: str = "email_status"
) -> dict[str, str]:
    """Return aggregate expressions counting contacts with an email and contacts with a valid one."""
    is_valid = f"{email_col} IS NOT NULL AND {status_col} IN ({_VALID_STATUSES})"
    return {
        "emailed_contacts": f"count({email_col})",
        "valid_contacts": f"count_if({is_valid})",
    }


def company_coverage_metrics(email_col: str = "email") -> dict[str, str]:
    """Return aggregate expressions counting a lead table's companies with and without an email.

    They need no grouping, since a company's primary contact has an email if any of its contacts does.
    """
    return {
        "emailed_companies": f"count_if(is_primary_contact AND {email_col} IS NOT NULL)",
        "gap_companies": f"count_if(is_primary_contact AND {email_col} IS NULL)",
    }


def lead_coverage_metrics(
    email_col: str = "email", status_col: str = "email_status"
) -> dict[str, str]:
    """Combine ``contact_coverage_metrics`` and ``company_coverage_metrics`` for a lead table."""
    return contact_coverage_metrics(email_col, status_col) | company_coverage_metrics(
        email_col
    )


def summarize_lookup_coverage(lookup_results: DataFrame) -> DataFrame:
    """Return one row of ``lead_coverage_metrics`` and ``SEARCH_OUTCOME_METRICS`` for email lookup results.

    Groups by domain first, because primary contacts have not been assigned yet.
    """
    metrics = (
        {"contact_count": "count(*)"}
        | contact_coverage_metrics()
        | SEARCH_OUTCOME_METRICS
    )
    return aggregate(
        aggregate(add_lookup_outcomes(lookup_results), ["domain"], **metrics),
        emailed_companies="count_if(emailed_contacts > 0)",
        gap_companies="count_if(emailed_contacts = 0)",
        **{name: _sum_or_zero(name) for name in metrics},
    )


def summarize_signals(leads: DataFrame) -> DataFrame:
    """Count companies per signal and tier. Funding and tech stack count toward "any" only when HIGH."""
    has_any_signal = (
        "hiring_signal OR linkedin_post_signal OR new_sales_hire_signal "
        "OR funding_intent = 'HIGH' OR tech_stack_tier = 'HIGH'"
    )
    signals = {
        "hiring": ("hiring_signal", "''"),
        "post": ("linkedin_post_signal", "linkedin_post_topic"),
        "new_leader": ("new_sales_hire_signal", "new_sales_hire_tier"),
        "tech_stack": ("tech_stack_signal", "tech_stack_tier"),
        "funding": ("funding_intent IS NOT NULL", "funding_intent"),
        "any": (has_any_signal, "''"),
    }
    row_structs = (
        struct(
            signal=literal(name),
            companies=f"count_if({flag})",
            high=f"count_if({tier} = 'HIGH')",
            med=f"count_if({tier} = 'MED')",
        )
        for name, (flag, tier) in signals.items()
    )
    return _aggregate_to_rows(leads.filter("is_primary_contact"), row_structs)


def summarize_tiers(ranked: DataFrame) -> DataFrame:
    """Count leads, and leads with an email, per heat tier."""
    return aggregate(ranked, ["tier"], leads="count(*)", emailed="count(email)")


def count_score_groups(scored: DataFrame) -> DataFrame:
    """Count leads by score, primary contact flag and email presence, giving up to four rows per score."""
    group_keys = project(
        scored, "lead_score", "is_primary_contact", email="nvl2(email, 'some', NULL)"
    )
    return counts(group_keys, *group_keys.columns)


def score_summary(scopes: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``SCORE_DISTRIBUTION_METRICS`` and ``LETTER_TIER_METRICS`` for each named scope.

    Each scope is a ``count_score_groups`` result with the priority columns added.
    """

    def build_conditional_sums(conditions: Mapping[str, str]) -> dict[str, str]:
        return {
            name: _sum_or_zero(f"if({condition}, row_count, 0)")
            for name, condition in conditions.items()
        }

    metrics = (
        build_conditional_sums(_SCORE_BANDS)
        | _SCORE_RANGE
        | build_conditional_sums(_LETTER_TIER_CONDITIONS)
    )
    return union(
        aggregate(score_groups, scope=literal(name), **metrics)
        for name, score_groups in scopes.items()
    )


def build_funnel(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct domains at each named stage, numbering the stages in the given order."""
    stage_rows = union(
        project(df, "domain", stage=literal(stage)) for stage, df in stages.items()
    )
    domain_counts = aggregate(
        stage_rows,
        ["domain"],
        **{stage: f"count_if(stage = {literal(stage)})" for stage in stages},
    )
    row_structs = (
        struct(
            stage_no=str(stage_no),
            stage=literal(stage),
            row_count=_sum_or_zero(f"`{stage}`"),
            company_count=f"count_if(`{stage}` > 0 AND domain IS NOT NULL)",
        )
        for stage_no, stage in enumerate(stages, start=1)
    )
    return _aggregate_to_rows(domain_counts, row_structs)


def estimate_feed_cardinality(deliveries: DataFrame) -> DataFrame:
    """Count rows and estimate distinct keys and items per ``feed``, by landing month and overall.

    The overall figures merge the monthly HyperLogLog sketches, so the feeds are read only once.
    """
    monthly_sketches = aggregate(
        add_columns(deliveries, month="trunc(date(landed_at), 'month')"),
        ["feed", "month"],
        delivered="count(*)",
        keys=f"hll_sketch_agg(key, {_HLL_LG_CONFIG_K})",
        items=f"hll_sketch_agg(item, {_HLL_LG_CONFIG_K})",
    )
    return aggregate(
        add_columns(
            monthly_sketches,
            period="explode(array(date_format(month, 'yyyy-MM'), 'all'))",
        ),
        ["feed", "period"],
        delivered_rows="sum(delivered)",
        distinct_keys="hll_sketch_estimate(hll_union_agg(keys))",
        distinct_items="hll_sketch_estimate(hll_union_agg(items))",
    )


def compute_delay_quantiles(deliveries: DataFrame) -> DataFrame:
    """Compute quantiles of the delay in days from posting to landing, per ``feed`` and landing month.

    Delays are whole days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    delays = project(
        deliveries,
        "feed",
        "ord",
        landed="trunc(date(landed_at), 'month')",
        delay=f"datediff(date(landed_at), {parse_iso_date('posted_date')})",
    )
    valid_delays = (
        add_pushdown_barrier(delays, "delay").filter("delay IS NOT NULL").distinct()
    )
    histogram = add_columns(
        counts(valid_delays, "feed", "landed", "delay"),
        so_far="sum(row_count) OVER (PARTITION BY feed, landed ORDER BY delay)",
        in_all="sum(row_count) OVER (PARTITION BY feed, landed)",
    )
    quantiles = {
        f"p{p}_days": f"min(if(100 * so_far >= {p} * in_all, delay, NULL))"
        for p in DELAY_PERCENTILES
    }
    monthly = aggregate(
        histogram, ["feed", "landed"], items="sum(row_count)", **quantiles
    )
    return project(
        monthly, "feed", "date_format(landed, 'yyyy-MM') AS month", "items", *quantiles
    )
