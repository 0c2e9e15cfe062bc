"""Lead scores, their explanations, and the ranked lists made from them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_columns,
    first_per_key,
    add_row_number,
    project,
    top_n_rows,
)
from leadmill.functions.sql import case_when, literal, map_lookup
from leadmill.functions.text import concat_non_null
from leadmill.functions.titles import (
    FOUNDER,
    SALES_GROWTH,
    SALES_LEADER,
    SENIORITY_LABELS,
)
from leadmill.settings import ScoreWeights, TierPoints

# Exported scores are stretched over this range, since every exported lead has already qualified.
PRIORITY_RANGE = (70, 100)
# Tiers by their lowest exported score.
HEAT_TIERS = ((90, "Tier 1 (Hot)"), (80, "Tier 2 (Warm)"), (0, "Tier 3 (Qualified)"))
LETTER_TIERS = ((91, "A+"), (83, "A"), (77, "B"), (0, "C"))
JOB_TITLE_NOTE_LENGTH = 40

# ``ord`` alone is not unique once email recovery has added people.
TIEBREAK_ORDER = ("ord", "origin", "domain")
SCORE_ORDER = ("lead_score DESC", "is_primary_contact", *TIEBREAK_ORDER)


class _ScoreRule(NamedTuple):
    condition: str
    points: int
    note: str


def _note_expr(prefix: str, detail: str = "''") -> str:
    return f"concat({literal(prefix)}, coalesce({detail}, ''))"


def _tier_rules(
    column: str, points: TierPoints, high_note: str, med_note: str
) -> list[_ScoreRule]:
    return [
        _ScoreRule(f"{column} = 'HIGH'", points.high, high_note),
        _ScoreRule(f"{column} = 'MED'", points.med, med_note),
    ]


def _build_score_rules(weights: ScoreWeights) -> list[_ScoreRule]:
    job_title = f"left(hiring_job_title, {JOB_TITLE_NOTE_LENGTH})"
    return [
        _ScoreRule("hiring_signal", weights.hiring, _note_expr("Hiring:", job_title)),
        *_tier_rules(
            "tech_stack_tier",
            weights.tech_stack,
            _note_expr("Uses outbound tool:", "tech_stack_tools"),
            _note_expr("CRM:", "tech_stack_tools"),
        ),
        *_tier_rules(
            "new_sales_hire_tier",
            weights.new_leader,
            _note_expr("New sales leader<=6mo:", "new_sales_hire_role"),
            _note_expr("New sales leader<=12mo:", "new_sales_hire_role"),
        ),
        *_tier_rules(
            "funding_intent",
            weights.funding,
            _note_expr("Funded<=12mo:", "last_funding_type"),
            _note_expr("Funded<=24mo"),
        ),
        *_tier_rules(
            "linkedin_post_topic",
            weights.post,
            _note_expr("Posts on cold-email/deliverability(HIGH)"),
            _note_expr("Posts on outbound/GTM(MED)"),
        ),
        _ScoreRule("email IS NOT NULL", weights.email, _note_expr("Verified email")),
    ]


def score_leads(leads: DataFrame, weights: ScoreWeights) -> DataFrame:
    """Add ``lead_score`` for intent and fit, and ``qualification_notes`` with the reasons."""
    reasons = _build_score_rules(weights)
    seniority_points = {
        SENIORITY_LABELS[SALES_LEADER]: weights.sales_leader,
        SENIORITY_LABELS[FOUNDER]: weights.founder,
        SENIORITY_LABELS[SALES_GROWTH]: weights.sales_growth,
    }
    points = [
        *(f"if({reason.condition}, {reason.points}, 0)" for reason in reasons),
        f"coalesce({map_lookup('contact_seniority', seniority_points)}, {weights.other_seniority})",
        f"if(has_sales_leader, {weights.company_has_leader}, 0)",
    ]
    notes = (f"if({reason.condition}, {reason.note}, NULL)" for reason in reasons)
    return add_or_replace_columns(
        leads,
        lead_score=f"least({weights.cap}, {' + '.join(points)})",
        qualification_notes=concat_non_null(" | ", *notes),
    )


def add_priority(scored: DataFrame) -> DataFrame:
    """Add ``priority_score``, its heat ``tier`` and its letter, ``lead_score_tier``.

    The frame's own lowest and highest score are stretched to ``PRIORITY_RANGE``, rounding half to
    even. Finding those two numbers runs a job, so pass a stored frame.
    """
    lowest, highest = aggregate(
        scored, low="min(lead_score)", high="max(lead_score)"
    ).first()
    lowest, span = lowest or 0, (highest or 0) - (lowest or 0) or 1
    floor, ceiling = PRIORITY_RANGE

    def tier(scheme: Sequence[tuple[int, str]]) -> str:
        return case_when(
            (f"priority_score >= {start}", literal(name)) for start, name in scheme
        )

    return add_columns(
        scored,
        priority_score=f"int(rint({floor} + (lead_score - {lowest}) / {span} * {ceiling - floor}))",
        tier=tier(HEAT_TIERS),
        lead_score_tier=tier(LETTER_TIERS),
    )


def select_best_lead_per_company(scored: DataFrame) -> DataFrame:
    """Each company's primary contact or, if it has none, its top-scored one."""
    order = ["is_primary_contact DESC", "lead_score DESC", *TIEBREAK_ORDER]
    return first_per_key(scored, ["domain"], order)


def rank_companies(
    one_per_company: DataFrame, ties: Sequence[str] = TIEBREAK_ORDER
) -> DataFrame:
    """Add ``rank`` by raw score and the priority columns. The result is in rank order."""
    return add_priority(
        add_row_number(one_per_company, ["lead_score DESC", *ties], "rank")
    )


def rank_primary_contacts(
    scored: DataFrame, ties: Sequence[str] = TIEBREAK_ORDER
) -> DataFrame:
    """The ranked list: primary contacts only, with the rescaled score as their ``lead_score``."""
    return add_or_replace_columns(
        rank_companies(scored.filter("is_primary_contact"), ties),
        lead_score="priority_score",
    )


def diff_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per domain of either ranked list, the most important ``change`` and its entries in both."""
    shown = (
        "rank",
        "lead_score",
        "tier",
        "contact_name",
        "email",
        "qualification_notes",
    )
    labels = {
        "contact_name": "contact",
        "email": "email",
        "qualification_notes": "signals",
        "lead_score": "rescored",
        "rank": "moved",
    }
    change = case_when(
        [
            ("old_rank IS NULL", "'added'"),
            ("rank IS NULL", "'dropped'"),
            *(
                (f"NOT ({name} <=> old_{name})", literal(label))
                for name, label in labels.items()
            ),
        ],
        otherwise="'unchanged'",
    )
    both = new.join(
        project(old, "domain", **{f"old_{name}": name for name in shown}),
        "domain",
        "full",
    )
    return project(
        both,
        "domain",
        f"{change} AS change",
        *(f"{age}{name}" for name in shown for age in ("", "old_")),
    )


def rank_contacts(prioritised: DataFrame) -> DataFrame:
    """Add ``row_no``, the order of the upload file, to contacts that have a priority."""
    order = [
        "priority_score DESC",
        "is_primary_contact",
        "lead_score DESC",
        *TIEBREAK_ORDER,
    ]
    return add_row_number(prioritised, order, "row_no")


def select_top_accounts(scored: DataFrame, size: int) -> DataFrame:
    """The hottest companies by their best-scored contact, primary or not, with a ``rank``."""
    return top_n_rows(
        first_per_key(scored, ["domain"], SCORE_ORDER), SCORE_ORDER, size, "rank"
    )
