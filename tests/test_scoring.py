"""Tests for lead scores, qualification notes, rescaling and tiers."""

from __future__ import annotations

import pytest

from leadmill.frames import project
from leadmill.functions.sql import literal, literal_list
from leadmill.operators import scoring
from leadmill.settings import ScoreWeights
from tests.support import collect_sorted

TEXT_COLUMNS = """
    hiring_job_title tech_stack_tier tech_stack_tools new_sales_hire_tier new_sales_hire_role
    funding_intent last_funding_type linkedin_post_topic email contact_seniority""".split()
TIER_COLUMNS = (
    "tech_stack_tier",
    "new_sales_hire_tier",
    "funding_intent",
    "linkedin_post_topic",
)


def score(spark, weights, **overrides):
    lead = dict.fromkeys(TEXT_COLUMNS, "string(NULL)") | {
        "hiring_signal": "false",
        "has_sales_leader": "false",
    }
    lead |= {name: literal(value) for name, value in overrides.items()}
    scored_row = scoring.score_leads(project(spark.range(1), **lead), weights).first()
    return scored_row.lead_score, scored_row.qualification_notes


def make_scores_df(spark, scores):
    return project(spark.range(1), lead_score=f"explode(array({literal_list(scores)}))")


def test_lowest_middle_and_highest_scores(spark):
    weights = ScoreWeights()
    assert score(spark, weights) == (5, None)
    assert score(
        spark,
        weights,
        **dict.fromkeys(TIER_COLUMNS, "MED"),
        contact_seniority="Founder/CEO",
    ) == (
        32,
        "CRM: | New sales leader<=12mo: | Funded<=24mo | Posts on outbound/GTM(MED)",
    )
    best_lead = dict.fromkeys(TIER_COLUMNS, "HIGH") | {
        "hiring_signal": True,
        "has_sales_leader": True,
    }
    best_lead |= {
        "hiring_job_title": "x" * 50,
        "email": "a@b.test",
        "contact_seniority": "Sales Leader",
    }
    total, notes = score(spark, weights, **best_lead)
    assert total == 100
    assert notes.startswith(
        f"Hiring:{'x' * 40} | Uses outbound tool: | "
    ) and notes.endswith(" | Verified email")


def test_score_is_capped_with_custom_weights(spark):
    assert score(spark, ScoreWeights(hiring=500), hiring_signal=True) == (
        100,
        "Hiring:",
    )


@pytest.mark.parametrize(
    "expected",
    [{5: 70, 65: 94, 80: 100}, {5: 70, 6: 78, 8: 92, 9: 100}, {42: 70}],
    ids=["plain", "halves", "equal"],
)
def test_rescaling_rounds_half_to_even(spark, expected):
    assert (
        dict(
            collect_sorted(
                scoring.add_priority(make_scores_df(spark, expected)),
                "lead_score",
                "priority_score",
            )
        )
        == expected
    )


def test_tier_boundaries(spark):
    tiers_df = scoring.add_priority(
        make_scores_df(spark, [70, 76, 77, 79, 80, 82, 83, 89, 90, 91, 100])
    )
    rows = collect_sorted(
        tiers_df, "priority_score", "lead_score_tier", "substr(tier, 6, 1)"
    )
    assert [grade for _, grade, _ in rows] == "C C B B B B A A A A+ A+".split()
    assert "".join(tier_number for _, _, tier_number in rows) == "33332222111"


def test_company_without_primary_contact_falls_back_to_highest_score(spark):
    leads_df = spark.sql("""
        SELECT *, 'contacts' AS origin FROM VALUES
            (1, 'a', false, 90), (2, 'a', true, 10), (3, 'b', false, 20), (4, 'b', false, 30)
        AS leads (ord, domain, is_primary_contact, lead_score)""")
    assert collect_sorted(
        scoring.select_best_lead_per_company(leads_df), "domain", "ord"
    ) == [("a", 2), ("b", 4)]
