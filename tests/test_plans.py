"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from leadmill.catalog import JOBS
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "name", ["icp_screen", "root_domains", "people_item_fields", "role_tenure"]
)
def test_row_level_jobs_avoid_shuffles_joins_and_python_udfs(spark, tiny, name):
    assert not re.search(
        "Exchange|Join|Python|Arrow", get_executed_plan(JOBS[name](spark, tiny))
    )


def test_pages_are_parsed_once_with_no_downstream_shuffle(spark, tiny):
    downstream_plan, _ = get_executed_plan(JOBS["card_highlights"](spark, tiny)).split(
        "MapInArrow"
    )
    assert "Exchange" not in downstream_plan


def test_posted_date_filter_is_pushed_down_to_parquet_scan(spark, tiny, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "GreaterThanOrEqual(posted_date,2026-08-12)" in get_executed_plan(
        JOBS["job_hits"](spark, tiny)
    )


def test_long_text_columns_are_pruned_when_unused_and_never_shuffled(spark, tiny):
    assert "description" not in get_executed_plan(JOBS["company_top_cut"](spark, tiny))
    assert "content" not in get_executed_plan(JOBS["recent_posts"](spark, tiny))
    plan = get_executed_plan(JOBS["post_hits"](spark, tiny))
    first_shuffle = re.search(
        r"Exchange hashpartitioning\(person_key#\d+, post_key", plan
    )
    assert first_shuffle.start() < plan.index("content")


@pytest.mark.parametrize(
    "name", ["employer_moves", "research_name_suggestions", "qualification_summary"]
)
def test_no_broadcast_or_cartesian_join_when_auto_broadcast_is_disabled(
    spark, tiny, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian", get_executed_plan(JOBS[name](spark, tiny))
    )


def test_quota_sample_limits_rows_before_shuffle_without_range_partitioning(
    spark, tiny
):
    plan = get_executed_plan(JOBS["directory_quota_sample"](spark, tiny))
    assert (
        re.search(r"WindowGroupLimit \[category.*Partial", plan)
        and "rangepartitioning" not in plan
    )
