"""Tests for salted joins and key filters with auto-broadcast and AQE disabled. All companies are synthetic."""

from __future__ import annotations

import json
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

from leadmill.frames import aggregate, add_columns, conform_to_schema, lookup, project
from leadmill.key_sets import KeySet, apply_bloom_filter, split_by_bloom_filter
from leadmill.operators import hiring, posts, signals
from leadmill.operators.leads import build_leads
from leadmill.schemas import SCHEMAS
from leadmill.settings import DEFAULTS
from leadmill.skew import SaltedKeys, find_hot_keys, salted_lookup
from tests.support import collect_row_counts, get_executed_plan

NUM_ROWS = 12_000
HOT_KEY = "0.test"


@pytest.fixture(autouse=True)
def plain_session(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    domain_expr = "concat(if(id % 3 = 0, 0, nullif(id % 500, 7)), '.test')"
    return project(
        spark.range(0, NUM_ROWS, numPartitions=4),
        ord="id",
        domain=domain_expr,
        company_key="domain",
    )


@pytest.fixture
def companies(spark):
    return project(
        spark.range(0, 500, 2),
        domain="concat(id, '.test')",
        company_key="domain",
        company_name="'Acme'",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, companies, how):
    lookup_df = companies.drop("company_key")
    assert collect_row_counts(
        salted_lookup(skewed, lookup_df, ["domain"], how)
    ) == collect_row_counts(lookup(skewed, lookup_df, ["domain"], how))


def test_salted_join_is_correct_with_hot_keys_from_another_dataframe(skewed, companies):
    lookup_df = companies.drop("company_key")
    hot_keys_df = project(skewed, domain="'2.test'")
    assert collect_row_counts(
        SaltedKeys(hot_keys_df, ["domain"]).lookup(skewed, lookup_df)
    ) == collect_row_counts(lookup(skewed, lookup_df, ["domain"]))


def test_hot_company_does_not_cause_task_skew_in_full_jobs(data_dir, tmp_path):
    jobs = """
        qualified_people people_search_filter recovery_contact_upsert gap_alternate_blocks retry_worklist
        unmatched_research company_identity_clusters email_coverage""".split()
    command = [
        sys.executable,
        "-m",
        "tests.task_shares",
        str(data_dir / "sf0.01"),
        str(tmp_path),
        *jobs,
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=900,
    )
    task_shares = json.loads(result.stdout.splitlines()[-1])
    assert not {job: task_shares[job] for job in jobs if task_shares[job][0] > 0.2}


def test_find_hot_keys_returns_only_keys_that_would_fill_a_partition(skewed):
    assert len(find_hot_keys(skewed, ["domain"])) == 1
    assert (
        find_hot_keys(skewed, ["ord"])
        == find_hot_keys(skewed.limit(0), ["domain"])
        == {}
    )


def test_hot_key_rows_are_spread_across_partitions(skewed, companies):
    tech_stack_df = add_columns(
        companies, tech_stack_tools="'Sendlark'", tech_stack_tier="'HIGH'"
    )
    for joined_df in (
        hiring.match_adverts(skewed.drop("domain"), companies),
        signals.attach_signals(skewed, {signals.TECH_STACK: tech_stack_df}),
        build_leads(conform_to_schema(skewed, SCHEMAS["contacts"]), DEFAULTS.titles),
    ):
        rows = add_columns(joined_df, task="spark_partition_id()").collect()
        rows_per_partition = Counter(row.task for row in rows if row.domain == HOT_KEY)
        assert (
            rows_per_partition.total()
            >= NUM_ROWS / 3
            > 3 * max(rows_per_partition.values())
        )


@pytest.mark.parametrize("limit", ["-1", "1k", "10m"])
def test_key_set_matches_semi_join_and_broadcasts_only_within_threshold(
    skewed, companies, configure, limit
):
    expected = collect_row_counts(
        skewed.join(companies, "domain", "left_semi").select(skewed.columns)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    key_set = KeySet(
        companies.select("domain").union(
            companies.selectExpr("nullif(domain, '2.test')")
        )
    )
    assert (key_set.count, collect_row_counts(key_set.pick(skewed))) == (250, expected)
    assert ("Broadcast" in get_executed_plan(key_set.pick(skewed))) == (limit == "10m")
    assert KeySet(companies.select("domain").limit(0)).pick(skewed).isEmpty()


def test_saturated_bloom_filter_has_no_false_negatives(skewed, monkeypatch):
    monkeypatch.setattr("leadmill.key_sets._MOST_WORDS", 64)
    assert (
        apply_bloom_filter(skewed, skewed.filter("ord % 2 = 0").select("ord"))
        .filter("ord % 2 = 0")
        .count()
        == NUM_ROWS / 2
    )


def test_bloom_filter_split_is_disjoint_and_complete(skewed, companies):
    candidates_df, unmatched_df = split_by_bloom_filter(
        skewed, companies.select("domain")
    )
    assert collect_row_counts(candidates_df.union(unmatched_df)) == collect_row_counts(
        skewed
    )
    assert (
        unmatched_df.join(companies, "domain").isEmpty()
        and unmatched_df.count() > NUM_ROWS / 4
    )


def test_nearly_all_posts_outside_watchlist_are_filtered_before_classification(spark):
    url_expr = "concat('https://worknet.test/in/p', id)"
    date_expr = "'2026-09-01'"
    feed_df = project(
        spark.range(NUM_ROWS),
        ord="id",
        target_url=url_expr,
        content="'cold email'",
        posted_date=date_expr,
    )
    watchlist_df = project(spark.range(0, NUM_ROWS, 20), person_key="concat('p', id)")
    classified_df = posts.classify_deliveries(
        conform_to_schema(feed_df, SCHEMAS["profile_posts"]),
        DEFAULTS.signals,
        DEFAULTS.as_of,
        watchlist_df,
    )
    counts = aggregate(
        classified_df,
        kept="count_if(ord % 20 = 0 AND tier = 'HIGH')",
        others="count_if(ord % 20 > 0)",
    ).first()
    assert counts.kept == NUM_ROWS / 20 and counts.others < NUM_ROWS / 100
