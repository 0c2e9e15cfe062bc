"""Tests for the DataFrame helpers, including skew handling when one key holds a third of all rows."""

from __future__ import annotations

import pytest

from leadmill import frames
from tests.support import get_executed_plan, collect_sorted

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return an unsorted DataFrame with a third of its rows on key 0."""
    return spark.range(0, NUM_ROWS, numPartitions=8).selectExpr(
        f"id * 7919 % {NUM_ROWS} * 10 - 1000 AS ord",
        "if(id % 3 = 0, 0, id % 500) AS key",
        "sha1(string(id)) AS text",
    )


def test_first_per_key_reduces_before_the_shuffle(skewed):
    first_df = frames.first_per_key(skewed, ["key"], ["ord DESC"])
    assert collect_sorted(first_df, "key", "ord") == collect_sorted(
        frames.aggregate(skewed, ["key"], ord="max(ord)"), "key", "ord"
    )
    plan = get_executed_plan(first_df)
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "row_number(), 1, Partial"
    )


def test_lookup_uses_skew_join_between_aggregations_on_the_join_key(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    joined_df = frames.lookup(
        skewed, frames.aggregate(skewed, ["key"], low="min(ord)"), ["key"]
    )
    joined_df = frames.lookup(
        joined_df, frames.aggregate(skewed, ["key"], high="max(ord)"), ["key"]
    )
    totals_df = frames.aggregate(
        joined_df, ["key"], n="count_if(ord BETWEEN low AND high)", text="max(text)"
    )
    assert get_executed_plan(totals_df).count("(skew=true)") == 2
    assert sum(row.n for row in totals_df.collect()) == NUM_ROWS


def test_lookup_distributes_null_keys_across_partitions(
    skewed, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = frames.add_or_replace_columns(skewed, key="nullif(key, 0)")
    joined_df = frames.lookup(
        df, frames.aggregate(skewed, ["key"], n="count(*)"), ["key"]
    )
    counts_df = frames.aggregate(
        frames.add_columns(joined_df, part="spark_partition_id()"),
        ["part"],
        n="count_if(n IS NULL)",
    )
    unmatched_counts = [row.n for row in counts_df.collect()]
    assert sum(unmatched_counts) == skewed.filter("key = 0").count()
    assert max(unmatched_counts) < sum(unmatched_counts) / 6


def test_rows_are_numbered_across_partitions(skewed, many_partitions):
    numbered_df = frames.add_row_number(skewed, ["key DESC", "ord"], "place")
    rows = numbered_df.selectExpr("*", "spark_partition_id() AS part").collect()
    assert [row.place for row in rows] == list(range(1, NUM_ROWS + 1))
    assert rows == sorted(rows, key=lambda row: (-row.key, row.ord))
    assert len({row.part for row in rows if row.key == 0}) > 1


def test_rows_are_numbered_within_groups_that_span_partitions(skewed, many_partitions):
    numbered_df = frames.add_row_number(skewed, ["ord"], "place", within=["key"])
    window_expr = "row_number() OVER (PARTITION BY key ORDER BY ord)"
    assert collect_sorted(numbered_df, "ord", "place") == collect_sorted(
        skewed, "ord", window_expr
    )


def test_concat_ordered_preserves_order_across_blocks(skewed):
    expected = {}
    for _, key, text in collect_sorted(skewed, "ord", "key", "text"):
        expected.setdefault(key, []).append(text)
    concatenated_df = frames.concat_ordered(skewed, "key", "text", "; ")
    assert {
        row.key: row.text.split("; ") for row in concatenated_df.collect()
    } == expected


def test_pushdown_barrier_prevents_recomputing_a_filtered_column(skewed):
    derived_df = frames.add_columns(skewed, letters="regexp_extract(text, '[a-f]+', 0)")
    filtered_df = frames.add_pushdown_barrier(derived_df, "letters").filter(
        "letters > 'fff' AND letters < 'ffff'"
    )
    assert get_executed_plan(filtered_df).count("regexp_extract") == 1


def test_add_or_replace_columns_reads_original_values(spark):
    swapped_df = frames.add_or_replace_columns(
        spark.sql("SELECT 1 AS a, 2 AS b"), a="b", b="a", c="a + 10"
    )
    assert swapped_df.first().asDict() == {"a": 2, "b": 1, "c": 11}


def test_top_n_per_key_handles_limit_above_pushdown_threshold(spark):
    df = frames.project(spark.range(30_000), key="id % 2", ord="id")
    top_df = frames.top_n_per_key(df, ["key"], ["ord DESC"], 1500, "place")
    assert collect_sorted(top_df.filter("key = 1"), "place", "ord") == [
        (i + 1, 29_999 - 2 * i) for i in range(1500)
    ]
