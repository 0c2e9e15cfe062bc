"""Tests for the conversation prefix trie against a top-down reference implementation. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from leadmill.llm.prefix_trie import build_prefix_trie
from tests.llm.corpus import collect_rows, documents, generate_text
from tests.llm.plain_trie import NODE_COLUMNS, reference_trie_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return documents(spark, random.Random(0).sample(rows, len(rows)), SCHEMA)


def collect_trie_nodes(trie):
    return collect_rows(trie.with_ending_digests().select(*NODE_COLUMNS))


@pytest.mark.parametrize("block_turns", [100_000, 9])
def test_branching_duplicate_prefix_and_empty_conversations_match_reference(
    spark, many_partitions, block_turns
):
    rng = random.Random(1)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "né 語"),
        ("us", "erhi"),
        ("", ""),
    ]
    long_conversation = [("user", f"step {i}") for i in range(300)]
    conversations = {
        **{
            conv_id: rng.choices(turns, k=rng.randrange(6))
            for conv_id in range(-20, 400)
        },
        **{1000 + 7001 * i: turns[:3] for i in range(200)},
        **{
            -1000
            - prefix_length: long_conversation[:prefix_length]
            + turns[: prefix_length % 2]
            for prefix_length in range(0, 300, 23)
        },
    }
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_prefix_trie(
        make_turns_df(spark, conversations), conv_ids_df, block_turns=block_turns
    )
    assert collect_trie_nodes(trie) == reference_trie_rows(conversations)
    depths_df = trie.endings.join(trie.nodes.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert dict(depths_df.collect()) == {
        conv_id: len(conv_turns) for conv_id, conv_turns in conversations.items()
    }


def test_handles_nulls_ties_duplicate_rows_and_very_long_text(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        *[
            (1, 5, "user", long_text),
            (1, None, None, None),
            (2, 0, "", ""),
            (2, 1, "user", long_text),
            (None, 0, "user", "lost"),
        ],
        *[(3, 0, "user", "again")] * 2,
        *[
            (4, 0, "user", "a"),
            (4, 0, "user", "b"),
            (5, 7, "user", "b"),
            (5, 7, "user", "a"),
        ],
    ]
    shared_turns = [("", ""), ("user", long_text)]
    tied_turns = [("user", "a"), ("user", "b")]
    expected = {
        1: shared_turns,
        2: shared_turns,
        3: [("user", "again")] * 2,
        4: tied_turns,
        5: tied_turns,
    }
    assert collect_trie_nodes(
        build_prefix_trie(documents(spark, rows, SCHEMA))
    ) == reference_trie_rows(expected)


def test_handles_very_long_conversations(spark):
    turns_df = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'abc' AS text"
    )
    nodes_df = build_prefix_trie(turns_df).nodes
    assert nodes_df.count() == 20_001
    assert nodes_df.filter("depth = 0").select(
        "n_convs", "n_leaves", "saved_tokens"
    ).first() == (2, 1, 60_000)


def test_nodes_resolve_to_turns_and_support_custom_token_count_expression(spark):
    conversations = {
        7: [("user", "one two"), ("assistant", "yes")],
        8: [("user", "one two"), ("assistant", "no")],
    }
    trie = build_prefix_trie(
        make_turns_df(spark, conversations), tokens="size(split(text, ' '))"
    )
    shared_nodes = [(7, 0, None, None, 2), (7, 1, "user", "one two", 2)]
    leaf_nodes = [(7, 2, "assistant", "yes", 0), (8, 2, "assistant", "no", 0)]
    nodes_df = trie.with_turns().select(
        "conv_id", "depth", "role", "text", "saved_tokens"
    )
    assert collect_rows(nodes_df) == Counter(shared_nodes + leaf_nodes)


def test_empty_input_returns_no_nodes(spark):
    assert not collect_trie_nodes(build_prefix_trie(documents(spark, [], SCHEMA)))
