"""Tests for suffix automata and for removing passages seen in earlier documents, checked against brute force."""

from __future__ import annotations

from collections import Counter
from math import inf

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm.queries import substring_dedup
from leadmill.llm.sql import WORDS_WITHOUT_EARLIER_PASSAGES
from leadmill.llm.substring_dedup import remove_earlier_passages
from leadmill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    collect_rows,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    collect_checked_results,
    query_duckdb,
)


def brute_force(rows, length):
    tokenized = [
        (inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, words in sorted(tokenized):
        for i in range(len(words) - length + 1):
            first_seen.setdefault(tuple(words[i : i + length]), sort_key)
    for (doc_id, _), (sort_key, words) in zip(rows, tokenized):
        duplicate_starts = [
            i
            for i in range(len(words) - length + 1)
            if first_seen[tuple(words[i : i + length])] < sort_key
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        kept_bytes = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_bytes.decode()


@given(
    st.lists(st.text("abc", max_size=20), max_size=5),
    st.text("abcd", max_size=30),
    st.integers(0, 5),
)
@settings(deadline=None, derandomize=True, database=None, max_examples=300)
def test_matching_statistics_equal_longest_matches_in_earlier_sources(
    sources, text, source_cutoff
):
    automaton = SuffixAutomaton()
    for source_id, source_text in enumerate(sources):
        automaton.add(source_text, source_id)
    earlier_text = "|".join(sources[:source_cutoff])
    expected_lengths = [
        max(end - start for start in range(end + 1) if text[start:end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    assert (
        list(
            SuffixAutomaton(automaton.saved()).matching_statistics(text, source_cutoff)
        )
        == expected_lengths
    )


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        pytest.param(50, {}, id="all broadcast"),
        pytest.param(50, {"broadcast_bytes": 0, "lane_bytes": 2000}, id="all in lanes"),
        pytest.param(
            9,
            {"broadcast_bytes": 900, "lane_bytes": 300, "shard_bytes": 200},
            id="both with split shards",
        ),
    ],
)
def test_duplicates_shared_passages_and_edge_cases_match_brute_force(
    spark, many_partitions, length, sizes
):
    base_text = generate_text(1, 300)
    passage = generate_text(2, 70)
    texts = [
        *(replace_random_words(base_text, seed, seed % 5) for seed in range(12)),
        *(
            f"{generate_text(seed, seed % 30)}\n{passage}\t {generate_text(seed + 500, seed % 17)}"
            for seed in range(100, 140)
        ),
        f"{generate_text(3, 60)} | {generate_text(3, 60)}",
        *("ho ha " * count for count in (25, 24, 200)),
        *(
            generate_text(4, count)
            for count in (length - 1, length - 1, length, length + 1)
        ),
        passage.upper(),
    ]
    rows = [*enumerate(texts), *edge_case_rows()][::-1]
    deduplicated_df = remove_earlier_passages(documents(spark, rows), length, **sizes)
    assert collect_checked_results(
        deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == Counter(brute_force(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert not collect_checked_results(
        remove_earlier_passages(documents(spark, [])), "kept_text"
    )


def test_sample_documents_match_reference_sql(spark, tiny):
    assert collect_rows(substring_dedup(spark, tiny)) == query_duckdb(
        tiny, WORDS_WITHOUT_EARLIER_PASSAGES
    )
