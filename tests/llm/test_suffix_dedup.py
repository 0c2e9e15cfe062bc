"""Tests for deep-shallow suffix sorting and for removing repeated byte strings, checked against brute force."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm.arrays import get_binary_buffers
from leadmill.llm.minimizers import split_into_segments
from leadmill.llm.passages import BYTES, find_candidate_passages
from leadmill.llm.queries import suffix_array_dedup
from leadmill.llm.rows import keyed
from leadmill.llm.scratch import ScratchDirectory
from leadmill.llm.suffix_dedup import remove_repeated_bytes
from leadmill.llm.suffix_sort import compute_suffix_ranks
from tests.llm.corpus import (
    collect_rows,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    collect_checked_results,
    sample_rows,
)

_PARTS = [b"a", b"ab", b"\xff", b"\x00", b"abc" * 9, b"a" * 45]
repetitive_bytes = st.lists(st.sampled_from(_PARTS), max_size=30).map(b"".join)


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = [False] * len(text)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = [True] * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), sum(
            is_removed for is_removed, _ in groupby(removed_mask)
        ), kept_bytes


@given(repetitive_bytes, st.integers(8, 60), st.integers(1, 3))
@settings(deadline=None, derandomize=True, database=None)
def test_ranks_match_sorted_suffix_order(text, depth, group_count):
    text += b"b" * depth
    starts = np.arange(len(text) - depth + 1)
    suffixes = [(start % group_count, text[start : start + depth]) for start in starts]
    sorted_suffixes = sorted(suffixes)
    ranks = compute_suffix_ranks(
        np.frombuffer(text, np.uint8), starts, starts % group_count, depth
    )
    assert ranks.tolist() == [
        bisect_left(sorted_suffixes, suffix) for suffix in suffixes
    ]


@given(st.lists(repetitive_bytes, min_size=1, max_size=5), st.integers(1, 9))
@settings(deadline=None, derandomize=True, database=None)
def test_each_window_is_in_one_segment_and_equal_windows_share_a_minimizer(
    texts, width
):
    covered_windows, minimizer_by_window = [], {}
    for row, start, n_windows, n_repeated_windows, minimizer in zip(
        *split_into_segments(*get_binary_buffers(pa.array(texts)), 24, width)
    ):
        for position in range(start, start + n_windows + n_repeated_windows):
            canonical_position = start + (position - start) % n_windows
            assert (
                texts[row][position : position + 24]
                == texts[row][canonical_position : canonical_position + 24]
            )
            assert (
                minimizer_by_window.setdefault(
                    texts[row][position : position + 24], minimizer
                )
                == minimizer
            )
            covered_windows.append((row, position))
    assert covered_windows == [
        (row, position)
        for row, text in enumerate(texts)
        for position in range(len(text) - 23)
    ]


@pytest.mark.parametrize(("length", "group_bytes"), [(200, 1 << 20), (40, 300)])
def test_duplicates_shared_passages_and_edge_cases_match_brute_force(
    spark, many_partitions, length, group_bytes
):
    base_text = generate_text(1, 200)
    passage = generate_text(2, 60)
    texts = [
        *(replace_random_words(base_text, seed, seed % 5) for seed in range(12)),
        *(
            f"{generate_text(seed, seed % 30)}{passage}{generate_text(-seed - 500, seed % 17)}"
            for seed in range(100, 140)
        ),
        f"{generate_text(3, 50)} | {generate_text(4, 9)} | {generate_text(3, 50)}",
        *(generate_text(5, 30) + "ho " * count for count in (20, 66, 67, 68, 400)),
        *("y" * count for count in (length - 1, length)),
        "x" * (length + 1),
        *(
            generate_text(6, 44)[span]
            for span in (slice(None, 110), slice(110, None), slice(None))
        ),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    deduplicated_df = remove_repeated_bytes(documents(spark, rows), length, group_bytes)
    assert collect_checked_results(
        deduplicated_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"
    ) == Counter(brute_force(rows, length))


def test_kept_text_drops_partial_utf8_characters(spark):
    rows = [(1, "aé-repeated-é!"), (2, "bũ-repeated-è?")]
    assert collect_checked_results(
        remove_repeated_bytes(documents(spark, rows), 10), "kept_bytes", "kept_text"
    ) == Counter([(b"a\xc3\xa9!", "a!"), (b"b\xc5\xa8?", "b?")])


def test_frequent_passage_does_not_create_oversized_groups(spark):
    rows = [
        (
            seed,
            f"{generate_text(seed, 30)} {generate_text(0, 60)} {generate_text(seed + 1000, 30)}",
        )
        for seed in range(1, 200)
    ]
    keyed_df = keyed(spark.createDataFrame(rows, "doc_id long, text string"))
    with ScratchDirectory(spark) as scratch:
        passages = find_candidate_passages(
            keyed_df, BYTES, 200, scratch, within_documents=True, group_bytes=4000
        ).collect()
    group_sizes = Counter()
    for group, data in {(passage.group, passage.data) for passage in passages}:
        group_sizes[group] += len(data)
    assert 0 < max(group_sizes.values()) <= 4000


def test_documents_without_repeats_are_not_shuffled(spark, many_partitions):
    rows = [(doc_id, generate_text(doc_id % 200, 60)) for doc_id in range(220)]
    deduplicated_df = remove_repeated_bytes(documents(spark, rows).coalesce(1))
    result_rows = deduplicated_df.selectExpr(
        "n_removed", "spark_partition_id()"
    ).collect()
    partition_counts = Counter(
        partition_id for n_removed, partition_id in result_rows if not n_removed
    )
    assert partition_counts.total() == 180 and max(partition_counts.values()) > 170


def test_empty_input_returns_no_rows(spark):
    assert not collect_checked_results(
        remove_repeated_bytes(documents(spark, [])), "kept_text"
    )


def test_sample_documents_match_brute_force(spark, tiny):
    expected = brute_force(sample_rows(tiny, "documents", "doc_id", "text"), 200)
    expected_with_digests = Counter(
        (*row, sha256(kept_bytes).hexdigest()) for *row, kept_bytes in expected
    )
    assert collect_rows(suffix_array_dedup(spark, tiny)) == expected_with_digests
