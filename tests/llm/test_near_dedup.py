"""Test SuperMinHash signatures, and near-duplicate connected components against an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm import near_dedup
from leadmill.llm.arrays import GOLDEN_GAMMA, mix64
from leadmill.llm.near_dedup import SimilarityConfig, group_near_duplicates
from leadmill.llm.pair_screen import BlockMember, find_candidate_pairs, parity_bits
from leadmill.llm.queries import minhash_near_dedup
from leadmill.llm.scratch import ScratchDirectory
from leadmill.llm.sql import NEAR_DUPLICATE_COMPONENTS
from leadmill.llm.superminhash import hash_shingles, encode_shingles, compute_signatures
from tests.llm.corpus import (
    collect_rows,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    collect_checked_results,
    query_duckdb,
    words,
)

_PARTS = [
    b" ",
    b"\n",
    b"\x0b",
    b"a",
    b"A",
    b"\x00",
    b"\xc3\x89",
    b"\xc3\xa9",
    b"eightlet",
    b"morethaneight",
]
edge_case_bytes = st.lists(st.sampled_from(_PARTS), max_size=25).map(b"".join)


def shingle_set(text, width):
    tokens = text.lower().split()
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        if tokens
        else set()
    )


def brute_force_dedup(rows, width, percent):
    shingle_sets = [
        (doc_id, shingle_set((text or "").encode(), width)) for doc_id, text in rows
    ]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (a_id, a), (b_id, b) in combinations(shingle_sets, 2):
        if (
            a
            and None not in (a_id, b_id)
            and 100 * (n_shared := len(a & b)) >= percent * (len(a) + len(b) - n_shared)
        ):
            min_label, max_label = sorted((labels[a_id], labels[b_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return Counter(
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


@given(st.lists(edge_case_bytes, min_size=2, max_size=4), st.integers(1, 4))
@settings(deadline=None, derandomize=True, database=None)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    reference_sets = [shingle_set(text, width) for text in texts]
    for arrays in (
        hash_shingles(pa.array(texts), width),
        encode_shingles(texts, width),
    ):
        encoded_sets = [set(array.tolist()) for array in arrays]
        assert [len(a & b) for a in encoded_sets for b in encoded_sets] == [
            len(a & b) for a in reference_sets for b in reference_sets
        ]


def test_prefilter_keeps_all_uncompared_similar_pairs_with_few_false_positives():
    rng = np.random.default_rng(1)
    elements = rng.integers(2**63, size=400, dtype=np.uint64)
    sets = sorted(
        (
            elements[start : start + size]
            for start, size in rng.integers(1, [60, 340], (300, 2))
        ),
        key=len,
    )
    members = [
        BlockMember(len(shingles), parity_bits(shingles), [i % 7])
        for i, shingles in enumerate(sets)
    ]
    candidate_pairs = {
        (i, j)
        for i, candidates in find_candidate_pairs(members, 80)
        for j in candidates.tolist()
    }
    uncompared_pairs = {(i, j) for i, j in combinations(range(300), 2) if (i - j) % 7}
    similar_pairs = {
        (i, j)
        for i, j in uncompared_pairs
        if SimilarityConfig().links(sets[i], sets[j])
    }
    assert similar_pairs <= candidate_pairs <= uncompared_pairs and len(
        candidate_pairs
    ) < 1.2 * len(similar_pairs)


def test_early_termination_matches_full_permutation_signature():
    sets = [
        np.random.default_rng(count).integers(2**63, size=count, dtype=np.uint64)
        for count in (0, 1, 5, 300)
    ]
    for elements, signature in zip(sets, compute_signatures(sets, 16)):
        expected = [16 << 32] * 16
        for random_values in mix64(
            elements[:, None] + GOLDEN_GAMMA * np.arange(1, 17, dtype=np.uint64)
        ).tolist():
            slots = list(range(16))
            for rank, random_value in enumerate(random_values):
                swap_index = rank + ((random_value >> 32) * (16 - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(
                    expected[slots[rank]], rank << 32 | random_value % 2**32
                )
        assert signature.tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**63, size=(1000, 60), dtype=np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :45]), 128)
        == compute_signatures(list(unions[:, 15:]), 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(3, 85, block_documents=4)],
    ids=["default", "crowded"],
)
def test_clusters_chains_and_edge_cases_match_brute_force(
    spark, many_partitions, similarity
):
    chain_words = words(2, 400)
    width = similarity.shingle_words
    texts = [
        *(
            replace_random_words(generate_text(1, 200), seed, 1 + seed % 9)
            for seed in range(60)
        ),
        *(" ".join(chain_words[start : start + 150]) for start in range(200, 0, -10)),
        *(
            f"{generate_text(3, 100)} {generate_text(100 + seed // 2, 8 + seed % 23)}"
            for seed in range(50)
        ),
        *(
            generate_text(4, n_shingles + width - 1)
            for n_shingles in (100, similarity.percent)
        ),
        *(
            generate_text(5, n_shingles + width - 1)
            for n_shingles in (100, similarity.percent - 1)
        ),
        *(
            "Two Words",
            "two\n words",
            "two words É",
            "two words é",
            generate_text(9010, 59_000),
        ),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    grouped_df = group_near_duplicates(documents(spark, rows), similarity)
    expected = brute_force_dedup(rows, width, similarity.percent)
    assert (
        collect_checked_results(
            grouped_df, "doc_id", "n_shingles", "component_id", "kept"
        )
        == expected
    )


def test_templated_documents_shuffle_few_texts_and_compare_pairs_at_most_once(
    spark, monkeypatch
):
    def spy_verified(candidates_df, *args):
        candidate_rows.extend(candidates_df.collect())
        return original_verified(candidates_df, *args)

    rng = random.Random(7)
    candidate_rows = []
    original_verified = near_dedup._verified
    monkeypatch.setattr(near_dedup, "_verified", spy_verified)
    template = list(enumerate(words(7, 200)))
    texts = [
        " ".join(
            word if i % 10 else f"{word}{rng.randrange(3)}" for i, word in template
        )
        for _ in range(1000)
    ]
    rows = list(enumerate(texts))
    grouped_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(3, 85, block_documents=128)
    )
    assert collect_checked_results(
        grouped_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_dedup(rows, 3, 85)
    assert 0 < len(candidate_rows) < len(rows)
    same_block_pairs = (
        pair
        for pair in combinations(candidate_rows, 2)
        if pair[0].block == pair[1].block
    )
    comparison_counts = Counter(
        frozenset((a["_id"], b["_id"]))
        for a, b in same_block_pairs
        if not set(a.met) & set(b.met)
    )
    assert max(comparison_counts.values()) == 1


def test_intermediate_file_count_depends_on_corpus_size_not_shuffle_partitions(
    spark, configure, monkeypatch
):
    def spy_store(scratch, df):
        stored_df = original_store(scratch, df)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df

    file_counts = []
    original_store = ScratchDirectory.store
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(ScratchDirectory, "store", spy_store)
    configure(
        {
            "spark.sql.shuffle.partitions": 3 * parallelism,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = list(
        enumerate(
            replace_random_words(generate_text(1, 200), seed, 1 + seed % 9)
            for seed in range(60)
        )
    )
    grouped_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(3, 85, block_documents=4)
    )
    assert collect_checked_results(
        grouped_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_dedup(rows, 3, 85)
    assert max(file_counts) <= parallelism


def test_empty_input_returns_no_rows(spark):
    assert not collect_checked_results(
        group_near_duplicates(documents(spark, [])), "kept"
    )


def test_sample_documents_match_reference_sql(spark, tiny):
    assert collect_rows(minhash_near_dedup(spark, tiny)) == query_duckdb(
        tiny, NEAR_DUPLICATE_COMPONENTS
    )
