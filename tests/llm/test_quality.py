"""Tests for quality metrics against brute force, and for the likelihood-ratio classifier on held-out labels."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from math import log

import pytest
from xxhash import xxh64_intdigest

from leadmill.llm.quality import QualityRules, fit_log_ratios, evaluate_quality
from leadmill.llm.queries import quality_rules
from leadmill.llm.tables import read_documents, read_table, read_trusted_ids
from tests.llm.corpus import (
    collect_rows,
    documents,
    edge_case_rows,
    generate_text,
    collect_checked_results,
    sample_rows,
    words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(rows):
    for doc_id, text in rows:
        text = text or ""
        tokens = [word.decode() for word in text.encode().split()]
        lines = [line for line in text.split("\n") if line.encode().split()]
        ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
        ngram_counts = Counter(ngrams)
        n_repeat_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        )
        metrics = (
            sum(map(len, tokens)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
            n_repeat_words,
        )
        yield doc_id, len(tokens), *metrics, len(
            tokens
        ) < 20 or 100 * n_repeat_words > 30 * len(tokens)


def ngram_buckets(text, num_buckets):
    """Return the hash bucket of each unigram and bigram in the text.

    Mirrors Spark's ``xxhash64``, which starts from seed 42 and uses the running hash as the seed for each later value.
    """
    tokens = re.findall(r"[^\W_]+|(?:[^\w \t-\r]|_)+", text or "")
    hashes = [xxh64_intdigest(token.encode(), 42) for token in tokens]
    hash_bytes = [value.to_bytes(8, "little") for value in hashes]
    hashes += [
        xxh64_intdigest(second, xxh64_intdigest(first, 42))
        for first, second in pairwise(hash_bytes)
    ]
    return [value % num_buckets for value in hashes]


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_counts_match_brute_force_at_thresholds_and_on_edge_cases(spark):
    texts = [
        *(generate_text(1, count) for count in (7, 8, 19, 20)),
        *(
            f"{generate_text(2, 15)} {generate_text(3, count)} {generate_text(2, 15)}"
            for count in (69, 70)
        ),
        *("a " * count for count in (8, 9)),
        "a\n\n \n \na\na\r\n a\na\n<b> 5% & #1 | *$",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    scored_df = evaluate_quality(documents(spark, rows), [0])
    assert collect_checked_results(scored_df, *COUNT_COLUMNS, "kept") == Counter(
        (*row, not row[-1]) for row in brute_force(rows)
    )


def test_min_score_threshold_is_inclusive(spark):
    docs_df = documents(spark, [(1, generate_text(1, 30))])
    rules = QualityRules(min_score=-0.25)
    results = [
        collect_checked_results(
            evaluate_quality(docs_df, [weight], rules), "score", "kept"
        )
        for weight in (-250, -251)
    ]
    assert results == [{(-0.25, True): 1}, {(-0.251, False): 1}]


def test_rejects_text_unlike_trusted_documents(spark):
    # The noisy texts are synthetic.
    texts = [generate_text(seed, 3000) for seed in range(60)] + [
        "~~ ".join(words(seed, 3000)) for seed in range(60, 65)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    weights = fit_log_ratios(
        docs_df, ids(spark, [*range(30), 0, None, 999]), buckets=1024, max_trusted=25
    )
    assert collect_checked_results(
        evaluate_quality(docs_df, weights), "doc_id", "kept"
    ) == Counter((doc_id, doc_id < 60) for doc_id in range(65))


def test_weights_scores_and_predictions_match_brute_force(spark):
    # The noisy texts are synthetic.
    rows = [
        *(
            (seed, (" " if seed < 30 else "~~ ").join(words(seed, 1500)))
            for seed in range(36)
        ),
        *edge_case_rows(),
    ]
    raw_counts = Counter(
        bucket for _, text in rows for bucket in ngram_buckets(text, 256)
    )
    trusted_counts = Counter(
        bucket for _, text in rows[:20] for bucket in ngram_buckets(text, 256)
    )
    scale = trusted_counts.total() / raw_counts.total()
    weights = [
        round(
            1000
            * log((trusted_counts[bucket] + 16) / (raw_counts[bucket] * scale + 16))
        )
        for bucket in range(256)
    ]
    assert (
        fit_log_ratios(documents(spark, rows), ids(spark, range(20)), buckets=256)
        == weights
    )
    scored_rows = evaluate_quality(documents(spark, rows), weights).collect()
    for row in scored_rows:
        doc_buckets = ngram_buckets(row.text, 256)
        score = (
            sum(weights[bucket] for bucket in doc_buckets)
            / max(len(doc_buckets), 1)
            / 1000
        )
        assert (row.score, row.kept) == (
            pytest.approx(score),
            score >= -0.3 and not row.base_failed,
        )
    assert {row.kept for row in scored_rows if not row.base_failed} == {True, False}


def test_weights_are_zero_when_trusted_set_or_corpus_is_empty(spark):
    assert (
        fit_log_ratios(documents(spark, edge_case_rows()), ids(spark, []), buckets=8)
        == [0] * 8
    )
    assert fit_log_ratios(documents(spark, []), ids(spark, [1]), buckets=8) == [0] * 8
    assert not collect_checked_results(
        evaluate_quality(documents(spark, []), [0] * 8), "kept"
    )


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    corpus_df = read_documents(spark, folder)
    scored_df = evaluate_quality(
        corpus_df,
        fit_log_ratios(
            corpus_df, read_trusted_ids(spark, folder).filter("doc_id % 2 = 0")
        ),
    )
    held_out_df = scored_df.join(read_table(spark, folder, "labels"), "doc_id").filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    confusion_matrix = collect_rows(held_out_df.select("quality", "kept"))
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_sample_documents_match_brute_force(spark, tiny):
    expected = Counter(brute_force(sample_rows(tiny, "documents", "doc_id", "text")))
    assert collect_rows(quality_rules(spark, tiny).select(*COUNT_COLUMNS)) == expected
