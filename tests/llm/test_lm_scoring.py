"""Test lattice scores against exhaustive segmentation, and the word baseline against reference word counts."""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm.lattice import Lattice, PieceIndex
from leadmill.llm.lm_scoring import PieceModel, adapt_model, score_documents
from leadmill.llm.queries import compute_language_model_scores
from leadmill.llm.tables import resolve_tokenizer_path
from leadmill.llm.word_counts import add_baseline_scores, count_words
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    collect_checked_results,
    sample_rows,
)

SCORES = {
    "a": -1,
    "b": -2,
    " ": -2.5,
    " a": -2,
    "ab": -1.5,
    "ba": -3,
    "aba": -4,
    "bbab": -2,
    "é": -3,
    "a b": -1,
}
SMALL_MODEL = PieceModel.from_scores(
    (piece.encode(), score) for piece, score in SCORES.items()
)


def get_piece_weights(model):
    return dict(zip(model.pieces, model.log_probabilities.tolist()))


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def normalize_to_bytes(text):
    return b"".join(b" " + word for word in tokens(text)[:-1])


def segmentations(data, weights):
    """Yield every segmentation of the bytes into pieces, with its probability."""
    if not data:
        yield (), 1.0
    for prefix in (
        data[:size] for size in range(1, len(data) + 1) if data[:size] in weights
    ):
        for rest, probability in segmentations(data[len(prefix) :], weights):
            yield (prefix, *rest), math.exp(weights[prefix]) * probability


def expected_uses(data, weights):
    paths = list(segmentations(data, weights))
    piece_counts = Counter()
    total = sum(probability for _, probability in paths)
    for pieces, probability in paths:
        for piece in pieces:
            piece_counts[piece] += probability / total
    return piece_counts


def reference_forward_score(text, weights):
    data = normalize_to_bytes(text)
    log_alpha = [0.0]
    max_piece_length = max(map(len, weights))
    for end in range(1, len(data) + 1):
        starts = (
            start
            for start in range(max(end - max_piece_length, 0), end)
            if data[start:end] in weights
        )
        path_scores = [log_alpha[start] + weights[data[start:end]] for start in starts]
        log_alpha.append(
            max(path_scores)
            + math.log(sum(math.exp(score - max(path_scores)) for score in path_scores))
        )
    return (log_alpha[-1] + weights[b""]) / math.log(10)


def reference_baseline(text, counts):
    doc_tokens, total = tokens(text), counts.total()
    score = sum(
        math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for token in doc_tokens
    )
    return (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
        total,
        pytest.approx(score),
    )


@given(st.text("ab é語", max_size=10).map(str.encode))
@settings(deadline=None, derandomize=True, database=None)
def test_forward_backward_matches_exhaustive_segmentation(data):
    lattice = Lattice(PieceIndex(SMALL_MODEL.pieces), np.frombuffer(data, np.uint8))
    weights = get_piece_weights(SMALL_MODEL)
    total = sum(probability for _, probability in segmentations(data, weights))
    assert lattice.log_marginals(SMALL_MODEL.log_probabilities).sum() == pytest.approx(
        math.log(total)
    )
    actual = lattice.expected_uses(SMALL_MODEL.log_probabilities, 1.0)
    expected = expected_uses(data, weights)
    assert actual.tolist() == pytest.approx(
        [expected[piece] for piece in SMALL_MODEL.pieces]
    )


def test_explicit_scores_preserve_ratios_and_ranks_follow_zipfs_law():
    weights = get_piece_weights(SMALL_MODEL)
    assert weights[b"a"] - weights[b"aba"] == pytest.approx(3) and b"a b" not in weights
    ranked_model = PieceModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    first, second, third = np.exp(np.sort(ranked_model.log_probabilities)[::-1][:3])
    assert (first / second, first / third) == pytest.approx((2, 3))
    assert [
        np.exp(model.log_probabilities).sum() for model in (SMALL_MODEL, ranked_model)
    ] == pytest.approx([1, 1])


def test_edge_cases_and_long_words_match_reference_forward_score(spark):
    rows = [(1, "ABa  bbab\né É"), (2, "ab" * 10_000), *edge_case_rows()]
    actual = collect_checked_results(
        score_documents(documents(spark, rows), score=SMALL_MODEL),
        "doc_id",
        "text",
        "score",
    )
    assert Counter(row[:2] for row in actual.elements()) == Counter(rows)
    assert all(
        score
        == pytest.approx(reference_forward_score(text, get_piece_weights(SMALL_MODEL)))
        for _, text, score in actual
    )


def test_adaptation_matches_brute_force_expectation_maximization(
    spark, many_partitions
):
    texts, weights = [
        "abab ba",
        "ABAB é",
        None,
        "bbaba abab",
        "bbaba abab",
    ], get_piece_weights(SMALL_MODEL)
    for _ in range(3):
        piece_counts = Counter(
            {
                piece: 5 * math.exp(weight)
                for piece, weight in get_piece_weights(SMALL_MODEL).items()
            }
        )
        for text in texts:
            piece_counts.update(
                expected_uses(normalize_to_bytes(text), weights) + Counter([b""])
            )
        weights = {
            piece: math.log(piece_counts[piece] / piece_counts.total())
            for piece in weights
        }
    adapted_model = adapt_model(
        SMALL_MODEL,
        count_words(documents(spark, list(enumerate(texts)))),
        passes=3,
        prior_weight=5,
    )
    assert get_piece_weights(adapted_model) == pytest.approx(weights)


@pytest.mark.parametrize("broadcast_words", [0, 40, 250_000])
def test_baseline_is_independent_of_broadcast_limit(
    spark, many_partitions, broadcast_words
):
    rows = [(1, f"The THE É é {generate_text(1, 300)}"), *edge_case_rows()]
    counts = Counter(token for _, text in rows[:-2] for token in tokens(text))
    scored_df = add_baseline_scores(
        documents(spark, rows),
        count_words(documents(spark, rows[:-2])),
        0.1,
        broadcast_words,
    )
    actual = collect_checked_results(
        scored_df, "doc_id", "text", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert Counter(row[:2] for row in actual.elements()) == Counter(rows)
    assert all(row[2:] == reference_baseline(row[1], counts) for row in actual)


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    counts = count_words(empty_df)
    assert get_piece_weights(adapt_model(SMALL_MODEL, counts)) == pytest.approx(
        get_piece_weights(SMALL_MODEL)
    )
    assert not collect_checked_results(
        add_baseline_scores(score_documents(empty_df, score=SMALL_MODEL), counts),
        "score",
    )
    assert collect_checked_results(
        add_baseline_scores(documents(spark, [(1, "a b")]), counts),
        "n_known",
        "base_score",
    ) == {(0, 0): 1}


def test_rejects_models_with_different_vocabularies(spark):
    with pytest.raises(ValueError, match="same pieces"):
        score_documents(
            documents(spark, []), one=SMALL_MODEL, other=PieceModel.from_scores([])
        )


def test_sample_documents_match_brute_force_and_adaptation_improves_held_out_scores(
    spark, tiny
):
    texts = dict(sample_rows(tiny, "documents", "doc_id", "text"))
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 10 == 0}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    rows = compute_language_model_scores(spark, tiny).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: (doc_id in held_out_ids, *reference_baseline(text, counts))
        for doc_id, text in texts.items()
    }
    held_out_rows = [row for row in rows if row.held_out]
    weights = get_piece_weights(
        PieceModel.from_sentencepiece(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    expected = [
        reference_forward_score(texts[row.doc_id], weights) for row in held_out_rows
    ]
    assert [row.vocabulary_score for row in held_out_rows] == pytest.approx(expected)
    assert sum(row.score for row in held_out_rows) > 0.85 * sum(expected)
