"""Score documents by their marginal probability under a unigram model of subword pieces (Kudo, 2018).

The model samples pieces independently until it samples the end-of-text token. A text's probability is the sum over
all of its segmentations, computed in log space with the forward algorithm over its lattice. Texts are
split as in ``word_counts``, with one space prepended to each word. No piece spans two words, so each distinct
word in a batch is scored only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leadmill.frames import aggregate
from leadmill.llm.arrays import get_binary_buffers, slice_batches
from leadmill.llm.lattice import Lattice, PieceIndex
from leadmill.llm.rows import TEXT_BYTES, PassthroughTable
from leadmill.llm.sentence_pieces import piece_bytes
from leadmill.llm.tokens import broadcast_by_value
from leadmill.llm.word_counts import SPLIT_BATCH_BYTES, split_words

_LATTICE_BATCH_BYTES = 128 << 10
# The end-of-text token is the empty piece, which sorts first.
_END_PIECE_ID = 0


@dataclass(frozen=True, eq=False)
class PieceModel:
    """Sorted ``pieces``, including the end-of-text token and all single bytes, with their natural-log probabilities."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: Iterable[tuple[bytes, float]]) -> PieceModel:
        """Build a model by normalising finite log scores.

        The end-of-text token and single bytes default to the lowest score. Pieces containing whitespace other
        than one leading space are dropped, since they cannot occur in a word.
        """
        valid_scores = {
            piece: score
            for piece, score in scores
            if len((b"x" + piece.removeprefix(b" ") + b"x").split()) == 1
        }
        default_scores = dict.fromkeys(
            [b"", *(bytes([value]) for value in range(256))],
            min(valid_scores.values(), default=0.0),
        )
        pieces, weights = zip(
            *sorted((default_scores | valid_scores).items()), strict=True
        )
        return cls(pieces, np.array(weights) - np.logaddexp.reduce(weights))

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> PieceModel:
        """Load the pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they are
        converted to probabilities using Zipf's law: inversely proportional to rank.
        """
        model = SentencePieceProcessor(model_file=model_file)
        indexed_pieces = enumerate(piece_bytes(model))
        pieces = {
            piece_id: piece
            for piece_id, piece in indexed_pieces
            if piece and not model.is_byte(piece_id)
        }
        scores = np.array([model.get_score(piece_id) for piece_id in pieces])
        if (scores == scores.round()).all():
            scores = -np.log(np.searchsorted(np.sort(-scores), -scores, side="right"))
        return cls.from_scores(zip(pieces.values(), scores.tolist(), strict=True))


class _WordLatticeBuilder:
    """Builds word lattices. Each worker creates the piece index lazily and caches it."""

    def __init__(self, pieces: tuple[bytes, ...]):
        self._pieces = pieces

    @cached_property
    def _index(self) -> PieceIndex:
        return PieceIndex(self._pieces)

    def of(self, words: pa.Array) -> Iterator[tuple[Lattice, np.ndarray]]:
        """Yield a lattice per batch of words, with the word index of each segment. End tokens have no segment."""
        word_offset = 0
        for batch in slice_batches(
            [pa.record_batch({"data": words})], _LATTICE_BATCH_BYTES
        ):
            data, offsets = get_binary_buffers(batch["data"])
            non_empty_indices = np.flatnonzero(np.diff(offsets))
            data = np.insert(data, offsets[non_empty_indices], ord(" "))
            lattice = Lattice(self._index, data)
            yield lattice, word_offset + non_empty_indices[
                np.cumsum(data == ord(" "))[lattice.starts] - 1
            ]
            word_offset += len(batch)


def _is_end_marker(words: pa.Array) -> np.ndarray:
    return np.diff(get_binary_buffers(words)[1]) == 0


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], lattices: Broadcast, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(len(weights))
    for batch in batches:
        occurrences = batch["occurrences"].to_numpy()
        expected_counts[_END_PIECE_ID] += occurrences[
            _is_end_marker(batch["word"])
        ].sum()
        for lattice, word_indices in lattices.value.of(batch["word"]):
            expected_counts += lattice.expected_uses(weights, occurrences[word_indices])
    piece_ids = np.flatnonzero(expected_counts)
    yield pa.record_batch({"piece": piece_ids, "uses": expected_counts[piece_ids]})


def _compute_log10_marginals(
    texts: pa.Array, lattices: _WordLatticeBuilder, model_weights: list[np.ndarray]
) -> np.ndarray:
    """Return one row of text scores per model. ``model_weights`` holds each model's log probabilities."""
    tokens, text_indices = split_words(texts)
    word_scores = np.outer(
        [weights[_END_PIECE_ID] for weights in model_weights],
        _is_end_marker(tokens.dictionary),
    )
    for lattice, word_indices in lattices.of(tokens.dictionary):
        for scores, weights in zip(word_scores, model_weights, strict=True):
            np.add.at(scores, word_indices, lattice.log_marginals(weights))
    return np.array(
        [
            np.bincount(text_indices, scores[tokens.indices.to_numpy()])
            for scores in word_scores
        ]
    ) / math.log(10)


def adapt_model(
    model: PieceModel,
    word_counts: DataFrame,
    passes: int = 2,
    prior_weight: float = 10_000,
) -> PieceModel:
    """Fit a model's probabilities to the full output of ``count_words`` using expectation maximisation.

    The vocabulary is unchanged. The input probabilities initialise the fit and act as a prior of ``prior_weight``
    pseudo-counts, so no probability drops to zero and empty input leaves the model unchanged. Only one value per
    piece is collected to the driver.
    """
    lattices = broadcast_by_value(
        word_counts.sparkSession, _WordLatticeBuilder(model.pieces)
    )
    weights = model.log_probabilities
    for _ in range(passes):
        e_step = partial(_compute_expected_counts, lattices=lattices, weights=weights)
        expected_counts = aggregate(
            word_counts.mapInArrow(e_step, "piece long, uses double"),
            ["piece"],
            uses="sum(uses)",
        ).toArrow()
        weights = model.log_probabilities + math.log(prior_weight)
        piece_ids = expected_counts["piece"].to_numpy()
        weights[piece_ids] = np.logaddexp(
            weights[piece_ids], np.log(expected_counts["uses"].to_numpy())
        )
        weights -= np.logaddexp.reduce(weights)
    return PieceModel(model.pieces, weights)


def score_documents(documents: DataFrame, /, **models: PieceModel) -> DataFrame:
    """Add one column per named model with the log10 probability of the whole ``text``, without a shuffle.

    The models must have the same vocabulary so that they can share lattices.

    A null or wordless text gets the probability of the end-of-text token alone. Any byte sequence can be scored, and
    texts and words of any length are scored without truncation or underflow. Rows are scored independently, so ids
    and duplicate rows have no effect. Empty input returns no rows. Other columns are preserved unless their names
    collide with a model name.
    """
    vocabularies = {model.pieces for model in models.values()}
    if len(vocabularies) != 1:
        raise ValueError(
            "Name at least one model, and only models with the same pieces."
        )
    lattices = broadcast_by_value(
        documents.sparkSession, _WordLatticeBuilder(*vocabularies)
    )
    weights = [model.log_probabilities for model in models.values()]

    @F.arrow_udf("array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"data": texts})], SPLIT_BATCH_BYTES)
        scores = (
            _compute_log10_marginals(batch["data"], lattices.value, weights)
            for batch in batches
        )
        return pa.array(
            [row for batch_scores in scores for row in batch_scores.T.tolist()],
            pa.list_(pa.float64()),
        )

    table = PassthroughTable(documents, "text")
    scored_df = table.rows.withColumn("_scores", score_texts(F.expr(TEXT_BYTES)))
    return table.result(
        scored_df, **{name: f"_scores[{index}]" for index, name in enumerate(models)}
    )
