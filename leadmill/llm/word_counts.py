"""Corpus word counts and the smoothed unigram language model built from them.

Text is split on ASCII whitespace and A-Z is lowercased. An end-of-text token, represented as the
empty string, is appended to every text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadmill.frames import aggregate, project
from leadmill.llm.arrays import (
    to_binary_column,
    get_binary_buffers,
    sizes_to_offsets,
    slice_batches,
)
from leadmill.llm.bags import BagBatch, sum_over_items
from leadmill.llm.rows import (
    DOC_KEY_COLUMNS,
    TEXT_BYTES,
    PassthroughTable,
    join_on_doc_key,
    keyed,
)
from leadmill.llm.scratch import materialize_parquet

SPLIT_BATCH_BYTES = 4 << 20
_MAX_BROADCAST_WORD_LENGTH = 64


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize a binary text column and return the tokens with the row index of each."""
    data, offsets = get_binary_buffers(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.diff(is_word_byte, prepend=False, append=False)
    is_boundary[offsets] = True
    word_starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    word_lengths = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - word_starts
    row_offsets = np.searchsorted(word_starts, offsets)
    word_bytes = np.frombuffer(data[is_word_byte].tobytes().lower(), np.uint8)
    tokens = to_binary_column(
        word_bytes, sizes_to_offsets(np.insert(word_lengths, row_offsets[1:], 0))
    )
    return tokens.dictionary_encode(), np.repeat(
        np.arange(len(texts)), np.diff(row_offsets) + 1
    )


def _count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SPLIT_BATCH_BYTES):
        tokens, _ = split_words(batch["data"])
        yield pa.record_batch(
            {
                "word": tokens.dictionary,
                "occurrences": np.bincount(tokens.indices.to_numpy()),
            }
        )


def _build_word_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[BagBatch]:
    for batch in slice_batches(batches, SPLIT_BATCH_BYTES):
        tokens, row_indices = split_words(batch["data"])
        keys = batch.select(DOC_KEY_COLUMNS).append_column(
            "n_tokens", pa.array(np.bincount(row_indices))
        )
        yield BagBatch(keys, row_indices, tokens, np.ones_like(row_indices))


def count_words(documents: DataFrame) -> DataFrame:
    """Return a materialized table of each distinct ``word`` in ``text`` (UTF-8 bytes) and its ``occurrences``.

    Duplicate rows are all counted. A null or blank text contributes a single end-of-text token.
    """
    partial_counts = project(documents, data=TEXT_BYTES).mapInArrow(
        _count_batch_words, "word binary, occurrences long"
    )
    return materialize_parquet(
        aggregate(partial_counts, ["word"], occurrences="sum(occurrences)")
    )


def add_baseline_scores(
    documents: DataFrame,
    word_counts: DataFrame,
    smoothing: float = 0.1,
    max_broadcast_words: int = 250_000,
) -> DataFrame:
    """Score each ``text`` with a unigram model from ``count_words``, as a baseline for stronger models.

    A token with count c has probability (c + smoothing) / (N + smoothing * (V + 1)), where N is the total
    token count and V is the vocabulary size. Adds ``n_tokens``, ``n_known`` (c > 0), ``train_tokens`` (N) and
    ``base_score``, the text's log10 probability. At most ``max_broadcast_words`` words of up to 64 bytes are
    broadcast and the rest are joined, so the limit does not affect the results.

    A null or blank text is a single end-of-text token, and texts are never truncated. IDs may be null or
    duplicated, and duplicate rows get the same score. If ``word_counts`` is empty, every score is 0; if
    ``documents`` is empty, so is the result. Other columns are preserved unless their names collide with
    an output column.
    """
    total_tokens, vocab_size = aggregate(
        word_counts, total="coalesce(sum(occurrences), 0)", different="count(*)"
    ).first()
    word_scores = project(
        word_counts,
        item="word",
        frequency=f"if(length(word) <= {_MAX_BROADCAST_WORD_LENGTH}, occurrences, NULL)",
        n_known="1L",
        gain=f"log10(1 + occurrences / {smoothing}D)",
    )
    table = PassthroughTable(documents, "doc_id", "text")
    rows = keyed(table.rows)
    doc_sums = sum_over_items(
        project(rows, *DOC_KEY_COLUMNS, data=TEXT_BYTES),
        [*DOC_KEY_COLUMNS, "n_tokens"],
        _build_word_bags,
        word_scores,
        max_broadcast_words,
    )
    oov_log_prob = math.log10(smoothing / (total_tokens + smoothing * (vocab_size + 1)))
    return table.result(
        join_on_doc_key(rows, doc_sums),
        n_tokens="n_tokens",
        n_known="n_known",
        train_tokens=f"{total_tokens}L",
        base_score=f"gain + n_tokens * {oov_log_prob}D",
    )
