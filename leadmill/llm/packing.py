"""Split documents into training sequences that never cross document boundaries and need no padding.

Implements Pouransari et al., "Dataset Decomposition" (2024): the binary representation of a document's length
determines its power-of-two chunks, and batches are drawn from buckets of equal-length sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from leadmill.frames import aggregate, add_columns, project
from leadmill.llm.arrays import to_binary_column, sizes_to_offsets, slice_batches
from leadmill.llm.rows import TEXT_BYTES
from leadmill.llm.scratch import materialize_parquet
from leadmill.llm.tokens import ENCODE_BATCH_BYTES, broadcast_encoder


def _decompose_documents(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, max_length: int
) -> Iterator[pa.RecordBatch]:
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
        token_ids, doc_offsets = encoder.value.encode(batch["data"])
        doc_lengths = np.diff(doc_offsets)
        chunk_counts = doc_lengths[:, None] // bucket_lengths
        chunk_counts[:, 1:] &= 1
        chunk_lengths = np.repeat(
            np.tile(bucket_lengths, len(doc_lengths)), chunk_counts.ravel()
        )
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
        chunk_offsets = sizes_to_offsets(chunk_lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
                "length": chunk_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_column(token_ids, chunk_offsets),
            }
        )


def _bucket_by_length(chunks: DataFrame, batch_tokens: int) -> DataFrame:
    """Assign sequence ids and batches, ordering chunks by descending length and then by the pseudo-random ``draw``.

    There are only about a dozen lengths, so for parallelism each bucket is split into sub-buckets (``lane``) by the
    leading bits of ``draw``, a few per partition. A chunk's id is its index within its sub-bucket plus the
    total size of the preceding sub-buckets.
    """
    sub_bucket_bits = (
        int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
        + 2
    )
    chunks = add_columns(chunks, lane=f"shiftright(draw, {64 - sub_bucket_bits})")
    sub_bucket_offsets = project(
        aggregate(chunks, ["length", "lane"], size="count(*)"),
        "length",
        "lane",
        before="sum(size) OVER (ORDER BY length DESC, lane) - size",
        before_in_bucket="sum(size) OVER (PARTITION BY length ORDER BY lane) - size",
    )
    row_index_expr = (
        "row_number() OVER (PARTITION BY length, lane ORDER BY draw, doc_id, start) - 1"
    )
    return project(
        add_columns(
            chunks.join(sub_bucket_offsets, ["length", "lane"]), place=row_index_expr
        ),
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        sequence_id="before + place",
        offset="0L",
        batch=f"(before_in_bucket + place) * length div {batch_tokens}",
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 1 << 19,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split it into chunks whose lengths are powers of two.

    A document yields as many chunks of ``max_length`` as fit, then one for each set bit of the remainder,
    longest first. Each chunk is its own sequence. Returns one row per chunk with ``doc_id``, its ``start`` in the
    document, ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` (contiguous
    from 0, shuffled by ``seed`` within each length), ``offset`` (0) and ``batch``, which numbers groups
    of ``batch_tokens`` tokens within a length. The numbering is independent of the partitioning.

    A null or empty text yields one chunk containing only the end id, and texts are never truncated.
    Every row is packed, even if its id is null or duplicated; identical chunks get consecutive sequence ids.
    Empty input returns no rows, and other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file, end_id)
    chunks = project(documents, doc_id="bigint(doc_id)", data=TEXT_BYTES).mapInArrow(
        partial(_decompose_documents, encoder=encoder, max_length=max_length),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    return _bucket_by_length(
        materialize_parquet(
            add_columns(
                chunks, draw=f"xxhash64({seed}, doc_id, start, doc_tokens, ids)"
            )
        ),
        batch_tokens,
    )
