"""Align two tokenizations of the same texts by byte offset and count token ID co-occurrences.

Side A is a byte-level BPE tokenizer and side B is a SentencePiece model. An as-of join, keyed by document,
matches each token to the token on the other side that covers its start offset. Joining in both directions
yields all *overlaps*. An overlap whose tokens end at the same offset closes a *group*, and each pair of an
A token and a B token within a group is a *link*.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from leadmill.frames import aggregate, add_columns, lookup, project
from leadmill.llm.arrays import (
    to_binary_column,
    get_binary_buffers,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
)
from leadmill.llm.bags import BagBatch, sum_over_items
from leadmill.llm.rows import PassthroughTable
from leadmill.llm.scratch import materialize_parquet
from leadmill.llm.sentence_pieces import SentencePieceEncoder, piece_bytes
from leadmill.llm.tokens import Encoder, broadcast_by_value

# One record in a document's ``links``: a pair of token IDs and their link count in that document.
LINK_DTYPE = np.dtype([("a", "<u4"), ("b", "<u4"), ("times", "<i8")])

_ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_overlaps long, n_groups long, n_links long, groups string, links binary"
_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1
_ALIGN_BATCH_BYTES = 512 << 10
_LINK_BATCH_BYTES = 8 << 20
_WORD_CACHE_SIZE = 1_000_000
# Byte-level BPE maps these bytes to themselves and the rest to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class _TokenBatch(NamedTuple):
    """One tokenizer's output: token ``ids``, their byte offsets (``bounds``) and each document's ``first`` token index."""

    ids: np.ndarray
    bounds: np.ndarray
    first: np.ndarray

    def of_documents(self, doc_mask: np.ndarray) -> _TokenBatch:
        counts = np.diff(self.first)
        token_mask = np.repeat(doc_mask, counts)
        return _TokenBatch(
            self.ids[token_mask],
            sizes_to_offsets(np.diff(self.bounds)[token_mask]),
            sizes_to_offsets(counts * doc_mask),
        )

    def frame(self) -> pd.DataFrame:
        doc_indices = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        columns = {
            "document": doc_indices,
            "start": self.bounds[:-1],
            "token": np.arange(len(self.ids)),
        }
        return pd.DataFrame(columns, copy=False)


class _AlignmentTokenizer:
    """An encoder paired with a lookup table from token ID to bytes."""

    def __init__(self, encoder: Encoder, token_bytes: list[bytes]):
        if len(token_bytes) > _ID_MASK:
            raise ValueError(f"A vocabulary may have at most {_ID_MASK} ids.")
        self._encoder = encoder
        self._spellings = pa.array(token_bytes, pa.large_binary())

    @cached_property
    def numerals(self) -> np.ndarray:
        """Each token ID formatted as eight bytes: decimal digits, NUL padding and a trailing comma."""
        return np.frombuffer(
            b"".join(
                (b"%d" % n).ljust(7, b"\0") + b"," for n in range(len(self._spellings))
            ),
            "<u8",
        )

    def read(self, texts: pa.Array) -> tuple[_TokenBatch, np.ndarray]:
        """Tokenize the texts, returning the tokens and a mask of the texts that round-trip exactly."""
        ids, doc_offsets = self._encoder.encode(texts)
        ids = np.delete(ids, doc_offsets[1:] - 1)
        doc_offsets = doc_offsets - np.arange(len(doc_offsets))
        data, byte_offsets = get_binary_buffers(self._spellings.take(ids))
        is_lossless = pc.equal(to_binary_column(data, byte_offsets[doc_offsets]), texts)
        return _TokenBatch(ids, byte_offsets, doc_offsets), is_lossless.to_numpy(
            zero_copy_only=False
        )


def _load_byte_level_tokenizer(tokenizer_path: str) -> _AlignmentTokenizer:
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    non_printable_bytes = (
        value for value in range(256) if value not in _PRINTABLE_BYTES
    )
    byte_decoder = dict(enumerate(non_printable_bytes, 0x100))
    id_to_token = {
        token_id: token.translate(byte_decoder)
        for token, token_id in config["model"]["vocab"].items()
    }
    token_bytes = [
        id_to_token.get(token_id, "").encode("latin-1", "replace")
        for token_id in range(max(id_to_token) + 1)
    ]
    return _AlignmentTokenizer(
        Encoder(json.dumps(config | {"added_tokens": []}), 0, _WORD_CACHE_SIZE),
        token_bytes,
    )


def _load_sentencepiece_tokenizer(model_path: str) -> _AlignmentTokenizer:
    model_proto = Path(model_path).read_bytes()
    token_bytes = piece_bytes(SentencePieceProcessor(model_proto=model_proto))
    return _AlignmentTokenizer(
        SentencePieceEncoder(model_proto, 0, _WORD_CACHE_SIZE), token_bytes
    )


def _find_overlaps(a: _TokenBatch, b: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the A and B tokens whose byte ranges overlap, in text order."""

    def find_covering_tokens(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        return pd.merge_asof(
            left[["document", "start"]], right, on="start", by="document"
        )["token"].to_numpy()

    a_pdf, b_pdf = a.frame(), b.frame()
    pairs_from_a = a_pdf["token"].to_numpy() << 32 | find_covering_tokens(a_pdf, b_pdf)
    pairs_from_b = find_covering_tokens(b_pdf, a_pdf) << 32 | b_pdf["token"].to_numpy()
    pairs = np.sort(np.concatenate((pairs_from_a, pairs_from_b)), kind="stable")
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_ids_per_group(
    ids: np.ndarray, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each token ID within each group, returning parallel arrays of group index, ID and count."""
    keys, counts = np.unique(
        np.repeat(np.arange(len(group_offsets) - 1), np.diff(group_offsets)) << _ID_BITS
        | ids,
        return_counts=True,
    )
    return keys >> _ID_BITS, keys & _ID_MASK, counts


def _links(
    a: _TokenBatch,
    b: _TokenBatch,
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
    doc_group_offsets: np.ndarray,
) -> pa.Array:
    """Build a binary column of each document's ``LINK_DTYPE`` records.

    Pairs distinct IDs rather than individual tokens, because repetitive text can keep the two tokenizations
    misaligned for a whole page, producing one very large group.
    """
    a_groups, a_ids, a_counts = _count_ids_per_group(a.ids, a_offsets)
    b_groups, b_ids, b_counts = _count_ids_per_group(b.ids, b_offsets)
    b_ids_per_group = np.bincount(b_groups)
    a_indices = np.repeat(np.arange(len(a_ids)), b_ids_per_group[a_groups])
    b_indices = concat_ranges(
        sizes_to_offsets(b_ids_per_group)[a_groups], b_ids_per_group[a_groups]
    )
    doc_indices = np.repeat(
        np.arange(len(doc_group_offsets) - 1), np.diff(doc_group_offsets)
    )
    keys = ((doc_indices[a_groups] << _ID_BITS | a_ids) << _ID_BITS)[a_indices] | b_ids[
        b_indices
    ]
    codes, unique_keys = pd.factorize(keys)

    links = np.empty(len(unique_keys), LINK_DTYPE)
    link_counts = np.zeros(len(unique_keys), np.int64)
    np.add.at(link_counts, codes, a_counts[a_indices] * b_counts[b_indices])
    links["a"], links["b"], links["times"] = (
        unique_keys >> _ID_BITS & _ID_MASK,
        unique_keys & _ID_MASK,
        link_counts,
    )
    records_per_doc = np.bincount(
        unique_keys >> 2 * _ID_BITS, minlength=len(doc_group_offsets) - 1
    )
    return to_binary_column(
        links.view(np.uint8), sizes_to_offsets(records_per_doc) * LINK_DTYPE.itemsize
    )


def _format_groups(
    sides: list[tuple[np.ndarray, np.ndarray]], doc_group_offsets: np.ndarray
) -> pa.Array:
    """Serialize each document's groups to a string, given each side's formatted IDs and group offsets."""
    (a, a_offsets), (b, b_offsets) = sides
    buffer = np.empty(len(a) + len(b), "<u8")
    buffer[np.arange(len(a)) + np.repeat(b_offsets[:-1], np.diff(a_offsets))] = a
    buffer[np.arange(len(b)) + np.repeat(a_offsets[1:], np.diff(b_offsets))] = b
    doc_offsets = (a_offsets + b_offsets)[doc_group_offsets]
    separators = buffer.view(np.uint8)[7::8]
    separators[a_offsets[1:] + b_offsets[:-1] - 1] = ord("|")
    separators[a_offsets[1:] + b_offsets[1:] - 1] = ord(";")
    texts = (
        chunk.tobytes()[:-1].translate(None, b"\0")
        for chunk in np.split(buffer, doc_offsets[1:-1])
    )
    return pa.array(texts, pa.binary()).view(pa.string())


def _align_batches(
    batches: Iterator[pa.RecordBatch], sides: Broadcast, with_overlaps: bool
) -> Iterator[pa.RecordBatch]:
    tokenizer_a, tokenizer_b = sides.value
    for batch in slice_batches(batches, _ALIGN_BATCH_BYTES):
        (a, a_is_lossless), (b, b_is_lossless) = tokenizer_a.read(
            batch["data"]
        ), tokenizer_b.read(batch["data"])
        if not (is_lossless := a_is_lossless & b_is_lossless).all():
            a, b = a.of_documents(is_lossless), b.of_documents(is_lossless)
        a_indices, b_indices = _find_overlaps(a, b)
        group_ends = np.flatnonzero(a.bounds[a_indices + 1] == b.bounds[b_indices + 1])
        a_offsets, b_offsets = (
            np.concatenate(([0], indices[group_ends] + 1))
            for indices in (a_indices, b_indices)
        )
        doc_group_offsets = np.searchsorted(a_offsets, a.first)
        doc_overlap_offsets = np.searchsorted(a_indices, a.first)
        formatted_ids = [
            (tokenizer_a.numerals.take(a.ids), a_offsets),
            (tokenizer_b.numerals.take(b.ids), b_offsets),
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_a": np.diff(a.first),
            "n_b": np.diff(b.first),
            "n_overlaps": np.diff(doc_overlap_offsets),
            "n_groups": np.diff(doc_group_offsets),
            "n_links": np.diff(
                sizes_to_offsets(np.diff(a_offsets) * np.diff(b_offsets))[
                    doc_group_offsets
                ]
            ),
            "groups": _format_groups(formatted_ids, doc_group_offsets),
            "links": _links(a, b, a_offsets, b_offsets, doc_group_offsets),
        }
        if with_overlaps:
            positions = [
                indices - np.repeat(tokens.first[:-1], columns["n_overlaps"])
                for indices, tokens in ((a_indices, a), (b_indices, b))
            ]
            columns["overlaps"] = pa.ListArray.from_arrays(
                doc_overlap_offsets, pa.StructArray.from_arrays(positions, ["a", "b"])
            )
        yield pa.record_batch(columns)


def _read_link_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[BagBatch]:
    for batch in slice_batches(batches, _LINK_BATCH_BYTES):
        data, offsets = get_binary_buffers(batch["data"])
        links = data.view(LINK_DTYPE)
        row_indices = np.repeat(
            np.arange(len(batch)), np.diff(offsets) // LINK_DTYPE.itemsize
        )
        pairs = pa.array(links["a"].astype(np.int64) << _ID_BITS | links["b"])
        yield BagBatch(
            batch.drop_columns("data"),
            row_indices,
            pairs.dictionary_encode(),
            links["times"],
        )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bags in _read_link_bags(batches):
        yield pa.record_batch(
            {
                "pair": bags.items.dictionary,
                "documents": np.bincount(bags.items.indices.to_numpy()),
            }
        )


def align_tokenizers(
    documents_df: DataFrame,
    byte_level_path: str,
    sentencepiece_path: str,
    with_overlaps: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, prefixed with a space, with both tokenizers and align the tokens without a shuffle.

    Special token strings are treated as plain text. Each output row has ``doc_id``, the counts ``n_a``, ``n_b``,
    ``n_overlaps``, ``n_groups`` and ``n_links``, ``groups`` with token IDs formatted as ``a1,a2|b1;a3|b2,b3``,
    and ``links``, the raw bytes of a ``LINK_DTYPE`` array. If ``with_overlaps`` is set, ``overlaps`` lists the
    zero-based positions ``a`` and ``b`` of tokens whose byte ranges overlap.

    A text yields no tokens if it is null or empty, or does not round-trip exactly through both tokenizers. Texts
    are never split or truncated, so a task needs memory of about 100 times the size of the longest one. Rows with
    null or duplicate IDs are aligned too. Empty input produces no rows, and other columns are ignored.
    """
    tokenizers = _load_byte_level_tokenizer(
        byte_level_path
    ), _load_sentencepiece_tokenizer(sentencepiece_path)
    broadcast_tokenizers = broadcast_by_value(documents_df.sparkSession, tokenizers)
    schema = _ALIGNMENT_SCHEMA + (
        ", overlaps array<struct<a: long, b: long>>" if with_overlaps else ""
    )
    texts_df = project(
        documents_df,
        doc_id="bigint(doc_id)",
        data="binary(if(text <> '', concat(' ', text), ''))",
    )
    return texts_df.mapInArrow(
        partial(
            _align_batches, sides=broadcast_tokenizers, with_overlaps=with_overlaps
        ),
        schema,
    )


def count_linked_ids(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` that link each (``a_id``, ``b_id``) pair.

    ``is_best`` flags the most frequent pair for each ``a_id``, including ties. Input rows are not deduplicated.
    """
    counts_df = project(aligned_df, data="links").mapInArrow(
        _count_pairs, "pair long, documents long"
    )
    counts_df = materialize_parquet(
        aggregate(counts_df, ["pair"], documents="sum(documents)")
    )
    counts_df = project(
        counts_df,
        a_id=f"shiftright(pair, {_ID_BITS})",
        b_id=f"pair & {_ID_MASK}",
        documents="documents",
    )
    with_max_df = lookup(
        counts_df, aggregate(counts_df, ["a_id"], highest="max(documents)"), ["a_id"]
    )
    return project(
        with_max_df, "a_id", "b_id", "documents", is_best="documents = highest"
    )


def score_links(aligned_df: DataFrame, max_broadcast_pairs: int = 250_000) -> DataFrame:
    """Score each row's ``links`` by their corpus-wide frequency, as computed by ``count_linked_ids``.

    Adds ``n_best``, the number of links whose pair has ``is_best`` set, and ``count_sum``, the sum of document
    frequencies over all links. Both are 0 for rows without links. The input is materialized first, so drop
    unneeded columns beforehand. At most ``max_broadcast_pairs`` pairs are broadcast and the rest are joined, so
    the limit does not affect the result.
    """
    table = PassthroughTable(aligned_df, "links")
    rows_df = materialize_parquet(
        add_columns(table.rows, _row="monotonically_increasing_id()")
    )
    pair_stats_df = project(
        count_linked_ids(rows_df),
        item=f"shiftleft(a_id, {_ID_BITS}) | b_id",
        frequency="documents",
        n_best="bigint(is_best)",
        count_sum="documents",
    )
    sums_df = sum_over_items(
        project(rows_df, "_row", data="links"),
        ["_row"],
        _read_link_bags,
        pair_stats_df,
        max_broadcast_pairs,
    )
    return table.result(
        rows_df.join(sums_df.hint("shuffle_hash"), "_row"),
        n_best="n_best",
        count_sum="count_sum",
    )
