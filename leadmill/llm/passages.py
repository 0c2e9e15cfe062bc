"""Partition text into small groups that co-locate identical windows, and remove spans from texts.

A whole corpus is too large to index on one machine, and shuffling every window would multiply its size. So only
the hashes of window cores (see ``minimizers``) are counted across the corpus. A window whose core occurs once
cannot be a duplicate. The rest are collected as *passages* and grouped by the smallest id of any document that
contains their core. Identical windows always land in the same group, so groups can be searched independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.frames import aggregate, add_columns, lookup, project, union
from leadmill.key_sets import apply_bloom_filter, split_by_bloom_filter
from leadmill.llm.arrays import (
    get_binary_buffers,
    batches_to_rows,
    slice_batches,
    word_hashes,
)
from leadmill.llm.minimizers import Segments, split_into_segments, max_segment_width
from leadmill.llm.rows import DOC_KEY_COLUMNS, TEXT_BYTES, join_on_doc_key
from leadmill.llm.scratch import ScratchDirectory, materialize_parquet

# Maximum total bytes of distinct passages in a group before it is split.
GROUP_BYTES = 128 << 10

_SLICE_BYTES = 256 << 10
_PASSAGE_WINDOWS = 8192
_SEGMENT_SCHEMA = (
    "_id long, _variant long, start long, windows long, echo long, core long"
)
_PASSAGE_SCHEMA = (
    "_id long, _variant long, start long, echo long, group long, data binary"
)


class SymbolUnit(NamedTuple):
    """The unit of a window (bytes or words): how to hash a column's symbols, and how to split and join a text."""

    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    symbol_bytes: int
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes


BYTES = SymbolUnit(lambda data, offsets: (data, offsets), 1, bytes, bytes, b"")
WORDS = SymbolUnit(word_hashes, 8, bytes.split, b" ".join, b" ")


def _segment_batch(
    batch: pa.RecordBatch, unit: SymbolUnit, length: int, width: int
) -> Segments:
    return split_into_segments(
        *unit.symbols(*get_binary_buffers(batch["data"])), length, width
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS} | columns
    )


def _extract_segment_texts(
    batch: pa.RecordBatch, segments: Segments, unit: SymbolUnit, length: int
) -> pa.Array:
    texts = [unit.split(text) for text in batch["data"].to_pylist()]
    ends = segments.start + segments.windows + length - 1
    spans = zip(
        segments.row.tolist(), segments.start.tolist(), ends.tolist(), strict=True
    )
    return pa.array(
        [unit.join(texts[row][start:end]) for row, start, end in spans], pa.binary()
    )


def _list_segments(
    batches: Iterator[pa.RecordBatch], unit: SymbolUnit, length: int, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        row, start, windows, echo, core = _segment_batch(batch, unit, length, width)
        yield _build_keyed_batch(
            batch, row, start=start, windows=windows, echo=echo, core=core
        )


def _merge_segments(
    batches: Iterator[pa.RecordBatch], unit: SymbolUnit, length: int
) -> Iterator[pa.RecordBatch]:
    """Convert each text's candidate segments to passages, merging adjacent segments assigned to the same group."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        row = np.repeat(
            np.arange(len(batch)), batch["pieces"].value_lengths().to_numpy()
        )
        start, windows, echo, group_id = (
            field.to_numpy() for field in batch["pieces"].flatten().flatten()
        )
        has_same_key = (np.diff([row, group_id, start // _PASSAGE_WINDOWS]) == 0).all(
            axis=0
        )
        extends_previous = (
            has_same_key
            & (np.diff(start) == windows[:-1])
            & (echo[1:] + echo[:-1] == 0)
        )
        run_starts = np.flatnonzero(np.concatenate(([True], ~extends_previous)))
        merged = Segments(
            row[run_starts],
            start[run_starts],
            np.add.reduceat(windows, run_starts),
            echo[run_starts],
            group_id[run_starts],
        )
        data = _extract_segment_texts(batch, merged, unit, length)
        yield _build_keyed_batch(
            batch,
            merged.row,
            start=merged.start,
            echo=merged.echo,
            group=merged.core,
            data=data,
        )


def _split_passages(
    batches: Iterator[pa.RecordBatch], unit: SymbolUnit, length: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Split passages into segments of at most ``width`` windows, using each segment's core as its group key."""
    for batch in slice_batches(batches, _SLICE_BYTES * width // length + 1):
        segments = _segment_batch(batch, unit, length, width)
        start, echo = (
            batch[name].to_numpy()[segments.row] for name in ("start", "echo")
        )
        data = _extract_segment_texts(batch, segments, unit, length)
        yield _build_keyed_batch(
            batch,
            segments.row,
            start=start + segments.start,
            echo=echo + segments.echo,
            group=segments.core,
            data=data,
        )


def find_candidate_passages(
    documents: DataFrame,
    unit: SymbolUnit,
    length: int,
    scratch: ScratchDirectory,
    *,
    within_documents: bool,
    group_bytes: int,
) -> DataFrame:
    """Return passages that cover every potentially duplicated window exactly once.

    ``documents`` must have the ``DOC_KEY_COLUMNS``. Each passage has its document's key, its ``start`` offset,
    its ``data``, its ``group`` and ``echo``, which accounts for repeats in periodic text. Duplicates within
    a single id count only if ``within_documents`` is set.

    To limit skew, a group with more than ``group_bytes`` of distinct passages is regrouped by progressively
    longer cores. The final core is the whole window, which leaves one distinct passage per group regardless
    of how many copies it has.
    """
    texts = project(documents, *DOC_KEY_COLUMNS, data=TEXT_BYTES)
    max_width = max_segment_width(length, unit.symbol_bytes)
    window_kwargs = {"unit": unit, "length": length}
    segments = scratch.store(
        texts.mapInArrow(
            partial(_list_segments, **window_kwargs, width=max_width), _SEGMENT_SCHEMA
        )
    )

    is_shared = (
        "count(*) + sum(echo) > 1" if within_documents else "min(_id) < max(_id)"
    )
    shared_cores = (
        aggregate(segments, ["core"], home="min(_id)", shared=is_shared)
        .filter("shared")
        .drop("shared")
    )
    candidates = aggregate(
        lookup(segments, shared_cores, ["core"], "inner"),
        DOC_KEY_COLUMNS,
        pieces="sort_array(collect_set(struct(start, windows, echo, home)))",
    )
    candidates = scratch.store(candidates)
    texts = join_on_doc_key(
        apply_bloom_filter(texts, project(candidates, *DOC_KEY_COLUMNS)),
        candidates,
        "inner",
    )
    passages = scratch.store(
        texts.mapInArrow(partial(_merge_segments, **window_kwargs), _PASSAGE_SCHEMA)
    )
    finalized_dfs = []

    for width in sorted({max_width, isqrt(max_width), 1}, reverse=True):
        distinct_passages = project(
            passages, "group", content="xxhash64(data)", size="length(data)"
        ).distinct()
        oversized_groups = aggregate(
            distinct_passages, ["group"], size="sum(size)"
        ).filter(f"size > {group_bytes}")
        oversized_groups = scratch.store(project(oversized_groups, "group"))
        if oversized_groups.isEmpty():
            break
        finalized_dfs.append(lookup(passages, oversized_groups, ["group"], "left_anti"))
        split_fn = partial(_split_passages, **window_kwargs, width=width)
        passages = scratch.store(
            lookup(passages, oversized_groups, ["group"], "left_semi").mapInArrow(
                split_fn, _PASSAGE_SCHEMA
            )
        )
    return union([*finalized_dfs, passages])


def _remove_text_spans(
    text: bytes, starts: list[int], ends: list[int], unit: SymbolUnit
) -> tuple:
    """Remove spans by keeping the text between each end and the next start. Both lists must be sorted separately."""
    symbols = unit.split(text)
    gaps = [
        (start, end)
        for start, end in zip([0, *ends], [*starts, len(symbols)], strict=True)
        if start < end
    ]
    parts = [unit.join(symbols[start:end]) for start, end in gaps]
    num_removed = len(symbols) - sum(end - start for start, end in gaps)
    num_runs = sum(end < start for end, start in zip([-1, *ends], starts))
    remaining = unit.separator.join(parts)
    valid_utf8 = (
        unit.separator.join(part.decode(errors="ignore").encode() for part in parts)
        if num_runs
        else remaining
    )
    return (
        len(symbols),
        num_removed,
        num_runs,
        None if remaining == text else remaining,
        None if valid_utf8 == remaining else valid_utf8,
    )


def remove_spans(documents: DataFrame, spans: DataFrame, unit: SymbolUnit) -> DataFrame:
    """Remove possibly overlapping spans (key, ``start``, ``end``) from documents that have the ``DOC_KEY_COLUMNS``.

    Adds ``_size`` and ``_removed`` (both in symbols), ``_runs`` (the number of contiguous ranges removed),
    ``_kept`` (the remaining bytes) and ``_kept_text``, which also drops partial UTF-8 characters left at span
    boundaries. A Bloom filter keeps documents without a span out of the shuffle.
    """
    result_type = pa.struct(
        dict.fromkeys(("size", "removed", "runs"), pa.int64())
        | dict.fromkeys(("kept", "readable"), pa.binary())
    )

    # To avoid sending text back unchanged, `kept` is null if it equals the input and `readable` if it equals `kept`.
    @F.arrow_udf("size long, removed long, runs long, kept binary, readable binary")
    def remove_spans_udf(
        texts: pa.Array, all_starts: pa.Array, all_ends: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch({"text": texts, "starts": all_starts, "ends": all_ends})
        rows = batches_to_rows([batch], *batch.column_names)
        return pa.array(
            [
                _remove_text_spans(text, starts or [], ends or [], unit)
                for text, starts, ends in rows
            ],
            result_type,
        )

    spans = aggregate(spans, DOC_KEY_COLUMNS, spans="collect_set(struct(start, end))")
    spans = materialize_parquet(
        project(
            spans,
            *DOC_KEY_COLUMNS,
            _starts="sort_array(spans.start)",
            _ends="sort_array(spans.end)",
        )
    )
    candidate_docs, unmatched_docs = split_by_bloom_filter(
        documents, project(spans, *DOC_KEY_COLUMNS)
    )
    # Spark would duplicate a deterministic UDF call into a later filter, requiring a second Python worker per task.
    nondeterministic_udf = remove_spans_udf.asNondeterministic()
    return add_columns(
        union([join_on_doc_key(candidate_docs, spans), unmatched_docs]).withColumn(
            "_cut", nondeterministic_udf(F.expr(TEXT_BYTES), "_starts", "_ends")
        ),
        _size="_cut.size",
        _removed="_cut.removed",
        _runs="_cut.runs",
        _kept=f"coalesce(_cut.kept, {TEXT_BYTES})",
        _kept_text="string(coalesce(_cut.readable, _kept))",
    )
