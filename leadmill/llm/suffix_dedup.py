"""Exact substring deduplication: use suffix arrays to remove byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from leadmill.frames import aggregate, lookup, project
from leadmill.llm.arrays import sizes_to_offsets, concat_ranges
from leadmill.llm.passages import (
    BYTES,
    GROUP_BYTES,
    remove_spans,
    find_candidate_passages,
)
from leadmill.llm.rows import DOC_KEY_COLUMNS, PassthroughTable, keyed
from leadmill.llm.scratch import ScratchDirectory
from leadmill.llm.suffix_sort import compute_suffix_ranks
from leadmill.llm.tasks import repartition_and_sort, map_partition_rows

_DIGEST = "unhex(sha2(data, 256))"
_SORT_BATCH_BYTES = 128 << 10


def _find_repeated_spans(passages: list[tuple], length: int) -> Iterator[tuple]:
    """Return ``(digest, start, end)`` for each span whose suffixes share a rank or belong to a duplicated passage."""
    group_ids, digests, texts, has_duplicates = zip(*passages, strict=True)
    offsets = sizes_to_offsets([len(text) for text in texts])
    window_counts = np.diff(offsets) - length + 1
    text = np.frombuffer(b"".join(texts), np.uint8)
    starts = concat_ranges(offsets[:-1], window_counts)
    group_indices = np.unique(group_ids, return_inverse=True)[1].astype(
        np.min_scalar_type(len(group_ids))
    )
    ranks = compute_suffix_ranks(
        text, starts, np.repeat(group_indices, window_counts), length
    )

    is_repeated = np.zeros(len(text), bool)
    is_repeated[starts] = (np.bincount(ranks)[ranks] > 1) | np.repeat(
        has_duplicates, window_counts
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    passage_indices = np.searchsorted(offsets, run_starts, "right") - 1
    spans = np.stack(
        (
            passage_indices,
            run_starts - offsets[passage_indices],
            run_ends + length - 1 - offsets[passage_indices],
        ),
        axis=1,
    )
    return (
        (digests[passage_index], start, end)
        for passage_index, start, end in spans.tolist()
    )


def _sort_groups(passages: Iterator[tuple], length: int) -> Iterator[tuple]:
    """Suffix-sort complete groups, batching small ones together, and yield their repeated spans."""
    batch, batch_bytes = [], 0
    for _, group_passages in groupby(passages, itemgetter(0)):
        group_passages = list(group_passages)
        batch += group_passages
        batch_bytes += sum(len(data) for _, _, data, _ in group_passages)
        if batch_bytes >= _SORT_BATCH_BYTES:
            yield from _find_repeated_spans(batch, length)
            batch, batch_bytes = [], 0
    if batch:
        yield from _find_repeated_spans(batch, length)


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 200, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` bytes that also occurs at another position in the corpus.

    All occurrences are removed, including the first and repeats within one document. Matches never span
    document boundaries. The suffix array is built in independent groups (see ``passages``) by deep-shallow
    sorting. Identical passages are aggregated before the shuffle and sorted only once. ``group_bytes`` does
    not affect the result.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed spans), ``kept_bytes`` and ``kept_text``,
    which is ``kept_bytes`` with incomplete UTF-8 sequences dropped.

    Null text is treated as empty, and texts are never truncated. ``doc_id`` may be null or duplicated:
    each row is a separate document, so duplicate rows match each other. Empty input produces no rows.
    Other columns are preserved unless they share a name with a result column.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    table = PassthroughTable(documents, "doc_id", "text")
    keyed_df = keyed(table.rows)
    with ScratchDirectory(documents.sparkSession) as scratch:
        passages_df = find_candidate_passages(
            keyed_df,
            BYTES,
            min_bytes,
            scratch,
            within_documents=True,
            group_bytes=group_bytes,
        )
        distinct_df = aggregate(
            passages_df, ["group", "data"], copied="count(*) + sum(echo) > 1"
        )
        passage_spans_df = map_partition_rows(
            project(
                repartition_and_sort(distinct_df, ["group"]),
                "group",
                f"{_DIGEST} AS digest",
                "data",
                "copied",
            ),
            partial(_sort_groups, length=min_bytes),
            "digest binary, run_start long, run_end long",
        )
        document_spans_df = project(
            lookup(
                project(
                    passages_df, *DOC_KEY_COLUMNS, "echo", base="start", digest=_DIGEST
                ),
                passage_spans_df,
                ["digest"],
                "inner",
            ),
            *DOC_KEY_COLUMNS,
            start="base + run_start",
            end="base + run_end + echo",
        )
        keyed_df = remove_spans(keyed_df, document_spans_df, BYTES)
    return table.result(
        keyed_df,
        n_bytes="_size",
        n_removed="_removed",
        n_spans="_runs",
        kept_bytes="_kept",
        kept_text="_kept_text",
    )
