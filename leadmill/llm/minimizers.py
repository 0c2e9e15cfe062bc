"""Split texts into segments so that identical windows always fall into segments with the same core.

A window's *minimizer* is its eight-byte n-gram with the smallest hash. The minimizer's offset in the window,
modulo ``width``, is where the window's *core* starts (Groot Koerkamp and Pibiri, "The mod-minimizer",
2024). The core depends only on the window's content, and up to ``width`` consecutive windows
share the same one. Such a run of windows is a *segment*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from leadmill.llm.arrays import GOLDEN_GAMMA, eight_byte_view, mix64

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_WINDOWS_PER_BATCH = 1 << 15


class Segments(NamedTuple):
    """Runs of ``windows`` consecutive windows from symbol offset ``start`` in a ``row``, with their ``core`` hash.

    Periodic text would produce the same segment repeatedly, so consecutive duplicates are collapsed into one
    entry. ``echo`` is the number of windows in the dropped duplicates.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    echo: np.ndarray
    core: np.ndarray


def max_segment_width(length: int, symbol_bytes: int) -> int:
    """Return the ``width`` at which a core is about half a window.

    Such a core is long enough to make chance matches rare, yet short enough to be shared by many windows.
    """
    return (length - 8 // symbol_bytes + 2) // 2


def _find_minimizer_starts(
    ngrams: np.ndarray, ngrams_per_window: int, width: int
) -> np.ndarray:
    """Return the core start position of every window. Ties are broken by the leftmost minimum."""
    positions = np.arange(len(ngrams), dtype=np.uint32)
    rolling_min = ngrams * GOLDEN_GAMMA & _HIGH_32_BITS_MASK | positions
    span = 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    minimizers = rolling_min.astype(np.uint32)
    return minimizers - (minimizers - positions[: len(rolling_min)]) // width * width


def split_into_segments(
    symbols: np.ndarray, offsets: np.ndarray, length: int, width: int
) -> Segments:
    """Assign every window of ``length`` symbols that lies within a single row to exactly one segment."""
    if np.diff(offsets).max() < length:
        return Segments(*np.empty((5, 0), np.int64))
    ngrams = eight_byte_view(symbols)
    ngram_size = 8 // symbols.itemsize

    def get_covering_offsets(size: int) -> list[int]:
        return [*range(0, size - ngram_size, ngram_size), size - ngram_size]

    core_starts = np.concatenate(
        [
            start
            + _find_minimizer_starts(
                ngrams[start : start + _WINDOWS_PER_BATCH + length - ngram_size],
                length - ngram_size + 1,
                width,
            )
            for start in range(0, len(symbols) - length + 1, _WINDOWS_PER_BATCH)
        ]
    )
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    core_changes = np.flatnonzero(core_starts[1:] != core_starts[:-1]) + 1
    boundaries = np.sort(np.concatenate((core_changes, offsets[:-1], start_limits)))
    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    rows = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (window_counts > 0) & (starts < start_limits[rows])
    rows = rows[is_valid]
    starts = starts[is_valid]
    window_counts = window_counts[is_valid]

    core_hashes = np.zeros(len(starts), np.uint64)
    core_starts = core_starts[starts].astype(np.int64)
    for ngram_offset in get_covering_offsets(length - width + 1):
        core_hashes = mix64(core_hashes ^ ngrams[core_starts + ngram_offset])

    # A segment duplicates the previous one if both their first and their last windows are equal.
    duplicates = (
        np.flatnonzero(
            (core_hashes[1:] == core_hashes[:-1])
            & (window_counts[1:] == window_counts[:-1])
            & (rows[1:] == rows[:-1])
        )
        + 1
    )
    for ngram_offset in get_covering_offsets(length):
        first = starts[duplicates] + ngram_offset
        period = window_counts[duplicates]
        duplicates = duplicates[
            (ngrams[first] == ngrams[first - period])
            & (ngrams[first + period - 1] == ngrams[first - 1])
        ]
    retained = np.delete(np.arange(len(starts)), duplicates)
    rows = rows[retained]
    repeat_counts = np.diff(retained, append=len(starts)) - 1
    return Segments(
        rows,
        starts[retained] - offsets[rows],
        window_counts[retained],
        repeat_counts * window_counts[retained],
        core_hashes[retained].view(np.int64),
    )
