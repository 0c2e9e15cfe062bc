"""NumPy and Arrow helpers for code that runs on executors.

A text column is represented as a flat array of values plus ``offsets``: row ``i`` spans
``offsets[i]`` (inclusive) to ``offsets[i + 1]`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_ROWS_PER_BATCH = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row's values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def eight_byte_view(values: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the eight-byte window starting at each element as one integer, zero-padding past the end."""
    padded = np.concatenate((values, np.zeros(8, values.dtype)))
    return np.ndarray(len(values), dtype, padded, strides=values.itemsize)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash per word, plus row offsets into the hashes."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.diff(is_word_byte, prepend=False, append=False)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    sizes = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts

    windows = eight_byte_view(data)
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * GOLDEN_GAMMA
    )
    long_word_indices = np.flatnonzero(sizes > 8)
    num_extra_chunks = (sizes[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, num_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
    chunks = (
        windows[starts[word_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes, word_indices, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
    )
    return hashes, np.searchsorted(starts, offsets)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` in their ``data`` column."""
    for batch in filter(len, batches):
        _, offsets = get_binary_buffers(batch["data"])
        split_points = np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[tuple]:
    """Yield the selected columns of each row as a Python tuple, converting in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    batch[name].slice(start, _ROWS_PER_BATCH).to_pylist()
                    for name in columns
                ),
                strict=True,
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert Python tuples to Arrow record batches."""
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk, strict=True))), schema=schema)
