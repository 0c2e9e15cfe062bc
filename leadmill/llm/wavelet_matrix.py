"""Store a sequence of ids as searchable bit-planes ("The wavelet matrix", Information Systems 47, 2015).

The first plane holds each id's most significant bit. Ids are then stably partitioned, zeros first, and the
next plane holds their next bit. Rank (counting bits) maps a position to the next plane, and select (finding
the n-th bit) maps it back, so access, counting and lookup each take one step per plane.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from leadmill.llm.arrays import sizes_to_offsets

_BLOCK_BYTES = 32
_BLOCK_BITS = 8 * _BLOCK_BYTES
# Sized so that a batch of ids and their positions fits in the CPU cache.
_REORDER_BATCH_SIZE = 1 << 16
# Row n is a mask that selects the first n bits of a block.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1)


def _plane_bytes(size: int) -> int:
    """Return the byte size of a ``size``-bit plane, padded to whole blocks with room for one position past the end."""
    return (size // _BLOCK_BITS + 1) * _BLOCK_BYTES


def _interleave_by_bit(ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Undo a stable partition by scattering ids in order to the 0-bit positions, then to the 1-bit positions."""
    result, offset = np.empty_like(ids), 0
    for mask in (~bits, bits):
        for start in range(0, len(bits), _REORDER_BATCH_SIZE):
            (positions,) = mask[start : start + _REORDER_BATCH_SIZE].nonzero()
            result[start:][positions] = ids[offset : offset + len(positions)]
            offset += len(positions)
    return result


class BitPlane:
    """A packed bit vector with a cumulative popcount per block for rank and select queries."""

    def __init__(self, packed: np.ndarray, size: int):
        self._packed, self._size = packed, size
        self._blocks = packed.reshape(-1, _BLOCK_BYTES)

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        return sizes_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    @property
    def zeros(self) -> int:
        """The number of 0 bits."""
        return self._size - int(self._ones_before_block[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self._packed[positions >> 3] >> (7 - (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of 1 bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        in_block_ranks = np.bitwise_count(
            self._blocks[block_indices] & _PREFIX_MASKS[bit_offsets]
        ).sum(axis=1, dtype=np.int64)
        return self._ones_before_block[block_indices] + in_block_ranks

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        ones = self._ones_before_block
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        block_indices = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block_indices, return_inverse=True)
        matches = np.flatnonzero(np.unpackbits(self._blocks[unique_blocks]) == bit)
        match_offsets = sizes_to_offsets(
            block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
        )[inverse]
        return (
            block_indices * _BLOCK_BITS
            + matches[match_offsets + ranks - block_ranks[block_indices]] % _BLOCK_BITS
        )

    def follow(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of ``size`` ids, stored as one row of ``packed`` bits per plane, most significant bit first."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed, self.size = packed, size
        self._planes = [BitPlane(row, size) for row in packed]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from unsigned ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        packed = np.zeros((max_id.bit_length(), _plane_bytes(len(ids))), np.uint8)
        for row, shift in zip(packed, reversed(range(len(packed))), strict=True):
            bits = ids & (1 << shift) != 0
            row[: (len(ids) + 7) // 8] = np.packbits(bits)
            if shift:
                ids = np.concatenate((ids.compress(~bits), ids.compress(bits)))
        return cls(packed, len(ids))

    def decode(self) -> np.ndarray:
        """Return all ids in their original order by undoing each plane's partitioning, last plane first."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self.packed)) - 1))
        for shift, row in enumerate(self.packed[::-1]):
            bits = np.unpackbits(row, count=self.size).view(bool)
            ids[self.size - np.count_nonzero(bits) :] |= 1 << shift
            ids = _interleave_by_bit(ids, bits) if shift else bits.astype(ids.dtype)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.bits(positions)
            ids = ids << 1 | bits
            positions = plane.follow(bits, positions)
        return ids

    def _final_range(self, token: int) -> np.ndarray:
        """Return the contiguous ``[start, end)`` range that a token's occurrences occupy after the last plane."""
        bounds = np.array([0, self.size if 0 <= token < 1 << len(self._planes) else 0])
        for plane, shift in zip(
            self._planes, reversed(range(len(self._planes))), strict=True
        ):
            bounds = plane.follow(token >> shift & 1, bounds)
        return bounds

    def count(self, token: int) -> int:
        """Return the number of occurrences of a token."""
        start, end = self._final_range(token)
        return int(end - start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        positions = np.arange(*self._final_range(token))
        for shift, plane in enumerate(reversed(self._planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions
