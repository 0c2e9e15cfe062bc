"""Prune dissimilar document pairs within a block, without reading their texts and with no false negatives.

This is the bitmap filter of Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise
Operations" (2017). Each shingle flips one bit of its document's *parity bitmap*. Shared shingles cancel out, so
the Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. With
several bits per shingle, the bound is close to exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np

_BITS_PER_SHINGLE = 4
_MIN_BITS = 128


class BlockMember(NamedTuple):
    """A document in a block. Pairs of members that share a tag in ``met`` can be skipped in this block."""

    size: int
    parity: bytes
    met: list[int]


def parity_bits(hashes: np.ndarray) -> bytes:
    """Return the parity bitmap of a hash set. Its length is a power of two, so it can be folded to a smaller set's."""
    num_bits = max(1 << (_BITS_PER_SHINGLE * len(hashes)).bit_length(), _MIN_BITS)
    return np.packbits(
        np.bincount(hashes.view(np.int64) & num_bits - 1, minlength=num_bits).astype(
            np.uint8
        )
        & 1
    ).tobytes()


def _fold_parity_bitmaps(members: Sequence[BlockMember], num_words: int) -> np.ndarray:
    bitmaps = (
        np.frombuffer(member.parity, np.uint64).reshape(-1, num_words)
        for member in members
    )
    return np.array([np.bitwise_xor.reduce(bitmap) for bitmap in bitmaps])


def find_candidate_pairs(
    members: Sequence[BlockMember], percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a member's index with the indices of later members that may reach ``percent`` Jaccard similarity.

    ``members`` must be sorted by size. Pairs that share a tag in ``met`` are skipped.
    """
    sizes = np.array([member.size for member in members])
    member_mask_by_tag = defaultdict(int)
    for index, member in enumerate(members):
        for tag in member.met:
            member_mask_by_tag[tag] |= 1 << index
    end_indices = np.searchsorted(sizes, sizes * 100 // percent, side="right").tolist()
    folded = None
    offset = 0
    for index, (size, parity, tags) in enumerate(members):
        candidate_mask = (1 << end_indices[index]) - (2 << index) & ~reduce(
            or_, map(member_mask_by_tag.get, tags), 0
        )
        if not candidate_mask:
            continue
        mask_bytes = np.frombuffer(
            candidate_mask.to_bytes(len(members) // 8 + 1, "little"), np.uint8
        )
        candidates = np.flatnonzero(np.unpackbits(mask_bytes, bitorder="little"))
        if folded is None or 8 * folded.shape[1] != len(parity):
            folded = _fold_parity_bitmaps(members[index:], len(parity) // 8)
            offset = index
        hamming_distances = np.bitwise_count(
            folded[candidates - offset] ^ folded[index - offset]
        ).sum(axis=1, dtype=np.int64)
        candidates = candidates[
            hamming_distances * (100 + percent)
            <= (sizes[candidates] + size) * (100 - percent)
        ]
        if len(candidates):
            yield index, candidates
