"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across all buckets of a text.

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort to a shallow depth.
Buckets that are still tied have long common prefixes and are sorted with blind tries, which read each
suffix in full only once. Quicksort keeps partitioning any bucket that is too large for a trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from leadmill.llm.arrays import eight_byte_view

SHALLOW_DEPTH = 16
TRIE_LEAVES = 32


def compute_suffix_ranks(
    text: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the inverse suffix array of the suffixes at ``starts``, ordered by group and first ``depth`` bytes.

    Tied suffixes share their lowest rank. Requires ``depth >= 8`` and at least ``depth`` bytes in each suffix.
    """
    prefixes = text[starts].astype(np.uint16) << 8 | text[starts + 1]
    order = np.lexsort((prefixes, group_ids))
    is_bucket_start = np.concatenate(
        ([True], (np.diff(prefixes[order]) != 0) | (np.diff(group_ids[order]) != 0))
    )
    bucket_ids = np.empty(len(starts), np.int64)
    bucket_ids[order] = np.cumsum(is_bucket_start) - 1

    ranks, deep_suffixes = _multikey_quicksort(
        text, starts, bucket_ids, np.flatnonzero(is_bucket_start), depth
    )
    if len(deep_suffixes):
        deep_suffixes = deep_suffixes[np.argsort(ranks[deep_suffixes])]
        ranks[deep_suffixes] += _BlindTries(
            text, starts[deep_suffixes], ranks[deep_suffixes], depth
        ).ranks()
    return ranks


def _multikey_quicksort(
    text: np.ndarray,
    starts: np.ndarray,
    bucket_ids: np.ndarray,
    base_ranks: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest rank of each suffix's final bucket, and the suffixes that still need trie sorting.

    Each pass does a three-way partition of every active bucket around a random pivot, comparing eight
    bytes as one key. Only the partition equal to the pivot advances to the next key.
    """
    keys_by_offset = eight_byte_view(text, ">u8").astype(np.uint64)
    ranks = np.empty(len(starts), np.int64)
    deep_suffixes = []
    suffixes = np.random.default_rng(0).permutation(len(starts))
    bucket_ids = bucket_ids[suffixes]
    prefix_lengths = np.full(len(base_ranks), 2)
    while len(suffixes):
        keys = keys_by_offset[
            starts[suffixes] + np.minimum(prefix_lengths, depth - 8)[bucket_ids]
        ]
        pivots = np.empty(len(base_ranks), np.uint64)
        pivots[bucket_ids] = keys
        pivots = pivots[bucket_ids]
        partition_ids = 3 * bucket_ids + (
            (keys >= pivots).view(np.uint8) + (keys > pivots)
        )

        sizes = np.bincount(partition_ids, minlength=3 * len(base_ranks))
        offsets = np.cumsum(sizes) - sizes
        base_ranks = np.repeat(base_ranks - offsets[::3], 3) + offsets
        prefix_lengths = np.repeat(prefix_lengths, 3)
        prefix_lengths[1::3] += 8
        is_unsorted = (sizes > 1) & (prefix_lengths < depth)
        is_active = is_unsorted & (
            (prefix_lengths < SHALLOW_DEPTH) | (sizes > TRIE_LEAVES)
        )

        active_mask = is_active[partition_ids]
        active = np.flatnonzero(active_mask)
        finished = np.flatnonzero(~active_mask)
        ranks[suffixes[finished]] = base_ranks[partition_ids[finished]]
        deep_suffixes.append(suffixes[finished[is_unsorted[partition_ids[finished]]]])
        suffixes = suffixes[active]
        bucket_ids = (np.cumsum(is_active) - 1)[partition_ids[active]]
        base_ranks = base_ranks[is_active]
        prefix_lengths = prefix_lengths[is_active]
    return ranks, np.concatenate(deep_suffixes)


class _BlindTries:
    """One binary blind trie per bucket. Each node stores only the first bit position at which its subtrees differ.

    Inserting suffix ``i`` adds at most one node, ``i``, whose children are ``_links[2 * i]`` and ``_links[2 * i + 1]``.
    The root links are stored after all child links. A link holds a node index, or ``~i`` for the leaf of suffix ``i``.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, bucket_ids: np.ndarray, depth: int
    ):
        self._text = text
        self._starts = starts
        self._windows = sliding_window_view(text, depth)
        bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        sizes = np.diff(bucket_starts, append=len(starts))
        self._roots = 2 * len(starts) + np.repeat(np.arange(len(bucket_starts)), sizes)
        self._links = np.concatenate(
            (np.zeros(2 * len(starts), np.int64), ~bucket_starts)
        )
        self._bits = np.zeros(len(starts), np.int64)
        for offset in range(1, sizes.max()):
            bucket_starts = bucket_starts[sizes > offset]
            sizes = sizes[sizes > offset]
            self._insert(bucket_starts + offset)

    def _sides(self, suffixes: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self._text[self._starts[suffixes] + (bit_positions >> 3)]
            >> (7 - (bit_positions & 7))
            & 1
        )

    def _steps(
        self, suffixes: np.ndarray, bit_limits: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Descend the tries, yielding the active indices into ``suffixes`` and the links they follow at each level.

        A suffix stops at a leaf or, if ``bit_limits`` is given, at the first node whose bit position reaches its limit.
        """
        active = np.arange(len(suffixes))
        links = self._roots[suffixes]
        while len(active):
            nodes = self._links[links]
            can_descend = (
                nodes >= 0
                if bit_limits is None
                else (nodes >= 0) & (self._bits[nodes] < bit_limits[active])
            )
            active = active[can_descend]
            nodes = nodes[can_descend]
            links = 2 * nodes + self._sides(suffixes[active], self._bits[nodes])
            yield active, links

    def _last_links(
        self, suffixes: np.ndarray, bit_limits: np.ndarray | None = None
    ) -> np.ndarray:
        last_links = self._roots[suffixes]
        for active, links in self._steps(suffixes, bit_limits):
            last_links[active] = links
        return last_links

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert a batch of suffixes, at most one per trie. A suffix equal to the leaf it reaches shares that leaf."""
        suffix_starts = self._starts[suffixes]
        leaf_starts = self._starts[~self._links[self._last_links(suffixes)]]
        prefix_lengths = (
            self._windows[suffix_starts] != self._windows[leaf_starts]
        ).argmax(axis=1)
        byte_xor = (
            self._text[suffix_starts + prefix_lengths]
            ^ self._text[leaf_starts + prefix_lengths]
        )
        mismatches = np.flatnonzero(byte_xor)
        suffixes = suffixes[mismatches]
        bit_positions = (
            8 * prefix_lengths[mismatches] + 8 - np.frexp(byte_xor[mismatches])[1]
        )

        links = self._last_links(suffixes, bit_positions)
        branches = self._sides(suffixes, bit_positions)
        self._bits[suffixes] = bit_positions
        self._links[2 * suffixes + branches] = ~suffixes
        self._links[2 * suffixes + 1 - branches] = self._links[links]
        self._links[links] = suffixes

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its bucket by counting the suffixes that branch left where it branches right."""
        ranks = np.zeros(len(self._starts), np.int64)
        for active, links in self._steps(np.arange(len(ranks))):
            ranks[active] += (links & 1) * np.bincount(links)[links & ~1]
        return ranks
