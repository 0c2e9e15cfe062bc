"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from leadmill.llm.arrays import (
    GOLDEN_GAMMA,
    get_binary_buffers,
    mix64,
    sizes_to_offsets,
    word_hashes,
)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def encode_shingles(texts: Iterable[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted integer ids, which are collision-free within this batch.

    A shingle is ``width`` consecutive words, with A-Z lower-cased. A text with fewer words has a single
    shingle, and a text with no words has none.
    """
    vocabulary = defaultdict(count(1).__next__)
    sequences = [
        np.fromiter(map(vocabulary.__getitem__, text.lower().split()), np.int64)
        for text in texts
    ]
    sequences = [
        np.pad(ids, (0, width - len(ids))) if 0 < len(ids) < width else ids
        for ids in sequences
    ]
    ngram_ids = word_ids = np.concatenate(sequences)
    for shift in range(1, width):
        ngram_keys = (
            ngram_ids[:-1].astype(np.int64) * (len(vocabulary) + 1) + word_ids[shift:]
        )
        ngram_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
    bounds = pairwise(sizes_to_offsets([len(ids) for ids in sequences]).tolist())
    return [
        np.unique(ngram_ids[start : max(end - width + 1, start)])
        for start, end in bounds
    ]


def _hash_word_ngrams(hashed_words: np.ndarray, width: int) -> np.ndarray:
    hashes = mix64(hashed_words)
    for shift in range(1, width):
        hashes = mix64(hashes[:-1] + hashed_words[shift:])
    return hashes


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    data, offsets = get_binary_buffers(texts)
    hashed_words, offsets = word_hashes(
        np.frombuffer(data.tobytes().lower(), np.uint8), offsets
    )
    ngram_hashes = _hash_word_ngrams(hashed_words, width)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            shingle_sets.append(_hash_word_ngrams(hashed_words[start:end], end - start))
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - width + 1])
            shingle_sets.append(
                sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]
            )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one signature per set. Two signatures match in a slot with probability equal to the Jaccard similarity.

    Each element permutes the slots and assigns its j-th slot the candidate value j plus a random fraction.
    It is therefore the minimum in few slots, which gives lower variance than independent hashes. A set
    terminates early once all its slots are filled, since later candidates are larger. Values are fixed-point
    with 32 fractional bits.
    """
    elements = np.concatenate(shingle_sets)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    empty_sentinel = np.uint64(num_slots << 32)
    signatures = np.full((len(shingle_sets), num_slots), empty_sentinel)
    permutations = permutation_offsets = None
    for rank in range(num_slots):
        elements = elements + GOLDEN_GAMMA
        random_bits = mix64(elements)
        swap_indices = rank + (
            (random_bits >> 32) * np.uint64(num_slots - rank) >> 32
        ).view(np.int64)
        slots = (
            permutations[permutation_offsets + swap_indices] if rank else swap_indices
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * num_slots + slots,
            np.uint64(rank << 32) | random_bits & _LOW_32_BITS_MASK,
        )

        active = np.flatnonzero((signatures == empty_sentinel).any(axis=1)[set_indices])
        if not len(active):
            break
        elements = elements[active]
        set_indices = set_indices[active]
        swap_indices = swap_indices[active]
        if rank:
            permutation_offsets = permutation_offsets[active]
        else:
            # Only small sets remain after the first round, so allocate permutations for just their elements.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(active)
            )
            permutation_offsets = np.arange(len(active)) * num_slots
        permutations[permutation_offsets + swap_indices] = permutations[
            permutation_offsets + rank
        ]
    return signatures


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Assign each signature's slots to LSH bands round-robin, and hash each band together with its band number."""
    hashes = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for band_row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        hashes = mix64(hashes + band_row)
    return hashes
