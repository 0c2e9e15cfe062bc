"""A bounded hash table that caches the token IDs of short words, with vectorized lookups."""

from __future__ import annotations

import numpy as np

from leadmill.llm.arrays import mix64, concat_ranges

# Key layout: the word's bytes, zero padding, and the word's length in the last byte.
_KEY_BYTES = 32
_KEY_LIMBS = _KEY_BYTES // 8
_PREFIX_BYTE_MASKS = (
    np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(0xFF)
).view(np.uint64)
_LIMB_HASH_MULTIPLIERS = mix64(
    np.arange(1, _KEY_LIMBS + 1, dtype=np.uint64)
) | np.uint64(1)
_IDS_PER_WORD = 6


def build_word_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a fixed-width key for each word delimited by ``offsets``. Words too long for a key are never cached."""
    padded = np.concatenate(
        (data[offsets[0] : offsets[-1]], np.zeros(_KEY_BYTES, np.uint8))
    )
    windows = np.ndarray(
        len(padded) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", padded, strides=1
    )
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = windows[offsets[:-1] - offsets[0]].view(np.uint64).reshape(-1, _KEY_LIMBS)
    keys &= _PREFIX_BYTE_MASKS.take(sizes, axis=0)
    keys.view(np.uint8)[:, -1] = sizes
    return keys


def _write(values: np.ndarray, offset: int, buffer: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``offset`` and return the buffer, or a larger copy if they do not fit."""
    if offset + len(values) > len(buffer):
        return np.concatenate((buffer[:offset], values), dtype=buffer.dtype)
    buffer[offset : offset + len(values)] = values
    return buffer


class WordCache:
    """Word-to-token-ID cache with 1-based entry indices. Stops caching new words as it nears ``capacity``."""

    def __init__(self, capacity: int):
        self._capacity, self._size = capacity, 0
        self._slot_bits = capacity.bit_length() + 1
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        self._keys = np.zeros((capacity + 1, _KEY_LIMBS), np.uint64)
        self._ends = np.zeros(capacity + 1, np.int64)
        self._ids = np.zeros(capacity * _IDS_PER_WORD, np.uint32)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = sum(
            limb * multiplier
            for limb, multiplier in zip(keys.T, _LIMB_HASH_MULTIPLIERS, strict=True)
        )
        return (mix64(hashes) >> 64 - self._slot_bits).view(np.int64)

    def _holds_another(self, entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
        mismatches = (
            (self._keys.take(entries, axis=0) != keys).view(f"u{_KEY_LIMBS}").ravel()
        )
        return (entries > 0) & (mismatches > 0)

    def _remember(self, entries: np.ndarray, keys: np.ndarray) -> None:
        self._keys[entries] = keys
        is_cacheable = keys.view(np.uint8)[:, -1] < _KEY_BYTES
        entries = entries[is_cacheable]
        slots = self._first_slots(keys)[is_cacheable]
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each word's entry index, or 0 on a miss. Full keys are compared, so hash collisions are safe."""
        slots = self._first_slots(keys)
        entries = self._slots.take(slots)
        probing = np.flatnonzero(self._holds_another(entries, keys))
        while len(probing):
            slots[probing] += 1
            entries[probing] = self._slots.take(slots[probing], mode="wrap")
            probing = probing[
                self._holds_another(entries[probing], keys.take(probing, axis=0))
            ]
        return entries

    def add(
        self, keys: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Insert distinct new words, with ``token_ids`` delimited by ``offsets``, and return their entry indices.

        If the words do not fit in the cache, their entries are valid only until the next call.
        """
        entries = self._size + 1 + np.arange(len(keys))
        ids_end = self._ends[self._size]
        self._ends = _write(ids_end + offsets, self._size, self._ends)
        self._ids = _write(token_ids, ids_end, self._ids)
        if (
            self._size + len(keys) <= self._capacity
            and ids_end + len(token_ids) <= self._capacity * _IDS_PER_WORD
        ):
            self._remember(entries, keys)
            self._size += len(keys)
        return entries

    def ids(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``entries`` and the number of IDs per entry."""
        starts = self._ends.take(entries - 1)
        sizes = self._ends.take(entries) - starts
        return self._ids.take(concat_ranges(starts, sizes)), sizes
