"""Segmentation lattice of a byte sequence over a subword vocabulary, with the forward-backward algorithm."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class PieceIndex:
    """Index of the pieces that end at each byte. Every single byte must be a piece, so that a path always exists.

    Row ``p`` of ``endings`` lists the IDs of the pieces that are suffixes of piece ``p``, including itself, and
    ``lengths`` holds their lengths. Rows are padded with the sentinel ID ``len(pieces)``, which has length 0.
    """

    def __init__(self, pieces: Sequence[bytes]):
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        suffix_lists = [
            [piece[start:] for start in range(len(piece))] for piece in pieces
        ]
        suffix_ids = [
            [piece_to_id[suffix] for suffix in suffixes if suffix in piece_to_id]
            for suffixes in suffix_lists
        ]
        self.endings = np.full((len(pieces), max(map(len, suffix_ids))), len(pieces))
        for row, ids in zip(self.endings, suffix_ids, strict=True):
            row[: len(ids)] = ids
        self.lengths = np.array([*map(len, pieces), 0])[self.endings]
        self.choices = np.count_nonzero(self.lengths, axis=1)

        # Build a trie of the reversed pieces. No transition leads to the root, so 0 means "no transition".
        states = {
            suffix: state
            for state, suffix in enumerate(
                [
                    b"",
                    *sorted(
                        {suffix for suffixes in suffix_lists for suffix in suffixes}
                    ),
                ]
            )
        }
        self._steps = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        for suffix in filter(None, states):
            self._steps[states[suffix[1:]], suffix[0]] = states[suffix]
        self._pieces = np.array(
            [piece_to_id.get(suffix, -1) for suffix in states], np.int32
        )

    def longest(self, data: np.ndarray) -> np.ndarray:
        """Return the ID of the longest piece that ends at each byte."""
        states = self._steps[0].take(data)
        longest_ids = self._pieces.take(states)
        positions = np.arange(len(data))
        depth = 0
        while len(positions):
            depth += 1
            first_valid = np.searchsorted(positions, depth)
            states = self._steps.take(
                states[first_valid:].astype(np.int64) << 8
                | data.take(positions[first_valid:] - depth)
            )
            active = np.flatnonzero(states)
            positions = positions[first_valid:].take(active)
            states = states.take(active)
            piece_ids = self._pieces.take(states)
            matched = np.flatnonzero(piece_ids >= 0)
            longest_ids[positions.take(matched)] = piece_ids.take(matched)
        return longest_ids


class Lattice:
    """All segmentations of a byte sequence.

    A position that no piece crosses is a boundary on every path, so the lattice splits into independent
    *spans* that begin at ``starts``. The forward and backward passes are vectorized across all spans.
    """

    def __init__(self, index: PieceIndex, data: np.ndarray):
        self._index = index
        self._longest = index.longest(data)
        positions = np.arange(len(data))
        earliest_start = np.minimum.accumulate(
            (positions + 1 - index.lengths[:, 0].take(self._longest))[::-1]
        )[::-1]
        starts = np.flatnonzero(earliest_start == positions)
        sizes = np.diff(starts, append=len(data))
        order = np.argsort(-sizes, kind="stable")
        self.starts = starts[order]
        self._sizes = sizes[order]
        # A span of n bytes has n + 1 lattice nodes (slots), one per byte boundary.
        self._first_slots = self.starts + order
        self._slots = len(data) + len(starts)
        self._active = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]

    def _edges(self, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the node after byte ``step`` of each active span, and its incoming edges' pieces and source nodes."""
        index = self._index
        num_active = self._active[step]
        longest_ids = self._longest.take(self.starts[:num_active] + step)
        targets = self._first_slots[:num_active] + (step + 1)
        max_in_degree = index.choices.take(longest_ids).max()
        pieces, lengths = (
            table.take(longest_ids, axis=0).T[:max_in_degree]
            for table in (index.endings, index.lengths)
        )
        return (
            targets,
            np.ascontiguousarray(pieces),
            np.subtract(targets, lengths, order="C"),
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Return each node's forward log probability, summed over all paths from the start of its span."""
        log_alpha = np.zeros(self._slots)
        for step in range(len(self._active)):
            targets, pieces, sources = self._edges(step)
            scores = log_alpha.take(sources) + weights.take(pieces)
            max_score = scores.max(axis=0)
            log_alpha[targets] = max_score + np.log(
                np.exp(scores - max_score).sum(axis=0)
            )
        return log_alpha

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each span's probability, marginalized over its segmentations."""
        return self._forward(np.append(log_probabilities, -np.inf))[
            self._first_slots + self._sizes
        ]

    def expected_uses(
        self, log_probabilities: np.ndarray, span_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting each span by ``span_counts``."""
        weights = np.append(log_probabilities, -np.inf)
        log_alpha = self._forward(weights)
        node_counts = np.zeros(self._slots)
        piece_counts = np.zeros(len(weights))
        node_counts[self._first_slots + self._sizes] = span_counts
        for step in reversed(range(len(self._active))):
            targets, pieces, sources = self._edges(step)
            edge_counts = node_counts.take(targets) * np.exp(
                log_alpha.take(sources) + weights.take(pieces) - log_alpha.take(targets)
            )
            np.add.at(node_counts, sources.ravel(), edge_counts.ravel())
            np.add.at(piece_counts, pieces.ravel(), edge_counts.ravel())
        return piece_counts[:-1]
