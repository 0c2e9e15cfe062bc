"""A word-level generalised suffix automaton that tracks the earliest source of each phrase."""

from __future__ import annotations

import pickle
from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Accepts every contiguous word sequence of the indexed passages, which must be added by ascending source id.

    Each state represents the phrases that share the same end positions, and records the first source containing them.
    """

    def __init__(self, serialized: bytes | None = None):
        self._moves, self._links, self._depths, self._sources = (
            pickle.loads(serialized) if serialized else ([{}], [-1], [0], [0])
        )

    def saved(self) -> bytes:
        """Serialise the automaton in the format that the constructor accepts."""
        return pickle.dumps((self._moves, self._links, self._depths, self._sources))

    def _new_state(
        self, transitions: dict, suffix_link: int, depth: int, source_id: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._depths.append(depth)
        self._sources.append(source_id)
        return len(self._links) - 1

    def _solid_target(self, state: int, word: Hashable) -> int:
        """Return the target of the transition on ``word``, cloning it first if it also represents longer phrases."""
        transitions = self._moves
        suffix_links = self._links
        depth = self._depths[state] + 1
        target = transitions[state][word]
        if self._depths[target] == depth:
            return target
        clone = suffix_links[target] = self._new_state(
            transitions[target].copy(),
            suffix_links[target],
            depth,
            self._sources[target],
        )
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone

    def add(self, words: Iterable[Hashable], source_id: int) -> None:
        """Index one passage."""
        transitions = self._moves
        suffix_links = self._links
        last_state = 0
        for word in words:
            state = last_state
            if word in transitions[state]:
                last_state = self._solid_target(state, word)
                continue
            last_state = self._new_state({}, 0, self._depths[state] + 1, source_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last_state
                state = suffix_links[state]
            if state >= 0:
                suffix_links[last_state] = self._solid_target(state, word)

    def matching_statistics(
        self, words: Iterable[Hashable], before_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, using only source ids below ``before_id``."""
        transitions = self._moves
        suffix_links = self._links
        depths = self._depths
        source_ids = self._sources
        state = match_length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and source_ids[target] < before_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                match_length = depths[state]
            yield match_length

    def maximal_spans(
        self, words: Iterable[Hashable], before_id: int, length: int
    ) -> list[list[int]]:
        """Return the merged ``[start, end]`` spans (end exclusive) covered by matches of at least ``length`` words."""
        spans: list[list[int]] = []
        for end, match_length in enumerate(
            self.matching_statistics(words, before_id), 1
        ):
            if match_length < length:
                continue
            if spans and end - match_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - match_length, end])
        return spans
