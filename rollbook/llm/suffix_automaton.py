"""Generalised suffix automaton over multiple sequences (Blumer et al. 1987)."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of the sequences, using at most two states per symbol.

    ``ends[state]`` lists the end positions of the state's substrings as (sequence index, exclusive
    end offset). Storing these lists explicitly is suitable for texts of a few thousand words.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link: list[int | None] = [None]
        self._longest = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state != ROOT:
                    self.ends[state].append((sequence_index, end))
                    state = self._link[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield state, length

    def matches(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map a matching statistic's end positions to their match lengths of ``min_length`` or more."""
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= max(min_length, 1):
            match_lengths = dict.fromkeys(self.ends[state], length) | match_lengths
            state = self._link[state]
            length = self._longest[state]
        return match_lengths

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._moves[last]:
            return self._exact_successor(last, symbol)
        new_state = self._new_state(self._longest[last] + 1, ROOT, {})
        state = last
        while state is not None and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._link[state]
        if state is not None:
            self._link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is this state's plus ``symbol``; clone if needed."""
        target = self._moves[state][symbol]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._link[target] = self._new_state(
            length, self._link[target], dict(self._moves[target])
        )
        while state is not None and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._link[state]
        return clone
