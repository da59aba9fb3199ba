"""A generalised suffix automaton that recognises every substring of a set of symbol sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """An automaton in which each state represents the substrings with the same end positions.

    A state's suffix link points to the state of its longest suffix with more end positions. State 0
    represents the empty string. There are at most twice as many states as input symbols.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, symbol in enumerate(sequence, 1):
                state = self._extend(state, symbol)
                prefixes.append((state, (sequence_index, end)))

        self._places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, end_position in prefixes:
            while state > 0:
                self._places[state].append(end_position)
                state = self._links[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state = length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Find the occurrences of a match and its suffixes of at least ``min_length`` symbols.

        Returns a mapping from (sequence index, end offset) to the longest match length there.
        """
        matches = {}
        while state and length >= min_length:
            for end_position in self._places[state]:
                matches.setdefault(end_position, length)
            state = self._links[state]
            length = self._lengths[state]
        return matches

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._moves[last]:
            return self._exact_target(last, symbol)
        new_state = self._add_state({}, 0, self._lengths[last] + 1)
        while last >= 0 and symbol not in self._moves[last]:
            self._moves[last][symbol] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_target(last, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the transition's target, cloned unless it is one symbol longer than ``state``."""
        target = self._moves[state][symbol]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
