"""Vectorized tokenization of text batches into arrays of offsets and hashes."""

import unicodedata
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np

from staylake.llm.hashing import GOLDEN_GAMMA, mix64

GAP, WORD, SYMBOL = 0, 1, 2
# Maps a character to its class and normalized form. A token is a run of one non-GAP class.
Rule = Callable[[str], tuple[int, str]]

_INVERSE_GOLDEN_GAMMA = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def caseless_words(char: str) -> tuple[int, str]:
    """Treat Unicode letters, marks and numbers as lowercased words, and the rest as separators."""
    return WORD if unicodedata.category(char)[0] in "LMN" else GAP, char.lower()[0]


def words_and_symbols(char: str) -> tuple[int, str]:
    """Treat words and punctuation runs as case-sensitive tokens, dropping only whitespace."""
    return GAP if char.isspace() else caseless_words(char)[0] or SYMBOL, char


class Tokens:
    """The flattened tokens of a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[str], rule: Rule = caseless_words):
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        classes, self._points = _apply_char_rule(rule, code_points)
        transitions = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        start_idx = np.flatnonzero(classes[transitions])
        self._starts = transitions[start_idx]
        self._ends = transitions[start_idx + 1]
        self._origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self._starts, self._origins)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def follows(self) -> np.ndarray:
        """Whether each token belongs to the same text as the previous token."""
        return np.diff(self.owners, prepend=-1) == 0

    def span(self, first: int, last: int) -> tuple[int, int]:
        """Return the 0-based, half-open character span of this token range within its text."""
        text_start = self._origins[self.owners[first]]
        return int(self._starts[first] - text_start), int(self._ends[last] - text_start)

    def overlapping(self, spans: Sequence[Sequence[tuple[int, int]]]) -> np.ndarray:
        """Return a mask of the tokens that overlap any of the ``spans`` given for their text."""
        in_span = np.zeros(len(self._points), bool)
        for text_start, text_end, text_spans in zip(
            self._origins, self._origins[1:], spans
        ):
            for start, end in text_spans:
                in_span[text_start:text_end][start:end] = True
        prefix_sums = np.cumsum(in_span)
        return prefix_sums[self._ends - 1] > prefix_sums[self._starts - 1]

    def hashes(self) -> np.ndarray:
        return self._hash_between(self._starts, self._ends)

    def prefix_hashes(self, length: int) -> np.ndarray:
        return self._hash_between(
            self._starts, np.minimum(self._starts + length, self._ends)
        )

    def suffix_hashes(self, length: int) -> np.ndarray:
        return self._hash_between(
            np.maximum(self._ends - length, self._starts), self._ends
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-token shingles, and each text's offsets into them.

        A text with fewer tokens produces a single shingle, and an empty text produces none.
        """
        hashes = np.append(self.hashes(), np.zeros(width, np.uint64))
        remaining = self.bounds[1:][self.owners] - np.arange(len(self))
        combined = np.zeros(len(self), np.uint64)
        for step in range(width):
            combined = combined * GOLDEN_GAMMA + hashes[step : step + len(self)] * (
                remaining > step
            )
        shingle_starts = np.flatnonzero((remaining >= width) | ~self.follows)
        return mix64(combined[shingle_starts]), np.searchsorted(
            shingle_starts, self.bounds
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """The prefix sums and inverse powers of the polynomial rolling hash."""
        sums, inverses = (
            np.full(len(self._points), base)
            for base in (GOLDEN_GAMMA, _INVERSE_GOLDEN_GAMMA)
        )
        np.cumprod(sums, out=sums)
        sums *= self._points
        return np.cumsum(sums, out=sums), np.cumprod(inverses, out=inverses)

    def _hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums, inverses = self._polynomial
        return mix64((sums[ends - 1] - sums[starts - 1]) * inverses[starts])


def _apply_char_rule(
    rule: Rule, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Classify and normalize ``code_points``, calling ``rule`` once per distinct value."""
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    classes = np.zeros(alphabet[-1] + 1, np.uint8)
    normalized = np.zeros(alphabet[-1] + 1, np.uint32)
    for code_point in alphabet:
        classes[code_point], normalized_char = rule(chr(code_point))
        normalized[code_point] = ord(normalized_char)
    return classes.take(code_points), normalized.take(code_points)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all ``start:end`` ranges, and each value's range index."""
    sizes = ends - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(range_idx)) + (ends - np.cumsum(sizes))[range_idx], range_idx
