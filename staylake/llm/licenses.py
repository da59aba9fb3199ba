"""Detect licenses in text with a word-level generalised suffix automaton.

Each text is streamed through the automaton to find the longest license substring ending at each
word. Phrases must match in full. For templates, long matches are chained in order into spans,
allowing for gaps caused by names, years and edits.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from staylake.llm.batches import map_texts
from staylake.llm.hashing import GOLDEN_GAMMA, HashIndex
from staylake.llm.license_texts import PHRASES, TEMPLATES
from staylake.llm.suffix_automaton import SuffixAutomaton
from staylake.llm.words import GAP, WORD, Tokens
from staylake.schemas import DOUBLE, LONG, TEXT, build_schema

_FINDINGS_SCHEMA = build_schema(
    n_words=LONG,
    mentions=ArrayType(build_schema(label=TEXT, word=LONG)),
    spans=ArrayType(build_schema(label=TEXT, start=LONG, end=LONG, coverage=DOUBLE)),
)


@dataclass(frozen=True)
class LicenseScanConfig:
    """Settings for the license scan.

    ``phrases`` and ``templates`` are (label, text) pairs, and each text needs at least two words.
    A match qualifies if it has at least ``min_match`` words or covers a whole template. Matches are
    chained across gaps of up to ``max_gap`` words. A span contributes its label if it covers at
    least ``min_coverage`` of a template.
    """

    phrases: Sequence[tuple[str, str]] = PHRASES
    templates: Sequence[tuple[str, str]] = TEMPLATES
    min_match: int = 4
    max_gap: int = 12
    min_coverage: float = 0.7


def scan_licenses(
    docs: DataFrame, config: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Scan each row's ``text`` for licenses and return the findings with its ``doc_id``.

    ``mentions`` holds the label and zero-based word offset of every phrase occurrence. ``spans``
    holds the label, character offsets and ``coverage`` of every match chain. When chains mostly
    overlap, only the best is kept, with ties going to the first. ``labels`` holds the sorted
    distinct labels from both, and ``coverage`` is the highest span coverage, or 0. Words are runs
    of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.

    Null or empty texts have no words and no findings, and long texts are not truncated. There is
    one output row per input row, including duplicates and null ids, so empty input produces empty
    output. Other columns are ignored regardless of their names.
    """
    findings = map_texts(_Scanner(config).findings, _FINDINGS_SCHEMA, F.col("text"))
    findings_df = docs.select("doc_id", findings.alias("found")).select(
        "doc_id", "found.*"
    )
    accepted_spans = F.filter(
        "spans", lambda span: span["coverage"] >= config.min_coverage
    )
    return findings_df.withColumns(
        {
            "labels": sorted_labels(
                F.concat(F.col("mentions.label"), accepted_spans["label"])
            ),
            "coverage": F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)),
        }
    )


def sorted_labels(labels: Column) -> Column:
    return F.array_sort(F.array_distinct(labels))


def _classify_license_char(char: str) -> tuple[int, str]:
    if not char.isascii():
        return WORD, char
    return WORD if char.isalnum() else GAP, char.lower()


class _MatchChain(NamedTuple):
    """Tokens ``start:end`` matching ``covered`` template words, up to template offset ``reach``."""

    start: int
    end: int
    template: int
    reach: int
    covered: int


class _Scanner:
    """License matcher backed by one suffix automaton, with phrases indexed before templates."""

    def __init__(self, config: LicenseScanConfig):
        self._scan = config
        entries = [*config.phrases, *config.templates]
        self._labels = [label for label, _ in entries]
        tokens = Tokens([text for _, text in entries], _classify_license_char)
        self._sizes = tokens.counts.tolist()
        if min(self._sizes, default=0) < 2 or config.min_match < 2:
            raise ValueError("Phrases, templates and matches need at least two words")
        hashes = tokens.hashes()
        self._words = HashIndex(hashes)
        self._pairs = HashIndex(_bigram_hashes(hashes)[tokens.follows])
        symbols = self._words.numbers(hashes).tolist()
        self._automaton = SuffixAutomaton(
            [symbols[a:b] for a, b in pairwise(tokens.bounds)]
        )
        self._shortest = min(config.min_match, *self._sizes)

    def findings(self, texts: list[str]) -> list[tuple]:
        tokens = Tokens(texts, _classify_license_char)
        mentions = [[] for _ in texts]
        matches = [[] for _ in texts]
        for match in self._long_matches(tokens):
            text_id = tokens.owners[match.start]
            if match.template >= len(self._scan.phrases):
                matches[text_id].append(match)
            elif match.covered == self._sizes[match.template]:
                word_offset = match.start - int(tokens.bounds[text_id])
                mentions[text_id].append((self._labels[match.template], word_offset))

        def to_span(chain: _MatchChain) -> tuple:
            char_offsets = tokens.span(chain.start, chain.end - 1)
            return self._labels[chain.template], *char_offsets, self._coverage(chain)

        spans = [
            group and list(map(to_span, self._best(self._chains(group))))
            for group in matches
        ]
        return list(zip(tokens.counts.tolist(), mentions, spans))

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.covered / self._sizes[chain.template]

    def _long_matches(self, tokens: Tokens) -> Iterator[_MatchChain]:
        """Yield every qualifying maximal match, once per occurrence in a phrase or template.

        A bigram that occurs in no license resets the automaton to a single word, so only runs of
        known bigrams need to be streamed through it.
        """
        hashes = tokens.hashes()
        is_known = (
            self._pairs.numbers(_bigram_hashes(hashes)) < len(self._pairs)
        ) & tokens.follows
        run_bounds = np.flatnonzero(np.diff(is_known, append=False)).tolist()
        symbols = self._words.numbers(hashes)
        for first, last in zip(run_bounds[::2], run_bounds[1::2]):
            longest_matches = {}
            statistics = self._automaton.matching_statistics(
                symbols[first : last + 1].tolist()
            )
            for end, (state, length) in enumerate(statistics, first + 1):
                occurrences = self._automaton.occurrences(state, length, self._shortest)
                for (template, template_end), n_words in occurrences.items():
                    if (
                        n_words >= self._scan.min_match
                        or n_words == self._sizes[template]
                    ):
                        match = _MatchChain(
                            end - n_words, end, template, template_end, n_words
                        )
                        longest_matches[
                            match.start, template, template_end - n_words
                        ] = match
            yield from sorted(longest_matches.values())

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return, for each match, the chain ending in it that covers the most template words."""
        max_gap = self._scan.max_gap
        chains = []
        open_chains = defaultdict(list)
        for match in matches:
            previous_chains = open_chains[match.template]
            candidates = [
                chain for chain in previous_chains if match.start - chain.end <= max_gap
            ]
            best = match
            for chain in candidates:
                added = min(
                    match.covered, match.reach - chain.reach, match.end - chain.end
                )
                template_gap = match.reach - match.covered - chain.reach
                if (
                    added > 0
                    and template_gap <= max_gap
                    and chain.covered + added > best.covered
                ):
                    best = match._replace(
                        start=chain.start, covered=chain.covered + added
                    )
            open_chains[match.template] = [*candidates, best]
            chains.append(best)
        return chains

    def _best(self, chains: list[_MatchChain]) -> list[_MatchChain]:
        """Greedily select chains by score and return them in text order.

        A chain is dropped if more than half of its words overlap chains already selected.
        """

        def score_chain(chain: _MatchChain) -> tuple[bool, float]:
            coverage = self._coverage(chain)
            return coverage >= self._scan.min_coverage, coverage * chain.covered

        covered_positions, selected = set(), []
        for chain in sorted(chains, key=score_chain, reverse=True):
            positions = range(chain.start, chain.end)
            if 2 * len(covered_positions.intersection(positions)) <= len(positions):
                covered_positions.update(positions)
                selected.append(chain)
        return sorted(selected)


def _bigram_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the hash of the bigram ending at each word."""
    return np.roll(hashes, 1) * GOLDEN_GAMMA + hashes
