"""Licence detection by streaming each text's words through a suffix automaton of licence templates.

For each word, the automaton gives the longest match with any template that ends at that word.
Long matches that occur in the same order in the text and a template are chained, so a notice is
still detected when names have been filled in or words changed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import Ragged
from rollbook.llm.corpus import select_texts
from rollbook.llm.hashing import NOT_FOUND, HashTable
from rollbook.llm.license_texts import NOTICES, PHRASES
from rollbook.llm.suffix_automaton import SuffixAutomaton
from rollbook.llm.words import hash_words
from rollbook.llm.workers import Batches, map_batches, rebatch_by_text_size

type Templates = Sequence[tuple[str, str]]

_SCHEMA = """doc_id BIGINT, n_words BIGINT, spans ARRAY<STRUCT<
    first_word: BIGINT, end_word: BIGINT, label: STRING, is_phrase: BOOLEAN,
    template_start: INT, template_end: INT, covered_words: INT, coverage: DOUBLE>>"""


class LicenseSpan(NamedTuple):
    """A range of words in a text that matches a span of a template. ``end_word`` is exclusive."""

    first_word: int
    end_word: int
    label: str
    is_phrase: bool
    template_start: int
    template_end: int
    covered_words: int
    coverage: float


class _MatchChain(NamedTuple):
    """One or more ordered matches and the number of template words they cover."""

    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


class LicenseMatcher:
    """Finds exact matches of ``phrases`` and approximate matches of ``notices``.

    A match must span at least ``min_match`` words or a whole template. Between consecutive matches
    in a chain, the text and the template may each skip up to ``max_gap`` words. A notice requires a
    chain covering at least ``min_coverage`` of it, or an exact match if it is too short for two
    matches. When notices overlap in the text, as related licences do, the one with the most covered
    words is kept.
    """

    def __init__(
        self,
        phrases: Templates = PHRASES,
        notices: Templates = NOTICES,
        min_match: int = 4,
        max_gap: int = 12,
        min_coverage: float = 0.7,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._labels = [label for label, _ in (*phrases, *notices)]
        self._phrases = len(phrases)
        words = hash_words(
            pa.array([text for _, text in (*phrases, *notices)], pa.string())
        )
        vocabulary, symbols = np.unique(words.values, return_inverse=True)
        self._symbols = HashTable.of(vocabulary)
        self._sizes = words.sizes.tolist()
        self._shortest = min([min_match, *filter(None, self._sizes)])
        templates = np.split(symbols, words.bounds[1:-1])
        self._automaton = SuffixAutomaton([template.tolist() for template in templates])

    def find(self, words: Ragged) -> list[list[LicenseSpan]]:
        """Return the licence spans of each text, sorted by start position."""
        symbols = self._symbols.get(words.values)
        matches = defaultdict(lambda: defaultdict(dict))
        for text_idx, start, stop in self._known_runs(symbols, words.bounds):
            offset = start - int(words.bounds[text_idx])
            for template_idx, match in self._long_matches(
                symbols[start:stop].tolist(), offset
            ):
                # Key by start positions so that an extended match overwrites its shorter prefix.
                matches[text_idx][template_idx][
                    match.start, match.template_start
                ] = match
        return [
            self._spans(matches[text_idx]) if text_idx in matches else []
            for text_idx in range(len(words))
        ]

    def _known_runs(self, symbols: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
        """Return the text index, start and stop of each run of words in the template vocabulary.

        An out-of-vocabulary word resets the search.
        """
        stops = np.flatnonzero(symbols == NOT_FOUND)
        starts = np.sort(np.concatenate([stops + 1, bounds[:-1]]), kind="stable")
        stops = np.sort(np.concatenate([stops, bounds[1:]]), kind="stable")
        runs = np.stack([starts, stops])[:, stops - starts >= self._shortest]
        return np.vstack(
            [np.searchsorted(bounds, runs[0], "right") - 1, runs]
        ).T.tolist()

    def _long_matches(
        self, symbols: list[int], offset: int
    ) -> Iterator[tuple[int, _MatchChain]]:
        statistics = self._automaton.matching_statistics(symbols)
        for end, (state, max_length) in enumerate(statistics, offset + 1):
            match_lengths = self._automaton.matches(state, max_length, self._shortest)
            for (template_idx, template_end), length in match_lengths.items():
                if length >= min(self._min_match, self._sizes[template_idx]):
                    template_start = template_end - length
                    yield template_idx, _MatchChain(
                        end - length, end, template_start, template_end, length
                    )

    def _spans(
        self, matches: dict[int, dict[tuple[int, int], _MatchChain]]
    ) -> list[LicenseSpan]:
        phrases, notices = [], []
        for template_idx, template_matches in sorted(matches.items()):
            label, size = self._labels[template_idx], self._sizes[template_idx]
            is_phrase = template_idx < self._phrases
            is_exact = is_phrase or size <= 2 * self._min_match
            chains = (
                template_matches.values()
                if is_exact
                else self._chains(sorted(template_matches.values()))
            )
            (phrases if is_phrase else notices).extend(
                LicenseSpan(
                    start,
                    end,
                    label,
                    is_phrase,
                    *template_bounds,
                    covered,
                    covered / size,
                )
                for start, end, *template_bounds, covered in chains
                if covered >= size * (1 if is_exact else self._min_coverage)
            )
        return sorted([*phrases, *_remove_overlaps(notices)])

    def _chains(self, matches: list[_MatchChain]) -> Iterator[_MatchChain]:
        """Yield the best chain ending at each match, in text order."""
        active_chains: list[_MatchChain] = []
        for match in matches:
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= self._max_gap
            ]
            best = match
            for chain in active_chains:
                template_gap = match.template_start - chain.template_end
                gain = match.covered - max(chain.end - match.start, -template_gap, 0)
                if template_gap <= self._max_gap and gain > max(
                    best.covered - chain.covered, 0
                ):
                    ends = {"end": match.end, "template_end": match.template_end}
                    best = chain._replace(**ends, covered=chain.covered + gain)
            active_chains.append(best)
            yield best


def _remove_overlaps(spans: list[LicenseSpan]) -> Iterator[LicenseSpan]:
    used_positions: set[int] = set()
    for span in sorted(
        spans, key=lambda span: (-span.covered_words, -span.coverage, span)
    ):
        if used_positions.isdisjoint(
            positions := range(span.first_word, span.end_word)
        ):
            used_positions.update(positions)
            yield span


def scan_licenses(docs: DataFrame, matcher: LicenseMatcher | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``spans`` (see ``LicenseSpan``) for each row.

    ASCII case and punctuation are ignored. A null or empty text has no words or spans.
    """
    matcher_bc = docs.sparkSession.sparkContext.broadcast(matcher or LicenseMatcher())

    def scan_batches(batches: Batches):
        for batch in rebatch_by_text_size(batches):
            words = hash_words(batch["text"])
            yield batch["doc_id"], words.sizes, matcher_bc.value.find(words)

    return map_batches(select_texts(docs), scan_batches, _SCHEMA)
