"""Detect licenses by matching passages against templates using the Dice coefficient of their word bigrams.

A Dice coefficient of t between sets A and B requires t / (2 - t) <= |A| / |B| <= (2 - t) / t and an overlap of at
least t / (2 - t) * |B|. Templates are sorted by size, so those too large for the number of template bigrams in a text
can be pruned in one step. The upper bound limits the passage length to search.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardmill.llm.license_templates import TEMPLATES
from cardmill.llm.texts import map_texts

_WORD = re.compile(r"[^\W_]+")
_EPSILON = 1e-9
_SCHEMA = "license string, dice double, matches array<struct<license: string, start: int, end: int, dice: double>>"

Bigram = tuple[str, str]


class _PassageMatch(NamedTuple):
    """A match spanning words `first` to `last` inclusive. `evidence` counts shared bigrams minus differing ones."""

    evidence: int
    dice: float
    license: str
    first: int
    last: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Scan each row for licenses, returning `doc_id`, the best match's `license` and `dice`, and all `matches`.

    `templates` contains (license name, text) pairs. Matches can occur anywhere in the text and are reported as
    end-exclusive code point offsets. Matching ignores case, punctuation, whitespace and "licence"/"license" spelling.
    When matches overlap, the one with the highest `evidence` is kept; ties are broken by Dice coefficient, license
    name, then position.

    A null, empty or unmatched text yields a null `license`, `dice` 0 and no matches. Long texts are not truncated.
    Every row produces an output row, including duplicates and rows with a null id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    matcher = _TemplateMatcher(templates, threshold)

    def scan_batch(texts: list[bytes]) -> tuple[list, list, list]:
        all_matches = [matcher.matches(text.decode(errors="replace")) for text in texts]
        best_matches = [
            matches[0] if matches else {"license": None, "dice": 0.0}
            for matches in all_matches
        ]
        return (
            [match["license"] for match in best_matches],
            [match["dice"] for match in best_matches],
            all_matches,
        )

    return map_texts(docs, scan_batch, _SCHEMA)


def _normalise(text: str) -> str:
    """Lowercase the text and standardise the spelling of "license".

    Dotted capital I is special-cased because it is the only character whose length changes when lowercased.
    """
    return text.replace("İ", "i").lower().replace("licenc", "licens")


class _TemplateMatcher:
    """Matches text against license templates, stored as bigram sets in ascending order of size."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        bigram_sets = [
            (name, frozenset(pairwise(_WORD.findall(_normalise(text)))))
            for name, text in templates
        ]
        self.templates = sorted(
            (entry for entry in bigram_sets if entry[1]),
            key=lambda entry: len(entry[1]),
        )
        self.known = frozenset().union(*(bigrams for _, bigrams in bigram_sets))
        self.threshold = threshold
        self.size_ratio = threshold / (2 - threshold) - _EPSILON
        self.needed = [self.size_ratio * len(bigrams) for _, bigrams in self.templates]

    def matches(self, text: str) -> list[dict]:
        """Return non-overlapping matches, selected greedily from best to worst."""
        text = _normalise(text)
        words = _WORD.findall(text)
        shared_bigrams = self.known.intersection(pairwise(words))
        candidates = [
            passage
            for (name, bigrams), min_overlap in zip(
                self.templates[: bisect_right(self.needed, len(shared_bigrams))],
                self.needed,
            )
            if len(bigrams & shared_bigrams) >= min_overlap
            for passage in self._passages(list(pairwise(words)), name, bigrams)
        ]
        if not candidates:
            return []
        spans = [word.span() for word in _WORD.finditer(text)]
        matched_positions = set()
        results = []
        for match in sorted(
            candidates, key=lambda m: (-m.evidence, -m.dice, m.license, m.first)
        ):
            if matched_positions.isdisjoint(
                positions := range(match.first, match.last + 1)
            ):
                matched_positions.update(positions)
                start = spans[match.first][0]
                end = spans[match.last][1]
                results.append(
                    {
                        "license": match.license,
                        "start": start,
                        "end": end,
                        "dice": match.dice,
                    }
                )
        return results

    def _passages(
        self, bigrams: list[Bigram], name: str, template: frozenset[Bigram]
    ) -> Iterator[_PassageMatch]:
        """Yield the best passage starting at each occurrence of a template bigram, if it meets the threshold."""
        max_length = int(len(template) / self.size_ratio)
        for first in (i for i, bigram in enumerate(bigrams) if bigram in template):
            seen, overlap, best = set(), 0, None
            for last, bigram in enumerate(
                bigrams[first : first + max_length], first + 1
            ):
                is_new_match = bigram in template and bigram not in seen
                seen.add(bigram)
                if is_new_match:
                    overlap += 1
                    total_size = len(seen) + len(template)
                    if (dice := 2 * overlap / total_size) >= (
                        best.dice if best else self.threshold
                    ):
                        best = _PassageMatch(
                            3 * overlap - total_size, dice, name, first, last
                        )
            if best:
                yield best
