"""Detect short license notices in text, tolerating typos and OCR errors.

A phrase that allows k edits is split into k + 1 seeds. Any k edits leave at least one seed intact, so
an exact Aho-Corasick search for the seeds finds every candidate. Only a small window around each
candidate is then verified with the ``regex`` library's fuzzy matching.

Texts and phrases are normalized to words joined by single spaces. A word is a run of digits, letters
and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from string import ascii_letters, digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pricemart.llm.workers import map_texts


class Notice(NamedTuple):
    """A license label, a phrase that identifies it, and the maximum edit distance for a match."""

    label: str
    phrase: str
    max_edits: int


# Standard phrases for common licenses. Abbreviations must match exactly, as they can differ by one letter.
NOTICES = (
    Notice("agpl", "GNU Affero General Public License", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
    Notice("apache-2", "Apache License, Version 2", 2),
    Notice("apache-2", "SPDX-License-Identifier: Apache-2", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("bsd", "under the BSD license", 1),
    Notice("cc-by", "CC BY 4.0", 0),
    Notice("cc-by", "Creative Commons Attribution 4.0", 3),
    Notice("cc-by-nc", "CC BY-NC", 0),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 3),
    Notice("cc-by-nd", "CC BY-ND", 0),
    Notice("cc-by-sa", "CC BY-SA", 0),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    Notice("cc0", "CC0 1.0 Universal", 1),
    Notice("gpl", "GNU General Public License", 3),
    Notice("isc", "under the ISC license", 1),
    Notice("lgpl", "GNU Lesser General Public License", 3),
    Notice("mit", "permission is hereby granted, free of charge", 4),
    Notice("mit", "SPDX-License-Identifier: MIT", 1),
    Notice("mit", "under the MIT license", 2),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("mpl", "under the MPL license", 1),
    Notice("public-domain", "released into the public domain", 3),
)

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code) in ascii_letters + digits else ord(" ")
    for code in range(256)
).lower()
_WORD_PATTERN = regex.compile("[^ ]+")
_SCHEMA = (
    "n_words long, "
    "notices array<struct<label string, phrase string, edits int, word long, start long, stop long>>"
)


class _Match(NamedTuple):
    start: int
    stop: int
    edits: int
    notice: Notice


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and matched ``notices``, ordered by position.

    Matches cover whole words. Each has the notice's ``label`` and normalized ``phrase``, the edit
    distance (``edits``), the index of its first ``word``, and its character span from ``start`` to
    ``stop`` (exclusive). Positions are zero-based. Version numbers must match exactly, and a fuzzy
    match is dropped if a better one overlaps it. All exact matches are reported.

    Null or empty text has no words or notices. Duplicate rows and null ids are preserved.
    """
    finder = NoticeFinder(notices)

    def scan(texts: pa.Array) -> list:
        return list(zip(*map(finder.scan, texts.cast(pa.binary()).to_pylist())))

    return map_texts(docs.select("doc_id", "text"), scan, _SCHEMA)


class NoticeFinder:
    """Finds notices in a text using an Aho-Corasick automaton built from their seeds."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("there are no notices to look for")
        self._seeds = ahocorasick.Automaton()
        for raw_notice in notices:
            phrase = b" ".join(
                raw_notice.phrase.encode().translate(_NORMALIZATION_TABLE).split()
            ).decode()
            notice, num_seeds = (
                raw_notice._replace(phrase=phrase),
                raw_notice.max_edits + 1,
            )
            if len(phrase) < num_seeds:
                raise ValueError(
                    f"{raw_notice.phrase!r} is too short for {raw_notice.max_edits} edits"
                )
            for start, stop in pairwise(
                len(phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = phrase[start:stop]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, stop)])
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and notice matches for a UTF-8 text."""
        translated = text.translate(_NORMALIZATION_TABLE)
        words = translated.split()
        normalized = b" ".join([b"", *words, b""]).decode()
        candidates = {
            (notice, end_index + 1 - stop)
            for end_index, entries in self._seeds.iter(normalized)
            for notice, stop in entries
        }
        matches = sorted(
            {
                match
                for notice, start in candidates
                if (match := _verify_candidate(normalized, notice, start))
            }
        )
        if not matches:
            return len(words), []

        spans = [word.span() for word in _WORD_PATTERN.finditer(translated.decode())]
        results, word, offset = [], -1, 0
        for start, stop, edits, notice in _resolve_overlaps(matches):
            word, offset = word + normalized.count(" ", offset, start), start
            last_word = word + normalized.count(" ", start, stop)
            results.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    word,
                    spans[word][0],
                    spans[last_word][1],
                )
            )
        return len(words), results


def _verify_candidate(text: str, notice: Notice, start: int) -> _Match | None:
    """Return the whole-word match with the fewest edits near the candidate ``start``, or None."""
    numbers = [word for word in notice.phrase.split() if word.isdigit()]
    for edits in range(notice.max_edits + 1):
        window_start = max(start - edits - 1, 0)
        window = text[window_start : max(start + len(notice.phrase) + edits + 1, 0)]
        match = regex.search(
            f" (?! )((?:{regex.escape(notice.phrase)}){{e<={edits}}})(?<! ) ", window
        )
        if match and all(number in match[1] for number in numbers):
            return _Match(
                window_start + match.start(1),
                window_start + match.end(1),
                edits,
                notice,
            )
    return None


def _resolve_overlaps(matches: list[_Match]) -> Iterator[_Match]:
    """Yield exact matches and those that no better match overlaps. Input must be sorted by position."""
    max_length = max(match.stop - match.start for match in matches)
    for i, match in enumerate(matches):
        neighbours = (
            matches[max(i - max_length, 0) : i + max_length] if match.edits else []
        )
        if not any(_is_better_match(other, match) for other in neighbours):
            yield match


def _is_better_match(other: _Match, match: _Match) -> bool:
    if other.start >= match.stop or match.start >= other.stop:
        return False
    if other.notice == match.notice:
        return (other.edits, other) < (match.edits, match)
    return other.edits < match.edits
