"""Test license detection against a naive phrase search and injected typos. All notices are synthetic."""

import random
import re

import pytest

from pricemart.llm import jobs
from pricemart.llm.licenses import NOTICES, Notice, NoticeFinder
from tests.comparison import assert_rows
from tests.llm.corpora import ascii_lower, write_documents

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
LICENSE_TEXTS = [
    "under the MIT license",
    "É: Under\tthe\n\nMIT -- License; CC_BY_NC cc by nc cc cc by nc-sa. Apache License, Version 2.0",
    "thunder the mit license, under the mit licenses, apache license version 20, cc by ncé",
    "cc by nc " * 3_000,
]


def expected_phrase_matches(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def find_license_matches(text: str) -> list[tuple]:
    _, matches = NoticeFinder(NOTICES).scan(text.encode())
    return [
        (label, edits, word_index, text[start:stop])
        for label, _, edits, word_index, start, stop in matches
    ]


def test_base_phrase_positions_match_reference_on_edge_cases(spark, odd_docs, tmp_path):
    rows = [*odd_docs, *((-i, text, None) for i, text in enumerate(LICENSE_TEXTS, 1))]
    df = jobs.license_notices(spark, write_documents(tmp_path, rows))
    assert_rows(
        df.select(df.columns[:6]),
        [(doc_id, *expected_phrase_matches(text)) for doc_id, text, _ in rows],
    )
    for row in df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Ça va. Under  the MIT Licence!", [("mit", 1, 2, "Under  the MIT Licence")]),
        ("GNU Genral Pub1ic-License v3", [("gpl", 2, 0, "GNU Genral Pub1ic-License")]),
        ("(Allrights reserved)", [("all-rights-reserved", 1, 0, "Allrights reserved")]),
        ("under the MPL license", [("mpl", 0, 0, "under the MPL license")]),
        ("Apache License, Version 1.1", []),
        ("under the old fishing license", []),
    ],
)
def test_fuzzy_matching_on_known_examples(text, expected):
    assert find_license_matches(text) == expected


def test_finds_all_matches_within_max_edit_distance():
    phrase = "gnu general public license"
    rng = random.Random(11)
    finder = NoticeFinder([Notice("gpl", phrase, 3)])
    for _ in range(400):
        mutated = list(phrase)
        for _ in range(rng.randint(0, 5)):
            position = rng.randrange(len(mutated) + 1)
            mutated[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "x", "e", " "]
            )
        words = f"{rng.choice(['', 'see the'])} {''.join(mutated)} {rng.choice(['', 'or not'])}".split()
        spans = (
            " ".join(words[start:stop])
            for stop in range(len(words) + 1)
            for start in range(stop)
        )
        min_distance = min(edit_distance(phrase, span) for span in spans)
        _, matches = finder.scan(" ".join(words).encode())
        assert [edits for _, _, edits, *_ in matches] == (
            [min_distance] if min_distance <= 3 else []
        ), words


def test_rejects_phrase_shorter_than_seed_count():
    with pytest.raises(ValueError):
        NoticeFinder([Notice("short", "ab", 2)])
