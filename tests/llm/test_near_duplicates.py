"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pricemart.llm import jobs
from pricemart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from pricemart.llm.sketching import EMPTY_BIN, sketch
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents, ascii_lower, split_words


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_sets = []
    for _, text, *_ in rows:
        words = split_words(ascii_lower(text))
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        )
    groups = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    expected = []
    for (doc_id, *_), shingles, doc_group in zip(rows, shingle_sets, groups):
        ids = [
            row[0]
            for row, group in zip(rows, groups)
            if group == doc_group and row[0] is not None
        ]
        expected.append(
            (
                doc_id,
                len(shingles),
                min(ids, default=None),
                doc_id == min(ids, default=None),
            )
        )
    return expected


def make_near_duplicate_texts() -> list[tuple]:
    """Generate variants of one text, an edit chain, texts with a shared prefix, and pairs near the threshold."""
    rng = random.Random(17)
    unique_words = (f"w{i}" for i in range(10**6))

    def take_words(count: int) -> list[str]:
        return [next(unique_words) for _ in range(count)]

    def mutate(text: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(text)), num_edits)
        return [
            next(unique_words) if i in positions else word
            for i, word in enumerate(text)
        ]

    base_text = take_words(120)
    prefix = take_words(60)
    chain = [take_words(100)]
    texts = [mutate(base_text, rng.randint(0, 4)) for _ in range(150)]
    for _ in range(60):
        chain.append(mutate(chain[-1], 2))
    prefixed_texts = [prefix + take_words(rng.randint(5, 40)) for _ in range(120)]
    texts += [
        *chain,
        *prefixed_texts,
        *(text + take_words(1) for text in prefixed_texts[:20]),
    ]
    for suffix_length in (9, 10, 11):
        texts += [short_text := take_words(34), short_text + take_words(suffix_length)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


def test_groups_match_brute_force_on_edge_cases(spark, odd_dir, odd_docs):
    assert_rows(jobs.near_duplicate_groups(spark, odd_dir), brute_force(odd_docs))


@pytest.mark.parametrize("block_shingles", [1_500_000, 5_000])
def test_finds_all_near_duplicates_within_and_across_blocks(spark, block_shingles):
    rows = make_near_duplicate_texts()
    config = SimilarityConfig(block_shingles=block_shingles)
    assert_rows(
        group_near_duplicates(make_documents(spark, rows), config), brute_force(rows)
    )


@pytest.mark.usefixtures("as_if_large")
class TestWithThePlanForLargeInputs:
    def test_handles_skew_from_exact_duplicates(self, spark):
        rows = make_near_duplicate_texts()[:80]
        rows += [(1_000 + i, rows[0][1]) for i in range(40)]
        assert_rows(
            group_near_duplicates(make_documents(spark, rows)), brute_force(rows)
        )


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (3, text), (3, text), (4, text), (3, text + " more")]
    rows += [(7, None), (8, " "), (None, "x")]
    deduped_df = drop_near_duplicates(
        make_documents(spark, rows).selectExpr("*", "'extra' AS digest", "1 AS row")
    )
    assert deduped_df.columns == ["doc_id", "text", "lang", "digest", "row"]
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        3: 1,
        7: 1,
        8: 1,
        None: 1,
    }


def test_sketch_fills_all_bins_for_single_element():
    singleton_sketch, empty_sketch = sketch(
        [np.array([42], np.uint64), np.array([], np.uint64)], 240
    )
    assert (singleton_sketch != EMPTY_BIN).all() and (empty_sketch == EMPTY_BIN).all()


@pytest.mark.parametrize("union", [8, 80, 4_000])
def test_jaccard_estimate_is_unbiased_and_as_precise_as_independent_hashes(union):
    elements = np.random.default_rng(19).integers(0, 2**63, (300, union), np.uint64)
    left = sketch(list(elements[:, union // 8 :]), 240)
    right = sketch(list(elements[:, : -union // 8]), 240)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 1.1 * np.sqrt(0.75 * 0.25 / 240)
