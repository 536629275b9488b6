"""Tests for the suffix tree against a pure Python reference and on held-out documents."""

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from pricemart.llm import jobs, suffix_tree
from pricemart.llm.suffix_tree import GrowthConfig, fit_suffix_tree, score_texts
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents, ascii_lower, split_words

END_TOKEN = ""


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END_TOKEN]


class ReferenceSuffixTree:
    """Reference implementation of the suffix tree model, using dictionaries keyed by context."""

    def __init__(self, texts: list[str], growth: GrowthConfig):
        next_counts = defaultdict(Counter)
        for text in texts:
            history = (END_TOKEN,)
            for token in tokenize(text):
                for start in range(len(history) + 1):
                    next_counts[history[start:]][token] += 1
                history = (*history, token)[-growth.max_depth :]
        self.root = next_counts.pop(())
        self.depth = growth.max_depth
        min_count = max(2, growth.min_listed_share * self.root.total())
        self.listed = {
            context: {
                token: (n - growth.discount) / counts.total()
                for token, n in counts.items()
                if n >= min_count
            }
            for context, counts in next_counts.items()
            if counts.total() >= growth.min_context_share * self.root.total()
        }
        self.states = {()}
        for context, probs in self.listed.items():
            divergence = sum(
                p * math.log(p / self.chance(context[1:], token))
                for token, p in probs.items()
            )
            divergence += (1 - sum(probs.values())) * math.log(self.backoff(context))
            if next_counts[context].total() * divergence > growth.min_gain * len(probs):
                self.states |= {context[start:] for start in range(len(context))}

    def backoff(self, context: tuple) -> float:
        probs = self.listed[context]
        return (1 - sum(probs.values())) / (
            1 - sum(self.chance(context[1:], token) for token in probs)
        )

    def chance(self, context: tuple, token: str) -> float:
        if not context:
            return (self.root[token] + 1) / (self.root.total() + len(self.root) + 1)
        return self.listed[context].get(token) or self.backoff(context) * self.chance(
            context[1:], token
        )

    def score(self, text: str) -> float:
        log_likelihood, history = 0.0, (END_TOKEN,)
        for token in tokenize(text):
            state = next(
                history[i:]
                for i in range(len(history) + 1)
                if history[i:] in self.states
            )
            log_likelihood += math.log10(self.chance(state, token))
            history = (*history, token)[-self.depth :]
        return log_likelihood


def generate_patterned_texts(count: int, seed: int) -> list[str]:
    """Generate synthetic texts in which some words depend on up to three preceding words."""
    rng = random.Random(seed)
    phrases = ["a b c d", "x b c y", "p", "q", "r", "p q", "B"]
    return [
        " ".join(
            [*rng.choices(phrases, k=rng.randint(0, 12)), f"rare{rng.randrange(300)}"]
        )
        for _ in range(count)
    ]


def test_baseline_columns_on_edge_case_documents(spark, odd_dir, odd_docs):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(
        token
        for id_, text, _ in odd_docs
        if not is_held_out(id_)
        for token in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text, _ in odd_docs:
        freqs = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(freqs),
                sum(map(bool, freqs)),
                total,
                base_score,
                True,
            )
        )
    scored_df = jobs.document_likelihoods(spark, odd_dir)
    assert_rows(
        scored_df.selectExpr(*scored_df.columns[:6], "score BETWEEN -1e9 AND 0"),
        expected,
    )


@pytest.mark.parametrize(
    "growth",
    [GrowthConfig(), GrowthConfig(min_context_share=0.01, min_listed_share=0.002)],
)
def test_scores_match_reference_model(spark, growth):
    train_texts = generate_patterned_texts(300, seed=1)
    test_texts = [*generate_patterned_texts(50, seed=2), "", "never seen"]
    reference = ReferenceSuffixTree(train_texts, growth)
    assert ("a", "b", "c") in reference.states and set(
        reference.listed
    ) - reference.states
    for state in reference.states:
        assert sum(
            reference.chance(state, token) for token in [*reference.root, "unseen"]
        ) == pytest.approx(1)

    tree = fit_suffix_tree(make_documents(spark, enumerate(train_texts)), growth)
    scored_df = score_texts(make_documents(spark, enumerate(test_texts)), tree)
    assert_rows(
        scored_df.select("doc_id", "score"), enumerate(map(reference.score, test_texts))
    )


@pytest.mark.parametrize("broadcast_share", [0.0, 0.001, 2.0])
def test_rare_contexts_and_long_words_are_scored_at_any_broadcast_threshold(
    spark, monkeypatch, broadcast_share
):
    monkeypatch.setattr(suffix_tree, "_BROADCAST_SHARE", broadcast_share)
    # Synthetic data; the short words resemble the symbols used to encode frequent words.
    rare_texts = ["seldom said so", f"one {'long' * 20} word", '! " # é 🙂', ""]
    train_texts = [
        *generate_patterned_texts(300, seed=1),
        "filler " * 60_000,
        *rare_texts,
        *rare_texts,
    ]
    test_texts = [
        *generate_patterned_texts(50, seed=2),
        *rare_texts,
        "seldom said otherwise",
    ]
    reference = ReferenceSuffixTree(
        train_texts, GrowthConfig(min_context_share=0, min_listed_share=0)
    )
    tree = fit_suffix_tree(make_documents(spark, enumerate(train_texts)))
    scored_df = score_texts(make_documents(spark, enumerate(test_texts)), tree)
    assert_rows(
        scored_df.select("doc_id", "score"), enumerate(map(reference.score, test_texts))
    )


@pytest.mark.parametrize(
    "growth", [GrowthConfig(), GrowthConfig(max_depth=2, min_context_share=0.01)]
)
def test_scores_are_independent_of_bucketing_passes_and_sampling(
    spark, monkeypatch, growth
):
    monkeypatch.setattr(suffix_tree, "_SAMPLE_BYTES", 200)
    monkeypatch.setattr(suffix_tree, "_BUCKET_BYTES", 1_000)
    train_texts = generate_patterned_texts(300, seed=1)
    test_texts = generate_patterned_texts(1_500, seed=2)
    tree = fit_suffix_tree(make_documents(spark, enumerate(train_texts)), growth)
    scored_df = score_texts(make_documents(spark, enumerate(test_texts)), tree)
    assert_rows(
        scored_df.select("doc_id", "score"),
        enumerate(map(ReferenceSuffixTree(train_texts, growth).score, test_texts)),
    )


def test_multiple_phrases_are_packed_per_row(spark):
    # Synthetic data: 20,000 distinct words, each in a single text that appears twice.
    texts = [
        " ".join(f"w{text_id}x{position}" for position in range(200))
        for text_id in range(100)
    ] * 2
    tree = fit_suffix_tree(
        make_documents(spark, enumerate([*texts, " ".join(map(str, range(20_000)))]))
    )
    assert tree.vocabulary_size == 40_001 and 0 < tree.phrases.count() < 200


def test_bigram_seen_twice_is_retained_in_large_corpus(spark):
    train_texts = [
        *["x " * 50_000] * 100,
        "seldom said",
        "seldom said",
        "other",
        "other",
    ]
    tree = fit_suffix_tree(make_documents(spark, enumerate(train_texts)))
    scored_df = score_texts(make_documents(spark, [(1, "seldom said")]), tree)
    assert_rows(
        scored_df.select("score"), [(math.log10(1.25 / 104 * 1.25 / 2 * 1.25 / 2),)]
    )


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = jobs.document_likelihoods(spark, sample_dir).where("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.05
    )


@pytest.mark.parametrize(
    "training, score", [([], 0.0), ([(1, None)], math.log10(1 / 3 * 2 / 3))]
)
def test_scoring_with_empty_or_null_training_data(spark, training, score):
    scored_df = score_texts(
        make_documents(spark, [(5, "word")]),
        fit_suffix_tree(make_documents(spark, training)),
    )
    assert_rows(scored_df, [(5, 2, len(training), score, score)])
