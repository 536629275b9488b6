"""Test the quality rules against a pure-Python reference implementation and labelled documents."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricemart.llm import jobs
from pricemart.llm.quality import (
    LanguageReference,
    QualityRules,
    fit_references,
    jensen_shannon,
    evaluate_quality,
    filter_by_quality,
)
from tests.comparison import assert_rows, physical_plan
from tests.llm.corpora import make_documents, split_words


def expected_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


@pytest.fixture(scope="module")
def references(spark, sample_docs) -> list[LanguageReference]:
    return fit_references(make_documents(spark, sample_docs))


def test_base_metrics_on_edge_cases(spark, odd_dir, odd_docs):
    quality_df = jobs.document_quality(spark, odd_dir)
    expected = [
        (doc_id, *expected_base_metrics(text), False) for doc_id, text, _ in odd_docs
    ]
    assert_rows(
        quality_df.select(*quality_df.columns[:7], F.expr("kept AND base_failed")),
        expected,
    )


def test_jensen_shannon_distance_on_known_examples(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon(F.lit(p), F.lit(q)) for p, q in pairs)
    )
    assert distances_df.first() == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    )


def test_quality_predictions_match_labels(spark, sample_dir, sample_docs, references):
    label_rows = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labels = {row["doc_id"]: row["quality"] for row in label_rows}
    predictions = (
        evaluate_quality(make_documents(spark, sample_docs), references)
        .where("NOT base_failed")
        .collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in predictions if row.doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_histogram_rules_reject_independently_and_only_above_min_length(spark):
    reference = LanguageReference("xx", [0.8, 0.2, 0, 0, 0, 0, 0], {"the": 0.25})
    filler = [a + b + c + "o" for a in "bcdfg" for b in "aeiou" for c in "klmnprstvwxz"]
    prose = [
        word
        for start in range(0, 300, 3)
        for word in ["the", *filler[start : start + 3]]
    ]
    uppercased = [word if word == "the" else word.upper() for word in prose]
    texts = [prose, filler, uppercased, filler[:60], uppercased[:30]]
    rows = [(doc_id, " ".join(words), "xx") for doc_id, words in enumerate(texts)]
    rows += [(5, " ".join(prose), None), (6, " ".join(prose), "wrong")]
    quality_df = evaluate_quality(
        make_documents(spark, rows), [reference], QualityRules(min_words=10)
    )
    expected_reasons = [
        None,
        "unusual_words",
        "unusual_characters",
        None,
        None,
        None,
        None,
    ]
    assert_rows(quality_df.select("doc_id", "reason"), enumerate(expected_reasons))


def test_common_words_have_no_length_limit(spark):
    # A synthetic language whose most frequent words are long.
    prose = " ".join(["kuitenkin"] * 20 + ["pitka" * 20] * 10 + ["ja"] * 5 + ["on"] * 4)
    docs_df = make_documents(
        spark, [(doc_id, f"{prose} {doc_id}", "xx") for doc_id in range(30)]
    )
    (reference,) = fit_references(docs_df, common_words=3)
    assert reference.word_shares == pytest.approx(
        {"kuitenkin": 0.5, "pitka" * 20: 0.25, "ja": 0.125}
    )


def test_duplicate_spam_does_not_skew_references(spark, sample_docs, references):
    spam = " | ".join(f"buy{i}" for i in range(200)) + " buy now" * 20
    with_spam_df = make_documents(
        spark, [*sample_docs, *((-1 - i, spam, "es") for i in range(500))]
    )
    ids_before = {
        row.doc_id
        for row in filter_by_quality(
            make_documents(spark, sample_docs), references
        ).collect()
    }
    ids_after = {
        row.doc_id
        for row in filter_by_quality(
            with_spam_df, fit_references(with_spam_df)
        ).collect()
    }
    assert min(ids_after) >= 0 and len(ids_before ^ ids_after) <= 2


def test_filter_plan_has_no_python_udf_or_shuffle(spark, sample_dir, references):
    plan = physical_plan(
        filter_by_quality(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), references
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1
