"""Test language identification: error-correcting codewords, decoding and held-out accuracy."""

import random
from zlib import crc32

import numpy as np
import pytest

from pricemart.llm import jobs
from pricemart.llm.language import (
    LanguageModel,
    codewords,
    fit_languages,
    identify_languages,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpora import make_documents, write_documents


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0


def test_accuracy_on_held_out_documents(spark, sample_dir, sample_docs):
    labels = {doc_id: lang for doc_id, _, lang in sample_docs}
    held_out = jobs.document_languages(spark, sample_dir).where("held_out").collect()
    assert sorted(row.doc_id for row in held_out) == sorted(filter(is_held_out, labels))
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97


def test_handles_edge_cases_without_label_leakage(spark, odd_dir, odd_docs, tmp_path):
    result_df = jobs.document_languages(spark, odd_dir)
    assert_rows(
        result_df.selectExpr(
            "doc_id", "held_out", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
        ),
        [
            (id_, is_held_out(id_), not any(map(str.isalpha, text or "")), True)
            for id_, text, _ in odd_docs
        ],
    )

    relabelled = [
        (id_, text, "wrong" if is_held_out(id_) else lang)
        for id_, text, lang in odd_docs[::-1]
    ]
    assert_rows(
        jobs.document_languages(spark, write_documents(tmp_path, relabelled)),
        collect_sorted_rows(result_df),
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 8, 9, 100])
def test_codewords_differ_in_over_half_of_their_bits(languages):
    codes = codewords(languages)
    assert (codes @ codes.T)[np.triu_indices(languages, 1)].max() < 0
    assert np.abs(codes.sum(axis=0)).max() < languages


def test_decoding_corrects_single_bit_error():
    codes = codewords(4)
    model = LanguageModel(
        tuple("abcd"), codes, np.full(codes.shape, 1 / 7), np.zeros((0, 7))
    )
    for lang_index, codeword in enumerate(codes):
        for error_mask in np.eye(7):
            assert (
                model.decode(3 * codeword * (1 - 2 * error_mask)).argmax() == lang_index
            )


def test_identifies_synthetic_languages_and_flags_ambiguous_text(spark):
    rng, letters = random.Random(5), "aeioubdklmnrst"
    syllables = {
        f"l{n}": ["".join(rng.choices(letters, k=3)) for _ in range(30)]
        for n in range(9)
    }
    syllables["twin"] = syllables["l0"]

    def generate_texts(lang: str, seed: int) -> list[str]:
        text_rng = random.Random(seed)
        return [" ".join(text_rng.choices(syllables[lang], k=80)) for _ in range(20)]

    training_rows = [
        (0, text, lang) for lang in syllables for text in generate_texts(lang, 1)
    ]
    model = fit_languages(make_documents(spark, training_rows))
    for lang in syllables:
        predictions = [
            model.identify(text, min_lead=0.5) for text in generate_texts(lang, 2)
        ]
        if lang in ("l0", "twin"):
            assert all(ambiguous for _, _, ambiguous in predictions)
        else:
            assert {
                (lang_pred, ambiguous) for lang_pred, _, ambiguous in predictions
            } == {(lang, False)}


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", 0.0, True)), ("xx", ("xx", 1.0, False))]
)
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs_df = make_documents(spark, [(1, "some words", lang)])
    assert_rows(identify_languages(docs_df, fit_languages(docs_df)), [(1, *expected)])
