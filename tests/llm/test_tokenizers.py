"""Tests for BPE encoding and chunked token counting against tiktoken and Hugging Face tokenizers."""

import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Strip
from tokenizers.pre_tokenizers import WhitespaceSplit

from pricemart.llm import bpe, jobs, words
from pricemart.llm.token_counts import ChunkedEncoder, count_tokens
from tests.comparison import assert_rows, physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents

# Synthetic fragments whose token boundaries depend on the text that follows them.
FRAGMENTS = [
    *"  \n\t\xa0\u2003a'1.é漢🙂",
    "'re",
    "'ll",
    "   ",
    "the",
    "<|endoftext|>",
    "<|",
    "|>",
    "x" * 70,
]


def generate_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 150))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> bpe.Vocabulary:
    return bpe.Vocabulary.read(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    ranks = vocabulary.ranks
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")


def test_bpe_round_trip_matches_tiktoken(spark, odd_dir, odd_docs, library):
    expected = []
    for doc_id, text, _ in odd_docs:
        ids = library.encode_ordinary(text or "")
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(jobs.bpe_round_trip(spark, odd_dir), expected)


def test_word_cache_misses_do_not_change_token_ids(spark, vocabulary, library):
    texts = generate_fuzz_texts(300)
    encoded_df = bpe.encode(
        make_documents(spark, enumerate(texts)), vocabulary, remembered_words=5
    )
    decoded_df = encoded_df.withColumn("decoded", bpe.decode(F.col("ids"), vocabulary))
    assert_rows(
        decoded_df,
        [
            (n, library.encode_ordinary(text), text.encode())
            for n, text in enumerate(texts)
        ],
    )


def test_code_points_unknown_to_jvm_split_like_tiktoken(spark, vocabulary, library):
    # Letters and digits from Unicode 14 to 16, a recent emoji, and an unassigned code point.
    recent_chars = "\u0870\ua7c0\U00011f04\U00031350\U00010d4a\U00011f50\U00016ac0\U0001fae0\U0003fff0"
    texts = [f"{char}'s a{char}'ll 1{char}'re {char}.'d" for char in recent_chars]
    encoded_df = bpe.encode(make_documents(spark, enumerate(texts)), vocabulary)
    assert_rows(
        encoded_df, [(n, library.encode_ordinary(text)) for n, text in enumerate(texts)]
    )


@pytest.mark.parametrize(
    "cut", [words.split_at_spaces, words.split_at_spaces_and_punctuation]
)
def test_per_word_pretokenization_matches_full_text(cut):
    texts = [
        "ends in blanks  ",
        "next",
        "ends in breaks\n\n",
        "a",
        "",
        "so.\n\nOn, a1",
        *generate_fuzz_texts(500),
    ]
    word_array, offsets = cut(pa.array(texts))
    pretokenize = regex.compile(bpe.SPLIT_PATTERN).findall
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        assert [
            match
            for word in word_array[start:stop].to_pylist()
            for match in pretokenize(word)
        ] == pretokenize(text)


@pytest.mark.parametrize(
    "variant", ["as published", "stops stay in words", "a word is an added token"]
)
def test_word_encoder_matches_reference_tokenizer(tokenizer_dir, variant):
    word_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    if variant == "stops stay in words":
        word_tokenizer.pre_tokenizer = WhitespaceSplit()
    if variant == "a word is an added token":
        word_tokenizer.add_tokens(["ea"])
    rng = random.Random(5)
    encoder = words.WordEncoder(word_tokenizer, remembered_words=50)
    fragments = [*"aeTH..,,'s1éİΣςẞжЁ漢\u0301\u0374", "the", "<|endoftext|>"]
    fuzz_words = [
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(5_000)
    ]
    unicode_words = [
        f"{chr(code_point)}Th{chr(code_point) * 2}."
        for code_point in range(0x21, 0x600)
    ]
    for batch in (fuzz_words, unicode_words, ["", *fuzz_words], [""]):
        word_array = pa.array(batch).dictionary_encode()
        actual = [
            np.frombuffer(ids, words.ID_TYPE).tolist()
            for ids in encoder.encode(word_array).to_pylist()
        ]
        expected = word_tokenizer.encode_batch(
            word_array.dictionary.to_pylist(), add_special_tokens=False
        )
        assert actual == [encoding.ids for encoding in expected]


def test_encodes_corpus_of_only_null_and_empty_texts(spark, vocabulary):
    assert_rows(
        bpe.encode(make_documents(spark, [(1, None), (2, "")]), vocabulary),
        [(1, []), (2, [])],
    )


def test_decode_preserves_partial_utf8_sequences(spark, vocabulary):
    byte_ids = [vocabulary.ranks[b"\xe6"], vocabulary.ranks[b"\xff"]]
    df = spark.createDataFrame(
        [(byte_ids,), ([],), (None,), ([10**6],)], "ids array<int>"
    )
    assert_rows(
        df.select(bpe.decode(F.col("ids"), vocabulary)),
        [(b"\xe6\xff",), (b"",), (None,), (b"",)],
    )


def test_encode_scans_once_without_shuffle(spark, sample_dir, vocabulary):
    encoded_df = bpe.encode(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), vocabulary
    )
    plan_tree = physical_plan(encoded_df).partition("\n\n")[0]
    assert plan_tree.count("Scan") == 1 and "Exchange" not in plan_tree


def test_document_token_counts_match_reference_tokenizer(
    spark, odd_dir, odd_docs, tokenizer
):
    expected = []
    for doc_id, text, _ in odd_docs:
        count = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), count, count > 1024))
    assert_rows(jobs.document_token_counts(spark, odd_dir), expected)


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(1, 1), (17, 33), (64, 40)])
def test_chunked_encoding_matches_full_text_encoding(
    tokenizer, chunk_chars, overlap_chars
):
    encoder = ChunkedEncoder(tokenizer, chunk_chars, overlap_chars)
    splice_count = 0
    for text in [
        *generate_fuzz_texts(60),
        *(text for text in EDGE_CASE_TEXTS if text and len(text) < 5_000),
    ]:
        runs = list(encoder.id_runs(text))
        splice_count += len(runs) - 1
        assert [id_ for run in runs for id_ in run] == tokenizer.encode(
            text, add_special_tokens=False
        ).ids
    assert splice_count > 100


def test_chunk_overlap_expands_across_long_word(tokenizer):
    text = "before " * 20 + "ab" * 5_000 + " after" * 200
    runs = list(ChunkedEncoder(tokenizer, 100, 40).id_runs(text))
    assert sum(map(len, runs)) == len(tokenizer.encode(text, add_special_tokens=False))
    assert max(map(len, runs)) >= 2_500


@pytest.mark.parametrize("chunk_chars", [1, 200, 16_384])
def test_counts_match_reference_for_batch_of_short_and_chunked_texts(
    tokenizer, chunk_chars
):
    ordinary_texts = [
        text.replace("<|endoftext|>", " ") for text in generate_fuzz_texts(200)
    ]
    encoder = ChunkedEncoder(tokenizer, chunk_chars, 40)
    for texts in (
        ["", *ordinary_texts, *generate_fuzz_texts(40), " ", ""],
        ordinary_texts,
        [""],
        ["<|endoftext|>"],
    ):
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert encoder.count(pa.array(texts)).tolist() == expected


def test_tokenizer_with_normalizer_skips_per_word_encoding(tokenizer):
    strip_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    text = "  The extraordinary petroleum wholesaler "
    strip_tokenizer.normalizer = Strip()
    expected = len(strip_tokenizer.encode(text, add_special_tokens=False))
    assert ChunkedEncoder(strip_tokenizer, 100, 40).count(
        pa.array([text])
    ).tolist() == [expected]


def test_count_tokens_rejects_zero_overlap(spark, tokenizer_dir):
    with pytest.raises(ValueError):
        count_tokens(
            make_documents(spark, []),
            f"{tokenizer_dir}/byte_bpe_50k.json",
            overlap_chars=0,
        )
