"""Test document chunking against the tokenizer and the bin-packing reduction against exhaustive search."""

import math
import random
from collections import defaultdict
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricemart.llm import jobs, packing
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents


@cache
def min_sequence_count(
    lengths: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(rooms)
    first, rest = lengths[0], lengths[1:]
    choices = [(*rooms, capacity - first)]
    choices += [
        (*rooms[:i], free - first, *rooms[i + 1 :])
        for i, free in enumerate(rooms)
        if free >= first
    ]
    return min(
        min_sequence_count(rest, capacity, tuple(sorted(choice))) for choice in choices
    )


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in packed_df.collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/word_bpe_49k.json"


def test_chunks_match_tokenizer_output_on_edge_cases(
    spark, odd_dir, odd_docs, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text, _ in odd_docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), crc32(chunk.tobytes()))
            )
    packed_df = jobs.packed_pieces(spark, odd_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_gapless_sequences(packed_df, 4096)
        <= math.ceil(sum(row[3] for row in expected) / 4096) + 1
    )


def test_assembled_sequences_contain_document_tokens(spark, tokenizer_file):
    docs_df = make_documents(
        spark, [(1, "a " * 7), (2, "a " * 8), (3, None), (4, "b " * 5)]
    )
    packed_df = packing.assign_sequences(
        packing.chunk_documents(docs_df, tokenizer_file, 8, end_id=1), 8
    )
    a, b = Tokenizer.from_file(tokenizer_file).encode("a b").ids
    actual = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    ]
    assert sorted(actual) == sorted([[a] * 7 + [1], [a] * 8, [b] * 5 + [1] * 3])


def test_duplicate_rows_are_distributed_across_pools(spark):
    length_expr = "if(id % 3 = 0, 10, 1 + id % 40) AS length"
    chunks_df = spark.range(3_000).selectExpr("7 AS doc_id", length_expr, "0 AS offset")
    packed_df = packing.assign_sequences(chunks_df, 100, pool_pieces=500)
    assert (
        packed_df.columns == ["doc_id", "length", "sequence_id", "offset"]
        and packed_df.count() == 3_000
    )
    assert (
        count_gapless_sequences(packed_df, 100)
        <= chunks_df.groupBy().sum("length").first()[0] / 100 + 6
    )


def test_reduction_preserves_optimal_sequence_count():
    rng, set_sizes = random.Random(13), set()
    for _ in range(1_500):
        lengths = [
            rng.randint(rng.choice([1, 5, 7]), 18) for _ in range(rng.randint(0, 9))
        ]
        bins, remaining = packing.extract_dominant_sets(lengths, 24)
        assert sorted(
            [*remaining, *(length for items in bins for length in items)]
        ) == sorted(lengths)
        assert all(sum(items) <= 24 for items in bins)
        assert len(bins) + min_sequence_count(
            tuple(remaining), 24
        ) == min_sequence_count(tuple(sorted(lengths)), 24)
        set_sizes |= set(map(len, bins))
    assert set_sizes == {1, 2, 3}


def test_reduction_and_best_fit_on_known_examples():
    lengths = [4, 4, 3, 3, 3, 3, 6, 6]
    assert packing.extract_dominant_sets(lengths, 10)[0][:2] == [[6, 4], [6, 4]]
    assert packing.best_fit_decreasing([5, 7, 2, 3], 10) == [[7, 3], [5, 2]]


def test_rejects_invalid_packing_inputs(spark, tokenizer_dir):
    with pytest.raises(ValueError):
        packing.arrange([11], 10)
    with pytest.raises(ValueError):
        packing.chunk_documents(
            make_documents(spark, []), f"{tokenizer_dir}/byte_bpe_50k.json", 8, end_id=1
        )
