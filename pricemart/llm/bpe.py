"""Byte-level BPE encoding and decoding using Spark's higher-order functions.

Each word starts as an array of bytes. An ``aggregate`` expression repeatedly merges the lowest-ranked
adjacent pair, using a literal rank map, until no mergeable pair remains. All token ids come from it.

Frequent words are encoded once and broadcast as a lookup table; rare words are encoded inline. Texts
and token ids are therefore never shuffled, and the number of cached words affects only performance.
"""

import base64
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from pricemart.llm.words import split_at_spaces_and_punctuation
from pricemart.llm.workers import map_texts
from pricemart.operators.evaluation import literal, materialize

# Pre-tokenization regex for the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LONG_WORD_BYTES = 48
_PAIR_STRIDE = 1021
# The Unicode planes that contain letters and digits, excluding surrogates.
_SCRIPT_CODES = (range(0xD800), range(0xE000, 0x40000))


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge rank, which is also the token id.

    Assumes, as BPE training guarantees, that every byte is a token and tokens rank after their parts.
    """

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def byte_ids(self) -> Column:
        """Return an array of token ids indexed by byte value."""
        return literal(
            [self.ranks[bytes([value])] for value in range(256)], "array<int>"
        )

    def pieces(self) -> Column:
        """Return an array of token bytes indexed by token id."""
        tokens_by_id = {
            rank: base64.b64encode(token).decode() for token, rank in self.ranks.items()
        }
        return literal(
            [tokens_by_id.get(rank) for rank in range(self.size)], "array<binary>"
        )

    def merged_id(self, left: Column, right: Column) -> Column:
        """Return the id of two merged tokens, or null if the result is not in the vocabulary."""
        return self._rank_map[(left * _PAIR_STRIDE + right) % self.size][
            left.cast("string")
        ]

    @cached_property
    def size(self) -> int:
        """The highest token id plus one."""
        return max(self.ranks.values()) + 1

    @cached_property
    def _rank_map(self) -> Column:
        """Merge ranks, bucketed into an array of small maps because Spark map lookups are linear scans.

        There are as many buckets as ids, so the bucket and the left id uniquely determine the right id.
        """
        buckets: list[dict[int, int]] = [{} for _ in range(self.size)]
        for token, rank in self.ranks.items():
            for split_at in range(1, len(token)):
                left = self.ranks.get(token[:split_at])
                right = self.ranks.get(token[split_at:])
                if left is not None and right is not None:
                    buckets[(left * _PAIR_STRIDE + right) % self.size][left] = rank
        return literal(buckets, "array<map<string,int>>")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, remembered_words: int = 2**20
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, without special tokens.

    Null or empty text yields no tokens. Duplicate rows and null document ids are preserved. At most
    ``remembered_words`` short words are pre-encoded and broadcast to the executors.
    """
    sc = docs.sparkSession.sparkContext
    pattern = _jvm_pattern(docs.sparkSession)

    def encode_matches(text: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0)
        return F.flatten(
            F.transform(matches, lambda match: encode_word(match, vocabulary))
        )

    frequent_words = _frequent_words(docs, remembered_words).repartition(
        sc.defaultParallelism
    )
    encoded = frequent_words.select("word", encode_matches(F.col("word")).alias("ids"))
    word_cache = sc.broadcast(encoded.toArrow())
    pa.default_memory_pool().release_unused()
    partially_encoded = map_texts(
        docs.select("doc_id", "text"),
        lambda texts: _lookup_token_ids(texts, word_cache.value),
        "runs array<array<int>>, rare_words array<string>",
    )

    def append_rare_word(run: Column, rare_word: Column) -> Column:
        return F.array(run, encode_matches(F.coalesce(rare_word, F.lit(""))))

    parts = F.flatten(F.zip_with("runs", "rare_words", append_rare_word))
    return partially_encoded.select("doc_id", F.flatten(parts).alias("ids"))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null, and unknown ids are skipped."""
    # The casts preserve the bytes. array_join is linear, whereas aggregating with concat is quadratic.
    tokens = vocabulary.pieces().cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(tokens, token_id)), ""
    ).cast("binary")


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode one word as token ids.

    The accumulator holds the current ``ids``, the index of the last merge (``place``) and the ``pairs``
    from before that merge. Each pair packs its rank into the high 32 bits and its index into the low
    32, or is null if unmergeable, so the minimum is the next pair to merge. Only the two pairs adjacent
    to the last merge are looked up again; if ``place`` is null, all are.
    """
    byte_values = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
    initial_ids = F.transform(
        byte_values, lambda value: vocabulary.byte_ids()[F.ascii(value)]
    )

    def merge_next(state: Column, _: Column) -> Column:
        def get_pair(left: Column, i: Column) -> Column:
            rank = vocabulary.merged_id(left, F.get(state["ids"], i + 1))
            unshifted = _if(
                i < state["place"] - 1,
                state["pairs"][i],
                F.shiftleft(rank.cast("long"), 32) + i,
            )
            return _if(i > state["place"], state["pairs"][i + 1] - 1, unshifted)

        merged = _let(
            F.transform(state["ids"], get_pair),
            lambda pairs: _merge_lowest_rank_pair(state["ids"], pairs),
        )
        return _if(state["done"], state, merged)

    steps = F.array_repeat(F.lit(0), F.octet_length(word) - 1)
    return F.aggregate(
        steps, _merge_state(initial_ids), merge_next, lambda state: state["ids"]
    )


def _merge_state(
    ids: Column,
    pairs: Column | None = None,
    index: Column | None = None,
    done: bool = False,
) -> Column:
    return F.struct(
        ids.alias("ids"),
        F.lit(pairs).cast("array<long>").alias("pairs"),
        F.lit(index).cast("int").alias("place"),
        F.lit(done).alias("done"),
    )


def _merge_lowest_rank_pair(ids: Column, pairs: Column) -> Column:
    """Merge the first occurrence of the lowest-ranked pair and return the new state.

    For long words, all occurrences are merged left to right. Merging only creates higher-ranked pairs,
    so the result is the same, but it takes one step per distinct merge rather than one per byte.
    """

    def serialize(token_ids: Column) -> Column:
        return F.concat(
            F.lit(" "), F.array_join(token_ids.cast("array<string>"), "  "), F.lit(" ")
        )

    def merge_at(index: Column) -> Column:
        merged_id = F.shiftright(pairs[index], 32).cast("int")
        first_merged = F.transform(
            F.array_repeat(merged_id, F.size(ids) - 1),
            lambda new_id, i: _if(
                i < index, ids[i], _if(i > index, ids[i + 1], new_id)
            ),
        )
        all_merged = F.replace(
            serialize(ids),
            serialize(F.slice(ids, index + 1, 2)),
            serialize(F.array(merged_id)),
        )
        all_merged_state = _merge_state(
            F.split(F.trim(all_merged), "  ").cast("array<int>")
        )
        next_state = _if(
            F.size(ids) <= _LONG_WORD_BYTES,
            _merge_state(first_merged, pairs, index),
            all_merged_state,
        )
        return _if(index.isNull(), _merge_state(ids, done=True), next_state)

    return _let(F.array_min(pairs).bitwiseAND(2**32 - 1).cast("int"), merge_at)


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    """Call SQL ``if``, which is faster than ``when`` inside a lambda."""
    return F.call_function("if", condition, then, otherwise)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, aggregating over an empty array so that ``value`` is evaluated only once."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _jvm_pattern(spark: SparkSession) -> str:
    """Adapt ``SPLIT_PATTERN`` for Spark, adding letters and digits newer than the JVM's Unicode version."""
    characters = "".join(chr(code) for codes in _SCRIPT_CODES for code in codes)
    unassigned = F.regexp_replace(F.lit(characters), r"\P{Cn}", "").alias("unassigned")
    unassigned_chars = (
        spark.range(1, numPartitions=1).select(unassigned).first().unassigned
    )
    pattern = f"(?U){SPLIT_PATTERN}"
    for category in (r"\p{L}", r"\p{N}"):
        if missing_chars := Replace(Regex(f"[^{category}]+"), "").normalize_str(
            unassigned_chars
        ):
            # Check for unassigned characters first, so all others skip the long list of ranges.
            pattern = pattern.replace(
                category, rf"[{category}[\p{{Cn}}&&[{_as_ranges(missing_chars)}]]]"
            )
    return pattern


def _as_ranges(characters: str) -> str:
    codes = np.fromiter(map(ord, characters), int)
    runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
    return "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)


def _count_words(texts: pa.Array) -> list:
    words, _ = split_at_spaces_and_punctuation(texts)
    return [words.dictionary, np.bincount(words.indices.to_numpy())]


def _frequent_words(docs: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` of the most frequent short words.

    The cutoff comes from a histogram of log counts, which avoids collecting the candidates in one task.
    """
    counts = materialize(
        map_texts(docs.select("text"), _count_words, "word string, count long")
        .where(F.octet_length("word") <= _LONG_WORD_BYTES)
        .groupBy("word")
        .agg(F.floor(16 * F.log2(F.sum("count"))).alias("level"))
        .where("level > 0")
    )
    histogram = sorted(counts.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(num_words for _, num_words in histogram)
    selected_levels = [
        level
        for (level, _), total in zip(histogram, running_totals)
        if total <= max_words
    ]
    return counts.where(
        F.col("level") >= min(selected_levels, default=math.inf)
    ).select("word")


def _lookup_token_ids(texts: pa.Array, word_cache: pa.Table) -> list:
    """Return each text's runs of cached token ids and the uncached word after each run except the last."""
    words, offsets = split_at_spaces_and_punctuation(texts)
    # Build the hash table on the batch, which has far fewer distinct words than the cache.
    batch_indices = (
        pc.index_in(word_cache["word"], words.dictionary).fill_null(-1).to_numpy()
    )
    cache_indices = np.full(len(words.dictionary), -1)
    cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
        batch_indices >= 0
    )
    ids = (
        word_cache["ids"]
        .take(pa.array(cache_indices, mask=cache_indices < 0))
        .combine_chunks()
        .take(words.indices)
    )

    miss_indices = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
    miss_offsets = np.searchsorted(miss_indices, offsets)
    runs = pa.ListArray.from_arrays(
        ids.offsets.take(np.sort(np.append(offsets, miss_indices))), ids.values
    )
    return [
        pa.ListArray.from_arrays(miss_offsets + np.arange(len(offsets)), runs),
        pa.ListArray.from_arrays(
            miss_offsets, words.take(miss_indices).dictionary_decode()
        ),
    ]
