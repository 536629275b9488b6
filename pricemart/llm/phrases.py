"""Encode phrases (word n-grams) as numeric matrices and serialize them into compressed shuffle blocks.

A corpus has as many phrases as words, and one row per phrase would take dozens of times its size, so
each batch's phrases for a bucket are packed into one row. The encoding is lossless: out-of-vocabulary
words are stored as literals.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pricemart.llm.words import split_words_with_boundaries

BLOCK_SCHEMA = (
    "bucket int, phrases int, width int, columns int, size long, packed binary"
)
PhraseBlock = tuple[int, int, int, int, int, bytes]

LITERAL_CODE = 2**16 - 1
_PHRASES_PER_BLOCK = 2**14


@dataclass(frozen=True)
class Phrases:
    """A batch of phrases, each with a row of ``codes`` (last token first, zero-padded) and of ``values``.

    Codes from ``LITERAL_CODE`` upward index the literal words in ``spelt``, each terminated by a space.
    """

    codes: np.ndarray
    values: np.ndarray
    spelt: pa.Array

    @property
    def depths(self) -> np.ndarray:
        """The context length of each phrase: the number of tokens before its last."""
        return sum((column != 0 for column in self.codes.T), np.int16(-1))

    def where(self, mask: np.ndarray) -> "Phrases":
        """Filter the phrases by a boolean mask."""
        return Phrases(
            self.codes.compress(mask, 0), self.values.compress(mask, 0), self.spelt
        )

    def valued(self, *columns: np.ndarray) -> "Phrases":
        """Return the same phrases with ``values`` replaced by the given columns."""
        return replace(self, values=np.stack(columns, 1, dtype=np.float64))

    def parcels(
        self, buckets: np.ndarray, rows: np.ndarray | None = None
    ) -> Iterator[PhraseBlock]:
        """Serialize all phrases, or only ``rows``, into blocks by bucket, transposing bytes to compress better."""
        order = np.argsort(buckets, kind="stable")
        rows = order if rows is None else rows[order]
        buckets = buckets[order]
        codes = self.codes.take(rows, 0)
        values = self.values.take(rows, 0)
        literal_indices = np.flatnonzero(codes >= LITERAL_CODE)
        literals = self.spelt.take(codes.ravel()[literal_indices] - LITERAL_CODE)
        offsets = np.append(0, np.cumsum(pc.binary_length(literals).to_numpy()))
        text = literals.buffers()[2] or b""
        row_bytes = np.hstack(
            [
                np.minimum(codes, LITERAL_CODE).astype(np.uint16).view(np.uint8),
                values.view(np.uint8),
            ]
        )
        splits = np.union1d(
            np.flatnonzero(np.diff(buckets)) + 1,
            np.arange(0, len(order), _PHRASES_PER_BLOCK),
        )
        splits = np.append(splits, len(order))
        bounds = zip(
            splits.tolist(),
            offsets[np.searchsorted(literal_indices, splits * codes.shape[1])].tolist(),
        )
        for (start, text_start), (stop, text_stop) in pairwise(bounds):
            payload = b"".join(
                [row_bytes[start:stop].T.copy(), text[text_start:text_stop]]
            )
            shape = stop - start, codes.shape[1], values.shape[1]
            yield int(buckets[start]), *shape, len(payload), pa.compress(
                payload, "zstd", asbytes=True
            )

    @classmethod
    def unpack(cls, parcels: pa.Table | pa.RecordBatch) -> "Phrases":
        """Deserialize one or more blocks with the same layout. Identical words get the same code."""
        fields = (
            parcels[name].to_pylist()
            for name in ("phrases", "width", "columns", "size", "packed")
        )
        row_bytes, texts = [], []
        for num_phrases, width, num_columns, size, compressed in zip(*fields):
            payload = np.frombuffer(
                pa.decompress(compressed, size, "zstd", asbytes=True), np.uint8
            )
            text_start = num_phrases * (2 * width + 8 * num_columns)
            row_bytes.append(payload[:text_start].reshape(-1, num_phrases).T.copy())
            texts.append(payload[text_start:])
        rows = np.concatenate(row_bytes)
        text = np.concatenate(texts)
        offsets = np.append(0, np.flatnonzero(text == ord(" ")) + 1).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
        literals = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        codes = rows.view(np.uint16)[:, :width].astype(np.int32)
        codes.put(
            np.flatnonzero(codes == LITERAL_CODE),
            LITERAL_CODE + literals.indices.to_numpy(),
        )
        return cls(
            codes, rows[:, 2 * width :].view(np.float64).copy(), literals.dictionary
        )


def aggregate_tallies(
    keys: np.ndarray, columns: list[np.ndarray], num_buckets: int = 1
) -> Iterator[PhraseBlock]:
    """Sum columns by integer key and serialize the sums into blocks in an arbitrary negative bucket."""
    keys, *sums = sum_by_key(keys, columns)
    return _tallies_to_phrases(keys, sums).parcels(
        np.full(len(keys), -1 - zlib.crc32(keys) % num_buckets)
    )


def partition_tallies(
    keys: np.ndarray, sums: list[np.ndarray], num_buckets: int
) -> Iterator[PhraseBlock]:
    """Hash-partition sums with distinct keys into blocks, so all sums for a key share a bucket."""
    return _tallies_to_phrases(keys, sums).parcels(_hash_to_buckets(keys, num_buckets))


def _tallies_to_phrases(keys: np.ndarray, sums: list[np.ndarray]) -> Phrases:
    values = np.stack([keys.view(np.float64), *sums], 1)
    return Phrases(
        np.zeros((len(keys), 0), np.int32), values, pa.array([], pa.binary())
    )


def _hash_to_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit key to a bucket using multiplicative hashing."""
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (hashes * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(num_buckets)
    )


def read_tallies(parcels: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Deserialize blocks from ``aggregate_tallies`` and return the distinct keys and their sums."""
    keys, *columns = Phrases.unpack(parcels).values.T
    return sum_by_key(keys.view(np.int64), columns)


def sum_by_key(keys: np.ndarray, columns: list[np.ndarray]) -> list[np.ndarray]:
    """Return the distinct keys, followed by each column's per-key sums."""
    group_ids, distinct_keys = pd.factorize(keys.astype(np.int64))
    return [
        distinct_keys,
        *(np.bincount(group_ids, column).astype(np.float64) for column in columns),
    ]


def extend_phrase_ids(ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Assign a phrase id to each (suffix id, preceding token) pair."""
    return pd.factorize(
        ids * np.int64(tokens.max(initial=0) + 1) + tokens, size_hint=len(ids) // 2
    )[0]


def suffix_ids(codes: np.ndarray) -> list[np.ndarray]:
    """Return the ids of the phrases' one-token suffixes, two-token suffixes, and so on."""
    return list(
        accumulate(codes.T[1:], extend_phrase_ids, initial=codes[:, 0].astype(np.int64))
    )


def representative_indices(ids: np.ndarray, target_ids: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence in ``ids`` for each of ``target_ids``."""
    index_by_id = np.empty(ids.max(initial=0) + 1, np.int64)
    index_by_id[ids] = np.arange(len(ids))
    return index_by_id[target_ids]


@dataclass(frozen=True)
class Frequent:
    """A suffix trie of frequent phrases and all their subphrases, shared by every task.

    Node 0 is the empty phrase. The ``words`` come next, so their node ids are also their codes. A node's
    key combines its suffix's node id and its first token. All other phrases are rare and are partitioned
    into ``buckets`` by their shortest rare suffix. This co-locates phrases that share a rare suffix and
    avoids skew from frequent suffixes.
    """

    words: pa.Array
    codes: np.ndarray
    keys: pd.Index
    buckets: int

    @classmethod
    def of_words(cls, words: pa.Array, width: int, num_buckets: int) -> "Frequent":
        """Build a trie from fewer than ``LITERAL_CODE`` unigrams, for phrases of up to ``width`` tokens."""
        codes = np.zeros((len(words) + 1, width), np.int32)
        codes[:, 0] = np.arange(len(codes))
        return cls(
            words, codes, pd.Index(np.append(-1, np.arange(1, len(codes)))), num_buckets
        )

    def extended(self, codes: np.ndarray) -> "Frequent":
        """Return a trie with the given phrases added, each one token longer than an existing phrase."""
        nodes, _, first_tokens = self.longest_suffix(codes)
        keys = pd.Index(np.append(self.keys, nodes << 16 | first_tokens))
        return replace(self, codes=np.vstack([self.codes, codes]), keys=keys)

    @property
    def suffixes(self) -> np.ndarray:
        """The parent of each node: the same phrase without its first token."""
        return np.maximum(self.keys.to_numpy() >> 16, 0)

    @property
    def levels(self) -> list[np.ndarray]:
        """The node ids grouped by phrase length: unigrams, bigrams, and so on."""
        lengths = np.count_nonzero(self.codes, axis=1)
        return [
            np.flatnonzero(lengths == depth + 1) for depth in range(self.codes.shape[1])
        ]

    def windows(self, texts: pa.Array) -> tuple[Phrases, np.ndarray]:
        """Return the longest phrase ending at each token, and each text's token count.

        The empty word is the boundary marker: it is a text's last token and also precedes its first.
        """
        tokens, offsets = split_words_with_boundaries(pc.ascii_lower(texts))
        vocab_codes = (
            pc.index_in(tokens.dictionary, self.words).fill_null(-1).to_numpy() + 1
        )
        codes = np.zeros((len(tokens), self.codes.shape[1]), np.int32)
        codes[:, 0] = np.where(
            vocab_codes, vocab_codes, LITERAL_CODE + np.arange(len(vocab_codes))
        )[tokens.indices.to_numpy()]
        for depth in range(1, codes.shape[1]):
            codes[1:, depth] = codes[:-1, depth - 1]
            codes[offsets[:-1], depth] = 0
        is_token = np.ones(len(codes), bool)
        is_token[offsets[:-1]] = False
        literals = pc.binary_join_element_wise(tokens.dictionary, "", " ").cast(
            pa.binary()
        )
        return (
            Phrases(codes, np.zeros((len(codes), 0)), literals).where(is_token),
            np.diff(offsets) - 1,
        )

    def longest_suffix(
        self, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the node, length and preceding token (0 if none) of each phrase's longest frequent suffix."""
        prev_tokens = (
            codes[:, 0].copy() if codes.shape[1] else np.zeros(len(codes), np.int32)
        )
        in_vocab = (prev_tokens > 0) & (prev_tokens < LITERAL_CODE)
        nodes = (prev_tokens * in_vocab).astype(np.int64)
        lengths = in_vocab.astype(np.int16)
        rows = np.flatnonzero(in_vocab)
        for length, column in enumerate(codes.T[1:], 2):
            prev_tokens[rows] = tokens = column[rows]
            child_nodes = self.keys.get_indexer(
                nodes[rows] << 16 | np.minimum(tokens, LITERAL_CODE)
            )
            matches = np.flatnonzero(child_nodes > 0)
            rows = rows[matches]
            nodes[rows], lengths[rows] = child_nodes[matches], length
        prev_tokens[rows] = 0
        return nodes, lengths, prev_tokens

    def deal(
        self, phrases: Phrases, nodes: np.ndarray, prev_tokens: np.ndarray
    ) -> Iterator[PhraseBlock]:
        """Partition phrases into blocks by the rare suffix from ``longest_suffix``, skipping those with none."""
        literal_hashes = pd.util.hash_array(
            phrases.spelt.to_numpy(zero_copy_only=False), categorize=False
        )
        token_keys = np.append(np.arange(LITERAL_CODE), literal_hashes.view(np.int64))
        rare_rows = np.flatnonzero(prev_tokens)
        return phrases.parcels(
            _hash_to_buckets(
                nodes[rare_rows] << 16 ^ token_keys[prev_tokens[rare_rows]],
                self.buckets,
            ),
            rare_rows,
        )
