"""Exact token counts for documents of any length, using overlapping chunks.

A tokenizer needs about 100 bytes of memory per token, so a long document is encoded in overlapping
chunks, which are merged at a word boundary that both chunks agree on. This is safe because:

* The left chunk is correct from the previous merge point on, except near its end, where the split
  regex's lookahead or a special token may be truncated. Boundaries in that margin are ignored.
* The split regex has no lookbehind, so the right chunk is also correct from any true word boundary on.
* No token spans two words.

If the overlap contains no such boundary (e.g. inside a very long word), it is doubled until it does.
This holds for tokenizers that split on a regex and preserve all characters, such as byte-level ones.

A text that fits in one chunk needs no merging. For the same three reasons, its token count is the sum
of its per-word counts, so repeated words are encoded once and cached.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pricemart.llm.words import split_at_spaces
from pricemart.llm.workers import map_texts, broadcast_tokenizer

# Number of characters after a word that can affect where it ends, e.g. "'re" or a run of spaces.
_LOOK_AHEAD = 3
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_CHARS = 48


@dataclass(frozen=True)
class _Chunk:
    start: int
    stop: int
    encoding: Encoding

    def word_starts(self, backwards: bool = False) -> Iterator[tuple[int, int]]:
        """Yield the document character offset and first token index of each word except the first."""
        token_indices = range(1, len(self.encoding))
        for token_idx in reversed(token_indices) if backwards else token_indices:
            if self.encoding.token_to_word(token_idx) != self.encoding.token_to_word(
                token_idx - 1
            ):
                yield self.start + self.encoding.token_to_chars(token_idx)[0], token_idx


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, as if encoded without chunking.

    No special tokens are added; those already in the text are handled as the tokenizer file specifies.
    Null or empty text has zero bytes and tokens. Duplicate rows and null IDs are preserved.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and their overlap need at least one character")
    encoder_factory = partial(
        ChunkedEncoder, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )
    get_encoder = broadcast_tokenizer(
        docs.sparkSession, tokenizer_file, encoder_factory
    )

    def count_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts), get_encoder().count(texts)]

    return map_texts(
        docs.select("doc_id", "text"), count_batch, "n_bytes long, n_tokens long"
    )


class ChunkedEncoder:
    """Encodes texts chunk by chunk, with two chunks in memory at a time."""

    def __init__(self, tokenizer: Tokenizer, chunk_chars: int, overlap_chars: int):
        self._tokenizer = tokenizer
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._margin = _LOOK_AHEAD + max(map(len, self._special), default=0)
        self._words = _CachedTokenCounter(tokenizer)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        use_cache = (
            pc.utf8_length(texts).to_numpy() <= self._chunk_chars
        ) & _uses_byte_level_split(self._tokenizer)
        # Special tokens are extracted before the split regex runs and may consume adjacent spaces.
        for special_token in self._special:
            use_cache &= ~pc.match_substring(texts, special_token).to_numpy(
                zero_copy_only=False
            )
        counts = np.zeros(len(texts), np.int64)
        counts[use_cache] = self._words.count(texts.filter(use_cache))
        for idx in np.flatnonzero(~use_cache):
            counts[idx] = sum(map(len, self.id_runs(texts[idx].as_py())))
        return counts

    def id_runs(self, text: str) -> Iterator[list[int]]:
        """Yield the text's token IDs, one list per segment between merge points."""
        overlap = self._overlap_chars
        left = self._encode(text, 0, self._chunk_chars + overlap)
        start_token = 0
        while left.stop < len(text):
            right = self._encode(
                text, left.stop - overlap, left.stop + self._chunk_chars
            )
            if boundary := self._common_boundary(left, right, start_token):
                yield left.encoding.ids[start_token : boundary[0]]
                left = right
                start_token = boundary[1]
                overlap = self._overlap_chars
            else:
                left = self._encode(text, left.start, left.stop + overlap)
                overlap = 2 * overlap
        yield left.encoding.ids[start_token:]

    def _encode(self, text: str, start: int, stop: int) -> _Chunk:
        return _Chunk(
            start,
            stop,
            self._tokenizer.encode(text[start:stop], add_special_tokens=False),
        )

    def _common_boundary(
        self, left: _Chunk, right: _Chunk, start_token: int
    ) -> tuple[int, int] | None:
        """Return each chunk's token index at a shared word boundary outside the edge margins, or None."""
        min_offset = right.start + self._margin
        max_offset = left.stop - self._margin
        left_boundaries = {}
        for offset, token_idx in left.word_starts(backwards=True):
            if offset < min_offset or token_idx < start_token:
                break
            left_boundaries[offset] = token_idx
        for offset, token_idx in right.word_starts():
            if offset > max_offset:
                break
            if offset in left_boundaries:
                return left_boundaries[offset], token_idx
        return None


class _CachedTokenCounter:
    """Counts tokens in short texts, using a bounded cache of counts for repeated words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count. Its rare words are concatenated, spaces intact, and encoded in one call."""
        words, offsets = split_at_spaces(texts)
        token_counts = self._if_recurring(words)
        rare_idx = np.flatnonzero(token_counts == 0)
        rare_words = pa.ListArray.from_arrays(
            np.searchsorted(rare_idx, offsets), words.take(rare_idx).dictionary_decode()
        )
        rare_token_counts = np.fromiter(
            map(self._length, pc.binary_join(rare_words, "").to_pylist()), np.int64
        )
        return (
            np.diff(np.append(0, np.cumsum(token_counts))[offsets]) + rare_token_counts
        )

    def _if_recurring(self, words: pa.DictionaryArray) -> np.ndarray:
        """Return each word's token count, or 0 if it is uncached and occurs only once in the batch."""
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        indices = words.indices.to_numpy()
        token_counts = np.fromiter(
            map(self._known.get, unique_words, repeat(0)), np.int64
        )
        for idx in np.flatnonzero(
            (token_counts == 0) & (np.bincount(indices) > 1)
        ).tolist():
            word = unique_words[idx]
            token_counts[idx] = n_tokens = self._length(word)
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(word) <= _MAX_CACHED_WORD_CHARS
            ):
                self._known[word] = n_tokens
        return token_counts[indices]

    def _length(self, text: str) -> int:
        return len(*self._tokenizer.encode_batch_fast([text], add_special_tokens=False))


def _uses_byte_level_split(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer applies the byte-level split regex to unmodified input text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    uses_regex = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return uses_regex and tokenizer.normalizer is None
