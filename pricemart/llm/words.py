"""Split text batches into dictionary-encoded words, so a task processes each distinct word only once."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Lookup table of bytes that never start a UTF-8 whitespace character.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_WORDS_PER_CALL = 2_000
_SHORT_WORD_LENGTH = 48
_TRAILING_PUNCTUATION = ".,"
# Latin, Greek and Cyrillic code points. These letters never combine with each other during normalization.
_ALPHABET_CODES = range(0x530)


def split_words_with_boundaries(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into a flat word array, with an empty-string sentinel before and after each text.

    Splits on ASCII whitespace. Also returns each text's start offset, followed by the final end offset.
    """
    words = pc.ascii_split_whitespace(pc.binary_join_element_wise("", texts, "", " "))
    return words.flatten().dictionary_encode(), words.offsets.to_numpy()


def split_at_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, keeping leading spaces and punctuation. Return the words and per-text offsets.

    Splits before each space that is not followed by whitespace. The byte-level split regex always
    starts a match there, so the resulting words can be encoded independently.
    """
    return _split_texts(
        texts, lambda data, is_text_start: [_last_spaces(data, is_text_start, " ")]
    )


def split_at_spaces_and_punctuation(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Like ``split_at_spaces``, but also split off most punctuation, giving far fewer distinct words.

    A regex match also ends where a letter is followed by ASCII punctuation, a digit or a control
    character, and a newline that is not followed by whitespace is a separate match.
    """

    def find_splits(data: np.ndarray, is_text_start: np.ndarray) -> list[np.ndarray]:
        non_letters = np.flatnonzero((data < ord("A")) & (data != ord(" ")))
        newlines = _last_spaces(data, is_text_start, "\n")
        return [
            _last_spaces(data, is_text_start, " "),
            non_letters[_IS_LETTER[data[non_letters - 1]]],
            newlines,
            newlines + 1,
        ]

    return _split_texts(texts, find_splits)


def _split_texts(
    texts: pa.Array, find_splits: Callable[[np.ndarray, np.ndarray], list[np.ndarray]]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split at text boundaries and at the offsets ``find_splits`` computes from the bytes and text-start mask."""
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    text_starts = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_starts] = True
    for split_offsets in find_splits(data, is_boundary):
        is_boundary[split_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_starts)


def _last_spaces(
    data: np.ndarray, is_text_start: np.ndarray, separator: str
) -> np.ndarray:
    """Return the byte offsets where ``separator`` is followed by non-whitespace within the same text."""
    offsets = np.flatnonzero(data[:-1] == ord(separator))
    return offsets[
        _IS_NON_SPACE_LEAD_BYTE[data[offsets + 1]] & ~is_text_start[offsets + 1]
    ]


class WordEncoder:
    """Encodes each distinct word in a batch once, using a bounded cache for repeated words.

    Words of plain letters (see ``_plain_spelling``) are cached without trailing punctuation and passed
    directly to the tokenizer's model: normalization and pre-tokenization would cost several times as
    much as the merge step.
    """

    def __init__(self, tokenizer: Tokenizer, remembered_words: int = 400_000):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._remembered_words = remembered_words
        self._known: dict[str, bytes] = {}
        self._spelling = _plain_spelling(tokenizer)
        self._letters = "".join(map(chr, self._spelling))

    def encode(self, words: pa.DictionaryArray) -> pa.BinaryArray:
        """Return the token IDs of each dictionary entry, packed as ``ID_TYPE``."""
        unique_words = words.dictionary
        word_counts = np.bincount(words.indices.to_numpy())
        trimmed = pc.ascii_rtrim(unique_words, _TRAILING_PUNCTUATION)
        is_plain = self._is_plain(trimmed)
        base_words = pc.if_else(is_plain, trimmed, unique_words)
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(unique_words, self._letters), "")
        return pc.binary_join_element_wise(
            self._ids(base_words, word_counts), self._ids(suffixes, word_counts), b""
        )

    def _is_plain(self, words: pa.Array) -> pa.BooleanArray:
        return pc.equal(pc.utf8_ltrim(words, self._letters), "")

    def _ids(self, words: pa.Array, word_counts: np.ndarray) -> pa.BinaryArray:
        words = words.dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(
            map(self._known.get, unique_words), object, len(unique_words)
        )
        is_uncached = np.equal(encoded, None)
        is_plain = self._is_plain(words.dictionary).to_numpy(zero_copy_only=False)
        plain_idx = np.flatnonzero(is_uncached & is_plain)
        fallback_idx = np.flatnonzero(is_uncached & ~is_plain)
        encoded[plain_idx] = np.fromiter(
            map(self._encode_plain, unique_words[plain_idx]), object
        )
        for start in range(0, len(fallback_idx), _WORDS_PER_CALL):
            batch_indices = fallback_idx[start : start + _WORDS_PER_CALL]
            encoded[batch_indices] = np.fromiter(
                self._encode_words(unique_words[batch_indices].tolist()), object
            )

        repeated_idx = np.flatnonzero(
            is_uncached & (np.bincount(words.indices.to_numpy(), word_counts) > 1)
        )
        to_cache = repeated_idx[: self._remembered_words - len(self._known)]
        self._known.update(
            pair
            for pair in zip(unique_words[to_cache], encoded[to_cache])
            if len(pair[0]) <= _SHORT_WORD_LENGTH
        )
        return pa.array(encoded, pa.binary()).take(words.indices)

    def _encode_plain(self, word: str) -> bytes:
        tokens = self._model.tokenize(word.translate(self._spelling))
        return np.array([token.id for token in tokens], ID_TYPE).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        packed_ids = np.array(encoding.ids, ID_TYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        return [packed_ids[start:stop] for start, stop in pairwise(offsets.tolist())]


def _plain_spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from each plain letter to the string the tokenizer's model receives.

    A letter is plain if it stays in the same pre-token as its neighbours, has the same representation
    at any position in it, and is split from a trailing period or comma. The table is empty if a word
    of such letters could contain an added token.
    """

    def pre_tokenize(word: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(word)
            if tokenizer.normalizer is not None
            else word
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = (
        token.content.rstrip(_TRAILING_PUNCTUATION)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        all(map(str.isalpha, token)) for token in added_tokens
    ):
        return {}
    translation_table = {}
    for letter in filter(str.isalpha, map(chr, _ALPHABET_CODES)):
        mapped = "".join(pre_tokenize(letter))
        if all(
            pre_tokenize(f"{letter}a{letter}{punct}") == [f"{mapped}a{mapped}", punct]
            for punct in _TRAILING_PUNCTUATION
        ):
            translation_table[ord(letter)] = mapped
    return translation_table
