"""Word shingling, similarity sketching and exact Jaccard comparison for the texts within one task."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from pricemart.llm.words import split_words_with_boundaries

EMPTY_BIN = np.iinfo(np.uint64).max

# SplitMix64 generator constants.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    ASCII letters are lowercased. A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words, offsets = split_words_with_boundaries(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    factors = _odd_factors(shingle_size)

    def hash_shingles(word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return word_hashes
        shingles = np.sort(np.correlate(word_hashes, factors[: len(word_hashes)]))
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    return [
        hash_shingles(hashes[start + 1 : stop - 1]) for start, stop in pairwise(offsets)
    ]


def sketch(sets: Sequence[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute the fast similarity sketch of each set (Dahlgaard, Knudsen and Thorup, 2017).

    Each pass hashes every element to a bin and a value. A bin keeps its minimum value, with earlier passes
    taking priority. After ``num_bins`` passes, each further pass maps all elements to a single bin, which
    guarantees that a non-empty set fills every bin. Two sets match in a bin with probability equal to their
    Jaccard similarity, and the number of matching bins obeys Chernoff bounds. A set is skipped once its sketch
    is full, which takes about ``size + num_bins * log(num_bins)`` hashes instead of ``size * num_bins``.
    """
    sketches = np.full((len(sets), num_bins), EMPTY_BIN)
    sizes = np.array([len(members) for members in sets])
    elements = np.concatenate(sets)
    unfilled = np.flatnonzero(sizes)
    pass_bits = (2 * num_bins).bit_length()
    for pass_idx in range(2 * num_bins):
        if not len(unfilled):
            break
        hashes = _mix(elements + np.uint64((pass_idx + 1) * _INCREMENT % 2**64))
        bins = (
            ((hashes & 0xFFFFFFFF) * num_bins >> 32).view(np.int64)
            if pass_idx < num_bins
            else pass_idx - num_bins
        )
        values = hashes >> pass_bits | np.uint64(pass_idx << 64 - pass_bits)
        np.minimum.at(
            sketches.reshape(-1),
            np.repeat(unfilled * num_bins, sizes[unfilled]) + bins,
            values,
        )
        has_empty_bin = (sketches[unfilled] == EMPTY_BIN).any(axis=1)
        elements = elements[np.repeat(has_empty_bin, sizes[unfilled])]
        unfilled = unfilled[has_empty_bin]
    return sketches


def band_keys(sets: Sequence[np.ndarray], num_bands: int, band_size: int) -> np.ndarray:
    """Return one 64-bit LSH key per band of each set's sketch."""
    bands = sketch(sets, num_bands * band_size).reshape(len(sets), num_bands, band_size)
    return _mix(
        bands @ _odd_factors(band_size) + np.arange(num_bands, dtype=np.uint64)
    ).view(np.int64)


def merge_similar_groups(
    sets: pa.ListArray, keys: np.ndarray, groups: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Merge the ``groups`` of any two sets that share a band key and reach ``threshold_pct`` Jaccard similarity.

    A merged group takes the smallest label. Sets already in the same group are not compared, so a
    cluster of near-duplicates needs only a few comparisons per member.
    """
    element_ids, uniques = pd.factorize(sets.flatten().to_numpy())
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    element_ids = np.split(element_ids, np.cumsum(sizes)[:-1])
    groups = groups.copy()
    in_current_set = np.zeros(len(uniques), bool)
    for i in range(1, len(sizes)):
        min_sizes = np.minimum(sizes[:i], sizes[i])
        max_sizes = np.maximum(sizes[:i], sizes[i])
        candidates = np.flatnonzero(100 * min_sizes >= threshold_pct * max_sizes)
        in_current_set[element_ids[i]], batch_size = True, 8
        while len(candidates := candidates[groups[candidates] != groups[i]]):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            batch = batch[(keys[batch] == keys[i]).any(axis=1)]
            if not len(batch):
                continue
            is_shared = in_current_set[np.concatenate([element_ids[j] for j in batch])]
            intersection = np.add.reduceat(
                is_shared, np.cumsum(sizes[batch]) - sizes[batch], dtype=np.int64
            )
            matches = batch[
                100 * intersection
                >= threshold_pct * (sizes[i] + sizes[batch] - intersection)
            ]
            if len(matches):
                merged_labels = np.append(groups[matches], groups[i])
                groups[np.isin(groups, merged_labels, kind="sort")] = (
                    merged_labels.min()
                )
        in_current_set[element_ids[i]] = False
    return groups


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def _odd_factors(count: int) -> np.ndarray:
    return _mix(np.arange(1, count + 1, dtype=np.uint64)) | 1
