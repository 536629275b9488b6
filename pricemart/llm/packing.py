"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Chunks are hash-partitioned evenly into pools of bounded size. Within each pool, the Martello and Toth
(1990) bin-packing reduction fixes sets of up to three chunks that are guaranteed to appear in some
optimal packing. Best-fit decreasing then packs the remainder. Each pool is a random sample of tens of
thousands of chunks, so packing pools independently costs about one partially filled sequence per pool.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricemart.llm.words import ID_TYPE, WordEncoder, split_words_with_boundaries
from pricemart.llm.workers import map_texts, broadcast_tokenizer, ship_package
from pricemart.operators.evaluation import materialize


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of ``capacity`` token ids.

    The last chunk may be shorter. Each row has the ``doc_id``, the zero-based chunk index ``piece``,
    its ``start`` token offset in the document, its ``length``, and its ``ids`` as little-endian unsigned
    32-bit integers. A null or empty text yields only ``end_id``. Duplicate rows and rows with null ids
    each produce their own chunks.

    Words are encoded individually and cached, so the tokenizer must discard whitespace.
    """
    if (
        Tokenizer.from_file(tokenizer_file)
        .encode(" \t\n\v\f\r", add_special_tokens=False)
        .ids
    ):
        raise ValueError(f"the tokenizer in {tokenizer_file} keeps white space")
    get_encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_file, WordEncoder)
    end_token = np.array([end_id], ID_TYPE).tobytes()
    chunk_bytes = capacity * ID_TYPE.itemsize

    def chunk_batch(texts: pa.Array) -> list:
        words, offsets = split_words_with_boundaries(texts)
        ids_by_text = pa.ListArray.from_arrays(
            offsets, get_encoder().encode(words).take(words.indices)
        )
        documents = (
            ids + end_token for ids in pc.binary_join(ids_by_text, b"").to_pylist()
        )
        return [
            [
                [
                    ids[start : start + chunk_bytes]
                    for start in range(0, len(ids), chunk_bytes)
                ]
                for ids in documents
            ]
        ]

    return (
        map_texts(docs.select("doc_id", "text"), chunk_batch, "pieces array<binary>")
        .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {ID_TYPE.itemsize} AS length",
            "ids",
        )
    )


def assign_sequences(
    chunks: DataFrame, capacity: int, pool_pieces: int = 40_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length`` (0 to ``capacity``).

    Offsets start at 0 and leave no gaps; sequence ids are unique but not consecutive. A null length
    counts as 0, and duplicate rows are assigned separately. Only lengths are shuffled to the pools of
    about ``pool_pieces`` chunks. All other columns are joined back, except an existing ``sequence_id``
    or ``offset``, which is replaced.
    """
    ship_package(chunks.sparkSession)
    indexed_chunks = materialize(
        chunks.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("position"),
            F.expr("coalesce(bigint(length), 0) AS length"),
        )
    )
    num_pools = max(math.ceil(indexed_chunks.count() / pool_pieces), 1)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("position")
        local_ids, offsets = arrange(pool["length"].to_pylist(), capacity)
        sequence_ids = local_ids * num_pools + key[0].as_py()
        return pa.table(
            {
                "position": pool["position"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    assignments = (
        indexed_chunks.select(
            F.pmod(F.xxhash64("position"), F.lit(num_pools)).alias("pool"),
            "position",
            "length",
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "position long, sequence_id long, offset long")
    )
    passthrough_columns = (
        F.col("row")[name].alias(name)
        for name in chunks.drop("sequence_id", "offset").columns
    )
    return indexed_chunks.join(assignments, "position").select(
        *passthrough_columns, "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def arrange(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack one pool and return the sequence id and offset of each chunk."""
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"lengths must be from 0 to {capacity}")
    indices_by_length = defaultdict(list)
    for chunk_index, length in enumerate(lengths):
        indices_by_length[length].append(chunk_index)
    fixed_sequences, remaining = extract_dominant_sets(lengths, capacity)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for sequence_id, chunk_lengths in enumerate(
        fixed_sequences + best_fit_decreasing(remaining, capacity)
    ):
        offset = 0
        for length in chunk_lengths:
            chunk_index = indices_by_length[length].pop()
            sequence_ids[chunk_index], offsets[chunk_index] = sequence_id, offset
            offset += length
    return sequence_ids, offsets


def extract_dominant_sets(
    lengths: Iterable[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return the sequences that can be fixed without losing optimality, and the remaining lengths.

    Removing one set may make another dominant, so the reduction repeats until nothing changes.
    """
    remaining = sorted(lengths)
    fixed_sequences = []
    previous_count = None
    while len(remaining) != previous_count:
        previous_count = len(remaining)
        max_length = capacity
        while upper_bound := bisect_right(remaining, max_length):
            length = remaining.pop(upper_bound - 1)
            partners = _dominant_partners(remaining, capacity - length)
            if partners is None:
                remaining.insert(upper_bound - 1, length)
                max_length = length - 1
                continue
            for partner in partners:
                del remaining[bisect_right(remaining, partner) - 1]
            fixed_sequences.append([length, *partners])
    return fixed_sequences, remaining


def _dominant_partners(lengths: list[int], free_space: int) -> list[int] | None:
    """Return up to two of the sorted ``lengths`` that dominate all other ways to fill ``free_space``, or None.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of one member of
    A. Any packing can then be changed to use A by swapping those subsets for its members.
    """
    num_fitting = bisect_right(lengths, free_space)
    if not num_fitting:
        return []
    largest = lengths[num_fitting - 1]
    if largest == free_space:
        return [largest]
    if num_fitting >= 3 and sum(lengths[:3]) <= free_space:
        return None

    if second_bound := bisect_right(lengths, free_space - largest, hi=num_fitting - 1):
        # Only two chunks that are both longer than the second partner could give a better packing.
        longer = lengths[
            bisect_right(lengths, lengths[second_bound - 1]) : num_fitting
        ][:2]
        return (
            None
            if len(longer) == 2 and sum(longer) <= free_space
            else [largest, lengths[second_bound - 1]]
        )
    low = 0
    while (high := bisect_right(lengths, free_space - lengths[low]) - 1) > low:
        if lengths[low] + lengths[high] > largest:
            return None
        low = min(bisect_right(lengths, lengths[low]), high)
    return [largest]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each length, longest first, to the fullest sequence with enough free space."""
    sequences: list[list[int]] = []
    by_free_space: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(by_free_space, (length, 0))
        if best_fit_index < len(by_free_space):
            free_space, sequence_id = by_free_space.pop(best_fit_index)
        else:
            free_space, sequence_id = capacity, len(sequences)
            sequences.append([])
        sequences[sequence_id].append(length)
        insort(by_free_space, (free_space - length, sequence_id))
    return sequences
