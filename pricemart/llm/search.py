"""Exact top-k maximum inner product search over integer vectors, using M-trees.

Vectors and queries are hash-partitioned into blocks of bounded size. A task builds an M-tree for one
vector block and searches it for one query block; Spark then merges the per-block results.

The inner product is not a metric, so each vector is augmented with one coordinate that gives all vectors
in a block the same norm (Bachrach et al., 2014). A higher inner product is then equivalent to a smaller
Euclidean distance. The tree finds candidates in floating point, and they are reranked in integer arithmetic.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm.mtree import MTree
from pricemart.llm.workers import ship_package
from pricemart.operators.evaluation import materialize

# The inner product of two vectors with squared norms below this limit cannot overflow a long.
_MAX_SQUARED_LENGTH = 9e18
# A distance computed from squared values can be off by the square root of their rounding error.
_RELATIVE_TOLERANCE = 1e-5
_QUERIES_PER_DESCENT = 512


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each ``embedding`` component to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    A row is dropped if its id or vector is null, if a component is null or non-finite, or if the
    vector's norm is large enough for an inner product to overflow 64 bits.
    """
    squared_norm = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow({scale} * double(x), 2))"
    )
    return embeddings.where(
        f"vec_id IS NOT NULL AND {squared_norm} < {_MAX_SQUARED_LENGTH}"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    block_vectors: int = 8_192,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Vectors with the query's own id are excluded,
    and ties are broken by ascending ``vec_id``. Inputs are deduplicated, and queries that share an id share
    one ranking. Shorter vectors are zero-padded. The result is empty if either input is empty.
    """
    ship_package(vectors.sparkSession)
    vectors, num_vector_blocks = _assign_blocks(vectors, block_vectors, "vector_block")
    queries, num_query_blocks = _assign_blocks(queries, block_queries, "query_block")
    vectors = vectors.withColumn(
        "query_block", F.expr(f"explode(sequence(0L, {num_query_blocks - 1}))")
    )
    queries = queries.withColumn(
        "vector_block", F.expr(f"explode(sequence(0L, {num_vector_blocks - 1}))")
    )

    def search_block_pair(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [
            np.empty((3, 0), np.int64),
            *_search_block(vector_block, query_block, k),
        ]
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    # Block pairs are small but compute-heavy, so the partitions must not be coalesced by size.
    block_keys = ("vector_block", "query_block")
    num_tasks = min(
        2 * num_vector_blocks * num_query_blocks,
        16 * vectors.sparkSession.sparkContext.defaultParallelism,
    )
    candidates = (
        vectors.repartition(num_tasks, *block_keys)
        .groupBy(*block_keys)
        .cogroup(queries.repartition(num_tasks, *block_keys).groupBy(*block_keys))
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def _assign_blocks(
    vectors: DataFrame, block_size: int, block_col: str
) -> tuple[DataFrame, int]:
    deduplicated = materialize(vectors.select("vec_id", "vector").distinct())
    num_blocks = max(math.ceil(deduplicated.count() / block_size), 1)
    return (
        deduplicated.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks))
        ),
        num_blocks,
    )


def _search_block(
    vector_block: pa.Table, query_block: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` matches in the block as three rows: query ids, vector ids and scores."""
    if not len(vector_block) or not len(query_block):
        return
    vector_block = vector_block.sort_by("vec_id")
    vec_ids = vector_block["vec_id"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    combined = _to_matrix(
        pa.chunked_array(vector_block["vector"].chunks + query_block["vector"].chunks)
    )
    vectors = combined[: len(vector_block)]
    queries = combined[len(vector_block) :]

    squared_norms = np.square(combined, dtype=float).sum(axis=1)
    extra_coordinate = np.sqrt(
        squared_norms[: len(vector_block)].max() - squared_norms[: len(vector_block)]
    )
    tree = MTree(np.column_stack([vectors, extra_coordinate]))
    query_points = np.column_stack([queries, np.zeros(len(queries))])
    excluded_ranges = np.column_stack(
        [np.searchsorted(vec_ids, query_ids, side) for side in ("left", "right")]
    )
    tolerance = _RELATIVE_TOLERANCE * math.sqrt(squared_norms.max() + 1)

    for start in range(0, len(queries), _QUERIES_PER_DESCENT):
        batch = slice(start, start + _QUERIES_PER_DESCENT)
        for i, neighbors in enumerate(
            tree.nearest(query_points[batch], k, tolerance, excluded_ranges[batch]),
            start,
        ):
            scores = vectors[neighbors] @ queries[i]
            top_k = np.lexsort((neighbors, -scores))[:k]
            yield np.stack(
                [
                    np.full(len(top_k), query_ids[i]),
                    vec_ids[neighbors[top_k]],
                    scores[top_k],
                ]
            )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
