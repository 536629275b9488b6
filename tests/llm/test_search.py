"""Tests for M-tree search against a brute-force reference."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from pricemart.llm import jobs
from pricemart.llm.mtree import MTree, Page, pairwise_distances
from pricemart.llm.search import quantize, top_inner_products
from tests.comparison import assert_rows

SCHEMA = "vec_id long, embedding array<float>, score string, vector string"


def make_embeddings(spark, rows):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


def brute_force(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    quantized = {
        vec_id: [int(np.floor(64 * x)) for x in vector]
        for vec_id, vector in vectors.items()
    }
    expected = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(quantized[query_id], vector)), vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    return expected


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.register("embeddings", pq.read_table(f"{sample_dir}/embeddings.parquet"))
    query = (Path(jobs.__file__).parent / "sql" / "nearest_embeddings.sql").read_text()
    assert_rows(jobs.nearest_embeddings(spark, sample_dir), conn.sql(query).fetchall())


@pytest.mark.parametrize("block_vectors, block_queries", [(8_192, 16_384), (90, 7)])
def test_search_handles_ties_duplicates_and_invalid_rows(
    spark, block_vectors, block_queries
):
    rng = np.random.default_rng(1)
    points = rng.integers(-2, 3, (600, 4)) * rng.choice([0.25, 1.0, 8.0], (600, 1))
    points[200:400] = points[0]
    vectors = dict(enumerate(points.tolist(), -40))
    vectors |= {
        1000: [0.0] * 4,
        1020: [],
        1040: [1.0, 2.0],
        1060: [2.0**24, 1.0, 0.0, 0.0],
    }
    vectors[1061] = [2.0**24, 0.96875, 0.0, 0.0]
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("inf"), 1.0], [1e30]]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, [9.0]),
        *zip(range(2000, 2100, 20), invalid_vectors),
    ]
    quantized_df = quantize(make_embeddings(spark, rows))
    result_df = top_inner_products(
        quantized_df,
        quantized_df.where("vec_id % 20 = 0"),
        20,
        block_vectors,
        block_queries,
    )
    assert_rows(
        result_df,
        brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20),
    )


@pytest.mark.parametrize("vectors", [{}, {0: [1.0]}, {0: [1.0], 1: [-1.0], 2: [0.5]}])
def test_search_with_fewer_than_k_candidates(spark, vectors):
    quantized_df = quantize(make_embeddings(spark, vectors.items()))
    assert_rows(
        top_inner_products(quantized_df, quantized_df, 20),
        brute_force(vectors, vectors, 20),
    )


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    rng = np.random.default_rng(2)
    return np.repeat(rng.normal(0, 100, (64, 3)), 64, axis=0) + rng.normal(
        size=(4096, 3)
    )


def test_pages_store_valid_covering_radii_and_parent_distances(clustered):
    def validate_subtree(page: Page, router: int) -> np.ndarray:
        router_distances = pairwise_distances(
            clustered[[router]], clustered[page.entries]
        )[0]
        assert page.parent_distances == pytest.approx(router_distances, abs=1e-4)
        assert len(page.entries) <= 16
        child_members = [
            validate_subtree(child, entry)
            for child, entry in zip(page.children, page.entries)
        ]
        for entry, radius, members in zip(page.entries, page.radii, child_members):
            assert (
                pairwise_distances(clustered[[entry]], clustered[members]).max()
                <= radius + 1e-4
            )
        return np.concatenate(child_members) if child_members else page.entries

    tree = MTree(clustered, leaf_size=16, fan_out=4)
    assert sorted(validate_subtree(tree.root, tree.centre)) == list(
        range(len(clustered))
    )


def test_pruning_skips_most_distance_computations_on_clustered_points(clustered):
    tree = MTree(clustered, leaf_size=16, fan_out=4)
    query_ids = np.arange(0, 4096, 64)
    actual = tree.nearest(
        clustered[query_ids], 5, 1e-6, np.column_stack([query_ids, query_ids + 1])
    )
    expected = pairwise_distances(clustered[query_ids], clustered).argsort(axis=1)[
        :, 1:6
    ]
    assert [set(neighbors) for neighbors in actual] == [
        set(neighbors) for neighbors in expected
    ]
    assert tree.computed < 0.1 * len(query_ids) * len(clustered)
