"""Tests for k-d tree sharding: shard balance, bounding boxes, group co-location and slot assignment."""

from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from pricemart.llm import jobs
from pricemart.llm.sharding import assign_shards
from tests.comparison import assert_rows, collect_sorted_rows


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_every_edge_case_document_is_assigned_a_slot(spark, odd_dir, odd_docs):
    sharded_df = jobs.document_shards(spark, odd_dir)
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in odd_docs]
    expected = [
        (doc_id, len(text) + 1, crc32(text), "bytes", None) for doc_id, text in texts
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)
    assert set(group_by_shard(sharded_df)) <= set(range(8))


def test_shards_are_balanced_and_duplicate_texts_are_colocated(spark, sample_dir):
    shards = group_by_shard(jobs.document_shards(spark, sample_dir))
    sizes = [sum(row.size for row in shards[shard]) for shard in range(8)]
    assert max(sizes) - min(sizes) <= max(
        row.size for rows in shards.values() for row in rows
    )
    shard_checksums = [{row.text_crc32 for row in rows} for rows in shards.values()]
    assert sum(map(len, shard_checksums)) == len(set().union(*shard_checksums))


def test_square_grid_is_partitioned_into_quadrants(spark):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id", "id % 20 AS x", "id DIV 20 * 1000 AS y", "'old' AS shard"
    )
    dimensions = [F.col("x"), F.col("y")]
    shards = group_by_shard(
        assign_shards(
            grid_df, dimensions, F.lit(10), F.col("doc_id"), target_bytes=1000
        )
    )
    quadrants = {
        shard: {(row.x // 10, row.y // 10_000) for row in rows}
        for shard, rows in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_splits_at_weighted_median(spark):
    rows = [
        (0, None, 1),
        (1, float("nan"), None),
        (2, 1.0, 1),
        (3, 2.0, 1),
        (4, 3.0, 3),
    ]
    points_df = spark.createDataFrame(rows, "doc_id long, x double, size long")
    sharded_df = assign_shards(
        points_df, [F.col("x")], F.col("size"), F.col("doc_id"), shards=2
    )
    assert_rows(
        sharded_df.select("doc_id", "shard"), [(0, 0), (1, 0), (2, 0), (3, 0), (4, 1)]
    )


@pytest.mark.parametrize("doc_id", ["id", "if(id < 3000, NULL, id)"])
def test_hot_key_is_split_regardless_of_input_partitioning(spark, doc_id):
    skewed_df = spark.range(6_000).selectExpr(
        f"{doc_id} AS doc_id", "if(id < 3000, 4000, id) AS x"
    )
    first_df, second_df = (
        assign_shards(
            skewed_df.repartition(num_partitions),
            [F.col("x")],
            F.lit(1),
            F.col("x"),
            shards=3,
        )
        for num_partitions in (2, 5)
    )
    assert [len(rows) for rows in group_by_shard(first_df).values()] == pytest.approx(
        [2_000] * 3, rel=0.03
    )
    assert doc_id != "id" or collect_sorted_rows(first_df) == collect_sorted_rows(
        second_df
    )


def test_requires_shard_count_or_target_bytes(spark):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), [F.col("id")], F.lit(1), F.col("id"))
