"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

1. Compute a sketch for every text and collapse exact duplicates into one node.
2. Bucket nodes by LSH band key. Assign overlapping buckets to cells without splitting any bucket, so
   each text is shuffled to a few cells instead of to every one of its buckets.
3. Verify each cell's candidates on their full shingle sets in one task, emitting one edge per node
   merged into a group. Candidate pairs are never materialized.
4. Split cells that are too large for a task into blocks, connected by a few replicated members. Then
   compare the remaining cross-block candidates exactly, so no candidate is missed.
5. Take the connected components of the edges as the duplicate groups.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm.sketching import band_keys, merge_similar_groups, shingle_sets
from pricemart.llm.workers import map_texts
from pricemart.operators.evaluation import materialize
from pricemart.operators.graph import connected_components
from pricemart.operators.joins import lookup_join

# Minimum weight of a text, in shingles. This bounds the number of texts per block.
_MIN_WEIGHT = 256
# Fraction of each block used for members that are replicated to every block of the cell.
_SHARED_PART = 0.02


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. The probability that a matching pair collides in none of the ``bands`` is
    about ``(1 - similarity ** band_size) ** bands``: by default 2 in a million at the threshold, and 5
    in a billion at 80 percent. A task holds up to two blocks of about ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_size: int = 5
    block_shingles: int = 1_500_000


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the smallest document id in the connected component, and that document is kept.
    Null texts and texts without words match nothing. Matching depends only on the text, so duplicate
    rows get the same result. A component id is null only if the component has no non-null id.
    """
    sketches = _compute_sketches(docs, config)
    representatives = _select_representatives(docs, sketches, config).select(
        "digest", "component_id"
    )
    return (
        lookup_join(sketches.drop("keys"), representatives, ["digest"], "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per ``group_near_duplicates`` group, even if that row is duplicated."""
    duplicates = _select_representatives(
        docs, _compute_sketches(docs, config), config
    ).where("digest != kept_digest")
    # Texts without words are not duplicates of each other, so deduplicate them by id instead.
    dedup_key = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), _text_digest())
    dedup_key = dedup_key.otherwise(F.col("doc_id").cast("string").cast("binary"))
    # Spark applies the window limit in each task before the shuffle, so duplicates cause no skew.
    dedup_window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    return (
        docs.select(F.struct("*").alias("row"), "doc_id", dedup_key.alias("digest"))
        .withColumn("copy", F.row_number().over(dedup_window))
        .where("copy = 1")
        .join(duplicates, "digest", "left_anti")
        .select("row.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest``, ``n_shingles`` and LSH band ``keys``."""

    def sketch_batch(texts: pa.Array) -> list:
        sets = shingle_sets(texts, config.shingle_words)
        return [
            list(map(len, sets)),
            list(band_keys(sets, config.bands, config.band_size)),
        ]

    texts = docs.select("doc_id", _text_digest().alias("digest"), "text")
    return materialize(
        map_texts(texts, sketch_batch, "n_shingles long, keys array<long>")
    )


def _select_representatives(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component_id`` and ``kept_digest`` for each ``digest`` with an exact or near duplicate."""
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles", "keys")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    cells = _cells(nodes)
    components = _find_components(
        cells, _candidate_shingle_sets(docs, nodes, cells, config), config
    )
    grouped = materialize(
        nodes.join(components, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr("digest", "doc_id", "coalesce(component, node) AS component")
    )
    representative = F.expr("min(struct(doc_id IS NULL, doc_id, digest)) AS first")
    return materialize(
        _with_group_aggregates(grouped, "component", representative).selectExpr(
            "digest", "first.doc_id AS component_id", "first.digest AS kept_digest"
        )
    )


def _with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Join per-group aggregates back onto a materialized DataFrame. Groups may be of any size."""
    return lookup_join(df, df.groupBy(key).agg(*aggregates), [key])


def _cells(nodes: DataFrame) -> DataFrame:
    """Return (``cell``, ``node``) pairs that co-locate all nodes of each bucket in one cell.

    A bucket's ``leader`` is its smallest node, and a node's ``home`` is its smallest leader. All buckets
    with the same leader are assigned to the smallest ``home`` among their nodes.
    """
    node_buckets = nodes.select("node", F.explode("keys").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.where("size > 1").drop("size"))
    node_leaders = materialize(
        lookup_join(node_buckets, shared_buckets, ["bucket"])
        .select("node", "leader")
        .distinct()
    )
    with_min_leader = node_leaders.join(
        node_leaders.groupBy("node").agg(F.min("leader").alias("home")), "node"
    )
    leader_cells = with_min_leader.groupBy("leader").agg(F.min("home").alias("cell"))
    return materialize(
        lookup_join(node_leaders, leader_cells, ["leader"])
        .select("cell", "node")
        .distinct()
    )


def _candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, cells: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``shingles``, ``keys`` and ``weight`` of each ``node`` with a candidate match."""

    def shingle_batch(texts: pa.Array) -> list:
        sets = shingle_sets(texts, config.shingle_words)
        keys = band_keys(sets, config.bands, config.band_size)
        return [[shingles.view(np.int64) for shingles in sets], list(keys)]

    candidates = nodes.join(cells, "node", "left_semi").selectExpr(
        "digest", "doc_id AS first", "node"
    )
    texts = (
        lookup_join(
            docs.select(_text_digest().alias("digest"), "doc_id", "text"),
            materialize(candidates),
            ["digest"],
        )
        .where("doc_id <=> first")
        .select("node", "text")
        .distinct()
    )
    node_shingles = map_texts(
        texts, shingle_batch, "shingles array<long>, keys array<long>"
    )
    return materialize(
        node_shingles.withColumn(
            "weight", F.greatest(F.size("shingles"), F.lit(_MIN_WEIGHT))
        )
    )


def _find_components(
    cells: DataFrame, node_shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` with a verified match."""
    weighted_members = cells.join(node_shingles.select("node", "weight"), "node")
    num_blocks = F.ceil(F.sum("weight") / config.block_shingles).alias("blocks")
    cell_sizes = materialize(weighted_members.groupBy("cell").agg(num_blocks))
    members = lookup_join(cells, cell_sizes, ["cell"])

    is_replicated = f"pmod(xxhash64(cell, node), ceil(blocks / {_SHARED_PART})) = 0"
    tiles_expr = f"if({is_replicated}, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    tile_assignments = members.selectExpr(
        "cell", "node", "node AS component", f"explode({tiles_expr}) AS tile"
    )
    edges = _verify_candidate_pairs(tile_assignments, node_shingles, config)
    components = connected_components(edges)
    if cell_sizes.where("blocks > 1").isEmpty():
        return components

    candidates = _prune_low_overlap_members(
        members.where("blocks > 1").select("cell", "node"), node_shingles, config
    )
    labelled = materialize(
        candidates.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    cross_block_edges = _verify_candidate_pairs(
        _assign_comparison_tiles(labelled, config), node_shingles, config
    )
    return (
        components
        if cross_block_edges.isEmpty()
        else connected_components(edges.unionByName(cross_block_edges))
    )


def _prune_low_overlap_members(
    members: DataFrame, node_shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members, with their ``weight``, that share enough shingles to possibly have a match.

    This removes texts that became candidates only through boilerplate common to many documents.
    """
    member_shingles = node_shingles.join(members, "node", "left_semi")
    unshared_counts = (
        member_shingles.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("owners"))
        .where("owners = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    return (
        members.join(
            node_shingles.select("node", "weight", F.size("shingles").alias("size")),
            "node",
        )
        .join(unshared_counts, "node", "left")
        .where(f"100 * (size - coalesce(unshared, 0)) >= {config.percent}L * size")
        .select("cell", "node", "weight")
    )


def _assign_comparison_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign tiles so that any two members of a cell share one, unless both are in its largest component.

    Members outside the largest component fill the first blocks (``straggler_blocks``), and the largest
    component fills the rest. A tile pairs one of those first blocks with another block, so a cell with
    a single component has no tiles.
    """
    block_size = config.block_shingles
    layout = (
        members.groupBy("cell", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            F.expr("max(struct(weight, component)).component AS main"),
            F.expr(f"ceil(max(weight) / {block_size}) AS main_blocks"),
            F.expr(
                f"ceil((sum(weight) - max(weight)) / {block_size}) AS straggler_blocks"
            ),
        )
        .where("straggler_blocks > 0")
    )
    block_expr = """if(component = main, straggler_blocks + pmod(xxhash64(node), main_blocks),
                                    pmod(xxhash64(node), straggler_blocks))"""
    partners_expr = (
        "sequence(0L, straggler_blocks + if(component = main, 0, main_blocks) - 1)"
    )
    return (
        lookup_join(members, layout, ["cell"])
        .selectExpr(
            "cell",
            "node",
            "component",
            f"{block_expr} AS block",
            f"explode({partners_expr}) AS partner",
        )
        .withColumn(
            "tile",
            F.expr("shiftleft(least(block, partner), 32) + greatest(block, partner)"),
        )
    )


def _verify_candidate_pairs(
    tile_assignments: DataFrame, node_shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidates per cell and tile, returning (``node``, ``other``) edges between merged components."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        keys = tile["keys"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        new_labels = merge_similar_groups(
            tile["shingles"].combine_chunks(), keys, old_labels, config.percent
        )
        merged_labels, first_indices = np.unique(
            old_labels[old_labels != new_labels], return_index=True
        )
        return pa.table(
            {
                "node": merged_labels,
                "other": new_labels[old_labels != new_labels][first_indices],
            }
        )

    tiles = tile_assignments.join(node_shingles, "node").select(
        "cell", "tile", "component", "keys", "shingles"
    )
    return materialize(
        tiles.groupBy("cell", "tile").applyInArrow(verify_tile, "node long, other long")
    )
