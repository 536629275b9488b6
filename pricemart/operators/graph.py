"""Graph algorithms implemented as iterative joins. Iterations are materialized to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.operators.evaluation import cached, is_small, materialize
from pricemart.operators.joins import lookup_join

# A node with more edges than this has them salted across several join keys.
EDGES_PER_LANE = 500_000
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to an ``other`` with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the lowest hash, and the hash changes every iteration. The graph shrinks by a constant
    factor each time, so even a long chain takes a logarithmic number of iterations.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    active_edges = materialize(symmetric_edges.where("node != other").distinct())
    mappings: list[DataFrame] = []
    while not active_edges.isEmpty():
        mapping = materialize(_min_rank_neighbour(active_edges, seed=len(mappings)))
        mappings.append(mapping)
        for _ in range(2):  # Relabel one endpoint and reverse the edge.
            active_edges = lookup_join(active_edges, mapping, ["node"]).selectExpr(
                "other AS node", "merged AS other"
            )
        active_edges = materialize(active_edges.where("node != other").distinct())
    if not mappings:
        return active_edges.selectExpr("node", "other AS component")

    labels = mappings[0].selectExpr("node AS origin", "merged AS node")
    for mapping in mappings[1:]:
        labels = lookup_join(labels, mapping, ["node"], "left")
        labels = labels.selectExpr("origin", "coalesce(merged, node) AS node")
        if not is_small(mapping):
            labels = materialize(labels)
    return labels.selectExpr("origin AS node", "node AS component")


def _min_rank_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration ranks by node ID, which contracts a star centred on its smallest node in one step.
    rank_template = f"xxhash64({seed}, {{}})" if seed else "{}"
    min_endpoint_sql = f"if({rank_template.format('node')} < {rank_template.format('other')}, node, other)"
    return (
        edges.selectExpr("node", f"{min_endpoint_sql} AS candidate")
        .groupBy("node")
        .agg(
            F.expr(f"min_by(candidate, {rank_template.format('candidate')}) AS merged")
        )
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from ``source``, ``target`` and positive ``weight``.

    Scores start at 1 and keep that mean: in each iteration a node propagates ``damping`` of its score
    along its edges by weight, and the remainder (the teleport mass) is spread evenly over all nodes.

    The teleport mass depends on all scores, so computing it would need a blocking action after every
    iteration. Instead, the loop only records how much of an initial score of 1 reaches each node
    after 0, 1, 2, ... steps. Teleport mass propagates the same way, so the final score is a weighted
    sum of those amounts, with weights derived from their totals. ``edges`` should be materialized.
    """
    nodes = materialize(_node_weights_and_salts(edges))
    step_scores = all_step_scores = nodes.selectExpr(
        "node", "lanes", "0 AS steps", "1D AS amount"
    )
    with cached(
        materialize(_build_salted_edges(edges, nodes, damping)).repartition(
            "node", "lane"
        )
    ) as salted_edges:
        for start in range(0, iterations, _CHECKPOINT_INTERVAL):
            step_scores = step_scores.where(f"steps = {start}")
            for step in range(start, min(start + _CHECKPOINT_INTERVAL, iterations)):
                step_scores = _propagate_scores(step_scores, salted_edges, step)
            step_scores = materialize(step_scores.where(f"steps > {start}"))
            all_step_scores = all_step_scores.unionByName(step_scores)

    step_totals = dict(all_step_scores.groupBy("steps").sum("amount").collect())
    # weights[k] is the per-node teleport mass from k iterations ago; the last entry is the initial score.
    weights = [1.0]
    for _ in range(iterations):
        propagated_mass = sum(
            weight * step_totals.get(k + 1, 0.0) for k, weight in enumerate(weights)
        )
        weights.insert(0, 1 - propagated_mass / step_totals.get(0, 1.0))
    score = F.sum(F.get(F.lit(weights), "steps") * F.col("amount"))
    return all_step_scores.groupBy("node").agg(score.alias("score"))


def _node_weights_and_salts(edges: DataFrame) -> DataFrame:
    """Return each node's total outgoing weight (``given``) and number of salts (``lanes``)."""
    return (
        edges.selectExpr("stack(2, source, weight, target, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(
            F.expr("sum(weight) AS given"),
            F.expr(f"ceil(count(weight) / {EDGES_PER_LANE}) AS lanes"),
        )
    )


def _build_salted_edges(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Salt edges with a ``lane`` starting at 1, and add self-loops in lane 0 to retain earlier steps."""
    transitions = lookup_join(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    ).selectExpr(
        "node",
        "1 + pmod(xxhash64(target), lanes) AS lane",
        "target",
        f"{damping}D * weight / given AS share",
    )
    self_loops = nodes.selectExpr("node", "0L AS lane", "node AS target", "1D AS share")
    targets = nodes.selectExpr("node AS target", "lanes AS target_lanes")
    return lookup_join(transitions.unionByName(self_loops), targets, ["target"])


def _propagate_scores(
    step_scores: DataFrame, salted_edges: DataFrame, step: int
) -> DataFrame:
    return (
        step_scores.withColumn(
            "lane", F.expr(f"explode(sequence(0L, if(steps = {step}, lanes, 0)))")
        )
        .join(salted_edges, ["node", "lane"])
        .selectExpr(
            "target AS node",
            "target_lanes AS lanes",
            "steps + int(lane > 0) AS steps",
            "amount",
            "share",
        )
        .groupBy("node", "lanes", "steps")
        .agg(F.expr("sum(amount * share) AS amount"))
    )
