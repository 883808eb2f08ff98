"""Connected components and PageRank. Nodes have a ``node`` column; edges have ``source`` and ``target``.

Both use only aggregations and many-to-one joins, so they tolerate a node with a third of all edges.
Both also checkpoint their progress, so losing an executor costs only the last few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide.operators.joins import skew_join, union_all
from shelftide.session import get_shuffle_partitions
from shelftide.sources.scratch import materialize

# Reserved name of PageRank's virtual node. No real node may use it.
_BASE_NODE = ""
_BUCKETS_PER_PARTITION = 4
_CHECKPOINT_INTERVAL = 5


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``: the smallest node connected to it, treating edges as undirected.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest node.
    """

    def with_min_neighbor(edges: DataFrame, endpoint_column: str) -> DataFrame:
        min_neighbors = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("lowest")
        )
        return skew_join(
            edges,
            min_neighbors.withColumnRenamed("node", endpoint_column),
            endpoint_column,
        )

    edges = input_edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    edges = materialize(edges.where("high != low").distinct())
    while not _is_star_forest(edges):
        large_star = with_min_neighbor(edges, "low").select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
        new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        small_star = with_min_neighbor(large_star, "high").select(
            new_high.alias("high"), F.col("lowest").alias("low")
        )
        edges = materialize(small_star.distinct())
    labelled = nodes.join(edges.withColumnRenamed("high", "node"), "node", "left")
    return labelled.withColumn("component", F.coalesce("low", "node")).drop("low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbor has no other neighbor."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    is_inner = (F.max("is_high") & (F.count("*") > 1)).alias("is_inner")
    return endpoints.groupBy("node").agg(is_inner).where("is_inner").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each node's PageRank ``score`` in a fixed number of iterations over distinct edges. Scores sum to 1.

    Every node receives the same base score, which includes the redistributed scores of dangling nodes
    (those without outgoing edges). The base score is stored on a virtual node, so each iteration is a
    single join and aggregation and needs no global sum of the previous one.
    """
    out_degrees = union_all(
        [nodes.select("node"), edges.select(F.col("source").alias("node"), "target")]
    )
    out_degrees = materialize(
        out_degrees.groupBy("node").agg(F.count("target").alias("out_links"))
    )
    num_nodes, num_dangling = out_degrees.agg(
        F.count("*"), F.count_if(F.col("out_links") == 0)
    ).first()
    uniform_score = 1 / max(num_nodes, 1)
    # The virtual node links to all others, so salt its edges into buckets and replicate its score to each bucket.
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(nodes.sparkSession)
    buckets_per_source = F.when(F.col("source") == _BASE_NODE, num_buckets).otherwise(1)
    transitions = materialize(
        _compute_transition_weights(
            edges, out_degrees, damping, uniform_score
        ).withColumn("lane", F.pmod(F.hash("target"), buckets_per_source))
    )
    exploded_buckets = F.explode(F.sequence(F.lit(0), buckets_per_source - 1))

    initial_base_score = (
        1 - damping + damping * num_dangling * uniform_score
    ) * uniform_score
    scores = out_degrees.select("node", F.lit(uniform_score).alias("score"))
    scores = scores.union(
        nodes.sparkSession.range(1).select(F.lit(_BASE_NODE), F.lit(initial_base_score))
    )
    teleport_score = F.when(
        F.col("target") == _BASE_NODE, (1 - damping) * uniform_score
    ).otherwise(0.0)
    new_score = (F.sum(F.col("score") * F.col("weight")) + teleport_score).alias(
        "score"
    )
    for iteration in range(1, iterations + 1):
        source_scores = scores.withColumnRenamed("node", "source").withColumn(
            "lane", exploded_buckets
        )
        contributions = skew_join(
            transitions, source_scores, ["source", "lane"], "inner"
        )
        scores = (
            contributions.groupBy("target")
            .agg(new_score)
            .withColumnRenamed("target", "node")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores.where(F.col("node") != _BASE_NODE)


def _compute_transition_weights(
    edges: DataFrame, out_degrees: DataFrame, damping: float, uniform_score: float
) -> DataFrame:
    """Compute the fraction (``weight``) of its score that each source contributes to each target per iteration."""
    edge_weights = edges.join(out_degrees.withColumnRenamed("node", "source"), "source")
    edge_weights = edge_weights.select(
        "source", "target", (damping / F.col("out_links")).alias("weight")
    )
    transitions = edge_weights.union(
        out_degrees.select(F.lit(_BASE_NODE), "node", F.lit(1.0))
    )
    # Contributions to dangling nodes are redistributed through the next iteration's base score.
    dangling_weight = F.when(
        F.col("out_links") == 0, F.col("weight") * damping * uniform_score
    ).otherwise(0.0)
    with_target_degrees = transitions.join(
        out_degrees.withColumnRenamed("node", "target"), "target"
    )
    return transitions.union(
        with_target_degrees.groupBy("source").agg(
            F.lit(_BASE_NODE), F.sum(dangling_weight)
        )
    )
