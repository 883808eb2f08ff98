"""Reports on the marketplace's related-product graph."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftide.operators import graph, normalize
from shelftide.operators.joins import skew_join
from shelftide.plans.crawl.documents import read_documents
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store


def related_product_links(spark: SparkSession, source: str) -> DataFrame:
    """Return the relations between live stored products, flagging those that are mutual."""
    links = normalize.resolve_related_products(
        read_documents(spark, source), Store(spark, source).read("products")
    )
    # Each unordered pair has at most two rows, one per direction.
    pair_window = Window.partitionBy(
        F.sort_array(F.array("product_id", "related_product_id"))
    )
    is_mutual = (F.count("*").over(pair_window) == 2).alias("is_mutual")
    return links.select("product_id", "related_product_id", "last_seen_at", is_mutual)


def related_product_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group related products into connected components, each identified by its smallest external id."""
    nodes, edges = _build_relation_graph(spark, source)
    components = materialize(graph.connected_components(nodes.select("node"), edges))
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    return skew_join(components, component_sizes, "component").select(
        F.col("node").alias("external_id"),
        F.col("component").alias("group_id"),
        "group_size",
    )


def related_product_rank(
    spark: SparkSession, source: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the related-product graph."""
    nodes, edges = _build_relation_graph(spark, source)
    ranked = nodes.join(graph.page_rank(nodes, edges, iterations, damping), "node")
    return ranked.select(F.col("node").alias("external_id"), "in_links", "score")


def _build_relation_graph(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (products that have or appear in a document, with in-degree ``in_links``) and the edges."""
    relations = materialize(
        normalize.extract_relations(read_documents(spark, source)).select(
            "source", "target"
        )
    )
    endpoints = relations.selectExpr(
        "stack(2, source, false, target, true) AS (node, is_target)"
    ).where("node IS NOT NULL")
    return endpoints.groupBy("node").agg(
        F.count_if("is_target").alias("in_links")
    ), relations.where("target IS NOT NULL")
