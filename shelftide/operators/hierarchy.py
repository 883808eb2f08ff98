"""Ancestor traversal of an ``id``/``parent_id`` hierarchy that may contain missing parents and cycles.

Pointer doubling doubles the distance covered with each join, so a depth of a thousand takes ten joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide.operators.joins import union_all
from shelftide.sources.scratch import materialize


def walk_to_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each node's path to its root by following parent references.

    Returns ``id`` and ``state``: rooted, orphaned (an ancestor is missing from ``nodes``) or cyclic.
    For rooted nodes, ``top_id`` is the root and ``names`` lists the ``name`` values from root to node.
    """
    paths = nodes.select(
        "id",
        F.col("id").alias("top_id"),
        F.col("parent_id").alias("next_id"),
        F.array("name").alias("names"),
        F.when(F.col("parent_id").isNull(), "rooted").alias("state"),
    )
    prev_num_unresolved = None
    num_unresolved = paths.where("state IS NULL").count()
    # Once an iteration resolves no paths, the remaining ones must be cyclic.
    while num_unresolved and num_unresolved != prev_num_unresolved:
        ancestor_paths = paths.select(
            F.col("id").alias("next_id"), F.struct(*paths.columns).alias("above")
        )
        extended_paths = paths.where("state IS NULL").join(
            ancestor_paths, "next_id", "left"
        )
        extended_paths = extended_paths.select(
            "id",
            "above.top_id",
            "above.next_id",
            F.concat("above.names", "names").alias("names"),
            F.when(F.col("above").isNull(), "orphaned")
            .otherwise(F.col("above.state"))
            .alias("state"),
        )
        paths = materialize(
            paths.where("state IS NOT NULL").unionByName(extended_paths)
        )
        prev_num_unresolved = num_unresolved
        num_unresolved = paths.where("state IS NULL").count()
    return paths.drop("next_id").fillna({"state": "cyclic"})


def get_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the transitive closure: one row per node (``id``) and ancestor (``ancestor_id``), including itself."""

    def follow_pointers(pairs: DataFrame, pointers: DataFrame) -> DataFrame:
        return (
            pairs.toDF("id", "via")
            .join(pointers.toDF("via", "ancestor_id"), "via")
            .drop("via")
        )

    pair_dfs = [nodes.select("id", F.col("id").alias("ancestor_id"))]
    pointers = follow_pointers(nodes.select("id", "parent_id"), pair_dfs[0])
    while True:
        closure = union_all(pair_dfs)
        new_pairs = materialize(follow_pointers(closure, pointers).subtract(closure))
        if new_pairs.isEmpty():
            return closure
        pair_dfs.append(new_pairs)
        pointers = materialize(follow_pointers(pointers, pointers))
