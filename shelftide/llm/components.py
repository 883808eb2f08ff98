"""Group near-duplicates into connected components without enumerating all pairs in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide.operators.graph import connected_components
from shelftide.operators.joins import skew_join
from shelftide.sources.scratch import materialize


class SpanningForest:
    """Union-find over a task's in-memory *build* rows, connected directly or through streamed *probe* rows.

    However dense the graph is, the task then emits at most one edge per build row and one per probe row.
    """

    def __init__(self, num_build_rows: int):
        self.roots = np.arange(num_build_rows)

    def visit(
        self, probe_idx: np.ndarray, build_idx: np.ndarray, anchors: np.ndarray
    ) -> None:
        """Add edges. ``anchors`` maps each probe row to one adjacent build row (-1 if none yet) and is updated in place."""
        is_new = anchors[probe_idx] < 0
        anchors[probe_idx[is_new]] = build_idx[is_new]
        self._join(anchors[probe_idx], build_idx)

    def _join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node (``component``) and ``first_id`` (``component_id``) in its component."""
    labelled = materialize(connected_components(nodes, edges))
    return skew_join(
        labelled,
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component",
    )
