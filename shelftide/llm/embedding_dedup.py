"""Find near-duplicate embeddings with an exact range join in the metric space of unit vectors.

Each distinct vector is assigned to the Voronoi cell of its nearest pivot, its home cell. The triangle
inequality determines which other cells could contain a neighbor, and the vector is replicated only to
those. Large cells are split into blocks, and each block is joined independently: its own vectors (the
build side) are held in memory while replicated vectors (the probe side) are streamed against them.

For two neighbors on opposite sides of a boundary, their distances to it sum to at most the radius. So
either one side replicates all its vectors within the radius (one-way), or both sides replicate those
within half of it and a pair counts only where the vector nearer the boundary is the probe (two-way).
Spark counts the replicas for both strategies, and the cheaper one is used.

The result is exact for any data, but the cost is data-dependent: clustered vectors probe few cells, while
vectors spread uniformly over many dimensions probe a fraction that shrinks only slowly with more cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide.llm.batches import concat_ranges, iter_sorted_groups
from shelftide.llm.components import SpanningForest, with_component_ids
from shelftide.llm.frames import hash_sample
from shelftide.operators.joins import skew_join
from shelftide.sources.scratch import materialize

# Rounding error must never prune a cell, and distances near zero are only accurate to about 1e-8.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-9
_TIE_TOLERANCE = 1e-9
_ELEMENTS_PER_CHUNK = 1 << 21


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    cell_rows: int = 8192,
    max_pivots: int = 2048,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``.
    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id`` is the
    smallest id in the row's connected component, and ``kept`` is true if that is the row's own id.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked, nor are
    vectors of different lengths. A row with a null id still connects other rows, but ``component_id`` is
    null only if the component has no other id. Other columns are ignored. ``cell_rows`` and ``max_pivots``
    (the maximum number of sampled pivots) affect only performance, never the result.
    """
    is_valid = F.expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    digest = F.when(
        is_valid, F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
    ).alias("digest")
    hashed_vectors = vectors.select("vec_id", "embedding", digest)
    distinct_vectors = hashed_vectors.groupBy("digest").agg(
        F.first("embedding").alias("embedding"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    nodes = materialize(
        distinct_vectors.where("digest IS NOT NULL").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    edges = materialize(_range_join(nodes, min_cosine, cell_rows, max_pivots))
    neighbor_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("neighbors").alias("neighbors")
    )
    components = with_component_ids(
        nodes.drop("embedding").join(neighbor_counts, "node", "left"), edges
    )
    component_id = F.coalesce("component_id", "vec_id")
    return skew_join(hashed_vectors.drop("embedding"), components, "digest").select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("neighbors", F.lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class VoronoiCells:
    """A Voronoi partition of the unit sphere around ``pivots``, for finding pairs within distance ``radius``.

    With ``both_ways``, a point searches only for neighbors that are further from the boundary than it is.
    """

    pivots: np.ndarray
    radius: float
    both_ways: bool = False

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's home cell, and a point-by-cell mask of the cells that could contain a neighbor."""
        distances = _pairwise_distances(
            _pad_or_truncate(points, self.pivots.shape[1]), self.pivots
        )
        home_cells = distances.argmin(axis=1)
        min_distances = distances.min(axis=1, keepdims=True)
        search_radius = self.radius + _DISTANCE_TOLERANCE
        # For x at pivot p and its neighbor y at pivot q: d(x,q) <= r + d(y,q) <= r + d(y,p) <= 2r + d(x,p).
        within_triangle_bound = distances <= min_distances + 2 * search_radius
        # The segment from x to y must also cross the hyperplane that bisects p and q.
        pivot_distances = _pairwise_distances(self.pivots[home_cells], self.pivots)
        max_depth = search_radius / 2 if self.both_ways else search_radius
        return home_cells, within_triangle_bound & (
            distances**2 - min_distances**2
            <= 2 * max_depth * pivot_distances + _DISTANCE_TOLERANCE
        )

    def depths(self, points: np.ndarray, home: int, other: int) -> np.ndarray:
        """Return the distance from points in ``home`` to its boundary with ``other``, on a scale both cells share."""
        home_sq_dist, other_sq_dist = (
            _pairwise_distances(
                _pad_or_truncate(points, self.pivots.shape[1]),
                self.pivots[[home, other]],
            )
            ** 2
        ).T
        return other_sq_dist - home_sq_dist


def _range_join(
    nodes: DataFrame, min_cosine: float, cell_rows: int, max_pivots: int
) -> DataFrame:
    """Return edges from ``source`` to a connected ``target``, with the source's count of ``neighbors`` in one block."""
    points = nodes.selectExpr(
        "node",
        "copies",
        "embedding",
        "size(embedding) AS width",
        "hash(digest) AS salt",
    )
    sample_df = hash_sample(
        points, ["salt"], min(max(ceil(nodes.count() / cell_rows), 1), max_pivots)
    )
    sample = [
        _directions(np.array([row.embedding], float)) for row in sample_df.collect()
    ]
    pivots = (
        np.vstack([_pad_or_truncate(pivot, sample[0].shape[1]) for pivot in sample])
        if sample
        else np.ones((1, 1))
    )
    cells = VoronoiCells(pivots, sqrt(max(2 - 2 * min_cosine, 0)))

    partial_counts = points.mapInArrow(
        partial(_count_cell_vectors, cells),
        "cell long, residents long, one_way long, both_ways long",
    )
    cell_counts = np.zeros((3, len(pivots)))
    for cell, *counts in (
        partial_counts.groupBy("cell")
        .sum("residents", "one_way", "both_ways")
        .collect()
    ):
        cell_counts[:, cell] = counts
    build_counts, *probe_counts = cell_counts
    blocks = np.maximum(np.rint(build_counts / cell_rows), build_counts > 0).astype(int)
    cells = replace(cells, both_ways=_is_cheaper_both_ways(blocks, *probe_counts))
    vector_type = nodes.schema["embedding"].dataType.simpleString()
    schema = f"node long, copies long, embedding {vector_type}, width int, home long, block long, visits boolean"
    assigned = points.mapInArrow(partial(_assign_to_blocks, cells, blocks), schema)
    # Use one partition per block; hash partitioning would leave some tasks empty and give others several blocks.
    partitioned = assigned.repartitionById(
        max(int(blocks.sum()), 1), F.col("block").cast("int")
    )
    by_block = partitioned.sortWithinPartitions("block", "width", "visits")
    return by_block.mapInArrow(
        partial(_join_blocks, cells, min_cosine),
        "source long, target long, neighbors long",
    )


def _count_cell_vectors(
    cells: VoronoiCells, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count, per cell, a task's build rows (``residents``) and its candidate probe rows under each strategy."""
    num_cells = len(cells.pivots)
    counts = {
        name: np.zeros(num_cells, np.int64)
        for name in ("residents", "one_way", "both_ways")
    }
    for chunk in _steps(batches, num_cells):
        points = _directions(_to_embedding_matrix(chunk))
        for name in ("one_way", "both_ways"):
            home_cells, candidate_mask = replace(
                cells, both_ways=name == "both_ways"
            ).locate(points)
            counts[name] += candidate_mask.sum(axis=0) - np.bincount(
                home_cells, minlength=num_cells
            )
        counts["residents"] += np.bincount(home_cells, minlength=num_cells)
    yield pa.record_batch({"cell": np.arange(num_cells), **counts})


def _is_cheaper_both_ways(
    blocks: np.ndarray, one_way: np.ndarray, both_ways: np.ndarray
) -> bool:
    """Compare replication costs: two-way sends a probe row to every block of a cell, one-way to half of them."""
    return bool(blocks @ both_ways < blocks @ one_way / 2)


def _assign_to_blocks(
    cells: VoronoiCells, blocks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each vector as a build row in its home block and as a probe row (``visits``) in its candidate blocks."""
    block_offsets = np.cumsum(blocks) - blocks
    for chunk in _steps(batches, blocks.sum() * cells.pivots.shape[1]):
        home_cells, candidate_mask = cells.locate(
            _directions(_to_embedding_matrix(chunk))
        )
        home_blocks = (
            block_offsets[home_cells] + chunk["salt"].to_numpy() % blocks[home_cells]
        )
        row_idx, candidate_cells = np.nonzero(candidate_mask)
        row_idx = np.repeat(row_idx, blocks[candidate_cells])
        block = concat_ranges(block_offsets[candidate_cells], blocks[candidate_cells])
        home_block = home_blocks[row_idx]
        # When only one block of a pair probes the other, alternate the direction to balance probe rows across blocks.
        should_emit = (block == home_block) | (
            (home_block < block) == ((home_block + block) % 2 == 0)
        )
        if cells.both_ways:
            should_emit |= (
                np.repeat(candidate_cells, blocks[candidate_cells])
                != home_cells[row_idx]
            )
        assigned = chunk.drop_columns("salt").append_column(
            "home", pa.array(home_cells)
        )
        assigned = assigned.take(row_idx[should_emit]).append_column(
            "block", pa.array(block[should_emit])
        )
        yield assigned.append_column(
            "visits", pa.array((block != home_block)[should_emit])
        )


def _join_blocks(
    cells: VoronoiCells, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, block_batches in iter_sorted_groups(batches, ["block", "width"]):
        block = None
        for (is_probe,), side_batches in iter_sorted_groups(block_batches, ["visits"]):
            if not is_probe:
                block = _Block(pa.concat_batches(list(side_batches)), cells, min_cosine)
            elif block:
                yield from map(block.meet, _steps(side_batches, block.size))
        if block:
            yield block.report()


class _Block:
    """The build side of one block, with the links found so far."""

    def __init__(
        self, build_batch: pa.RecordBatch, cells: VoronoiCells, min_cosine: float
    ):
        self.size = len(build_batch)
        self._cells = cells
        self._home = build_batch["home"][0].as_py()
        self._min_cosine = min_cosine
        self._nodes = build_batch["node"].to_numpy()
        self._copies = build_batch["copies"].to_numpy()
        self._vectors = _rescale_vectors(_to_embedding_matrix(build_batch))
        self._directions = _directions(self._vectors)
        self._forest = SpanningForest(self.size)
        self._neighbors = np.zeros(self.size)
        for chunk in _steps([build_batch], self.size):
            self.meet(chunk)

    def meet(self, probe_batch: pa.RecordBatch) -> pa.RecordBatch:
        """Match probe rows against the block, update the build rows' links, and return the probe rows' edges."""
        nodes = probe_batch["node"].to_numpy()
        vectors = _rescale_vectors(_to_embedding_matrix(probe_batch))
        probe_idx, build_idx = self._pairs(vectors)
        if self._cells.both_ways:
            is_counted = self._counts_here(
                _directions(vectors),
                probe_batch["home"].to_numpy(),
                probe_idx,
                build_idx,
            )
            probe_idx = probe_idx[is_counted]
            build_idx = build_idx[is_counted]
        anchors = np.full(len(nodes), -1)
        self._forest.visit(probe_idx, build_idx, anchors)
        # A build row also matches itself, which connects it to its neighbors in the forest but is not a link.
        is_not_self = nodes[probe_idx] != self._nodes[build_idx]
        probe_idx = probe_idx[is_not_self]
        build_idx = build_idx[is_not_self]
        self._neighbors += np.bincount(
            build_idx, probe_batch["copies"].to_numpy()[probe_idx], self.size
        )
        return _build_link_batch(
            nodes,
            self._nodes[anchors],
            np.bincount(probe_idx, self._copies[build_idx], len(nodes)),
        )

    def report(self) -> pa.RecordBatch:
        """Return the edges and neighbor counts accumulated for the build rows."""
        return _build_link_batch(
            self._nodes, self._nodes[self._forest.roots], self._neighbors
        )

    def _pairs(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosines = (_directions(vectors) @ self._directions.T).ravel()
        candidates = np.flatnonzero(cosines >= self._min_cosine - _COSINE_TOLERANCE)
        probe_idx, build_idx = np.divmod(candidates, self.size)
        is_match = cosines[candidates] >= self._min_cosine + _COSINE_TOLERANCE
        # Rounding in a matrix product depends on its shape, so recompute borderline pairs individually.
        left = vectors[probe_idx[~is_match]]
        right = self._vectors[build_idx[~is_match]]
        norm_products = np.sqrt((left * left).sum(axis=1) * (right * right).sum(axis=1))
        is_match[~is_match] = (left * right).sum(
            axis=1
        ) / norm_products >= self._min_cosine
        return probe_idx[is_match], build_idx[is_match]

    def _counts_here(
        self,
        points: np.ndarray,
        home_cells: np.ndarray,
        probe_idx: np.ndarray,
        build_idx: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair's probe row is the one nearer the boundary. Ties go to the row in the lower cell."""
        is_counted = np.ones(len(probe_idx), bool)
        probe_cells = home_cells[probe_idx]
        for probe_cell in np.setdiff1d(probe_cells, [self._home]):
            pair_idx = np.flatnonzero(probe_cells == probe_cell)
            unique_build_idx, inverse = np.unique(
                build_idx[pair_idx], return_inverse=True
            )
            build_depths = self._cells.depths(
                self._directions[unique_build_idx], self._home, probe_cell
            )[inverse]
            probe_depths = self._cells.depths(points, probe_cell, self._home)[
                probe_idx[pair_idx]
            ]
            is_counted[pair_idx] = probe_depths - build_depths < (
                _TIE_TOLERANCE if probe_cell < self._home else -_TIE_TOLERANCE
            )
        return is_counted


def _build_link_batch(
    sources: np.ndarray, targets: np.ndarray, neighbors: np.ndarray
) -> pa.RecordBatch:
    edges = pa.record_batch(
        {"source": sources, "target": targets, "neighbors": neighbors.astype(np.int64)}
    )
    return edges.filter(neighbors > 0)


def _steps(
    batches: Iterator[pa.RecordBatch], elements_per_row: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of equal-length vectors, each small enough to compute ``elements_per_row`` values per row."""
    chunk_size = max(_ELEMENTS_PER_CHUNK // max(elements_per_row, 1), 1)
    for _, group_batches in iter_sorted_groups(batches, ["width"]):
        for batch in group_batches:
            yield from (
                batch[start : start + chunk_size]
                for start in range(0, len(batch), chunk_size)
            )


def _to_embedding_matrix(piece: pa.RecordBatch) -> np.ndarray:
    return piece["embedding"].flatten().to_numpy().astype(float).reshape(len(piece), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that its squares neither overflow nor underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _directions(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pad_or_truncate(points: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad points to the pivots' dimension. This never increases the distance between two points."""
    return np.pad(points[:, :width], [(0, 0), (0, max(width - points.shape[1], 0))])


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, einsum rounds a row identically in any batch, so a retried task picks the same cells.
    dot_products = np.einsum("ik,jk->ij", points, others)
    return np.sqrt(
        np.maximum(
            (points**2).sum(axis=1)[:, None]
            + (others**2).sum(axis=1)
            - 2 * dot_products,
            0,
        )
    )
