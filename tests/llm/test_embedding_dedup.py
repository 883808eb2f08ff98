from collections import Counter
from itertools import product
from math import inf, nan, sqrt

import numpy as np
import pyarrow as pa
import pytest

from shelftide.llm import embedding_dedup, queries
from shelftide.llm.embedding_dedup import VoronoiCells, cluster_embeddings
from tests.llm.brute_force import cosine_pairs, min_reachable_ids
from tests.llm.samples import sorted_tuples, read_sample_rows, table


def vectors(spark, rows):
    rows = [(*row, 0) for row in rows]
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        node=pa.int32(),
    )


def brute_force_dedup(rows, min_similarity=0.9):
    ids, embeddings = zip(*rows)
    edges = cosine_pairs(embeddings, min_similarity)
    degrees = Counter(node for edge in edges for node in edge)
    cluster_ids = min_reachable_ids(ids, edges)
    return sorted_tuples(
        (ids[i], degrees[i], cluster_id, cluster_id == ids[i])
        for i, cluster_id in enumerate(cluster_ids)
    )


@pytest.fixture(params=["one_way", "both_ways"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(
        embedding_dedup,
        "_is_cheaper_both_ways",
        lambda *counts: request.param == "both_ways",
    )


def test_sample_vectors_match_brute_force(spark, corpus):
    expected = brute_force_dedup(
        read_sample_rows(corpus, "embeddings", "vec_id", "embedding")
    )
    assert (
        sorted_tuples(queries.embedding_duplicates(spark, corpus).collect()) == expected
    )


@pytest.mark.parametrize("width, least, max_pivots", [(3, 0.99, 100), (7, 0.9, 3)])
def test_finds_all_pairs_across_cell_boundaries_and_in_dense_clusters(
    spark, either_way, width, least, max_pivots
):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(400, width))
    dense_cluster = points[0] + rng.normal(size=(150, width)) / 50
    rows = list(
        zip(
            rng.permutation(600).tolist(),
            np.vstack([points, dense_cluster, [points[1]] * 50]).tolist(),
        )
    )
    clusters_df = cluster_embeddings(
        vectors(spark, rows), least, cell_rows=50, max_pivots=max_pivots
    )
    assert sorted_tuples(clusters_df.collect()) == brute_force_dedup(rows, least)


@pytest.mark.parametrize("either_way", ["both_ways"], indirect=True)
def test_pairs_equidistant_from_cell_boundary_are_counted_once(spark, either_way):
    rows = list(enumerate(map(list, product([-2.0, -1.0, 0.0, 1.0, 2.0], repeat=3))))
    assert sorted_tuples(
        cluster_embeddings(vectors(spark, rows), cell_rows=8).collect()
    ) == brute_force_dedup(rows)


def test_handles_edge_case_vectors_and_ids(spark, either_way):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [-inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1e300, 1e298],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [2.0, 0.0, 0.1],
        [-1.0, 0.0],
        [5.0],
    ]
    transitive_rows = [
        (40, [0.0, 1.0]),
        (None, [-0.4, 1.0]),
        (41, [-0.9, 1.0]),
        (41, [-0.9, 1.0]),
        (40, [0.0, -1.0]),
    ]
    rows = [*enumerate(invalid_vectors + valid_vectors), *transitive_rows, (None, None)]
    assert sorted_tuples(
        cluster_embeddings(vectors(spark, rows), cell_rows=3).collect()
    ) == brute_force_dedup(rows)


def test_cosine_threshold_is_exact_and_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.0 - 1e-12]),
    ]
    clusters_df = cluster_embeddings(vectors(spark, rows))
    assert sorted_tuples(clusters_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(vectors(spark, [])).collect() == []


def test_only_boundary_points_are_replicated_to_neighboring_cells():
    cells = VoronoiCells(np.eye(2), radius=sqrt(2 - 2 * 0.9))
    cell_ids, reachable = cells.locate(np.array([[1.0, 0.0], [0.8, 0.6], [0.0, 1.0]]))
    assert cell_ids.tolist() == [0, 0, 1]
    assert reachable.tolist() == [[True, False], [True, True], [False, True]]


def test_bidirectional_search_probes_smaller_fraction_as_cell_count_grows():
    points = np.random.default_rng(0).normal(size=(2200, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    partitionings = (
        VoronoiCells(points[:n_cells], sqrt(0.2), both_ways=True)
        for n_cells in (128, 2048)
    )
    coarse_fraction, fine_fraction = (
        cells.locate(points[2048:])[1].mean() for cells in partitionings
    )
    assert fine_fraction < 0.25 < coarse_fraction < 0.55
