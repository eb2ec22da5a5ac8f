"""Test near-duplicate embedding detection against a brute-force reference."""

import math

import numpy as np
import pytest

from changefold.llm.embedding_dedup import cluster_embeddings
from changefold.llm.subspaces import (
    SubspacePlan,
    quantize_vectors,
    l2_normalize,
    squared_distances,
)
from changefold.session import create_local_df
from tests.comparing import assert_rows
from tests.llm.corpora import connected_components


def make_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "1 as node", "2 as vector")


def make_vector_at_cosine(vector, cosine, rng):
    noise = rng.standard_normal(len(vector))
    return cosine * vector + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - noise @ vector * vector
    )


def make_edge_case_vectors(dimensions):
    """Generate noise, a dense cluster, a cluster near the threshold, duplicates, and borderline pairs."""
    rng = np.random.default_rng(dimensions)
    noise = l2_normalize(rng.standard_normal((300, dimensions)))
    dense_cluster = [make_vector_at_cosine(noise[0], 0.999, rng) for _ in range(300)]
    loose_cluster = [make_vector_at_cosine(noise[1], 0.97, rng) for _ in range(150)]
    borderline = [
        7 * make_vector_at_cosine(noise[n], 0.95 + (-1) ** n * 1e-9, rng)
        for n in range(2, 42)
    ]
    return rng.permutation(
        np.vstack(
            [noise, dense_cluster, loose_cluster, borderline, noise[:5], noise[:3]]
        )
    )


@pytest.mark.parametrize(("dimensions", "tile_rows"), [(64, 100), (11, 8192)])
def test_clusters_match_brute_force(spark, dimensions, tile_rows):
    vectors = make_edge_case_vectors(dimensions)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    labels = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [(n, adjacency[n].sum(), labels[n], labels[n] == n) for n in labels]
    assert_rows(
        cluster_embeddings(
            make_embeddings_df(spark, enumerate(vectors.tolist())), tile_rows=tile_rows
        ),
        expected,
    )


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    cluster_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (20, None),
        (21, [1e300, 1e300]),
        (22, [1e-320, 1e-320]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *cluster_rows,
        (23, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    singletons = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 23)]
    assert_rows(
        cluster_embeddings(make_embeddings_df(spark, rows)),
        singletons + [(n, 2, 20, n == 20) for n in (20, 21, 22)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).collect() == []


@pytest.mark.parametrize("grid_bits", [0, 3, 13])
def test_cell_probes_cover_all_pairs_within_distance_budget(grid_bits):
    plan = SubspacePlan(64, 0.95, 8, grid_bits)
    points = quantize_vectors(make_edge_case_vectors(64), plan.rotation())[
        :, :8
    ].astype(float)
    home_cells, point_indices, probed_cells = plan.cells(points)
    probes = set(zip(point_indices, probed_cells))
    for a, b in np.argwhere(squared_distances(points, points) <= plan.budget):
        assert ((a, home_cells[b]) in probes) == (home_cells[a] <= home_cells[b])
