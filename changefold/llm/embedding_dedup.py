"""Cluster near-duplicate embeddings using a subspace pigeonhole join (see ``subspaces``), with no false negatives.

Each block is range-joined cell by cell on its own grid, and skewed cells are split into tiles. A pair is assigned to
the first block in which it is within the distance budget, so candidates are not duplicated across blocks. That block
verifies the pair on the full quantized codes; the few pairs within rounding error of the threshold are rechecked on
the original vectors. Tasks emit only per-vector edge counts and a spanning forest, so a dense cluster is never
materialized as pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, inline, lit, size, when

from changefold.llm.arrays import union_sets
from changefold.llm.batches import (
    Batches,
    binary_to_matrix,
    iter_chunks,
    iter_groups,
    to_list_array,
    numbers,
    matrix_to_binary,
)
from changefold.llm.staging import staging, materialize, assign_tiles
from changefold.llm.subspaces import (
    SubspacePlan,
    quantize_vectors,
    cosine_similarity,
    squared_distances,
)
from changefold.operators.components import connected_components

# A cell key packs the vector dimension, the block index, and the cell index within the block's grid.
_BLOCK_BITS, _CELL_BITS = 16, 30


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_size: int = 8,
    tile_rows: int = 8192,
) -> DataFrame:
    """Link vectors with a cosine similarity of at least ``threshold`` and compute the connected components.

    Returns one row per id with ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the component) and
    ``kept`` (whether the row has that id). Null, empty and zero vectors, and vectors with null or non-finite
    elements, are invalid and have no links. Vectors of different dimensions are never linked; identical valid vectors
    always are. Duplicate ids resolve to the minimum valid vector. Rows with a null id are dropped.
    """
    input_df = embeddings.select(
        col(id_column).cast("long"), col(vector_column).cast("array<double>")
    )
    input_df = input_df.toDF("vec_id", "vector").where("vec_id is not null")
    with staging(embeddings.sparkSession, "embedding-dedup") as stage:
        vectors = stage(
            input_df.groupBy("vec_id").agg(
                F.min(_null_if_invalid(col("vector"))).alias("vector")
            )
        )
        by_vector = vectors.where("vector is not null").groupBy("vector")
        distinct_df = stage(
            by_vector.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        plans = {
            dim: SubspacePlan(
                dim,
                threshold,
                block_size,
                max(math.ceil(math.log2(count / tile_rows)), 0),
            )
            for dim, count in distinct_df.groupBy(size("vector")).count().collect()
        }
        assignments = stage(_assign_cells(distinct_df, plans)).select(
            "node", "copies", "code", inline("places")
        )
        matches = stage(
            _search_tiles(
                assign_tiles(assignments, "cell", "node", lit(1 / tile_rows), stage),
                plans,
            )
        )
        edges = stage(
            matches.where("links > 0").union(
                _verify_candidate_pairs(
                    matches.where("links = 0"), distinct_df, threshold
                )
            )
        )

        edge_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        clusters = connected_components(edges, "node", "other")
        clustered_df = distinct_df.join(edge_counts, "node", "left").join(
            clusters, "node", "left"
        )
        result = vectors.join(clustered_df, "vector", "left").selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) as n_links",
            "coalesce(component, node, vec_id) as component_id",
        )
        return materialize(
            result.withColumn("kept", col("vec_id") == col("component_id")),
            "embedding-classes",
        )


def _null_if_invalid(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite & exists(vector, lambda x: x != 0), vector)


def _assign_cells(distinct_df: DataFrame, plans: dict[int, SubspacePlan]) -> DataFrame:
    """Compute each vector's quantized ``code`` and its ``places``: one build cell and any probe cells per block."""
    # Use smaller chunks for finer grids, where each vector probes more cells.
    elements_per_chunk = (
        1 << 18 - max((plan.grid_bits for plan in plans.values()), default=0) // 2
    )

    def quantize_and_assign(batches: Batches) -> Iterator[pa.RecordBatch]:
        rotations = {}
        for chunk in iter_chunks(batches, "vector", elements_per_chunk):
            dims = numbers(pc.list_value_length(chunk["vector"]))
            for dim in np.unique(dims).tolist():
                if dim not in rotations:
                    rotations[dim] = plans[dim].rotation()
                rows = chunk.filter(dims == dim)
                codes = quantize_vectors(
                    numbers(rows["vector"].flatten()).reshape(-1, dim), rotations[dim]
                )
                columns = [
                    rows["node"],
                    rows["copies"],
                    matrix_to_binary(codes),
                    _compute_cell_assignments(codes, plans[dim]),
                ]
                yield pa.record_batch(columns, ["node", "copies", "code", "places"])

    places_type = "array<struct<cell long, guest boolean, at_home boolean>>"
    return distinct_df.mapInArrow(
        quantize_and_assign,
        f"node long, copies long, code binary, places {places_type}",
    )


def _compute_cell_assignments(codes: np.ndarray, plan: SubspacePlan) -> pa.Array:
    parts, all_rows = [], np.arange(len(codes))
    for block, points in enumerate(np.hsplit(codes.astype(float), plan.blocks)):
        build_cells, probe_rows, probe_cells = plan.cells(points)
        rows = np.append(all_rows, probe_rows)
        cells = np.append(build_cells, probe_cells)
        key_prefix = (plan.dimensions << _BLOCK_BITS | block) << _CELL_BITS
        parts.append(
            (
                rows,
                key_prefix | cells,
                np.arange(len(rows)) >= len(codes),
                cells == build_cells[rows],
            )
        )
    rows, *fields = map(np.concatenate, zip(*parts, strict=True))
    sort_order = np.argsort(rows, kind="stable")
    assignments = pa.StructArray.from_arrays(
        [field[sort_order] for field in fields], ["cell", "guest", "at_home"]
    )
    return to_list_array(assignments, np.bincount(rows))


def _search_tiles(tiles: DataFrame, plans: dict[int, SubspacePlan]) -> DataFrame:
    """Find similar vectors within each tile.

    Returns ``node``, ``other`` (a node in the same cluster) and ``links`` (the edge count). Rows with ``links = 0``
    are candidate pairs that still need exact verification.
    """

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for tile in iter_groups(batches, ["cell", "tile"]):
            dim, block = divmod(tile["cell"][0].as_py() >> _CELL_BITS, 1 << _BLOCK_BITS)
            for columns in _search_tile(tile, plans[dim], block):
                if len(columns[0]):
                    yield pa.record_batch(columns, ["node", "other", "links"])

    return tiles.mapInArrow(search_partition, "node long, other long, links long")


def _search_tile(
    tile: pa.RecordBatch, plan: SubspacePlan, block: int
) -> Iterator[list[np.ndarray]]:
    ids, copies, is_probe, in_own_cell = (
        numbers(tile[name]) for name in ("node", "copies", "guest", "at_home")
    )
    codes = (
        binary_to_matrix(tile["code"], np.int16)
        .reshape(len(tile), plan.blocks, -1)
        .swapaxes(0, 1)
    )
    probe_rows = np.flatnonzero(is_probe)
    build_rows = np.flatnonzero(~is_probe)
    points = codes[block].astype(float)
    nodes, node_idx = np.unique(ids, return_inverse=True)
    roots = np.arange(len(nodes))
    edge_counts = np.zeros(len(nodes), np.int64)
    for probe_idx, build_idx in plan.range_join(points[probe_rows], points[build_rows]):
        left = probe_rows[probe_idx]
        right = build_rows[build_idx]
        is_candidate = ~in_own_cell[left, None] | (ids[left, None] < ids[right])
        total_distances = 0
        for other_block, block_codes in enumerate(codes):
            distances = squared_distances(
                block_codes[left].astype(float), block_codes[right].astype(float)
            )
            total_distances += distances
            if other_block <= block:
                is_candidate &= (distances <= plan.budget) == (other_block == block)
            if not is_candidate.any():
                break
        is_match = is_candidate & (total_distances < plan.surely_near)
        left_idx, right_idx = np.nonzero(
            is_candidate & ~is_match & (total_distances <= plan.surely_far)
        )
        yield [
            ids[left[left_idx]],
            ids[right[right_idx]],
            np.zeros(len(left_idx), np.int64),
        ]
        edge_counts[node_idx[left]] += is_match @ copies[right]
        edge_counts[node_idx[right]] += copies[left] @ is_match
        left_idx, right_idx = np.nonzero(is_match)
        union_sets(roots, node_idx[left[left_idx]], node_idx[right[right_idx]])
    yield [
        nodes[edge_counts > 0],
        nodes[roots[edge_counts > 0]],
        edge_counts[edge_counts > 0],
    ]


def _verify_candidate_pairs(
    candidates: DataFrame, distinct_df: DataFrame, threshold: float
) -> DataFrame:
    """Return an edge in each direction for every candidate pair that meets the threshold in double precision."""

    def filter_by_similarity(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["vector"], batch["other_vector"], strict=True)
            is_match = [
                cosine_similarity(numbers(a.values), numbers(b.values)) >= threshold
                for a, b in pairs
            ]
            yield batch.select(["node", "other", "copies", "other_copies"]).filter(
                np.array(is_match, bool)
            )

    other_df = distinct_df.selectExpr(
        "node as other", "vector as other_vector", "copies as other_copies"
    )
    pairs = candidates.join(distinct_df, "node").join(other_df, "other")
    matches = pairs.mapInArrow(
        filter_by_similarity, "node long, other long, copies long, other_copies long"
    )
    return matches.selectExpr(
        "stack(2, node, other, other_copies, other, node, copies) as (node, other, links)"
    )
