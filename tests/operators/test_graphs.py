"""Tests for neighbour search, connected components and spectral embeddings; small tiles force cross-tile work."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from pixflock.bounded import create_small_dataframe
from pixflock.functions.projections import LshTable, compute_bucket_boundaries
from pixflock.operators import (
    coarsening,
    hashing,
    neighbour_lists,
    neighbours,
    spectral,
)
from pixflock.operators.components import connected_components
from pixflock.operators.points import space_shapes
from pixflock.operators.spectral import cluster_embedding, spectral_embedding
from pixflock.operators.tiles import make_tiles
from pixflock.plans.models import GRAPH_RECALL
from pixflock.storage import materialize
from pixflock.tasks import map_cogroups
from tests import laws
from tests import plain_vectors as plain
from tests.helpers import (
    assert_close,
    make_blobs,
    column,
    group_rows,
    order_by_ids,
    make_point_table,
    collect_rows,
)


def to_neighbour_lists(rows, count):
    return column(sorted(rows, key=lambda row: (row.src, row.rank)), "dst").reshape(
        -1, count
    )


def make_points_with_duplicates():
    """Generate overlapping clusters in which a third of the rows are duplicates of one point."""
    matrix, _ = make_blobs([300, 200, 100], 5, spread=3)
    matrix[::3] = matrix[1]
    return matrix


@pytest.mark.parametrize("summarised_rows", [1, 10**6])
def test_exact_neighbours_with_duplicates_ties_and_outliers(
    spark, monkeypatch, summarised_rows
):
    monkeypatch.setattr("pixflock.operators.tiles.SUMMARISED_ROWS", summarised_rows)
    lattice = np.random.default_rng(0).integers(0, 9, (500, 3)).astype(float)
    lattice[7] = 1e9
    spaces = {"copies": make_points_with_duplicates(), "lattice": lattice}
    points_df = make_point_table(spark, spaces["copies"], "copies").union(
        make_point_table(spark, lattice, "lattice")
    )
    rows_by_space = group_rows(
        collect_rows(neighbours.nearest_neighbours(points_df, 7, tile_rows=48)), "space"
    )
    for space, matrix in spaces.items():
        assert (
            to_neighbour_lists(rows_by_space[space], 7)
            == plain.neighbour_lists(matrix, 7)[0]
        ).all()
        tile_sizes = [
            len(rows) // 7
            for rows in group_rows(rows_by_space[space], "src_tile").values()
        ]
        assert len(tile_sizes) > 10 and max(tile_sizes) < 2 * 48


@pytest.mark.parametrize("hashed", [True, False])
def test_approximate_search_reaches_target_recall(spark, monkeypatch, hashed):
    monkeypatch.setattr(neighbour_lists, "CALIBRATION_POINTS", 300)
    matrix, _ = make_blobs([1000, 600], 12, spread=2)
    neighbour_ids = to_neighbour_lists(
        collect_rows(
            neighbours.nearest_neighbours(
                make_point_table(spark, matrix), 10, 0.92, 128, hashed
            )
        ),
        10,
    )
    recalls = [
        np.isin(actual, expected).mean()
        for actual, expected in zip(
            neighbour_ids, plain.neighbour_lists(matrix, 10)[0], strict=True
        )
    ]
    assert 0.9 < np.mean(recalls) < 1
    assert all(
        len({src_id, *dst_ids}) == 11 for src_id, dst_ids in enumerate(neighbour_ids)
    )


def test_candidates_per_point_stay_roughly_constant_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(neighbour_lists, "CALIBRATION_POINTS", 200)

    def measure_candidates_per_point(count):
        points_df = make_point_table(
            spark, make_blobs([count // 2] * 2, 10, spread=2)[0]
        )
        tiles_df = neighbour_lists.find_neighbour_lists(
            points_df, space_shapes(points_df), 10, 0.9, tile_rows=360
        ).tiles
        return tiles_df.agg(F.sum("compared")).first()[0] / count

    assert measure_candidates_per_point(12_000) < 1.6 * measure_candidates_per_point(
        1200
    )


def test_lsh_table_candidates_per_point_are_independent_of_input_size(spark):
    def measure_candidates_per_point(count):
        points_df = make_point_table(
            spark, make_blobs([count // 2] * 2, 10, spread=2)[0]
        ).withColumn("size", lit(1))
        regions = hashing.build_primary_regions(
            points_df,
            {"vectors": np.zeros(10)},
            shapes := space_shapes(points_df),
            1000,
        )
        tiles_df = make_tiles(points_df, shapes, given=regions).tiles
        candidates_df = hashing.search_tables(
            tiles_df,
            regions,
            {"vectors": [1]},
            lambda row: np.ones(len(row["ids"])),
            10,
            90,
        )
        total_compared, max_compared = candidates_df.agg(
            F.sum("compared"), F.max("compared")
        ).first()
        assert max_compared <= 90
        return total_compared / count

    assert measure_candidates_per_point(40_000) == pytest.approx(
        measure_candidates_per_point(2000), rel=0.2
    )


def test_lsh_splits_dense_cluster_with_few_regions_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbour_lists, "CALIBRATION_POINTS", 200)
    monkeypatch.setattr(neighbour_lists, "FIRST_PASSES", 1)
    monkeypatch.setattr(neighbour_lists, "MOST_PASSES", 2)
    monkeypatch.setattr(hashing, "MAX_REGIONS", 4)
    matrix, _ = make_blobs([600, 300], 4, spread=2)
    matrix[::3], matrix[1] = matrix[0] + 1e-9 * matrix[::3], 1e9
    first, second = (
        to_neighbour_lists(
            collect_rows(
                neighbours.nearest_neighbours(
                    make_point_table(spark, matrix, partitions=count), 8, 0.93, 128
                )
            ),
            8,
        )
        for count in (1, 5)
    )
    recalls = [
        np.isin(actual, expected).mean()
        for actual, expected in zip(
            first, plain.neighbour_lists(matrix, 8)[0], strict=True
        )
    ]
    assert (first == second).all() and np.mean(recalls) > 0.9


@pytest.mark.parametrize("capacity", [4, 7, 100])
def test_bucket_sizes_are_bounded_even_if_no_hyperplane_separates_points(capacity):
    matrix = np.vstack([np.ones((700, 3)), make_blobs([300], 3, spread=2)[0]])
    codes = np.sort(
        LshTable.drawn(0, np.zeros(3), seed=1).codes(matrix, np.arange(1000))
    )
    bucket_sizes = np.bincount(
        compute_bucket_boundaries(codes, capacity).searchsorted(codes, "right")
    )
    assert capacity // 3 <= bucket_sizes.min() and bucket_sizes.max() <= capacity


def test_approximate_graph_matches_clustering_quality_of_exact_graph(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbour_lists, "CALIBRATION_POINTS", 200)
    matrix, _ = make_blobs([400, 300, 200, 100], 16, spread=6)
    edges_df = neighbours.directed_edges(
        make_point_table(spark, matrix), recall=GRAPH_RECALL, tile_rows=128
    )
    assert (
        to_neighbour_lists(collect_rows(edges_df), 19)
        != plain.neighbour_lists(matrix, 19)[0]
    ).any()
    rows = order_by_ids(
        collect_rows(cluster_embedding(spectral_embedding(edges_df, 4), [4])),
        "id",
        range(1000),
    )
    laws.assert_spectral(matrix, {4: column(rows, "cluster")})


def test_embedding_raises_if_not_converged(spark):
    with pytest.raises(ArithmeticError, match="not converged"):
        spectral_embedding(
            neighbours.directed_edges(make_point_table(spark, np.arange(200))),
            3,
            max_filters=1,
        )


@pytest.mark.parametrize(("line", "edges"), [([0], 0), ([0, 1], 0), ([0, 1, 3], 4)])
def test_knn_graph_edge_count_for_tiny_inputs(spark, line, edges):
    assert neighbours.knn_graph(make_point_table(spark, line)).count() == edges


def test_connected_components_with_chain_hub_and_isolated_nodes(spark):
    pairs = [(i, i + 1) for i in range(400)] + [(900, i) for i in range(500, 800)]
    pairs += np.random.default_rng(0).integers(1000, 1300, (200, 2)).tolist()
    adjacency = np.zeros((1400, 1400), dtype=bool)
    adjacency[tuple(np.transpose(pairs))] = True
    edges_df = create_small_dataframe(
        spark,
        [("vectors", *pair) for pair in pairs * 2],
        "space string, src bigint, dst bigint",
    )
    components_df = connected_components(
        make_point_table(spark, np.zeros(1400)), edges_df, edges_per_task=256
    )
    rows = order_by_ids(collect_rows(components_df), "id", range(1400))
    expected = plain.components(adjacency | adjacency.T)
    assert (column(rows, "component") == expected).all()
    assert (column(rows, "component_size") == np.bincount(expected)[expected]).all()


def test_embedding_across_tiles_with_hubs_and_repeated_eigenvalues(spark):
    spaces = {
        "copies": make_points_with_duplicates(),
        "apart": make_blobs([40] * 4, 6)[0],
        "tiny": np.arange(7.0)[:, None] ** 2,
    }
    points_df = make_point_table(spark, spaces["copies"], "copies")
    for space in ("apart", "tiny"):
        points_df = points_df.union(make_point_table(spark, spaces[space], space))
    rows_by_space = group_rows(
        collect_rows(
            spectral_embedding(neighbours.directed_edges(points_df, tile_rows=128), 6)
        ),
        "space",
    )
    for space, matrix in spaces.items():
        rows = order_by_ids(rows_by_space[space], "id", range(len(matrix)))
        laws.assert_eigenvectors(
            plain.knn_adjacency(matrix),
            np.array(rows[0].eigenvalues),
            column(rows, "vector"),
        )
    assert_close(rows_by_space["apart"][0].eigenvalues[:4], 0, 1e-5)


def test_warm_start_from_two_coarser_levels_reduces_matrix_multiplications(
    spark, monkeypatch
):
    def spy_map_cogroups(*args, **kwargs):
        matmul_counts[coarse_start] += 1
        return map_cogroups(*args, **kwargs)

    matrix = make_blobs([300] * 5, 12, spread=4)[0]
    matmul_counts = Counter()
    edges_df = materialize(
        neighbours.directed_edges(make_point_table(spark, matrix), tile_rows=400)
    )
    monkeypatch.setattr(coarsening, "MERGED_PARTS", 8)
    monkeypatch.setattr(spectral, "map_cogroups", spy_map_cogroups)
    for coarse_start in (False, True):
        rows = order_by_ids(
            collect_rows(spectral_embedding(edges_df, 5, coarse_start=coarse_start)),
            "id",
            range(1500),
        )
        laws.assert_eigenvectors(
            plain.knn_adjacency(matrix),
            np.array(rows[0].eigenvalues),
            column(rows, "vector"),
        )
    assert matmul_counts[True] < 0.75 * matmul_counts[False]


def test_large_graph_uses_few_tiles_for_matrix_multiplication(spark, monkeypatch):
    def spy_graph_tiles(edges_df, num_tasks):
        tile_counts.append(edges_df.select("src_tile").distinct().count())
        return graph_tiles(edges_df, num_tasks)

    matrix = make_blobs([200] * 3, 8, spread=4)[0]
    tile_counts = []
    graph_tiles = spectral._graph_tiles
    monkeypatch.setattr(spectral, "SUMMARISED_ROWS", 100, raising=False)
    monkeypatch.setattr(spectral, "_graph_tiles", spy_graph_tiles)
    embedding_df = spectral_embedding(
        neighbours.directed_edges(make_point_table(spark, matrix), tile_rows=80), 3
    )
    rows = order_by_ids(collect_rows(embedding_df), "id", range(600))
    laws.assert_eigenvectors(
        plain.knn_adjacency(matrix),
        np.array(rows[0].eigenvalues),
        column(rows, "vector"),
    )
    assert tile_counts == [12]


def test_intra_tile_edges_add_no_shuffle_data_to_matrix_multiplication(
    spark, monkeypatch
):
    def spy_map_cogroups(messages_df, *args, **kwargs):
        if "entries" in messages_df.columns:
            shuffle_bytes.append(
                messages_df.agg(F.sum(length("entries") + length("sums"))).first()[0]
            )
        return map_cogroups(messages_df, *args, **kwargs)

    matrix = make_blobs([100] * 3, 8, spread=4)[0]
    shuffle_bytes = []
    block_bytes = 300 * (3 + 16) * 4
    monkeypatch.setattr(spectral, "map_cogroups", spy_map_cogroups)
    embedding_df = spectral_embedding(
        neighbours.directed_edges(make_point_table(spark, matrix)), 3
    )
    rows = order_by_ids(collect_rows(embedding_df), "id", range(300))
    laws.assert_eigenvectors(
        plain.knn_adjacency(matrix),
        np.array(rows[0].eigenvalues),
        column(rows, "vector"),
    )
    assert max(shuffle_bytes) < 1.1 * block_bytes


def test_chebyshev_filter_shuffles_one_block_per_tile(spark, monkeypatch):
    def spy_map_cogroups(messages_df, *args, **kwargs):
        if "entries" in messages_df.columns and len(shuffle_bytes) < 3:
            shuffle_bytes.append(
                messages_df.filter("sender < 0")
                .agg(F.sum(length("entries") + length("sums")))
                .first()[0]
            )
        return map_cogroups(messages_df, *args, **kwargs)

    matrix = make_blobs([100] * 3, 8, spread=4)[0]
    shuffle_bytes = []
    block_bytes = 300 * (3 + 16) * 4
    monkeypatch.setattr(spectral, "map_cogroups", spy_map_cogroups)
    embedding_df = spectral_embedding(
        neighbours.directed_edges(make_point_table(spark, matrix), tile_rows=290), 3
    )
    rows = order_by_ids(collect_rows(embedding_df), "id", range(300))
    laws.assert_eigenvectors(
        plain.knn_adjacency(matrix),
        np.array(rows[0].eigenvalues),
        column(rows, "vector"),
    )
    assert len(shuffle_bytes) == 3 and max(shuffle_bytes) < 1.1 * block_bytes


@pytest.mark.parametrize("degree", [1, 2, 7, spectral.MAX_DEGREE])
def test_chebyshev_factors_reproduce_polynomial_with_bounded_partial_products(degree):
    x = np.linspace(-1, 1, 501)
    partial_products = (
        np.cumprod(
            [2 * (x - root) for root in spectral._chebyshev_roots(degree)], axis=0
        )
        / 2
    )
    assert (
        np.allclose(partial_products[-1], np.cos(degree * np.arccos(x)))
        and abs(partial_products).max() <= 2 * degree
    )


@pytest.mark.parametrize(("most_rows", "groups"), [(1000, 12), (12, 12), (7, 36)])
def test_merges_connected_tiles_within_row_limit(spark, monkeypatch, most_rows, groups):
    # Build twelve cycles, each spanning three tiles with widely spaced IDs.
    edge_exprs = (
        "id AS src",
        "(id + 12) % 144 AS dst",
        "int(id % 36) AS src_tile",
        "int((id + 12) % 36) AS dst_tile",
    )
    monkeypatch.setattr(spectral, "SUMMARISED_ROWS", 100)
    monkeypatch.setattr(spectral, "JOINED_ROWS", most_rows)
    edges_df, ((_, tile_ids),) = spectral._merge_tiles(
        spark.range(144).selectExpr("'rings' AS space", *edge_exprs)
    )
    rows = edges_df.collect()
    tile_sizes = Counter(row.src_tile for row in rows)
    assert (
        sorted(tile_sizes) == tile_ids
        and len(tile_ids) == groups
        and max(tile_sizes.values()) <= most_rows
    )
    assert all(row.src_tile == row.dst_tile for row in rows) == (groups == 12)
