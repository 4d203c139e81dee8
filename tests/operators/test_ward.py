import itertools

import numpy as np

from pixflock.functions import distances, micro_clusters
from pixflock.functions.micro_clusters import MicroClusters
from pixflock.operators import tiles, ward
from pixflock.operators.ward import cut_tree, ward_tree
from tests import laws
from tests import plain_vectors as plain
from tests.helpers import (
    assert_same_rows,
    make_blobs,
    column,
    group_rows,
    order_by_ids,
    make_point_table,
    collect_rows,
)
from tests.operators.test_graphs import make_points_with_duplicates


def collect_merges(tree):
    return tree.dropna().select("left_id", "id", "size", "cost").collect()


def collect_tree_cuts(tree, cluster_counts, col_name="cluster"):
    cuts = group_rows(collect_rows(cut_tree(tree, cluster_counts)), "k")
    return {
        k: column(order_by_ids(rows, "id", range(len(rows))), col_name)
        for k, rows in cuts.items()
    }


def test_merge_costs_match_known_values_in_1d(spark):
    expected = [(0, 1, 2, 0.5), (2, 3, 2, 2.0), (0, 2, 4, 20.25), (0, 4, 5, 238.05)]
    assert_same_rows(
        collect_merges(ward_tree(make_point_table(spark, [0, 1, 4, 6, 20]))), expected
    )


def test_cut_tree_uses_merge_cost_not_discovery_order(spark):
    cuts = collect_tree_cuts(
        ward_tree(make_point_table(spark, [0, 1, 3, 100, 110])),
        [1, 3, 5, 6],
        "cluster_name",
    )
    assert {k: labels.tolist() for k, labels in cuts.items()} == {
        1: [0] * 5,
        3: [0, 0, 0, 3, 4],
        5: [0, 1, 2, 3, 4],
    }


def test_hierarchy_is_exact_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SUMMARISED_ROWS", 150)
    spaces = {
        "copies": make_points_with_duplicates(),
        "ties": np.arange(128.0)[:, None],
    }
    tree = ward_tree(
        make_point_table(spark, spaces["copies"], "copies").union(
            make_point_table(spark, spaces["ties"], "ties")
        ),
        tile_rows=80,
    )
    for space, matrix in spaces.items():
        space_tree = tree.filter(tree.space == space)
        expected_merges = plain.ward(matrix)
        assert_same_rows(collect_merges(space_tree), expected_merges)
        for k, labels in collect_tree_cuts(
            space_tree, [2, 7, len(matrix) - 9], "cluster_name"
        ).items():
            assert (labels == plain.ward_cut(expected_merges, k)).all()


def test_neighbour_search_skips_clusters_unaffected_by_merges(spark, monkeypatch):
    searched, skipped = (spark.sparkContext.accumulator(0) for _ in range(2))

    def search_spy(row, tile, cells):
        needs_search = np.frombuffer(row["unknown"], bool)
        searched.add(int(needs_search.sum()))
        skipped.add(int((~needs_search).sum()))
        return ward._ask_unknown(row, tile, cells)

    # Python workers import the unpatched module, so the spy calls the original function instead of recursing.
    monkeypatch.setattr(ward, "_ask_unknown", search_spy)
    matrix = np.random.default_rng(0).standard_normal((500, 24))
    assert_same_rows(
        collect_merges(ward_tree(make_point_table(spark, matrix), tile_rows=170)),
        plain.ward(matrix),
    )
    assert skipped.value > 0.1 * (searched.value - len(matrix)) > 0


def test_approximate_hierarchy_is_close_to_exact_across_many_tiles(spark):
    matrix, _ = make_blobs([500, 400, 300, 200, 100], 8, spread=2)
    laws.assert_near_ward(
        matrix,
        collect_tree_cuts(
            ward_tree(make_point_table(spark, matrix), exact=False, tile_rows=160),
            [2, 5, 20],
        ),
    )


def test_micro_clusters_prune_most_distant_tiles_without_false_negatives():
    matrix, labels = make_blobs([200] * 8, 32, spread=3)
    matrix[0], sizes = 1e9, np.random.default_rng(0).integers(1, 5, len(matrix))
    members = [
        np.flatnonzero((labels + (matrix[:, 0] > 0)) // 2 == tile) for tile in range(4)
    ]
    parts = [
        (tile, matrix[indices], sizes[indices]) for tile, indices in enumerate(members)
    ]
    summary = MicroClusters.merged(
        [MicroClusters.of_tile(*part, count=12) for part in parts]
    )
    summary = summary._replace(
        reaches=np.vstack([summary.reaches_of(*part[:2]) for part in parts])
    )
    costs = (
        ((matrix[:, None] - matrix) ** 2).sum(axis=2)
        * np.outer(sizes, sizes)
        / np.add.outer(sizes, sizes)
    )
    for source, target in itertools.permutations(range(4), 2):
        indices = members[source]
        min_costs = costs[np.ix_(indices, members[target])].min(axis=1)
        assert summary.may_reach(source, matrix[indices], min_costs, sizes[indices])[
            target
        ].all()
        if abs(source - target) > 1:
            assert (
                summary.may_reach(
                    source, matrix[indices], min_costs / 4, sizes[indices]
                )[target].mean()
                < 0.2
            )


def test_per_row_bounds_are_computed_only_for_nearby_micro_clusters(monkeypatch):
    def distances_spy(left, right):
        pair_counts.append(len(left) * len(right))
        return distances.squared_distances(left, right)

    (matrix, labels), sizes, pair_counts = (
        make_blobs([100] * 12, 32),
        np.ones(100, int),
        [],
    )
    summary = MicroClusters.merged(
        [MicroClusters.of_tile(i, matrix[labels == i], sizes, 4) for i in range(12)]
    )
    monkeypatch.setattr(micro_clusters, "squared_distances", distances_spy)
    summary = summary._replace(
        reaches=np.vstack(
            [summary.reaches_of(i, matrix[labels == i]) for i in range(12)]
        )
    )
    assert summary.may_reach(0, matrix[labels == 0], np.ones(100), sizes)[0].all()
    assert sum(pair_counts) == 100 * 4
    assert np.all(
        list(
            summary.may_reach(
                0, matrix[labels == 0], np.full(100, np.inf), sizes
            ).values()
        )
    )


def test_agglomerate_skips_repeat_search_when_nearest_neighbour_is_in_another_tile(
    monkeypatch,
):
    def closest_rows_spy(queries, *args, **kwargs):
        query_counts.append(len(queries))
        return distances.closest_rows(queries, *args, **kwargs)

    matrix = np.random.default_rng(0).standard_normal((400, 16))
    query_counts = []
    tile = tiles.Tile(np.arange(100), np.ones(100, np.int64), matrix[:100])
    cross_tile_costs = ((matrix[:100, None] - matrix[100:]) ** 2).sum(axis=2) / 2
    monkeypatch.setattr(ward, "closest_rows", closest_rows_spy)
    merges, _ = ward._agglomerate(
        tile, cross_tile_costs.min(axis=1), 100 + cross_tile_costs.argmin(axis=1)
    )
    assert (
        set()
        < set(zip(merges.left, merges.right, merges.size))
        < {tuple(merge[:3]) for merge in plain.ward(matrix)}
    )
    assert sum(query_counts) < 120
