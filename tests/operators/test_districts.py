"""Tests that neighbour searches across many tiles shuffle each point only a few times."""

import pickle

import numpy as np

from pixflock.operators import hashing, neighbour_lists, neighbours, tiles
from pixflock.operators.messages import deliver
from pixflock.storage import materialize
from tests import plain_vectors as plain
from tests.helpers import make_blobs, make_point_table, collect_rows
from tests.operators.test_graphs import to_neighbour_lists


def test_single_pass_finds_neighbours_in_all_tiles_of_oversized_cell(
    spark, monkeypatch
):
    matrix = make_blobs([400], 8, spread=1)[0]
    oversized_cell = tiles.Cells(np.zeros((1, 8)), np.array([0, 4]), 400)
    monkeypatch.setattr(neighbour_lists, "CALIBRATION_POINTS", 50)
    monkeypatch.setattr(tiles, "_choose_cells", lambda *_: {"vectors": oversized_cell})
    neighbours_df = neighbours.nearest_neighbours(
        make_point_table(spark, matrix), 10, 0.99, 100, hashed=False
    )
    assert (
        to_neighbour_lists(collect_rows(neighbours_df), 10)
        == plain.neighbour_lists(matrix, 10)[0]
    ).all()


def test_tile_receives_one_response_per_district_and_resolves_ties_exactly(
    spark, monkeypatch
):
    def spy_deliver(state, responses_df, *args):
        responses_df = materialize(responses_df)
        response_counts.extend(
            row["count"] for row in responses_df.groupBy("tile").count().collect()
        )
        return deliver(state, responses_df, *args)

    response_counts = []
    matrix = np.random.default_rng(0).integers(0, 3, (600, 8)).astype(float)
    monkeypatch.setattr(tiles, "SUMMARISED_ROWS", 100)
    monkeypatch.setattr(tiles, "FEWEST_DISTRICTS", 3, raising=False)
    monkeypatch.setattr(tiles, "deliver", spy_deliver)
    neighbours_df = neighbours.nearest_neighbours(
        make_point_table(spark, matrix), 7, tile_rows=100
    )
    assert (
        to_neighbour_lists(collect_rows(neighbours_df), 7)
        == plain.neighbour_lists(matrix, 7)[0]
    ).all()
    assert len(response_counts) > 12 and max(response_counts) <= 4


def test_local_neighbours_prune_worse_candidates_from_other_districts(
    spark, monkeypatch
):
    def spy_deliver(state, responses_df, *args):
        responses_df = materialize(responses_df)
        candidate_counts.extend(
            len(pickle.loads(row.body).rows) for row in responses_df.collect()
        )
        return deliver(state, responses_df, *args)

    candidate_counts = []
    matrix = np.random.default_rng(0).standard_normal((1500, 24))
    monkeypatch.setattr(tiles, "SUMMARISED_ROWS", 100)
    monkeypatch.setattr(tiles, "FEWEST_DISTRICTS", 6)
    monkeypatch.setattr(tiles, "deliver", spy_deliver)
    neighbours_df = neighbours.nearest_neighbours(
        make_point_table(spark, matrix), 20, tile_rows=100
    )
    assert (
        to_neighbour_lists(collect_rows(neighbours_df), 20)
        == plain.neighbour_lists(matrix, 20)[0]
    ).all()
    assert sum(candidate_counts) < 4 * 20 * len(matrix)


def test_larger_table_increases_hash_bucket_size_instead_of_bucket_count(
    spark, monkeypatch
):
    def spy_search_tables(*args):
        bucket_sizes.append(args[-1])
        return search_tables(*args)

    bucket_sizes = []
    search_tables = hashing.search_tables
    matrix = make_blobs([6400] * 2, 4, spread=2)[0]
    monkeypatch.setattr(hashing, "search_tables", spy_search_tables)
    neighbours_df = neighbours.nearest_neighbours(
        make_point_table(spark, matrix), 5, 0.95, 240
    ).filter("src < 300")
    expected = np.linalg.norm(matrix[:300, None] - matrix, axis=2).argsort(axis=1)[
        :, 1:6
    ]
    assert (
        to_neighbour_lists(collect_rows(neighbours_df), 5)[:, :, None]
        == expected[:, None]
    ).any(axis=2).mean() > 0.9
    assert set(bucket_sizes) == {100}
