import numpy as np
import pytest

from pixflock.functions import distances
from pixflock.operators import kmeans


@pytest.mark.parametrize("count", [1, 16])
@pytest.mark.parametrize(("gap", "share"), [(0, 1), (6, 0.5)])
def test_merge_costs_are_exact_when_out_of_range_rows_are_pruned(
    monkeypatch, count, gap, share
):
    def product_spy(left, right):
        pair_counts.append(len(left) * len(right))
        return left @ right.T

    pair_counts, rng = [], np.random.default_rng(0)
    queries, corpus = rng.integers(0, 8, (2, 900, 4)).astype(float)
    corpus[:, 0] += gap
    sizes = rng.geometric(0.6, (2, 900))
    limits = rng.choice([-1, 0, 1, 2.0], 900)
    monkeypatch.setattr(distances, "_product", product_spy)
    actual = distances.closest_rows(queries, corpus, count, limits, sizes=tuple(sizes))

    costs = ((queries[:, None] - corpus) ** 2).sum(axis=2) * distances.ward_factor(
        sizes[0][:, None], sizes[1]
    )
    lowest_cost_pairs = [
        (i, j, row[j])
        for i, row in enumerate(costs)
        for j in row.argsort(kind="stable")[:count]
    ]
    assert list(zip(*actual)) == [
        pair for pair in lowest_cost_pairs if pair[2] <= limits[pair[0]]
    ]
    assert 0 < sum(pair_counts) <= share * costs.size


def test_cluster_sums_prepares_block_once_for_all_inits_and_breaks_ties_by_lowest_index(
    monkeypatch,
):
    def widened_spy(left, right, dtype):
        row_counts.append(len(right))
        return original_widened(left, right, dtype)

    rng = np.random.default_rng(0)
    row_counts = []
    original_widened = distances._widened
    matrix, initial_centers = (
        rng.integers(0, 3, shape).astype(float) for shape in [(2000, 5), (4, 300, 5)]
    )
    initial_centers[0] = initial_centers[0, 0]
    monkeypatch.setattr(distances, "_widened", widened_spy)
    for centers, sums in zip(
        initial_centers,
        kmeans._cluster_sums(matrix, [initial_centers]).reshape(4, 300, 7),
    ):
        membership = ((matrix[:, None] - centers) ** 2).sum(axis=2).argmin(
            axis=1
        ) == np.arange(300)[:, None]
        assert (sums[:, :5] == membership @ matrix).all() and (
            sums[:, 5] == membership.sum(axis=1)
        ).all()
    assert sum(row_counts) == len(matrix)


@pytest.mark.parametrize("scale", [1, 1e-30, 1e30])
def test_nearest_center_skips_masks_for_many_centers_and_resolves_ties_exactly(
    monkeypatch, scale
):
    rng = np.random.default_rng(0)
    matrix, centers = (
        scale * (1000 + rng.integers(0, 4, (count, 5))) for count in (3000, 200)
    )
    monkeypatch.setattr(distances, "nearest_mask", None)
    indices, squared_distances = distances.nearest_center(
        matrix.astype(float), centers.astype(float)
    )
    expected = distances.squared_norms(matrix[:, None] - centers)
    assert (indices == expected.argmin(axis=1)).all() and (
        squared_distances == expected.min(axis=1)
    ).all()


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_argsort_by_row_matches_lexsort_for_costs_one_ulp_apart(count):
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 40, count, np.int32)
    tie_breakers = rng.integers(-9, 9, count)
    costs = rng.choice(
        [0, 5e-324, 1, np.nextafter(1, 2), np.inf, *rng.random(99)], count
    )
    assert (
        distances.argsort_by_row(rows, costs, tie_breakers)
        == np.lexsort((tie_breakers, costs, rows))
    ).all()
