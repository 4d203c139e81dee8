from collections import Counter

import numpy as np
import pytest

from pixflock.queries import clustering, streams
from tests import laws
from tests import plain_vectors as plain
from tests.helpers import (
    assert_close,
    assert_same_rows,
    class_count,
    column,
    group_rows,
    order_by_ids,
)


def get_sampled_rows(folder, query):
    """Return the rows, ordered by slot, and their vector table indices for each of the 20 initializations."""
    by_start = group_rows(folder.run(query), "start")
    data = folder.vectors
    assert set(by_start) == set(range(20))
    starts = [order_by_ids(rows, "slot", range(data.k)) for rows in by_start.values()]
    return [(rows, [data.ids.index(row.image_id) for row in rows]) for rows in starts]


def assert_uniform_mean(shares):
    assert abs(np.mean(shares) - 0.5) <= 1.2 / len(shares) ** 0.5


def test_random_init_samples_distinct_rows_uniformly(folder):
    matrix, quantiles = folder.vectors.matrix, []
    for rows, indices in get_sampled_rows(folder, clustering.seed_random):
        assert len(set(indices)) == len(indices)
        assert (column(rows, "center") == matrix[indices]).all()
        quantiles += [(idx + 0.5) / len(matrix) for idx in indices]
    assert_uniform_mean(quantiles)


def test_kmeanspp_init_weights_samples_by_squared_distance(folder):
    matrix, quantiles = folder.vectors.matrix, []
    for rows, indices in get_sampled_rows(folder, clustering.seed_kmeanspp):
        assert rows[0].d2 is None
        for slot in range(1, len(rows)):
            weights = plain.nearest(matrix, matrix[indices[:slot]])[1]
            seed_d2 = weights[indices[slot]]
            assert seed_d2 > 0 and rows[slot].d2 == pytest.approx(seed_d2)
            quantiles.append(
                (
                    weights[weights < seed_d2].sum()
                    + weights[weights == seed_d2].sum() / 2
                )
                / weights.sum()
            )
    assert_uniform_mean(quantiles)


def test_update_centroids_recomputes_means_and_reseeds_empty_clusters(folder):
    data = folder.vectors
    stored_centers = folder.centers
    nearest = plain.nearest(data.matrix, stored_centers.matrix)[0]
    rows = order_by_ids(
        folder.run(clustering.update_centroids), "center_id", stored_centers.ids
    )
    for idx, row in enumerate(rows):
        members = data.matrix[nearest == idx]
        assert row.n == len(members)
        if row.n:
            assert_close(row.center, members.mean(axis=0))
            assert_close(
                row.shift,
                np.linalg.norm(members.mean(axis=0) - stored_centers.matrix[idx]),
            )
            assert row.restart_image_id is None
        else:
            assert (
                row.center is None
                and row.shift is None
                and row.restart_image_id in data.ids
            )
    restart_ids = [row.restart_image_id for row in rows if not row.n]
    assert restart_ids and len(set(restart_ids)) == len(restart_ids)


def test_kmeans_with_restarts(folder):
    data = folder.vectors
    rows = order_by_ids(folder.run(clustering.kmeans_clusters), "image_id", data.ids)
    clusters = column(rows, "cluster")
    laws.assert_kmeans(data.matrix, clusters, data.k)
    assert_close(
        column(rows, "d2"),
        ((data.matrix - plain.assigned_centroids(data.matrix, clusters)) ** 2).sum(
            axis=1
        ),
        1e-6,
    )


def test_kmeans_fit_predict_fits_on_training_rows_only(folder):
    data = folder.vectors
    rows = order_by_ids(folder.run(clustering.kmeans_fit_predict), "image_id", data.ids)
    is_train = column(data.rows, "split") == "train"
    clusters = column(rows, "cluster")
    k = class_count(column(data.rows, "label")[is_train])
    assert (column(rows, "is_train") == is_train).all()
    laws.assert_kmeans(data.matrix[is_train], clusters[is_train], k)
    nearest, d2 = plain.nearest(
        data.matrix,
        [data.matrix[is_train & (clusters == c)].mean(axis=0) for c in range(k)],
    )
    assert (clusters == nearest).all()
    assert_close(column(rows, "d2"), d2, 1e-6)


def test_kmeans_refit_matches_lloyd_reference(folder):
    matrix = folder.vectors.matrix
    rows = order_by_ids(
        folder.run(clustering.kmeans_refit), "center_id", folder.centers.ids
    )
    centers = plain.lloyd(matrix, folder.centers.matrix)
    nearest, d2 = plain.nearest(matrix, centers)
    assert_close(column(rows, "center"), centers)
    assert (column(rows, "n") == np.bincount(nearest, minlength=len(rows))).all()
    assert_close(column(rows, "inertia"), np.bincount(nearest, d2, len(rows)))


def test_embedding_cluster_label_distribution(folder):
    data = folder.usable("embeddings", 64, "vec_id", "embedding")
    matrix = plain.normalize_rows(data.matrix)
    clusters = plain.nearest(matrix, plain.lloyd(matrix, matrix[: data.k]))[0]
    pairs = [pair for pair in zip(clusters, data.labels) if pair[1] is not None]
    sizes = Counter(cluster for cluster, _ in pairs)
    expected = [
        (cluster, label, n, n / sizes[cluster])
        for (cluster, label), n in Counter(pairs).items()
    ]
    assert_same_rows(folder.run(clustering.embedding_cluster_makeup), expected)


def test_streaming_kmeans_processes_each_vector_once(folder):
    matrix = folder.usable("vector_changes", 32, "change_id").matrix
    rows = order_by_ids(
        folder.run(streams.stream_kmeans), "center_id", folder.centers.ids
    )
    centers = column(rows, "center")
    counts = column(rows, "n_seen")
    assert counts.sum() == len(matrix)
    assert_close(np.average(centers, axis=0, weights=counts), matrix.mean(axis=0))
    assert (centers[counts == 0] == folder.centers.matrix[counts == 0]).all()
    batch_centers = plain.lloyd(matrix, folder.centers.matrix)
    assert (
        plain.nearest(matrix, centers)[1].sum()
        <= 1.2 * plain.nearest(matrix, batch_centers)[1].sum()
    )


@pytest.mark.parametrize("full", [False, True])
def test_gmm_converges_to_high_likelihood_fit(folder, full):
    data = folder.vectors
    rows = order_by_ids(
        folder.run(clustering.gmm_full_fit if full else clustering.gmm_diag_fit),
        "component",
        range(data.k),
    )
    covariances = [
        np.reshape(row.covariance, (32, 32)) if full else np.diag(row.variances)
        for row in rows
    ]
    assert all(
        (cov == cov.T).all() and np.linalg.eigvalsh(cov).min() >= 0.999e-6
        for cov in covariances
    )
    assert column(rows, "weight").sum() == pytest.approx(1)
    resp, log_likelihood = plain.mixture_responsibilities(
        data.matrix, zip(column(rows, "weight"), column(rows, "mean"), covariances)
    )
    assert_close(column(rows, "log_likelihood"), log_likelihood, 1e-6)
    assert (
        column(rows, "n") == np.bincount(resp.argmax(axis=0), minlength=data.k)
    ).all()
    assert (
        plain.mixture_responsibilities(
            data.matrix, plain.estimate_mixture(data.matrix, resp, full)
        )[1]
        - log_likelihood
        < 0.05
    )
    if len(data.ids) >= 500:
        assert log_likelihood >= plain.mixture(data.matrix, data.k, full)[1] - (
            6 if full and len(data.ids) < 5000 else 1.5
        )


def test_gmm_clusters_match_fitted_model(folder):
    data = folder.vectors
    components = order_by_ids(
        folder.run(clustering.gmm_diag_fit), "component", range(data.k)
    )
    resp, _ = plain.mixture_responsibilities(
        data.matrix,
        [(row.weight, row.mean, np.diag(row.variances)) for row in components],
    )
    rows = order_by_ids(folder.run(clustering.gmm_clusters), "image_id", data.ids)
    assert (column(rows, "cluster") == resp.argmax(axis=0)).all()


def test_approximate_neighbours_have_high_recall(folder):
    data = folder.vectors
    exact_neighbours, distances = plain.neighbour_lists(data.matrix, 20)
    by_image = group_rows(folder.run(clustering.approx_neighbours), "image_id")
    hits = []
    assert sorted(by_image) == data.ids
    for idx, image_id in enumerate(data.ids):
        rows = order_by_ids(
            by_image[image_id], "rank", range(1, exact_neighbours.shape[1] + 1)
        )
        actual = [(row.distance, row.neighbour_id) for row in rows]
        exact_distances = distances[
            idx, np.searchsorted(data.ids, column(rows, "neighbour_id"))
        ]
        assert actual == sorted(set(actual))
        assert_close(column(rows, "distance"), exact_distances)
        hits += list(exact_distances <= distances[idx, exact_neighbours[idx, -1]])
    assert np.mean(hits) >= 0.93


def test_knn_graph_connected_components(folder):
    ids = np.array(folder.vectors.ids)
    weights = plain.knn_adjacency(folder.vectors.matrix)
    columns = [ids]
    for roots in (plain.components(weights > 0), plain.components(weights == 1)):
        columns += [ids[roots], np.bincount(roots)[roots]]
    assert_same_rows(folder.run(clustering.graph_components), list(zip(*columns)))


def test_spectral_embedding_uses_smallest_eigenpairs(folder):
    data = folder.vectors
    weights = plain.knn_adjacency(folder.vectors.matrix)
    by_component = group_rows(folder.run(clustering.spectral_embedding), "component")
    assert sorted(by_component) == list(range(data.k))
    columns = [
        order_by_ids(by_component[component], "image_id", data.ids)
        for component in range(data.k)
    ]
    assert all(len(set(column(rows, "eigenvalue"))) == 1 for rows in columns)
    coordinates = np.transpose([column(rows, "coordinate") for rows in columns])
    laws.assert_eigenvectors(
        weights, np.array([rows[0].eigenvalue for rows in columns]), coordinates
    )


def test_spectral_clusters_graph_cut_quality(folder):
    data = folder.vectors
    rows = order_by_ids(folder.run(clustering.spectral_clusters), "image_id", data.ids)
    laws.assert_spectral(data.matrix, {data.k: column(rows, "cluster")})


def test_ward_tree_matches_reference(folder):
    ids = folder.vectors.ids
    expected = [
        (ids[right], ids[left], size, cost)
        for left, right, size, cost in plain.ward(folder.vectors.matrix)
    ]
    assert_same_rows(folder.run(clustering.ward_tree), expected)


def test_ward_clusters_match_reference(folder):
    data = folder.vectors
    clusters = plain.ward_cut(plain.ward(data.matrix), data.k)
    expected = zip(
        data.ids,
        data.labels,
        np.array(data.ids)[clusters],
        np.bincount(clusters)[clusters],
    )
    assert_same_rows(folder.run(clustering.ward_clusters), list(expected))


def test_approximate_ward_cuts_are_nested_and_compact(folder):
    data = folder.vectors
    cuts = group_rows(folder.run(clustering.approx_ward_cuts), "k")
    assert sorted(cuts) == [5, 10, 15, 20, 25]
    laws.assert_near_ward(
        data.matrix,
        {
            k: column(order_by_ids(rows, "image_id", data.ids), "cluster")
            for k, rows in cuts.items()
        },
    )
