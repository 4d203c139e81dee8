"""Quality assertions for each clustering algorithm, invariant to permutations of the cluster labels."""

import numpy as np
import pytest

from tests import plain_vectors as plain


def assert_kmeans(matrix, clusters, k):
    """Assert that all clusters are used, assignments have converged, and inertia is close to a reference fit's."""
    assert set(clusters) <= set(range(k))
    assert len(set(clusters)) == min(k, len(np.unique(matrix + 0.0, axis=0)))
    centroids = plain.assigned_centroids(matrix, clusters)
    squared_distances = ((matrix - centroids) ** 2).sum(axis=1)
    assert (
        squared_distances
        <= plain.nearest(matrix, np.unique(centroids, axis=0))[1] + 1e-6
    ).all()
    assert (
        squared_distances.sum()
        <= (1.15 if len(matrix) >= 100 else 1.5) * plain.kmeans(matrix, k)[1] + 1e-9
    )
    assert_duplicates_share_cluster(matrix, clusters)


def assert_duplicates_share_cluster(matrix, clusters):
    assert len({(row.tobytes(), c) for row, c in zip(matrix, clusters)}) == len(
        {row.tobytes() for row in matrix}
    )


def assert_spectral(matrix, clusterings):
    """Assert that, for each k, all clusters are used and the normalized cut is close to an exact fit's."""
    weights = plain.knn_adjacency(matrix)
    coordinates = plain.spectral_coordinates(weights)
    for k, clusters in clusterings.items():
        assert set(clusters) == set(range(k))
        exact = plain.kmeans(coordinates[:, :k], k)[0]
        assert plain.mean_normalized_cut(
            weights, clusters
        ) <= 0.005 + 1.3 * plain.mean_normalized_cut(weights, exact)


def assert_near_ward(matrix, clusterings):
    """Assert that the clusterings are nested, use all clusters, and have inertia close to exact Ward linkage."""
    merges = plain.ward(matrix)
    for k, clusters in clusterings.items():
        assert set(clusters) == set(range(k))
        assert (
            plain.inertia(matrix, clusters)
            <= 1.1 * plain.inertia(matrix, plain.ward_cut(merges, k)) + 1e-9
        )
        for coarser in (other for other_k, other in clusterings.items() if other_k < k):
            assert len(set(zip(clusters, coarser))) == k


def assert_mixture_clusters(matrix, clusters, k, full):
    """Assert that a mixture estimated from the clusters reproduces nearly all of the assignments."""
    assert set(clusters) <= set(range(k))
    posteriors, _ = plain.mixture_responsibilities(
        matrix, plain.estimate_mixture(matrix, plain.one_hot(clusters), full)
    )
    assert np.mean(np.unique(clusters)[posteriors.argmax(axis=0)] == clusters) >= 0.95


def assert_eigenvectors(weights, eigenvalues, coordinates):
    """Assert that the coordinates, scaled by sqrt(degree), are the lowest orthonormal eigenvectors of the Laplacian."""
    laplacian = plain.laplacian(weights)
    vectors = coordinates * np.sqrt(weights.sum(axis=1))[:, None]
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(laplacian)[: len(eigenvalues)], abs=1e-3
    )
    assert vectors.T @ vectors == pytest.approx(np.eye(len(eigenvalues)), abs=1e-4)
    assert (
        np.linalg.norm(laplacian @ vectors - vectors * eigenvalues, axis=0).max()
        <= 1e-3
    )
