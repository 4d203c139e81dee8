"""Brute-force reference implementations of the vector operators for in-memory matrices."""

import math

import numpy as np


def squared_distances(left, right):
    return np.array([((right - row) ** 2).sum(axis=1) for row in left]).reshape(
        len(left), len(right)
    )


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)


def standardize(matrix):
    is_constant = np.ptp(matrix, axis=0) == 0
    return np.where(
        is_constant,
        0,
        (matrix - matrix.mean(axis=0)) / np.where(is_constant, 1, matrix.std(axis=0)),
    )


def pca(matrix, max_components=32):
    """Return the projected rows, the explained variance per component and the total variance."""
    centered = matrix - matrix.mean(axis=0)
    n_components = min(max_components, len(matrix) - 1)
    _, singular_values, axes = np.linalg.svd(centered, full_matrices=False)
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:n_components]]
    )
    variances = singular_values**2 / (len(matrix) - 1)
    return (
        np.array([axes @ row for row in centered]),
        variances[:n_components],
        variances.sum(),
    )


def nearest(matrix, centers):
    distances = squared_distances(centers, matrix)
    return distances.argmin(axis=0), distances.min(axis=0)


def lloyd(matrix, centers):
    """Run Lloyd's algorithm until assignments converge and return the centers. Empty clusters keep their center."""
    labels = None
    for _ in range(300):
        labels, prev_labels = nearest(matrix, centers)[0], labels
        if np.array_equal(labels, prev_labels):
            break
        centers = np.array(
            [
                matrix[labels == c].mean(axis=0) if c in labels else center
                for c, center in enumerate(centers)
            ]
        )
    return centers


def kmeans(matrix, k, starts=10, seed=1):
    """Return the labels and inertia of the best fit across ``starts`` k-means++ initializations."""
    rng, fits = np.random.default_rng(seed), []
    for _ in range(starts):
        indices = []
        weights = np.full(len(matrix), np.inf)
        for _ in range(k):
            indices.append(
                rng.choice(
                    len(matrix),
                    p=weights / weights.sum() if indices and weights.any() else None,
                )
            )
            weights = np.minimum(
                weights, ((matrix - matrix[indices[-1]]) ** 2).sum(axis=1)
            )
        labels, d2 = nearest(matrix, lloyd(matrix, matrix[indices]))
        fits.append((labels, d2.sum()))
    return min(fits, key=lambda fit: fit[1])


def assigned_centroids(matrix, labels):
    centroids = {c: matrix[labels == c].mean(axis=0) for c in set(labels)}
    return np.array([centroids[c] for c in labels])


def inertia(matrix, labels):
    return ((matrix - assigned_centroids(matrix, labels)) ** 2).sum()


def estimate_mixture(matrix, shares, full):
    """M-step: estimate each component's weight, mean and covariance from the responsibilities in ``shares``."""
    components = []
    for resp in shares[shares.sum(axis=1) > 1e-9]:
        mean = np.average(matrix, axis=0, weights=resp)
        covariance = (resp * (matrix - mean).T) @ (
            matrix - mean
        ) / resp.sum() + 1e-6 * np.eye(len(mean))
        components.append(
            (resp.mean(), mean, covariance if full else np.diag(np.diag(covariance)))
        )
    return components


def mixture_responsibilities(matrix, components):
    """E-step: return each component's responsibility for each row, and the mean log-likelihood."""
    log_probs = []
    for weight, mean, covariance in components:
        sq_mahalanobis = (
            np.linalg.solve(covariance, (matrix - mean).T).T * (matrix - mean)
        ).sum(axis=1)
        log_probs.append(
            math.log(weight)
            - (np.linalg.slogdet(2 * np.pi * covariance)[1] + sq_mahalanobis) / 2
        )
    log_densities = np.logaddexp.reduce(log_probs, axis=0)
    return np.exp(log_probs - log_densities), log_densities.mean()


def one_hot(labels):
    return (np.unique(labels)[:, None] == labels).astype(float)


def mixture(matrix, k, full, starts=3):
    """Fit a Gaussian mixture and return the labels and mean log-likelihood of the best of ``starts`` EM runs."""
    fits = []
    for seed in range(starts):
        resp = one_hot(kmeans(matrix, k, 1, seed)[0])
        prev_loglik = -math.inf
        loglik = math.inf
        while abs(loglik - prev_loglik) >= 1e-3:
            prev_loglik, (resp, loglik) = loglik, mixture_responsibilities(
                matrix, estimate_mixture(matrix, resp, full)
            )
        fits.append((resp.argmax(axis=0), loglik))
    return max(fits, key=lambda fit: fit[1])


def neighbour_lists(matrix, count):
    """Return each row's nearest neighbours (excluding itself, ties broken by lowest index) and the distance matrix."""
    distances = squared_distances(matrix, matrix)
    np.fill_diagonal(distances, np.inf)
    return distances.argsort(axis=1, kind="stable")[
        :, : min(count, len(matrix) - 1)
    ], np.sqrt(distances)


def knn_adjacency(matrix):
    """Return the weighted adjacency matrix of the symmetrized k-NN graph."""
    adjacency = np.zeros((len(matrix), len(matrix)))
    np.put_along_axis(
        adjacency, neighbour_lists(matrix, min(20, len(matrix) - 1) - 1)[0], 0.5, axis=1
    )
    return adjacency + adjacency.T


def laplacian(weights):
    return np.eye(len(weights)) - weights / np.sqrt(
        np.outer(weights.sum(axis=1), weights.sum(axis=1))
    )


def spectral_coordinates(weights):
    return np.linalg.eigh(laplacian(weights))[1] / np.sqrt(weights.sum(axis=1))[:, None]


def mean_normalized_cut(weights, labels):
    return np.mean(
        [
            1 - weights[labels == c][:, labels == c].sum() / weights[labels == c].sum()
            for c in set(labels)
        ]
    )


def components(adjacency):
    """Label each node with the lowest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def ward(matrix):
    """Return the Ward linkage as (left row, right row, size, cost) tuples, merging the lowest-cost pair each step."""
    means = matrix.astype(np.float64)
    sizes = np.ones(len(matrix), dtype=int)
    merges = []
    costs = squared_distances(means, means) / 2
    costs[np.tril_indices(len(matrix))] = np.inf
    min_costs = costs.min(axis=1)
    for _ in range(len(matrix) - 1):
        left = min_costs.argmin()
        right = costs[left].argmin()
        size = sizes[left] + sizes[right]
        merges.append((left, right, size, costs[left, right]))
        means[left] += (means[right] - means[left]) * sizes[right] / size
        sizes[left], sizes[right] = size, 0
        is_stale = np.isfinite(min_costs) & (
            (costs[:, left] == min_costs) | (costs[:, right] == min_costs)
        )
        updated = np.where(
            sizes > 0,
            size * sizes / (size + sizes) * ((means - means[left]) ** 2).sum(axis=1),
            np.inf,
        )
        costs[:left, left], costs[left, left + 1 :] = (
            updated[:left],
            updated[left + 1 :],
        )
        costs[right] = costs[:, right] = min_costs[right] = np.inf
        min_costs = np.minimum(min_costs, costs[:, left])
        min_costs[is_stale] = costs[is_stale].min(axis=1)
    return merges


def ward_cut(merges, k):
    """Cut the dendrogram at ``k`` clusters and label each row with the lowest row index in its cluster."""
    labels = np.arange(len(merges) + 1)
    for left, right, _, _ in merges[: len(labels) - k]:
        labels[labels == right] = left
    return labels


def silhouette(matrix, labels):
    """Return the mean silhouette coefficient, or None unless there are 2 to N - 1 clusters."""
    membership = one_hot(labels)
    if not 2 <= len(membership) < len(matrix):
        return None
    sizes, scores = membership.sum(axis=1), []
    for row, cluster in zip(matrix, membership.argmax(axis=0)):
        dist_sums = membership @ np.linalg.norm(matrix - row, axis=1)
        intra = dist_sums[cluster] / max(1, sizes[cluster] - 1)
        inter = np.delete(dist_sums / sizes, cluster).min()
        scores.append(
            0
            if sizes[cluster] == 1 or intra == inter
            else (inter - intra) / max(intra, inter)
        )
    return float(np.mean(scores))


def layout_rank_error(matrix, embedding):
    """Return the trustworthiness penalty: total input-space rank in excess of 10 over each row's embedded 10-NN."""
    neighbours = neighbour_lists(matrix, len(matrix))[0]
    ranks = np.zeros((len(matrix), len(matrix)), dtype=np.int32)
    np.put_along_axis(ranks, neighbours, np.arange(1, len(matrix)), axis=1)
    return np.maximum(
        np.take_along_axis(ranks, neighbour_lists(embedding, 10)[0], axis=1) - 10, 0
    ).sum()


def neighbour_preservation(matrix, embedding):
    """Return the mean fraction of each row's 10 nearest neighbours that are preserved in the embedding."""
    input_knn, embedded_knn = (
        neighbour_lists(points, 10)[0] for points in (matrix, embedding)
    )
    return (input_knn[:, :, None] == embedded_knn[:, None, :]).any(axis=2).mean()


def exact_tsne_2d(matrix, perplexity=50, steps=1000):
    """Compute a 2D embedding using exact (all-pairs) t-SNE."""
    n_rows = len(matrix)
    d2 = squared_distances(matrix, matrix) + np.diag(np.full(len(matrix), 1e9))
    d2 = d2 - d2.min(axis=1, keepdims=True)
    beta = np.ones((n_rows, 1))
    for search_step in range(30):
        conditional_p = np.exp(-beta * d2) + 1e-300
        conditional_p /= conditional_p.sum(axis=1, keepdims=True)
        entropy_too_high = -(conditional_p * np.log(conditional_p)).sum(
            axis=1, keepdims=True
        ) > math.log(perplexity)
        beta *= np.exp(np.where(entropy_too_high, 8, -8) / 2**search_step)
    joint_p, embedding = (conditional_p + conditional_p.T) / (2 * n_rows), 1e-4 * pca(
        matrix, 2
    )[0]
    velocity = np.zeros_like(embedding)
    gains = np.ones_like(embedding)
    for step in range(steps):
        dx, dy = (np.subtract.outer(axis, axis) for axis in embedding.T)
        kernel = 1 / (1 + dx**2 + dy**2) - np.eye(n_rows)
        forces = ((10 if step < 250 else 1) * joint_p - kernel / kernel.sum()) * kernel
        gradient = 4 * (
            forces.sum(axis=1, keepdims=True) * embedding - forces @ embedding
        )
        gains = np.where(velocity * gradient < 0, gains + 0.2, gains * 0.8).clip(0.01)
        velocity = (0.5 if step < 250 else 0.8) * velocity - max(
            50, n_rows / 40
        ) * gains * gradient
        embedding = embedding + velocity
    return embedding
