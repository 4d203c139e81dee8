"""Nearest-neighbour search kernels for a single block of rows.

Candidates are prefiltered with a float32 matrix product, using a margin that covers its rounding error.
Candidates within the margin are re-ranked using float64 differences. Results are therefore exact and
independent of how rows are batched, with ties broken by lowest index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_VALUES = 1 << 19
# Up to this many centres, building a nearest-centre mask is faster than argmin.
SMALL_K_THRESHOLD = 64


def chunks(count: int, values_per_item: int) -> Iterator[slice]:
    """Split ``count`` items into slices small enough for temporary arrays to fit in the CPU cache."""
    step = max(1, CHUNK_VALUES // max(1, values_per_item))
    return (slice(start, min(start + step, count)) for start in range(0, count, step))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def downcast_if_lossless(matrix: np.ndarray) -> np.ndarray:
    """Downcast the matrix to float32 if no value changes, which halves the shuffle size."""
    with np.errstate(over="ignore"):
        downcast = matrix.astype(np.float32)
    return downcast if (downcast == matrix).all() else matrix


def robust_center(matrix: np.ndarray) -> np.ndarray:
    """Return the per-column median of a row sample, an outlier-robust origin that limits precision loss in products."""
    sample = np.sort(matrix[:: max(1, len(matrix) // 16)], axis=0)
    return sample[len(sample) // 2]


def squared_distances(
    left: np.ndarray, right: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Rounding can make near-zero values negative."""
    return _product(*_widened(left, right, dtype))


def iter_distance_chunks(
    left: np.ndarray, right: np.ndarray, values_per_item: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield float32 :func:`squared_distances` for :func:`chunks` of left rows.

    The output buffer is reused, so each chunk overwrites the previous one.
    """
    (left, right), buffer = _widened(left, right, np.float32), None
    for chunk in chunks(len(left), values_per_item):
        with np.errstate(over="ignore", invalid="ignore"):
            buffer = np.matmul(
                left[chunk],
                right.T,
                out=None if buffer is None else buffer[: chunk.stop - chunk.start],
            )
        yield chunk, buffer


def nearest_mask(matrix: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Return ``mask[model, centre, row]`` marking each row's nearest centre, for a stack of equal-sized centre sets."""
    return next(nearest_masks(matrix, [models]))


def nearest_masks(
    matrix: np.ndarray, model_stacks: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the :func:`nearest_mask` for each model stack, preprocessing the rows only once."""
    _, aug_rows = _widened(matrix[:0], matrix, np.float32)
    for models in model_stacks:
        n_models, k, n_dims = models.shape
        aug_centers, _ = _widened(models.reshape(-1, n_dims), matrix[:0], np.float32)
        approx = _product(aug_centers, aug_rows).reshape(n_models, k, -1)
        mask = ~(approx > _add_error_margin(approx.min(axis=1), matrix)[:, None, :])
        candidate_counts = np.add.reduce(
            mask.view(np.uint8), axis=1, dtype=np.min_scalar_type(k)
        )
        tied_models, tied_rows = np.nonzero(candidate_counts > 1)
        for chunk in chunks(len(tied_rows), k * n_dims):
            model, row = tied_models[chunk], tied_rows[chunk]
            tie, center = np.nonzero(mask[model, :, row])
            exact = np.full((len(row), k), np.inf)
            exact[tie, center] = squared_norms(
                models[model[tie], center] - matrix[row[tie]]
            )
            mask[model, :, row] = False
            mask[model, exact.argmin(axis=1), row] = True
        yield mask


def nearest_indices(
    matrix: np.ndarray, models: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the index of every row's nearest centre for each centre set, preprocessing the rows only once."""
    _, aug_rows = _widened(matrix[:0], matrix, np.float32)
    for centers in models:
        (aug_centers, _), labels = _widened(centers, matrix[:0], np.float32), np.empty(
            len(matrix), dtype=np.int64
        )
        for chunk in chunks(len(matrix), len(centers)):
            approx = _product(aug_rows[chunk], aug_centers)
            labels[chunk] = approx.argmin(axis=1)
            best = np.arange(len(approx)), labels[chunk]
            bounds, approx[best] = (
                _add_error_margin(approx[best], matrix[chunk]),
                np.inf,
            )
            tied_rows, approx[best] = (
                np.flatnonzero(~(approx.min(axis=1) > bounds)),
                -np.inf,
            )
            for row in (
                tied_rows[tie_chunk]
                for tie_chunk in chunks(len(tied_rows), centers.size)
            ):
                tie, center = np.nonzero(~(approx[row] > bounds[row, None]))
                exact = np.full((len(row), len(centers)), np.inf)
                exact[tie, center] = squared_norms(
                    centers[center] - matrix[chunk.start + row[tie]]
                )
                labels[chunk.start + row] = exact.argmin(axis=1)
        yield labels


def nearest_center(
    matrix: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centre and the squared distance to it."""
    labels = np.empty(len(matrix), dtype=np.int64)
    for chunk in chunks(len(matrix), len(centers)):
        if len(centers) > SMALL_K_THRESHOLD:
            labels[chunk] = next(nearest_indices(matrix[chunk], [centers]))
            continue
        nearest, rows = np.divmod(
            np.flatnonzero(nearest_mask(matrix[chunk], centers[None])),
            chunk.stop - chunk.start,
        )
        labels[chunk.start + rows] = nearest
    return labels, squared_norms(matrix - centers[labels])


def closest_rows(
    queries: np.ndarray,
    corpus: np.ndarray,
    count: int,
    max_costs: np.ndarray | None = None,
    own: np.ndarray | None = None,
    sizes: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's ``count`` nearest neighbours as (query index, corpus index, cost), sorted by query and cost.

    The cost is the squared distance, or Ward's merge cost if the cluster ``sizes`` of both sides are given.
    Neighbours above a query's entry in ``max_costs`` are excluded, as is the self-match whose index is in ``own``.
    """
    origin = robust_center(queries)
    centered = queries - origin
    centered_corpus = corpus - origin
    matches = [(np.arange(0), np.arange(0), np.empty(0))]
    candidates = np.arange(len(corpus))
    stops = np.full(len(queries), len(corpus))
    if max_costs is not None and own is None:
        sq_radii = (
            max_costs
            if sizes is None
            else max_costs / ward_factor(sizes[0], sizes[1].min())
        )
        candidates, stops = _prune_by_radius(centered, centered_corpus, sq_radii)
    weights = None if sizes is None else (sizes[0], sizes[1][candidates])
    bounds = (
        np.full(len(queries), np.inf)
        if max_costs is None
        else max_costs / (1.0 if sizes is None else sizes[0])
    )
    bounds = _add_error_margin(bounds, centered)
    for rows, approx in _iter_approx_costs(
        *_widened(centered, centered_corpus[candidates], np.float32), weights, stops
    ):
        if own is not None:
            approx[np.arange(len(rows)), own[rows]] = np.inf
        min_costs = approx.min(axis=1)
        in_range = ~(min_costs > bounds[rows])
        if not in_range.any():
            continue
        if not in_range.all():
            rows = rows[in_range]
            approx = approx[in_range]
            min_costs = min_costs[in_range]
        thresholds = (
            min_costs if count == 1 else _top_k_thresholds(approx, count, bounds[rows])
        )
        candidate_mask = ~(
            approx
            > np.fmin(bounds[rows], _add_error_margin(thresholds, centered[rows]))[
                :, None
            ]
        )
        query, partner = np.divmod(np.flatnonzero(candidate_mask), approx.shape[1])
        query, partner = rows[query], candidates[partner]

        cost = np.empty(len(query))
        for chunk in chunks(len(query), queries.shape[1]):
            cost[chunk] = squared_norms(queries[query[chunk]] - corpus[partner[chunk]])
        if sizes is not None:
            cost *= ward_factor(sizes[0][query], sizes[1][partner])
        is_valid = (
            np.ones(len(query), dtype=bool)
            if max_costs is None
            else cost <= max_costs[query]
        )
        if own is not None:
            is_valid &= partner != own[query]
        matches.append(
            _top_k_per_query(query[is_valid], partner[is_valid], cost[is_valid], count)
        )
    query, partner, cost = map(np.concatenate, zip(*matches))
    order = query.argsort(kind="stable")
    return query[order], partner[order], cost[order]


def knn_distance_bounds(
    matrix: np.ndarray,
    other_blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    count: int,
) -> np.ndarray:
    """Return an upper bound on each row's squared distance to its ``count``-th nearest neighbour.

    Neighbours come from the other rows of ``matrix`` and from ``other_blocks``, which pairs each extra matrix with
    the indices of the rows to compare against it. The bound is infinite for rows with too few neighbours.
    """
    origin = robust_center(matrix)
    n_groups = max(2 * count, 64)
    centered = matrix - origin
    top_k = np.full((len(matrix), count + 1), np.inf, np.float32)
    for corpus, rows in [(matrix, np.arange(len(matrix))), *other_blocks]:
        left, right = _widened(centered[rows], corpus - origin, np.float32)
        for chunk in chunks(len(rows), len(right)):
            minima = _group_minima(_product(left[chunk], right), n_groups)
            merged = np.hstack(
                [top_k[rows[chunk]], np.where(np.isfinite(minima), minima, np.inf)]
            )
            top_k[rows[chunk]] = np.partition(merged, count, axis=1)[:, : count + 1]
    return _add_error_margin(top_k.max(axis=1), centered).astype(np.float64)


def argsort_by_row(
    rows: np.ndarray, values: np.ndarray, ties: np.ndarray
) -> np.ndarray:
    """Faster equivalent of ``np.lexsort((ties, values, rows))`` for non-negative rows and non-negative 64-bit values.

    Sorts once on a packed key of the row and the value's high bits, and uses ``lexsort`` only for key collisions.
    """
    index_bits = len(rows).bit_length()
    row_bits = int(rows.max(initial=0)).bit_length()
    prefixes = (
        rows.astype(np.int64) << 63 - row_bits | values.view(np.int64) >> row_bits
    ) >> index_bits
    keys = np.sort(prefixes << index_bits | np.arange(len(rows)))
    order = keys & (1 << index_bits) - 1
    same_prefix = np.zeros(len(rows) + 1, bool)
    same_prefix[1:-1] = (keys[1:] ^ keys[:-1]) >> index_bits == 0
    positions = np.flatnonzero(same_prefix[1:] | same_prefix[:-1])
    collisions = order[positions]
    order[positions] = collisions[
        np.lexsort((ties[collisions], values[collisions], rows[collisions]))
    ]
    return order


def ward_factor(left_sizes: np.ndarray, right_sizes: np.ndarray | int) -> np.ndarray:
    """Return the factor that converts the squared distance between two centroids into Ward's merge cost."""
    return left_sizes.astype(np.float64) * right_sizes / (left_sizes + right_sizes)


def _widened(
    left: np.ndarray, right: np.ndarray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Augment both matrices with two columns so that the dot products of their rows are squared distances."""
    aug_left, aug_right = (
        np.empty((len(matrix), matrix.shape[1] + 2), dtype) for matrix in (left, right)
    )
    with np.errstate(over="ignore", invalid="ignore"):
        aug_left[:, :-2], aug_left[:, -2], aug_left[:, -1] = (
            left,
            squared_norms(left),
            1,
        )
        aug_right[:, :-2], aug_right[:, -2], aug_right[:, -1] = (
            right,
            1,
            squared_norms(right),
        )
        aug_right[:, :-2] *= -2
    return aug_left, aug_right


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return left @ right.T


def _prune_by_radius(
    queries: np.ndarray, corpus: np.ndarray, sq_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ordered corpus indices and, per query, the length of the prefix that may be within its squared radius.

    Rows are ordered by their projection onto the axis from the query mean to the corpus mean. The projected
    distance is a lower bound on the true distance.
    """
    direction = corpus.mean(axis=0) - queries.mean(axis=0)
    norm = np.sqrt(squared_norms(direction))
    if not 1e-100 < norm < 1e100:
        return np.arange(len(corpus)), np.full(len(queries), len(corpus))
    direction /= norm
    lower_bounds = corpus @ direction - 1e-9 * np.sqrt(squared_norms(corpus))
    upper_bounds = (
        queries @ direction
        + 1e-9 * np.sqrt(squared_norms(queries))
        + (1 + 1e-9) * np.sqrt(sq_radii.clip(0))
    )
    order = lower_bounds.argsort()
    stops = lower_bounds[order].searchsorted(upper_bounds, side="right")
    return order[: stops.max()], stops


def _iter_approx_costs(
    left: np.ndarray,
    right: np.ndarray,
    sizes: tuple[np.ndarray, np.ndarray] | None,
    stops: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sorted left indices with their approximate costs to at least the first ``stops`` right rows.

    Only the b/(a+b) term of Ward's factor is applied: it is below 1, so it cannot amplify the rounding error. When
    many left rows share the same size a, it is applied to the right rows instead of to every pair.
    """

    def iter_products(row_mask: np.ndarray, right_matrix: np.ndarray):
        order = np.flatnonzero(row_mask)[stops[row_mask].argsort(kind="stable")]
        for chunk in chunks(len(order), min(len(right_matrix), CHUNK_VALUES // 64)):
            rows = np.sort(order[chunk])
            yield rows, _product(left[rows], right_matrix[: stops[rows].max()])

    pending = stops > 0
    if sizes is None:
        yield from iter_products(pending, right)
        return
    left_sizes, right_sizes = (side.astype(np.float32) for side in sizes)
    unique_sizes, counts = np.unique(left_sizes[pending], return_counts=True)
    for size in unique_sizes[counts > right.shape[1]]:
        yield from iter_products(
            pending & (left_sizes == size),
            right * (right_sizes / (size + right_sizes))[:, None],
        )
        pending &= left_sizes != size
    for rows, approx in iter_products(pending, right):
        approx *= right_sizes[: approx.shape[1]] / (
            left_sizes[rows, None] + right_sizes[: approx.shape[1]]
        )
        yield rows, approx


def _top_k_thresholds(costs: np.ndarray, count: int, bounds: np.ndarray) -> np.ndarray:
    """Return an upper bound on each row's ``count``-th smallest cost, or infinity if ``bounds`` prunes enough."""
    costs = _group_minima(costs, max(8 * count, 256))
    thresholds = np.full(len(costs), np.inf, np.float32)
    rows_to_prune = np.flatnonzero(
        np.add.reduce(~(costs > bounds[:, None]), axis=1, dtype=np.int32) > count + 8
    )
    if len(rows_to_prune):
        thresholds[rows_to_prune] = np.partition(
            costs[rows_to_prune], count - 1, axis=1
        )[:, count - 1]
    return thresholds


def _group_minima(costs: np.ndarray, groups: int) -> np.ndarray:
    """Reduce each row to the minima of disjoint column groups, shrinking the top-k input without repeating entries."""
    group_size = costs.shape[1] // groups
    return (
        costs[:, : group_size * groups]
        .reshape(len(costs), group_size, groups)
        .min(axis=1)
        if group_size > 1
        else costs
    )


def _add_error_margin(sq_dists: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Pad ``sq_dists`` by each row's float32 rounding error bound so that prefiltering never drops a true match."""
    tolerance = 8 * (rows.shape[1] + 4) * float(np.finfo(np.float32).eps)
    with np.errstate(over="ignore", invalid="ignore"):
        return (
            sq_dists + tolerance * (squared_norms(rows) + np.abs(sq_dists)) + 1e-35
        ).astype(np.float32)


def _top_k_per_query(
    query: np.ndarray, partner: np.ndarray, cost: np.ndarray, count: int
):
    """Keep each query's ``count`` lowest-cost pairs. The input must be sorted by query."""
    order = argsort_by_row(query, cost, partner)
    order = np.append(
        order[:count],
        order[count:][query[count:] != query[: max(0, len(query) - count)]],
    )
    return query[order], partner[order], cost[order]
