"""Weighted micro-clusters (Zhang, Ramakrishnan and Livny 1996) for pruning tiles in nearest-neighbour search.

In high dimensions, cluster members lie far from the centroid but have a small projection onto any one direction.
Each micro-cluster therefore stores both a radius and a *reach* towards every other micro-cluster: the maximum
projection of its members in that direction. How far a point projects beyond the reach towards its own
micro-cluster is a lower bound on its distance to all of those members.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pixflock.functions.distances import (
    chunks,
    nearest_center,
    squared_distances,
    squared_norms,
    ward_factor,
)

LLOYD_STEPS = 3
# Relative tolerance that covers floating-point rounding error in distances.
_ROUNDING_TOLERANCE = 1e-10


class MicroClusters(NamedTuple):
    """Micro-cluster summaries sorted by tile: weighted ``means``, ``radii`` and minimum member weight (``lightest``).

    ``reaches[a, b]`` is the maximum projection of the members of ``a`` from its centroid towards that of ``b``.
    """

    tiles: np.ndarray
    means: np.ndarray
    radii: np.ndarray
    lightest: np.ndarray
    reaches: np.ndarray | None = None

    @classmethod
    def of_tile(
        cls, tile: int, matrix: np.ndarray, sizes: np.ndarray, count: int
    ) -> MicroClusters:
        """Fit up to ``count`` micro-clusters with weighted k-means, assigning each row to its nearest centroid."""
        means = matrix[:: -(-len(matrix) // count)]
        for _ in range(LLOYD_STEPS):
            labels = nearest_center(matrix, means)[0]
            member_weights = (labels == np.unique(labels)[:, None]) * sizes
            means = member_weights @ matrix / member_weights.sum(axis=1, keepdims=True)
        labels, sq_dists = nearest_center(matrix, means)
        radii = np.zeros(len(means))
        min_weights = np.full(len(means), sizes.max())
        np.maximum.at(radii, labels, np.sqrt(sq_dists))
        np.minimum.at(min_weights, labels, sizes)
        return cls(np.full(len(means), tile), means, radii, min_weights)

    @classmethod
    def merged(cls, parts: list[MicroClusters]) -> MicroClusters:
        """Concatenate per-tile summaries in tile order, leaving ``reaches`` unset."""
        return cls(
            *map(
                np.concatenate,
                zip(
                    *(
                        part[:-1]
                        for part in sorted(parts, key=lambda part: part.tiles[0])
                    )
                ),
            )
        )

    def reaches_of(self, tile: int, matrix: np.ndarray) -> np.ndarray:
        """Compute one tile's rows of ``reaches`` from its member vectors."""
        first_label = self.tiles.searchsorted(tile)
        reaches = np.zeros((np.count_nonzero(self.tiles == tile), len(self.tiles)))
        for label, _, offsets, directions, _ in self._parts(tile, matrix):
            reaches[label - first_label] = np.maximum(
                reaches[label - first_label], (offsets @ directions.T).max(axis=0)
            )
        return reaches

    def may_reach(
        self,
        tile: int,
        matrix: np.ndarray,
        max_costs: np.ndarray,
        sizes: np.ndarray | None,
    ) -> dict:
        """Map each tile to a mask of the rows that may have a neighbour in it within their ``max_costs``.

        The cost is the squared distance, or Ward's merge cost if ``sizes`` is given. One matrix product prunes most
        micro-clusters for a whole chunk of rows; per-row bounds are computed only for the rest.
        """
        tiles, tile_idx = np.unique(self.tiles, return_inverse=True)
        candidate_mask = np.zeros((len(matrix), len(tiles)), bool)
        search_radii = (1 + 1e-9) * np.sqrt(
            max_costs
            / (1 if sizes is None else ward_factor(sizes, self.lightest.min()))
        )
        for label, rows, offsets, directions, center_dists in self._parts(tile, matrix):
            margins = center_dists * (1 - _ROUNDING_TOLERANCE) - self.reaches[:, label]
            with np.errstate(invalid="ignore"):
                search_extents = (
                    np.column_stack(
                        [offsets[:, :-1], offsets[:, -1] + search_radii[rows]]
                    )
                    @ directions.T
                )
            candidates = np.flatnonzero(~(search_extents.max(axis=0) < margins))

            centered = offsets[:, :-1]
            means = self.means[candidates] - self.means[label]
            sq_dists = squared_distances(centered, means) - _ROUNDING_TOLERANCE * (
                squared_norms(centered)[:, None] + squared_norms(means)
            )
            lower_bounds = np.maximum(
                margins[candidates] - offsets @ directions[candidates].T,
                np.sqrt(sq_dists.clip(0)) - self.radii[candidates],
            )
            costs = lower_bounds.clip(0) ** 2 * (
                1
                if sizes is None
                else ward_factor(sizes[rows, None], self.lightest[candidates])
            )
            candidate_tiles, tile_starts = np.unique(
                tile_idx[candidates], return_index=True
            )
            min_costs = np.minimum.reduceat(costs, tile_starts, axis=1)
            candidate_mask[np.ix_(rows, candidate_tiles)] = ~(
                min_costs * (1 - 1e-9) > max_costs[rows, None]
            )
        return dict(zip(tiles.tolist(), candidate_mask.T))

    def _parts(self, tile: int, matrix: np.ndarray) -> Iterator[tuple]:
        """Yield (label, row indices, offsets, directions, distances) for each chunk of a micro-cluster's rows.

        Offsets are relative to its centroid; directions and distances lead from there to every centroid. Offsets and
        directions have an extra tolerance column so that rounding never underestimates their dot products.
        """
        labels = (
            self.tiles.searchsorted(tile)
            + nearest_center(matrix, self.means[self.tiles == tile])[0]
        )
        for label in np.unique(labels):
            rows = np.flatnonzero(labels == label)
            deltas = self.means - self.means[label]
            center_dists = np.sqrt(squared_norms(deltas))
            center_dists[center_dists < 1e-100] = 0
            directions = np.column_stack(
                [
                    deltas / np.where(center_dists > 0, center_dists, np.inf)[:, None],
                    np.ones(len(deltas)),
                ]
            )
            for chunk in chunks(len(rows), 2 * len(deltas)):
                offsets = matrix[rows[chunk]] - self.means[label]
                offsets = np.column_stack(
                    [offsets, _ROUNDING_TOLERANCE * np.sqrt(squared_norms(offsets))]
                )
                yield label, rows[chunk], offsets, directions, center_dists
