"""Approximate the eigenvectors of a large graph by multilevel coarsening (Barnard and Simon 1994).

Each graph partition merges its nodes into a few aggregates by clustering random test vectors that have been
smoothed along the edges (Ron, Safro and Brandt 2011). The aggregates of neighboring partitions then form one
partition of the next level, until a single partition of bounded size remains. Its eigenvectors are prolonged,
level by level, from each aggregate to its nodes. Edge weights are pre-aggregated in each task before the shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pixflock.functions.distances import nearest_center, squared_norms
from pixflock.operators.messages import (
    MESSAGE_SCHEMA,
    Messages,
    address,
    serialize_messages,
    group_indices_by_value,
    deliver,
    relay,
    split_addresses,
)
from pixflock.storage import materialize
from pixflock.tasks import map_rows

PART_SCHEMA = "space string, tile int, part binary"
_LABELS_SCHEMA = "aggregates binary, served binary"
# Maximum number of nodes in a coarse partition, and of fine partitions merged into it.
PART_NODES, MERGED_PARTS = 1024, 32
TEST_VECTORS = 16
AVERAGING_STEPS = 8
LLOYD_STEPS = 4


class GraphPartition(NamedTuple):
    """A partition of ``size`` nodes, with edges from local indices ``rows`` to the addresses in ``ends``.

    Each edge is stored at only one endpoint. If set, ``served`` maps each other partition to the local rows it
    has edges to, and remote endpoints are indices into the target partition's ``served`` rows.
    """

    size: int
    rows: np.ndarray
    ends: np.ndarray
    weights: np.ndarray
    served: Mapping[int, np.ndarray] | None = None


def approximate_eigenvectors(
    partitions: DataFrame, tiles: Mapping[str, np.ndarray], width: int, num_tasks: int
) -> DataFrame:
    """Approximate up to ``width`` of the lowest eigenvectors, as one message per partition with a row per node.

    ``tiles`` maps each space to its ascending partition ids. A coarse partition reuses its first fine partition's id.
    """
    groups = {
        space: np.array_split(tile_ids, -(-len(tile_ids) // MERGED_PARTS))
        for space, tile_ids in tiles.items()
    }
    aggregated = materialize(
        map_rows(
            partitions,
            partial(_aggregate, groups=groups),
            f"{PART_SCHEMA}, {_LABELS_SCHEMA}",
        )
    )
    labels = aggregated.drop("part")
    edges = map_rows(
        aggregated,
        lambda row: serialize_messages(row["tile"], _send_edges_to_targets(row)),
        MESSAGE_SCHEMA,
    )
    edges = relay(labels, edges, _send_to_coarse_partition, num_tasks)
    coarse_partitions = materialize(
        deliver(
            labels.select("space", "tile"),
            edges,
            _build_coarse_partition,
            f"{PART_SCHEMA}, finer binary",
            num_tasks,
        )
    )

    coarse_tiles = {
        space: np.array([group[0] for group in space_groups])
        for space, space_groups in groups.items()
        if len(space_groups) > 1
    }
    needs_coarsening = col("space").isin(list(coarse_tiles))
    vectors = map_rows(
        coarse_partitions.filter(~needs_coarsening),
        partial(_solve_coarsest_level, width=width),
        MESSAGE_SCHEMA,
    )
    if coarse_tiles:
        coarse_vectors = approximate_eigenvectors(
            coarse_partitions.filter(needs_coarsening).drop("finer"),
            coarse_tiles,
            width,
            num_tasks,
        )
        vectors = vectors.union(
            relay(
                coarse_partitions.filter(needs_coarsening).drop("part"),
                coarse_vectors,
                _prolong_eigenvectors,
                num_tasks,
            )
        )
    return vectors


def _aggregate(row: dict, groups: Mapping[str, list[np.ndarray]]):
    """Add the address of each node's aggregate in the next level."""
    group = next(group for group in groups[row["space"]] if row["tile"] <= group[-1])
    part = pickle.loads(row["part"])
    max_aggregates = PART_NODES // len(group)
    coarse_rows = group.searchsorted(row["tile"]) * max_aggregates + _cluster(
        _smooth_random_vectors(part, row["tile"]), max_aggregates
    )
    yield {
        **row,
        "aggregates": address(group[0], coarse_rows).tobytes(),
        "served": pickle.dumps(part.served or {}),
    }


def _smooth_random_vectors(part: GraphPartition, tile: int) -> np.ndarray:
    """Smooth random test vectors with a few lazy random-walk steps.

    Remote endpoints are included, so local nodes that share a remote neighbor are coupled.
    """
    nodes = np.append(address(tile, np.arange(part.size)), part.ends)
    nodes, node_indices = np.unique(nodes, return_inverse=True)
    local_nodes = node_indices[: part.size]
    endpoints = node_indices[part.size :]
    targets = np.append(local_nodes[part.rows], endpoints)
    sources = np.append(endpoints, local_nodes[part.rows])
    weights = (
        np.tile(part.weights, 2)
        / np.bincount(targets, np.tile(part.weights, 2))[targets]
    )
    values = np.random.default_rng(0).standard_normal((TEST_VECTORS, len(nodes)))
    values *= np.bincount(targets, minlength=len(nodes)) > 0
    for _ in range(AVERAGING_STEPS):
        values = values / 4 + [
            0.75 * np.bincount(targets, weights * vector[sources], len(nodes))
            for vector in values
        ]
    return values.T[local_nodes]


def _cluster(values: np.ndarray, count: int) -> np.ndarray:
    """Return labels for at most ``count`` clusters, using k-means++ seeding and a few Lloyd iterations."""
    rng = np.random.default_rng(0)
    centers = [values[0]]
    min_d2 = squared_norms(values - values[0])
    while len(centers) < count and min_d2.sum() > 0:
        centers.append(values[rng.choice(len(values), p=min_d2 / min_d2.sum())])
        min_d2 = np.minimum(min_d2, squared_norms(values - centers[-1]))
    for _ in range(LLOYD_STEPS):
        labels = nearest_center(values, np.array(centers))[0]
        centers = [
            values[rows].mean(axis=0) for _, rows in group_indices_by_value(labels)
        ]
    return labels


def _sum_duplicate_edges(
    sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge edges with the same source and target by summing their weights."""
    (source_ids, source_indices), (target_ids, target_indices) = (
        np.unique(endpoints, return_inverse=True) for endpoints in (sources, targets)
    )
    pairs, pair_indices = np.unique(
        source_indices << 32 | target_indices, return_inverse=True
    )
    return (
        source_ids[pairs >> 32],
        target_ids[pairs & 0xFFFFFFFF],
        np.bincount(pair_indices, weights, len(pairs)),
    )


def _send_edges_to_targets(row: dict) -> Messages:
    """Map each edge's source to its aggregate and send the edge to the partition that can resolve its target."""
    part = pickle.loads(row["part"])
    aggregates = np.frombuffer(row["aggregates"], np.int64)
    targets, sources, weights = _sum_duplicate_edges(
        part.ends, aggregates[part.rows], part.weights
    )
    tiles, rows = split_addresses(targets)
    return (
        (tile, (rows[indices], sources[indices], weights[indices]))
        for tile, indices in group_indices_by_value(tiles)
    )


def _send_to_coarse_partition(row: dict, post: Messages) -> Messages:
    (coarse_tile, *_), labels = split_addresses(
        np.frombuffer(row["aggregates"], np.int64)
    )
    edges = (labels[:0], labels[:0], np.empty(0))
    rows_by_sender = pickle.loads(row["served"])
    for sender, (rows, endpoints, weights) in post:
        rows = rows_by_sender[sender][rows] if sender in rows_by_sender else rows
        edges = _sum_duplicate_edges(
            *map(np.append, edges, (labels[rows], endpoints, weights))
        )
    yield coarse_tile, (labels, edges)


def _build_coarse_partition(row: dict, post: Messages):
    """Build a coarse partition, with ``finer`` mapping each fine partition's nodes to their coarse rows."""
    if messages_by_tile := dict(post):
        edges = map(
            np.concatenate, zip(*(edges for _, edges in messages_by_tile.values()))
        )
        labels = {tile: labels for tile, (labels, _) in messages_by_tile.items()}
        yield {
            **row,
            "part": pickle.dumps(GraphPartition(PART_NODES, *edges)),
            "finer": pickle.dumps(labels),
        }


def _solve_coarsest_level(row: dict, width: int):
    """Compute the lowest eigenvectors of a space's coarsest partition and prolong them one level.

    Entries are divided by the square root of the node degree and scaled to a magnitude of about 1.
    """
    part = pickle.loads(row["part"])
    weights = np.zeros((PART_NODES, PART_NODES))
    np.add.at(weights, (part.rows, split_addresses(part.ends)[1]), part.weights)
    weights += weights.T
    non_isolated = np.flatnonzero(weights.any(axis=1))
    weights = weights[np.ix_(non_isolated, non_isolated)]
    vectors = np.zeros((PART_NODES, min(width, len(non_isolated))), np.float32)
    scale = weights.sum(axis=1, keepdims=True) ** -0.5
    vectors[non_isolated] = (
        weights.sum() ** 0.5
        * scale
        * np.linalg.eigh(scale * weights * scale.T)[1][:, ::-1][:, :width]
    )
    return serialize_messages(
        row["tile"], _prolong_eigenvectors(row, [(row["tile"], vectors)])
    )


def _prolong_eigenvectors(row: dict, post: Messages) -> Messages:
    ((_, vectors),) = post
    return (
        (tile, vectors[labels]) for tile, labels in pickle.loads(row["finer"]).items()
    )
