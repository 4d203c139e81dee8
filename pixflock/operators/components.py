"""Compute connected components by iterative graph contraction."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from pixflock.operators.skew import join_lookup
from pixflock.storage import materialize, write_scratch_table
from pixflock.tasks import Batches, map_batches, split_by, task_count

# Each task holds its edges in memory and sorts copies of both endpoint columns.
EDGES_PER_TASK = 500_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node (``space, id``) with its ``component`` (the lowest connected id) and ``component_size``."""
    initial_parents = nodes.select("space", "id", col("id").alias("parent"))
    roots = _resolve_parents(initial_parents, component_roots(edges, edges_per_task))
    components = roots.groupBy("space", "parent").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return join_lookup(roots, components, ["space", "parent"], spread_by=["id"]).drop(
        "parent"
    )


def component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each endpoint (``space, id``) of ``edges`` (``space, src, dst``) to its component's root, ``parent``.

    Each task contracts each of its local components into a single node. Nodes that appear in several
    tasks link those components, producing a much smaller graph for the next level. Roots are chosen
    by random rank, so each level removes a constant fraction of the nodes, even in a long chain
    (Lacki, Mirrokni and Wlodarczyk 2018).
    """
    *lower_levels, roots = _contract(edges, edges_per_task)
    for parents in reversed(lower_levels):
        roots = _resolve_parents(parents, roots)
    return roots


def _resolve_parents(parents: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each parent with its root, if it has one."""
    root_lookup = roots.select(
        "space", col("id").alias("parent"), col("parent").alias("top")
    )
    parents = join_lookup(
        parents, root_lookup, ["space", "parent"], spread_by=["id"], how="left"
    )
    return parents.select("space", "id", coalesce("top", "parent").alias("parent"))


def _contract(edges: DataFrame, edges_per_task: int) -> Iterator[DataFrame]:
    """Contract the graph until it fits in one task, yielding each level's mapping from node ``id`` to ``parent``."""
    edges = write_scratch_table(edges.select("space", "src", "dst"), "edges")
    for level in itertools.count():
        num_tasks = task_count(
            edges.sparkSession,
            edges.count(),
            least=edges_per_task / 2,
            most=edges_per_task,
        )
        local_roots = map_batches(
            _partition_edges(edges, level, num_tasks),
            _find_local_components,
            "space string, id bigint, root bigint, rank bigint",
        )
        if num_tasks == 1:
            yield local_roots.select("space", "id", col("root").alias("parent"))
            return
        # A node appears at most once per task, so this window is small even for high-degree nodes.
        parent = min_by("root", struct("rank", "root")).over(
            Window.partitionBy("space", "id")
        )
        local_roots = materialize(
            local_roots.select("space", "id", "root", parent.alias("parent"))
        )
        root_is_parent = col("root") == col("parent")
        yield local_roots.filter(root_is_parent).select(
            "space", "id", "parent"
        ).distinct()
        edges = (
            local_roots.filter(~root_is_parent)
            .select("space", "root", "parent")
            .toDF("space", "src", "dst")
            .distinct()
        )


def _partition_edges(edges: DataFrame, level: int, num_tasks: int) -> DataFrame:
    """Range-partition edges evenly, co-locating each node's edges to lower-ranked nodes unless there are too many."""
    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": xxhash64(endpoint, lit(level))
            for endpoint in ("src", "dst")
        }
    )
    rank_cols = ("src_rank", "dst_rank")
    if num_tasks == 1:
        return ranked.coalesce(1)
    return ranked.repartitionByRange(
        num_tasks, "space", greatest(*rank_cols), least(*rank_cols)
    )


def _find_local_components(batches: Batches):
    """Map each node in a task's edges to the lowest-ranked node of its local component."""
    batches = list(batches)
    for space, edges in split_by(
        [pa.concat_batches(batches)] if batches else [], "space"
    ):
        endpoints = np.concatenate([edges["src"], edges["dst"]])
        ids, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        ranks = np.concatenate([edges["src_rank"], edges["dst_rank"]])[first_indices]
        rank_order = ranks.argsort(kind="stable")
        root = rank_order[
            label_components(
                len(ids), rank_order.argsort()[node_indices].reshape(2, -1)
            )
        ]
        yield {
            "space": space,
            "id": ids[rank_order],
            "root": ids[root],
            "rank": ranks[root],
        }


def label_components(count: int, edges: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the lowest index in its component. ``edges`` has shape ``(2, num_edges)``."""
    root = np.arange(count)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root
