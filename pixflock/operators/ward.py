"""Ward hierarchical clustering (Ward 1963) with batched merges, and flat cuts of the resulting dendrogram.

Merging two mutual nearest neighbours never lowers the cost of another merge, so such pairs can be merged
in any order without changing the hierarchy (Murtagh 1983). Each step partitions the clusters into tiles,
finds the merge cost of each cluster's nearest neighbour in another tile, and merges within each tile while
the cost stays below those bounds. Weighted micro-clusters summarise the tiles to prune that search.
Cross-tile pairs are merged afterwards. The tiling is reused until the number of clusters has halved, as is
every cross-tile neighbour that is unaffected by a merge.

A cluster is identified by its lowest point id, and a merge places the points of the higher-id cluster after
the other's. Every cluster is therefore a contiguous range of positions, and a cut is a short list of boundaries.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from pixflock.functions.distances import closest_rows, ward_factor
from pixflock.operators.points import MAX_SPACES, Shape, space_shapes
from pixflock.operators.skew import (
    BROADCAST_BYTES,
    join_lookup,
    top_per_group,
    with_position,
)
from pixflock.operators.tiles import (
    MAX_TILE_ROWS,
    TILE_SCHEMA,
    TILE_ROWS,
    Cells,
    SearchResult,
    Tile,
    Tiling,
    fill_tiles,
    make_tiles,
)
from pixflock.session import concurrent_jobs
from pixflock.storage import materialize, write_scratch_table
from pixflock.tasks import Columns, map_cogroups, map_rows, to_matrix

log = logging.getLogger(__name__)

# The cross-tile search is capped at the merge cost of a cluster's 16th nearest neighbour in its own tile.
# This only affects how many merges one step can verify; the hierarchy is exact for any value.
LOOKAHEAD_PARTNERS = 16
# Minimum fraction of its clusters that a tile retains in an approximate step.
MIN_SHARE = 1 / 8

_STEP_SCHEMA = (
    "space string, id bigint, parent bigint, offset bigint, partner bigint, "
    "left_id bigint, size bigint, cost double, vector array<double>, tile int, rival bigint"
)
_MERGE_COLUMNS = ("left_id", "size", "cost", "level")


def ward_tree(
    points: DataFrame, exact: bool = True, tile_rows: int | None = None
) -> DataFrame:
    """Build the Ward hierarchy of each space, with one row per point.

    ``left_id``, ``size`` and ``cost`` describe the merge of cluster ``id`` into a cluster with a lower id;
    they are null for the root. Ties are broken by the lowest ``left_id`` and then the lowest ``id``.
    ``position`` is the point's leaf index in the dendrogram, and merges are ordered by ``level``, then cost.

    If ``exact`` is false, each tile is reduced to weighted micro-clusters, repeatedly, until all fit in one tile.
    This takes linear time, and is still exact for a space that fits in a single tile.
    """
    points = points.select("space", "id", "vector")
    distinct = materialize(
        points.groupBy("space", "vector").agg(
            F.min("id").alias("id"), count("*").alias("size")
        )
    )
    with concurrent_jobs(points.sparkSession) as submit:
        duplicates_future = submit(_merge_duplicates, points, distinct)
        tree = materialize(
            _assemble_tree(_merge_steps(distinct, exact, tile_rows), exact)
        )

    representatives = tree.join(
        distinct.filter(col("size") > 1), ["space", "id"], "left_semi"
    )
    start_positions = representatives.select(
        "space", col("id").alias("left_id"), col("position").alias("start")
    )
    duplicates = join_lookup(
        duplicates_future.result(),
        start_positions,
        ["space", "left_id"],
        spread_by=["id"],
    )
    return tree.unionByName(
        duplicates.withColumn("position", col("start") + col("size") - 1).drop("start")
    )


def cut_tree(tree: DataFrame, counts: Sequence[int]) -> DataFrame:
    """Cut a :func:`ward_tree` at each ``k`` in ``counts``, skipping any ``k`` above a space's point count.

    Returns ``space, k, id``, the zero-based ``cluster``, and that cluster's lowest id as ``cluster_name``.
    """
    split_order = [
        col(name).desc_nulls_first() for name in ("level", "cost", "left_id", "id")
    ]
    boundaries = (
        top_per_group(tree, ["space"], split_order, max(counts, default=0))
        .withColumn("k", explode(lit(sorted(set(counts))).cast("array<int>")))
        .filter(col("rank") <= col("k"))
        .groupBy("space", "k")
        .agg(sort_array(collect_list(struct("position", "id"))).alias("heads"))
        .filter(F.size("heads") == col("k"))
    )
    cluster = (
        F.size(F.filter("heads", lambda boundary: boundary.position <= col("position")))
        - 1
    )
    # For typical cluster counts, the boundaries are small enough to broadcast without measuring their size.
    can_broadcast = 16 * sum(counts) * MAX_SPACES <= BROADCAST_BYTES
    cuts = (
        tree.join(broadcast(boundaries), "space")
        if can_broadcast
        else join_lookup(tree, boundaries, ["space"], spread_by=["id"])
    )
    cluster_name = get("heads", "cluster").id.alias("cluster_name")
    return cuts.withColumn("cluster", cluster).select(
        "space", "k", "id", "cluster", cluster_name
    )


class _Merges(NamedTuple):
    """Merges within a tile, in dependency order. ``left`` and ``right`` are row indices into the tile."""

    left: np.ndarray
    right: np.ndarray
    left_size: np.ndarray
    size: np.ndarray
    cost: np.ndarray


def _merge_duplicates(points: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return the zero-cost merges that add each duplicate of a vector, in id order, to its lowest-id point."""
    representatives = distinct.filter(col("size") > 1).select(
        "space", "vector", col("id").alias("left_id")
    )
    duplicates = join_lookup(
        points, representatives, ["space", "vector"], spread_by=["id"]
    ).filter(col("id") > col("left_id"))
    ranked = with_position(duplicates.drop("vector"), ["space", "left_id"], "id")
    merge_columns = {"size": col("position") + 2, "cost": lit(0.0), "level": lit(0)}
    return ranked.withColumns(merge_columns).select("space", "id", *_MERGE_COLUMNS)


def _merge_steps(
    clusters: DataFrame, exact: bool, tile_rows: int | None
) -> list[DataFrame]:
    """Merge until each space has one cluster. Each step's table records the outcome for every input cluster."""
    steps, cells = [], {}
    while True:
        shapes = space_shapes(clusters)
        log.debug("Ward step %d starts with %s", len(steps) + 1, shapes)
        tile_rows = tile_rows or _default_tile_rows(shapes, exact)
        reuse_tiles = (
            exact
            and steps
            and all(
                _can_reuse_cells(cells[space], shapes[space], tile_rows)
                for space in shapes
            )
        )
        tiling = (
            fill_tiles(clusters, cells)
            if reuse_tiles
            else make_tiles(clusters, shapes, tile_rows)
        )
        cells = tiling.cells
        is_last_step = all(
            space_cells.tile_count == 1 for space_cells in cells.values()
        )
        # Write steps to tables: a checkpoint would retain the plan's size estimate, which the joins grow exponentially.
        if exact and not is_last_step:
            steps.append(
                _exact_step(
                    tiling.summarised(),
                    _build_bound_cache(steps[-1]) if reuse_tiles else None,
                )
            )
        else:
            steps.append(
                write_scratch_table(_local_step(tiling, shapes, tile_rows), "merges")
            )
        if is_last_step:
            return steps
        clusters = steps[-1].filter(col("left_id").isNull())


def _can_reuse_cells(cells: Cells, shape: Shape, tile_rows: int) -> bool:
    return cells.tile_count == 1 or shape.rows > max(tile_rows, cells.fitted_rows / 2)


def _default_tile_rows(shapes: Mapping[str, Shape], exact: bool) -> int:
    """Choose the tile size. Exact steps use large tiles, as fewer cross-tile neighbours let them verify more merges."""
    max_rows = max((shape.rows for shape in shapes.values()), default=0)
    return min(max(TILE_ROWS, max_rows // 3), MAX_TILE_ROWS) if exact else TILE_ROWS


def _local_step(
    tiling: Tiling, shapes: Mapping[str, Shape], tile_rows: int
) -> DataFrame:
    """Apply each tile's lowest-cost merges independently. A space with a single tile is merged completely."""
    keep_fractions = {
        space: (
            max(MIN_SHARE, 0.9 * tile_rows / shapes[space].rows)
            if cells.tile_count > 1
            else 0
        )
        for space, cells in tiling.cells.items()
    }

    def merge_tile(row):
        tile = Tile.unpack(row)
        n_clusters = len(tile.ids)
        merges, _ = _agglomerate(tile, np.full(n_clusters, np.inf), tile.ids)
        # Keep heights monotonic so that rounding errors cannot order a merge before one it depends on.
        cluster_heights = np.zeros(n_clusters)
        merge_heights = []
        for left, right, cost in zip(merges.left, merges.right, merges.cost):
            cluster_heights[left] = max(
                cluster_heights[left], cluster_heights[right], cost
            )
            merge_heights.append(cluster_heights[left])
        cheapest = np.argsort(merge_heights, kind="stable")[
            : n_clusters - max(1, math.floor(n_clusters * keep_fractions[row["space"]]))
        ]
        selected_merges = _Merges(*(values[cheapest] for values in merges))
        return _step_rows(
            row, tile, selected_merges, tile.ids, np.zeros(n_clusters), tile.ids
        )

    return map_rows(tiling.tiles, merge_tile, _STEP_SCHEMA)


def _build_bound_cache(step: DataFrame) -> DataFrame:
    """Return the bounds that each tile can reuse from a step, and the clusters that could invalidate them.

    A bound is cached if neither the cluster nor its ``rival`` was merged. Only clusters created by merges
    across the tile's boundary can invalidate it, as other merges cannot lower a cross-tile merge cost.
    """
    unmerged = step.filter(col("rival").isNotNull())
    unmerged_ids = unmerged.select("space", col("id").alias("rival"))
    cached_bounds = unmerged.join(unmerged_ids, ["space", "rival"], "left_semi").select(
        "tile", "id", "rival", "cost"
    )
    cross_tile_merges = step.filter(col("tile").isNull()).select(
        col("former_tile").alias("tile"), "size", "vector"
    )
    return cached_bounds.unionByName(cross_tile_merges, allowMissingColumns=True)


def _exact_step(tiling: Tiling, bound_cache: DataFrame | None) -> DataFrame:
    """Apply every merge that is provably part of the exact hierarchy."""
    single_tile_spaces = {
        space for space, cells in tiling.cells.items() if cells.tile_count == 1
    }

    def init_search_state(row: dict, tile_cache: pa.Table | None = None):
        tile = Tile.unpack(row)
        k = min(LOOKAHEAD_PARTNERS, len(tile.ids) - 1)
        rows = np.arange(len(tile.ids))
        local_costs = np.full((len(rows), 1), np.inf)
        row = {**row, "cheapest": None}
        if k and row["space"] not in single_tile_spaces:
            _, neighbors, costs = closest_rows(
                tile.matrix, tile.matrix, k, own=rows, sizes=(tile.sizes, tile.sizes)
            )
            local_costs, row["cheapest"] = costs.reshape(-1, k), pickle.dumps(
                (neighbors[::k], costs[::k])
            )
        bounds = np.nextafter(local_costs[:, -1], np.inf)
        rivals = tile.ids.copy()
        needs_search = np.ones(len(rows), bool)
        if tile_cache is not None:
            cached_rows, cached_bounds, cached_rivals = _get_reusable_bounds(
                tile, local_costs[:, 0], tile_cache
            )
            bounds[cached_rows], rivals[cached_rows], needs_search[cached_rows] = (
                cached_bounds,
                cached_rivals,
                False,
            )
        yield {
            **row,
            "bounds": bounds.tobytes(),
            "rivals": rivals.tobytes(),
            "unknown": needs_search.tobytes(),
        }

    def init_from_cache(tiles: pa.Table, tile_cache: pa.Table):
        return (
            tile_state
            for row in tiles.to_pylist()
            for tile_state in init_search_state(row, tile_cache)
        )

    schema = (
        f"{TILE_SCHEMA}, bounds binary, rivals binary, unknown binary, cheapest binary"
    )
    if bound_cache is None:
        state = map_rows(tiling.tiles, init_search_state, schema)
    else:
        state = map_cogroups(
            tiling.tiles, bound_cache, "tile", init_from_cache, schema, tiling.tasks
        )
    return _merge_across_tiles(
        tiling.search(
            materialize(state), _ask_unknown, 1, _merge_exact, _STEP_SCHEMA, ward=True
        )
    )


def _get_reusable_bounds(
    tile: Tile, min_local_costs: np.ndarray, tile_cache: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the rows whose cached cross-tile bound is still valid and useful, with their bounds and rivals."""
    cached_bounds = tile_cache.filter(tile_cache["id"].is_valid())
    cross_tile_merges = tile_cache.filter(tile_cache["id"].is_null())
    rows = np.searchsorted(tile.ids, cached_bounds["id"])
    bounds = cached_bounds["cost"].to_numpy()
    rivals = cached_bounds["rival"].to_numpy()
    is_reusable = (rivals != tile.ids[rows]) | (min_local_costs[rows] < bounds)
    if len(cached_bounds) and len(cross_tile_merges):
        sizes = tile.sizes[rows], cross_tile_merges["size"].to_numpy()
        is_reusable[
            closest_rows(
                tile.matrix[rows],
                to_matrix(cross_tile_merges["vector"]),
                1,
                bounds,
                sizes=sizes,
            )[0]
        ] = False
    return rows[is_reusable], bounds[is_reusable], rivals[is_reusable]


def _ask_unknown(row: dict, tile: Tile, cells: Cells):
    limits = np.where(
        np.frombuffer(row["unknown"], bool), np.frombuffer(row["bounds"]), -1
    )
    return limits, cells.reached(
        row["tile"], tile.matrix, limits / ward_factor(tile.sizes, 1)
    )


def _merge_exact(row: dict, offers: Iterator[SearchResult]) -> Iterator[Columns]:
    tile = Tile.unpack(row)
    bounds = np.frombuffer(row["bounds"]).copy()
    rivals = np.frombuffer(row["rivals"], np.int64).copy()
    for rows, _, ids, costs, _ in offers:
        wins_tie = (rivals[rows] == tile.ids[rows]) | (ids < rivals[rows])
        is_better = (costs < bounds[rows]) | (costs == bounds[rows]) & wins_tie
        bounds[rows[is_better]], rivals[rows[is_better]] = (
            costs[is_better],
            ids[is_better],
        )
    merges, partners = _agglomerate(
        tile, bounds, rivals, row["cheapest"] and pickle.loads(row["cheapest"])
    )
    return _step_rows(row, tile, merges, partners, bounds, rivals)


def _agglomerate(
    tile: Tile,
    bounds: np.ndarray,
    rivals: np.ndarray,
    cheapest: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[_Merges, np.ndarray]:
    """Merge mutual nearest neighbours within a tile while no cluster in another tile can be closer.

    ``bounds`` holds a lower bound on each row's cross-tile merge cost. ``rivals`` holds the id of the cluster
    that attains the bound, or the row's own id if there is none. ``cheapest`` optionally holds each row's
    precomputed nearest neighbour in the tile and its cost. Returns the merges and each row's pending partner.
    """
    centroids = tile.matrix.copy()
    sizes = tile.sizes.copy()
    bounds = bounds.copy()
    rivals = rivals.copy()
    active = np.arange(len(tile.ids))
    nearest, cost = map(np.copy, cheapest or (active, np.full(len(active), np.inf)))
    stale = active[:0] if cheapest else active
    merge_batches = [_Merges(*[active[:0]] * 4, cost[:0])]
    while len(active) > 1:
        if len(stale):
            self_indices = np.searchsorted(active, stale)
            weights = (sizes[stale], sizes[active])
            _, partner, cost[stale] = closest_rows(
                centroids[stale], centroids[active], 1, own=self_indices, sizes=weights
            )
            nearest[stale] = active[partner]
        wins_tie = (sizes == tile.sizes) & (
            (rivals == tile.ids) | (tile.ids[nearest] < rivals)
        )
        can_merge = (cost < bounds) | ((cost == bounds) & wins_tie)
        partner = nearest[active]
        left = active[
            (nearest[partner] == active)
            & (active < partner)
            & can_merge[active]
            & can_merge[partner]
        ]
        if not len(left):
            if len(stale) == len(active) or np.isfinite(bounds).all():
                rivals[can_merge] = tile.ids[can_merge]
                break
            # Rounding may have invalidated a cached neighbour, and an unbounded tile must finish in this step.
            stale = active
            continue

        right = nearest[left]
        n_left, n_right = sizes[left], sizes[right]
        merge_batches.append(_Merges(left, right, n_left, n_left + n_right, cost[left]))
        centroids[left] = (
            n_left[:, None] * centroids[left] + n_right[:, None] * centroids[right]
        ) / (n_left + n_right)[:, None]
        # Apply the Lance-Williams update for a singleton cluster in another tile, which is the lowest-cost case.
        bounds[left] = (
            (n_left + 1) * bounds[left] + (n_right + 1) * bounds[right] - cost[left]
        ) / (n_left + n_right + 1)
        sizes[left], rivals[left] = n_left + n_right, tile.ids[left]
        active = np.setdiff1d(active, right, assume_unique=True)
        # Merging never lowers costs, so a row whose cost exceeds its cross-tile bound needs no recomputation.
        stale = active[
            np.isin(nearest[active], [left, right]) & (cost[active] <= bounds[active])
        ]
    return _Merges(*map(np.concatenate, zip(*merge_batches))), rivals


def _step_rows(
    row: dict,
    tile: Tile,
    merges: _Merges,
    partners: np.ndarray,
    partner_costs: np.ndarray,
    rivals: np.ndarray,
) -> Iterator[Columns]:
    """Emit one row per cluster in the tile, with the merge that absorbed it or its updated size and centroid.

    Only unmerged clusters retain their ``rival``, the nearest neighbour outside the tile.
    """
    rows = np.arange(len(tile.ids))
    parent, offset = rows.copy(), np.zeros_like(rows)
    parent[merges.right], offset[merges.right] = merges.left, merges.left_size
    while (parent[parent] != parent).any():
        parent, offset = parent[parent], offset + offset[parent]
    sizes = np.zeros_like(tile.sizes)
    sums = np.zeros_like(tile.matrix)
    np.add.at(sizes, parent, tile.sizes)
    np.add.at(sums, parent, tile.matrix * tile.sizes[:, None])

    def build_base_columns(indices: np.ndarray) -> dict:
        tree_columns = {
            "id": tile.ids[indices],
            "parent": tile.ids[parent[indices]],
            "offset": offset[indices],
        }
        return {"space": row["space"], "tile": row["tile"], **tree_columns}

    yield build_base_columns(merges.right) | {
        "partner": tile.ids[merges.right],
        "left_id": tile.ids[merges.left],
        "size": merges.size,
        "cost": merges.cost,
        "vector": None,
        "rival": None,
    }
    roots = rows[parent == rows]
    is_merged = sizes[roots] > tile.sizes[roots]
    yield build_base_columns(roots) | {
        "partner": partners[roots],
        "left_id": None,
        "size": sizes[roots],
        "cost": partner_costs[roots],
        "vector": np.where(
            is_merged[:, None], sums[roots] / sizes[roots, None], tile.matrix[roots]
        ),
        "rival": pa.array(rivals[roots], mask=is_merged),
    }


def _merge_across_tiles(step: DataFrame) -> DataFrame:
    """Merge pending mutual nearest neighbours in different tiles, setting their ``tile`` to null for reassignment.

    Only clusters with a pending partner are shuffled.
    """
    step = write_scratch_table(step, "merges")
    is_pending = col("partner") != col("id")
    pair_window = Window.partitionBy(
        "space", least("id", "partner"), greatest("id", "partner")
    ).orderBy("id")
    cluster = struct("id", "size", "vector")
    paired = step.filter(is_pending).withColumns(
        {
            "lower": lag(cluster).over(pair_window),
            "higher": lead(cluster).over(pair_window),
        }
    )
    paired = write_scratch_table(paired, "pairs").unionByName(
        step.filter(~is_pending), allowMissingColumns=True
    )
    size = col("size")
    partner = coalesce("lower", "higher")
    centroid = zip_with(
        "vector",
        partner.vector,
        lambda x, y: (size * x + partner["size"] * y) / (size + partner["size"]),
    )
    return paired.select(
        "space",
        "id",
        coalesce("lower.id", "parent").alias("parent"),
        coalesce("lower.size", "offset").alias("offset"),
        coalesce("lower.id", "left_id").alias("left_id"),
        coalesce(centroid, "vector").alias("vector"),
        (size + coalesce(partner["size"], lit(0))).alias("size"),
        "cost",
        col("tile").alias("former_tile"),
        *(when(partner.isNull(), col(name)).alias(name) for name in ("tile", "rival")),
    )


def _assemble_tree(steps: Sequence[DataFrame], exact: bool) -> DataFrame:
    """Join the steps in reverse order, summing offsets into positions and collecting the merge for each cluster id."""
    tree = None
    for level, step in reversed(list(enumerate(steps, 1))):
        step = step.withColumn("level", lit(1 if exact else level))
        position = col("offset")
        merge = when(col("left_id").isNotNull(), struct(*_MERGE_COLUMNS))
        if tree is not None:
            # Join skew is bounded: no parent has more children in one step than a tile has rows.
            step = step.join(
                tree.withColumnRenamed("id", "parent"), ["space", "parent"]
            )
            position = col("position") + position
            merge = coalesce(merge, "merge")
        tree = step.select(
            "space", "id", position.alias("position"), merge.alias("merge")
        )
    return tree.select("space", "id", "position", "merge.*")
