"""Exact and approximate k-nearest-neighbour (k-NN) search and k-NN graph construction."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, stack, xxhash64

from pixflock.operators.messages import split_addresses
from pixflock.operators.neighbour_lists import NeighbourLists, find_neighbour_lists
from pixflock.operators.points import (
    Shape,
    by_space,
    hash_bucket,
    materialize_with_shapes,
    space_shapes,
)
from pixflock.operators.skew import join_lookup, prepare_join_side, top_per_group
from pixflock.operators.tiles import TILE_ROWS, Tile
from pixflock.storage import materialize
from pixflock.tasks import map_rows

GRAPH_NEIGHBOURS = 20
_DIRECTED_EDGE_SCHEMA = "space string, src bigint, rank int, dst bigint, distance double, src_tile int, dst_tile int"


def nearest_neighbours(
    points: DataFrame,
    count: int,
    recall: float = 1.0,
    tile_rows: int = TILE_ROWS,
    hashed: bool = True,
) -> DataFrame:
    """Find each point's ``count`` nearest other points (all of them if there are fewer), breaking ties by lowest id.

    With ``recall`` below 1, the search probes a few hash buckets and then neighbours of neighbours, until the
    recall measured on the data reaches that target. Every point still gets a full list with exact distances.
    If ``hashed`` is false, it probes cells around pivots instead. Cells grow with the table, but keep more
    neighbours in the same tile, which benefits algorithms that iterate over the graph many times.

    Returns ``space, src, rank, dst, distance`` and the tiles of both endpoints, ``src_tile`` and ``dst_tile``.
    """
    if count < 1 or not 0 < recall <= 1:
        raise ValueError("count must be at least 1, and recall above 0 and at most 1")
    points = points.select("space", "id", "vector")
    # Among duplicate vectors only the lowest ids can be neighbours, so the rest are excluded from the search.
    # Sorting by hash first avoids most full-vector comparisons.
    keyed = points.withColumn("hash", xxhash64("vector"))
    search_points, shapes = materialize_with_shapes(
        top_per_group(keyed, ["hash", "space", "vector"], ["id"], count + 1)
    )
    tiling = find_neighbour_lists(
        search_points, shapes, count, recall, tile_rows, hashed
    )
    edges = map_rows(tiling.tiles, _unpack_edges, _DIRECTED_EDGE_SCHEMA)

    representatives = search_points.filter(col("rank") == count + 1).select(
        "space", "vector", col("id").alias("src")
    )
    if representatives.isEmpty():
        return edges
    edges = materialize(edges)
    first_free_tile = sum(cells.tile_count for cells in tiling.cells.values())
    return edges.unionByName(
        _expand_duplicates(points, representatives, edges, first_free_tile, tile_rows)
    )


def directed_edges(
    points: DataFrame,
    neighbours: int = GRAPH_NEIGHBOURS,
    recall: float = 1.0,
    tile_rows: int = TILE_ROWS,
    shapes: Mapping[str, Shape] | None = None,
) -> DataFrame:
    """Return the directed edges of the k-NN graph, with the same schema as :func:`nearest_neighbours`.

    In a space of N points, each has ``min(neighbours, N - 1)`` neighbours, counting itself as the first.
    Pass ``shapes`` to avoid recounting the points.
    """
    max_rank = by_space(
        {
            space: shape.rows - 2
            for space, shape in (shapes or space_shapes(points)).items()
        }
    )
    return nearest_neighbours(
        points, neighbours - 1, recall, tile_rows, hashed=False
    ).filter(col("rank") <= max_rank)


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges to one row per pair, with ``src < dst``. ``weight`` is 1 for mutual neighbours, else 0.5."""
    return edges.groupBy(
        "space", least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).agg((F.count("*") / 2).alias("weight"), F.min("distance").alias("distance"))


def knn_graph(
    points: DataFrame, neighbours: int = GRAPH_NEIGHBOURS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the exact symmetric k-NN graph as ``space, src, dst, weight, distance``, with edges in both directions."""
    edges = undirected_edges(directed_edges(points, neighbours, tile_rows=tile_rows))
    both_directions = stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return edges.select("space", both_directions, "weight", "distance")


def _unpack_edges(row: dict):
    lists = NeighbourLists.unpack(row)
    rows, slots = filled = np.nonzero(np.isfinite(lists.costs))
    yield {
        "space": row["space"],
        "src": Tile.unpack(row).ids[rows],
        "rank": slots + 1,
        "dst": lists.ids[filled],
        "distance": np.sqrt(lists.costs[filled]),
        "src_tile": row["tile"],
        "dst_tile": split_addresses(lists.addresses[filled])[0],
    }


def _expand_duplicates(
    points: DataFrame,
    representatives: DataFrame,
    edges: DataFrame,
    first_tile: int,
    tile_rows: int,
) -> DataFrame:
    """Give each skipped duplicate the edges of its representative, the highest-id duplicate that was searched."""
    duplicates = join_lookup(
        points, representatives, ["space", "vector"], spread_by=["id"]
    )
    duplicates = materialize(duplicates.filter(col("id") > col("src")))
    tile_counts = {
        space: math.ceil(shape.rows / tile_rows)
        for space, shape in space_shapes(duplicates).items()
    }
    representative_edges = edges.join(
        prepare_join_side(representatives.drop("vector")), ["space", "src"], "left_semi"
    )
    return (
        join_lookup(
            duplicates.drop("vector"),
            representative_edges,
            ["space", "src"],
            spread_by=["id"],
        )
        .withColumn("src_tile", hash_bucket(tile_counts, first_tile))
        .withColumn("src", col("id"))
        .drop("id")
    )
