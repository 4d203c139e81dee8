"""Spectral embedding and clustering on the k-nearest-neighbour graph (Shi and Malik 2000).

Eigenvectors are computed by Chebyshev-filtered subspace iteration (Zhou et al. 2006). A block of vectors
stays on the executors, partitioned by groups of the neighbour search's tiles. Each multiplication by the graph
costs one shuffle, and only small Gram matrices are collected. Unlike a single-vector solver, the block method finds
the repeated eigenvalues of a disconnected graph. It is warm-started from the eigenvectors of a coarsened graph.

Each edge is stored only with its source point, so every tile has the same number of edges per point. A point
with a high in-degree is sent once to each tile that references it and receives one partial sum from each.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    map_from_entries,
    struct,
)

from pixflock.bounded import broadcast_model, collect_bounded
from pixflock.functions import draws
from pixflock.functions.compression import dumps_compressed
from pixflock.operators.coarsening import (
    PART_SCHEMA,
    GraphPartition,
    approximate_eigenvectors,
)
from pixflock.operators.kmeans import fit_kmeans
from pixflock.operators.messages import (
    Messages,
    address,
    group_indices_by_value,
    deliver,
)
from pixflock.operators.neighbours import GRAPH_NEIGHBOURS, directed_edges
from pixflock.operators.points import (
    DEFAULT_SEED,
    MAX_SPACES,
    Shape,
    VectorBlocks,
    label_points,
    materialize_with_shapes,
    sum_by_space,
)
from pixflock.operators.seeding import seed_greedy
from pixflock.operators.skew import top_per_group
from pixflock.operators.tiles import SUMMARISED_ROWS
from pixflock.storage import materialize
from pixflock.tasks import (
    Columns,
    dealt_out,
    map_cogroups,
    map_rows,
    iter_rows,
    task_count,
)

MAX_FILTERS = 200
MAX_DEGREE = 24
# Vectors are shuffled in single precision, so cap the relative amplification of any direction per filter.
MAX_AMPLIFICATION = 3000
START_NOISE = 0.1
# Limits for merging the tiles of a large graph: minimum tile count and maximum points per merged tile.
FEWEST_TILES, JOINED_ROWS = 12, 65_536
# Number of links per tile, ranked by edge count, used to decide which tiles to merge.
STRONGEST_LINKS = 16


def spectral_embedding(
    listings: DataFrame,
    dimensions: int,
    tolerance: float = 5e-4,
    seed: int = DEFAULT_SEED,
    max_filters: int = MAX_FILTERS,
    coarse_start: bool = True,
) -> DataFrame:
    """Embed the graph from :func:`directed_edges` using the lowest eigenvectors of its normalised Laplacian.

    Returns ``space, id, vector, eigenvalues``. ``vector`` holds the point's eigenvector entries divided by
    the square root of its degree. Raises ``ArithmeticError`` if any eigenvector's residual still exceeds
    ``tolerance`` after ``max_filters`` iterations. If ``coarse_start`` is false, the block is initialised randomly.
    """
    listings = materialize(
        listings.select("space", "src", "dst", "src_tile", "dst_tile")
    )
    listings, space_tiles = _merge_tiles(listings)
    tile_counts = {space: len(tile_ids) for space, tile_ids in space_tiles}
    tasks = task_count(
        listings.sparkSession, sum(tile_counts.values()), least=1, most=8
    )
    graph = materialize(_graph_tiles(listings, tasks))
    width = dimensions + max(16, dimensions * 3 // 4)

    # Skip coarsening for single-tile spaces, which have no shuffles to save.
    tiles_to_coarsen = {
        space: np.sort(tile_ids)
        for space, tile_ids in space_tiles
        if coarse_start and len(tile_ids) > 1
    }
    state, solutions, embeddings = (
        _initialize_block(graph, tiles_to_coarsen, width, seed, tasks),
        {},
        [],
    )
    with dealt_out(graph, "tile", tasks) as graph:
        for _ in range(max_filters):
            state = materialize(
                _apply_chebyshev_filter(state, graph, solutions, tile_counts, tasks)
            )
            grams = sum_by_space(
                state.select("space", "gram"),
                tasks,
                _read_partial_grams,
                None,
                32 * width**2 * len(tile_counts),
            )
            solutions = {
                space: _solve_rayleigh_ritz(gram, dimensions, tolerance)
                for space, gram in grams.items()
            }
            converged = {
                space: solution
                for space, solution in solutions.items()
                if not solution.degree
            }
            if converged or not solutions:
                embeddings.append(_extract_coordinates(state, converged, dimensions))
            solutions = {
                space: solution
                for space, solution in solutions.items()
                if space not in converged
            }
            if not solutions:
                return reduce(DataFrame.unionByName, embeddings)
            if converged:
                state, graph = (
                    df.filter(col("space").isin(list(solutions)))
                    for df in (state, graph)
                )
    raise ArithmeticError(
        f"The embedding of {', '.join(solutions)} has not converged after {max_filters} filters"
    )


def spectral_clusters(
    points: DataFrame,
    counts: Sequence[int],
    neighbours: int = GRAPH_NEIGHBOURS,
    recall: float = 1.0,
    starts: int = 10,
    seed: int = DEFAULT_SEED,
    shapes: Mapping[str, Shape] | None = None,
) -> DataFrame:
    """Run spectral clustering for each ``k`` in ``counts`` and return ``space, k, id, cluster``.

    The graph and embedding are computed once, then k-means runs on the first ``k`` coordinates. A ``recall``
    below 1 builds an approximate graph. Spaces with fewer than three points have no graph and produce no rows.
    """
    edges = directed_edges(points, neighbours, recall, shapes=shapes)
    return cluster_embedding(
        spectral_embedding(edges, max(counts, default=1), seed=seed),
        counts,
        starts,
        seed,
    )


def cluster_embedding(
    embedding: DataFrame,
    counts: Sequence[int],
    starts: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``space, k, id, cluster`` from k-means on the first ``k`` coordinates, fitting each ``k`` as a space."""
    truncated, shapes = materialize_with_shapes(
        embedding.withColumn(
            "count", explode(lit(sorted(set(counts))).cast("array<int>"))
        ).select(
            concat_ws(":", "count", "space").alias("space"),
            col("space").alias("origin"),
            "id",
            F.slice("vector", 1, col("count")).alias("vector"),
        )
    )
    with VectorBlocks(truncated, shapes) as blocks:
        counts_by_space = {
            space: [int(space.partition(":")[0])] for space in blocks.shapes
        }
        models = fit_kmeans(blocks, counts_by_space, starts, seed_greedy, seed=seed)
    return label_points(truncated, models).select(
        col("origin").alias("space"), "k", "id", "cluster"
    )


class _GraphTile(NamedTuple):
    """A tile's outgoing edges, and which of its points each tile references."""

    ids: np.ndarray
    times_listed: np.ndarray
    # Adjacency lists, as indices into the tile's distinct destination points sorted by (tile, id).
    lists: np.ndarray
    listed_tiles: np.ndarray
    # Local row indices of the points that each tile references, sorted by (referencing tile, id).
    served_rows: np.ndarray
    served_tiles: np.ndarray

    @classmethod
    def unpack(cls, row: Mapping) -> _GraphTile:
        tile = cls(*(np.frombuffer(row[name], np.int64) for name in cls._fields))
        return tile._replace(lists=tile.lists.reshape(len(tile.ids), -1))

    @property
    def degrees(self) -> np.ndarray:
        return (self.lists.shape[1] + self.times_listed) / 2


_GRAPH_SCHEMA = "space string, tile int, " + ", ".join(
    f"{name} binary" for name in _GraphTile._fields
)
_STATE_SCHEMA = f"{_GRAPH_SCHEMA}, basis binary, gram binary"
_MESSAGE_SCHEMA = "tile int, sender int, entries binary, sums binary"
# Sentinel sender for the message that carries a tile's own block rows to the next step.
_STATE_SENDER = -1


@dataclass(frozen=True)
class _Solution:
    """The Ritz pairs of the current block, and the next filter's parameters (degree 0 once converged)."""

    eigenvalues: np.ndarray
    rotation: np.ndarray
    cutoff: float
    degree: int

    def stretched(self, block: np.ndarray, product: np.ndarray) -> np.ndarray:
        """Shift and scale the graph-block product so that the eigenvalues to be damped lie in [-1, 1]."""
        return (product + self.cutoff / 2 * block) / (1 - self.cutoff / 2)


def _merge_tiles(listings: DataFrame) -> tuple[DataFrame, list[tuple[str, list[int]]]]:
    """Merge densely linked tiles in large spaces, returning the updated edges and each space's remaining tile ids.

    Each multiplication sends a point to every other tile that references it, so fewer cross-tile edges shuffle less.
    """
    sizes_df = listings.groupBy("space", "src_tile").agg(
        count_distinct("src").alias("rows")
    )
    sizes_df = sizes_df.groupBy("space").agg(
        map_from_entries(collect_list(struct("src_tile", "rows")))
    )
    sizes_by_space = dict(collect_bounded(sizes_df, MAX_SPACES, "spaces"))
    merged_ids = {tile: tile for sizes in sizes_by_space.values() for tile in sizes}
    if large_spaces := [
        sizes
        for sizes in sizes_by_space.values()
        if len(sizes) > FEWEST_TILES and sum(sizes.values()) >= SUMMARISED_ROWS
    ]:
        links = (
            listings.filter("src_tile != dst_tile")
            .groupBy("src_tile", "dst_tile")
            .count()
        )
        links = top_per_group(
            links, ["src_tile"], [desc("count"), "dst_tile"], STRONGEST_LINKS
        ).drop("rank")
        links = collect_bounded(
            links, STRONGEST_LINKS * len(merged_ids), "links between tiles"
        )
        for sizes in large_spaces:
            merged_ids |= _group_linked_tiles(
                sizes, [link for link in links if link.src_tile in sizes]
            )
        tile_lookup = lit(
            [merged_ids.get(tile, tile) for tile in range(max(merged_ids) + 1)]
        )
        listings = listings.withColumns(
            {column: get(tile_lookup, column) for column in ("src_tile", "dst_tile")}
        )
    return listings, [
        (space, sorted({merged_ids[tile] for tile in sizes}))
        for space, sizes in sizes_by_space.items()
    ]


def _group_linked_tiles(
    sizes: Mapping[int, int], links: Sequence[tuple[int, int, int]]
) -> dict[int, int]:
    """Map each tile to its group's lowest tile id, merging under a size cap by link density, then smallest first."""
    sizes, max_rows = dict(sorted(sizes.items())), min(
        2 * sum(sizes.values()) / FEWEST_TILES, JOINED_ROWS
    )
    groups = {tile: [tile] for tile in sizes}
    edges = {tile: Counter() for tile in sizes}
    for left, right, count in links:
        edges[left][right] = edges[right][left] = edges[left][right] + count

    def heap_entry(left: int, right: int) -> tuple[float, int, int]:
        return (
            -edges[left][right] / (sizes[left] * sizes[right]),
            min(left, right),
            max(left, right),
        )

    queue = sorted({heap_entry(left, right) for left, right, _ in links})
    while len(groups) > FEWEST_TILES:
        pair = (
            heapq.heappop(queue)
            if (has_links := bool(queue))
            else heap_entry(*heapq.nsmallest(2, sizes, sizes.get))
        )
        _, left, right = pair
        if (
            left in groups
            and right in groups
            and pair == heap_entry(left, right)
            and sizes[left] + sizes[right] <= max_rows
        ):
            groups[left] += groups.pop(right)
            sizes[left] += sizes.pop(right)
            edges[left] += edges.pop(right)
            for neighbour in (edges[left].keys() & groups.keys()) - {left}:
                edges[neighbour][left] = edges[left][neighbour]
                heapq.heappush(queue, heap_entry(left, neighbour))
        elif not has_links:
            break
    return {tile: group_id for group_id, group in groups.items() for tile in group}


def _graph_tiles(listings: DataFrame, tasks: int) -> DataFrame:
    outgoing_df = listings.select(
        "space", col("src_tile").alias("tile"), "src", "dst", "dst_tile"
    )
    incoming_df = listings.groupBy(
        col("dst_tile").alias("tile"),
        col("src_tile").alias("asker"),
        col("dst").alias("id"),
    ).count()

    def pack(edges: pa.Table, incoming: pa.Table):
        edges = edges.sort_by([("src", "ascending"), ("dst", "ascending")])
        incoming = incoming.sort_by([("asker", "ascending"), ("id", "ascending")])
        ids = np.unique(edges["src"])
        _, first_indices, dst_indices = np.unique(
            edges["dst"], return_index=True, return_inverse=True
        )
        dst_tiles = edges["dst_tile"].to_numpy()[first_indices]
        tile_order = dst_tiles.argsort(kind="stable")
        rows = np.searchsorted(ids, incoming["id"])
        in_degrees = np.bincount(rows, incoming["count"].to_numpy(), len(ids))
        tile = _GraphTile(
            ids,
            in_degrees,
            tile_order.argsort()[dst_indices],
            dst_tiles[tile_order],
            rows,
            incoming["asker"].to_numpy(),
        )
        packed = {
            name: values.astype(np.int64).tobytes()
            for name, values in tile._asdict().items()
        }
        yield {
            "space": edges["space"][0].as_py(),
            "tile": edges["tile"][0].as_py(),
            **packed,
        }

    return map_cogroups(outgoing_df, incoming_df, "tile", pack, _GRAPH_SCHEMA, tasks)


def _initialize_block(
    graph: DataFrame,
    tiles_to_coarsen: Mapping[str, np.ndarray],
    width: int,
    seed: int,
    tasks: int,
) -> DataFrame:
    """Build the initial block, adding noise so that eigenvectors missing from the coarse graph can still be found."""

    def to_partition(row: dict):
        tile = _GraphTile.unpack(row)
        dst_tiles = tile.listed_tiles
        served_rows = {
            src_tile: tile.served_rows[indices]
            for src_tile, indices in group_indices_by_value(tile.served_tiles)
        }
        offsets = np.arange(len(dst_tiles)) - dst_tiles.searchsorted(dst_tiles)
        offsets[dst_tiles == row["tile"]] = served_rows.pop(row["tile"], [])
        rows = np.arange(len(tile.ids)).repeat(tile.lists.shape[1])
        dst_addresses = address(dst_tiles, offsets)[tile.lists.ravel()]
        partition = GraphPartition(
            len(tile.ids),
            rows,
            dst_addresses,
            np.ones(len(rows), np.float32),
            served_rows,
        )
        yield {
            "space": row["space"],
            "tile": row["tile"],
            "part": pickle.dumps(partition),
        }

    def init_basis(row: dict, inbox: Messages = ()):
        ids = _GraphTile.unpack(row).ids
        basis = np.column_stack(
            [draws.uniform(ids, seed, "basis", column) - 0.5 for column in range(width)]
        )
        for _, estimate in inbox:
            basis[:, : estimate.shape[1]] = (
                estimate + START_NOISE * basis[:, : estimate.shape[1]]
            )
        yield {**row, "basis": basis.astype(np.float32).tobytes(), "gram": None}

    if not tiles_to_coarsen:
        return map_rows(graph, init_basis, _STATE_SCHEMA)
    partitions = map_rows(
        graph.filter(col("space").isin(list(tiles_to_coarsen))),
        to_partition,
        PART_SCHEMA,
    )
    return deliver(
        graph,
        approximate_eigenvectors(partitions, tiles_to_coarsen, width, tasks),
        init_basis,
        _STATE_SCHEMA,
        tasks,
    )


def _apply_chebyshev_filter(
    state: DataFrame,
    graph: DataFrame,
    solutions: Mapping[str, _Solution],
    tiles: Mapping[str, int],
    tasks: int,
) -> DataFrame:
    """Rotate the block to its Ritz vectors, damp eigenvalues above the cutoff, and compute partial Gram matrices."""
    solutions_bc = broadcast_model(state.sparkSession, dict(solutions))

    def start_filter(row):
        tile = _GraphTile.unpack(row)
        solution = solutions_bc.value.get(row["space"])
        basis = _decode_block(row["basis"], len(tile.ids))
        if solution:
            basis = (basis @ solution.rotation).astype(np.float32)
            if tiles[row["space"]] == 1:
                basis = _filter_single_tile(row["tile"], tile, basis, solution)
        yield _send(row["tile"], tile, basis)

    def apply_step(messages, own, step):
        (row,) = own.to_pylist()
        step = step if tiles[row["space"]] > 1 else MAX_DEGREE
        yield _apply_filter_factor(
            row, messages, solutions_bc.value[row["space"]], step
        )

    messages = map_rows(state, start_filter, _MESSAGE_SCHEMA)
    for step in range(
        max(
            (
                solution.degree
                for space, solution in solutions.items()
                if tiles[space] > 1
            ),
            default=0,
        )
    ):
        messages = map_cogroups(
            messages,
            graph,
            "tile",
            partial(apply_step, step=step),
            _MESSAGE_SCHEMA,
            tasks,
            True,
        )
    return map_cogroups(
        messages,
        graph,
        "tile",
        _compute_partial_grams,
        _STATE_SCHEMA,
        tasks,
        right_is_dealt=True,
    )


def _filter_single_tile(
    number: int, tile: _GraphTile, block: np.ndarray, solution: _Solution
) -> np.ndarray:
    """Run the full Chebyshev recurrence locally for a single-tile space, which needs no shuffles."""
    previous = None
    for step in range(solution.degree):
        scaled = solution.stretched(block, _apply_random_walk(number, tile, block, {}))
        block, previous = (2 * scaled - previous if step else scaled), block
    return block


def _apply_filter_factor(
    row: Mapping, messages: pa.Table, solution: _Solution, step: int
) -> Columns:
    """Apply one linear factor of the Chebyshev polynomial. Steps beyond its degree pass the block through unchanged.

    The three-term recurrence is equivalent, but would carry two blocks through every shuffle.
    """
    tile = _GraphTile.unpack(row)
    block, product = _receive(row["tile"], tile, messages)
    if step < solution.degree:
        block = (2 if step else 1) * (
            solution.stretched(block, product)
            - _chebyshev_roots(solution.degree)[step] * block
        )
    return _send(row["tile"], tile, block)


def _chebyshev_roots(degree: int) -> list[float]:
    """Return a Chebyshev polynomial's roots in Leja order, which keeps rounding errors small (Reichel 1991)."""
    remaining = [math.cos((i + 0.5) * math.pi / degree) for i in range(degree)]
    ordered = []
    while remaining:
        ordered.append(
            max(
                remaining,
                key=lambda root: round(
                    sum(math.log(abs(root - other)) for other in ordered), 9
                ),
            )
        )
        remaining.remove(ordered[-1])
    return ordered


def _compute_partial_grams(messages: pa.Table, own: pa.Table) -> Iterator[Columns]:
    """Yield the tile with its block rows and its partial Gram matrices for :func:`_solve_rayleigh_ritz`."""
    (row,) = own.to_pylist()
    tile = _GraphTile.unpack(row)
    basis, product = _receive(row["tile"], tile, messages)
    sqrt_degrees = np.sqrt(tile.degrees)[:, None]
    before = basis * sqrt_degrees
    after = product * sqrt_degrees
    perturbed = before * draws.uniform(tile.ids, "mark")[:, None]
    gram = np.array(
        [before.T @ before, before.T @ after, after.T @ after, before.T @ perturbed]
    )
    yield {**row, "basis": basis.tobytes(), "gram": gram.tobytes()}


def _send(number: int, tile: _GraphTile, block: np.ndarray) -> Columns:
    """Build the tile's state message and one message per peer tile.

    Each peer receives the entries of the points it references, and partial sums over the edges into its own
    points. Most edges are local to the tile and need no message.
    """
    is_remote_dst = tile.listed_tiles != number
    is_remote_src = tile.served_tiles != number
    peers = np.union1d(
        tile.listed_tiles[is_remote_dst], tile.served_tiles[is_remote_src]
    )
    entries = np.split(
        block[tile.served_rows[is_remote_src]],
        tile.served_tiles[is_remote_src].searchsorted(peers),
    )[1:]
    sums = np.split(
        _sum_incoming_entries(tile, block, is_remote_dst),
        tile.listed_tiles[is_remote_dst].searchsorted(peers),
    )[1:]
    return {
        "tile": [number, *peers.tolist()],
        "sender": [_STATE_SENDER, *[number] * len(peers)],
        "entries": [dumps_compressed(part) for part in (block, *entries)],
        "sums": [dumps_compressed(part) for part in (None, *sums)],
    }


def _sum_incoming_entries(
    tile: _GraphTile, block: np.ndarray, dst_mask: np.ndarray
) -> np.ndarray:
    """For each destination in ``dst_mask``, sum the entries of the tile's points that have an edge to it."""
    dst_indices = tile.lists.ravel()
    edges = np.flatnonzero(dst_mask[dst_indices])
    edges = edges[dst_indices[edges].argsort(kind="stable")]
    starts = dst_indices[edges].searchsorted(np.flatnonzero(dst_mask))
    src_rows = edges // tile.lists.shape[1]
    return np.column_stack(
        [np.add.reduceat(column.take(src_rows), starts) for column in block.T]
    )


def _receive(
    number: int, tile: _GraphTile, messages: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the messages and return the tile's block rows before and after :func:`_apply_random_walk`."""
    inbox = {
        msg["sender"]: (pickle.loads(msg["entries"]), pickle.loads(msg["sums"]))
        for msg in messages.to_pylist()
    }
    block, _ = inbox.pop(_STATE_SENDER)
    return block, _apply_random_walk(number, tile, block, inbox)


def _apply_random_walk(
    number: int, tile: _GraphTile, block: np.ndarray, inbox: dict
) -> np.ndarray:
    """Average the block over each point's edges, using the entries and partial sums received from other tiles."""
    local_rows = tile.served_rows[tile.served_tiles == number]
    inbox[number] = block[local_rows], _sum_incoming_entries(
        tile, block, tile.listed_tiles == number
    )
    senders = sorted(inbox)
    dst_entries = np.concatenate([inbox[sender][0] for sender in senders])
    total = sum(dst_entries.take(dst_indices, axis=0) for dst_indices in tile.lists.T)
    for rows, sender in zip(
        np.split(tile.served_rows, tile.served_tiles.searchsorted(senders[1:])), senders
    ):
        total[rows] += inbox[sender][1]
    return total / (2 * tile.degrees[:, None]).astype(np.float32)


def _decode_block(content: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(content, np.float32).reshape(rows, -1)


def _read_partial_grams(batches, _):
    return ((row["space"], np.frombuffer(row["gram"])) for row in iter_rows(batches))


def _solve_rayleigh_ritz(
    gram: np.ndarray, dimensions: int, tolerance: float
) -> _Solution:
    """Run the Rayleigh-Ritz step and choose a filter expected to bring the residuals below ``tolerance``."""
    width = math.isqrt(len(gram) // 4)
    overlap, walk, walk_squared, perturbation = gram.reshape(4, width, width)
    scale = 1 / np.sqrt(np.maximum(np.diag(overlap), 1e-300))
    overlap_eigvals, overlap_eigvecs = np.linalg.eigh(overlap * np.outer(scale, scale))
    independent = overlap_eigvals > 1e-11 * overlap_eigvals[-1]
    basis = (
        scale[:, None]
        * overlap_eigvecs[:, independent]
        / np.sqrt(overlap_eigvals[independent])
    )
    # A small per-point perturbation makes the basis of a repeated eigenvalue reproducible.
    perturbed = (walk + walk.T) / 2 + tolerance / 5 * perturbation
    rotation = basis @ np.linalg.eigh(basis.T @ perturbed @ basis)[1][:, ::-1]

    ritz_values, second_moments = (
        np.einsum("ij,ij->j", rotation, matrix @ rotation)
        for matrix in (walk, walk_squared)
    )
    eigenvalues = np.maximum.accumulate(np.maximum(1 - ritz_values, 0))
    residual = math.sqrt(max(0.0, (second_moments - ritz_values**2)[:dimensions].max()))
    if residual <= tolerance:
        return _Solution(eigenvalues, rotation, cutoff=0.0, degree=0)

    largest_wanted = eigenvalues[:dimensions][-1]
    cutoff = float(
        min(max(eigenvalues[-1], 1.05 * largest_wanted + 4 * tolerance), 1.95)
    )

    def growth_rate(eigenvalue: float) -> float:
        return math.acosh(max((2 + cutoff - 2 * eigenvalue) / (2 - cutoff), 1.0001))

    required_degree = math.ceil(
        math.log(2 * residual / tolerance) / growth_rate(largest_wanted)
    )
    max_stable_degree = math.floor(math.acosh(MAX_AMPLIFICATION) / growth_rate(0))
    return _Solution(
        eigenvalues,
        rotation,
        cutoff,
        degree=max(1, min(required_degree, max_stable_degree, MAX_DEGREE)),
    )


def _extract_coordinates(
    state: DataFrame, solutions: Mapping[str, _Solution], dimensions: int
) -> DataFrame:
    solutions_bc = broadcast_model(state.sparkSession, dict(solutions))

    def unpack(row):
        ids = _GraphTile.unpack(row).ids
        solution = solutions_bc.value[row["space"]]
        vectors = (
            _decode_block(row["basis"], len(ids)) @ solution.rotation[:, :dimensions]
        )
        eigenvalues = np.broadcast_to(solution.eigenvalues[:dimensions], vectors.shape)
        yield {
            "space": row["space"],
            "id": ids,
            "vector": vectors,
            "eigenvalues": eigenvalues,
        }

    schema = "space string, id bigint, vector array<double>, eigenvalues array<double>"
    return map_rows(state.filter(col("space").isin(list(solutions))), unpack, schema)
