"""Spatial partitioning of a point table into bounded tiles, and neighbour search across tiles.

Points are assigned to the Voronoi cell of their nearest pivot, and oversized cells are split by id into several
tiles. A point then probes only the cells whose boundary is closer than the neighbours already found locally,
or only its few nearest cells. Per-tile micro-clusters prune most of the remaining probes.
Tiles with consecutive ids are close together and are grouped into districts of bounded size. A query point is sent
to a district once, however many of its tiles it probes. Queries are streamed against the district's tiles, so
point pairs are never materialized as rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pixflock.bounded import broadcast_model, collect_bounded
from pixflock.functions import draws
from pixflock.functions.distances import (
    chunks,
    closest_rows,
    knn_distance_bounds,
    downcast_if_lossless,
    nearest_center,
    argsort_by_row,
    squared_norms,
)
from pixflock.functions.micro_clusters import MicroClusters
from pixflock.operators.kmeans import StoppingCriteria, lloyd
from pixflock.operators.messages import (
    MESSAGE_SCHEMA,
    Messages,
    address,
    serialize_messages,
    group_indices_by_value,
    deliver,
    exchange,
)
from pixflock.operators.points import Shape, VectorBlocks
from pixflock.operators.seeding import Start, seed_random
from pixflock.storage import materialize
from pixflock.tasks import (
    Columns,
    columns_of,
    map_batches,
    map_groups,
    map_rows,
    split_by,
    task_count,
    to_matrix,
)

TILE_ROWS = 2048
MAX_TILE_ROWS = 16_384
MAX_PIVOT_VALUES = 1 << 21
MIN_CELL_ROWS = 32
# Maximum number of micro-clusters per tile and across all tiles.
MICRO_CLUSTERS, MAX_MICRO_CLUSTERS = 24, 2048
# Below this row count, summarising a space costs more than the probes it prunes.
SUMMARISED_ROWS = 16_384
# Approximate maximum rows per district, and the minimum district count for parallelism.
DISTRICT_ROWS, FEWEST_DISTRICTS = 32_768, 32
PIVOT_STOP = StoppingCriteria(max_iter=4, min_gain=0.03)

TILE_SCHEMA = "space string, tile int, ids binary, sizes binary, matrix binary"
# Sentinel sender for the messages that carry a district's own tiles, which arrive before any queries.
_RESIDENT = -1


class Tile(NamedTuple):
    """Points sorted by ascending id. ``sizes`` holds the number of rows each point represents."""

    ids: np.ndarray
    sizes: np.ndarray
    matrix: np.ndarray

    @classmethod
    def unpack(cls, row: Mapping) -> Tile:
        ids = np.frombuffer(row["ids"], np.int64)
        sizes = np.frombuffer(row["sizes"], np.int64)
        return cls(ids, sizes, np.frombuffer(row["matrix"]).reshape(len(ids), -1))

    def pack(self, rows: np.ndarray) -> dict[str, bytes]:
        return {name: values[rows].tobytes() for name, values in self._asdict().items()}


class SearchResult(NamedTuple):
    """Neighbours found in other tiles for a tile's query ``rows``, and the number of pairs ``compared``."""

    rows: np.ndarray
    addresses: np.ndarray
    ids: np.ndarray
    costs: np.ndarray
    compared: int


# Pairs of (cell, indices of the rows that probe it).
Probes = Iterable[tuple[int, np.ndarray]]


class Cells(NamedTuple):
    """The Voronoi cells of one space. Cell ``c`` spans tiles ``first_tiles[c]`` to ``first_tiles[c + 1] - 1``."""

    pivots: np.ndarray
    first_tiles: np.ndarray
    fitted_rows: int

    @property
    def tile_count(self) -> int:
        return int(self.first_tiles[-1] - self.first_tiles[0])

    def locate(self, matrix: np.ndarray, _ids: np.ndarray) -> np.ndarray:
        return nearest_center(matrix, self.pivots)[0]

    def reached(
        self, tile_id: int, matrix: np.ndarray, squared_radii: np.ndarray
    ) -> Probes:
        """Yield the cells that each row's search ball may intersect, skipping rows with negative ``squared_radii``.

        Every point in another cell lies beyond the hyperplane bisecting that cell's pivot and this tile's pivot.
        """
        local_pivot = self.pivots[
            np.searchsorted(self.first_tiles, tile_id, side="right") - 1
        ]
        query_rows = np.flatnonzero(squared_radii >= 0)
        offsets = matrix[query_rows] - local_pivot
        directions = self.pivots - local_pivot
        margin = 1e-9 * np.sqrt(squared_norms(offsets))
        for chunk in chunks(len(directions), len(query_rows)):
            lengths = np.sqrt(squared_norms(directions[chunk]))[:, None]
            projections = (
                directions[chunk] @ offsets.T / np.where(lengths > 0, lengths, 1)
            )
            intersects = (
                np.maximum(lengths * (0.5 - 1e-9) - projections - margin, 0) ** 2
                <= squared_radii[query_rows]
            )
            for cell in np.flatnonzero(intersects.any(axis=1)):
                yield chunk.start + cell, query_rows[intersects[cell]]

    def nearest(self, matrix: np.ndarray, ranks: range) -> Probes:
        """Return probes for each row's cells at the given ``ranks`` by pivot distance. Rank 0 is its own cell."""
        cells = closest_rows(matrix, self.pivots, ranks.stop)[1].reshape(
            len(matrix), -1
        )[:, ranks.start :]
        return (
            (cell, indices // cells.shape[1])
            for cell, indices in group_indices_by_value(cells.ravel())
        )


@dataclass(frozen=True)
class Tiling:
    """A tiled point table. ``tiles`` has one row per tile: ``space``, the ``tile`` id, and a packed :class:`Tile`."""

    tiles: DataFrame
    cells: Mapping[str, Cells]
    tasks: int
    summaries: Mapping[str, MicroClusters] = field(default_factory=dict)

    @property
    def district_tiles(self) -> int:
        """Number of consecutive tiles per district."""
        rows = sum(cells.fitted_rows for cells in self.cells.values())
        tiles = sum(cells.tile_count for cells in self.cells.values())
        return max(1, tiles // max(FEWEST_DISTRICTS, math.ceil(rows / DISTRICT_ROWS)))

    @property
    def district_tasks(self) -> int:
        """Number of tasks that process the districts. Districts of four or more tiles get one task each."""
        tiles = sum(cells.tile_count for cells in self.cells.values())
        return (
            self.tasks
            if self.district_tiles < 4
            else math.ceil(tiles / self.district_tiles)
        )

    def summarised(self) -> Tiling:
        """Return this tiling with micro-cluster summaries for pruning searches. Takes two passes over the tiles."""
        tile_counts = {
            space: cells.tile_count
            for space, cells in self.cells.items()
            if cells.fitted_rows >= SUMMARISED_ROWS
        }
        total_tiles = sum(tile_counts.values())
        if not len(tile_counts) < total_tiles <= MAX_MICRO_CLUSTERS:
            return self

        def collect_per_tile(
            compute: Callable[[dict, Tile], object],
        ) -> dict[str, list]:
            def process_tile(row: dict):
                yield {
                    "space": row["space"],
                    "tile": row["tile"],
                    "part": pickle.dumps(compute(row, Tile.unpack(row))),
                }

            tiles = self.tiles.filter(col("space").isin(list(tile_counts)))
            # Materialize first, because collecting evaluates only a few partitions at a time.
            parts = materialize(
                map_rows(tiles, process_tile, "space string, tile int, part binary")
            )
            rows = sorted(collect_bounded(parts, total_tiles, "tiles"))
            return {
                space: [pickle.loads(row.part) for row in group]
                for space, group in groupby(rows, lambda row: row[0])
            }

        count = min(MICRO_CLUSTERS, MAX_MICRO_CLUSTERS // total_tiles)
        parts = collect_per_tile(
            lambda row, tile: MicroClusters.of_tile(
                row["tile"], tile.matrix, tile.sizes, count
            )
        )
        merged = {
            space: MicroClusters.merged(summaries) for space, summaries in parts.items()
        }
        summaries_bc = broadcast_model(self.tiles.sparkSession, merged)
        parts = collect_per_tile(
            lambda row, tile: summaries_bc.value[row["space"]].reaches_of(
                row["tile"], tile.matrix
            )
        )
        return replace(
            self,
            summaries={
                space: merged[space]._replace(reaches=np.vstack(parts[space]))
                for space in parts
            },
        )

    def search(
        self,
        state: DataFrame,
        plan_probes: Callable[[dict, Tile, Cells], tuple[np.ndarray, Probes]],
        count: int,
        merge_results: Callable[[dict, Iterator[SearchResult]], Iterable[Columns]],
        schema: str,
        ward: bool = False,
    ) -> DataFrame:
        """Search other tiles for neighbours of the points in ``state``, whose tile rows may have extra columns.

        ``plan_probes`` returns a cost limit for each point of a tile, and the cells to probe. Each district
        returns each query's ``count`` lowest-cost neighbours in those cells within that limit, and
        ``merge_results`` builds the output from them. Costs are squared distances, or merge costs with ``ward``.

        Without ``ward``, neighbours in a point's own tile are also candidates, and ``merge_results`` must supply them.
        A query then goes to its own district first to tighten its limit, so other districts return few candidates.
        """
        index_by_space = {
            space: (cells, self.summaries.get(space))
            for space, cells in self.cells.items()
        }
        index_bc = broadcast_model(state.sparkSession, index_by_space)
        tiles_per_district = self.district_tiles
        probe_local_first = tiles_per_district > 1 and not ward

        def build_queries(
            space: str, tile_id: int, tile: Tile, limits: np.ndarray, probes: Probes
        ) -> Messages:
            cells, summary = index_bc.value[space]
            matrix = downcast_if_lossless(tile.matrix)
            active = np.flatnonzero(limits >= 0)
            reachable = {}
            districts = {}
            if summary and len(active):
                weights = tile.sizes[active] if ward else None
                reachable = summary.may_reach(
                    tile_id, tile.matrix[active], limits[active], weights
                )
            active_index = np.cumsum(limits >= 0) - 1
            for cell, query_rows in probes:
                for target in range(*cells.first_tiles[cell : cell + 2]):
                    rows = (
                        query_rows[reachable[target][active_index[query_rows]]]
                        if target in reachable
                        else query_rows
                    )
                    if target != tile_id and len(rows):
                        masks = districts.setdefault(target // tiles_per_district, {})
                        masks.setdefault(target, np.zeros(len(limits), bool))[
                            rows
                        ] = True
            for district, masks in districts.items():
                rows = np.flatnonzero(np.any(list(masks.values()), axis=0)).astype(
                    np.int32
                )
                bitmaps = {
                    target: np.packbits(mask[rows]) for target, mask in masks.items()
                }
                yield district, _QueryBatch(
                    rows,
                    matrix[rows],
                    tile.sizes[rows] if ward else None,
                    limits[rows],
                    bitmaps,
                )

        def start_search(row: dict):
            space = row["space"]
            tile_id = row["tile"]
            tile = Tile.unpack(row)
            limits, probes = plan_probes(row, tile, index_bc.value[space][0])
            if probe_local_first:
                return serialize_messages(
                    tile_id,
                    [
                        (
                            tile_id // tiles_per_district,
                            _ProbePlan.planned(space, limits, probes),
                        )
                    ],
                )
            return serialize_messages(
                tile_id, build_queries(space, tile_id, tile, limits, probes)
            )

        def tighten_and_forward(_: int, inbox: Messages):
            tiles = {}
            for sender, payload in inbox:
                if sender == _RESIDENT:
                    tiles |= payload
                    continue
                tile = tiles[sender]._replace(
                    matrix=tiles[sender].matrix.astype(np.float64)
                )
                first_tiles = index_bc.value[payload.space][0].first_tiles
                tile_probes = (
                    (target, rows)
                    for cell, rows in payload.visits()
                    for target in range(*first_tiles[cell : cell + 2])
                )
                candidates = (
                    (tiles[target].matrix, rows)
                    for target, rows in tile_probes
                    if target in tiles and target != sender
                )
                limits = np.fmin(
                    payload.limits, knn_distance_bounds(tile.matrix, candidates, count)
                )
                yield from serialize_messages(
                    sender,
                    build_queries(
                        payload.space, sender, tile, limits, payload.visits()
                    ),
                )

        def send_to_district(row: dict):
            tile = Tile.unpack(row)
            payload = {
                row["tile"]: tile._replace(matrix=downcast_if_lossless(tile.matrix))
            }
            return serialize_messages(
                _RESIDENT, [(row["tile"] // tiles_per_district, payload)]
            )

        def search_district(district: int, inbox: Messages):
            return serialize_messages(district, _answer_queries(inbox, count))

        queries = map_rows(state, start_search, MESSAGE_SCHEMA)
        tile_messages = map_rows(
            self.tiles.select("tile", *Tile._fields), send_to_district, MESSAGE_SCHEMA
        )
        if probe_local_first:
            queries = exchange(
                queries.union(tile_messages),
                tighten_and_forward,
                MESSAGE_SCHEMA,
                self.district_tasks,
            )
        results = exchange(
            queries.union(tile_messages),
            search_district,
            MESSAGE_SCHEMA,
            self.district_tasks,
        )
        return deliver(
            state,
            results,
            lambda row, inbox: merge_results(row, (result for _, result in inbox)),
            schema,
            self.tasks,
        )


class _ProbePlan(NamedTuple):
    """Cost ``limits`` for a tile's rows. ``wants`` maps each cell to a bitmap of the rows that probe it."""

    space: str
    limits: np.ndarray
    wants: Mapping[int, np.ndarray]

    @classmethod
    def planned(cls, space: str, limits: np.ndarray, probes: Probes) -> _ProbePlan:
        bitmaps = {}
        for cell, rows in probes:
            bitmaps[int(cell)] = bitmaps.get(cell, 0) | np.packbits(
                np.bincount(rows, minlength=len(limits))
            )
        return cls(space, limits, bitmaps)

    def visits(self) -> Probes:
        return (
            (cell, np.flatnonzero(np.unpackbits(bits)))
            for cell, bits in self.wants.items()
        )


class _QueryBatch(NamedTuple):
    """A tile's query ``rows`` for one district. ``wants`` maps each target tile to a bitmap of the rows probing it."""

    rows: np.ndarray
    matrix: np.ndarray
    sizes: np.ndarray | None
    limits: np.ndarray
    wants: Mapping[int, np.ndarray]


def _answer_queries(inbox: Messages, count: int) -> Messages:
    """Yield each query's ``count`` lowest-cost neighbours within one district, breaking ties by lower id."""
    tiles = {}
    for sender, payload in inbox:
        if sender == _RESIDENT:
            tiles |= payload
            continue
        matrix = payload.matrix.astype(np.float64)
        limits = payload.limits.copy()
        candidates = []
        compared = 0
        for tile_id in sorted(payload.wants.keys() & tiles.keys()):
            tile = tiles[tile_id]
            query_rows = np.flatnonzero(np.unpackbits(payload.wants[tile_id]))
            weights = (
                None
                if payload.sizes is None
                else (payload.sizes[query_rows], tile.sizes)
            )
            src, dst, costs = closest_rows(
                matrix[query_rows],
                tile.matrix,
                count,
                limits[query_rows],
                sizes=weights,
            )
            candidates.append(
                (
                    payload.rows[query_rows[src]],
                    address(tile_id, dst),
                    tile.ids[dst],
                    costs,
                )
            )
            is_kth = np.arange(len(src)) - src.searchsorted(src) == count - 1
            limits[query_rows[src[is_kth]]] = costs[is_kth]
            compared += len(query_rows) * len(tile.ids)
        if candidates:
            rows, addresses, ids, costs = map(np.concatenate, zip(*candidates))
            order = argsort_by_row(rows, costs, ids)
            top_k = order[
                np.arange(len(rows)) - rows[order].searchsorted(rows[order]) < count
            ]
            yield sender, SearchResult(
                rows[top_k], addresses[top_k], ids[top_k], costs[top_k], compared
            )


def make_tiles(
    points: DataFrame,
    shapes: Mapping[str, Shape],
    tile_rows: int = TILE_ROWS,
    small_cells: Collection[str] = (),
    given: Mapping[str, Cells] | None = None,
) -> Tiling:
    """Partition a point table with a ``size`` column into tiles. A space of up to ``tile_rows`` points is one tile.

    In very large spaces, tile size grows with the square root of the row count, balancing the cost of finding a
    point's cells against the cost of searching them. Spaces in ``small_cells`` use smaller cells, for searches that
    probe only a few. Spaces with precomputed cells in ``given``, whose tile ids start at 0, skip pivot fitting.
    """
    given, cells, next_tile = given or {}, {}, 0
    shapes_to_fit = {
        space: shape for space, shape in shapes.items() if space not in given
    }
    for space, space_cells in {
        **_choose_cells(points, shapes_to_fit, tile_rows, small_cells),
        **given,
    }.items():
        cells[space], next_tile = (
            space_cells._replace(first_tiles=next_tile + space_cells.first_tiles),
            next_tile + space_cells.tile_count,
        )
    return fill_tiles(points.withColumn("tile", lit(None).cast("int")), cells)


def fill_tiles(points: DataFrame, cells: Mapping[str, Cells]) -> Tiling:
    """Pack points into the tiles of ``cells``. Points with a null ``tile`` are assigned one; the rest keep theirs."""
    spark = points.sparkSession
    cells_bc = broadcast_model(spark, cells)

    def assign_tiles(batches):
        for space, batch in split_by(batches, "space"):
            space_cells = cells_bc.value[space]
            ids = batch["id"].to_numpy()
            cell = space_cells.locate(to_matrix(batch["vector"]), ids)
            salt = (
                draws.uniform(ids, "tile", space_cells.fitted_rows)
                * np.diff(space_cells.first_tiles)[cell]
            )
            tile_ids = pa.array(
                space_cells.first_tiles[cell] + salt.astype(int), pa.int32()
            )
            yield {**columns_of(batch), "tile": pc.coalesce(batch["tile"], tile_ids)}

    def pack(key, batches):
        rows = pa.Table.from_batches(batches)
        tile = Tile(
            rows["id"].to_numpy(), rows["size"].to_numpy(), to_matrix(rows["vector"])
        )
        yield {
            "space": rows["space"][0].as_py(),
            "tile": key[0],
            **tile.pack(tile.ids.argsort()),
        }

    typed_df = points.select(
        "space", col("id").cast("long"), col("size").cast("long"), "vector", "tile"
    )
    assigned_df = map_batches(typed_df, assign_tiles, typed_df.schema)
    tasks = task_count(
        spark,
        sum(space_cells.tile_count for space_cells in cells.values()),
        least=1,
        most=8,
    )
    return Tiling(
        materialize(
            map_groups(
                assigned_df.repartitionById(tasks, "tile"), ["tile"], pack, TILE_SCHEMA
            )
        ),
        cells,
        tasks,
    )


def _choose_cells(
    points: DataFrame,
    shapes: Mapping[str, Shape],
    tile_rows: int,
    small_cells: Collection[str],
) -> dict[str, Cells]:
    """Fit pivots with a few Lloyd iterations seeded from random rows, and allocate enough tiles for each cell."""
    large_spaces = {
        space: shape for space, shape in shapes.items() if shape.rows > tile_rows
    }
    starts = [
        Start(space, _cell_count(shape, tile_rows, space in small_cells), 0)
        for space, shape in large_spaces.items()
    ]
    models = {}
    if large_spaces:
        with VectorBlocks(
            points.filter(col("space").isin(list(large_spaces))), large_spaces
        ) as blocks:
            seeds = {
                start: sample.centers
                for start, sample in seed_random(blocks, starts).items()
            }
            models = {
                start.space: model
                for start, model in lloyd(blocks, seeds, PIVOT_STOP).items()
            }

    cells = {}
    for space, (rows, width) in shapes.items():
        pivots = np.zeros((1, width))
        tiles_per_cell = np.ones(1, dtype=np.int64)
        if space in models:
            sizes = models[space].sizes
            valid_cells = sizes >= min(MIN_CELL_ROWS, tile_rows / 8, sizes.max())
            valid_cells = np.flatnonzero(valid_cells)
            if rows >= SUMMARISED_ROWS:
                valid_cells = valid_cells[
                    _order_by_locality(models[space].centers[valid_cells])
                ]
            capacity = max(tile_rows, min(3 * rows // len(sizes), MAX_TILE_ROWS))
            pivots = models[space].centers[valid_cells]
            tiles_per_cell = -(-sizes[valid_cells] // capacity)
        cells[space] = Cells(
            pivots, np.concatenate([[0], tiles_per_cell.cumsum()]), rows
        )
    return cells


def _order_by_locality(pivots: np.ndarray) -> np.ndarray:
    """Return a locality-preserving pivot order using principal direction divisive partitioning (Boley 1998)."""
    order, pending = [], [np.arange(len(pivots))]
    while pending:
        rows = pending.pop()
        if len(rows) <= 2:
            order.extend(rows)
            continue
        projections = np.linalg.svd(
            pivots[rows] - pivots[rows].mean(axis=0), full_matrices=False
        )[0][:, 0]
        sort_order = projections.argsort(kind="stable")
        left_sizes = np.arange(1, len(rows))
        separation = projections[sort_order].cumsum()[:-1] ** 2 / (
            left_sizes * left_sizes[::-1]
        )
        pending.extend(np.split(rows[sort_order], [separation.argmax() + 1]))
    return np.array(order)


def _cell_count(shape: Shape, tile_rows: int, use_small_cells: bool) -> int:
    """Choose enough cells for parallelism, preferring large cells because they leave fewer cross-cell neighbours."""
    cell_rows = max(
        tile_rows / 3,
        0 if use_small_cells else min(shape.rows / 24, 2 * tile_rows),
        math.sqrt(shape.rows),
    )
    return max(
        1, min(math.ceil(shape.rows / cell_rows), MAX_PIVOT_VALUES // shape.width)
    )
