"""Per-tile nearest-neighbour lists, kept serialised during search and refinement.

Exact search probes every cell that could hold a nearer point. Approximate search probes a few hash buckets
per point, or a number of cells calibrated by an exact search of a sample. While the sample's recall is below
the target, NN-Descent (Dong, Charikar and Li 2011) evaluates the neighbours of each point's neighbours. Its number
of candidates per point and round does not depend on the data size. Each space is searched independently.
"""

from __future__ import annotations

import logging
import pickle
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pixflock.bounded import broadcast_model, collect_bounded
from pixflock.functions.compression import dumps_compressed
from pixflock.functions.distances import (
    chunks,
    closest_rows,
    downcast_if_lossless,
    argsort_by_row,
    squared_distances,
    squared_norms,
)
from pixflock.operators import hashing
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
from pixflock.operators.points import MAX_SPACES, Shape, by_space, sum_by_space
from pixflock.operators.skew import top_per_group
from pixflock.operators.tiles import (
    TILE_SCHEMA,
    Cells,
    SearchResult,
    Tile,
    Tiling,
    make_tiles,
)
from pixflock.storage import materialize
from pixflock.tasks import Batches, map_batches, map_rows, iter_rows

log = logging.getLogger(__name__)

CALIBRATION_POINTS = 2000
# Longer lists and higher recall targets make refinement more expensive, so the first pass may probe more cells.
FIRST_CELLS, CELLS_PER_DEMAND = 4, 0.04
# Hash tables are searched in passes. Refinement starts after FIRST_PASSES; after MOST_PASSES, exact search is used.
TABLES_PER_PASS = 2
FIRST_PASSES = 4
MOST_PASSES = 16
BUCKETS_PER_TILE = 4
# Distances are computed only for the most frequent candidates among a point's neighbours of neighbours.
CANDIDATES_PER_ROUND = 1000
MEASURED_PER_NEIGHBOUR = 16
# Probe more buckets or cells once a round closes less than this fraction of the gap to the target recall.
MIN_RECALL_GAIN = 0.3

_STATE_SCHEMA = f"{TILE_SCHEMA}, lists binary, hits bigint, tested bigint, unfilled bigint, compared bigint"
# Multiplicative hashing makes distinct addresses differ in their high bits.
_HASH_MULTIPLIER = 0x4F1BBCDCBFA53E0B


class NeighbourLists(NamedTuple):
    """The neighbours of each point in a tile, sorted by cost and then id. Empty slots have infinite cost."""

    addresses: np.ndarray
    ids: np.ndarray
    costs: np.ndarray

    @classmethod
    def unpack(cls, row: Mapping) -> NeighbourLists:
        return pickle.loads(row["lists"])

    def merged(self, offers: list[SearchResult]) -> NeighbourLists:
        """Merge the candidates in ``offers`` with these lists, deduplicate, and return the nearest per point."""
        num_points, count = self.costs.shape
        current = SearchResult(
            np.arange(num_points).repeat(count), *(array.ravel() for array in self), 0
        )
        rows, addresses, ids, costs = (
            np.concatenate(part)
            for part in zip(*(result[:4] for result in [current, *offers]))
        )
        order = argsort_by_row(
            rows, addresses * _HASH_MULTIPLIER & np.iinfo(np.int64).max, addresses
        )
        costs[
            order[1:][(np.diff(rows[order]) == 0) & (np.diff(addresses[order]) == 0)]
        ] = np.inf
        order = argsort_by_row(rows, costs, ids)
        top_k = order[
            np.searchsorted(rows[order], np.arange(num_points))[:, None]
            + np.arange(count)
        ]
        return NeighbourLists(addresses[top_k], ids[top_k], costs[top_k])


class _RecallSample(NamedTuple):
    """Points sampled from a space, sorted by id, with the cost of each point's true k-th nearest neighbour."""

    ids: np.ndarray
    matrix: np.ndarray
    last_costs: np.ndarray | None = None


def find_neighbour_lists(
    points: DataFrame,
    shapes: Mapping[str, Shape],
    count: int,
    recall: float,
    tile_rows: int,
    hashed: bool = False,
) -> Tiling:
    """Partition points into tiles, each with the serialised ``lists`` of its points' ``count`` nearest other points.

    ``compared`` counts the candidates evaluated for the tile's points. Small spaces are searched exactly, since
    measuring recall would cost nearly as much. The others use hash buckets if ``hashed``, and cells otherwise.
    """
    approx_shapes = {
        space: shape
        for space, shape in shapes.items()
        if uses_approximate_search(shape, recall)
    }
    samples = _draw_samples(points, approx_shapes) if approx_shapes else {}
    origins = {
        space: np.median(sample.matrix, axis=0)
        for space, sample in samples.items()
        if hashed
    }
    regions = (
        hashing.build_primary_regions(points, origins, shapes, tile_rows)
        if origins
        else {}
    )
    sized_points = (
        points if "size" in points.columns else points.withColumn("size", lit(1))
    )
    tiling = make_tiles(sized_points, shapes, tile_rows, approx_shapes, regions)
    state = map_rows(
        tiling.tiles, partial(_search_within_tile, count=count), _STATE_SCHEMA
    )
    if all(cells.tile_count == 1 for cells in tiling.cells.values()):
        return replace(tiling, tiles=state)
    if not approx_shapes:
        return replace(
            tiling,
            tiles=tiling.summarised().search(
                state, _probe_exact, count, _update_neighbour_lists, _STATE_SCHEMA
            ),
        )

    truths = _with_kth_neighbour_costs(tiling.tiles, samples, count)
    first_cells = (
        {} if hashed else _estimate_probe_counts(tiling, samples, truths, count, recall)
    )
    refiner = _NeighbourRefiner(
        tiling,
        broadcast_model(points.sparkSession, truths),
        count,
        tile_rows,
        hashed,
        first_cells,
    )
    # Lists are much larger than their vectors, so the first pass over cells recomputes them instead of shuffling them.
    results = refiner.run(
        materialize(state) if hashed else tiling.tiles, approx_shapes, recall
    )
    if exact_spaces := shapes.keys() - approx_shapes.keys():
        exact_tiling = replace(tiling, tiles=_filter_spaces(tiling.tiles, exact_spaces))
        results.append(
            materialize(
                exact_tiling.search(
                    _filter_spaces(state, exact_spaces),
                    _probe_exact,
                    count,
                    _update_neighbour_lists,
                    _STATE_SCHEMA,
                )
            )
        )
    return replace(tiling, tiles=reduce(DataFrame.unionByName, results))


def uses_approximate_search(shape: Shape, recall: float) -> bool:
    """Return whether a space uses approximate search.

    If any space does, :func:`find_neighbour_lists` returns materialised tiles.
    """
    return recall < 1 and shape.rows > 4 * CALIBRATION_POINTS


def _filter_spaces(df: DataFrame, spaces: Collection[str]) -> DataFrame:
    return df.filter(col("space").isin(list(spaces)))


def _draw_samples(
    points: DataFrame, shapes: Mapping[str, Shape]
) -> dict[str, _RecallSample]:
    bucket = pmod(
        xxhash64("id"), by_space({space: shape.rows for space, shape in shapes.items()})
    )
    sample_df = (
        _filter_spaces(points, shapes)
        .filter(bucket < CALIBRATION_POINTS)
        .select("space", "id", "vector")
    )
    rows = sorted(
        collect_bounded(
            sample_df, 2 * CALIBRATION_POINTS * len(shapes), "sampled points"
        )
    )
    columns = {
        space: list(zip(*group))
        for space, group in groupby(rows, lambda row: row.space)
    }
    return {
        space: _RecallSample(np.array(ids), np.array(vectors))
        for space, (_, ids, vectors) in columns.items()
    }


def _with_kth_neighbour_costs(
    tiles: DataFrame, samples: Mapping[str, _RecallSample], count: int
) -> dict[str, _RecallSample]:
    """Compute each sampled point's exact k-th neighbour cost by broadcasting the samples to all tiles.

    Each point is its own nearest match, so the search takes ``count + 1`` neighbours.
    """
    samples_bc = broadcast_model(tiles.sparkSession, samples)

    def find_nearest_costs(batches: Batches):
        top_k_by_space = {}
        for row in iter_rows(batches):
            sample = samples_bc.value[row["space"]]
            top_k = top_k_by_space.setdefault(
                row["space"], np.full((len(sample.ids), 2 * count + 2), np.inf)
            )
            queries, _, costs = closest_rows(
                sample.matrix,
                Tile.unpack(row).matrix,
                count + 1,
                top_k[:, count].copy(),
            )
            top_k[
                queries,
                count + 1 + np.arange(len(queries)) - queries.searchsorted(queries),
            ] = costs
            top_k.sort(axis=1)
        for space, top_k in top_k_by_space.items():
            points = np.arange(len(top_k)).repeat(count + 1)
            yield {
                "space": space,
                "point": points,
                "cost": top_k[:, : count + 1].ravel(),
            }

    costs = map_batches(
        _filter_spaces(tiles, samples),
        find_nearest_costs,
        "space string, point int, cost double",
    )
    kth_costs = top_per_group(costs, ["space", "point"], ["cost"], count + 1).filter(
        col("rank") == count + 1
    )
    rows = sorted(
        collect_bounded(
            kth_costs,
            sum(len(sample.ids) for sample in samples.values()),
            "sampled points",
        )
    )
    costs = {
        space: np.array([row.cost for row in group])
        for space, group in groupby(rows, lambda row: row.space)
    }
    return {
        space: _RecallSample(sample.ids, sample.matrix[:0], costs[space])
        for space, sample in samples.items()
    }


def _estimate_probe_counts(
    tiling: Tiling,
    samples: Mapping[str, _RecallSample],
    truths: Mapping[str, _RecallSample],
    count: int,
    recall: float,
) -> dict[str, int]:
    """Estimate from the samples how many nearest cells to probe in each space to reach ``recall``.

    The estimate is capped independently of the size of the space. Later passes make up any shortfall.
    """

    def count_hits_by_rank(batches: Batches, calibration: Mapping):
        for space, rows in groupby(iter_rows(batches), lambda row: row["space"]):
            cells, (ids, matrix, kth_costs) = calibration[space]
            origin = np.median(matrix, axis=0)
            pivot_distances = squared_distances(
                matrix - origin, cells.pivots - origin, np.float32
            )
            for row in rows:
                tile = Tile.unpack(row)
                cell = cells.first_tiles.searchsorted(row["tile"], side="right") - 1
                queries, matches, _ = closest_rows(
                    matrix, tile.matrix, count + 1, kth_costs
                )
                ranks = (pivot_distances < pivot_distances[:, cell, None]).sum(axis=1)
                yield space, np.bincount(
                    ranks[queries[ids[queries] != tile.ids[matches]]],
                    minlength=len(cells.pivots),
                )

    calibration = {
        space: (
            tiling.cells[space],
            sample._replace(last_costs=truths[space].last_costs),
        )
        for space, sample in samples.items()
    }
    size = sum(8 * len(cells.pivots) for cells, _ in calibration.values())
    hits = sum_by_space(
        _filter_spaces(tiling.tiles, samples),
        tiling.tasks,
        count_hits_by_rank,
        calibration,
        size,
    )
    required = {
        space: int(counts.cumsum().searchsorted(recall * counts.sum())) + 1
        for space, counts in hits.items()
    }
    max_cells = round(CELLS_PER_DEMAND * count / (1 - recall))
    # Probe one extra cell to allow for ties, which can produce more hits than a list holds.
    return {
        space: max(FIRST_CELLS, min(num_cells + 1, max_cells))
        for space, num_cells in required.items()
    }


@dataclass(frozen=True)
class _NeighbourRefiner:
    """Refines approximate neighbour lists. ``truths`` is the broadcast ground truth used to measure recall."""

    tiling: Tiling
    truths: Any
    count: int
    tile_rows: int
    hashed: bool
    first_cells: Mapping[str, int]

    def run(
        self, state: DataFrame, spaces: Collection[str], recall: float
    ) -> list[DataFrame]:
        """Search until each space's lists reach ``recall`` or are exact. Return the tiles as DataFrames to union."""
        results, passes, before, widening = (
            [],
            Counter(),
            dict.fromkeys(spaces, 0.0),
            set(spaces),
        )
        while before:
            steps = (
                [
                    self._widen(
                        _filter_spaces(state, widening),
                        {space: passes[space] for space in widening},
                    )
                ]
                if widening
                else []
            )
            if refining := before.keys() - widening:
                steps.append(self._refine(_filter_spaces(state, refining)))
            state = materialize(reduce(DataFrame.unionByName, steps))
            passes.update(widening)

            metrics_df = state.groupBy("space").agg(
                F.sum("hits") / F.sum("tested"), F.sum("unfilled")
            )
            metrics = collect_bounded(metrics_df, MAX_SPACES, "spaces")
            log.debug(
                "After passes %s, the recalls and unfilled places are %s",
                passes,
                metrics,
            )
            if any(unfilled for *_, unfilled in metrics):
                state = materialize(self._search(state, _probe_unfilled))
            pending = {
                space: achieved
                for space, achieved, _ in metrics
                if achieved < recall and not self._is_exact(space, passes)
            }
            results.append(_filter_spaces(state, before.keys() - pending.keys()))
            stalled = {
                space
                for space in refining & pending.keys()
                if _is_converging_slowly(before[space], pending[space], recall)
            }
            widening, before = (
                stalled
                | {
                    space
                    for space in pending
                    if self.hashed and passes[space] < FIRST_PASSES
                },
                pending,
            )
        return results

    def _is_exact(self, space: str, passes: Mapping[str, int]) -> bool:
        if self.hashed:
            return passes[space] > MOST_PASSES
        return _count_probed_cells(passes[space], self.first_cells[space]) >= len(
            self.tiling.cells[space].pivots
        )

    def _widen(self, state: DataFrame, passes: Mapping[str, int]) -> DataFrame:
        """Run one more pass for each space, probing additional cells or hash tables."""
        if not self.hashed:
            return self._search(
                state,
                partial(_probe_nearest, passes=passes, first_cells=self.first_cells),
            )
        steps = []
        exhausted = {
            space for space, completed in passes.items() if completed == MOST_PASSES
        }
        offsets = {
            space: 1 + TABLES_PER_PASS * completed
            for space, completed in passes.items()
            if space not in exhausted
        }
        min_bucket_rows = max(self.tile_rows // BUCKETS_PER_TILE, 3 * self.count + 3)
        bucket_sizes = {
            space: self.tiling.cells[space].bucket_rows(min_bucket_rows)
            for space in offsets
        }
        for size, spaces in groupby(
            sorted(offsets, key=bucket_sizes.get), bucket_sizes.get
        ):
            table_ids = {
                space: range(offsets[space], offsets[space] + TABLES_PER_PASS)
                for space in spaces
            }
            tiles = _filter_spaces(state, table_ids)
            candidates = hashing.search_tables(
                tiles, self.tiling.cells, table_ids, _get_cost_limits, self.count, size
            )
            update_lists = partial(_update_neighbour_lists, truths=self.truths)
            steps.append(
                hashing.merge_candidates(
                    tiles, candidates, update_lists, _STATE_SCHEMA, self.tiling.tasks
                )
            )
        if exhausted:
            steps.append(self._search(_filter_spaces(state, exhausted), _probe_exact))
        return reduce(DataFrame.unionByName, steps)

    def _search(self, state: DataFrame, probe) -> DataFrame:
        count, truths = self.count, self.truths

        def ensure_lists(row: dict) -> dict:
            return row if "lists" in row else next(_search_within_tile(row, count))

        def update_lists(row: dict, offers: Iterable[SearchResult]):
            return _update_neighbour_lists(ensure_lists(row), offers, truths)

        return self.tiling.search(
            state,
            lambda row, *args: probe(ensure_lists(row), *args),
            count,
            update_lists,
            _STATE_SCHEMA,
        )

    def _refine(self, state: DataFrame) -> DataFrame:
        """Run one NN-Descent round: fetch each point's neighbours of neighbours and evaluate the new candidates."""
        lists = state.select("tile", "lists")
        vectors = state.select("tile", *Tile._fields)
        tasks, truths = self.tiling.tasks, self.truths
        reverse_edges = map_rows(
            lists,
            lambda row: serialize_messages(row["tile"], _send_reverse_edges(row)),
            MESSAGE_SCHEMA,
        )
        queries = relay(
            state,
            relay(lists, reverse_edges, _send_neighbourhoods, tasks),
            _send_distance_queries,
            tasks,
        )
        results = relay(vectors, queries, _compute_candidate_costs, tasks)
        return deliver(
            state,
            results,
            lambda row, post: _update_neighbour_lists(
                row, (result for _, result in post), truths
            ),
            _STATE_SCHEMA,
            tasks,
        )


def _is_converging_slowly(before: float, after: float, recall: float) -> bool:
    return after - before < MIN_RECALL_GAIN * (recall - before)


def _count_probed_cells(passes: int, first: int) -> int:
    return first << passes - 1 if passes else 0


def _get_cost_limits(row: dict) -> np.ndarray:
    return NeighbourLists.unpack(row).costs[:, -1]


def _search_within_tile(row: dict, count: int):
    tile = Tile.unpack(row)
    num_points = len(tile.ids)
    matches = closest_rows(tile.matrix, tile.matrix, count, own=np.arange(num_points))
    _, rows, costs = (array.reshape(num_points, -1) for array in matches)
    padding = (0, 0), (0, count - rows.shape[1])
    rows = np.pad(rows, padding)
    costs = np.pad(costs, padding, constant_values=np.inf)
    lists = NeighbourLists(address(row["tile"], rows), tile.ids[rows], costs)
    yield {
        **row,
        "lists": dumps_compressed(lists),
        "hits": 0,
        "tested": 0,
        "unfilled": 0,
        "compared": num_points**2,
    }


def _probe_exact(row: dict, tile: Tile, cells: Cells):
    limits = _get_cost_limits(row)
    return limits, cells.reached(row["tile"], tile.matrix, limits)


def _probe_unfilled(row: dict, tile: Tile, cells: Cells):
    """Probe all cells for points whose neighbour lists are incomplete."""
    limits = _get_cost_limits(row)
    return limits, cells.reached(
        row["tile"], tile.matrix, np.where(np.isinf(limits), limits, -1)
    )


def _probe_nearest(
    row: dict,
    tile: Tile,
    cells: Cells,
    passes: Mapping[str, int],
    first_cells: Mapping[str, int],
):
    """Probe the next-nearest cells. The point's own cell comes first, since a large cell spans multiple tiles."""
    (limits, unfilled_probes), completed = (
        _probe_unfilled(row, tile, cells),
        passes[row["space"]],
    )
    ranks = range(
        *(
            _count_probed_cells(n, first_cells[row["space"]])
            for n in (completed, completed + 1)
        )
    )
    return limits, [*cells.nearest(tile.matrix, ranks), *unfilled_probes]


def _update_neighbour_lists(
    row: dict, offers: Iterable[SearchResult], truths: Any = None
):
    lists = NeighbourLists.unpack(row)
    buffer = []
    buffered_rows = 0
    compared = row["compared"]
    for result in offers:
        buffer.append(result)
        buffered_rows = buffered_rows + len(result.rows)
        compared = compared + result.compared
        if buffered_rows > 8 * lists.costs.size:
            lists = lists.merged(buffer)
            buffer = []
            buffered_rows = 0
    lists = lists.merged(buffer)
    row = {
        **row,
        "lists": dumps_compressed(lists),
        "unfilled": np.isinf(lists.costs).sum(),
        "compared": compared,
    }
    if truths:
        sample = truths.value[row["space"]]
        _, rows, sample_rows = np.intersect1d(
            Tile.unpack(row).ids, sample.ids, assume_unique=True, return_indices=True
        )
        hits = lists.costs[rows] <= sample.last_costs[sample_rows, None]
        row |= {"hits": hits.sum(), "tested": hits.size}
    yield row


def _truncate_lists(lists: NeighbourLists) -> NeighbourLists:
    """Truncate each list so that expanding its neighbours yields about ``CANDIDATES_PER_ROUND`` candidates."""
    width = max(3, CANDIDATES_PER_ROUND // (2 * lists.costs.shape[1]))
    return NeighbourLists(*(array[:, :width] for array in lists))


def _send_reverse_edges(row: dict) -> Messages:
    closest = _truncate_lists(NeighbourLists.unpack(row))
    tiles, rows = split_addresses(closest.addresses.ravel())
    for tile, edges in group_indices_by_value(tiles):
        yield tile, (
            rows[edges],
            address(row["tile"], edges // closest.costs.shape[1]),
            closest.costs.ravel()[edges],
        )


def _send_neighbourhoods(row: dict, post: Messages) -> Messages:
    """Reply with each requested point's neighbourhood: its neighbours and its nearest reverse neighbours."""
    neighbours, post = NeighbourLists.unpack(row).addresses, list(post)
    if not post:
        return
    rows, src_addresses, costs = (
        np.concatenate(part) for part in zip(*(payload for _, payload in post))
    )
    order = np.lexsort((costs, rows))
    rank = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
    in_top_k = rank < neighbours.shape[1]
    reverse_neighbours = neighbours.copy()
    reverse_neighbours[rows[order[in_top_k]], rank[in_top_k]] = src_addresses[
        order[in_top_k]
    ]
    neighbourhoods = np.hstack([neighbours, reverse_neighbours])
    for sender, (requested_rows, _, _) in post:
        yield sender, neighbourhoods[np.unique(requested_rows)]


def _send_distance_queries(row: dict, post: Messages) -> Messages:
    """Send each point to the tiles that hold its most frequent new candidates."""
    matrix = downcast_if_lossless(Tile.unpack(row).matrix)
    lists = NeighbourLists.unpack(row)
    requested = _truncate_lists(lists).addresses
    neighbourhoods = np.concatenate([payload for _, payload in post])[
        np.searchsorted(np.unique(requested), requested)
    ]
    # Encode known points as even numbers and candidates as odd ones, so sorted duplicates differ by at most one.
    known = np.column_stack(
        [lists.addresses, address(row["tile"], np.arange(len(matrix)))]
    )
    encoded = np.sort(
        np.hstack([2 * known, 2 * neighbourhoods.reshape(len(matrix), -1) + 1])
    )
    gaps = np.diff(encoded, prepend=-2)
    run_starts = np.flatnonzero(gaps)
    frequencies = np.zeros(encoded.shape, np.int16)
    frequencies.flat[run_starts] = np.diff(run_starts, append=encoded.size)
    frequencies *= (encoded & 1 == 1) & (gaps > 1)
    positions = (-frequencies).argsort(axis=1, kind="stable")[
        :, : MEASURED_PER_NEIGHBOUR * lists.costs.shape[1]
    ]
    queries, ranks = np.nonzero(np.take_along_axis(frequencies, positions, axis=1))
    positions = positions[queries, ranks]
    tiles, candidates = split_addresses(encoded[queries, positions] // 2)
    for tile, pairs in group_indices_by_value(tiles):
        rows, query_indices = np.unique(queries[pairs], return_inverse=True)
        yield tile, (
            rows,
            matrix[rows],
            lists.costs[rows, -1],
            *np.array([query_indices, candidates[pairs]], np.int32),
        )


def _compute_candidate_costs(row: dict, post: Messages) -> Messages:
    tile = Tile.unpack(row)
    for sender, (rows, matrix, limits, queries, candidates) in post:
        parts = chunks(len(queries), 8 * matrix.shape[1])
        costs = np.concatenate(
            [
                squared_norms(matrix[queries[part]] - tile.matrix[candidates[part]])
                for part in parts
            ]
        )
        within_limit = costs <= limits[queries]
        matches = candidates[within_limit]
        addresses = address(row["tile"], matches)
        yield sender, SearchResult(
            rows[queries[within_limit]],
            addresses,
            tile.ids[matches],
            costs[within_limit],
            len(costs),
        )
