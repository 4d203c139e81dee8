"""Nearest-neighbour search with multi-probe locality-sensitive hashing (LSH) and bounded bucket sizes.

Each hash table assigns every point to its home bucket and replicates it to a few nearby buckets. The driver holds
only the boundaries of a bounded number of regions, estimated from a bounded sample of hash codes. Each task splits
its region into buckets using the actual codes, so no bucket is oversized regardless of the number of points.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pixflock.bounded import broadcast_model, collect_bounded
from pixflock.functions import draws
from pixflock.functions.distances import closest_rows, downcast_if_lossless
from pixflock.functions.projections import LshTable, compute_bucket_boundaries
from pixflock.operators.messages import address, group_indices_by_value, split_addresses
from pixflock.operators.points import DEFAULT_SEED, Shape
from pixflock.operators.tiles import SearchResult, Tile, Probes
from pixflock.tasks import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    map_rows,
    iter_rows,
    split_by,
    task_count,
    to_matrix,
)

# Number of buckets each point probes per table, including its home bucket.
PROBES = 4
MAX_REGIONS, SAMPLED_PER_REGION = 16_384, 48
PROBES_PER_TASK = 1 << 18
# A table grows beyond FULL_BUCKETS full buckets only once the bucket size reaches the row or value limit.
FULL_BUCKETS = 128
MAX_BUCKET_ROWS = 16_384
MAX_BUCKET_VALUES = 1 << 19

_PROBE_SCHEMA = "region int, code bigint, resident boolean, address bigint, id bigint, limit double, vector binary, single boolean"
_CANDIDATE_SCHEMA = "tile int, row int, compared int, addresses array<bigint>, ids array<bigint>, costs array<double>"
# Converts a task's batches into single-space blocks of (space name, ids, vectors).
Blocks = Callable[[Batches], Iterable[tuple[str, np.ndarray, np.ndarray]]]


class Regions(NamedTuple):
    """The regions of a space's primary hash table, used as the cells that partition the space into tiles."""

    table: LshTable
    first_tiles: np.ndarray
    fitted_rows: int

    @property
    def tile_count(self) -> int:
        return int(self.first_tiles[-1] - self.first_tiles[0])

    def bucket_rows(self, least: int) -> int:
        """Return the number of points per bucket for the space's secondary hash tables.

        Each probe shuffles one vector regardless of bucket size. Fixed-size buckets would separate more neighbours
        as the space grows, so each point would have to be shuffled more often.
        """
        max_rows = min(MAX_BUCKET_ROWS, MAX_BUCKET_VALUES // len(self.table.origin))
        return max(least, min(self.fitted_rows // FULL_BUCKETS, max_rows))

    def locate(self, matrix: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return self.table.regions(self.table.codes(matrix, ids))

    def reached(
        self, _home_tile: int, _matrix: np.ndarray, radii: np.ndarray
    ) -> Probes:
        """Probe every region for each active query, since hashing gives no distance bound to prune with."""
        query_indices = np.flatnonzero(radii >= 0)
        return (
            (region, query_indices)
            for region in range(len(self.first_tiles) - 1)
            if query_indices.size
        )


def build_primary_regions(
    points: DataFrame,
    origins: Mapping[str, np.ndarray],
    shapes: Mapping[str, Shape],
    tile_rows: int,
) -> dict[str, Regions]:
    """Build the regions of each space in ``origins``. Regions larger than a tile are split by id."""

    def iter_blocks(batches: Batches):
        return (
            (space, rows["id"].to_numpy(), to_matrix(rows["vector"]))
            for space, rows in split_by(batches, "space")
        )

    sizes = {space: shapes[space].rows for space in origins}
    unfitted_tables = {
        space: [LshTable.drawn(0, origin, DEFAULT_SEED)]
        for space, origin in origins.items()
    }
    tables = _fit_region_boundaries(
        points.select("space", "id", "vector"),
        iter_blocks,
        unfitted_tables,
        sizes,
        tile_rows,
    )
    return {
        space: Regions(
            table,
            math.ceil(table.buckets) * np.arange(len(table.borders) + 2),
            sizes[space],
        )
        for space, (table,) in tables.items()
    }


def search_tables(
    state: DataFrame,
    regions: Mapping[str, Regions],
    numbers: Mapping[str, Sequence[int]],
    limits_of: Callable[[dict], np.ndarray],
    count: int,
    bucket_rows: int,
) -> DataFrame:
    """Find candidate neighbours for the points of each tile in ``state``.

    ``numbers`` selects the hash tables to search in each space. Each probed bucket returns its ``count`` nearest
    members within the query point's distance limit.
    """

    def iter_blocks(batches: Batches):
        return (
            (row["space"], (tile := Tile.unpack(row)).ids, tile.matrix)
            for row in iter_rows(batches)
        )

    spark = state.sparkSession
    sizes = {space: regions[space].fitted_rows for space in numbers}
    unfitted_tables = {
        space: [
            LshTable.drawn(table_id, regions[space].table.origin, DEFAULT_SEED)
            for table_id in table_ids
        ]
        for space, table_ids in numbers.items()
    }
    tables = _fit_region_boundaries(
        state.select("space", *Tile._fields),
        iter_blocks,
        unfitted_tables,
        sizes,
        bucket_rows,
    )
    flat_tables = [
        (space, table)
        for space, space_tables in tables.items()
        for table in space_tables
    ]
    region_offsets = itertools.accumulate(
        (len(table.borders) + 1 for _, table in flat_tables), initial=0
    )
    tables_bc = broadcast_model(
        spark, [(*entry, offset) for entry, offset in zip(flat_tables, region_offsets)]
    )

    def generate_probes(row: dict):
        tile, limits = Tile.unpack(row), limits_of(row)
        matrix = downcast_if_lossless(tile.matrix)
        vectors = pa.array(list(map(bytes, matrix)), pa.binary())
        for table, offset in (
            (table, offset)
            for space, table, offset in tables_bc.value
            if space == row["space"]
        ):
            home_codes = table.codes(tile.matrix, tile.ids)
            probe_rows, probe_codes = table.probes(tile.matrix, home_codes, PROBES - 1)
            rows = np.append(np.arange(len(home_codes)), probe_rows)
            codes = np.append(home_codes, probe_codes)
            yield {
                "region": offset + table.regions(codes),
                "code": codes,
                "resident": np.arange(len(rows)) < len(home_codes),
                "address": address(row["tile"], rows),
                "id": tile.ids[rows],
                "limit": limits[rows],
                "vector": vectors.take(rows),
                "single": matrix.dtype == np.float32,
            }

    num_partitions = task_count(
        spark,
        sum(PROBES * sizes[space] for space, _ in flat_tables),
        bucket_rows,
        PROBES_PER_TASK,
    )
    probes_df = map_rows(state, generate_probes, _PROBE_SCHEMA).repartitionById(
        num_partitions, "region"
    )
    return map_groups(
        probes_df,
        ["region"],
        partial(_search_region, count=count, bucket_rows=bucket_rows),
        _CANDIDATE_SCHEMA,
    )


def merge_candidates(
    state: DataFrame,
    candidates: DataFrame,
    merge_fn: Callable[[dict, Iterable[SearchResult]], Iterable[Columns]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Apply ``merge_fn`` to each tile in ``state`` and its candidates from :func:`search_tables`."""

    def merge_tile(tile_state: pa.Table, tile_candidates: pa.Table):
        rows = (
            tile_candidates["row"]
            .to_numpy()
            .repeat(pc.list_value_length(tile_candidates["ids"]).to_numpy())
        )
        flat_columns = (
            pc.list_flatten(tile_candidates[name]).to_numpy()
            for name in ("addresses", "ids", "costs")
        )
        return merge_fn(
            *tile_state.to_pylist(),
            [
                SearchResult(
                    rows,
                    *flat_columns,
                    int(tile_candidates["compared"].to_numpy().sum()),
                )
            ],
        )

    return map_cogroups(state, candidates, "tile", merge_tile, schema, num_partitions)


def _fit_region_boundaries(
    df: DataFrame,
    blocks: Blocks,
    tables: Mapping[str, list[LshTable]],
    sizes: Mapping[str, int],
    bucket_rows: int,
) -> dict[str, list[LshTable]]:
    """Fit each table's region boundaries to a sample of hash codes.

    Each region holds one bucket, or several if the region count would otherwise exceed ``MAX_REGIONS``.
    """
    buckets_per_region = {
        space: max(1.0, num_rows / bucket_rows / MAX_REGIONS)
        for space, num_rows in sizes.items()
    }
    samples_per_region = min(SAMPLED_PER_REGION, bucket_rows)
    tables_bc = broadcast_model(df.sparkSession, tables)

    def sample_codes(batches: Batches):
        codes = defaultdict(bytearray)
        for space, ids, matrix in blocks(batches):
            for table_idx, table in enumerate(tables_bc.value.get(space, [])):
                is_sampled = (
                    draws.uniform(ids, "borders")
                    * buckets_per_region[space]
                    * bucket_rows
                    < samples_per_region
                )
                codes[space, table_idx] += table.codes(
                    matrix[is_sampled], ids[is_sampled]
                ).tobytes()
        return (
            {"space": space, "place": table_idx, "codes": bytes(buffer)}
            for (space, table_idx), buffer in codes.items()
            if buffer
        )

    max_rows = 2 * SAMPLED_PER_REGION * MAX_REGIONS * sum(map(len, tables.values()))
    sample_df = map_batches(df, sample_codes, "space string, place int, codes binary")
    codes_by_table = defaultdict(bytearray)
    for space, table_idx, codes in collect_bounded(
        sample_df, max_rows, "sampled codes"
    ):
        codes_by_table[space, table_idx] += codes

    def fit_tables(space: str) -> Iterator[LshTable]:
        for table_idx, table in enumerate(tables[space]):
            boundaries = compute_bucket_boundaries(
                np.sort(np.frombuffer(codes_by_table[space, table_idx], np.int64)),
                samples_per_region,
            )
            yield table._replace(borders=boundaries, buckets=buckets_per_region[space])

    return {space: list(fit_tables(space)) for space in tables}


def _search_region(_: tuple, batches: Batches, count: int, bucket_rows: int):
    probes = pa.Table.from_batches(batches).sort_by(
        [("id", "ascending"), ("resident", "descending")]
    )
    codes, is_member, addresses, ids, limits = (
        probes[name].to_numpy() for name in probes.column_names[1:-2]
    )
    buckets = compute_bucket_boundaries(
        np.sort(codes[is_member]), bucket_rows
    ).searchsorted(codes, "right")
    for _, rows in group_indices_by_value(buckets):
        rows = rows[np.unique(ids[rows], return_index=True)[1]]
        if not is_member[rows].any():
            continue
        matrix = _decode_vectors(probes.take(rows))
        member_rows = rows[is_member[rows]]
        query_idx, neighbour_idx, costs = closest_rows(
            matrix, matrix[is_member[rows]], count + 1, limits[rows]
        )
        not_self = rows[query_idx] != member_rows[neighbour_idx]
        offsets, neighbours = (
            query_idx[not_self].searchsorted(np.arange(len(rows) + 1)).astype(np.int32),
            member_rows[neighbour_idx[not_self]],
        )
        flat_columns = {
            "addresses": addresses[neighbours],
            "ids": ids[neighbours],
            "costs": costs[not_self],
        }
        yield {
            **dict(zip(("tile", "row"), split_addresses(addresses[rows]))),
            "compared": len(member_rows),
            **{
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in flat_columns.items()
            },
        }


def _decode_vectors(probes: pa.Table) -> np.ndarray:
    """Decode probe vectors, which are serialized as float32 (flagged by ``single``) whenever that is lossless."""
    packed = zip(probes["vector"].to_pylist(), probes["single"].to_pylist())
    return np.array(
        [
            np.frombuffer(vector, np.float32 if is_float32 else np.float64)
            for vector, is_float32 in packed
        ],
        float,
    )
