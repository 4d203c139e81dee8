"""SimHash fingerprints (Charikar 2002) and a similarity self-join using pigeonhole blocking (Manku et al. 2007).

A fingerprint has 32 one-byte blocks. Two fingerprints at a Hamming distance below 32 must match in a block, and
at a distance of 64 they still do 97% of the time. Two entries are *similar* if they share a pool, match in a block
and meet the :class:`SimilarityCriteria`. The join connects every similar pair at any scale without shuffling pairs:

* A small pool is joined within one task, block by block.
* In an oversized pool, entries similar to a pivot are assigned to it and never compared with each other, so a
  huge cluster of near-duplicates takes linear time. Unassigned entries are compared with every tile of the pool.
* If many entries are unassigned, the pool is first repartitioned on each of its blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from pixflock.llm import arrays
from pixflock.operators.components import label_components
from pixflock.operators.skew import join_lookup
from pixflock.storage import write_scratch_table
from pixflock.tasks import Batches, columns_of, map_batches

BITS, BLOCKS = 256, 32
TILE_ENTRIES = 32_768
TILE_LETTERS = 16 << 20
PORTION_BYTES = 2 << 20
PAIRS_AT_ONCE = 1 << 14
# Without fingerprints, every pair across two tiles may need confirming, so tiles are smaller by this factor.
MAX_UNFILTERED_TILES = 64
# Entries sampled per tile to estimate pool sizes. The estimate only affects the join strategy.
SAMPLED_PER_TILE = 256
# Split a pool by block once tiling would replicate it more times than splitting does.
MOST_OPEN_TILES = BLOCKS

_ANY_BLOCK = -1
_SETS_AT_ONCE, _SIDE = 128, 16
# Each feature contributes a Hadamard matrix row or its negation. Row weights differ slightly to break ties.
_HADAMARD = np.where(
    np.bitwise_count(np.arange(_SIDE)[:, None] & np.arange(_SIDE)) & 1, -1, 1
).astype(np.float32)
_WEIGHTED_HADAMARD = _HADAMARD * np.arange(
    4 * BITS, 5 * BITS, dtype=np.float32
).reshape(_SIDE, 1, _SIDE)
_BIT_ORDER = arrays.mix64(np.arange(BITS, dtype=np.uint64)).argsort()
_BIT_VALUES = (128 >> np.arange(8)).astype(np.uint8)


class SimilarityCriteria(NamedTuple):
    """Maximum Hamming distance (``radius``) and minimum ratio of the shorter length to the longer (``percent``).

    If entries have a ``form`` column, ``confirm(forms, others)`` verifies each pair that meets both thresholds.
    """

    radius: int
    percent: int
    confirm: Callable[[list[str], list[str]], np.ndarray] | None = None


def compute_simhashes(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a ``BLOCKS``-byte fingerprint for each set of 32-bit feature hashes by per-bit majority vote.

    A feature's top nine bits select its sign and Hadamard row, so all votes can be summed with a histogram of
    those bits and a Hadamard transform, computed as two small matrix products. Bin counts are capped a few
    standard deviations above the mean so that a heavily repeated feature cannot dominate.
    """
    counts = np.diff(bounds)
    batch_size = _SETS_AT_ONCE
    mean = counts.astype(np.float32) / (2 * BITS)
    fingerprints = np.empty((len(counts), BLOCKS), np.uint8)
    caps = np.ceil(mean + 3 * np.sqrt(mean))
    for start in range(0, len(counts), batch_size):
        batch_slice = slice(start, start + batch_size)
        n_sets = len(counts[start : start + batch_size])
        bins = features[bounds[start] : bounds[start + n_sets]] >> 23
        bins *= n_sets
        bins += np.arange(n_sets, dtype=np.uint32).repeat(counts[batch_slice])
        histogram = np.zeros((2, BITS, n_sets), np.float32)
        np.add.at(histogram.ravel(), bins, np.float32(1))
        signed_counts, negative_counts = np.minimum(
            histogram, caps[batch_slice], out=histogram
        )
        signed_counts -= negative_counts
        votes = _HADAMARD @ (
            _WEIGHTED_HADAMARD @ signed_counts.reshape(_SIDE, _SIDE, n_sets)
        ).reshape(_SIDE, -1)
        bits = (votes > 0).reshape(BITS, n_sets)[_BIT_ORDER].reshape(BLOCKS, 8, n_sets)
        fingerprints[batch_slice] = np.einsum(
            "bis,i->sb", bits.view(np.uint8), _BIT_VALUES
        )
    return fingerprints


def find_similar_groups(entries: DataFrame, closeness: SimilarityCriteria) -> DataFrame:
    """Return the ``entries`` (``pool, node, length, print``) similar to another, with ``group`` replacing ``pool``.

    Any two similar entries share a group. The group id is a node connected to all other members by similar pairs.
    """
    return _group_within_pools(
        _build_comparison_jobs(entries, closeness, may_split=True), closeness
    )


def find_confirmed_groups(
    entries: DataFrame, closeness: SimilarityCriteria
) -> DataFrame:
    """Like :func:`find_similar_groups` without fingerprints: any pair in a pool may be passed to ``confirm``."""
    entries = entries.withColumns({"print": lit(bytes(BLOCKS)), "block": lit(0)})
    return _group_within_pools(
        _build_comparison_jobs(
            entries, closeness, may_split=False, shrink=MAX_UNFILTERED_TILES
        ),
        closeness,
    )


def _group_within_pools(jobs: DataFrame, closeness: SimilarityCriteria) -> DataFrame:
    join = partial(_self_join_pools, closeness=closeness)
    schema = "group bigint, node bigint, length int, print binary"
    return map_batches(
        jobs.repartition("pool").sortWithinPartitions("pool"), join, schema
    )


def _build_comparison_jobs(
    entries: DataFrame, closeness: SimilarityCriteria, may_split: bool, shrink: int = 1
) -> DataFrame:
    """Split entries into pools of bounded size so that every similar pair shares a pool or a pivot (``follows``)."""
    entries = entries.withColumn("pool", col("pool").cast("bigint"))
    tile_fraction = greatest(
        lit(1 / TILE_ENTRIES), col("length") * (bool(closeness.confirm) / TILE_LETTERS)
    )
    tile_fraction = least(tile_fraction * shrink, lit(1.0))
    in_sample = pmod(xxhash64("node", lit("sample")), lit(1 << 30)) < tile_fraction * (
        SAMPLED_PER_TILE << 30
    )
    weight = greatest(tile_fraction, lit(1 / SAMPLED_PER_TILE))
    pivot = min_by(struct(*entries.columns), xxhash64("node", "print")).alias("pivot")
    large_pools = (
        entries.filter(in_sample)
        .groupBy("pool")
        .agg(pivot, F.sum(weight).alias("tiles"))
    )
    large_pools = write_scratch_table(
        large_pools.filter("tiles > 1").drop("tiles"), "pools"
    )
    if large_pools.isEmpty():
        return entries

    with_pivots = join_lookup(
        entries, large_pools, ["pool"], spread_by=["node"], how="left"
    )
    assign = partial(_assign_to_pivots, closeness=closeness)
    schema = f"{entries.schema.toDDL()}, follows bigint"
    skewed = write_scratch_table(
        map_batches(with_pivots.filter("pivot IS NOT NULL"), assign, schema), "crowd"
    )
    tiles = (
        greatest(ceil(F.sum(when(check("follows"), weight))), lit(1))
        for check in (isnull, isnotnull)
    )
    tiles = (
        skewed.filter(in_sample)
        .groupBy("pool")
        .agg(*tiles)
        .toDF("pool", "open", "closed")
    )
    skewed = join_lookup(skewed, tiles, ["pool"], spread_by=["node"])

    needs_split = lit(may_split) & (col("open") > MOST_OPEN_TILES)
    small_pool_entries = with_pivots.filter("pivot IS NULL").drop("pivot")
    jobs = small_pool_entries.unionByName(
        _build_tile_pairs(skewed.filter(~needs_split)), allowMissingColumns=True
    )
    if not may_split:
        return jobs
    by_block = skewed.filter(needs_split).withColumn(
        "block", explode(sequence(lit(0), lit(BLOCKS - 1)))
    )
    by_block = by_block.withColumn(
        "pool", xxhash64("pool", "block", substring("print", col("block") + 1, 1))
    )
    by_block = _build_comparison_jobs(
        by_block.select(*entries.columns, "block"), closeness, may_split=False
    )
    return jobs.unionByName(by_block, allowMissingColumns=True)


def _assign_to_pivots(batches: Batches, closeness: SimilarityCriteria):
    for batch in arrays.slice_batches_by_bytes(
        batches, "form" if closeness.confirm else "print"
    ):
        pivots = {
            name: batch["pivot"].field(name)
            for name in batch.drop_columns("pivot").column_names
        }
        matcher = _PairMatcher(
            {name: pa.concat_arrays([batch[name], pivots[name]]) for name in pivots},
            closeness,
        )
        assigned_rows = matcher.confirmed(
            matcher.near(np.arange(2 * len(batch)).reshape(2, -1))
        )[0]
        is_unassigned = ~np.isin(np.arange(len(batch)), assigned_rows)
        yield {
            **columns_of(batch),
            "follows": pa.array(pivots["node"].to_numpy(), mask=is_unassigned),
        }


def _build_tile_pairs(entries: DataFrame) -> DataFrame:
    """Create a pool for each pair of tiles where at least one is ``open`` (holds entries not assigned to a pivot)."""
    assigned = isnotnull("follows")
    n_open = col("open")
    n_closed = col("closed")
    node_hash = xxhash64("node")
    tile = when(assigned, n_open + pmod(node_hash, n_closed)).otherwise(
        pmod(node_hash, n_open)
    )
    other_tiles = sequence(lit(0), n_open + when(assigned, 0).otherwise(n_closed) - 1)
    pair_id = xxhash64("pool", least(tile, "other"), greatest(tile, "other"))
    return (
        entries.withColumn("other", explode(other_tiles))
        .withColumn("pool", pair_id)
        .drop("open", "closed", "other")
    )


def _self_join_pools(batches: Batches, closeness: SimilarityCriteria):
    for batch in _rebatch_by_pool(batches):
        for name in {"block", "follows"} - set(batch.column_names):
            batch = batch.append_column(name, pa.nulls(len(batch), pa.int64()))
        # Entries assigned to a pivot sort first, so the pivot is their group id in every tile.
        batch = batch.sort_by(
            [(name, "ascending") for name in ("pool", "follows", "length", "node")]
        )
        group_ids = batch["follows"].fill_null(batch["node"]).to_numpy()
        labels = _PoolBatch(batch, group_ids, closeness).connect()
        is_grouped = (np.bincount(labels)[labels] > 1) | batch[
            "follows"
        ].is_valid().to_numpy(zero_copy_only=False)
        members = batch.select(["node", "length", "print"]).filter(is_grouped)
        yield {"group": group_ids[labels[is_grouped]], **columns_of(members)}


def _rebatch_by_pool(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by pool so that no pool spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        last_pool_start = np.flatnonzero(arrays.changes(batch["pool"].to_numpy()))[-1]
        if (
            last_pool_start
            and sum(chunk.nbytes for chunk in [*buffered, batch]) >= PORTION_BYTES
        ):
            yield pa.concat_batches([*buffered, batch[:last_pool_start]])
            buffered, batch = [], batch[last_pool_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distances between fingerprints stored as rows of machine words."""
    return reduce(partial(np.add, dtype=np.uint16), np.bitwise_count(left ^ right).T)


class _PairMatcher:
    """Filters candidate pairs, given as a ``(2, n)`` array of entry indices, by the similarity criteria."""

    def __init__(self, columns: dict[str, pa.Array], closeness: SimilarityCriteria):
        self.closeness = closeness
        self.forms = columns.get("form")
        self.lengths = columns["length"].to_numpy().astype(np.int64)
        self.prints = arrays.TextBuffer.of(columns["print"]).data.reshape(-1, BLOCKS)

    def near(self, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that match in a block and meet the distance and length thresholds, nearest first."""
        distances = _hamming_distances(
            *(self.prints.view(np.uint64).take(side, axis=0) for side in pairs)
        )
        within_radius = np.flatnonzero(distances <= self.closeness.radius)
        pairs = pairs[:, within_radius[distances[within_radius].argsort(kind="stable")]]
        length_ok = 100 * self.lengths[pairs].min(
            axis=0
        ) >= self.closeness.percent * self.lengths[pairs].max(axis=0)
        return pairs[:, length_ok & self.equal_blocks(pairs).any(axis=1)]

    def equal_blocks(self, pairs: np.ndarray) -> np.ndarray:
        return self.prints[pairs[0]] == self.prints[pairs[1]]

    def confirmed(self, pairs: np.ndarray) -> np.ndarray:
        if not self.closeness.confirm:
            return pairs
        chunk_starts = np.flatnonzero(
            arrays.changes(self.lengths[pairs[0]].cumsum() // arrays.SLICE_BYTES)
        )
        chunks = np.split(pairs, chunk_starts, axis=1)[1:]
        matches = (
            chunk[
                :,
                self.closeness.confirm(
                    *(self.forms.take(side).to_pylist() for side in chunk)
                ),
            ]
            for chunk in chunks
        )
        return np.hstack([pairs[:, :0], *matches])


class _PoolBatch:
    """A batch of complete pools. Entries with the same ``label`` are connected and are not compared again."""

    def __init__(
        self,
        batch: pa.RecordBatch,
        group_ids: np.ndarray,
        closeness: SimilarityCriteria,
    ):
        self.entries = _PairMatcher(columns_of(batch), closeness)
        self.pool = batch["pool"].to_numpy()
        self.block = batch["block"].fill_null(_ANY_BLOCK).to_numpy()
        is_group_start = arrays.changes(self.pool) | arrays.changes(group_ids)
        self.label = np.flatnonzero(is_group_start)[is_group_start.cumsum() - 1]
        # Indexed by an entry's label, this is a lower bound on its length. It is non-decreasing within a pool.
        self.shortest = self.entries.lengths * batch["follows"].is_null().to_numpy(
            zero_copy_only=False
        )
        self.longest_partner = self.entries.lengths * 100 // closeness.percent

    def connect(self) -> np.ndarray:
        """Label each entry with the index of the first entry in its connected component of similar pairs."""
        pool = arrays.changes(self.pool).cumsum()
        is_split = (self.block != _ANY_BLOCK).any()
        # For pools with fewer entries than blocks, pairwise comparison is faster than sorting by each block.
        in_small_pool = np.bincount(pool)[pool] < BLOCKS
        small_rows = np.flatnonzero(in_small_pool)
        order = np.flatnonzero(~in_small_pool)
        self._compare(
            small_rows,
            *self._later_partners(small_rows, arrays.changes(pool[small_rows])),
            _ANY_BLOCK,
        )
        for block, values in enumerate(self.entries.prints.T.copy()):
            rows = (
                order[np.isin(self.block[order], (block, _ANY_BLOCK))]
                if is_split
                else order
            )
            rows = rows[values[rows].argsort(kind="stable")]
            is_bucket_start = arrays.changes(values[rows]) | arrays.changes(pool[rows])
            firsts, counts = self._later_partners(rows, is_bucket_start)
            if counts.sum() > BLOCKS * len(rows):
                # Comparing adjacent rows is enough to connect most of a near-duplicate cluster.
                neighbours = np.flatnonzero(~is_bucket_start)
                self._merge(rows[np.array([neighbours - 1, neighbours])], block)
                rows = rows[np.lexsort((self.label[rows], is_bucket_start.cumsum()))]
                order = order[self.label[order].argsort(kind="stable")]
                firsts, counts = self._later_partners(rows, is_bucket_start)
            self._compare(rows, firsts, counts, block)
        return self.label

    def _compare(
        self, rows: np.ndarray, firsts: np.ndarray, counts: np.ndarray, block: int
    ) -> None:
        probes = np.flatnonzero(counts)
        words = self.entries.prints.view(np.uint64).take(rows, axis=0)
        for chunk in np.split(
            probes,
            np.flatnonzero(arrays.changes(counts[probes].cumsum() // PAIRS_AT_ONCE)),
        )[1:]:
            left = chunk.repeat(counts[chunk])
            right = arrays.ranges(firsts[chunk], counts[chunk])
            is_near = (
                _hamming_distances(words.take(left, axis=0), words.take(right, axis=0))
                <= self.entries.closeness.radius
            )
            if is_near.any():
                self._merge(rows[np.array([left[is_near], right[is_near]])], block)

    def _later_partners(
        self, rows: np.ndarray, is_bucket_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and count of each row's candidates: same bucket, later label, within the length limit."""
        label = self.label[rows]
        bucket = is_bucket_start.cumsum() << 40
        run_bounds = np.append(
            np.flatnonzero(is_bucket_start | arrays.changes(label)), len(rows)
        )
        firsts = run_bounds[1:].repeat(np.diff(run_bounds))
        ends = (bucket | self.shortest[label]).searchsorted(
            bucket | self.longest_partner[rows], "right"
        )
        return firsts, (ends - firsts).clip(0)

    def _merge(self, pairs: np.ndarray, block: int) -> None:
        """Merge the components of similar ``pairs`` that match in no earlier block, nearest first for each label."""
        pairs = self.entries.near(
            pairs[:, self.label.take(pairs[0]) != self.label.take(pairs[1])]
        )
        pairs = pairs[:, self.entries.equal_blocks(pairs).argmax(axis=1) >= block]
        pairs_per_label = 1
        while pairs.size:
            probe_labels = self.label[pairs].max(axis=0)
            order = probe_labels.argsort(kind="stable")
            in_round = (
                np.arange(len(order))
                - probe_labels[order].searchsorted(probe_labels[order])
                < pairs_per_label
            )
            edges = self.entries.confirmed(pairs[:, order[in_round]])
            self.label = label_components(len(self.label), self.label[edges])[
                self.label
            ]
            pairs = pairs[:, order[~in_round]]
            pairs_per_label = 4 * pairs_per_label
            pairs = pairs[:, self.label[pairs[0]] != self.label[pairs[1]]]
