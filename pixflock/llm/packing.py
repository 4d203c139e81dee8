"""Pack tokenised documents into as few training sequences as possible, without splitting any that fit in one.

Pieces are hash-partitioned into groups of bounded size with the same length distribution. Each group is
packed with best-fit decreasing, then improved by swapping pieces between underfull sequences. Every swap
increases the sum of squared fills (Fleszar and Hindi 2002), consolidating free space until a sequence is empty.
The emptiest sequences of several groups are then repacked together, level by level, until one group remains.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    pmod,
    struct,
    xxhash64,
)

from pixflock.bounded import broadcast_model
from pixflock.llm import arrays
from pixflock.llm.corpus import texts
from pixflock.llm.tokens import encoder_for, pack_token_ids
from pixflock.storage import write_scratch_table
from pixflock.tasks import Batches, columns_of, map_batches, map_groups

CAPACITY = 2048
GROUP_PIECES, MERGED_GROUPS = 16_384, 8


def split_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Encode each text, append ``end_id``, and split the result into pieces every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian 32-bit). A null or empty text yields one piece containing only ``end_id``. Rows are split
    independently, so null ids stay null and duplicate rows produce duplicate pieces. Other columns are ignored.
    """
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def encode_and_split(batches: Batches):
        for batch in arrays.slice_batches_by_bytes(batches):
            ids, bounds = encoder_for(broadcast_tokenizer.value).encode(
                arrays.TextBuffer.of(batch["text"])
            )
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            counts = -(-np.diff(bounds) // capacity)
            row_index = np.arange(len(batch)).repeat(counts)
            piece_index = arrays.ranges(np.zeros_like(counts), counts)
            piece_bounds = np.append(
                bounds[row_index] + piece_index * capacity, len(ids)
            )
            yield {
                "doc_id": batch["doc_id"].take(row_index),
                "piece": piece_index,
                "start": piece_index * capacity,
                "length": np.diff(piece_bounds),
                "ids": pack_token_ids(ids, piece_bounds),
            }

    return map_batches(
        texts(docs),
        encode_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to each row of a DataFrame with a ``length`` column.

    Existing columns with those two names are replaced; all others pass through. Lengths must be between 1
    and ``capacity``. Ties are broken by row hash, so the result is independent of row order. Duplicate
    rows are all packed, and empty input produces no sequences. Each task packs about ``group_pieces`` rows.
    """
    pieces = write_scratch_table(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("row")), "pieces"
    )
    count, valid_count = pieces.agg(
        F.count("*"), count_if(col("row.length").between(1, capacity))
    ).first()
    if valid_count < count:
        raise ValueError(
            f"{count - valid_count} pieces have no length between 1 and {capacity}"
        )
    n_groups = max(1, math.ceil(count / group_pieces))

    pending_df = pieces.select("row", "row.length", xxhash64("row").alias("tie"))
    schema = f"{pending_df.schema.toDDL()}, group int, sequence_id bigint, offset bigint, open boolean"
    closed_dfs = []
    pending_df = pending_df.withColumn("group", col("tie"))
    while True:
        partitioned_df = pending_df.withColumn(
            "group", pmod("group", lit(n_groups)).cast("int")
        ).repartitionById(n_groups, "group")
        pack = partial(
            _pack_group,
            capacity=capacity,
            groups=n_groups,
            open_pieces=group_pieces // MERGED_GROUPS,
        )
        packed_df = map_groups(partitioned_df, ["group"], pack, schema)
        if n_groups == 1:
            return reduce(DataFrame.union, closed_dfs, packed_df).select(
                "row.*", "sequence_id", "offset"
            )
        packed_df = write_scratch_table(packed_df, "packed")
        closed_dfs.append(packed_df.filter("NOT open"))
        pending_df = packed_df.filter("open")
        n_groups = math.ceil(n_groups / MERGED_GROUPS)


def _pack_group(
    key: tuple, batches: Batches, capacity: int, groups: int, open_pieces: int
):
    """Pack one group. Repacking reuses the existing sequence ids and never increases the number of sequences.

    The emptiest underfull sequences are marked ``open``: at least one, and up to ``open_pieces`` pieces in total.
    """
    rows = pa.Table.from_batches(batches)
    sequence_sort_keys = (
        [("sequence_id", "ascending")] if "sequence_id" in rows.column_names else []
    )
    rows = rows.sort_by(
        [("length", "descending"), ("tie", "ascending"), *sequence_sort_keys]
    )
    lengths = rows["length"].to_numpy()
    bins = best_fit(lengths.tolist(), capacity)
    sequence_ids = np.arange(len(bins)) * groups + key[0]
    if sequence_sort_keys:
        existing_bins = defaultdict(list)
        for item, sequence_id in enumerate(rows["sequence_id"].to_pylist()):
            existing_bins[sequence_id].append(item)
        bins, sequence_ids = min(bins, list(existing_bins.values()), key=len), np.array(
            sorted(existing_bins)
        )
    bins = improve_by_swaps(bins, lengths.tolist(), capacity)

    order = np.concatenate(bins)
    bounds = arrays.counts_to_bounds([len(items) for items in bins])
    bin_ids = arrays.bounds_to_group_ids(bounds)
    offsets = arrays.counts_to_bounds(lengths[order])
    fill = np.diff(offsets[bounds])
    is_open = np.zeros(len(bins), bool)
    fill_order = fill.argsort(kind="stable")
    cumulative_pieces = np.diff(bounds)[fill_order].cumsum()
    is_open[fill_order] = (
        cumulative_pieces <= max(open_pieces, cumulative_pieces[0])
    ) & (fill[fill_order] < capacity)
    placement_cols = {
        "sequence_id": sequence_ids[bin_ids],
        "offset": offsets[:-1] - offsets[bounds[bin_ids]],
        "open": is_open[bin_ids],
    }
    passthrough_cols = {
        name: rows[name].take(order) for name in ("row", "length", "tie", "group")
    }
    return map(
        columns_of, pa.table({**passthrough_cols, **placement_cols}).to_batches()
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into sequences: ``sequence_id``, concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, in input order, to the fullest bin with enough free space."""
    bins, bins_by_free_space = [], defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r tokens of free space.
    )
    for item, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << free_space - length
    return bins


def improve_by_swaps(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Move load from the emptiest bins to fuller ones until no swap helps or the bin count reaches its lower bound."""
    search = _SwapSearch(bins, lengths, capacity)
    min_bins = max(
        math.ceil(sum(lengths) / capacity),
        sum(2 * length > capacity for length in lengths),
    )
    n_bins, improved = len(bins), True
    while improved:
        improved = False
        for source in search.fill.argsort(kind="stable").tolist():
            while (
                n_bins > min_bins
                and 0 < search.fill[source] < capacity
                and search.lighten(source)
            ):
                n_bins = n_bins - (not search.bins[source])
                improved = True
    return [items for items in search.bins if items]


class _SwapSearch:
    """Local search state: the bins and a table of swap candidates (up to two items) for each underfull bin."""

    def __init__(self, bins: list[list[int]], lengths: Sequence[int], capacity: int):
        self.bins = [list(items) for items in bins]
        self.lengths = lengths
        self.capacity = capacity
        self.fill = np.array([sum(lengths[item] for item in items) for items in bins])
        self.table = self._listed(range(len(bins)))

    def lighten(self, source: int) -> bool:
        """Apply the best move, one-for-one swap or two-for-one swap from the ``source`` bin.

        Returns False if none increases the sum of squared fills.
        """
        source_subsets = self._parcels(source)
        # largest[n, s]: length of the largest source subset of at most s tokens that can be swapped for n items.
        largest = np.zeros((3, self.capacity + 1), np.int32)
        for count, size in source_subsets:
            largest[slice(None) if count == 1 else 1, size] = size
        np.maximum.accumulate(largest, axis=1, out=largest)

        targets, fill, target_sizes, lookup_index = self.table
        fill_delta = (largest.take(lookup_index) - target_sizes).clip(0)
        gain = np.where(
            targets == source, 0, fill_delta * (fill + fill_delta - self.fill[source])
        )
        best = gain.argmax()
        if gain[best] <= 0:
            return False
        size = int(target_sizes[best] + fill_delta[best])
        target = int(targets[best])
        target_items = self._parcels(target)[
            lookup_index[best] // (self.capacity + 1), target_sizes[best]
        ]
        self._move(
            source_subsets.get((1, size)) or source_subsets[2, size], source, target
        )
        self._move(target_items, target, source)
        unchanged = self.table.compress(
            (targets != source) & (targets != target), axis=1
        )
        self.table = np.hstack([unchanged, self._listed([source, target])])
        return True

    def _parcels(self, bin_id: int) -> dict[tuple[int, int], tuple[int, ...]]:
        """Return one subset of up to two of a bin's items for each possible (item count, total length)."""
        items_by_length = defaultdict(list)
        for item in self.bins[bin_id]:
            items_by_length[self.lengths[item]].append(item)
        items = [item for group in items_by_length.values() for item in group[:2]]
        subsets = (
            subset for count in range(3) for subset in combinations(items, count)
        )
        return {
            (len(subset), sum(self.lengths[item] for item in subset)): subset
            for subset in subsets
        }

    def _listed(self, bin_ids: Sequence[int]) -> np.ndarray:
        """Build the swap candidate table for these bins: bin id, fill, subset length and swap lookup index."""
        fills = ((bin_id, int(self.fill[bin_id])) for bin_id in bin_ids)
        rows = [
            (
                bin_id,
                fill,
                size,
                count * (self.capacity + 1) + size + self.capacity - fill,
            )
            for bin_id, fill in fills
            if 0 < fill < self.capacity
            for count, size in self._parcels(bin_id)
        ]
        return np.array(rows, np.int32).reshape(-1, 4).T.copy()

    def _move(self, items: Sequence[int], source: int, target: int) -> None:
        for item in items:
            self.bins[source].remove(item)
            self.bins[target].append(item)
            self.fill[source] -= self.lengths[item]
            self.fill[target] += self.lengths[item]
