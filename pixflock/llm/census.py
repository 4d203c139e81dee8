"""Distributed counting that gives each text the corpus-wide frequency of its word windows (n-grams).

One row per window would shuffle many times the corpus size. Instead, texts are partitioned into small shards.
Each shard sends every hash range a report (a sorted, delta-encoded list of its distinct hashes) and receives
a reply with results in the same order. This shuffles a few bytes per window, and even the most frequent window
is sent only once per shard. Hashes are truncated, so collisions can cause overcounting, but never undercounting.

The numbers of shards and ranges both grow with the corpus. To avoid many tiny reports, each sender's fan-out
is bounded. Beyond that limit, relay stages aggregate reports from several senders and route the replies back.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, to_json, xxhash64

from pixflock.llm import arrays
from pixflock.llm.parcels import plan_shuffle_stages
from pixflock.operators.skew import top_per_group
from pixflock.storage import write_scratch_table
from pixflock.tasks import (
    Batches,
    Columns,
    columns_of,
    map_batches,
    map_cogroups,
    map_groups,
    task_count,
)

# Each hash range is sized for about 2 ** RANGE_BITS windows, assuming one window per BYTES_PER_WORD of text.
RANGE_BITS, BYTES_PER_WORD = 20, 6
MAX_CACHED_TEXTS = 500_000
_GROUPS_PER_TASK = 8
_REPORT_SCHEMA = "sender int, range int, gaps binary, counts binary, firsts binary"
_REPLY_SCHEMA = "sender int, range int, answers binary"

LookupFn = Callable[[np.ndarray], np.ndarray]


class DistributedCounter:
    """Counts window hashes across ``texts``, about ``total_bytes`` in size, sharded by the ``shard_by`` column.

    Roughly one in ``2 ** spare_bits`` windows collides with a different window. Rows with the same ``shard_by``
    value must be exact duplicates. They are counted at most ``copies`` times, so they cannot skew a shard.
    """

    def __init__(
        self,
        texts: DataFrame,
        shard_by: str,
        total_bytes: int,
        shard_bytes: int,
        spare_bits: int,
        copies: int,
    ):
        spark = texts.sparkSession
        num_shards = task_count(
            spark, total_bytes, least=shard_bytes / 4, most=shard_bytes
        )
        num_ranges = max(1, math.ceil(total_bytes / BYTES_PER_WORD / 2**RANGE_BITS))
        self._slots = _SlotMapper(num_ranges, RANGE_BITS + spare_bits)
        self._spans = plan_shuffle_stages(num_ranges)[1]
        self.shard_tasks, self._range_tasks = (
            task_count(spark, n, 1, _GROUPS_PER_TASK) for n in (num_shards, num_ranges)
        )

        keyed_df = texts.withColumn("name", to_json(struct(shard_by)))
        capped_df = map_batches(
            keyed_df, partial(_drop_excess_duplicates, copies=copies), texts.schema
        )
        sharded_df = capped_df.withColumn(
            "shard", pmod(xxhash64(shard_by), lit(num_shards)).cast("int")
        )
        partitioned_df = sharded_df.repartitionById(self.shard_tasks, "shard")
        self._dealt = top_per_group(
            partitioned_df, ["shard", shard_by], [shard_by], copies
        ).drop("rank")

    def run(
        self,
        hash_fn: Callable[[pa.Table], np.ndarray],
        result_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        finalize_fn: Callable[[pa.Table, LookupFn], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Count ``hash_fn(shard)`` over all shards and return the rows produced by ``finalize_fn(shard, look_up)``.

        ``result_fn(counts, first_shards)`` maps each hash's aggregates to a non-negative integer.
        ``look_up`` must be given all of the shard's hashes, in any order, and returns their results.
        """
        slot_mapper, span = self._slots, self._spans[0]

        def count_shard(key: tuple, batches: Batches):
            yield slot_mapper.report(
                key[0],
                span,
                *slot_mapper.count(hash_fn(pa.Table.from_batches(batches))),
            )

        def finalize_shard(replies: pa.Table, rows: pa.Table):
            return finalize_fn(
                rows, partial(slot_mapper.look_up, _decode_replies(replies))
            )

        # Both passes over the texts reuse the same shuffle output.
        replies = self._replies(
            map_groups(self._dealt, ["shard"], count_shard, _REPORT_SCHEMA),
            self._spans,
            result_fn,
        )
        replies = replies.withColumnRenamed("sender", "shard")
        return map_cogroups(
            replies,
            self._dealt,
            "shard",
            finalize_shard,
            schema,
            self.shard_tasks,
            right_is_dealt=True,
        )

    def _replies(
        self, reports: DataFrame, spans: tuple[int, ...], result_fn: Callable
    ) -> DataFrame:
        """Compute a result for every entry in ``reports``. Each report covers ``spans[0]`` hash ranges."""
        slot_mapper = self._slots
        num_tasks = self._range_tasks

        def build_replies(_: tuple, batches: Batches):
            totals = _SlotCounts(pa.Table.from_batches(batches))
            yield totals.replies(result_fn(totals.counts, totals.first_shards))

        def merge_reports(key: tuple, batches: Batches):
            totals = _SlotCounts(pa.Table.from_batches(batches))
            base_slot = key[0] - key[0] % spans[0] << slot_mapper.bits
            yield slot_mapper.report(
                key[0],
                spans[1],
                base_slot + totals.slots,
                totals.counts,
                totals.first_shards,
            )

        def route_replies(replies: pa.Table, received_reports: pa.Table):
            yield _SlotCounts(received_reports).replies(_decode_replies(replies))

        if len(spans) == 1:
            return map_groups(
                reports.repartitionById(num_tasks, "range"),
                ["range"],
                build_replies,
                _REPLY_SCHEMA,
            )
        reports = write_scratch_table(reports, "reports")
        merged_df = map_groups(
            reports.repartitionById(num_tasks, "range"),
            ["range"],
            merge_reports,
            _REPORT_SCHEMA,
        )
        replies = self._replies(merged_df, spans[1:], result_fn).withColumnRenamed(
            "sender", "relay"
        )
        return map_cogroups(
            replies,
            reports.withColumn("relay", col("range")),
            "relay",
            route_replies,
            _REPLY_SCHEMA,
            num_tasks,
        )


def _drop_excess_duplicates(batches: Batches, copies: int):
    """Drop rows this task has recently seen ``copies`` times, reducing shuffle volume for hot keys."""
    key_counts = Counter()
    for batch in arrays.slice_batches_by_bytes(batches):
        if len(key_counts) > MAX_CACHED_TEXTS:
            key_counts.clear()
        keep_mask = []
        for key in batch["name"].to_pylist():
            key_counts[key] += 1
            keep_mask.append(key_counts[key] <= copies)
        yield columns_of(batch.filter(keep_mask))


class _SlotMapper:
    """Maps each hash to a slot: one of ``num_ranges`` ranges plus an offset of ``bits`` bits."""

    def __init__(self, num_ranges: int, bits: int):
        self.ranges, self.bits = num_ranges, bits

    def count(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = np.sort(self._of(hashes))
        group_starts = np.flatnonzero(arrays.changes(slots))
        return slots[group_starts], np.diff(group_starts, append=len(slots))

    def report(
        self,
        sender: int,
        span: int,
        slots: np.ndarray,
        counts: np.ndarray,
        first_shards: np.ndarray | None = None,
    ) -> Columns:
        """Build one report per ``span`` ranges. Shards omit ``first_shards``, which would all equal ``sender``."""
        group_ids, offsets = np.divmod(slots, span << self.bits)
        is_group_start = arrays.changes(group_ids)
        bounds = np.append(np.flatnonzero(is_group_start), len(group_ids))
        return {
            "sender": sender,
            "range": group_ids[is_group_start] * span + sender % span,
            "gaps": arrays.encode_varints(
                np.where(is_group_start, offsets, offsets - np.roll(offsets, 1)), bounds
            ),
            "counts": arrays.encode_varints(counts, bounds),
            "firsts": (
                None
                if first_shards is None
                else arrays.encode_varints(first_shards, bounds)
            ),
        }

    def look_up(self, results: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return results[np.unique(self._of(hashes), return_inverse=True)[1]]

    def _of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.ranges << self.bits)).view(np.int64)


class _SlotCounts:
    """Aggregates reports into distinct ``slots`` with their ``counts`` and ``first_shards``."""

    def __init__(self, reports: pa.Table):
        deltas, self._bounds = arrays.decode_varints(reports["gaps"])
        prefix_sums = arrays.counts_to_bounds(deltas)
        report_ids = arrays.bounds_to_group_ids(self._bounds)
        slots = prefix_sums[1:] - prefix_sums[self._bounds[report_ids]]
        self._order = slots.argsort()
        self._names = {name: reports[name].to_numpy() for name in ("sender", "range")}
        self._firsts = np.flatnonzero(arrays.changes(slots[self._order]))
        is_relayed = not reports["firsts"].null_count
        shards = (
            arrays.decode_varints(reports["firsts"])[0]
            if is_relayed
            else self._names["sender"][report_ids]
        )
        self.slots = slots[self._order[self._firsts]]
        self.counts = np.add.reduceat(
            arrays.decode_varints(reports["counts"])[0][self._order], self._firsts
        )
        self.first_shards = np.minimum.reduceat(shards[self._order], self._firsts)

    def replies(self, results: np.ndarray) -> Columns:
        """Expand per-slot ``results`` into one reply per report, preserving entry order."""
        entry_results = np.empty(len(self._order), np.int64)
        entry_results[self._order] = results.repeat(
            np.diff(self._firsts, append=len(entry_results))
        )
        return {
            **self._names,
            "answers": arrays.encode_varints(entry_results, self._bounds),
        }


def _decode_replies(replies: pa.Table) -> np.ndarray:
    return arrays.decode_varints(replies.sort_by("range")["answers"])[0]
