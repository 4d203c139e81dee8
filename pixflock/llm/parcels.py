"""Shuffle large numbers of small integer records as compressed batches (parcels), not one Spark row each.

On a large corpus, a sender writing to every bucket would degrade to one record per parcel. Each shuffle stage
therefore routes on a single digit of the bucket id and writes at most ``FAN_OUT`` parcels per sender. Between
stages, intermediate groups (relays) of about one bucket's size merge records bound for the same bucket range.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixflock.llm import arrays
from pixflock.tasks import Batches, Columns, map_groups, task_count

PARCEL_SCHEMA = "bucket int, parcel binary"
FAN_OUT, BUCKETS_PER_TASK = 4096, 8


def plan_shuffle_stages(buckets: int) -> tuple[int, tuple[int, ...]]:
    """Return the per-stage fan-out for ``buckets`` and the size of the bucket range left after each stage."""
    n_stages = next(n_stages for n_stages in count(1) if FAN_OUT**n_stages >= buckets)
    radix = next(
        radix
        for radix in count(math.floor(buckets ** (1 / n_stages)))
        if radix**n_stages >= buckets
    )
    return radix, tuple(radix**stage for stage in reversed(range(n_stages)))


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to their ``buckets`` through a multi-stage shuffle.

    Records are the columns of an integer matrix with ``fields`` rows, sorted ascending by the first row.
    ``bucket_of`` maps records to bucket ids. ``spans`` holds the size of the bucket range left after each stage.
    """

    buckets: int
    fields: int
    bucket_of: Callable[[np.ndarray], np.ndarray]
    digits: int
    spans: tuple[int, ...]

    @classmethod
    def to(
        cls, buckets: int, fields: int, partitioner: Callable[[np.ndarray], np.ndarray]
    ) -> ShuffleRouter:
        return cls(buckets, fields, partitioner, *plan_shuffle_stages(buckets))

    def send(self, records: np.ndarray, sender_id: int) -> Columns:
        """Encode records as ``PARCEL_SCHEMA`` rows. ``sender_id`` selects relays and must be stable across retries."""
        return self._parcels(records, sender_id % self.spans[0], self.spans[0])

    def deliver(
        self,
        parcels: DataFrame,
        combine: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> DataFrame:
        """Run any intermediate shuffle stages so that ``bucket`` holds each parcel's final destination.

        Each relay forwards ``combine(records)``. If that changes a record's bucket, its destination is arbitrary.
        """

        def merge_and_forward(key: tuple, batches: Batches, span: int):
            records = self.receive(pa.Table.from_batches(batches))
            base_bucket = key[0] - key[0] % (span * self.digits)
            yield self._parcels(
                combine(records) if combine else records,
                base_bucket + key[0] % span,
                span,
            )

        for span in self.spans[1:]:
            parcels = map_groups(
                self.dealt(parcels),
                ["bucket"],
                partial(merge_and_forward, span=span),
                PARCEL_SCHEMA,
            )
        return parcels

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that buckets are distributed evenly across tasks."""
        return df.repartitionById(self.tasks(df), "bucket")

    def tasks(self, df: DataFrame) -> int:
        return task_count(df.sparkSession, self.buckets, least=1, most=BUCKETS_PER_TASK)

    def receive(self, parcels: pa.Table) -> np.ndarray:
        """Decode parcels and return their records sorted by the first field."""
        parts = [
            arrays.unpack(parcel).reshape(self.fields, -1)
            for parcel in parcels["parcel"].to_pylist()
        ]
        for part in parts:
            np.cumsum(part[0], out=part[0])
        records = np.hstack([np.empty((self.fields, 0), np.int64), *parts])
        parts.clear()
        return records.take(records[0].argsort(kind="stable"), axis=1)

    def _parcels(self, records: np.ndarray, base_bucket: int, span: int) -> Columns:
        digit = (self.bucket_of(records) // span % self.digits).astype(np.uint16)
        sizes = np.bincount(digit)
        used_digits = np.flatnonzero(sizes)
        parts = np.split(
            records.take(digit.argsort(kind="stable"), axis=1),
            sizes[used_digits].cumsum(),
            axis=1,
        )[:-1]
        for part in parts:
            part[0, 1:] = np.diff(part[0])
        return {
            "bucket": base_bucket + used_digits * span,
            "parcel": [arrays.pack(part.ravel()) for part in parts],
        }
