"""A merge-on-read Parquet table that returns the latest row per key, ranked by the ``order`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from pixflock.bounded import create_small_dataframe
from pixflock.operators.skew import join_lookup, latest_per_key
from pixflock.storage import (
    exists,
    latest_version,
    read_or_empty,
    stored_bytes,
    write_version,
)

# Up to this size, neither compaction nor avoiding a shuffle is worth the extra jobs.
SMALL_BYTES = 64 << 20


class KeyedTable:
    """Single-writer upserts on plain Parquet.

    A merge appends only new or newer rows, so write volume scales with the batch size, not the table size.
    Once the accumulated changes outgrow the base, the table is compacted into a new base version.
    Files are never modified in place, so a merge can safely be interrupted or retried at any point.
    Older versions are no longer read, and may be expired by the folder's owner.

    A delete is a tombstone: a regular row flagged by a column of the caller's choice. Tombstones must be
    retained so that a late-arriving older row cannot restore a deleted key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str],
        small_bytes: int = SMALL_BYTES,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.order = list(order)
        self.small_bytes = small_bytes

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        base_path = latest_version(self.spark, self.folder)
        if base_path is None:
            return create_small_dataframe(self.spark, [], self.schema)
        df = self._stored(base_path)
        return (
            latest_per_key(df, self.key, self.order)
            if exists(self.spark, _changes(base_path))
            else df
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``updates``: insert new keys, and update existing keys when the incoming row is newer."""
        latest_updates = latest_per_key(
            updates.to(StructType.fromDDL(self.schema)), self.key, self.order
        )
        base_path = latest_version(self.spark, self.folder)
        if base_path is None:
            write_version(latest_updates, self.folder)
            return

        key = struct(*self.key)
        order = struct(*self.order)
        existing = self._stored(base_path).select(
            key.alias("_key"), order.alias("_order")
        )
        if stored_bytes(self.spark, base_path) > self.small_bytes:
            # Filter a large table to the incoming keys to avoid shuffling it for every small batch.
            existing = join_lookup(
                existing,
                latest_updates.select(key.alias("_key")),
                ["_key"],
                spread_by=["_key"],
            )
        upserts = latest_updates.join(
            existing, (key == col("_key")) & (order <= col("_order")), "left_anti"
        )
        upserts.write.mode("append").parquet(_changes(base_path))
        if stored_bytes(self.spark, _changes(base_path)) > max(
            stored_bytes(self.spark, base_path), self.small_bytes
        ):
            write_version(self.read(), self.folder)

    def _stored(self, base_path: str) -> DataFrame:
        changes = read_or_empty(self.spark, _changes(base_path), self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(base_path).unionByName(changes)
        )


def _changes(base_path: str) -> str:
    return f"{base_path}-changes"
