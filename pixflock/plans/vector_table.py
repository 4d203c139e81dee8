"""A stored vector table, updated incrementally from a change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pixflock.functions.vectors import is_valid_vector
from pixflock.sources.keyed_table import KeyedTable
from pixflock.storage import set_aside

CHANGE_ORDER = ("changed_at", "change_id")

_SCHEMA = "image_id bigint, label string, vector array<float>, deleted boolean, changed_at timestamp, change_id bigint"


def is_valid_change(width: int) -> Column:
    """Return whether a change is a delete or has a valid vector."""
    return col("deleted") | is_valid_vector("vector", width)


class VectorTable:
    """Keeps the latest valid change per image, regardless of late arrivals, duplicates or batch boundaries."""

    def __init__(self, spark: SparkSession, folder: str, width: int):
        self.folder = folder
        self.width = width
        self._rows = KeyedTable(
            spark, f"{folder}/vectors", _SCHEMA, key=["image_id"], order=CHANGE_ORDER
        )

    def start(self, vectors: DataFrame) -> None:
        """Load the valid ``image_id, label, vector`` rows as the initial snapshot, ordered before any change."""
        null_order_cols = {
            "changed_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("long"),
        }
        self.merge(
            vectors.withColumns({"deleted": lit(False), **null_order_cols}), "start"
        )

    def merge(self, changes: DataFrame, batch_id: str) -> None:
        """Merge one batch of changes. Invalid rows are quarantined in the partition ``load=<batch_id>``."""
        is_valid = is_valid_change(self.width)
        set_aside(
            changes.filter(~is_valid), self.folder, f"invalid_rows/load={batch_id}"
        )
        self._rows.merge(changes.filter(is_valid))

    def read(self) -> DataFrame:
        """Return the non-deleted images; ``change_id`` is null for those unchanged since the initial snapshot."""
        return (
            self._rows.read()
            .filter(~col("deleted"))
            .select("image_id", "label", "vector", "change_id")
        )
