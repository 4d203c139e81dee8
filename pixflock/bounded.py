"""Size-checked collect and broadcast helpers. All driver collects and broadcasts go through this module."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_MODEL_BYTES = 512 << 20
MAX_INLINE_BYTES = 256 << 10


class TooLarge(ValueError):
    """Raised when data that must be model-sized exceeds its size limit."""


class _PickledPayload(bytes):
    """Pre-pickled bytes that deserialise directly to the original object."""

    def __reduce__(self):
        return pickle.loads, (bytes(self),)


class _InlineBroadcast(NamedTuple):
    """A ``Broadcast`` substitute for small models that are faster to ship in the task closure."""

    value: object

    def destroy(self) -> None:
        """No-op: there are no broadcast resources to release."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame. Raises ``TooLarge`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLarge(f"More than {limit} {description}")
    return rows


def broadcast_model(spark: SparkSession, model: object) -> Broadcast | _InlineBroadcast:
    """Broadcast a model after checking its size. Uses cloudpickle to support lambdas and script-defined classes."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise TooLarge(
            f"The model takes {len(payload)} bytes, more than {MAX_MODEL_BYTES}"
        )
    return (
        _InlineBroadcast(model)
        if len(payload) <= MAX_INLINE_BYTES
        else spark.sparkContext.broadcast(_PickledPayload(payload))
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of model parameters or settings. Values may be NumPy scalars or arrays."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
