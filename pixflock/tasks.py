"""Utilities for running NumPy on Arrow batches inside Spark tasks.

Task functions produce plain ``{column: values}`` dictionaries. Values can be a NumPy array (a matrix
becomes an array column), a list, an Arrow array, or a scalar that is repeated for every row.
"""

from __future__ import annotations

import gc
import itertools
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixflock.session import ship_package
from pixflock.storage import cached
from pixflock.workers import tidy_task

SLICE_BYTES = 2 << 20

Columns = Mapping[str, object]
Batches = Iterator[pa.RecordBatch]


def map_batches(
    frame: DataFrame,
    transform: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``transform`` over each partition's batches, without a shuffle."""
    spark_schema, arrow_schema = _prepare_task(frame, schema)

    def process_partition(batches):
        with tidy_task():
            yield from (
                _to_batch(columns, arrow_schema) for columns in transform(batches)
            )

    return frame.mapInArrow(process_partition, spark_schema)


def map_rows(
    frame: DataFrame, transform: Callable[[dict], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``transform`` on each row. Intended for rows that are large units of work, such as packed blocks."""
    return map_batches(
        frame,
        lambda batches: (out for row in iter_rows(batches) for out in transform(row)),
        schema,
    )


def replace_vectors(
    frame: DataFrame,
    compute: Callable[[np.ndarray], Columns],
    schema: str,
    column: str = "vector",
) -> DataFrame:
    """Replace an array column with the columns ``compute`` derives from it, passing other columns through."""
    passthrough_schema = frame.drop(column).schema

    def process_partition(batches):
        for batch in slice_by_bytes(batches):
            yield {
                **{name: batch[name] for name in passthrough_schema.names},
                **compute(to_matrix(batch[column])),
            }

    return map_batches(
        frame,
        process_partition,
        StructType(passthrough_schema.fields + StructType.fromDDL(schema).fields),
    )


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    transform: Callable[[tuple, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``transform(key, batches)`` on each group. The group is streamed, not held in memory."""
    spark_schema, arrow_schema = _prepare_task(frame, schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(tuple(part.as_py() for part in key), batches):
            yield _to_batch(columns, arrow_schema)

    return frame.groupBy(*keys).applyInArrow(process_group, spark_schema)


@contextmanager
def dealt_out(frame: DataFrame, key: str, tasks: int) -> Iterator[DataFrame]:
    """Pre-partition and cache a DataFrame for :func:`map_cogroups` to avoid shuffling it on every iteration."""
    with cached(frame.repartitionById(tasks, key)) as partitioned_df:
        # Spark only knows the partitioning of a cached DataFrame once it is materialized.
        partitioned_df.write.format("noop").mode("append").save()
        yield partitioned_df


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    transform: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
    tasks: int,
    right_is_dealt: bool = False,
) -> DataFrame:
    """Cogroup two DataFrames on an integer key across ``tasks`` partitions and run ``transform`` on each cogroup.

    Groups must fit in memory. Set ``right_is_dealt`` if ``right`` was pre-partitioned by :func:`dealt_out`.
    """
    spark_schema, arrow_schema = _prepare_task(left, schema)
    # Fresh aliases keep Spark from pruning the right side's columns when both sides share a source.
    left = left.repartitionById(tasks, key)
    right = right.toDF(*right.columns)
    right = right if right_is_dealt else right.repartitionById(tasks, key)

    def process_cogroup(left_rows, right_rows):
        return pa.Table.from_batches(
            [_to_batch(out, arrow_schema) for out in transform(left_rows, right_rows)],
            arrow_schema,
        )

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, spark_schema)
    )


def columns_of(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.column_names, batch.columns))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_by_bytes(batches):
        yield from batch.to_pylist()


def rows_to_batches(
    rows: Iterable[Sequence], names: Sequence[str], batch_size: int = 4096
) -> Iterator[Columns]:
    """Convert individual output rows into columnar batches."""
    rows = iter(rows)
    while batch := list(itertools.islice(rows, batch_size)):
        yield dict(zip(names, map(list, zip(*batch)), strict=True))


def slice_by_rows(batches: Iterable[pa.RecordBatch], max_rows: int) -> Batches:
    """Split batches into slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def slice_by_bytes(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices of at most ``SLICE_BYTES`` (or a single row) to keep intermediate copies small."""
    for batch in filter(len, batches):
        if len(batch) == 1 or batch.nbytes <= SLICE_BYTES:
            yield batch
        else:
            yield from slice_by_bytes(slice_by_rows([batch], math.ceil(len(batch) / 2)))


def split_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Split each batch by the distinct values of ``column``, yielding ``(value, rows)`` pairs."""
    for batch in batches:
        values = batch[column].unique()
        for value in values:
            yield value.as_py(), (
                batch
                if len(values) == 1
                else batch.filter(pc.equal(batch[column], value))
            )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def task_count(
    spark: SparkSession, total_work: float, least: float, most: float
) -> int:
    """Return a task count: one per ``least`` units of work up to the core count, or more to cap each at ``most``."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, min(cores, math.ceil(total_work / least)), math.ceil(total_work / most)
    )


def _prepare_task(
    frame: DataFrame, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    ship_package(frame.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    column_lengths = [
        len(values) for values in columns.values() if not _is_scalar(values)
    ]
    n_rows = column_lengths[0] if column_lengths else 1
    arrays = [_to_array(columns[field.name], field.type, n_rows) for field in schema]
    _freeze_imports(len(sys.modules))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


@cache
def _freeze_imports(_module_count: int) -> None:
    """Exempt the modules imported so far from garbage collection.

    Spark runs a full collection after every task. Traversing NumPy, pandas and Arrow each time takes about
    50 ms, which exceeds the compute time of a task in an iterative fit.
    """
    gc.freeze()


def _is_scalar(values: object) -> bool:
    return values is None or np.isscalar(values)


def _to_array(values: object, data_type: pa.DataType, n_rows: int) -> pa.Array:
    if _is_scalar(values):
        return pa.repeat(pa.scalar(values, data_type), n_rows)
    if isinstance(values, pa.Array):
        return values
    if isinstance(values, np.ndarray) and values.ndim == 2:
        offsets = np.arange(n_rows + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), data_type.value_type), data_type
        )
    return pa.array(values, data_type)
