"""The point table used by all clustering operators, and utilities for iterating over it.

A point table has the columns ``space string``, ``id bigint`` and ``vector array``. Points are only
compared within their space, where ids are unique and vectors are finite and of equal length. One table can
therefore hold several features of the same images, so each Spark job updates the models for all of them.
"""

from __future__ import annotations

import copy
import itertools
import math
import pickle
from collections.abc import Callable, Collection, Iterable, Mapping
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    call_function,
    col,
    concat_ws,
    count_distinct,
    create_map,
    floor,
    format_string,
    lit,
    pmod,
    sin,
    size,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType, FloatType

from pixflock.bounded import TooLarge, broadcast_model, collect_bounded
from pixflock.functions.vectors import is_valid_vector
from pixflock.storage import materialize, write_with_metrics
from pixflock.tasks import (
    Batches,
    Columns,
    columns_of,
    map_batches,
    map_groups,
    map_rows,
    iter_rows,
    slice_by_rows,
    split_by,
    task_count,
    to_matrix,
)

DEFAULT_SPACE = "vectors"
DEFAULT_SEED = 42
MAX_SPACES, OBSERVED_SPACES = 10_000, 256
BLOCK_ROWS = 2048
PARTITION_VALUES = 1 << 23
COLLECTED_PARTITIONS = 64
COLLECTED_BYTES = 128 << 20
MERGE_FAN_IN = 256


class Shape(NamedTuple):
    rows: int
    width: int


def as_points(
    table: DataFrame,
    key: str,
    width: int,
    vector: str = "vector",
    space: str = DEFAULT_SPACE,
) -> DataFrame:
    """Build a point table from rows whose vector has exactly ``width`` finite values. Other columns are kept."""
    valid_df = table.filter(is_valid_vector(vector, width))
    return valid_df.withColumnsRenamed({key: "id", vector: "vector"}).withColumn(
        "space", lit(space)
    )


def space_shapes(points: DataFrame) -> dict[str, Shape]:
    """Return the row count and vector width of each space."""
    return _count_spaces(points)[0]


def materialize_with_shapes(points: DataFrame) -> tuple[DataFrame, dict[str, Shape]]:
    """Checkpoint a point table and collect its :func:`space_shapes` as observed metrics in the same job."""
    shape_key = concat_ws(":", size("vector"), "space")
    max_items = lit(OBSERVED_SPACES)
    top_keys = call_function("approx_top_k", shape_key, max_items, 2 * max_items)
    materialized_df, (total_rows, counts) = write_with_metrics(
        points, materialize, F.count("*"), top_keys
    )
    # The sketch is exact as long as it holds every key. Verify this against the total row count.
    parsed_counts = [(*item.partition(":")[::2], count) for item, count in counts]
    shapes = dict(
        sorted(
            (space, Shape(count, int(width))) for width, space, count in parsed_counts
        )
    )
    is_exact = (
        len(shapes) == len(counts) < OBSERVED_SPACES
        and sum(s.rows for s in shapes.values()) == total_rows
    )
    return materialized_df, shapes if is_exact else space_shapes(materialized_df)


def shapes_classes_and_fingerprints(
    points: DataFrame,
) -> tuple[dict[str, Shape], int, dict[str, str]]:
    """Return :func:`shapes_and_classes` plus a content fingerprint per space that tolerates rounding error."""
    checksum = aggregate(
        F.transform("vector", lambda x, i: x * sin(i + 1)),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    fingerprint = format_string(
        "%d/%.7e", bit_xor(xxhash64("id")), F.sum(checksum * sin(col("id") + 1))
    )
    shapes, rows = _count_spaces(
        points, count_distinct("label").alias("classes"), fingerprint.alias("stamp")
    )
    return (
        shapes,
        max([1, *(row.classes for row in rows)]),
        {row.space: row.stamp for row in rows},
    )


def shapes_and_classes(points: DataFrame) -> tuple[dict[str, Shape], int]:
    """Compute :func:`space_shapes` and the default number of clusters in one pass.

    The default is the highest count of distinct non-null labels in any space, with a minimum of 1.
    """
    shapes, rows = _count_spaces(points, count_distinct("label").alias("classes"))
    return shapes, max([1, *(row.classes for row in rows)])


def by_space(values: Mapping[str, int | float]) -> Column:
    """Return a column that looks up each row's space in ``values``."""
    if not values:
        return lit(0)
    return create_map(*(lit(part) for item in values.items() for part in item))[
        col("space")
    ]


def hash_bucket(counts: Mapping[str, int], first: int = 0) -> Column:
    """Hash each point's id to a bucket. Each space gets its own range of ``counts[space]`` buckets."""
    offsets = dict(zip(counts, itertools.accumulate(counts.values(), initial=first)))
    return (by_space(offsets) + pmod(xxhash64("id"), by_space(counts))).cast("int")


def sum_by_space(
    df: DataFrame,
    partitions: int,
    compute_sums: Callable[[Batches, Any], Iterable[tuple[str, np.ndarray]]],
    model: Any,
    sum_bytes: int,
) -> dict[str, np.ndarray]:
    """Sum the model-sized arrays yielded by ``compute_sums(batches, model)`` per space, in one pass.

    Each task emits one flattened partial sum per space, about ``sum_bytes`` in total. If these are numerous
    or large, they are tree-aggregated on the executors first, so the amount collected to the driver does not
    grow with data or cluster size.
    """
    model_bc = broadcast_model(df.sparkSession, model)

    def sum_partition(batches):
        return _serialize_sums(
            _merge_partial_sums(compute_sums(batches, model_bc.value))
        )

    def merge_group(_, batches):
        return _serialize_sums(
            _merge_partial_sums(_deserialize_sums(iter_rows(batches)))
        )

    sums_df = map_batches(df, sum_partition, "space string, sums binary")
    while partitions > max(
        1, min(COLLECTED_PARTITIONS, COLLECTED_BYTES // max(1, sum_bytes))
    ):
        partitions = math.ceil(partitions / MERGE_FAN_IN)
        group_id = floor(spark_partition_id() / MERGE_FAN_IN).cast("int")
        grouped_df = sums_df.withColumn("group", group_id).repartitionById(
            partitions, "group"
        )
        sums_df = map_groups(
            grouped_df, ["group"], merge_group, "space string, sums binary"
        )
    try:
        return _merge_partial_sums(_deserialize_sums(sums_df.collect()))
    finally:
        model_bc.destroy()


class LocalBlock(NamedTuple):
    """Task-local substitute for :class:`VectorBlocks`, used when a space fits in a single block."""

    space: str
    matrix: np.ndarray

    @property
    def shapes(self) -> dict[str, Shape]:
        return {self.space: Shape(*self.matrix.shape)}

    def total(
        self, compute_sums: Callable, models: Mapping[str, Any], _values: int
    ) -> dict[str, np.ndarray]:
        return _merge_partial_sums(
            [(self.space, compute_sums(self.matrix, models[self.space]))]
        )


class VectorBlocks:
    """A point table packed into cached matrices for iterative algorithms.

    Use it as a context manager. Block contents are independent of input row order. The cache is backed by
    a checkpoint, so blocks are reloaded if an executor is lost. Each partition holds a single space and
    only returns sums for that space's models. If ``shapes`` is given, vectors may be binary, with one
    unsigned byte per value, and are then shuffled and stored in that compact form.
    """

    def __init__(self, points: DataFrame, shapes: Mapping[str, Shape] | None = None):
        self.spark = points.sparkSession
        self.points = points
        self.shapes = space_shapes(points) if shapes is None else dict(shapes)
        total_rows = sum(shape.rows for shape in self.shapes.values())
        max_width = max((shape.width for shape in self.shapes.values()), default=1)
        num_tasks = task_count(
            self.spark,
            total_rows,
            least=BLOCK_ROWS / 2,
            most=PARTITION_VALUES / max_width,
        )
        partition_counts = {
            space: max(1, round(num_tasks * s.rows / total_rows))
            for space, s in self.shapes.items()
        }
        self._partitions = max(1, sum(partition_counts.values()))
        self._whole = {
            space
            for space, s in self.shapes.items()
            if partition_counts[space] == 1 and s.rows <= BLOCK_ROWS
        }
        data_type = points.schema["vector"].dataType
        is_binary = data_type == BinaryType()
        self._dtype = dtype = (
            np.uint8
            if is_binary
            else np.float32 if data_type.elementType == FloatType() else np.float64
        )

        def pack_blocks(batches):
            for space, block in split_by(slice_by_rows(batches, BLOCK_ROWS), "space"):
                vectors = block["vector"]
                matrix = (
                    b"".join(vectors.to_pylist())
                    if is_binary
                    else to_matrix(vectors).astype(dtype).tobytes()
                )
                yield {
                    "space": space,
                    "ids": block["id"].to_numpy().tobytes(),
                    "matrix": matrix,
                }

        sorted_df = (
            points.select("space", col("id").cast("long"), "vector")
            .repartitionById(self._partitions, hash_bucket(partition_counts))
            .sortWithinPartitions("space", "id")
        )
        self._blocks = materialize(
            map_batches(
                sorted_df, pack_blocks, "space string, ids binary, matrix binary"
            )
        )

    def __enter__(self) -> VectorBlocks:
        self._blocks.persist()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def total(
        self,
        compute_sums: Callable[[np.ndarray, Any], np.ndarray],
        models: Mapping[str, Any],
        values: int,
    ) -> dict[str, np.ndarray]:
        """Sum ``compute_sums(matrix, models[space])`` across blocks, returning a flat array per space in ``models``.

        ``values`` is the maximum length of any space's sum. It determines how many sums are collected at once.
        """
        dtype = self._dtype

        def iter_partial_sums(batches, models_by_space):
            for block in iter_rows(batches):
                partial_sum = np.asarray(
                    compute_sums(
                        _unpack(block, dtype)[1], models_by_space[block["space"]]
                    )
                )
                if partial_sum.size > values:
                    raise TooLarge(
                        f"A sum has {partial_sum.size} values, more than the {values} announced"
                    )
                yield block["space"], partial_sum

        return sum_by_space(
            self._of(models),
            self._partitions,
            iter_partial_sums,
            dict(models),
            sum_bytes=8 * values,
        )

    def iterate(
        self, fit: Callable[[VectorBlocks | LocalBlock, dict], dict], starts: Mapping
    ) -> dict:
        """Run the iterative ``fit(blocks, starts)``. Each key of ``starts`` must have a ``space`` attribute.

        A single-block space needs no aggregation across tasks, so all its iterations run inside one task. Any
        start that ``fit`` omits from that result falls back to the distributed passes used for larger spaces.
        """

        def fit_locally(_, matrix: np.ndarray, space_starts: dict):
            yield {
                "models": pickle.dumps(
                    fit(
                        LocalBlock(next(iter(space_starts)).space, matrix), space_starts
                    )
                )
            }

        local, models = {}, {}
        for start in (start for start in starts if start.space in self._whole):
            local.setdefault(start.space, {})[start] = starts[start]
        for row in (
            collect_bounded(
                self.map(fit_locally, local, "models binary"), len(local), "spaces"
            )
            if local
            else []
        ):
            models |= pickle.loads(row.models)
        return models | fit(
            self,
            {start: model for start, model in starts.items() if start not in models},
        )

    def only(self, spaces: Collection[str]) -> VectorBlocks:
        """Return a view filtered to ``spaces`` that shares the cached blocks."""
        view = copy.copy(self)
        view.shapes, view._blocks = {
            space: self.shapes[space] for space in sorted(spaces)
        }, self._of(spaces)
        view.points = self.points.filter(col("space").isin(list(spaces)))
        return view

    def map(
        self,
        transform: Callable[[np.ndarray, np.ndarray, Any], Iterable[Columns]],
        models: Mapping[str, Any],
        schema: str,
    ) -> DataFrame:
        """Apply ``transform(ids, matrix, models[space])`` to each block and add a ``space`` column to its output."""
        dtype = self._dtype
        models_bc = broadcast_model(self.spark, dict(models))

        def transform_block(block):
            for columns in transform(
                *_unpack(block, dtype), models_bc.value[block["space"]]
            ):
                yield {"space": block["space"], **columns}

        return map_rows(self._of(models), transform_block, f"space string, {schema}")

    def _of(self, spaces: Collection[str]) -> DataFrame:
        space_filter = col("space").isin(list(spaces))
        return (
            self._blocks
            if len(spaces) == len(self.shapes)
            else self._blocks.filter(space_filter)
        )


def label_points(points: DataFrame, models: Mapping[tuple[str, int], Any]) -> DataFrame:
    """Return one row per point and model of its space, with the model's ``k`` and predicted ``cluster``."""
    models_bc = broadcast_model(points.sparkSession, dict(models))

    def predict_batches(batches):
        for space, batch in split_by(batches, "space"):
            matrix = to_matrix(batch["vector"])
            columns = columns_of(batch)
            for (model_space, k), model in models_bc.value.items():
                if model_space == space:
                    yield {**columns, "k": k, "cluster": model.predict(matrix)}

    return map_batches(
        points, predict_batches, f"{points.schema.toDDL()}, k int, cluster int"
    )


def _count_spaces(
    points: DataFrame, *extra_aggs: Column
) -> tuple[dict[str, Shape], list[Row]]:
    counts_df = points.groupBy("space", size("vector").alias("width")).agg(
        F.count("*").alias("rows"), *extra_aggs
    )
    rows = sorted(collect_bounded(counts_df, MAX_SPACES, "spaces"))
    shapes = {row.space: Shape(row.rows, row.width) for row in rows}
    if len(shapes) < len(rows):
        raise ValueError("Vectors of one space differ in length")
    return shapes, rows


def _unpack(block: dict, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], np.int64)
    return ids, np.frombuffer(block["matrix"], dtype).reshape(len(ids), -1).astype(
        np.float64, copy=False
    )


def _merge_partial_sums(
    partial_sums: Iterable[tuple[str, np.ndarray]],
) -> dict[str, np.ndarray]:
    totals = {}
    for space, values in partial_sums:
        totals[space] = (
            totals.get(space, 0.0) + np.asarray(values, dtype=np.float64).ravel()
        )
    return totals


def _serialize_sums(totals: Mapping[str, np.ndarray]) -> Iterable[Columns]:
    return (
        {"space": space, "sums": values.tobytes()} for space, values in totals.items()
    )


def _deserialize_sums(rows: Iterable) -> Iterable[tuple[str, np.ndarray]]:
    return ((row["space"], np.frombuffer(row["sums"])) for row in rows)
