"""Schemas and reader for the Parquet tables in a collection's data folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from pixflock.storage import stored_bytes

SCHEMAS = {
    "image_files": "path string, modified_at timestamp, content binary",
    "photos": "photo_id bigint, image_path string, label string, height int, width int, channels int, pixels binary",
    "keypoints": "photo_id bigint, kp bigint, descriptor array<float>",
    "descriptors": "image_id bigint, label string, vector array<float>",
    "vectors": "image_id bigint, label string, split string, vector array<float>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "vector_changes": (
        "change_id bigint, image_id bigint, deleted boolean, label string, vector array<float>, "
        "changed_at timestamp, logged_at timestamp"
    ),
    "assignments": (
        "image_id bigint, feature string, model string, x double, y double, z double, label string, "
        "cluster int, image_path string"
    ),
    "result_files": "path string, modified_at timestamp, content string",
    "stored_centers": "center_id bigint, center array<double>, variances array<double>, weight double",
    "visual_words": "word_id bigint, center array<double>",
    "net_weights": "tensor string, shape array<int>, weights array<float>",
}
# Expected vector dimension for each table.
VECTOR_DIMENSIONS = {
    "descriptors": 384,
    "vectors": 32,
    "vector_changes": 32,
    "embeddings": 64,
}
# Size below which a table is worth repartitioning; higher for tables with a greater compute cost per byte.
REPARTITION_BYTES = {
    "image_files": 512 << 20,
    "photos": 512 << 20,
    "result_files": 64 << 20,
    "keypoints": 16 << 20,
    "descriptors": 16 << 20,
}
# A descriptor can be many times larger than its image, so these tables also have a rows-per-task limit.
REPARTITION_ROWS = {"image_files": 16_384, "photos": 16_384}


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the table ``name`` from ``data_dir``.

    A small table has too few row groups to use all cores, so ``spread`` repartitions it ahead of expensive
    per-row work. A large table is shuffled only if its splits would average more than ``REPARTITION_ROWS`` rows.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if not spread:
        return df
    parallelism = spark.sparkContext.defaultParallelism
    min_partitions = (
        math.ceil(df.count() / REPARTITION_ROWS[name])
        if name in REPARTITION_ROWS
        else 0
    )
    if (
        stored_bytes(spark, path) < REPARTITION_BYTES[name]
        or min_partitions > df.rdd.getNumPartitions()
    ):
        return df.repartition(
            parallelism * max(1, math.ceil(min_partitions / parallelism))
        )
    return df
