"""Load the tables in a data directory with the schemas the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixflock.functions.networks import Network
from pixflock.functions.vectors import is_valid_vector
from pixflock.names import RUN_KEYS
from pixflock.operators.centers import Centers
from pixflock.operators.images import IMAGE_COLUMNS
from pixflock.operators.points import as_points
from pixflock.sources.models import load_networks
from pixflock.sources.tables import VECTOR_DIMENSIONS, read_table


def photos(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the photos as an image table with ``photo_id`` and ``extra_cols``."""
    return read_table(spark, data_dir, "photos", spread=True).select(
        "photo_id", *extra_cols, *IMAGE_COLUMNS
    )


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files", spread=True)


def result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_files", spread=True)


def descriptors(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the valid descriptors with ``image_id`` and ``extra_cols``."""
    df = read_table(spark, data_dir, "descriptors", spread=True)
    return df.filter(
        is_valid_vector("vector", VECTOR_DIMENSIONS["descriptors"])
    ).select("image_id", *extra_cols, "vector")


def points(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the valid vectors as a point table with ``extra_cols``."""
    df = read_table(spark, data_dir, "vectors").select(
        "image_id", "vector", *extra_cols
    )
    return as_points(df, "image_id", VECTOR_DIMENSIONS["vectors"])


def assignments(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the deduplicated image-to-cluster assignments of each archived run, with ``extra_cols``."""
    return (
        read_table(spark, data_dir, "assignments")
        .select(*RUN_KEYS, "image_id", "cluster", *extra_cols)
        .distinct()
    )


def members(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Inner join :func:`assignments` with the valid vectors, adding ``vector`` and renaming ``image_id`` to ``id``."""
    assignments_df = assignments(spark, data_dir, *extra_cols).withColumnRenamed(
        "image_id", "id"
    )
    return assignments_df.join(points(spark, data_dir).drop("space"), "id")


def stored_centers(spark: SparkSession, data_dir: str) -> Centers:
    return Centers.load(read_table(spark, data_dir, "stored_centers"))


def networks(spark: SparkSession, data_dir: str) -> dict[str, Network]:
    return load_networks(read_table(spark, data_dir, "net_weights"))
