"""Queries that summarize vectors and preprocess them for clustering and visualization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pixflock.functions.vectors import is_valid_vector
from pixflock.operators import labels, preparation
from pixflock.operators.features import hog_descriptor
from pixflock.operators.layout import project_3d
from pixflock.plans.grid import prepare_features
from pixflock.plans.table_runs import prepare_photos
from pixflock.plans.vector_table import VectorTable
from pixflock.queries import inputs
from pixflock.sources.tables import VECTOR_DIMENSIONS, read_table
from pixflock.storage import materialize, scratch_folder
from pixflock.streaming.batches import split_log_by_time

# Feature name used to preprocess and report the stored descriptors.
DESCRIPTOR_FEATURE = "dinov2"


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each image's label as its index in the sorted class names."""
    return labels.encode_labels(
        read_table(spark, data_dir, "vectors").select("image_id", "label"), "image_id"
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, valid vectors and classes. The class count is the default number of clusters."""
    return labels.dataset_summary(
        read_table(spark, data_dir, "vectors"),
        is_valid_vector("vector", VECTOR_DIMENSIONS["vectors"]),
    )


def standardize_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each descriptor dimension to zero mean and unit variance."""
    return preparation.standardize(inputs.descriptors(spark, data_dir))


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized descriptors with their original norms."""
    return preparation.l2_normalize(inputs.descriptors(spark, data_dir)).select(
        "image_id", "norm", "vector"
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the descriptors onto their top 32 principal components."""
    return preparation.pca_project(inputs.descriptors(spark, data_dir))


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptor variance explained by each leading component, to help choose how many to keep."""
    return preparation.explained_variance(inputs.descriptors(spark, data_dir))


def prepare_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the descriptor preprocessing shared by all models: PCA, then L2 normalization."""
    return prepare_features(
        {DESCRIPTOR_FEATURE: inputs.descriptors(spark, data_dir, "label")}
    ).points.drop("space")


def prepare_photo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each photo's grayscale histogram and standardized GLCM texture features, both L2-normalized."""
    points = prepare_photos(
        inputs.photos(spark, data_dir, "label"), ["gray_histogram", "glcm"]
    ).points
    return points.select(
        col("id").alias("photo_id"), col("space").alias("feature"), "label", "vector"
    )


def prepare_hog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return HOG descriptors after standardization, approximate PCA to 32 components and L2 normalization."""
    hog_features = materialize(hog_descriptor(inputs.photos(spark, data_dir)))
    reduced, model = preparation.preprocess(
        hog_features, "hog", tolerance=preparation.LOOSE_TOLERANCE
    )
    return reduced.withColumn(
        "explained_variance_sum", lit(model.explained_variance_sum).cast("double")
    )


def layout_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the vectors in 3D so that similar images are close together."""
    points = inputs.points(spark, data_dir, "label")
    projected = points.join(project_3d(points), ["space", "id"])
    return projected.select(col("id").alias("image_id"), "label", "x", "y", "z")


def merge_vector_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the vector table in two batches and return the result."""
    table = VectorTable(
        spark, scratch_folder(spark, "vectors"), VECTOR_DIMENSIONS["vectors"]
    )
    table.start(read_table(spark, data_dir, "vectors"))
    for batch_id, batch in enumerate(
        split_log_by_time(read_table(spark, data_dir, "vector_changes"), "logged_at", 2)
    ):
        table.merge(batch, str(batch_id))
    return table.read()
