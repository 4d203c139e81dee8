"""Queries that extract colour, shape, texture and keypoint descriptors and neural network embeddings from photos."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixflock.functions.descriptors import TEXTURE_STATISTICS
from pixflock.operators import features, words
from pixflock.operators.centers import Centers, cluster_inertia
from pixflock.plans import feature_table
from pixflock.queries import inputs
from pixflock.queries.pictures import TEXTURE_LEVELS
from pixflock.sources.models import save_centers
from pixflock.sources.tables import read_table
from pixflock.storage import materialize, scratch_folder


def gray_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a normalised 16-bin grayscale histogram for each photo."""
    return features.gray_histogram(inputs.photos(spark, data_dir))


def color_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a normalised RGB histogram with 32 bins per channel for each resized photo."""
    return features.color_histogram(inputs.photos(spark, data_dir))


def hog_descriptor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each photo's 7200-dimensional, block-normalised histogram of oriented gradients (HOG)."""
    return features.hog_descriptor(inputs.photos(spark, data_dir))


def glcm_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each photo's gray-level co-occurrence matrix (GLCM) for adjacent pixels."""
    return features.glcm_matrix(inputs.photos(spark, data_dir)).drop(
        "distance", "angle"
    )


def glcm_descriptor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six GLCM texture statistics per photo; invalid photos get zeros and are flagged as ``failed``."""
    statistics = (
        col("vector")[i].alias(name) for i, name in enumerate(TEXTURE_STATISTICS)
    )
    return features.glcm_descriptor(inputs.photos(spark, data_dir)).select(
        "photo_id", *statistics, "failed"
    )


def glcm_multi_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GLCM texture statistics with 16 gray levels, at distances 1 and 3 and four angles."""
    angles = [math.radians(degrees) for degrees in (0, 45, 90, 135)]
    descriptors = features.glcm_descriptor(
        inputs.photos(spark, data_dir), (1, 3), angles, TEXTURE_LEVELS
    )
    return descriptors.filter(~col("failed")).drop("failed")


def cnn_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each photo's embedding with the stored convolutional network."""
    return features.cnn_embedding(
        inputs.photos(spark, data_dir), inputs.networks(spark, data_dir)["resnet50"]
    )


def vit_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each photo's class token and mean patch token with the stored vision transformer."""
    network = inputs.networks(spark, data_dir)["dinov2"]
    return features.vit_embedding(
        inputs.photos(spark, data_dir), network, with_mean_token=True
    )


def sift_keypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each photo's SIFT keypoints, with their locations and 128-dimensional descriptors."""
    return features.sift_keypoints(inputs.photos(spark, data_dir))


def visual_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 200 visual words on the stored keypoints, and return each with its keypoint count and inertia."""
    keypoints = materialize(
        words.filter_valid_keypoints(
            read_table(spark, data_dir, "keypoints"), "photo_id"
        )
    )
    vocabulary = words.visual_vocabulary(keypoints, "photo_id")
    save_centers(spark, vocabulary, scratch_folder(spark, "vocabulary"))
    return cluster_inertia(keypoints, vocabulary, "descriptor").select(
        col("center_id").cast("int").alias("word"),
        "center",
        col("n").alias("n_keypoints"),
        "inertia",
    )


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each photo's bag-of-visual-words histogram from the stored keypoints and vocabulary."""
    photos = read_table(spark, data_dir, "photos").select("photo_id")
    return words.bag_of_words(
        photos, *_load_keypoints_and_vocabulary(spark, data_dir), "photo_id"
    ).withColumnRenamed("words", "vector")


def sift_color_descriptor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each photo's bag of stored visual words with its double-weighted colour histogram."""
    color_histograms = features.color_histogram(inputs.photos(spark, data_dir, "label"))
    return words.sift_color_descriptor(
        color_histograms, *_load_keypoints_and_vocabulary(spark, data_dir), "photo_id"
    )


def sift_features_from_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 296-dimensional SIFT and colour descriptor, deriving keypoints and vocabulary from the pixels."""
    return feature_table.sift_from_pixels(
        inputs.photos(spark, data_dir, "label"), "photo_id"
    )


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all six features for every valid photo and return the stored table."""
    stored_features = feature_table.extract_features(
        inputs.photos(spark, data_dir, "label"),
        scratch_folder(spark, "features"),
        networks=inputs.networks(spark, data_dir),
        vocabulary=_load_keypoints_and_vocabulary(spark, data_dir),
    )
    return stored_features.select("photo_id", "feature", "label", "vector")


def _load_keypoints_and_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Centers]:
    """Load the stored keypoints and their visual vocabulary."""
    vocabulary = Centers.load(
        read_table(spark, data_dir, "visual_words"), key="word_id"
    )
    return read_table(spark, data_dir, "keypoints", spread=True), vocabulary
