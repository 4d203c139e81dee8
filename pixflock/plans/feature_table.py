"""Compute image descriptors once and store them for reuse by later runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pixflock.functions.networks import Network
from pixflock.operators.centers import Centers
from pixflock.operators.features import (
    FEATURES,
    DEFAULT_SETTINGS,
    FeatureSettings,
    check_features,
    color_histogram,
    compute_descriptors,
)
from pixflock.operators.images import IMAGE_COLUMNS, find_invalid_images
from pixflock.operators.words import (
    bag_of_packed_words,
    byte_keypoints,
    sift_color_descriptor,
    visual_vocabulary,
    with_colors,
)
from pixflock.storage import materialize, dynamic_overwrite_writer, set_aside

FEATURE_SCHEMA = "photo_id bigint, label string, vector array<float>, feature string"


def extract_features(
    photos: DataFrame,
    output: str,
    features: Sequence[str] = FEATURES,
    networks: Mapping[str, Network] | None = None,
    vocabulary: tuple[DataFrame, Centers] | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the selected features of all valid photos to ``output/features``, overwriting only their partitions.

    ``vocabulary`` supplies the keypoint table and the visual words for ``sift``; if omitted, both are computed
    from the photos. Invalid photos are quarantined. Returns the full feature table.
    """
    check_features(features, networks)
    photos = photos.select("photo_id", "label", *IMAGE_COLUMNS)
    set_aside(find_invalid_images(photos), output, "unsound_photos")

    tables = []
    if non_sift_features := sorted(set(features) - {"sift"}):
        descriptors = compute_descriptors(
            photos, non_sift_features, networks, settings=settings
        )
        tables.append(
            descriptors.unpivot(
                ["photo_id", "label"], non_sift_features, "feature", "vector"
            )
        )
    if "sift" in features:
        if vocabulary is None:
            sift = sift_from_pixels(photos, "photo_id", settings)
        else:
            sift = sift_color_descriptor(
                color_histogram(photos, size=settings.sift_size),
                *vocabulary,
                "photo_id",
            )
        tables.append(
            sift.withColumns(
                {"feature": lit("sift"), "vector": col("vector").cast("array<float>")}
            )
        )
    dynamic_overwrite_writer(
        reduce(DataFrame.unionByName, tables), ["feature"]
    ).parquet(f"{output}/features")
    return read_features(photos.sparkSession, output)


def read_features(
    spark: SparkSession, output: str, feature: str | None = None
) -> DataFrame:
    """Read the feature table. If ``feature`` is given, only its partition is scanned."""
    table = spark.read.schema(FEATURE_SCHEMA).parquet(f"{output}/features")
    return table if feature is None else table.filter(col("feature") == feature)


def sift_from_pixels(
    images: DataFrame, key: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a vocabulary on ``images`` and add ``vector``: each image's bag of words followed by its colour histogram."""
    descriptors = compute_descriptors(
        images, ["sift"], find_keypoints=True, precision="double", settings=settings
    )
    return with_fitted_words(
        materialize(descriptors.withColumnRenamed("sift", "vector")), key, settings
    )


def with_fitted_words(
    descriptors: DataFrame, key: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a vocabulary on a materialized table's packed ``keypoints`` and prepend each bag of words to ``vector``.

    The bag of words is zero-padded if there are too few distinct descriptors to fill the vocabulary.
    """
    return materialize(
        with_colors(
            bag_of_packed_words(
                descriptors, fit_vocabulary(descriptors, key, settings), settings.words
            )
        )
    )


def fit_vocabulary(
    descriptors: DataFrame, key: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> Centers:
    """Fit a visual vocabulary on the packed ``keypoints`` of a materialized table."""
    return visual_vocabulary(
        byte_keypoints(descriptors, key), key, settings.words, stop=settings.words_stop
    )
