"""Clustering jobs that take a table as input: decoded photos, stored descriptors or preprocessed vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pixflock.functions.networks import Network
from pixflock.functions.vectors import is_valid_vector
from pixflock.operators.centers import Centers, assign_clusters
from pixflock.operators.features import (
    DEFAULT_SETTINGS,
    FeatureSettings,
    check_features,
    compute_descriptors,
)
from pixflock.operators.images import find_invalid_images
from pixflock.operators.preparation import DEFAULT_COMPONENTS
from pixflock.plans.feature_table import with_fitted_words
from pixflock.plans.grid import (
    FULL_GRID,
    GridOptions,
    Prepared,
    features_left,
    prepare_features,
    run_grid,
)
from pixflock.plans.models import kmeans_by_class_count
from pixflock.sources.models import load_centers, save_centers
from pixflock.sources.result_store import ResultStore
from pixflock.storage import materialize, set_aside


def prepare_photos(
    photos: DataFrame,
    features: Sequence[str],
    components: int | None = DEFAULT_COMPONENTS,
    networks: Mapping[str, Network] | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> Prepared:
    """Compute descriptors for valid photos and apply each feature's preprocessing. Renames ``photo_id`` to ``id``."""
    photos = photos.withColumnRenamed("photo_id", "id")
    options = {
        "find_keypoints": "sift" in features,
        "precision": "double",
        "settings": settings,
    }
    extracted = materialize(compute_descriptors(photos, features, networks, **options))
    passthrough_cols = extracted.drop(*features, "keypoints").columns
    descriptors = {
        feature: extracted.select(*passthrough_cols, col(feature).alias("vector"))
        for feature in features
    }
    if "sift" in features:
        color_histograms = extracted.select(
            *passthrough_cols, col("sift").alias("vector"), "keypoints"
        )
        descriptors["sift"] = with_fitted_words(color_histograms, "id", settings)
    return prepare_features(descriptors, components)


def cluster_photos(
    photos: DataFrame,
    output: str,
    features: Sequence[str],
    options: GridOptions = FULL_GRID,
    components: int | None = DEFAULT_COMPONENTS,
    networks: Mapping[str, Network] | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> ResultStore:
    """Run the grid on a table of decoded photos. Invalid photos are quarantined."""
    check_features(features, networks)
    store = ResultStore(photos.sparkSession, output)
    if features := features_left(store, features, options):
        set_aside(find_invalid_images(photos), output, "unsound_photos")
        run_grid(
            prepare_photos(photos, features, components, networks, settings),
            store,
            options,
        )
    return store


def cluster_descriptors(
    descriptors: DataFrame,
    output: str,
    feature: str,
    width: int,
    options: GridOptions = FULL_GRID,
    components: int | None = DEFAULT_COMPONENTS,
) -> ResultStore:
    """Run the grid on one feature's stored ``image_id, label, vector`` rows. Invalid vectors are quarantined."""
    is_valid = is_valid_vector("vector", width)
    prepared = prepare_features({feature: descriptors.filter(is_valid)}, components)
    set_aside(descriptors.filter(~is_valid), output, "unusable_vectors")
    store = ResultStore(descriptors.sparkSession, output)
    run_grid(
        replace(prepared, points=prepared.points.withColumnRenamed("image_id", "id")),
        store,
        options,
    )
    return store


def fit_and_predict(
    points: DataFrame, is_train: Column, model_folder: str, init: str = "k-means++"
) -> DataFrame:
    """Fit k-means on one feature space's ``is_train`` points, save the model, and assign all points with it.

    Returns each point's ``cluster`` and squared distance ``d2``. k is the number of classes among the training
    points; if there are no training points, the result is empty.
    """
    spark = points.sparkSession
    train_points = points.filter(is_train)
    if models := kmeans_by_class_count(train_points, init=init):
        (model,) = models.values()
        save_centers(
            spark, Centers.numbered(model.centers), model_folder, model.inertia
        )
        assignments = assign_clusters(points, load_centers(spark, model_folder))
    else:
        assignments = assign_clusters(train_points, Centers.numbered([]))
    return assignments.withColumn("cluster", col("center_id").cast("int")).drop(
        "center_id"
    )
