"""Build a t-SNE map of an image collection for plotting, with each image's class and cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pixflock.functions.vectors import is_valid_vector
from pixflock.operators.layout import tsne_layout
from pixflock.operators.points import DEFAULT_SEED, label_points
from pixflock.plans.grid import prepare_features
from pixflock.plans.models import kmeans_by_class_count
from pixflock.session import concurrent_jobs
from pixflock.sources.result_store import write_csv
from pixflock.storage import materialize, set_aside


def cluster_map(
    descriptors: DataFrame,
    output: str,
    feature: str,
    width: int,
    dimensions: int = 2,
    seed: int = DEFAULT_SEED,
    **layout_options,
) -> DataFrame:
    """Embed and cluster one feature's ``image_id, label, vector`` rows, and write the map to ``output/map`` as CSV.

    Returns ``image_id``, one coordinate per dimension, ``label`` and the k-means ``cluster``. ``layout_options``
    accepts the other :class:`LayoutSettings`: ``perplexity``, ``exaggeration``, ``max_steps`` and ``min_gain``.
    Invalid vectors are quarantined.
    """
    is_valid = is_valid_vector("vector", width)
    set_aside(descriptors.filter(~is_valid), output, "unusable_vectors")
    points = prepare_features(
        {feature: descriptors.filter(is_valid)}
    ).points.withColumnRenamed("image_id", "id")
    with concurrent_jobs(points.sparkSession) as submit:
        layout_future = submit(
            lambda: tsne_layout(points, dimensions, seed=seed, **layout_options)
        )
        assignments = label_points(points, kmeans_by_class_count(points, seed))
    map_points = assignments.join(
        layout_future.result(), ["space", "id"]
    ).withColumnRenamed("id", "image_id")
    map_points = materialize(
        map_points.select("image_id", *"xyz"[:dimensions], "label", "cluster")
    )
    write_csv(map_points, f"{output}/map")
    return map_points
