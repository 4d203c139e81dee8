"""Cluster unlabelled images, selecting the model and cluster count with the best silhouette score."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, upper

from pixflock.functions.networks import Network
from pixflock.operators.features import (
    DEFAULT_SETTINGS,
    FeatureSettings,
    check_features,
)
from pixflock.operators.layout import USUAL_LAYOUT, LayoutSettings, project_3d
from pixflock.operators.points import VectorBlocks
from pixflock.operators.preparation import DEFAULT_COMPONENTS
from pixflock.plans.image_folder import describe_files, prepare_described
from pixflock.plans.models import GRID_MODELS, check_models, cluster_ids
from pixflock.plans.sweep import SWEEP_COUNTS, feasible_counts, fit_counts, score_fits
from pixflock.session import concurrent_jobs
from pixflock.sources.decoder import DEFAULT_FORMATS
from pixflock.sources.image_files import dataset_files, skipped_files
from pixflock.sources.result_store import ResultStore
from pixflock.storage import write_scratch_table, set_aside

log = logging.getLogger(__name__)


class ModelSelectionResult(NamedTuple):
    """Each image's 3D coordinates and best-fit cluster, plus all trials in descending ``silhouette`` order.

    ``members`` has ``image_id``, ``image_path``, the preprocessed ``vector``, ``x, y, z``, and the best fit's
    ``model``, ``k`` and ``cluster``, which are null if there are too few images to fit any model.
    """

    members: DataFrame
    trials: list[Row]


def cluster_unlabelled_folder(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    feature: str,
    models: Sequence[str] = GRID_MODELS,
    counts: Sequence[int] = SWEEP_COUNTS,
    networks: Mapping[str, Network] | None = None,
    layout: LayoutSettings = USUAL_LAYOUT,
    components: int | None = DEFAULT_COMPONENTS,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    formats: Sequence[str] = DEFAULT_FORMATS,
    max_pixels: int | None = None,
) -> ModelSelectionResult:
    """Cluster the images at any depth in a folder or file table, and write the best fit to ``output`` as a run.

    Cluster counts greater than or equal to the number of images are skipped. Fits that fail or produce a single
    cluster are logged and excluded. Ties are broken by lowest cluster count, then by model name. Each model's sweep
    and the files that cannot be loaded as images are also recorded in ``output``.
    """
    check_features([feature], networks)
    check_models(models)
    models, store, files = (
        list(dict.fromkeys(models)),
        ResultStore(spark, output),
        dataset_files(spark, source),
    )
    descriptors = describe_files(
        files, [feature], networks, settings, formats, max_pixels, labelled=False
    )
    descriptors = write_scratch_table(descriptors, "descriptors")
    set_aside(skipped_files(descriptors), output, "skipped_files")
    prepared = prepare_described(descriptors, [feature], components, settings)

    with VectorBlocks(prepared.points) as blocks, concurrent_jobs(spark) as submit:
        layout_future, counts = submit(
            project_3d, prepared.points, layout
        ), feasible_counts(counts, blocks.shapes)
        fit_futures = [
            submit(fit_counts, blocks, model, counts, False, cluster_ids)
            for model in models
        ]
        assignments = reduce(
            DataFrame.unionByName, (future.result() for future in fit_futures)
        )
        # A sort-merge join keeps copies of a vector adjacent, so they compress to almost the size of one.
        vectors = prepared.points.select("space", "id", "vector").hint("merge")
        fits = score_fits(
            assignments.join(vectors, ["space", "id"]), [feature], models, counts
        )
    trials = [fit for fit in fits.scores if fit.silhouette is not None]
    trials.sort(key=lambda fit: (-fit.silhouette, fit.k, fit.model))
    store.write_sweeps(
        fits.curve(counts), [(feature, model) for model in models if counts], counts
    )

    model, k = (trials[0].model, trials[0].k) if trials else (None, None)
    is_best = (col("model") == lit(model)) & (col("k") == lit(k))
    clusters = fits.members.filter(is_best).select(
        "id", "feature", "model", "k", "cluster"
    )
    members = prepared.points.join(layout_future.result(), ["space", "id"]).join(
        clusters, "id", "left"
    )
    members = write_scratch_table(
        members.withColumnRenamed("id", "image_id").drop("space", "label"), "members"
    )
    if trials:
        name_cols = {"descriptor": upper("feature"), "name_model": col("model")}
        variance_cols = {
            "explained_variance_sum": lit(prepared.explained_variance[feature])
        }
        attempt = 1 + max(store.finished_runs().values(), default=0)
        store.record([(feature, model)], attempt, finished=False)
        store.write_assignments(members)
        store.write_metrics(
            fits.silhouettes.filter(is_best).withColumns(name_cols | variance_cols)
        )
        store.record(
            [(feature, model)], attempt, finished=True, components=prepared.components
        )
        log.info("The best fit is %s with %d clusters", model, k)
    return ModelSelectionResult(members, trials)
