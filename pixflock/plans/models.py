"""Registry of clustering models with a common interface."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit
from pyspark.sql.types import StructType

from pixflock.bounded import create_small_dataframe
from pixflock.operators.anchors import anchor_embedding
from pixflock.operators.kmeans import KMeansModel, fit_kmeans
from pixflock.operators.mixture import fit_mixtures
from pixflock.operators.points import (
    DEFAULT_SEED,
    VectorBlocks,
    label_points,
    shapes_and_classes,
)
from pixflock.operators.spectral import cluster_embedding, spectral_clusters
from pixflock.operators.ward import cut_tree, ward_tree
from pixflock.storage import materialize

log = logging.getLogger(__name__)

GRID_MODELS = ("kmeans", "spectral", "gmm_diag", "agglomerative")
GRAPH_RECALL = 0.99
CLUSTER_IDS_SCHEMA = "space string, id bigint, k int, cluster int"


def cluster_points(
    points: DataFrame, model: str, counts: Sequence[int], exact: bool = False
) -> DataFrame:
    """Cluster ``points`` with ``model``, returning one row per point and ``k`` in ``counts``, with ``cluster`` in 0..k-1.

    Set ``exact`` to use the exact neighbour graph and Ward hierarchy, whose cost can grow quadratically.
    """
    check_models([model])
    with VectorBlocks(points) as blocks:
        return cluster_blocks(blocks, model, counts, exact)


def cluster_blocks(
    blocks: VectorBlocks, model: str, counts: Sequence[int], exact: bool = False
) -> DataFrame:
    """Like :func:`cluster_points`, but for points already counted and packed into blocks for reuse across models."""
    assignments = _fit(blocks, model, counts, exact)
    return materialize(
        assignments
        if "vector" in assignments.columns
        else blocks.points.join(assignments, ["space", "id"])
    )


def cluster_ids(
    blocks: VectorBlocks, model: str, counts: Sequence[int], exact: bool = False
) -> DataFrame:
    """Like :func:`cluster_blocks`, but return only ``space, id, k, cluster`` to avoid storing vectors once per ``k``."""
    return materialize(
        _fit(blocks, model, counts, exact).to(StructType.fromDDL(CLUSTER_IDS_SCHEMA))
    )


def kmeans_by_class_count(
    points: DataFrame, seed: int = DEFAULT_SEED, **settings
) -> dict[tuple[str, int], KMeansModel]:
    """Fit a k-means model for each space of labelled points, with ``k`` set to the number of classes."""
    shapes, k = shapes_and_classes(points)
    with VectorBlocks(points, shapes) as blocks:
        return fit_kmeans(blocks, [k], seed=seed, **settings)


def check_models(models: Sequence[str]) -> None:
    for model in models:
        if model not in MODELS:
            raise ValueError(
                f"Unknown model: {model!r}; choose from {', '.join(MODELS)}"
            )


def _fit(
    blocks: VectorBlocks, model: str, counts: Sequence[int], exact: bool
) -> DataFrame:
    """Fit ``model`` and return the ``CLUSTER_IDS_SCHEMA`` columns, plus the input columns if the model retains them."""
    if not counts:
        return create_small_dataframe(
            blocks.spark, [], f"{blocks.points.schema.toDDL()}, k int, cluster int"
        )
    return MODELS[model](blocks, counts, exact)


def _fit_and_predict(
    fit, blocks: VectorBlocks, counts: Sequence[int], _exact: bool
) -> DataFrame:
    return label_points(blocks.points, fit(blocks, counts))


def _fit_spectral(
    blocks: VectorBlocks, counts: Sequence[int], exact: bool
) -> DataFrame:
    clusters = spectral_clusters(
        blocks.points,
        counts,
        recall=1.0 if exact else GRAPH_RECALL,
        shapes=blocks.shapes,
    )
    if small_spaces := [
        space for space, shape in blocks.shapes.items() if shape.rows < 3
    ]:
        log.warning(
            "Too few points for a graph in %s: each is its own cluster, as far as k allows",
            small_spaces,
        )
        row_number = F.row_number().over(Window.partitionBy("space", "k").orderBy("id"))
        fallback_points = blocks.only(small_spaces).points.select(
            "space", "id", explode(lit(sorted(set(counts)))).alias("k")
        )
        clusters = clusters.unionByName(
            fallback_points.withColumn("cluster", least(row_number, col("k")) - 1)
        )
    return clusters


def _fit_spectral_anchors(
    blocks: VectorBlocks, counts: Sequence[int], _exact: bool
) -> DataFrame:
    return cluster_embedding(anchor_embedding(blocks, max(counts)), counts)


def _fit_agglomerative(
    blocks: VectorBlocks, counts: Sequence[int], exact: bool
) -> DataFrame:
    return cut_tree(ward_tree(blocks.points, exact), counts).drop("cluster_name")


MODELS = {
    "kmeans": partial(_fit_and_predict, fit_kmeans),
    "spectral": _fit_spectral,
    "spectral_anchors": _fit_spectral_anchors,
    "gmm_diag": partial(_fit_and_predict, fit_mixtures),
    "gmm_full": partial(_fit_and_predict, partial(fit_mixtures, full=True)),
    "agglomerative": _fit_agglomerative,
}
