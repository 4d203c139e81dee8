"""Descriptor preprocessing for clustering: standardisation, PCA and L2 normalisation.

All operators take a DataFrame whose ``vector`` column holds finite arrays of equal length, and preserve its
other columns. Fitting scans the input repeatedly without a shuffle, so pass a stored or materialised table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, try_divide, when

from pixflock.bounded import broadcast_model, create_small_dataframe
from pixflock.functions.distances import CHUNK_VALUES, squared_norms
from pixflock.functions.vectors import norm, vector_moments
from pixflock.operators.points import DEFAULT_SEED, DEFAULT_SPACE, sum_by_space
from pixflock.storage import cached
from pixflock.tasks import map_batches, replace_vectors, iter_rows, slice_by_rows

DEFAULT_COMPONENTS = 32
# Above this width the covariance matrix is too large to build, so matrix-free products are used instead.
MAX_COVARIANCE_WIDTH = 2048
KRYLOV_BLOCKS, MAX_KRYLOV_PASSES = 12, 500
# Maximum residual per component, relative to the largest variance, for exact and fast fits respectively.
EXACT_TOLERANCE, LOOSE_TOLERANCE = 1e-9, 1e-3


class Recipe(NamedTuple):
    standardize: bool
    reduce: bool


RECIPES = {
    "resnet50": Recipe(standardize=False, reduce=True),
    "dinov2": Recipe(standardize=False, reduce=True),
    "gray_histogram": Recipe(standardize=False, reduce=False),
    "hog": Recipe(standardize=True, reduce=True),
    "sift": Recipe(standardize=True, reduce=True),
    "glcm": Recipe(standardize=True, reduce=False),
}


@dataclass(frozen=True)
class Projection:
    """A fitted transform that computes ``(vector - mean) * scale``, then projects onto ``components`` if set."""

    mean: np.ndarray | float = 0.0
    scale: np.ndarray | float = 1.0
    components: np.ndarray | None = None
    variances: tuple[float, ...] = ()
    total_variance: float = 0.0

    @property
    def explained_variance_sum(self) -> float | None:
        """The total explained variance ratio, or None if there are no components or the variance is zero."""
        return (
            sum(self.variances) / self.total_variance
            if self.variances and self.total_variance
            else None
        )

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        centered = matrix - self.mean
        centered *= self.scale
        # Multiply row by row so that equal vectors give bitwise identical results.
        return (
            centered
            if self.components is None
            else (centered[:, None, :] @ self.components)[:, 0]
        )

    def transform(self, rows: DataFrame, unit_length: bool = False) -> DataFrame:
        projection_bc = broadcast_model(rows.sparkSession, self)

        def project(matrix):
            vectors = projection_bc.value.apply(matrix)
            if unit_length:
                norms = np.sqrt(squared_norms(vectors))[:, None]
                vectors /= np.where(norms > 0, norms, 1)
            return {"vector": vectors}

        return replace_vectors(rows, project, "vector array<double>")


def l2_normalize(rows: DataFrame) -> DataFrame:
    """Scale each vector to unit length and add its original L2 norm as ``norm``. Zero vectors are unchanged."""
    divisor = when(col("norm") > 0, col("norm")).otherwise(1.0)
    return rows.withColumn("norm", norm("vector")).withColumn(
        "vector", F.transform("vector", lambda x: x / divisor)
    )


def standardize(rows: DataFrame) -> DataFrame:
    """Scale each dimension to mean 0 and population standard deviation 1. Constant dimensions become 0."""
    return fit_projection(rows, standardized=True, components=None).transform(rows)


def pca_project(
    rows: DataFrame, components: int | None = DEFAULT_COMPONENTS
) -> DataFrame:
    """Centre the vectors and reduce them to their leading principal components, without whitening."""
    return fit_projection(rows, standardized=False, components=components).transform(
        rows
    )


def explained_variance(
    rows: DataFrame, components: int | None = DEFAULT_COMPONENTS
) -> DataFrame:
    """Return the ``variance``, explained variance ``ratio`` and cumulative ratio per ``component`` (1-based)."""
    projection = fit_projection(rows, standardized=False, components=components)
    variance_df = create_small_dataframe(
        rows.sparkSession,
        zip(
            range(1, len(projection.variances) + 1),
            projection.variances,
            np.cumsum(projection.variances),
        ),
        "component int, variance double, kept double",
    )
    total = lit(projection.total_variance)
    ratio_cols = {
        "ratio": try_divide("variance", total),
        "explained_variance_sum": try_divide("kept", total),
    }
    return variance_df.withColumns(ratio_cols).drop("kept")


def preprocess(
    rows: DataFrame,
    feature: str,
    components: int | None = DEFAULT_COMPONENTS,
    tolerance: float = EXACT_TOLERANCE,
) -> tuple[DataFrame, Projection]:
    """Preprocess a feature's descriptors as configured in ``RECIPES``, then L2-normalise them.

    ``components=None`` disables PCA. Returns the transformed rows and the fitted projection.
    """
    if feature not in RECIPES:
        raise ValueError(
            f"Unknown feature: {feature!r}; choose from {', '.join(RECIPES)}"
        )
    recipe = RECIPES[feature]
    projection = fit_projection(
        rows, recipe.standardize, components if recipe.reduce else None, tolerance
    )
    return projection.transform(rows, unit_length=True), projection


def fit_projection(
    rows: DataFrame,
    standardized: bool,
    components: int | None,
    tolerance: float = EXACT_TOLERANCE,
) -> Projection:
    """Fit the scaling and up to ``min(components, width, N - 1)`` components, skipping PCA if that is below 2.

    Each component's sign is chosen so that its largest-magnitude entry is positive. Wide vectors use an
    iterative solver that runs until all residuals are within ``tolerance``; the default matches the exact result.
    """
    if not standardized and components is None:
        return Projection()
    vectors_df = rows.select("vector")
    width_stats = (
        vectors_df.groupBy(size("vector"))
        .agg(vector_moments("vector").alias("moments"))
        .take(2)
    )
    if len(width_stats) > 1:
        raise ValueError("Vectors differ in length")
    if not width_stats:
        return Projection()
    count, mean, variance = width_stats[0].moments
    mean = mean.toArray()
    variance = variance.toArray()

    scaling = Projection(mean)
    if standardized:
        stddev = np.sqrt(variance * (count - 1) / count)
        scaling = Projection(
            mean, np.divide(1, stddev, out=np.zeros(len(mean)), where=stddev > 0)
        )
    num_components = min(components or 0, len(mean), count - 1)
    if num_components < 2:
        return scaling if standardized else Projection()

    packed_df = _pack_vectors(vectors_df, len(mean))
    apply_covariance = partial(
        _multiply_covariance,
        packed_df,
        vectors_df.rdd.getNumPartitions(),
        count,
        scaling,
    )
    if len(mean) <= max(MAX_COVARIANCE_WIDTH, KRYLOV_BLOCKS * (num_components + 32)):
        eigenvalues, eigenvectors = np.linalg.eigh(apply_covariance(None))
    else:
        # Cache on disk: wide vectors are much larger than their images and would fill the heap shared with other fits.
        with cached(packed_df, StorageLevel.DISK_ONLY):
            eigenvalues, eigenvectors = _block_krylov(
                apply_covariance, len(mean), num_components, tolerance
            )
    eigenvalues = eigenvalues[::-1][:num_components].clip(0)
    eigenvectors = eigenvectors[:, ::-1][:, :num_components]
    signs = np.sign(
        eigenvectors[
            np.abs(eigenvectors).round(12).argmax(axis=0), np.arange(num_components)
        ]
    )
    return replace(
        scaling,
        components=eigenvectors * signs,
        variances=tuple(eigenvalues.tolist()),
        total_variance=float((variance * scaling.scale**2).sum()),
    )


def _pack_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Pack vectors into binary matrices, which load into NumPy much faster than array columns."""

    def pack_batches(batches):
        for batch in slice_by_rows(batches, max(1, 4 * CHUNK_VALUES // width)):
            values = batch["vector"].flatten().to_numpy()
            yield {"matrix": values.tobytes(), "dtype": values.dtype.str}

    return map_batches(vectors, pack_batches, "matrix binary, dtype string")


def _multiply_covariance(
    packed: DataFrame,
    partitions: int,
    count: int,
    scaling: Projection,
    block: np.ndarray | None,
) -> np.ndarray:
    """Compute the covariance matrix of the scaled vectors, or its product with ``block`` if given, in one pass."""
    width = len(scaling.mean)

    def compute_scatter_products(batches, model):
        projection, factor = model
        for row in iter_rows(batches):
            centered = projection.apply(
                np.frombuffer(row["matrix"], row["dtype"]).reshape(-1, width)
            )
            yield DEFAULT_SPACE, centered.T @ (
                centered if factor is None else centered @ factor
            )

    sum_bytes = 8 * width**2 if block is None else block.nbytes
    total = sum_by_space(
        packed, partitions, compute_scatter_products, (scaling, block), sum_bytes
    )[DEFAULT_SPACE]
    return total.reshape(width, -1) / (count - 1)


def _block_krylov(
    apply_covariance: Callable[[np.ndarray], np.ndarray],
    width: int,
    num_components: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return leading eigenpairs in ascending order, using thick-restart block Krylov iteration (Wu and Simon 2000)."""
    block_size = num_components + 32
    block = np.random.default_rng(DEFAULT_SEED).standard_normal((width, block_size))
    basis = products = np.zeros((width, 0))
    for _ in range(MAX_KRYLOV_PASSES):
        for _ in range(3):
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
        basis = np.hstack([basis, block])
        products = np.hstack([products, apply_covariance(block)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        eigenvectors = basis @ rotation[:, -block_size:]
        block = (
            products @ rotation[:, -block_size:]
            - eigenvectors * eigenvalues[-block_size:]
        )
        if (
            np.linalg.norm(block[:, -num_components:], axis=0).max()
            <= tolerance * eigenvalues[-1]
        ):
            return eigenvalues[-block_size:], eigenvectors
        if basis.shape[1] >= KRYLOV_BLOCKS * block_size:
            basis = basis @ rotation[:, -3 * block_size :]
            products = products @ rotation[:, -3 * block_size :]
    raise ArithmeticError(
        f"The principal components have not converged after {MAX_KRYLOV_PASSES} passes"
    )
