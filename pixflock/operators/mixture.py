"""Gaussian mixtures fitted by expectation-maximisation (EM), batching all starts, component counts and spaces per pass.

A component's log density is linear in a row's moments (1, its values and their products), and the
M-step needs only weighted sums of the same moments. Each pass therefore takes two matrix products
per block, for both diagonal and full covariances.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pixflock.bounded import broadcast_model, collect_bounded, create_small_dataframe
from pixflock.functions.distances import chunks, nearest_mask, squared_norms
from pixflock.operators.centers import MAX_CENTERS
from pixflock.operators.kmeans import StoppingCriteria, select_best_models, fit_starts
from pixflock.operators.points import DEFAULT_SEED, LocalBlock, VectorBlocks
from pixflock.operators.seeding import Start, seed_greedy, starts_by_space
from pixflock.tasks import replace_vectors

COVARIANCE_REGULARIZATION = 1e-6
# K-means only initialises the mixtures, so it does not need to converge fully.
KMEANS_STOP = StoppingCriteria(min_gain=1e-3)


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture parameters. ``covariances`` is ``k x width`` if diagonal, ``k x width x width`` if full."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float = -math.inf

    @property
    def full(self) -> bool:
        return self.covariances.ndim == 3

    def log_terms(
        self, matrix: np.ndarray, components: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return ``log(weight * density)``, indexed by ``[component, row]``."""
        whiten = np.matmul if self.full else np.multiply
        selected = zip(self.means[components], self._factors[components])
        distances = np.array(
            [squared_norms(whiten(matrix - mean, factor)) for mean, factor in selected]
        )
        return self._log_peaks[components, None] - distances / 2

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return self.log_terms(matrix).argmax(axis=0)

    def coefficients(self) -> np.ndarray:
        """Return the ``[component, moment]`` coefficients that map a row's moments to ``log_terms``."""
        if self.full:
            precisions = self._factors @ self._factors.transpose(0, 2, 1)
            linear = np.einsum("kij,kj->ki", precisions, self.means)
            i, j = np.triu_indices(self.means.shape[1])
            quadratic = -precisions[:, i, j] * np.where(i == j, 0.5, 1.0)
        else:
            linear = self.means / self.covariances
            quadratic = -0.5 / self.covariances
        return np.column_stack(
            [self._log_peaks - (linear * self.means).sum(axis=1) / 2, linear, quadratic]
        )

    @cached_property
    def _axes(self) -> tuple[np.ndarray, np.ndarray | None]:
        return (
            np.linalg.eigh(self.covariances) if self.full else (self.covariances, None)
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        variances, axes = self._axes
        return (
            axes / np.sqrt(variances)[:, None, :]
            if self.full
            else 1 / np.sqrt(variances)
        )

    @cached_property
    def _log_peaks(self) -> np.ndarray:
        return (
            np.log(self.weights / self.weights.sum())
            - np.log(2 * np.pi * self._axes[0]).sum(axis=1) / 2
        )


def fit_mixtures(
    blocks: VectorBlocks,
    counts: Sequence[int],
    full: bool = False,
    starts: int = 5,
    max_iter: int = 300,
    tolerance: float = 1e-3,
    seed: int = DEFAULT_SEED,
    kmeans_stop: StoppingCriteria = KMEANS_STOP,
) -> dict[tuple[str, int], Mixture]:
    """Fit mixtures and return the one with the highest likelihood for each space and component count.

    Each start is initialised by k-means, which runs until ``kmeans_stop``; pass ``StoppingCriteria()`` for full
    convergence. EM stops once the start's mean log-likelihood changes by less than ``tolerance``.
    """
    kmeans_models = fit_starts(blocks, counts, starts, seed_greedy, kmeans_stop, seed)
    run_em = partial(_run_em, full=full, max_iter=max_iter, tolerance=tolerance)
    mixtures = blocks.iterate(
        run_em, {start: model.centers for start, model in kmeans_models.items()}
    )
    return select_best_models(mixtures, lambda mixture: -mixture.log_likelihood)


def _run_em(
    blocks: VectorBlocks | LocalBlock,
    centers: Mapping[Start, np.ndarray],
    full: bool,
    max_iter: int,
    tolerance: float,
) -> dict[Start, Mixture]:
    """Run EM for each start, initialised by assigning every row to its nearest centre."""
    initial = (
        _run_em_step(blocks, centers, _hard_responsibilities, full) if centers else {}
    )
    active = {start: mixture for start, (mixture, _) in initial.items()}
    fitted: dict[Start, Mixture] = {}
    for _ in range(max_iter + 1):
        if not active:
            break
        scorers = {start: _Scorer.of(mixture) for start, mixture in active.items()}
        for start, (updated, likelihood) in _run_em_step(
            blocks, scorers, _soft_responsibilities, full
        ).items():
            current = replace(active.pop(start), log_likelihood=likelihood)
            # On convergence, keep the previous mixture: the extra step did not improve it significantly.
            if (
                start not in fitted
                or abs(likelihood - fitted[start].log_likelihood) >= tolerance
            ):
                fitted[start], active[start] = current, updated
    return fitted


def mixture_table(rows: DataFrame, mixture: Mixture | None) -> DataFrame:
    """Return a fitted mixture's components, each with the number ``n`` of rows for which it is most probable."""
    schema = "component int, weight double, mean array<double>, covariance array<double>, log_likelihood double"
    if mixture is None:
        return create_small_dataframe(rows.sparkSession, [], f"{schema}, n bigint")
    params = enumerate(zip(mixture.weights, mixture.means, mixture.covariances))
    components = [
        (index, weight, mean, cov.ravel(), mixture.log_likelihood)
        for index, (weight, mean, cov) in params
    ]
    sizes = (
        posteriors(rows.select("vector"), mixture)
        .groupBy("component")
        .agg(count("*").alias("n"))
    )
    return (
        create_small_dataframe(rows.sparkSession, components, schema)
        .join(sizes, "component", "left")
        .fillna(0, "n")
    )


def load_mixture(df: DataFrame) -> tuple[Mixture, np.ndarray]:
    """Load a stored diagonal mixture (``center_id, center, variances, weight``) and its component ids."""
    components_df = df.select("center_id", "weight", "center", "variances")
    rows = sorted(collect_bounded(components_df, MAX_CENTERS, "components"))
    ids, weights, means, variances = (
        np.array([row[name] for row in rows]) for name in components_df.columns
    )
    return Mixture(weights, means, variances), ids


def posteriors(
    rows: DataFrame, mixture: Mixture, ids: np.ndarray | None = None
) -> DataFrame:
    """Return each row's most probable ``component``, its posterior ``probability`` and the row's ``log_density``."""
    mixture_bc = broadcast_model(rows.sparkSession, mixture)

    def score(matrix):
        log_terms = mixture_bc.value.log_terms(matrix)
        responsibilities, log_densities = _normalise(log_terms)
        best = log_terms.argmax(axis=0)
        component = best if ids is None else ids[best]
        return {
            "component": component,
            "probability": responsibilities.max(axis=0),
            "log_density": log_densities,
        }

    return replace_vectors(
        rows, score, "component bigint, probability double, log_density double"
    )


class _Scorer(NamedTuple):
    """The mixture parameters that tasks need for the E-step.

    ``far`` indexes low-variance components far from the origin. Scoring these from moments causes
    catastrophic cancellation, so they are scored directly with ``mixture``.
    """

    coefficients: np.ndarray
    far: np.ndarray
    mixture: Mixture | None

    @classmethod
    def of(cls, mixture: Mixture) -> _Scorer:
        coefficients = mixture.coefficients()
        unstable_components = np.flatnonzero(coefficients[:, 0] < -1e9)
        return cls(
            coefficients,
            unstable_components,
            mixture if len(unstable_components) else None,
        )


def _run_em_step(
    blocks: VectorBlocks,
    parameters: Mapping[Start, np.ndarray | _Scorer],
    shares: Callable,
    full: bool,
) -> dict[Start, tuple[Mixture, float]]:
    """Run one EM step and return each start's updated mixture and its mean log-likelihood before the update."""
    grouped = starts_by_space(parameters)
    models = {
        space: [parameters[start] for start in group]
        for space, group in grouped.items()
    }
    max_width = (
        max(shape.width for shape in blocks.shapes.values()) if parameters else 0
    )
    results = {}
    size = sum(start.k for start in parameters) * (
        2 + max_width + len(_product_indices(max_width, full)[0])
    )
    for space, total in blocks.total(
        partial(_moment_sums, shares=shares, full=full), models, size
    ).items():
        group, shape = grouped[space], blocks.shapes[space]
        offsets = np.cumsum([start.k for start in group])
        sums = np.split(total[len(group) :].reshape(offsets[-1], -1), offsets[:-1])
        for start, log_likelihood, moments in zip(group, total, sums):
            results[start] = _maximise(moments, shape.width, full), float(
                log_likelihood / shape.rows
            )
    return results


def _moment_sums(
    matrix: np.ndarray, models: Sequence, shares: Callable, full: bool
) -> np.ndarray:
    """Return each model's total log-likelihood, followed by every component's responsibility-weighted moment sums."""
    i, j = _product_indices(matrix.shape[1], full)
    total = 0.0
    for chunk in chunks(len(matrix), len(i)):
        rows = matrix[chunk]
        moments = np.column_stack([np.ones(len(rows)), rows, rows[:, i] * rows[:, j]])
        responsibilities, log_likelihoods = zip(*shares(rows, moments, models))
        total = total + np.concatenate(
            [log_likelihoods, (np.concatenate(responsibilities) @ moments).ravel()]
        )
    return total


def _hard_responsibilities(
    rows: np.ndarray, _: np.ndarray, centers: Sequence[np.ndarray]
):
    return (
        (nearest_mask(rows, model[None])[0].astype(np.float64), 0.0)
        for model in centers
    )


def _soft_responsibilities(
    rows: np.ndarray, moments: np.ndarray, scorers: Sequence[_Scorer]
):
    coefficients = [scorer.coefficients for scorer in scorers]
    offsets = np.cumsum([len(model) for model in coefficients])
    for scorer, log_terms in zip(
        scorers, np.split(np.concatenate(coefficients) @ moments.T, offsets[:-1])
    ):
        if scorer.mixture:
            log_terms[scorer.far] = scorer.mixture.log_terms(rows, scorer.far)
        responsibilities, log_densities = _normalise(log_terms)
        yield responsibilities, log_densities.sum()


def _normalise(log_terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return responsibilities and per-row log densities, using log-sum-exp to avoid overflow and underflow."""
    max_log_term = log_terms.max(axis=0)
    scaled = np.exp(np.maximum(log_terms - max_log_term, -300))
    total = scaled.sum(axis=0)
    return scaled / total, max_log_term + np.log(total)


def _maximise(sums: np.ndarray, width: int, full: bool) -> Mixture:
    soft_counts = np.maximum(sums[:, 0], 1e-15)
    means, second_moments = np.split(
        sums[:, 1:] / soft_counts[:, None], [width], axis=1
    )
    i, j = _product_indices(width, full)
    centred = second_moments - means[:, i] * means[:, j]
    centred[np.abs(centred) <= 1e-14 * np.abs(second_moments)] = 0
    if not full:
        return Mixture(
            soft_counts / soft_counts.sum(),
            means,
            np.maximum(centred, 0) + COVARIANCE_REGULARIZATION,
        )
    covariances = np.empty((len(soft_counts), width, width))
    covariances[:, i, j] = covariances[:, j, i] = centred
    # Far from the origin, rounding error from centring could exceed a fixed regularisation term.
    ridge = np.maximum(
        COVARIANCE_REGULARIZATION,
        1e-12 * np.abs(second_moments * (centred != 0)).max(axis=1),
    )
    return Mixture(
        soft_counts / soft_counts.sum(),
        means,
        covariances + ridge[:, None, None] * np.eye(width),
    )


def _product_indices(width: int, full: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair of feature indices for each second moment."""
    return np.triu_indices(width) if full else np.diag_indices(width)
