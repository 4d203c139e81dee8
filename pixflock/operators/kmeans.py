"""k-means with restarts. Every start, cluster count and space advances in the same pass over the data."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np

from pixflock.functions.distances import (
    SMALL_K_THRESHOLD,
    chunks,
    nearest_center,
    nearest_indices,
    nearest_masks,
    squared_norms,
)
from pixflock.operators.points import DEFAULT_SEED, LocalBlock, VectorBlocks
from pixflock.operators.seeding import (
    SEEDINGS,
    Counts,
    Seeding,
    Start,
    all_starts,
    draw_rows,
    starts_by_space,
)

# Bounds what one pass broadcasts and collects.
MAX_CENTER_VALUES = 1 << 21

Model = TypeVar("Model")


@dataclass(frozen=True)
class StoppingCriteria:
    """When a start ends.

    It ends once no centre coordinate moves more than ``absolute + relative * |old value|``, once a pass
    lowers inertia by less than the share ``min_gain`` (if that is set), or after ``max_iter`` moves.
    """

    max_iter: int = 300
    absolute: float = 1e-8
    relative: float = 1e-5
    min_gain: float | None = None


CENTER_CONVERGENCE = StoppingCriteria()
# Centres move by more than rounding error exactly when some row changes its cluster.
STRICT_CONVERGENCE = StoppingCriteria(absolute=1e-14, relative=1e-13)


@dataclass(frozen=True)
class KMeansModel:
    """Centres, with the number of rows nearest to each and their summed squared distances."""

    centers: np.ndarray
    sizes: np.ndarray
    inertia: float

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return nearest_center(matrix, self.centers)[0]


def fit_kmeans(
    blocks: VectorBlocks,
    counts: Counts,
    starts: int = 20,
    init: str | Seeding = "k-means++",
    stop: StoppingCriteria = CENTER_CONVERGENCE,
    seed: int = DEFAULT_SEED,
) -> dict[tuple[str, int], KMeansModel]:
    """The start of lowest inertia for each space and each cluster count in ``counts``.

    ``init`` is ``k-means++``, ``random`` or a seeding function.
    """
    return select_best_models(
        fit_starts(blocks, counts, starts, init, stop, seed),
        lambda model: model.inertia,
    )


def fit_starts(
    blocks: VectorBlocks,
    counts: Counts,
    starts: int,
    init: str | Seeding,
    stop: StoppingCriteria,
    seed: int,
) -> dict[Start, KMeansModel]:
    """The outcome of every start. Clusters that run empty restart at random rows."""
    seeding = SEEDINGS.get(init, init)
    if not callable(seeding):
        raise ValueError(
            f"Unknown way to start k-means: {init!r}; choose from {', '.join(SEEDINGS)}"
        )
    models = {}
    for group in _batch_starts(blocks, all_starts(blocks, counts, starts)):
        centers = {
            start: drawn.centers
            for start, drawn in seeding(blocks, group, seed).items()
        }
        models |= lloyd(blocks, centers, stop, restart_seed=seed)
    return models


def lloyd(
    blocks: VectorBlocks,
    centers: Mapping[Start, np.ndarray],
    stop: StoppingCriteria,
    restart_seed: int | None = None,
) -> dict[Start, KMeansModel]:
    """Lloyd's iteration from the given centres. Without ``restart_seed``, empty clusters stay where they are."""
    return blocks.iterate(
        partial(_run_lloyd_iterations, stop=stop, restart_seed=restart_seed), centers
    )


def _run_lloyd_iterations(
    blocks: VectorBlocks | LocalBlock,
    centers: Mapping[Start, np.ndarray],
    stop: StoppingCriteria,
    restart_seed: int | None,
) -> dict[Start, KMeansModel]:
    models: dict[Start, KMeansModel] = {}
    for iteration in itertools.count():
        if not centers:
            return models
        moved, empty = {}, {}
        for start, (model, means) in _assign(blocks, centers).items():
            before = models[start].inertia if start in models else math.inf
            models[start] = model
            # With no inertia left there are fewer distinct points than centres, and restarts cannot help.
            restart = (
                restart_seed is not None and model.inertia > 0 and not model.sizes.all()
            )
            settled = np.allclose(
                means, model.centers, rtol=stop.relative, atol=stop.absolute
            )
            stalled = (
                stop.min_gain is not None
                and model.inertia > (1 - stop.min_gain) * before
            )
            if iteration < stop.max_iter and (restart or not (settled or stalled)):
                moved[start] = means
                if restart:
                    empty[start] = np.flatnonzero(model.sizes == 0)
        if isinstance(blocks, LocalBlock):
            # Drawing rows takes a job, so a start that needs any is left to the passes that can run one.
            for start in list(empty):
                del models[start], moved[start], empty[start]
        wanted = {start: len(clusters) for start, clusters in empty.items()}
        for start, rows in draw_rows(
            blocks, wanted, (restart_seed, "restart", iteration)
        ).items():
            moved[start][empty[start][: len(rows)]] = rows["vector"]
        centers = moved


def select_best_models(
    models: Mapping[Start, Model], loss: Callable[[Model], float]
) -> dict[tuple[str, int], Model]:
    """The model of least loss for each space and k. Losses equal up to rounding go to the earliest start."""
    best = {}
    for (space, k, _), model in sorted(models.items(), key=lambda item: item[0]):
        if (space, k) not in best or loss(model) < loss(best[space, k]) - 1e-10 * abs(
            loss(model)
        ):
            best[space, k] = model
    return best


def _batch_starts(
    blocks: VectorBlocks, starts: Sequence[Start]
) -> Iterator[list[Start]]:
    """As many starts at a time as have ``MAX_CENTER_VALUES`` between them, which is usually all."""
    group, values = [], 0
    for start in starts:
        size = start.k * blocks.shapes[start.space].width
        if group and values + size > MAX_CENTER_VALUES:
            yield group
            group, values = [], 0
        group.append(start)
        values += size
    yield group


def _assign(
    blocks: VectorBlocks, centers: Mapping[Start, np.ndarray]
) -> dict[Start, tuple[KMeansModel, np.ndarray]]:
    """One pass: how each start's centres fit, and the means of their rows."""
    grouped = starts_by_space(centers)
    stacks = {
        space: [
            np.array([centers[s] for s in same_k])
            for _, same_k in itertools.groupby(group, lambda s: s.k)
        ]
        for space, group in grouped.items()
    }
    outcome = {}
    values = sum(model.size + 2 * len(model) for model in centers.values())
    for space, total in blocks.total(_cluster_sums, stacks, values).items():
        ends = np.cumsum([start.k for start in grouped[space]])
        for start, part in zip(
            grouped[space], np.split(total.reshape(ends[-1], -1), ends[:-1])
        ):
            old = centers[start]
            sums = part[:, :-2]
            sizes = part[:, -2]
            squares = part[:, -1]
            errors = squares - 2 * (sums * old).sum(axis=1) + sizes * squared_norms(old)
            # For a cluster of copies or a far outlier, only rounding error is left of these terms.
            inertia = float(errors[errors > 1e-13 * squares].sum())
            means = np.divide(
                sums, sizes[:, None], out=old.copy(), where=sizes[:, None] > 0
            )
            outcome[start] = KMeansModel(old, sizes.astype(np.int64), inertia), means
    return outcome


def _cluster_sums(matrix: np.ndarray, stacks: Sequence[np.ndarray]) -> np.ndarray:
    """For every centre of every model: the sum of its rows, their number and their summed squared lengths."""
    moments = np.column_stack([matrix, np.ones(len(matrix)), squared_norms(matrix)])
    parts = [
        stack[part]
        for stack in stacks
        for part in chunks(len(stack), stack.shape[1] * len(matrix))
    ]
    masks = nearest_masks(
        matrix, (part for part in parts if part.shape[1] <= SMALL_K_THRESHOLD)
    )
    indices = nearest_indices(
        matrix,
        (
            centers
            for part in parts
            if part.shape[1] > SMALL_K_THRESHOLD
            for centers in part
        ),
    )
    sums = []
    for part in parts:
        if part.shape[1] <= SMALL_K_THRESHOLD:
            sums.append(
                next(masks).reshape(-1, len(matrix)).astype(np.float64) @ moments
            )
        else:
            sums.extend(
                _sum_rows_by_center(next(indices), moments, len(centers))
                for centers in part
            )
    return np.concatenate(sums)


def _sum_rows_by_center(index: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Add up the rows of each of ``count`` centres in their order. Centres with equally many are taken together."""
    members = index.astype(np.min_scalar_type(count)).argsort(kind="stable")
    sizes = np.bincount(index, minlength=count)
    firsts = sizes.cumsum() - sizes
    sums = np.zeros((count, rows.shape[1]))
    for size in np.unique(sizes[sizes > 0]):
        centers = np.flatnonzero(sizes == size)
        sums[centers] = np.add.reduce(
            rows.take(members[np.arange(size)[:, None] + firsts[centers]], axis=0)
        )
    return sums
