"""Centre initialisation for many k-means starts at once, in a few passes regardless of k.

Weighted sampling uses exponential clocks. Each row gets an exponential variate (``budget``) from a hash of
its id, which counts down at a rate equal to the row's weight. Taking the first row to reach zero samples in
proportion to weight. Weights only decrease as centres are added, so the rows that can reach zero within a
time limit (``horizon``) are known in advance. One pass collects just these candidates (``entrants``), a
small multiple of k, and the driver makes many consecutive exact k-means++ draws from them
(compare Raff 2021, "Exact Acceleration of K-Means++ and K-Means||").
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from pixflock.bounded import MAX_MODEL_BYTES, TooLarge, collect_bounded
from pixflock.functions import draws
from pixflock.functions.distances import (
    nearest_center,
    squared_distances,
    squared_norms,
)
from pixflock.operators.points import DEFAULT_SEED, VectorBlocks

ENTRANTS_PER_CENTER = 8

# Cluster counts to fit: either one sequence for all spaces or one per space.
Counts = Sequence[int] | Mapping[str, Sequence[int]]


class Start(NamedTuple):
    """One independent fit of ``k`` centres to the points of ``space``."""

    space: str
    k: int
    number: int


@dataclass
class Seeds:
    """The initial centres for one start, in selection order, with each one's weight at selection time."""

    ids: list[int] = field(default_factory=list)
    vectors: list[np.ndarray] = field(default_factory=list)
    weights: list[float | None] = field(default_factory=list)

    @property
    def centers(self) -> np.ndarray:
        return np.array(self.vectors)

    def add(self, candidate: np.void, weight: float | None) -> None:
        self.ids.append(int(candidate["id"]))
        self.vectors.append(candidate["vector"].copy())
        self.weights.append(weight)


def all_starts(blocks: VectorBlocks, counts: Counts, starts: int) -> list[Start]:
    """Build ``starts`` independent starts for each combination of space and cluster count."""
    counts = (
        counts if isinstance(counts, Mapping) else dict.fromkeys(blocks.shapes, counts)
    )
    model_keys = sorted({(space, k) for space in blocks.shapes for k in counts[space]})
    if starts < 1 or any(k < 1 for _, k in model_keys):
        raise ValueError("Cluster counts and the number of starts must be at least 1")
    for space, k in model_keys:
        if 8 * ENTRANTS_PER_CENTER * k * blocks.shapes[space].width > MAX_MODEL_BYTES:
            raise TooLarge(f"{k} centres are too many to draw for {space}")
    return [
        Start(space, k, number) for space, k in model_keys for number in range(starts)
    ]


def starts_by_space(starts: Iterable[Start]) -> dict[str, list[Start]]:
    return {
        space: list(group)
        for space, group in itertools.groupby(sorted(starts), lambda start: start.space)
    }


def seed_random(
    blocks: VectorBlocks, starts: Iterable[Start], seed: int = DEFAULT_SEED
) -> dict[Start, Seeds]:
    """Sample ``k`` distinct rows uniformly for each start. Rows repeat only if there are fewer than ``k``."""
    seeds = {}
    for start, rows in draw_rows(
        blocks, {start: start.k for start in starts}, (seed, "uniform")
    ).items():
        seeds[start] = Seeds()
        for row in itertools.islice(itertools.cycle(rows), start.k):
            seeds[start].add(row, None)
    return seeds


def seed_kmeanspp(
    blocks: VectorBlocks, starts: Iterable[Start], seed: int = DEFAULT_SEED
) -> dict[Start, Seeds]:
    """Initialise each start with k-means++ (Arthur and Vassilvitskii 2007).

    The first centre is sampled uniformly, and each subsequent one in proportion to its squared distance
    from the nearest existing centre. Once all distances are 0, sampling falls back to uniform.
    """
    return _seed_by_distance(blocks, starts, seed, _pick_by_weighted_sampling)


def seed_greedy(
    blocks: VectorBlocks, starts: Iterable[Start], seed: int = DEFAULT_SEED
) -> dict[Start, Seeds]:
    """Initialise with greedy k-means++: sample a few candidates by weight and keep the one that lowers inertia most.

    This misses far fewer clusters than standard k-means++, which matters with few starts or many centres.
    """
    return _seed_by_distance(blocks, starts, seed, _pick_greedily)


Seeding = Callable[[VectorBlocks, Iterable[Start], int], dict[Start, Seeds]]
SEEDINGS = {"k-means++": seed_kmeanspp, "random": seed_random}


def draw_rows(
    blocks: VectorBlocks, sample_sizes: Mapping[Start, int], salt: tuple
) -> dict[Start, np.ndarray]:
    """Sample up to ``sample_sizes[start]`` distinct rows per start, as records with ``id`` and ``vector``."""
    samples = {}
    for attempt in itertools.count():
        horizons = {
            start: 2**attempt
            * (count + 6 * math.sqrt(count) + 10)
            / blocks.shapes[start.space].rows
            for start, count in sample_sizes.items()
            if start not in samples
        }
        if not horizons:
            return samples
        for start, candidates in _sample_candidates(blocks, horizons, {}, salt).items():
            if len(candidates) >= min(
                sample_sizes[start], blocks.shapes[start.space].rows
            ):
                samples[start] = candidates[: sample_sizes[start]]


def _seed_by_distance(
    blocks: VectorBlocks, starts: Iterable[Start], seed: int, pick: Callable
) -> dict[Start, Seeds]:
    """Sample candidates by squared distance to the nearest seed and ``pick`` from them until there are k seeds."""
    seeds = {start: Seeds() for start in starts}
    for start, rows in draw_rows(
        blocks, dict.fromkeys(seeds, 1), (seed, "first")
    ).items():
        seeds[start].add(rows[0], None)

    active_starts = list(seeds)
    for iteration in itertools.count():
        centers = {
            start: seeds[start].centers
            for start in active_starts
            if len(seeds[start].ids) < start.k
        }
        horizons = {
            start: ENTRANTS_PER_CENTER * start.k / total_weight
            for start, total_weight in _total_weights(blocks, centers).items()
            if total_weight > 0
        }
        active_starts = list(horizons)
        if not active_starts:
            break
        for start, candidates in _sample_candidates(
            blocks, horizons, centers, (seed, "weighted", iteration)
        ).items():
            pick(seeds[start], start.k, candidates, horizons[start])

    num_missing = {
        start: start.k - len(chosen.ids)
        for start, chosen in seeds.items()
        if len(chosen.ids) < start.k
    }
    for start, rows in draw_rows(blocks, num_missing, (seed, "rest")).items():
        for row in itertools.islice(itertools.cycle(rows), num_missing[start]):
            seeds[start].add(row, 0.0)
    return seeds


def _total_weights(
    blocks: VectorBlocks, centers: Mapping[Start, np.ndarray]
) -> dict[Start, float]:
    if not centers:
        return {}
    start_groups = starts_by_space(centers)
    totals = blocks.total(
        lambda matrix, models: [
            nearest_center(matrix, model)[1].sum() for model in models
        ],
        {
            space: [centers[start] for start in group]
            for space, group in start_groups.items()
        },
        len(centers),
    )
    return {
        start: total
        for space, group in start_groups.items()
        for start, total in zip(group, totals[space])
    }


def _sample_candidates(
    blocks: VectorBlocks,
    horizons: Mapping[Start, float],
    centers: Mapping[Start, np.ndarray],
    salt: tuple,
) -> dict[Start, np.ndarray]:
    """Collect rows whose arrival time (``budget / weight``) is within each start's horizon, earliest first.

    The expected sample size is at most horizon times total weight, regardless of table size. Blocks with
    no candidates emit nothing. A start without centres gives every row weight 1.
    """
    start_groups = starts_by_space(horizons)

    def sample_block(ids, matrix, space_params):
        buffers = []
        for index, (start, horizon, model) in enumerate(space_params):
            variates = draws.sample_exponential(ids, *salt, start.k, start.number)
            weights = np.ones(len(ids))
            if model is not None:
                # The squared distance to any one centre is an upper bound on the weight, and prunes most rows.
                weights = squared_norms(matrix - model[0])
                selected = np.flatnonzero(variates <= horizon * weights)
                weights[selected] = nearest_center(matrix[selected], model)[1]
            selected = np.flatnonzero(variates <= horizon * weights)
            cols = [
                np.full(len(selected), index),
                ids[selected],
                variates[selected],
                weights[selected],
                matrix[selected],
            ]
            buffers.append(
                np.rec.fromarrays(cols, _candidate_dtype(matrix.shape[1])).tobytes()
            )
        if payload := b"".join(buffers):
            yield {"entrants": payload}

    params = {
        space: [(s, horizons[s], centers.get(s)) for s in group]
        for space, group in start_groups.items()
    }
    limit = sum(
        16 * math.ceil(ENTRANTS_PER_CENTER) * start.k + 1000 for start in horizons
    )
    # Sorting makes Spark apply the limit in one job instead of scanning partitions incrementally.
    collected = collect_bounded(
        blocks.map(sample_block, params, "entrants binary").orderBy("space"),
        limit,
        "entrants",
    )
    candidates = {}
    for space, group in start_groups.items():
        payload = b"".join(row.entrants for row in collected if row.space == space)
        rows = np.frombuffer(payload, _candidate_dtype(blocks.shapes[space].width))
        rows = rows[
            np.lexsort((rows["id"], rows["budget"] / rows["weight"], rows["start"]))
        ]
        candidates.update(
            zip(
                group,
                np.split(rows, np.searchsorted(rows["start"], range(1, len(group)))),
            )
        )
    return candidates


def _candidate_dtype(width: int) -> np.dtype:
    return np.dtype(
        [
            ("start", "i8"),
            ("id", "i8"),
            ("budget", "f8"),
            ("weight", "f8"),
            ("vector", "f8", (width,)),
        ]
    )


def _pick_by_weighted_sampling(
    seeds: Seeds, k: int, entrants: np.ndarray, horizon: float
) -> None:
    """Sample from the candidates until there are ``k`` seeds or an uncollected row could be selected next."""
    variates = entrants["budget"]
    weights = entrants["weight"]
    while len(seeds.ids) < k and weights.any():
        arrival_times = np.divide(
            variates, weights, out=np.full(len(weights), np.inf), where=weights > 0
        )
        selected_idx = arrival_times.argmin()
        horizon -= arrival_times[selected_idx]
        if horizon < 0:
            return
        seeds.add(entrants[selected_idx], float(weights[selected_idx]))
        variates = variates - arrival_times[selected_idx] * weights
        weights = np.minimum(
            weights,
            squared_norms(entrants["vector"] - entrants["vector"][selected_idx]),
        )


def _pick_greedily(seeds: Seeds, k: int, entrants: np.ndarray, horizon: float) -> None:
    """Add seeds greedily until there are ``k``, or the candidates have too little weight left to be representative."""
    vectors = np.ascontiguousarray(entrants["vector"])
    weights = entrants["weight"]
    inverse_probs = -1 / np.expm1(-horizon * weights)
    min_inertia = inverse_probs @ weights / ENTRANTS_PER_CENTER
    rng = np.random.default_rng(entrants["id"][:4].astype(np.uint64))
    while (
        len(seeds.ids) < k
        and (estimated_inertia := inverse_probs @ weights) > min_inertia
    ):
        trials = rng.choice(
            len(weights),
            2 + int(math.log(k)),
            p=inverse_probs * weights / estimated_inertia,
        )
        best_idx = trials[
            (
                np.minimum(squared_distances(vectors[trials], vectors), weights)
                @ inverse_probs
            ).argmin()
        ]
        seeds.add(entrants[best_idx], float(weights[best_idx]))
        weights = np.minimum(weights, squared_norms(vectors - vectors[best_idx]))
