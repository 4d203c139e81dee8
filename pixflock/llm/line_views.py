"""Independent SimHash fingerprints (views) of a line and the blocking keys (pools) each is joined on.

* **N-gram view:** features are character n-grams, regardless of position. This tolerates inserted, deleted
  and substituted words. Longer lines use longer n-grams; otherwise all lines in a language would look alike.
  A line near a scale boundary also gets a view at the next scale, so no pair is missed across a boundary.
* **Positional view:** features are (position, character) pairs. This tolerates character substitutions even when
  they are so dense that few n-grams remain intact.

Editing a fifth of a line flips about a quarter of the bits, so SimHash blocks must be short, and one in eight
unrelated pairs collides on some block. Fingerprints are therefore joined only within pools. N-gram pools hold lines
with the same MinHash of their character shingles under one of a few permutations. Positional pools hold equal-length
lines with the same characters at one of a few position pairs. None of this depends on corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pixflock.llm import arrays
from pixflock.llm.edits import max_allowed_edits, to_code_points
from pixflock.llm.simhash import BLOCKS, compute_simhashes

VIEWS_TYPE = "array<struct<length: int, print: binary, pools: array<int>>>"
# Line lengths at which the SimHash n-gram size and the MinHash shingle size increase.
SCALE_BOUNDARIES = 24 * 4 ** np.arange(8)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class _ViewBatch(NamedTuple):
    lines: np.ndarray
    prints: np.ndarray
    pools: np.ndarray


def build_line_views(lines: Sequence[str], percent: int, n_pools: int) -> pa.Array:
    """Build a ``VIEWS_TYPE`` column from normalized ``lines``, with ``n_pools`` blocking keys per view.

    Lines too short to have a near duplicate get no views.
    """
    lengths = np.array(list(map(len, lines)), np.int64)
    empty_batch = _ViewBatch(
        np.empty(0, np.int64),
        np.empty((0, BLOCKS), np.uint8),
        np.empty((0, n_pools), np.uint32),
    )
    line_ids, fingerprints, pool_keys = map(
        np.concatenate,
        zip(empty_batch, *_iter_view_batches(lines, lengths, percent, n_pools)),
    )
    order = line_ids.argsort(kind="stable")
    offsets = np.arange(len(line_ids) + 1, dtype=np.int32)
    return arrays.build_struct_lists(
        arrays.counts_to_bounds(np.bincount(line_ids, minlength=len(lines))),
        length=lengths[line_ids[order]].astype(np.int32),
        print=arrays.TextBuffer(fingerprints[order].ravel(), BLOCKS * offsets).column(),
        pools=pa.ListArray.from_arrays(
            n_pools * offsets, pool_keys[order].ravel().view(np.int32)
        ),
    )


def _iter_view_batches(
    lines: Sequence[str], lengths: np.ndarray, percent: int, n_pools: int
) -> Iterator[_ViewBatch]:
    max_match_lengths = lengths * 100 // percent
    min_scales, max_scales = (
        SCALE_BOUNDARIES.searchsorted(length, "right")
        for length in (lengths, max_match_lengths)
    )
    for scale in range(max_scales.max(initial=0) + 1):
        line_ids = np.flatnonzero(
            (min_scales <= scale)
            & (scale <= max_scales)
            & (max_match_lengths > lengths)
        )
        if line_ids.size:
            yield _ViewBatch(
                line_ids,
                *_ngram_signatures([lines[i] for i in line_ids], scale, n_pools),
            )
    line_ids = np.flatnonzero(max_allowed_edits(lengths, percent))
    if line_ids.size:
        yield _ViewBatch(
            line_ids, *_positional_signatures([lines[i] for i in line_ids], n_pools)
        )


def _ngram_signatures(
    lines: Sequence[str], scale: int, n_pools: int
) -> tuple[np.ndarray, np.ndarray]:
    ngram_size = 2 + scale
    shingle_size = ngram_size + min(2 * scale + 1, 4)
    # Pad so that every shingle overlaps exactly one line.
    padding = "\n" * (shingle_size - 1)
    code_points, bounds = to_code_points([*(padding + line for line in lines), padding])
    bounds, hashes = bounds[:-1], np.full(bounds[-2], shingle_size, np.uint32)
    for size in range(1, shingle_size + 1):
        hashes += code_points[size - 1 :][: len(hashes)]
        hashes *= _HASH_MULTIPLIER
        if size == ngram_size:
            fingerprints = compute_simhashes(_mix32(hashes), bounds)
    hashes, multipliers = (
        _mix32(hashes),
        arrays.mix64(np.arange(n_pools, dtype=np.uint64)).astype(np.uint32) | 1,
    )
    # Shingles that are mostly padding would create huge pools, so they are kept only for the shortest lines.
    trim = len(padding) if scale else 0
    spans = np.column_stack([bounds[:-1] + trim, bounds[1:] - max(trim, 1)]).ravel()
    return fingerprints, np.column_stack(
        [np.minimum.reduceat(hashes * mult, spans)[::2] * mult for mult in multipliers]
    )


def _positional_signatures(
    lines: Sequence[str], n_pools: int
) -> tuple[np.ndarray, np.ndarray]:
    code_points, bounds = to_code_points(lines)
    starts = bounds[:-1, None]
    lengths = np.diff(bounds)[:, None]
    positions = np.arange(len(code_points), dtype=np.uint32) - starts.astype(
        np.uint32
    ).repeat(lengths.ravel())
    features = _mix32((positions * _HASH_MULTIPLIER + code_points) * _HASH_MULTIPLIER)
    first, second = np.hsplit(
        features[starts + lengths * np.arange(1, 4 * n_pools, 2) // (4 * n_pools)], 2
    )
    return (
        compute_simhashes(features, bounds),
        _mix32(first + lengths.astype(np.uint32)) ^ second,
    )


def _mix32(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 32-bit integers."""
    mixed = values >> 15
    mixed ^= values
    mixed *= _HASH_MULTIPLIER
    return mixed
