"""Per-image feature extraction kernels: intensity and color histograms, HOG and GLCM texture."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pixflock.functions import pixels

WORKING_SIZE = (128, 128)
# Added to the denominator so that an empty histogram normalises to zero instead of dividing by zero.
HISTOGRAM_EPSILON = 1e-7
TEXTURE_STATISTICS = (
    "contrast",
    "dissimilarity",
    "homogeneity",
    "energy",
    "correlation",
    "asm",
)


def gray_shares(picture: np.ndarray, bins: int = 16) -> np.ndarray:
    """Return the normalised grayscale histogram with ``bins`` equal-width bins."""
    gray = pixels.gray(picture)
    return _histogram(gray, bins) / gray.size


def color_shares(
    picture: np.ndarray, bins: int = 32, size: tuple[int, int] = WORKING_SIZE
) -> np.ndarray:
    """Return the concatenated, normalised RGB channel histograms of the resized image."""
    resized = pixels.resize_bilinear(picture, size)
    counts = np.concatenate(
        [_histogram(resized[..., channel], bins) for channel in range(3)]
    )
    return counts / (size[0] * size[1] + HISTOGRAM_EPSILON)


def gradient_histograms(
    picture: np.ndarray,
    size: tuple[int, int] | None = WORKING_SIZE,
    orientations: int = 8,
    cell: tuple[int, int] = (8, 8),
    block: tuple[int, int] = (2, 2),
) -> np.ndarray:
    """Compute histograms of oriented gradients (HOG) with L2-Hys block normalisation (Dalal and Triggs 2005).

    Values are ordered by block row, block column, cell row, cell column and orientation.
    """
    gray = pixels.gray(picture)
    gray = (pixels.resize_area(gray, size) if size else gray).astype(np.int32)
    n_rows = gray.shape[0] // cell[0]
    n_cols = gray.shape[1] // cell[1]
    if n_rows < block[0] or n_cols < block[1]:
        return np.zeros(0, dtype=np.float32)

    grad_y = np.zeros_like(gray)
    grad_x = np.zeros_like(gray)
    grad_y[1:-1] = gray[2:] - gray[:-2]
    grad_x[:, 1:-1] = gray[:, 2:] - gray[:, :-2]
    lookup_idx = ((grad_y + 255) * 511 + grad_x + 255)[
        : n_rows * cell[0], : n_cols * cell[1]
    ]
    orientation_bins, magnitudes = _gradient_tables(orientations)
    cell_idx = np.add.outer(
        np.arange(n_rows).repeat(cell[0]) * n_cols, np.arange(n_cols).repeat(cell[1])
    )
    bin_idx = cell_idx * orientations + orientation_bins.take(lookup_idx)
    sums = np.bincount(
        bin_idx.ravel(),
        magnitudes.take(lookup_idx).ravel(),
        n_rows * n_cols * orientations,
    )

    means = sums.reshape(n_rows, n_cols, orientations) / (cell[0] * cell[1])
    blocks = sliding_window_view(means, (*block, orientations)).reshape(
        -1, block[0] * block[1] * orientations
    )
    return (
        _l2_normalize_rows(np.minimum(_l2_normalize_rows(blocks), 0.2))
        .astype(np.float32)
        .ravel()
    )


def neighbour_offsets(
    distances: Sequence[int], angles: Sequence[float]
) -> list[tuple[int, int]]:
    """Return (row, column) pixel offsets, ordered by distance and then by angle. Angles are in radians."""
    return [
        (round(d * math.sin(angle)), round(d * math.cos(angle)))
        for d in distances
        for angle in angles
    ]


def compute_glcm(
    levels: np.ndarray, offset: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero entries ``(i, j, p)`` of the symmetric, normalised gray-level co-occurrence matrix."""
    reference_slices, neighbour_slices = [], []
    for axis_size, shift in zip(levels.shape, offset):
        overlap = max(0, axis_size - abs(shift))
        reference_slices.append(slice(max(0, -shift), max(0, -shift) + overlap))
        neighbour_slices.append(slice(max(0, shift), max(0, shift) + overlap))
    first, second = (
        levels[tuple(window)].astype(np.int32).ravel()
        for window in (reference_slices, neighbour_slices)
    )
    pair_codes, counts = np.unique(
        np.concatenate([first << 8 | second, second << 8 | first]), return_counts=True
    )
    return pair_codes >> 8, pair_codes & 255, counts / max(1, 2 * len(first))


def texture(
    picture: np.ndarray,
    offsets: Sequence[tuple[int, int]] = ((0, 1),),
    levels: int = 256,
) -> np.ndarray:
    """Compute ``TEXTURE_STATISTICS`` (Haralick et al. 1973), ordered by statistic and then by offset."""
    quantized = pixels.quantize(pixels.gray(picture), levels)
    return np.array(
        [_texture_statistics(*compute_glcm(quantized, offset)) for offset in offsets]
    ).T.ravel()


def _texture_statistics(i: np.ndarray, j: np.ndarray, p: np.ndarray) -> list[float]:
    abs_diff = np.abs(i - j).astype(np.float64)
    mean = p @ i
    variance = p @ (i - mean) ** 2
    correlation = p @ ((i - mean) * (j - mean)) / variance if variance > 0 else 1.0
    return [
        p @ abs_diff**2,
        p @ abs_diff,
        p @ (1 / (1 + abs_diff**2)),
        math.sqrt(p @ p),
        correlation,
        p @ p,
    ]


def _histogram(values: np.ndarray, bins: int) -> np.ndarray:
    return np.bincount(
        np.arange(256) * bins // 256, np.bincount(values.ravel(), minlength=256), bins
    )


def _l2_normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows) + 1e-10)[:, None]


@cache
def _gradient_tables(orientations: int) -> tuple[np.ndarray, np.ndarray]:
    """Build orientation bin and magnitude lookup tables for every possible gradient of an 8-bit image."""
    grad_y, grad_x = np.mgrid[-255:256, -255:256].reshape(2, -1)
    # The epsilon ensures that a gradient exactly on a bin edge falls into the bin starting at that edge.
    bin_idx = np.floor(np.arctan2(grad_y, grad_x) / np.pi * orientations + 1e-9)
    return (bin_idx % orientations).astype(np.int16), np.hypot(grad_y, grad_x)
