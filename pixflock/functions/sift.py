"""SIFT keypoints and descriptors for grayscale images (Lowe 2004), vectorised across keypoints."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from pixflock.functions.distances import chunks

DESCRIPTOR_WIDTH = 128
LAYERS = 3
SIGMA = 1.6
CONTRAST_THRESHOLD = 0.04
EDGE_THRESHOLD = 10
BORDER = 5
DIRECTION_BINS = 36
# Number of rows or columns blurred at a time, reading only the pixels within the kernel support.
STRIP_SIZE = 32
# Target number of pixels per batch of images.
BATCH_PIXELS = 1 << 16

_CUBE_OFFSETS = np.mgrid[-1:2, -1:2, -1:2].reshape(3, -1).T
# Gradients are sampled on a 16 x 16 grid, in units of the keypoint's scale. A descriptor cell is 3 units wide.
_PATCH_STEPS = (np.arange(17, dtype=np.float32) - 8) * 0.75
_PATCH = _PATCH_STEPS + 1j * _PATCH_STEPS[:, None]
_SAMPLE_OFFSETS = (_PATCH_STEPS[1:] + _PATCH_STEPS[:-1]) / 2
_DIRECTION_WEIGHTS = np.exp(
    -np.add.outer(_SAMPLE_OFFSETS**2, _SAMPLE_OFFSETS**2) / (2 * 1.5**2)
).ravel()
_SMOOTHING = np.linalg.matrix_power(
    sum(np.roll(np.eye(DIRECTION_BINS), shift, axis=0) for shift in (-1, 0, 1)), 6
)
_CELL_AXIS_WEIGHTS = np.maximum(
    1 - np.abs(_SAMPLE_OFFSETS / 3 - (np.arange(4) - 1.5)[:, None]), 0
) * np.exp(-(_SAMPLE_OFFSETS**2) / 72)
_CELL_WEIGHTS = np.kron(_CELL_AXIS_WEIGHTS, _CELL_AXIS_WEIGHTS).astype(np.float32)


class _ScaleSpace(NamedTuple):
    """Gaussian pyramids for a batch of images in one flat array, indexed by per-octave ``starts`` and ``shapes``."""

    values: np.ndarray
    starts: np.ndarray
    shapes: np.ndarray

    def stack(self, octave: int) -> np.ndarray:
        return self.values[self.starts[octave] : self.starts[octave + 1]].reshape(
            self.shapes[octave]
        )


def find_keypoints(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return keypoints as rows of (x, y, diameter, angle in degrees), and a 128-byte descriptor for each."""
    return next(find_keypoints_batch([levels]))


def find_keypoints_batch(
    images: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the :func:`find_keypoints` result for each image. All images must have the same shape."""
    batch_size = max(1, BATCH_PIXELS // images[0].size) if len(images) else 1
    for start in range(0, len(images), batch_size):
        yield from _search(
            np.array(images[start : start + batch_size]) / np.float32(255)
        )


def _search(images: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    scale_space = _build_scale_space(images)
    extrema = _find_stable_extrema(scale_space)
    results = [
        (np.zeros(0), np.zeros((0, 4)), np.zeros((0, DESCRIPTOR_WIDTH), np.uint8))
    ]
    for chunk in chunks(len(extrema), 24 * _PATCH.size):
        octave, layer, row, column = extrema[chunk].T
        octave = octave.astype(int)
        centre = column + 1j * row
        scale = SIGMA * 2 ** (layer / LAYERS)
        keypoint_idx, angle = _assign_orientations(
            *_compute_patch_gradients(scale_space, octave, layer, centre, scale)
        )
        octave = octave[keypoint_idx]
        layer = layer[keypoint_idx]
        centre = centre[keypoint_idx]
        scale = scale[keypoint_idx]
        descriptors = _compute_descriptors(
            *_compute_patch_gradients(
                scale_space, octave, layer, centre, scale * np.exp(1j * angle)
            )
        )
        image_idx, octave = np.divmod(octave, len(scale_space.shapes) // len(images))
        pixel_coords = np.column_stack([centre.real, centre.imag, 2 * scale]) * 2.0 ** (
            octave[:, None] - 1
        )
        results.append(
            (
                image_idx,
                np.column_stack([pixel_coords, np.degrees(angle) % 360]),
                descriptors,
            )
        )
    image_idx, keypoints, descriptors = map(np.concatenate, zip(*results))
    split_indices = image_idx.searchsorted(np.arange(1, len(images)))
    return zip(np.split(keypoints, split_indices), np.split(descriptors, split_indices))


def _build_scale_space(images: np.ndarray) -> _ScaleSpace:
    octaves = [
        (image, *strips)
        for image in images
        for strips in zip(*map(_pyramid_strips, image.shape))
    ]
    shapes = [
        (LAYERS + 3, row_strips[-1][0].stop, column_strips[-1][0].stop)
        for _, row_strips, column_strips in octaves
    ]
    shapes = np.array(shapes, int).reshape(-1, 3)
    starts = np.append(0, shapes.prod(axis=1).cumsum())
    scale_space = _ScaleSpace(np.empty(starts[-1], np.float32), starts, shapes)
    for octave, (image, row_strips, column_strips) in enumerate(octaves):
        stack = scale_space.stack(octave)
        vertical_pass = np.empty((*stack.shape[:2], image.shape[1]), np.float32)
        for rows, support, weights in row_strips:
            np.matmul(
                weights.transpose(0, 2, 1), image[support], out=vertical_pass[:, rows]
            )
        for columns, support, weights in column_strips:
            np.matmul(vertical_pass[..., support], weights, out=stack[..., columns])
    return scale_space


@lru_cache(maxsize=8)
def _pyramid_strips(side: int) -> list[list[tuple[slice, slice, np.ndarray]]]:
    """Split each octave of :func:`_pyramid_matrices` into strips of (rows, nonzero columns, transposed weights)."""

    def build_strip(matrices: np.ndarray, start: int):
        rows = slice(start, min(start + STRIP_SIZE, matrices.shape[1]))
        nonzero_columns = np.flatnonzero(matrices[:, rows].any(axis=(0, 1)))
        support = slice(nonzero_columns[0], nonzero_columns[-1] + 1)
        return rows, support, matrices[:, rows, support].transpose(0, 2, 1).copy()

    return [
        [
            build_strip(matrices, start)
            for start in range(0, matrices.shape[1], STRIP_SIZE)
        ]
        for matrices in _pyramid_matrices(side)
    ]


def _pyramid_matrices(side: int) -> list[np.ndarray]:
    """Return the matrix that resamples and blurs one image axis, for each octave and layer."""
    sample_positions = np.minimum(np.arange(2 * side) / 2, side - 1)
    base = np.maximum(1 - np.abs(sample_positions[:, None] - np.arange(side)), 0)
    base_sigma = 1.0
    octaves = []
    while len(base) > 2 * BORDER:
        offsets = np.subtract.outer(np.arange(len(base)), np.arange(len(base)))
        layers = []
        for sigma in SIGMA * 2 ** (np.arange(LAYERS + 3) / LAYERS):
            exponent = offsets**2 / (2 * max(sigma**2 - base_sigma**2, 1e-9))
            kernel = np.where(exponent < 8, np.exp(-exponent), 0)
            layers.append(kernel / kernel.sum(axis=1, keepdims=True) @ base)
        octaves.append(np.array(layers, dtype=np.float32))
        base, base_sigma = layers[LAYERS][::2], SIGMA
    return octaves


def _find_candidate_extrema(stack: np.ndarray, octave: int) -> np.ndarray:
    """Return (octave, layer, row, column) of high-contrast 3 x 3 x 3 extrema in the difference of Gaussians (DoG)."""
    _, height, width = stack.shape
    area = height * width
    dog = (stack[1:] - stack[:-1]).ravel()
    inner_layers = dog[area:-area]
    threshold = CONTRAST_THRESHOLD / LAYERS / 2
    is_candidate = (
        (inner_layers > threshold) | (inner_layers < -threshold)
    ) & _interior_mask(height, width)
    # The DoG is monotonic along the row or column at nearly all points, so reject those before the full neighbourhood check.
    for stride in (1, width):
        before = dog[area - stride : -area]
        after = dog[area : stride - area]
        for slope_mask in (before < after, before > after):
            is_candidate &= ~(slope_mask[:-stride] & slope_mask[stride:])
    indices = area + np.flatnonzero(is_candidate)
    for offsets in (np.array([-area, 0, area]), _CUBE_OFFSETS @ (area, width, 1)):
        neighbourhood = dog.take(offsets[:, None] + indices)
        centre = neighbourhood[len(offsets) // 2]
        indices = indices[
            (centre == neighbourhood.max(axis=0))
            | (centre == neighbourhood.min(axis=0))
        ]
    return np.column_stack(
        [np.full(len(indices), octave), *np.unravel_index(indices, stack.shape)]
    )


@lru_cache(maxsize=32)
def _interior_mask(height: int, width: int) -> np.ndarray:
    """Return a flat mask over an octave's inner layers that excludes border pixels."""
    return np.tile(
        np.pad(
            np.ones((height - 2 * BORDER, width - 2 * BORDER), bool), BORDER
        ).ravel(),
        LAYERS,
    )


def _find_stable_extrema(scale_space: _ScaleSpace) -> np.ndarray:
    """Return (octave, layer, row, column) of stable difference-of-Gaussians extrema, refined to sub-pixel accuracy."""
    candidates = (
        _find_candidate_extrema(scale_space.stack(octave), octave)
        for octave in range(len(scale_space.shapes))
    )
    coords, (_, height, width) = (
        np.concatenate([np.zeros((0, 4), int), *candidates]),
        scale_space.shapes.T,
    )
    strides = np.column_stack([height * width, width, np.ones_like(width)])
    low = (1, BORDER, BORDER)
    high = scale_space.shapes - (2, BORDER, BORDER)
    octave, coords, offsets, extrema = (
        coords[:, 0],
        coords[:, 1:],
        scale_space.starts[:-1, None] + strides @ _CUBE_OFFSETS.T,
        [np.zeros((0, 4))],
    )
    for _ in range(5):
        if not len(coords):
            break
        indices = offsets[octave] + (coords * strides[octave]).sum(
            axis=1, keepdims=True
        )
        cubes = (
            scale_space.values.take(indices + strides[octave, :1])
            - scale_space.values.take(indices)
        ).astype(np.float64)
        gradient = cubes @ _SLOPE
        hessian = (cubes @ _CURVATURE).reshape(-1, 3, 3)
        shift = -np.linalg.solve(hessian + 1e-12 * np.eye(3), gradient[..., None])[
            ..., 0
        ].clip(-1e6, 1e6)
        converged = (np.abs(shift) < 0.5).all(axis=1)
        contrast = (
            np.abs(
                cubes[:, len(_CUBE_OFFSETS) // 2] + (gradient * shift).sum(axis=1) / 2
            )
            * LAYERS
        )
        trace = hessian[:, 1, 1] + hessian[:, 2, 2]
        determinant = hessian[:, 1, 1] * hessian[:, 2, 2] - hessian[:, 1, 2] ** 2
        passes_edge_test = (
            trace**2 * EDGE_THRESHOLD < (EDGE_THRESHOLD + 1) ** 2 * determinant
        )
        extrema.append(
            np.column_stack([octave, coords + shift])[
                converged & passes_edge_test & (contrast >= CONTRAST_THRESHOLD)
            ]
        )
        coords = coords + np.rint(shift).astype(np.int64)
        needs_refinement = ~converged & ((coords >= low) & (coords < high[octave])).all(
            axis=1
        )
        octave, coords = octave[needs_refinement], coords[needs_refinement]
    return np.array(sorted(set(map(tuple, np.concatenate(extrema).tolist())))).reshape(
        -1, 4
    )


def _central_difference_matrices() -> tuple[np.ndarray, np.ndarray]:
    """Return matrices that map a 3 x 3 x 3 neighbourhood to the gradient and Hessian at its centre."""
    l1_distance = np.abs(_CUBE_OFFSETS).sum(axis=1)
    hessian_weights = np.einsum(
        "c,ci,cj->cij",
        np.array([0, 1, 0.25, 0])[l1_distance],
        _CUBE_OFFSETS,
        _CUBE_OFFSETS,
    )
    hessian_weights[l1_distance == 2] *= 1 - np.eye(3)
    hessian_weights[l1_distance == 0] = -2 * np.eye(3)
    return _CUBE_OFFSETS * (l1_distance == 1)[:, None] / 2, hessian_weights.reshape(
        -1, 9
    )


_SLOPE, _CURVATURE = _central_difference_matrices()


def _compute_patch_gradients(
    scale_space: _ScaleSpace,
    octave: np.ndarray,
    layer: np.ndarray,
    centre: np.ndarray,
    transform: np.ndarray,
):
    """Return gradient magnitudes and orientations for each keypoint's patch, scaled and rotated by its complex ``transform``."""
    _, height, width = scale_space.shapes[octave].T[..., None, None]
    coords = (
        np.complex64(centre)[:, None, None]
        + np.complex64(transform)[:, None, None] * _PATCH
    )
    y = np.minimum(np.maximum(coords.imag, 0), np.float32(height - 1.01))
    x = np.minimum(np.maximum(coords.real, 0), np.float32(width - 1.01))
    row, column = np.floor(y), np.floor(x)
    y, x, values = y - row, x - column, scale_space.values
    layer_start = (
        scale_space.starts[octave, None, None]
        + np.rint(layer).astype(int)[:, None, None] * height * width
    )
    indices = layer_start + (
        row.astype(np.int32) * np.int32(width) + column.astype(np.int32)
    )
    upper, lower = (
        values.take(start) * (1 - x) + values[1:].take(start) * x
        for start in (indices, indices + width)
    )
    patch = upper + (lower - upper) * y
    diag_diff = patch[:, 1:, 1:] - patch[:, :-1, :-1]
    antidiag_diff = patch[:, :-1, 1:] - patch[:, 1:, :-1]
    dy = (diag_diff - antidiag_diff).reshape(-1, _SAMPLE_OFFSETS.size**2)
    dx = (diag_diff + antidiag_diff).reshape(-1, _SAMPLE_OFFSETS.size**2)
    return np.sqrt(dy**2 + dx**2), np.arctan2(dy, dx)


def _assign_orientations(
    magnitude: np.ndarray, orientation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (keypoint index, angle) for each orientation histogram peak that reaches 80% of the histogram's maximum."""
    chunk_slices = chunks(len(magnitude), 4 * magnitude.shape[1] * DIRECTION_BINS)
    histograms = [
        _DIRECTION_WEIGHTS
        @ _bin_gradients(magnitude[chunk], orientation[chunk], DIRECTION_BINS)
        for chunk in chunk_slices
    ]
    histograms = np.concatenate(histograms) @ _SMOOTHING
    left = np.roll(histograms, 1, axis=1)
    right = np.roll(histograms, -1, axis=1)
    is_peak = (
        (histograms > left)
        & (histograms >= right)
        & (histograms >= 0.8 * histograms.max(axis=1, keepdims=True))
    )
    keypoint_idx, bin_idx = np.nonzero(is_peak)
    peak_offset = (left - right)[is_peak] / (left - 2 * histograms + right)[is_peak] / 2
    return keypoint_idx, (bin_idx + peak_offset) * 2 * np.pi / DIRECTION_BINS


def _compute_descriptors(magnitude: np.ndarray, orientation: np.ndarray) -> np.ndarray:
    """Bin gradients into 4 x 4 cells of 8 orientations, then normalise, clip at 0.2 and scale to uint8."""
    descriptors = (_CELL_WEIGHTS @ _bin_gradients(magnitude, orientation, 8)).reshape(
        -1, DESCRIPTOR_WIDTH
    )
    descriptors = np.minimum(
        descriptors, 0.2 * np.linalg.norm(descriptors, axis=1, keepdims=True)
    )
    descriptors *= 512 / np.maximum(
        np.linalg.norm(descriptors, axis=1, keepdims=True), 1e-12
    )
    return np.rint(np.minimum(descriptors, 255)).astype(np.uint8)


def _bin_gradients(
    magnitude: np.ndarray, orientation: np.ndarray, bins: int
) -> np.ndarray:
    """Split each magnitude linearly between its two nearest orientation bins, returning ``[keypoint, sample, bin]``."""
    bin_position = orientation.ravel() * np.float32(bins / (2 * np.pi))
    lower_bin = np.floor(bin_position)
    upper_weight = magnitude.ravel() * (bin_position - lower_bin)
    sample_starts = np.arange(0, bins * magnitude.size, bins)
    lower_bin = lower_bin.astype(np.int32)
    histograms = np.zeros(bins * magnitude.size, dtype=np.float32)
    for bin_idx, weight in (
        (lower_bin, magnitude.ravel() - upper_weight),
        (lower_bin + 1, upper_weight),
    ):
        histograms[sample_starts + (bin_idx + (bin_idx < 0) * np.int32(bins))] = weight
    return histograms.reshape(*magnitude.shape, bins)
