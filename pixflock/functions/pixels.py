"""Image processing kernels for a single uint8 array: ``height x width`` (grayscale) or ``height x width x 3`` (RGB)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# ITU-R BT.601 luma weights of red, green and blue, in units of 1/32768.
LUMA_WEIGHTS = (9798, 19235, 3735)
# ImageNet channel statistics, which pretrained networks expect their input to be normalised with.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)


def gray(picture: np.ndarray) -> np.ndarray:
    """Convert an RGB image to 8-bit grayscale (luma), rounding half up."""
    red, green, blue = (
        picture[..., channel] * np.int32(weight)
        for channel, weight in enumerate(LUMA_WEIGHTS)
    )
    return ((red + green + blue + 16384) >> 15).astype(np.uint8)


def resize_area(picture: np.ndarray, size: tuple[int, int]) -> np.ndarray:
    """Resize to ``(height, width)`` using exact area averaging, rounding half up."""
    height, width = picture.shape[:2]
    sums = (
        _area_weights(width, size[1])
        @ picture.T.astype(np.float64)
        @ _area_weights(height, size[0]).T
    ).T
    area = height * width
    return ((2 * sums.astype(np.int64) + area) // (2 * area)).astype(
        np.uint8, order="C"
    )


def resize_bilinear(picture: np.ndarray, size: tuple[int, int]) -> np.ndarray:
    """Resize to ``(height, width)`` using integer bilinear interpolation, rounding half up once at the end."""
    denominator = 4 * size[0] * size[1]
    values = picture
    for axis in (1, 0):
        low, high, weight = _linear_interpolation_taps(picture.shape[axis], size[axis])
        weight = weight.astype(np.min_scalar_type(256 * denominator)).reshape(
            -1, *[1] * (picture.ndim - axis - 1)
        )
        values = (
            values.take(low, axis) * (2 * size[axis] - weight)
            + values.take(high, axis) * weight
        )
    return ((values + denominator // 2) // denominator).astype(np.uint8)


def equalize(levels: np.ndarray) -> np.ndarray:
    """Apply histogram equalisation to a grayscale image. A constant image is returned unchanged."""
    cdf = np.bincount(levels.ravel(), minlength=256).cumsum()
    cdf_min = cdf[levels.min()]
    if cdf_min == levels.size:
        return levels
    lookup_table = np.rint((cdf - cdf_min).clip(0) * 255 / (levels.size - cdf_min))
    return lookup_table.astype(np.uint8)[levels]


def quantize(levels: np.ndarray, count: int) -> np.ndarray:
    """Quantise a grayscale image to ``count`` levels by truncation, so only 255 maps to the highest level."""
    return (np.arange(256) / 255.0 * (count - 1)).astype(np.uint8)[levels]


@dataclass(frozen=True)
class ImageTransform:
    """Model input preprocessing: resize the short side, centre-crop and normalise."""

    short_side: int
    crop: int
    cubic: bool

    def __call__(self, picture: np.ndarray) -> np.ndarray:
        """Convert an RGB image to a ``3 x crop x crop`` tensor."""
        min_side = min(picture.shape[:2])
        row_weights, column_weights = (
            _resampling_weights(
                side, self.short_side * side // min_side, self.crop, self.cubic
            )
            for side in picture.shape[:2]
        )
        # Resampling weights sum to 1, so normalising first gives the same tensor.
        normalised = (
            picture / np.float32(255) - np.float32(CHANNEL_MEANS)
        ) / np.float32(CHANNEL_STDS)
        return (
            row_weights
            @ np.ascontiguousarray(normalised.transpose(2, 0, 1))
            @ column_weights.T
        )


CNN_TRANSFORM = ImageTransform(short_side=232, crop=224, cubic=False)
VIT_TRANSFORM = ImageTransform(short_side=224, crop=224, cubic=True)


@lru_cache(maxsize=64)
def _area_weights(source: int, target: int) -> np.ndarray:
    """Return the overlap of each output pixel with each source pixel, in units of ``1/target`` pixel."""
    output_starts = np.arange(target)[:, None] * source
    input_starts = np.arange(source) * target
    return (
        (
            np.minimum(output_starts + source, input_starts + target)
            - np.maximum(output_starts, input_starts)
        )
        .clip(0)
        .astype(np.float64)
    )


@lru_cache(maxsize=256)
def _linear_interpolation_taps(
    source: int, target: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each output pixel's two source indices and the weight of the second, in units of ``1/(2 target)``."""
    position = ((2 * np.arange(target) + 1) * source - target).clip(
        0, 2 * target * (source - 1)
    )
    low, weight = np.divmod(position, 2 * target)
    return low, np.minimum(low + 1, source - 1), weight


@lru_cache(maxsize=64)
def _resampling_weights(source: int, target: int, crop: int, cubic: bool) -> np.ndarray:
    """Return antialiased weights that resize ``source`` pixels to ``target`` and centre-crop to ``crop``."""
    scale = source / target
    centres = (np.arange(crop) + round((target - crop) / 2) + 0.5) * scale - 0.5
    dist = (np.abs(np.arange(source) - centres[:, None]) / max(scale, 1.0)).astype(
        np.float32
    )
    if cubic:
        # Cubic convolution with a = -0.5 (Keys 1981); the outer piece is 0 at distance 2.
        dist = np.minimum(dist, 2)
        weights = np.where(
            dist < 1,
            (1.5 * dist - 2.5) * dist**2 + 1,
            ((2.5 - 0.5 * dist) * dist - 4) * dist + 2,
        )
    else:
        weights = np.maximum(1 - dist, 0)
    return weights / weights.sum(axis=1, keepdims=True)
