"""Naive reference implementations of the image operations, using loops and double precision."""

import itertools
from collections import Counter
from fractions import Fraction

import numpy as np


def gray(picture):
    return (picture.astype(np.int64) @ [9798, 19235, 3735] + 16384) // 32768


def resize_area(levels):
    """Resize to 128x128 by area averaging, upsampling each axis 128x so every output pixel covers whole pixels."""
    height, width = levels.shape
    rows = levels.repeat(128, axis=0).reshape(128, height, width).sum(axis=1)
    sums = rows.repeat(128, axis=1).reshape(128, 128, width).sum(axis=2)
    return (2 * sums + height * width) // (2 * height * width)


def resize_bilinear(picture):
    """Resize to 128x128 by bilinear interpolation. All weights are multiples of 1/256, so float64 is exact."""
    values = picture.astype(np.float64)
    for _ in range(2):
        size = len(values)
        coords = [
            min(max((i + 0.5) * size / 128 - 0.5, 0), size - 1) for i in range(128)
        ]
        interpolated = [
            values[int(p)] * (1 - p % 1) + values[min(int(p) + 1, size - 1)] * (p % 1)
            for p in coords
        ]
        values = np.array(interpolated).swapaxes(0, 1)
    return np.floor(values + 0.5).astype(np.int64)


def equalize(levels):
    cdf_min = int((levels == levels.min()).sum())
    result = levels.copy()
    for level in np.unique(levels) if cdf_min < levels.size else []:
        result[levels == level] = round(
            Fraction(
                (int((levels <= level).sum()) - cdf_min) * 255, levels.size - cdf_min
            )
        )
    return result


def quantize(levels, count):
    return np.floor(levels / 255 * (count - 1)).astype(np.int64)


def tensor(picture, short_side, kernel):
    values = picture / 255
    for size in picture.shape[:2]:
        target_size = short_side * size // min(picture.shape[:2])
        crop_start = round(Fraction(target_size - 224, 2))
        centers = (
            np.arange(crop_start, crop_start + 224) + 0.5
        ) * size / target_size - 0.5
        weights = kernel(
            np.abs(np.subtract.outer(centers, np.arange(size)))
            / max(1, size / target_size)
        )
        values = np.tensordot(
            weights / weights.sum(axis=1, keepdims=True), values, 1
        ).swapaxes(0, 1)
    return ((values - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]).transpose(2, 0, 1)


def cnn_tensor(picture):
    return tensor(picture, 232, lambda x: np.maximum(0, 1 - x))


def vit_tensor(picture, a=-0.5):
    def cubic_kernel(x):
        return np.select(
            [x <= 1, x < 2],
            [
                (a + 2) * x**3 - (a + 3) * x**2 + 1,
                a * x**3 - 5 * a * x**2 + 8 * a * x - 4 * a,
            ],
        )

    return tensor(picture, 224, cubic_kernel)


def cnn_embedding(picture, weights):
    values = cnn_tensor(picture)
    for kernels, bias, stride in (
        (weights["conv1"], weights["bias1"], 8),
        (weights["conv2"], weights["bias2"], 2),
    ):
        size = (values.shape[1] - kernels.shape[2]) // stride + 1
        offsets = itertools.product(range(kernels.shape[2]), repeat=2)
        convolved = sum(
            np.tensordot(
                kernels[:, :, r, c], values[:, r::stride, c::stride][:, :size, :size], 1
            )
            for r, c in offsets
        )
        values = np.maximum(0, convolved + bias[:, None, None])
    return values.mean(axis=(1, 2))


def vit_embedding(picture, weights):
    values = vit_tensor(picture)
    patches = [
        values[:, r : r + 14, c : c + 14].ravel()
        for r in range(0, 224, 14)
        for c in range(0, 224, 14)
    ]
    tokens = np.tanh(
        weights["place"] + np.array(patches) @ weights["patch"].reshape(48, -1).T
    )
    return np.average(
        tokens, axis=0, weights=np.exp(tokens @ weights["probe"])
    ), tokens.mean(axis=0)


def gray_histogram(picture):
    return np.histogram(gray(picture), 16, (0, 256))[0] / gray(picture).size


def color_histogram(picture):
    resized = resize_bilinear(picture)
    return np.concatenate(
        [np.histogram(resized[..., c], 32, (0, 256))[0] for c in range(3)]
    ) / (16384 + 1e-7)


def hog(picture):
    levels = resize_area(gray(picture))
    gx = np.pad(levels[:, 2:] - levels[:, :-2], ((0, 0), (1, 1)))
    gy = np.pad(levels[2:] - levels[:-2], ((1, 1), (0, 0)))
    bins = np.degrees(np.arctan2(gy, gx)).round(8) % 180 // 22.5
    cells = np.dstack(
        [
            (np.hypot(gx, gy) * (bins == b)).reshape(16, 8, 16, 8).sum(axis=(1, 3)) / 64
            for b in range(8)
        ]
    )
    normalized_blocks = []
    for row, column in itertools.product(range(15), repeat=2):
        block = cells[row : row + 2, column : column + 2].ravel()
        block = np.minimum(block / np.sqrt(block @ block + 1e-10), 0.2)
        normalized_blocks.append(block / np.sqrt(block @ block + 1e-10))
    return np.concatenate(normalized_blocks)


def glcm(levels, dy=0, dx=1):
    rows, counts = levels.tolist(), Counter()
    for row, offset_row in zip(rows, rows[dy:]):
        pairs = list(
            zip(row, offset_row[dx:]) if dx >= 0 else zip(row[-dx:], offset_row)
        )
        counts.update(pairs + [pair[::-1] for pair in pairs])
    total = counts.total()
    return {pair: count / total for pair, count in counts.items()}


def texture_features(glcm_probs):
    mean = sum(p * i for (i, _), p in glcm_probs.items())
    variance = sum(p * (i - mean) ** 2 for (i, _), p in glcm_probs.items())
    asm = sum(p * p for p in glcm_probs.values())
    return [
        sum(p * (i - j) ** 2 for (i, j), p in glcm_probs.items()),
        sum(p * abs(i - j) for (i, j), p in glcm_probs.items()),
        sum(p / (1 + (i - j) ** 2) for (i, j), p in glcm_probs.items()),
        asm**0.5,
        (
            sum(p * (i - mean) * (j - mean) for (i, j), p in glcm_probs.items())
            / variance
            if variance
            else 1
        ),
        asm,
    ]
