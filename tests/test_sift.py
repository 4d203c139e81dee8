"""Tests that the SIFT optimizations reduce computation without changing the detected keypoints."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from pixflock.functions import pixels, sift


def make_textures(count, shape):
    noise = np.random.default_rng(0).integers(0, 256, (count, 14, 14), np.uint8)
    return [pixels.resize_bilinear(image, shape) for image in noise]


@pytest.mark.parametrize("shape", [(128, 128), (45, 97)])
def test_optimized_scale_space_and_extrema_match_brute_force(shape):
    image = make_textures(1, shape)[0] / np.float32(255)
    scale_space = sift._build_scale_space(image[None])
    margin = sift.BORDER - 1
    for octave, (vertical_blur, horizontal_blur) in enumerate(
        zip(*map(sift._pyramid_matrices, shape))
    ):
        stack = scale_space.stack(octave)
        assert np.allclose(
            stack,
            vertical_blur @ image @ horizontal_blur.transpose(0, 2, 1),
            rtol=0,
            atol=1e-6,
        )
        windows = sliding_window_view(
            np.diff(stack, axis=0)[:, margin:-margin, margin:-margin], (3, 3, 3)
        )
        centers = windows[..., 1, 1, 1]
        is_extremum = (centers == windows.max(axis=(3, 4, 5))) | (
            centers == windows.min(axis=(3, 4, 5))
        )
        expected = np.argwhere(
            is_extremum & (abs(centers) > sift.CONTRAST_THRESHOLD / sift.LAYERS / 2)
        )
        assert np.array_equal(
            sift._find_candidate_extrema(stack, octave)[:, 1:],
            expected + (1, sift.BORDER, sift.BORDER),
        )


def test_largest_octave_blur_uses_under_a_third_of_dense_multiplications():
    assert (
        sum(weights.size for *_, weights in sift._pyramid_strips(128)[0])
        < sift._pyramid_matrices(128)[0].size / 3
    )


@pytest.mark.parametrize("shape", [(128, 128), (4, 4)])
def test_batch_keypoints_match_single_image_keypoints(shape):
    images = make_textures(7, shape)
    images[0][:] = images[2][:] = images[6][:] = 9
    for image, (keypoints, descriptors) in zip(
        images, sift.find_keypoints_batch(images), strict=True
    ):
        expected = sift.find_keypoints(image)
        assert np.array_equal(descriptors, expected[1]) and np.array_equal(
            keypoints, expected[0]
        )
