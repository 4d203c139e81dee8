"""Known-answer and property tests for the kernels and column expressions."""

import csv
import io
import itertools
import posixpath
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from pixflock.bounded import create_small_dataframe
from pixflock.functions import (
    descriptors,
    distances,
    draws,
    networks,
    pixels,
    sift,
    text,
)
from tests import plain_vectors
from tests.helpers import assert_close

PRIMARIES = np.uint8([[[255, 0, 0], [0, 255, 0]], [[0, 0, 255], [255, 255, 255]]])


def gray_to_rgb(levels):
    return np.uint8(levels)[..., None].repeat(3, axis=2)


def apply_column_function(spark, function, values):
    df = create_small_dataframe(spark, zip(values), "value string")
    return dict(df.select("value", function(col("value"))).collect())


def test_grayscale_and_histograms_of_primary_colors():
    assert pixels.gray(PRIMARIES).tolist() == [[76, 150], [29, 255]]
    assert np.flatnonzero(descriptors.gray_shares(PRIMARIES) == 0.25).tolist() == [
        1,
        4,
        9,
        15,
    ]
    histogram = descriptors.color_shares(PRIMARIES, size=(2, 2))
    assert np.flatnonzero(histogram == 2 / (4 + 1e-7)).tolist() == [
        0,
        31,
        32,
        63,
        64,
        95,
    ]


def test_histogram_equalization_of_three_gray_levels():
    assert pixels.equalize(np.uint8([[10, 10, 10, 20, 30, 30]])).tolist() == [
        [0, 0, 0, 85, 255, 255]
    ]


@pytest.mark.parametrize("resize", [pixels.resize_area, pixels.resize_bilinear])
@pytest.mark.parametrize("size", [(1, 1), (3, 7), (8, 8), (200, 90)])
def test_resize_matches_per_channel_resize_and_preserves_white(resize, size):
    image = np.random.default_rng(0).integers(0, 256, (11, 5, 3), dtype=np.uint8)
    assert (
        resize(image, size)
        == np.dstack([resize(image[..., c], size) for c in range(3)])
    ).all()
    assert np.array_equal(
        resize(np.full((9, 4), 255, np.uint8), size), np.full(size, 255)
    )


def test_uniform_image_has_no_gradients_texture_or_keypoints():
    image = gray_to_rgb(np.full((32, 32), 128))
    assert not descriptors.gradient_histograms(image).any()
    assert descriptors.texture(image).tolist() == [0, 0, 1, 1, 1, 1]
    assert [len(part) for part in sift.find_keypoints(image[..., 0])] == [0, 0]


def test_texture_features_match_textbook_example():
    image = gray_to_rgb(
        85 * np.array([[0, 0, 1, 1], [0, 0, 1, 1], [0, 2, 2, 2], [2, 2, 3, 3]])
    )
    assert_close(
        descriptors.texture(image, levels=4),
        [0.583333, 0.416667, 0.808333, 0.381881, 0.719533, 0.145833],
        1e-6,
    )


def test_gradient_histograms_of_single_edge():
    histograms = descriptors.gradient_histograms(
        gray_to_rgb(np.tile([0] * 8 + [255] * 8, (16, 1))), size=None
    )
    assert_close(histograms, np.tile([0.5] + [0] * 7, 4), 1e-6)


def make_blob_image(shift=0):
    rng, (rows, columns) = np.random.default_rng(3), np.mgrid[:128, :128]
    centers = rng.uniform(30, 98, (25, 2)) + shift
    amplitudes = rng.choice([-70, 70], 25)
    sigmas = rng.uniform(2, 4, 25)
    blobs = [
        amplitude * np.exp(-((columns - x) ** 2 + (rows - y) ** 2) / (2 * sigma**2))
        for (x, y), amplitude, sigma in zip(centers, amplitudes, sigmas)
    ]
    return (128 + sum(blobs)).clip(0, 255).astype(np.uint8), centers


def test_detects_keypoint_at_center_of_each_isolated_blob():
    image, centers = make_blob_image()
    isolated_centers = centers[
        plain_vectors.neighbour_lists(centers, 1)[1].min(axis=1) > 12
    ]
    errors = np.sqrt(
        plain_vectors.nearest(isolated_centers, sift.find_keypoints(image)[0][:, :2])[1]
    )
    assert len(isolated_centers) >= 5 and errors.max() < 0.25


@pytest.mark.parametrize(
    ("changed", "move"),
    [
        (make_blob_image(shift=6.5)[0], lambda x, y: (x + 6.5, y + 6.5)),
        (np.rot90(make_blob_image()[0]), lambda x, y: (y, 127 - x)),
        (
            pixels.resize_bilinear(make_blob_image()[0], (192, 192)),
            lambda x, y: (1.5 * x + 0.25, 1.5 * y + 0.25),
        ),
    ],
    ids=["shifted", "turned", "enlarged"],
)
def test_descriptors_match_after_translation_rotation_or_scaling(changed, move):
    (src_points, src_desc), (dst_points, dst_desc) = sift.find_keypoints(
        make_blob_image()[0]
    ), sift.find_keypoints(changed)
    matches = plain_vectors.nearest(src_desc.astype(float), dst_desc.astype(float))[0]
    errors = np.linalg.norm(
        dst_points[matches, :2]
        - np.transpose(move(src_points[:, 0], src_points[:, 1])),
        axis=1,
    )
    assert len(src_points) >= 20 and np.mean(errors < 1.5) >= 0.8


def test_embedding_prefers_class_token_then_patches_then_raw_output():
    token = np.ones((2, 3))
    patches = np.arange(24.0).reshape(2, 4, 3)
    assert (
        networks.embedding(
            {networks.CLASS_TOKEN: token, networks.PATCH_TOKENS: patches}
        )
        is token
    )
    assert (
        networks.embedding({networks.PATCH_TOKENS: patches}) == patches.mean(axis=1)
    ).all()
    assert networks.embedding(np.ones((2, 5, 1, 1))).shape == (2, 5)
    for output in ({"other": token}, [token]):
        with pytest.raises(ValueError, match="no usable tokens"):
            networks.embedding(output)


@settings(deadline=None, derandomize=True)
@given(
    st.integers(0, 10_000),
    st.sampled_from([2.0**-80, 1.0, 2.0**100]),
    st.sampled_from([0, 2**20]),
    st.integers(1, 6),
)
def test_nearest_neighbor_search_is_exact_at_any_magnitude_and_with_ties(
    seed, scale, offset, count
):
    rng = np.random.default_rng(seed)
    queries, corpus = (
        (rng.integers(-3, 4, (size, 3)) + offset) * scale for size in (30, 40)
    )
    expected = plain_vectors.squared_distances(queries, corpus)
    indices, squared_distances = distances.nearest_center(queries, corpus)
    assert (indices == expected.argmin(axis=1)).all() and (
        squared_distances == expected.min(axis=1)
    ).all()
    neighbors = distances.closest_rows(queries, corpus, count)[1]
    assert (
        neighbors == expected.argsort(axis=1, kind="stable")[:, :count].ravel()
    ).all()


def test_draws_are_uniform_and_uncorrelated_across_salts():
    first, second = (
        draws.uniform(np.arange(-50_000, 50_000), 42, salt) for salt in (0, 1)
    )
    assert np.abs(np.sort(first) - np.linspace(0, 1, len(first))).max() < 0.006
    assert (
        abs(np.corrcoef(first, second)[0, 1]) < 0.01
        and abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.01
    )


def test_csv_parsing_matches_stdlib_on_short_inputs(spark):
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product('a,"\r\n', repeat=length)
    ]
    parsed = apply_column_function(
        spark,
        lambda value: struct(text.parse_csv_header(value), text.csv_records(value)),
        inputs,
    )
    for content, (header, records) in parsed.items():
        assert [header, *records] == (
            [row for row in csv.reader(io.StringIO(content, newline="")) if row] or [[]]
        )


def test_parses_large_inputs_without_truncation(spark):
    content = "a\n" + '"' + 'x""\n' * 100_000 + '"' + ",1" * 100_000
    sweep = "{" + ",".join(f'"{k}": 0.5' for k in range(1, 50_001)) + "}"
    assert apply_column_function(spark, text.csv_records, [content])[content] == [
        ['x"\n' * 100_000] + ["1"] * 100_000
    ]
    assert (
        len(apply_column_function(spark, text.sweep_points, [sweep])[sweep]) == 50_000
    )


def test_path_normalization_matches_posixpath_on_short_paths(spark):
    names = ["", ".", "..", "a", "..b"]
    paths = [
        "/".join(segments)
        for length in range(1, 6)
        for segments in itertools.product(names, repeat=length)
    ]
    for path, normalized in apply_column_function(
        spark, text.tidy_path, [None, *paths]
    ).items():
        assert normalized == (
            posixpath.normpath(re.sub("/+", "/", path)) if path else None
        )
