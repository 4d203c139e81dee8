import numpy as np
import pytest

from pixflock.queries import descriptors
from tests import plain_pictures as plain
from tests import plain_vectors
from tests.helpers import (
    assert_close,
    assert_same_rows,
    column,
    group_rows,
    order_by_ids,
    is_usable,
)
from tests.queries.test_pictures import pair_rows_with_images

OFFSETS = [(0, 1), (1, 1), (1, 0), (1, -1), (0, 3), (2, 2), (3, 0), (2, -2)]


def texture(picture):
    return plain.texture_features(plain.glcm(plain.gray(picture)))


def texture_at_offsets(picture):
    levels = plain.quantize(plain.gray(picture), 16)
    return np.transpose(
        [plain.texture_features(plain.glcm(levels, *offset)) for offset in OFFSETS]
    ).ravel()


def keypoints(folder):
    """Return the photo IDs and descriptors of the valid, deduplicated keypoints."""
    by_keypoint = {
        (row.photo_id, row.kp): row.descriptor
        for row in folder.table("keypoints")
        if is_usable(row.descriptor, 128)
    }
    return np.array([photo_id for photo_id, _ in by_keypoint]), np.array(
        list(by_keypoint.values())
    )


def reference_bow_color_features(folder):
    vocabulary = column(
        sorted(folder.table("visual_words"), key=lambda row: row.word_id), "center"
    )
    photo_ids, matrix = keypoints(folder)
    nearest = plain_vectors.nearest(matrix, vocabulary)[0]
    for photo in folder.photos.values():
        counts = np.bincount(
            nearest[photo_ids == photo.photo_id], minlength=len(vocabulary)
        )
        yield np.concatenate(
            [counts / (counts.sum() + 1e-7), 2 * plain.color_histogram(photo.picture)]
        )


@pytest.mark.parametrize(
    ("query", "describe", "tolerance"),
    [
        (descriptors.gray_histogram, plain.gray_histogram, 0),
        (descriptors.color_histogram, plain.color_histogram, 0),
        (descriptors.hog_descriptor, plain.hog, 1e-7),
        (descriptors.glcm_multi_offset, texture_at_offsets, 1e-9),
    ],
)
def test_descriptors_match_reference(folder, query, describe, tolerance):
    for row, picture in pair_rows_with_images(folder, query):
        assert_close(row.vector, describe(picture), tolerance)


def test_glcm_matrix_matches_reference(folder):
    expected = [
        (photo_id, *pair, p)
        for photo_id, photo in folder.photos.items()
        for pair, p in plain.glcm(plain.gray(photo.picture)).items()
    ]
    assert_same_rows(folder.run(descriptors.glcm_matrix), expected)


def test_glcm_descriptor_flags_and_zero_fills_invalid_photos(folder):
    expected = [
        (
            (photo_id, *map(float, texture(folder.photos[photo_id].picture)), False)
            if photo_id in folder.photos
            else (photo_id, *[0.0] * 6, True)
        )
        for photo_id in column(folder.table("photos"), "photo_id")
    ]
    assert_same_rows(folder.run(descriptors.glcm_descriptor), expected)


def test_cnn_embedding(folder):
    for row, picture in pair_rows_with_images(folder, descriptors.cnn_embedding):
        assert_close(row.vector, plain.cnn_embedding(picture, folder.weights), 3e-5)


def test_vit_embedding(folder):
    for row, picture in pair_rows_with_images(folder, descriptors.vit_embedding):
        assert_close(
            [row.vector, row.mean_token],
            plain.vit_embedding(picture, folder.weights),
            3e-5,
        )


def test_sift_color_descriptor_concatenates_bow_and_color_histograms(folder):
    rows = order_by_ids(
        folder.run(descriptors.sift_color_descriptor), "photo_id", list(folder.photos)
    )
    assert_close(column(rows, "vector"), list(reference_bow_color_features(folder)))
    assert [row.label for row in rows] == [
        photo.label for photo in folder.photos.values()
    ]


def test_extract_features_returns_all_six_feature_types(folder):
    pictures = [photo.picture for photo in folder.photos.values()]
    expected = {
        "gray_histogram": map(plain.gray_histogram, pictures),
        "hog": map(plain.hog, pictures),
        "glcm": map(texture, pictures),
        "sift": reference_bow_color_features(folder),
        "resnet50": (
            plain.cnn_embedding(picture, folder.weights) for picture in pictures
        ),
        "dinov2": (
            plain.vit_embedding(picture, folder.weights)[0] for picture in pictures
        ),
    }
    by_feature = group_rows(folder.run(descriptors.extract_features), "feature")
    assert set(by_feature) == set(expected)
    for feature, vectors in expected.items():
        rows = order_by_ids(by_feature[feature], "photo_id", list(folder.photos))
        assert_close(column(rows, "vector"), np.float32(list(vectors)), 3e-5)
        assert [row.label for row in rows] == [
            photo.label for photo in folder.photos.values()
        ]


def test_visual_vocabulary_is_fitted_on_all_keypoints(folder):
    _, matrix = keypoints(folder)
    vocab_size = min(200, len(np.unique(matrix, axis=0)))
    rows = order_by_ids(
        folder.run(descriptors.visual_vocabulary), "word", range(vocab_size)
    )
    word_ids, d2 = plain_vectors.nearest(matrix, column(rows, "center"))
    assert (
        column(rows, "n_keypoints").tolist()
        == np.bincount(word_ids, minlength=vocab_size).tolist()
    )
    assert column(rows, "inertia") == pytest.approx(
        np.bincount(word_ids, d2, vocab_size)
    )
    assert d2.sum() <= 1.1 * plain_vectors.kmeans(matrix, vocab_size, starts=1)[1]


def test_keypoints_have_sequential_ids_and_values_in_range(folder):
    rows = folder.run(descriptors.sift_keypoints)
    by_photo = group_rows(rows, "photo_id")
    assert (
        set(by_photo) <= set(folder.photos) and len(by_photo) > len(folder.photos) / 2
    )
    assert all(
        sorted(column(photo_rows, "kp")) == list(range(len(photo_rows)))
        for photo_rows in by_photo.values()
    )
    assert all(
        0 <= row.x < 128
        and 0 <= row.y < 128
        and 0 <= row.angle <= 360
        and row.diameter > 0
        for row in rows
    )
    values = column(rows, "descriptor")
    assert values.shape[1] == 128 and values.min() >= 0 and values.max() <= 255
    assert np.median(np.linalg.norm(values, axis=1)) == pytest.approx(512, abs=2)


def test_sift_features_from_pixels(folder):
    vectors_by_picture = {}
    for row, picture in pair_rows_with_images(
        folder, descriptors.sift_features_from_pixels
    ):
        assert round(sum(row.vector[:200]), 5) in (0, 1)
        assert_close(row.vector[200:], 2 * plain.color_histogram(picture))
        assert (
            vectors_by_picture.setdefault(
                (picture.shape, picture.tobytes()), row.vector
            )
            == row.vector
        )
    assert (
        np.count_nonzero(np.sum(list(vectors_by_picture.values()), axis=0)[:200]) == 200
    )
