import numpy as np
import pytest

from pixflock.queries import vectors
from tests import plain_pictures
from tests import plain_vectors as plain
from tests.helpers import assert_close, column, group_rows, order_by_ids
from tests.queries.test_descriptors import texture


def photo_features(folder):
    """Return the gray histogram and GLCM features of the valid photos, preprocessed for clustering."""
    pictures = [photo.picture for photo in folder.photos.values()]
    return {
        "gray_histogram": plain.normalize_rows(
            np.array([plain_pictures.gray_histogram(picture) for picture in pictures])
        ),
        "glcm": plain.normalize_rows(
            plain.standardize(np.array([texture(picture) for picture in pictures]))
        ),
    }


def test_principal_components(folder):
    rows = order_by_ids(
        folder.run(vectors.pca_project), "image_id", folder.descriptors.ids
    )
    assert_close(column(rows, "vector"), plain.pca(folder.descriptors.matrix)[0], 1e-7)


def test_explained_variance(folder):
    _, variances, total_variance = plain.pca(folder.descriptors.matrix)
    rows = order_by_ids(
        folder.run(vectors.explained_variance),
        "component",
        range(1, len(variances) + 1),
    )
    assert_close(column(rows, "variance"), variances)
    assert_close(column(rows, "ratio"), variances / total_variance)
    assert_close(
        column(rows, "explained_variance_sum"), variances.cumsum() / total_variance
    )


def test_prepare_descriptors(folder):
    rows = order_by_ids(
        folder.run(vectors.prepare_descriptors), "image_id", folder.descriptors.ids
    )
    assert_close(
        column(rows, "vector"),
        plain.normalize_rows(plain.pca(folder.descriptors.matrix)[0]),
        1e-7,
    )
    assert [row.label for row in rows] == folder.descriptors.labels
    assert len(np.unique(column(rows, "vector"), axis=0)) == len(
        np.unique(folder.descriptors.matrix, axis=0)
    )


def test_prepare_photo_features(folder):
    by_feature = group_rows(folder.run(vectors.prepare_photo_features), "feature")
    expected = photo_features(folder)
    assert set(by_feature) == set(expected)
    for feature, matrix in expected.items():
        assert_close(
            column(
                order_by_ids(by_feature[feature], "photo_id", list(folder.photos)),
                "vector",
            ),
            matrix,
        )


def test_prepare_hog_cosine_similarities_match_exact_pca(folder):
    rows = order_by_ids(
        folder.run(vectors.prepare_hog), "photo_id", list(folder.photos)
    )
    hog_features = np.float32(
        [plain_pictures.hog(photo.picture) for photo in folder.photos.values()]
    )
    reduced, variances, total_variance = plain.pca(
        plain.standardize(hog_features.astype(np.float64))
    )
    actual = column(rows, "vector")
    expected = plain.normalize_rows(reduced)
    assert actual.shape == expected.shape
    assert np.abs(actual @ actual.T - expected @ expected.T).mean() < 0.005
    assert column(rows, "explained_variance_sum") == pytest.approx(
        variances.sum() / total_variance, rel=1e-3
    )


def test_layout_preserves_neighbours_better_than_pca(folder):
    data = folder.vectors
    rows = order_by_ids(folder.run(vectors.layout_3d), "image_id", data.ids)
    coordinates = np.array([(row.x, row.y, row.z) for row in rows])
    assert np.isfinite(coordinates).all() and [row.label for row in rows] == data.labels
    max_error = plain.layout_rank_error(data.matrix, plain.pca(data.matrix, 3)[0]) * (
        0.5 if len(rows) >= 500 else 1.5
    )
    assert plain.layout_rank_error(data.matrix, coordinates) <= max_error
