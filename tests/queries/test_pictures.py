import numpy as np
import pytest

from pixflock.queries import pictures
from tests import plain_pictures as plain
from tests.helpers import assert_close, group_rows, order_by_ids


def pair_rows_with_images(folder, query):
    """Pair each result row with its source image, asserting exactly one row per valid photo."""
    rows = order_by_ids(folder.run(query), "photo_id", list(folder.photos))
    return zip(rows, (photo.picture for photo in folder.photos.values()))


@pytest.mark.parametrize(
    ("query", "name", "convert"),
    [
        (pictures.gray_photos, "gray", plain.gray),
        (
            pictures.resize_area,
            "gray",
            lambda picture: plain.resize_area(plain.gray(picture)),
        ),
        (pictures.resize_bilinear, "pixels", plain.resize_bilinear),
        (
            pictures.equalize_photos,
            "gray",
            lambda picture: plain.equalize(plain.gray(picture)),
        ),
        (
            pictures.quantize_gray,
            "quantized",
            lambda picture: plain.quantize(plain.gray(picture), 16),
        ),
    ],
)
def test_converted_bytes_match_reference(folder, query, name, convert):
    for row, picture in pair_rows_with_images(folder, query):
        expected = convert(picture)
        assert getattr(row, name) == expected.astype(np.uint8).tobytes()
        optional_fields = {
            "height": len(picture),
            "width": picture.shape[1],
            "n_levels": len(np.unique(expected)),
        }
        for field, value in optional_fields.items():
            assert getattr(row, field, value) == value


def test_pixel_scaling_round_trip_is_lossless(folder):
    for row, picture in pair_rows_with_images(folder, pictures.scale_pixels):
        assert row.scaled == (picture.ravel() / 255).astype(np.float32).tolist()
        assert (row.height, row.width, row.restored) == (
            *picture.shape[:2],
            picture.tobytes(),
        )


@pytest.mark.parametrize(
    ("query", "tensor"),
    [
        (pictures.cnn_input_tensors, plain.cnn_tensor),
        (pictures.vit_input_tensors, plain.vit_tensor),
    ],
)
def test_input_tensors_match_reference(folder, query, tensor):
    by_photo = group_rows(folder.run(query), "photo_id")
    assert set(by_photo) == set(folder.photos)
    for photo_id, rows in by_photo.items():
        for row, values in zip(
            order_by_ids(rows, "channel", [0, 1, 2]),
            tensor(folder.photos[photo_id].picture),
        ):
            assert_close(row.diagonal, np.diag(values), 2e-5)
            assert_close(
                row.block_means,
                values.reshape(4, 56, 4, 56).mean(axis=(1, 3)).ravel(),
                2e-5,
            )
