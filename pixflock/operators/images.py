"""Narrow transformations of image DataFrames. None of them shuffles.

An image DataFrame has ``height``, ``width``, ``channels`` and ``pixels`` (row-major RGB bytes) columns.
Operators pass any other columns through, so select only what you need beforehand. Invalid rows are
dropped; use :func:`find_invalid_images` to list them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    greatest,
    isnull,
    least,
    length,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from pixflock.functions import pixels
from pixflock.tasks import columns_of, map_batches, slice_by_rows, split_by

IMAGE_COLUMNS = ("height", "width", "channels", "pixels")
IMAGE_SCHEMA = "height int, width int, channels int, pixels binary"
BATCH_SIZE = 32

ImageArray = np.ndarray


def invalid_image_reason() -> Column:
    """Return a column with the reason a row is not a valid RGB image, or null if it is valid."""
    expected_bytes = col("height").cast("double") * col("width") * col("channels")
    return (
        when(greatest(*(isnull(name) for name in IMAGE_COLUMNS)), "missing_values")
        .when(col("channels") != 3, "wrong_channels")
        .when(least("height", "width") <= 0, "no_area")
        .when(length("pixels") != expected_bytes, "wrong_length")
    )


def find_invalid_images(images: DataFrame) -> DataFrame:
    """Return the rows that are not valid RGB images, adding ``reason`` and dropping ``pixels``."""
    return (
        images.withColumn("reason", invalid_image_reason())
        .filter(col("reason").isNotNull())
        .drop("pixels")
    )


def map_image_batches(
    images: DataFrame,
    batch_fn: Callable[[list[ImageArray]], Sequence[Sequence]],
    schema: str,
    *,
    keep_unsound: bool = False,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Replace the image columns with the ``schema`` columns that ``batch_fn`` computes for each batch of images.

    Batches hold at most ``batch_size`` images, which bounds memory even when the output is much larger than
    the input. With ``keep_unsound``, invalid rows are kept with nulls in the new columns.
    """
    passthrough_schema = images.drop(*IMAGE_COLUMNS).schema
    added_schema = StructType.fromDDL(schema)

    def process_batches(batches):
        for is_valid, batch in split_by(slice_by_rows(batches, batch_size), "_sound"):
            values = (
                batch_fn(_decode_images(batch))
                if is_valid
                else [None] * len(added_schema)
            )
            yield columns_of(batch) | dict(zip(added_schema.names, values, strict=True))

    flagged_df = images.withColumn("_sound", invalid_image_reason().isNull())
    return map_batches(
        flagged_df if keep_unsound else flagged_df.filter("_sound"),
        process_batches,
        StructType([*passthrough_schema, *added_schema]),
    )


def map_images(
    images: DataFrame,
    image_fn: Callable[[ImageArray], Sequence],
    schema: str,
    **options,
) -> DataFrame:
    """Like :func:`map_image_batches`, but ``image_fn`` returns the column values for a single image."""
    return map_image_batches(
        images,
        lambda image_batch: list(zip(*map(image_fn, image_batch))),
        schema,
        **options,
    )


def transform_images(
    images: DataFrame, *steps: Callable[[ImageArray], ImageArray]
) -> DataFrame:
    """Apply image-to-image transforms in order, in a single pass."""

    def apply_steps(image):
        for step in steps:
            image = step(image)
        return *np.atleast_3d(image).shape, image.tobytes()

    return map_images(images, apply_steps, IMAGE_SCHEMA)


def scale_pixels(images: DataFrame) -> DataFrame:
    """Return each image's dimensions, its pixels ``scaled`` to 0..1 as float32, and the bytes ``restored`` from them."""

    def scale(image):
        scaled = image.ravel() / np.float32(255)
        return (
            *image.shape[:2],
            scaled,
            (scaled * np.float32(255)).clip(0, 255).astype(np.uint8).tobytes(),
        )

    return map_images(
        images, scale, "height int, width int, scaled array<float>, restored binary"
    )


def to_gray(images: DataFrame) -> DataFrame:
    """Convert RGB images to 8-bit grayscale."""
    return transform_images(images, pixels.gray)


def resize_images(
    images: DataFrame,
    size: tuple[int, int],
    method: str = "bilinear",
    gray: bool = False,
) -> DataFrame:
    """Resize RGB images to ``(height, width)`` using ``area`` averaging or ``bilinear`` interpolation.

    With ``gray``, they are converted to grayscale first.
    """
    methods = {"area": pixels.resize_area, "bilinear": pixels.resize_bilinear}
    if method not in methods:
        raise ValueError(
            f"Unknown resize method: {method!r}; choose from {', '.join(methods)}"
        )
    resize = partial(methods[method], size=size)
    return (
        transform_images(images, pixels.gray, resize)
        if gray
        else transform_images(images, resize)
    )


def equalize_images(images: DataFrame) -> DataFrame:
    """Convert RGB images to grayscale and apply histogram equalisation."""
    return transform_images(images, pixels.gray, pixels.equalize)


def quantize_gray(images: DataFrame, levels: int) -> DataFrame:
    """Quantize RGB images to ``levels`` gray levels and add ``n_levels``, the number of distinct levels present."""
    check_levels(levels)

    def quantize(image):
        quantized = pixels.quantize(pixels.gray(image), levels)
        return (
            *quantized.shape,
            1,
            quantized.tobytes(),
            np.count_nonzero(np.bincount(quantized.ravel())),
        )

    return map_images(images, quantize, f"{IMAGE_SCHEMA}, n_levels int")


def prepare_tensors(images: DataFrame, transform: pixels.ImageTransform) -> DataFrame:
    """Preprocess each image into a flattened, channels-first model input ``tensor``."""
    return map_images(
        images, lambda image: [transform(image).ravel()], "tensor array<float>"
    )


def tensor_profiles(
    images: DataFrame, transform: pixels.ImageTransform, grid_size: int = 4
) -> DataFrame:
    """Summarise each tensor ``channel`` by its ``diagonal`` and ``block_means``, for validating a transform."""

    def profile_tensor(image):
        tensor = transform(image)
        block_size = transform.crop // grid_size
        means = (
            tensor.reshape(3, grid_size, block_size, -1)
            .mean(axis=2)
            .reshape(3, grid_size * grid_size, block_size)
            .mean(axis=2)
        )
        return list(tensor.diagonal(axis1=1, axis2=2).copy()), list(means)

    profiles_df = map_images(
        images,
        profile_tensor,
        "diagonal array<array<float>>, block_means array<array<float>>",
    )
    passthrough_cols = images.drop(*IMAGE_COLUMNS).columns
    channels = posexplode(arrays_zip("diagonal", "block_means")).alias(
        "channel", "profile"
    )
    return profiles_df.select(*passthrough_cols, channels).select(
        *passthrough_cols, "channel", "profile.*"
    )


def check_levels(levels: int) -> None:
    if not 1 <= levels <= 256:
        raise ValueError("levels must lie in 1..256")


def _decode_images(batch) -> list[ImageArray]:
    rows = zip(*(batch[name].to_pylist() for name in IMAGE_COLUMNS))
    return [
        np.frombuffer(pixel_bytes, np.uint8).reshape(shape)
        for *shape, pixel_bytes in rows
    ]
