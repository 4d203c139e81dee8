"""Per-image feature extraction for image DataFrames. None of these operators shuffles."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    inline,
    isnull,
    lit,
)

from pixflock.bounded import broadcast_model
from pixflock.functions import descriptors, networks, pixels, sift
from pixflock.functions.descriptors import TEXTURE_STATISTICS, WORKING_SIZE
from pixflock.functions.networks import Network
from pixflock.operators.images import (
    BATCH_SIZE,
    IMAGE_COLUMNS,
    ImageArray,
    check_levels,
    map_image_batches,
    map_images,
)
from pixflock.operators.kmeans import StoppingCriteria
from pixflock.operators.words import VOCABULARY_SIZE, VOCABULARY_STOP
from pixflock.tasks import Columns, map_batches, slice_by_rows

FEATURES = ("resnet50", "dinov2", "gray_histogram", "hog", "sift", "glcm")
NETWORK_INPUTS = {"resnet50": pixels.CNN_TRANSFORM, "dinov2": pixels.VIT_TRANSFORM}


@dataclass(frozen=True)
class FeatureSettings:
    """Job-level feature extraction settings.

    ``sift`` uses a vocabulary of ``words`` visual words, fitted with the stopping criteria ``words_stop``.
    Images are resized to ``sift_size`` for ``sift`` and to ``hog_size`` for ``hog``. Neural networks receive
    batches of ``batch_size`` square images, ``network_size`` pixels per side.
    """

    words: int = VOCABULARY_SIZE
    words_stop: StoppingCriteria = VOCABULARY_STOP
    sift_size: tuple[int, int] = WORKING_SIZE
    hog_size: tuple[int, int] = WORKING_SIZE
    network_size: int = pixels.VIT_TRANSFORM.crop
    batch_size: int = BATCH_SIZE

    def kernel(self, feature: str) -> Callable[[ImageArray], np.ndarray]:
        return {
            "gray_histogram": descriptors.gray_shares,
            "hog": partial(descriptors.gradient_histograms, size=self.hog_size),
            "sift": partial(descriptors.color_shares, size=self.sift_size),
            "glcm": descriptors.texture,
        }[feature]

    def recipe(self, feature: str) -> pixels.ImageTransform:
        default = NETWORK_INPUTS[feature]
        return replace(
            default,
            short_side=default.short_side * self.network_size // default.crop,
            crop=self.network_size,
        )


DEFAULT_SETTINGS = FeatureSettings()


def gray_histogram(images: DataFrame, bins: int = 16) -> DataFrame:
    """Compute each image's normalised grayscale histogram with ``bins`` bins as ``vector``."""
    return _compute_vectors(images, partial(descriptors.gray_shares, bins=bins))


def color_histogram(
    images: DataFrame, bins: int = 32, size: tuple[int, int] = WORKING_SIZE
) -> DataFrame:
    """Compute the red, green and blue histograms of each resized image as ``vector``."""
    return _compute_vectors(
        images, partial(descriptors.color_shares, bins=bins, size=size)
    )


def hog_descriptor(
    images: DataFrame,
    size: tuple[int, int] | None = WORKING_SIZE,
    orientations: int = 8,
    cell: tuple[int, int] = (8, 8),
    block: tuple[int, int] = (2, 2),
) -> DataFrame:
    """Compute block-normalised histograms of oriented gradients as ``vector``. ``size=None`` skips resizing."""
    kernel = partial(
        descriptors.gradient_histograms,
        size=size,
        orientations=orientations,
        cell=cell,
        block=block,
    )
    return _compute_vectors(images, kernel, "float")


def glcm_matrix(
    images: DataFrame,
    distances: Sequence[int] = (1,),
    angles: Sequence[float] = (0.0,),
    levels: int = 256,
) -> DataFrame:
    """Return the non-zero entries ``distance, angle, i, j, p`` of each image's gray-level co-occurrence matrices."""
    check_levels(levels)
    param_grid = [
        {"distance": distance, "angle": float(angle)}
        for distance in distances
        for angle in angles
    ]
    offsets = descriptors.neighbour_offsets(distances, angles)

    def compute_matrices(image):
        quantized = pixels.quantize(pixels.gray(image), levels)
        glcms = (
            dict(zip("ijp", descriptors.compute_glcm(quantized, offset)))
            for offset in offsets
        )
        return [[params | glcm for params, glcm in zip(param_grid, glcms)]]

    schema = "matrices array<struct<distance int, angle double, i array<int>, j array<int>, p array<double>>>"
    passthrough_cols = images.drop(*IMAGE_COLUMNS).columns
    return (
        map_images(images, compute_matrices, schema)
        .select(*passthrough_cols, inline("matrices"))
        .select(
            *passthrough_cols, "distance", "angle", inline(arrays_zip("i", "j", "p"))
        )
    )


def glcm_descriptor(
    images: DataFrame,
    distances: Sequence[int] = (1,),
    angles: Sequence[float] = (0.0,),
    levels: int = 256,
) -> DataFrame:
    """Compute the six GLCM texture statistics for every distance and angle (in radians) as ``vector``.

    Unlike other descriptors, this keeps invalid images: they get a zero vector and ``failed`` is set to true.
    """
    check_levels(levels)
    offsets = descriptors.neighbour_offsets(distances, angles)
    vectors_df = _compute_vectors(
        images,
        partial(descriptors.texture, offsets=offsets, levels=levels),
        keep_unsound=True,
    )
    zeros = array_repeat(lit(0.0), len(TEXTURE_STATISTICS) * len(offsets))
    return vectors_df.withColumns(
        {"failed": isnull("vector"), "vector": coalesce("vector", zeros)}
    )


def sift_keypoints(
    images: DataFrame, size: tuple[int, int] = WORKING_SIZE
) -> DataFrame:
    """Return one row per SIFT keypoint of each resized, histogram-equalised image.

    ``kp`` is the keypoint's index within its image; ``x``, ``y``, ``diameter`` and ``angle`` (in degrees)
    give its geometry in the resized image; ``descriptor`` holds 128 values in 0..255.
    """

    def detect_and_pack(image_batch):
        return [
            [values.tobytes() for values in column]
            for column in zip(*_detect_keypoints(image_batch, size))
        ]

    return unpack_keypoints(
        map_image_batches(images, detect_and_pack, "places binary, keypoints binary")
    )


def unpack_keypoints(packed_df: DataFrame) -> DataFrame:
    """Explode the binary ``keypoints`` column, and ``places`` if present, into one row per keypoint."""
    passthrough_schema = packed_df.drop("places", "keypoints").schema
    geometry_cols = (
        ("x", "y", "diameter", "angle") if "places" in packed_df.columns else ()
    )

    def unpack(batch: pa.RecordBatch) -> Columns:
        buffers = batch["keypoints"].to_pylist()
        row_indices = np.repeat(
            range(len(batch)),
            [len(buffer) // sift.DESCRIPTOR_WIDTH for buffer in buffers],
        )
        columns = {
            name: batch[name].take(row_indices) for name in passthrough_schema.names
        }
        columns["kp"] = np.arange(len(row_indices)) - np.searchsorted(
            row_indices, row_indices
        )
        values = np.frombuffer(b"".join(buffers), np.uint8).astype(np.float32)
        columns["descriptor"] = values.reshape(-1, sift.DESCRIPTOR_WIDTH)
        if geometry_cols:
            geometry = np.frombuffer(b"".join(batch["places"].to_pylist())).reshape(
                -1, len(geometry_cols)
            )
            columns.update(zip(geometry_cols, geometry.T))
        return columns

    added_fields = [
        "kp bigint",
        *(f"{name} double" for name in geometry_cols),
        "descriptor array<float>",
    ]
    schema = ", ".join([passthrough_schema.toDDL(), *added_fields])
    return map_batches(
        packed_df,
        lambda batches: map(unpack, slice_by_rows(batches, BATCH_SIZE)),
        schema,
    )


def cnn_embedding(
    images: DataFrame,
    model: Network,
    batch_size: int = BATCH_SIZE,
    transform: pixels.ImageTransform = pixels.CNN_TRANSFORM,
) -> DataFrame:
    """Compute an embedding ``vector`` with the given CNN, which must have no classifier head."""
    return _embed(images, model, transform, batch_size, {"vector": networks.embedding})


def vit_embedding(
    images: DataFrame,
    model: Network,
    batch_size: int = BATCH_SIZE,
    transform: pixels.ImageTransform = pixels.VIT_TRANSFORM,
    with_mean_token: bool = False,
) -> DataFrame:
    """Compute ``vector`` from the given ViT's class token, falling back to its mean patch token, then its raw output."""
    pooling_fns = {"vector": networks.embedding} | (
        {"mean_token": networks.mean_token} if with_mean_token else {}
    )
    return _embed(images, model, transform, batch_size, pooling_fns)


def check_features(
    features: Sequence[str], models: Mapping[str, Network] | None
) -> None:
    """Raise ``ValueError`` if ``features`` is empty, a feature is unknown, or a neural feature has no model."""
    if not features:
        raise ValueError("Choose at least one feature")
    for feature in features:
        if feature not in FEATURES:
            raise ValueError(
                f"Unknown feature: {feature!r}; choose from {', '.join(FEATURES)}"
            )
        if feature in NETWORK_INPUTS and not callable((models or {}).get(feature)):
            raise ValueError(f"The feature {feature!r} needs a network")


def compute_descriptors(
    images: DataFrame,
    features: Sequence[str],
    models: Mapping[str, Network] | None = None,
    *,
    find_keypoints: bool = False,
    keep_unsound: bool = False,
    precision: str = "float",
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute several features in one pass over the pixels, as one array column each.

    Visual words depend on the whole dataset, so the ``sift`` column holds only that feature's colour
    histogram. ``find_keypoints`` adds the packed ``keypoints`` column needed to compute the visual words.
    """
    check_features(features, models)
    models_bc = broadcast_model(
        images.sparkSession,
        {name: models[name] for name in features if name in NETWORK_INPUTS},
    )

    def extract_features(image_batch):
        for feature in features:
            if feature in NETWORK_INPUTS:
                yield networks.embedding(
                    models_bc.value[feature](
                        _to_tensor_batch(image_batch, settings.recipe(feature))
                    )
                )
            else:
                yield np.array(list(map(settings.kernel(feature), image_batch)))
        if find_keypoints:
            yield [
                values.tobytes()
                for _, values in _detect_keypoints(image_batch, settings.sift_size)
            ]

    columns = [f"{feature} array<{precision}>" for feature in features] + [
        "keypoints binary"
    ] * find_keypoints
    options = {"keep_unsound": keep_unsound, "batch_size": settings.batch_size}
    return map_image_batches(images, extract_features, ", ".join(columns), **options)


def _compute_vectors(
    images: DataFrame,
    kernel: Callable[[ImageArray], np.ndarray],
    precision: str = "double",
    **options,
):
    return map_images(
        images, lambda image: [kernel(image)], f"vector array<{precision}>", **options
    )


def _embed(
    images: DataFrame,
    model: Network,
    transform: pixels.ImageTransform,
    batch_size: int,
    pooling_fns: Mapping[str, Callable],
) -> DataFrame:
    if not callable(model):
        raise ValueError("Embedding needs a network")
    model_bc = broadcast_model(images.sparkSession, model)

    def embed_batch(image_batch):
        output = model_bc.value(_to_tensor_batch(image_batch, transform))
        return [pool(output) for pool in pooling_fns.values()]

    return map_image_batches(
        images,
        embed_batch,
        ", ".join(f"{name} array<float>" for name in pooling_fns),
        batch_size=batch_size,
    )


def _to_tensor_batch(
    images: Sequence[ImageArray], transform: pixels.ImageTransform
) -> np.ndarray:
    batch = np.empty((len(images), 3, transform.crop, transform.crop), dtype=np.float32)
    for i, image in enumerate(images):
        batch[i] = transform(image)
    return batch


def _detect_keypoints(
    images: Sequence[ImageArray], size: tuple[int, int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return sift.find_keypoints_batch(
        [
            pixels.equalize(pixels.gray(pixels.resize_bilinear(image, size)))
            for image in images
        ]
    )
