"""Queries that preprocess valid photos for descriptor extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixflock.functions.descriptors import WORKING_SIZE
from pixflock.functions.pixels import CNN_TRANSFORM, VIT_TRANSFORM
from pixflock.operators import images
from pixflock.queries import inputs
from pixflock.storage import scratch_folder, set_aside

TEXTURE_LEVELS = 16


def unsound_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the photos that fail image validation, with the reason for each."""
    return images.find_invalid_images(inputs.photos(spark, data_dir))


def scale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each photo's pixels scaled to [0, 1], along with the round-tripped bytes."""
    return images.scale_pixels(inputs.photos(spark, data_dir))


def gray_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each photo to 8-bit grayscale, quarantining invalid photos."""
    set_aside(
        unsound_photos(spark, data_dir), scratch_folder(spark, "gray"), "unsound_photos"
    )
    return (
        images.to_gray(inputs.photos(spark, data_dir))
        .drop("channels")
        .withColumnRenamed("pixels", "gray")
    )


def resize_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each photo to 128 x 128 grayscale by area averaging, for shape descriptors."""
    resized = images.resize_images(
        inputs.photos(spark, data_dir), WORKING_SIZE, "area", gray=True
    )
    return resized.select("photo_id", "pixels").withColumnRenamed("pixels", "gray")


def resize_bilinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each photo to 128 x 128 RGB by bilinear interpolation, for keypoint and color descriptors."""
    return images.resize_images(
        inputs.photos(spark, data_dir), WORKING_SIZE, "bilinear"
    ).select("photo_id", "pixels")


def equalize_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each photo to grayscale and apply histogram equalization."""
    return (
        images.equalize_images(inputs.photos(spark, data_dir))
        .drop("channels")
        .withColumnRenamed("pixels", "gray")
    )


def quantize_gray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each photo to 16 gray levels and count the levels it uses."""
    quantized = images.quantize_gray(inputs.photos(spark, data_dir), TEXTURE_LEVELS)
    return quantized.drop("channels").withColumnRenamed("pixels", "quantized")


def cnn_input_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-channel summary of each photo's CNN input tensor."""
    return images.tensor_profiles(inputs.photos(spark, data_dir), CNN_TRANSFORM)


def vit_input_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-channel summary of each photo's vision transformer (ViT) input tensor."""
    return images.tensor_profiles(inputs.photos(spark, data_dir), VIT_TRANSFORM)
