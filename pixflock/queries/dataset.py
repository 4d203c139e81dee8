"""Queries on a dataset folder: its file listing, loaded images and skipped files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, when

from pixflock.plans import image_folder
from pixflock.queries import inputs
from pixflock.sources import image_files
from pixflock.sources.tables import read_table
from pixflock.storage import scratch_folder


def scan_image_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files directly under each class folder, labelled by folder name, without decoding them."""
    return image_files.scan_images(read_table(spark, data_dir, "image_files"))


def load_image_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the orientation-corrected RGB images, with a pixel checksum for lossless formats."""
    images = image_folder.load_image_folder(
        spark, inputs.image_files(spark, data_dir), scratch_folder(spark, "images")
    )
    checksum = when(col("format") != "jpeg", md5("pixels"))
    return images.select(
        "path",
        "label",
        "orientation",
        "height",
        "width",
        "pixels",
        checksum.alias("lossless_md5"),
    )


def skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file that is not loaded as an image, with the reason it was skipped."""
    return image_files.skipped_files(
        image_files.decode_images(inputs.image_files(spark, data_dir))
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and readable images in each class."""
    return image_files.class_counts(
        image_files.decode_images(inputs.image_files(spark, data_dir))
    )
