"""Tests for listing and reading on-disk folders on the executors."""

import os

import numpy as np
import pytest
from pyspark.errors import PythonException

from pixflock.sources import folders
from pixflock.sources.folders import filter_by_paths, read_folder
from pixflock.streaming.images import ingest_folder, read_ingested_images
from tests.helpers import get_executed_plan, write_files
from tests.picture_files import png, encode_with_jdk


@pytest.fixture
def lopsided(tmp_path):
    """Create a skewed directory tree: one large folder, many small ones, deep nesting, and hidden and empty files."""
    contents = {f"big/{idx}": b"x" * (idx % 7) for idx in range(2000)}
    contents |= {f"small {idx}/_é.{idx}": b"y" for idx in range(40)} | {
        "a/b/c/d/.e": b"z",
        ".crc": b"",
        "x:y": b"1",
    }
    return write_files(tmp_path / "data", contents), contents


def test_query_plan_has_no_per_file_entries(spark, lopsided):
    files_df = read_folder(spark, str(lopsided[0]))
    assert len(
        files_df.inputFiles()
    ) <= spark.sparkContext.defaultParallelism and "binaryFile" not in get_executed_plan(
        files_df
    )
    assert "EqualTo(path,big/7)" in get_executed_plan(files_df.filter("path = 'big/7'"))


def test_filter_by_paths_reads_only_requested_files(spark, tmp_path):
    files_df = read_folder(
        spark, str(write_files(tmp_path, {"a/one": b"1", "b/two": b"2"}))
    )
    # Replace the file with a directory so that any attempt to read it fails.
    (tmp_path / "b/two").unlink()
    (tmp_path / "b/two").mkdir()
    paths_df = spark.createDataFrame([("a/one",), ("a/one",), (None,)], "path string")
    assert filter_by_paths(files_df, paths_df).select("content").collect() == [(b"1",)]
    with pytest.raises(PythonException):
        files_df.collect()


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert read_folder(spark, str(tmp_path)).count() == 0


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="no path below"):
        folders.write_files(
            spark.createDataFrame([("../out", b"1")], ["path", "content"]),
            str(tmp_path / "in"),
        )


def test_ingest_folder_respects_formats_and_max_pixels(spark, tmp_path):
    small = np.zeros((6, 6, 3), np.uint8)
    large = np.zeros((9, 9, 3), np.uint8)
    contents = {
        "a/tiff": encode_with_jdk(spark, small, "tiff"),
        "a/large": encode_with_jdk(spark, large, "tiff"),
        "a/png": png(small),
    }
    input_dir = write_files(tmp_path / "data", contents)
    output_dir = str(tmp_path / "out")
    ingest_folder(spark, str(input_dir), output_dir, formats=["tiff"], max_pixels=50)
    assert [row.path for row in read_ingested_images(spark, output_dir).collect()] == [
        "a/tiff"
    ]
    skipped_df = spark.read.parquet(f"{output_dir}/rejected/skipped_files").select(
        "path", "reason"
    )
    assert dict(skipped_df.collect()) == {"a/large": "too_large", "a/png": "unreadable"}


def test_ingest_folder_handles_empty_folder(spark, tmp_path):
    (tmp_path / "data").mkdir()
    ingest_folder(spark, str(tmp_path / "data"), str(tmp_path / "out"))
    assert read_ingested_images(spark, str(tmp_path / "out")).count() == 0
