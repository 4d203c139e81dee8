import os
import re
import struct

import numpy as np
import pytest

from pixflock.operators.browse import attach_images
from pixflock.sources.folders import read_folder
from pixflock.sources.tables import read_table
from pixflock.streaming.images import class_totals, ingest_folder, read_ingested_images
from tests.helpers import write_files
from tests.picture_files import png, turned

GRADIENT_IMAGE = np.dstack(
    np.broadcast_arrays(np.arange(24)[:, None] * 5, np.arange(40) * 3, 200)
).astype(np.uint8)


def test_ingest_folder_processes_old_hidden_and_empty_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "data", {f"a b/{idx}": png(GRADIENT_IMAGE) for idx in range(2)}
    )
    output_dir = str(tmp_path / "out")
    ingest_folder(spark, str(input_dir), output_dir, files_per_batch=1)
    assert class_totals(spark, output_dir).select("label", "n_images").collect() == [
        ("a b", 2)
    ]

    write_files(
        input_dir,
        {
            "a b/old.png": png(GRADIENT_IMAGE),
            "a b/_DSC1.png": png(GRADIENT_IMAGE),
            "a b/nothing.png": b"",
        },
    )
    os.utime(input_dir / "a b/old.png", (10**9, 10**9))
    ingest_folder(spark, str(input_dir), output_dir)
    write_files(input_dir, {"a b/.alone": png(GRADIENT_IMAGE)})
    for _ in range(2):
        ingest_folder(spark, str(input_dir), output_dir)

    file_names = sorted(
        row.path.removeprefix("a b/")
        for row in read_ingested_images(spark, output_dir).collect()
    )
    assert file_names == [".alone", "0", "1", "_DSC1.png", "old.png"]
    skipped_df = spark.read.parquet(f"{output_dir}/rejected/skipped_files").select(
        "path", "reason"
    )
    assert skipped_df.collect() == [("a b/nothing.png", "empty")]
    assert class_totals(spark, output_dir).select(
        "n_images", "n_unreadable"
    ).collect() == [(5, 1)]


def test_path_filter_reads_only_matching_files(spark, tmp_path):
    files_df = read_folder(
        spark, str(write_files(tmp_path, {"a/one": b"1", "a/two": b"2"}))
    )
    (tmp_path / "a/two").write_bytes(b"")
    assert files_df.filter("path = 'a/one'").select("content").collect() == [(b"1",)]
