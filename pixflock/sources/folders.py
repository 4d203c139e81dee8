"""Read and write folders as file tables: relative ``path``, ``modified_at``, ``size_bytes`` and ``content``.

Spark's built-in file sources keep an entry per file on the driver, and skip empty files and names that start
with ``_`` or ``.``, although cameras write names like ``_DSC0001.JPG``. Instead, the executors list the folder into a
manifest, whose partition count is based on total file size. Content is fetched lazily: only by queries that use it,
and only for files that remain after filters on the other columns and :func:`filter_by_paths`.
"""

from __future__ import annotations

import logging
import math
import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from pixflock.operators.skew import prepare_join_side
from pixflock.sources.file_access import address_of, fetch_bytes, open_root
from pixflock.sources.manifest import MANIFEST, list_files
from pixflock.storage import (
    locate_folder,
    make_folder,
    write_scratch_with_metrics,
    read_or_empty,
)
from pixflock.tasks import Batches, map_batches, slice_by_rows, task_count

log = logging.getLogger(__name__)

# By default, a file stream ignores files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "3650000d"}
# Maximum bytes read per task, and the estimated cost in bytes of opening a file.
TASK_BYTES, OPEN_BYTES = 128 << 20, 16 << 10


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files under ``folder``, which must exist. Files are listed at call time.

    An extra ``address`` column tells downstream steps where to fetch bytes. Drop it before writing the table.
    """
    if not (root_uri := _resolve_folder_uri(spark, folder)):
        return _read_binary_files(spark, spark.read, folder)
    manifest = list_files(spark, root_uri)
    num_partitions = task_count(
        spark,
        manifest.total_bytes + OPEN_BYTES * manifest.files,
        16 * OPEN_BYTES,
        TASK_BYTES,
    )
    return with_content(
        manifest.table.repartition(num_partitions, "path").withColumn(
            "address", lit(root_uri)
        )
    )


def stream_folder(
    spark: SparkSession, folder: str, manifest_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream each file under ``folder`` once, regardless of its modification time.

    The stream reads the files that :func:`register_new_files` has recorded in ``manifest_dir``, which must be kept with
    its checkpoint. This call registers the existing files; call that function again to add files to a running stream.
    """
    if not (root_uri := _resolve_folder_uri(spark, folder)):
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, **ANY_FILE_AGE
        )
        return _read_binary_files(spark, reader, folder)
    make_folder(spark, manifest_dir)
    register_new_files(spark, folder, manifest_dir, files_per_batch)
    manifest_stream = (
        spark.readStream.options(maxFilesPerTrigger=1, **ANY_FILE_AGE)
        .schema(MANIFEST)
        .parquet(manifest_dir)
    )
    repartitioned = manifest_stream.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return with_content(repartitioned.withColumn("address", lit(root_uri)))


def register_new_files(
    spark: SparkSession, folder: str, manifest_dir: str, files_per_batch: int
) -> int:
    """Record new files in ``manifest_dir``, about ``files_per_batch`` per manifest file, and return their count."""
    manifest = list_files(spark, address_of(spark, folder)).table
    new_files = manifest.join(
        read_or_empty(spark, manifest_dir, MANIFEST), "path", "left_anti"
    )
    new_files, (count,) = write_scratch_with_metrics(
        new_files, "new-files", F.count("*")
    )
    if count:
        new_files.repartition(math.ceil(count / files_per_batch)).write.mode(
            "append"
        ).parquet(manifest_dir)
    return count


def filter_by_paths(files: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the files whose ``path`` is in ``paths``. For a folder-backed table, no other files are opened."""
    matched = files.join(
        prepare_join_side(paths.select("path").distinct()), "path", "left_semi"
    )
    return with_content(matched) if "address" in files.columns else matched


def with_content(manifest: DataFrame, path_col: str = "path") -> DataFrame:
    """Fetch ``content`` from ``address`` for these rows only. Any existing ``content`` is never evaluated."""
    content = fetch_bytes(
        manifest.sparkSession, col("address"), col(path_col), lit(0), col("size_bytes")
    )
    return manifest.withColumn("content", content)


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``path`` under ``folder``. Task retries are idempotent."""
    make_folder(files.sparkSession, folder)
    root_uri = address_of(files.sparkSession, folder)

    def write_partition(batches: Batches):
        for batch in slice_by_rows(batches, 16):
            for row in batch.to_pylist():
                if {"", ".."} & set(row["path"].split("/")):
                    raise ValueError(f"{row['path']!r} is no path below {root_uri}")
                open_root(root_uri).write(**row)
        return ()

    map_batches(
        files.select("path", "content"), write_partition, "path string"
    ).write.format("noop").mode("append").save()


def file_size(files: DataFrame) -> Column:
    """Return each file's size from ``size_bytes`` if that column exists, else the byte length of ``content``."""
    return (
        col("size_bytes")
        if "size_bytes" in files.columns
        else octet_length("content").cast("long")
    )


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str | None:
    root_uri = address_of(spark, folder)
    try:
        open_root(root_uri)
    except (OSError, ValueError) as error:
        log.warning(
            "Spark lists %s on its driver, and leaves out empty and hidden files: %s",
            folder,
            error,
        )
        return None
    return root_uri


def _read_binary_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read with Spark's ``binaryFile`` source, the fallback for file systems that only Hadoop supports."""
    _, root = locate_folder(spark, folder)
    files = (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", True)
        .load(re.sub(r"([\\*?\[\]{}])", r"\\\1", folder))
    )
    # Spark applies filters on file metadata before it opens a file.
    file_uri = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    relative_path = substr(
        regexp_replace(file_uri, r"\A[^/]*:(//[^/]*)?", ""), lit(len(root) + 2)
    )
    files = files.select(relative_path, "modificationTime", "length", "content")
    return files.toDF("path", "modified_at", "size_bytes", "content")
