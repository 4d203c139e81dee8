"""Storage accessible to all executors: the shared folder, checkpoints and versioned tables.

This module never deletes paths. Writes either add a table version or let Spark overwrite individual partitions.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from pixflock.bounded import create_small_dataframe

log = logging.getLogger(__name__)

SINGLE_PARTITION_BYTES = 1 << 20

Stored = TypeVar("Stored")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pixflock-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{shared_folder(spark)}/pixflock/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse within a ``with`` block and unpersist it on exit."""
    try:
        yield frame.persist(level)
    finally:
        frame.unpersist()


def write_scratch_table(frame: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but use Parquet for column pruning and accurate size statistics."""
    folder = scratch_folder(frame.sparkSession, name)
    frame.write.parquet(folder, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def write_scratch_with_metrics(
    frame: DataFrame, name: str, *metrics: Column
) -> tuple[DataFrame, list]:
    """Write a scratch table and return it with aggregate metrics observed during the write, avoiding extra jobs."""
    return write_with_metrics(
        frame, lambda observed_df: write_scratch_table(observed_df, name), *metrics
    )


def write_with_metrics(
    frame: DataFrame, write_fn: Callable[[DataFrame], Stored], *metrics: Column
) -> tuple[Stored, list]:
    """Return ``write_fn(frame)`` and metrics observed in the same job. ``write_fn`` must run an action on ``frame``."""
    if not metrics:
        return write_fn(frame), []
    observation = Observation()
    aliased_metrics = (metric.alias(f"_{i}") for i, metric in enumerate(metrics))
    return write_fn(frame.observe(observation, *aliased_metrics)), list(
        observation.get.values()
    )


def write_bucketed(
    frame: DataFrame, folder: str, keys: Sequence[str], buckets: int, *metrics: Column
) -> tuple[DataFrame, list]:
    """Write ``frame`` to a new folder, one file per bucket. Identically bucketed tables join without a shuffle."""

    def write_table(repartitioned_df: DataFrame) -> DataFrame:
        with _temporary_catalog_table(frame.sparkSession) as name:
            repartitioned_df.write.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(
                name, format="parquet", path=location
            )
            return frame.sparkSession.table(name)

    location = _qualify_path(frame.sparkSession, folder)
    return write_with_metrics(frame.repartition(buckets, *keys), write_table, *metrics)


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_bucketed` in this session or an earlier one."""
    storage_clause = (
        f"USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS"
    )
    with _temporary_catalog_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) {storage_clause} LOCATION {{folder}}",
            folder=_qualify_path(spark, folder),
        )
        return spark.table(name)


def write_scratch_with_size(frame: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write a scratch table and return it with its byte size. Compression is off so file size reflects data size."""
    folder = scratch_folder(frame.sparkSession, name)
    frame.write.option("parquet.enable.dictionary", False).parquet(
        folder, compression="none"
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(folder), stored_bytes(
        frame.sparkSession, folder
    )


def write_compact_table(frame: DataFrame, name: str) -> DataFrame:
    """Write aggregates to a scratch table, coalescing a small result to one partition to avoid downstream shuffles."""
    scratch_df, size_bytes = write_scratch_with_size(frame, name)
    return (
        scratch_df.coalesce(1) if size_bytes <= SINGLE_PARTITION_BYTES else scratch_df
    )


def write_version(
    frame: DataFrame, folder: str, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` as the next version of the table at ``folder`` and read it back.

    Earlier versions are not modified, so a failed write cannot corrupt the last successful one.
    """
    spark = frame.sparkSession
    path = next_version(spark, folder)
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).partitionBy(*partition_columns).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def next_version(spark: SparkSession, folder: str) -> str:
    """Return the path for the next version of the table at ``folder``."""
    return (
        f"{folder}/version={max(_list_version_numbers(spark, folder), default=0) + 1}"
    )


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or ``None`` if there is none."""
    return next(
        (
            path
            for path in all_versions(spark, folder)
            if exists(spark, f"{path}/_SUCCESS")
        ),
        None,
    )


def all_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all versions, including incomplete ones, newest first."""
    return [
        f"{folder}/version={version}"
        for version in sorted(_list_version_numbers(spark, folder), reverse=True)
    ]


def dynamic_overwrite_writer(
    frame: DataFrame, partition_columns: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``frame``."""
    return (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
    )


def partition_path(spark: SparkSession, **values: str) -> str:
    """Return Spark's path for the given partition values, relative to the table root."""
    format_segment = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    )
    return "/".join(format_segment(*item) for item in values.items())


def read_or_empty(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read the table at ``folder``, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, folder):
        return create_small_dataframe(spark, [], schema)
    return spark.read.format(file_format).schema(schema).options(**options).load(folder)


def set_aside(rows: DataFrame, output: str, name: str) -> int:
    """Quarantine rejected rows under ``output/rejected/name`` and return their count, logging it if nonzero."""
    folder = f"{output}/rejected/{name}"
    count = write_version(rows, folder).count()
    if count:
        log.warning("Set aside %d rows in %s", count, folder)
    return count


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def locate_folder(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Return the ``scheme://host`` and absolute path of a folder, which must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        raise FileNotFoundError(f"No such folder: {folder}")
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath().rstrip("/")


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under ``path``, or 0 if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if ``path`` already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List entry names in a library-managed folder, non-recursively. Return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(match[1])
        for name in list_folder(spark, folder)
        if (match := re.fullmatch(r"version=([0-9]+)", name))
    ]


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark reads bucketing metadata only from the catalog. The table is external, so dropping it preserves the files.
    """
    name = f"spark_catalog.default.pixflock_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
