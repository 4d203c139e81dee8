"""Jobs that load, browse and publish the result files exported by earlier jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pixflock.names import RUN_KEYS
from pixflock.operators.browse import DEFAULT_PAGE_SIZE, gallery_pages
from pixflock.operators.skew import prepare_join_side, latest_per_key
from pixflock.session import concurrent_jobs
from pixflock.sources.image_files import dataset_files
from pixflock.sources.result_files import (
    RECORD_COLUMNS,
    export_name,
    read_export_chunks,
    files_lacking_columns,
    filter_by_run,
    read_results,
    rejected_records,
    result_files,
    validate_results,
)
from pixflock.storage import read_or_empty, dynamic_overwrite_writer, set_aside

PUBLISHED_SCHEMA = (
    "record_no bigint, path string, modified_at timestamp, x double, y double, z double, label string, "
    "cluster int, image_path string, feature string, model string"
)
FILE_ORDER = ("modified_at", "path")


def load_exports(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    feature: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Load the valid records from a folder or file table, optionally filtered by run.

    Files with missing columns and rejected records are quarantined under ``output``.
    """
    files = read_export_chunks(
        filter_by_run(result_files(spark, source), feature, model)
    )
    with concurrent_jobs(spark) as submit:
        submit(set_aside, files_lacking_columns(files), output, "files_lacking_columns")
        submit(set_aside, rejected_records(files), output, "rejected_records")
    return read_results(files)


def browse_exports(
    spark: SparkSession,
    source: str | DataFrame,
    dataset: str | DataFrame,
    output: str,
    feature: str | None = None,
    model: str | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Build gallery pages, optionally filtered by run. Files with missing columns are quarantined under ``output``."""
    files = read_export_chunks(
        filter_by_run(result_files(spark, source), feature, model)
    )
    set_aside(files_lacking_columns(files), output, "files_lacking_columns")
    return gallery_pages(read_results(files), dataset_files(spark, dataset), page_size)


def publish_runs(files: DataFrame, folder: str) -> None:
    """Upsert a batch of result files into the table at ``folder``, which holds the latest export of each run.

    A run's partition is overwritten in full, and only by a newer export with at least one valid record.
    """
    valid_exports = validate_results(files).filter(col("n_kept") > 0)
    candidates = valid_exports.select(
        *RUN_KEYS, *FILE_ORDER, lit(False).alias("stored")
    )
    stored = published_runs(files.sparkSession, folder).select(
        *RUN_KEYS, *FILE_ORDER, lit(True).alias("stored")
    )
    latest = latest_per_key(
        candidates.unionByName(stored), RUN_KEYS, [*FILE_ORDER, "stored"]
    )
    new_exports = latest.filter("NOT stored").select(col("path").alias("export"))
    files_to_publish = files.withColumn("export", export_name()).join(
        prepare_join_side(new_exports), "export", "left_semi"
    )
    records = read_results(files_to_publish).select(
        "record_no", "path", "modified_at", *RECORD_COLUMNS, *RUN_KEYS
    )
    dynamic_overwrite_writer(records, RUN_KEYS).parquet(folder)


def published_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, folder, PUBLISHED_SCHEMA)
