"""Queries on the result files that earlier jobs exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixflock.names import RUN_KEYS
from pixflock.operators import archive
from pixflock.operators.features import FEATURES
from pixflock.plans import exports
from pixflock.plans.models import GRID_MODELS
from pixflock.queries import inputs
from pixflock.sources import result_files
from pixflock.sources.result_files import RECORD_COLUMNS
from pixflock.sources.tables import read_table
from pixflock.storage import scratch_folder, set_aside
from pixflock.streaming.batches import split_log_by_time


def load_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records of all exported assignment files into one typed table."""
    records = exports.load_exports(
        spark, inputs.result_files(spark, data_dir), scratch_folder(spark, "exports")
    )
    return records.select("path", "record_no", *RUN_KEYS, *RECORD_COLUMNS)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields of every exported record rejected on load, so that it can be repaired."""
    return result_files.rejected_records(inputs.result_files(spark, data_dir))


def validate_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each exported assignment file has the columns and values required for browsing."""
    return result_files.validate_results(inputs.result_files(spark, data_dir)).drop(
        "modified_at"
    )


def browse_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gallery pages of every cluster in every exported file, with missing image counts."""
    files = inputs.result_files(spark, data_dir)
    image_files = read_table(spark, data_dir, "image_files")
    return exports.browse_exports(
        spark, files, image_files, scratch_folder(spark, "exports")
    )


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or incomplete runs in each output folder."""
    return archive.unfinished_runs(
        read_table(spark, data_dir, "result_files"), FEATURES, GRID_MODELS
    )


def publish_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all output folders into the published table in two batches, and return each run's latest export."""
    folder = scratch_folder(spark, "published")
    for batch in split_log_by_time(
        inputs.result_files(spark, data_dir), "modified_at", 2
    ):
        exports.publish_runs(batch, folder)
    return exports.published_runs(spark, folder).select(
        *RUN_KEYS, "record_no", "path", "modified_at", *RECORD_COLUMNS
    )


def metric_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric scores of each exported metric file in long format, as ``metric`` and ``value``."""
    return result_files.metric_profiles(inputs.result_files(spark, data_dir)).select(
        "path", "metric", *RUN_KEYS, "value"
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feature and model combinations by each metric, across all output folders."""
    return archive.run_leaderboard(metric_profiles(spark, data_dir))


def sweep_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported sweep as a silhouette curve in numeric order of k. Malformed files are quarantined."""
    files = inputs.result_files(spark, data_dir)
    set_aside(
        result_files.malformed_sweeps(files),
        scratch_folder(spark, "exports"),
        "malformed_sweeps",
    )
    return result_files.sweep_curves(files).select(
        "path", "k", *RUN_KEYS, "position", "silhouette"
    )


def best_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster count that most often scores best in the exported sweeps of each feature and model."""
    return archive.best_cluster_count(
        result_files.sweep_curves(inputs.result_files(spark, data_dir))
    )
