"""Queries that replay a stored table through a streaming job and return the final result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pixflock.queries import inputs
from pixflock.sources.tables import read_table
from pixflock.storage import scratch_folder
from pixflock.streaming import changes, images, metrics
from pixflock.streaming.batches import replay


def stream_image_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all image files and return the cumulative counts per class."""
    output_dir = _replay_table(
        inputs.image_files(spark, data_dir), "modified_at", images.ingest_images
    )
    return images.class_totals(spark, output_dir)


def stream_assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming vector to its nearest stored center, returning one row per change."""
    return changes.read_assigned_changes(
        spark, _replay_changes(spark, data_dir, changes.assign_changes)
    )


def stream_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well the stored centers fit each day's incoming vectors."""
    return changes.daily_scores(
        spark, _replay_changes(spark, data_dir, changes.score_days)
    )


def stream_current_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each remaining image's cluster after applying all upserts and deletes."""
    return changes.read_current_clusters(
        spark, _replay_changes(spark, data_dir, changes.track_clusters)
    )


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored centers with streaming k-means in a single pass over the incoming vectors."""
    output_dir = _replay_changes(spark, data_dir, changes.learn_centers)
    return changes.read_latest_centers(
        spark, inputs.stored_centers(spark, data_dir), output_dir
    )


def stream_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all result files and return the latest scores for each feature and model."""
    output_dir = _replay_table(
        read_table(spark, data_dir, "result_files"),
        "modified_at",
        metrics.track_metrics,
    )
    return metrics.read_latest_metrics(spark, output_dir)


def _replay_changes(spark: SparkSession, data_dir: str, job: Callable) -> str:
    change_log = read_table(spark, data_dir, "vector_changes")
    return _replay_table(
        change_log, "logged_at", job, inputs.stored_centers(spark, data_dir)
    )


def _replay_table(df: DataFrame, time_col: str, job: Callable, *job_args) -> str:
    """Replay all of ``df`` as a stream through ``job`` and return the output directory."""
    output_dir = scratch_folder(df.sparkSession, job.__name__)
    replay(
        df,
        time_col,
        f"{output_dir}/landing",
        lambda stream: job(stream, *job_args, output_dir),
    )
    return output_dir
