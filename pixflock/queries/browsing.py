"""Queries for browsing archived runs: their clusters, members, pages and image files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, nullif

from pixflock.names import RUN_KEYS
from pixflock.operators import browse
from pixflock.plans.bundle import bundle_pages, write_bundle
from pixflock.queries import inputs
from pixflock.sources.result_store import ResultStore
from pixflock.sources.tables import read_table
from pixflock.storage import scratch_folder

_DETAIL_COLUMNS = ("x", "y", "z", "label", "image_path")


def list_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clusters of every archived run with their sizes."""
    return browse.list_clusters(inputs.assignments(spark, data_dir, "label"))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the default cluster: the lowest cluster id in the ResNet-50 k-means run."""
    return browse.cluster_members(
        inputs.assignments(spark, data_dir, *_DETAIL_COLUMNS), "RESNET50", "KMEANS"
    ).drop(*RUN_KEYS)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's label distribution, ranked by descending frequency."""
    return browse.label_distribution(inputs.assignments(spark, data_dir, "label"))


def cluster_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate every cluster, returning each member's gallery page and slot."""
    return browse.cluster_pages(inputs.assignments(spark, data_dir), "image_id").drop(
        "n_members"
    )


def cluster_page(
    spark: SparkSession, data_dir: str, page: int = 1, page_size: int = 12
) -> DataFrame:
    """Return the requested gallery page of every cluster, clamped to the cluster's last page."""
    return browse.cluster_page(
        inputs.assignments(spark, data_dir), "image_id", page, page_size
    ).drop("n_members")


def attach_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each member's image file still exists, and its size."""
    members = inputs.assignments(spark, data_dir, "image_path")
    files = read_table(spark, data_dir, "image_files")
    joined = browse.attach_images(members, files, [*RUN_KEYS, "image_id"])
    return joined.select(
        *RUN_KEYS, "image_id", "cluster", "clean_path", "found", "size_bytes"
    )


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of the images nearest to each cluster's centroid."""
    representatives = browse.cluster_representatives(
        inputs.members(spark, data_dir, "label")
    )
    return representatives.select(
        *RUN_KEYS, "cluster", "rank", col("id").alias("image_id"), "label", "d2"
    )


def export_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all archived runs to CSV, re-export one of them, and read them all back."""
    assignments = inputs.assignments(spark, data_dir, *_DETAIL_COLUMNS).withColumns(
        {name: lower(name) for name in RUN_KEYS}
    )
    assignments = assignments.withColumn("label", nullif("label", lit("")))
    store = ResultStore(spark, scratch_folder(spark, "export"))
    store.write_assignments(assignments)
    store.write_assignments(assignments.filter(browse.is_run("DINOV2", "KMeans")))
    return store.assignments().select(
        *RUN_KEYS, "image_id", "x", "y", "z", "label", "cluster", "image_path"
    )


def bundle_runs_with_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all archived runs to a self-contained bundle and read back its gallery pages with file checksums."""
    folder = scratch_folder(spark, "bundle")
    write_bundle(
        inputs.assignments(spark, data_dir, *_DETAIL_COLUMNS),
        inputs.image_files(spark, data_dir),
        folder,
    )
    return bundle_pages(spark, folder)
