"""Incrementally update a folder's descriptors and clusters as files are added, modified and removed.

Feature extraction is by far the most expensive step, so a refresh diffs the folder's listing against the stored one
and reads only files that are new or whose size or modification time changed. Each refresh that detects a change
writes a new version of two tables, which becomes visible to readers only once both are complete::

    version=2/files/       every listed file with its descriptors, or the reason it was skipped
    version=2/clusters/    every image's k-means cluster for each feature
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from pixflock.functions.networks import Network
from pixflock.operators.features import (
    FEATURES,
    DEFAULT_SETTINGS,
    FeatureSettings,
    check_features,
)
from pixflock.operators.points import label_points
from pixflock.operators.preparation import DEFAULT_COMPONENTS
from pixflock.plans.image_folder import describe_files, prepare_described
from pixflock.plans.models import kmeans_by_class_count
from pixflock.sources.decoder import DEFAULT_FORMATS
from pixflock.sources.folders import filter_by_paths
from pixflock.sources.image_files import dataset_files, scan_images, skipped_files
from pixflock.storage import (
    exists,
    latest_version,
    next_version,
    write_scratch_with_metrics,
    set_aside,
    write_bytes,
)
from pixflock.workers import small_batches

_LISTING_COLUMNS = ("path", "label", "size_bytes", "modified_at")


@dataclass(frozen=True)
class IncrementalClusterStore:
    """Versioned store in ``folder`` for one dataset's descriptors and clusters, with the settings that produce them.

    Changing the descriptor settings recomputes the descriptors of all files. Changes to ``networks`` cannot be
    detected, so use a separate folder for different networks.
    """

    spark: SparkSession
    folder: str
    features: Sequence[str] = FEATURES
    networks: Mapping[str, Network] | None = None
    components: int | None = DEFAULT_COMPONENTS
    settings: FeatureSettings = DEFAULT_SETTINGS
    formats: Sequence[str] = DEFAULT_FORMATS
    max_pixels: int | None = None

    def __post_init__(self):
        check_features(self.features, self.networks)

    def refresh(self, source: str | DataFrame) -> DataFrame:
        """Initialise or incrementally update the store from a dataset folder or file table.

        Returns every previous or current ``path`` in a class folder, with its ``label`` and ``status``: ``added``,
        ``removed``, ``changed`` or ``kept``. The clusters match a full recompute on the current files. Files that
        cannot be loaded as images are quarantined. If nothing changed, no new version is written.
        """
        files = dataset_files(self.spark, source)
        previous_version = latest_version(self.spark, self.folder)
        listing = scan_images(files)
        changes = _compare(
            self.files() if previous_version else listing.limit(0), listing
        )
        changes, (num_changes,) = write_scratch_with_metrics(
            changes, "changes", count_if(col("status") != "kept")
        )
        can_reuse_descriptors, components_match = (
            previous_version and exists(self.spark, f"{previous_version}/{marker}")
            for marker in self._marks()
        )
        if can_reuse_descriptors and components_match and not num_changes:
            return changes

        is_reusable = (col("status") == "kept") & lit(bool(can_reuse_descriptors))
        extraction_args = self.networks, self.settings, self.formats, self.max_pixels
        descriptors = describe_files(
            filter_by_paths(files, changes.filter(~is_reusable)),
            self.features,
            *extraction_args,
        )
        descriptors = descriptors.select(
            *_LISTING_COLUMNS, "status", "detail", *self._descriptors()
        )
        if can_reuse_descriptors:
            descriptors = descriptors.unionByName(
                filter_by_paths(self.files(), changes.filter(is_reusable))
            )
        with small_batches(self.spark):
            self._write(descriptors)
        return changes

    def files(self) -> DataFrame:
        """Return the current files with their ``status`` and one array column per feature."""
        return self._read("files")

    def clusters(self) -> DataFrame:
        """Return ``feature, path, cluster`` for the current images."""
        return self._read("clusters")

    def report(self, changes: DataFrame) -> DataFrame:
        """Explode the result of :meth:`refresh` by ``feature`` and add the stored ``vector`` and ``cluster``, if any."""
        vectors = create_map(
            *(expr for name in self.features for expr in (lit(name), col(name)))
        )
        descriptors = changes.join(
            self.files().select("path", *self.features), "path", "left"
        )
        exploded = descriptors.select(
            *changes.columns, explode(vectors).alias("feature", "vector")
        )
        return exploded.join(self.clusters(), ["feature", "path"], "left")

    def _write(self, descriptors: DataFrame) -> None:
        path = next_version(self.spark, self.folder)
        descriptors.write.parquet(f"{path}/files")
        stored = self.spark.read.schema(descriptors.schema).parquet(f"{path}/files")
        points = prepare_described(
            stored, self.features, self.components, self.settings
        ).points
        assignments = label_points(points, kmeans_by_class_count(points)).select(
            "space", "image_path", "cluster"
        )
        assignments.toDF("feature", "path", "cluster").write.parquet(f"{path}/clusters")
        set_aside(skipped_files(stored), self.folder, "skipped_files")
        for marker in (*self._marks(), "_SUCCESS"):
            write_bytes(self.spark, f"{path}/{marker}", b"")

    def _read(self, table: str) -> DataFrame:
        if not (path := latest_version(self.spark, self.folder)):
            raise FileNotFoundError(f"Nothing is stored in {self.folder}")
        return self.spark.read.parquet(f"{path}/{table}")

    def _descriptors(self) -> list[str]:
        return [*self.features, *["keypoints"] * ("sift" in self.features)]

    def _marks(self) -> tuple[str, str]:
        """Return the names of the two empty marker files that identify a version's descriptor and clustering settings."""
        config_repr = repr(
            (
                sorted(self.features),
                self.settings,
                sorted(self.formats),
                self.max_pixels,
            )
        )
        return (
            f"_described-{hashlib.sha256(config_repr.encode()).hexdigest()}",
            f"_components-{self.components}",
        )


def _compare(previous: DataFrame, current: DataFrame) -> DataFrame:
    def select_metadata(files: DataFrame, alias: str) -> DataFrame:
        return files.select(
            "path", "label", struct("size_bytes", "modified_at").alias(alias)
        )

    status = (
        when(isnull("before"), "added")
        .when(isnull("now"), "removed")
        .when(col("before") == col("now"), "kept")
        .otherwise("changed")
    )
    joined = select_metadata(previous, "before").join(
        select_metadata(current, "now"), ["path", "label"], "full"
    )
    return joined.select("path", "label", status.alias("status"))
