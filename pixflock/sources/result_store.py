"""Storage for the output of clustering runs.

Tables are partitioned by lowercase feature and model, so a run can span any number of files,
reads scan only that run's partition, and writes overwrite only that partition::

    assignments/feature=hog/model=kmeans/*.csv
    metrics/feature=hog/model=kmeans/*.csv
    sweeps/feature=hog/model=kmeans/*.json     one JSON object mapping cluster count to silhouette
    ledger/feature=hog/model=kmeans/*.json     completion status, attempt number and component count
    points/space=hog/*.parquet                 preprocessed input vectors for a feature's runs
    fits/model=kmeans/, layouts/               clusters and coordinates, saved right after fitting for restarts
    pages/feature=hog/model=kmeans/            page index, built when a run is first browsed
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, floor, lit, lower, pmod, xxhash64

from pixflock.bounded import collect_bounded, create_small_dataframe
from pixflock.names import RUN_KEYS, Run, is_any_run, is_run
from pixflock.operators.skew import with_position
from pixflock.sources.page_index import PageIndex
from pixflock.sources.result_files import sweep_curve
from pixflock.storage import (
    list_folder,
    next_version,
    partition_path,
    read_or_empty,
    dynamic_overwrite_writer,
)

log = logging.getLogger(__name__)

ASSIGNMENT_FIELDS = "image_id bigint, x double, y double, z double, label string, cluster int, image_path string"
METRIC_FIELDS = (
    "ami double, ari double, silhouette double, homogeneity double, completeness double, v_measure double, "
    "descriptor string, name_model string, explained_variance_sum double"
)
MAX_RUNS = 100_000

# Use RFC 4180 quoting without trimming whitespace so that strings round-trip exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted empty fields are always null; a sentinel nullValue preserves quoted empty strings.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0null\0"}
_RUN_FIELDS = "feature string, model string"
_LEDGER_FIELDS = "attempt int, finished boolean, n_components int"


def write_csv(table: DataFrame, folder: str) -> None:
    """Write a table that is not run-specific as the next version in ``folder``, as CSV with a header."""
    table.write.csv(next_version(table.sparkSession, folder), **_CSV_OPTIONS)


class ResultStore:
    """Reads and writes the runs in one output folder, which is created on the first write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def write_points(self, points: DataFrame) -> None:
        """Overwrite the preprocessed vectors of the features in ``points``."""
        dynamic_overwrite_writer(
            points.select("id", "vector", "space"), ["space"]
        ).parquet(f"{self.folder}/points")

    def write_assignments(self, df: DataFrame) -> None:
        """Overwrite the assignments of the runs in ``df``. Missing columns are written as null.

        Records are sorted by ``image_id`` across a run's part files, so record numbers do not depend on partitioning.
        """
        sorted_df = self._conform(df, ASSIGNMENT_FIELDS).orderBy(*RUN_KEYS, "image_id")
        dynamic_overwrite_writer(sorted_df, RUN_KEYS).csv(
            f"{self.folder}/assignments", **_CSV_OPTIONS
        )

    def write_assignments_in_parts(self, df: DataFrame, max_parts: int) -> None:
        """Like :meth:`write_assignments`, but split each run evenly into the file count in its ``n_parts`` column."""
        df = with_position(
            self._conform(df, f"{ASSIGNMENT_FIELDS}, n_parts int"), RUN_KEYS, "image_id"
        )
        num_buckets = max(1, self.spark.sparkContext.defaultParallelism // max_parts)
        part_index = floor(col("position") * col("n_parts") / col("group_size"))
        partition_id = (
            pmod(xxhash64(*RUN_KEYS), lit(num_buckets)) * max_parts + part_index
        ).cast("int")
        sorted_df = df.repartitionById(
            num_buckets * max_parts, partition_id
        ).sortWithinPartitions(*RUN_KEYS, "image_id")
        dynamic_overwrite_writer(
            sorted_df.drop("n_parts", "position", "group_size"), RUN_KEYS
        ).csv(f"{self.folder}/assignments", **_CSV_OPTIONS)

    def write_metrics(self, df: DataFrame) -> None:
        """Overwrite the metrics row of each run in ``df``."""
        dynamic_overwrite_writer(self._conform(df, METRIC_FIELDS), RUN_KEYS).csv(
            f"{self.folder}/metrics", **_CSV_OPTIONS
        )

    def write_sweeps(
        self,
        points: DataFrame,
        runs: Sequence[Run],
        k_values: Sequence[int] | None = None,
    ) -> None:
        """Overwrite the sweeps of ``runs`` with their ``k`` and ``silhouette`` rows, even for runs with no rows.

        Pass the possible ``k_values`` to avoid an extra scan for distinct pivot values.
        """
        if not runs:
            return
        runs_df = create_small_dataframe(self.spark, runs, _RUN_FIELDS)
        runs_df = runs_df.unionByName(
            points.filter(is_any_run(runs)), allowMissingColumns=True
        )
        # Each run has only a few values, so coalesce to one partition to avoid a shuffle.
        by_run = runs_df.coalesce(1).groupBy(
            *(lower(name).alias(name) for name in RUN_KEYS)
        )
        sweeps = by_run.pivot("k", sorted(set(k_values)) if k_values else None).max(
            "silhouette"
        )
        dynamic_overwrite_writer(sweeps, RUN_KEYS).json(
            f"{self.folder}/sweeps", ignoreNullFields=True
        )

    def record(
        self,
        runs: Sequence[Run],
        attempt: int,
        finished: bool,
        components: Mapping[str, int | None] | None = None,
    ) -> None:
        """Mark ``runs`` as finished or in progress in the ledger, with each feature's count from ``components``."""
        rows = [
            (feature, model, attempt, finished, (components or {}).get(feature))
            for feature, model in runs
        ]
        entries = create_small_dataframe(
            self.spark, rows, f"{_RUN_FIELDS}, {_LEDGER_FIELDS}"
        )
        dynamic_overwrite_writer(self._conform(entries, _LEDGER_FIELDS), RUN_KEYS).json(
            f"{self.folder}/ledger"
        )

    def assignments(
        self, feature: str | None = None, model: str | None = None
    ) -> DataFrame:
        """Read the assignments of one run or all runs. Log a warning if the requested run is missing."""
        df = self._read(
            "assignments", "csv", ASSIGNMENT_FIELDS, **_CSV_READ_OPTIONS
        ).fillna("", "image_path")
        if feature is not None:
            df = df.filter(is_run(feature, model))
            if df.isEmpty():
                log.warning("There is no run %s/%s in %s", feature, model, self.folder)
        return df

    def pages(
        self, feature: str, model: str, index_root: str | None = None
    ) -> PageIndex:
        """Return a run's page index, building it on first access and after the run's files are overwritten.

        The index is saved in this store by default. Pass ``index_root`` to save it elsewhere if the store is read-only.
        """
        run_partition = partition_path(
            self.spark, feature=feature.lower(), model=model.lower()
        )
        file_names = "/".join(
            sorted(
                list_folder(self.spark, f"{self.folder}/assignments/{run_partition}")
            )
        )
        folder = f"{index_root or self.folder}/pages/{run_partition}/files={hashlib.sha256(file_names.encode()).hexdigest()[:16]}"
        existing_index = PageIndex.load(self.spark, folder, "image_id")
        return existing_index or PageIndex.build(
            self.assignments().filter(is_run(feature, model)), folder, "image_id"
        )

    def scored_assignments(self) -> DataFrame:
        """Return the assignments of finished runs joined with their run's metrics."""
        return self.assignments().join(
            broadcast(self.only_finished(self.metrics())), list(RUN_KEYS)
        )

    def points(self) -> DataFrame:
        return read_or_empty(
            self.spark,
            f"{self.folder}/points",
            "id bigint, vector array<double>, space string",
        )

    def metrics(self) -> DataFrame:
        return self._read("metrics", "csv", METRIC_FIELDS, **_CSV_READ_OPTIONS)

    def sweeps(self) -> DataFrame:
        """Read sweeps as rows of ``k``, ``position`` and ``silhouette``, skipping missing or malformed ones."""
        return sweep_curve(
            self._read("sweeps", "text", "content string", wholetext=True)
        )

    def ledger(self) -> DataFrame:
        return self._read("ledger", "json", _LEDGER_FIELDS)

    def finished_runs(self) -> dict[Run, int]:
        """Map each fully written run to the attempt that wrote it."""
        entries = collect_bounded(self.ledger().filter("finished"), MAX_RUNS, "runs")
        return {(entry.feature, entry.model): entry.attempt for entry in entries}

    def only_finished(self, table: DataFrame) -> DataFrame:
        """Filter one of this store's tables to finished runs and add their ``attempt``."""
        finished = [(*run, attempt) for run, attempt in self.finished_runs().items()]
        return table.join(
            broadcast(
                create_small_dataframe(
                    self.spark, finished, f"{_RUN_FIELDS}, attempt int"
                )
            ),
            list(RUN_KEYS),
        )

    def _conform(self, df: DataFrame, schema: str) -> DataFrame:
        columns = []
        for name, data_type in map(str.split, schema.split(", ")):
            columns.append(
                (col(name) if name in df.columns else lit(None))
                .cast(data_type)
                .alias(name)
            )
        return df.select(*(lower(name).alias(name) for name in RUN_KEYS), *columns)

    def _read(self, table: str, file_format: str, schema: str, **options) -> DataFrame:
        df = read_or_empty(
            self.spark,
            f"{self.folder}/{table}",
            f"{schema}, {_RUN_FIELDS}",
            file_format,
            **options,
        )
        # Spark reads an empty partition value as null.
        return df.fillna("", list(RUN_KEYS))
