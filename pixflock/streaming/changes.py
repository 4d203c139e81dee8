"""Streaming jobs that process a vector change log with a stored k-means model.

Duplicates can arrive arbitrarily late, so jobs that count changes deduplicate on ``change_id``
without a watermark. The deduplication state holds only the IDs and is hash-partitioned and stored on disk.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    isnull,
    lit,
    unix_seconds,
    when,
    zip_with,
)
from pyspark.sql.streaming import DataStreamWriter

from pixflock.functions.vectors import is_valid_vector
from pixflock.operators.agreement import v_measure
from pixflock.operators.centers import Centers, assign_clusters, cluster_means
from pixflock.plans.vector_table import CHANGE_ORDER
from pixflock.sources.keyed_table import KeyedTable
from pixflock.storage import latest_version, write_version
from pixflock.streaming.batches import for_each_batch, read_batches, write_batch
from pixflock.tasks import columns_of, map_batches

_ASSIGNMENT_SCHEMA = "change_id bigint, image_id bigint, changed_at timestamp, center_id bigint, d2 double"
_MODEL_SCHEMA = "center_id bigint, center array<double>, n_seen bigint, batch bigint"


def assign_changes(
    changes: DataFrame, centers: Centers, output: str
) -> DataStreamWriter:
    """Append each change's nearest center to a table exactly once, and quarantine invalid vectors."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = _is_valid_upsert(centers)
        vectors = batch_df.filter(is_valid).select(
            "change_id", "image_id", "changed_at", "vector"
        )
        write_batch(
            assign_clusters(vectors, centers), f"{output}/assignments", batch_id
        )
        write_batch(
            batch_df.filter(~is_valid), f"{output}/rejected/unusable_vectors", batch_id
        )

    return for_each_batch(
        _deduplicate_changes(changes.filter(~col("deleted"))), output, process_batch
    )


def read_assigned_changes(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/assignments", _ASSIGNMENT_SCHEMA)


def score_days(changes: DataFrame, centers: Centers, output: str) -> DataStreamWriter:
    """Upsert one row of scores per UTC day of ``changed_at``; late changes update the row for their event date."""
    day = date_from_unix_date(floor(unix_seconds("changed_at") / 86_400).cast("int"))
    vectors = changes.filter(_is_valid_upsert(centers)).select(
        "change_id", day.alias("day"), "label", "vector"
    )
    contingency_df = (
        _deduplicate_changes(assign_clusters(vectors, centers))
        .groupBy("day", "label", col("center_id").alias("cluster"))
        .agg(count("*").alias("changes"), F.sum("d2").alias("inertia"))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        daily_stats = batch_df.groupBy("day").agg(
            F.sum("changes").alias("n"),
            (F.sum("inertia") / F.sum("changes")).alias("mean_d2"),
            F.sum(when(isnull("label"), 0).otherwise(col("changes"))).alias(
                "n_labelled"
            ),
        )
        scores = v_measure(batch_df, ["day"], weight="changes").drop("n")
        _daily_scores_table(batch_df.sparkSession, output).merge(
            daily_stats.join(scores, "day", "left")
        )

    return for_each_batch(contingency_df, output, process_batch, mode="complete")


def daily_scores(spark: SparkSession, output: str) -> DataFrame:
    return _daily_scores_table(spark, output).read()


def track_clusters(
    changes: DataFrame, centers: Centers, output: str
) -> DataStreamWriter:
    """Upsert each image's cluster from its latest valid change. The merge is idempotent, so the stream is stateless."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        assignments = assign_clusters(
            batch_df.filter(_is_valid_upsert(centers)), centers
        )
        updates = assignments.unionByName(
            batch_df.filter("deleted").drop("vector"), allowMissingColumns=True
        )
        _memberships_table(batch_df.sparkSession, output).merge(updates)

    return for_each_batch(changes, output, process_batch)


def read_current_clusters(spark: SparkSession, output: str) -> DataFrame:
    return (
        _memberships_table(spark, output)
        .read()
        .filter(~col("deleted"))
        .drop("deleted", "changed_at")
    )


def learn_centers(
    changes: DataFrame, centers: Centers, output: str
) -> DataStreamWriter:
    """Run streaming k-means: permanently assign each vector to the nearest current center and update its running mean.

    The model is saved with the batch ID after every batch, so a retried batch is not applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        model = _read_latest_model(batch_df.sparkSession, centers, output)
        n_seen = col("n_seen")
        n_new = when(col("batch") < batch_id, col("n"))
        mean = zip_with(
            "center",
            "mean",
            lambda old, new: (n_seen * old + n_new * new) / (n_seen + n_new),
        )
        updated_model = model.join(
            cluster_means(batch_df, Centers.load(model)), "center_id", "left"
        ).select(
            "center_id",
            when(n_new > 0, mean).otherwise(col("center")).alias("center"),
            coalesce(n_seen + n_new, n_seen).alias("n_seen"),
            lit(batch_id).cast("long").alias("batch"),
        )
        write_version(updated_model, f"{output}/model")

    vectors = changes.filter(_is_valid_upsert(centers)).select("change_id", "vector")
    return for_each_batch(_deduplicate_changes(vectors), output, process_batch)


def read_latest_centers(
    spark: SparkSession, initial_centers: Centers, output: str
) -> DataFrame:
    """Return the latest saved centers with their ``n_seen``, or the initial centers before the first batch."""
    return _read_latest_model(spark, initial_centers, output).drop("batch")


def _read_latest_model(
    spark: SparkSession, initial_centers: Centers, output: str
) -> DataFrame:
    if path := latest_version(spark, f"{output}/model"):
        return spark.read.schema(_MODEL_SCHEMA).parquet(path)
    return initial_centers.table(spark).withColumns(
        {"n_seen": lit(0).cast("long"), "batch": lit(-1)}
    )


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate on ``change_id``, map-side first so that a heavily duplicated change does not become a hot key."""

    def deduplicate_locally(batches):
        for batch in batches:
            yield columns_of(
                batch.take(np.unique(batch["change_id"], return_index=True)[1])
            )

    return map_batches(changes, deduplicate_locally, changes.schema).dropDuplicates(
        ["change_id"]
    )


def _is_valid_upsert(centers: Centers) -> Column:
    return ~col("deleted") & is_valid_vector("vector", centers.matrix.shape[1])


def _daily_scores_table(spark: SparkSession, output: str) -> KeyedTable:
    score_fields = "homogeneity double, completeness double, v_measure double"
    schema = f"day date, n bigint, mean_d2 double, n_labelled bigint, {score_fields}"
    return KeyedTable(spark, f"{output}/daily_scores", schema, key=["day"], order=["n"])


def _memberships_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "image_id bigint, change_id bigint, label string, center_id bigint, deleted boolean, changed_at timestamp"
    return KeyedTable(
        spark, f"{output}/memberships", schema, key=["image_id"], order=CHANGE_ORDER
    )
