"""Operations on stored cluster centers: assign rows, compute inertia and update the centers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from pixflock.bounded import broadcast_model, collect_bounded, create_small_dataframe
from pixflock.functions.distances import nearest_center
from pixflock.functions.vectors import mean_vector, squared_distance
from pixflock.operators.kmeans import STRICT_CONVERGENCE, StoppingCriteria, lloyd
from pixflock.operators.points import DEFAULT_SEED, VectorBlocks
from pixflock.operators.seeding import Start
from pixflock.tasks import Columns, columns_of, map_batches, to_matrix

MAX_CENTERS = 65_536


@dataclass(frozen=True)
class Centers:
    """Cluster centers sorted by ascending id, so that ties resolve to the lowest id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def load(cls, df: DataFrame, key: str = "center_id") -> Centers:
        rows = sorted(collect_bounded(df.select(key, "center"), MAX_CENTERS, "centres"))
        return cls(
            np.array([row[key] for row in rows], dtype=np.int64),
            np.array([row.center for row in rows]),
        )

    @classmethod
    def numbered(cls, matrix: np.ndarray) -> Centers:
        return cls(np.arange(len(matrix)), np.asarray(matrix, dtype=np.float64))

    def table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, zip(self.ids, self.matrix), "center_id bigint, center array<double>"
        )

    def nearest(self, matrix: np.ndarray) -> Columns:
        if not len(self.ids):
            raise ValueError("The model has no centres to assign rows to")
        index, d2 = nearest_center(matrix, self.matrix)
        return {"center_id": self.ids[index], "d2": d2}


def assign_clusters(
    df: DataFrame,
    centers: Centers,
    vector_col: str = "vector",
    keep_vector: bool = False,
) -> DataFrame:
    """Add each row's nearest ``center_id`` and its squared distance ``d2``. Also supports streaming DataFrames."""
    broadcast_centers = broadcast_model(df.sparkSession, centers)

    def assign_batches(batches):
        for batch in filter(len, batches):
            yield {
                **columns_of(batch),
                **broadcast_centers.value.nearest(to_matrix(batch[vector_col])),
            }

    passthrough_df = df if keep_vector else df.drop(vector_col)
    assignment_cols = {
        "center_id": lit(None).cast("long"),
        "d2": lit(None).cast("double"),
    }
    return map_batches(
        df, assign_batches, passthrough_df.withColumns(assignment_cols).schema
    )


def cluster_inertia(
    df: DataFrame, centers: Centers, vector_col: str = "vector"
) -> DataFrame:
    """Return each center with its row count ``n``, ``inertia``, ``max_d2`` and the model's ``total_inertia``."""
    cluster_stats = (
        assign_clusters(df.select(vector_col), centers, vector_col)
        .groupBy("center_id")
        .agg(
            count("*").alias("n"),
            F.sum("d2").alias("inertia"),
            F.max("d2").alias("max_d2"),
        )
    )
    return (
        centers.table(df.sparkSession)
        .join(cluster_stats, "center_id", "left")
        .fillna(0, ["n", "inertia"])
        .withColumn("total_inertia", F.sum("inertia").over(Window.partitionBy()))
    )


def cluster_means(df: DataFrame, centers: Centers) -> DataFrame:
    """Assign rows to their nearest center and return the count ``n`` and ``mean`` of each non-empty cluster."""
    assigned = assign_clusters(df.select("vector"), centers, keep_vector=True)
    return assigned.groupBy("center_id").agg(
        count("*").alias("n"), mean_vector("vector").alias("mean")
    )


def update_centroids(
    points: DataFrame, centers: Centers, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run one Lloyd iteration and return each cluster's size ``n``, new ``center`` and distance moved (``shift``).

    Empty clusters have a null ``center`` and ``shift``; each gets a distinct random point's id as ``restart_id``.
    """
    updated_centers = (
        centers.table(points.sparkSession)
        .join(cluster_means(points, centers), "center_id", "left")
        .select(
            "center_id",
            coalesce("n", lit(0)).alias("n"),
            sqrt(squared_distance("mean", "center")).alias("shift"),
            col("mean").alias("center"),
        )
    )
    is_empty = col("n") == 0
    empty_rank = when(
        is_empty, row_number().over(Window.partitionBy(is_empty).orderBy("center_id"))
    )
    random_order = [xxhash64("restart_id", lit(seed)), "restart_id"]
    restart_candidates = (
        points.select(col("id").alias("restart_id"))
        .orderBy(*random_order)
        .limit(len(centers.ids))
        .withColumn("turn", row_number().over(Window.orderBy(*random_order)))
    )
    return (
        updated_centers.withColumn("turn", empty_rank)
        .join(restart_candidates, "turn", "left")
        .drop("turn")
    )


def refit(
    points: DataFrame, centers: Centers, stop: StoppingCriteria = STRICT_CONVERGENCE
) -> Centers:
    """Run k-means on one space's points, starting from ``centers``. Ids and empty clusters' centers are preserved."""
    with VectorBlocks(points) as blocks:
        if not blocks.shapes:
            return centers
        (space,) = blocks.shapes
        start = Start(space, len(centers.ids), 0)
        return Centers(
            centers.ids, lloyd(blocks, {start: centers.matrix}, stop)[start].centers
        )
