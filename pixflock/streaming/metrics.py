"""Streaming leaderboard of the latest scores per feature and model, updated as result files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, try_element_at
from pyspark.sql.streaming import DataStreamWriter

from pixflock.names import RUN_KEYS
from pixflock.sources.keyed_table import KeyedTable
from pixflock.sources.result_files import read_metrics
from pixflock.streaming.batches import for_each_batch

LEADERBOARD_METRICS = ("ari", "ami", "silhouette", "v_measure")


def track_metrics(files: DataFrame, output: str) -> DataStreamWriter:
    """Count the valid metric files for each run and upsert the scores from the most recently modified one."""
    score_columns = [
        try_element_at("scores", lit(name)).alias(name) for name in LEADERBOARD_METRICS
    ]
    latest = F.max(struct("modified_at", "path", *score_columns))
    runs_df = (
        read_metrics(files)
        .groupBy(*RUN_KEYS)
        .agg(count("*").alias("n_files"), latest.alias("newest"))
    )

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        _leaderboard_table(updates_df.sparkSession, output).merge(updates_df)

    return for_each_batch(
        runs_df.select(*RUN_KEYS, "n_files", "newest.*"),
        output,
        upsert_batch,
        mode="update",
    )


def read_latest_metrics(spark: SparkSession, output: str) -> DataFrame:
    return _leaderboard_table(spark, output).read()


def _leaderboard_table(spark: SparkSession, output: str) -> KeyedTable:
    score_fields = ", ".join(f"{name} double" for name in LEADERBOARD_METRICS)
    schema = f"feature string, model string, n_files bigint, path string, modified_at timestamp, {score_fields}"
    return KeyedTable(spark, f"{output}/board", schema, key=RUN_KEYS, order=["n_files"])
