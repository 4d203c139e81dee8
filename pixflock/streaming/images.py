"""Streaming ingestion of image files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from pixflock.sources.decoder import DEFAULT_FORMATS
from pixflock.sources.folders import stream_folder
from pixflock.sources.image_files import (
    IMAGE_SCHEMA,
    decode_images,
    is_loaded,
    loaded_images,
    orient_images,
    skipped_files,
)
from pixflock.sources.keyed_table import KeyedTable
from pixflock.streaming.batches import for_each_batch, read_batches, start, write_batch

_COUNT_COLUMNS = ("n_images", "n_unreadable", "n_pixels")


def ingest_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    files_per_batch: int = 10_000,
    formats: Sequence[str] = DEFAULT_FORMATS,
    max_pixels: int | None = None,
) -> None:
    """Ingest or record as skipped every file added to ``folder`` since the last call, then return.

    Intended to run on a schedule. Each file is processed exactly once, including old, hidden and empty files.
    """
    files = stream_folder(spark, folder, f"{output}/listed", files_per_batch)
    writer = ingest_images(files, output, formats, max_pixels).trigger(
        availableNow=True
    )
    start(spark, writer, spark.sparkContext.defaultParallelism).awaitTermination()


def ingest_images(
    files: DataFrame,
    output: str,
    formats: Sequence[str] = DEFAULT_FORMATS,
    max_pixels: int | None = None,
) -> DataStreamWriter:
    """Append orientation-corrected RGB images to the image table, record skipped files, and update class totals."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(loaded_images(batch_df), f"{output}/images", batch_id)
        write_batch(
            skipped_files(batch_df), f"{output}/rejected/skipped_files", batch_id
        )
        totals = _class_totals_table(batch_df.sparkSession, output)
        increments_df = batch_df.filter(col("label").isNotNull()).select(
            "label",
            is_loaded().cast("long").alias("n_images"),
            (~is_loaded()).cast("long").alias("n_unreadable"),
            coalesce(col("height").cast("long") * col("width"), lit(0)).alias(
                "n_pixels"
            ),
            col("modified_at").alias("last_modified"),
            lit(batch_id).cast("long").alias("batch"),
        )
        # The upsert is idempotent: a total that includes this batch has its ID, so a replay cannot overwrite it.
        sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        max_exprs = [F.max(name).alias(name) for name in ("last_modified", "batch")]
        totals.merge(
            increments_df.unionByName(totals.read())
            .groupBy("label")
            .agg(*sum_exprs, *max_exprs)
        )

    return for_each_batch(
        orient_images(decode_images(files, formats, max_pixels)), output, process_batch
    )


def read_ingested_images(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/images", IMAGE_SCHEMA)


def class_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the running ``n_images``, ``n_unreadable``, ``n_pixels`` and ``last_modified`` for each class."""
    return _class_totals_table(spark, output).read().drop("batch")


def _class_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = f"label string, {count_fields}, last_modified timestamp, batch bigint"
    return KeyedTable(
        spark, f"{output}/class_totals", schema, key=["label"], order=["batch"]
    )
