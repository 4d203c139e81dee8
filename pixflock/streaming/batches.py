"""Shared streaming utilities: restartable micro-batch sinks and log replay.

Each job takes a streaming DataFrame and an output folder, and returns a writer; set a trigger and pass it to
:func:`start`. Sinks are idempotent per batch, so a job restarted with the same output folder
resumes without losing or duplicating rows.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pixflock.session import ship_package
from pixflock.sources.folders import ANY_FILE_AGE
from pixflock.storage import cached, read_or_empty, dynamic_overwrite_writer
from pixflock.tasks import task_count

BATCH_BYTES = 32 << 30
STATE_ROWS_PER_PARTITION = 5_000_000

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession, folder: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``folder`` in size-limited micro-batches, regardless of file age."""
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, **ANY_FILE_AGE)
        .parquet(folder)
    )


def for_each_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that caches each batch and passes it to ``process_batch``, checkpointing under ``output``."""
    # Ship the package first: files added inside a stream are visible only to that stream's session.
    ship_package(stream.sparkSession)

    def process_with_cache(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output}/progress")
        .foreachBatch(process_with_cache)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int
) -> StreamingQuery:
    """Start a query with an off-heap RocksDB state store split into ``state_partitions`` partitions.

    Spark reads the provider and partition count from the session on first start and fixes them in the checkpoint,
    so the session settings are overridden only during startup.
    """
    settings = {
        **_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": state_partitions,
    }
    with _start_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            _apply_settings(spark, settings)
            return writer.start()
        finally:
            _apply_settings(spark, previous_settings)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Append a batch to a table idempotently, as its own partition that is overwritten on retry."""
    dynamic_overwrite_writer(df.withColumn("batch", lit(batch_id)), ["batch"]).parquet(
        folder
    )


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all rows written by :func:`write_batch`."""
    return read_or_empty(spark, folder, f"{schema}, batch bigint").drop("batch")


def split_log_by_time(
    log_df: DataFrame, timestamp_column: str, count: int
) -> list[DataFrame]:
    """Split a stored log into up to ``count`` consecutive time ranges with roughly equal row counts."""
    timestamp_micros = unix_micros(timestamp_column)
    quantiles = [i / count for i in range(1, count)]
    boundaries = (
        sorted(
            set(
                log_df.agg(percentile_approx(timestamp_micros, quantiles)).first()[0]
                or []
            )
        )
        if quantiles
        else []
    )
    lower_filters = [
        lit(True),
        *(timestamp_micros > boundary for boundary in boundaries),
    ]
    upper_filters = [
        *(timestamp_micros <= boundary for boundary in boundaries),
        lit(True),
    ]
    return [
        log_df.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def replay(
    log_df: DataFrame,
    timestamp_column: str,
    landing_folder: str,
    job: Callable[[DataFrame], DataStreamWriter],
    count: int = 3,
) -> None:
    """Backfill a streaming job from a stored log.

    The log is written to ``landing_folder`` in up to ``count`` chunks. After each, the job resumes from its
    checkpoint, processes the available data and stops, as it would under a scheduler.
    """
    spark, writer = log_df.sparkSession, None
    state_partitions = task_count(
        spark, log_df.count(), least=2500, most=STATE_ROWS_PER_PARTITION
    )
    for chunk in split_log_by_time(log_df, timestamp_column, count):
        chunk.write.mode("append").parquet(landing_folder)
        writer = writer or job(
            read_stream(spark, landing_folder, log_df.schema.toDDL())
        ).trigger(availableNow=True)
        start(spark, writer, state_partitions).awaitTermination()


def _apply_settings(spark: SparkSession, settings: Mapping[str, object]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
