"""A pagination index over cluster members that makes the cost of a page independent of cluster size.

Members are sorted once by run, cluster and key, then written to Parquet. A sparse index stores the first and last key
of each block (``stretch``) of members. The block size is a multiple of every page size, so a page needs one index
lookup and one key range filter pushed down to the member files. Neither depends on file boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, least, lit, row_number

from pixflock.names import RUN_KEYS
from pixflock.operators.skew import join_lookup
from pixflock.storage import latest_version, next_version, write_bytes

PAGE_SIZES = (6, 9, 12, 15)
DEFAULT_PAGE_SIZE = 9
INDEX_BLOCK_SIZE = math.lcm(*PAGE_SIZES)


def check_page_size(page_size: int) -> None:
    if page_size not in PAGE_SIZES:
        raise ValueError(f"page_size must be one of {PAGE_SIZES}")


@dataclass(frozen=True)
class PageIndex:
    """Sorted cluster members and their block index.

    ``stretches`` has one row per run, ``cluster`` and block (``stretch``), with ``first_key``, ``last_key`` and the
    cluster's ``n_members``. The ``run`` columns identify a run. ``key`` is the sort key, unique within a cluster.
    """

    members: DataFrame
    stretches: DataFrame
    key: str
    run: Sequence[str] = RUN_KEYS

    @classmethod
    def build(
        cls,
        members: DataFrame,
        folder: str,
        key: str,
        run_cols: Sequence[str] = RUN_KEYS,
    ) -> PageIndex:
        """Write the members and their index as the next version in ``folder``."""
        spark = members.sparkSession
        cluster_cols = [*run_cols, "cluster"]
        path = next_version(spark, folder)
        members.orderBy(*cluster_cols, key).write.parquet(f"{path}/members")
        stored_members = spark.read.schema(members.schema).parquet(f"{path}/members")
        blocks = _build_index_blocks(stored_members, cluster_cols, key)
        blocks.sortWithinPartitions(*cluster_cols, "stretch").write.parquet(
            f"{path}/stretches"
        )
        write_bytes(spark, f"{path}/_SUCCESS", b"")
        return cls(
            stored_members,
            spark.read.schema(blocks.schema).parquet(f"{path}/stretches"),
            key,
            run_cols,
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        key: str,
        run_cols: Sequence[str] = RUN_KEYS,
    ) -> PageIndex | None:
        """Load the latest complete index in ``folder``, or return ``None`` if there is none."""
        path = latest_version(spark, folder)
        return path and cls(
            spark.read.parquet(f"{path}/members"),
            spark.read.parquet(f"{path}/stretches"),
            key,
            run_cols,
        )

    def clusters(self) -> DataFrame:
        """Return each run's clusters with their ``n_members``, reading only the index."""
        return self.stretches.filter(col("stretch") == 0).select(
            *self.run, "cluster", "n_members"
        )

    def page(
        self,
        run_values: Sequence,
        cluster: int,
        page: int,
        page_size: int = DEFAULT_PAGE_SIZE,
    ) -> DataFrame:
        """Return one page of a cluster's members, with ``page``, ``slot``, ``n_members`` and ``n_pages``.

        The page number is clamped to the valid range. An unknown run or cluster returns no rows.
        """
        cluster_filter = col("cluster") == lit(cluster)
        for name, value in zip(self.run, run_values, strict=True):
            cluster_filter &= col(name) == value
        block = self._holding(
            self.stretches.filter(cluster_filter), page, page_size
        ).drop(*self.run, "cluster")
        block_row = block.first() or dict.fromkeys(block.columns)
        literals = {
            field.name: lit(block_row[field.name]).cast(field.dataType)
            for field in block.schema
        }
        block_members = self.members.filter(
            cluster_filter
            & col(self.key).between(literals["first_key"], literals["last_key"])
        )
        return self._cut(block_members.withColumns(literals), page, page_size)

    def page_of_each(self, page: int, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
        """Return the given page of every cluster, as in :meth:`page`. Only one block per cluster is shuffled."""
        blocks = self._holding(self.stretches, page, page_size)
        joined = join_lookup(
            self.members, blocks, [*self.run, "cluster"], spread_by=[self.key]
        )
        in_key_range = col(self.key).between(col("first_key"), col("last_key"))
        return self._cut(joined.filter(in_key_range), page, page_size)

    @staticmethod
    def _holding(blocks: DataFrame, page: int, page_size: int) -> DataFrame:
        check_page_size(page_size)
        return blocks.filter(
            col("stretch")
            == floor(_clamp_page(page, page_size) * page_size / INDEX_BLOCK_SIZE)
        )

    def _cut(self, block_members: DataFrame, page: int, page_size: int) -> DataFrame:
        index_in_block = (
            row_number().over(
                Window.partitionBy(*self.run, "cluster").orderBy(self.key)
            )
            - 1
        )
        slot = (
            col("stretch") * INDEX_BLOCK_SIZE + index_in_block - col("page") * page_size
        )
        with_slots = block_members.withColumn(
            "page", _clamp_page(page, page_size)
        ).withColumn("slot", slot.cast("int"))
        n_pages = ceil(col("n_members") / page_size).alias("n_pages")
        page_members = with_slots.filter(col("slot").between(0, page_size - 1))
        return page_members.select(
            *self.members.columns, "page", "slot", "n_members", n_pages
        )


def _clamp_page(page: int, page_size: int) -> Column:
    return least(lit(max(page, 0)), ceil(col("n_members") / page_size) - 1)


def _build_index_blocks(
    stored_members: DataFrame, cluster_cols: Sequence[str], key: str
) -> DataFrame:
    """Assign members to blocks and compute each block's key range.

    A member's position is derived from its row index in its sorted file and the cluster's row counts in earlier files.
    """
    rows = stored_members.select(
        *cluster_cols,
        key,
        col("_metadata.file_name").alias("_file"),
        "_metadata.row_index",
    )
    file_stats = rows.groupBy(*cluster_cols, "_file").agg(
        count("*"), F.min("row_index"), F.min(key)
    )
    file_stats = file_stats.toDF(
        *cluster_cols, "_file", "_count", "_first_row", "_first_key"
    )
    cluster_window = Window.partitionBy(*cluster_cols)
    row_offset = (
        F.sum("_count").over(cluster_window.orderBy("_first_key"))
        - col("_count")
        - col("_first_row")
    )
    offsets = file_stats.select(
        *cluster_cols,
        "_file",
        row_offset.alias("_shift"),
        F.sum("_count").over(cluster_window).alias("n_members"),
    )
    block_id = floor((col("row_index") + col("_shift")) / INDEX_BLOCK_SIZE).alias(
        "stretch"
    )
    joined = join_lookup(rows, offsets, [*cluster_cols, "_file"], spread_by=["_file"])
    key_bounds = F.min(key).alias("first_key"), F.max(key).alias("last_key")
    return joined.groupBy(*cluster_cols, block_id, "n_members").agg(*key_bounds)
