"""Browse clustering results: clusters, their members, labels, pages and image files.

``members`` has one row per run and image with its ``cluster``; ``run`` lists the key columns that identify
a run. Cluster sizes can be heavily skewed, so no operator here collects a whole cluster in a single task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from pixflock.functions.text import tidy_path
from pixflock.functions.vectors import mean_vector, squared_distance
from pixflock.names import RUN_KEYS, is_run
from pixflock.operators.skew import join_lookup, top_per_group, with_position
from pixflock.sources.folders import file_size, filter_by_paths
from pixflock.sources.page_index import DEFAULT_PAGE_SIZE, PageIndex, check_page_size
from pixflock.storage import scratch_folder

log = logging.getLogger(__name__)


def assignment_table(
    members: DataFrame, layout: DataFrame | None, join_keys: Sequence[str]
) -> DataFrame:
    """Join members to their 3-D coordinates, if a layout is given. A null ``image_path`` becomes an empty string."""
    assignments = members if layout is None else members.join(layout, list(join_keys))
    return (
        assignments.fillna("", "image_path")
        if "image_path" in assignments.columns
        else assignments
    )


def list_clusters(members: DataFrame, run: Sequence[str] = RUN_KEYS) -> DataFrame:
    """List each run's clusters with their 1-based ``position``, ``n_members``, ``n_labels`` and ``share``."""
    sizes = members.groupBy(*run, "cluster").agg(
        F.count("*").alias("n_members"), count_distinct("label").alias("n_labels")
    )
    run_window = Window.partitionBy(*run)
    position = row_number().over(run_window.orderBy("cluster"))
    share = col("n_members") / F.sum("n_members").over(run_window)
    return sizes.select(
        *run,
        "cluster",
        position.alias("position"),
        "n_members",
        "n_labels",
        share.alias("share"),
    )


def cluster_members(
    members: DataFrame, feature: str, model: str, cluster: int | None = None
) -> DataFrame:
    """Return the rows of one cluster with its ``cluster_size``. Defaults to the run's lowest cluster id.

    If the run or cluster does not exist, log a warning and return an empty DataFrame.
    """
    rows = members.filter(is_run(feature, model))
    if cluster is not None:
        rows = rows.filter(col("cluster") == cluster)
    first_cluster = rows.groupBy("cluster").count().orderBy("cluster").first()
    if first_cluster is None:
        log.warning("There is no run %s/%s, or it has no such cluster", feature, model)
    cluster, size = first_cluster or (None, 0)
    return rows.filter(col("cluster") == lit(cluster)).withColumn(
        "cluster_size", lit(size).cast("long")
    )


def label_distribution(members: DataFrame, run: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Return each cluster's labels with their count ``n``, ``share`` and ``rank`` by descending frequency."""
    counts = (
        members.filter(col("label").isNotNull())
        .groupBy(*run, "cluster", "label")
        .agg(F.count("*").alias("n"))
    )
    cluster_window = Window.partitionBy(*run, "cluster")
    return counts.withColumns(
        {
            "share": col("n") / F.sum("n").over(cluster_window),
            "rank": row_number().over(cluster_window.orderBy(desc("n"), "label")),
        }
    )


def cluster_pages(
    members: DataFrame,
    sort_key: str,
    page_size: int = DEFAULT_PAGE_SIZE,
    run: Sequence[str] = RUN_KEYS,
) -> DataFrame:
    """Paginate each cluster by ``sort_key``, adding ``page``, ``slot``, ``n_members`` and ``n_pages``."""
    check_page_size(page_size)
    return with_position(members, [*run, "cluster"], sort_key).select(
        *members.columns,
        floor(col("position") / page_size).alias("page"),
        (col("position") % page_size).cast("int").alias("slot"),
        col("group_size").alias("n_members"),
        ceil(col("group_size") / page_size).alias("n_pages"),
    )


def cluster_page(
    members: DataFrame,
    sort_key: str,
    page: int,
    page_size: int = DEFAULT_PAGE_SIZE,
    run: Sequence[str] = RUN_KEYS,
) -> DataFrame:
    """Return one page of every cluster in ``members``, clamping ``page`` to each cluster's valid range.

    To fetch several pages, build a :class:`PageIndex` once and query it instead.
    """
    check_page_size(page_size)
    index = PageIndex.build(
        members, scratch_folder(members.sparkSession, "pages"), sort_key, run
    )
    return index.page_of_each(page, page_size)


def attach_images(
    members: DataFrame,
    files: DataFrame,
    key_cols: Sequence[str],
    with_content: bool = False,
) -> DataFrame:
    """Look up each member's ``image_path`` in a file table, adding ``clean_path``, ``found`` and ``size_bytes``.

    ``key_cols`` identify a member and spread rows with the same path across partitions to avoid skew.
    ``with_content`` also adds the file contents.
    """
    if with_content:
        files = filter_by_paths(
            files, members.select(tidy_path(col("image_path")).alias("path"))
        )
    file_lookup = files.select("path", file_size(files).alias("size_bytes"), "content")
    return _join_files(
        members, file_lookup if with_content else file_lookup.drop("content"), key_cols
    )


def gallery_pages(
    records: DataFrame, files: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one row per export, cluster and page, with its ``captions`` and missing image count ``n_missing``."""
    caption = when(col("has_labels"), coalesce("label", lit(""))).otherwise("unknown")
    rows = records.select(
        "path",
        *RUN_KEYS,
        "cluster",
        "record_no",
        caption.alias("caption"),
        "image_path",
    )
    joined = _join_files(rows, files.select("path"), ["path", "record_no"]).drop(
        "image_path", "clean_path"
    )
    return (
        cluster_pages(joined, "record_no", page_size, run=["path"])
        .groupBy("path", *RUN_KEYS, "cluster", "page", "n_members", "n_pages")
        .agg(
            sort_array(collect_list(struct("slot", "caption"))).caption.alias(
                "captions"
            ),
            count_if(~col("found")).cast("int").alias("n_missing"),
        )
    )


def distances_to_means(members: DataFrame, run: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Replace ``vector`` with ``d2``, its squared distance to the cluster mean. Requires an ``id`` column."""
    cluster_keys = [*run, "cluster"]
    means = members.groupBy(*cluster_keys).agg(mean_vector("vector").alias("mean"))
    joined = join_lookup(members, means, cluster_keys, spread_by=["id"])
    return joined.withColumn("d2", squared_distance("vector", "mean")).drop(
        "vector", "mean"
    )


def cluster_representatives(
    members: DataFrame, count: int = DEFAULT_PAGE_SIZE, run: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return the ``count`` members nearest to each cluster's mean, with their ``d2`` and ``rank``."""
    # Round so that floating-point error does not break exact ties, such as in a two-member cluster.
    return top_per_group(
        distances_to_means(members, run),
        [*run, "cluster"],
        [F.round("d2", 9), "id"],
        count,
    )


def _join_files(
    members: DataFrame, file_lookup: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Left-join members to ``file_lookup``, adding ``clean_path``, a ``found`` flag and the file's other columns."""
    rows = members.withColumn("clean_path", tidy_path(col("image_path")))
    file_lookup = file_lookup.withColumnRenamed("path", "clean_path").withColumn(
        "found", lit(True)
    )
    return join_lookup(
        rows, file_lookup, ["clean_path"], spread_by=key_cols, how="left"
    ).fillna(False, "found")
