"""Package runs and their images into a self-contained, portable folder that can be browsed anywhere.

A bundle is a regular output folder with the images stored under ``images/``. Its assignments reference them by
paths relative to the bundle, so the bundle also serves as its own dataset folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    greatest,
    left,
    lit,
    lower,
    md5,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    when,
)

from pixflock.bounded import collect_bounded, create_small_dataframe
from pixflock.names import RUN_KEYS
from pixflock.operators.browse import DEFAULT_PAGE_SIZE, attach_images, cluster_pages
from pixflock.operators.skew import join_lookup
from pixflock.session import concurrent_jobs
from pixflock.sources.folders import filter_by_paths, read_folder, write_files
from pixflock.sources.image_files import dataset_files
from pixflock.sources.result_store import MAX_RUNS, ResultStore
from pixflock.storage import list_folder, write_scratch_table, set_aside

PART_ROWS = 1_000_000
IMAGES_PREFIX = "images/"


def write_bundle(
    assignments: DataFrame,
    dataset: str | DataFrame,
    folder: str,
    part_rows: int = PART_ROWS,
) -> ResultStore:
    """Write the runs in ``assignments``, and the ``dataset`` files they reference, to a new ``folder``.

    Each file is copied once, even if it is not a readable image. Members whose file is missing remain in their
    runs with a null path, and are listed under ``rejected/missing_images``. A multi-page run is stored in
    at least two parts, of at most ``part_rows`` rows each. Runs are marked finished only after all writes complete.
    """
    spark = assignments.sparkSession
    store = ResultStore(assignments.sparkSession, folder)
    if list_folder(spark, folder):
        raise FileExistsError(
            f"A bundle needs a folder of its own, but {folder} is not empty"
        )
    files = dataset_files(spark, dataset)
    members = assignments.withColumns({name: lower(name) for name in RUN_KEYS})
    members = write_scratch_table(
        attach_images(members, files, [*RUN_KEYS, "image_id"]), "members"
    )

    is_multi_page = (count("*") > DEFAULT_PAGE_SIZE) | (
        F.min("cluster") < F.max("cluster")
    )
    n_parts = greatest(ceil(count("*") / part_rows), 1 + is_multi_page.cast("int"))
    runs = collect_bounded(
        members.groupBy(*RUN_KEYS).agg(n_parts.alias("n_parts")), MAX_RUNS, "runs"
    )
    output_rows = members.join(
        broadcast(
            create_small_dataframe(
                spark, runs, "feature string, model string, n_parts int"
            )
        ),
        list(RUN_KEYS),
    )
    output_rows = output_rows.withColumn(
        "image_path", when(col("found"), bundled_path(col("clean_path")))
    )
    referenced_files = filter_by_paths(
        files, members.filter("found").select(col("clean_path").alias("path"))
    )

    with concurrent_jobs(spark) as submit:
        submit(
            write_files,
            referenced_files.withColumn("path", bundled_path(col("path"))),
            folder,
        )
        submit(
            store.write_assignments_in_parts,
            output_rows,
            max((run.n_parts for run in runs), default=1),
        )
        submit(
            set_aside,
            members.filter("NOT found").select(*RUN_KEYS, "image_id", "image_path"),
            folder,
            "missing_images",
        )
    store.record([run[:2] for run in runs], attempt=1, finished=True)
    return store


def bundled_path(path: Column) -> Column:
    """Map a dataset file path to its path in the bundle. Hashed names are valid and unique on any file system."""
    path_hash = sha2(path, 256)
    extension = regexp_extract(path, r"(\.[A-Za-z0-9]{1,5})\z", 1)
    return concat(
        lit(IMAGES_PREFIX),
        left(path_hash, lit(2)),
        lit("/"),
        path_hash,
        lower(extension),
    )


def bundle_pages(
    spark: SparkSession, folder: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Build all gallery pages of a bundle, reading only from its folder.

    Each page lists its ``image_ids`` and their ``file_md5s``. Missing files have an empty checksum and are
    counted in ``n_missing``.
    """
    images = read_folder(spark, folder).filter(col("path").startswith(IMAGES_PREFIX))
    digests = images.select(
        col("path").alias("image_path"), md5("content").alias("md5")
    )
    members = (
        ResultStore(spark, folder)
        .assignments()
        .select(*RUN_KEYS, "cluster", "image_id", "image_path")
    )
    members = join_lookup(
        members, digests, ["image_path"], spread_by=["image_id"], how="left"
    ).fillna("", "md5")
    page_items = sort_array(collect_list(struct("slot", "image_id", "md5")))
    pages = cluster_pages(members.drop("image_path"), "image_id", page_size)
    return pages.groupBy(*RUN_KEYS, "cluster", "page", "n_members").agg(
        page_items.image_id.alias("image_ids"),
        page_items.md5.alias("file_md5s"),
        count_if(col("md5") == "").cast("int").alias("n_missing"),
    )
