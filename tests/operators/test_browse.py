import pytest
from pyspark.sql.functions import col, lit

from pixflock.operators import browse
from pixflock.queries import browsing, inputs
from tests.helpers import get_executed_plan


@pytest.fixture
def members(spark):
    """Return the members of a single run with two clusters, of 20 and 2 images."""
    run_columns = [lit("hog").alias("feature"), lit("kmeans").alias("model")]
    return spark.range(22).select(
        *run_columns, "id", (col("id") >= 20).cast("int").alias("cluster")
    )


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    ("page", "size", "ids"),
    [
        (-3, 9, range(9)),
        (1, 6, range(6, 12)),
        (99, 9, [18, 19]),
        (1, 15, range(15, 20)),
    ],
)
def test_out_of_range_page_is_clamped(members, page, size, ids):
    assert collect_sorted_ids(browse.cluster_page(members, "id", page, size)) == [
        *ids,
        20,
        21,
    ]


def test_unsupported_page_size_raises(members):
    with pytest.raises(ValueError, match="page_size"):
        browse.cluster_pages(members, "id", 10)


def test_cluster_members_filters_by_run_and_cluster(members, caplog):
    assert collect_sorted_ids(browse.cluster_members(members, "HOG", "KMeans", 1)) == [
        20,
        21,
    ]
    assert collect_sorted_ids(browse.cluster_members(members, "hog", "spectral")) == []
    assert "no run hog/spectral" in caplog.text


def test_run_filter_is_pushed_down_to_scan(spark, built):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(browsing.cluster_members(spark, built.path))
    assert "EqualTo(feature,resnet50)" in plan and "EqualTo(cluster,3)" in plan


def test_attach_images_includes_content_of_matched_files(spark, built):
    content_by_path = {file.path: file.content for file in built.table("image_files")}
    assignments_df = inputs.assignments(spark, built.path, "image_path")
    files_df = inputs.image_files(spark, built.path)
    joined_rows = browse.attach_images(
        assignments_df, files_df, ["image_id"], with_content=True
    ).collect()
    assert len(joined_rows) == assignments_df.count() and any(
        row.found for row in joined_rows
    )
    assert all(
        row.content == content_by_path.get(row.clean_path) for row in joined_rows
    )
