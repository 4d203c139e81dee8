"""Test queries on small tables against hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from pixflock.bounded import create_small_dataframe
from pixflock.queries import browsing, exports, streams, vectors
from pixflock.sources.tables import SCHEMAS
from tests.helpers import DataFolder, assert_same_rows


def at(x):
    """Return a 32-dimensional vector with ``x`` as its first coordinate and zeros elsewhere."""
    return [float(x)] + [0.0] * 31


def day(day_of_month):
    return datetime(2025, 3, day_of_month, 12, tzinfo=UTC)


def run(model, clusters):
    members = enumerate(zip(LABELS, clusters), 1)
    return [
        (image_id, "hog", model, 0.0, 0.0, 0.0, label, cluster, "")
        for image_id, (label, cluster) in members
    ]


LABELS = ["b", "B", "b", None]
# (change_id, image_id, deleted, label, vector, changed_at, logged_at)
CHANGES = [
    (1, 1, False, "x", at(9), day(2), day(2)),
    (2, 2, True, None, None, day(2), day(3)),
    (3, 7, False, "y", at(5), day(2), day(4)),
    (4, 2, False, "x", at(1), day(1), day(5)),
    (5, 3, False, "x", [1.0], day(3), day(6)),
    (6, 7, False, None, at(12), day(2), day(7)),
    (1, 1, False, "x", at(9), day(2), day(2)),
]
TABLES = {
    "vectors": [
        (image_id, label, "test", at(x))
        for image_id, label, x in zip(range(1, 5), LABELS, (0, 1, 5, 9))
    ]
    + [(5, "", "test", None)],
    "assignments": run("kmeans", [0, 0, 0, 7]) * 2
    + run("spectral", [1, 1, 0, 0])
    + run("ward", [3, 3, 3, 2]),
    "vector_changes": CHANGES,
    "stored_centers": [(20, at(0), [1.0] * 32, 1.0), (10, at(10), [1.0] * 32, 1.0)],
    "result_files": [
        ("out/save_clustering__hog__kmeans.csv", day(1), "x"),
        ("out/SAVE_METRIC__HOG__KMEANS.CSV", day(1), "x"),
        ("out/sweep_silhouette__hog__kmeans.json", day(1), "x"),
        ("out/save_metric__sift__kmeans.csv", day(1), "x"),
        ("out/save_metric__glcm__kmeans.csv", day(1), ""),
        ("stray.txt", day(1), "x"),
    ],
}


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tiny")
    for name, rows in TABLES.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{path}/{name}.parquet"
        )
    return DataFolder(spark, path)


def test_cluster_representatives(tiny):
    """The centroids are at 2 and 9 for k-means, and at 0.5 and 7 for spectral clustering."""
    rows = [
        row for row in tiny.run(browsing.cluster_representatives) if row.model != "ward"
    ]
    assert_same_rows(
        [(row.model, row.cluster, row.rank, row.image_id, row.d2) for row in rows],
        [
            ("kmeans", 0, 1, 2, 1.0),
            ("kmeans", 0, 2, 1, 4.0),
            ("kmeans", 0, 3, 3, 9.0),
            ("kmeans", 7, 1, 4, 0.0),
        ]
        + [("spectral", 1, 1, 1, 0.25), ("spectral", 1, 2, 2, 0.25)]
        + [("spectral", 0, 1, 3, 4.0), ("spectral", 0, 2, 4, 4.0)],
    )


def test_encode_labels(tiny):
    expected = [(1, "b", 2), (2, "B", 1), (3, "b", 2), (4, None, None), (5, "", 0)]
    assert_same_rows(tiny.run(vectors.encode_labels), expected)


def test_list_clusters(tiny):
    rows = [row for row in tiny.run(browsing.list_clusters) if row.model == "kmeans"]
    assert_same_rows(
        rows, [("hog", "kmeans", 0, 1, 3, 2, 0.75), ("hog", "kmeans", 7, 2, 1, 0, 0.25)]
    )


def test_unfinished_runs(tiny):
    rows = tiny.run(exports.unfinished_runs)
    assert len(rows) == 23 and ("hog", "kmeans") not in {
        (row.feature, row.model) for row in rows
    }
    partial_runs = [row for row in rows if row.status != "missing"]
    assert_same_rows(
        partial_runs, [("out", "sift", "kmeans", False, False, True, "partial")]
    )


def test_merge_vector_changes(tiny):
    """Ignore a stale update after a delete (image 2) and an invalid one (3); break ties by highest change_id (7)."""
    expected = [
        (1, "x", at(9), 1),
        (3, "b", at(5), None),
        (4, None, at(9), None),
        (7, None, at(12), 6),
    ]
    assert_same_rows(tiny.run(vectors.merge_vector_changes), expected)


def test_stream_assign_clusters(tiny):
    """Change 3 is equidistant from both centroids, so it is assigned to the lower center_id."""
    rows = [
        (row.change_id, row.center_id, row.d2)
        for row in tiny.run(streams.stream_assign_clusters)
    ]
    assert_same_rows(rows, [(1, 10, 1.0), (3, 10, 25.0), (4, 20, 1.0), (6, 10, 4.0)])


def test_stream_current_clusters(tiny):
    assert_same_rows(
        tiny.run(streams.stream_current_clusters), [(1, 1, "x", 10), (7, 6, None, 10)]
    )


def test_stream_daily_scores(tiny):
    """On the second day two labels share one cluster, so completeness is 1 and homogeneity is 0."""
    expected = [
        (date(2025, 3, 1), 1, 1.0, 1, 1.0, 1.0, 1.0),
        (date(2025, 3, 2), 3, 10.0, 2, 0.0, 1.0, 0.0),
    ]
    assert_same_rows(tiny.run(streams.stream_daily_scores), expected)
