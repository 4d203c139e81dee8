"""Test helpers for reading a data folder without Spark and comparing rows."""

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from pixflock import queries
from pixflock.bounded import create_small_dataframe


class DataFolder:
    """Runs queries against a data folder and exposes its tables as plain Python values."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, str(path)
        self._results = {}

    def run_all(self):
        """Precompute every query. Small jobs are mostly idle, so running them concurrently is much faster."""
        with ThreadPoolExecutor(4) as pool:
            self._results = {
                query: pool.submit(self._compute, query)
                for query in queries.get_queries_by_name().values()
            }

    def run(self, query):
        table = (
            self._results[query].result()
            if query in self._results
            else self._compute(query)
        )
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    def _compute(self, query):
        return query(self.spark, self.path).toArrow()

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
        ]

    def usable(self, name, width, key="image_id", column="vector"):
        """Return the rows with a valid vector, sorted by key, along with their IDs, matrix, labels and class count."""
        rows_by_id = {
            getattr(row, key): row
            for row in self.table(name)
            if is_usable(getattr(row, column), width)
        }
        ids = sorted(rows_by_id)
        matrix = np.array(
            [getattr(rows_by_id[row_id], column) for row_id in ids], dtype=np.float64
        )
        labels = [rows_by_id[row_id].label for row_id in ids]
        return SimpleNamespace(
            rows=[rows_by_id[row_id] for row_id in ids],
            ids=ids,
            matrix=matrix,
            labels=labels,
            k=class_count(labels),
        )

    @cached_property
    def vectors(self):
        return self.usable("vectors", 32)

    @cached_property
    def descriptors(self):
        return self.usable("descriptors", 384)

    @cached_property
    def centers(self):
        rows = sorted(self.table("stored_centers"), key=lambda row: row.center_id)
        return SimpleNamespace(
            ids=[row.center_id for row in rows],
            matrix=np.array([row.center for row in rows]),
        )

    @cached_property
    def photos(self):
        """The valid photos, keyed and sorted by ID, each with its pixel array in ``picture``."""
        valid_photos = {}
        for row in sorted(self.table("photos"), key=lambda row: row.photo_id):
            shape = (row.height or 0, row.width or 0, 3)
            if (
                row.channels == 3
                and min(shape) > 0
                and len(row.pixels or b"") == math.prod(shape)
            ):
                row.picture = np.frombuffer(row.pixels, np.uint8).reshape(shape)
                valid_photos[row.photo_id] = row
        return valid_photos

    @cached_property
    def weights(self):
        return {
            row.tensor: np.array(row.weights).reshape(row.shape)
            for row in self.table("net_weights")
        }


def collect_rows(df):
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def is_usable(vector, width):
    return (
        vector is not None
        and len(vector) == width
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def class_count(labels):
    return max(1, len(set(labels) - {None}))


def column(rows, name):
    return np.array([getattr(row, name) for row in rows])


def group_rows(rows, *names):
    groups = defaultdict(list)
    for row in rows:
        key = tuple(getattr(row, name) for name in names)
        groups[key if len(names) > 1 else key[0]].append(row)
    return dict(groups)


def order_by_ids(rows, key, ids):
    """Return the rows in the order of ``ids``, asserting that there is exactly one row per ID."""
    assert sorted(getattr(row, key) for row in rows) == sorted(ids)
    rows_by_id = {getattr(row, key): row for row in rows}
    return [rows_by_id[row_id] for row_id in ids]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections of rows are equal as multisets, comparing floats within ``tolerance``."""

    def sort_rows(rows):
        rows = [
            (
                tuple(vars(row).values())
                if isinstance(row, SimpleNamespace)
                else tuple(row)
            )
            for row in rows
        ]
        rows.sort(
            key=lambda row: [
                f"{value:.5f}" for value in row if isinstance(value, float)
            ]
        )
        return sorted(
            rows,
            key=lambda row: [
                str(value) for value in row if not isinstance(value, (float, list))
            ],
        )

    def values_match(left, right):
        if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
            return len(left) == len(right) and all(map(values_match, left, right))
        if isinstance(left, float) and right is not None:
            return (
                math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance)
                or math.isnan(left)
                and math.isnan(right)
            )
        return left == right

    assert len(actual) == len(expected)
    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert values_match(left, right), f"{left} != {right}"


def assert_close(actual, expected, tolerance=1e-9):
    np.testing.assert_allclose(actual, expected, rtol=0, atol=tolerance)


def make_point_table(spark, matrix, space="vectors", ids=None, partitions=3):
    """Create a point table from the rows of a matrix, or from scalars treated as 1-D points."""
    matrix = np.asarray(matrix, dtype=np.float64)
    rows = zip(
        [space] * len(matrix),
        range(len(matrix)) if ids is None else ids,
        matrix.reshape(len(matrix), -1),
    )
    return create_small_dataframe(
        spark, rows, "space string, id bigint, vector array<double>"
    ).repartition(partitions)


def make_image_table(spark, *images):
    """Create an image table with IDs starting at 0. Grayscale images are expanded to three identical channels."""
    rgb_images = [
        np.broadcast_to(np.atleast_3d(np.uint8(image)), (*np.shape(image)[:2], 3))
        for image in images
    ]
    rows = [
        (image_id, *image.shape, image.tobytes())
        for image_id, image in enumerate(rgb_images)
    ]
    return create_small_dataframe(
        spark, rows, "id bigint, height int, width int, channels int, pixels binary"
    )


def make_blobs(sizes, width, spread=0.1, seed=0):
    """Generate points around well-separated centers and return them with their true cluster labels."""
    rng = np.random.default_rng(seed)
    labels = rng.permutation(np.repeat(range(len(sizes)), sizes))
    centers = 5 * rng.standard_normal((len(sizes), width))
    return centers[labels] + spread * rng.standard_normal((len(labels), width)), labels


def get_file_mtimes(folder):
    """Return the modification time of every file under a folder, for detecting rewrites."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, name, value):
    """Temporarily override a Spark configuration value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder
