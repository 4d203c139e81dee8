import json

import pytest

from pixflock.bounded import create_small_dataframe
from pixflock.sources.keyed_table import KeyedTable
from pixflock.sources.result_store import ResultStore
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    get_executed_plan,
    write_files,
)

ENTRY_SCHEMA = "key string, version int, value string"


@pytest.fixture
def store(spark, tmp_path):
    return ResultStore(spark, str(tmp_path / "new/output"))


def assignments(spark, feature, labels):
    rows = [
        (feature, "KMeans", image_id, label) for image_id, label in enumerate(labels)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, model string, image_id bigint, label string"
    )


def test_write_overwrites_only_matching_run_partition(spark, store):
    store.write_assignments(
        assignments(spark, "hog", "abc").union(assignments(spark, "sift", "de"))
    )
    sift_mtimes = get_file_mtimes(f"{store.folder}/assignments/feature=sift")
    store.write_assignments(assignments(spark, "HOG", "z"))
    assert sorted(row.label for row in store.assignments().collect()) == ["d", "e", "z"]
    assert (
        sift_mtimes
        and get_file_mtimes(f"{store.folder}/assignments/feature=sift") == sift_mtimes
    )


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, store):
    labels = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#a",
        "null",
        "\t",
        "é\U0001f35e",
    ]
    labels += ["a\0b", "\0", "\ufeff", "\u2028"]
    store.write_assignments(assignments(spark, "hog", labels))
    assert [
        row.label for row in store.assignments().orderBy("image_id").collect()
    ] == labels


def test_reading_single_run_uses_partition_pruning(spark, store, caplog):
    store.write_assignments(assignments(spark, "hog", "abc"))
    assert (
        "= hog)"
        in get_executed_plan(store.assignments("HOG", "kmeans")).partition(
            "PartitionFilters"
        )[2]
    )
    assert (
        store.assignments("hog", "spectral").count() == 0
        and "no run hog/spectral" in caplog.text
    )


def test_sweeps_are_stored_as_json_and_read_in_numeric_order(spark, store, tmp_path):
    assert store.sweeps().count() == 0
    schema = "feature string, model string, k int, silhouette double"
    run = ("hog", "kmeans")
    store.write_sweeps(
        create_small_dataframe(
            spark, [(*run, 10, 1e-5), (*run, 5, 0.1 + 0.2), (*run, 25, -0.5)], schema
        ),
        [run],
    )
    (part_file,) = (tmp_path / "new/output/sweeps").rglob("part-*")
    assert json.loads(part_file.read_text()) == {"5": 0.1 + 0.2, "10": 1e-5, "25": -0.5}

    # Synthetic sweep file with deliberately truncated JSON.
    write_files(
        tmp_path / "new/output/sweeps",
        {"feature=sift/model=kmeans/cut.txt": b'{"5": 0.'},
    )
    assert_same_rows(
        store.sweeps().collect(),
        [(*run, 5, 1, 0.1 + 0.2), (*run, 10, 2, 1e-5), (*run, 25, 3, -0.5)],
        0,
    )
    store.write_sweeps(create_small_dataframe(spark, [], schema), [run])
    assert store.sweeps().count() == 0


@pytest.mark.parametrize("small_bytes", [0, 10**9])
def test_merge_keeps_highest_version_regardless_of_arrival_order(
    spark, tmp_path, small_bytes
):
    table = KeyedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["key"], ["version"], small_bytes
    )
    assert table.read().count() == 0
    batches = [
        [("a", 2, "x"), ("b", 1, "x")],
        [("a", 1, "late"), ("b", 3, None), ("b", 2, "y"), ("c", 1, "new")],
    ]
    for batch in batches + batches[:1]:
        table.merge(create_small_dataframe(spark, batch, ENTRY_SCHEMA))
    assert_same_rows(
        table.read().collect(), [("a", 2, "x"), ("b", 3, None), ("c", 1, "new")]
    )
    assert (tmp_path / "version=2").exists() == (small_bytes == 0)


def test_read_ignores_partially_written_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"], ["version"])
    table.merge(create_small_dataframe(spark, [("a", 1, "x")], ENTRY_SCHEMA))
    write_files(tmp_path, {"version=2/part-0.parquet": b"PAR1"})
    assert table.read().collect() == [("a", 1, "x")]
