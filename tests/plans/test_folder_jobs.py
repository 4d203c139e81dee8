"""Integration tests for run bundling, incremental refresh and unlabelled clustering on real folders."""

import hashlib
import os
import shutil

import numpy as np
import pytest

from pixflock.__main__ import main
from pixflock.bounded import create_small_dataframe
from pixflock.plans import exports
from pixflock.plans.bundle import bundle_pages, write_bundle
from pixflock.plans.refresh import IncrementalClusterStore
from pixflock.sources.result_files import result_files
from pixflock.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, get_file_mtimes, write_files
from tests.picture_files import png


def picture(min_intensity, seed):
    """Generate a random-noise PNG with values in ``[min_intensity, min_intensity + 60)``."""
    return png(
        np.random.default_rng(seed).integers(
            min_intensity, min_intensity + 60, (12, 12, 3)
        )
    )


def test_copied_bundle_can_be_browsed_and_published_without_source_dataset(
    spark, tmp_path
):
    contents = {
        "a/1.PNG": b"same",
        "a/2.png": b"same",
        "_b/empty": b"",
        "a/unused": b"other",
    }
    paths = ["a/1.PNG", "./a//2.png", "_b/empty", "a/gone", None]
    rows = [
        (i, "HOG", "kmeans", 0.0, 0.0, 0.0, "a", 0, paths[i % 5]) for i in range(20)
    ]
    rows.append((0, "glcm", "kmeans", 0.0, 0.0, 0.0, None, 3, paths[0]))
    assignments = create_small_dataframe(spark, rows, SCHEMAS["assignments"])
    output_dir = tmp_path / "made"
    write_bundle(
        assignments,
        str(write_files(tmp_path / "data", contents)),
        str(output_dir),
        part_rows=7,
    )
    with pytest.raises(FileExistsError):
        write_bundle(assignments, str(tmp_path / "data"), str(output_dir))

    bundle = shutil.copytree(output_dir, tmp_path / "elsewhere")
    assert sorted(file.read_bytes() for file in bundle.glob("images/*/*")) == [
        b"",
        b"same",
        b"same",
    ]
    assert [
        len(list(bundle.glob(f"assignments/feature={name}/*/*.csv")))
        for name in ("hog", "glcm")
    ] == [3, 1]
    assert spark.read.parquet(f"{bundle}/rejected/missing_images").count() == 8

    pages = (
        bundle_pages(spark, str(bundle))
        .filter("feature = 'hog'")
        .orderBy("page")
        .collect()
    )
    assert [(row.image_ids[0], row.n_members, row.n_missing) for row in pages] == [
        (0, 20, 3),
        (9, 20, 3),
        (18, 20, 2),
    ]
    assert pages[0].file_md5s[1:4] == [
        hashlib.md5(b"same").hexdigest(),
        hashlib.md5().hexdigest(),
        "",
    ]
    pages_df = exports.browse_exports(
        spark, str(bundle), str(bundle), str(tmp_path / "out"), "hog", "kmeans"
    )
    assert sorted(pages_df.select("page", "n_members", "n_missing").collect()) == [
        (0, 20, 3),
        (1, 20, 3),
        (2, 20, 2),
    ]
    exports.publish_runs(result_files(spark, str(bundle)), str(tmp_path / "published"))
    published = exports.published_runs(spark, str(tmp_path / "published")).filter(
        "feature = 'hog'"
    )
    assert sorted(row.record_no for row in published.collect()) == list(range(1, 21))


def test_incremental_refresh_processes_only_changed_files_and_matches_full_run(
    spark, tmp_path
):
    contents = {
        f"{name}/{i}": picture(level, i)
        for name, level in (("dark", 0), ("light", 190))
        for i in range(4)
    }
    data_dir = write_files(tmp_path / "data", contents)
    features = ["gray_histogram", "glcm"]
    store, baseline = (
        IncrementalClusterStore(spark, str(tmp_path / name), features)
        for name in ("store", "fresh")
    )
    assert {row.status for row in store.refresh(str(data_dir)).collect()} == {"added"}

    (data_dir / "dark/0").unlink()
    write_files(
        data_dir,
        {
            "dark/1": b"no picture any more",
            "light/1": picture(100, 9),
            "gray/new": picture(100, 8),
        },
    )
    expected = baseline.report(baseline.refresh(str(data_dir))).drop("status").collect()
    # Change detection uses size and mtime, so corrupt a file while preserving both to verify it is not re-read.
    original_stat = os.stat(data_dir / "dark/2")
    (data_dir / "dark/2").write_bytes(bytes(original_stat.st_size))
    os.utime(
        data_dir / "dark/2", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )

    changes = store.refresh(str(data_dir))
    status_by_path = dict(
        changes.filter("status != 'kept'").select("path", "status").collect()
    )
    assert status_by_path == {
        "dark/0": "removed",
        "dark/1": "changed",
        "light/1": "changed",
        "gray/new": "added",
    }
    removed_rows = [(feature, "dark/0", "dark", None, None) for feature in features]
    assert_same_rows(
        store.report(changes).drop("status").collect(), expected + removed_rows
    )
    assert [row.path for row in expected if row.cluster is None] == ["dark/1"] * 2
    assert (
        spark.read.parquet(f"{store.folder}/rejected/skipped_files/version=2")
        .first()
        .path
        == "dark/1"
    )

    mtimes_before = get_file_mtimes(store.folder)
    assert {row.status for row in store.refresh(str(data_dir)).collect()} == {"kept"}
    assert get_file_mtimes(store.folder) == mtimes_before


def test_cli_runs_discover_bundle_browse_and_refresh(spark, tmp_path, capsys):
    data_dir = str(
        write_files(
            tmp_path / "data",
            {f"{i % 2}/{i}.png": picture(190 * (i % 2), i) for i in range(6)},
        )
    )
    discover_dir, bundle_dir, refresh_dir = (
        str(tmp_path / name) for name in ("found", "packed", "kept")
    )
    options = "--feature gray_histogram --models kmeans --counts 2 --layout-steps 3 --no-early-stop"
    main(["discover", "-d", data_dir, "-o", discover_dir, *options.split()])
    main(["bundle", "-d", data_dir, "-o", discover_dir, "--to", bundle_dir])
    main(["browse", "gray_histogram", "kmeans", "-o", bundle_dir])
    main(["refresh", "-d", data_dir, "-o", refresh_dir, "--features", "glcm"])
    stdout = capsys.readouterr().out
    assert (
        "kmeans with 2 clusters" in stdout
        and stdout.count("images/") == 3
        and "added" in stdout
    )


def test_refresh_temporarily_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    limits = []
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    monkeypatch.setattr(
        IncrementalClusterStore,
        "_write",
        lambda *_: limits.append(spark.conf.get(conf_key, None)),
    )
    data_dir = write_files(tmp_path / "data", {"dark/0": picture(0, 0)})
    IncrementalClusterStore(spark, str(tmp_path / "store"), ["glcm"]).refresh(
        str(data_dir)
    )
    assert limits == [str(8 << 20)] and spark.conf.get(conf_key, None) is None
