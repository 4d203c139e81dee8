from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import size

from pixflock.__main__ import main
from pixflock.operators.features import FeatureSettings
from pixflock.plans import models
from pixflock.plans.run_view import view_run
from pixflock.plans.table_runs import prepare_photos
from pixflock.queries import inputs
from pixflock.sources import result_files
from pixflock.sources.folders import read_folder
from pixflock.sources.result_store import ResultStore
from tests.helpers import make_blobs, column, get_file_mtimes, write_files
from tests.picture_files import png

MATRIX, TRUTH = make_blobs([20, 20, 20], 8)


@pytest.fixture
def store(spark, tmp_path):
    return ResultStore(spark, str(tmp_path / "output"))


def inject_model_failure(
    monkeypatch, model_name, failing_k, feature="hog", error_type=np.linalg.LinAlgError
):
    """Patch a model to raise ``error_type`` when fitting ``failing_k`` clusters on ``feature``."""
    original_fit = models.MODELS[model_name]

    def failing_fit(blocks, counts, *args):
        if failing_k in counts and feature in blocks.shapes:
            raise error_type("made to fail")
        return original_fit(blocks, counts, *args)

    monkeypatch.setitem(models.MODELS, model_name, failing_fit)


def test_feature_settings_propagate_through_pipeline(spark, built):
    def stub_network(tensors):
        assert len(tensors) <= 3 and tensors.shape[1:] == (3, 28, 28)
        return tensors.mean(axis=(2, 3))

    settings = FeatureSettings(
        words=7, sift_size=(40, 32), network_size=28, batch_size=3
    )
    prepared = prepare_photos(
        inputs.photos(spark, built.path),
        ["sift", "dinov2"],
        None,
        {"dinov2": stub_network},
        settings,
    )
    assert set(prepared.points.select("space", size("vector")).collect()) == {
        ("sift", 7 + 96),
        ("dinov2", 3),
    }


def test_cli_clusters_and_browses_two_image_folder(spark, tmp_path, store, capsys):
    files = {
        "dark/a.png": png(np.full((4, 4), 10)),
        "light/b.png": png(np.full((4, 4), 240)),
        "light/notes.txt": b"hello",
    }
    data_dir = write_files(tmp_path / "data", files)
    command = [
        "cluster",
        "-d",
        str(data_dir),
        "-o",
        store.folder,
        "--features",
        "gray_histogram",
    ]
    main(command)
    mtimes_before = get_file_mtimes(store.folder)
    main([*command, "--resume"])
    assert get_file_mtimes(store.folder) == mtimes_before
    assert dict(store.metrics().select("model", "ari").collect()) == dict.fromkeys(
        models.GRID_MODELS, 1
    )
    assert store.assignments().dropna().count() == 8
    class_counts = spark.read.parquet(f"{store.folder}/class_counts/version=1")
    assert sorted(class_counts.collect()) == [("dark", 1, 1, 1), ("light", 2, 2, 1)]
    assert (
        spark.read.parquet(f"{store.folder}/rejected/skipped_files").first().path
        == "light/notes.txt"
    )

    main(
        [
            "browse",
            "GRAY_HISTOGRAM",
            "Agglomerative",
            "-o",
            store.folder,
            "--cluster",
            "1",
            "--page",
            "7",
        ]
    )
    assert "light/b.png" in capsys.readouterr().out
    (row,) = view_run(
        store,
        "gray_histogram",
        "agglomerative",
        files=read_folder(spark, str(data_dir)),
    ).page.collect()
    assert row.content == files["dark/a.png"]
    with pytest.raises(FileNotFoundError, match="no finished run"):
        view_run(store, "hog", "kmeans")


def test_cli_writes_query_result_to_parquet(spark, built, tmp_path):
    main(
        ["query", "dataset_summary", "-d", built.path, "-o", str(tmp_path / "summary")]
    )
    assert spark.read.parquet(str(tmp_path / "summary")).first().n_usable == len(
        built.vectors.ids
    )
