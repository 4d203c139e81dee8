"""Tests for the shared storage directory, size limits and concurrent jobs."""

import time
from types import SimpleNamespace

import numpy as np
import pytest

from pixflock import bounded, storage
from pixflock.session import concurrent_jobs
from pixflock.tasks import dealt_out, map_cogroups
from tests.helpers import get_executed_plan


def make_stub_session(master, checkpoint_dir=None):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_dirs_are_unique_and_use_configured_checkpoint_dir():
    spark = make_stub_session("yarn", "hdfs://store/shared/")
    assert storage.scratch_folder(spark, "a").startswith(
        "hdfs://store/shared/pixflock/a-"
    )
    assert storage.scratch_folder(spark, "a") != storage.scratch_folder(spark, "a")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_stub_session(master))


def test_local_mode_reuses_same_temp_dir():
    spark = make_stub_session("local[2]")
    assert storage.shared_folder(spark) == storage.shared_folder(spark)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(bounded.collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(bounded.TooLarge):
        bounded.collect_bounded(spark.range(6), 5, "rows")


def test_large_models_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(bounded.TooLarge):
        bounded.broadcast_model(spark, np.zeros(1000))


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    finished = []
    with pytest.raises(ZeroDivisionError), concurrent_jobs(spark) as submit:
        submit(lambda: 1 / 0)
        submit(lambda: finished.append(time.sleep(0.1)))
    assert finished


def test_cogroup_does_not_reshuffle_prepartitioned_input(spark):
    df = spark.range(40).selectExpr("CAST(id % 10 AS INT) AS tile", "id")

    def count_rows(left, right):
        yield {"left": len(left), "right": len(right)}

    with dealt_out(df.filter("id < 10"), "tile", 4) as partitioned_df:
        counts_df = map_cogroups(
            df,
            partitioned_df,
            "tile",
            count_rows,
            "left int, right int",
            4,
            right_is_dealt=True,
        )
        assert (
            get_executed_plan(counts_df)
            .partition("InMemoryRelation")[0]
            .count("Exchange")
            == 1
        )
        assert counts_df.collect() == [(4, 1)] * 10
