from collections import Counter

import numpy as np
import pytest

from pixflock.operators import kmeans, seeding
from pixflock.operators import points as point_tables
from pixflock.operators.centers import Centers, assign_clusters, update_centroids
from pixflock.operators.kmeans import StoppingCriteria, fit_kmeans, lloyd
from pixflock.operators.mixture import Mixture, fit_mixtures, posteriors
from pixflock.operators.points import VectorBlocks
from pixflock.operators.seeding import Start
from tests import plain_vectors as plain
from tests.helpers import assert_close, make_blobs, make_point_table

LINE_POINTS = [0, 1, 4, 6, 20]
START = Start("vectors", 3, 0)


def fit_from_centers(spark, centers, **options):
    with VectorBlocks(make_point_table(spark, LINE_POINTS)) as blocks:
        return lloyd(
            blocks, {START: np.array(centers, dtype=float)[:, None]}, **options
        )[START]


def test_1d_fit_matches_known_solution(spark):
    model = fit_from_centers(spark, [0, 4, 20], stop=StoppingCriteria())
    assert (model.centers.ravel().tolist(), model.sizes.tolist(), model.inertia) == (
        [0.5, 5, 20],
        [2, 2, 1],
        2.5,
    )


def test_empty_cluster_is_reinitialised_only_with_restart_seed(spark):
    assert (
        fit_from_centers(spark, [0, 4, 1000], stop=StoppingCriteria()).centers[2]
        == 1000
    )
    assert fit_from_centers(
        spark, [0, 4, 1000], stop=StoppingCriteria(), restart_seed=1
    ).sizes.all()


def test_sizes_and_inertia_match_final_centers_at_max_iter(spark):
    model = fit_from_centers(spark, [0, 1, 2], stop=StoppingCriteria(max_iter=1))
    assert (model.centers.ravel().tolist(), model.sizes.tolist(), model.inertia) == (
        [0, 1, 10],
        [1, 2, 2],
        125,
    )


def test_breaks_ties_by_lowest_center_id(spark):
    centers = Centers.load(
        spark.createDataFrame(
            [(9, [0.0]), (4, [2.0])], "center_id long, center array<double>"
        )
    )
    assert assign_clusters(make_point_table(spark, [1]), centers).first().center_id == 4


def test_restart_id_is_null_when_candidate_points_are_exhausted(spark):
    centroids_df = update_centroids(
        make_point_table(spark, [0, 1]), Centers.numbered([[0], [50], [60], [70]])
    )
    rows = centroids_df.orderBy("center_id").collect()
    assert [row.restart_id is None for row in rows] == [True, False, False, True]


@pytest.mark.parametrize("init", ["k-means++", "random"])
@pytest.mark.parametrize("copies", [2, 10])
def test_fewer_distinct_points_than_clusters(spark, init, copies):
    with VectorBlocks(make_point_table(spark, [[0.1, 0.7]] * copies)) as blocks:
        (model,) = fit_kmeans(blocks, [3], init=init).values()
    assert model.inertia < 1e-12 and sorted(model.sizes) == [0, 0, copies]


def test_invalid_arguments_raise(spark):
    with VectorBlocks(make_point_table(spark, LINE_POINTS)) as blocks:
        with pytest.raises(ValueError, match="Unknown way to start"):
            fit_kmeans(blocks, [2], init="farthest")
        with pytest.raises(ValueError, match="at least 1"):
            fit_kmeans(blocks, [0])
        with pytest.raises(ValueError, match="too many"):
            fit_kmeans(blocks, [10**9])
    with pytest.raises(ValueError, match="differ in length"):
        VectorBlocks(
            make_point_table(spark, [[1]]).union(make_point_table(spark, [[1, 2]]))
        )


@pytest.mark.parametrize("entrants", [8, 0.4])
def test_seeds_follow_kmeanspp_distribution(spark, monkeypatch, entrants):
    """With few candidates, sampling rounds often stop early and are retried; this must not bias the seeds."""
    monkeypatch.setattr(seeding, "ENTRANTS_PER_CENTER", entrants)
    matrix = np.array([[0.0], [1], [4], [9]])
    num_starts = 3000
    with VectorBlocks(make_point_table(spark, matrix)) as blocks:
        seeds = seeding.seed_kmeanspp(
            blocks, seeding.all_starts(blocks, [3], num_starts)
        )
    for seed_ids, count in Counter(
        tuple(sample.ids) for sample in seeds.values()
    ).items():
        weights = [
            plain.nearest(matrix, matrix[list(seed_ids[:step])])[1] for step in (1, 2)
        ]
        expected = (
            num_starts
            / 4
            * np.prod(
                [w[seed_id] / w.sum() for w, seed_id in zip(weights, seed_ids[1:])]
            )
        )
        assert abs(count - expected) < 4 * expected**0.5 + 2


def test_fit_is_independent_of_partitioning_and_other_spaces(spark, monkeypatch):
    matrix, _ = make_blobs([400, 300, 200], 4, spread=3)
    with VectorBlocks(make_point_table(spark, matrix, partitions=1)) as blocks:
        baseline_model = fit_kmeans(blocks, [3], starts=3)["vectors", 3]
    monkeypatch.setattr(point_tables, "PARTITION_VALUES", 1000)
    monkeypatch.setattr(point_tables, "COLLECTED_PARTITIONS", 1)
    monkeypatch.setattr(point_tables, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(kmeans, "MAX_CENTER_VALUES", 60)
    reversed_df = make_point_table(
        spark, matrix[::-1], ids=range(899, -1, -1), partitions=7
    )
    with VectorBlocks(
        reversed_df.union(make_point_table(spark, LINE_POINTS, "other"))
    ) as blocks:
        batched_model = fit_kmeans(blocks, [2, 3], starts=3)["vectors", 3]
    assert_close(batched_model.centers, baseline_model.centers)


def test_fit_recovers_from_cache_and_shuffle_loss_before_every_pass(spark, monkeypatch):
    matrix, _ = make_blobs([900, 800, 700], 4)
    with VectorBlocks(make_point_table(spark, matrix)) as blocks:
        baseline_model = fit_kmeans(blocks, [3], starts=2)["vectors", 3]
        original_total = blocks.total

        def aggregate_after_data_loss(*args):
            spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return original_total(*args)

        monkeypatch.setattr(blocks, "total", aggregate_after_data_loss)
        assert (
            fit_kmeans(blocks, [3], starts=2)["vectors", 3].centers
            == baseline_model.centers
        ).all()


@pytest.mark.parametrize("full", [False, True])
def test_mixture_fit_recovers_true_components(spark, full):
    matrix, true_labels = make_blobs([300, 200, 100], 3, spread=0.3)
    matrix[:, 1] += matrix[:, 0]
    with VectorBlocks(make_point_table(spark, matrix)) as blocks:
        (model,) = fit_mixtures(blocks, [3], full).values()
    order = np.argsort(-model.weights)
    for i, (weight, mean, covariance) in zip(
        order, plain.estimate_mixture(matrix, plain.one_hot(true_labels), full)
    ):
        assert_close([model.weights[i], *model.means[i]], [weight, *mean], 1e-6)
        assert_close(
            model.covariances[i], covariance if full else np.diag(covariance), 1e-6
        )


@pytest.mark.parametrize("full", [False, True])
def test_fit_is_numerically_stable_with_extreme_outliers(spark, full):
    matrix, _ = make_blobs([60, 40], 3)
    matrix[:2] *= [[1e7], [1e30]]
    with VectorBlocks(make_point_table(spark, matrix)) as blocks:
        (kmeans_model,) = fit_kmeans(blocks, [4]).values()
        (mixture_model,) = fit_mixtures(blocks, [4], full).values()
    assert kmeans_model.inertia == pytest.approx(
        plain.nearest(matrix, kmeans_model.centers)[1].sum()
    )
    components = plain.estimate_mixture(
        matrix, plain.one_hot(mixture_model.predict(matrix)), full
    )
    assert mixture_model.log_likelihood == pytest.approx(
        plain.mixture_responsibilities(matrix, components)[1]
    )


def test_posteriors_stay_finite_far_from_every_component(spark):
    model = Mixture(
        np.array([1.0, 3.0]), np.array([[0.0], [1.0]]), np.array([[1e-6], [1e-6]])
    )
    row = posteriors(make_point_table(spark, [1e9]), model).first()
    assert (row.component, row.probability) == (1, 1.0) and np.isfinite(row.log_density)
