import numpy as np
import pytest

from pixflock.operators import preparation
from tests import plain_vectors as plain
from tests.helpers import assert_close, make_point_table


def collect_vectors(df):
    return [row.vector for row in df.orderBy("id").collect()]


def test_standardize_uses_population_stddev(spark):
    scaled_df = preparation.standardize(
        make_point_table(spark, [(1, 0.7), (2, 0.7), (3, 0.7)])
    )
    assert_close(
        collect_vectors(scaled_df), [(-1.224745, 0), (0, 0), (1.224745, 0)], 1e-6
    )


def test_pca_projection_is_centered_with_deterministic_sign(spark):
    points = make_point_table(spark, [(1, 1), (2, 2), (3, 3)])
    assert_close(
        collect_vectors(preparation.pca_project(points)),
        [(-1.414214, 0), (0, 0), (1.414214, 0)],
        1e-6,
    )
    assert preparation.fit_projection(
        points, False, 32
    ).explained_variance_sum == pytest.approx(1)


@pytest.mark.parametrize(("rows", "components"), [(2, 32), (3, 1), (3, None)])
def test_pca_is_skipped_with_fewer_than_two_components(spark, rows, components):
    matrix = [[3, 4], [0, 0], [0, 2]][:rows]
    assert (
        collect_vectors(
            preparation.pca_project(make_point_table(spark, matrix), components)
        )
        == matrix
    )
    prepared, fitted = preparation.preprocess(
        make_point_table(spark, matrix), "dinov2", components
    )
    assert (
        collect_vectors(prepared) == [[0.6, 0.8], [0, 0], [0, 1]][:rows]
        and fitted.explained_variance_sum is None
    )


@pytest.mark.parametrize("width", [4, 2100])
def test_constant_input_yields_zero_vectors_and_null_variance_ratios(spark, width):
    points = make_point_table(spark, np.full((5, width), 0.1))
    prepared, fitted = preparation.preprocess(points, "hog")
    assert (
        not np.any(collect_vectors(prepared)) and fitted.explained_variance_sum is None
    )
    assert {
        (row.variance, row.ratio)
        for row in preparation.explained_variance(points).collect()
    } == {(0, None)}


def test_high_dimensional_pca_matches_svd_on_flat_spectrum(spark):
    matrix = np.random.default_rng(0).standard_normal((900, 2049))
    assert_close(
        collect_vectors(preparation.pca_project(make_point_table(spark, matrix))),
        plain.pca(matrix)[0],
        1e-4,
    )


def test_pca_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(preparation, "MAX_KRYLOV_PASSES", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        preparation.pca_project(
            make_point_table(spark, np.random.default_rng(0).standard_normal((9, 2049)))
        )


def test_unknown_feature_fails(spark):
    with pytest.raises(ValueError, match="Unknown feature"):
        preparation.preprocess(make_point_table(spark, [1]), "surf")
