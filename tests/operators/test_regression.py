import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tallyworks.operators.regression import (
    LinearModel,
    fit_least_squares,
    with_out_of_fold_prediction,
)
from tests.support import frame, collect_tuples, values

FEATURES = ["a", "b"]


def make_observations_df(spark, a, b, y):
    rows = [(n, *map(float, row)) for n, row in enumerate(zip(a, b, y))]
    return frame(spark, "id bigint, a double, b double, y double", rows)


@pytest.fixture(scope="module")
def noisy(spark):
    a, feature_noise, label_noise = np.random.default_rng(3).normal(size=(3, 400))
    b = 1e6 * (a + feature_noise / 10)
    return make_observations_df(spark, a, b, 5 + 2 * a - 3e-6 * b + label_noise)


def test_fit_matches_mllib(noisy):
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        noisy
    )
    expected = LinearRegression(labelCol="y", solver="normal").fit(assembled_df)
    model = fit_least_squares(noisy, FEATURES, "y")
    assert list(model.coefficients.values()) == pytest.approx(
        list(expected.coefficients)
    )
    assert (model.intercept, model.r2) == pytest.approx(
        (expected.intercept, expected.summary.r2)
    )


@pytest.mark.parametrize(
    "b", [[2, 4, 6, 8], [7, 7, 7, 7]], ids=["collinear", "constant"]
)
def test_fit_handles_collinear_or_constant_feature(spark, b):
    df = make_observations_df(spark, [1, 2, 3, 4], b, [4, 7, 10, 13])
    model = fit_least_squares(df, FEATURES, "y")
    assert values(df, model.prediction()) == pytest.approx([4, 7, 10, 13])
    assert model.r2 == pytest.approx(1)


def test_r2_is_none_for_constant_label(spark):
    model = fit_least_squares(
        make_observations_df(spark, [1, 2], [5, 3], [9, 9]), FEATURES, "y"
    )
    assert model == LinearModel(2, 9.0, {"a": 0.0, "b": 0.0}, None)


def test_predictions_are_null_without_complete_training_rows(spark):
    df = frame(
        spark, "a double, b double, y double", [(1.0, 2.0, None), (None, 1.0, 1.0)]
    )
    model = fit_least_squares(df, FEATURES, "y")
    assert collect_tuples(model.to_frame(spark)) == [(0, None, None, None, None)]
    assert values(df, model.prediction()) == [None, None]


def test_model_round_trips_through_parquet(spark, noisy, tmp_path):
    model = fit_least_squares(noisy, FEATURES, "y")
    model.to_frame(spark).write.parquet(str(tmp_path / "model"))
    assert LinearModel.from_frame(spark.read.parquet(str(tmp_path / "model"))) == model


def test_out_of_fold_predictions_use_model_fit_on_other_folds(noisy):
    scored_df = with_out_of_fold_prediction(noisy, "id", FEATURES, "y", folds=3)
    a, b, y, folds, predictions = np.array(
        collect_tuples(scored_df, "a", "b", "y", "fold", "prediction")
    ).T
    design_matrix = np.column_stack([np.ones(400), a, b])
    assert set(folds) == {0, 1, 2}
    for holdout_mask in (folds == fold for fold in range(3)):
        weights = np.linalg.lstsq(design_matrix[~holdout_mask], y[~holdout_mask])[0]
        assert np.allclose(
            predictions[holdout_mask], design_matrix[holdout_mask] @ weights
        )
