"""Test the random forest and training job: holdout accuracy, invariants and model persistence."""

import re

import numpy as np
import pandas as pd
import pytest

from ridetide.errors import InputError
from ridetide.models.splits import get_training_rows
from ridetide.queries import models
from ridetide.runtime import spread
from ridetide.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    read_pandas,
    make_hourly_row,
    values,
)


@pytest.fixture(scope="module")
def train_and_test(sample_dir):
    return brute_force.split_by_time(read_pandas(sample_dir, "hourly_history"))


@pytest.fixture(scope="module")
def residuals(spark, sample_dir):
    return models.holdout_residuals(spark, sample_dir).toArrow().to_pandas()


def test_forest_outperforms_linear_baseline_on_holdout(residuals, train_and_test):
    train, test = train_and_test
    assert sorted(residuals.actual) == sorted(test.total_rentals)
    assert residuals.improved_prediction.between(
        *train.total_rentals.agg(["min", "max"])
    ).all()
    for model in ("baseline", "improved"):
        error = residuals.actual - residuals[f"{model}_prediction"]
        assert residuals[f"{model}_residual"].equals(error)
    rmse = residuals.filter(like="residual").pow(2).mean() ** 0.5
    assert rmse.baseline_residual == pytest.approx(
        brute_force.evaluate_linear_model(train, test)["rmse"]
    )
    assert rmse.improved_residual <= 0.85 * rmse.baseline_residual


def test_first_two_weeks_match_hourly_holdout_means(spark, sample_dir, residuals):
    by_hour = residuals.groupby("hour")
    expected = by_hour[["actual", "baseline_prediction", "improved_prediction"]].mean()
    expected.insert(0, "row_count", by_hour.size())
    expected.insert(0, "position", range(1, len(expected) + 1))
    result_df = models.holdout_first_two_weeks(spark, sample_dir)
    assert_same_rows(result_df, expected.reset_index().head(336))


def test_holdout_residuals_are_aggregated_by_prediction_bin(
    spark, sample_dir, residuals
):
    expected = []
    for name in ("baseline_linear_regression", "improved_random_forest"):
        model = name.split("_")[0]
        bins = (residuals[f"{model}_prediction"] // 50 * 50).astype(int)
        for bin_start, error in residuals[f"{model}_residual"].groupby(bins):
            metrics = error.mean(), error.pow(2).mean() ** 0.5, error.abs().mean()
            expected.append((name, bin_start, len(error), *metrics))
    result_df = models.residuals_by_prediction(spark, sample_dir)
    assert_same_rows(result_df, pd.DataFrame(expected, columns=result_df.columns))


def test_time_of_day_features_have_high_importance(spark, sample_dir):
    ranked = (
        models.forest_feature_importance(spark, sample_dir)
        .toPandas()
        .sort_values("position")
    )
    importance = ranked.set_index("feature").importance
    assert list(ranked.position) == list(range(1, 18))
    assert importance.is_monotonic_decreasing and importance.min() >= 0
    assert importance.sum() == pytest.approx(1)
    assert importance.filter(regex="num__hour_of_day|cat__time_of_day_").sum() > 0.35


def test_temperature_importance_is_higher_for_casual_than_registered_riders(
    spark, sample_dir
):
    result = models.rider_type_feature_importance(spark, sample_dir).toPandas()
    importance = result.pivot(
        index="feature", columns="rider_type", values="importance"
    )
    temp_importance = importance.loc[["num__temp", "num__atemp"]].sum()
    assert list(importance.sum()) == pytest.approx([1, 1])
    assert (importance.filter(like="_of_day", axis=0).sum() > 0.25).all()
    assert (temp_importance > importance.loc["num__wspd"]).all()
    assert temp_importance.casual > temp_importance.registered


def test_saved_models_score_every_request(spark, awkward_dir):
    train, _ = brute_force.split_by_time(read_pandas(awkward_dir, "hourly_history"))
    requests = read_pandas(awkward_dir, "score_requests").drop_duplicates("request_id")
    result = models.saved_model_scoring(spark, awkward_dir).toArrow()
    expected = requests[["request_id", "system_id"]].assign(
        baseline_prediction=brute_force.predict(train, requests)
    )
    assert_same_rows(result.drop_columns("improved_prediction"), expected, 1e-7)
    target_range = train.total_rentals.agg(["min", "max"])
    assert result["improved_prediction"].to_pandas().between(*target_range).all()


def test_training_reports_metrics_for_both_models(
    spark, sample_dir, train_and_test, residuals
):
    train, test = train_and_test
    metrics_df = models.demand_model_training(spark, sample_dir)
    baseline, forest = metrics_df.orderBy("model").toArrow().to_pylist()
    expected = {
        "model": "baseline_linear_regression",
        **brute_force.evaluate_linear_model(train, test),
    }
    for metric, scores in brute_force.evaluate_folds(train)[
        ["rmse", "mae", "r2"]
    ].items():
        expected |= {
            f"cv_{metric}_mean": scores.mean(),
            f"cv_{metric}_std": scores.std(ddof=0),
        }
    assert baseline == pytest.approx(expected)
    holdout_metrics = brute_force.compute_metrics(
        residuals.actual, residuals.improved_prediction
    )
    assert {metric: forest[metric] for metric in holdout_metrics} == pytest.approx(
        holdout_metrics
    )
    assert forest["cv_mae_mean"] <= forest["cv_rmse_mean"] < baseline["cv_rmse_mean"]


def test_forest_outperforms_linear_baseline_in_cross_validation(
    spark, sample_dir, train_and_test
):
    baseline = brute_force.evaluate_folds(train_and_test[0])
    forest = (
        models.forest_cross_validation(spark, sample_dir).orderBy("fold").toPandas()
    )
    assert list(forest.validation_rows) == list(baseline.validation_rows)
    assert (
        forest.mae <= forest.rmse
    ).all() and forest.rmse.mean() < baseline.rmse.mean()


def test_rejects_high_cardinality_categorical_feature(spark):
    rows = [
        make_hourly_row(f"2016-01-{1 + n % 9:02}", season=f"note {n}")
        for n in range(1001)
    ]
    with pytest.raises(InputError, match="Too many categories"):
        get_training_rows(make_df(spark, "hourly_history", rows))
