"""Test time-based splits and compare each linear baseline query with a brute-force fit."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from ridetide.errors import InputError, MissingColumnsError
from ridetide.models.splits import TimeSplit, describe_folds, label_split
from ridetide.queries import models, streams
from ridetide.queries.sql import expand_sql
from tests import brute_force
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_df,
    read_pandas,
    run_sql,
    make_hourly_row,
    values,
)

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def history(data_dir):
    return read_pandas(data_dir, "hourly_history")


def make_consecutive_hours_df(spark, num_hours):
    hours = (parse_ts("2017-01-01") + timedelta(hours=n) for n in range(num_hours))
    return make_df(spark, "hourly_history", [make_hourly_row(hour) for hour in hours])


def test_full_year_has_expected_split_boundary_and_fold_sizes(spark):
    year_df = make_consecutive_hours_df(spark, 8760)
    split = TimeSplit.of(year_df, folds=5)
    assert split.starts[-1] == parse_ts("2017-10-20")
    folds = values(describe_folds(year_df, split), "train_hours", "validation_hours")
    assert folds == [(1168 * n, 1168) for n in range(1, 6)]


@pytest.mark.parametrize(
    ("hours", "test_share"), [(0, 0.2), (1, 0.2), (10, 0.9), (10, 0.0)]
)
def test_split_rejects_empty_train_or_test_set(spark, hours, test_share):
    with pytest.raises(InputError):
        label_split(make_consecutive_hours_df(spark, hours), test_share)


def test_five_folds_require_six_training_hours(spark):
    assert TimeSplit.of(make_consecutive_hours_df(spark, 8), folds=5).folds == 5
    with pytest.raises(InputError, match="5 train hours"):
        TimeSplit.of(make_consecutive_hours_df(spark, 7), folds=5)


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        TimeSplit.of(
            make_consecutive_hours_df(spark, 8).drop("season", "atemp", "total_rentals")
        )
    assert exc_info.value.columns == ["atemp", "season", "total_rentals"]


def test_holdout_predictions(spark, data_dir, history):
    train, test = brute_force.split_by_time(history)
    expected = test[["system_id", "hour", "run_generated_at"]].assign(
        actual=test.total_rentals, baseline_prediction=brute_force.predict(train, test)
    )
    assert_same_rows(
        models.linear_holdout_predictions(spark, data_dir), expected, TOLERANCE
    )


def test_cross_validation(spark, data_dir, history):
    expected = brute_force.evaluate_folds(brute_force.split_by_time(history)[0])
    assert_same_rows(
        models.linear_cross_validation(spark, data_dir), expected, TOLERANCE
    )


def test_per_system_baselines(spark, data_dir, history):
    expected = []
    for system_id, group in history.groupby("system_id"):
        train, test = brute_force.split_by_time(group)
        if len(train):
            sizes = {
                "system_id": system_id,
                "train_rows": len(train),
                "test_rows": len(test),
            }
            metrics = brute_force.evaluate_linear_model(train, test)
            expected.append({**sizes, "test_start": test.hour.min(), **metrics})
    result_df = models.per_system_baselines(spark, data_dir)
    assert_same_rows(result_df, pd.DataFrame(expected), TOLERANCE)


def test_monthly_backtest(spark, data_dir, history):
    expected = []
    for month, test in list(history.groupby(history.hour.dt.to_period("M")))[1:]:
        train = history[history.hour < month.start_time]
        predicted = brute_force.predict(train, test)
        expected.append(
            {
                "month_start": month.start_time.date(),
                "train_rows": len(train),
                "test_rows": len(test),
                "bias": (test.total_rentals - predicted).mean(),
                **brute_force.compute_metrics(test.total_rentals, predicted),
            }
        )
    assert_same_rows(
        models.monthly_backtest(spark, data_dir), pd.DataFrame(expected), TOLERANCE
    )


def test_next_year_forecast(spark, data_dir, history):
    query = """
        SELECT *, temp - 0.7 * wspd - 4
            + 0.33 * rhum / 100 * 6.105 * exp(17.27 * temp / (237.7 + temp)) AS atemp
        FROM systems
        SEMI JOIN hourly_history USING (system_id)
        JOIN ${interpolated_weather} USING (station_id)
        JOIN ${hour_dimension} USING (hour)
    """
    features = run_sql(expand_sql(query), data_dir).to_pandas()
    expected = pd.concat(
        group[["system_id", "hour", "temp", "atemp"]].assign(
            baseline_prediction=brute_force.predict(
                history[history.system_id == system_id], group
            )
        )
        for system_id, group in features.groupby("system_id")
    )
    assert_same_rows(models.next_year_forecast(spark, data_dir), expected, TOLERANCE)


def test_annual_forecast_accuracy(spark, sample_dir):
    forecast = models.next_year_forecast(spark, sample_dir).toArrow().to_pandas()
    reports = read_pandas(sample_dir, "hourly_actuals").sort_values("reported_at")
    scored = forecast.merge(
        reports.drop_duplicates(["system_id", "hour"], keep="last").dropna()
    )
    result = models.forecast_accuracy(spark, sample_dir).toPandas()
    result = result.set_index(["period", "system_id"])
    assert len(result) == 5 * forecast.system_id.nunique() and len(scored)
    for system_id, group in scored.groupby("system_id"):
        actual = group.casual_count + group.registered_count
        expected = brute_force.compute_metrics(actual, group.baseline_prediction)
        expected |= {"scored_hours": len(group), "actual_rides": actual.sum()}
        assert result.loc[
            ("year", system_id), list(expected)
        ].to_dict() == pytest.approx(expected)


def test_streaming_requests_are_scored_once(spark, data_dir, history):
    requests = read_pandas(data_dir, "score_requests").drop_duplicates("request_id")
    predicted = brute_force.predict(brute_force.split_by_time(history)[0], requests)
    expected = requests[["request_id", "system_id", "requested_at"]]
    result_df = streams.stream_request_scoring(spark, data_dir)
    assert_same_rows(
        result_df, expected.assign(baseline_prediction=predicted), TOLERANCE
    )
