"""Queries that train, validate and apply the demand models on the stored hourly table."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.models import evaluation, splits
from ridetide.models.baseline import Baseline
from ridetide.models.encoding import Encoding
from ridetide.models.features import (
    FOREST_FEATURES,
    audit_requests,
    compute_fill_values,
)
from ridetide.models.forest import Forest, ForestSettings
from ridetide.models.scoring import DemandModels, forecast_year
from ridetide.models.splits import FOLDS, TimeSplit
from ridetide.operators.weather import clean_weather
from ridetide.plans.training import run_training
from ridetide.runtime import spread, create_work_folder
from ridetide.schemas import DEFAULT_YEAR, SYSTEM_HOUR
from ridetide.sources.tables import read_history, read_table


def demand_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return both models' holdout and cross-validation metrics."""
    outputs = run_training(
        read_history(spark, data_dir), create_work_folder(spark, "modeling")
    )
    return outputs["model_metrics"]


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows with a time index and split, using the earliest 80% of hours for training."""
    labelled = splits.label_split(read_history(spark, data_dir))
    return labelled.select(*SYSTEM_HOUR, "total_rentals", "time_index", "split")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the five expanding-window validation folds within the training period."""
    history = read_history(spark, data_dir)
    return splits.describe_folds(history, TimeSplit.of(history, folds=FOLDS))


def training_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's imputation value and the categories to one-hot encode."""
    return compute_fill_values(_read_training_rows(spark, data_dir))


def request_features_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and encode requests as forest features, using the encoding fitted on training data."""
    encoding = Encoding.learn(_read_training_rows(spark, data_dir))
    requests = read_table(spark, data_dir, "score_requests").distinct()
    return encoding.encode(requests).select("request_id", "features")


def request_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often request features are missing or outside the values seen in training."""
    requests = read_table(spark, data_dir, "score_requests").distinct()
    return audit_requests(
        _read_training_rows(spark, data_dir), requests, FOREST_FEATURES
    )


def linear_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear baseline's prediction for every row in the test period."""
    history = read_history(spark, data_dir)
    split = TimeSplit.of(history)
    baseline = Baseline.fit(split.train(history))
    return evaluation.prediction_table(baseline.predict(split.test(history)))


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's error per fold, showing its stability over the year."""
    history = read_history(spark, data_dir)
    split = TimeSplit.of(history, folds=FOLDS)
    linear_models = evaluation.fit_period_lines(history, split)
    return _format_fold_scores(
        evaluation.score_fold_lines(history, split, linear_models)
    )


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's error per fold, showing when in the year it performs worst."""
    history = read_history(spark, data_dir)
    split = TimeSplit.of(history, folds=FOLDS)
    forests = evaluation.fit_period_forests(
        history, split, ForestSettings(), with_test=False
    )
    return _format_fold_scores(evaluation.score_fold_forests(history, split, forests))


def per_system_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate baseline for each system and return its holdout error."""
    return evaluation.score_system_lines(read_history(spark, data_dir))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline with monthly retraining and return the error per month."""
    return evaluation.backtest_monthly(read_history(spark, data_dir))


def next_year_forecast(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Forecast a later year from its cleaned weather and calendar, using per-system baselines."""
    weather = clean_weather(read_table(spark, data_dir, "weather_reports"), year)
    systems = read_table(spark, data_dir, "systems")
    return forecast_year(read_history(spark, data_dir), systems, weather, year)


def forecast_accuracy(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Evaluate each system's forecast against actual rides, per quarter and overall."""
    actuals = read_table(spark, data_dir, "hourly_actuals")
    return evaluation.score_forecast(next_year_forecast(spark, data_dir, year), actuals)


def holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' predictions and residuals for every row in the test period."""
    return evaluation.with_residuals(_predict_holdout(spark, data_dir))


def holdout_first_two_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted demand for the first two weeks of the test period."""
    return evaluation.first_hours(_predict_holdout(spark, data_dir))


def residuals_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's error and bias by level of predicted demand."""
    return evaluation.residual_bands(_predict_holdout(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's features ranked by importance."""
    return Forest.fit(_read_training_rows(spark, data_dir)).importances(spark)


def rider_type_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature importances for casual and registered demand."""
    return evaluation.rider_type_importances(_read_training_rows(spark, data_dir))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, then reload them to score the requests."""
    model_dir = create_work_folder(spark, "models")
    DemandModels.fit(_read_training_rows(spark, data_dir)).save(spark, model_dir)
    return DemandModels.load(spark, model_dir).answer(
        read_table(spark, data_dir, "score_requests")
    )


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.get_training_rows(read_history(spark, data_dir))


def _predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_history(spark, data_dir)
    split = TimeSplit.of(history)
    models = DemandModels.fit(split.train(history))
    return evaluation.prediction_table(models.predict(spread(split.test(history))))


def _format_fold_scores(scores: DataFrame) -> DataFrame:
    metrics = scores.select("fold", "rows", *evaluation.METRICS)
    return metrics.withColumnRenamed("rows", "validation_rows")
