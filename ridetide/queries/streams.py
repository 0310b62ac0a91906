"""Streaming queries that build the live tables from all currently available input."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.models.baseline import Baseline
from ridetide.models.splits import get_training_rows
from ridetide.runtime import create_work_folder
from ridetide.schemas import DEFAULT_YEAR
from ridetide.sources.tables import read_history, read_table, stream_table
from ridetide.streaming.demand import live_demand_with_weather
from ridetide.streaming.requests import live_request_scores
from ridetide.streaming.trips import live_hourly_counts, live_rider_alerts
from ridetide.streaming.weather import live_filled_weather, live_first_reports


def stream_hourly_rider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly casual and registered counts, updated incrementally as trips arrive."""
    trips = stream_table(spark, data_dir, "trips")
    return live_hourly_counts(
        trips, create_work_folder(spark, "live-counts")
    ).catch_up()


def stream_unmapped_rider_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's share of unmapped riders and whether it exceeds the threshold."""
    trips = stream_table(spark, data_dir, "trips")
    return live_rider_alerts(trips, create_work_folder(spark, "live-alerts")).catch_up()


def stream_first_report_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest report per station and hour, handling out-of-order arrivals."""
    reports = stream_table(spark, data_dir, "weather_reports")
    return live_first_reports(
        reports, create_work_folder(spark, "live-reports")
    ).catch_up()


def stream_weather_gap_fill(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each station's gap-filled year, updating imputed hours when late reports arrive."""
    reports = stream_table(spark, data_dir, "weather_reports")
    return live_filled_weather(
        reports, create_work_folder(spark, "live-weather"), year
    ).catch_up()


def stream_demand_with_weather(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Join hourly demand with observed weather, updating when either stream has new data."""
    return live_demand_with_weather(
        stream_table(spark, data_dir, "trips"),
        stream_table(spark, data_dir, "weather_reports"),
        read_table(spark, data_dir, "systems"),
        create_work_folder(spark, "live-demand"),
        year,
    ).catch_up()


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the baseline, then score each incoming request once."""
    work_dir = create_work_folder(spark, "live-scores")
    Baseline.fit(get_training_rows(read_history(spark, data_dir))).save(
        spark, f"{work_dir}/model"
    )
    requests = stream_table(spark, data_dir, "score_requests")
    return live_request_scores(
        requests, f"{work_dir}/model", f"{work_dir}/answers"
    ).catch_up()
