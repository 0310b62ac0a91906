"""Queries on raw weather reports."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import weather
from ridetide.plans.etl import run_weather_cleaning
from ridetide.runtime import create_work_folder
from ridetide.schemas import DEFAULT_YEAR, MEASURES
from ridetide.sources.tables import read_table


def routine_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routine reports with their flagged text readings parsed into metric values."""
    routine_reports = weather.parse_routine_reports(
        _read_weather_reports(spark, data_dir)
    )
    return routine_reports.select("station_id", "line_no", "report_time", *MEASURES)


def first_report_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first routine report for each station and hour, with its provenance."""
    return weather.first_reports_with_count(
        weather.parse_routine_reports(_read_weather_reports(spark, data_dir))
    )


def weather_hourly_clean(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each station's full year with gaps interpolated and flagged, and write it as CSV."""
    return run_weather_cleaning(
        _read_weather_reports(spark, data_dir),
        year,
        create_work_folder(spark, "weather"),
    )


def weather_gap_runs(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find the gaps that require imputation for each station and measure."""
    return weather.find_weather_gaps(
        weather.build_hour_grid_from_reports(
            _read_weather_reports(spark, data_dir), year
        ),
        year,
    )


def weather_carry_fill(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each station's hourly series for the year with gaps forward-filled."""
    return weather.fill_by_carrying(
        weather.build_hour_grid_from_reports(
            _read_weather_reports(spark, data_dir), year
        )
    )


def weather_median_fill(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Impute gaps in each station's year with the station median, the final fallback method."""
    return weather.fill_by_median(
        weather.build_hour_grid_from_reports(
            _read_weather_reports(spark, data_dir), year
        )
    )


def weather_fill_accuracy(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Measure each imputation method's error on held-out hourly observations."""
    routine_reports = weather.parse_routine_reports(
        _read_weather_reports(spark, data_dir), year
    )
    return weather.evaluate_fill_accuracy(weather.first_reports(routine_reports))


def _read_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_reports")
