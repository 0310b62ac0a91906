"""Exploratory statistics on the stored hourly table, computed across all systems."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import distributions, exploration, trends
from ridetide.plans.reports import EXPLORATION_TABLES, unpivot_reports, run_exploration
from ridetide.runtime import create_work_folder
from ridetide.sources.tables import read_history


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven summary tables as CSV and return their unpivoted measures."""
    outputs = run_exploration(
        read_history(spark, data_dir), create_work_folder(spark, "exploration")
    )
    return unpivot_reports(outputs, EXPLORATION_TABLES)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, dispersion and exact quartiles of every numeric column."""
    return exploration.numeric_summary(read_history(spark, data_dir))


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand by hour of day."""
    return exploration.demand_by_hour(read_history(spark, data_dir))


def demand_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean hourly demand by day of week."""
    return exploration.demand_by_day_of_week(read_history(spark, data_dir))


def weekday_vs_weekend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly demand profiles for weekdays and weekends."""
    return exploration.weekday_vs_weekend_hourly(read_history(spark, data_dir))


def seasonal_user_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total casual and registered rides by season."""
    return exploration.seasonal_user_mix(read_history(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the demand, weather and calendar columns."""
    return exploration.correlation_matrix(read_history(spark, data_dir))


def casual_vs_registered_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return casual and registered demand by hour of day, with the casual share."""
    return exploration.casual_vs_registered_hourly(read_history(spark, data_dir))


def casual_vs_registered_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return casual and registered demand by day of week."""
    return exploration.casual_vs_registered_by_day(read_history(spark, data_dir))


def rider_means_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand per rider type by hour and by day of week, in long format for charts."""
    return exploration.rider_means_long(read_history(spark, data_dir))


def weather_impact_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of each rider type's demand with temperature, humidity and wind."""
    return exploration.weather_impact_by_user_type(read_history(spark, data_dir))


def temperature_band_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand by temperature band and time of day."""
    return exploration.temperature_band_by_time_of_day(read_history(spark, data_dir))


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of hourly demand and the three weather measures."""
    return distributions.histograms(read_history(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed density curves of demand and weather, scaled to overlay their histograms."""
    return distributions.density_curves(read_history(spark, data_dir))


def season_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of hourly demand by season."""
    return distributions.season_boxes(read_history(spark, data_dir))


def season_outlier_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours whose demand is an outlier within their system and season."""
    return distributions.find_outlier_hours(read_history(spark, data_dir))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fast approximate quartiles of demand and weather, per season and overall."""
    return distributions.estimate_quartiles(read_history(spark, data_dir))


def weather_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of each rider type's demand on each weather measure."""
    return trends.trend_lines(read_history(spark, data_dir))


def weather_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed-form 95% confidence bands for the weather trend lines."""
    return trends.compute_confidence_bands(read_history(spark, data_dir))


def weather_trend_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% bootstrap bands for the trend lines, allowing for heteroscedasticity."""
    return trends.bootstrap_bands(read_history(spark, data_dir))
