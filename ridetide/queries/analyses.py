"""Queries for the serving table and the per-system analyses and dashboard extracts."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import analyses, dashboard
from ridetide.plans import reports
from ridetide.runtime import create_work_folder
from ridetide.sources.serving import (
    SERVING_TABLE_NAME,
    default_location,
    publish_serving_table,
)
from ridetide.sources.tables import read_history


def serving_table_publish(
    spark: SparkSession, data_dir: str, name: str = SERVING_TABLE_NAME
) -> DataFrame:
    """Publish each hour's latest run as the SQL table ``hourly_demand`` and return that table."""
    return publish_serving_table(
        read_history(spark, data_dir), name, default_location(spark, name)
    )


def analysis_report(
    spark: SparkSession, data_dir: str, name: str = SERVING_TABLE_NAME
) -> DataFrame:
    """Publish ``hourly_demand``, write the eight analyses and return their unpivoted measures."""
    serving = serving_table_publish(spark, data_dir, name)
    outputs = reports.run_analyses(serving, create_work_folder(spark, "analyses"))
    return reports.unpivot_reports(outputs, reports.ANALYSES, "system_id")


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard extracts and return control totals for the written data."""
    history = read_history(spark, data_dir)
    output_dir = create_work_folder(spark, "dashboard")
    return reports.compute_control_totals(
        reports.refresh_dashboard(history, output_dir)
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average demand by hour of day and rider type, showing the commuter peaks."""
    return analyses.hourly_profile(read_history(spark, data_dir))


def seasonal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total rides by season and rider type, with the casual percentage."""
    return analyses.seasonal_split(read_history(spark, data_dir))


def temperature_band_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour count and average demand by temperature band."""
    return analyses.temperature_band_demand(read_history(spark, data_dir))


def daypart_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average demand by time of day for weekdays and weekends."""
    return analyses.daypart_by_day_type(read_history(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total rides per month, showing seasonality."""
    return analyses.monthly_trend(read_history(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's ten busiest hours, with their weather and day type."""
    return analyses.busiest_hours(read_history(spark, data_dir))


def imputation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much weather data was observed and how much was imputed by each method."""
    return analyses.imputation_summary(read_history(spark, data_dir))


def day_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average demand on holidays, working days and weekends."""
    return analyses.day_category_demand(read_history(spark, data_dir))


def day_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard crosstab of time of day by weekday, weekend and holiday."""
    return dashboard.day_type_crosstab(read_history(spark, data_dir))


def rider_type_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean casual and registered demand by hour of day for the dashboard line chart."""
    return dashboard.rider_type_by_hour(read_history(spark, data_dir))


def temp_humidity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand by temperature and humidity for the heat map, including empty cells."""
    return dashboard.temp_humidity_grid(read_history(spark, data_dir))


def temperature_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored hour's demand and temperature for the dashboard scatter plot."""
    return dashboard.temperature_scatter(read_history(spark, data_dir))
