"""Data quality checks on the stored hourly table."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import quality
from ridetide.plans.etl import run_quality_check
from ridetide.runtime import create_work_folder
from ridetide.sources.tables import read_history


def master_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pass/warn report on each system's year as nested JSON and return it flattened."""
    report = run_quality_check(
        read_history(spark, data_dir), create_work_folder(spark, "quality")
    )
    return quality.flatten_quality_report(report)


def duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated hours and whether their values conflict across runs."""
    return quality.duplicate_hours(read_history(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of missing hours in a stored year, which duplicates can mask in a row count."""
    return quality.missing_hours(read_history(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column."""
    return quality.missing_summary(read_history(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-range weather values that trigger warnings in the quality report."""
    return quality.range_violations(read_history(spark, data_dir))
