"""The eight standard analyses, computed per system.

They accept the hourly table or the serving table: flags may be numeric or boolean. Means and
percentages are rounded half away from zero from the exact ratio, as in a SQL database. In ordered
reports, ``position`` is the row number within each system.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions.calendar import DAYTIME_HOURS
from ridetide.functions.columns import ordinal_position
from ridetide.functions.labels import (
    ANALYSIS_BANDS,
    flag_label,
    temperature_band,
    weekend_label,
)
from ridetide.functions.ratios import rounded_ratio
from ridetide.operators.reshape import count_hours, top_per_key

_MEANS = {"avg_total": "total", "avg_casual": "casual", "avg_registered": "registered"}


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Compute mean demand by hour of day and rider type, which shows the commuter peaks."""
    return _aggregate_totals(hourly, "hour_of_day").select(
        "system_id", "hour_of_day", *_hourly_mean_columns()
    )


def seasonal_split(hourly: DataFrame) -> DataFrame:
    """Sum rides by season and rider type; ``casual_pct`` is a percentage, null without rides."""
    season_totals = _aggregate_totals(
        hourly, "season", also=[F.min("season_code").alias("code")]
    )
    return season_totals.select(
        "system_id",
        "season",
        _row_number_per_system("code", "season"),
        F.col("casual").alias("total_casual"),
        F.col("registered").alias("total_registered"),
        F.col("total").alias("total_rides"),
        rounded_ratio(100 * F.col("casual"), F.col("total"), 1).alias("casual_pct"),
    )


def temperature_band_demand(hourly: DataFrame) -> DataFrame:
    """Compute hours and mean demand by temperature band (lower bound inclusive), coldest first."""
    band = temperature_band(F.col("temp"), ANALYSIS_BANDS).alias("temp_band")
    position = _row_number_per_system(
        ordinal_position(F.col("temp_band"), ANALYSIS_BANDS)
    )
    return _aggregate_totals(hourly, band).select(
        "system_id", "temp_band", position, "hours", *_hourly_mean_columns()
    )


def daypart_by_day_type(hourly: DataFrame) -> DataFrame:
    """Compute mean demand by daypart for weekdays and weekends, from morning to night."""
    day_type = weekend_label(F.col("is_weekend")).alias("day_type")
    daypart_order = ordinal_position(
        F.col("time_of_day"), DAYTIME_HOURS
    ).asc_nulls_last()
    return _aggregate_totals(hourly, "time_of_day", day_type).select(
        "system_id",
        "time_of_day",
        "day_type",
        _row_number_per_system(daypart_order, "day_type", "time_of_day"),
        _mean("total").alias("avg_total"),
        "hours",
    )


def monthly_trend(hourly: DataFrame) -> DataFrame:
    """Compute monthly ride totals and the hourly mean over the hours present in the table."""
    return _aggregate_totals(hourly, "month").select(
        "system_id",
        "month",
        F.col("total").alias("total_rides"),
        _mean("total").alias("avg_hourly_rides"),
        F.col("casual").alias("casual_rides"),
        F.col("registered").alias("registered_rides"),
    )


def busiest_hours(hourly: DataFrame, count: int = 10) -> DataFrame:
    """Return each system's top hours by rides, breaking ties by earliest hour, then latest run."""
    order_by = [F.desc("total_rentals"), "hour", F.desc("run_generated_at")]
    return top_per_key(hourly, ["system_id"], order_by, count).select(
        "system_id",
        "position",
        "hour",
        "total_rentals",
        "casual_count",
        "registered_count",
        "temp",
        "time_of_day",
        weekend_label(F.col("is_weekend")).alias("day_type"),
    )


def imputation_summary(hourly: DataFrame) -> DataFrame:
    """Count each system's hours by weather quality flag: observed, or the imputation method."""
    flag = F.col("weather_quality_flag")
    total_hours = F.sum("hours").over(Window.partitionBy("system_id"))
    return (
        _aggregate_totals(hourly, flag)
        .withColumn("all_hours", total_hours)
        .select(
            "system_id",
            flag.cast("smallint"),
            flag_label(flag).alias("description"),
            "hours",
            rounded_ratio(100 * F.col("hours"), F.col("all_hours"), 2).alias(
                "pct_of_year"
            ),
        )
    )


def day_category_demand(hourly: DataFrame) -> DataFrame:
    """Compute mean demand on holidays, working days and weekends, busiest first."""
    category = (
        F.when(F.col("holiday").cast("boolean"), "Holiday")
        .when(F.col("workingday").cast("boolean"), "Working Day")
        .otherwise("Weekend")
        .alias("day_category")
    )
    means = _aggregate_totals(hourly, category).select(
        "system_id", "day_category", "hours", *_hourly_mean_columns()
    )
    position = _row_number_per_system(F.desc("avg_total"), "day_category")
    return means.select("system_id", "day_category", position, "hours", *_MEANS)


def yearly_totals(hourly: DataFrame) -> DataFrame:
    """Aggregate hours, rides and mean temperature per system and year, to compare across years."""
    return hourly.groupBy("system_id", F.year("hour").alias("year")).agg(
        F.count("*").alias("hours"),
        F.sum("casual_count").alias("casual_rides"),
        F.sum("registered_count").alias("registered_rides"),
        F.sum("total_rentals").alias("total_rides"),
        F.count_if(F.col("is_imputed_rides").cast("boolean")).alias("imputed_hours"),
        F.avg("temp").alias("avg_temp"),
    )


def _aggregate_totals(
    hourly: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    return hourly.groupBy("system_id", *keys).agg(
        count_hours(hourly).alias("hours"),
        F.sum("total_rentals").alias("total"),
        F.sum("casual_count").alias("casual"),
        F.sum("registered_count").alias("registered"),
        *also,
    )


def _mean(total_col: str) -> Column:
    return rounded_ratio(F.col(total_col), F.col("hours"), 1)


def _hourly_mean_columns() -> list[Column]:
    return [_mean(total_col).alias(name) for name, total_col in _MEANS.items()]


def _row_number_per_system(*order_by: Column | str) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy("system_id").orderBy(*order_by))
        .alias("position")
    )
