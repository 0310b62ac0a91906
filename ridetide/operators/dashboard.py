"""The four datasets used by each system's dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions.columns import lookup, ordinal_position
from ridetide.functions.labels import (
    DASHBOARD_BANDS,
    DAY_PART_LABELS,
    bin_floor,
    temperature_band,
)
from ridetide.runtime import spread

TEMP_BIN_WIDTH = 5
HUMIDITY_BIN_WIDTH = 10


def day_type_crosstab(hourly: DataFrame) -> DataFrame:
    """Pivot mean demand with dayparts as rows, and weekday, weekend and holiday as columns."""
    holiday = F.col("holiday") == 1
    weekend = F.col("is_weekend") == 1
    daypart = F.col("time_of_day")
    day_types = {
        "weekday": ~holiday & ~weekend,
        "weekend": ~holiday & weekend,
        "holiday": holiday,
    }
    means = (
        F.avg(F.when(condition, F.col("total_rentals"))).alias(name)
        for name, condition in day_types.items()
    )
    return (
        hourly.groupBy("system_id", daypart)
        .agg(*means)
        .select(
            "system_id",
            daypart,
            lookup(daypart, DAY_PART_LABELS, default=daypart).alias("day_part"),
            ordinal_position(daypart, DAY_PART_LABELS).alias("position"),
            *day_types,
        )
    )


def rider_type_by_hour(hourly: DataFrame) -> DataFrame:
    """Compute mean demand by hour of day in long format, with one series per rider type."""
    keys = ["system_id", "hour_of_day"]
    means = hourly.groupBy(*keys).agg(
        F.avg("casual_count").alias("Casual Count"),
        F.avg("registered_count").alias("Registered Count"),
    )
    return means.unpivot(keys, None, "measure_name", "avg_rentals")


def temp_humidity_grid(hourly: DataFrame) -> DataFrame:
    """Build each system's temperature-humidity heat map of mean demand, including empty cells."""
    cell_keys = ["system_id", "temp_bin", "rhum_bin"]
    binned = hourly.dropna(subset=["temp", "rhum"]).withColumns(
        {
            "temp_bin": bin_floor(F.col("temp"), TEMP_BIN_WIDTH),
            "rhum_bin": bin_floor(F.col("rhum"), HUMIDITY_BIN_WIDTH),
        }
    )
    cell_stats = binned.groupBy(*cell_keys).agg(
        F.count("*").alias("hours"), F.avg("total_rentals").alias("avg_total")
    )
    extents = binned.groupBy("system_id").agg(
        _min_max_struct("temp_bin"), _min_max_struct("rhum_bin")
    )
    # A single outlier can inflate a grid, so repartition before exploding the humidity axis.
    grid_rows = spread(
        extents.withColumn("temp_bin", _explode_axis("temp_bin", TEMP_BIN_WIDTH)),
        *cell_keys[:2],
    )
    grid = grid_rows.withColumn(
        "rhum_bin", _explode_axis("rhum_bin", HUMIDITY_BIN_WIDTH)
    )
    return grid.join(cell_stats, cell_keys, "left").fillna(0, "hours")


def temperature_scatter(hourly: DataFrame) -> DataFrame:
    """Return one scatter plot point of demand against temperature for each hourly row."""
    band = temperature_band(F.col("temp"), DASHBOARD_BANDS).alias("temp_band")
    return hourly.select("system_id", "hour", "season", "temp", "total_rentals", band)


def _min_max_struct(name: str) -> Column:
    return F.struct(F.min(name).alias("first"), F.max(name).alias("last")).alias(name)


def _explode_axis(name: str, step: int) -> Column:
    return F.explode(F.sequence(f"{name}.first", f"{name}.last", F.lit(step)))
