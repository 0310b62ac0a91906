"""Calendar demand profiles computed directly from raw trips, without weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.functions.calendar import is_holiday
from ridetide.functions.ratios import rounded_ratio
from ridetide.functions.wallclock import HOURS_PER_DAY, hours_in_year
from ridetide.operators.master import hour_dimension, zero_fill_demand
from ridetide.operators.reshape import zero_fill_slots
from ridetide.operators.trips import count_riders, get_valid_trips
from ridetide.schemas import RIDER_COUNTS


def join_demand_to_calendar(trips: DataFrame, year: int) -> DataFrame:
    """Join hourly ride counts, summed across all systems, to the hour dimension."""
    hour_dim = hour_dimension(trips.sparkSession, year)
    counts_by_hour = F.broadcast(count_riders(get_valid_trips(trips, year), "hour"))
    demand = zero_fill_demand(hour_dim.join(counts_by_hour, "hour", "left"))
    return demand.select(*hour_dim.columns, "total_rentals", "is_imputed_rides")


def count_holiday_rides(trips: DataFrame) -> DataFrame:
    """Count the rides started on each observed holiday between the first and last trip.

    One pass computes both the date range and the holiday counts (at most 12 values per year).
    """
    day, year = F.col("day"), F.col("year")
    on_holiday = is_holiday(day)
    daily_counts = (
        get_valid_trips(trips)
        .groupBy(F.col("start_time").cast("date").alias("day"))
        .count()
    )
    holiday_rides = F.collect_list(F.when(on_holiday, F.struct(day, "count")))
    summary = daily_counts.agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.map_from_entries(holiday_rides).alias("rides"),
    )
    days_of_year = F.sequence(
        F.greatest("first_day", F.make_date(year, F.lit(1), F.lit(1))),
        F.least("last_day", F.make_date(year, F.lit(12), F.lit(31))),
    )
    ride_count = F.coalesce(F.try_element_at("rides", day), F.lit(0))
    return (
        summary.withColumn(
            "year", F.explode(F.sequence(F.year("first_day"), F.year("last_day")))
        )
        .withColumn("day", F.explode(days_of_year))
        .filter(on_holiday)
        .select(day.alias("holiday_date"), ride_count.alias("rides"))
    )


def compute_system_hourly_profile(trips: DataFrame, year: int) -> DataFrame:
    """Compute mean rides per system and hour of day, counting hours without rides as zero."""
    valid_trips = get_valid_trips(trips, year).withColumn(
        "hour_of_day", F.hour("start_time")
    )
    counts = count_riders(valid_trips, "system_id", "hour_of_day")
    filled_counts = zero_fill_slots(
        counts, ["system_id"], "hour_of_day", HOURS_PER_DAY, RIDER_COUNTS
    )
    casual, registered = map(F.col, RIDER_COUNTS)
    days_in_year = F.lit(hours_in_year(year) // HOURS_PER_DAY)
    return filled_counts.select(
        "system_id",
        F.col("hour_of_day").cast("smallint"),
        rounded_ratio(casual + registered, days_in_year, 1).alias("avg_total"),
        rounded_ratio(casual, days_in_year, 1).alias("avg_casual"),
        rounded_ratio(registered, days_in_year, 1).alias("avg_registered"),
    )


def compute_dock_hourly_profile(trips: DataFrame, year: int) -> DataFrame:
    """Compute mean rides per dock and hour of day, split by working and non-working days."""
    dock_keys = ["system_id", "start_dock_id"]
    slot = F.col("slot")
    start_time = F.col("start_time")
    days_in_year = hours_in_year(year) // HOURS_PER_DAY
    working_days = _get_working_days(trips.sparkSession, year)

    working_day_flag = F.dayofyear(start_time).isin(working_days).cast("int")
    valid_trips = get_valid_trips(
        trips.dropna(subset="start_dock_id"), year
    ).withColumn("slot", working_day_flag * HOURS_PER_DAY + F.hour(start_time))
    counts = count_riders(valid_trips, *dock_keys, "slot")

    is_working_day = slot >= HOURS_PER_DAY
    num_days = F.when(is_working_day, len(working_days)).otherwise(
        days_in_year - len(working_days)
    )
    return zero_fill_slots(
        counts, dock_keys, "slot", 2 * HOURS_PER_DAY, RIDER_COUNTS
    ).select(
        *dock_keys,
        is_working_day.cast("tinyint").alias("workingday"),
        (slot % HOURS_PER_DAY).cast("smallint").alias("hour_of_day"),
        (F.col("casual_count") / num_days).alias("casual_avg"),
        (F.col("registered_count") / num_days).alias("registered_avg"),
    )


def _get_working_days(spark: SparkSession, year: int) -> list[int]:
    """Return working days as day-of-year numbers, to avoid evaluating holiday rules per trip."""
    working_days = hour_dimension(spark, year).filter(
        "workingday = 1 AND hour_of_day = 0"
    )
    return [
        day_of_year
        for (day_of_year,) in working_days.select(F.dayofyear("hour")).collect()
    ]
