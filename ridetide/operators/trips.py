"""Parse raw trips and aggregate them into hourly ride counts.

Trips are by far the largest table. These operators scan it once and shuffle only partial counts,
so data skew in a system or an hour does not produce oversized tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.functions.columns import with_pushdown_barrier
from ridetide.functions.riders import RIDER_CLASSES, rider_class
from ridetide.functions.wallclock import floor_to_hour, parse_time
from ridetide.operators.reshape import union_all
from ridetide.schemas import RIDER_COUNTS, SYSTEM_HOUR


def parse_trips(trips: DataFrame) -> DataFrame:
    """Add ``start_time``, ``hour`` and ``rider_class``; invalid timestamps become null."""
    start_time = with_pushdown_barrier(parse_time(F.col("start_date")))
    return trips.withColumn("start_time", start_time).withColumns(
        {
            "hour": floor_to_hour(F.col("start_time")),
            "rider_class": rider_class(F.col("member_type")),
        }
    )


def get_valid_trips(trips: DataFrame, year: int | None = None) -> DataFrame:
    """Return parsed trips with a valid start time, optionally filtered to ``year``."""
    start_time = F.col("start_time")
    predicate = start_time.isNotNull() if year is None else F.year(start_time) == year
    return parse_trips(trips).filter(predicate)


def count_riders(parsed_trips: DataFrame, *keys: str) -> DataFrame:
    """Compute ``casual_count``, ``registered_count`` and ``other_count`` per key."""
    rider = F.col("rider_class")
    counts = (
        F.count_if(rider == name).alias(f"{name}_count") for name in RIDER_CLASSES
    )
    return parsed_trips.groupBy(*keys).agg(*counts)


def hourly_counts(trips: DataFrame, year: int | None = None) -> DataFrame:
    """Count casual and registered rides per system and hour.

    Other riders are excluded from the counts but still produce a row for their hour, which
    distinguishes it from an hour with no reported trips.
    """
    return count_riders(get_valid_trips(trips, year), *SYSTEM_HOUR).select(
        *SYSTEM_HOUR, *RIDER_COUNTS
    )


def count_rides_by_file_hour(trips: DataFrame) -> DataFrame:
    """Count rides per file, system and hour, the base grain for the audit and demand rollups."""
    return count_riders(get_valid_trips(trips), "file_id", *SYSTEM_HOUR)


def roll_up_file_counts(file_hour_counts: DataFrame) -> DataFrame:
    """Roll up :func:`count_rides_by_file_hour` output to the grain of :func:`hourly_counts`.

    Counts from overlapping files are summed.
    """
    return add_counts(SYSTEM_HOUR, file_hour_counts.select(*SYSTEM_HOUR, *RIDER_COUNTS))


def add_counts(keys: tuple[str, ...], *parts: DataFrame) -> DataFrame:
    """Merge partial counts by summing every non-key column per key."""
    partial_counts = union_all(parts)
    sums = (
        F.sum(name).alias(name) for name in partial_counts.columns if name not in keys
    )
    return partial_counts.groupBy(*keys).agg(*sums)
