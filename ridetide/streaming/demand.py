"""Streaming table of hourly demand and observed weather, built from trip and report streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.operators.trips import count_riders, get_valid_trips
from ridetide.operators.weather import parse_routine_reports
from ridetide.runtime import lookup_join
from ridetide.schemas import MEASURES, RIDER_COUNTS, SYSTEM_HOUR
from ridetide.sources.stored_table import partition_by_quarter
from ridetide.streaming.live_table import LiveTable

_SOURCE_KEYS = ["is_report", "sender_id"]


def live_demand_with_weather(
    trips: DataFrame, reports: DataFrame, systems: DataFrame, folder: str, year: int
) -> LiveTable:
    """Build a live table of the year's hourly ride counts, with station weather where available.

    Both streams run in one query, so they share a batch id and either may arrive first. Each side
    writes a partial row keyed by system and hour, which avoids a stream-stream join.
    """
    system_keys = F.lit(False).alias("is_report"), F.col("system_id").alias("sender_id")
    trip_events = get_valid_trips(trips, year).select(
        *system_keys, "hour", "rider_class"
    )
    station_keys = F.lit(True).alias("is_report"), F.col("station_id").alias(
        "sender_id"
    )
    report = F.struct("report_time", "line_no", *MEASURES).alias("report")
    weather_events = parse_routine_reports(reports, year).select(
        *station_keys, "hour", report
    )
    system_lookup = systems.select(*station_keys, "system_id")
    n_systems = systems.count()

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        counts_df = count_riders(batch_df, *_SOURCE_KEYS, "hour", "report")
        joined_df = lookup_join(
            counts_df, system_lookup, _SOURCE_KEYS, n_systems, how="left"
        )
        is_ride = ~F.col("is_report")
        partial_rows = joined_df.filter(
            is_ride | F.col("system_id").isNotNull()
        ).select(
            F.coalesce("system_id", "sender_id").alias("system_id"),
            "hour",
            *(F.when(is_ride, F.col(name)).alias(name) for name in RIDER_COUNTS),
            "report",
        )
        return _merge_rides_and_reports(partial_rows)

    events = trip_events.unionByName(weather_events, allowMissingColumns=True)
    return LiveTable.folding(
        events,
        folder,
        partition_by_quarter("hour"),
        aggregate_batch,
        _merge_rides_and_reports,
        _select_hours_with_rides,
    )


def _merge_rides_and_reports(halves: DataFrame) -> DataFrame:
    """Sum rides and keep the earliest report per system and hour. A missing side stays null."""
    sums = (F.sum(name).alias(name) for name in RIDER_COUNTS)
    return halves.groupBy(*SYSTEM_HOUR).agg(*sums, F.min("report").alias("report"))


def _select_hours_with_rides(hours: DataFrame) -> DataFrame:
    casual, registered = map(F.col, RIDER_COUNTS)
    return hours.filter(casual.isNotNull()).select(
        *SYSTEM_HOUR,
        *RIDER_COUNTS,
        (casual + registered).alias("total_rentals"),
        F.col("report").isNotNull().alias("has_report"),
        *(f"report.{measure}" for measure in MEASURES),
    )
