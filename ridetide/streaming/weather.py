"""Live tables built from the weather report stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.operators.reshape import first_per_key
from ridetide.operators.weather import (
    fill_by_interpolation,
    first_reports,
    parse_routine_reports,
    build_station_hour_grid,
)
from ridetide.runtime import cached
from ridetide.schemas import BIGINT, DOUBLE, STATION_HOUR, TIME, TINYINT, build_schema
from ridetide.sources.stored_table import StoredTable, partition_by_bucket
from ridetide.streaming.live_table import LiveTable

FILLED_WEATHER = build_schema(
    station_id=BIGINT,
    hour=TIME,
    temp=DOUBLE,
    rhum=DOUBLE,
    wspd=DOUBLE,
    weather_quality_flag=TINYINT,
    batch_id=BIGINT,
)


def live_first_reports(
    reports: DataFrame, folder: str, year: int | None = None
) -> LiveTable:
    """Maintain the earliest routine report per station and hour, regardless of arrival order."""
    return LiveTable.folding(
        reports,
        folder,
        partition_by_bucket("station_id"),
        summarise=lambda batch_df: first_reports(parse_routine_reports(batch_df, year)),
        resolve=first_reports,
    )


def live_filled_weather(reports: DataFrame, folder: str, year: int) -> LiveTable:
    """Maintain a year of gap-filled hourly weather per station, updated after every batch.

    One late report can change hours anywhere in the year, so every station in a batch is
    recomputed from its stored first reports. Other stations are neither read nor written.
    """
    report_table = live_first_reports(reports, f"{folder}/standing_reports", year)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_table.apply_batch(batch_df, batch_id)
        with cached(batch_df.select("station_id").distinct()) as stations:
            station_reports = report_table.table.read_for(stations).join(
                stations, "station_id", "left_semi"
            )
            filled_df = fill_by_interpolation(
                build_station_hour_grid(station_reports, stations, year)
            )
            filled_table.append(
                filled_df.withColumn("batch_id", F.lit(batch_id).cast(BIGINT)), batch_id
            )

    filled_table = StoredTable(
        reports.sparkSession,
        folder,
        FILLED_WEATHER,
        partition_by_bucket("station_id"),
        resolve=lambda df: first_per_key(df, STATION_HOUR, [F.desc("batch_id")]),
    )
    return LiveTable(
        filled_table, reports, apply_batch, present=lambda df: df.drop("batch_id")
    )
