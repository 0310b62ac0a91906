"""Live tables built from the trip stream."""

from functools import partial

from pyspark.sql import DataFrame

from ridetide.operators.audit import file_tallies, flag_unmapped_riders
from ridetide.operators.trips import add_counts, hourly_counts
from ridetide.schemas import SYSTEM_HOUR
from ridetide.sources.stored_table import partition_by_bucket, partition_by_quarter
from ridetide.streaming.live_table import LiveTable

# Select columns on the stream: column pruning inside foreachBatch is not pushed down to the source.
TRIP_FIELDS = ("start_date", "member_type")


def live_hourly_counts(
    trips: DataFrame, folder: str, year: int | None = None
) -> LiveTable:
    """Maintain casual and registered ride counts per system and hour, including late rows."""
    return LiveTable.folding(
        trips.select("system_id", *TRIP_FIELDS),
        folder,
        partition_by_quarter("hour"),
        summarise=partial(hourly_counts, year=year),
        resolve=partial(add_counts, SYSTEM_HOUR),
    )


def live_rider_alerts(trips: DataFrame, folder: str) -> LiveTable:
    """Flag files by their running share of unmapped riders. Later rows can clear a flag."""
    return LiveTable.folding(
        trips.select("file_id", *TRIP_FIELDS),
        folder,
        partition_by_bucket("file_id"),
        summarise=file_tallies,
        resolve=partial(add_counts, ("file_id",)),
        present=flag_unmapped_riders,
    )
