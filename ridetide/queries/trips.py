"""Queries on raw trips and their source files."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import audit, docks, profiles
from ridetide.operators.trips import count_riders, hourly_counts, get_valid_trips
from ridetide.plans.folder_ingest import (
    find_refused_files,
    run_folder_ingest,
    run_harmonization,
)
from ridetide.runtime import create_work_folder
from ridetide.schemas import DEFAULT_YEAR
from ridetide.sources.drop_folders import DropFolders
from ridetide.sources.files import write_json
from ridetide.sources.tables import read_table


def trips_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source, start time, hour and rider class of each trip with a valid start time."""
    trips = get_valid_trips(read_table(spark, data_dir, "trips"))
    return trips.select(
        "file_id", "line_no", "system_id", "start_time", "hour", "rider_class"
    )


def hourly_rider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count casual and registered rides for each system and hour with at least one trip."""
    return hourly_counts(read_table(spark, data_dir, "trips"))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's resolved columns and rider class counts, and write them as nested JSON."""
    audit_df = _audit_trip_files(spark, data_dir)
    written_df = write_json(
        audit.nest_audit(audit_df), f"{create_work_folder(spark, 'audit')}/ingest_audit"
    )
    return written_df.select("*", "member_counts.*").select(*audit_df.columns)


def system_run_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each system passes validation and, if not, the first failure reason."""
    systems = read_table(spark, data_dir, "systems")
    reports = read_table(spark, data_dir, "weather_reports")
    return audit.validate_systems(
        systems, _audit_trip_files(spark, data_dir), reports
    ).drop("station_id")


def gate_refusal_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header, unmapped ratio and unmapped labels of each file blocking the main job."""
    files = read_table(spark, data_dir, "trip_files")
    return audit.get_rejection_details(files, read_table(spark, data_dir, "trips"))


def rider_label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each system's rider labels and their classes, to help debug validation failures."""
    return audit.review_rider_labels(read_table(spark, data_dir, "trips"))


def ride_reconciliation(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Reconcile each system's raw rows with the year's demand, counting dropped rows by reason."""
    return audit.reconcile_rides(read_table(spark, data_dir, "trips"), year)


def overlapping_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files containing the same rides, which the hourly aggregation would double-count."""
    return audit.find_overlapping_files(read_table(spark, data_dir, "trips"))


def approx_hour_coverage(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Estimate the hours and dock-hours with trips, to detect missing files before a full run."""
    return audit.estimate_hour_coverage(read_table(spark, data_dir, "trips"), year)


def silent_stretches(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find long gaps in the trip data, which the hourly table would report as zero demand."""
    systems = read_table(spark, data_dir, "systems")
    return audit.find_trip_gaps(systems, read_table(spark, data_dir, "trips"), year)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides on each observed US federal holiday within the date range of the trips."""
    return profiles.count_holiday_rides(read_table(spark, data_dir, "trips"))


def calendar_hours(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return every hour of the year with its calendar features and demand across all systems."""
    return profiles.join_demand_to_calendar(read_table(spark, data_dir, "trips"), year)


def raw_hourly_profile(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute each system's average demand by hour of day from its raw trips."""
    return profiles.compute_system_hourly_profile(
        read_table(spark, data_dir, "trips"), year
    )


def dock_hourly_profile(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute each dock's average hourly profile for working and non-working days."""
    return profiles.compute_dock_hourly_profile(
        read_table(spark, data_dir, "trips"), year
    )


def dock_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dock's daily flows and the bikes and free slots required to cover them."""
    return docks.compute_daily_balance(read_table(spark, data_dir, "trips"))


def trip_header_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the start and rider columns of each uploaded file from its header alone."""
    return audit.resolve_upload_headers(read_table(spark, data_dir, "trip_uploads"))


def trip_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts from the drop folders for systems whose files all pass validation."""
    folders = _create_drop_folders(spark, data_dir)
    return run_folder_ingest(folders, create_work_folder(spark, "ingest"))[
        "hourly_counts"
    ]


def refused_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List drop folder files that block their system, with rejection reasons to report upstream."""
    rejected_df = find_refused_files(_create_drop_folders(spark, data_dir))
    return rejected_df.withColumnRenamed("file_id", "upload_id")


def trip_csv_harmonize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the start and rider fields of all drop folder records to a common schema."""
    outputs = run_harmonization(
        _create_drop_folders(spark, data_dir), create_work_folder(spark, "harmonized")
    )
    return outputs["records"].withColumnRenamed("file_id", "upload_id")


def _audit_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = count_riders(
        get_valid_trips(read_table(spark, data_dir, "trips")), "file_id"
    )
    return audit.audit_files(read_table(spark, data_dir, "trip_files"), counts)


def _create_drop_folders(spark: SparkSession, data_dir: str) -> DropFolders:
    uploads = read_table(spark, data_dir, "trip_uploads")
    return DropFolders.from_uploads(uploads, create_work_folder(spark, "drop-folders"))
