"""Jobs that ingest trip CSV files from each system's drop folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.functions.headers import bound_columns, is_bound
from ridetide.operators.audit import audit_files, nest_audit, find_rejected_files
from ridetide.operators.trips import (
    count_riders,
    roll_up_file_counts,
    count_rides_by_file_hour,
    get_valid_trips,
)
from ridetide.runtime import stage
from ridetide.sources.drop_folders import DropFolders
from ridetide.sources.files import write_all, write_csv, write_json, write_parquet


def run_folder_ingest(folders: DropFolders, output_dir: str) -> dict[str, DataFrame]:
    """Validate every file and write hourly counts for the systems whose files all pass.

    A file is rejected if its header cannot be mapped to the required columns or too many of its
    rows have an unmapped rider type. Returns the written outputs: ``hourly_counts`` (CSV), and
    ``ingest_audit``, ``refused_files``, ``empty_folders`` and ``unknown_folders`` (JSON). A rerun
    overwrites them.
    """
    file_hour_counts = stage(count_rides_by_file_hour(folders.records()), "file-hours")
    audit = stage(audit_files(folders.files, file_hour_counts), "audit")
    rejected_files = find_rejected_files(folders.files, audit)
    counts = roll_up_file_counts(
        file_hour_counts.join(rejected_files, "system_id", "left_anti")
    )
    outputs = {
        "hourly_counts": (write_csv, counts),
        "ingest_audit": (write_json, nest_audit(audit)),
        "refused_files": (write_json, rejected_files),
        "empty_folders": (
            write_json,
            folders.systems.join(audit, "system_id", "left_anti"),
        ),
        "unknown_folders": (write_json, folders.unknown_folders),
    }
    return write_all(outputs, output_dir)


def find_refused_files(folders: DropFolders) -> DataFrame:
    """Return the files that :func:`run_folder_ingest` would reject.

    This is a dry run: no hourly counts are computed or written.
    """
    counts = count_riders(get_valid_trips(folders.records()), "file_id")
    return find_rejected_files(folders.files, audit_files(folders.files, counts))


def run_harmonization(folders: DropFolders, output_dir: str) -> dict[str, DataFrame]:
    """Load the start and rider fields of all files into one table, without parsing or validation.

    Returns the written outputs: ``records`` (Parquet), and the ``unbound_files`` and
    ``unknown_folders`` that produced no records (JSON).
    """
    records = folders.records().withColumnsRenamed(
        {"start_date": "start_raw", "member_type": "rider_raw"}
    )
    unbound = folders.files.withColumns(bound_columns(F.col("header"))).filter(
        ~is_bound()
    )
    outputs = {
        "records": (write_parquet, records),
        "unbound_files": (
            write_json,
            unbound.select("system_id", "file_name", "header"),
        ),
        "unknown_folders": (write_json, folders.unknown_folders),
    }
    return write_all(outputs, output_dir)
