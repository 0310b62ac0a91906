"""Data quality checks on ingested trips: file audits, system validation and row reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions.columns import first_match, strip
from ridetide.functions.headers import (
    bound_columns,
    header_names,
    is_bound,
    is_trip_csv,
)
from ridetide.functions.ratios import rounded_ratio, safe_ratio
from ridetide.functions.riders import (
    CASUAL,
    OTHER,
    REGISTERED,
    RIDER_CLASSES,
    MAX_UNMAPPED_RIDER_RATIO,
    rider_class,
)
from ridetide.functions.wallclock import hour_of_year
from ridetide.operators.quality import missing_hours
from ridetide.operators.reshape import alias_columns
from ridetide.operators.trips import parse_trips, get_valid_trips
from ridetide.runtime import lookup_join, spread, stage

GATE_OK = "ok"
MAX_INACTIVE_HOURS = 12

# 2^14 registers give a standard error near 0.8% in at most 16 kB per sketch.
_HLL_LG_CONFIG_K = 14


def resolve_upload_headers(uploads: DataFrame) -> DataFrame:
    """Resolve each upload's start and rider columns and its status: bound, unbound or skipped."""
    is_readable = is_trip_csv(F.col("file_name"))
    status = (
        F.when(~is_readable, "skipped").when(is_bound(), "bound").otherwise("unbound")
    )
    return (
        uploads.withColumn(
            "header", F.when(is_readable, header_names(F.col("content")))
        )
        .withColumns(bound_columns(F.col("header")))
        .withColumn("status", status)
        .select(
            "upload_id",
            "system_id",
            "file_name",
            "status",
            "start_column",
            "member_column",
        )
    )


def audit_files(
    trip_files: DataFrame, counts: DataFrame, limit: float = MAX_UNMAPPED_RIDER_RATIO
) -> DataFrame:
    """Return one row per listed file with its resolved columns and ride counts by rider class.

    ``counts`` holds rides by class for each ``file_id``, or at any finer grain. A file without
    valid rows gets zero counts and passes. ``over_limit`` uses the unrounded unmapped rider ratio.
    """
    per_file = counts.groupBy("file_id").agg(
        *(F.sum(f"{name}_count").alias(name) for name in RIDER_CLASSES)
    )
    other = F.col(OTHER)
    rides = F.col(CASUAL) + F.col(REGISTERED) + other
    other_ratio = F.coalesce(rounded_ratio(other, rides, 6, half_even=True), F.lit(0.0))
    return (
        trip_files.select(
            "file_id",
            "system_id",
            "file_name",
            *alias_columns(bound_columns(F.col("header"))),
        )
        .join(per_file, "file_id", "left")
        .fillna(0, list(RIDER_CLASSES))
        .withColumns(
            {"other_ratio": other_ratio, "over_limit": safe_ratio(other, rides) > limit}
        )
    )


def nest_audit(audit: DataFrame) -> DataFrame:
    """Nest the audit's three rider class counts in a ``member_counts`` struct."""
    return audit.withColumn("member_counts", F.struct(*RIDER_CLASSES)).drop(
        *RIDER_CLASSES
    )


def validate_systems(
    systems: DataFrame, audit: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each system's ``status``: ``ok``, or the first failed check that blocks processing.

    A single invalid file fails its whole system. ``weather`` is any table with a row for each
    ``station_id`` that has reported.
    """
    count_aggs = {
        "files": F.count("*"),
        "unbound_files": F.count_if(~is_bound()),
        "offending_files": F.count_if("over_limit"),
    }
    stations = weather.select("station_id", F.lit(True).alias("has_weather")).distinct()
    reasons = [
        (F.col("files") == 0, "no_trip_files"),
        (F.col("unbound_files") > 0, "unknown_header"),
        (F.col("offending_files") > 0, "unmapped_riders"),
        (F.col("has_weather").isNull(), "no_weather"),
    ]
    return (
        systems.join(stations, "station_id", "left")
        .join(
            audit.groupBy("system_id").agg(*alias_columns(count_aggs)),
            "system_id",
            "left",
        )
        .fillna(0, list(count_aggs))
        .select(
            "system_id",
            "station_id",
            first_match(reasons, GATE_OK).alias("status"),
            *count_aggs,
        )
    )


def find_rejected_files(trip_files: DataFrame, audit: DataFrame) -> DataFrame:
    """Return files that fail system validation, with the ``reason``, header and unmapped ratio."""
    reason = F.when(~is_bound(), "unknown_header").when(
        F.col("over_limit"), "unmapped_riders"
    )
    rejected = audit.withColumn("reason", reason).dropna(subset="reason")
    return rejected.join(trip_files.select("file_id", "header"), "file_id").select(
        "file_id", "system_id", "file_name", "reason", "header", "other_ratio"
    )


def get_rejection_details(
    trip_files: DataFrame, trips: DataFrame, limit: float = MAX_UNMAPPED_RIDER_RATIO
) -> DataFrame:
    """Return each rejected file's header, missing columns and unmapped rider labels.

    Only one count per file and unmapped label is shuffled. Labels are listed most frequent first.
    """
    label, rides = F.col("label"), F.col("count")
    unmapped = F.when(F.col("rider_class") == OTHER, _normalized_rider_label()).alias(
        "label"
    )
    sortable_labels = F.collect_list(F.when(label.isNotNull(), F.struct(-rides, label)))
    label_counts = get_valid_trips(trips).groupBy("file_id", unmapped).count()
    per_file = label_counts.groupBy("file_id").agg(
        (F.sum(F.when(label.isNotNull(), rides)) / F.sum(rides)).alias("other_ratio"),
        F.sort_array(sortable_labels)["label"].alias("labels"),
    )
    resolved = zip(("start", "rider"), bound_columns(F.col("header")).values())
    missing = F.array_compact(
        F.array(*(F.when(column.isNull(), role) for role, column in resolved))
    )
    files = trip_files.join(per_file, "file_id", "left").fillna(0.0, "other_ratio")
    return files.select(
        "file_id",
        "system_id",
        "file_name",
        "header",
        missing.alias("lacking_columns"),
        "other_ratio",
        (F.col("other_ratio") > limit).alias("over_limit"),
        F.coalesce("labels", F.array()).alias("unmapped_labels"),
    ).filter(F.col("over_limit") | (F.size("lacking_columns") > 0))


def file_tallies(trips: DataFrame) -> DataFrame:
    """Count each file's rows with invalid and valid starts, and valid rows with unmapped riders."""
    is_valid = F.col("start_time").isNotNull()
    count_aggs = {
        "invalid_rows": F.count_if(~is_valid),
        "valid_rows": F.count_if(is_valid),
        "other_rows": F.count_if(is_valid & (F.col("rider_class") == OTHER)),
    }
    return parse_trips(trips).groupBy("file_id").agg(*alias_columns(count_aggs))


def flag_unmapped_riders(
    tallies: DataFrame, limit: float = MAX_UNMAPPED_RIDER_RATIO
) -> DataFrame:
    """Add ``other_ratio`` and ``over_limit`` to the output of :func:`file_tallies`."""
    ratio = safe_ratio(F.col("other_rows"), F.col("valid_rows"))
    return tallies.withColumns({"other_ratio": ratio, "over_limit": ratio > limit})


def review_rider_labels(trips: DataFrame) -> DataFrame:
    """Return each system's rider labels with their class, ride and file counts, and ride share.

    Labels are free text with unbounded cardinality, so system totals are joined in rather than
    computed over a window.
    """
    label = _normalized_rider_label().alias("label")
    per_file = get_valid_trips(trips).groupBy("system_id", label, "file_id").count()
    count_aggs = F.sum("count").alias("rides"), F.count("*").alias("files")
    label_counts = stage(
        per_file.groupBy("system_id", "label").agg(*count_aggs), "labels"
    )
    totals = label_counts.groupBy("system_id").agg(F.sum("rides").alias("system_rides"))
    return lookup_join(label_counts, totals, ["system_id"], totals.count()).select(
        "system_id",
        "label",
        rider_class(F.col("label")).alias("rider_class"),
        "rides",
        "files",
        (F.col("rides") / F.col("system_rides")).alias("share"),
    )


def reconcile_rides(trips: DataFrame, year: int) -> DataFrame:
    """Break down each system's raw row count into the year's rides and dropped rows by reason."""
    start_time = F.col("start_time")
    rider = F.col("rider_class")
    in_year = F.year(start_time) == year
    count_aggs = {
        "raw_rows": F.count("*"),
        "invalid_start": F.count_if(start_time.isNull()),
        "outside_year": F.count_if(~in_year),
        "other_riders": F.count_if(in_year & (rider == OTHER)),
        "casual_count": F.count_if(in_year & (rider == CASUAL)),
        "registered_count": F.count_if(in_year & (rider == REGISTERED)),
    }
    return parse_trips(trips).groupBy("system_id").agg(*alias_columns(count_aggs))


def find_overlapping_files(trips: DataFrame) -> DataFrame:
    """Find file pairs within a system that share rides, with the overlap's count and time range.

    Rides are keyed by start time, dock and bike. To avoid a self-join, each ride is aggregated to
    the set of files containing it, and rides are counted per file set. Pairs are then generated
    once per distinct set, and every generated pair appears in the result.
    """
    rides = (
        get_valid_trips(trips.dropna(subset=["start_dock_id", "bike_number"]))
        .groupBy("system_id", "start_time", "start_dock_id", "bike_number")
        .agg(F.sort_array(F.collect_set("file_id")).alias("files"))
    )
    file_sets = (
        rides.filter(F.size("files") > 1)
        .groupBy("system_id", "files")
        .agg(
            F.count("*").alias("shared_rides"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )
    later_files = F.filter("files", lambda file_id: file_id > F.col("file_a"))
    return (
        spread(
            file_sets.withColumn("file_a", F.explode("files")), "system_id", "file_a"
        )
        .withColumn("file_b", F.explode(later_files))
        .groupBy("system_id", "file_a", "file_b")
        .agg(
            F.sum("shared_rides").alias("shared_rides"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
        )
    )


def find_trip_gaps(
    systems: DataFrame,
    trips: DataFrame,
    year: int,
    max_inactive_hours: int = MAX_INACTIVE_HOURS,
) -> DataFrame:
    """Find each system's gaps longer than ``max_inactive_hours`` with no trips of any rider class.

    Such a gap more likely indicates a closure or missing data than zero demand. A listed system
    with no trips has a single gap covering the whole year.
    """
    expected = systems.select("system_id", F.lit(year).alias("year"))
    return missing_hours(get_valid_trips(trips, year), expected).filter(
        F.col("hours") > max_inactive_hours
    )


def estimate_hour_coverage(trips: DataFrame, year: int) -> DataFrame:
    """Count rides and estimate active hours and dock-hours for each system, by quarter and year.

    Only HyperLogLog sketches are shuffled; yearly estimates use the union of quarterly sketches.
    """
    hour = hour_of_year(F.col("start_time"))
    dock = F.col("start_dock_id")
    dock_hour = F.when(dock.isNotNull(), F.xxhash64(dock, hour))
    quarterly_sketches = (
        get_valid_trips(trips, year)
        .groupBy("system_id", F.quarter("start_time").alias("quarter"))
        .agg(
            F.count("*").alias("rides"),
            F.hll_sketch_agg(hour, _HLL_LG_CONFIG_K).alias("active_hours"),
            F.hll_sketch_agg(dock_hour, _HLL_LG_CONFIG_K).alias("active_dock_hours"),
        )
    )
    periods = F.array(F.format_string("Q%d", "quarter"), F.lit("year"))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("active_hours", "active_dock_hours")
    )
    return (
        quarterly_sketches.withColumn("period", F.explode(periods))
        .groupBy("system_id", "period")
        .agg(F.sum("rides").alias("rides"), *estimates)
    )


def _normalized_rider_label() -> Column:
    return F.coalesce(strip(F.lower("member_type")), F.lit(""))
