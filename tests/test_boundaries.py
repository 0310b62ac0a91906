"""Test ties and boundary values that are rare in typical data against hand-computed results."""

from datetime import timedelta
from ridetide.operators import analyses, audit, dashboard, distributions, docks
from ridetide.operators.sensitivity import compute_dock_sensitivity
from ridetide.operators.weather import clean_weather
from tests.support import (
    parse_ts,
    make_df,
    make_weather_report,
    make_hourly_row,
    trip,
    values,
)


def make_history_df(spark, *row_overrides: dict):
    """Build one hourly history row per dict of overrides; all rows default to the same hour."""
    rows = [
        make_hourly_row(**{"hour": "2016-06-01", **overrides})
        for overrides in row_overrides
    ]
    return make_df(spark, "hourly_history", rows)


def test_audit_rounds_half_to_even_but_checks_limit_on_exact_ratio(spark):
    rider_counts = [
        (1, 0, 127, 1),
        (2, 0, 125, 3),
        (3, 0, 19, 1),
        (4, 0, 18_999_999, 1_000_000),
    ]
    counts_df = spark.createDataFrame(
        rider_counts, ["file_id", "casual_count", "registered_count", "other_count"]
    )
    files_df = make_df(
        spark, "trip_files", [{"file_id": file_id} for file_id in range(1, 6)]
    )
    assert values(
        audit.audit_files(files_df, counts_df), "file_id", "other_ratio", "over_limit"
    ) == [
        (1, 0.007812, False),
        (2, 0.023438, False),
        (3, 0.05, False),
        (4, 0.05, True),
        (5, 0.0, False),
    ]


def test_busiest_hours_breaks_ties_by_hour_then_latest_run(spark):
    hourly_df = make_history_df(
        spark,
        {"temp": 3.0, "run_generated_at": "2017-01"},
        {"temp": 2.0, "run_generated_at": "2017-02"},
        {"temp": 1.0, "hour": "2016-05-01"},
    )
    assert values(analyses.busiest_hours(hourly_df), "position", "temp") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_day_categories_are_ranked_by_rounded_mean(spark):
    workday_rows = [{"casual": 0, "registered": 1}] * 24 + [
        {"casual": 0, "registered": 2}
    ]
    hourly_df = make_history_df(
        spark, *workday_rows, {"casual": 0, "registered": 1, "workingday": 0}
    )
    ranked = values(
        analyses.day_category_demand(hourly_df), "position", "day_category", "avg_total"
    )
    assert ranked == [(1, "Weekend", 1.0), (2, "Working Day", 1.0)]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    ride_counts = [6, 7, 10, 10, 11, 12, 12, 15, 16]
    hourly_df = make_history_df(
        spark, *({"casual": 0, "registered": count} for count in ride_counts)
    )
    assert values(distributions.season_boxes(hourly_df)) == [
        ("summer", 2, 9, 10, 11, 12, 7, 15, 2)
    ]
    outliers = values(
        distributions.find_outlier_hours(hourly_df), "total_rentals", "side", "fence"
    )
    assert outliers == [(6, "low", 7), (16, "high", 15)]


def test_grid_bins_are_anchored_at_zero(spark):
    hourly_df = make_history_df(
        spark, {"temp": -9.4, "rhum": 100.0}, {"temp": -5.0, "rhum": 99.9}
    )
    assert values(
        dashboard.temp_humidity_grid(hourly_df), "temp_bin", "rhum_bin", "avg_total"
    ) == [
        (-10, 90, None),
        (-10, 100, 10),
        (-5, 90, 10),
        (-5, 100, None),
    ]


def test_correlation_is_null_for_dock_with_constant_demand(spark):
    start_times = (
        str(parse_ts("2017-01-01") + timedelta(hours=n)) for n in range(8760)
    )
    trips_df = make_df(spark, "trips", [trip(start) for start in start_times])
    reports = [
        make_weather_report("2017-01-01 00:52", "20"),
        make_weather_report("2017-08-01 00:52", "90"),
    ]
    weather_df = clean_weather(make_df(spark, "weather_reports", reports), 2017)
    systems_df = make_df(spark, "systems", [{"system_id": 1, "station_id": 1}])
    result_df = compute_dock_sensitivity(systems_df, trips_df, weather_df, 2017)
    assert values(result_df) == [(1, 1, 8760, None, None, None)]


def test_system_without_trips_has_full_year_gap(spark):
    systems_df = make_df(spark, "systems", [{"system_id": 1}, {"system_id": 10}])
    start_times = ["2017-01-01 12:10", "2017-01-02 02:00"]
    trips_df = make_df(
        spark,
        "trips",
        [*map(trip, start_times), trip("2016-05-05 10:00", system_id=10)],
    )
    assert values(audit.find_trip_gaps(systems_df, trips_df, 2017)) == [
        (1, parse_ts("2017-01-01 13:00"), parse_ts("2017-01-02 01:00"), 13),
        (1, parse_ts("2017-01-02 03:00"), parse_ts("2017-12-31 23:00"), 8733),
        (10, parse_ts("2017-01-01 00:00"), parse_ts("2017-12-31 23:00"), 8760),
    ]


def test_dock_balance_nets_simultaneous_events_and_resets_at_midnight(spark):
    rides = [
        ("2017-03-12 01:30", 1, 1, 3600),
        ("2017-03-12 02:30", 1, None, 60),
        ("2017-03-12 08:00", None, 1, 0),
        ("2017-03-12 08:00", None, 1, 1),
        ("2017-03-12 09:00", 1, 1, -5),
        ("2017-03-12 23:50", 1, 1, 1200),
    ]
    rows = [
        trip(ts, start_dock_id=src, end_dock_id=dst, duration_s=secs)
        for ts, src, dst, secs in rides
    ]
    balances = values(docks.compute_daily_balance(make_df(spark, "trips", rows)))
    assert [row[3:] for row in balances] == [
        (4, 3, -1, 1, 1, parse_ts("2017-03-12 01:30"), parse_ts("2017-03-12 08:00:01")),
        (0, 1, 1, 0, 1, None, parse_ts("2017-03-13 00:10")),
    ]
