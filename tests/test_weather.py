"""Tests for hourly weather report deduplication and gap filling."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import strategies as st
from ridetide.operators import weather
from tests.support import parse_ts, make_df, make_weather_report, values

SERIES_LENGTH = 12
SERIES = st.dictionaries(
    st.integers(0, SERIES_LENGTH - 1), st.none() | st.floats(-100, 100)
)


def test_keeps_first_routine_report_even_with_null_readings(spark):
    rows = [
        make_weather_report("2017-01-01 00:05", "10", report_type="FM-16", line_no=1),
        make_weather_report("2017-01-01 00:52", "20", line_no=2),
        make_weather_report("2017-01-01 00:10", None, line_no=3),
        make_weather_report("2017-01-01T00:10:00", "30", line_no=4),
    ]
    first_reports_df = weather.first_reports(
        weather.parse_routine_reports(make_df(spark, "weather_reports", rows))
    )
    assert values(first_reports_df, "line_no", "temp") == [(3, None)]


@pytest.mark.parametrize(
    ("fill", "humidity", "flag"),
    [
        (weather.fill_by_interpolation, [10, 10, 12, 14, 16, 16], 1),
        (weather.fill_by_carrying, [10, 10, 10, 10, 16, 16], 2),
        (weather.fill_by_median, [13, 10, 13, 13, 16, 13], 3),
    ],
)
def test_fill_strategy_imputes_gaps_and_sets_quality_flag(spark, fill, humidity, flag):
    humidity_by_time = {
        "2023-12-31 23:52": "99",
        "2024-01-01 01:52": "10",
        "2024-01-01 04:52": "16",
    }
    reports_df = make_df(
        spark,
        "weather_reports",
        [make_weather_report(t, humidity=h) for t, h in humidity_by_time.items()],
    )
    filled_df = fill(weather.build_hour_grid_from_reports(reports_df, 2024))
    rows = values(filled_df, "hour", "rhum", "weather_quality_flag")
    assert len(rows) == 8784
    assert [row[1:] for row in rows[:6]] == list(
        zip(humidity, [flag, 0, flag, flag, 0, flag])
    )


@pytest.mark.parametrize(
    ("humidity", "interpolation", "carry", "median"),
    [
        ([0, 5, 100], [5, 45, 95], [5, 5, 95], [52.5, 45, 97.5]),
        ([7, 1, 7, 3], [6, 6, 5, 4], [6, 6, 6, 4], [4, 6, 4, 4]),
        ([10, 30], [20, 20], [20, 20], [20, 20]),
        ([10], [], [], []),
    ],
)
def test_fill_accuracy_uses_leave_one_out_errors(
    spark, humidity, interpolation, carry, median
):
    rows = [
        make_weather_report(f"2017-01-01 0{n}:52", humidity=str(value))
        for n, value in enumerate(humidity)
    ]
    scores_df = weather.evaluate_fill_accuracy(
        weather.parse_routine_reports(make_df(spark, "weather_reports", rows))
    )
    mean_errors = [
        np.mean(errors) if errors else None for errors in (interpolation, carry, median)
    ]
    assert values(scores_df.where("measure = 'rhum'")) == [
        (1, "rhum", len(median), *mean_errors)
    ]


def test_all_null_measure_defaults_to_zero_and_flags_entire_year(spark):
    reports_df = make_df(
        spark, "weather_reports", [make_weather_report("2017-06-01 12:52", mph="M")]
    )
    cleaned_df = weather.clean_weather(reports_df, 2017).drop("hour").distinct()
    assert values(cleaned_df) == [(1, 10.0, 60.0, 0.0, 3, "noaa_lcd")]
