"""Test column expressions against hand-computed values and reference implementations."""

from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridetide.functions import labels, weather
from ridetide.functions.ratios import rounded_ratio
from ridetide.functions.riders import rider_class
from ridetide.functions.wallclock import floor_to_hour, parse_time
from tests.support import parse_ts, values


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each input, preserving order."""

    def evaluate(column_fn, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_parse_time_accepts_iso_and_us_formats(apply):
    cases = {
        "2017-01-01 00:00:41": "2017-01-01 00:00:41",
        "\t2017-01-01T23:59\r\n": "2017-01-01 23:59",
        "2016-02-29 10:00:00.9999999": "2016-02-29 10:00:00.999999",
        "3/4/2017 1:27": "2017-03-04 01:27",
        " 03/04/2017 01:27:09 ": "2017-03-04 01:27:09",
    }
    assert apply(parse_time, cases) == [parse_ts(time) for time in cases.values()]


def test_parse_time_returns_null_for_unsupported_formats_and_invalid_times(apply):
    inputs = [
        "2017",
        "2017-05-01",
        "2017-05-01 10",
        "2017-5-1 10:00",
        "2017-05-01 10:00Z",
        "now",
    ]
    inputs += [
        "2017-02-29 10:00",
        "2017-05-01 24:00",
        "2017-05-01 23:59:60",
        "14/33/2017 7:05",
    ]
    inputs += [
        "0000-00-00 00:00:00",
        "2017-05-01 10:00\x0b",
        "２０１７-05-01 10:00",
        "",
        None,
    ]
    assert apply(parse_time, inputs) == [None] * len(inputs)


def test_floor_to_hour_uses_wall_clock_time(apply):
    times = [
        "2017-03-12 02:30",
        "2017-11-05 01:59:59",
        "1969-12-31 23:30",
        "2017-01-01 00:52",
    ]
    floored = apply(lambda col: floor_to_hour(parse_time(col)), times)
    assert floored == [parse_ts(time).replace(minute=0, second=0) for time in times]


def test_rider_classes(apply):
    inputs = [
        "CASUAL",
        "casual member",
        "Subscriber",
        "non-member",
        "unregistered",
        "Guest",
        None,
    ]
    assert (
        apply(rider_class, inputs)
        == ["casual"] * 2 + ["registered"] * 3 + ["other"] * 2
    )


def test_weather_reading_strips_quality_flags(apply):
    inputs = ["46s", "-3", ".5", "1e2", "M", "-", "1.2.3", "10-20", "NaN", None]
    assert apply(weather.reading, inputs) == [46, -3, 0.5, 12] + [None] * 6


def test_unit_conversions_and_apparent_temperature(apply):
    assert apply(weather.celsius, [32.0, 50.0, 97.0], "double") == [
        0,
        10,
        36.111111111111114,
    ]
    assert apply(weather.kilometres_per_hour, [34.0], "double") == [54.71756]
    actual = apply(
        lambda t: weather.apparent_temperature(t, F.lit(50), F.lit(10)),
        [20.0],
        "double",
    )
    assert actual == pytest.approx([12.848], abs=5e-4)


@pytest.mark.parametrize("rounding", [ROUND_HALF_UP, ROUND_HALF_EVEN])
@pytest.mark.parametrize("decimals", [1, 2, 6])
def test_rounded_ratio_matches_decimal_rounding(apply, decimals, rounding):
    pairs = [
        [a, b] for a in range(-25, 26) for b in (-8, 3, 4, 20, 200, 128, 2_000_000)
    ]
    pairs += [[201, 200], [2**62 + 1, 2**61], [10**18 - 1, 4 * 10**18]]
    actual = apply(
        lambda pair: rounded_ratio(
            pair[0], pair[1], decimals, rounding == ROUND_HALF_EVEN
        ),
        [*pairs, [1, 0]],
        "array<bigint>",
    )
    unit = Decimal(10) ** -decimals
    assert actual == [
        float((Decimal(a) / b).quantize(unit, rounding)) for a, b in pairs
    ] + [None]


def test_left_and_right_closed_bands_differ_at_boundaries(apply):
    temps = [-50.0, 0.0, 10.0, 30.0, 60.0, 61.0, None]
    right_closed = apply(labels.right_closed_band, temps, "double")
    left_closed = apply(
        lambda t: labels.temperature_band(t, labels.ANALYSIS_BANDS), temps, "double"
    )
    assert right_closed == [None, "<0C", "0-10C", "20-30C", ">=30C", None, None]
    assert left_closed == ["< 0 C", "0–10 C", "10–20 C"] + [">= 30 C"] * 4
