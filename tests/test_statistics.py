"""Tests of exact statistics against NumPy and pandas, and approximations against error bounds."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ridetide.operators import distributions, trends
from ridetide.operators.statistics import exact_quantiles, value_counts
from ridetide.queries.exploration import (
    approx_numeric_quartiles,
    weather_trend_bootstrap,
)
from ridetide.queries.sql import duckdb_sql
from ridetide.queries.trips import approx_hour_coverage
from tests.support import (
    assert_same_rows,
    make_df,
    read_pandas,
    run_sql,
    make_hourly_row,
    values,
)

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "p10": 0.1,
    "p25": 0.25,
    "median": 0.5,
    "p99": 0.99,
    "highest": 1.0,
}
NUMBERS = (
    st.floats(-1e9, 1e9) | st.floats(1, 1.0001) | st.sampled_from([0.0, -0.0, 1.0])
)


@given(st.lists(st.lists(NUMBERS, min_size=1, max_size=30), min_size=10, max_size=15))
def test_exact_quantiles_match_numpy(spark, groups):
    keys = [None, *range(1, len(groups))]
    rows = [
        (key, value) for key, group in zip(keys, groups) for value in [*group, None]
    ]
    counts_df = value_counts(
        spark.createDataFrame(rows, "key int, v double"), ["v"], ["key"]
    )
    actual = {
        row.key: row[1:]
        for row in exact_quantiles(counts_df, ["key"], QUANTILE_LEVELS).collect()
    }
    for key, group in zip(keys, groups):
        assert actual[key] == pytest.approx(
            np.quantile(group, list(QUANTILE_LEVELS.values())), 1e-12, 1e-6
        )


def test_truncated_kernel_density_matches_full_kde(spark):
    sample = np.r_[np.random.default_rng(5).integers(0, 50, 20_000), 5_000.0]
    sample_df = spark.createDataFrame(pd.DataFrame({"v": sample}))
    curve_df = distributions.density_curves(sample_df, {"v": 10})
    x, density = np.array(values(curve_df, "x", "density")).T
    bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
    kernels = np.exp(-0.5 * ((x[:, None] - sample) / bandwidth) ** 2)
    expected = (
        kernels.sum(axis=1) / (bandwidth * np.sqrt(2 * np.pi)) * np.ptp(sample) / 10
    )
    assert len(x) == 200
    np.testing.assert_allclose(
        density, np.where(expected < 1e-9, 0, expected), rtol=1e-9
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    history_pdf = read_pandas(data_dir, "hourly_history")
    scopes = {"all": history_pdf} | {
        f"season:{season}": group for season, group in history_pdf.groupby("season")
    }
    actual = approx_numeric_quartiles(spark, data_dir).collect()
    assert len(actual) == len(scopes) * 7
    for scope, column, count, min_value, *quartiles, max_value in actual:
        sample = scopes[scope][column].dropna()
        assert (count, min_value, max_value) == (
            len(sample),
            sample.min(),
            sample.max(),
        )
        assert [min_value, *quartiles, max_value] == sorted(
            [min_value, *quartiles, max_value]
        )
        for level, value in zip((0.25, 0.5, 0.75), quartiles):
            assert (sample < value).sum() <= (level + 0.001) * count + 1
            assert (sample <= value).sum() >= (level - 0.001) * count - 1


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    trips_pdf = (
        run_sql(duckdb_sql("parsed_trips"), data_dir)
        .to_pandas()
        .query("hour.dt.year == 2017")
    )
    quarterly_pdf = trips_pdf.assign(period="Q" + trips_pdf.hour.dt.quarter.astype(str))
    groups = pd.concat([quarterly_pdf, trips_pdf.assign(period="year")]).groupby(
        ["system_id", "period"]
    )
    actual = {
        row[:2]: row[2:] for row in approx_hour_coverage(spark, data_dir).collect()
    }
    assert actual == {
        key: (
            len(group),
            pytest.approx(group.hour.nunique(), rel=0.05, abs=2),
            pytest.approx(
                group.groupby(["hour", "start_dock_id"]).ngroups, rel=0.05, abs=2
            ),
        )
        for key, group in groups
    }


def test_bootstrap_bands_approximate_robust_confidence_intervals(spark, medium_dir):
    history_pdf = read_pandas(medium_dir, "hourly_history")
    bands_pdf = weather_trend_bootstrap(spark, medium_dir).toPandas()
    assert len(bands_pdf) == 600
    for (variable, rider_type), band in bands_pdf.groupby(["variable", "rider_type"]):
        x, y = history_pdf[[variable, f"{rider_type}_count"]].dropna().to_numpy().T
        design_pinv = np.linalg.pinv(np.c_[np.ones(len(x)), x])
        weights = np.c_[np.ones(len(band)), band.x] @ design_pinv
        residuals = y - np.polyval((design_pinv @ y)[::-1], x)
        half_width = 1.96 * np.sqrt(weights**2 @ residuals**2)
        np.testing.assert_allclose(band.fit, weights @ y, rtol=1e-8)
        np.testing.assert_allclose(band.fit - band.band_low, half_width, rtol=0.2)
        np.testing.assert_allclose(band.band_high - band.fit, half_width, rtol=0.2)


def test_bootstrap_resamples_duplicates_independently_and_ignores_partitioning(spark):
    # Two temperatures with 500 rows each, half of them at 0 rides and half at 20.
    rows = [
        make_hourly_row("2016-01-01", rides, temp=t)
        for rides in (0, 20)
        for t in (0.0, 1.0)
    ]
    hourly_df = make_df(spark, "hourly_history", rows * 250)
    bands_df = trends.bootstrap_bands(hourly_df)
    assert_same_rows(bands_df, trends.bootstrap_bands(hourly_df.repartition(3)))
    (bounds,) = values(
        bands_df.where("rider_type = 'casual' AND point = 0"), "band_low", "band_high"
    )
    half_width = 1.96 * 10 / 500**0.5
    assert bounds == pytest.approx(
        (10 - half_width, 10 + half_width), abs=0.15 * half_width
    )
