"""Aggregations for distribution charts: histograms, density curves and box plots."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions.calendar import SEASON_MONTHS
from ridetide.functions.columns import lookup, ordinal_position
from ridetide.operators.reshape import zero_fill_slots
from ridetide.operators.statistics import (
    QUARTILES,
    exact_quantiles,
    moments,
    value_counts,
)
from ridetide.runtime import lookup_join, stage
from ridetide.schemas import MEASURES, RIDER_COUNTS

# Number of histogram bins for each charted column.
HISTOGRAM_BINS = {"total_rentals": 60, "temp": 40, "rhum": 40, "wspd": 40}
SKETCHED_COLUMNS = ("total_rentals", *RIDER_COUNTS, *MEASURES, "atemp")
DENSITY_POINTS = 200
MIN_DENSITY = 1e-9
WHISKER_LENGTH = 1.5

# Beyond 13 bandwidths a kernel is below 1e-36 of its peak, so truncating even 10^12 such terms
# cannot change a digit of any reported density.
_KERNEL_CUTOFF = 13

# This sketch size gives a rank error below 0.02% with 99% confidence.
_SKETCH_SIZE = 16_384


def histograms(
    hourly: DataFrame, bins: Mapping[str, int] = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    The last bin includes the maximum. A constant column's range is padded by 0.5 on each side.
    """
    value, low, high, num_bins = map(F.col, ("value", "low", "high", "bins"))
    counts = value_counts(hourly, list(bins))
    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = counts.groupBy("column_name").agg(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )
    group_keys = ["column_name", "low", "high", "bins"]
    non_empty_bins = (
        counts.join(
            F.broadcast(ranges.withColumn("bins", _lookup_bin_count(bins))),
            "column_name",
        )
        .withColumn(
            "bin",
            F.least(F.floor(num_bins * (value - low) / (high - low)), num_bins - 1),
        )
        .groupBy(*group_keys, F.col("bin").cast("int").alias("bin"))
        .agg(F.sum("rows").alias("hours"))
    )
    return zero_fill_slots(
        non_empty_bins, group_keys, "bin", num_bins, ["hours"]
    ).select(
        "column_name",
        "bin",
        (low + (high - low) * F.col("bin") / num_bins).alias("lower_edge"),
        (low + (high - low) * (F.col("bin") + 1) / num_bins).alias("upper_edge"),
        "hours",
    )


def density_curves(
    hourly: DataFrame, bins: Mapping[str, int] = HISTOGRAM_BINS
) -> DataFrame:
    """Compute Gaussian kernel density estimates, scaled to overlay :func:`histograms`.

    Each distinct value contributes only to grid points within the kernel cutoff. The bandwidth
    follows Scott's rule and shrinks as the table grows, which reduces the work per value.
    Constant columns are skipped.
    """
    value, low, high, bandwidth = map(F.col, ("value", "min", "max", "bandwidth"))
    last_point = DENSITY_POINTS - 1
    counts = value_counts(hourly, list(bins))
    group_keys = ["column_name", "min", "max", "bandwidth"]
    kde_params = (
        moments(counts)
        .filter(low < high)
        .withColumn("bandwidth", F.col("std") * F.pow("count", -0.2))
        .select(*group_keys)
    )

    def to_grid_position(offset: Column) -> Column:
        return (value + offset - low) / (high - low) * last_point

    kernel_radius = _KERNEL_CUTOFF * bandwidth
    points_in_radius = F.sequence(
        F.greatest(F.floor(to_grid_position(-kernel_radius)), F.lit(0)).cast("int"),
        F.least(F.ceil(to_grid_position(kernel_radius)), F.lit(last_point)).cast("int"),
    )
    x = low + (high - low) * F.col("point") / last_point
    distance = (x - value) / bandwidth
    kernel_sums = (
        counts.join(F.broadcast(kde_params), "column_name")
        .withColumn("point", F.explode(points_in_radius))
        .groupBy(*group_keys, "point")
        .agg(F.sum(F.col("rows") * F.exp(-0.5 * distance * distance)).alias("mass"))
    )
    bin_width = (high - low) / _lookup_bin_count(bins)
    density = F.col("mass") * bin_width / (bandwidth * math.sqrt(math.tau))
    return zero_fill_slots(
        kernel_sums, group_keys, "point", DENSITY_POINTS, ["mass"]
    ).select(
        "column_name",
        "point",
        x.alias("x"),
        F.when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
    )


def season_boxes(hourly: DataFrame) -> DataFrame:
    """Compute the quartiles, whisker ends and outlier count of hourly demand per season."""
    value, row_count = F.col("value"), F.col("rows")
    counts = value_counts(hourly, ["total_rentals"], ["season"])
    is_inlier = value.between(F.col("low_fence"), F.col("high_fence"))
    return (
        counts.join(_compute_box_plot_stats(counts, ["season"]), "season")
        .groupBy("season", "q1", "median", "q3")
        .agg(
            F.sum(row_count).alias("hours"),
            F.min(F.when(is_inlier, value)).cast("bigint").alias("whisker_low"),
            F.max(F.when(is_inlier, value)).cast("bigint").alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(row_count)).alias("outliers"),
        )
        .select(
            "season",
            ordinal_position(F.col("season"), SEASON_MONTHS).alias("position"),
            *("hours", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"),
        )
    )


def find_outlier_hours(hourly: DataFrame) -> DataFrame:
    """Return the hours with demand outside the box-plot fences for their system and season."""
    keys = ["system_id", "season"]
    rides = F.col("total_rentals")
    box_stats = stage(
        _compute_box_plot_stats(value_counts(hourly, ["total_rentals"], keys), keys),
        "boxes",
    )
    is_low = rides < F.col("low_fence")
    return (
        lookup_join(hourly, box_stats, keys, box_stats.count())
        .filter(is_low | (rides > F.col("high_fence")))
        .select(
            *keys,
            "hour",
            rides,
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, F.col("low_fence"))
            .otherwise(F.col("high_fence"))
            .alias("fence"),
        )
    )


def estimate_quartiles(
    hourly: DataFrame, columns: Sequence[str] = SKETCHED_COLUMNS
) -> DataFrame:
    """Estimate per-season and overall quartiles in one pass, shuffling only KLL sketches.

    The overall sketch is merged from the per-season sketches. Count, min and max are exact.
    """

    def summarise_column(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.count(value).alias("count"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.kll_sketch_agg_double(value, _SKETCH_SIZE).alias("sketch"),
        ).alias(name)

    scopes = F.array(F.lit("all"), F.concat(F.lit("season:"), "season"))
    quartiles = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(level)).alias(name)
        for name, level in QUARTILES.items()
    )
    return (
        hourly.groupBy("season")
        .agg(*map(summarise_column, columns))
        .unpivot("season", list(columns), "column_name", "part")
        .filter(F.col("part.count") > 0)
        .withColumn("scope", F.explode(scopes))
        .groupBy("scope", "column_name")
        .agg(
            F.sum("part.count").alias("count"),
            F.min("part.min").alias("min"),
            F.max("part.max").alias("max"),
            F.kll_merge_agg_double("part.sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .select("scope", "column_name", "count", "min", *quartiles, "max")
    )


def _lookup_bin_count(bins: Mapping[str, int]) -> Column:
    return lookup(F.col("column_name"), bins)


def _compute_box_plot_stats(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    q1, q3 = F.col("q1"), F.col("q3")
    fence_offset = WHISKER_LENGTH * (q3 - q1)
    quartiles = exact_quantiles(counts, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return quartiles.withColumns(
        {"low_fence": q1 - fence_offset, "high_fence": q3 + fence_offset}
    )
