"""Linear regressions of demand per rider type and weather measure, with 95% confidence bands."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions.columns import lookup
from ridetide.functions.riders import CASUAL, REGISTERED
from ridetide.operators.resampling import SUMS_SCHEMA, resampled_sums
from ridetide.operators.reshape import alias_columns
from ridetide.operators.statistics import compute_moments
from ridetide.runtime import spread
from ridetide.schemas import MEASURES

BAND_POINTS = 100
BAND_LEVELS = {"band_low": 0.025, "band_high": 0.975}
NORMAL_95 = 1.96

_RIDER_TYPES = {"casual_count": CASUAL, "registered_count": REGISTERED}
_PAIRS = [(measure, count_col) for measure in MEASURES for count_col in _RIDER_TYPES]
_LINE_KEYS = ["variable", "rider_type"]
_TERMS = ("n", "x", "xx", "y", "xy")


def trend_lines(hourly: DataFrame) -> DataFrame:
    """Return slope and intercept for the six least-squares fits; null for a constant measure."""
    return _fit_trend_lines(hourly).select(*_LINE_KEYS, "n", "slope", "intercept")


def compute_confidence_bands(hourly: DataFrame) -> DataFrame:
    """Compute closed-form confidence bands, assuming constant residual variance."""
    n = F.col("n")
    x_deviation = F.col("x") - F.col("x_mean")
    residual_sum_squares = F.greatest(
        F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)
    )
    variance = (
        residual_sum_squares
        / (n - 2)
        * (1 / n + x_deviation * x_deviation / F.col("sxx"))
    )
    half_width = NORMAL_95 * F.sqrt(variance)
    return _generate_line_points(_fit_trend_lines(hourly)).select(
        *_LINE_KEYS,
        "point",
        "x",
        "fit",
        (F.col("fit") - half_width).alias("band_low"),
        (F.col("fit") + half_width).alias("band_high"),
    )


def bootstrap_bands(
    hourly: DataFrame, resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Compute percentile bands by refitting the trend lines on bootstrap resamples.

    Each row gets a Poisson(1) weight per resample, so one scan computes all resamples. The weights
    depend only on the seed and the row values, not on partitioning or row order.
    """
    predictions = F.transform(
        "lines", lambda line: line["intercept"] + line["slope"] * F.col("x")
    )
    last_index = F.size("refits") - 1
    bands = {
        name: F.get("refits", F.rint(level * last_index).cast("int"))
        for name, level in BAND_LEVELS.items()
    }
    return (
        _generate_line_points(_fit_bootstrap_lines(hourly, resamples, seed))
        .withColumn("refits", F.sort_array(predictions))
        .select(*_LINE_KEYS, "point", "x", "fit", *alias_columns(bands))
    )


def _fit_trend_lines(hourly: DataFrame) -> DataFrame:
    slope = F.try_divide("sxy", "sxx")
    columns = {
        "variable": F.col("x"),
        "rider_type": lookup(F.col("y"), _RIDER_TYPES),
        "slope": slope,
        "intercept": F.col("y_mean") - slope * F.col("x_mean"),
    }
    return compute_moments(hourly, _PAIRS).withColumns(columns)


def _generate_line_points(lines: DataFrame) -> DataFrame:
    """Generate evenly spaced points on each line with enough rows to estimate residual variance."""
    x_min = F.col("x_min")
    x_max = F.col("x_max")
    last_point = BAND_POINTS - 1
    return (
        lines.filter((F.col("n") >= 3) & F.col("slope").isNotNull())
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(last_point))))
        .withColumn("x", x_min + (x_max - x_min) * F.col("point") / last_point)
        .withColumn("fit", F.col("intercept") + F.col("slope") * F.col("x"))
    )


def _fit_bootstrap_lines(hourly: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Fit the six trend lines and collect their bootstrap fits in ``lines``.

    Resamples in which the measure is constant are excluded.
    """
    columns = [*MEASURES, *_RIDER_TYPES]
    terms = F.array(
        *(term for pair in _PAIRS for term in _regression_terms(*pair))
    ).alias("terms")
    row_counts = hourly.groupBy(*columns).count()
    seeded_rows = spread(
        row_counts.withColumn("seed", F.xxhash64(*columns, F.lit(seed))), "seed"
    )
    partial_sums = seeded_rows.select("seed", "count", terms).mapInArrow(
        partial(resampled_sums, resamples), SUMS_SCHEMA
    )
    sums = (
        partial_sums.select(
            "resample", F.inline(F.array(*map(_extract_line_sums, range(len(_PAIRS)))))
        )
        .groupBy(*_LINE_KEYS, "resample")
        .agg(*map(F.sum, _TERMS), F.min("x_min"), F.max("x_max"))
        .toDF(*_LINE_KEYS, "resample", *_TERMS, "x_min", "x_max")
    )
    n, x, xx, y, xy = map(F.col, _TERMS)
    denominator = n * xx - x * x
    slope = F.when(denominator > 1e-12 * n * xx, (n * xy - x * y) / denominator)
    lines = sums.withColumns(
        {"slope": slope, "intercept": F.try_divide(y - slope * x, n)}
    )
    is_original = F.col("resample") == 0
    original_fit = F.max(
        F.when(is_original, F.struct("n", "x_min", "x_max", "slope", "intercept"))
    )
    bootstrap_fits = F.collect_list(
        F.when(~is_original, F.struct("slope", "intercept"))
    )
    by_line = lines.filter(F.col("slope").isNotNull()).groupBy(*_LINE_KEYS)
    return by_line.agg(original_fit.alias("fit"), bootstrap_fits.alias("lines")).select(
        *_LINE_KEYS, "fit.*", "lines"
    )


def _regression_terms(measure: str, count_col: str) -> list[Column]:
    """Return the per-row regression terms for one trend line, in ``_TERMS`` order."""
    x = F.col(measure)
    y = F.when(x.isNotNull(), F.col(count_col).cast("double"))
    return [x.isNotNull().cast("double"), x, x * x, y, x * y]


def _extract_line_sums(number: int) -> Column:
    measure, count_col = _PAIRS[number]
    term_indices = {
        name: number * len(_TERMS) + offset for offset, name in enumerate(_TERMS)
    }
    return F.struct(
        F.lit(measure).alias("variable"),
        F.lit(_RIDER_TYPES[count_col]).alias("rider_type"),
        *(F.col("sums")[index].alias(name) for name, index in term_indices.items()),
        F.col("lows")[term_indices["x"]].alias("x_min"),
        F.col("highs")[term_indices["x"]].alias("x_max"),
    )
