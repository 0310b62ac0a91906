"""Exact distributed statistics: value counts, moments, quantiles and co-moments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridetide.functions.columns import any_of
from ridetide.operators.reshape import alias_columns, explode_variants, append_null_row

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Values within about 0.02% of each other share a bucket, regardless of magnitude.
_BUCKETS_PER_LOG_UNIT = 4096
# Subtract the nearest multiple of this before summing products, to keep large values precise.
_ORIGIN_STEP = 1024


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    weight: str | None = None,
    with_nulls: bool = False,
) -> DataFrame:
    """Return the frequency (``rows``) of each non-null ``value`` per key and ``column_name``.

    Partial aggregation before the shuffle makes a very common value as cheap as a rare one.
    Columns are identified by index while counting, to avoid hashing a name for every value.
    ``weight`` names an optional column of row weights. ``with_nulls`` also counts null as a value.
    """
    values = F.array(*(F.col(name).cast("double") for name in columns))
    column_name = F.lit(list(columns))[F.col("column_number")].alias("column_name")
    row_weight = (F.col(weight) if weight else F.lit(1)).alias("times")
    return (
        df.select(
            *keys, row_weight, F.posexplode(values).alias("column_number", "value")
        )
        .filter(F.col("value").isNotNull() | F.lit(with_nulls))
        .groupBy(*keys, "column_number", "value")
        .agg((F.sum("times") if weight else F.count("*")).alias("rows"))
        .select(*keys, column_name, "value", "rows")
    )


def moments(counts: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min and max per column from :func:`value_counts`."""
    value = F.col("value")
    row_count = F.col("rows")
    total_count = F.col("count")
    mean = F.when(
        F.min(value) < F.max(value), F.sum(value * row_count) / F.sum(row_count)
    )
    column_means = counts.groupBy("column_name").agg(
        F.coalesce(mean, F.min(value)).alias("mean")
    )
    deviation = value - F.col("mean")
    return (
        counts.join(F.broadcast(column_means), "column_name")
        .groupBy("column_name", "mean")
        .agg(
            F.sum(row_count).alias("count"),
            F.sum(deviation * deviation * row_count).alias("squares"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
        .withColumn("std", F.sqrt(F.try_divide("squares", total_count - 1)))
        .select("column_name", "count", "mean", "std", "min", "max")
    )


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, float],
    few_keys: bool = False,
) -> DataFrame:
    """Compute exact quantiles per key from :func:`value_counts`, one column per named level.

    Quantile p is linearly interpolated at zero-based rank ``p * (n - 1)``. Spark's ``percentile``
    holds all distinct values of a group in one task's memory. This function instead assigns values
    to narrow ordered buckets, uses cumulative counts to find the buckets containing a target rank,
    and sorts only those (at most two per key and level). Set ``few_keys`` to broadcast the target
    buckets when the number of keys does not grow with the data.
    """
    value = F.col("value")
    row_count = F.col("rows")
    rows_below = F.col("below")
    ranks = {name: level * (F.col("n") - 1) for name, level in levels.items()}
    bucket = F.signum(value) * F.rint(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed_counts = counts.select(*keys, bucket.alias("bucket"), value, row_count)
    bucket_keys = [*keys, "bucket"]

    key_window = Window.partitionBy(*keys)
    totals = {
        "n": F.sum(row_count).over(key_window),
        "below": _running_total(row_count, key_window.orderBy("bucket")) - row_count,
    }
    target_buckets = (
        bucketed_counts.groupBy(*bucket_keys)
        .agg(F.sum(row_count).alias("rows"))
        .withColumns(totals)
        .filter(
            any_of(
                (rank > rows_below - 1) & (rank < rows_below + row_count)
                for rank in ranks.values()
            )
        )
        .select(*(F.col(name).alias(f"wanted_{name}") for name in bucket_keys), *totals)
    )

    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"wanted_{name}")) for name in bucket_keys
    ]
    candidates = bucketed_counts.join(
        F.broadcast(target_buckets) if few_keys else target_buckets.hint("merge"),
        join_conditions,
    )
    bucket_running_count = _running_total(
        row_count, Window.partitionBy(*bucket_keys).orderBy(value)
    )
    ranked = candidates.withColumn("last_rank", rows_below + bucket_running_count - 1)

    def interpolate_at(rank: Column) -> Column:
        lower = F.min(F.when(F.col("last_rank") >= F.floor(rank), value))
        upper = F.min(F.when(F.col("last_rank") >= rank, value))
        interpolated = lower + (upper - lower) * F.max(rank - F.floor(rank))
        return F.when(lower < upper, interpolated).otherwise(lower)

    return ranked.groupBy(*keys).agg(
        *(interpolate_at(rank).alias(name) for name, rank in ranks.items())
    )


def compute_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute co-moments for each column pair ``x`` and ``y``, over rows where both are non-null.

    Each output row has ``n``, both means, the range of x, and the centred sums ``sxx``, ``syy``
    and ``sxy``. A constant column is detected by its range and gets sums of exactly 0, which
    floating-point arithmetic alone would not guarantee. The input is scanned once.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    n = F.sum("rows")
    sum_x = F.sum("sum_x")
    sum_y = F.sum("sum_y")
    x_varies = F.min("low_x") < F.max("high_x")
    y_varies = F.min("low_y") < F.max("high_y")
    agg_exprs = {
        "n": F.zeroifnull(n),
        "x_min": F.min("low_x"),
        "x_max": F.max("high_x"),
        "x_mean": F.max("centre_x") + sum_x / n,
        "y_mean": F.max("centre_y") + sum_y / n,
        "sxx": F.when(x_varies, F.sum("sum_xx") - sum_x * sum_x / n).otherwise(0.0),
        "syy": F.when(y_varies, F.sum("sum_yy") - sum_y * sum_y / n).otherwise(0.0),
        "sxy": F.when(
            x_varies & y_varies, F.sum("sum_xy") - sum_x * sum_y / n
        ).otherwise(0.0),
    }
    index_pairs = [(columns.index(x), columns.index(y)) for x, y in pairs]
    return (
        _recentre_sums(
            _select_pair_aggregates(
                _compute_partial_aggregates(df, columns), index_pairs
            )
        )
        .groupBy("x", "y")
        .agg(*alias_columns(agg_exprs))
        .withColumns({axis: F.get(F.lit(columns), axis) for axis in ("x", "y")})
    )


def correlation() -> Column:
    """Return Pearson's r for a :func:`compute_moments` row; null if either column is constant."""
    return F.try_divide("sxy", F.sqrt(F.col("sxx") * F.col("syy")))


def _compute_partial_aggregates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute sums, cross products, minima and maxima, grouped by null pattern and ``origins``.

    Within a group, either all rows or none are complete for a given column pair, so one set of
    sums can be reused for every pair.
    """
    col_indices = range(len(columns))

    def sum_cross_products(i: int) -> Column:
        # Order the factors so that Spark computes only one half of the symmetric matrix.
        return F.array(
            *(F.expr(f"sum(d{min(i, j)} * d{max(i, j)})") for j in col_indices)
        )

    origins = {f"o{i}": _nearest_origin(F.col(name)) for i, name in enumerate(columns)}
    deviations = {
        f"d{i}": F.col(name) - F.col(f"o{i}") for i, name in enumerate(columns)
    }
    return (
        df.withColumns(origins)
        .withColumns(deviations)
        .groupBy(*origins)
        .agg(
            F.array(*origins).alias("origins"),
            F.count("*").alias("rows"),
            F.array(*map(F.min, columns)).cast("array<double>").alias("lows"),
            F.array(*map(F.max, columns)).cast("array<double>").alias("highs"),
            F.array(*map(F.sum, deviations)).alias("sums"),
            F.array(*map(sum_cross_products, col_indices)).alias("products"),
        )
    )


def _select_pair_aggregates(
    partial_aggs: DataFrame, index_pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Extract each group's aggregates per column index pair; null if either column is null."""
    sql_exprs = {
        "rows": "rows",
        "origin_x": "origins[x]",
        "origin_y": "origins[y]",
        "low_x": "lows[x]",
        "high_x": "highs[x]",
        "low_y": "lows[y]",
        "high_y": "highs[y]",
        "sum_x": "sums[x]",
        "sum_y": "sums[y]",
        "sum_xx": "products[x][x]",
        "sum_yy": "products[y][y]",
        "sum_xy": "products[x][y]",
    }
    is_complete = F.expr(sql_exprs["sum_xy"]).isNotNull()
    pairs_sql = ", ".join(f"struct({x}, {y})" for x, y in index_pairs)
    return (
        append_null_row(partial_aggs)
        .selectExpr("*", f"inline(array({pairs_sql})) AS (x, y)")
        .withColumns(
            {
                name: F.when(is_complete, F.expr(expr))
                for name, expr in sql_exprs.items()
            }
        )
    )


def _recentre_sums(partial_aggs: DataFrame) -> DataFrame:
    """Recentre each pair's partial sums on the origin nearest the pair's mean."""
    pair_window = Window.partitionBy("x", "y")
    row_count = F.col("rows")
    centres = {
        f"centre_{axis}": _nearest_origin(
            F.sum(row_count * F.col(f"origin_{axis}")).over(pair_window)
            / F.sum(row_count).over(pair_window)
        )
        for axis in "xy"
    }
    shift = {axis: F.col(f"origin_{axis}") - F.col(f"centre_{axis}") for axis in "xy"}
    sums = {axis: F.col(f"sum_{axis}") for axis in "xy"}
    recentred_sums = {
        f"sum_{axis}": sums[axis] + row_count * shift[axis] for axis in "xy"
    }
    for a, b in ("xx", "yy", "xy"):
        correction = (
            shift[a] * sums[b] + shift[b] * sums[a] + row_count * shift[a] * shift[b]
        )
        recentred_sums[f"sum_{a}{b}"] = F.col(f"sum_{a}{b}") + correction
    return partial_aggs.withColumns(centres).withColumns(recentred_sums)


def _nearest_origin(value: Column) -> Column:
    return F.rint(value / _ORIGIN_STEP) * _ORIGIN_STEP


def _running_total(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
