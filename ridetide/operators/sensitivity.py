"""Weather sensitivity of hourly demand per system or dock.

The statistics cover every hour of the year, treating hours without rides as zero demand. Those
hours add nothing to a sum of products, so only hours with rides are joined to the weather data,
and the dense series (8,760 rows per dock) is never materialised.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions.wallclock import hours_in_year, hour_of_year_to_timestamp
from ridetide.operators.reshape import alias_columns, explode_variants
from ridetide.operators.trips import count_riders, get_valid_trips
from ridetide.runtime import lookup_join
from ridetide.schemas import MEASURES, RIDER_COUNTS, STATION_HOUR


def compute_system_sensitivity(
    systems: DataFrame, demand: DataFrame, weather: DataFrame, year: int
) -> DataFrame:
    """Compute rider count correlations and regression slopes per system and weather variable."""
    # A zero-demand placeholder keeps systems without rides in the output and changes no sums.
    placeholder_rows = systems.select(
        "system_id", hour_of_year_to_timestamp(year, F.lit(0)).alias("hour")
    )
    hourly = (
        demand.unionByName(placeholder_rows, allowMissingColumns=True)
        .fillna(0, list(RIDER_COUNTS))
        .withColumn("total_count", F.col("casual_count") + F.col("registered_count"))
    )
    count_cols = [*RIDER_COUNTS, "total_count"]
    co_moments = _compute_co_moments(
        hourly, ["system_id"], count_cols, systems, weather, year
    )
    stats_by_measure = {
        measure: {
            "casual_corr": _correlation("casual_count", measure),
            "registered_corr": _correlation("registered_count", measure),
            "total_corr": _correlation("total_count", measure),
            "casual_slope": _slope("casual_count", measure),
            "registered_slope": _slope("registered_count", measure),
        }
        for measure in MEASURES
    }
    return co_moments.select(
        "system_id", explode_variants("variable", stats_by_measure)
    )


def compute_dock_sensitivity(
    systems: DataFrame, trips: DataFrame, weather: DataFrame, year: int
) -> DataFrame:
    """Compute each dock's total rides and hourly demand correlation with each weather measure."""
    dock_keys = ["system_id", "start_dock_id"]
    hourly = (
        count_riders(
            get_valid_trips(trips.dropna(subset="start_dock_id"), year),
            *dock_keys,
            "hour",
        )
        .withColumn("rides", F.col("casual_count") + F.col("registered_count"))
        .filter(F.col("rides") > 0)
    )
    co_moments = _compute_co_moments(
        hourly, dock_keys, ["rides"], systems, weather, year
    )
    correlations = {
        f"{measure}_corr": _correlation("rides", measure) for measure in MEASURES
    }
    return co_moments.select(*dock_keys, "rides", *alias_columns(correlations))


def _compute_co_moments(
    hourly: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    systems: DataFrame,
    weather: DataFrame,
    year: int,
) -> DataFrame:
    """Compute yearly sums of squared deviations (null if constant) and cross products per key."""
    num_hours = hours_in_year(year)
    agg_exprs = {
        f"{measure}_squares": F.max(f"{measure}_squares") for measure in MEASURES
    }
    for name in count_cols:
        count = F.col(name).cast("double")
        has_variance = F.sum(name) != F.max(name) * num_hours
        agg_exprs[name] = F.sum(name)
        agg_exprs[f"{name}_squares"] = F.when(
            has_variance, F.sum(count * count) - F.sum(count) ** 2 / num_hours
        )
        agg_exprs |= {
            f"{name}_by_{measure}": F.sum(count * F.col(measure))
            for measure in MEASURES
        }
    station_lookup = systems.select("system_id", "station_id")
    return (
        lookup_join(hourly, station_lookup, ["system_id"], station_lookup.count())
        .join(_centre_measures(weather).hint("merge"), list(STATION_HOUR))
        .groupBy(*keys)
        .agg(*alias_columns(agg_exprs))
    )


def _centre_measures(weather: DataFrame) -> DataFrame:
    """Centre each measure on its station's yearly mean and add its sum of squared deviations."""
    station_window = Window.partitionBy("station_id")
    columns = {}
    for measure in MEASURES:
        has_variance = F.min(measure).over(station_window) < F.max(measure).over(
            station_window
        )
        sum_squares = F.var_pop(measure).over(station_window) * F.count("*").over(
            station_window
        )
        columns[measure] = F.col(measure) - F.avg(measure).over(station_window)
        columns[f"{measure}_squares"] = F.when(has_variance, sum_squares)
    return weather.select(*STATION_HOUR, *alias_columns(columns))


def _correlation(count_col: str, measure: str) -> Column:
    denominator = F.sqrt(F.col(f"{count_col}_squares") * F.col(f"{measure}_squares"))
    return F.try_divide(f"{count_col}_by_{measure}", denominator)


def _slope(count_col: str, measure: str) -> Column:
    return F.try_divide(f"{count_col}_by_{measure}", f"{measure}_squares")
