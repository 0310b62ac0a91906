"""Clean irregular weather station reports and resample them into complete hourly series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions.columns import any_of, with_pushdown_barrier, first_match, strip
from ridetide.functions.wallclock import (
    floor_to_hour,
    hour_of_year,
    hours_in_year,
    hour_of_year_to_timestamp,
    parse_time,
)
from ridetide.functions.weather import (
    QualityFlag,
    celsius,
    kilometres_per_hour,
    reading,
)
from ridetide.operators.reshape import first_per_key, alias_columns, explode_variants
from ridetide.operators.series import Neighbours, densify
from ridetide.schemas import MEASURES, STATION_HOUR

ROUTINE_REPORT_TYPE = "FM-15"
WEATHER_SOURCE = "noaa_lcd"

_REPORT_ORDER = ("report_time", "line_no")
_SERIES = tuple(Neighbours(measure) for measure in MEASURES)


def parse_routine_reports(reports: DataFrame, year: int | None = None) -> DataFrame:
    """Parse routine reports that have a valid timestamp, optionally filtering to one year.

    Output units are degrees Celsius, percent and km/h. Unparseable readings become null.
    Out-of-range readings are kept so that the quality report can flag them.
    """
    report_time = F.col("report_time")
    return (
        reports.filter(strip(F.col("report_type")) == ROUTINE_REPORT_TYPE)
        .withColumn(
            "report_time", with_pushdown_barrier(parse_time(F.col("report_date")))
        )
        .filter(
            report_time.isNotNull() if year is None else F.year(report_time) == year
        )
        .select(
            "station_id",
            floor_to_hour(report_time).alias("hour"),
            *_REPORT_ORDER,
            celsius(reading(F.col("dry_bulb_temperature"))).alias("temp"),
            reading(F.col("relative_humidity")).alias("rhum"),
            kilometres_per_hour(reading(F.col("wind_speed"))).alias("wspd"),
        )
    )


def first_reports(routine: DataFrame) -> DataFrame:
    """Return the earliest report per station and hour, breaking ties by arrival order.

    The whole row is kept; its null readings are not filled from later reports.
    """
    return first_per_key(routine, STATION_HOUR, _REPORT_ORDER)


def first_reports_with_count(routine: DataFrame) -> DataFrame:
    """Return :func:`first_reports` with the count of distinct ``reports`` per station and hour."""
    first_report = F.min(F.struct(*_REPORT_ORDER, *MEASURES)).alias("first")
    return (
        routine.distinct()
        .groupBy(*STATION_HOUR)
        .agg(first_report, F.count("*").alias("reports"))
        .select(*STATION_HOUR, "first.*", "reports")
    )


def build_station_hour_grid(
    hourly_reports: DataFrame, stations: DataFrame, year: int
) -> DataFrame:
    """Build one row per station and hour of the year, ready for imputation.

    ``hourly_reports`` holds that year's :func:`first_reports`; ``stations`` must have one row per
    station.
    """
    observations = hourly_reports.withColumn("position", hour_of_year(F.col("hour")))
    hours = densify(observations, stations, MEASURES, hours_in_year(year))
    return hours.withColumn("hour", hour_of_year_to_timestamp(year, F.col("position")))


def build_hour_grid_from_reports(reports: DataFrame, year: int) -> DataFrame:
    """Run :func:`build_station_hour_grid` for every station with a raw report of any type."""
    stations = reports.select("station_id").distinct()
    return build_station_hour_grid(
        first_reports(parse_routine_reports(reports, year)), stations, year
    )


def clean_weather(reports: DataFrame, year: int) -> DataFrame:
    """Return a year of gap-filled hourly weather per station, with quality flag and source."""
    filled = fill_by_interpolation(build_hour_grid_from_reports(reports, year))
    return filled.withColumn("weather_source", F.lit(WEATHER_SOURCE))


def fill_by_interpolation(hours: DataFrame) -> DataFrame:
    """Fill gaps by interpolation.

    If a station never reported a measure, it defaults to 0.0 and the whole year is flagged.
    """
    values = {s.measure: F.coalesce(s.interpolated(), F.lit(0.0)) for s in _SERIES}
    flag_conditions = {
        QualityFlag.MEDIAN_OR_ZERO: any_of(s.is_never_known() for s in _SERIES),
        QualityFlag.INTERPOLATED: any_of(~s.is_known() for s in _SERIES),
    }
    return _select_with_quality_flag(hours, values, flag_conditions)


def fill_by_carrying(hours: DataFrame) -> DataFrame:
    """Forward-fill gaps and backfill leading nulls. A measure never reported stays null."""
    is_imputed = any_of(~s.is_known() & ~s.is_never_known() for s in _SERIES)
    values = {s.measure: s.carried() for s in _SERIES}
    return _select_with_quality_flag(hours, values, {QualityFlag.CARRIED: is_imputed})


def fill_by_median(hours: DataFrame) -> DataFrame:
    """Fill gaps with the station's exact median for the year, or 0.0 if it has none."""
    station_window = Window.partitionBy("station_id")
    values = {
        s.measure: F.coalesce(
            s.observed(), F.median(s.observed()).over(station_window), F.lit(0.0)
        )
        for s in _SERIES
    }
    is_imputed = any_of(~s.is_known() for s in _SERIES)
    return _select_with_quality_flag(
        hours, values, {QualityFlag.MEDIAN_OR_ZERO: is_imputed}
    )


def find_weather_gaps(hours: DataFrame, year: int) -> DataFrame:
    """Find consecutive missing hours per station and measure, with each gap's bounds and kind."""
    num_hours = hours_in_year(year)
    gap_start, gap_end = F.col("first"), F.col("last")
    leading = gap_start == 0
    trailing = gap_end == num_hours - 1
    gap_kinds = [
        (leading & trailing, "whole_year"),
        (leading, "leading"),
        (trailing, "trailing"),
    ]
    gaps = explode_variants("measure", {s.measure: s.gap(num_hours) for s in _SERIES})
    return (
        hours.select("station_id", "position", gaps)
        .filter(F.col("position") == gap_start)
        .select(
            "station_id",
            "measure",
            hour_of_year_to_timestamp(year, gap_start).alias("gap_start"),
            hour_of_year_to_timestamp(year, gap_end).alias("gap_end"),
            (gap_end - gap_start + 1).cast("bigint").alias("hours"),
            first_match(gap_kinds, "inner").alias("kind"),
        )
    )


def evaluate_fill_accuracy(hourly_reports: DataFrame) -> DataFrame:
    """Compute each fill method's leave-one-out mean absolute error per station and measure.

    Each observed hour is held out and imputed from the station's other hours; the first and last
    use the nearest value. ``hours`` counts the scored hours, so it is 0 for a series with a single
    observation. ``hourly_reports`` holds one year's :func:`first_reports`.
    """
    value = F.col("value")
    position = F.col("position")
    rank = F.col("rank")
    window = Window.partitionBy("station_id", "measure")
    observation = F.struct(position, value)
    held_out = Neighbours("hidden")
    window_columns = {
        "hidden_before": F.lag(observation).over(window.orderBy(position)),
        "hidden_after": F.lead(observation).over(window.orderBy(position)),
        "rank": F.row_number().over(window.orderBy(value)),
        "middle": F.count("*").over(window) / 2,
    }

    def nth_remaining_value(n: Column) -> Column:
        nth, successor = (
            F.max(F.when(rank == n + step, value)).over(window) for step in (0, 1)
        )
        return F.when(n < rank, nth).otherwise(successor)

    imputations = {
        "interpolation": held_out.interpolated(),
        "carry": held_out.carried(),
        "median": (
            nth_remaining_value(F.floor("middle"))
            + nth_remaining_value(F.ceil("middle"))
        )
        / 2,
    }
    errors = {
        f"{method}_mae": F.avg(F.abs(F.col(method) - value)) for method in imputations
    }
    by_measure = explode_variants(
        "measure", {name: {"value": F.col(name)} for name in MEASURES}
    )
    return (
        hourly_reports.select(
            "station_id", hour_of_year(F.col("hour")).alias("position"), by_measure
        )
        .filter(value.isNotNull())
        .withColumns(window_columns)
        .withColumns(imputations)
        .groupBy("station_id", "measure")
        .agg(F.count("carry").alias("hours"), *alias_columns(errors))
    )


def _select_with_quality_flag(
    hours: DataFrame,
    values: dict[str, Column],
    flag_conditions: dict[QualityFlag, Column],
) -> DataFrame:
    cases = ((condition, flag.value) for flag, condition in flag_conditions.items())
    flag = first_match(cases, QualityFlag.OBSERVED.value).cast("tinyint")
    return hours.select(
        *STATION_HOUR, *alias_columns(values), flag.alias("weather_quality_flag")
    )
