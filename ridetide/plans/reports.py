"""The three reporting jobs: exploration tables, standard analyses and dashboard extracts."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ridetide.functions import labels
from ridetide.functions.columns import ordinal_position
from ridetide.operators import (
    analyses,
    dashboard,
    distributions,
    exploration,
    quality,
    trends,
)
from ridetide.operators.reshape import SUMMED_HOURS, union_all
from ridetide.runtime import run_concurrently, stage
from ridetide.schemas import RIDER_COUNTS
from ridetide.sources.files import write_all, write_csv, write_parquet


class ReportSpec(NamedTuple):
    """A function that builds a report from the hourly table, and the report's key columns.

    If the report needs only pre-aggregated ride totals, ``summed_by`` lists the grouping columns.
    """

    build: Callable[[DataFrame], DataFrame]
    key: list[str]
    summed_by: tuple[str, ...] = ()


class ExtractSpec(NamedTuple):
    """A function that builds a dashboard extract, and the value columns the dashboard displays."""

    build: Callable[[DataFrame], DataFrame]
    shown: list[str]


_WEEK_GROUP_KEYS = ("day_of_week", "is_weekend", "hour_of_day", "time_of_day")
_YEAR_GROUP_KEYS = ("month", "season", "season_code", "holiday", "workingday")
_WEATHER_GROUP_KEYS = ("band", "time_of_day", "weather_quality_flag")

EXPLORATION_TABLES = {
    "numeric_summary": ReportSpec(exploration.numeric_summary, ["column_name"]),
    "missing_summary": ReportSpec(quality.missing_summary, ["column_name"]),
    "demand_by_hour": ReportSpec(
        exploration.demand_by_hour, ["hour_of_day"], _WEEK_GROUP_KEYS
    ),
    "demand_by_day_of_week": ReportSpec(
        exploration.demand_by_day_of_week, ["day_of_week"], _WEEK_GROUP_KEYS
    ),
    "weekday_vs_weekend_hourly": ReportSpec(
        exploration.weekday_vs_weekend_hourly,
        ["is_weekend", "hour_of_day"],
        _WEEK_GROUP_KEYS,
    ),
    "seasonal_user_mix": ReportSpec(
        exploration.seasonal_user_mix, ["season"], _YEAR_GROUP_KEYS
    ),
    "correlation_matrix": ReportSpec(exploration.correlation_matrix, ["column_name"]),
    "casual_vs_registered_hourly": ReportSpec(
        exploration.casual_vs_registered_hourly, ["hour_of_day"], _WEEK_GROUP_KEYS
    ),
    "casual_vs_registered_by_day": ReportSpec(
        exploration.casual_vs_registered_by_day, ["day_of_week"], _WEEK_GROUP_KEYS
    ),
    "weather_impact_by_user_type": ReportSpec(
        exploration.weather_impact_by_user_type, ["variable"]
    ),
    "temperature_band_by_time_of_day": ReportSpec(
        exploration.temperature_band_by_time_of_day,
        ["temp_band", "time_of_day"],
        _WEATHER_GROUP_KEYS,
    ),
}

CHART_TABLES = {
    "rider_means_long": ReportSpec(
        exploration.rider_means_long, ["axis", "label", "user_type"]
    ),
    "value_histograms": ReportSpec(distributions.histograms, ["column_name", "bin"]),
    "density_curves": ReportSpec(
        distributions.density_curves, ["column_name", "point"]
    ),
    "season_box_summary": ReportSpec(
        distributions.season_boxes, ["position", "season"]
    ),
    "weather_trend_lines": ReportSpec(trends.trend_lines, ["variable", "rider_type"]),
    "weather_trend_bootstrap": ReportSpec(
        trends.bootstrap_bands, ["variable", "rider_type", "point"]
    ),
}

ANALYSES = {
    "hourly_profile": ReportSpec(
        analyses.hourly_profile, ["hour_of_day"], _WEEK_GROUP_KEYS
    ),
    "seasonal_split": ReportSpec(analyses.seasonal_split, ["season"], _YEAR_GROUP_KEYS),
    "temperature_band_demand": ReportSpec(
        analyses.temperature_band_demand, ["temp_band"], _WEATHER_GROUP_KEYS
    ),
    "daypart_by_day_type": ReportSpec(
        analyses.daypart_by_day_type, ["time_of_day", "day_type"], _WEEK_GROUP_KEYS
    ),
    "monthly_trend": ReportSpec(analyses.monthly_trend, ["month"], _YEAR_GROUP_KEYS),
    "busiest_hours": ReportSpec(analyses.busiest_hours, ["position"]),
    "imputation_summary": ReportSpec(
        analyses.imputation_summary, ["weather_quality_flag"], _WEATHER_GROUP_KEYS
    ),
    "day_category_demand": ReportSpec(
        analyses.day_category_demand, ["day_category"], _YEAR_GROUP_KEYS
    ),
}

DASHBOARD_EXTRACTS = {
    "day_type_crosstab": ExtractSpec(
        dashboard.day_type_crosstab, ["weekday", "weekend", "holiday"]
    ),
    "rider_type_by_hour": ExtractSpec(dashboard.rider_type_by_hour, ["avg_rentals"]),
    "temp_humidity_grid": ExtractSpec(dashboard.temp_humidity_grid, ["avg_total"]),
    "temperature_scatter": ExtractSpec(
        dashboard.temperature_scatter, ["total_rentals"]
    ),
}

EXTRACT_BUCKETS = 16


def run_exploration(hourly: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the eleven summary tables as CSV, using four scans of the input."""
    tables, correlations = run_concurrently(
        hourly.sparkSession,
        lambda: _build_reports(
            hourly, EXPLORATION_TABLES, labels.right_closed_band(F.col("temp"))
        ),
        lambda: stage(exploration.correlation_matrix(hourly), "correlations"),
    )
    tables["correlation_matrix"] = correlations
    tables["weather_impact_by_user_type"] = exploration.weather_impact_of(correlations)
    return _write_summaries(tables, EXPLORATION_TABLES, output_dir)


def run_chart_data(hourly: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write precomputed chart data as CSV so that charting tools need not load the hourly table."""
    tables = {name: spec.build(hourly) for name, spec in CHART_TABLES.items()}
    return _write_summaries(tables, CHART_TABLES, output_dir)


def run_analyses(serving: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the eight analyses as Parquet, using two scans of the published serving table."""
    band = labels.temperature_band(F.col("temp"), labels.ANALYSIS_BANDS)
    tables = _build_reports(serving, ANALYSES, band, "system_id")
    return write_all(
        {name: (write_parquet, df) for name, df in tables.items()}, output_dir
    )


def refresh_dashboard(hourly: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the four dashboard extracts, partitioned for :func:`read_extract`."""
    outputs = {
        name: (_write_extract, spec.build(hourly))
        for name, spec in DASHBOARD_EXTRACTS.items()
    }
    return write_all(outputs, output_dir)


def read_extract(
    spark: SparkSession, output_dir: str, name: str, system_id: int
) -> DataFrame:
    """Read one system's rows from an extract, using partition pruning and predicate pushdown."""
    in_bucket = F.col("system_bucket") == system_id % EXTRACT_BUCKETS
    df = spark.read.parquet(f"{output_dir}/{name}")
    return df.filter(in_bucket & (F.col("system_id") == system_id)).drop(
        "system_bucket"
    )


def compute_control_totals(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and sum the displayed values per extract and system, to reconcile a refresh."""
    displayed_values = union_all(
        df.select(
            F.lit(name).alias("data_set"),
            "system_id",
            sum(map(F.zeroifnull, DASHBOARD_EXTRACTS[name].shown), 0.0).alias("value"),
        )
        for name, df in extracts.items()
    )
    return displayed_values.groupBy("data_set", "system_id").agg(
        F.count("*").alias("row_count"), F.sum("value").alias("value_sum")
    )


def unpivot_reports(
    tables: Mapping[str, DataFrame], specs: Mapping[str, ReportSpec], *shared_key: str
) -> DataFrame:
    """Unpivot the reports' numeric columns into one long table so that runs are easy to compare."""

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        key = specs[name].key
        fields = table.drop(*shared_key, *key).schema
        numeric_names = (
            field.name for field in fields if isinstance(field.dataType, NumericType)
        )
        measures = (F.col(column).cast("double") for column in numeric_names)
        row_key = F.concat_ws("|", *key).alias("row_key")
        wide = table.select(
            F.lit(name).alias("table_name"), *shared_key, row_key, *measures
        )
        return wide.unpivot(
            ["table_name", *shared_key, "row_key"], None, "measure", "value"
        )

    return union_all(unpivot_table(name, table) for name, table in tables.items())


def _build_reports(
    hourly: DataFrame, specs: Mapping[str, ReportSpec], band: Column, *shared_key: str
) -> dict[str, DataFrame]:
    """Build the reports. Those that need only sums share a single scan using grouping sets."""
    groupings = list(
        dict.fromkeys(spec.summed_by for spec in specs.values() if spec.summed_by)
    )
    columns = dict.fromkeys(name for grouping in groupings for name in grouping)
    totals = (
        hourly.withColumn("band", band)
        .groupingSets(
            [[*shared_key, *grouping] for grouping in groupings], *shared_key, *columns
        )
        .agg(
            # Identify each grouping set by its first column. Any temperature can represent its band.
            *((F.grouping(first) == 0).alias(f"by_{first}") for first, *_ in groupings),
            F.min("temp").alias("temp"),
            F.count("*").alias(SUMMED_HOURS),
            *(F.sum(name).alias(name) for name in (*RIDER_COUNTS, "total_rentals")),
        )
    )
    totals = stage(totals, "totals")
    return {
        name: build(totals.filter(f"by_{summed_by[0]}") if summed_by else hourly)
        for name, (build, _, summed_by) in specs.items()
    }


def _write_summaries(
    tables: Mapping[str, DataFrame], specs: Mapping[str, ReportSpec], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table as a single sorted CSV file, since its size does not grow with the input."""
    sort_overrides = {
        "temp_band": ordinal_position(F.col("temp_band"), labels.EXPLORATION_BANDS)
    }
    outputs = {}
    for name, df in tables.items():
        sort_keys = (sort_overrides.get(column, column) for column in specs[name].key)
        outputs[name] = (write_csv, df.repartition(1).sortWithinPartitions(*sort_keys))
    return write_all(outputs, output_dir)


def _write_extract(rows: DataFrame, path: str) -> DataFrame:
    """Write an extract partitioned by system bucket and sorted by system for row group skipping.

    Partitioning by system would create one small file per system.
    """
    (
        rows.withColumn("system_bucket", F.pmod("system_id", EXTRACT_BUCKETS))
        .hint("rebalance", "system_bucket")
        .sortWithinPartitions("system_bucket", "system_id")
        .write.parquet(path, mode="overwrite", partitionBy="system_bucket")
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
