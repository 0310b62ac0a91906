"""Helpers for building small test inputs and comparing results."""

import io
import json
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ridetide.sources.tables import TABLE_SCHEMAS, table_path

FIRST_RUN = "2017-01-02T09:00:00.000000+00:00"
SEASONS = ("spring", "summer", "fall", "winter")


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def trip(start_date, member_type="Member", **changes) -> dict:
    defaults = {
        "file_id": 1,
        "line_no": 1,
        "system_id": 1,
        "start_dock_id": 1,
        "bike_number": "B1",
    }
    return {**defaults, "start_date": start_date, "member_type": member_type, **changes}


def make_weather_report(
    report_date, fahrenheit="50", humidity="60", mph="10", **changes
) -> dict:
    return {
        "station_id": 1,
        "line_no": 1,
        "report_date": report_date,
        "report_type": "FM-15",
        "dry_bulb_temperature": fahrenheit,
        "relative_humidity": humidity,
        "wind_speed": mph,
        **changes,
    }


def make_hourly_row(hour, casual=2, registered=8, **changes) -> dict:
    """Build an hourly table row with calendar columns derived from `hour`."""
    hour = parse_ts(hour) if isinstance(hour, str) else hour
    season_index = (hour.month + 9) % 12 // 3
    is_weekend = int(hour.weekday() >= 5)
    dayparts = (
        ["night"] * 6 + ["morning_rush"] * 4 + ["midday"] * 6 + ["evening_rush"] * 4
    )
    return {
        "system_id": 1,
        "hour": hour,
        "temp": 12.5,
        "rhum": 60.0,
        "wspd": 8.0,
        "weather_quality_flag": 0,
        "weather_source": "noaa_lcd",
        "casual_count": casual,
        "registered_count": registered,
        "is_imputed_rides": 0,
        "total_rentals": casual + registered,
        "hour_of_day": hour.hour,
        "day_of_week": hour.weekday(),
        "is_weekend": is_weekend,
        "month": hour.month,
        "season": SEASONS[season_index],
        "season_code": season_index + 1,
        "time_of_day": (dayparts + ["night"] * 4)[hour.hour],
        "quarter": f"Q{(hour.month + 2) // 3}",
        "holiday": 0,
        "workingday": 1 - is_weekend,
        "atemp": 6.0,
        "run_generated_at": FIRST_RUN,
        **changes,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema; omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_table(data_dir, name: str, rows: list[dict]) -> None:
    pq.write_table(make_arrow_table(name, rows), table_path(str(data_dir), name))


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def count_parquet_rows(directory) -> int:
    return sum(
        pq.read_metadata(part).num_rows for part in Path(directory).rglob("*.parquet")
    )


def read_json_documents(directory: Path) -> list[dict]:
    parts = (part.read_text(encoding="utf-8") for part in directory.glob("*.json"))
    return [json.loads(line) for part in parts for line in part.splitlines()]


@contextmanager
def spark_setting(spark, name: str, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as a sorted list of tuples, or of scalars if there is only one column."""
    table = df.select(*columns or "*").toArrow()
    rows = sorted(
        zip(*table.to_pydict().values()), key=lambda r: [(v is None, v) for v in r]
    )
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal columns and rows, ignoring row order; check types if both are Arrow or Spark."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        assert _column_types(actual) == _column_types(expected)
    else:
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance,
    )


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys]).to_pandas()
