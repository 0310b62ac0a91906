"""Schemas of the input and output tables.

All timestamps are local wall-clock times without a time zone. Missing numbers are null, never NaN.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ridetide.errors import MissingColumnsError

BOOLEAN = BooleanType()
TINYINT = ByteType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()

DEFAULT_YEAR = 2017
MEASURES = ("temp", "rhum", "wspd")
RIDER_COUNTS = ("casual_count", "registered_count")
SYSTEM_HOUR = ("system_id", "hour")
STATION_HOUR = ("station_id", "hour")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SYSTEMS = build_schema(system_id=BIGINT, system_name=TEXT, station_id=BIGINT)

TRIP_FILES = build_schema(
    file_id=BIGINT,
    system_id=BIGINT,
    file_name=TEXT,
    header=ArrayType(TEXT),
    delivered_at=TIME,
)

TRIPS = build_schema(
    file_id=BIGINT,
    line_no=BIGINT,
    system_id=BIGINT,
    start_date=TEXT,
    member_type=TEXT,
    duration_s=INT,
    start_dock_id=BIGINT,
    end_dock_id=BIGINT,
    bike_number=TEXT,
)

TRIP_UPLOADS = build_schema(
    upload_id=BIGINT, system_id=BIGINT, file_name=TEXT, content=TEXT
)

WEATHER_REPORTS = build_schema(
    station_id=BIGINT,
    line_no=BIGINT,
    report_date=TEXT,
    report_type=TEXT,
    dry_bulb_temperature=TEXT,
    relative_humidity=TEXT,
    wind_speed=TEXT,
)

HOURLY_MASTER = build_schema(
    system_id=BIGINT,
    hour=TIME,
    temp=DOUBLE,
    rhum=DOUBLE,
    wspd=DOUBLE,
    weather_quality_flag=TINYINT,
    weather_source=TEXT,
    casual_count=BIGINT,
    registered_count=BIGINT,
    is_imputed_rides=TINYINT,
    total_rentals=BIGINT,
    hour_of_day=SMALLINT,
    day_of_week=SMALLINT,
    is_weekend=TINYINT,
    month=SMALLINT,
    season=TEXT,
    season_code=TINYINT,
    time_of_day=TEXT,
    quarter=TEXT,
    holiday=TINYINT,
    workingday=TINYINT,
    atemp=DOUBLE,
    run_generated_at=TEXT,
)

HOURLY_ACTUALS = build_schema(
    system_id=BIGINT,
    hour=TIME,
    casual_count=BIGINT,
    registered_count=BIGINT,
    reported_at=TIME,
)

SERVING_TABLE = build_schema(
    system_id=BIGINT,
    hour=TIME,
    temp=DOUBLE,
    atemp=DOUBLE,
    rhum=DOUBLE,
    wspd=DOUBLE,
    coco=DOUBLE,
    casual_count=INT,
    registered_count=INT,
    total_rentals=INT,
    hour_of_day=SMALLINT,
    day_of_week=SMALLINT,
    is_weekend=BOOLEAN,
    holiday=BOOLEAN,
    workingday=BOOLEAN,
    quarter=TEXT,
    month=SMALLINT,
    season=TEXT,
    season_code=SMALLINT,
    time_of_day=TEXT,
    weather_quality_flag=SMALLINT,
    weather_source=TEXT,
    is_imputed_rides=BOOLEAN,
    run_generated_at=TEXT,
)

SCORE_REQUESTS = build_schema(
    request_id=BIGINT,
    system_id=BIGINT,
    requested_at=TIME,
    temp=DOUBLE,
    atemp=DOUBLE,
    rhum=DOUBLE,
    wspd=DOUBLE,
    hour_of_day=SMALLINT,
    day_of_week=SMALLINT,
    is_weekend=TINYINT,
    holiday=TINYINT,
    workingday=TINYINT,
    season=TEXT,
    time_of_day=TEXT,
)


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise :class:`MissingColumnsError` if ``df`` is missing any required column."""
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(required) if name not in present]
    if missing:
        raise MissingColumnsError(source, missing)


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select, order and cast columns to match ``schema``, replacing NaN with null."""
    require_columns(df, schema.names, source)
    return df.selectExpr(*map(_conform_column_sql, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).filter(F.lit(False))


def _conform_column_sql(field: StructField) -> str:
    expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
    if field.dataType == DOUBLE:
        expr = f"nanvl({expr}, CAST(NULL AS DOUBLE))"
    return f"{expr} AS `{field.name}`"
