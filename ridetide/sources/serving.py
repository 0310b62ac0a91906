"""The serving table: the hourly table in the SQL catalog, typed, with one row per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.errors import InputError
from ridetide.operators.reshape import latest_runs
from ridetide.runtime import create_work_folder
from ridetide.schemas import MEASURES, SERVING_TABLE, SYSTEM_HOUR, conform_to_schema
from ridetide.sources.files import write_parquet
from ridetide.sources.storage import Location

SERVING_TABLE_NAME = "hourly_demand"

# ``coco`` is a weather condition code, reserved for feeds that provide one; none currently do.
OPTIONAL_COLUMNS = (*MEASURES, "atemp", "coco")

_BLUE_GREEN_FOLDERS = ("blue", "green")


def publish_serving_table(hourly_df: DataFrame, name: str, location: str) -> DataFrame:
    """Publish each hour's latest run as table ``name`` and return that table.

    The table is created if it does not exist. Its data alternates between blue and green folders
    under ``location``. New rows go to the inactive folder, and the version marker and catalog are
    updated only after the write completes and passes :func:`check_constraints`. Published data
    therefore survives a bad batch, even with a new or non-persistent catalog.
    """
    spark = hourly_df.sparkSession
    if "coco" not in hourly_df.columns:
        hourly_df = hourly_df.withColumn("coco", F.lit(None))
    latest_df = latest_runs(
        conform_to_schema(hourly_df, SERVING_TABLE, "the hourly table")
    )

    _require_serving_columns(spark, name)
    version = _get_latest_version(spark, location) + 1
    if version:
        # A previous job may have committed its version but failed before updating the catalog.
        attach_serving_table(spark, name, location)
    check_constraints(
        write_parquet(latest_df, _get_version_path(spark, location, version))
    )
    version_marker = Location(spark, f"{location}/editions/{version:010d}")
    version_marker.publish_text(_BLUE_GREEN_FOLDERS[version % 2])
    return attach_serving_table(spark, name, location)


def attach_serving_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register the latest version published under ``location`` in the catalog as ``name``."""
    if (version := _get_latest_version(spark, location)) < 0:
        raise InputError(f"Nothing has been published under {location}")
    data_path = _get_version_path(spark, location, version)
    _require_serving_columns(spark, name)
    if spark.catalog.tableExists(name):
        spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, data_path])
    else:
        spark.catalog.createTable(
            name, path=data_path, source="parquet", schema=SERVING_TABLE
        )
    return spark.table(name)


def default_location(spark: SparkSession, name: str) -> str:
    """Return a data location with the same lifetime as the table's catalog entry."""
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        return create_work_folder(spark, "serving")
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}_content"


def check_constraints(df: DataFrame) -> None:
    """Raise on duplicate keys or nulls in required columns; Parquet enforces neither constraint."""
    required = [name for name in SERVING_TABLE.names if name not in OPTIONAL_COLUMNS]
    # Use one bit per required column, so both checks share one pass and shuffle few columns.
    null_mask = sum(
        F.isnull(name).cast("int") * 2**bit for bit, name in enumerate(required)
    )
    key_stats = df.groupBy(*SYSTEM_HOUR).agg(
        F.count("*").alias("n"), F.bit_or(null_mask).alias("bits")
    )
    checks = {
        f"nulls in {name}": F.getbit("bits", F.lit(bit)) > 0
        for bit, name in enumerate(required)
    }
    checks["repeated keys"] = F.col("n") > 1
    counts = key_stats.agg(*map(F.count_if, checks.values())).first()
    if violations := [
        f"{count} {label}" for label, count in zip(checks, counts) if count
    ]:
        raise InputError(
            f"The serving table was not published: {', '.join(violations)}"
        )


def _require_serving_columns(spark: SparkSession, name: str) -> None:
    expected_schema = SERVING_TABLE.simpleString()
    if (
        spark.catalog.tableExists(name)
        and spark.table(name).schema.simpleString() != expected_schema
    ):
        raise InputError(f"{name} exists but does not have the serving table's columns")


def _get_latest_version(spark: SparkSession, location: str) -> int:
    marker_names = Location(spark, f"{location}/editions").names()
    return max(map(int, filter(str.isdigit, marker_names)), default=-1)


def _get_version_path(spark: SparkSession, location: str, version: int) -> str:
    return f"{Location(spark, location).qualified()}/{_BLUE_GREEN_FOLDERS[version % 2]}"
