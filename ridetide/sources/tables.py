"""Batch and streaming readers that conform the input tables to their declared schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridetide import schemas
from ridetide.runtime import stage
from ridetide.sources.files import read_csv, require_path
from ridetide.sources.storage import Location

TABLE_SCHEMAS = {
    "systems": schemas.SYSTEMS,
    "trip_files": schemas.TRIP_FILES,
    "trips": schemas.TRIPS,
    "trip_uploads": schemas.TRIP_UPLOADS,
    "weather_reports": schemas.WEATHER_REPORTS,
    "hourly_history": schemas.HOURLY_MASTER,
    "hourly_actuals": schemas.HOURLY_ACTUALS,
    "score_requests": schemas.SCORE_REQUESTS,
}

# Process a backlog in micro-batches of this size to limit the work lost if the stream stops.
STREAM_BATCH_BYTES = 512 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, either a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly history table from ``data_dir``."""
    return read_table(spark, data_dir, "hourly_history")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet and conform it to ``schema``. Missing columns raise rather than read as null."""
    require_path(spark, path)
    return schemas.conform_to_schema(spark.read.parquet(path), schema, path)


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the given schema, as Parquet for a ``.parquet`` path and otherwise as CSV.

    CSV is parsed once and staged as Parquet, since the jobs scan their input several times.
    """
    if is_parquet(path):
        return read_parquet(spark, path, schema)
    return stage(read_csv(spark, path, schema), "parsed-csv")


def read_hourly_table(
    spark: SparkSession, path: str, system_id: int | None = None
) -> DataFrame:
    """Read an hourly table from Parquet or CSV. Pass ``system_id`` if it lacks that column."""
    if system_id is None:
        return read_path(spark, path, schemas.HOURLY_MASTER)
    file_schema = StructType(
        [field for field in schemas.HOURLY_MASTER if field.name != "system_id"]
    )
    system_id_col = F.lit(system_id).cast("bigint").alias("system_id")
    return read_path(spark, path, file_schema).select(system_id_col, "*")


def is_parquet(path: str) -> bool:
    """Return whether the path has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of incoming Parquet files."""
    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS[name]
    require_path(spark, path)
    if Location(spark, path).is_file():
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        folder, file_name = posixpath.split(path)
        path = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return schemas.conform_to_schema(reader.parquet(path), schema, path)
