"""CSV, JSON and Parquet outputs.

Each writer overwrites its target folder and returns a lazy scan of the output, so downstream
steps read the stored result instead of recomputing it.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ridetide.errors import InputError
from ridetide.runtime import run_concurrently, spread
from ridetide.schemas import TEXT, TIME, conform_to_schema, require_columns
from ridetide.sources.storage import Location

Writer = Callable[[DataFrame, str], DataFrame]

# RFC 4180: a header line, embedded quotes escaped by doubling, whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted fields may contain newlines, and every file's header is validated against the schema. An
# unquoted empty field is always null; setting nullValue to a Unicode noncharacter prevents "" from
# being read as null too.
_LOSSLESS_READ = {
    **CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\uffff",
}

# Multiline CSV files are not splittable across tasks, so limit each file to about 200 MB.
_CSV_ROWS_PER_FILE = 1_000_000
_SERIES_PER_FILE = 128


def require_path(spark: SparkSession, path: str) -> None:
    """Raise :class:`InputError` if the input path does not exist."""
    if not Location(spark, path).exists():
        raise InputError(f"Input not found: {path}")


def sort_by_key_and_hour(rows: DataFrame, key_cols: tuple[str, str]) -> DataFrame:
    """Repartition and sort so each system's or station's hours are written together, in order."""
    series_col, time_col = key_cols
    return spread(rows, series_col).sortWithinPartitions(series_col, time_col)


def write_csv(rows: DataFrame, path: str, compress: bool = False) -> DataFrame:
    """Write CSV with a header, preserving numeric precision, strings and wall-clock timestamps."""
    timestamp_casts = {
        f.name: F.col(f.name).cast(TEXT) for f in rows.schema if f.dataType == TIME
    }
    writer = rows.withColumns(timestamp_casts).write.mode("overwrite")
    writer.option("compression", "gzip" if compress else "none")
    writer.options(**CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(path)
    return (
        rows.sparkSession.read.schema(rows.schema).options(**_LOSSLESS_READ).csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with the given schema. Columns are matched by name and extra ones are ignored.

    Files are split across tasks unless an initial scan finds a multiline quoted field.
    """
    require_path(spark, path)
    raw_df = spark.read.options(**CSV_DIALECT).csv(path)
    require_columns(raw_df, schema.names, path)
    fields_by_name = {field.name: field for field in schema}
    file_fields = [
        fields_by_name.get(name, StructField(name, TEXT)) for name in raw_df.columns
    ]
    reader = spark.read.schema(StructType(file_fields)).options(**_LOSSLESS_READ)
    unbalanced_quotes_df = spark.read.text(path).filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    parsed_df = reader.csv(
        path, mode="FAILFAST", multiLine=unbalanced_quotes_df.count() > 0
    )
    return conform_to_schema(parsed_df, schema, path)


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per row, including nulls so all documents have the same fields."""
    rows.write.mode("overwrite").json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def write_parquet(
    rows: DataFrame, path: str, series_length: int | None = None
) -> DataFrame:
    """Write a Parquet table.

    If the rows form series of ``series_length`` rows, each file is one row group of whole series.
    A scan then reads each series in a single task, in the order it was written.
    """
    writer = rows.write.mode("overwrite")
    if series_length:
        writer.option("maxRecordsPerFile", _SERIES_PER_FILE * series_length)
        writer.option("parquet.block.size", 2**30)
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_all(
    outputs: Mapping[str, tuple[Writer, DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Write several tables concurrently, each with its own writer to ``folder/<name>``."""
    spark = next(df.sparkSession for _, df in outputs.values())
    write_actions = (
        partial(write, df, f"{folder}/{name}") for name, (write, df) in outputs.items()
    )
    return dict(zip(outputs, run_concurrently(spark, *write_actions)))
