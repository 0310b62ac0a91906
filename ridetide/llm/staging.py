"""Staging tables in shared storage that truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetide.runtime import lookup_join, create_work_folder, create_work_location

_BUCKET_LIMITS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)
_CODEC = "zstd"
_WRITE_SETTINGS = {
    # Delete shuffle files as soon as a table is written instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process texts in small blocks, so larger Arrow batches would only use more memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

Stage = Callable[[DataFrame, str], DataFrame]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    with _override_write_settings(rows.sparkSession):
        rows.write.parquet(path, compression=_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` to a table that is kept until the application ends."""
    return write_table(rows, f"{create_work_folder(rows.sparkSession, purpose)}/rows")


def checkpoint_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], purpose: str
):
    """Materialise a left join, bucketed by ``join_keys`` so later joins need not shuffle it."""
    spark = left.sparkSession
    n_buckets = min(int(spark.conf.get(name)) for name in _BUCKET_LIMITS)
    joined = left.repartition(n_buckets, *join_keys).join(
        right, list(join_keys), "left"
    )
    name = f"ridetide_{uuid.uuid4().hex}"
    path = f"{create_work_folder(spark, purpose)}/rows"
    with _override_write_settings(spark):
        writer = joined.write.bucketBy(n_buckets, *join_keys)
        writer.saveAsTable(name, "parquet", path=path, compression=_CODEC)
    # Bucketing metadata requires a catalog entry, which can be dropped once the table is resolved.
    bucketed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed


@contextmanager
def scratch_tables() -> Iterator[Stage]:
    """Yield a function like ``checkpoint`` whose tables are deleted when the context exits."""
    folders = []

    def stage(rows: DataFrame, purpose: str) -> DataFrame:
        folders.append(create_work_location(rows.sparkSession, purpose))
        return write_table(rows, f"{folders[-1].qualified()}/rows")

    try:
        yield stage
    finally:
        for folder in folders:
            folder.remove_own_folder()


def with_row_offsets(staged: DataFrame, *group_cols: str) -> DataFrame:
    """Add global row offsets to a staged table from per-``task`` row counts, without sorting it.

    Offsets are ordered by ``group_cols`` descending, then by task. ``rows_before`` is the global
    offset of each (group, task) pair and ``rows_before_group`` is that of the group. The grouping
    columns must have low cardinality because the counts are sorted in a single partition.
    """
    group_order = [F.desc(name) for name in group_cols]
    window = Window.orderBy(*group_order, "task").rowsBetween(
        Window.unboundedPreceding, 0
    )
    counts = staged.groupBy(*group_cols, "task").count()
    counts = counts.withColumn(
        "rows_before", F.sum("count").over(window) - F.col("count")
    )
    offset = F.min("rows_before").over(Window.partitionBy(*group_cols))
    counts = checkpoint(
        counts.withColumn("rows_before_group", offset).drop("count"), "row-numbers"
    )
    return lookup_join(
        staged, counts, [*group_cols, "task"], counts.count(), row_bytes=64
    )


@contextmanager
def _override_write_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
    try:
        for name, value in _WRITE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
