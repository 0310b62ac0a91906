"""Job execution helpers for shared work folders, staging and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.errors import InputError
from ridetide.sources.storage import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES = 256 * 2**20
SALT_BUCKETS = 128
MAX_CONCURRENT_ACTIONS = 8


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder accessible to all executors, deleted when the application exits."""
    return create_work_location(spark, purpose).qualified()


def create_work_location(spark: SparkSession, purpose: str) -> Location:
    """Create a work folder and return its :class:`Location`, so the caller can delete it early."""
    folder = Location(
        spark, f"{_get_shared_root(spark)}/ridetide-{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return folder


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise InputError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridetide-"))
    return sc.getCheckpointDir()


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to shared storage and return a scan of the result.

    Unlike a cache, the result survives executor loss, and Spark plans joins from its actual size.
    """
    spark = rows.sparkSession
    path = f"{create_work_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame of expensive rows, each covering e.g. a whole year or file.

    The partition count is explicit because adaptive execution would coalesce such small partitions.
    The keys are hashed first: Spark eliminates a repartition on the same keys as the previous step,
    and may then coalesce that step's partitions anyway.
    """
    num_partitions = get_parallelism(rows.sparkSession)
    return (
        rows.repartition(num_partitions, F.xxhash64(*keys))
        if keys
        else rows.repartition(num_partitions)
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    lookup_row_count: int,
    row_bytes: int = 128,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a lookup table (``inner`` or ``left``).

    The lookup table is broadcast if its estimated size allows. Otherwise it is replicated per salt
    bucket and ``rows`` is salted by partition id, which distributes a hot key across many tasks.
    """
    if lookup_row_count * row_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(join_keys), how)
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    salted_df = rows.withColumn("salt", F.spark_partition_id() % SALT_BUCKETS)
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt"
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
