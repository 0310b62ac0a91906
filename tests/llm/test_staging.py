"""Test the helpers operators rely on at scale: skew joins, row offsets and scratch table cleanup."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from ridetide.llm.joins import skew_aware_join
from ridetide.llm.staging import checkpoint, scratch_tables, with_row_offsets
from tests.llm.corpus import to_sorted_rows
from tests.support import get_query_plan, spark_setting


def test_join_with_aggregate_splits_skewed_partition(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 300_000, numPartitions=16).select(
        key, F.xxhash64("id").alias("payload")
    )
    with (
        spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        spark_setting(spark, "spark.sql.shuffle.partitions", 32),
        spark_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"),
        spark_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
    ):
        joined_df = skew_aware_join(df, df.groupBy("key").count(), "key")
        assert len(joined_df.toArrow()) == 300_000
    assert "SortMergeJoin(skew=true)" in get_query_plan(joined_df, "simple")


def test_row_offsets_are_ordered_by_group_then_task(spark):
    df = spark.createDataFrame(
        [(1, 0), (2, 1), (2, 0), (2, 0), (1, 3)], "size int, task int"
    )
    assert to_sorted_rows(with_row_offsets(df, "size").distinct()) == [
        (1, 0, 3, 3),
        (1, 3, 4, 3),
        (2, 0, 0, 0),
        (2, 1, 2, 0),
    ]


def test_scratch_tables_are_deleted_on_exit_and_config_is_restored(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    with scratch_tables() as stage:
        scratch_df = stage(spark.range(3, numPartitions=1), "test")
        checkpointed_df, (file_uri,) = (
            checkpoint(scratch_df.distinct(), "test"),
            scratch_df.inputFiles(),
        )
    assert not Path(urlparse(file_uri).path).exists()
    assert (
        to_sorted_rows(checkpointed_df) == [(0,), (1,), (2,)]
        and spark.conf.get(config_key) == original_value
    )
