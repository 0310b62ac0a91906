"""Tests for exact deduplication, including groups that span partitions and batches."""

from pyspark.sql import functions as F

from ridetide.llm import exact_dedup
from ridetide.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    to_sorted_rows,
)
from tests.support import spark_setting


def test_groups_edge_case_rows(spark):
    actual = exact_duplicates(
        make_documents_df(spark, EDGE_CASE_ROWS), prefer_longest=True
    )
    assert to_sorted_rows(actual.drop("text_sha256")) == [
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
        (7, 7, 1, True),
        (None, None, 1, True),
    ]


def test_keeps_lowest_id_by_default_and_preserves_columns(spark):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (9, "atext without anid")])
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert [row[0] for row in to_sorted_rows(deduped)] == [1, 4, 5, 6, 7, 7, 9]


def test_long_texts_are_compared_in_full(spark):
    text = random_text(0, 300_000)
    docs = make_documents_df(
        spark, [(1, text + "a"), (2, text + "b"), (3, text + " a")]
    )
    assert to_sorted_rows(exact_duplicates(docs).select("doc_id", "keep_id")) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_skewed_group_is_partitioned_and_merged_despite_hash_collisions(
    spark, monkeypatch
):
    rows = [
        (i, "same opening " * 5 + ("hot" if i % 2 else str(i % 20))) for i in range(600)
    ]
    rows[451] = (451, rows[451][1] + " ")
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("bigint"))
    with (
        spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        spark_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7),
    ):
        docs = make_documents_df(spark, rows)
        actual = to_sorted_rows(
            exact_duplicates(docs, prefer_longest=True).drop("text_sha256")
        )
        sorted_df = exact_dedup._sort_by_content(
            docs.withColumn("content", F.col("text"))
        )
        partition_sizes = to_sorted_rows(
            sorted_df.groupBy(F.spark_partition_id()).count().select("count")
        )
    assert actual == [
        (i, 451, 300, i == 451) if i % 2 else (i, i % 20, 30, i < 20)
        for i in range(600)
    ]
    assert max(partition_sizes) < (150,)


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(drop_exact_duplicates(make_documents_df(spark, []))) == []
