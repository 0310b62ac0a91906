"""Exact deduplication by sorting texts and comparing adjacent rows byte for byte."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.llm.documents import (
    ROW_KEY,
    WHITESPACE,
    filter_kept_documents,
    row_key,
    text_or_empty,
)
from ridetide.llm.joins import skew_aware_join
from ridetide.llm.kernels.blocks import Batches
from ridetide.llm.staging import checkpoint

Normaliser = Callable[[Column], Column]

_SPLITTER_BYTES = 32
_RUN_SCHEMA = (
    "doc_id bigint, key_id bigint, key_text bigint, rank int, text_sha256 string, keep_id bigint, "
    "group_size bigint, kept boolean, run bigint, open_content binary"
)


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    prefer_longest: bool = False,
) -> DataFrame:
    """Group documents with identical normalised text and mark one row per group to keep.

    The row with the smallest id is kept. With ``prefer_longest``, the row with the most code
    points before normalisation is kept, with ties broken by smallest id. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row. The digest is computed
    from the normalised text and is not used for matching.

    Null text is treated as empty, and all empty texts form one group. Long texts are compared in
    full. Null ids sort last. Fully duplicated rows each count towards the group size, but only one
    row per group is kept. Empty input produces an empty result.
    """
    return _mark_duplicates(docs, normalise, prefer_longest).drop(*ROW_KEY)


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    prefer_longest: bool = False,
) -> DataFrame:
    """Return the rows kept by ``exact_duplicates``, with all their original columns."""
    return filter_kept_documents(
        docs, _mark_duplicates(docs, normalise, prefer_longest)
    )


def _mark_duplicates(
    docs: DataFrame, normalise: Normaliser, prefer_longest: bool
) -> DataFrame:
    rank = -F.length(text_or_empty()) if prefer_longest else F.lit(0)
    content = normalise(text_or_empty()).cast("binary")
    normalised_df = docs.select(
        F.col("doc_id").cast("bigint"),
        *row_key(),
        rank.alias("rank"),
        content.alias("content"),
    )
    runs_df = _sort_by_content(normalised_df).mapInArrow(
        _find_duplicate_runs, _RUN_SCHEMA
    )
    runs_df = checkpoint(
        runs_df.withColumn("task", F.spark_partition_id()), "sorted-runs"
    )
    joined_df = runs_df.join(
        checkpoint(_merge_boundary_runs(runs_df), "open-runs"), ["task", "run"], "left"
    )
    merged_group = F.col("whole")
    return joined_df.select(
        "doc_id",
        F.when(merged_group.isNull(), F.col("keep_id"))
        .otherwise(merged_group["keep_id"])
        .alias("keep_id"),
        F.coalesce(merged_group["size"], "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce(merged_group["leads"], F.lit(True))).alias("kept"),
        "text_sha256",
        *ROW_KEY,
    )


def _sort_by_content(df: DataFrame) -> DataFrame:
    """Range-partition and sort so that duplicates are adjacent, with the preferred row first.

    The partition key uses a text prefix and a hash instead of the full text, which keeps the sample
    of range boundaries small. It also includes the id, so a very large duplicate group is spread
    across partitions.
    """
    keyed_df = df.withColumns(
        {
            "opening": F.substring("content", 1, _SPLITTER_BYTES),
            "hash": F.xxhash64("content"),
        }
    )
    preference_order = ["rank", F.asc_nulls_last("doc_id"), "key_text"]
    return (
        keyed_df.repartitionByRange("opening", "hash", "doc_id")
        .sortWithinPartitions("opening", "hash", "content", *preference_order)
        .withColumn("text_sha256", F.sha2("content", 256))
        .drop("opening")
    )


def _find_duplicate_runs(batches: Batches) -> Batches:
    """Find runs of identical texts in each batch.

    A run with the same hash as the batch's first or last row may continue in another batch. The
    first row of such a run retains its text in ``open_content`` so the runs can be merged later.
    """
    run_offset = 0
    for batch in filter(len, batches):
        content = batch["content"]
        hashes = batch["hash"].to_numpy()
        is_run_start = np.ones(len(batch), bool)
        is_run_start[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_ids = np.cumsum(is_run_start) - 1
        is_boundary_start = is_run_start & (
            (hashes == hashes[0]) | (hashes == hashes[-1])
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("doc_id", *ROW_KEY, "rank", "text_sha256")
                },
                "keep_id": batch["doc_id"].take(np.flatnonzero(is_run_start)[run_ids]),
                "group_size": np.bincount(run_ids)[run_ids],
                "kept": is_run_start,
                "run": run_offset + run_ids,
                "open_content": content.take(
                    pa.array(np.arange(len(batch)), mask=~is_boundary_start)
                ),
            }
        )
        run_offset += int(run_ids[-1]) + 1


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Merge batch-boundary runs with identical text, returning each run's group as ``whole``."""
    boundary_df = runs_df.filter(F.col("open_content").isNotNull())
    sort_key = F.struct("rank", F.isnull("doc_id"), "doc_id", "key_text", "task", "run")
    groups_df = boundary_df.groupBy("open_content").agg(
        F.min(sort_key).alias("best"), F.sum("group_size").alias("size")
    )
    is_best_run = (F.col("best.task") == F.col("task")) & (
        F.col("best.run") == F.col("run")
    )
    merged_group = F.struct(
        F.col("best.doc_id").alias("keep_id"), "size", is_best_run.alias("leads")
    )
    return skew_aware_join(boundary_df, groups_df, "open_content").select(
        "task", "run", merged_group.alias("whole")
    )
