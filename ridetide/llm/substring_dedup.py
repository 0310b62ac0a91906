"""Exact substring deduplication using suffix sorting with bucket-pointer refinement.

A window is a fixed-length prefix of a suffix. Suffixes are first bucketed across the cluster by an
anchor, a q-gram of their window. Adjacent windows usually share an anchor and are shuffled as one
span of text, which avoids multiplying the corpus size by the window length. A span in a singleton
bucket has no duplicates, so its bytes are not shuffled. Tasks sort the remaining buckets and emit
the windows that occur only once. Hashes are used only for partitioning; matches compare raw bytes.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.errors import InputError
from ridetide.llm.documents import ROW_KEY, row_key, text_bytes
from ridetide.llm.kernels import suffixes
from ridetide.llm.kernels.blocks import (
    Batches,
    binary_array,
    sizes_to_bounds,
    flatten_binary_array,
    list_array,
    bounds_to_group_ids,
    iter_chunk_ranges,
    iter_text_blocks,
)
from ridetide.llm.staging import Stage, checkpoint, checkpoint_join, scratch_tables
from ridetide.runtime import lookup_join, spread

MAX_SPANS_PER_BUCKET = 4096

_SPLIT_FACTOR = 6
_SORT_BATCH_SIZE = 1024
_ANCHOR_BLOCK_BYTES = 2**16
_SPANS_TYPE = "array<struct<start bigint, end bigint>>"


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, max_bucket_size: int = MAX_SPANS_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Buckets with more than ``max_bucket_size`` spans are
    split without losing matches, so this setting bounds task memory and never changes the result.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8 byte
    offsets ``start`` and ``end``, and the ``kept`` bytes, which may be cut mid-character.

    Null and empty texts have zero bytes. Long texts are not truncated. Null and duplicate ids are
    allowed, and identical rows count as duplicates of each other. Empty input returns no rows.
    """
    if length < 1:
        raise InputError("The length of a repeat must be at least one byte")
    qgram_size = max(1, length // 6)
    texts = docs.select(F.col("doc_id").cast("bigint"), *row_key(), text_bytes())
    candidates = _find_candidate_spans(texts, length, qgram_size)
    texts = checkpoint_join(texts, candidates, ROW_KEY, "suspect-texts")
    candidate_docs = texts.filter(F.col("suspects").isNotNull())

    span_text = F.col("text").substr(F.col("start") + 1, F.col("windows") + length - 1)
    spans = candidate_docs.select(*ROW_KEY, "text", F.inline("suspects"))
    spans = spans.withColumn("text", span_text).drop("windows")
    with scratch_tables() as stage:
        bucketed_spans = _split_oversized_buckets(
            spans, length, qgram_size, max_bucket_size, stage
        )
        sorted_spans = spread(bucketed_spans, "bucket").sortWithinPartitions("bucket")
        schema = "key_id bigint, key_text bigint, start bigint, windows bigint"
        unique_windows = sorted_spans.mapInArrow(
            partial(_find_unique_windows, length), schema
        )
        unique_runs = F.collect_list(F.struct("start", "windows")).alias("cleared")
        unique_runs = checkpoint(
            unique_windows.groupBy(*ROW_KEY).agg(unique_runs), "unique-windows"
        )

    joined = candidate_docs.join(unique_runs, ROW_KEY, "left").drop(*ROW_KEY)
    schema = f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary"
    unchanged = texts.filter(F.col("suspects").isNull()).select(
        "doc_id", F.length("text").cast("bigint"), F.array().cast(_SPANS_TYPE), "text"
    )
    return joined.mapInArrow(partial(_remove_duplicate_windows, length), schema).union(
        unchanged
    )


def _find_candidate_spans(texts: DataFrame, length: int, qgram_size: int) -> DataFrame:
    """Collect spans whose anchor may repeat into ``suspects``, for each document that has any."""

    def extract_spans(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, _ANCHOR_BLOCK_BYTES):
            fields = suffixes.find_anchored_spans(
                block.data, block.bounds, length, qgram_size
            )
            rows = fields.pop("text")
            yield pa.record_batch(
                {key: block.columns[key].take(rows) for key in ROW_KEY} | fields
            )

    schema = (
        "key_id bigint, key_text bigint, start int, windows int, lead int, bucket bigint, "
        "copies bigint"
    )
    with scratch_tables() as stage:
        spans = stage(texts.drop("doc_id").mapInArrow(extract_spans, schema), "anchors")
        # Include the id in the partition key to spread frequent anchors out and avoid skew.
        sorted_spans = spans.repartitionByRange(
            "bucket", "key_id"
        ).sortWithinPartitions("bucket")
        candidate = F.struct("start", "windows", "lead", "bucket", "copies")
        candidates = sorted_spans.mapInArrow(_drop_singleton_spans, schema).groupBy(
            *ROW_KEY
        )
        return checkpoint(
            candidates.agg(F.collect_set(candidate).alias("suspects")), "suspects"
        )


def _drop_singleton_spans(batches: Batches) -> Batches:
    """Drop single-occurrence spans whose bucket differs from those of both adjacent rows."""
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        keep_mask = np.ones(len(batch), bool)
        keep_mask[1:-1] = (buckets[1:-1] == buckets[:-2]) | (
            buckets[1:-1] == buckets[2:]
        )
        yield batch.filter(keep_mask | (batch["copies"].to_numpy() > 1))


def _split_oversized_buckets(
    spans: DataFrame, length: int, qgram_size: int, limit: int, stage: Stage
):
    """Return the spans after deduplicating or splitting every bucket larger than ``limit``.

    Identical spans in these buckets are pre-aggregated before the shuffle. Only a span with no
    duplicates can contain unique windows, so results never need to be joined back to a large
    duplicate group. The first width covers all anchor offsets, so that pass only aggregates.
    """
    widths = [1]
    while widths[0] <= length - qgram_size:
        widths.insert(0, widths[0] * _SPLIT_FACTOR)
    small_buckets = []
    for width in widths:
        bucket_sizes = spans.groupBy("bucket").count()
        oversized = stage(
            bucket_sizes.filter(F.col("count") > limit), "crowded-buckets"
        )
        if not (n_oversized := oversized.count()):
            break
        joined = lookup_join(
            spans, oversized, ["bucket"], n_oversized, row_bytes=48, how="left"
        )
        small_buckets.append(joined.filter(F.isnull("count")).drop("count"))
        refined = _refine_buckets(
            joined.filter(F.isnotnull("count")), length, qgram_size, width
        )
        position_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start")]
        grouped = refined.groupBy("bucket", "lead", "text")
        spans = stage(
            grouped.agg(F.sum("copies").alias("copies"), *position_aggs), "stretches"
        )
    return reduce(DataFrame.unionByName, small_buckets, spans)


def _refine_buckets(
    spans: DataFrame, length: int, qgram_size: int, width: int
) -> DataFrame:
    """Refine buckets by anchor offset, in ranges of ``width``, and by the surrounding bytes.

    All windows of a span with anchor offsets in the same range overlap on a common substring.
    Identical windows have the same range and overlap, so they stay in the same bucket. At width 1
    the overlap is the whole window.
    """
    lead, text = F.col("lead"), F.col("text")
    min_lead = lead - (F.length(text) - length)
    range_starts = F.sequence(min_lead - min_lead % width, lead, F.lit(width))
    low = F.col("low")
    high = F.least(low + width - 1, F.lit(length - qgram_size))
    first_window = lead - F.least(high, lead)
    last_window = lead - F.greatest(low, min_lead)
    overlap = text.substr(lead - low + 1, length - (high - low))
    return spans.withColumn("low", F.explode(range_starts)).select(
        *ROW_KEY,
        "copies",
        F.xxhash64(low, overlap).alias("bucket"),
        (F.col("start") + first_window).alias("start"),
        (lead - first_window).alias("lead"),
        text.substr(first_window + 1, last_window - first_window + length).alias(
            "text"
        ),
    )


def _find_unique_windows(length: int, batches: Batches) -> Batches:
    """Suffix-sort complete buckets and yield the runs of windows that occur exactly once."""
    for rows in filter(
        len, map(_deduplicate_and_prune_spans, _rebatch_by_bucket(batches))
    ):
        data, bounds = flatten_binary_array(rows["text"])
        span_ids = bounds_to_group_ids(bounds)
        window_starts = np.flatnonzero(
            np.arange(len(data)) + length <= bounds[span_ids + 1]
        )
        pointers = suffixes.bucket_pointers(data, length)[window_starts]
        occurrences = np.bincount(
            pointers, rows["copies"].to_numpy()[span_ids[window_starts]]
        )
        starts, ends = _merge_intervals(window_starts[occurrences[pointers] == 1], 1)
        row_indices = span_ids[starts]
        yield pa.record_batch(
            {
                **{key: rows[key].take(row_indices) for key in ROW_KEY},
                "start": rows["start"].to_numpy()[row_indices]
                + starts
                - bounds[row_indices],
                "windows": ends - starts,
            }
        )


def _deduplicate_and_prune_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate spans, summing ``copies``, and drop buckets in which every span is duplicated."""
    codes = rows["text"].dictionary_encode().indices.to_numpy()
    buckets = rows["bucket"].to_numpy()
    copies = np.bincount(codes, rows["copies"].to_numpy())[codes]
    first_indices = np.unique(codes, return_index=True)[1]
    keep_indices = first_indices[np.isin(buckets[first_indices], buckets[copies == 1])]
    return (
        rows.drop_columns("copies")
        .append_column("copies", pa.array(copies))
        .take(keep_indices)
    )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Regroup bucket-sorted batches into small batches aligned to bucket boundaries."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        buckets = batch["bucket"].to_numpy()
        bucket_starts = np.append(0, np.flatnonzero(buckets[1:] != buckets[:-1]) + 1)
        for start, end in iter_chunk_ranges(bucket_starts, _SORT_BATCH_SIZE):
            yield batch[bucket_starts[start] : bucket_starts[end]]
        pending = [batch[bucket_starts[-1] :]]
    yield from pending


def _merge_intervals(
    positions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the intervals ``[p, p + width)`` of sorted positions and return the starts and ends."""
    gaps = np.flatnonzero(np.diff(positions) > width)
    starts = np.concatenate([positions[:1], positions[gaps + 1]])
    return starts, np.concatenate([positions[gaps], positions[-1:]]) + width


def _remove_duplicate_windows(length: int, batches: Batches) -> Batches:
    """Remove the bytes covered by candidate windows that were not confirmed unique."""
    for block in iter_text_blocks(batches):
        # Pad each text by one position so that spans from adjacent texts are not merged.
        padded_bounds = block.bounds + np.arange(len(block.bounds))
        candidates, unique_runs = (
            _flatten_struct_fields(block.columns[name])
            for name in ("suspects", "cleared")
        )
        candidates["windows"] = candidates["windows"] * candidates["copies"]
        is_candidate, is_unique = (
            _coverage_mask(
                padded_bounds[runs["text"]] + runs["start"],
                runs["windows"],
                padded_bounds[-1],
            )
            for runs in (candidates, unique_runs)
        )
        starts, ends = _merge_intervals(
            np.flatnonzero(is_candidate & ~is_unique), length
        )
        text_ids = np.searchsorted(padded_bounds, starts, "right") - 1
        span_bounds = np.searchsorted(starts, padded_bounds)
        offsets = [starts - padded_bounds[text_ids], ends - padded_bounds[text_ids]]
        spans = pa.StructArray.from_arrays(offsets, ["start", "end"])
        kept_bytes = block.data[
            ~_coverage_mask(starts - text_ids, ends - starts, len(block.data))
        ]
        yield pa.record_batch(
            {
                "doc_id": block.columns["doc_id"],
                "n_bytes": np.diff(block.bounds),
                "spans": list_array(spans, span_bounds),
                "kept": binary_array(
                    kept_bytes,
                    block.bounds - sizes_to_bounds(ends - starts)[span_bounds],
                ),
            }
        )


def _flatten_struct_fields(lists: pa.Array) -> dict[str, np.ndarray]:
    """Flatten a list-of-struct column to one array per field, with parent indices in ``text``."""
    structs = lists.flatten()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    fields = {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }
    return fields | {"text": bounds_to_group_ids(sizes_to_bounds(sizes))}


def _coverage_mask(
    starts: np.ndarray, sizes: np.ndarray, n_positions: int
) -> np.ndarray:
    """Return a boolean mask of the positions covered by the intervals, which must not overlap."""
    deltas = np.zeros(n_positions + 1, np.int8)
    deltas[starts] += 1
    deltas[starts + sizes] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8) > 0
