"""Build power-of-two-length training sequences without padding or crossing document boundaries."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.errors import InputError
from ridetide.llm.kernels.blocks import (
    Batches,
    binary_array,
    sizes_to_bounds,
    flatten_binary_array,
    iter_text_blocks,
)
from ridetide.llm.kernels.byte_bpe import BpeEncoder
from ridetide.llm.staging import checkpoint, with_row_offsets
from ridetide.llm.tokenizer import load_shared_tokenizer, tokenizer_input

_CACHE_BYTES = 16 * 2**20


def pack_by_powers_of_two(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 2**19,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into sequences.

    Each document yields as many ``max_length`` sequences as fit, then one per set bit of the
    remaining length, longest first. Sequences are bucketed by length. ``sequence_id`` is a 0-based
    index across buckets, longest first, and ``batch_id`` splits each bucket into batches of
    ``batch_tokens`` tokens. The token ids themselves are never shuffled.

    Returns per sequence ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``,
    ``batch_id`` and ``ids`` (encoded as little-endian uint32).

    A null or empty text yields only ``end_id``, and long texts are not truncated. Rows with a null
    or duplicate id are packed individually, so upsampled copies are preserved. Empty input returns
    an empty result.
    """
    if max_length < 1 or max_length & (max_length - 1) or batch_tokens % max_length:
        raise InputError("max_length must be a power of two that divides batch_tokens")
    tokenizer = load_shared_tokenizer(docs.sparkSession, tokenizer_path)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def pack_partition(batches: Batches) -> Batches:
        cache = _TokenIdCache(tokenizer.merger())
        bucket_counts = dict.fromkeys(bucket_lengths.tolist(), 0)
        for block in iter_text_blocks(batches):
            tokens = tokenizer.split(block)
            unique_tokens, codes = tokens.encoded()
            id_lists = cache.ids(unique_tokens).take(codes)
            doc_bounds = id_lists.offsets.to_numpy()[tokens.bounds].astype(np.int64)
            ids = np.insert(id_lists.values.to_numpy(), doc_bounds[1:], end_id).astype(
                "<u4", copy=False
            )
            doc_lengths = np.diff(doc_bounds) + 1
            doc_indices, lengths = _decompose(doc_lengths, bucket_lengths)
            sequence_bounds = sizes_to_bounds(lengths)
            yield pa.record_batch(
                {
                    "doc_id": block.columns["doc_id"].take(doc_indices),
                    "start": sequence_bounds[:-1]
                    - sizes_to_bounds(doc_lengths)[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "place": _assign_bucket_positions(lengths, bucket_counts),
                    "ids": binary_array(ids, sequence_bounds),
                }
            )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, place bigint, ids binary"
    sequences = tokenizer_input(docs).mapInArrow(pack_partition, schema)
    sequences = checkpoint(
        sequences.withColumn("task", F.spark_partition_id()), "sequences"
    )
    sequences_with_offsets = with_row_offsets(sequences, "length")
    bucket_position = F.col("rows_before") - F.col("rows_before_group") + F.col("place")
    return sequences_with_offsets.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (F.col("rows_before") + F.col("place")).alias("sequence_id"),
        F.call_function(
            "div", bucket_position * F.col("length"), F.lit(batch_tokens)
        ).alias("batch_id"),
        "ids",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new Parquet table partitioned by length."""
    sequences.write.partitionBy("length").parquet(path, compression="zstd")


def _decompose(
    doc_lengths: np.ndarray, bucket_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each sequence, in token order."""
    counts = doc_lengths[:, None] // bucket_lengths
    counts[:, 1:] &= 1
    doc_indices, bucket_indices = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(bucket_lengths)
    )
    return doc_indices, bucket_lengths[bucket_indices]


def _assign_bucket_positions(
    lengths: np.ndarray, bucket_counts: dict[int, int]
) -> np.ndarray:
    """Assign each sequence a partition-local position in its bucket, updating ``bucket_counts``."""
    positions = np.empty_like(lengths)
    for length, offset in bucket_counts.items():
        indices = np.flatnonzero(lengths == length)
        positions[indices] = offset + np.arange(len(indices))
        bucket_counts[length] += len(indices)
    return positions


class _TokenIdCache:
    """Cache of token ids for the first pre-tokens a task sees, which include the frequent ones."""

    def __init__(self, encoder: BpeEncoder):
        self._merger = encoder
        self._tokens = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def ids(self, tokens: pa.Array) -> pa.Array:
        indices = np.array(pc.index_in(tokens, self._tokens).fill_null(-1))
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._tokens) + np.arange(len(misses))
        new_tokens = tokens.take(misses)
        ids = pa.concat_arrays(
            [self._ids, self._merger.ids(*flatten_binary_array(new_tokens))]
        )
        if self._tokens.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._tokens, self._ids = pa.concat_arrays([self._tokens, new_tokens]), ids
        return ids.take(indices)
