"""Corpus vocabularies of any size, with a join that avoids skew from frequent tokens.

A bounded number of the most frequent tokens is broadcast and joined map-side. The remaining
tokens use a shuffle join, where none is frequent enough to cause skew.
"""

from collections.abc import Callable
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.llm.kernels.blocks import (
    Batches,
    TextBlock,
    Tokens,
    list_array,
    bounds_to_group_ids,
    iter_text_blocks,
)

MAX_COMMON_TOKENS = 2**17
RARE_COLUMN_SCHEMA = "rare array<struct<token binary, frequency bigint>>"

_BLOCKS_PER_COUNT_BATCH = 6


class Frequencies(NamedTuple):
    """Sparse token frequencies for each text in a block, ordered by text."""

    texts: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, codes: np.ndarray, bounds: np.ndarray) -> "Frequencies":
        """Count the token codes in each text, as delimited by ``bounds``."""
        pairs, counts = np.unique(
            bounds_to_group_ids(bounds) << 32 | codes, return_counts=True
        )
        return cls(pairs >> 32, pairs & (2**32 - 1), counts, len(bounds) - 1)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return each text's frequency-weighted sum of ``values``, indexed by token code."""
        weights = self.counts * values[self.codes]
        return np.bincount(self.texts, weights, self.n_texts).astype(weights.dtype)

    def listed(self, tokens: pa.Array, mask: np.ndarray) -> pa.Array:
        """List each text's tokens selected by ``mask``, with counts, as ``RARE_COLUMN_SCHEMA``."""
        indices = np.flatnonzero(mask[self.codes])
        entries = pa.StructArray.from_arrays(
            [tokens.take(self.codes[indices]), pa.array(self.counts[indices])],
            ["token", "frequency"],
        )
        return list_array(
            entries, np.searchsorted(self.texts[indices], np.arange(self.n_texts + 1))
        )


def count_tokens(
    texts: DataFrame, tokenize: Callable[[TextBlock], Tokens]
) -> DataFrame:
    """Return each distinct ``token`` in the texts with its ``count``."""

    def count_partition_tokens(batches: Batches) -> Batches:
        encoded = (tokenize(block).encoded() for block in iter_text_blocks(batches))
        block_counts = ((tokens, np.bincount(codes)) for tokens, codes in encoded)
        while chunk := list(islice(block_counts, _BLOCKS_PER_COUNT_BATCH)):
            tokens, counts = zip(*chunk)
            merged = pa.concat_arrays(tokens).dictionary_encode()
            totals = np.bincount(merged.indices, np.concatenate(counts)).astype(
                np.int64
            )
            yield pa.record_batch({"token": merged.dictionary, "count": totals})

    counts = texts.mapInArrow(count_partition_tokens, "token binary, count bigint")
    return counts.groupBy("token").agg(F.sum("count").alias("count"))


def most_common_tokens(vocabulary: DataFrame, max_tokens: int) -> pa.Table:
    """Return up to ``max_tokens`` top tokens short enough to broadcast, most frequent first.

    The frequency cutoff comes from a histogram of the counts, because a top-k query would send
    ``max_tokens`` rows from every partition to a single task.
    """
    short_tokens = vocabulary.filter(F.length("token") <= 64)
    frequency_bin = F.floor(F.log2("count") * 8)
    histogram = sorted(
        short_tokens.groupBy(frequency_bin).count().collect(), reverse=True
    )
    running_totals = zip(histogram, accumulate(n_tokens for _, n_tokens in histogram))
    cutoff_bin = next(
        (bin_id for (bin_id, _), total in running_totals if total > max_tokens), -1
    )
    top_tokens = short_tokens.filter(frequency_bin > cutoff_bin).toArrow()
    return top_tokens.sort_by(
        [("count", "descending"), ("token", "ascending")]
    ).combine_chunks()


def lookup_common_tokens(tokens: pa.Array, common_vocab: pa.Table) -> np.ndarray:
    """Return each token's row index in ``common_vocab``, or -1 if it is absent."""
    return (
        pc.index_in(tokens, common_vocab["token"].cast(pa.binary()))
        .fill_null(-1)
        .to_numpy()
    )


def add_rare_token_sums(
    docs: DataFrame, vocabulary: DataFrame, **exprs: Column
) -> DataFrame:
    """Add each expression's frequency-weighted sum over the ``rare`` tokens to its named column.

    ``docs`` must be a staged table with a unique ``row`` key. Out-of-vocabulary tokens add nothing.
    """
    matched = docs.select("row", F.inline("rare")).join(vocabulary, "token")
    sum_exprs = [
        F.sum(F.col("frequency") * expr).alias(name) for name, expr in exprs.items()
    ]
    rare_sums = matched.groupBy("row").agg(F.struct(*sum_exprs).alias("added"))
    totals = {
        name: F.col(name) + F.coalesce(F.col("added")[name], F.lit(0)) for name in exprs
    }
    return docs.join(rare_sums, "row", "left").withColumns(totals).drop("added", "rare")
