"""Per-partition Poisson bootstrap: one matrix product computes all resamples of a row chunk."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMS_SCHEMA = (
    "resample bigint, sums array<double>, lows array<double>, highs array<double>"
)

_ROWS_PER_CHUNK = 256
# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def resampled_sums(
    resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sums of ``terms`` per resample; resample 0 is the original sample.

    Each input record represents ``count`` identical rows, each with a Poisson(1) weight.
    Sampling is deterministic given the record's ``seed``. Null terms are ignored. ``lows`` and
    ``highs`` hold the minimum and maximum of each term over all rows.
    """
    sums, lows, highs = 0.0, np.inf, -np.inf
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch.slice(offset, _ROWS_PER_CHUNK)
            terms = (
                chunk["terms"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(chunk), -1)
            )
            weights = _bootstrap_weights(
                chunk["seed"].to_numpy(), chunk["count"].to_numpy(), resamples
            )
            sums = sums + weights.T @ np.nan_to_num(terms)
            lows = np.fmin(lows, np.fmin.reduce(terms))
            highs = np.fmax(highs, np.fmax.reduce(terms))
    if np.ndim(sums):
        columns = {
            "sums": sums,
            "lows": [lows] * len(sums),
            "highs": [highs] * len(sums),
        }
        arrow_arrays = {
            name: pa.array(list(values)) for name, values in columns.items()
        }
        yield pa.record_batch({"resample": np.arange(len(sums)), **arrow_arrays})


def _bootstrap_weights(
    seeds: np.ndarray, counts: np.ndarray, resamples: int
) -> np.ndarray:
    bits = (
        seeds.view(np.uint64)[:, None]
        + np.arange(resamples, dtype=np.uint64) * _SPLITMIX[0]
    )
    bits = (bits ^ (bits >> 30)) * _SPLITMIX[1]
    bits = (bits ^ (bits >> 27)) * _SPLITMIX[2]
    draws = (bits >> 11) / 2.0**53
    for count in np.unique(counts):
        draws[counts == count] = _poisson_quantiles(count, draws[counts == count])
    return np.column_stack([counts, draws])


def _poisson_quantiles(mean: int, probabilities: np.ndarray) -> np.ndarray:
    half_width = int(9 * mean**0.5) + 9
    lower_bound = max(0, mean - half_width)
    scaled_pmf = np.cumprod(
        [1.0, *(mean / np.arange(lower_bound + 1, mean + half_width))]
    )
    return lower_bound + np.searchsorted(
        np.cumsum(scaled_pmf) / scaled_pmf.sum(), probabilities
    )
