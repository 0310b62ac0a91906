"""Suffix sorting by bucket-pointer refinement, and minimiser anchors for partitioning suffixes."""

from collections.abc import Callable

import numpy as np

from ridetide.llm.kernels.blocks import GOLDEN_GAMMA, uint64_windows

_INITIAL_PREFIX_BYTES = 8


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Two suffixes of at least that length share a pointer if and only if their first ``depth`` bytes
    are equal.
    """
    prefix_len = min(_INITIAL_PREFIX_BYTES, depth)
    pointers = np.zeros(len(data), np.int64)
    prefixes = uint64_windows(data)[:-1].byteswap() >> 8 * (
        _INITIAL_PREFIX_BYTES - prefix_len
    )
    _refine_buckets(
        pointers,
        _split_buckets(pointers, np.arange(len(data)), prefixes),
        prefix_len,
        depth,
    )
    return pointers


def _refine_buckets(
    pointers: np.ndarray, tied: np.ndarray, sorted_depth: int, depth: int
) -> None:
    """Recursively sort tied suffixes by the pointers at a later offset, up to ``depth`` bytes."""
    if sorted_depth < depth and len(tied):
        offset = min(sorted_depth, depth - sorted_depth)
        shifted = tied + offset
        secondary_keys = (pointers.take(shifted, mode="clip") + 1) * (
            shifted < len(pointers)
        )
        keys = pointers[tied] << 32 | secondary_keys
        _refine_buckets(
            pointers, _split_buckets(pointers, tied, keys), sorted_depth + offset, depth
        )


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets by key, updating ``pointers`` in place, and return the suffixes still tied."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_start = _is_run_start(keys[order])
    parents = pointers[suffixes]
    pointers[suffixes] = (
        parents + _run_starts(is_start) - _run_starts(_is_run_start(parents))
    )
    return suffixes[~(is_start & np.append(is_start[1:], True))]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _run_starts(is_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_start), dtype=np.int32) * is_start)


def find_anchored_spans(
    data: np.ndarray, bounds: np.ndarray, window_size: int, gram_size: int
) -> dict:
    """Group each text's sliding windows of ``window_size`` bytes into runs that share an anchor.

    A window's anchor is its minimiser: the leftmost q-gram with the smallest hash. It depends only
    on the window's bytes, so identical windows have the same anchor at the same offset.

    For each run, returns the ``text`` index, the ``start`` offset in that text, the number of
    ``windows``, the anchor's offset (``lead``) and hash (``bucket``), and the number of consecutive
    identical ``copies`` of the run in periodic text.
    """
    if len(data) < window_size:
        data = np.zeros(window_size, np.uint8)
    prefix_len = min(gram_size, _INITIAL_PREFIX_BYTES)
    prefixes = uint64_windows(data)[: len(data) - prefix_len + 1] << 8 * (
        _INITIAL_PREFIX_BYTES - prefix_len
    )
    hashes = _mix_hashes(
        _sliding_window_reduce(
            prefixes,
            prefix_len,
            gram_size,
            lambda left, right: _mix_hashes(left) + right,
        )
    )
    sort_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimisers = _sliding_window_reduce(
        sort_keys, 1, window_size - gram_size + 1, np.minimum
    )

    split_mask = np.append(_is_run_start(minimisers), True)
    has_window = np.diff(bounds) >= window_size
    split_mask[bounds[:-1][has_window]] = split_mask[
        bounds[1:][has_window] - window_size + 1
    ] = True
    offsets = np.flatnonzero(split_mask)
    text_ids = np.searchsorted(bounds[:-1], offsets[:-1], "right") - 1
    in_bounds = offsets[:-1] + window_size <= bounds[text_ids + 1]
    text_ids = text_ids[in_bounds]
    starts = offsets[:-1][in_bounds]
    n_windows = np.diff(offsets)[in_bounds]
    anchors = minimisers[starts].astype(np.uint32).astype(np.int64)
    buckets = hashes[anchors].view(np.int64)

    is_new_span = (
        _is_run_start(text_ids) | _is_run_start(buckets) | _is_run_start(n_windows)
    )
    repeat_candidates = np.flatnonzero(~is_new_span)
    content = data.tobytes()
    is_new_span[repeat_candidates] = [
        content[start - count : start + window_size - 1]
        != content[start : start + count + window_size - 1]
        for start, count in zip(
            starts[repeat_candidates].tolist(), n_windows[repeat_candidates].tolist()
        )
    ]
    span_indices = np.flatnonzero(is_new_span)
    return {
        "text": text_ids[span_indices],
        "start": (starts - bounds[text_ids])[span_indices].astype(np.int32),
        "windows": n_windows[span_indices].astype(np.int32),
        "lead": (anchors - starts)[span_indices].astype(np.int32),
        "bucket": buckets[span_indices],
        "copies": np.diff(span_indices, append=len(is_new_span)),
    }


def _sliding_window_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * GOLDEN_GAMMA
    values += GOLDEN_GAMMA
    values ^= values >> 32
    return values
