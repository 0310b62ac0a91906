"""Bottom-k sketches of word shingles, and exact Jaccard clustering within a block of texts."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from ridetide.llm.kernels.blocks import (
    GOLDEN_GAMMA,
    TextBlock,
    binary_array,
    sizes_to_bounds,
    bounds_to_group_ids,
    positions_in_group,
    mix64,
)

_MAX_MATRIX_CELLS = 2**22


def sketch_columns(block: TextBlock, width: int, sketch_size: int) -> dict:
    """Compute each text's distinct shingle count, shingle set fingerprint and bottom-k sketch."""
    words = block.lowered_words()
    word_columns, bounds = _shingle_words(words.hashes(), words.bounds, width)
    hashes = np.zeros(bounds[-1], np.uint64)
    for word_hashes in word_columns:
        hashes = mix64(hashes + word_hashes + GOLDEN_GAMMA)
    shingle_sets = [
        _sorted_unique(part) for part in np.split(hashes.view(np.int64), bounds[1:-1])
    ]
    return {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "fingerprint": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "sketch": pa.array(
            [values[:sketch_size] for values in shingle_sets], pa.list_(pa.int64())
        ),
    }


def cluster_by_jaccard(block: TextBlock, width: int, threshold: Fraction) -> np.ndarray:
    """Label each text with the smallest index in its connected component.

    Two texts are connected if their exact Jaccard similarity is at least ``threshold``. Shingles
    are compared by their words, not by hash.
    """
    words = block.lowered_words()
    word_columns, bounds = _shingle_words(words.encoded()[1] + 1, words.bounds, width)
    shingle_keys = binary_array(
        np.column_stack(list(word_columns)).ravel(), np.arange(bounds[-1] + 1) * width
    )
    codes = shingle_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    shingle_ids, text_ids = np.divmod(
        _sorted_unique(codes << 32 | bounds_to_group_ids(bounds)), 2**32
    )
    sizes = np.bincount(text_ids, minlength=len(bounds) - 1)
    intersections = _count_intersections(shingle_ids, text_ids, len(sizes))

    cluster_ids = np.full(len(sizes), -1)
    for root in range(len(sizes)):
        if cluster_ids[root] < 0:
            cluster_ids[root], queue = root, [root]
            for text_id in queue:
                intersection = intersections[text_id].astype(np.int64)
                union = sizes[text_id] + sizes - intersection
                is_similar = (
                    intersection * threshold.denominator >= union * threshold.numerator
                )
                neighbours = np.flatnonzero(is_similar & (cluster_ids < 0))
                cluster_ids[neighbours] = root
                queue += neighbours.tolist()
    return cluster_ids


def _shingle_words(words: np.ndarray, bounds: np.ndarray, width: int):
    """Return one array of words per shingle position, and the offsets of each text's shingles.

    A text with fewer than ``width`` words has one zero-padded shingle, or none if it has no words.
    """
    n_words = np.diff(bounds)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = np.repeat(bounds[:-1], counts) + positions_in_group(counts)
    text_lengths = np.repeat(n_words, counts)
    word_columns = (
        words.take(starts + i, mode="clip") * (i < text_lengths) for i in range(width)
    )
    return word_columns, sizes_to_bounds(counts)


def _count_intersections(
    shingle_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the shingles shared by each pair of distinct texts using incidence matrix products."""
    is_shared = np.bincount(shingle_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[shingle_ids][is_shared[shingle_ids]]
    text_ids = text_ids[is_shared[shingle_ids]]
    intersections = np.zeros((n_texts, n_texts), np.int32)
    step = max(1, _MAX_MATRIX_CELLS // n_texts)
    for start in range(0, is_shared.sum(), step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        matrix = np.zeros((n_texts, columns[chunk][-1] - start + 1), np.float32)
        matrix[text_ids[chunk], columns[chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int32)
    return intersections


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
