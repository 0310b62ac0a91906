"""Vectorised helpers that flatten Arrow text batches and split them into blocks and tokens."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Token spans in ``data``. Text ``i`` has the tokens at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return the tokens as a binary array."""
        if not len(self.starts):
            return pa.array([], pa.binary())
        with_gaps = binary_array(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the dictionary and each token's index."""
        dict_array = self.strings().dictionary_encode()
        return dict_array.dictionary, dict_array.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a platform-independent 64-bit hash over all bytes of each token."""
        sizes = self.ends - self.starts
        n_chunks = np.maximum((sizes + 7) // 8, 1)
        offsets = 8 * positions_in_group(n_chunks)
        chunk_sizes = np.minimum(np.repeat(sizes, n_chunks) - offsets, 8)
        words = (
            uint64_windows(self.data)[np.repeat(self.starts, n_chunks) + offsets]
            & _LOW_BYTE_MASKS[chunk_sizes]
        )
        mixed = mix64(words + (offsets + chunk_sizes).astype(np.uint64) * GOLDEN_GAMMA)
        return segment_sums(mixed, sizes_to_bounds(n_chunks))


class TextBlock(NamedTuple):
    """Complete texts concatenated in ``data`` at offsets ``bounds``, plus their other columns."""

    columns: dict[str, pa.Array]
    data: np.ndarray
    bounds: np.ndarray

    def runs(self, byte_classes: np.ndarray) -> Tokens:
        """Split each text into maximal runs of one byte class, dropping separators (class 0)."""
        split_mask = np.ones(len(byte_classes) + 1, bool)
        split_mask[1:-1] = byte_classes[1:] != byte_classes[:-1]
        split_mask[self.bounds] = True
        offsets = np.flatnonzero(split_mask)
        token_runs = np.flatnonzero(byte_classes[offsets[:-1]])
        starts = offsets[token_runs]
        return Tokens(
            self.data,
            starts,
            offsets[token_runs + 1],
            np.searchsorted(starts, self.bounds),
        )

    def lowered_words(self) -> Tokens:
        """Lowercase ASCII letters and split on ASCII whitespace."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        lowered = self._replace(data=self.data + is_upper * np.uint8(32))
        return lowered.runs(~is_whitespace(self.data))

    def with_columns(self, **columns) -> pa.RecordBatch:
        """Build a batch with one row per text: the passthrough columns, then ``columns``."""
        return pa.record_batch({**self.columns, **columns})


def iter_text_blocks(
    batches: Batches, max_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split batches with a binary ``text`` column into blocks of at most ``max_bytes``.

    A text that exceeds the limit gets its own block.
    """
    for batch in batches:
        data, bounds = flatten_binary_array(batch["text"])
        passthrough_cols = [name for name in batch.schema.names if name != "text"]
        for start, end in iter_chunk_ranges(bounds, max_bytes):
            yield TextBlock(
                {name: batch[name][start:end] for name in passthrough_cols},
                data[bounds[start] : bounds[end]],
                bounds[start : end + 1] - bounds[start],
            )


def iter_chunk_ranges(bounds: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive item ranges totalling at most ``max_size``, or one oversized item."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's data buffer and value offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the buffer of ``values`` as a binary array, split at the element offsets ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(values, bounds: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at the offsets ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX64_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX64_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_bounds(sizes) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group id of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return the position of each item within its group."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of 64-bit integers. Empty segments sum to zero."""
    return np.diff(
        np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[bounds]
    )
