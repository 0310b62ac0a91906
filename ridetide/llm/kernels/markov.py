"""Scaled forward-backward algorithm for hidden Markov models, vectorised across sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ridetide.llm.kernels.blocks import (
    sizes_to_bounds,
    bounds_to_group_ids,
    positions_in_group,
    iter_chunk_ranges,
)

_PIECE_SYMBOLS = 2**15
# Maximum number of symbols whose forward probabilities are held in memory for the backward pass.
_SYMBOLS_PER_BATCH = 2**20
_SYMBOLS_PER_CACHE_BLOCK = 2**13


class Chain(NamedTuple):
    """HMM probabilities or expected counts.

    Indexed as ``start[state]``, ``transition[state, next_state]`` and ``emission[symbol, state]``.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def stacked(self) -> np.ndarray:
        """Stack the three arrays into one matrix with a column per state."""
        return np.vstack(self)

    @classmethod
    def unstacked(cls, matrix: np.ndarray) -> "Chain":
        """Rebuild a chain from the output of ``stacked``."""
        n_states = matrix.shape[1]
        return cls(matrix[0], matrix[1 : n_states + 1], matrix[n_states + 1 :])


class _Pieces(NamedTuple):
    """Sequence segments, longest first, with the forward and backward messages at their boundaries.

    ``entering`` is the distribution of a segment's first state given the preceding symbols.
    ``onward`` is proportional to the likelihood of the following symbols given their first state.
    """

    starts: np.ndarray
    lengths: np.ndarray
    entering: np.ndarray
    onward: np.ndarray
    sequences: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray

    def take(self, rows) -> "_Pieces":
        return _Pieces(*(column[rows] for column in self))


def log10_likelihoods(
    chain: Chain, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute the exact log10 likelihood of each sequence, marginalised over all state paths."""
    segments = _split_sequences(chain, symbols, bounds)
    log_probs = np.zeros(len(segments.starts))
    for _, _, scales in _forward(
        chain, symbols, segments.starts, segments.lengths, segments.entering
    ):
        log_probs[: len(scales)] += np.log10(scales[:, 0])
    return np.bincount(segments.sequences, log_probs, len(bounds) - 1)


def add_expected_counts(
    counts: Chain, chain: Chain, symbols: np.ndarray, bounds: np.ndarray
):
    """Run the Baum-Welch E-step on complete sequences, accumulating into ``counts`` in place."""
    segments = _split_sequences(chain, symbols, bounds)
    for start, end in iter_chunk_ranges(
        sizes_to_bounds(segments.lengths), _SYMBOLS_PER_BATCH
    ):
        _add_segment_counts(counts, chain, symbols, segments.take(slice(start, end)))


def _forward(
    chain: Chain, symbols, starts, lengths, predicted
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the symbols, filtered probabilities and scale factors of active segments per step."""
    ones = np.ones((len(chain.start), 1), chain.start.dtype)
    for step, n_active in enumerate(_count_active_sequences(lengths).tolist()):
        observed = symbols[step:].take(starts[:n_active])
        filtered = chain.emission.take(observed, 0)
        filtered *= predicted[:n_active]
        scales = filtered.dot(ones)
        filtered /= scales
        predicted = filtered.dot(chain.transition)
        yield observed, filtered, scales


def _count_active_sequences(lengths: np.ndarray) -> np.ndarray:
    return np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))


def _split_sequences(chain: Chain, symbols: np.ndarray, bounds: np.ndarray) -> _Pieces:
    """Split long sequences into segments that can be batched without changing the results."""
    counts = -(-np.diff(bounds) // _PIECE_SYMBOLS)
    sequence_ids = bounds_to_group_ids(sizes_to_bounds(counts))
    positions = positions_in_group(counts)
    starts = bounds[sequence_ids] + positions * _PIECE_SYMBOLS
    lengths = np.minimum(bounds[sequence_ids + 1] - starts, _PIECE_SYMBOLS)
    order = np.argsort(-lengths, kind="stable")

    split_segments = order[counts[sequence_ids[order]] > 1]
    transfer = dict(
        zip(
            split_segments,
            _transfer_matrices(
                chain, symbols, starts[split_segments], lengths[split_segments]
            ),
        )
    )
    forward_msgs = np.tile(chain.start, (len(starts), 1))
    backward_msgs = np.ones_like(forward_msgs)
    for segment in np.flatnonzero(positions):
        forward_msgs[segment] = _normalise_weights(
            forward_msgs[segment - 1] @ transfer[segment - 1]
        )
    for segment in np.flatnonzero(positions)[::-1]:
        backward_msgs[segment - 1] = _normalise_weights(
            transfer[segment] @ backward_msgs[segment]
        )
    boundary_flags = positions == 0, positions == counts[sequence_ids] - 1
    return _Pieces(
        starts, lengths, forward_msgs, backward_msgs, sequence_ids, *boundary_flags
    ).take(order)


def _transfer_matrices(chain: Chain, symbols, starts, lengths) -> np.ndarray:
    """Compute P(symbols, next state | first state) for each segment, up to a scale factor."""
    n_states = len(chain.start)
    last_filtered = np.tile(np.eye(n_states, dtype=chain.start.dtype), (len(starts), 1))
    log_probs = np.zeros((len(last_filtered), 1))
    per_state_args = (
        np.repeat(starts, n_states),
        np.repeat(lengths, n_states),
        last_filtered.copy(),
    )
    for _, filtered, scales in _forward(chain, symbols, *per_state_args):
        last_filtered[: len(scales)] = filtered
        log_probs[: len(scales)] += np.log(scales)
    log_probs = log_probs.reshape(-1, n_states, 1)
    next_state_probs = (last_filtered @ chain.transition).reshape(
        -1, n_states, n_states
    )
    return np.exp(log_probs - log_probs.max(1, keepdims=True)) * next_state_probs


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()


def _add_segment_counts(
    counts: Chain, chain: Chain, symbols: np.ndarray, segments: _Pieces
) -> None:
    offsets = sizes_to_bounds(_count_active_sequences(segments.lengths)).tolist()
    n_states = len(chain.start)
    dtype = chain.start.dtype
    observed = np.empty(offsets[-1], np.intp)
    scales = np.empty((offsets[-1], 1), dtype)
    posterior = np.empty((offsets[-1], n_states), dtype)
    steps = _forward(
        chain, symbols, segments.starts, segments.lengths, segments.entering
    )
    for start, end, step in zip(offsets, offsets[1:], steps):
        observed[start:end], posterior[start:end], scales[start:end] = step

    transition_t = np.ascontiguousarray(chain.transition.T)
    last_filtered = posterior[
        np.take(offsets, segments.lengths - 1) + np.arange(len(segments.lengths))
    ]
    backward_msgs = segments.onward / (
        last_filtered * (segments.onward @ transition_t)
    ).sum(1, keepdims=True)
    beta = backward_msgs @ transition_t
    transition_weights = (
        last_filtered[~segments.is_last].T @ backward_msgs[~segments.is_last]
    ).astype(float)
    for prev_start, start, end in reversed(
        list(zip(offsets, offsets[1:], offsets[2:]))
    ):
        active_beta = beta[: end - start]
        posterior[start:end] *= active_beta
        weighted_beta = chain.emission.take(observed[start:end], 0)
        weighted_beta *= active_beta
        weighted_beta /= scales[start:end]
        transition_weights += posterior[prev_start : prev_start + end - start].T.dot(
            weighted_beta
        )
        np.dot(weighted_beta, transition_t, out=active_beta)
    posterior[: len(beta)] *= beta

    counts.start[:] += posterior[: len(beta)][segments.is_first].sum(0)
    counts.transition[:] += transition_weights * chain.transition
    for start in range(0, len(observed), _SYMBOLS_PER_CACHE_BLOCK):
        chunk = slice(start, start + _SYMBOLS_PER_CACHE_BLOCK)
        for state, weights in enumerate(posterior[chunk].T):
            counts.emission[:, state] += np.bincount(
                observed[chunk], weights, len(counts.emission)
            )
