"""Score documents with a hidden Markov model (HMM) trained on the same corpus.

Each state emits a symbol (a word class), and each symbol emits a word. Frequent words get dedicated
symbols. All other words are hashed into symbols by suffix, with add-one smoothing within each symbol
and one pseudocount reserved for unknown words. The per-state tables therefore have a fixed size and
are broadcast, while the word counts grow with the corpus and stay in a distributed table.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.llm import vocabulary as vocab
from ridetide.llm.documents import text_bytes
from ridetide.llm.kernels import markov
from ridetide.llm.kernels.blocks import (
    Batches,
    TextBlock,
    Tokens,
    binary_array,
    flatten_binary_array,
    iter_text_blocks,
)
from ridetide.llm.kernels.markov import Chain
from ridetide.llm.staging import checkpoint

_WORD_SYMBOLS = 2048
_SUFFIX_SYMBOLS = 2048
_SUFFIX_BYTES = 3
_TOTAL_SYMBOLS = _WORD_SYMBOLS + _SUFFIX_SYMBOLS
_MIN_WORD_SYMBOL_COUNT = 10
# Smooth each state's emissions with this many pseudo-tokens from the corpus-wide distribution.
_PRIOR_TOKENS = 500


@dataclass(frozen=True)
class MarkovSettings:
    """Model size and training parameters."""

    states: int = 16
    iterations: int = 6
    seed: int = 0
    common_tokens: int = vocab.MAX_COMMON_TOKENS


def score_with_markov_model(
    docs: DataFrame, held_out: Column, settings: MarkovSettings = MarkovSettings()
) -> DataFrame:
    """Train on all documents that are not ``held_out``, and score every document.

    Texts are split on ASCII whitespace, A-Z is lowercased and one end token is appended.
    Returns per row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram model), ``score``
    (log10 probability under the HMM) and the HMM's ``perplexity``.

    A null or empty text yields only the end token. Each text is one sequence, regardless of length.
    Rows with a null or duplicate id are counted and scored individually. A null ``held_out`` is
    treated as false. Without training rows, all symbols are equally likely. Empty input returns
    an empty result.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select(F.col("doc_id").cast("bigint"), is_held_out, text_bytes())
    train_texts = texts.filter(~F.col("held_out")).select("text")
    word_counts = checkpoint(vocab.count_tokens(train_texts, _tokens), "words")
    common_tokens_bc = docs.sparkSession.sparkContext.broadcast(
        vocab.most_common_tokens(
            word_counts, max(settings.common_tokens, _WORD_SYMBOLS)
        )
    )
    token_counts, distinct_counts = _symbol_totals(word_counts, common_tokens_bc)
    normalizers = np.maximum(
        token_counts + distinct_counts + (np.arange(_TOTAL_SYMBOLS) >= _WORD_SYMBOLS), 1
    )
    encoded = checkpoint(
        _encode(texts, common_tokens_bc, np.log10(normalizers)), "symbols"
    )

    sequences = encoded.filter(~F.col("held_out")).select("symbols")
    in_use = (distinct_counts > 0) | (np.arange(_TOTAL_SYMBOLS) >= _WORD_SYMBOLS)
    chain = train_chain(
        sequences, (token_counts + in_use) / (token_counts + in_use).sum(), settings
    )

    doc_stats = vocab.add_rare_token_sums(
        encoded, word_counts, n_known=F.lit(1), log_counts=F.log10(F.col("count") + 1)
    ).join(_chain_scores(encoded, chain), "row")
    log_unigram_normalizer = math.log10(token_counts.sum() + distinct_counts.sum() + 1)
    score = F.col("chain_score") + F.col("log_counts") - F.col("log_shares")
    return doc_stats.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(int(token_counts.sum())).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_unigram_normalizer).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def train_chain(
    sequences: DataFrame, background_probs: np.ndarray, settings: MarkovSettings
) -> Chain:
    """Run Baum-Welch on the 16-bit ``symbols`` sequences, given the corpus symbol distribution."""
    n_states = settings.states
    chain = _init_chain(background_probs, settings)
    for _ in range(settings.iterations):
        counts = expected_counts(sequences, chain)
        start = counts.start + 1 / n_states
        transition = counts.transition + 1 / n_states
        emission = counts.emission + _PRIOR_TOKENS * background_probs[:, None]
        chain = Chain(
            start / start.sum(),
            transition / transition.sum(1, keepdims=True),
            emission / emission.sum(0),
        )
    return chain


def expected_counts(sequences: DataFrame, chain: Chain) -> Chain:
    """Compute expected start, transition and emission counts per task, then sum via a shuffle."""
    shape = chain.stacked().shape
    chain_bc = sequences.sparkSession.sparkContext.broadcast(
        chain.stacked().astype(np.float32)
    )
    state_cols = [f"state_{state}" for state in range(shape[1])]

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(shape)
        current_chain = Chain.unstacked(chain_bc.value)
        for batch in batches:
            markov.add_expected_counts(
                Chain.unstacked(counts), current_chain, *_flat_symbols(batch)
            )
        nonzero_rows = np.flatnonzero(counts.any(1))
        yield pa.record_batch(
            {"line": nonzero_rows, **dict(zip(state_cols, counts[nonzero_rows].T))}
        )

    schema = ", ".join(["line bigint", *(f"{name} double" for name in state_cols)])
    totals = (
        sequences.mapInArrow(count_partition, schema)
        .groupBy("line")
        .sum(*state_cols)
        .toArrow()
    )
    chain_bc.destroy()
    counts = np.zeros(shape)
    counts[totals["line"].to_numpy()] = np.column_stack(totals.columns[1:])
    return Chain.unstacked(counts)


def _init_chain(background_probs: np.ndarray, settings: MarkovSettings) -> Chain:
    """Initialize states in pairs, each pair a random perturbation of the corpus distribution.

    Transitions between pairs are unlikely, so pairs learn document-level properties such as
    language. The two states in a pair tend to alternate, so they learn local word order.
    """
    n_states = settings.states
    pair_ids = np.arange(settings.states) // 2
    pair_noise, state_noise = np.random.default_rng(settings.seed).normal(
        size=(2, len(background_probs), n_states)
    )
    emission = background_probs[:, None] * np.exp(pair_noise[:, pair_ids] + state_noise)
    within_pair = (pair_ids[:, None] == pair_ids) * (1 - 0.8 * np.eye(n_states))
    transition = (
        0.98 * within_pair / within_pair.sum(1, keepdims=True) + 0.02 / n_states
    )
    return Chain(
        np.full(n_states, 1 / n_states), transition, emission / emission.sum(0)
    )


def _tokens(block: TextBlock) -> Tokens:
    """Split each text into lowercased words and append the end token (an empty string)."""
    data, starts, ends, bounds = block.lowered_words()
    starts, ends = (
        np.insert(offsets, bounds[1:], block.bounds[1:]) for offsets in (starts, ends)
    )
    return Tokens(data, starts, ends, bounds + np.arange(len(bounds)))


def _lookup_symbols(
    words: pa.Array, common_tokens: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's symbol and training count (0 if it is not in ``common_tokens``)."""
    vocab_indices = vocab.lookup_common_tokens(words, common_tokens)
    counts = np.append(common_tokens["count"].to_numpy(), 0)[vocab_indices]
    data, bounds = flatten_binary_array(words)
    suffixes = Tokens(
        data, np.maximum(bounds[:-1], bounds[1:] - _SUFFIX_BYTES), bounds[1:], bounds
    )
    suffix_symbols = _WORD_SYMBOLS + (suffixes.hashes() % _SUFFIX_SYMBOLS).astype(
        np.int32
    )
    has_word_symbol = (vocab_indices < _WORD_SYMBOLS) & (
        counts >= _MIN_WORD_SYMBOL_COUNT
    )
    return np.where(has_word_symbol, vocab_indices, suffix_symbols), counts


def _symbol_totals(word_counts: DataFrame, common_tokens_bc: Broadcast) -> np.ndarray:
    """Count the training tokens and distinct words per symbol."""

    def assign_symbols(batches: Batches) -> Batches:
        for batch in batches:
            symbols, _ = _lookup_symbols(
                batch["token"], common_tokens_bc.value[:_WORD_SYMBOLS]
            )
            yield pa.record_batch({"symbol": symbols, "count": batch["count"]})

    word_symbols = word_counts.mapInArrow(assign_symbols, "symbol int, count bigint")
    totals = np.zeros((2, _TOTAL_SYMBOLS), np.int64)
    for symbol, *sums in (
        word_symbols.groupBy("symbol").agg(F.sum("count"), F.count("*")).collect()
    ):
        totals[:, symbol] = sums
    return totals


def _encode(
    texts: DataFrame, common_tokens_bc: Broadcast, log_normalizers: np.ndarray
) -> DataFrame:
    """Encode each text as symbols, with common-word aggregates and a list of its rare words."""

    def encode_partition(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            tokens = _tokens(block)
            words, codes = tokens.encoded()
            symbols, counts = _lookup_symbols(words, common_tokens_bc.value)
            frequencies = vocab.Frequencies.of(codes, tokens.bounds)
            yield block.with_columns(
                n_tokens=np.diff(tokens.bounds),
                n_known=frequencies.total(counts > 0),
                log_counts=frequencies.total(np.log10(counts + 1)),
                log_shares=frequencies.total(log_normalizers[symbols]),
                symbols=binary_array(symbols.astype("<u2")[codes], tokens.bounds),
                rare=frequencies.listed(words, counts == 0),
            )

    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, "
        f"log_shares double, symbols binary, {vocab.RARE_COLUMN_SCHEMA}"
    )
    return texts.mapInArrow(encode_partition, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _chain_scores(encoded: DataFrame, chain: Chain) -> DataFrame:
    chain_bc = encoded.sparkSession.sparkContext.broadcast(chain.stacked())

    def score_partition(batches: Batches) -> Batches:
        for batch in batches:
            scores = markov.log10_likelihoods(
                Chain.unstacked(chain_bc.value), *_flat_symbols(batch)
            )
            yield pa.record_batch({"row": batch["row"], "chain_score": scores})

    return encoded.select("row", "symbols").mapInArrow(
        score_partition, "row bigint, chain_score double"
    )


def _flat_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_binary_array(batch["symbols"])
    return data.view("<u2"), bounds // 2
