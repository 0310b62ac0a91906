"""A document quality classifier based on random-indexing word vectors.

Tokens are case-sensitive runs of alphanumeric characters or of punctuation, hashed into a fixed
number of slots. Each slot has a sparse random index vector. A word vector combines the word's index
vector with the sum of its context words' index vectors across the corpus. A document's vectors are
pooled into features (mean, standard deviation and distance between adjacent words), which a small
neural network maps to a probability.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.llm.documents import text_bytes
from ridetide.llm.kernels.blocks import (
    Batches,
    TextBlock,
    is_whitespace,
    bounds_to_group_ids,
    iter_text_blocks,
)
from ridetide.llm.kernels.network import Network, fit_network

_INDEX_SIGNS = (1, -1, 1, -1)
# Global features apply to any vocabulary, so they get more weight than a single vector dimension.
_GLOBAL_FEATURE_SCALES = (4, 4, 1)
_POOLING_BATCH_SIZE = 2048
_ONES = np.ones(_POOLING_BATCH_SIZE, np.float32)
_BYTES = np.arange(256, dtype=np.uint8)
_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_BYTE_KINDS = np.where(is_whitespace(_BYTES), 0, 1 + _IS_WORD_BYTE).astype(np.uint8)


@dataclass(frozen=True)
class QualitySettings:
    """Model hyperparameters. ``max_examples`` caps the training sample for the network only."""

    slots: int = 2**15
    dimensions: int = 64
    window: int = 2
    hidden: int = 32
    max_examples: int = 20_000
    seed: int = 0


class QualityModel(NamedTuple):
    """Word vectors indexed by hash slot, and the network that classifies their pooled features."""

    vectors: np.ndarray
    network: Network

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability of label 1, computed from ``text`` alone."""
        vectors = spark.sparkContext.broadcast(self.vectors)
        network = self.network

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks([pa.record_batch({"text": texts})])
            scores = [
                network.probabilities(pool_word_vectors(block, vectors.value))
                for block in blocks
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return quality_score(text_bytes())


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit word vectors on all texts, then train the network on ``labels`` (``doc_id``, ``label``).

    Up to ``max_examples`` labelled documents are sampled by id hash. Labels other than 0 and 1,
    null ids and ids with no matching document are ignored. Duplicate ids use their minimum label
    and one of their texts. If either class has no examples, including when the input is empty,
    every text gets the same score: the Laplace-smoothed proportion of label 1.
    """
    vectors = fit_word_vectors(docs, settings)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)
    sampled_labels = _sample_labels(docs, labels, settings)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())

    def extract_features(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            yield block.with_columns(
                features=pa.array(list(pool_word_vectors(block, vectors_bc.value)))
            )

    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(extract_features, "doc_id bigint, label int, features array<float>")
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["features"].combine_chunks().flatten().to_numpy().astype(float)
    scales = np.append(np.ones(2 * settings.dimensions), _GLOBAL_FEATURE_SCALES)
    features = features.reshape(len(examples), len(scales))
    targets = examples["label"].to_numpy()
    network = fit_network(features, targets, settings.hidden, settings.seed, scales)
    return QualityModel(vectors, network)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row's full text, regardless of its id.

    Null and empty texts are scored with all-zero features. Empty input returns no rows.
    """
    return docs.select("doc_id", model.score(docs.sparkSession).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring at least ``threshold``. Preserves all columns and requires no shuffle."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def fit_word_vectors(docs: DataFrame, settings: QualitySettings) -> np.ndarray:
    """Return a unit vector per slot, weighting its index and summed context vectors equally."""
    shape = (settings.slots, settings.dimensions)
    columns = [f"axis_{axis}" for axis in range(settings.dimensions)]

    def sum_contexts(batches: Batches) -> Batches:
        sums = np.zeros(shape, np.int64)
        axes = index_axes(settings)
        for block in iter_text_blocks(batches):
            _accumulate_context_vectors(sums, axes, block, settings.window)
        nonzero_slots = np.flatnonzero(sums.any(1))
        yield pa.record_batch(
            {"slot": nonzero_slots, **dict(zip(columns, sums[nonzero_slots].T))}
        )

    schema = ", ".join(f"{name} bigint" for name in ("slot", *columns))
    partial_sums = docs.select(text_bytes()).mapInArrow(sum_contexts, schema)
    context_sums = partial_sums.groupBy("slot").sum(*columns).toArrow()
    vectors = np.zeros(shape)
    vectors[context_sums["slot"].to_numpy()] = np.column_stack(context_sums.columns[1:])
    vectors = _normalise_rows(vectors)
    for axes, sign in zip(index_axes(settings), _INDEX_SIGNS):
        vectors[np.arange(settings.slots), axes] += sign / len(_INDEX_SIGNS) ** 0.5
    return _normalise_rows(vectors).astype(np.float32)


def index_axes(settings: QualitySettings) -> np.ndarray:
    """Return the non-zero axes of the sparse index vectors, one per sign and slot."""
    rng = np.random.default_rng(settings.seed)
    return rng.integers(settings.dimensions, size=(len(_INDEX_SIGNS), settings.slots))


def pool_word_vectors(block: TextBlock, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into per-axis means, standard deviations and global features.

    The three global features are the total variance, the mean squared distance between adjacent
    word vectors and ``log1p`` of the token count.
    """
    slots, bounds = _hash_tokens_to_slots(block, len(vectors))
    sums, sum_squares = np.zeros((2, len(bounds) - 1, vectors.shape[1]))
    sq_dists = np.zeros(len(bounds) - 1)
    n_tokens = np.diff(bounds)
    for text_idx, (start, end) in enumerate(pairwise(bounds.tolist())):
        for offset in range(start, end, _POOLING_BATCH_SIZE):
            embeddings = vectors.take(
                slots[offset : min(end, offset + _POOLING_BATCH_SIZE + 1)], 0
            )
            deltas = embeddings[1:] - embeddings[:-1]
            batch = embeddings[:_POOLING_BATCH_SIZE]
            sq_dists[text_idx] += np.vdot(deltas, deltas)
            sums[text_idx] += _ONES[: len(batch)] @ batch
            sum_squares[text_idx] += _ONES[: len(batch)] @ np.square(batch, out=batch)
    counts = np.maximum(n_tokens, 1)[:, None]
    means = sums / counts
    variances = np.maximum(sum_squares / counts - means**2, 0)
    global_features = (
        variances.sum(1),
        sq_dists / np.maximum(n_tokens - 1, 1),
        np.log1p(n_tokens),
    )
    return np.column_stack([means, np.sqrt(variances), *global_features]).astype(
        np.float32
    )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    valid_labels = labels.select("doc_id", "label").filter(F.col("label").isin(0, 1))
    min_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    matched = min_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_key = F.pmod(
        F.xxhash64("doc_id", F.lit(settings.seed)), F.lit(max(1, matched.count()))
    )
    # Filter first, or every partition would send a full sample to the task that applies the limit.
    candidates = matched.filter(sample_key < 2 * settings.max_examples)
    return candidates.orderBy(sample_key, "doc_id").limit(settings.max_examples)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _hash_tokens_to_slots(
    block: TextBlock, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    tokens = block.runs(_BYTE_KINDS[block.data])
    return (tokens.hashes() % n_slots).astype(np.int64), tokens.bounds


def _accumulate_context_vectors(
    sums: np.ndarray, axes_by_sign: np.ndarray, block: TextBlock, window: int
) -> None:
    slots, bounds = _hash_tokens_to_slots(block, len(sums))
    text_ids = bounds_to_group_ids(bounds)
    for distance in range(1, window + 1):
        same_text = text_ids[distance:] == text_ids[:-distance]
        left_slots = slots[:-distance][same_text]
        right_slots = slots[distance:][same_text]
        for target_slots, context_slots in (
            (left_slots, right_slots),
            (right_slots, left_slots),
        ):
            row_offsets = target_slots * sums.shape[1]
            for axes, sign in zip(axes_by_sign, _INDEX_SIGNS):
                np.add.at(sums.reshape(-1), row_offsets + axes[context_slots], sign)
