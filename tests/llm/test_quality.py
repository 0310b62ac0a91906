"""Test the quality classifier's word vectors against a reference loop, and its holdout accuracy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ridetide.llm import quality, queries
from ridetide.llm.kernels.blocks import iter_text_blocks
from ridetide.llm.kernels.network import fit_network, fit_temperature
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    to_sorted_rows,
)

SMALL_SETTINGS = quality.QualitySettings(slots=512, dimensions=16, max_examples=50)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def test_word_vectors_sum_neighbour_index_vectors(spark):
    texts = [random_text(seed, seed, vocabulary=30) for seed in range(25)]
    index = np.zeros((SMALL_SETTINGS.slots, SMALL_SETTINGS.dimensions))
    for axes, sign in zip(quality.index_axes(SMALL_SETTINGS), (1, -1, 1, -1)):
        index[np.arange(SMALL_SETTINGS.slots), axes] += sign
    contexts = np.zeros_like(index)
    for text in texts:
        (block,) = iter_text_blocks([pa.record_batch({"text": [text.encode()]})])
        slots, _ = quality._hash_tokens_to_slots(block, SMALL_SETTINGS.slots)
        for pos, slot in enumerate(slots):
            contexts[slot] += (
                index[slots[max(pos - 2, 0) : pos + 3]].sum(0) - index[slot]
            )
    expected = (
        contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
        + index / 2
    )
    expected /= np.linalg.norm(expected, axis=1, keepdims=True) + 1e-12
    actual = quality.fit_word_vectors(
        make_documents_df(spark, enumerate(texts)), SMALL_SETTINGS
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_holdout_predictions_are_accurate_and_calibrated(spark, medium_dir):
    scores = queries.document_quality(spark, medium_dir).toPandas()
    assert len(scores) == 1000 and scores.score.between(0, 1).all()
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9
    assert ((holdout.score - holdout.quality) ** 2).mean() < 0.02


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.08)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).choice([-1.0, 1.0], (400, 2))
    targets = (features.prod(1) > 0).astype(int)
    network = fit_network(features, targets, hidden=16, seed=0)
    assert ((network.probabilities(features) >= 0.5) == targets).all()


def test_handles_edge_case_rows_and_invalid_labels(spark):
    # The synthetic low-quality documents repeat a single word.
    rows = [
        (i, random_text(i, 80) if i % 2 else f"w{i} " * 80) for i in range(100, 180)
    ]
    label_rows = [(i, i % 2) for i in range(100, 170)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
        (6, 1),
    ]
    docs_df = make_documents_df(
        spark, [*rows, *EDGE_CASE_ROWS, (8, random_text(0, 400_000))]
    )
    model = quality.fit_quality_model(
        docs_df, labels(spark, label_rows * 2), SMALL_SETTINGS
    )
    scores = to_sorted_rows(quality.quality_scores(docs_df, model))
    assert len(scores) == 91 and all(0 <= score <= 1 for _, score in scores)
    filtered_df = quality.drop_low_quality(docs_df.where("doc_id >= 100"), model)
    assert filtered_df.columns == docs_df.columns
    assert [row[0] for row in to_sorted_rows(filtered_df)] == list(range(101, 180, 2))


@pytest.mark.parametrize(("rows", "share"), [([], 1 / 2), ([(1, "only good")], 2 / 3)])
def test_scores_are_constant_when_a_class_is_missing(spark, rows, share):
    model = quality.fit_quality_model(
        make_documents_df(spark, rows), labels(spark, [(1, 1)]), SMALL_SETTINGS
    )
    scores = to_sorted_rows(
        quality.quality_scores(make_documents_df(spark, EDGE_CASE_ROWS), model)
    )
    assert [score for _, score in scores] == pytest.approx(
        [share] * len(EDGE_CASE_ROWS)
    )
    assert (
        to_sorted_rows(quality.quality_scores(make_documents_df(spark, []), model))
        == []
    )
