"""Tests for the hidden Markov model using path enumeration, direct counts and held-out texts."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridetide.llm import queries
from ridetide.llm.kernels import markov
from ridetide.llm.kernels.blocks import sizes_to_bounds
from ridetide.llm.language_model import (
    MarkovSettings,
    expected_counts,
    score_with_markov_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    to_sorted_rows,
    words_of,
)

SEQUENCES = [[0, 1, 2], [3], [2, 2, 0, 1, 3], [1, 0], [3, 3, 1]]


@pytest.fixture(params=[100, 2], ids=["whole", "in pieces"])
def chain(request, monkeypatch):
    monkeypatch.setattr(markov, "_PIECE_SYMBOLS", request.param)
    rng = np.random.default_rng(1)
    return markov.Chain(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def compute_path_probabilities(chain, symbols) -> dict:
    return {
        path: chain.start[path[0]]
        * chain.transition[list(path[:-1]), list(path[1:])].prod()
        * chain.emission[symbols, path].prod()
        for path in itertools.product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_matches_sum_over_all_paths(chain):
    bounds = sizes_to_bounds(list(map(len, SEQUENCES)))
    actual = markov.log10_likelihoods(chain, np.concatenate(SEQUENCES), bounds)
    expected = [
        math.log10(sum(compute_path_probabilities(chain, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert actual == pytest.approx(expected, rel=1e-12)


def test_expected_counts_across_partitions_match_brute_force(spark, chain):
    expected = markov.Chain.unstacked(np.zeros_like(chain.stacked()))
    for symbols in SEQUENCES:
        path_probabilities = compute_path_probabilities(chain, symbols)
        for path, probability in path_probabilities.items():
            posterior = probability / sum(path_probabilities.values())
            expected.start[path[0]] += posterior
            np.add.at(expected.transition, (list(path[:-1]), list(path[1:])), posterior)
            np.add.at(expected.emission, (symbols, path), posterior)
    rows = [(np.array(symbols, "<u2").tobytes(),) for symbols in SEQUENCES]
    actual = expected_counts(
        spark.createDataFrame(rows, "symbols binary").repartition(2), chain
    )
    assert actual.stacked() == pytest.approx(expected.stacked(), rel=1e-5)


def test_counts_and_base_scores_are_exact_for_edge_cases_and_rare_tokens(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, random_text(0, 30_000, 9000)),
        (12, random_text(1, 300, 9000)),
        (9, "x" * 100_000),
    ]
    settings = MarkovSettings(states=3, iterations=1, common_tokens=0)
    scores = score_with_markov_model(
        make_documents_df(spark, rows), F.col("doc_id") % 7 == 5, settings
    )

    doc_tokens = [
        (row[0], row[0] in (5, 12), [*words_of(row[1]), "end"]) for row in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in doc_tokens if not held_out for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = sort_rows(
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, held_out, tokens in doc_tokens
    )
    actual = to_sorted_rows(scores)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, medium_dir):
    held_out = (
        queries.language_model_scores(spark, medium_dir).where("held_out").toPandas()
    )
    assert held_out.score.sum() > 0.92 * held_out.base_score.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.95


def test_model_learns_word_order_and_yields_valid_probabilities(spark):
    short_texts = [
        " ".join(text) for n in range(5) for text in itertools.product("ab", repeat=n)
    ]
    rows = [
        (-1 - i, text)
        for i, text in enumerate(["a b " * 20, "a " * 20 + "b " * 20, *short_texts])
    ]
    rows += [(i, "a b " * (1 + i % 9)) for i in range(2000)]
    settings = MarkovSettings(states=8, iterations=25)
    scored_df = score_with_markov_model(
        make_documents_df(spark, rows, 1), F.col("doc_id") < 0, settings
    )
    scores = dict(to_sorted_rows(scored_df.where("held_out").select("doc_id", "score")))
    assert scores.pop(-1) > scores.pop(-2) + 10
    assert 0.1 < sum(10**score for score in scores.values()) < 1


@pytest.mark.parametrize("rows", [[], [(1, "never trained on")]])
def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark, rows):
    settings = MarkovSettings(iterations=1)
    actual = to_sorted_rows(
        score_with_markov_model(make_documents_df(spark, rows), F.lit(True), settings)
    )
    assert [row[:6] for row in actual] == [(1, True, 4, 0, 0, 0.0)] * len(rows)
    assert all(row[6] < 0 for row in actual)
