"""Tests for the small-world nearest-neighbour index against exact NumPy distances."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridetide.llm import neighbours, queries
from tests.llm.corpus import to_sorted_rows


def make_embeddings_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    extra_columns = {
        name: F.lit("extra") for name in ("vector", "shard", "score", "dimensions")
    }
    return spark.createDataFrame(
        pa.table(columns, ["vec_id", "embedding"])
    ).withColumns(extra_columns)


def brute_force(vectors: np.ndarray) -> list[tuple]:
    results = []
    vectors = vectors.astype(np.float32).astype(float)
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            i for i in np.argsort(distances, kind="stable") if i != query_id
        ][:10]
        results += [
            (query_id, rank, i, distances[i]) for rank, i in enumerate(nearest_ids, 1)
        ]
    return results


def test_recall_across_shards_and_blocks_with_many_duplicates(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(9000, 48))
    vectors[::3] = vectors[0]
    embeddings = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 40)
    index = neighbours.build_index(
        embeddings, neighbours.GraphSettings(shard_rows=3000)
    )
    assert to_sorted_rows(index.select(F.explode("ids"))) == [(i,) for i in range(9000)]
    actual = neighbours.search_index(index, embeddings.where("vec_id % 100 = 0"))
    exact = neighbours.brute_force_search(index, embeddings.where("vec_id % 100 = 0"))
    assert np.array(to_sorted_rows(exact)) == pytest.approx(
        np.array(brute_force(vectors)), rel=1e-12
    )
    assert neighbours.recall(actual, exact) >= 0.97


def test_recall_within_dense_cluster_of_near_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 48))
    vectors[::3] = vectors[1] + rng.normal(0, 0.01, (1000, 48))
    embeddings = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = neighbours.build_index(embeddings)
    query_df = embeddings.where("vec_id % 30 = 0")
    actual = neighbours.search_index(index, query_df)
    exact = neighbours.brute_force_search(index, query_df)
    assert neighbours.recall(actual, exact) >= 0.97


def test_search_on_supplied_embeddings_matches_brute_force(spark, sample_dir):
    embeddings = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    expected = np.array(brute_force(np.stack(embeddings.embedding)))
    actual = np.array(to_sorted_rows(queries.nearest_embeddings(spark, sample_dir)))
    assert actual == pytest.approx(expected, rel=1e-12)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1, 0]),
        (3, [1, 1]),
        (2, [1, -1]),
        (2, [1, -1]),
        (1, [1, 0]),
        (4, [2.0**127, 0]),
    ]
    embeddings = make_embeddings_df(
        spark,
        [*valid_rows, (None, [1, 0]), (5, [1, 0, 0]), *enumerate(invalid_vectors, 10)],
    )
    actual = neighbours.search_index(
        neighbours.build_index(embeddings), embeddings.where("vec_id % 5 = 0")
    )
    assert to_sorted_rows(actual) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
        (0, 4, 4, 2.0**127),
    ]


def test_empty_input_returns_no_rows(spark):
    embeddings = make_embeddings_df(spark, [])
    assert (
        to_sorted_rows(
            neighbours.search_index(neighbours.build_index(embeddings), embeddings)
        )
        == []
    )
