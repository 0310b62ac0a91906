"""Test substring deduplication against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridetide.llm import queries
from ridetide.llm.kernels.suffixes import find_anchored_spans, bucket_pointers
from ridetide.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    to_sorted_rows,
    read_document_rows,
)
from tests.support import get_query_plan, spark_setting


def brute_force(rows, length: int) -> list[tuple]:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        results.append(
            (doc_id, len(text), [s for s, _ in spans], [e for _, e in spans], deduped)
        )
    return sort_rows(results)


def run_substring_dedup(spark, rows, *args) -> list[tuple]:
    result_df = remove_repeated_substrings(make_documents_df(spark, rows), *args)
    return to_sorted_rows(
        result_df.select(
            "doc_id", "n_bytes", "spans.start", F.col("spans")["end"], "kept"
        )
    )


@pytest.mark.parametrize("depth", [1, 5, 8, 23, 200])
def test_bucket_pointers_match_suffix_ranks(depth):
    rng = random.Random(depth)
    text = bytes(rng.choices(b"ab", k=300)) * 2 + b"a" * 250 + b"abcabd" * 9
    sorted_suffixes = sorted(text[i : i + depth] for i in range(len(text)))
    expected = [sorted_suffixes.index(text[i : i + depth]) for i in range(len(text))]
    assert bucket_pointers(np.frombuffer(text, np.uint8), depth).tolist() == expected


@pytest.mark.parametrize(
    ("text", "most"),
    [(random_text(0, 20_000), 1600), ("abc" * 40_000, 3)],
    ids=["prose", "periodic"],
)
def test_anchored_spans_are_bounded_in_number_and_cover_all_windows(text, most):
    data = np.frombuffer(text.encode(), np.uint8)
    spans = find_anchored_spans(data, np.array([0, len(data)]), 200, 33)
    assert len(spans["start"]) <= most
    assert spans["windows"] @ spans["copies"] == len(data) - 199


def test_handles_length_threshold_overlaps_document_boundaries_and_edge_cases(spark):
    passage = random_text(1, 100)
    other_passage = random_text(2, 100)
    texts = [
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"({passage[300:500]})",
        f"é{passage[300:500]}è",
        f"ũ{passage[300:500]}ê",
        other_passage[:150],
        other_passage[150:300],
        other_passage[:300],
        "z" * 200,
        "y" * 201,
        "xy" * 300_000,
        random_text(3, 40_000) + random_text(3, 60),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, 10),
        *[(None, random_text(4, 80))] * 2,
        (7, random_text(5, 80)),
    ]
    assert run_substring_dedup(spark, rows) == brute_force(rows, 200)


@pytest.mark.parametrize("length", [1, 14, 60])
def test_splitting_oversized_buckets_preserves_result(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab", k=rng.randrange(1, 50))) for _ in range(9)]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(9)))) for i in range(200)]
    rows += EDGE_CASE_ROWS
    assert run_substring_dedup(spark, rows, length, 2) == brute_force(rows, length)


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(starts),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, starts, _, deduped in brute_force(
            read_document_rows(sample_dir), 200
        )
    ]
    assert to_sorted_rows(queries.repeated_substrings(spark, sample_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []


def test_span_removal_does_not_reshuffle_documents(spark):
    tables = spark.catalog.listTables()
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_query_plan(
            remove_repeated_substrings(make_documents_df(spark, EDGE_CASE_ROWS), 5),
            "simple",
        )
    assert plan.count("Exchange") == 1 and spark.catalog.listTables() == tables
