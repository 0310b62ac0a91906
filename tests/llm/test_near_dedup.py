"""Tests for near-duplicate detection and connected components, using an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from ridetide.llm.components import connected_components
from ridetide.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    to_sorted_rows,
    words_of,
)


def brute_force(
    texts: list[str], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    groups = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and groups[i] != groups[j]
            and len(left & right) >= threshold * len(left | right)
        ):
            to_merge = groups[i], groups[j]
            groups = [min(to_merge) if group in to_merge else group for group in groups]
    return [
        (i, len(shingle_sets[i]), group, i == group) for i, group in enumerate(groups)
    ]


def make_edge_case_texts() -> list[str]:
    """Generate near-threshold groups: a dense cluster, a chain, boilerplate and short texts."""
    rng = random.Random(0)

    def replace_words(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
        return " ".join(words)

    cluster = [replace_words(random_text(1, 200), rng.randrange(9)) for _ in range(150)]
    cluster += [replace_words(text, 3) for text in cluster[:60]]
    chain = [random_text(2, 400)]
    for _ in range(30):
        chain.append(replace_words(chain[-1], 9))
    boilerplate = [
        f"{random_text(3, 60)} {random_text(100 + i, rng.randrange(30))}"
        for i in range(80)
    ]
    short_texts = [
        random_text(200 + i, rng.randrange(12), vocabulary=2) for i in range(150)
    ]
    texts = cluster + chain + boilerplate + short_texts
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [NearDedupSettings(3, 0.85, block_documents=16), NearDedupSettings(5, 0.8)],
    ids=["3", "5"],
)
def test_duplicate_groups_match_brute_force(spark, settings):
    texts = make_edge_case_texts()
    actual = near_duplicates(make_documents_df(spark, enumerate(texts)), settings)
    assert to_sorted_rows(actual) == brute_force(
        texts, settings.shingle_words, settings.exact_threshold
    )


def test_handles_edge_case_rows_long_texts_and_threshold_boundary(spark):
    # A Jaccard similarity of 17/20 shingles is exactly 0.85, and 16/19 is just below.
    pairs = [
        (10, random_text(1, 22)),
        (11, random_text(1, 19)),
        (12, random_text(2, 21)),
        (13, random_text(2, 18)),
    ]
    long_texts = [
        (14, random_text(3, 500_002, 10**9)),
        (15, random_text(3, 450_002, 10**9)),
    ]
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, *pairs, *long_texts])
    assert to_sorted_rows(near_duplicates(docs, NearDedupSettings(3, 0.85))) == [
        *[
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 5, 4, True),
            (5, 5, 4, False),
        ],
        *[(6, 4, 6, True), (6, 4, 6, True), (7, 4, 7, True), (7, 4, 7, True)],
        *[
            (10, 20, 10, True),
            (11, 17, 10, False),
            (12, 19, 12, True),
            (13, 16, 13, True),
        ],
        *[(14, 500_000, 14, True), (15, 450_000, 14, False), (None, 3, None, True)],
    ]


@pytest.mark.parametrize(
    ("rows", "kept"), [([], []), (EDGE_CASE_ROWS, [1, 2, 3, 4, 6, 7, 7, None])]
)
def test_keeps_one_row_per_group_and_preserves_columns(spark, rows, kept):
    docs = make_documents_df(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert [row[0] for row in to_sorted_rows(deduped)] == kept


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert dict(to_sorted_rows(actual)) == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 400), 500], 100),
    }
