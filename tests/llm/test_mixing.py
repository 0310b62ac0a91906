"""Tests for source mixing: hand-computed targets and dependent rounding invariants."""

from collections import Counter

import pytest

from ridetide.errors import InputError
from ridetide.llm import queries
from ridetide.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, to_sorted_rows


def assert_near_targets(plan) -> None:
    for _, source_plan in plan.groupby("source", dropna=False):
        error = abs(
            (source_plan["size"] * source_plan.copies).sum()
            - source_plan.target.iloc[0]
        )
        assert error <= source_plan["size"].max() / 2 + 1e-6


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    # In code point order the weights are 5, 2, 1 and 5, with a budget of 1.5 * 1,000 words. Z is
    # capped at 20 and then null at 780, which leaves 700 for the weights 2 and 1.
    sizes = {"Z": 10, "a": 300, "é": 300, None: 390}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    docs = make_documents_df(
        spark, [(i, "w " * 10, source) for i, source in enumerate(sources)]
    )
    plan = plan_mix(docs, **queries.STANDARD_MIX)
    targets = dict(to_sorted_rows(plan.select("source", "target").distinct()))
    assert targets == pytest.approx({"Z": 20, "a": 1400 / 3, "é": 700 / 3, None: 780})
    assert_near_targets(plan.toPandas())


def test_deep_rounding_tree_preserves_totals_and_is_unbiased_and_deterministic(spark):
    rows = [
        (i, "w " * (1, 7, 40)[i % 3], "hot" if i < 6000 else f"s{i % 7}")
        for i in range(6200)
    ]
    settings = {"weights": {"hot": 30, "s1": 0.3}, "budget": 0.3, "fan_in": 16}
    plan = plan_mix(make_documents_df(spark, rows), **settings)
    assert to_sorted_rows(plan) == to_sorted_rows(
        plan_mix(make_documents_df(spark, rows[::-1], 5), **settings)
    )
    plan = plan.toPandas()
    assert_near_targets(plan)
    hot_plan = plan[plan.source == "hot"]
    sampling_rate = hot_plan.target.iloc[0] / hot_plan.source_size.iloc[0]
    assert hot_plan.groupby("size").copies.mean().tolist() == pytest.approx(
        [sampling_rate] * 3, abs=0.035
    )
    assert set(hot_plan.copies) == {0, 1} and set(plan[plan.source == "s2"].copies) == {
        0
    }


def test_edge_case_rows_are_repeated_as_planned_with_all_columns(spark):
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (8, "w " * 500_000, "long"), (9, None, "wordless")]
    )
    plan = plan_mix(docs, (1,), budget=2)
    assert to_sorted_rows(plan.select("doc_id", "size", "copies")) == [
        *[(1, 0, 2), (2, 0, 2), (3, 0, 2), (4, 7, 2), (5, 7, 2), (6, 6, 2), (6, 6, 2)],
        *[(7, 6, 2), (7, 6, 2), (8, 500_000, 2), (9, 0, 0), (None, 5, 2)],
    ]
    mixed = mix_sources(docs, (1,), budget=2)
    assert mixed.columns == docs.columns
    assert Counter(to_sorted_rows(mixed)) == Counter(
        2 * to_sorted_rows(docs.where("NOT doc_id <=> 9"))
    )


def test_mix_of_supplied_documents_meets_targets(spark, medium_dir):
    plan = queries.source_mix(spark, medium_dir).toPandas()
    assert_near_targets(plan)
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )
    assert len(plan) == 1000 and (plan.taken <= 2 * plan["size"]).all()


def test_accepts_empty_input_and_rejects_negative_weights(spark):
    assert to_sorted_rows(mix_sources(make_documents_df(spark, []), (5, 2, 1))) == []
    with pytest.raises(InputError):
        plan_mix(make_documents_df(spark, []), {"a": -1})
