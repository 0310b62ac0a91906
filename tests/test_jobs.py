"""End-to-end tests for the ETL job, full pipeline and CLI, from input files to stored outputs."""

import shutil

import pandas as pd
import pytest

from ridetide.cli import main
from ridetide.operators.weather import clean_weather
from ridetide.plans.incremental import HourlyCountStore, HourlyStore
from ridetide.schemas import HOURLY_MASTER
from ridetide.sources.tables import table_path
from tests.support import (
    parse_ts,
    values,
)

SMALL_FOREST_ARGS = ("--trees", 5, "--max-depth", 4)


def run_cli(*args) -> int:
    return main([str(arg) for arg in args])


def read_csv_output(output_dir) -> pd.DataFrame:
    return pd.concat(
        filter(len, map(pd.read_csv, sorted(output_dir.glob("*.csv")))),
        ignore_index=True,
    )


def test_failures_log_error_and_return_nonzero_exit_code(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.delenv("DATABASE_URL", raising=False)
    assert run_cli("run", "--stages", "exploration", "--output", tmp_path) == 1
    assert (
        run_cli("etl", "--data-dir", tmp_path, "--output", tmp_path, "--load-db") == 1
    )
    assert (
        "Stage 'exploration' failed" in caplog.text
        and "No database address" in caplog.text
    )


def test_upsert_backfill_and_merge_commands_update_tables(spark, awkward_dir, tmp_path):
    history_path = table_path(awkward_dir, "hourly_history")
    store_dir = tmp_path / "years"
    assert run_cli("upsert", "--input", history_path, "--output", store_dir) == 0
    assert run_cli("backfill", "--data-dir", awkward_dir, "--output", store_dir) == 0
    totals_df = HourlyStore(spark, str(store_dir)).totals()
    assert values(totals_df.where("year = 2017"), "hours") == [8760] * 5
    assert (
        run_cli(
            "merge-files", "--data-dir", awkward_dir, "--output", tmp_path / "counts"
        )
        == 0
    )
    assert not HourlyCountStore(spark, str(tmp_path / "counts")).read().isEmpty()


def test_query_command_runs_queries_by_name(spark, awkward_dir, tmp_path):
    options = ("--data-dir", awkward_dir, "--year", 2016, "--output", tmp_path)
    for name, expected_count in {"calendar_hours": 8784, "missing_summary": 23}.items():
        assert run_cli("query", "--name", name, *options) == 0
        assert len(pd.read_parquet(tmp_path / name)) == expected_count
