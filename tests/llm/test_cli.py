"""End-to-end tests for the corpus CLI commands with Parquet input and output."""

import pandas as pd
import pytest

from ridetide.llm.cli import main


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    def run_command(name, table, *options) -> int:
        path_args = (
            "--input",
            f"{sample_dir}/{table}.parquet",
            "--output",
            tmp_path / name,
        )
        return main([str(arg) for arg in (name, *path_args, *options)])

    return run_command


@pytest.mark.parametrize(
    ("name", "options", "fewest", "most"),
    [
        ("filter-quality", "--labels {}/labels.parquet", 150, 190),
        ("dedup-exact", "", 180, 189),
        ("dedup-near", "--similarity 0.7", 160, 188),
        ("dedup-substrings", "--repeat-bytes 100", 200, 200),
        ("score", "--held-out lang='fr'", 200, 200),
        ("count-tokens", "", 200, 200),
        ("mix", "--weights [1] --budget 3 --max-repeats 3", 600, 600),
        ("pack", "--end-id 50256", 600, 2000),
    ],
)
def test_document_commands_write_expected_row_counts(
    run, sample_dir, tmp_path, name, options, fewest, most
):
    assert (
        run(name, "documents", *(arg.format(sample_dir) for arg in options.split()))
        == 0
    )
    assert fewest <= len(pd.read_parquet(tmp_path / name)) <= most


def test_search_uses_saved_index(run, tmp_path):
    assert run("index-vectors", "embeddings") == 0
    assert (
        run("search", "embeddings", "--index", tmp_path / "index-vectors", "--count", 3)
        == 0
    )
    assert len(pd.read_parquet(tmp_path / "search")) == 3 * 500


def test_archives_round_trip_and_are_never_overwritten(run, sample_dir, tmp_path):
    assert [
        run("archive", "pages"),
        run("archive", "pages"),
        run("score", "absent"),
    ] == [0, 1, 1]
    assert run("fetch", "pages", "--archives", tmp_path / "archive") == 0
    payloads = pd.read_parquet(tmp_path / "fetch").payload.map(bytes.decode)
    assert sorted(payloads) == sorted(
        pd.read_parquet(f"{sample_dir}/pages.parquet").html
    )
