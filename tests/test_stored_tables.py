"""Tests for incremental table writes: idempotency, crash recovery and write amplification."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridetide.errors import InputError
from ridetide.plans.incremental import HourlyCountStore, HourlyStore
from ridetide.sources import stored_table
from ridetide.sources.storage import Location
from ridetide.sources.stored_table import StoredTable
from tests.support import (
    parse_ts,
    make_df,
    count_parquet_rows,
    make_hourly_row,
    trip,
    values,
)

LATER_RUN = "2017-03-01T00:00:00.000000+00:00"


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens a table of IDs partitioned by floor(id / 10)."""
    schema = spark.range(0).schema
    return lambda: StoredTable(spark, str(tmp_path), schema, F.floor(F.col("id") / 10))


def test_append_preserves_existing_files_and_reader_snapshots(spark, open_table):
    open_table().append(spark.range(5, 15))
    snapshot_df = open_table().read()
    partition_files = open_table().read(["0"]).inputFiles()
    open_table().append(spark.range(18, 22))
    assert values(open_table().read()) == [*range(5, 15), *range(18, 22)]
    assert open_table().read(["0"]).inputFiles() == partition_files
    assert values(snapshot_df) == list(range(5, 15))
    assert open_table().unused_folders() == []


def test_compacts_small_layers_and_expires_only_current_run_folders(
    spark, open_table, monkeypatch
):
    monkeypatch.setattr(stored_table, "LAYERS_PER_MERGE", 3)
    open_table().append(spark.range(1))
    table = open_table()
    commits = [table.append(spark.range(n, n + 1)) for n in (1, 2, 3)]
    assert [len(commit.layers["0"]) for commit in commits] == [2, 1, 2]
    assert len(table.expire_own_folders()) == 2
    (previous_run_folder,) = table.unused_folders()
    assert Path(previous_run_folder).exists()
    assert values(open_table().read()) == [0, 1, 2, 3]


def test_large_layer_is_compacted_only_when_other_layers_total_its_size():
    small_layers = {f"batch {n}": 10 for n in range(8)}
    assert stored_table._select_layers_to_compact({"base": 81} | small_layers) == list(
        small_layers
    )
    assert stored_table._select_layers_to_compact({"base": 80} | small_layers) == [
        "base",
        *small_layers,
    ]


@pytest.mark.parametrize("versions", [0, 1, 2, 255, 256, 1000])
def test_restart_finds_last_commit_with_bounded_probes(
    open_table, tmp_path, monkeypatch, versions
):
    (tmp_path / "commits").mkdir()
    for version in range(1, versions + 1):
        (tmp_path / f"commits/{version:010d}.json").write_text(
            f'{{"version": {version}}}'
        )
    original_exists, probes = Location.exists, []
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: probes.append(location) or original_exists(location),
    )
    assert open_table().last_commit().version == versions and len(probes) <= 20


def test_append_skips_replayed_batch_and_rejects_stale_batch(spark, open_table):
    for _ in range(2):
        open_table().append(spark.range(3), batch_id=4)
    assert values(open_table().read()) == [0, 1, 2]
    with pytest.raises(InputError, match="checkpoint"):
        open_table().append(spark.range(3), batch_id=0)


def test_concurrent_writer_cannot_overwrite_commit(spark, open_table, monkeypatch):
    def write_with_concurrent_commit(df):
        open_table().append(spark.range(1))
        return StoredTable._write(table, df)

    table = open_table()
    monkeypatch.setattr(table, "_write", write_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(spark.range(5, 6))
    assert values(open_table().read()) == [0]


@pytest.mark.parametrize("systems", [30, 300])
def test_single_row_batch_write_volume_is_independent_of_table_size(
    spark, tmp_path, systems
):
    def load_batch(file_id, system_ids, **overrides):
        hourly_rows = [
            make_hourly_row("2016-01-01", system_id=n, **overrides) for n in system_ids
        ]
        trip_rows = [
            trip("2017-01-01 08:10", system_id=n, file_id=file_id) for n in system_ids
        ]
        HourlyStore(spark, str(tmp_path / "hours")).upsert(
            make_df(spark, "hourly_history", hourly_rows)
        )
        files_df = make_df(spark, "trip_files", [{"file_id": file_id}])
        HourlyCountStore(spark, str(tmp_path)).merge(
            files_df, make_df(spark, "trips", trip_rows)
        )

    load_batch(1, range(systems))
    count_before = count_parquet_rows(tmp_path)
    load_batch(2, [7], run_generated_at=LATER_RUN)
    # One updated hourly row, one count row and one entry in the merged-files log.
    assert count_parquet_rows(tmp_path) - count_before == 3


def test_files_are_merged_exactly_once_across_failures_and_replays(
    spark, tmp_path, stop_before_commit
):
    trips_df = make_df(
        spark, "trips", [trip("2017-01-01 08:10", file_id=n) for n in (1, 2, 3, 3)]
    )

    def merge_files(*file_ids):
        files_df = make_df(
            spark, "trip_files", [{"file_id": file_id} for file_id in file_ids]
        )
        return HourlyCountStore(spark, str(tmp_path)).merge(files_df, trips_df)

    store = HourlyCountStore(spark, str(tmp_path))
    assert merge_files(2) == 1
    stop_before_commit(tmp_path / "counts")
    with pytest.raises(OSError, match="stopped"):
        merge_files(1, 3)
    assert values(store.merged_files()) == [2]
    assert values(store.read(), "registered_count") == [1]

    assert [merge_files(1, 2, 3, 4), merge_files(1, 3, 4)] == [3, 0]
    assert values(store.merged_files()) == [1, 2, 3, 4]
    assert values(store.read()) == [(1, parse_ts("2017-01-01 08:00"), 0, 4, 3)]


def test_upsert_updates_rows_only_from_newer_runs(spark, tmp_path, stop_before_commit):
    initial_df = make_df(
        spark,
        "hourly_history",
        [make_hourly_row("2016-01-01"), make_hourly_row("2016-02-01")],
    )
    updated_rows = [
        make_hourly_row(f"2016-0{m}-01", temp=None, run_generated_at=LATER_RUN)
        for m in (2, 3)
    ]
    store = HourlyStore(spark, str(tmp_path))
    store.upsert(initial_df)
    stop_before_commit(tmp_path)
    with pytest.raises(OSError, match="stopped"):
        store.upsert(make_df(spark, "hourly_history", updated_rows))
    assert values(store.read()) == values(initial_df)

    store.upsert(make_df(spark, "hourly_history", updated_rows * 2))
    files_before = set(store.read().inputFiles())
    store.upsert(initial_df)
    assert values(store.read(), "month", "temp") == [(1, 12.5), (2, None), (3, None)]
    assert set(store.read().inputFiles()) == files_before


def test_replace_year_fully_overwrites_only_target_year(spark, tmp_path):
    def make_hourly_df(*times):
        return make_df(
            spark, "hourly_history", [make_hourly_row(time) for time in times]
        )

    store = HourlyStore(spark, str(tmp_path))
    store.upsert(make_hourly_df("2016-12-31 23:00", "2017-01-01", "2017-06-01"))
    files_2016 = store.read(2016).inputFiles()
    store.replace_year(2017, make_hourly_df("2017-02-01", "2016-05-05"))
    assert values(store.read(), "hour") == [
        parse_ts("2016-12-31 23:00"),
        parse_ts("2017-02-01"),
    ]
    store.replace_year(2017, make_hourly_df())
    assert store.read(2017).isEmpty()
    assert store.read().inputFiles() == files_2016


def test_initial_load_shuffles_once_and_replace_year_avoids_shuffle(spark, tmp_path):
    def count_shuffles(job_group, action):
        sc = spark.sparkContext
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        action()
        sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        return max(len(job.stageIds) for job in jobs) - 1

    store = HourlyStore(spark, str(tmp_path))
    hourly_df = make_df(
        spark,
        "hourly_history",
        [make_hourly_row("2016-05-05"), make_hourly_row("2017-02-01")],
    )
    assert (
        count_shuffles("first load", lambda: store.upsert(hourly_df.union(hourly_df)))
        == 1
    )
    assert count_shuffles("new year", lambda: store.replace_year(2017, hourly_df)) == 0
    assert values(store.read()) == values(hourly_df)
