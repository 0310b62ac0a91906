"""Tests that streaming output matches batch results across micro-batches, failures and restarts."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ridetide.queries.sql import duckdb_sql
from ridetide.sources.tables import read_table, stream_table, table_path
from ridetide.streaming.demand import live_demand_with_weather
from ridetide.streaming.trips import live_hourly_counts, live_rider_alerts
from ridetide.streaming.weather import live_filled_weather, live_first_reports
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    get_query_plan,
    make_weather_report,
    count_parquet_rows,
    run_sql,
    trip,
    values,
)

NUM_BATCHES = 3


class StreamSimulator:
    """Simulate file streams by copying source tables into an input directory in batches."""

    def __init__(self, spark, source_dir: str, data_dir: Path):
        self.spark = spark
        self.source_dir = source_dir
        self.data_dir = str(data_dir)

    def deliver(self, table_name: str, *batch_indices: int) -> None:
        table = pq.read_table(table_path(self.source_dir, table_name))
        for batch_index in batch_indices:
            self.deliver_rows(table_name, table[batch_index::NUM_BATCHES])

    def deliver_rows(self, table_name: str, arrow_table) -> None:
        table_dir = self._folder(table_name)
        pq.write_table(arrow_table, table_dir / ".arriving")
        (table_dir / ".arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )

    def stream(self, table_name: str):
        self._folder(table_name)
        return stream_table(self.spark, self.data_dir, table_name, files_per_batch=1)

    def _folder(self, table_name: str) -> Path:
        table_dir = Path(table_path(self.data_dir, table_name))
        table_dir.mkdir(parents=True, exist_ok=True)
        return table_dir


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path):
    return StreamSimulator(spark, awkward_dir, tmp_path / "arrivals")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "live")


@pytest.mark.parametrize(
    ("statement", "name", "build"),
    [
        ("hourly_rider_counts", "trips", live_hourly_counts),
        ("unmapped_rider_shares", "trips", live_rider_alerts),
        ("standing_reports", "weather_reports", live_first_reports),
        (
            "interpolated_weather",
            "weather_reports",
            partial(live_filled_weather, year=2017),
        ),
    ],
)
def test_restart_after_failure_does_not_lose_or_duplicate_rows(
    arrivals, folder, stop_before_commit, statement, name, build
):
    arrivals.deliver(name, 2)
    snapshot_df = build(arrivals.stream(name), folder).catch_up()

    arrivals.deliver(name, 0, 1)
    stop_before_commit(folder)
    live_table = build(arrivals.stream(name), folder)
    with pytest.raises(StreamingQueryException, match="stopped"):
        live_table.catch_up()
    assert_same_rows(live_table.read(), snapshot_df)

    expected = run_sql(duckdb_sql(statement), arrivals.source_dir)
    assert_same_rows(build(arrivals.stream(name), folder).catch_up(), expected)


def test_batch_committed_but_not_checkpointed_is_applied_once(arrivals, folder):
    live_table = live_hourly_counts(arrivals.stream("trips"), folder)

    def apply_then_fail(batch_df, batch_id):
        live_table.apply_batch(batch_df, batch_id)
        raise OSError("stopped after the commit")

    arrivals.deliver("trips", *range(NUM_BATCHES))
    with pytest.raises(StreamingQueryException, match="stopped"):
        replace(live_table, apply_batch=apply_then_fail).catch_up()
    expected = run_sql(duckdb_sql("hourly_rider_counts"), arrivals.source_dir)
    assert_same_rows(live_table.catch_up(), expected)


@pytest.mark.parametrize(
    "order", [("trips", "weather_reports"), ("weather_reports", "trips")]
)
def test_stream_join_is_independent_of_arrival_order(
    spark, arrivals, folder, stop_before_commit, order
):
    def catch_up():
        streams = arrivals.stream("trips"), arrivals.stream("weather_reports")
        systems_df = read_table(spark, arrivals.source_dir, "systems")
        return live_demand_with_weather(*streams, systems_df, folder, 2017).catch_up()

    arrivals.deliver(order[0], *range(NUM_BATCHES))
    assert catch_up().filter("has_report").isEmpty()
    arrivals.deliver(order[1], 0, 1)
    catch_up()
    arrivals.deliver(order[1], 2)
    stop_before_commit(folder)
    with pytest.raises(StreamingQueryException, match="stopped"):
        catch_up()
    expected = run_sql(duckdb_sql("demand_with_observed_weather"), arrivals.source_dir)
    assert_same_rows(catch_up(), expected)


def test_late_report_updates_adjacent_hours_in_running_stream(arrivals, folder):
    live_table = live_filled_weather(arrivals.stream("weather_reports"), folder, 2017)

    def ingest_and_read_first_hours(*reports):
        arrivals.deliver_rows(
            "weather_reports", make_arrow_table("weather_reports", list(reports))
        )
        query.processAllAvailable()
        rows = values(live_table.read(), "hour", "rhum", "weather_quality_flag")
        return [row[1:] for row in rows[:5]]

    query = live_table.start("100 milliseconds")
    try:
        null_wind_reports = (
            make_weather_report(f"2017-01-01 0{n}:52", humidity=str(n), mph=None)
            for n in (0, 4)
        )
        assert ingest_and_read_first_hours(*null_wind_reports) == [
            (humidity, 3) for humidity in range(5)
        ]
        late_report = make_weather_report("2017-01-01 02:52", humidity="20")
        assert ingest_and_read_first_hours(late_report) == [
            (0, 1),
            (10, 1),
            (20, 0),
            (12, 1),
            (4, 1),
        ]
    finally:
        query.stop()


@pytest.mark.parametrize("size", [3, 30])
def test_single_row_batch_write_volume_is_independent_of_table_size(
    spark, arrivals, folder, size
):
    systems_df = make_df(
        spark, "systems", [{"system_id": n, "station_id": n} for n in range(size)]
    )
    trip_stream = arrivals.stream("trips")
    report_stream = arrivals.stream("weather_reports")
    table_builders = {
        "counts": partial(live_hourly_counts, trip_stream),
        "alerts": partial(live_rider_alerts, trip_stream),
        "reports": partial(live_first_reports, report_stream),
        "weather": partial(live_filled_weather, report_stream, year=2017),
        "demand": partial(
            live_demand_with_weather, trip_stream, report_stream, systems_df, year=2017
        ),
    }

    def ingest_and_count_rows(ids) -> dict[str, int]:
        trip_rows = [trip("2017-01-01 08:10", system_id=n, file_id=n) for n in ids]
        report_rows = [
            make_weather_report("2017-01-01 08:52", station_id=n) for n in ids
        ]
        for name, rows in {"trips": trip_rows, "weather_reports": report_rows}.items():
            arrivals.deliver_rows(name, make_arrow_table(name, rows))
        for name, build in table_builders.items():
            build(f"{folder}/{name}").catch_up()
        return {name: count_parquet_rows(f"{folder}/{name}") for name in table_builders}

    counts_before = ingest_and_count_rows(range(size))
    counts_after = ingest_and_count_rows([1])
    rows_written = {
        name: counts_after[name] - counts_before[name] for name in table_builders
    }
    assert rows_written == {
        "counts": 1,
        "alerts": 1,
        "reports": 1,
        "weather": 1 + 8760,
        "demand": 1,
    }

    first_reports_table = live_first_reports(
        report_stream, f"{folder}/weather/standing_reports"
    ).table
    station_df = first_reports_table.read_for(systems_df.filter("station_id = 1"))
    assert len(
        station_df.inputFiles()
    ) == 2 and "LessThanOrEqual(station_id,1)" in get_query_plan(station_df)
