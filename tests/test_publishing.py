"""Tests for publishing the serving table and dashboard extracts."""

import re
import uuid
from dataclasses import replace

import pytest

from ridetide.errors import InputError, MissingColumnsError
from ridetide.plans.reports import DASHBOARD_EXTRACTS, read_extract, refresh_dashboard
from ridetide.queries.analyses import serving_table_publish
from ridetide.schemas import HOURLY_MASTER
from ridetide.sources.serving import (
    attach_serving_table,
    check_constraints,
    publish_serving_table,
)
from ridetide.sources.tables import read_history
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_df,
    get_query_plan,
    make_hourly_row,
    values,
)


@pytest.fixture
def name():
    return f"hours_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def hours(spark):
    """Return a factory that builds a DataFrame with one hourly row per given system ID."""

    def make_hourly_df(*system_ids, **overrides):
        rows = [
            make_hourly_row("2016-03-13 02:00", system_id=system_id, **overrides)
            for system_id in system_ids
        ]
        return make_df(spark, "hourly_history", rows)

    return make_hourly_df


def test_republish_overwrites_catalog_table(spark, hours, name, tmp_path):
    for system_id in 1, 2, 3:
        publish_serving_table(
            hours(system_id, system_id), name, str(tmp_path / "team's tables")
        )
        actual_df = spark.sql(f"SELECT system_id, coco FROM {name} WHERE is_weekend")
        assert values(actual_df) == [(system_id, None)]


def test_publish_does_not_overwrite_unrelated_table_with_same_name(
    spark, hours, name, tmp_path
):
    spark.range(2).write.saveAsTable(name)
    with pytest.raises(InputError, match="exists"):
        publish_serving_table(hours(1), name, str(tmp_path))
    assert values(spark.table(name)) == [0, 1]


def test_constraint_violations_leave_table_unchanged(spark, hours, name, tmp_path):
    location = str(tmp_path / "serving")
    published_df = publish_serving_table(hours(1), name, location)
    with pytest.raises(InputError, match="1 nulls in system_id, 2 nulls in season"):
        publish_serving_table(hours(2, None, season=None), name, location)
    with pytest.raises(MissingColumnsError, match="hour, month"):
        publish_serving_table(hours(2).drop("hour", "month"), name, location)
    with pytest.raises(InputError, match="1 repeated keys"):
        check_constraints(published_df.union(published_df))
    assert values(spark.table(name), "system_id") == [1]


@pytest.mark.parametrize("editions", [1, 2])
def test_invalid_batch_preserves_published_rows_after_catalog_loss(
    spark, hours, name, tmp_path, editions
):
    for system_id in range(1, editions + 1):
        publish_serving_table(hours(system_id), name, str(tmp_path))
    spark.sql(f"DROP TABLE {name}")
    with pytest.raises(InputError, match="not published"):
        publish_serving_table(hours(9, season=None), name, str(tmp_path))
    assert values(spark.table(name), "system_id") == [editions]
    attached_df = attach_serving_table(spark, f"{name}_again", str(tmp_path))
    assert values(attached_df, "system_id") == [editions]


def test_publish_query_reuses_one_table_across_runs(spark, awkward_dir):
    tables_before = {table.name for table in spark.catalog.listTables()}
    for _ in range(2):
        serving_table_publish(spark, awkward_dir)
    assert {table.name for table in spark.catalog.listTables()} == tables_before | {
        "hourly_demand"
    }


def test_refresh_overwrites_extracts_and_reads_prune_partitions(
    spark, hours, awkward_dir, tmp_path
):
    history_df = read_history(spark, awkward_dir)
    refresh_dashboard(hours(3, 9), str(tmp_path))
    refresh_dashboard(history_df, str(tmp_path))
    for dataset, extract in DASHBOARD_EXTRACTS.items():
        extract_df = read_extract(spark, str(tmp_path), dataset, 3)
        assert_same_rows(extract_df, extract.build(history_df.filter("system_id = 3")))
        assert read_extract(spark, str(tmp_path), dataset, 9).isEmpty()
        assert re.search(
            r"PartitionFilters: \[.*system_bucket#\d+ = 3", get_query_plan(extract_df)
        )
