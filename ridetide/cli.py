"""Hourly demand analytics CLI for cycle-hire systems, with one subcommand per job."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridetide.errors import InputError, StageError
from ridetide.models.baseline import BASELINE_NAME
from ridetide.models.forest import ForestSettings
from ridetide.models.scoring import DemandModels
from ridetide.models.splits import FOLDS, TEST_SHARE
from ridetide.plans import reports
from ridetide.plans.etl import (
    PreparedYear,
    RawInputs,
    run_csv_export,
    run_etl,
    run_quality_check,
    run_weather_cleaning,
)
from ridetide.plans.folder_ingest import run_folder_ingest, run_harmonization
from ridetide.plans.full_run import STAGES, run_stages
from ridetide.plans.incremental import HourlyCountStore, HourlyStore
from ridetide.plans.training import run_training
from ridetide.queries.catalog import all_queries
from ridetide.schemas import DEFAULT_YEAR, SCORE_REQUESTS
from ridetide.sources.database import LOAD_MODES, DatabaseTable
from ridetide.sources.drop_folders import DropFolders
from ridetide.sources.files import write_parquet
from ridetide.sources.serving import publish_serving_table
from ridetide.sources.tables import (
    read_hourly_table,
    read_path,
    read_table,
    stream_table,
)
from ridetide.sources.weather_files import read_weather_reports
from ridetide.streaming.demand import live_demand_with_weather
from ridetide.streaming.requests import live_request_scores
from ridetide.streaming.trips import live_hourly_counts, live_rider_alerts
from ridetide.streaming.weather import live_filled_weather, live_first_reports

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]

LIVE_TABLES = ("counts", "alerts", "reports", "weather", "demand", "scores")

OPTIONS = {
    "--input": {"required": True, "help": "the input: a .parquet path, or else CSV"},
    "--output": {"required": True, "help": "the folder for the results"},
    "--year": {"type": int, "default": DEFAULT_YEAR, "help": "the year to build"},
    "--data-dir": {"help": "a folder with the input tables as <name>.parquet"},
    "--trip-dir": {
        "help": "instead of --data-dir: one system's folder of trip CSV files"
    },
    "--weather-csv": {
        "help": "with --trip-dir: the weather export of that system's station"
    },
    "--drop-root": {
        "required": True,
        "help": "a folder with one subfolder per system id",
    },
    "--system-id": {
        "type": int,
        "help": "the system, if the hourly table does not name it",
    },
    "--station-id": {
        "type": int,
        "help": "the station, if the export does not name it",
    },
    "--models": {"help": "the models folder that training wrote"},
    "--compress": {"action": "store_true", "help": "gzip the hourly CSV tables"},
    "--load-db": {
        "action": "store_true",
        "help": "also load the hourly table into a database",
    },
    "--db-url": {
        "help": "a postgresql:// or jdbc: address; by default that in DATABASE_URL"
    },
    "--table-name": {
        "default": DatabaseTable.name,
        "help": "the table to load or publish",
    },
    "--if-exists": {
        "choices": LOAD_MODES,
        "default": "replace",
        "help": "if the table exists",
    },
    "--test-share": {
        "type": float,
        "default": TEST_SHARE,
        "help": "the hours to hold out",
    },
    "--folds": {
        "type": int,
        "default": FOLDS,
        "help": "the number of validation folds",
    },
    "--seed": {
        "type": int,
        "default": ForestSettings.seed,
        "help": "the forest's seed",
    },
    "--trees": {
        "type": int,
        "default": ForestSettings.trees,
        "help": "the number of trees",
    },
    "--max-depth": {
        "type": int,
        "default": ForestSettings.max_depth,
        "help": "their depth",
    },
    "--bins": {
        "type": int,
        "default": ForestSettings.bins,
        "help": "the ranges of each feature",
    },
    "--stages": {
        "nargs": "+",
        "choices": STAGES,
        "default": STAGES,
        "help": "the stages to run",
    },
    "--live-table": {
        "required": True,
        "choices": LIVE_TABLES,
        "help": "the table to keep",
    },
    "--name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--every": {
        "help": "keep running at this interval, like '1 minute'; else catch up and stop"
    },
}
RAW_OPTIONS = ("--data-dir", "--trip-dir", "--weather-csv", "--year")
HOURLY_OPTIONS = ("--input", "--system-id")
DATABASE_OPTIONS = ("--db-url", "--table-name", "--if-exists")
ETL_OPTIONS = (*RAW_OPTIONS, "--output", "--compress", "--load-db", *DATABASE_OPTIONS)
FOREST_OPTIONS = ("--seed", "--trees", "--max-depth", "--bins")

COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}

log = logging.getLogger("ridetide")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.job(SparkSession.builder.appName("ridetide").getOrCreate(), args)
    except (InputError, StageError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridetide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[name] = (job, options)
        return job

    return register


@_register_command("run", *ETL_OPTIONS, "--stages", *FOREST_OPTIONS)
def _run_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Run the ETL, exploration and training stages, stopping at the first failure."""
    db_table = _get_database_table(args) if args.load_db else None
    read_raw = partial(_read_raw_inputs, spark, args)
    run_stages(
        spark,
        read_raw,
        args.year,
        args.output,
        stages=args.stages,
        database=db_table,
        load_mode=args.if_exists,
        settings=_get_forest_settings(args),
        compress=args.compress,
    )


@_register_command("etl", *ETL_OPTIONS)
def _run_etl(spark: SparkSession, args: Arguments) -> None:
    """Build the hourly table, audit and quality report from raw trips and weather reports."""
    db_table = _get_database_table(args) if args.load_db else None
    raw_inputs = _read_raw_inputs(spark, args)
    run_etl(
        raw_inputs,
        args.year,
        args.output,
        db_table,
        args.if_exists,
        compress=args.compress,
    )


@_register_command("ingest", "--drop-root", "--output")
def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Validate the trip files in each system's drop folder and compute hourly ride counts."""
    run_folder_ingest(DropFolders.under(spark, args.drop_root), args.output)


@_register_command("harmonize", "--drop-root", "--output")
def _run_harmonize(spark: SparkSession, args: Arguments) -> None:
    """Load trip files with different schemas into a single table."""
    run_harmonization(DropFolders.under(spark, args.drop_root), args.output)


@_register_command("weather", "--input", "--station-id", "--year", "--output")
def _run_weather(spark: SparkSession, args: Arguments) -> None:
    """Convert weather reports into a gap-filled hourly time series for each station."""
    raw_reports_df = read_weather_reports(spark, args.input, args.station_id)
    run_weather_cleaning(raw_reports_df, args.year, args.output)


@_register_command("quality", *HOURLY_OPTIONS, "--output")
def _run_quality(spark: SparkSession, args: Arguments) -> None:
    """Write a pass/warn data quality report for each system and year in an hourly table."""
    run_quality_check(_read_hourly_input(spark, args), args.output)


@_register_command("explore", *HOURLY_OPTIONS, "--output")
def _run_explore(spark: SparkSession, args: Arguments) -> None:
    """Write the eleven summary tables for an hourly table."""
    reports.run_exploration(_read_hourly_input(spark, args), args.output)


@_register_command("chart-data", *HOURLY_OPTIONS, "--output")
def _run_chart_data(spark: SparkSession, args: Arguments) -> None:
    """Write histogram, density curve, box plot and trend line data for an hourly table."""
    reports.run_chart_data(_read_hourly_input(spark, args), args.output)


@_register_command("analyse", *HOURLY_OPTIONS, "--table-name", "--output")
def _run_analyse(spark: SparkSession, args: Arguments) -> None:
    """Publish the serving table and write the eight standard analyses for every system."""
    location = f"{args.output}/serving_table"
    serving_df = publish_serving_table(
        _read_hourly_input(spark, args), args.table_name, location
    )
    reports.run_analyses(serving_df, args.output)


@_register_command("dashboard", *HOURLY_OPTIONS, "--output")
def _run_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the four dashboard datasets for each system."""
    reports.refresh_dashboard(_read_hourly_input(spark, args), args.output)


@_register_command(
    "train", *HOURLY_OPTIONS, "--output", "--test-share", "--folds", *FOREST_OPTIONS
)
def _run_train(spark: SparkSession, args: Arguments) -> None:
    """Train, cross-validate, compare and save the linear baseline and the random forest."""
    hourly_df = _read_hourly_input(spark, args)
    run_training(
        hourly_df, args.output, args.test_share, args.folds, _get_forest_settings(args)
    )


@_register_command("score", "--models", "--input", "--output")
def _run_score(spark: SparkSession, args: Arguments) -> None:
    """Score a feature table with both saved models."""
    models = DemandModels.load(spark, _get_required_arg(args, "models"))
    predictions_df = models.answer(read_path(spark, args.input, SCORE_REQUESTS))
    write_parquet(predictions_df, f"{args.output}/predictions")


@_register_command("export", *HOURLY_OPTIONS, "--output")
def _run_export(spark: SparkSession, args: Arguments) -> None:
    """Export an hourly table as CSV, with control totals for downstream reconciliation."""
    run_csv_export(_read_hourly_input(spark, args), args.output)


@_register_command("load-db", *HOURLY_OPTIONS, *DATABASE_OPTIONS)
def _run_load_database(spark: SparkSession, args: Arguments) -> None:
    """Load an hourly table into a relational database."""
    _get_database_table(args).load(_read_hourly_input(spark, args), args.if_exists)


@_register_command("merge-files", "--data-dir", "--output")
def _run_merge_files(spark: SparkSession, args: Arguments) -> None:
    """Merge trip files added since the last run into the stored hourly counts."""
    read_input = partial(read_table, spark, _get_required_arg(args, "data_dir"))
    HourlyCountStore(spark, args.output).merge(
        read_input("trip_files"), read_input("trips")
    )


@_register_command("upsert", *HOURLY_OPTIONS, "--output")
def _run_upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert hourly rows from a later run into the stored multi-year table."""
    HourlyStore(spark, args.output).upsert(_read_hourly_input(spark, args))


@_register_command("backfill", *RAW_OPTIONS, "--output")
def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill one year from raw data, replacing that year in the stored multi-year table."""
    prepared = PreparedYear.of(_read_raw_inputs(spark, args), args.year)
    prepared.require_a_system()
    HourlyStore(spark, args.output).replace_year(args.year, prepared.master())


@_register_command(
    "stream", "--live-table", "--data-dir", "--output", "--year", "--models", "--every"
)
def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Update a live table by streaming new files from the input tables."""
    data_dir = _get_required_arg(args, "data_dir")
    output_dir = args.output
    year = args.year
    read_stream = partial(stream_table, spark, data_dir)
    match args.live_table:
        case "counts":
            live_table = live_hourly_counts(read_stream("trips"), output_dir)
        case "alerts":
            live_table = live_rider_alerts(read_stream("trips"), output_dir)
        case "reports":
            live_table = live_first_reports(read_stream("weather_reports"), output_dir)
        case "weather":
            live_table = live_filled_weather(
                read_stream("weather_reports"), output_dir, year
            )
        case "demand":
            streams = read_stream("trips"), read_stream("weather_reports")
            systems_df = read_table(spark, data_dir, "systems")
            live_table = live_demand_with_weather(
                *streams, systems_df, output_dir, year
            )
        case _:
            model_path = f"{_get_required_arg(args, 'models')}/{BASELINE_NAME}"
            live_table = live_request_scores(
                read_stream("score_requests"), model_path, output_dir
            )
    if args.every:
        live_table.start(args.every).awaitTermination()
    else:
        live_table.catch_up()


@_register_command("query", "--name", "--data-dir", "--year", "--output")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data directory and write the result as Parquet."""
    query = all_queries()[args.name]
    query_kwargs = (
        {"year": args.year} if "year" in inspect.signature(query).parameters else {}
    )
    result_df = query(spark, _get_required_arg(args, "data_dir"), **query_kwargs)
    write_parquet(result_df, f"{args.output}/{args.name}")


def _get_required_arg(args: Arguments, name: str) -> str:
    if value := getattr(args, name):
        return value
    raise InputError(f"--{name.replace('_', '-')} is required here")


def _read_raw_inputs(spark: SparkSession, args: Arguments) -> RawInputs:
    if args.trip_dir:
        return RawInputs.from_files(
            spark, args.trip_dir, _get_required_arg(args, "weather_csv")
        )
    return RawInputs.from_tables(spark, _get_required_arg(args, "data_dir"))


def _read_hourly_input(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_hourly_table(spark, args.input, args.system_id)


def _get_database_table(args: Arguments) -> DatabaseTable:
    return DatabaseTable(args.db_url or os.environ.get("DATABASE_URL"), args.table_name)


def _get_forest_settings(args: Arguments) -> ForestSettings:
    return ForestSettings(args.trees, args.max_depth, args.seed, args.bins)
