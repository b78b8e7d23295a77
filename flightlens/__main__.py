"""CLI entry point. Run ``python -m flightlens COMMAND`` or pass this file to ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from flightlens.models.training import TrainingMethod
from flightlens.plans.analysis import Analysis
from flightlens.plans.bootstrap import bootstrap
from flightlens.plans.deployment import (
    current_models,
    deploy_trees,
    explain_published,
    rescore,
)
from flightlens.plans.layout import rebucket
from flightlens.plans.learning import retrain
from flightlens.plans.older_feeds import load_legacy_feeds
from flightlens.plans.requests import answer_from_warehouse, load_stored_answers
from flightlens.plans.rescoring import refresh_predictions
from flightlens.plans.serving import SERVICE_VIEWS, VIEWS, ServingViews
from flightlens.plans.upkeep import apply_load
from flightlens.plans.warehouse import Warehouse
from flightlens.queries.catalog import QUERIES
from flightlens.session import build_session
from flightlens.sources.files import read_flights_parquet
from flightlens.sources.inputs import InputTables
from flightlens.streaming import cycle, state, windows
from flightlens.streaming.operations import operate
from flightlens.streaming.runner import TriggerConfig

Command = Callable[[SparkSession, argparse.Namespace], None]

_FOLDER_OPTIONS = {
    "--data": "folder with the input tables",
    "--warehouse": "folder of the stored tables",
}
_OUT_HELP = "new folder for the result; else its first rows print"
_BUCKETS_HELP = "buckets a day for features, predictions and status, or 0 for none"

STREAMS = {
    "features": windows.keep_live_features,
    "predictions": windows.keep_live_predictions,
    "status": state.keep_status,
    "snapshots": state.keep_snapshots,
    "trend": state.keep_delay_trend,
    "forecast": state.keep_forecast_hours,
    "movements": state.keep_hourly_movements,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    args.run(spark or build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flightlens", description="Flight-delay analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, folder_flags: Sequence[str] = (*_FOLDER_OPTIONS,)
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in folder_flags:
            subparser.add_argument(flag, required=True, help=_FOLDER_OPTIONS[flag])
        return subparser

    subparser = add_command("bootstrap", _bootstrap)
    subparser.add_argument(
        "--no-clean", action="store_true", help="skip the cleaned training table"
    )
    subparser.add_argument(
        "--flight-files", help="read flights from this tree of Parquet files"
    )
    subparser.add_argument(
        "--weather-files", help="read weather from this CSV file or folder"
    )
    subparser.add_argument("--buckets", type=int, help=_BUCKETS_HELP)

    add_command("rebucket", _rebucket, ["--warehouse"]).add_argument(
        "buckets", type=int, help=_BUCKETS_HELP
    )

    subparser = add_command("load", _load_incremental)
    subparser.add_argument(
        "--flight-files", help="take the load from this tree of Parquet files"
    )

    subparser = add_command("retrain", _retrain)
    subparser.add_argument(
        "--method", choices=get_args(TrainingMethod), default="additive"
    )

    subparser = add_command("deploy", _deploy)
    subparser.add_argument(
        "--metadata", required=True, help="JSON file with inputs and thresholds"
    )
    subparser.add_argument(
        "--groups", help="JSON file that names the group of each input"
    )

    subparser = add_command("score", _score)
    subparser.add_argument(
        "--changed", action="store_true", help="only what is out of date"
    )

    add_command("explain", _explain, ["--warehouse"]).add_argument(
        "--out", help=_OUT_HELP
    )
    add_command("answer", _answer_requests).add_argument("--out", help=_OUT_HELP)
    add_command("older-feeds", _load_legacy_feeds).add_argument(
        "--only", choices=("flights", "weather")
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=["cycle", *STREAMS])
    for subparser in (stream_parser, add_command("operate", _run_live_pipeline)):
        subparser.add_argument(
            "--interval", type=int, default=30, help="minutes between batches"
        )
        subparser.add_argument(
            "--drain", action="store_true", help="stop when nothing is left"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="most files of a feed per batch"
        )

    view_parser = add_command("view", _show_view, ["--warehouse"])
    view_parser.add_argument("name", choices=VIEWS + SERVICE_VIEWS)
    view_parser.add_argument(
        "--date", type=date.fromisoformat, help="only this day, as YYYY-MM-DD"
    )
    view_parser.add_argument(
        "--live", action="store_true", help="list the current windows' flights"
    )

    subparser = add_command("flight", _show_flight, ["--warehouse"])
    subparser.add_argument("number", help="the flight number as the board shows it")
    subparser.add_argument(
        "scheduled", type=datetime.fromisoformat, help="UTC unless it has a zone"
    )

    query_parser = add_command("query", _run_query, ["--data"])
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")

    for subparser in (view_parser, query_parser):
        subparser.add_argument("--out", help=_OUT_HELP)
    return parser


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build features, training tables, predictions and snapshots from the history."""
    warehouse = Warehouse(spark, args.warehouse, buckets=args.buckets)
    bootstrap(
        warehouse, args.data, not args.no_clean, args.flight_files, args.weather_files
    )
    if args.buckets is not None:
        rebucket(warehouse, args.buckets)


def _rebucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the tables that are joined most into buckets, so that their joins need no shuffle."""
    rebucket(Warehouse(spark, args.warehouse), args.buckets)


def _load_incremental(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new or late flights to the stored features without rebuilding them."""
    analysis = Analysis(spark, args.data)
    flights = (
        read_flights_parquet(spark, args.flight_files)
        if args.flight_files
        else analysis.flights
    )
    apply_load(
        Warehouse(spark, args.warehouse),
        flights,
        analysis.flight_weather,
        analysis.daily,
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and publish the three models, and rebuild the predictions with them."""
    features = Analysis(spark, args.data).training_features
    retrain(Warehouse(spark, args.warehouse), features, args.method)


def _deploy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the data folder's trees under a metadata file, and rescore the stored features."""
    trees = InputTables(spark, args.data).read("model_trees")
    deploy_trees(Warehouse(spark, args.warehouse), trees, args.metadata, args.groups)


def _explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the published models' scores of the stored flights among the groups of inputs."""
    _write_or_show(explain_published(Warehouse(spark, args.warehouse)), args.out)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rescore the stored features with the models in service."""
    job = refresh_predictions if args.changed else rescore
    job(Warehouse(spark, args.warehouse), InputTables(spark, args.data))


def _answer_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the data folder's prediction and what-if requests from the stored tables."""
    analysis = Analysis(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    answer_from_warehouse(
        warehouse, analysis.requests, current_models(warehouse, analysis.inputs)
    )
    _write_or_show(load_stored_answers(warehouse, analysis.requests), args.out)


def _load_legacy_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the older flight and weather feeds into their raw and cleaned tables."""
    feeds = {"flights": args.only != "weather", "weather": args.only != "flights"}
    load_legacy_feeds(
        Warehouse(spark, args.warehouse), InputTables(spark, args.data), **feeds
    )


def _run_live_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bootstrap, then keep the same tables current with the live cycle."""
    trigger = TriggerConfig(args.interval, args.drain, args.files_per_batch)
    operate(Warehouse(spark, args.warehouse), args.data, trigger)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep tables current as polls land."""
    trigger = TriggerConfig(args.interval, args.drain, args.files_per_batch)
    warehouse = Warehouse(spark, args.warehouse)
    inputs = InputTables(spark, args.data)
    if args.name == "cycle":
        cycle.refresh(warehouse, inputs, trigger)
    else:
        STREAMS[args.name](warehouse, inputs, trigger).awaitTermination()


def _show_view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read a board or dashboard figures from the stored tables."""
    views = ServingViews(Warehouse(spark, args.warehouse), args.date, args.live)
    _write_or_show(getattr(views, args.name)(), args.out)


def _show_flight(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show one stored flight and its latest status."""
    ServingViews(Warehouse(spark, args.warehouse)).flight(
        args.number, args.scheduled
    ).show(vertical=True)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query over the input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.out)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flightlens").setLevel(logging.INFO)
    main()
