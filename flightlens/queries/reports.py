"""Reporting queries: flight boards, dashboard metrics, statistics and the snapshot table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightlens.concurrency import run_concurrently
from flightlens.operators import board, dashboard, quality, statistics, weather
from flightlens.operators.columns import select_columns
from flightlens.operators.snapshots import (
    BOARD_COLUMNS,
    build_flight_snapshots,
    build_window_snapshots,
)
from flightlens.plans.analysis import Analysis
from flightlens.plans.bootstrap import bootstrap
from flightlens.plans.predictions import merge_snapshots, store_predictions
from flightlens.plans.serving import ServingViews
from flightlens.plans.status import update_status
from flightlens.plans.warehouse import Warehouse
from flightlens.schemas import SNAPSHOT_SCHEMA
from flightlens.sources.board import live_board
from flightlens.sources.inputs import InputTables


def bootstrap_run(spark: SparkSession, data_dir: str, clean: bool = True) -> DataFrame:
    """Run the full batch job on an empty warehouse and return the snapshot table."""
    warehouse = Warehouse.scratch(spark)
    bootstrap(warehouse, data_dir, clean)
    return warehouse.snapshots.read().select(*SNAPSHOT_SCHEMA)


def delay_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all flights with their status and prediction and return the snapshot table."""
    warehouse = Warehouse.scratch(spark)
    merge_snapshots(warehouse, Analysis(spark, data_dir).snapshots, grouped=True)
    return warehouse.snapshots.read().select(*SNAPSHOT_SCHEMA)


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live board windows into the historical snapshots and return the result."""
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.snapshots.replace(build_flight_snapshots(data.labelled))
    merge_snapshots(
        warehouse, build_window_snapshots(live_board(data.inputs.read("board_polls")))
    )
    return select_columns(
        warehouse.snapshots.read(),
        *BOARD_COLUMNS,
        in_live_window="last_seen IS NOT NULL",
    )


def hourly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total flights, delayed flights and delay rate per hub, day and local hour."""
    return dashboard.hourly_delay_trend(Analysis(spark, data_dir).snapshots)


def cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed flights per hub, day and cause."""
    return dashboard.cause_breakdown(Analysis(spark, data_dir).snapshots)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total flights, delayed flights and the last update time per hub and day."""
    return dashboard.daily_summary(Analysis(spark, data_dir).snapshots)


def flight_board(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the enriched flight board, optionally filtered to one UTC date."""
    data = Analysis(spark, data_dir)
    return board.flight_board(
        data.predicted, board.far_ends(data.labelled), data.status, day
    )


def stored_flight_board(
    spark: SparkSession, data_dir: str, buckets: int = 8
) -> DataFrame:
    """Serve the enriched flight board from bucketed tables, which join without a shuffle.

    If there are no flights, no features are stored and the board is empty.
    """
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark).with_buckets(buckets)

    def store_features_and_predictions() -> None:
        if warehouse.features.replace(data.features, grouped=True):
            store_predictions(warehouse, warehouse.features.read(), data.models)

    run_concurrently(
        spark,
        store_features_and_predictions,
        lambda: update_status(warehouse, data.inputs.read("status_polls")),
        lambda: warehouse.far_ends.replace(board.far_ends(data.labelled)),
    )
    if not warehouse.features.exists():
        return flight_board(spark, data_dir)
    return ServingViews(warehouse).flight_board()


def recent_flights(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """Return the most recent flights for each hub."""
    return board.recent_flights(Analysis(spark, data_dir).labelled, limit)


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored weather record for each station."""
    latest = weather.current_weather(
        InputTables(spark, data_dir).read("weather_hourly")
    )
    return latest.select(*weather.STATION_HOUR_KEY, *weather.DISPLAY_MEASURES)


def dedup_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate board entries, keeping the most recently loaded version of each."""
    return statistics.dedup_flights(
        Analysis(spark, data_dir).labelled, ["best_utc", "y_delay_min"]
    )


def sample_flights(spark: SparkSession, data_dir: str, size: int = 50_000) -> DataFrame:
    """Return a deterministic uniform sample of the flights."""
    return statistics.sample_flights(Analysis(spark, data_dir).flights, size)


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail delay quantiles per airline and movement."""
    return statistics.compute_delay_quantiles(Analysis(spark, data_dir).labelled)


def distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of aircraft and flight numbers per airline and month."""
    return statistics.estimate_distinct_aircraft(Analysis(spark, data_dir).labelled)


def airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hub's airlines by monthly punctuality."""
    return statistics.airline_punctuality(Analysis(spark, data_dir).labelled)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per hub, whether the feature build retains every flight and its join match rates."""
    data = Analysis(spark, data_dir)
    return quality.join_coverage(data.flights, data.features)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each board timestamp column per hub."""
    return quality.column_completeness(Analysis(spark, data_dir).flights)
