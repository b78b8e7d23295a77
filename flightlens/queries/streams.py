"""Queries that run the streaming jobs over all available input and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.models.scoring import PREDICTION_COLUMNS
from flightlens.operators.congestion import (
    AIRLINE_CONGESTION_COLUMNS,
    HUB_CONGESTION_COLUMNS,
)
from flightlens.operators.history import HISTORY_COLUMNS
from flightlens.operators.snapshots import BOARD_COLUMNS
from flightlens.operators.weather import SIDES, weather_feature_columns
from flightlens.plans.analysis import Analysis
from flightlens.plans.predictions import store_predictions
from flightlens.plans.serving import ServingViews
from flightlens.plans.warehouse import Warehouse
from flightlens.schemas import SNAPSHOT_SCHEMA
from flightlens.sources.inputs import InputTables
from flightlens.streaming import cycle, state, windows
from flightlens.streaming.operations import operate
from flightlens.streaming.runner import DRAIN_TRIGGER, TriggerConfig


def stream_latest_status(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig = DRAIN_TRIGGER
) -> DataFrame:
    """Return the latest status for each flight number and date."""
    warehouse = Warehouse.scratch(spark)
    state.keep_status(
        warehouse, InputTables(spark, data_dir), trigger
    ).awaitTermination()
    return warehouse.status.read().drop("poll_id")


def stream_snapshots(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig = DRAIN_TRIGGER
) -> DataFrame:
    """Return one current row per flight, merged from overlapping board windows."""
    warehouse = Warehouse.scratch(spark)
    state.keep_snapshots(
        warehouse, InputTables(spark, data_dir), trigger
    ).awaitTermination()
    return warehouse.snapshots.read().select(*BOARD_COLUMNS, "last_updated_utc")


def stream_delay_trend(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig = DRAIN_TRIGGER
) -> DataFrame:
    """Return the hourly delay trend, including all corrections from later board polls."""
    warehouse = Warehouse.scratch(spark)
    state.keep_delay_trend(
        warehouse, InputTables(spark, data_dir), trigger
    ).awaitTermination()
    return warehouse.delay_trend.read()


def stream_forecast_upsert(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig = DRAIN_TRIGGER
) -> DataFrame:
    """Return the latest forecast for each station and hour covered by any poll."""
    warehouse = Warehouse.scratch(spark)
    state.keep_forecast_hours(
        warehouse, InputTables(spark, data_dir), trigger
    ).awaitTermination()
    return warehouse.forecast_hours.read()


def stream_hourly_movements(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig = DRAIN_TRIGGER
) -> DataFrame:
    """Return departure and arrival counts per hub and hour."""
    warehouse = Warehouse.scratch(spark)
    state.keep_hourly_movements(
        warehouse, InputTables(spark, data_dir), trigger
    ).awaitTermination()
    return warehouse.movements.read()


def stream_refresh_features(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig = DRAIN_TRIGGER
) -> DataFrame:
    """Return the main features for each hub's latest board window."""
    warehouse = Warehouse.scratch(spark)
    windows.keep_live_features(
        warehouse, InputTables(spark, data_dir), trigger
    ).awaitTermination()
    return warehouse.live_features.read().select(
        "poll_id",
        "entry_no",
        "movement",
        "airport_iata",
        "number_raw",
        "aircraft_modes",
        "other_airport_icao",
        "sched_utc",
        "ref_hour_utc",
        "y_delay_min",
        "prev_delay_min",
        "prev_delay_min_safe",
        *weather_feature_columns("precipitation", "wind_speed_10m"),
        *HUB_CONGESTION_COLUMNS,
        *AIRLINE_CONGESTION_COLUMNS,
        *HISTORY_COLUMNS,
        *(f"{side}_{flag}" for side in SIDES for flag in ("wind_strong", "precip_any")),
        "sched_hour_utc",
    )


def stream_predictions(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig = DRAIN_TRIGGER
) -> DataFrame:
    """Return the predictions for each hub's latest board window."""
    warehouse = Warehouse.scratch(spark)
    windows.keep_live_predictions(
        warehouse, InputTables(spark, data_dir), trigger
    ).awaitTermination()
    return warehouse.live_predictions.read().select(
        *windows.LIVE_ENTRY_COLUMNS, *PREDICTION_COLUMNS, "ml_cause"
    )


def live_refresh_cycle(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig = DRAIN_TRIGGER
) -> DataFrame:
    """Store batch predictions, run the live refresh cycle and return the snapshot table."""
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_predictions(warehouse, data.features, data.models)
    cycle.refresh(warehouse, data.inputs, trigger)
    return warehouse.snapshots.read().select(*SNAPSHOT_SCHEMA)


def operations_dashboard(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig = DRAIN_TRIGGER
) -> DataFrame:
    """Return the serving view of flights, delays, top cause and current weather per hub and day.

    Runs the batch job and then the live cycle against one warehouse, and reads only from it.
    """
    warehouse = Warehouse.scratch(spark)
    operate(warehouse, data_dir, trigger)
    return ServingViews(warehouse).daily_overview()
