"""Streams that rebuild a hub's features and predictions whenever its board or forecast changes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightlens.concurrency import run_concurrently
from flightlens.models.scoring import PREDICTION_COLUMNS, DelayModels, predict_flights
from flightlens.operators.columns import with_columns
from flightlens.operators.features import build_features
from flightlens.operators.keyed import replace_hubs, semi_join
from flightlens.operators.weather import FlightWeather
from flightlens.plans.deployment import current_models
from flightlens.plans.ingest import refresh_live_board, refresh_live_forecast
from flightlens.plans.reporting import log_report
from flightlens.plans.warehouse import Warehouse
from flightlens.sources.board import live_board
from flightlens.sources.forecast import live_forecast
from flightlens.sources.inputs import InputTables
from flightlens.sources.scratch import cached
from flightlens.streaming.runner import (
    HALF_HOURLY_TRIGGER,
    TriggerConfig,
    get_feed_polls,
    start_stream,
    stream_feeds,
)

LIVE_ENTRY_COLUMNS = ("airport_iata", "entry_no", "poll_id", "number_raw", "sched_utc")


def entries_to_flights(entries: DataFrame) -> DataFrame:
    """Convert live entries to flights, using the board position as an ID unique within each hub."""
    return with_columns(entries, flight_id="bigint(entry_no)").drop("fetched_at")


def keep_live_features(
    warehouse: Warehouse,
    inputs: InputTables,
    trigger: TriggerConfig = HALF_HOURLY_TRIGGER,
) -> StreamingQuery:
    """Maintain ``warehouse.live_features``, using only each hub's own board window and forecast."""

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(_refresh_windows(warehouse, batch)) as entries:
            features = _features(warehouse, entries)
            log_report(
                "live features",
                rows=warehouse.live_features.merge(features, replace_hubs),
            )

    return start_stream(
        warehouse,
        "live_features",
        _stream_boards_and_forecasts(inputs, trigger),
        process_batch,
        trigger,
    )


def keep_live_predictions(
    warehouse: Warehouse,
    inputs: InputTables,
    trigger: TriggerConfig = HALF_HOURLY_TRIGGER,
    models: DelayModels | None = None,
) -> StreamingQuery:
    """Maintain ``warehouse.live_predictions`` by scoring live features without storing them.

    If ``models`` is omitted, each batch is scored with the models deployed at that time.
    """
    if models is None:
        # Fail fast on a missing model instead of failing in the first batch.
        current_models(warehouse, inputs)

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(_refresh_windows(warehouse, batch)) as entries:
            active_models = models or current_models(warehouse, inputs)
            predictions = predict_flights(
                _features(warehouse, entries), active_models
            ).select(
                *LIVE_ENTRY_COLUMNS, *PREDICTION_COLUMNS, "ml_cause", "cause_scores"
            )
            log_report(
                "live predictions",
                rows=warehouse.live_predictions.merge(predictions, replace_hubs),
            )

    return start_stream(
        warehouse,
        "live_predictions",
        _stream_boards_and_forecasts(inputs, trigger),
        process_batch,
        trigger,
    )


def _stream_boards_and_forecasts(
    inputs: InputTables, trigger: TriggerConfig
) -> DataFrame:
    return stream_feeds(inputs, ("board_polls", "forecast_polls"), trigger)


def _refresh_windows(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Store the batch's boards and forecasts, and return the live entries of the affected hubs."""
    run_concurrently(
        warehouse.spark,
        lambda: refresh_live_forecast(
            warehouse, live_forecast(get_feed_polls(batch, "forecast_polls"))
        ),
        lambda: refresh_live_board(
            warehouse, live_board(get_feed_polls(batch, "board_polls"))
        ),
    )
    return semi_join(warehouse.live_flights.read(), batch, "airport_iata")


def _features(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    weather = FlightWeather.from_forecast(warehouse.live_forecast.read())
    return build_features(entries_to_flights(entries), weather, hub_by_hub=True).drop(
        "flight_id"
    )
