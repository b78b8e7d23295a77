"""Streaming queries that each merge a single feed into a current-state table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightlens.operators.congestion import hourly_movements
from flightlens.operators.dashboard import compute_active_hour_trend
from flightlens.operators.keyed import LATEST_POLL_ORDER, first_per_key, upsert
from flightlens.operators.labels import label_flights
from flightlens.operators.snapshots import build_board_snapshots, fold_sightings
from flightlens.operators.weather import STATION_HOUR_KEY, get_latest_forecast_hours
from flightlens.plans.predictions import merge_snapshots
from flightlens.plans.reporting import log_report
from flightlens.plans.status import update_status
from flightlens.plans.warehouse import Warehouse
from flightlens.sources.board import flatten_board
from flightlens.sources.forecast import flatten_forecast
from flightlens.sources.inputs import InputTables
from flightlens.sources.scratch import cached
from flightlens.streaming.runner import HALF_HOURLY_TRIGGER, TriggerConfig, start_stream


def keep_status(
    warehouse: Warehouse,
    inputs: InputTables,
    trigger: TriggerConfig = HALF_HOURLY_TRIGGER,
) -> StreamingQuery:
    """Upsert the latest status for each flight number and date into ``warehouse.status``."""

    def process_batch(batch: DataFrame, _: int) -> None:
        update_status(warehouse, batch)

    polls = inputs.stream("status_polls", trigger.files_per_batch)
    return start_stream(warehouse, "status", polls, process_batch, trigger)


def keep_snapshots(
    warehouse: Warehouse,
    inputs: InputTables,
    trigger: TriggerConfig = HALF_HOURLY_TRIGGER,
) -> StreamingQuery:
    """Merge overlapping board windows into ``warehouse.snapshots``, using only board data."""

    def process_batch(batch: DataFrame, _: int) -> None:
        merge_snapshots(
            warehouse, build_board_snapshots(flatten_board(batch)), fold_sightings
        )

    polls = inputs.stream("board_polls", trigger.files_per_batch)
    return start_stream(warehouse, "snapshots", polls, process_batch, trigger)


def keep_delay_trend(
    warehouse: Warehouse,
    inputs: InputTables,
    trigger: TriggerConfig = HALF_HOURLY_TRIGGER,
) -> StreamingQuery:
    """Merge snapshots as ``keep_snapshots`` does, and update ``warehouse.delay_trend`` from them.

    A later poll can retract a delay, so the days that a batch touches are fully recomputed.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(build_board_snapshots(flatten_board(batch))) as snapshots:
            days = warehouse.snapshots.days_of(snapshots)
            warehouse.snapshots.merge(snapshots, fold_sightings)
        trend = compute_active_hour_trend(warehouse.snapshots.read(days))
        log_report("delay trend", rows=warehouse.delay_trend.replace_days(trend))

    polls = inputs.stream("board_polls", trigger.files_per_batch)
    return start_stream(warehouse, "delay_trend", polls, process_batch, trigger)


def keep_forecast_hours(
    warehouse: Warehouse,
    inputs: InputTables,
    trigger: TriggerConfig = HALF_HOURLY_TRIGGER,
) -> StreamingQuery:
    """Upsert the latest forecast for each station and hour into ``warehouse.forecast_hours``."""

    def merge_latest(existing: DataFrame, batch: DataFrame) -> DataFrame:
        return first_per_key(
            existing.unionByName(batch), STATION_HOUR_KEY, LATEST_POLL_ORDER
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(
            get_latest_forecast_hours(flatten_forecast(batch))
        ) as hourly_forecasts:
            log_report(
                "forecast hours",
                rows=warehouse.forecast_hours.merge(hourly_forecasts, merge_latest),
            )

    polls = inputs.stream("forecast_polls", trigger.files_per_batch)
    return start_stream(warehouse, "forecast_hours", polls, process_batch, trigger)


def keep_hourly_movements(
    warehouse: Warehouse,
    inputs: InputTables,
    trigger: TriggerConfig = HALF_HOURLY_TRIGGER,
) -> StreamingQuery:
    """Upsert each hub's hourly departure and arrival counts into ``warehouse.movements``.

    Spark's state store holds the counts. Each batch contains the new totals for the hours that
    changed rather than increments, so the write is idempotent.
    """
    upsert_totals = partial(upsert, keys=("airport_iata", "hour_utc"))

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch) as totals:
            log_report(
                "hourly movements",
                rows=warehouse.movements.merge(totals, upsert_totals),
            )

    counts = hourly_movements(
        label_flights(inputs.stream("flights", trigger.files_per_batch))
    )
    return start_stream(warehouse, "hourly_movements", counts, process_batch, trigger)
