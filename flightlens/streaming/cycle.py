"""The live refresh cycle: update weather, flights, features and status, then snapshots and the log.

A snapshot is a point-in-time view of a flight as of its last sighting on a board. Each feed is
stored as a history table, and a snapshot is recomputed whenever a poll arrives that was fetched at
or before that sighting. The result is therefore independent of batch size, arrival order, duplicate
polls and retries. Flights are not rescored: predictions come from the last batch run. Each cycle
deletes its scratch data and the table data superseded by earlier cycles, so storage grows only with
the history.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from flightlens.concurrency import run_concurrently
from flightlens.functions.times import utc_date
from flightlens.operators import run_log, sightings
from flightlens.operators.columns import with_columns, select_columns
from flightlens.operators.features import base_features, full_features
from flightlens.operators.keyed import get_latest_poll_rows, replace_rows
from flightlens.operators.snapshots import (
    fold_sightings,
    merge_sighted_flights,
    merge_board_entries,
    to_snapshot_rows,
)
from flightlens.operators.status import newest_status
from flightlens.operators.weather import FlightWeather
from flightlens.plans.ingest import refresh_live_board, refresh_live_forecast
from flightlens.plans.predictions import merge_snapshots
from flightlens.plans.reporting import (
    Report,
    run_optional_step,
    get_step_errors,
    log_report,
    require_success,
    collect_metrics,
)
from flightlens.plans.status import merge_status
from flightlens.plans.warehouse import Warehouse
from flightlens.sources.board import flatten_board
from flightlens.sources.forecast import flatten_forecast
from flightlens.sources.inputs import InputTables
from flightlens.sources.retention import bounded_storage
from flightlens.sources.scratch import cached
from flightlens.sources.status import flatten_status
from flightlens.streaming import logbook
from flightlens.streaming.runner import (
    DRAIN_TRIGGER,
    HALF_HOURLY_TRIGGER,
    TriggerConfig,
    get_feed_polls,
    start_stream,
    stream_feeds,
)
from flightlens.streaming.windows import entries_to_flights

# Maps each ingestion step to the feed that it stores.
_FEED_BY_STEP = {
    "board": "board_polls",
    "weather": "forecast_polls",
    "status": "status_polls",
}
FEEDS = tuple(_FEED_BY_STEP.values())
# Number of cycles a failing step's polls can be deferred before the stream stops.
MAX_DEFERRED_CYCLES = 48


def start_refresh_stream(
    warehouse: Warehouse,
    inputs: InputTables,
    trigger: TriggerConfig = HALF_HOURLY_TRIGGER,
) -> StreamingQuery:
    """Start the refresh stream over the three poll tables, resuming from its checkpoint."""
    polls = stream_feeds(inputs, FEEDS, trigger)
    return start_stream(
        warehouse, "refresh_cycle", polls, partial(run_cycle, warehouse), trigger
    )


def refresh(
    warehouse: Warehouse, inputs: InputTables, trigger: TriggerConfig = DRAIN_TRIGGER
) -> None:
    """Run the stream until it terminates, then retry failed steps. Raises if a step still fails."""
    start_refresh_stream(warehouse, inputs, trigger).awaitTermination()
    if warehouse.failed_steps.exists():
        last_failed_cycle = collect_metrics(
            warehouse.failed_steps.read(), cycle="max(cycle)"
        )["cycle"]
        empty_polls = warehouse.deferred_polls.read().limit(0)
        require_success(run_cycle(warehouse, empty_polls, last_failed_cycle))


def run_cycle(
    warehouse: Warehouse,
    polls: DataFrame,
    cycle: int,
    patience: int = MAX_DEFERRED_CYCLES,
) -> dict[str, Report]:
    """Run the seven steps on one batch of polls, and return their reports.

    A failed step is recorded in ``warehouse.failed_steps``, and downstream steps run on the last
    good data. If an ingestion step fails, its feed's polls are deferred to the next cycle; the other
    steps read from stored tables and simply rerun. Raises if a feed still fails after ``patience``
    cycles of deferral, so that new polls stay in the source tables and the backlog stays bounded.
    """
    with bounded_storage(warehouse.spark):
        return _run_or_defer(warehouse.for_run(f"cycle{cycle}"), polls, cycle, patience)


def _run_or_defer(
    warehouse: Warehouse, polls: DataFrame, cycle: int, patience: int
) -> dict[str, Report]:
    deferred_polls = warehouse.deferred_polls
    failed_steps = warehouse.failed_steps
    deferred_since = dict(deferred_polls.read().groupBy("feed").min("cycle").collect())
    new_polls = with_columns(polls, cycle=f"{cycle}L")
    polls = (
        new_polls.unionByName(deferred_polls.read()) if deferred_since else new_polls
    )

    reports = _run_steps(warehouse, polls, cycle)

    for step, error in get_step_errors(reports).items():
        record = {"cycle": lit(cycle), "step": lit(step), "error": lit(error)}
        failure_df = warehouse.spark.range(1).withColumns(
            record | {"failed_at": current_timestamp()}
        )
        failed_steps.replace(
            failed_steps.read().unionByName(failure_df.drop("id")).coalesce(1)
        )
    failed_feeds = {
        feed for step, feed in _FEED_BY_STEP.items() if step in get_step_errors(reports)
    }
    if any(
        cycle - deferred_since.get(feed, cycle) >= patience for feed in failed_feeds
    ):
        require_success(reports)
    if deferred_since.keys() - failed_feeds:
        deferred_polls.replace(
            polls.filter(col("feed").isin(failed_feeds)), allow_empty=True
        )
    elif failed_feeds:
        deferred_polls.append(new_polls.filter(col("feed").isin(failed_feeds)))
    return reports


def _run_steps(warehouse: Warehouse, polls: DataFrame, cycle: int) -> dict[str, Report]:
    reports: dict[str, Report] = {}

    def run_step(step: str, job: Callable[..., Report], *rows: DataFrame) -> None:
        reports[step] = run_optional_step(step, partial(job, warehouse, *rows))

    def empty_if_failed(step: str, rows: DataFrame) -> DataFrame:
        return rows.limit(0) if "error" in reports[step] else rows

    def rebuild_features() -> None:
        run_step("base features", _rebuild_base_features)
        run_step("features", _rebuild_features)

    # Record pending work outside run_step: if that write fails, the batch must be replayed.
    def resolve_snapshots() -> None:
        _mark_days_due(warehouse, entries, forecast, statuses)
        run_step("snapshots", _resolve_due_flights)

    def update_run_log() -> None:
        stale = logbook.get_stale_log_rows(warehouse, boards, forecast, statuses)
        run_step("log", logbook.log_boards, stale)
        logbook.update_stale_log(warehouse, stale, reports["log"])

    with (
        cached(flatten_forecast(get_feed_polls(polls, "forecast_polls"))) as forecast,
        cached(flatten_board(get_feed_polls(polls, "board_polls"))) as entries,
        cached(
            run_log.collect_flights_per_poll(
                get_feed_polls(polls, "board_polls"), entries
            )
        ) as boards,
        cached(flatten_status(get_feed_polls(polls, "status_polls"))) as statuses,
    ):
        run_concurrently(
            warehouse.spark,
            lambda: run_step("weather", _store_forecast, forecast),
            lambda: run_step("board", _store_boards, entries, boards),
            lambda: run_step("status", _store_status, statuses),
        )
        entries, boards = empty_if_failed("board", entries), empty_if_failed(
            "board", boards
        )
        forecast, statuses = empty_if_failed("weather", forecast), empty_if_failed(
            "status", statuses
        )
        run_concurrently(
            warehouse.spark, rebuild_features, resolve_snapshots, update_run_log
        )
        freshness_events = run_log.build_freshness_events(boards, forecast)
        logbook.advance_hubs(
            warehouse, cycle, list(get_step_errors(reports)), polls, freshness_events
        )
    return reports


def _store_forecast(warehouse: Warehouse, forecast: DataFrame) -> Report:
    report = refresh_live_forecast(warehouse, get_latest_poll_rows(forecast))
    warehouse.forecast_history.merge(
        sightings.extract_hub_forecasts(forecast), replace_rows
    )
    return report


def _store_boards(
    warehouse: Warehouse, entries: DataFrame, boards: DataFrame
) -> Report:
    with cached(merge_board_entries(entries)) as flights:
        report, *_ = run_concurrently(
            warehouse.spark,
            lambda: refresh_live_board(warehouse, get_latest_poll_rows(entries)),
            lambda: warehouse.sightings.merge(flights, merge_sighted_flights),
            lambda: warehouse.board_history.merge(boards, replace_rows),
        )
    return report


def _store_status(warehouse: Warehouse, statuses: DataFrame) -> Report:
    report = merge_status(warehouse, newest_status(statuses))
    warehouse.status_history.merge(statuses, replace_rows)
    return report


def _rebuild_base_features(warehouse: Warehouse) -> Report:
    weather = FlightWeather.from_forecast(warehouse.live_forecast.read())
    base = base_features(
        entries_to_flights(warehouse.live_flights.read()), weather, hub_by_hub=True
    )
    row_count = warehouse.live_base_features.replace(
        base.drop("flight_id"), allow_empty=True
    )
    return log_report("live base features", rows=row_count)


def _rebuild_features(warehouse: Warehouse) -> Report:
    features = full_features(entries_to_flights(warehouse.live_base_features.read()))
    row_count = warehouse.live_features.replace(
        features.drop("flight_id"), allow_empty=True
    )
    return log_report("live features", rows=row_count)


def _mark_days_due(
    warehouse: Warehouse, entries: DataFrame, forecast: DataFrame, statuses: DataFrame
) -> None:
    sighted_days = warehouse.sighted_days
    history = warehouse.forecast_history
    first_day, _ = _get_date_range(forecast, "fetched_at")
    recent_history = (
        logbook.read_since_day(history, first_day) if first_day else history.read(())
    )
    validity_intervals = sightings.compute_forecast_validity(forecast, recent_history)
    sighted_days.replace(
        sightings.mark_pending_days(
            sighted_days.read(), entries, validity_intervals, statuses
        )
    )


def _resolve_due_flights(warehouse: Warehouse) -> Report:
    """Snapshot pending flights as of their last sighting, reading only the relevant partitions."""
    sighted_days = warehouse.sighted_days.read()
    pending = sighted_days.dropna("all", subset=sightings.PENDING_MARKER_COLUMNS)
    pending_days = warehouse.status_history.days_of(pending)
    if not pending_days:
        return log_report("snapshots", rows=0, delayed=0)
    with cached(
        sightings.get_pending_flights(warehouse.sightings.read(pending_days), pending)
    ) as flights:
        enriched = sightings.with_status_as_of(
            flights, warehouse.status_history.read(pending_days)
        )
        enriched = sightings.with_weather_as_of(
            enriched, _get_forecasts_for_flights(warehouse, flights), flights
        )
        enriched = sightings.with_stored_prediction(
            enriched, warehouse.predictions.read(pending_days), flights
        )
        snapshots = to_snapshot_rows(enriched, "last_seen.fetched_at")
        report = merge_snapshots(warehouse, snapshots, fold_sightings)
    warehouse.sighted_days.replace(sighted_days.drop(*sightings.PENDING_MARKER_COLUMNS))
    return report


def _get_forecasts_for_flights(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    """Read the forecasts for the flights' prediction hours and any poll that may supersede them."""
    history = warehouse.forecast_history
    forecast_days = history.days_of(
        select_columns(flights, hour_utc="ref_hour_utc", fetched_at="NULL")
    )
    first_day, _ = _get_date_range(history.read(forecast_days), "fetched_at")
    _, last_day = _get_date_range(flights, "last_seen.fetched_at")
    poll_days = {
        day
        for day in history.days()
        if first_day and last_day and first_day <= day <= last_day
    }
    return history.read(forecast_days | poll_days)


def _get_date_range(rows: DataFrame, time: str) -> tuple[str | None, str | None]:
    return rows.selectExpr(
        *(f"string({agg}({utc_date(time)}))" for agg in ("min", "max"))
    ).first()
