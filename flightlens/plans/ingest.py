"""Jobs that ingest flights and weather into the warehouse from files and live feeds."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from flightlens.operators.columns import with_columns
from flightlens.operators.keyed import keep_newer_polls, replace_hubs, split_by_keys
from flightlens.operators.labels import SCHEDULED_TIME_EXPR, label_flights, with_delays
from flightlens.operators.periods import Periods
from flightlens.operators.series import with_global_row_number
from flightlens.operators.weather import get_forecast_or_history, deduplicate_weather
from flightlens.plans.reporting import EmptyInputError, Report, log_report
from flightlens.plans.warehouse import Warehouse
from flightlens.schemas import FLIGHTS_SCHEMA
from flightlens.sources.board import live_board
from flightlens.sources.files import read_flights_parquet, read_weather_csv
from flightlens.sources.folders import Folder
from flightlens.sources.forecast import get_latest_forecast
from flightlens.sources.scratch import cached
from flightlens.sources.tables import Day

_MAX_REPORTED_HUBS = 100


def store_flights(warehouse: Warehouse, flights: DataFrame) -> Report:
    """Overwrite the flight history, adding best available times and delays. Raises on empty input."""
    periods = Periods.of(label_flights(flights)).for_storage(warehouse.spark)
    partitioned = periods.deal(flights, SCHEDULED_TIME_EXPR) if periods else flights
    if not (
        row_count := warehouse.flights.replace(
            with_delays(partitioned), periods=periods
        )
    ):
        raise EmptyInputError("no flights")
    return log_report("flights", rows=row_count)


def load_flights_with_ids(
    warehouse: Warehouse,
    days: Collection[Day] | None = None,
    numbers: Collection[str] | None = None,
) -> DataFrame:
    """Read the stored flights, assigning negative surrogate ids where ``flight_id`` is null.

    Ids are assigned in column value order, so they are independent of the file layout and of the
    departure ``days`` and flight ``numbers`` filters.
    """
    flights = warehouse.flights.read(days, numbers)
    id_is_null = "flight_id IS NULL"
    if flights.filter(id_is_null).isEmpty():
        return flights
    sort_columns = [name for name in FLIGHTS_SCHEMA if name != "flight_id"]
    numbered = with_global_row_number(
        warehouse.flights.read().filter(id_is_null), sort_columns, "_number"
    )
    with_ids = with_columns(numbered, flight_id=f"{-(2**63)}L + _number").drop(
        "_number"
    )
    matched, _ = split_by_keys(with_ids, flights.filter(id_is_null), *sort_columns)
    return flights.filter(f"NOT {id_is_null}").unionByName(matched)


@contextmanager
def dealt_flights(warehouse: Warehouse) -> Iterator[tuple[DataFrame, Periods | None]]:
    """Yield all flights with ids, keeping their stored period partitioning unless any id was null."""
    with warehouse.flights.dealt() as (flights, periods):
        can_reuse_partitioning = (
            periods and flights.filter("flight_id IS NULL").isEmpty()
        )
        yield (
            (flights, periods)
            if can_reuse_partitioning
            else (load_flights_with_ids(warehouse), None)
        )


def store_weather(warehouse: Warehouse, weather: DataFrame) -> Report:
    """Overwrite the weather history with cleaned rows. Raises on empty input."""
    if not (row_count := warehouse.weather.replace(weather)):
        raise EmptyInputError("no weather")
    return log_report("weather", rows=row_count)


def load_flight_files(
    warehouse: Warehouse, path: str, board_polls: DataFrame | None = None
) -> Report:
    """Overwrite the flight history from a directory tree, or from the live boards if it is missing."""
    if board_polls is None or Folder(warehouse.spark, path).exists():
        return store_flights(warehouse, read_flights_parquet(warehouse.spark, path))
    with cached(live_board(board_polls)) as board_entries:
        numbered = with_global_row_number(
            board_entries, ("poll_id", "entry_no"), "flight_id"
        )
        return store_flights(warehouse, numbered.select(*FLIGHTS_SCHEMA))


def load_weather_files(
    warehouse: Warehouse, path: str, multiline: bool = False
) -> Report:
    """Overwrite the weather history from CSV files. Raises if they are missing."""
    history = read_weather_csv(warehouse.spark, path, multiline)
    return store_weather(warehouse, deduplicate_weather(history))


def refresh_live_board(warehouse: Warehouse, board_windows: DataFrame) -> Report:
    """Merge the windows selected by ``live_board``, preserving other hubs and newer windows."""
    row_count = warehouse.live_flights.merge(
        with_delays(board_windows), keep_newer_polls
    )
    return log_report("live board", rows=row_count)


def refresh_live_forecast(warehouse: Warehouse, forecasts: DataFrame) -> Report:
    """Merge the latest forecast per hub, preserving other hubs and newer stored forecasts."""
    return log_report(
        "live forecast", rows=warehouse.live_forecast.merge(forecasts, keep_newer_polls)
    )


def refresh_hub_weather(
    warehouse: Warehouse,
    flights: DataFrame,
    polls: DataFrame,
    weather: DataFrame,
    airports: DataFrame,
) -> Report:
    """Store the latest forecast for each hub in ``flights``, falling back to its weather history.

    Hubs with neither are written to ``warehouse.hubs_without_weather``; the report lists up to
    ``_MAX_REPORTED_HUBS`` of them.
    """
    with (
        cached(flights.select("airport_iata").distinct()) as hubs,
        cached(get_latest_forecast(polls)) as forecast,
        cached(
            get_forecast_or_history(hubs, forecast, weather, airports)
        ) as hub_weather,
    ):
        row_count = warehouse.hub_weather.merge(hub_weather, replace_hubs)
        hubs_with_weather = hub_weather.select("airport_iata").distinct()
        missing_table = warehouse.hubs_without_weather
        missing_count = missing_table.replace(
            hubs.join(hubs_with_weather, "airport_iata", "left_anti"), allow_empty=True
        )
    reported_hubs = [
        hub
        for (hub,) in missing_table.read()
        .orderBy("airport_iata")
        .take(_MAX_REPORTED_HUBS)
    ]
    return log_report(
        "hub weather",
        rows=row_count,
        n_without_weather=missing_count,
        hubs_without_weather=reported_hubs,
    )
