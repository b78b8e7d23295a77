"""Queries that flatten, audit and ingest the source feeds."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import quality
from flightlens.operators.cleaning import from_documents
from flightlens.operators.statistics import compute_hourly_origin_delays
from flightlens.plans import ingest, older_feeds
from flightlens.plans.analysis import Analysis
from flightlens.plans.backlog import split_into_runs
from flightlens.plans.warehouse import Warehouse
from flightlens.schemas import EXTRACT_RECORD_SCHEMA, WEATHER_MEASURES
from flightlens.sources import board, extracts, forecast, status
from flightlens.sources.inputs import InputTables


def flatten_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten board responses into one typed flight row per entry."""
    return board.flatten_board(InputTables(spark, data_dir).read("board_polls"))


def flatten_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each forecast response into one row per station and hour."""
    return forecast.flatten_forecast(
        InputTables(spark, data_dir).read("forecast_polls")
    )


def flatten_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each status response into a row with its timestamps and confirmed delay."""
    return status.flatten_status(InputTables(spark, data_dir).read("status_polls"))


def scan_flights_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records from the legacy feed's CSV files, resolving column name aliases."""
    return extracts.parse_csv_records(
        InputTables(spark, data_dir).read("flight_extracts")
    )


def scan_flights_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records from the legacy feed's API responses, resolving field name aliases."""
    return extracts.json_records(InputTables(spark, data_dir).read("flight_extracts"))


def board_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues for each board response."""
    return quality.audit_board_payloads(
        InputTables(spark, data_dir).read("board_polls")
    )


def forecast_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues for each location in each forecast response."""
    return quality.audit_forecast_payloads(
        InputTables(spark, data_dir).read("forecast_polls")
    )


def ingest_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return each hub's latest valid board window, with delays."""
    warehouse = Warehouse.scratch(spark)
    polls = InputTables(spark, data_dir).read("board_polls")
    ingest.refresh_live_board(warehouse, board.live_board(polls))
    return warehouse.live_flights.read()


def ingest_live_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return each hub's latest valid forecast horizon."""
    warehouse = Warehouse.scratch(spark)
    polls = InputTables(spark, data_dir).read("forecast_polls")
    ingest.refresh_live_forecast(warehouse, forecast.live_forecast(polls))
    id_columns = (
        "airport_iata",
        "poll_id",
        "location_no",
        "hour_no",
        "airport_icao",
        "hour_utc",
    )
    return warehouse.live_forecast.read().select(*id_columns, *WEATHER_MEASURES)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each hub's weather from its latest forecast, falling back to station history."""
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    polls = data.inputs.read("forecast_polls")
    ingest.refresh_hub_weather(
        warehouse, data.flights, polls, data.weather, data.airports
    )
    return warehouse.hub_weather.read()


def load_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the raw layer of the legacy flight feed."""
    warehouse = Warehouse.scratch(spark)
    older_feeds.append_raw_flights(
        warehouse, InputTables(spark, data_dir).read("flight_extracts")
    )
    return warehouse.raw_flights.read()


def load_cleaned_flights(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Upsert the legacy flight extracts in ``num_runs`` batches and return the cleaned layer."""
    warehouse = Warehouse.scratch(spark)
    for batch in split_into_runs(
        InputTables(spark, data_dir).read("flight_extracts"), "received_at", num_runs
    ):
        older_feeds.upsert_cleaned_flights(warehouse, batch)
    return warehouse.cleaned_flights.read().drop("last_seen")


def load_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the raw layer of the current-weather feed."""
    warehouse = Warehouse.scratch(spark)
    older_feeds.append_raw_observations(
        warehouse, InputTables(spark, data_dir).read("observation_polls")
    )
    return warehouse.raw_observations.read()


def load_cleaned_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the cleaned layer of the current-weather feed."""
    warehouse = Warehouse.scratch(spark)
    polls = InputTables(spark, data_dir).read("observation_polls")
    older_feeds.append_cleaned_observations(warehouse, polls)
    return warehouse.cleaned_observations.read()


def older_feeds_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both legacy feeds and return delays and observed weather per origin and hour."""
    warehouse = Warehouse.scratch(spark)
    older_feeds.load_legacy_feeds(warehouse, InputTables(spark, data_dir))
    cleaned_dfs = (
        warehouse.cleaned_flights.read(),
        warehouse.cleaned_observations.read(),
    )
    return compute_hourly_origin_delays(*cleaned_dfs)


def archive_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the legacy feed's distinct records as JSON documents and read them back."""
    warehouse = Warehouse.scratch(spark)
    records = extracts.parse_extract_records(
        InputTables(spark, data_dir).read("flight_extracts")
    )
    older_feeds.archive_rows(warehouse, records.select(*EXTRACT_RECORD_SCHEMA))
    return from_documents(warehouse.archive.read(), EXTRACT_RECORD_SCHEMA)
