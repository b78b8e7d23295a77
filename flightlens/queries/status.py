"""Live status queries: the polling worklist, the status table and flights joined to it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import quality, requests, snapshots, status
from flightlens.plans.analysis import Analysis
from flightlens.plans.backlog import split_into_runs
from flightlens.plans.status import update_status
from flightlens.plans.warehouse import Warehouse
from flightlens.sources.inputs import InputTables
from flightlens.sources.status import flatten_status

DEFAULT_AS_OF = datetime(2026, 3, 29, 9, tzinfo=UTC)


def status_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct flights whose status must be polled, in polling order."""
    return status.status_worklist(Analysis(spark, data_dir).flights)


def update_flight_status(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Upsert all polls in batches and return the status table. The last batch adds placeholders."""
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    *earlier_batches, last_batch = split_into_runs(
        data.inputs.read("status_polls"), "fetched_at", num_runs
    )
    for batch in earlier_batches:
        update_status(warehouse, batch)
    update_status(warehouse, last_batch, data.flights)
    return warehouse.status.read().drop("poll_id")


def status_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed, cancelled, en-route and unknown status responses per 30-minute interval."""
    return status.status_tallies(
        flatten_status(InputTables(spark, data_dir).read("status_polls"))
    )


def open_flights_in_window(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return flights in the window around ``as_of`` that were not yet known to be completed."""
    data = Analysis(spark, data_dir)
    flights = status.get_open_flights_in_window(
        data.labelled, data.inputs.read("status_polls"), as_of
    )
    return flights.select(
        "flight_id", "airport_iata", "movement", "number_raw", "sched_utc", "op_status"
    )


def nearest_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, return the status of the nearest flight in time with the same number."""
    data = Analysis(spark, data_dir)
    return requests.nearest_flight_status(data.requests, data.labelled, data.status)


def resolve_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each flight's delay from its highest-priority source and derive the delay status."""
    data = Analysis(spark, data_dir)
    resolved = snapshots.resolve_delay(
        status.with_live_status(data.predicted, data.status)
    )
    return resolved.select(
        "flight_id", "op_status", "resolved_delay_min", "delay_source", "delay_status"
    )


def delay_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between board delays and confirmed delays per hub."""
    data = Analysis(spark, data_dir)
    return quality.delay_source_agreement(data.labelled, data.status)
