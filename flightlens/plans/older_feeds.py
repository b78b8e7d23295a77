"""Jobs for the two legacy feeds: an append-only raw layer, a cleaned layer and an archive."""

from functools import partial

from pyspark.sql import DataFrame

from flightlens.concurrency import run_concurrently
from flightlens.operators.cleaning import (
    clean_flight_records,
    clean_observations,
    merge_flight_records,
    to_documents,
)
from flightlens.plans.reporting import Report, log_report
from flightlens.plans.warehouse import Warehouse
from flightlens.sources.extracts import parse_extract_records
from flightlens.sources.inputs import InputTables
from flightlens.sources.observations import flatten_observations
from flightlens.sources.scratch import cached


def load_legacy_feeds(
    warehouse: Warehouse,
    inputs: InputTables,
    flights: bool = True,
    weather: bool = True,
) -> dict[str, Report]:
    """Load the raw and cleaned tables of the selected feeds, and report each table's row count."""
    jobs = {}
    if flights:
        extracts = inputs.read("flight_extracts")
        jobs["raw flights"] = partial(append_raw_flights, warehouse, extracts)
        jobs["cleaned flights"] = partial(upsert_cleaned_flights, warehouse, extracts)
    if weather:
        polls = inputs.read("observation_polls")
        jobs["raw observations"] = partial(append_raw_observations, warehouse, polls)
        jobs["cleaned observations"] = partial(
            append_cleaned_observations, warehouse, polls
        )
    return (
        dict(zip(jobs, run_concurrently(warehouse.spark, *jobs.values())))
        if jobs
        else {}
    )


def append_raw_flights(warehouse: Warehouse, extracts: DataFrame) -> Report:
    """Append every extract record to the raw table without cleaning."""
    return log_report(
        "raw flights",
        rows=warehouse.raw_flights.append(parse_extract_records(extracts)),
    )


def upsert_cleaned_flights(warehouse: Warehouse, extracts: DataFrame) -> Report:
    """Upsert the complete records of one extract run by ``source_id``."""
    with cached(clean_flight_records(parse_extract_records(extracts))) as batch:
        if row_count := batch.count():
            warehouse.cleaned_flights.merge(batch, merge_flight_records)
    return log_report("cleaned flights", rows=row_count)


def append_raw_observations(warehouse: Warehouse, polls: DataFrame) -> Report:
    """Append each valid current-weather response with its payload."""
    row_count = warehouse.raw_observations.append(flatten_observations(polls))
    return log_report("raw observations", rows=row_count)


def append_cleaned_observations(warehouse: Warehouse, polls: DataFrame) -> Report:
    """Append cleaned observations. ``polls`` may span any number of UTC days, but each must be complete."""
    row_count = warehouse.cleaned_observations.append(
        clean_observations(flatten_observations(polls))
    )
    return log_report("cleaned observations", rows=row_count)


def archive_rows(warehouse: Warehouse, df: DataFrame) -> Report:
    """Append the distinct, non-empty rows of any DataFrame to the archive as JSON documents."""
    return log_report("archive", documents=warehouse.archive.append(to_documents(df)))
