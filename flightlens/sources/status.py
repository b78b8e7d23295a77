"""Parsers for the flight status feed, where each response describes one flight."""

from pyspark.sql import DataFrame

from flightlens.functions import text
from flightlens.functions.delays import confirmed_delay_minutes
from flightlens.functions.times import parse_utc
from flightlens.operators.columns import with_columns, select_columns
from flightlens.operators.keyed import LATEST_POLL_ORDER, first_per_key
from flightlens.schemas import STATUS_TIME_COLUMNS
from flightlens.sources.payloads import repartition_small_scan, with_parsed_json

STATUS_KEY = ("number_raw", "flight_date")

_TIME_TYPE = "struct<utc: string>"
_MOVEMENT_STRUCT_TYPE = f"struct<scheduledTime: {_TIME_TYPE}, revisedTime: {_TIME_TYPE}, actualTime: {_TIME_TYPE}>"
_RESPONSE_TYPE = f"array<struct<status: string, departure: {_MOVEMENT_STRUCT_TYPE}, arrival: {_MOVEMENT_STRUCT_TYPE}>>"


def flatten_status(polls: DataFrame) -> DataFrame:
    """Return one row per poll. Failed or malformed polls get status ``Unknown`` and null times.

    Deduplication runs after parsing, so it shuffles the small parsed rows instead of raw payloads.
    """
    return _parse_status_responses(
        repartition_small_scan(polls, "poll_id")
    ).dropDuplicates(["poll_id"])


def get_latest_status(polls: DataFrame) -> DataFrame:
    """Return the latest status per flight number and date. Older polls are not parsed."""
    return _parse_status_responses(first_per_key(polls, STATUS_KEY, LATEST_POLL_ORDER))


def _parse_status_responses(polls: DataFrame) -> DataFrame:
    """Parse the first element of each response.

    The confirmed delay uses only the times at the hub: departure times for outbound flights and
    arrival times otherwise.
    """
    responses = with_columns(
        with_parsed_json(polls, _RESPONSE_TYPE),
        answer="get(document, 0)",
        departs=f"{text.normalize_movement('movement')} <=> 'departure'",
    )
    with_timestamps = with_columns(
        responses,
        etd_utc=parse_utc("answer.departure.revisedTime.utc"),
        atd_utc=parse_utc("answer.departure.actualTime.utc"),
        eta_utc=parse_utc("answer.arrival.revisedTime.utc"),
        ata_utc=parse_utc("answer.arrival.actualTime.utc"),
        scheduled=parse_utc(
            "IF(departs, answer.departure, answer.arrival).scheduledTime.utc"
        ),
    )
    reported_time = (
        "IF(departs, coalesce(atd_utc, etd_utc), coalesce(ata_utc, eta_utc))"
    )
    return select_columns(
        with_timestamps,
        "poll_id",
        *STATUS_KEY,
        "coalesce(answer.status, 'Unknown') AS op_status",
        *STATUS_TIME_COLUMNS,
        confirmed_delay_min=confirmed_delay_minutes("scheduled", reported_time),
        fetched_at="fetched_at",
    )
