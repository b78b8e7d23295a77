"""Live flight status: build the polling worklist, deduplicate responses and join them to flights."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from flightlens.functions import text
from flightlens.functions.delays import is_completed
from flightlens.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_timestamp,
    timestamp_literal,
    add_micros,
    utc_date,
)
from flightlens.operators.columns import (
    conform_to_schema,
    with_columns,
    select_columns,
    aggregate_by,
)
from flightlens.operators.keyed import (
    LATEST_POLL_ORDER,
    LookupFn,
    first_per_key,
    look_up,
)
from flightlens.operators.series import with_global_row_number
from flightlens.schemas import FLIGHT_STATUS_SCHEMA
from flightlens.sources.scratch import materialize
from flightlens.sources.status import STATUS_KEY, get_latest_status

# The status feed keys flights, including arrivals, by the UTC date of this timestamp.
FEED_TIME_EXPR = "coalesce(dep_sched_utc, arr_sched_utc)"

STATUS_COUNTS = {
    "n_landed": "count_if(op_status = 'Landed')",
    "n_cancelled": "count_if(op_status = 'Cancelled')",
    "n_en_route": "count_if(op_status = 'EnRoute')",
    "n_unknown": "count_if(op_status = 'Unknown')",
}


def status_worklist(flights: DataFrame) -> DataFrame:
    """Return the distinct flights to poll for status, numbered with the latest date first."""
    feed_keys = materialize(_select_feed_keys(flights).distinct())
    return with_global_row_number(
        with_columns(feed_keys, request_number="replace(number_raw, ' ', '')"),
        ("-unix_date(flight_date)", "number_raw", "movement"),
        "poll_order",
    )


def build_status_placeholders(flights: DataFrame) -> DataFrame:
    """Build an ``Unknown`` status row for each flight. Any real response supersedes it."""
    return conform_to_schema(
        with_columns(_select_feed_keys(flights), op_status="'Unknown'"),
        FLIGHT_STATUS_SCHEMA,
    )


def drop_status_placeholders(status: DataFrame) -> DataFrame:
    """Drop placeholder rows from the stored status so that they do not override board data."""
    return status.filter("poll_id IS NOT NULL")


def newest_status(*status_dfs: DataFrame) -> DataFrame:
    """Union the inputs and keep the latest whole row per flight number and date, nulls included."""
    return first_per_key(
        reduce(DataFrame.unionByName, status_dfs), STATUS_KEY, LATEST_POLL_ORDER
    )


def with_live_status(
    flights: DataFrame, status: DataFrame, join: LookupFn = look_up
) -> DataFrame:
    """Join live status on flight number and the UTC date of the scheduled time at the hub.

    An arrival that departed the previous day is keyed by that day in the feed, so it does not match.
    """
    status_lookup = status.drop("poll_id", "fetched_at")
    return join(flights, status_lookup, "number_raw", flight_date=utc_date("sched_utc"))


def filter_open_flights(flights: DataFrame, status: DataFrame) -> DataFrame:
    """Join live status and keep the flights that are not completed."""
    return with_live_status(flights, status).filter(f"NOT {is_completed('op_status')}")


def get_open_flights_in_window(
    flights: DataFrame,
    polls: DataFrame,
    as_of: datetime,
    hours_back: int = 1,
    hours_ahead: int = 6,
) -> DataFrame:
    """Return labelled flights scheduled around ``as_of`` that polls up to then do not show as completed.

    Both window bounds are inclusive. The filters on the stored timestamps and the polls' dates are
    logically redundant, but enable predicate pushdown to the file scans.
    """
    start, end = (
        add_micros(timestamp_literal(as_of), hours * MICROS_PER_HOUR)
        for hours in (-hours_back, hours_ahead)
    )
    in_window = f"BETWEEN {start} AND {end}"
    window_flights = flights.filter(
        f"dep_sched_utc {in_window} OR arr_sched_utc {in_window}"
    )
    window_polls = polls.filter(
        f"flight_date BETWEEN {utc_date(start)} AND {utc_date(end)}"
    )
    status = get_latest_status(
        window_polls.filter(f"fetched_at <= {timestamp_literal(as_of)}")
    )
    return filter_open_flights(window_flights.filter(f"sched_utc {in_window}"), status)


def status_tallies(responses: DataFrame, interval_minutes: int = 30) -> DataFrame:
    """Count responses by status for each refresh interval."""
    interval_start = floor_timestamp("fetched_at", interval_minutes * MICROS_PER_MINUTE)
    return aggregate_by(
        responses,
        [f"{interval_start} AS batch_start"],
        n_polls="count(*)",
        **STATUS_COUNTS,
    )


def _select_feed_keys(flights: DataFrame) -> DataFrame:
    return select_columns(
        flights.filter(f"number_raw IS NOT NULL AND {FEED_TIME_EXPR} IS NOT NULL"),
        "number_raw",
        flight_date=utc_date(FEED_TIME_EXPR),
        movement=f"IF({text.normalize_movement('movement')} = 'departure', 'departure', 'arrival')",
    )
