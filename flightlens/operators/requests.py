"""Parse user requests and match them to flights by flight number and scheduled time."""

from pyspark.sql import DataFrame

from flightlens.functions.delays import (
    board_delay_minutes,
    board_op_status,
    is_completed,
)
from flightlens.functions.times import micros_between, parse_utc, utc_date
from flightlens.operators.columns import with_columns, select_columns
from flightlens.operators.keyed import first_per_key, look_up, semi_join
from flightlens.operators.neighbours import Timeline, join_as_of, join_following
from flightlens.operators.status import FEED_TIME_EXPR, with_live_status
from flightlens.schemas import OVERRIDE_FIELDS, STATUS_TIME_COLUMNS
from flightlens.sources.scratch import materialize

_FLIGHT_KEY = ("number_raw", "sched_utc")
# Maps each status feed time column to the board column used as its fallback.
_STATUS_TO_BOARD_TIMES = dict(
    zip(
        STATUS_TIME_COLUMNS,
        ("dep_rev_utc", "dep_runway_utc", "arr_rev_utc", "arr_runway_utc"),
    )
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's scheduled time and pack its overrides into a struct."""
    return select_columns(
        requests,
        "request_id",
        "number_raw",
        sched_utc=parse_utc("sched_text"),
        overrides=f"struct({', '.join(OVERRIDE_FIELDS)})",
    )


def with_requested_flight(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Add the features of the first flight that exactly matches the request's number and time.

    Unmatched requests get a ``rejection`` reason: ``bad time`` or ``unknown flight``.
    """
    requested_features = semi_join(features, requests, *_FLIGHT_KEY)
    matched = look_up(
        requests,
        first_per_key(requested_features, _FLIGHT_KEY, "flight_id"),
        *_FLIGHT_KEY,
    )
    return with_columns(
        matched,
        rejection="""CASE
            WHEN sched_utc IS NULL THEN 'bad time'
            WHEN flight_id IS NULL THEN 'unknown flight' END""",
    )


def reject_completed(matched_requests: DataFrame, status: DataFrame) -> DataFrame:
    """Also reject what-if requests whose flight is over, as ``completed flight``."""
    return with_columns(
        with_live_status(matched_requests, status),
        rejection=f"coalesce(rejection, IF({is_completed('op_status')}, 'completed flight', NULL))",
    )


def nearest_flight_status(
    requests: DataFrame, flights: DataFrame, status: DataFrame
) -> DataFrame:
    """For each request with a valid time, return the status of the nearest flight with its number.

    The nearest flight is the previous or the next one, with no limit on the time difference; ties
    go to the lowest id. Live status takes precedence, and nulls fall back to the labelled board row.
    """
    board_delay = board_delay_minutes("sched_utc", "best_utc")
    requested_flights = semi_join(flights, requests, "number_raw")
    candidates = materialize(
        select_columns(
            requested_flights,
            "number_raw",
            "flight_id",
            anchor=FEED_TIME_EXPR,
            op_status=board_op_status("status"),
            confirmed_delay_min=f"IF(movement IN ('departure', 'arrival'), {board_delay}, NULL)",
            **_STATUS_TO_BOARD_TIMES,
        )
    )

    def request_timeline(df: DataFrame) -> Timeline:
        return Timeline(df, "sched_utc", "request_id")

    rows = requests.filter("sched_utc IS NOT NULL").select("request_id", *_FLIGHT_KEY)
    join_keys = ["number_raw"]
    rows = join_as_of(
        request_timeline(rows),
        Timeline(candidates, "anchor", "~flight_id"),
        join_keys,
        "before",
    )
    rows = join_following(
        request_timeline(rows),
        Timeline(candidates, "anchor", "flight_id"),
        join_keys,
        "after",
        1,
    )

    def distance_expr(flight: str) -> str:
        return f"struct(abs({micros_between('sched_utc', f'{flight}.anchor')}), {flight}.flight_id)"

    is_next_closer = f"after[0] IS NOT NULL AND {distance_expr('after[0]')} < {distance_expr('before')}"
    nearest = with_columns(
        rows, board=f"IF(before IS NULL OR {is_next_closer}, after[0], before)"
    )
    with_status = look_up(
        nearest, status, "number_raw", flight_date=utc_date("board.anchor")
    )
    fallback_columns = (*STATUS_TIME_COLUMNS, "confirmed_delay_min")
    return select_columns(
        with_status,
        "request_id",
        "board.flight_id",
        op_status="coalesce(op_status, board.op_status, 'Scheduled')",
        **{name: f"coalesce({name}, board.{name})" for name in fallback_columns},
    )
