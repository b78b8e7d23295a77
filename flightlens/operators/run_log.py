"""The live service's run log: flight counts and hub data freshness for each board poll.

Each row depends only on polls fetched at or before its own fetch time, regardless of how the polls
were batched.
"""

from pyspark.sql import DataFrame

from flightlens.functions.delays import is_delayed
from flightlens.functions.times import minutes_between, add_micros, utc_date
from flightlens.operators.columns import conform_to_schema, select_columns, aggregate_by
from flightlens.operators.keyed import look_up
from flightlens.operators.labels import label_flights
from flightlens.operators.series import Series
from flightlens.operators.sightings import with_status_as_of, with_stored_prediction
from flightlens.operators.snapshots import HAS_SNAPSHOT_KEY, SNAPSHOT_KEY, resolve_delay
from flightlens.schemas import HUB_STATE_SCHEMA

# Maps each age column in the log to the hub state timestamp it is measured from.
AGE_SOURCE_COLUMNS = {
    "board_age_min": "last_good_board_at",
    "forecast_age_min": "last_forecast_at",
}

_POLL_COLUMNS = ("poll_id", "airport_iata", "fetched_at")


def collect_flights_per_poll(polls: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per board poll, even if malformed, with ``n_entries`` and each flight's last entry."""
    last_entries = aggregate_by(
        label_flights(entries),
        ["poll_id", *SNAPSHOT_KEY],
        n_entries="count(*)",
        y_delay_min="max_by(y_delay_min, entry_no)",
    )
    flight_struct = (
        f"IF({HAS_SNAPSHOT_KEY}, struct({', '.join(SNAPSHOT_KEY)}, y_delay_min), NULL)"
    )
    flights_per_poll = aggregate_by(
        last_entries,
        ["poll_id"],
        n_entries="sum(n_entries)",
        flights=f"collect_list({flight_struct})",
    )
    return look_up(
        polls.select(*_POLL_COLUMNS).distinct(), flights_per_poll, "poll_id"
    ).fillna({"n_entries": 0})


def explode_poll_flights(boards: DataFrame) -> DataFrame:
    """Explode ``collect_flights_per_poll`` output to one row per flight, with its poll as ``last_seen``."""
    exploded = boards.selectExpr(
        "poll_id", "fetched_at", "posexplode(flights) AS (place, flight)"
    )
    return select_columns(
        exploded,
        "flight.*",
        flight_date=utc_date("flight.sched_utc"),
        last_seen="struct(fetched_at, poll_id, place AS entry_no)",
    )


def count_flights_per_poll(
    poll_flights: DataFrame,
    tracked_flights: DataFrame,
    status_responses: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    """Count the inserted, updated and delayed flights for each ``poll_id``."""
    rows = with_stored_prediction(
        with_status_as_of(poll_flights, status_responses), predictions, poll_flights
    )
    rows = look_up(
        rows, tracked_flights.select(*SNAPSHOT_KEY, "first_seen"), *SNAPSHOT_KEY
    )
    is_insert = "first_seen.poll_id = last_seen.poll_id"
    return aggregate_by(
        resolve_delay(rows),
        ["last_seen.poll_id AS poll_id"],
        n_inserted=f"count_if({is_insert})",
        n_updated=f"count_if(NOT {is_insert})",
        n_delayed=f"count_if({is_delayed('delay_status')})",
    )


def build_freshness_events(boards: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union board polls and usable forecast polls, each with the hub state timestamp it updates."""
    good_board_time = "IF(n_entries > 0, fetched_at, NULL)"
    return select_columns(
        boards, *_POLL_COLUMNS, "n_entries", last_good_board_at=good_board_time
    ).unionByName(
        select_columns(
            forecasts, "airport_iata", "fetched_at", last_forecast_at="fetched_at"
        ),
        allowMissingColumns=True,
    )


def with_freshness_ages(events: DataFrame, state: DataFrame) -> DataFrame:
    """Return the board polls from ``build_freshness_events`` with their board and forecast ages.

    The hub ``state`` substitutes for strictly older events. ``is_open`` flags rows where an age is
    null although the hub state has that timestamp, meaning that older events may still resolve it.
    """
    for time_col in AGE_SOURCE_COLUMNS.values():
        state_events = select_columns(
            state.dropna(subset=time_col),
            "airport_iata",
            time_col,
            fetched_at=add_micros(time_col, 1),
        )
        events = events.unionByName(state_events, allowMissingColumns=True)
    # Only board polls have a poll_id and nulls sort first, so other events at the same time precede them.
    series = Series.over(events, ["airport_iata"], ["fetched_at", "poll_id"])
    rows, age_exprs = events, {}
    for age_col, time_col in AGE_SOURCE_COLUMNS.items():
        rows = series.preceding(rows, time_col, age_col)
        age_exprs[age_col] = minutes_between(
            f"coalesce({time_col}, {age_col}[0])", "fetched_at"
        )
    poll_ages = select_columns(
        rows.filter("poll_id IS NOT NULL"), *_POLL_COLUMNS, "n_entries", **age_exprs
    )
    is_open = " OR ".join(
        f"{age_col} IS NULL AND {time_col} IS NOT NULL"
        for age_col, time_col in AGE_SOURCE_COLUMNS.items()
    )
    return select_columns(
        look_up(poll_ages, state, "airport_iata"), *poll_ages.columns, is_open=is_open
    )


def update_hub_state(state: DataFrame, *updates: DataFrame) -> DataFrame:
    """Merge updates into the hub state, keeping the latest value of each column per hub."""
    for update in updates:
        state = state.unionByName(conform_to_schema(update, HUB_STATE_SCHEMA))
    latest_aggs = {
        name: f"max({name})" for name in HUB_STATE_SCHEMA if name != "airport_iata"
    }
    return aggregate_by(
        state.dropna(subset="airport_iata"), ["airport_iata"], **latest_aggs
    )
