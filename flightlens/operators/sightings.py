"""Point-in-time lookups for flights, as of when each was last seen on a board.

The flights come from ``snapshots.merge_board_entries``. All inputs are read more than once.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlens.functions.times import timestamp_literal, utc_date
from flightlens.operators.columns import (
    conform_to_schema,
    with_columns,
    select_columns,
    aggregate_by,
)
from flightlens.operators.keyed import (
    first_per_key,
    look_up,
    split_by_bloom_filter,
    semi_join,
)
from flightlens.operators.labels import label_flights
from flightlens.operators.neighbours import Timeline, join_as_of
from flightlens.operators.snapshots import SNAPSHOT_KEY
from flightlens.schemas import HUB_FORECASTS_SCHEMA, SIGHTED_DAYS_SCHEMA
from flightlens.sources.status import STATUS_KEY

# Marker columns set by ``mark_pending_days`` and cleared once the flights are resolved.
PENDING_MARKER_COLUMNS = ("due_since", "weather_since", "weather_until")

_HUB_DAY_KEY = ("flight_date", "last_hub")
_TIME_BOUND_AGGS = {
    **{
        name: f"min({name})" for name in ("first_seen_at", "due_since", "weather_since")
    },
    **{name: f"max({name})" for name in ("last_seen_at", "weather_until")},
}


def compute_forecast_validity(
    new_forecasts: DataFrame, stored_forecasts: DataFrame
) -> DataFrame:
    """Return the interval during which each new forecast was its hub's latest stored forecast.

    ``stored_forecasts`` holds the ``extract_hub_forecasts`` rows from the earliest new forecast
    onwards, including the new forecasts themselves.
    """
    next_fetched_at = (
        "lead(fetched_at) OVER (PARTITION BY airport_iata ORDER BY fetched_at, poll_id)"
    )
    validity_intervals = select_columns(
        stored_forecasts.filter("hour_utc IS NULL"),
        "poll_id",
        _hub="airport_iata",
        _since="fetched_at",
        _until=f"coalesce({next_fetched_at}, {timestamp_literal(datetime.max)})",
    )
    return semi_join(validity_intervals, new_forecasts, "poll_id")


def mark_pending_days(
    hub_days: DataFrame,
    entries: DataFrame,
    validity_intervals: DataFrame,
    status_responses: DataFrame,
) -> DataFrame:
    """Merge newly stored polls into the per-hub, per-UTC-day table and set its pending markers.

    A poll can only affect flights last seen at or after its fetch time. So ``due_since`` is the time
    of the day's earliest board or status poll not yet applied to snapshots, or null if there is
    none. A forecast only marks flights seen at its own hub during its validity interval (see
    ``compute_forecast_validity``).
    """
    board_updates = select_columns(
        label_flights(entries).filter("sched_utc IS NOT NULL"),
        flight_date=utc_date("sched_utc"),
        last_hub="airport_iata",
        **dict.fromkeys(("first_seen_at", "last_seen_at", "due_since"), "fetched_at"),
    )
    merged_days = aggregate_by(
        hub_days.unionByName(conform_to_schema(board_updates, SIGHTED_DAYS_SCHEMA)),
        _HUB_DAY_KEY,
        **_TIME_BOUND_AGGS,
    )
    earliest_status = aggregate_by(
        status_responses, ["flight_date"], _answered="min(fetched_at)"
    )
    overlaps_forecast = expr(
        "last_hub = _hub AND _since <= last_seen_at AND _until > first_seen_at"
    )
    with_markers = with_columns(
        look_up(merged_days, earliest_status, "flight_date").join(
            validity_intervals, overlaps_forecast, "left"
        ),
        due_since="least(due_since, _answered)",
        weather_since="least(weather_since, _since)",
        weather_until="greatest(weather_until, _until)",
    )
    day_due_since = "min(due_since) OVER (PARTITION BY flight_date)"
    marked_days = aggregate_by(with_markers, _HUB_DAY_KEY, **_TIME_BOUND_AGGS)
    return with_columns(
        marked_days,
        due_since=f"IF({day_due_since} <= last_seen_at, {day_due_since}, NULL)",
    )


def get_pending_flights(flights: DataFrame, hub_days: DataFrame) -> DataFrame:
    """Return the flights last seen within a pending time range, with their UTC ``flight_date``."""
    dated_flights = with_columns(flights, flight_date=utc_date("sched_utc"))
    seen_at = "last_seen.fetched_at"
    is_pending = f"{seen_at} >= due_since OR {seen_at} >= weather_since AND {seen_at} < weather_until"
    return (
        look_up(dated_flights, hub_days, *_HUB_DAY_KEY)
        .filter(is_pending)
        .select(dated_flights.columns)
    )


def with_status_as_of(flights: DataFrame, status_responses: DataFrame) -> DataFrame:
    """Add the latest status response as of when each flight was last seen."""
    statuses = status_responses.select(
        *STATUS_KEY, "poll_id", "fetched_at", "op_status", "confirmed_delay_min"
    )
    joined = join_as_of(
        _last_seen_timeline(flights), _poll_timeline(statuses), STATUS_KEY, "live"
    )
    return with_columns(
        joined,
        op_status="live.op_status",
        confirmed_delay_min="live.confirmed_delay_min",
    )


def extract_hub_forecasts(forecast: DataFrame) -> DataFrame:
    """Extract each poll's hourly hub rows from flattened forecasts, plus a row with a null hour.

    That sentinel row records the poll itself, which supersedes earlier polls even for hours that it
    does not cover.
    """
    hub_rows = forecast.filter("location_no = 0 AND hour_utc IS NOT NULL")
    hourly_rows = first_per_key(
        hub_rows, ["poll_id", "hour_utc"], "hour_no DESC"
    ).select(*HUB_FORECASTS_SCHEMA)
    polls = forecast.select("poll_id", "airport_iata", "fetched_at").distinct()
    return hourly_rows.unionByName(polls, allowMissingColumns=True)


def get_forecast_as_of(lookup_times: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return the latest ``forecast_id`` as of each distinct ``airport_iata`` and ``fetched_at``."""
    lookup_timeline = Timeline(
        lookup_times.select("airport_iata", "fetched_at").distinct(), "fetched_at", "0"
    )
    polls = forecast.select("airport_iata", "fetched_at", "poll_id").distinct()
    joined = join_as_of(
        lookup_timeline, _poll_timeline(polls), ["airport_iata"], "horizon"
    )
    return select_columns(
        joined, "airport_iata", "fetched_at", forecast_id="horizon.poll_id"
    )


def with_weather_as_of(
    flights: DataFrame, forecasts: DataFrame, flight_keys: DataFrame
) -> DataFrame:
    """Add the hub's weather at the prediction hour, from its latest forecast as of ``last_seen``.

    ``forecasts`` comes from ``extract_hub_forecasts``. ``flight_keys`` holds the same flights in a
    form that is cheap to read.
    """
    join_keys = {"airport_iata": "last_hub", "fetched_at": "last_seen.fetched_at"}
    with_forecast_id = look_up(
        flights,
        get_forecast_as_of(select_columns(flight_keys, **join_keys), forecasts),
        **join_keys,
    )
    hourly_weather = select_columns(
        forecasts,
        forecast_id="poll_id",
        ref_hour_utc="hour_utc",
        wx_hub_weather_code="weather_code",
        wx_hub_precipitation="precipitation",
    )
    return look_up(with_forecast_id, hourly_weather, "forecast_id", "ref_hour_utc")


def with_stored_prediction(
    flights: DataFrame, predictions: DataFrame, flight_keys: DataFrame
) -> DataFrame:
    """Add the prediction of the most recently loaded flight with the same number and schedule.

    ``flight_keys`` is used to prune the full prediction history with a Bloom filter before the join.
    """
    candidates, _ = split_by_bloom_filter(
        predictions.dropna(subset=SNAPSHOT_KEY), flight_keys, *SNAPSHOT_KEY
    )
    latest_predictions = first_per_key(candidates, SNAPSHOT_KEY, "flight_id DESC")
    return look_up(flights, latest_predictions.drop("flight_id"), *SNAPSHOT_KEY)


def _last_seen_timeline(flights: DataFrame) -> Timeline:
    return Timeline(flights, "last_seen.fetched_at", "xxhash64(last_seen)")


def _poll_timeline(polls: DataFrame) -> Timeline:
    return Timeline(polls, "fetched_at", "poll_id")
