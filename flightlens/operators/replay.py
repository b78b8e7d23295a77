"""Point-in-time replay of landed boards, used to backtest early delay warnings."""

from pyspark.sql import DataFrame

from flightlens.functions.times import minutes_between
from flightlens.operators.columns import with_columns, select_columns
from flightlens.operators.features import build_operational_features
from flightlens.operators.keyed import first_per_key, look_up
from flightlens.operators.sightings import get_forecast_as_of
from flightlens.operators.weather import FlightWeather, with_weather, with_weather_flags

_ENTRY_KEY = ("airport_iata", "movement", "number_raw", "sched_utc")


def build_point_in_time_features(entries: DataFrame, forecast: DataFrame) -> DataFrame:
    """Build live features from flattened board entries, for any number of polls at once.

    Each poll uses only its own entries and its hub's latest forecast as of its fetch time. Both
    inputs are read more than once.
    """
    # Features are computed within a hub, so using the poll id as the hub key isolates each poll.
    keyed_by_poll = with_columns(
        entries,
        _hub="airport_iata",
        airport_iata="string(poll_id)",
        flight_id="bigint(entry_no)",
    )
    features = with_columns(
        build_operational_features(keyed_by_poll, hub_by_hub=True), airport_iata="_hub"
    )
    features = look_up(
        features, get_forecast_as_of(entries, forecast), "airport_iata", "fetched_at"
    )
    weather = FlightWeather.from_forecast(
        with_columns(forecast, forecast_id="poll_id"), by="forecast_id"
    )
    return with_weather_flags(with_weather(features, weather)).drop(
        "_hub", "flight_id", "forecast_id"
    )


def with_outcome(entries: DataFrame, flights: DataFrame) -> DataFrame:
    """Add ``lead_min``, and the id and final delay of the most recently loaded matching flight.

    Both inputs must be labelled. An entry with a null in its join key matches no flight.
    """
    latest_flights = first_per_key(
        flights.dropna(subset=_ENTRY_KEY), _ENTRY_KEY, "flight_id DESC"
    )
    outcomes = select_columns(
        latest_flights, *_ENTRY_KEY, "flight_id", final_delay_min="y_delay_min"
    )
    with_lead_time = with_columns(
        entries, lead_min=minutes_between("fetched_at", "sched_utc")
    )
    return look_up(with_lead_time, outcomes, *_ENTRY_KEY)
