"""Hourly weather: cleaning, source selection and joins to flights."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from flightlens.functions import text
from flightlens.functions.numbers import indicator, nan_to_null
from flightlens.functions.times import timestamp_literal
from flightlens.operators.columns import with_columns, select_columns, aggregate_by
from flightlens.operators.keyed import (
    LATEST_POLL_ORDER,
    LookupFn,
    first_per_key,
    look_up,
)
from flightlens.schemas import FORECAST_HOURS_SCHEMA, WEATHER_MEASURES

STATION_HOUR_KEY = ("airport_icao", "hour_utc")
SIDES = ("hub", "other")
# Measures displayed as the current weather.
DISPLAY_MEASURES = (
    "temperature_2m",
    "wind_speed_10m",
    "wind_gusts_10m",
    "precipitation",
    "snowfall",
    "visibility",
    "weather_code",
    "cloud_cover",
    "relative_humidity_2m",
)

# Maps each flag to its (measure, condition). Wind speeds are in km/h.
FLAG_RULES = {
    "wind_strong": ("wind_speed_10m", ">= 25"),
    "gust_strong": ("wind_gusts_10m", ">= 40"),
    "precip_any": ("precipitation", "> 0"),
    "snow_any": ("snowfall", "> 0"),
}
WEATHER_FLAGS = tuple(f"{side}_{name}" for side in SIDES for name in FLAG_RULES)

_HAS_STATION_HOUR = "airport_icao IS NOT NULL AND hour_utc IS NOT NULL"


class FlightWeather(NamedTuple):
    """Weather lookup tables for the hub and the other airport, keyed to join to labelled flights."""

    hub: DataFrame
    other: DataFrame

    @classmethod
    def from_history(cls, weather: DataFrame, airports: DataFrame) -> FlightWeather:
        """Build from cleaned station weather. ``airports`` maps each hub to its station."""
        hub_weather = weather.join(airports, "airport_icao")
        return cls(
            _rename_for_side(hub_weather, "hub", "airport_iata"),
            _rename_for_side(weather, "other", "airport_icao AS other_airport_icao"),
        )

    @classmethod
    def from_forecast(
        cls, forecast: DataFrame, by: str = "airport_iata"
    ) -> FlightWeather:
        """Build from one forecast poll per value of ``by``. Location 0 of each poll is the hub."""
        hub_forecast = forecast.filter("location_no = 0 AND hour_utc IS NOT NULL")
        hub = first_per_key(hub_forecast, [by, "hour_utc"], "hour_no DESC")
        other = first_per_key(
            forecast.filter(_HAS_STATION_HOUR),
            [by, *STATION_HOUR_KEY],
            "location_no DESC, hour_no DESC",
        )
        return cls(
            _rename_for_side(hub, "hub", by),
            _rename_for_side(other, "other", by, "airport_icao AS other_airport_icao"),
        )


def weather_feature_columns(*measures: str) -> list[str]:
    """Return the feature column names of the measures, for the hub and then the other airport."""
    return [f"wx_{side}_{name}" for side in SIDES for name in measures]


def clean_weather(history: DataFrame) -> DataFrame:
    """Keep the last loaded row per station and hour, replacing NaN with null."""
    latest_aggs = {name: f"max_by({name}, weather_id)" for name in WEATHER_MEASURES}
    return aggregate_by(_normalize_weather(history), STATION_HOUR_KEY, **latest_aggs)


def deduplicate_weather(history: DataFrame) -> DataFrame:
    """Deduplicate history by station and hour, allowing null or duplicate ``weather_id`` values.

    Ties on the id are broken by the highest measures, so the result is independent of file order.
    """
    order_by = ", ".join(f"{name} DESC" for name in ("weather_id", *WEATHER_MEASURES))
    latest = first_per_key(_normalize_weather(history), STATION_HOUR_KEY, order_by)
    return latest.drop("weather_id")


def current_weather(history: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each station's latest stored hour, which may be in the future unless bounded by ``as_of``."""
    normalized = _normalize_weather(
        history.filter(f"hour_utc <= {timestamp_literal(as_of)}") if as_of else history
    )
    return first_per_key(
        normalized, ["airport_icao"], "hour_utc DESC, weather_id DESC"
    ).drop("weather_id")


def get_current_hub_weather(
    forecast: DataFrame, weather: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the latest live forecast hour per hub and ``location_no``. Location 0 is the hub itself.

    Hubs without a forecast fall back to the latest hour of their station's cleaned history.
    """
    location_key = ("airport_iata", "location_no")
    columns = (*location_key, *STATION_HOUR_KEY, *DISPLAY_MEASURES)
    valid_forecast = forecast.filter("hour_utc IS NOT NULL")
    live = first_per_key(
        valid_forecast, location_key, "hour_utc DESC, hour_no DESC"
    ).select(*columns)
    hubs_with_forecast = forecast.select("airport_iata").distinct()
    latest_history = first_per_key(weather, ["airport_icao"], "hour_utc DESC")
    fallback = latest_history.join(
        airports.join(hubs_with_forecast, "airport_iata", "left_anti"), "airport_icao"
    )
    return live.unionByName(with_columns(fallback, location_no="0").select(*columns))


def get_latest_forecast_hours(forecast: DataFrame) -> DataFrame:
    """Return the latest flattened forecast row per station and hour, across the polls of all hubs."""
    order_by = f"{LATEST_POLL_ORDER}, location_no DESC, hour_no DESC"
    return first_per_key(
        forecast.filter(_HAS_STATION_HOUR), STATION_HOUR_KEY, order_by
    ).select(*FORECAST_HOURS_SCHEMA)


def get_forecast_or_history(
    hubs: DataFrame, forecast: DataFrame, weather: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each hub's forecast rows, falling back to its station's cleaned history."""
    columns = (*STATION_HOUR_KEY, *WEATHER_MEASURES)
    live = forecast.join(hubs, "airport_iata", "left_semi")
    hubs_without_forecast = hubs.join(
        forecast.select("airport_iata").distinct(), "airport_iata", "left_anti"
    )
    fallback = weather.join(
        airports.join(hubs_without_forecast, "airport_iata", "left_semi"),
        "airport_icao",
    )
    return live.selectExpr(
        "airport_iata", "'live' AS weather_source", *columns
    ).unionByName(
        fallback.selectExpr("airport_iata", "'history' AS weather_source", *columns)
    )


def with_station(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``station``, the ICAO code of the hub."""
    return look_up(
        df,
        select_columns(airports, "airport_iata", station="airport_icao"),
        "airport_iata",
    )


def with_side_weather(
    df: DataFrame, side_weather: DataFrame, join: LookupFn = look_up
) -> DataFrame:
    """Join one side of a ``FlightWeather`` on the exact prediction hour, with no fallback hour."""
    return join(
        df,
        side_weather,
        *(name for name in side_weather.columns if not name.startswith("wx_")),
    )


def with_weather(
    flights: DataFrame, weather: FlightWeather, join: LookupFn = look_up
) -> DataFrame:
    """Add all measures at the hub (``wx_hub_``) and at the other airport (``wx_other_``)."""
    return with_side_weather(
        with_side_weather(flights, weather.hub, join), weather.other, join
    )


def with_weather_flags(flights: DataFrame) -> DataFrame:
    """Add wind, gust, precipitation and snow flags for both airports; 0 if weather is missing."""
    return with_columns(
        flights,
        **{
            f"{side}_{name}": indicator(f"wx_{side}_{measure} {condition}")
            for side in SIDES
            for name, (measure, condition) in FLAG_RULES.items()
        },
    )


def _normalize_weather(history: DataFrame) -> DataFrame:
    return select_columns(
        history,
        "weather_id",
        airport_icao=text.normalize_code("airport_icao"),
        hour_utc="hour_utc",
        **{name: nan_to_null(name) for name in WEATHER_MEASURES},
    ).filter(_HAS_STATION_HOUR)


def _rename_for_side(weather: DataFrame, side: str, *keys: str) -> DataFrame:
    measure_aliases = {f"wx_{side}_{name}": name for name in WEATHER_MEASURES}
    return select_columns(weather, *keys, ref_hour_utc="hour_utc", **measure_aliases)
