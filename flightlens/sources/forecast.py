"""Parsers for the forecast feed: parallel arrays of hours and measures per requested station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightlens.functions.times import parse_utc
from flightlens.operators.columns import select_columns
from flightlens.schemas import WEATHER_MEASURES
from flightlens.sources.payloads import (
    deduplicate_polls,
    size_or_zero,
    get_latest_poll_per_hub,
    get_latest_usable_polls,
    with_parsed_json,
)


def build_forecast_schema(measures: Sequence[str] = WEATHER_MEASURES) -> str:
    """Return the DDL schema of a forecast response. The parser skips any omitted measures."""
    fields = ["time: array<string>", *(f"{name}: array<double>" for name in measures)]
    return f"array<struct<hourly: struct<{', '.join(fields)}>>>"


def flatten_forecast(polls: DataFrame) -> DataFrame:
    """Return one row per poll, location and forecast hour. Malformed responses yield no rows."""
    return _parse_forecast_hours(deduplicate_polls(polls))


def get_latest_forecast(polls: DataFrame) -> DataFrame:
    """Return the hourly rows of each hub's latest poll, or none if that poll is malformed."""
    return _parse_forecast_hours(get_latest_poll_per_hub(polls))


def live_forecast(polls: DataFrame) -> DataFrame:
    """Return the hourly rows of each hub's latest poll that has at least one forecast hour."""

    def filter_non_empty(candidates: DataFrame) -> DataFrame:
        parsed = with_parsed_json(candidates, build_forecast_schema(measures=()))
        return parsed.filter(
            f"exists(document, place -> {size_or_zero('place.hourly.time')} > 0)"
        )

    return _parse_forecast_hours(get_latest_usable_polls(polls, filter_non_empty))


def _parse_forecast_hours(polls: DataFrame) -> DataFrame:
    """Explode to one row per ``time`` entry, null-padding or truncating the measure arrays."""
    poll_columns = ("poll_id", "airport_iata", "fetched_at")
    locations = with_parsed_json(polls, build_forecast_schema()).selectExpr(
        *poll_columns,
        "stations",
        "posexplode(document.hourly) AS (location_no, hourly)",
    )
    arrays = ", ".join(
        f"coalesce(hourly.{name}, array())" for name in ("time", *WEATHER_MEASURES)
    )
    zipped = f"slice(arrays_zip({arrays}), 1, {size_or_zero('hourly.time')})"
    hours = locations.selectExpr(
        *poll_columns,
        "stations",
        "location_no",
        f"posexplode({zipped}) AS (hour_no, cells)",
    )
    return select_columns(
        hours,
        "poll_id",
        "location_no",
        "hour_no",
        "airport_iata",
        "fetched_at",
        airport_icao="get(stations, location_no)",
        hour_utc=parse_utc("cells.`0`"),
        **{
            name: f"cells.`{index}`"
            for index, name in enumerate(WEATHER_MEASURES, start=1)
        },
    )
