"""Parser for the legacy current-weather feed: one observation per response, in m and m/s."""

from pyspark.sql import DataFrame

from flightlens.operators.columns import select_columns
from flightlens.schemas import OBSERVATION_SCHEMA
from flightlens.sources.payloads import deduplicate_polls, with_parsed_json

_RESPONSE_TYPE = """struct<
    dt: double, main: struct<temp: double, humidity: double>, visibility: double,
    wind: struct<speed: double>, weather: array<struct<main: string>>>"""

# Valid timestamp range (years 1 to 9999) in Unix epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def flatten_observations(polls: DataFrame) -> DataFrame:
    """Return one row, in km and km/h, per response that has a timestamp, ``main`` and ``wind``."""
    responses = with_parsed_json(deduplicate_polls(polls), _RESPONSE_TYPE).selectExpr(
        "poll_id", "location_code", "payload", "fetched_at", "inline(array(document))"
    )
    return select_columns(
        responses.filter("dt = rint(dt) AND main IS NOT NULL AND wind IS NOT NULL"),
        "poll_id",
        "location_code",
        recorded_at=f"""IF(dt BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND},
                           timestamp_seconds(bigint(dt)), NULL)""",
        temperature_celsius=_convert_units("main.temp", "1", "temperature_celsius"),
        humidity_pct="""IF(main.humidity = rint(main.humidity),
                           try_cast(main.humidity AS INT), NULL)""",
        visibility_km=_convert_units(
            "coalesce(visibility, 0)", "0.001", "visibility_km"
        ),
        wind_speed_kmh=_convert_units(
            "coalesce(wind.speed, 0)", "3.6", "wind_speed_kmh"
        ),
        conditions="get(weather, 0).main",
        raw_payload="payload",
        ingested_at="fetched_at",
    )


def _convert_units(value: str, factor: str, column: str) -> str:
    """Return SQL that scales a value as a decimal, for exact half rounding. Overflow gives null."""
    return f"try_cast(try_cast({value} AS DECIMAL(30, 20)) * {factor} AS {OBSERVATION_SCHEMA[column]})"
