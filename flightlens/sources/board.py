"""Parse the board feed: a hub's departures and arrivals, from an hour ago to six hours ahead."""

from pyspark.sql import DataFrame

from flightlens.functions.times import parse_utc
from flightlens.operators.columns import select_columns
from flightlens.sources.payloads import (
    deduplicate_polls,
    size_or_zero,
    get_latest_usable_polls,
    with_parsed_json,
)

# Map the movement and time type abbreviations in column names to the feed's JSON field names.
_MOVEMENT_FIELDS = {"dep": "departure", "arr": "arrival"}
_TIME_FIELDS = {
    "sched": "scheduledTime",
    "rev": "revisedTime",
    "pred": "predictedTime",
    "runway": "runwayTime",
}

_MOVEMENT_STRUCT_TYPE = f"""struct<
    airport: struct<iata: string, icao: string, name: string, timeZone: string>,
    {", ".join(f"{time_field}: struct<utc: string>" for time_field in _TIME_FIELDS.values())}>"""
_ITEM_TYPE = f"""struct<
    number: string, callSign: string, status: string, codeshareStatus: string, isCargo: boolean,
    airline: struct<name: string, iata: string, icao: string>,
    aircraft: struct<model: string, reg: string, modeS: string>,
    departure: {_MOVEMENT_STRUCT_TYPE}, arrival: {_MOVEMENT_STRUCT_TYPE}>"""


def build_board_schema(item_type: str = _ITEM_TYPE) -> str:
    """Return the board response schema. A narrower item type lets the parser skip other fields."""
    return f"struct<departures: array<{item_type}>, arrivals: array<{item_type}>>"


def flatten_board(polls: DataFrame) -> DataFrame:
    """Flatten polls into one typed flight row per entry. Malformed responses produce no rows."""
    return _parse_entries(deduplicate_polls(polls))


def live_board(polls: DataFrame) -> DataFrame:
    """Return the entries of each hub's latest non-empty poll."""

    def filter_non_empty(candidates: DataFrame) -> DataFrame:
        parsed = with_parsed_json(
            candidates, build_board_schema("struct<number: string>")
        )
        return parsed.filter(
            f"{size_or_zero('document.departures')} + {size_or_zero('document.arrivals')} > 0"
        )

    return _parse_entries(get_latest_usable_polls(polls, filter_non_empty))


def _parse_entries(polls: DataFrame) -> DataFrame:
    all_items_expr = (
        "coalesce(document.departures, array()) || coalesce(document.arrivals, array())"
    )
    items = with_parsed_json(polls, build_board_schema()).selectExpr(
        "poll_id",
        "fetched_at",
        "airport_iata",
        f"{size_or_zero('document.departures')} AS n_departures",
        f"posexplode({all_items_expr}) AS (position, item)",
    )
    is_departure = "position < n_departures"
    other_airport = f"IF({is_departure}, item.arrival.airport, item.departure.airport)"
    return select_columns(
        items,
        "poll_id",
        entry_no="position + 1",
        fetched_at="fetched_at",
        movement=f"IF({is_departure}, 'departure', 'arrival')",
        airport_iata="airport_iata",
        number_raw="item.number",
        call_sign="item.callSign",
        status="item.status",
        codeshare_status="item.codeshareStatus",
        is_cargo="item.isCargo",
        **{
            f"airline_{field}": f"item.airline.{field}"
            for field in ("name", "iata", "icao")
        },
        aircraft_model="item.aircraft.model",
        aircraft_reg="item.aircraft.reg",
        aircraft_modes="item.aircraft.modeS",
        **{
            f"other_airport_{field}": f"{other_airport}.{field}"
            for field in ("iata", "icao", "name")
        },
        other_airport_tz=f"{other_airport}.timeZone",
        **{
            f"{movement}_{time_type}_utc": parse_utc(
                f"item.{movement_field}.{time_field}.utc"
            )
            for movement, movement_field in _MOVEMENT_FIELDS.items()
            for time_type, time_field in _TIME_FIELDS.items()
        },
    )
