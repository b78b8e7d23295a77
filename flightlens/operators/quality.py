"""Data quality checks on feeds and tables: completeness, payload validity and consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightlens.functions.text import string_array_literal
from flightlens.functions.times import parse_utc
from flightlens.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    with_missing_columns,
)
from flightlens.operators.daily import ATFM_COLUMNS, TRAFFIC_COLUMNS
from flightlens.operators.keyed import look_up
from flightlens.operators.status import with_live_status
from flightlens.schemas import BOARD_TIME_COLUMNS, WEATHER_MEASURES
from flightlens.sources.board import build_board_schema
from flightlens.sources.payloads import (
    deduplicate_polls,
    size_or_zero,
    json_starts_with,
    with_parsed_json,
)

_HUB_KEY = ["airport_iata"]


def column_completeness(
    flights: DataFrame, columns: Sequence[str] = BOARD_TIME_COLUMNS
) -> DataFrame:
    """Return the count and percentage of non-null values per hub and column."""
    counts = aggregate_by(
        flights, _HUB_KEY, n_rows="count(*)", **{c: f"count({c})" for c in columns}
    )
    return select_columns(
        counts.unpivot([*_HUB_KEY, "n_rows"], list(columns), "column_name", "n_filled"),
        *_HUB_KEY,
        "column_name",
        "n_filled",
        "n_rows",
        filled_pct="100 * n_filled / n_rows",
    )


def weather_coverage_aggs() -> dict[str, str]:
    """Return aggregate expressions for weather coverage.

    They give the percentage of null hub weather values and of rows with other-airport weather.
    """
    null_count_expr = " + ".join(
        f"int(wx_hub_{name} IS NULL)" for name in WEATHER_MEASURES
    )
    return {
        "hub_wx_missing_pct": f"try_divide(100 * sum({null_count_expr}), {len(WEATHER_MEASURES)} * count(*))",
        "other_wx_present_pct": _any_non_null_pct(
            [f"wx_other_{name}" for name in WEATHER_MEASURES]
        ),
    }


def join_coverage(flights: DataFrame, features: DataFrame) -> DataFrame:
    """Return the feature build's input and output row counts and join coverage per hub."""
    daily_column_types = dict.fromkeys((*TRAFFIC_COLUMNS, *ATFM_COLUMNS), "double")
    coverage = aggregate_by(
        with_missing_columns(features, daily_column_types),
        _HUB_KEY,
        rows_out="count(*)",
        **weather_coverage_aggs(),
        traffic_present_pct=_any_non_null_pct(TRAFFIC_COLUMNS),
        atfm_present_pct=_any_non_null_pct(ATFM_COLUMNS),
    )
    joined = look_up(
        aggregate_by(flights, _HUB_KEY, rows_in="count(*)"), coverage, *_HUB_KEY
    )
    return joined.fillna({"rows_out": 0})


def delay_source_agreement(flights: DataFrame, status: DataFrame) -> DataFrame:
    """Compare board delays with the status feed's confirmed delays, per hub."""
    delay_diff = "y_delay_min - confirmed_delay_min"
    return aggregate_by(
        with_live_status(flights, status),
        _HUB_KEY,
        n_flights="count(*)",
        n_confirmed="count(confirmed_delay_min)",
        n_both=f"count({delay_diff})",
        mean_gap_min=f"avg({delay_diff})",
        mean_abs_gap_min=f"avg(abs({delay_diff}))",
        n_disagree_15="count_if((y_delay_min >= 15) <> (confirmed_delay_min >= 15))",
    )


def audit_board_payloads(polls: DataFrame) -> DataFrame:
    """Report JSON validity, missing and unexpected keys, and entry counts for each board poll."""
    movement_schema = "struct<scheduledTime: struct<utc: string>>"
    parsed = with_parsed_json(
        deduplicate_polls(polls),
        build_board_schema(
            f"struct<departure: {movement_schema}, arrival: {movement_schema}>"
        ),
    )
    validated = with_columns(
        parsed,
        is_valid=f"well_formed AND {json_starts_with('payload', '{')}",
        members="json_object_keys(payload)",
    )
    expected_keys = string_array_literal(["arrivals", "departures"])

    def unscheduled_count_expr(movement: str) -> str:
        scheduled_time = parse_utc(f"item.{movement}.scheduledTime.utc")
        return size_or_zero(
            f"filter(document.{movement}s, item -> {scheduled_time} IS NULL)"
        )

    audit_exprs = {
        "missing_keys": _to_sorted_csv(f"array_except({expected_keys}, members)"),
        "extra_keys": _to_sorted_csv(f"array_except(members, {expected_keys})"),
        "n_departures": size_or_zero("document.departures"),
        "n_arrivals": size_or_zero("document.arrivals"),
        "n_unscheduled": f"{unscheduled_count_expr('departure')} + {unscheduled_count_expr('arrival')}",
    }
    return select_columns(
        validated, "poll_id", "is_valid", **_null_unless("is_valid", audit_exprs)
    )


def audit_forecast_payloads(polls: DataFrame) -> DataFrame:
    """Report missing and unexpected measures and array length mismatches per forecast location.

    A response without locations produces one row with ``location_no`` -1.
    """
    parsed = with_parsed_json(
        deduplicate_polls(polls), "array<struct<hourly: map<string, string>>>"
    )
    locations = parsed.selectExpr(
        "poll_id", "stations", "posexplode_outer(document.hourly) AS (position, lists)"
    )
    with_time_counts = with_columns(
        locations, n_times="coalesce(json_array_length(lists['time']), 0)"
    )
    measures = string_array_literal(WEATHER_MEASURES)
    audit_exprs = {
        "airport_icao": "get(stations, position)",
        "n_times": "n_times",
        "missing_measures": _to_sorted_csv(
            f"filter({measures}, name -> lists[name] IS NULL)"
        ),
        "extra_keys": _to_sorted_csv(
            f"array_except(map_keys(lists), {string_array_literal(['time', *WEATHER_MEASURES])})"
        ),
        "lengths_ok": f"""forall({measures},
            name -> coalesce(json_array_length(lists[name]) = n_times, lists[name] IS NULL))""",
    }
    return select_columns(
        with_time_counts,
        "poll_id",
        location_no="coalesce(position, -1)",
        **_null_unless("position >= 0", audit_exprs),
    )


def _any_non_null_pct(columns: Sequence[str]) -> str:
    return f"try_divide(100 * count(coalesce({', '.join(columns)})), count(*))"


def _to_sorted_csv(array_expr: str) -> str:
    return f"coalesce(array_join(sort_array({array_expr}), ','), '')"


def _null_unless(condition: str, column_exprs: dict[str, str]) -> dict[str, str]:
    return {name: f"IF({condition}, {sql}, NULL)" for name, sql in column_exprs.items()}
