"""Edge-case tests for scalar SQL expressions."""

import math
from datetime import date

from flightlens.functions import delays, numbers, text, times
from flightlens.operators.columns import with_columns
from tests.building import utc_time, make_df, values


def check(spark, data_type: str, expression: str, cases: dict) -> None:
    """Assert that ``expression`` maps each key of ``cases``, given as column ``x``, to its value."""
    df = make_df(
        spark,
        {"n": "int", "x": data_type},
        [{"n": n, "x": x} for n, x in enumerate(cases)],
    )
    assert dict(zip(cases, values(with_columns(df, y=expression), "y"))) == cases


def test_supported_timestamp_formats_parse_to_utc(spark):
    equivalent_timestamps = [
        "2026-03-08 02:35Z",
        "2026-03-08T02:35",
        "2026-03-08 02:35:00",
        "2026-03-08 07:35+05",
        "2026-03-08T02:05:00-00:30",
        "2026-03-07T23:05:00.000-03:30",
        "2026-03-08 20:35+18:00",
        "\t 2026-03-08T02:35:00.0Z\r\n",
    ]
    cases = dict.fromkeys(equivalent_timestamps, utc_time("2026-03-08 02:35"))
    cases["2024-02-29"] = utc_time("2024-02-29 00:00")
    cases["2026-03-08 02:35:07.000009"] = utc_time("2026-03-08 02:35:07.000009")
    check(spark, "string", times.parse_utc("x"), cases)


def test_invalid_timestamps_parse_to_null(spark):
    invalid_timestamps = [
        None,
        "",
        "now",
        "2026",
        "2026-3-5",
        "2026-02-30 10:15Z",
        "0000-01-01",
        "2026-03-05 24:00",
        "2026-03-05 10:60",
        "2026-03-05 10:15:60",
        "2026-03-05 10",
        "2026-03-05Z",
        "2026-03-05+01",
        "2026-03-05t10:15",
        "2026-03-05 10:15z",
        "2026-03-05 10:15 Z",
        "2026-03-05 10:15+18:01",
        "2026-03-05 10:15+0100",
        "2026-03-05 10:15:00.1234567",
        "２０２６-03-05",
    ]
    check(spark, "string", times.parse_utc("x"), dict.fromkeys(invalid_timestamps))


def test_local_time_handles_dst_transitions(spark):
    local_hours = {
        "2026-03-05 23:30": 0,
        "2026-03-29 00:30": 1,
        "2026-03-29 01:30": 3,
        "2026-10-25 00:30": 2,
        "2026-10-25 01:30": 2,
    }
    check(
        spark,
        "timestamp",
        times.local_hour("x"),
        {utc_time(time): h for time, h in local_hours.items()},
    )
    check(
        spark,
        "timestamp",
        times.local_date("x"),
        {utc_time("23:30"): date(2026, 3, 6), None: None},
    )


def test_utc_functions_handle_pre_epoch_timestamps(spark):
    pre_epoch = utc_time("1969-12-31 23:59:59.5")
    check(spark, "timestamp", times.utc_date("x"), {pre_epoch: date(1969, 12, 31)})
    check(
        spark,
        "timestamp",
        times.floor_timestamp("x", times.MICROS_PER_HOUR),
        {pre_epoch: utc_time("1969-12-31 23:00")},
    )
    check(
        spark,
        "timestamp",
        times.format_utc("x"),
        {pre_epoch: "1969-12-31 23:59:59+00:00"},
    )


def test_movements_and_codes_are_normalized(spark):
    movements = {
        "DEP\t": "departure",
        " Arr": "arrival",
        "Unknown": "unknown",
        " ": None,
        None: None,
    }
    check(spark, "string", text.normalize_movement("x"), movements)
    check(
        spark,
        "string",
        text.normalize_code("x"),
        {"\n ab c\t": "AB C", "\t": None, None: None},
    )


def test_quoted_escapes_quotes_and_backslashes(spark):
    check(spark, "int", text.quoted("it's a \\n"), {1: "it's a \\n"})


def test_clip_preserves_null(spark):
    check(
        spark,
        "double",
        numbers.clip("x", -300, 720),
        {-301: -300, 5: 5, 800: 720, None: None},
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["nan", "Infinity", "1e999", "12 min", "0x1p3", "5d", ""]
    )
    check(
        spark,
        "string",
        numbers.parse_number("x"),
        {" 12.7\t": 12.7, "-.5": -0.5, "1e2": 100} | invalid_cases,
    )


def test_non_finite_values_fall_back_to_default(spark):
    cases = {math.nan: 0, math.inf: 0, -math.inf: 0, None: 0, -2.5: -2.5}
    check(spark, "double", numbers.finite_or("x", "0D"), cases)


def test_round_half_even_uses_exact_binary_value(spark):
    inputs = [12.35, 12.25, 12.75, -12.35, 0.15, 0.45, 8.05, 1e300, 2.0]
    cases = {value: round(value, 1) for value in inputs} | {None: None}
    assert (cases[12.35], cases[12.25], cases[0.45]) == (12.3, 12.2, 0.5)
    check(spark, "double", numbers.round_half_even("x", 1), cases)


def test_confirmed_and_board_delays_use_different_rounding_modes(spark):
    noon = times.timestamp_literal(utc_time("12:00"))
    reported_times = [
        utc_time("12:00:03"),
        utc_time("12:00:09"),
        utc_time("11:59:45"),
        None,
    ]
    half_even_cases = dict(zip(reported_times, [0.0, 0.2, -0.2, None]))
    half_up_cases = dict(zip(reported_times, [0.1, 0.2, -0.3, None]))
    check(
        spark, "timestamp", delays.confirmed_delay_minutes(noon, "x"), half_even_cases
    )
    check(spark, "timestamp", delays.board_delay_minutes(noon, "x"), half_up_cases)
