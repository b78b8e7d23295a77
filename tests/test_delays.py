"""Test delay resolution, snapshot upserts and delay propagation against hand-computed values."""

from datetime import date

import pytest

from flightlens.operators import dashboard, knock_on, rotations, snapshots
from flightlens.operators.columns import with_columns
from flightlens.operators.labels import label_flights
from flightlens.operators.requests import (
    nearest_flight_status,
    parse_requests,
    with_requested_flight,
)
from flightlens.operators.status import with_live_status
from flightlens.operators.weather import weather_feature_columns
from flightlens.schemas import FLIGHT_STATUS_SCHEMA, FLIGHTS_SCHEMA, PREDICTIONS_SCHEMA
from tests.building import utc_time, flight, make_df, values


def labelled(spark, rows):
    return label_flights(make_df(spark, "flights", rows))


def predicted(spark, rows, minutes: float = 0):
    """Build labelled flights with no live status and a delay probability of 0.5."""
    flights_df = with_live_status(
        labelled(spark, rows), make_df(spark, FLIGHT_STATUS_SCHEMA, [])
    )
    return with_columns(flights_df, p_delay_15="0.5D", minutes_ui=f"{minutes}D")


def test_resolve_delay_follows_source_precedence(spark):
    cases = {
        (0, 40, 50, None): (0, "confirmed", "On Time"),
        (None, 5, 50, None): (5, "fids", "Minor Delay"),
        (None, 4, 30, None): (30, "model", "Major Delay"),
        (None, -1, 50, "EnRoute"): (-1, "fids", "Early"),
        (None, 4, 0, "EnRoute"): (4, "fids", "En Route"),
        (None, None, 0, None): (0, "model", "On Time"),
        (None, None, None, "Unknown"): (None, "fids", "On Time"),
        (90, None, None, "Landed"): (90, "confirmed", "Landed"),
    }
    numeric_columns = ("n", "confirmed_delay_min", "y_delay_min", "minutes_ui")
    schema = dict.fromkeys(numeric_columns, "double") | {"op_status": "string"}
    df = make_df(
        spark, schema, [dict(zip(schema, (n, *case))) for n, case in enumerate(cases)]
    )
    resolved_df = snapshots.resolve_delay(df)
    assert values(
        resolved_df, "resolved_delay_min", "delay_source", "delay_status"
    ) == [*cases.values()]


def test_overnight_arrival_does_not_match_departure_day_status(spark):
    arrival = flight(
        1, "01:00", movement="arrival", dep_sched_utc=utc_time("2026-03-04 22:00")
    )
    status_row = {
        "number_raw": "X1 1",
        "flight_date": date(2026, 3, 4),
        "op_status": "Landed",
    }
    joined_df = with_live_status(
        labelled(spark, [arrival]), make_df(spark, FLIGHT_STATUS_SCHEMA, [status_row])
    )
    assert values(joined_df, "op_status") == [None]


def test_upsert_preserves_identity_columns_and_overwrites_with_nulls(spark):
    old_rows = [flight(1, "10:00", 10, other_airport_icao=None), flight(2, "11:00", 20)]
    new_rows = [flight(1, "10:00"), flight(3, "12:00", 30)]
    existing_df, batch_df = (
        snapshots.build_flight_snapshots(labelled(spark, rows))
        for rows in (old_rows, new_rows)
    )
    upserted_df = snapshots.upsert_snapshots(existing_df, batch_df)
    for result_df in (upserted_df, snapshots.upsert_snapshots(upserted_df, batch_df)):
        actual = values(result_df, "destination", "resolved_delay_min")
        assert actual == [(None, None), ("XOTH", 20), ("XOTH", 30)]


def test_snapshots_deduplicate_flight_listed_on_two_boards(spark):
    schema = FLIGHTS_SCHEMA | {
        "fetched_at": "timestamp",
        "poll_id": "bigint",
        "entry_no": "int",
    }
    rows = [
        flight(
            1,
            "10:00",
            delay,
            airport_iata=hub,
            fetched_at=utc_time("09:00"),
            poll_id=n,
            entry_no=1,
        )
        for n, (hub, delay) in enumerate([("ONE", 5), ("TWO", 9)])
    ]
    entries_df = make_df(spark, schema, rows)
    columns = ("airport_iata", "resolved_delay_min")
    assert values(snapshots.build_board_snapshots(entries_df), *columns) == [("ONE", 9)]
    assert values(snapshots.build_window_snapshots(entries_df), *columns) == [
        ("TWO", 9)
    ]


def test_day_without_delays_gets_placeholder_cause(spark):
    rows = [flight(1, "10:00", 0), flight(2, "10:00", 0)]
    rows += [
        flight(n, "2026-03-06 10:00", delay) for n, delay in ((3, 0), (4, 45), (5, 6))
    ]
    causes_df = dashboard.cause_breakdown(
        snapshots.build_flight_snapshots(labelled(spark, rows))
    )
    assert values(
        causes_df, "cause", "n_flights", "cause_rank", by=["flight_date", "cause_rank"]
    ) == [
        ("No delay data", 1, 1),
        ("Congestion", 1, 1),
        ("Reactionary", 1, 2),
    ]


def test_requests_match_nearest_flight_and_break_ties_by_lowest_id(spark):
    times = {5: "10:00", 4: "10:00", 3: "12:00", 6: "14:00"}
    flights_df = labelled(
        spark, [flight(n, time, number_raw="X1") for n, time in times.items()]
    )
    requested_flights = [
        ("X1", "10:00"),
        ("X1", "11:00"),
        ("X1", "13:00"),
        ("X1", "23:00"),
        ("X2", "10:00"),
        ("X1", "?"),
    ]
    rows = [
        {"request_id": n, "number_raw": number, "sched_text": f"2026-03-05 {time}"}
        for n, (number, time) in enumerate(requested_flights)
    ]
    requests_df = parse_requests(make_df(spark, "flight_requests", rows))
    nearest_df = nearest_flight_status(
        requests_df, flights_df, make_df(spark, FLIGHT_STATUS_SCHEMA, [])
    )
    assert values(nearest_df, "flight_id") == [4, 3, 3, 6, None]
    rejections = values(with_requested_flight(requests_df, flights_df), "rejection")
    assert rejections == [None, *["unknown flight"] * 4, "bad time"]


def test_knock_on_delay_decays_and_stops_at_window_bounds(spark):
    times = ["10:00", "10:00", "10:10", "10:20", "10:30", "10:40", "10:50", "13:50"]
    flights_df = predicted(
        spark, [flight(n, time) for n, time in enumerate(times)], minutes=50
    )
    knock_on_df = knock_on.compute_knock_on_delays(flights_df, flights_df).filter(
        "flight_id IN (0, 6)"
    )
    assert values(
        knock_on_df, "next_flight_id", "added_min", "severity", by=["step_no"]
    ) == [
        (2, 30, "high"),
        (3, 18, "moderate"),
        (4, 11, "minor"),
        (5, 6, "minor"),
    ]


def test_knock_on_closure_propagates_until_delay_decays_to_zero(spark):
    rows = [flight(n, f"{2 * n:02}:00", 900 if n == 0 else 0) for n in range(12)]
    expected = [720, 432, 259, 155, 93, 56, 34, 20, 12, 7, 0, 0]
    assert (
        values(knock_on.knock_on_closure(labelled(spark, rows)), "expected_min")
        == expected
    )


def test_rotation_cascade_restarts_at_leg_with_reported_delay(spark):
    delays = [None, 40, 3, None, -2, 0]
    flights_df = predicted(
        spark, [flight(n, f"1{n}:00", delay) for n, delay in enumerate(delays)]
    )
    cascade_df = rotations.rotation_cascade(flights_df)
    assert values(cascade_df, "cascade_delay_min", "delay_source", "hops") == [
        (None, "none", None),
        (40, "fids", 0),
        (pytest.approx(12), "model_propagation", 1),
        (pytest.approx(3.6), "model_propagation", 2),
        (-2, "fids", 0),
        (pytest.approx(-0.6), "model_propagation", 1),
    ]
