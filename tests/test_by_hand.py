"""End-to-end query tests on small synthetic inputs with hand-computed expected values."""

import math
from datetime import date

import pytest

from flightlens.queries.catalog import QUERIES
from tests.building import (
    utc_time,
    make_board_poll,
    flight,
    make_status_poll,
    values,
    write_inputs,
)

AIRPORTS = [{"airport_iata": "HUB", "airport_icao": "XHUB"}]


@pytest.fixture
def over(spark, tmp_path):
    """Return a factory that writes the input tables and returns a function to run queries by name."""

    def make_query_runner(**tables: list[dict]):
        write_inputs(tmp_path, airports=AIRPORTS, **tables)
        return lambda name: QUERIES[name](spark, str(tmp_path))

    return make_query_runner


def test_next_rotations_and_delay_propagation(over):
    # Every flight has a delay probability of 0.25, so each leg propagates 15% of its delay.
    flights = [
        flight(1, "08:00", 45),
        flight(2, "10:00", 14, movement="arrival", aircraft_modes=" tail"),
        flight(3, "10:00", -3, other_airport_icao=None),
        flight(4, "12:00", 2),
        flight(5, "2026-03-06 00:00"),
        flight(6, "09:00", aircraft_modes=None),
    ]
    query = over(
        flights=flights,
        status_polls=[make_status_poll(1, "X1 4", "Cancelled", "07:00")],
    )
    assert values(query("next_rotations"), "*", by=["flight_id", "leg_no"]) == [
        (1, 1, 2, utc_time("10:00")),
        (1, 2, 3, utc_time("10:00")),
        (2, 1, 4, utc_time("12:00")),
        (3, 1, 4, utc_time("12:00")),
    ]
    assert values(query("delay_propagation"), "*", by=["flight_id", "leg_no"]) == [
        (1, 1, 2, "XOTH → HUB", 45, 6.8, 6.8, "model_propagation", "Minor Delay"),
        (1, 2, 3, "HUB → ?", 45, 6.8, -3, "fids", "Early"),
        (2, 1, 4, "HUB → XOTH", None, None, None, "none", "Cancelled"),
        (3, 1, 4, "HUB → XOTH", -3, -0.4, -0.4, "model_propagation", "Cancelled"),
    ]


def test_reactionary_chains_end_at_on_time_leg_null_delay_or_midnight(over):
    delays = [20, 15, 40, 14, 30, None, 50, 60]
    flights = [flight(n, f"{16 + n}:00", delay) for n, delay in enumerate(delays)]
    query = over(
        flights=[*flights, flight(8, "17:00", 0), flight(9, "2026-03-06 00:00", 70)]
    )
    assert values(query("reactionary_chains"), "*") == [
        (0, 2, "TAIL", 3, 20, 55),
        (6, 7, "TAIL", 2, 50, 60),
    ]


def test_dashboard_handles_both_dst_transitions(over):
    flights = [
        flight(1, "2026-03-28 23:30", 30),
        flight(2, "2026-03-29 00:59", 4),
        flight(3, "2026-03-29 01:00", 5),
        flight(4, "2026-03-29 01:00", 0),
        flight(5, "2026-03-29 01:30", 50),
        flight(6, "2026-03-29 01:00", 5, number_raw="X1 3"),
        flight(7, "2025-10-26 00:30", 10),
        flight(8, "2025-10-26 01:30", 0),
    ]
    landed_poll = make_status_poll(1, "X1 5", "Landed", "12:00") | {
        "flight_date": date(2026, 3, 29)
    }
    query = over(flights=flights, status_polls=[landed_poll])
    trend = values(query("hourly_delay_trend"), "*", by=["flight_date", "hour_label"])
    assert len(trend) == 48 and trend[26] == (
        "HUB",
        date(2026, 3, 29),
        "02:00",
        0,
        0,
        0,
    )
    assert [row[1:] for row in trend if row[3]] == [
        (date(2025, 10, 26), "02:00", 2, 1, 50),
        (date(2026, 3, 29), "00:00", 1, 1, 100),
        (date(2026, 3, 29), "01:00", 1, 0, 0),
        (date(2026, 3, 29), "03:00", 3, 1, 33.3),
    ]
    totals = values(
        query("daily_summary"), "total_flights", "delayed_flights", by=["flight_date"]
    )
    assert totals == [(2, 1), (5, 2)]


def test_traffic_counts_skip_empty_hours(over):
    times = ["06:10", "06:50", "09:00", "15:00", "22:00"]
    flights = [flight(n, time) for n, time in enumerate(times)] + [
        flight(5, "09:30", movement="arrival"),
        flight(6, "10:00", movement="arrival"),
        flight(7, "09:00", airline_icao=None),
        flight(8, None),
    ]
    query = over(flights=flights)
    assert values(query("airline_congestion"), "*") == [
        (0, 3, 4, 0, 0),
        (1, 3, 4, 0, 0),
        (2, 4, 5, 2, 2),
        (3, 3, 5, 0, 0),
        (4, 2, 3, 0, 0),
        (5, 4, 5, 2, 2),
        (6, 0, 0, 2, 2),
        (7, 1, 1, 0, 0),
        (8, 0, 0, 0, 0),
    ]
    count_columns = ("n_departures", "n_arrivals")
    by_hour = values(query("hourly_movements"), *count_columns, by=["hour_utc"])
    assert by_hour == [(2, 0), (2, 1), (0, 1), (1, 0), (1, 0)]
    by_airline = values(
        query("airline_hourly_movements"),
        *count_columns,
        by=["airline_icao", "hour_utc"],
    )
    assert by_airline == [(1, 0), (2, 0), (1, 1), (0, 1), (1, 0), (1, 0)]


def test_history_requires_twenty_observations_and_ends_before_live_window(over):
    # Flight n is n minutes late, except flight 20, whose delay is null.
    flights = [flight(n, f"08:{n:02}", None if n == 20 else n) for n in range(23)]
    for row in flights[:11]:
        row["other_airport_icao"] = "XFAR"
    query = over(
        flights=flights,
        board_polls=[make_board_poll(1, "X1 99", "12:00", fetched="09:21")],
    )
    assert values(query("airline_history"), "air_mean_delay_past") == [
        *[None] * 20,
        *[9.5, 9.5, 211 / 21],
    ]
    # The route history covers flights 11 to 20: nine non-null delays, and five of ten flights late.
    assert values(query("live_route_history"), "*") == [("HUB", 1, 1, None, 0.5, 9.5)]


def test_flight_lists_deduplication_and_column_completeness(over):
    flights = [
        flight(1, "10:00", 15, number_raw="X1 7"),
        flight(2, "10:00", None, number_raw="X1 7", airline_icao=None),
        flight(
            3,
            "11:00",
            15.5,
            movement="arrival",
            dep_sched_utc=utc_time("2026-03-04 23:00"),
        ),
        flight(4, "12:00", number_raw=None),
        flight(5, "12:00", number_raw=None),
    ]
    query = over(flights=flights)
    display_columns = (
        "flight_id",
        "airline_code",
        "route",
        "delay_min",
        "display_status",
    )
    assert values(query("recent_flights"), *display_columns, by=["list_no"]) == [
        (3, "XAA", "XOTH → HUB", 15.5, "Major Delay"),
        (1, "XAA", "HUB → XOTH", 15, "Minor Delay"),
        (2, "X1", "HUB → XOTH", 0, "On-Time"),
    ]
    deduplicated = values(
        query("dedup_flights"), "flight_id", "y_delay_min", "n_versions"
    )
    assert deduplicated == [(2, None, 2), (3, 15.5, 1), (4, None, 1), (5, None, 1)]
    assert values(query("status_worklist"), "*", by=["poll_order"]) == [
        ("X1 7", date(2026, 3, 5), "departure", "X17", 1),
        ("X1 3", date(2026, 3, 4), "arrival", "X13", 2),
    ]
    completeness = dict(
        values(query("column_completeness"), "column_name", "filled_pct")
    )
    assert len(completeness) == 8 and {
        name: pct for name, pct in completeness.items() if pct
    } == {
        "dep_sched_utc": 100,
        "dep_runway_utc": 20,
        "arr_sched_utc": 20,
        "arr_runway_utc": 20,
    }


def test_weather_and_daily_stats_features(over):
    def make_weather_row(
        weather_id: int, station: str, time: str, **measurements
    ) -> dict:
        return {
            "weather_id": weather_id,
            "airport_icao": station,
            "hour_utc": utc_time(time),
        } | measurements

    def make_traffic_row(traffic_id: int, airport: str, total: int) -> dict:
        key_fields = {"airport": airport, "stat_date": date(2026, 3, 6)}
        return key_fields | {"traffic_id": traffic_id, "tot_cnt": total}

    query = over(
        flights=[
            flight(1, "10:59", 20, aircraft_model="M"),
            flight(2, "2026-03-07 01:30"),
        ],
        weather_hourly=[
            make_weather_row(1, "XHUB", "08:00", wind_speed_10m=5, snowfall=1),
            make_weather_row(
                2, " xhub", "08:00", wind_speed_10m=25, precipitation=math.nan
            ),
            make_weather_row(3, "XOTH", "08:00", wind_gusts_10m=39.9, snowfall=0.1),
            make_weather_row(4, "XHUB", "10:00", temperature_2m=7),
        ],
        daily_traffic=[
            make_traffic_row(1, "XHUB", 100),
            make_traffic_row(2, "xhub", 200),
            make_traffic_row(3, " XHUB", 300),
        ],
    )
    assert values(query("flight_weather"), "*") == [
        (1, "XHUB", 25, *[None] * 5, 39.9, None, 0.1, None, 1, 0, 0, 0, 0, 0, 0, 1),
        (2, "XHUB", *[None] * 10, *[0] * 8),
    ]
    daily_columns = ("ref_date", "ans_traffic_tot_cnt", "ans_atfm_arrivals_cnt")
    assert values(query("flight_daily_stats"), *daily_columns) == [
        (date(2026, 3, 5), None, None),
        (date(2026, 3, 6), 200, None),
    ]
    training_columns = (
        "month",
        "dow",
        "hour",
        "minute",
        "is_weekend",
        "is_peak_wave",
        "temperature_2m",
    )
    assert values(query("training_table"), *training_columns) == [
        (3, 3, 10, 59, 0, 1, 7),
        (3, 5, 1, 30, 1, 0, None),
    ]
    missing_pct = pytest.approx(100 * 45 / 46)
    assert values(query("join_coverage"), "*") == [
        ("HUB", 2, 2, missing_pct, 50, 50, 0)
    ]
    input_columns = (
        "aircraft_model",
        "prev_delay_min",
        "prev_late15_safe",
        "weather_flags",
        "ref_year",
    )
    assert values(query("model_inputs"), *input_columns) == [
        ("M", 0, 0, [1, 0, 0, 0, 0, 0, 0, 1], 2026),
        ("__MISSING__", 20, 1, [0] * 8, 2026),
    ]


def test_status_counts_and_delay_source_agreement(over):
    polls = [
        *[make_status_poll(1, "X1 1", "EnRoute", "10:29", delay=99)] * 2,
        make_status_poll(2, "X1 1", "Landed", "10:30", delay=10),
        make_status_poll(3, "X1 2", "Cancelled", "10:59", delay=9),
        make_status_poll(4, "X1 3", "landed", "10:59", delay=0),
        make_status_poll(5, "X1 4", "Landed", "10:59") | {"payload": None},
    ]
    flights = [
        flight(n, "12:00", delay) for n, delay in enumerate([20, 5, None, 0], start=1)
    ]
    query = over(flights=flights, status_polls=polls)
    assert values(query("status_tallies"), "*") == [
        (utc_time("10:00"), 1, 0, 0, 1, 0),
        (utc_time("10:30"), 4, 1, 1, 0, 1),
    ]
    assert values(query("delay_source_agreement"), "*") == [("HUB", 4, 3, 2, 3, 7, 1)]


def test_open_flights_window_is_inclusive_and_ignores_future_status(over):
    times = ["07:59", "08:00", "15:00", "15:01", "10:00", "10:00"]
    flights = [
        flight(n, f"2026-03-29 {time}", status="Landed") for n, time in enumerate(times)
    ]
    responses = (2, "EnRoute", "08:00"), (4, "Landed", "09:00"), (5, "Landed", "09:01")
    polls = [
        make_status_poll(n, f"X1 {n}", status, f"2026-03-29 {time}")
        | {"flight_date": date(2026, 3, 29)}
        for n, status, time in responses
    ]
    result_df = over(flights=flights, status_polls=polls)("open_flights_in_window")
    assert values(result_df, "flight_id", "op_status") == [
        (1, None),
        (2, "EnRoute"),
        (5, None),
    ]


def test_airline_punctuality_and_threshold_sweep(over):
    flights = [
        flight(1, "10:00", 30),
        flight(2, "2026-02-28 23:30", 0),
        flight(3, "10:00", 15, airline_icao="XBB", codeshare_status="IsCodeshared"),
        flight(4, "10:00", -2, airline_icao="XBB"),
        flight(5, "10:00", None, airline_icao="XCC"),
    ]
    query = over(flights=flights)
    assert values(query("airline_punctuality"), "*", by=["punctuality_rank"]) == [
        ("HUB", date(2026, 3, 1), "XBB", 1, 0, 0, -2, 0, 1),
        ("HUB", date(2026, 3, 1), "XAA", 2, 1, 1, 15, 0.5, 2),
    ]
    sweep = values(query("threshold_sweep"), "*", by=["model_name", "threshold_pct"])
    assert len(sweep) == 38
    assert sweep[3] == ("bin15", 20, 2, 2, 0, 0.5, 1, 4 / 6)
    assert sweep[5] == ("bin15", 30, 0, 0, 2, None, 0, 0)
    assert sweep[19] == ("bin30", 5, 1, 3, 0, 0.25, 1, 0.4)
