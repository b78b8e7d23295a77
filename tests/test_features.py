"""Feature engineering tests with hand-computed expected values."""

import math

import pytest

from flightlens.operators import congestion, history
from flightlens.operators.features import (
    base_features,
    full_features,
    build_operational_features,
)
from flightlens.operators.labels import label_flights
from flightlens.operators.training_table import clean_training_rows, select_features
from flightlens.operators.weather import clean_weather, current_weather
from flightlens.plans.analysis import Analysis
from flightlens.sources.scratch import materialize
from tests.building import utc_time, flight, make_df, values
from tests.comparing import assert_tables_equal


def labelled(spark, rows):
    return label_flights(make_df(spark, "flights", rows))


def test_previous_leg_features_are_point_in_time_correct(spark):
    schedule = [
        ("06:00", 20),
        ("08:20", 35),
        ("10:00", None),
        ("14:00", -5),
        ("18:00", 800),
    ]
    rows = [flight(n, *leg) for n, leg in enumerate(schedule)]
    rows += [flight(n, f"{n}:00", 9, aircraft_modes=" ") for n in (10, 20)]
    legs_df = history.with_previous_leg(labelled(spark, rows))
    prev_leg_columns = ("prev_delay_min_safe", "prev_late15_safe", "prev_late30_safe")
    assert values(legs_df, "y_delay_min", *prev_leg_columns) == [
        (20, None, None, None),
        (35, 20, 1, 0),
        (None, None, None, None),
        (-5, None, None, None),
        (720, -5, 0, 0),
        (9, None, None, None),
        (9, None, None, None),
    ]


@pytest.mark.parametrize(
    ("hours", "expected"),
    [("observed", [(5, 9), (9, 10), (8, 10), (5, 8)]), ("clock", [(5, 5)] * 4)],
)
def test_congestion_window_skips_empty_hours_only_in_observed_mode(
    spark, hours, expected
):
    times = ["05:10"] * 2 + ["06:59"] * 3 + ["09:00"] * 4 + ["10:30", None]
    flights_df = labelled(spark, [flight(n, time) for n, time in enumerate(times)])
    counts_df = congestion.with_hub_congestion(flights_df, hours).dropDuplicates(
        ["sched_utc"]
    )
    assert values(counts_df, "hub_dep_cnt_pm1h", "hub_dep_cnt_pm2h") == [
        *expected,
        (None, None),
    ]


def test_insufficient_history_falls_back_to_baselines(spark):
    rows = [
        flight(n, f"06:{n:02}", delay) for n, delay in enumerate([*range(1, 11), 100])
    ]
    features_df = build_operational_features(make_df(spark, "flights", rows))
    mean = pytest.approx(155 / 11)
    rate = pytest.approx(1 / 11)
    assert values(features_df, *history.HISTORY_COLUMNS) == [
        (mean, rate, mean)
    ] * 10 + [(5.5, 0, mean)]


def test_early_flight_is_excluded_from_its_own_route_history(spark):
    rows = [
        flight(1, "12:00", -120),
        flight(2, "12:00", 0),
        flight(3, "11:59"),
        flight(4, None),
    ]
    assert values(history.knowable_route_history(labelled(spark, rows)), "n_known") == [
        0,
        1,
        0,
        0,
    ]


def test_staged_feature_build_matches_single_plan(spark, odd_dir):
    analysis = Analysis(spark, odd_dir)
    base_df = materialize(base_features(analysis.flights, analysis.flight_weather))
    staged_df = full_features(base_df, analysis.daily)
    assert (
        len(base_df.columns),
        len(staged_df.columns),
        len(analysis.features.columns),
    ) == (89, 124, 124)
    assert_tables_equal(
        staged_df.toArrow(), analysis.features.select(staged_df.columns).toArrow()
    )


def test_weather_deduplication_keeps_latest_row_without_filling_nulls(spark):
    rows = [
        {
            "weather_id": 1,
            "airport_icao": "XONE",
            "hour_utc": utc_time("10:00"),
            "rain": 1,
            "snowfall": 2,
        },
        {
            "weather_id": 2,
            "airport_icao": " xone\t",
            "hour_utc": utc_time("10:00"),
            "rain": math.nan,
        },
        {"weather_id": 3, "airport_icao": " ", "hour_utc": utc_time("10:00")},
        {
            "weather_id": 4,
            "airport_icao": "XONE",
            "hour_utc": utc_time("09:00"),
            "rain": 3,
        },
    ]
    hourly_df = make_df(spark, "weather_hourly", rows)
    assert values(clean_weather(hourly_df), "rain", "snowfall", by=["hour_utc"]) == [
        (3, None),
        (None, None),
    ]
    assert values(current_weather(hourly_df), "rain") == [None]
    assert values(current_weather(hourly_df, as_of=utc_time("09:30")), "rain") == [3]


def test_cleaning_handles_string_values_and_missing_columns(spark):
    schema = {"flight_id": "int", "temperature_2m": "string", "rain": "string"}
    rows = [(1, "99", "junk"), (2, "warm", "1"), (3, "NaN", "1"), (4, "-3.5", "-1")]
    cleaned_df = clean_training_rows(
        make_df(spark, schema, [dict(zip(schema, row)) for row in rows])
    )
    assert values(cleaned_df, *schema) == [(1, 50, None), (4, -3.5, 0)]
    assert values(clean_training_rows(cleaned_df), *schema) == values(
        cleaned_df, *schema
    )
    with pytest.raises(ValueError, match="none of the training features"):
        select_features(cleaned_df.select("flight_id"))
