"""Label board rows with best available times, delays and hub-side schedules."""

from pyspark.sql import DataFrame

from flightlens.functions import text
from flightlens.functions.delays import best_available_time
from flightlens.functions.numbers import clip, indicator
from flightlens.functions.times import (
    MICROS_PER_HOUR,
    floor_timestamp,
    minutes_between,
    add_micros,
)
from flightlens.operators.columns import with_columns

LABEL_COLUMNS = ("y_delay_min", "y_bin15", "y_bin30")

# Predictions are made this many hours before a flight's scheduled time.
LEAD_HOURS = 2
# Delays outside this range, in minutes, are treated as date errors and clipped.
DELAY_RANGE = (-300, 720)
# Sort by scheduled time with nulls last, breaking ties by load order.
FLIGHT_ORDER = ("sched_utc IS NULL", "sched_utc", "flight_id")
# Scheduled time at the hub. Also works on unlabelled board rows.
SCHEDULED_TIME_EXPR = f"IF({text.normalize_movement('movement')} = 'departure', dep_sched_utc, arr_sched_utc)"

_ENDPOINT_PREFIXES = ("dep", "arr")


def with_delays(flights: DataFrame) -> DataFrame:
    """Add best times and unclipped delays for departure and arrival, and an arrival delay bucket."""
    delays = {
        prefix: minutes_between(f"{prefix}_sched_utc", best_available_time(prefix))
        for prefix in _ENDPOINT_PREFIXES
    }
    arr_delay = delays["arr"]
    return with_columns(
        flights,
        **{
            f"{prefix}_best_utc": best_available_time(prefix)
            for prefix in _ENDPOINT_PREFIXES
        },
        **{f"{prefix}_delay_min": delays[prefix] for prefix in _ENDPOINT_PREFIXES},
        arr_delay_bucket_5_15_30=f"""CASE
            WHEN {arr_delay} < 5 THEN 0 WHEN {arr_delay} < 15 THEN 1
            WHEN {arr_delay} < 30 THEN 2 WHEN {arr_delay} >= 30 THEN 3 END""",
    )


def label_flights(flights: DataFrame, lead_hours: int = LEAD_HOURS) -> DataFrame:
    """Normalize the keys, and add the hub-side schedule, delay labels and prediction time.

    Departures use departure times and all other movements use arrival times. An unknown delay is
    labelled as not late.
    """
    code_cols = ("aircraft_modes", "airline_icao", "other_airport_icao")
    normalized_df = with_columns(
        flights,
        movement=text.normalize_movement("movement"),
        **{name: text.normalize_code(name) for name in code_cols},
    )
    hub_times_df = with_columns(
        normalized_df,
        sched_utc="IF(movement = 'departure', dep_sched_utc, arr_sched_utc)",
        best_utc=f"IF(movement = 'departure', {best_available_time('dep')}, {best_available_time('arr')})",
    )
    prediction_time = add_micros("sched_utc", -lead_hours * MICROS_PER_HOUR)
    delay = minutes_between("sched_utc", "best_utc")
    return with_columns(
        hub_times_df,
        ref_ts_utc=prediction_time,
        ref_hour_utc=floor_timestamp(prediction_time, MICROS_PER_HOUR),
        y_delay_min=clip(delay, *DELAY_RANGE),
        y_bin15=indicator(f"{delay} >= 15"),
        y_bin30=indicator(f"{delay} >= 30"),
    )
