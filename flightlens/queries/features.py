"""Queries for individual flight feature groups and the stored feature and training tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.times import date_literal, utc_date
from flightlens.operators import congestion, history, weather
from flightlens.operators.congestion import (
    AIRLINE_CONGESTION_COLUMNS,
    HUB_CONGESTION_COLUMNS,
)
from flightlens.operators.daily import ATFM_COLUMNS, TRAFFIC_COLUMNS, with_daily_metrics
from flightlens.operators.labels import (
    LABEL_COLUMNS,
    SCHEDULED_TIME_EXPR,
    label_flights,
)
from flightlens.plans import features
from flightlens.plans.analysis import Analysis
from flightlens.plans.upkeep import apply_load
from flightlens.plans.warehouse import Warehouse
from flightlens.sources.board import live_board
from flightlens.sources.scratch import materialize

_FLIGHT_COLUMNS = ("flight_id", "movement", "airport_iata", "number_raw")
_CODE_COLUMNS = ("airline_icao", "aircraft_modes", "other_airport_icao")
_TIME_AND_LABEL_COLUMNS = (
    "sched_utc",
    "ref_ts_utc",
    "ref_hour_utc",
    "best_utc",
    *LABEL_COLUMNS,
)


def flight_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's normalized keys, hub-side schedule, delay labels and prediction time."""
    id_columns = ("flight_id", "airport_iata", "movement", "number_raw", "airline_iata")
    return Analysis(spark, data_dir).labelled.select(
        *id_columns, *_CODE_COLUMNS, *_TIME_AND_LABEL_COLUMNS
    )


def previous_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft's previous-leg features, both actual and as known at prediction time."""
    legs = history.with_previous_leg(Analysis(spark, data_dir).labelled)
    return legs.select("flight_id", *history.PREVIOUS_LEG_COLUMNS)


def flight_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather features and flags for both airports at prediction time."""
    data = Analysis(spark, data_dir)
    flights = weather.with_weather(
        weather.with_station(data.labelled, data.airports), data.flight_weather
    )
    weather_columns = weather.weather_feature_columns(
        "wind_speed_10m", "wind_gusts_10m", "precipitation", "snowfall", "weather_code"
    )
    return weather.with_weather_flags(flights).select(
        "flight_id", "station", *weather_columns, *weather.WEATHER_FLAGS
    )


def hourly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per hub and scheduled hour."""
    return congestion.hourly_movements(Analysis(spark, data_dir).labelled)


def airline_hourly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per airline, hub and scheduled hour."""
    flights = Analysis(spark, data_dir).labelled
    return congestion.hourly_movements(flights, ("airport_iata", "airline_icao"))


def hub_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hub traffic over windows of three and five observed hours around each flight."""
    flights = congestion.with_hub_congestion(Analysis(spark, data_dir).labelled)
    return flights.select("flight_id", *HUB_CONGESTION_COLUMNS)


def airline_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airline traffic over windows of three and five observed hours around each flight."""
    flights = congestion.with_airline_congestion(Analysis(spark, data_dir).labelled)
    return flights.select("flight_id", *AIRLINE_CONGESTION_COLUMNS)


def clock_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hub and airline traffic over clock-hour windows, which do not span overnight gaps."""
    labelled = Analysis(spark, data_dir).labelled
    flights = congestion.with_hub_congestion(labelled, "clock")
    flights = congestion.with_airline_congestion(flights, "clock", traffic=labelled)
    return flights.select(
        "flight_id", *HUB_CONGESTION_COLUMNS, *AIRLINE_CONGESTION_COLUMNS
    )


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay and late rate of earlier flights on each flight's route."""
    flights = history.with_route_history(Analysis(spark, data_dir).labelled)
    return flights.select("flight_id", *history.ROUTE_HISTORY_COLUMNS)


def airline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay of earlier flights with the same airline, hub and movement."""
    flights = history.with_airline_history(Analysis(spark, data_dir).labelled)
    return flights.select("flight_id", "air_mean_delay_past")


def knowable_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time route history, using only flights that operated by prediction time."""
    return history.knowable_route_history(Analysis(spark, data_dir).labelled)


def live_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route and airline history for the live windows, computed from all stored flights."""
    data = Analysis(spark, data_dir)
    entries = label_flights(live_board(data.inputs.read("board_polls")))
    live_flights = materialize(
        entries.select(*history.ROUTE_KEY, "entry_no", "poll_id", "fetched_at")
    )
    flights = history.with_stored_history(live_flights, data.labelled)
    return flights.select(
        "airport_iata", "entry_no", "poll_id", *history.HISTORY_COLUMNS
    )


def hub_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall mean delay and late rate per hub."""
    return history.hub_baselines(Analysis(spark, data_dir).labelled)


def flight_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub's daily traffic and flow management (ATFM) metrics on the prediction date."""
    data = Analysis(spark, data_dir)
    if data.daily is None:
        raise FileNotFoundError(f"{data_dir} lacks daily_traffic or daily_atfm")
    flights = with_daily_metrics(data.labelled, data.daily)
    return flights.select("flight_id", "ref_date", *TRAFFIC_COLUMNS, *ATFM_COLUMNS)


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first-pass feature table and return its main columns."""
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    features.store_base_features(warehouse, data.flights, data.weather, data.airports)
    return warehouse.base_features.read().select(
        *_FLIGHT_COLUMNS,
        *_CODE_COLUMNS,
        "dep_delay_min",
        "arr_delay_min",
        "arr_delay_bucket_5_15_30",
        *_TIME_AND_LABEL_COLUMNS,
        *history.PREVIOUS_LEG_COLUMNS,
        *weather.weather_feature_columns(
            "precipitation",
            "snow_depth",
            "visibility",
            "vapour_pressure_deficit",
            "wind_speed_10m",
        ),
    )


def full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature table and return the columns added by the second pass."""
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    features.rebuild_features(warehouse, data.flights, data.flight_weather, data.daily)
    daily_columns = (
        "ref_date",
        "ans_traffic_tot_cnt",
        "ans_atfm_arrivals_cnt",
        "ans_atfm_atfm_arr_delay_min_per_arrival",
    )
    return warehouse.features.read().select(
        *_FLIGHT_COLUMNS,
        "sched_utc",
        "y_delay_min",
        "prev_delay_min_safe",
        *HUB_CONGESTION_COLUMNS,
        *AIRLINE_CONGESTION_COLUMNS,
        *history.HISTORY_COLUMNS,
        *weather.WEATHER_FLAGS,
        "ref_year",
        "sched_hour_utc",
        *(() if data.daily is None else daily_columns),
    )


def incremental_feature_update(
    spark: SparkSession, data_dir: str, late_day: date = date(2026, 3, 29)
) -> DataFrame:
    """Apply three incremental loads and return the feature inserts and updates from each.

    Load 1 contains the days before ``late_day``, load 2 the days after it plus unscheduled
    flights, and load 3 ``late_day`` itself as late-arriving data.
    """
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    sched_date = utc_date(SCHEDULED_TIME_EXPR)
    late_date = date_literal(late_day)
    load_no_expr = f"CASE WHEN {sched_date} < {late_date} THEN 1 WHEN {sched_date} = {late_date} THEN 3 ELSE 2 END"
    for load_no in (1, 2, 3):
        batch = data.flights.filter(f"{load_no_expr} = {load_no}")
        apply_load(warehouse, batch, data.flight_weather, data.daily, load_no)
    return warehouse.feature_changes.read()


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the basic training table."""
    return _build_training_warehouse(spark, data_dir).training.read()


def clean_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table, excluding incomplete rows and implausible weather."""
    warehouse = _build_training_warehouse(spark, data_dir)
    features.store_clean_training_table(warehouse)
    return warehouse.clean_training.read()


def _build_training_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    features.store_training_table(warehouse, data.flights, data.weather, data.airports)
    return warehouse
