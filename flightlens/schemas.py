"""Schemas of the input and warehouse tables, as ordered mappings from column name to SQL type."""

from collections.abc import Mapping

TableSchema = Mapping[str, str]


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to the DDL string that Spark's readers accept."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


# Hourly weather measures, named as in the forecast feed.
WEATHER_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "snowfall",
    "snow_depth",
    "rain",
    "weather_code",
    "surface_pressure",
    "cloud_cover",
    "cloud_cover_low",
    "cloud_cover_mid",
    "cloud_cover_high",
    "visibility",
    "vapour_pressure_deficit",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
    "is_day",
    "dew_point_2m",
    "wet_bulb_temperature_2m",
    "boundary_layer_height",
    "sunshine_duration",
)

# Scheduled, revised, predicted and runway times for both departure and arrival.
BOARD_TIME_COLUMNS = tuple(
    f"{movement}_{time_type}_utc"
    for movement in ("dep", "arr")
    for time_type in ("sched", "rev", "pred", "runway")
)
# Estimated and actual time of departure and arrival, from the status feed.
STATUS_TIME_COLUMNS = ("etd_utc", "atd_utc", "eta_utc", "ata_utc")

FLIGHTS_SCHEMA = {
    "flight_id": "bigint",
    "movement": "string",
    "airport_iata": "string",
    "number_raw": "string",
    "call_sign": "string",
    "status": "string",
    "codeshare_status": "string",
    "is_cargo": "boolean",
    "airline_name": "string",
    "airline_iata": "string",
    "airline_icao": "string",
    "aircraft_model": "string",
    "aircraft_reg": "string",
    "aircraft_modes": "string",
    "other_airport_iata": "string",
    "other_airport_icao": "string",
    "other_airport_name": "string",
    "other_airport_tz": "string",
    **dict.fromkeys(BOARD_TIME_COLUMNS, "timestamp"),
}

STATION_WEATHER_SCHEMA = {
    "airport_icao": "string",
    "hour_utc": "timestamp",
    **dict.fromkeys(WEATHER_MEASURES, "double"),
}
WEATHER_HOURLY_SCHEMA = {"weather_id": "bigint", **STATION_WEATHER_SCHEMA}

TRAFFIC_METRIC_FIELDS = dict.fromkeys(
    ("dep_cnt", "arr_cnt", "tot_cnt", "dep_ifr_cnt", "arr_ifr_cnt", "tot_ifr_cnt"),
    "bigint",
)
# Arrival delay caused by air traffic flow management (ATFM).
ATFM_METRIC_FIELDS = {
    "arrivals_cnt": "bigint",
    "atfm_arr_delay_min_total": "double",
    "arrivals_delayed_cnt": "bigint",
    "arrivals_delayed15_cnt": "bigint",
    "atfm_arr_delay_min_per_arrival": "double",
    "arrivals_delayed_rate": "double",
    "arrivals_delayed15_rate": "double",
}

# Flight features that a what-if request or scenario can override.
OVERRIDE_FIELDS = {
    "wind_speed_10m": "double",
    "wind_gusts_10m": "double",
    "precipitation": "double",
    "snowfall": "double",
    "visibility": "double",
    "weather_code": "int",
    "prev_delay_min_safe": "double",
    "hub_arr_1h": "double",
    "hub_dep_1h": "double",
}

_POLL_FIELDS = {"poll_id": "bigint", "fetched_at": "timestamp", "payload": "string"}
_AIRPORT_DAY_FIELDS = {"airport": "string", "stat_date": "date"}

INPUT_SCHEMAS: dict[str, TableSchema] = {
    "flights": FLIGHTS_SCHEMA,
    "weather_hourly": WEATHER_HOURLY_SCHEMA,
    "daily_traffic": {
        "traffic_id": "bigint",
        **_AIRPORT_DAY_FIELDS,
        **TRAFFIC_METRIC_FIELDS,
    },
    "daily_atfm": {"atfm_id": "bigint", **_AIRPORT_DAY_FIELDS, **ATFM_METRIC_FIELDS},
    "board_polls": {**_POLL_FIELDS, "airport_iata": "string"},
    "status_polls": {
        **_POLL_FIELDS,
        "number_raw": "string",
        "flight_date": "date",
        "movement": "string",
    },
    "forecast_polls": {
        **_POLL_FIELDS,
        "airport_iata": "string",
        "stations": "array<string>",
    },
    "observation_polls": {**_POLL_FIELDS, "location_code": "string"},
    "flight_extracts": {
        "extract_id": "bigint",
        "received_at": "timestamp",
        "api_payload": "string",
        "csv_text": "string",
    },
    "flight_requests": {
        "request_id": "bigint",
        "number_raw": "string",
        "sched_text": "string",
        **OVERRIDE_FIELDS,
    },
    "airports": {"airport_iata": "string", "airport_icao": "string"},
    "model_trees": {
        "tree_id": "bigint",
        "model_name": "string",
        "split_features": "array<string>",
        "split_borders": "array<double>",
        "leaf_values": "array<double>",
    },
}

# One record of the legacy flat flight feed.
EXTRACT_RECORD_SCHEMA = {
    "flight_number": "string",
    "airline_code": "string",
    "origin_airport": "string",
    "destination_airport": "string",
    "scheduled_departure_utc": "timestamp",
    "scheduled_arrival_utc": "timestamp",
    "actual_departure_utc": "timestamp",
    "actual_arrival_utc": "timestamp",
    "status": "string",
    "delay_minutes": "double",
}
RAW_FLIGHTS_SCHEMA = {
    "extract_id": "bigint",
    "record_no": "int",
    "record_source": "string",
    **EXTRACT_RECORD_SCHEMA,
    "ingested_at": "timestamp",
}
CLEANED_FLIGHTS_SCHEMA = {
    "source_id": "string",
    **EXTRACT_RECORD_SCHEMA,
    "delay_minutes": "int",
    "created_at": "timestamp",
    "last_seen": "struct<received_at: timestamp, extract_id: bigint, record_no: int>",
}

OBSERVATION_SCHEMA = {
    "location_code": "string",
    "recorded_at": "timestamp",
    "temperature_celsius": "decimal(5,2)",
    "humidity_pct": "int",
    "visibility_km": "decimal(6,2)",
    "wind_speed_kmh": "decimal(6,2)",
    "conditions": "string",
}
RAW_OBSERVATIONS_SCHEMA = {
    "poll_id": "bigint",
    **OBSERVATION_SCHEMA,
    "raw_payload": "string",
    "ingested_at": "timestamp",
}
CLEANED_OBSERVATIONS_SCHEMA = {"run_date": "date", **OBSERVATION_SCHEMA}

FLIGHT_STATUS_SCHEMA = {
    "poll_id": "bigint",
    "number_raw": "string",
    "flight_date": "date",
    "op_status": "string",
    **dict.fromkeys(STATUS_TIME_COLUMNS, "timestamp"),
    "confirmed_delay_min": "double",
    "fetched_at": "timestamp",
}

PREDICTIONS_SCHEMA = {
    "flight_id": "bigint",
    "number_raw": "string",
    "sched_utc": "timestamp",
    "p_delay_15": "double",
    "p_delay_30": "double",
    "pred_delay_15": "int",
    "pred_delay_30": "int",
    "minutes_pred": "double",
    "minutes_ui": "double",
    "ml_cause": "string",
    "cause_scores": "string",
    "predicted_at": "timestamp",
}

SNAPSHOT_SCHEMA = {
    "number_raw": "string",
    "sched_utc": "timestamp",
    "airport_iata": "string",
    "movement": "string",
    "airline_iata": "string",
    "destination": "string",
    "flight_date": "date",
    "resolved_delay_min": "double",
    "delay_source": "string",
    "delay_status": "string",
    "op_status": "string",
    "ml_cause": "string",
    "cause_scores": "string",
    "wx_weather_code": "double",
    "wx_precipitation": "double",
    "ml_p_delay_15": "double",
    "ml_p_delay_30": "double",
    "last_updated_utc": "timestamp",
}
# Identifies the board poll and entry in which a flight appeared. Values sort chronologically.
SIGHTING_TYPE = "struct<fetched_at: timestamp, poll_id: bigint, entry_no: int>"
STORED_SNAPSHOT_SCHEMA = {
    **SNAPSHOT_SCHEMA,
    "first_seen": SIGHTING_TYPE,
    "last_seen": SIGHTING_TYPE,
}
SIGHTED_FLIGHTS_SCHEMA = {
    "number_raw": "string",
    "sched_utc": "timestamp",
    "airport_iata": "string",
    "movement": "string",
    "airline_iata": "string",
    "other_airport_icao": "string",
    "ref_hour_utc": "timestamp",
    "y_delay_min": "double",
    "last_hub": "string",
    "first_seen": SIGHTING_TYPE,
    "last_seen": SIGHTING_TYPE,
}
SIGHTED_DAYS_SCHEMA = {
    "flight_date": "date",
    "last_hub": "string",
    **dict.fromkeys(("first_seen_at", "last_seen_at"), "timestamp"),
    **dict.fromkeys(("due_since", "weather_since", "weather_until"), "timestamp"),
}

_BOARD_POLL_FIELDS = {
    "poll_id": "bigint",
    "airport_iata": "string",
    "fetched_at": "timestamp",
    "n_entries": "bigint",
}
BOARD_HISTORY_SCHEMA = {
    **_BOARD_POLL_FIELDS,
    "flights": "array<struct<number_raw: string, sched_utc: timestamp, y_delay_min: double>>",
}
RUN_LOG_SCHEMA = {
    **_BOARD_POLL_FIELDS,
    **dict.fromkeys(("n_inserted", "n_updated", "n_delayed"), "bigint"),
    **dict.fromkeys(("board_age_min", "forecast_age_min"), "double"),
}
# The time from which a hub's run log rows must be recomputed. A null hub means all hubs.
STALE_LOG_SCHEMA = {"airport_iata": "string", "since": "timestamp"}
HUB_STATE_SCHEMA = {
    "airport_iata": "string",
    "last_cycle": "bigint",
    **dict.fromkeys(
        ("last_poll_at", "last_good_board_at", "last_forecast_at"), "timestamp"
    ),
    "last_failure": "struct<cycle: bigint, step: string>",
}

# State tables stored alongside the feature history, so that incremental loads avoid a full rebuild.
ROUTE_TOTALS_SCHEMA = {
    **dict.fromkeys(
        ("airport_iata", "movement", "airline_icao", "other_airport_icao"), "string"
    ),
    **dict.fromkeys(("_seconds", "_micros", "_known", "_late", "_flights"), "bigint"),
}
HUB_BASELINES_SCHEMA = {
    "airport_iata": "string",
    "mean_delay_min": "double",
    "rate15": "double",
}
LAST_LEGS_SCHEMA = {
    "aircraft_modes": "string",
    "sched_utc": "timestamp",
    "flight_id": "bigint",
    "best_utc": "timestamp",
    "y_delay_min": "double",
}
TRAFFIC_HOURS_SCHEMA = {
    **dict.fromkeys(("airport_iata", "counted", "airline_icao"), "string"),
    "hour_utc": "timestamp",
    **dict.fromkeys(("n_departures", "n_arrivals"), "bigint"),
}
LOGGED_FEATURE_FIELDS = {
    "sched_utc": "timestamp",
    **dict.fromkeys(("y_delay_min", "prev_delay_min", "prev_delay_min_safe"), "double"),
    **{
        f"hub_{movement}_cnt_pm{hours}h": "bigint"
        for hours in (1, 2)
        for movement in ("dep", "arr")
    },
    **{
        f"air_{movement}_cnt_pm{hours}h": "bigint"
        for movement in ("departure", "arrival")
        for hours in (1, 2)
    },
    "route_mean_delay_past": "double",
    "route_rate15_past": "double",
    "air_mean_delay_past": "double",
    **dict.fromkeys(("wx_hub_precipitation", "wx_other_precipitation"), "double"),
    **dict.fromkeys(("ans_traffic_tot_cnt", "ans_atfm_arrivals_cnt"), "bigint"),
}
SHORT_HISTORY_FLIGHTS_SCHEMA = {
    "flight_id": "bigint",
    "airport_iata": "string",
    **LOGGED_FEATURE_FIELDS,
}
# Versions of each day's scoring inputs and of the resulting predictions.
SCORED_DAYS_SCHEMA = dict.fromkeys(
    ("day", "features", "models", "baselines", "predictions"), "string"
)
FEATURE_CHANGES_SCHEMA = {
    "load_no": "int",
    "flight_id": "bigint",
    "change_type": "string",
    **LOGGED_FEATURE_FIELDS,
}

# Status and time from the first board row that lists a departure or arrival at its other airport.
FAR_ENDS_SCHEMA = {
    "number_raw": "string",
    "sched_utc": "timestamp",
    "movement": "string",
    "far_id": "bigint",
    "far_listing": "struct<status: string, best_utc: timestamp>",
}

FORECAST_SCHEMA = {
    "poll_id": "bigint",
    "location_no": "int",
    "hour_no": "int",
    "airport_iata": "string",
    "fetched_at": "timestamp",
    "airport_icao": "string",
    "hour_utc": "timestamp",
    **dict.fromkeys(WEATHER_MEASURES, "double"),
}
HUB_FORECASTS_SCHEMA = {
    "poll_id": "bigint",
    "airport_iata": "string",
    "fetched_at": "timestamp",
    "hour_utc": "timestamp",
    "weather_code": "double",
    "precipitation": "double",
}
FORECAST_HOURS_SCHEMA = {
    "airport_icao": "string",
    "hour_utc": "timestamp",
    "poll_id": "bigint",
    "fetched_at": "timestamp",
    **dict.fromkeys(WEATHER_MEASURES, "double"),
}
HOURLY_MOVEMENTS_SCHEMA = {
    "airport_iata": "string",
    "hour_utc": "timestamp",
    "n_departures": "bigint",
    "n_arrivals": "bigint",
}
DELAY_TREND_SCHEMA = {
    "airport_iata": "string",
    "flight_date": "date",
    "local_hour": "int",
    "total_flights": "bigint",
    "delayed_flights": "bigint",
    "delay_rate": "double",
}
DEFERRED_POLLS_SCHEMA = {
    **INPUT_SCHEMAS["forecast_polls"],
    **INPUT_SCHEMAS["status_polls"],
    "feed": "string",
    "cycle": "bigint",
}
FAILED_STEPS_SCHEMA = {
    "cycle": "bigint",
    "step": "string",
    "error": "string",
    "failed_at": "timestamp",
}
