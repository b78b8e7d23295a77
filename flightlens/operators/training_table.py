"""Build and clean the simple training table of identity, calendar and hub weather features."""

from pyspark.sql import DataFrame

from flightlens.functions.numbers import clip, indicator, nan_to_null
from flightlens.functions.times import (
    MICROS_PER_HOUR,
    floor_timestamp,
    utc_date,
    utc_hour,
    utc_minute,
)
from flightlens.operators.columns import with_columns
from flightlens.operators.keyed import LookupFn, look_up

# Feature columns, in output order.
_IDENTITY_COLUMNS = (
    "movement",
    "airline_iata",
    "airline_icao",
    "other_airport_icao",
    "codeshare_status",
    "is_cargo",
    "aircraft_model",
)
_CALENDAR_COLUMNS = ("month", "dow", "hour", "minute", "is_weekend", "is_peak_wave")
_WEATHER_COLUMNS = (
    "temperature_2m",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
    "snowfall",
    "rain",
    "precipitation",
    "snow_depth",
    "cloud_cover_low",
    "cloud_cover_mid",
    "cloud_cover_high",
    "cloud_cover",
    "surface_pressure",
    "weather_code",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "vapour_pressure_deficit",
)
# Daily metrics, included only if already present in the input.
_DAILY_METRIC_COLUMNS = (
    "tot_cnt",
    "dep_cnt",
    "arr_cnt",
    "tot_ifr_cnt",
    "dep_ifr_cnt",
    "arr_ifr_cnt",
    "atfm_arr_delay_min_total",
    "atfm_arr_delay_min_per_arrival",
    "arrivals_delayed_rate",
    "arrivals_delayed15_rate",
)
FEATURE_COLUMNS = (
    *_IDENTITY_COLUMNS,
    *_CALENDAR_COLUMNS,
    *_WEATHER_COLUMNS,
    *_DAILY_METRIC_COLUMNS,
)

# Rows with a null in any of these columns are unusable for training.
REQUIRED_COLUMNS = (
    "movement",
    "airline_iata",
    "other_airport_icao",
    *_CALENDAR_COLUMNS,
    "temperature_2m",
    "wind_speed_10m",
    "precipitation",
    "cloud_cover",
    "surface_pressure",
)
# Plausible (min, max) range of each weather measure.
CLIP_BOUNDS = {
    "temperature_2m": (-40, 50),
    "wind_speed_10m": (0, 60),
    "wind_gusts_10m": (0, 80),
    "precipitation": (0, 200),
    "rain": (0, 200),
    "snowfall": (0, 200),
    "relative_humidity_2m": (0, 100),
    "cloud_cover": (0, 100),
    "cloud_cover_low": (0, 100),
    "cloud_cover_mid": (0, 100),
    "cloud_cover_high": (0, 100),
}


def build_training_rows(
    flights: DataFrame,
    weather: DataFrame,
    airports: DataFrame,
    time_column: str = "dep_sched_utc",
    join: LookupFn = look_up,
) -> DataFrame:
    """Build calendar and hub weather features at ``time_column``, dropping flights where it is null."""
    date_expr = utc_date(time_column)
    hour_expr = utc_hour(time_column)
    with_calendar = with_columns(
        flights.filter(f"{time_column} IS NOT NULL"),
        month=f"month({date_expr})",
        dow=f"weekday({date_expr})",
        hour=hour_expr,
        minute=utc_minute(time_column),
        is_weekend=indicator(f"weekday({date_expr}) >= 5"),
        is_peak_wave=indicator(
            f"{hour_expr} BETWEEN 6 AND 10 OR {hour_expr} BETWEEN 16 AND 20"
        ),
    )
    hub_weather = weather.join(airports, "airport_icao")
    return select_features(
        join(
            with_calendar,
            hub_weather,
            "airport_iata",
            hour_utc=floor_timestamp(time_column, MICROS_PER_HOUR),
        )
    )


def select_features(df: DataFrame) -> DataFrame:
    """Select ``flight_id`` and the feature columns, where present. Raises if there are no features."""
    feature_columns = _existing_columns(df, FEATURE_COLUMNS)
    if not feature_columns:
        raise ValueError("the rows have none of the training features")
    return df.select(*_existing_columns(df, ("flight_id",)), *feature_columns)


def clean_training_rows(df: DataFrame) -> DataFrame:
    """Cast numeric columns, drop incomplete rows and clip outliers. Missing columns are ignored."""
    numeric_columns = _existing_columns(df, (*_WEATHER_COLUMNS, *_DAILY_METRIC_COLUMNS))
    typed = with_columns(
        df,
        **{
            name: nan_to_null(f"try_cast({name} AS DOUBLE)") for name in numeric_columns
        },
        **{
            name: f"try_cast({name} AS INT)"
            for name in _existing_columns(df, _CALENDAR_COLUMNS)
        },
    )
    complete = typed.dropna(subset=_existing_columns(df, REQUIRED_COLUMNS))
    return with_columns(
        complete,
        **{
            name: clip(name, *CLIP_BOUNDS[name])
            for name in numeric_columns
            if name in CLIP_BOUNDS
        },
    )


def _existing_columns(df: DataFrame, names: tuple[str, ...]) -> list[str]:
    columns = set(df.columns)
    return [name for name in names if name in columns]
