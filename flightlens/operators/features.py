"""Build the feature tables in two passes or a single plan, with one output row per input flight.

The first pass adds labels, the aircraft's previous leg and weather. The second adds congestion,
delay history, weather flags and, if provided, daily metrics.

With ``hub_by_hub``, aircraft are tracked per hub and ``flight_id`` only needs to be unique within
a hub. Live windows use this mode so that each is processed independently of the others.

A long history is shuffled once, into ``Periods``, and the output is clustered by day. If the caller
passes ``periods``, the output keeps ``PERIOD_COLUMN`` so later steps can reuse the partitioning.
"""

from pyspark.sql import DataFrame

from flightlens.concurrency import run_concurrently
from flightlens.functions.numbers import clip
from flightlens.functions.times import utc_date, utc_hour
from flightlens.operators import history
from flightlens.operators.columns import with_columns
from flightlens.operators.congestion import (
    AIRLINE_HOUR_KEY,
    HUB_HOUR_KEY,
    TrafficCounts,
    compute_observed_traffic,
)
from flightlens.operators.daily import with_daily_metrics
from flightlens.operators.labels import SCHEDULED_TIME_EXPR, label_flights, with_delays
from flightlens.operators.periods import PERIOD_COLUMN, Periods
from flightlens.operators.weather import (
    FlightWeather,
    with_side_weather,
    with_weather,
    with_weather_flags,
)

# Clipping bounds, in minutes, for the previous-leg delay used by the models.
PREVIOUS_DELAY_RANGE = (-180, 600)
CALENDAR_FEATURES = {
    "ref_year": f"year({utc_date('ref_ts_utc')})",
    "sched_hour_utc": utc_hour("sched_utc"),
}


def base_features(
    flights: DataFrame,
    weather: FlightWeather,
    hub_by_hub: bool = False,
    periods: Periods | None = None,
) -> DataFrame:
    """Run the first pass: add labels, previous-leg features and weather to board rows."""
    labelled_df = label_flights(flights)
    internal_cols = _internal_columns(periods)
    periods = periods or Periods.of(labelled_df)
    df = label_flights(with_delays(periods.deal(flights, SCHEDULED_TIME_EXPR)))
    df = history.with_previous_leg_across_periods(
        periods, df, labelled_df, _hub_partition_keys(hub_by_hub)
    )
    return with_weather(df, weather, periods.by_prediction_hour()).drop(*internal_cols)


def full_features(
    base_df: DataFrame,
    daily_df: DataFrame | None = None,
    periods: Periods | None = None,
) -> DataFrame:
    """Run the second pass on the stored output of the first."""
    internal_cols = _internal_columns(periods)
    periods, traffic = _compute_periods_and_traffic(base_df, daily_df, periods)
    df = history.with_history_across_periods(periods, periods.deal(base_df), base_df)
    df = _finalize_features(_with_traffic(periods, df, traffic), fill=True)
    return with_weather_flags(df).drop(*internal_cols)


def build_features(
    flights: DataFrame,
    weather: FlightWeather,
    daily_df: DataFrame | None = None,
    hub_by_hub: bool = False,
    fill: bool = True,
    periods: Periods | None = None,
) -> DataFrame:
    """Run both passes on board rows in a single plan, with fewer and narrower shuffles.

    Window functions run before weather is joined. Features keyed only by hub and hour (traffic,
    baselines, hub weather, daily metrics) are combined per hour and joined to the flights once.
    If ``fill`` is false, missing history stays null so training can impute it from its own rows.
    """
    labelled_df = label_flights(flights)
    internal_cols = _internal_columns(periods)
    periods, traffic = _compute_periods_and_traffic(labelled_df, daily_df, periods)
    # Avoid look_up here: the next lookup would reuse its partitioning and not split a skewed hour.
    traffic = traffic._replace(
        hubs=traffic.hubs.join(weather.hub, list(HUB_HOUR_KEY), "left")
    )
    df = _with_traffic(
        periods,
        _with_history_features(periods, flights, labelled_df, hub_by_hub),
        traffic,
    )
    df = with_delays(_finalize_features(df, fill))
    df = with_side_weather(df, weather.other, periods.by_prediction_hour())
    return with_weather_flags(df).drop(*internal_cols)


def build_operational_features(
    flights: DataFrame, hub_by_hub: bool = False
) -> DataFrame:
    """Build the features from both passes that depend only on board rows."""
    labelled_df = label_flights(flights)
    periods, traffic = _compute_periods_and_traffic(labelled_df)
    df = _with_traffic(
        periods,
        _with_history_features(periods, flights, labelled_df, hub_by_hub),
        traffic,
    )
    return _finalize_features(df, fill=True).drop(PERIOD_COLUMN)


def _internal_columns(provided_periods: Periods | None) -> tuple[str, ...]:
    return () if provided_periods else (PERIOD_COLUMN,)


def _hub_partition_keys(hub_by_hub: bool) -> tuple[str, ...]:
    return ("airport_iata",) if hub_by_hub else ()


def _with_history_features(
    periods: Periods, flights: DataFrame, labelled_df: DataFrame, hub_by_hub: bool
) -> DataFrame:
    """Add history features, repartitioning before labelling to keep the shuffled rows narrow."""
    df = label_flights(periods.deal(flights, SCHEDULED_TIME_EXPR))
    df = history.with_previous_leg_across_periods(
        periods, df, labelled_df, _hub_partition_keys(hub_by_hub)
    )
    return history.with_history_across_periods(periods, df, labelled_df)


def _compute_periods_and_traffic(
    labelled_df: DataFrame,
    daily_df: DataFrame | None = None,
    provided_periods: Periods | None = None,
) -> tuple[Periods, TrafficCounts]:
    """Compute periods and traffic concurrently, then add hub baselines and daily metrics."""
    periods, traffic = run_concurrently(
        labelled_df.sparkSession,
        lambda: provided_periods or Periods.of(labelled_df),
        lambda: compute_observed_traffic(labelled_df, **history.DELAY_SUMS),
    )
    hourly_df = with_columns(traffic.hubs, **history.baselines()).drop(
        *history.DELAY_SUMS
    )
    hourly_df = (
        hourly_df if daily_df is None else with_daily_metrics(hourly_df, daily_df)
    )
    return periods, TrafficCounts(hourly_df, traffic.airlines)


def _with_traffic(
    periods: Periods, partitioned_df: DataFrame, traffic: TrafficCounts
) -> DataFrame:
    join = periods.by_prediction_hour()
    return join(
        join(partitioned_df, traffic.airlines, *AIRLINE_HOUR_KEY),
        traffic.hubs,
        *HUB_HOUR_KEY,
    )


def _finalize_features(df: DataFrame, fill: bool) -> DataFrame:
    return with_columns(
        df,
        **(history.HISTORY_FILL_EXPRS if fill else {}),
        prev_delay_min_safe=clip("prev_delay_min_safe", *PREVIOUS_DELAY_RANGE),
        **CALENDAR_FEATURES,
    ).drop(*history.baselines())
