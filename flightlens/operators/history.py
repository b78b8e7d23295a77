"""Historical delay features: the aircraft's previous leg, and route and airline aggregates.

All functions take labelled flights. Delays are summed as integers, with seconds and microseconds
kept separate, so that sums cannot overflow and means do not depend on partitioning.

When the input is only the most recent part of a history, ``initial_state_col`` names a struct column
with the state before it: the aircraft's last leg, or the group's ``DELAY_SUMS``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightlens.functions.numbers import double, indicator
from flightlens.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    add_micros,
    minutes_to_micros,
)
from flightlens.operators.columns import with_columns, select_columns, aggregate_by
from flightlens.operators.keyed import look_up
from flightlens.operators.labels import FLIGHT_ORDER
from flightlens.operators.periods import PERIOD_COLUMN, Periods
from flightlens.operators.series import Series
from flightlens.sources.scratch import materialize

AIRLINE_KEY = ("airport_iata", "movement", "airline_icao")
ROUTE_KEY = (*AIRLINE_KEY, "other_airport_icao")
AIRCRAFT_KEY = ("aircraft_modes", "_without_tail")

PREVIOUS_LEG_COLUMNS = (
    "prev_best_utc",
    "prev_delay_min",
    "prev_delay_min_safe",
    "prev_late15_safe",
    "prev_late30_safe",
)
ROUTE_HISTORY_COLUMNS = ("route_mean_delay_past", "route_rate15_past")
HISTORY_COLUMNS = (*ROUTE_HISTORY_COLUMNS, "air_mean_delay_past")
HISTORY_TO_BASELINE = dict(
    zip(HISTORY_COLUMNS, ("mean_delay_min", "rate15", "mean_delay_min"))
)
HISTORY_FILL_EXPRS = {
    name: f"coalesce({name}, {baseline})"
    for name, baseline in HISTORY_TO_BASELINE.items()
}

# Minimum number of earlier flights required to report a mean.
MIN_ROUTE_FLIGHTS, MIN_AIRLINE_FLIGHTS = 10, 20

# Per-flight terms of the sums used to compute the means.
_DELAY_SUM_TERMS = {
    "_seconds": f"{minutes_to_micros('y_delay_min')} DIV {MICROS_PER_SECOND}",
    "_micros": f"{minutes_to_micros('y_delay_min')} % {MICROS_PER_SECOND}",
    "_known": indicator("y_delay_min IS NOT NULL"),
}
_SUM_TERMS = {**_DELAY_SUM_TERMS, "_late": "y_bin15", "_flights": "1"}
DELAY_SUMS = {name: f"sum({term})" for name, term in _SUM_TERMS.items()}


def with_aircraft_key(flights: DataFrame) -> DataFrame:
    """Add the ``AIRCRAFT_KEY`` helper column. Each flight with no aircraft ID is its own group."""
    return with_columns(
        flights, _without_tail="IF(aircraft_modes IS NULL, flight_id, NULL)"
    )


def with_previous_leg(
    flights: DataFrame,
    series: Series | None = None,
    initial_state_col: str | None = None,
) -> DataFrame:
    """Add the best available time and delay of the same aircraft's previous flight.

    To prevent data leakage, the ``_safe`` columns are null unless that leg had happened by this
    flight's prediction time. They do not fall back to an older leg.
    """
    keyed_df = with_aircraft_key(flights)
    series = series or Series.over(keyed_df, AIRCRAFT_KEY, FLIGHT_ORDER)
    legs_df = series.preceding(keyed_df, "struct(best_utc, y_delay_min)", "_before")
    if initial_state_col:
        legs_df = with_columns(
            legs_df, _before=f"array(coalesce(_before[0], {initial_state_col}))"
        )
    delay = "_before[0].y_delay_min"

    def mask_future_value(expr: str) -> str:
        return f"IF(_before[0].best_utc <= ref_ts_utc, {expr}, NULL)"

    return with_columns(
        legs_df,
        prev_best_utc="_before[0].best_utc",
        prev_delay_min=delay,
        prev_delay_min_safe=mask_future_value(delay),
        prev_late15_safe=mask_future_value(indicator(f"{delay} >= 15")),
        prev_late30_safe=mask_future_value(indicator(f"{delay} >= 30")),
    ).drop("_before", "_without_tail")


def with_route_history(
    flights: DataFrame,
    series: Series | None = None,
    initial_state_col: str | None = None,
) -> DataFrame:
    """Add the mean delay and late rate of all flights scheduled earlier on the same route."""
    series = series or Series.over(flights, ROUTE_KEY, FLIGHT_ORDER)
    return with_columns(
        _with_running_totals(flights, series, _SUM_TERMS, initial_state_col),
        **_route_history_exprs(),
    ).drop(*_SUM_TERMS)


def with_airline_history(
    flights: DataFrame,
    series: Series | None = None,
    initial_state_col: str | None = None,
) -> DataFrame:
    """Add the mean delay of the airline's earlier flights with the same hub and movement."""
    series = series or Series.over(flights, AIRLINE_KEY, FLIGHT_ORDER)
    totals_df = _with_running_totals(
        flights, series, _DELAY_SUM_TERMS, initial_state_col
    )
    means_df = with_columns(
        totals_df, air_mean_delay_past=_mean_delay_expr(MIN_AIRLINE_FLIGHTS)
    )
    return means_df.drop(*_DELAY_SUM_TERMS)


def with_previous_leg_across_periods(
    periods: Periods,
    partitioned_df: DataFrame,
    flights: DataFrame,
    extra_keys: Sequence[str] = (),
    prior_state_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``with_previous_leg`` per period, seeding each with the last leg before it.

    ``flights`` is the stored form of ``partitioned_df``. ``extra_keys`` further partition each
    aircraft's flights. ``prior_state_df`` may supply a ``_leg`` per aircraft that precedes them all.
    """
    series = periods.series(partitioned_df, (*AIRCRAFT_KEY, *extra_keys))
    if not periods.cuts and prior_state_df is None:
        return with_previous_leg(partitioned_df, series)
    aircraft_keys = ("aircraft_modes", *extra_keys)
    last_leg = (
        f"max_by(struct(best_utc, y_delay_min), struct({', '.join(FLIGHT_ORDER)}))"
    )
    legs_df = _aggregate_by_period(
        periods,
        flights.dropna(subset=aircraft_keys[0]),
        aircraft_keys,
        prior_state_df,
        _leg=last_leg,
    )
    previous_leg = f"lag(_leg) OVER (PARTITION BY {', '.join(aircraft_keys)} ORDER BY {PERIOD_COLUMN})"
    initial_state_df = select_columns(
        legs_df, *aircraft_keys, PERIOD_COLUMN, _leg=previous_leg
    ).filter(f"{PERIOD_COLUMN} >= 0")
    return with_previous_leg(
        periods.look_up(partitioned_df, initial_state_df, *aircraft_keys),
        series,
        "_leg",
    ).drop("_leg")


def with_history_across_periods(
    periods: Periods,
    partitioned_df: DataFrame,
    flights: DataFrame,
    prior_state_df: DataFrame | None = None,
) -> DataFrame:
    """Add airline and route history per period, seeding each with the totals before it.

    ``flights`` is the stored form of ``partitioned_df``. ``prior_state_df`` may supply per-route
    ``DELAY_SUMS`` for the history that precedes all flights. The route key extends the airline key,
    so the route window can reuse the airline window's shuffle.
    """
    keys_by_state_col = {"_airline_before": AIRLINE_KEY, "_route_before": ROUTE_KEY}
    airline_series, route_series = (
        periods.series(partitioned_df, keys) for keys in keys_by_state_col.values()
    )
    if not periods.cuts and prior_state_df is None:
        return with_route_history(
            with_airline_history(partitioned_df, airline_series), route_series
        )

    def prior_totals_expr(keys: Sequence[str]) -> str:
        window = f"""PARTITION BY {", ".join(keys)} ORDER BY {PERIOD_COLUMN}
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
        return f"struct({', '.join(f'sum({name}) OVER ({window}) AS {name}' for name in DELAY_SUMS)})"

    sums_df = _aggregate_by_period(
        periods, flights, ROUTE_KEY, prior_state_df, **DELAY_SUMS
    )
    initial_state_df = select_columns(
        sums_df,
        *ROUTE_KEY,
        PERIOD_COLUMN,
        **{
            name: prior_totals_expr(group_keys)
            for name, group_keys in keys_by_state_col.items()
        },
    )
    df = periods.look_up(
        partitioned_df, initial_state_df.filter(f"{PERIOD_COLUMN} >= 0"), *ROUTE_KEY
    )
    df = with_airline_history(df, airline_series, "_airline_before")
    return with_route_history(df, route_series, "_route_before").drop(
        *keys_by_state_col
    )


def hub_baselines(flights: DataFrame) -> DataFrame:
    """Return the flight count, mean delay and late rate for each hub."""
    sums_df = aggregate_by(flights, ["airport_iata"], **DELAY_SUMS)
    return select_columns(sums_df, "airport_iata", n_flights="_flights", **baselines())


def baselines() -> dict[str, str]:
    """Return SQL expressions for the mean delay and late rate over ``DELAY_SUMS``."""
    return {"mean_delay_min": _mean_delay_expr(1), "rate15": _late_rate_expr(1)}


def fill_missing_history(df: DataFrame, flights: DataFrame) -> DataFrame:
    """Impute null history features with hub baselines computed from ``flights``."""
    filled_df = with_columns(
        _with_hub_values(df, hub_baselines(flights)), **HISTORY_FILL_EXPRS
    )
    return filled_df.drop("n_flights", *baselines())


def knowable_route_history(flights: DataFrame) -> DataFrame:
    """Compute each flight's route statistics from the outcomes known at its prediction time.

    Each flight emits two events on its route's timeline: an outcome at its best available time and
    a query at its prediction time. A query sums the preceding outcomes, excluding its own flight's.
    """
    events_expr = "array(struct(best_utc AS at, FALSE AS asks), struct(ref_ts_utc AS at, TRUE AS asks))"
    events_df = flights.selectExpr(
        *ROUTE_KEY,
        "flight_id",
        "y_delay_min",
        "y_bin15",
        "best_utc",
        f"inline({events_expr})",
    ).filter("asks OR y_delay_min IS NOT NULL")
    series = Series.over(events_df, ROUTE_KEY, ("at", "asks", "flight_id"))
    outcome_terms = {name: f"IF(asks, 0, {term})" for name, term in _SUM_TERMS.items()}
    includes_self = "y_delay_min IS NOT NULL AND best_utc <= at"
    totals_df = with_columns(
        series.running_totals(events_df, **outcome_terms).filter("asks"),
        **{
            name: f"{name} - IF({includes_self}, {term}, 0)"
            for name, term in _SUM_TERMS.items()
        },
    )
    return select_columns(
        totals_df,
        "flight_id",
        n_known="_known",
        known_mean_delay=_mean_delay_expr(MIN_ROUTE_FLIGHTS),
        known_rate15=_late_rate_expr(MIN_ROUTE_FLIGHTS),
    )


def with_stored_history(
    live_df: DataFrame, stored_df: DataFrame, lookback_hours: int = 1
) -> DataFrame:
    """Add route and airline history to live rows, using stored flights from before their window.

    ``live_df`` holds one poll per hub, whose window starts ``lookback_hours`` before its fetch time.
    The stored flights are aggregated to one row per route before the shuffle.
    """
    window_start = add_micros("max(fetched_at)", -lookback_hours * MICROS_PER_HOUR)
    window_starts_df = aggregate_by(live_df, ["airport_iata"], _start=window_start)
    past_df = _with_hub_values(stored_df, window_starts_df).filter("sched_utc < _start")
    route_sums_df = materialize(aggregate_by(past_df, ROUTE_KEY, **DELAY_SUMS))
    airline_sums_df = aggregate_by(
        route_sums_df,
        AIRLINE_KEY,
        **{name: f"sum({name})" for name in _DELAY_SUM_TERMS},
    )
    routes_df = select_columns(route_sums_df, *ROUTE_KEY, **_route_history_exprs())
    airlines_df = select_columns(
        airline_sums_df,
        *AIRLINE_KEY,
        air_mean_delay_past=_mean_delay_expr(MIN_AIRLINE_FLIGHTS),
    )
    return look_up(look_up(live_df, routes_df, *ROUTE_KEY), airlines_df, *AIRLINE_KEY)


def _aggregate_by_period(
    periods: Periods,
    flights: DataFrame,
    keys: Sequence[str],
    prior_state_df: DataFrame | None,
    **agg_exprs: str,
) -> DataFrame:
    """Aggregate by key and period, appending any ``prior_state_df`` rows as period -1."""
    df = aggregate_by(periods.numbered(flights), [*keys, PERIOD_COLUMN], **agg_exprs)
    return (
        df
        if prior_state_df is None
        else df.unionByName(with_columns(prior_state_df, **{PERIOD_COLUMN: "-1"}))
    )


def _with_running_totals(
    flights: DataFrame,
    series: Series,
    terms: dict[str, str],
    initial_state_col: str | None,
) -> DataFrame:
    totals_df = series.running_totals(flights, **terms)
    seeded_totals = {
        name: f"{name} + coalesce({initial_state_col}.{name}, 0)" for name in terms
    }
    return with_columns(totals_df, **seeded_totals) if initial_state_col else totals_df


def _with_hub_values(df: DataFrame, hub_df: DataFrame) -> DataFrame:
    """Join per-hub values, materialized so Spark knows their size and broadcasts them up front."""
    return look_up(df, materialize(hub_df), "airport_iata")


def _mean_delay_expr(min_flights: int) -> str:
    total_micros = f"(_seconds * {double(MICROS_PER_SECOND)} + _micros)"
    return f"IF(_known >= {min_flights}, {total_micros} / (_known * {double(MICROS_PER_MINUTE)}), NULL)"


def _late_rate_expr(min_flights: int) -> str:
    return f"IF(_flights >= {min_flights}, _late / _flights, NULL)"


def _route_history_exprs() -> dict[str, str]:
    return dict(
        zip(
            ROUTE_HISTORY_COLUMNS,
            (_mean_delay_expr(MIN_ROUTE_FLIGHTS), _late_rate_expr(MIN_ROUTE_FLIGHTS)),
        )
    )
