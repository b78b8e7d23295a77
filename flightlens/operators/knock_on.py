"""Propagate a flight's delay to the same airline's subsequent departures at the hub."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from flightlens.functions.times import MICROS_PER_HOUR, add_micros
from flightlens.operators.columns import with_columns, select_columns, aggregate_by
from flightlens.operators.keyed import look_up
from flightlens.operators.neighbours import Timeline, join_following
from flightlens.sources.scratch import materialize

# Fraction of a delay propagated to the next flight; the n-th flight receives DECAY ** n.
DECAY = Fraction(3, 5)
# Propagation limits: the maximum number of departures and the time horizon in hours.
REACH_FLIGHTS, REACH_HOURS = 5, 3
# Thresholds, in added minutes, for minor, moderate and high severity. Smaller effects are ignored.
MIN_ADDED, MODERATE_ADDED, HIGH_ADDED = 5, 12, 25

CARRIER_KEY = ("airport_iata", "airline_iata")


def with_downstream(
    df: DataFrame, flights: DataFrame, id_col: str = "flight_id"
) -> DataFrame:
    """Add ``downstream``: the airline's next departures within the propagation limits.

    Candidates are all board rows, including inbound flights, whose scheduled departure is after the
    row's scheduled time. The array has one element per step, padded with trailing nulls.
    """
    departures_df = select_columns(
        flights,
        *CARRIER_KEY,
        next_flight_id="flight_id",
        next_number_raw="number_raw",
        next_dep_sched_utc="dep_sched_utc",
    )
    return _with_downstream(df, departures_df, id_col)


def downstream_departures(flights: DataFrame) -> DataFrame:
    """Return one row per labelled flight and downstream departure."""
    sources_df = flights.select(*CARRIER_KEY, "flight_id", "sched_utc").dropna()
    departures_df = select_columns(
        flights,
        *CARRIER_KEY,
        next_flight_id="flight_id",
        next_dep_sched_utc="dep_sched_utc",
    )
    steps_df = _explode_downstream(
        _with_downstream(sources_df, departures_df, "flight_id")
    )
    return steps_df.select("flight_id", "step_no", "next.*")


def with_knock_ons(
    df: DataFrame, flights: DataFrame, id_col: str = "flight_id"
) -> DataFrame:
    """Add ``knock_ons``: the departures delayed by the row's ``minutes_ui``, and by how much."""
    added_minutes = _propagated_minutes_expr("minutes_ui", "position + 1")
    severity = f"""CASE
        WHEN {added_minutes} >= {HIGH_ADDED} THEN 'high'
        WHEN {added_minutes} >= {MODERATE_ADDED} THEN 'moderate'
        ELSE 'minor' END"""
    effects = f"""transform(downstream, (next, position) -> struct(
        position + 1 AS step_no, next.next_flight_id, next.next_number_raw,
        next.next_dep_sched_utc, {added_minutes} AS added_min, {severity} AS severity))"""
    is_significant = (
        f"effect.next_flight_id IS NOT NULL AND effect.added_min >= {MIN_ADDED}"
    )
    downstream_df = with_downstream(df, flights, id_col)
    return with_columns(
        downstream_df, knock_ons=f"filter({effects}, effect -> {is_significant})"
    ).drop("downstream")


def compute_knock_on_delays(scored_df: DataFrame, flights: DataFrame) -> DataFrame:
    """Return one row per scored flight and later departure affected by its predicted delay."""
    sources_df = materialize(
        scored_df.select(*CARRIER_KEY, "flight_id", "sched_utc", "minutes_ui")
    )
    significant_df = sources_df.filter(
        f"{_propagated_minutes_expr('minutes_ui', '1')} >= {MIN_ADDED}"
    )
    return with_knock_ons(significant_df, flights).selectExpr(
        "flight_id", "inline(knock_ons)"
    )


def knock_on_closure(flights: DataFrame) -> DataFrame:
    """Propagate observed delays through downstream departures until convergence.

    A flight's expected delay is the greater of its own delay and its largest inherited delay. Only
    flights that inherit more than their own delay enter the next iteration's frontier. Delays decay
    with every hop, so each iteration is smaller than the last and the loop terminates.
    """
    nodes_df = select_columns(
        flights,
        *CARRIER_KEY,
        "flight_id",
        "sched_utc",
        "dep_sched_utc",
        own_min="int(greatest(floor(y_delay_min), 0))",
    )
    departures_df = select_columns(
        nodes_df,
        *CARRIER_KEY,
        next_flight_id="flight_id",
        next_dep_sched_utc="dep_sched_utc",
        next_own_min="own_min",
    )
    downstream_df = _with_downstream(nodes_df, departures_df, "flight_id")
    adjacency_df = materialize(
        downstream_df.select("flight_id", "own_min", "downstream")
    )

    iteration_dfs = []
    frontier_df = with_columns(adjacency_df, minutes="own_min").filter(
        f"minutes > {MIN_ADDED}"
    )
    while True:
        iteration_dfs.append(materialize(_max_propagated_delays(frontier_df)))
        increased_df = (
            iteration_dfs[-1].filter("minutes > own_min").select("flight_id", "minutes")
        )
        if increased_df.isEmpty():
            break
        frontier_df = adjacency_df.join(increased_df, "flight_id")

    max_inherited_df = aggregate_by(
        reduce(DataFrame.unionByName, iteration_dfs),
        ["flight_id"],
        offer="max(minutes)",
    )
    return select_columns(
        look_up(adjacency_df, max_inherited_df, "flight_id"),
        "flight_id",
        "own_min",
        inherited_min="coalesce(offer, 0)",
        expected_min="greatest(own_min, offer)",
    )


def _with_downstream(df: DataFrame, departures_df: DataFrame, id_col: str) -> DataFrame:
    joined_df = join_following(
        Timeline(df, "sched_utc", id_col),
        Timeline(departures_df, "next_dep_sched_utc", "next_flight_id"),
        CARRIER_KEY,
        "downstream",
        REACH_FLIGHTS,
    )
    horizon = add_micros("sched_utc", REACH_HOURS * MICROS_PER_HOUR)
    within_horizon = (
        f"IF(downstream[{step}].next_dep_sched_utc < {horizon}, downstream[{step}], NULL)"
        for step in range(REACH_FLIGHTS)
    )
    return with_columns(joined_df, downstream=f"array({', '.join(within_horizon)})")


def _explode_downstream(df: DataFrame) -> DataFrame:
    steps_df = df.selectExpr(
        "* EXCEPT (downstream)", "posexplode(downstream) AS (position, next)"
    )
    return with_columns(steps_df.filter("next IS NOT NULL"), step_no="position + 1")


def _max_propagated_delays(frontier_df: DataFrame) -> DataFrame:
    propagated_df = select_columns(
        _explode_downstream(frontier_df),
        flight_id="next.next_flight_id",
        own_min="next.next_own_min",
        minutes=_propagated_minutes_expr("minutes", "step_no"),
    )
    significant_df = propagated_df.filter(f"minutes >= {MIN_ADDED}")
    return aggregate_by(
        significant_df, ["flight_id", "own_min"], minutes="max(minutes)"
    )


def _propagated_minutes_expr(minutes: str, step: str) -> str:
    """Return SQL for the rounded minutes propagated to a step. Dividing last keeps halves exact."""
    numerator, denominator = (
        f"pow({base}, {step})" for base in DECAY.as_integer_ratio()
    )
    return f"int(rint({minutes} * {numerator} / {denominator}))"
