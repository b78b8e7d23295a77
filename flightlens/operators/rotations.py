"""Delay propagation along aircraft rotations.

A rotation is one tail's flights on one UTC date. Operators that process a whole rotation first
deduplicate flights with the same scheduled time (codeshares and repeats) into a single leg, and
split the oversized rotations of placeholder tails into slices to avoid skew.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from flightlens.functions.delays import (
    DelayCandidate,
    delay_status,
    coalesce_delay,
    format_route,
    build_delay_candidates,
)
from flightlens.functions.numbers import double, indicator, round_ratio
from flightlens.functions.times import MICROS_PER_MINUTE, utc_date, minutes_to_micros
from flightlens.operators.columns import with_columns, select_columns, aggregate_by
from flightlens.operators.keyed import first_per_key
from flightlens.operators.knock_on import DECAY
from flightlens.operators.neighbours import Timeline, join_following
from flightlens.operators.series import Series
from flightlens.sources.scratch import materialize

ROTATION_KEY = ("aircraft_modes", "rotation_date")
# Minimum board delay that propagates to later legs.
MIN_BOARD_DELAY_MINUTES = 15


def next_rotations(flights: DataFrame, max_legs: int = 2) -> DataFrame:
    """For each labelled flight, return the same aircraft's next flights on the same day."""
    rotation_flights = _with_rotation_date(flights).select(
        *ROTATION_KEY, "flight_id", "sched_utc"
    )
    return select_columns(
        _with_next_legs(rotation_flights, max_legs),
        "flight_id",
        "leg_no",
        next_flight_id="next.flight_id",
        next_sched_utc="next.sched_utc",
    )


def delay_propagation(flights: DataFrame, max_legs: int = 2) -> DataFrame:
    """Estimate how each flight's delay propagates to its aircraft's next legs.

    ``flights`` must include the rounded prediction and live status. A later leg keeps its own delay
    if it has one; otherwise it inherits the earlier flight's, multiplied by that flight's delay
    probability and the decay factor.
    """
    flight_delays = select_columns(
        _with_own_delay(_with_rotation_date(flights)),
        *ROTATION_KEY,
        "flight_id",
        "sched_utc",
        "op_status",
        "p_delay_15",
        "own_delay",
        "own_source",
        route=format_route("movement", "airport_iata", "other_airport_icao"),
    )
    # Scale to whole microseconds and ten-thousandths so that rounding ties are detected exactly.
    estimate = round_ratio(
        f"rint(own_delay * {double(MICROS_PER_MINUTE)}) * rint(p_delay_15 * 10000) * {DECAY.numerator}",
        double(MICROS_PER_MINUTE * 10_000 * DECAY.denominator),
        1,
    )
    leg_pairs = with_columns(
        _with_next_legs(materialize(flight_delays), max_legs),
        propagation_estimate=estimate,
    )
    resolved_delay = "coalesce(next.own_delay, propagation_estimate)"
    _, propagated_source = coalesce_delay(
        [DelayCandidate("model_propagation", "propagation_estimate")], "none"
    )
    return select_columns(
        leg_pairs,
        "flight_id",
        "leg_no",
        next_flight_id="next.flight_id",
        route="next.route",
        source_delay_min="own_delay",
        propagation_estimate="propagation_estimate",
        resolved_delay_min=resolved_delay,
        delay_source=f"IF(next.own_delay IS NULL, {propagated_source}, next.own_source)",
        delay_status=delay_status(resolved_delay, "next.op_status"),
    )


def rotation_cascade(flights: DataFrame) -> DataFrame:
    """Propagate delay through each whole rotation, for any number of hops.

    A leg without its own delay inherits from the previous leg. In closed form, that is the last own
    delay times the product of the per-leg factors since, computed as a difference of running sums
    of their logarithms.
    """
    leg_columns = ("flight_id", "sched_utc", "own_delay", "own_source", "p_delay_15")
    legs = materialize(
        _with_own_delay(_deduplicate_legs(flights)).select(*ROTATION_KEY, *leg_columns)
    )
    series = Series.over(legs, ROTATION_KEY, ["sched_utc"])
    value_exprs = {
        "legs": "1",
        "zeros": indicator("p_delay_15 = 0"),
        "logs": "ln(p_delay_15)",
    }
    totals = series.running_totals(legs, **value_exprs)
    origin_expr = (
        f"IF(own_delay IS NULL, NULL, struct(own_delay, {', '.join(value_exprs)}))"
    )
    with_previous_origin = replace(series, source=totals).preceding(
        totals, origin_expr, "before"
    )
    hops = "int(legs - origin.legs)"
    propagation_factor = f"exp(logs - origin.logs) * pow({double(DECAY)}, {hops})"
    return select_columns(
        with_columns(
            with_previous_origin, origin=f"coalesce({origin_expr}, before[0])"
        ),
        "flight_id",
        "aircraft_modes",
        leg_no="int(legs + 1)",
        cascade_delay_min=f"origin.own_delay * IF(zeros > origin.zeros, 0D, {propagation_factor})",
        delay_source=f"IF({hops} > 0, 'model_propagation', own_source)",
        hops=hops,
    )


def reactionary_chains(flights: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive delayed legs in a rotation, each with its root flight."""
    legs = _deduplicate_legs(flights).select(
        *ROTATION_KEY, "flight_id", "sched_utc", "y_delay_min", "y_bin15"
    )
    # Gaps and islands: the legs of one run share the same count of preceding on-time legs.
    legs = Series.over(legs, ROTATION_KEY, ["sched_utc"]).running_totals(
        legs, run="1 - y_bin15"
    )
    delay_micros = minutes_to_micros("y_delay_min")
    chains = aggregate_by(
        legs.filter("y_bin15 = 1"),
        [*ROTATION_KEY, "run"],
        root_flight_id="min_by(flight_id, sched_utc)",
        last_flight_id="max_by(flight_id, sched_utc)",
        n_legs="count(*)",
        root_delay_min="min_by(y_delay_min, sched_utc)",
        later_delay_min=f"(sum({delay_micros}) - min_by({delay_micros}, sched_utc)) / {double(MICROS_PER_MINUTE)}",
    )
    return chains.filter("n_legs >= 2").select(
        "root_flight_id",
        "last_flight_id",
        "aircraft_modes",
        "n_legs",
        "root_delay_min",
        "later_delay_min",
    )


def _with_rotation_date(flights: DataFrame) -> DataFrame:
    valid_flights = flights.filter(
        "aircraft_modes IS NOT NULL AND sched_utc IS NOT NULL"
    )
    return with_columns(valid_flights, rotation_date=utc_date("sched_utc"))


def _deduplicate_legs(flights: DataFrame) -> DataFrame:
    return first_per_key(
        _with_rotation_date(flights), ["aircraft_modes", "sched_utc"], "flight_id"
    )


def _with_own_delay(flights: DataFrame) -> DataFrame:
    minutes, source = coalesce_delay(
        build_delay_candidates(MIN_BOARD_DELAY_MINUTES), otherwise="none"
    )
    return with_columns(flights, own_delay=minutes, own_source=source)


def _with_next_legs(flights: DataFrame, max_legs: int) -> DataFrame:
    timeline = Timeline(flights, "sched_utc", "flight_id")
    with_following = join_following(
        timeline, timeline, ROTATION_KEY, "following", max_legs
    )
    leg_pairs = with_following.selectExpr(
        "* EXCEPT (following)", "posexplode(following) AS (position, next)"
    )
    return with_columns(leg_pairs.filter("next IS NOT NULL"), leg_no="position + 1")
