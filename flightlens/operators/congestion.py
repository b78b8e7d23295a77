"""Congestion features: rolling traffic counts around each flight, by hub and by airline.

Flights are pre-aggregated by hour, and the rolling sums run over those counts. A window partition
therefore holds at most one row per hour, regardless of hub or airline traffic volume.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlens.functions.times import MICROS_PER_HOUR, floor_timestamp
from flightlens.operators.columns import with_columns, select_columns, aggregate_by
from flightlens.operators.keyed import look_up
from flightlens.sources.scratch import materialize

# ``observed`` is a ROWS frame over hours with traffic, so it spans overnight gaps. The deployed
# models were trained on it. ``clock`` is a RANGE frame over clock hours.
WindowFrame = Literal["observed", "clock"]

# Maps each output column to the hourly count it sums and the window radius in hours.
_HUB_COUNT_SPECS = {
    f"hub_{abbrev}_cnt_pm{radius}h": (count_column, radius)
    for radius in (1, 2)
    for abbrev, count_column in (("dep", "n_departures"), ("arr", "n_arrivals"))
}
_AIRLINE_COUNT_SPECS = {
    f"air_{movement}_cnt_pm{radius}h": (f"n_{movement}s", radius)
    for movement in ("departure", "arrival")
    for radius in (1, 2)
}
HUB_CONGESTION_COLUMNS = tuple(_HUB_COUNT_SPECS)
AIRLINE_CONGESTION_COLUMNS = tuple(_AIRLINE_COUNT_SPECS)

MOVEMENT_COUNTS = {
    "n_departures": "count_if(movement = 'departure')",
    "n_arrivals": "count_if(movement = 'arrival')",
}
# The prediction hour is a fixed offset before the scheduled hour, so both give the same groups.
HUB_HOUR_KEY = ("airport_iata", "ref_hour_utc")

_AIRLINE_KEY = ("airport_iata", "airline_icao")
AIRLINE_HOUR_KEY = (*_AIRLINE_KEY, "ref_hour_utc")


class TrafficCounts(NamedTuple):
    """Rolling traffic counts for hubs and airlines.

    ``hubs`` has ``HUB_CONGESTION_COLUMNS`` keyed by ``HUB_HOUR_KEY``, and ``airlines`` has
    ``AIRLINE_CONGESTION_COLUMNS`` keyed by ``AIRLINE_HOUR_KEY``.
    """

    hubs: DataFrame
    airlines: DataFrame


def hourly_movements(
    flights: DataFrame, by: Sequence[str] = ("airport_iata",)
) -> DataFrame:
    """Count departures and arrivals per scheduled hour that has flights. Supports streaming."""
    hour_expr = f"{floor_timestamp('sched_utc', MICROS_PER_HOUR)} AS hour_utc"
    return aggregate_by(
        flights.filter("sched_utc IS NOT NULL"), [*by, hour_expr], **MOVEMENT_COUNTS
    )


def with_hub_congestion(
    flights: DataFrame, frame: WindowFrame = "observed"
) -> DataFrame:
    """Add the hub's rolling departure and arrival counts. Null if there is no scheduled time."""
    hourly_df = aggregate_by(flights, HUB_HOUR_KEY, **MOVEMENT_COUNTS)
    counts_df = select_columns(
        hourly_df, *HUB_HOUR_KEY, **_hub_count_exprs(["airport_iata"], frame)
    )
    return look_up(flights, counts_df, *HUB_HOUR_KEY)


def with_airline_congestion(
    flights: DataFrame,
    frame: WindowFrame = "observed",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Add the airline's rolling departure and arrival counts at the hub around the flight's hour.

    In the ``observed`` frame, departures and arrivals are separate hourly series, and a count is 0
    if the flight's hour is not in that series. ``traffic`` optionally provides the same flights in
    a form that is cheaper to aggregate.
    """
    hourly_df = aggregate_by(
        flights if traffic is None else traffic, AIRLINE_HOUR_KEY, **MOVEMENT_COUNTS
    )
    # Repartition by airline so that the windows for both series share one shuffle.
    partitioned_df = hourly_df.repartition(*_AIRLINE_KEY)
    counts_df = select_columns(
        partitioned_df, *AIRLINE_HOUR_KEY, **_airline_count_exprs(_AIRLINE_KEY, frame)
    )
    return look_up(flights, counts_df, *AIRLINE_HOUR_KEY)


def compute_observed_traffic(flights: DataFrame, /, **hub_sums: str) -> TrafficCounts:
    """Compute and materialize the hub and airline counts in a single pass over the flights.

    ``hub_sums`` are additional sums over flights. Each hub's total is added to all its hourly rows.
    """
    aggregations = {
        "_whole_hub": "grouping(airline_icao) = 1",
        **MOVEMENT_COUNTS,
        **hub_sums,
    }
    hourly_df = flights.groupingSets(
        [AIRLINE_HOUR_KEY, HUB_HOUR_KEY], *AIRLINE_HOUR_KEY
    ).agg(*(expr(sql).alias(name) for name, sql in aggregations.items()))
    partition_keys = (*_AIRLINE_KEY, "_whole_hub")
    hub_exprs = _hub_count_exprs(partition_keys, "observed") | {
        name: f"sum({name}) OVER (PARTITION BY {', '.join(partition_keys)})"
        for name in hub_sums
    }
    airline_exprs = _airline_count_exprs(partition_keys, "observed")
    counts_df = materialize(
        with_columns(
            hourly_df.repartition(*partition_keys), **hub_exprs, **airline_exprs
        )
    )
    return TrafficCounts(
        counts_df.filter("_whole_hub").select(*HUB_HOUR_KEY, *hub_exprs),
        counts_df.filter("NOT _whole_hub").select(*AIRLINE_HOUR_KEY, *airline_exprs),
    )


def _hub_count_exprs(
    partition_keys: Sequence[str], frame: WindowFrame
) -> dict[str, str]:
    return {
        name: _rolling_sum(*spec, partition_keys, frame)
        for name, spec in _HUB_COUNT_SPECS.items()
    }


def _airline_count_exprs(
    partition_keys: Sequence[str], frame: WindowFrame
) -> dict[str, str]:
    def build_count_expr(count_column: str, radius: int) -> str:
        if frame == "clock":
            return _rolling_sum(count_column, radius, partition_keys, frame)
        return f"coalesce({_rolling_sum(count_column, radius, [*partition_keys, f'{count_column} > 0'], frame)}, 0)"

    return {
        name: build_count_expr(*spec) for name, spec in _AIRLINE_COUNT_SPECS.items()
    }


def _rolling_sum(
    count_column: str, radius: int, partition_keys: Sequence[str], frame: WindowFrame
) -> str:
    """Build a centered rolling sum expression.

    Flights without a scheduled time form a null-hour row that sorts first. It contributes 0 to
    other rows, and its own result is null.
    """
    frame_type, bound = {
        "observed": ("ROWS", radius),
        "clock": ("RANGE", f"INTERVAL {radius} HOUR"),
    }[frame]
    sum_expr = f"""sum(IF(ref_hour_utc IS NULL, 0, {count_column})) OVER (
        PARTITION BY {", ".join(partition_keys)} ORDER BY ref_hour_utc
        {frame_type} BETWEEN {bound} PRECEDING AND {bound} FOLLOWING)"""
    return f"IF(ref_hour_utc IS NULL, NULL, {sum_expr})"
