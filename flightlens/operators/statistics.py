"""Statistics and deterministic sampling over the labelled flight history."""

import math

from pyspark.sql import DataFrame

from flightlens.functions.times import (
    MICROS_PER_HOUR,
    HUB_TIMEZONE,
    floor_timestamp,
    local_date,
    utc_date,
)
from flightlens.operators.columns import with_columns, select_columns, aggregate_by
from flightlens.operators.history import DELAY_SUMS, baselines
from flightlens.operators.keyed import first_per_key, look_up

_IS_OPERATING_FLIGHT = "NOT codeshare_status <=> 'IsCodeshared'"
# The relative rank error of the quantile sketch is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Log2 of the number of hashes the distinct-count sketch retains; gives a standard error below 1%.
_SKETCH_BITS = 14


def dedup_flights(flights: DataFrame, columns: list[str]) -> DataFrame:
    """Return the last loaded version of each board entry: its key, ``columns`` and ``n_versions``.

    Flights with a null number or scheduled time cannot be matched, so each is kept as its own entry.
    """
    key_columns = ["airport_iata", "movement", "number_raw", "sched_utc"]
    fallback_key = (
        "IF(number_raw IS NULL OR sched_utc IS NULL, flight_id, NULL) AS unnamed"
    )
    deduplicated = aggregate_by(
        flights,
        [*key_columns, fallback_key],
        flight_id="max(flight_id)",
        **{name: f"max_by({name}, flight_id)" for name in columns},
        n_versions="count(*)",
    )
    return deduplicated.select("flight_id", *key_columns, *columns, "n_versions")


def airline_punctuality(flights: DataFrame, timezone: str = HUB_TIMEZONE) -> DataFrame:
    """Rank airlines by punctuality per hub and local month, excluding duplicates and codeshares."""
    deduplicated = dedup_flights(
        flights,
        ["airline_icao", "codeshare_status", "y_delay_min", "y_bin15", "y_bin30"],
    )
    month_expr = f"trunc({local_date('sched_utc', timezone)}, 'month') AS month_start"
    monthly_stats = aggregate_by(
        deduplicated.filter(
            f"{_IS_OPERATING_FLIGHT} AND airline_icao IS NOT NULL AND y_delay_min IS NOT NULL"
        ),
        ["airport_iata", month_expr, "airline_icao"],
        n_flights="count(*)",
        n_late15="sum(y_bin15)",
        n_late30="sum(y_bin30)",
        **DELAY_SUMS,
    )
    mean_exprs = {
        "mean_delay_min": baselines()["mean_delay_min"],
        "late15_rate": "n_late15 / n_flights",
    }
    return with_columns(
        with_columns(monthly_stats, **mean_exprs).drop(*DELAY_SUMS),
        punctuality_rank="""row_number() OVER (
            PARTITION BY airport_iata, month_start
            ORDER BY late15_rate, n_flights DESC, airline_icao)""",
    )


def compute_hourly_origin_delays(
    records: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate cleaned records by origin and scheduled hour, and join the hour's latest observation."""
    join_keys = ("origin_airport", "hour_utc")
    hourly_delays = aggregate_by(
        with_columns(
            records,
            hour_utc=floor_timestamp("scheduled_departure_utc", MICROS_PER_HOUR),
        ),
        join_keys,
        n_flights="count(*)",
        n_late15="count_if(delay_minutes >= 15)",
        mean_delay_min="avg(delay_minutes)",
    )
    hourly_observations = with_columns(
        observations, hour_utc=floor_timestamp("recorded_at", MICROS_PER_HOUR)
    )
    origin_observations = hourly_observations.withColumnRenamed(
        "location_code", "origin_airport"
    )
    latest = first_per_key(
        origin_observations, join_keys, "recorded_at DESC, run_date DESC"
    )
    return look_up(hourly_delays, latest.drop("run_date"), *join_keys)


def compute_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delays per airline and movement using mergeable sketches."""
    aggregated = aggregate_by(
        flights.filter("y_delay_min IS NOT NULL"),
        ["airline_icao", "movement"],
        n_flights="count(*)",
        found=f"percentile_approx(y_delay_min, array(0.5D, 0.9D, 0.99D), {_QUANTILE_ACCURACY})",
    )
    quantiles = with_columns(
        aggregated, p50_min="found[0]", p90_min="found[1]", p99_min="found[2]"
    )
    return quantiles.drop("found")


def estimate_distinct_aircraft(flights: DataFrame) -> DataFrame:
    """Estimate the distinct aircraft and flight numbers that each airline operates per month.

    A theta sketch retains the smallest hashes, so it is unaffected by duplicates and row order.
    Values are hashed first because the sketch would ignore empty strings.
    """

    def approx_distinct(column: str) -> str:
        hash_expr = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return f"theta_sketch_estimate(theta_sketch_agg({hash_expr}, {_SKETCH_BITS}))"

    return aggregate_by(
        flights.filter(
            f"{_IS_OPERATING_FLIGHT} AND airline_icao IS NOT NULL AND sched_utc IS NOT NULL"
        ),
        ["airline_icao", f"trunc({utc_date('sched_utc')}, 'month') AS month_start"],
        n_flights="count(*)",
        n_aircraft=approx_distinct("aircraft_modes"),
        n_numbers=approx_distinct("number_raw"),
    )


def sample_flights(flights: DataFrame, size: int = 50_000, seed: int = 42) -> DataFrame:
    """Sample exactly ``size`` flights (all, if fewer), independent of row order and partitioning.

    Each flight id maps to a distinct seeded hash, and the flights with the lowest hashes are
    selected. Only a small set of candidate hashes is sorted to find the cutoff; the flights
    themselves are filtered without a shuffle.
    """
    if size < 1:
        raise ValueError("a sample needs at least one row")
    total = flights.count()
    if total <= size:
        return flights
    hash_expr = f"xxhash64({seed}L, flight_id)"
    fraction = (size + 6 * math.sqrt(size)) / total
    while True:
        upper_bound = min(int(fraction * 2**64), 2**64 - 1) - 2**63
        candidates = (
            select_columns(flights, draw=hash_expr)
            .filter(f"draw <= {upper_bound}L")
            .orderBy("draw")
            .limit(size)
        )
        candidate_count, cutoff = candidates.selectExpr("count(*)", "max(draw)").first()
        if candidate_count == size:
            return flights.filter(f"{hash_expr} <= {cutoff}L")
        fraction *= 2
