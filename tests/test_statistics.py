"""Tests that approximate aggregates and samples stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from flightlens.operators import statistics
from flightlens.plans.analysis import Analysis
from flightlens.queries import reports
from flightlens.queries.definitions import prepend_dependency_ctes
from tests.building import values
from tests.comparing import assert_tables_equal, connect_duckdb, run_sql_definition


def test_delay_quantiles_are_within_rank_error(spark, small_dir):
    delays = defaultdict(list)
    for row in run_sql_definition(
        connect_duckdb(small_dir), "flight_labels"
    ).to_pylist():
        if row["y_delay_min"] is not None:
            delays[row["airline_icao"], row["movement"]].append(row["y_delay_min"])
    actual = reports.delay_quantiles(spark, small_dir).collect()
    assert len(actual) == len(delays)
    for airline, movement, n, *quantiles in actual:
        group = delays[airline, movement]
        assert n == len(group)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in group
            assert (
                sum(delay <= quantile for delay in group) >= (probability - 0.005) * n
            )
            assert sum(delay < quantile for delay in group) <= (probability + 0.005) * n


def test_small_distinct_counts_are_exact(spark, odd_dir):
    exact_sql = prepend_dependency_ctes("""
        SELECT airline_icao, date_trunc('month', sched_utc)::DATE AS month_start,
            count(*) AS n_flights, count(DISTINCT aircraft_modes) AS n_aircraft,
            count(DISTINCT number_raw) AS n_numbers
        FROM labelled_flights
        WHERE airline_icao IS NOT NULL AND sched_utc IS NOT NULL
            AND codeshare_status IS DISTINCT FROM 'IsCodeshared'
        GROUP BY ALL""")
    actual_df = reports.distinct_aircraft(spark, odd_dir)
    assert_tables_equal(
        actual_df.toArrow(), connect_duckdb(odd_dir).sql(exact_sql).to_arrow_table()
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    flights_df = spark.range(200_000).selectExpr(
        "'XAA' AS airline_icao",
        "string(NULL) AS codeshare_status",
        "timestamp_seconds(id) AS sched_utc",
        "string(id) AS aircraft_modes",
        "'' AS number_raw",
    )
    duplicated_df = flights_df.union(flights_df).repartition(3)
    original, duplicated = (
        statistics.estimate_distinct_aircraft(df).first()
        for df in (flights_df, duplicated_df)
    )
    assert (
        original.n_aircraft == duplicated.n_aircraft == pytest.approx(200_000, rel=0.05)
    )
    assert original.n_numbers == 1


def test_sample_has_exact_size_and_is_deterministic_and_uniform(spark):
    flights_df = spark.range(400_000).selectExpr("id * 8 AS flight_id")
    sampled_ids = values(statistics.sample_flights(flights_df), "flight_id")
    assert len(set(sampled_ids)) == len(sampled_ids) == 50_000
    assert (
        values(statistics.sample_flights(flights_df.repartition(3)), "flight_id")
        == sampled_ids
    )
    assert (
        values(statistics.sample_flights(flights_df, seed=1), "flight_id")
        != sampled_ids
    )
    decile_counts = Counter(flight_id // 320_000 for flight_id in sampled_ids)
    assert all(abs(decile_counts[decile] / 50_000 - 0.1) < 0.01 for decile in range(10))


@pytest.mark.parametrize("spare", [-1, 0, 1])
def test_sample_size_is_capped_at_table_size(spark, odd_dir, spare):
    flights_df = Analysis(spark, odd_dir).flights
    total = flights_df.count()
    sample_df = reports.sample_flights(spark, odd_dir, total + spare)
    assert sample_df.count() == min(total, total + spare)
    assert sample_df.exceptAll(flights_df).isEmpty()


def test_flight_board_filters_by_date(spark, tiny_dir):
    expected_sql = prepend_dependency_ctes(
        "SELECT * FROM flight_board WHERE sched_utc::DATE = '2026-03-29'"
    )
    board_df = reports.flight_board(spark, tiny_dir, date(2026, 3, 29))
    assert_tables_equal(
        board_df.toArrow(), connect_duckdb(tiny_dir).sql(expected_sql).to_arrow_table()
    )
