"""Tests for the serving jobs that link batch runs, models, streaming and requests via one warehouse."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from flightlens.__main__ import main
from flightlens.models.inputs import DEPLOYED_METADATA, LEAKY_FEATURES, ModelMetadata
from flightlens.queries import predictions, streams
from flightlens.queries.definitions import get_definition_sql
from flightlens.streaming.windows import keep_live_predictions
from tests.building import read_input, values, write_inputs
from tests.comparing import (
    assert_matches_definition,
    assert_tables_equal,
    connect_duckdb,
    run_sql_definition,
)
from tests.test_predictions import score_row
from tests.test_streaming import run_definition_per_window


def test_dashboard_upserts_live_rows_into_batch_rows(spark, odd_dir):
    conn = connect_duckdb(odd_dir)
    for name in ("live_refresh_cycle", "ingest_live_forecast", "current_weather"):
        conn.register(f"the_{name}", run_sql_definition(conn, name))
    conn.register("no_polls", read_input(odd_dir, "status_polls").slice(0, 0))
    conn.sql("CREATE OR REPLACE VIEW status_polls AS SELECT * FROM no_polls")
    conn.register("batch", run_sql_definition(conn, "delay_snapshot"))
    expected = conn.sql("""
        WITH merged AS (
            SELECT live.* REPLACE (coalesce(batch.airport_iata, live.airport_iata) AS airport_iata)
            FROM the_live_refresh_cycle live LEFT JOIN batch USING (number_raw, sched_utc)
            UNION ALL BY NAME
            SELECT * FROM batch ANTI JOIN the_live_refresh_cycle USING (number_raw, sched_utc)),
        causes AS (
            SELECT airport_iata, flight_date, count(*) AS n, CASE
                WHEN delay_status NOT LIKE '% Delay' THEN NULL
                WHEN ml_cause <> '' THEN ml_cause
                WHEN wx_weather_code > 50 OR wx_precipitation > 0 THEN 'Weather'
                WHEN resolved_delay_min >= 30 THEN 'Reactionary' ELSE 'Congestion' END AS cause
            FROM merged GROUP BY ALL),
        days AS (
            SELECT airport_iata, flight_date, sum(n)::BIGINT AS total_flights,
                sum(if(cause IS NULL, 0, n))::BIGINT AS delayed_flights,
                coalesce(any_value(cause ORDER BY n DESC, cause), 'No delay data') AS top_cause
            FROM causes GROUP BY ALL),
        now AS (
            SELECT airport_iata, the_current_weather.*
            FROM the_current_weather JOIN airports USING (airport_icao)
            ANTI JOIN the_ingest_live_forecast USING (airport_iata)
            UNION ALL BY NAME (
                SELECT DISTINCT ON (airport_iata) * FROM the_ingest_live_forecast
                WHERE location_no = 0 AND hour_utc IS NOT NULL
                ORDER BY hour_utc DESC, hour_no DESC))
        SELECT * FROM days LEFT JOIN now USING (airport_iata)""").to_arrow_table()
    actual = streams.operations_dashboard(spark, odd_dir).toArrow()
    assert_tables_equal(actual, expected.select(range(16)))


def test_deployed_metadata_masks_leaky_features_and_overrides_thresholds(
    spark, tiny_dir
):
    trees = read_input(tiny_dir, "model_trees").to_pylist()
    conn = connect_duckdb(tiny_dir)
    expected = []
    for inputs in (
        run_sql_definition(conn, "numeric_inputs").sort_by("flight_id").to_pylist()
    ):
        p15, p30, minutes, _ = score_row(
            trees, inputs | dict.fromkeys(LEAKY_FEATURES)
        ).values()
        minutes_ui = (
            max(minutes, 30) if p30 >= 0.4 else max(minutes, 10) if p15 >= 0.25 else 0
        )
        expected.append((round(p15, 4), int(p15 >= 0.25), round(minutes_ui, 1)))
    deployed_df = predictions.deploy_model_set(spark, tiny_dir)
    assert values(deployed_df, "p_delay_15", "pred_delay_15", "minutes_ui") == expected
    assert deployed_df.where("(ml_cause IS NULL) <> (minutes_ui = 0)").isEmpty()
    old_predictions = conn.sql(get_definition_sql("batch_predictions")).order(
        "flight_id"
    )
    expected_old = old_predictions.select("minutes_ui", "ml_cause").fetchall()
    assert values(deployed_df, "old_minutes_ui", "old_ml_cause") == expected_old


@pytest.mark.parametrize("setting", [None, "0.1", True, math.nan, math.inf])
def test_non_numeric_or_non_finite_setting_falls_back_to_default(setting):
    document = {"inputs": [], "bin15_best_valid": setting, "bin30_best_valid": 0}
    assert ModelMetadata.from_document(document) == ModelMetadata((), (), 0.3, 0, 5)


def test_replayed_predictions_are_point_in_time_correct(spark, odd_dir, tmp_path):
    replayed = predictions.replay_live_predictions(spark, odd_dir).toArrow()
    conn = connect_duckdb(odd_dir)
    conn.register("entries", run_sql_definition(conn, "flatten_board"))
    conn.register("labels", run_sql_definition(conn, "labelled_flights"))
    outcomes = conn.sql(
        """
        SELECT poll_id, entry_no, epoch(sched_utc - fetched_at) / 60 AS lead_min,
            max(labels.flight_id) AS flight_id,
            first(y_delay_min ORDER BY labels.flight_id DESC) AS final_delay_min
        FROM (SELECT *, if(movement = 'departure', dep_sched_utc, arr_sched_utc) AS sched_utc
              FROM entries)
        LEFT JOIN labels USING (airport_iata, movement, number_raw, sched_utc) GROUP BY ALL"""
    )
    assert_tables_equal(replayed.select(outcomes.columns), outcomes.to_arrow_table())

    boards, forecasts, trees = (
        read_input(odd_dir, name).to_pylist()
        for name in ("board_polls", "forecast_polls", "model_trees")
    )
    for poll_id in sorted(set(replayed["poll_id"].to_pylist()))[::3]:
        board = next(poll for poll in boards if poll["poll_id"] == poll_id)
        prior_forecasts = [
            poll for poll in forecasts if poll["fetched_at"] <= board["fetched_at"]
        ]
        write_inputs(
            tmp_path,
            board_polls=[board],
            forecast_polls=prior_forecasts,
            model_trees=trees,
        )
        expected = run_definition_per_window(
            str(tmp_path), "score_models"
        ).drop_columns("flight_id")
        actual = replayed.filter(replayed["poll_id"].to_numpy() == poll_id)
        assert_tables_equal(actual.select(expected.column_names), expected)


def test_only_flag_runs_single_legacy_feed(spark, tiny_dir, warehouse):
    path_args = [f"--data={tiny_dir}", f"--warehouse={warehouse.root}"]
    main(["older-feeds", *path_args, "--only=weather"], spark)
    assert not warehouse.raw_flights.exists() and not warehouse.cleaned_flights.exists()
    assert_matches_definition(
        warehouse.raw_observations.read(), tiny_dir, "load_raw_observations"
    )
