"""Tests for batch job outputs, run reports and error handling."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from flightlens.__main__ import main
from flightlens.operators.weather import clean_weather
from flightlens.plans import features, ingest
from flightlens.plans.analysis import Analysis
from flightlens.plans.older_feeds import archive_rows, upsert_cleaned_flights
from flightlens.plans.reporting import EmptyInputError
from flightlens.plans.requests import answer_scenario_requests
from flightlens.plans.status import update_status
from flightlens.queries.reports import bootstrap_run
from flightlens.sources.board import live_board
from tests.building import utc_time, flight, make_df, poll, read_input, values
from tests.comparing import (
    assert_matches_definition,
    assert_tables_equal,
    connect_duckdb,
    run_sql_definition,
)


def test_bootstrap_builds_snapshots_without_status_polls(spark, odd_dir):
    conn = connect_duckdb(odd_dir)
    conn.register("no_polls", read_input(odd_dir, "status_polls").slice(0, 0))
    conn.sql("CREATE OR REPLACE VIEW status_polls AS SELECT * FROM no_polls")
    assert_tables_equal(
        bootstrap_run(spark, odd_dir).toArrow(),
        run_sql_definition(conn, "delay_snapshot"),
    )


def test_jobs_abort_on_empty_input(spark, tiny_dir, warehouse):
    analysis = Analysis(spark, tiny_dir)
    unscheduled_df = make_df(spark, "flights", [flight(1, None)])
    with pytest.raises(EmptyInputError, match="no flights"):
        ingest.store_flights(warehouse, analysis.flights.limit(0))
    with pytest.raises(EmptyInputError, match="no weather"):
        features.store_base_features(
            warehouse, analysis.flights, analysis.weather.limit(0), analysis.airports
        )
    with pytest.raises(EmptyInputError, match="no scheduled flights"):
        features.rebuild_features(
            warehouse, unscheduled_df, analysis.flight_weather, analysis.daily
        )
    features.store_training_table(
        warehouse, unscheduled_df, analysis.weather, analysis.airports
    )
    with pytest.raises(EmptyInputError, match="no training rows"):
        features.store_clean_training_table(warehouse)
    assert archive_rows(warehouse, unscheduled_df.select("status")) == {"documents": 0}
    assert not warehouse.flights.exists() and not warehouse.archive.exists()


def test_nested_parquet_files_with_mixed_schemas_are_unioned_by_name(
    tiny_dir, tmp_path, warehouse
):
    flights = read_input(tiny_dir, "flights")
    input_dir = tmp_path / "tree"
    (input_dir / "a" / "b=1").mkdir(parents=True)
    (input_dir / "notes.txt").write_text("not Parquet")
    with pytest.raises(FileNotFoundError):
        ingest.load_flight_files(warehouse, str(input_dir))

    pq.write_table(flights.slice(0, 500), input_dir / "a" / "FIRST.PARQUET")
    pq.write_table(
        flights.slice(500).select(flights.column_names[::-1]),
        input_dir / "a/b=1/rest.parquet",
    )
    ingest.load_flight_files(warehouse, str(input_dir))
    assert_matches_definition(warehouse.flights.read(), tiny_dir, "flights_with_delays")

    pq.write_table(flights.slice(0, 3).select(["status"]), input_dir / "bare.Parquet")
    ingest.load_flight_files(warehouse, str(input_dir))
    assert (
        values(warehouse.flights.read().filter("airport_iata IS NULL"), "flight_id")
        == [None] * 3
    )


def test_generated_flight_ids_are_independent_of_file_layout(
    tiny_dir, tmp_path, warehouse
):
    flights = (
        read_input(tiny_dir, "flights")
        .drop_columns("flight_id")
        .take([*range(200), 0, 0])
    )
    results = []
    for parts in ([flights], [flights.slice(50), flights.slice(0, 50)]):
        input_dir = tmp_path / f"in {len(parts)}"
        input_dir.mkdir()
        for index, part in enumerate(parts):
            pq.write_table(part, input_dir / f"{index}.parquet")
        ingest.load_flight_files(warehouse, str(input_dir))
        results.append(ingest.load_flights_with_ids(warehouse).toArrow())
    assert_tables_equal(*results)
    assert len(set(results[0]["flight_id"].to_pylist())) == 202


def test_missing_input_directory_falls_back_to_live_board(
    spark, tiny_dir, tmp_path, warehouse
):
    polls_df = Analysis(spark, tiny_dir).inputs.read("board_polls")
    ingest.load_flight_files(warehouse, str(tmp_path / "absent"), polls_df)
    entry_count = run_sql_definition(
        connect_duckdb(tiny_dir), "ingest_live_board"
    ).num_rows
    assert values(warehouse.flights.read(), "flight_id") == list(
        range(1, entry_count + 1)
    )


def test_weather_csvs_are_parsed_with_per_file_headers(tmp_path, warehouse):
    input_dir = tmp_path / "weather + more"
    with pytest.raises(FileNotFoundError):
        ingest.load_weather_files(warehouse, str(input_dir))
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "weather_id,airport_icao,hour_utc,rain\n1,xone,2026-03-05T10:00,2\n"
    )
    (input_dir / "b.csv").write_text(
        "rain,hour_utc,x,airport_icao,weather_id\nwet,2026-03-05 11:00Z,,XTWO,2\n"
    )
    (input_dir / "c.csv").write_text(
        "airport_icao,hour_utc,rain\nY,2026-03-05,3\nY,2026-03-05,4\n"
    )
    assert ingest.load_weather_files(warehouse, str(input_dir)) == {"rows": 3}
    assert values(
        warehouse.weather.read(), "airport_icao", "hour_utc", "rain", "snowfall"
    ) == [
        ("XONE", utc_time("10:00"), 2, None),
        ("XTWO", utc_time("11:00"), None, None),
        ("Y", utc_time("00:00"), 4, None),
    ]


def test_live_board_refresh_overwrites_per_hub(spark, warehouse):
    def make_board_poll(
        poll_id: int, hub: str, fetched_at: str, entry_count: int
    ) -> dict:
        return poll(
            poll_id, {"departures": [{}] * entry_count}, fetched_at, airport_iata=hub
        )

    first_batch = [make_board_poll(n, hub, "10:00", 2) for n, hub in enumerate("ABCD")]
    second_batch = [
        make_board_poll(4, "A", "11:00", 1),
        make_board_poll(5, "B", "11:00", 0),
        make_board_poll(6, "C", "09:00", 1),
    ]
    for polls in (first_batch, second_batch, second_batch):
        ingest.refresh_live_board(
            warehouse, live_board(make_df(spark, "board_polls", polls))
        )
    assert values(warehouse.live_flights.read(), "poll_id") == [1, 1, 2, 2, 3, 3, 4]


def test_hubs_without_weather_are_reported(spark, warehouse):
    flights_df = make_df(
        spark,
        "flights",
        [flight(n, None, airport_iata=hub) for n, hub in enumerate("ABC")],
    )
    airports_df = make_df(
        spark, "airports", [{"airport_iata": "B", "airport_icao": "XBBB"}]
    )
    weather_row = {
        "weather_id": 1,
        "airport_icao": "XBBB",
        "hour_utc": utc_time("10:00"),
    }
    history_df = clean_weather(make_df(spark, "weather_hourly", [weather_row]))
    forecast_payload = [{"hourly": {"time": ["2026-03-05T10:00"]}}]
    polls = [poll(n, forecast_payload, airport_iata=hub) for n, hub in enumerate("ABZ")]
    for batch in (polls, [*polls, poll(9, None, airport_iata="B")]):
        polls_df = make_df(spark, "forecast_polls", batch)
        report = ingest.refresh_hub_weather(
            warehouse, flights_df, polls_df, history_df, airports_df
        )
    assert report["hubs_without_weather"] == ["C"]
    assert values(warehouse.hub_weather.read(), "weather_source") == ["live", "history"]


def test_status_is_overwritten_by_failed_poll_but_not_by_placeholder(spark, warehouse):
    def make_status_polls(*polls: dict):
        request_fields = {
            "number_raw": "X1 1",
            "flight_date": date(2026, 3, 5),
            "movement": "departure",
        }
        return make_df(spark, "status_polls", [row | request_fields for row in polls])

    assert (
        update_status(warehouse, make_status_polls())["rows"] == 0
        and not warehouse.status.exists()
    )
    assert (
        update_status(warehouse, make_status_polls(poll(1, [{"status": "Landed"}])))[
            "n_landed"
        ]
        == 1
    )
    flights_df = make_df(spark, "flights", [flight(1, "10:00"), flight(2, "10:00")])
    update_status(warehouse, make_status_polls(poll(2, None, "11:00")), flights_df)
    assert values(warehouse.status.read(), "op_status", by=["number_raw"]) == [
        "Landed",
        "Unknown",
    ]
    update_status(warehouse, make_status_polls(poll(3, None, "13:00")))
    assert values(warehouse.status.read(), "op_status") == ["Unknown", "Unknown"]


def test_every_request_is_answered_or_rejected_with_a_reason(
    spark, small_dir, warehouse
):
    analysis = Analysis(spark, small_dir)
    report = answer_scenario_requests(
        warehouse,
        analysis.requests,
        analysis.features,
        analysis.flights,
        analysis.status,
        analysis.models,
    )
    assert report["rejected"].keys() == {
        "bad time",
        "unknown flight",
        "completed flight",
    }
    assert (
        report["answered"] + sum(report["rejected"].values())
        == analysis.requests.count()
    )
    rejected_df = warehouse.scenario_answers.read().filter("rejection IS NOT NULL")
    assert set(values(rejected_df, "p_delay_15", "knock_on_flights")) == {(None, 0)}


def test_cli_query_writes_expected_output(spark, tiny_dir, tmp_path):
    main(
        ["query", "hub_baselines", f"--data={tiny_dir}", f"--out={tmp_path / 'out'}"],
        spark,
    )
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "out")), tiny_dir, "hub_baselines"
    )
