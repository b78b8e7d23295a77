"""Tests that streams match batch results regardless of batching, restarts, replays and failures."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from flightlens.queries import streams
from flightlens.sources.inputs import InputTables
from flightlens.streaming import cycle, state, windows
from flightlens.streaming.runner import DRAIN_TRIGGER, TriggerConfig
from tests.building import append_input_file, read_input, values
from tests.comparing import assert_tables_equal, connect_duckdb, run_sql_definition

SINGLE_FILE_TRIGGER = TriggerConfig(drain=True, files_per_batch=1)


def split_randomly(table: pa.Table, num_splits: int) -> list[pa.Table]:
    indices = random.Random(1).sample(range(table.num_rows), table.num_rows)
    return [table.take(indices[offset::num_splits]) for offset in range(num_splits)]


def delete_last_commit(warehouse) -> None:
    """Delete the last checkpoint commit to simulate a crash between processing and committing a batch."""
    (commits_dir,) = Path(warehouse.root).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_out_of_order(
    spark, warehouse, data_dir, landing_dir: Path, start_stream, feeds
) -> None:
    """Stream rows in random order over three micro-batches, restarting and replaying after the second."""
    splits = {feed: split_randomly(read_input(data_dir, feed), 3) for feed in feeds}
    for split_indices in ((0, 1), (2,)):
        for feed in feeds:
            for index in split_indices:
                append_input_file(landing_dir, feed, splits[feed][index])
        start_stream(
            warehouse, InputTables(spark, str(landing_dir)), SINGLE_FILE_TRIGGER
        ).awaitTermination()
        delete_last_commit(warehouse)


def assert_stored_table_equals(table, expected: pa.Table) -> None:
    assert_tables_equal(table.read().select(expected.column_names).toArrow(), expected)


def run_definition_per_window(data_dir: str, name: str) -> pa.Table:
    """Run a batch SQL definition on each hub's window and forecast in isolation and union the results."""
    conn = connect_duckdb(data_dir)
    conn.register("entries", run_sql_definition(conn, "ingest_live_board"))
    conn.register("hours", run_sql_definition(conn, "ingest_live_forecast"))
    results = []
    for (hub,) in conn.sql("SELECT DISTINCT airport_iata FROM entries").fetchall():
        conn.sql(f"""
            CREATE OR REPLACE VIEW airports AS SELECT '{hub}' AS airport_iata, '@' AS airport_icao;
            CREATE OR REPLACE VIEW flights AS
                SELECT entry_no::BIGINT AS flight_id, COLUMNS(lambda c: c !~ '.*(best|delay).*')
                FROM entries WHERE airport_iata = '{hub}';
            CREATE OR REPLACE VIEW weather_hourly AS
                SELECT 1000 * location_no + hour_no AS weather_id,
                    unnest([airport_icao, if(location_no = 0, '@', NULL)]) AS airport_icao,
                    * EXCLUDE (airport_iata, poll_id, location_no, hour_no, airport_icao)
                FROM hours WHERE airport_iata = '{hub}'""")
        result = run_sql_definition(conn, name)
        if "airport_iata" not in result.column_names:
            entry_keys = conn.sql(
                "SELECT flight_id, airport_iata, entry_no, poll_id FROM flights"
            )
            result = result.join(entry_keys.to_arrow_table(), "flight_id")
        results.append(result)
    return pa.concat_tables(results)


def test_live_features_handle_out_of_order_data_and_replay(
    spark, small_dir, tmp_path, warehouse
):
    feeds = ["board_polls", "forecast_polls"]
    run_out_of_order(
        spark,
        warehouse,
        small_dir,
        tmp_path / "landed",
        windows.keep_live_features,
        feeds,
    )
    columns = warehouse.live_features.read().columns
    assert len(columns) == 111
    assert_stored_table_equals(
        warehouse.live_features,
        run_definition_per_window(small_dir, "feature_table").select(columns),
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (streams.stream_refresh_features, "feature_table"),
        (streams.stream_predictions, "batch_predictions"),
    ],
)
def test_each_window_is_processed_in_isolation(spark, odd_dir, query, name):
    result = query(spark, odd_dir).toArrow()
    assert_tables_equal(
        result, run_definition_per_window(odd_dir, name).select(result.column_names)
    )


def test_failed_step_is_recorded_and_retried(
    spark, tiny_dir, tmp_path, warehouse, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("the disk is full")

    inputs = InputTables(spark, str(tmp_path))
    for feed in cycle.FEEDS:
        append_input_file(tmp_path, feed, read_input(tiny_dir, feed))
    with monkeypatch.context() as patched:
        patched.setattr(cycle, "merge_status", raise_disk_full)
        cycle.start_refresh_stream(warehouse, inputs, DRAIN_TRIGGER).awaitTermination()
    assert values(warehouse.failed_steps.read(), "step", "error") == [
        ("status", "OSError: the disk is full")
    ]
    assert set(values(warehouse.snapshots.read(), "op_status")) == {"Scheduled"}

    append_input_file(
        tmp_path, "board_polls", read_input(tiny_dir, "board_polls").slice(0, 1)
    )
    cycle.start_refresh_stream(warehouse, inputs, DRAIN_TRIGGER).awaitTermination()
    assert_stored_table_equals(
        warehouse.status,
        run_sql_definition(connect_duckdb(tiny_dir), "stream_latest_status"),
    )
    expected = run_sql_definition(connect_duckdb(tiny_dir), "live_refresh_cycle")
    assert_stored_table_equals(
        warehouse.snapshots, expected.select(["number_raw", "sched_utc", "op_status"])
    )
    assert warehouse.deferred_polls.read().isEmpty()


@pytest.mark.parametrize("minutes", [4, 121])
def test_rejects_out_of_range_trigger_interval(minutes):
    with pytest.raises(ValueError, match="5 to 120"):
        TriggerConfig(minutes)
