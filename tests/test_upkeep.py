"""Tests that incremental flight loads match a full feature table rebuild and log their changes."""

import pyarrow as pa
import pytest
from flightlens.plans.features import rebuild_features
from flightlens.queries import features
from flightlens.schemas import FEATURE_CHANGES_SCHEMA, LOGGED_FEATURE_FIELDS
from tests.building import make_arrow_table, flight, read_input, values
from tests.comparing import assert_tables_equal, connect_duckdb, run_sql_definition


def rebuild_expected_features(data_dir: str, flight_ids) -> pa.Table:
    """Build the full feature table in DuckDB using only the given flights."""
    conn = connect_duckdb(data_dir)
    flights = read_input(data_dir, "flights")
    conn.register(
        "loaded",
        flights.filter([n in flight_ids for n in flights["flight_id"].to_pylist()]),
    )
    conn.sql("CREATE OR REPLACE VIEW flights AS SELECT * FROM loaded")
    return run_sql_definition(conn, "feature_table")


def assert_matches_full_rebuild(warehouse, data_dir: str, flight_ids) -> None:
    stored_df = warehouse.features.read()
    assert len(stored_df.columns) == 124
    assert_tables_equal(
        stored_df.toArrow(),
        rebuild_expected_features(data_dir, flight_ids).select(stored_df.columns),
    )


def build_expected_change_log(data_dir: str, loads: list[set]) -> pa.Table:
    def values_match(old, new) -> bool:
        return old == new or (type(old) is type(new) is float and abs(old - new) < 1e-9)

    changes, latest_by_id = [], {}
    for load_no in range(1, len(loads) + 1):
        for row in rebuild_expected_features(
            data_dir, set().union(*loads[:load_no])
        ).to_pylist():
            old_row, latest_by_id[row["flight_id"]] = (
                latest_by_id.get(row["flight_id"]),
                row,
            )
            if not old_row or not all(
                values_match(old_row[name], row[name]) for name in LOGGED_FEATURE_FIELDS
            ):
                changes.append(
                    row
                    | {
                        "load_no": load_no,
                        "change_type": "changed" if old_row else "added",
                    }
                )
    return make_arrow_table(FEATURE_CHANGES_SCHEMA, changes)


def test_incremental_update_logs_changes_for_new_and_late_arriving_days(
    spark, odd_dir, tiny_slices, warehouse, monkeypatch
):
    loads = [set(), set(), set()]
    for row in run_sql_definition(connect_duckdb(odd_dir), "flight_labels").to_pylist():
        day = str(row["sched_utc"])[:10]
        loads[0 if day < "2026-03-29" else 2 if day == "2026-03-29" else 1].add(
            row["flight_id"]
        )
    monkeypatch.setattr(features.Warehouse, "scratch", lambda _: warehouse)
    change_log_df = features.incremental_feature_update(spark, odd_dir)
    assert_tables_equal(
        change_log_df.toArrow(), build_expected_change_log(odd_dir, loads)
    )
    assert_matches_full_rebuild(warehouse, odd_dir, set().union(*loads))
