"""Test that batching, late data, duplicates and failures do not affect the live cycle's results."""

from pathlib import Path

import pytest

from flightlens.plans.reporting import FailedStepError
from flightlens.plans.serving import ServingViews
from flightlens.schemas import DEFERRED_POLLS_SCHEMA, PREDICTIONS_SCHEMA
from flightlens.sources import scratch
from flightlens.sources.inputs import InputTables
from flightlens.streaming import cycle, logbook
from flightlens.streaming.runner import TriggerConfig
from tests.building import (
    make_arrow_table,
    utc_time,
    make_board_poll,
    make_df,
    append_input_file,
    poll,
    make_status_poll,
    values,
)

DISPLAY_COLUMNS = (
    "op_status",
    "resolved_delay_min",
    "delay_status",
    "wx_precipitation",
)
RUN_LOG_COLUMNS = (
    "n_entries",
    "n_inserted",
    "n_updated",
    "n_delayed",
    "board_age_min",
    "forecast_age_min",
)


def make_board_feed_row(poll_id: int, fetched_at: str, **overrides) -> dict:
    """Build a board poll for flight X1 1, which is scheduled at 12:00 and so uses 10:00 weather."""
    return (
        make_board_poll(poll_id, "X1 1", "12:00", fetched_at)
        | {"feed": "board_polls"}
        | overrides
    )


def status(
    poll_id: int, fetched_at: str, op_status: str, delay: int | None = None
) -> dict:
    status_poll = make_status_poll(poll_id, "X1 1", op_status, fetched_at, delay)
    return status_poll | {"feed": "status_polls", "airport_iata": None}


def make_forecast_feed_row(
    poll_id: int, fetched_at: str, precipitation: float, hour: str = "2026-03-05T10:00"
) -> dict:
    payload = [{"hourly": {"time": [hour], "precipitation": [precipitation]}}]
    return poll(poll_id, payload, fetched_at, stations=["XHUB"], feed="forecast_polls")


def broken(*_):
    raise OSError("the disk is full")


@pytest.fixture
def run(spark, warehouse):
    """Return a function that runs the next cycle on some polls and returns the snapshot values."""
    cycle_ids = iter(range(100))

    def run_next_cycle(*polls: dict, **options) -> list[tuple]:
        batch_df = make_df(spark, DEFERRED_POLLS_SCHEMA, polls).drop("cycle")
        cycle.run_cycle(warehouse, batch_df, next(cycle_ids), **options)
        return values(warehouse.snapshots.read(), *DISPLAY_COLUMNS)

    return run_next_cycle


def test_retry_and_redelivered_board_preserve_snapshot(run, warehouse, monkeypatch):
    expected = [("EnRoute", 40, "Major Delay", 1)]
    assert (
        run(status(1, "09:00", "EnRoute", 40), make_forecast_feed_row(1, "09:00", 1))
        == []
    )
    with monkeypatch.context() as patched:
        patched.setattr(cycle, "_rebuild_features", broken)
        newer_polls = status(2, "10:10", "Landed"), make_forecast_feed_row(
            2, "10:10", 2
        )
        assert run(make_board_feed_row(1, "10:00"), *newer_polls) == expected
    assert (
        not warehouse.deferred_polls.exists()
        and warehouse.live_features.read().isEmpty()
    )
    assert (
        run(make_board_feed_row(1, "10:00")) == expected
        and warehouse.live_features.read().count() == 1
    )


def test_late_polls_are_processed_by_event_time(spark, run, warehouse):
    other_day_rows = [
        {
            "flight_id": 1,
            "number_raw": "X1 1",
            "sched_utc": utc_time("2026-03-04 12:00"),
        }
    ]
    warehouse.predictions.replace(make_df(spark, PREDICTIONS_SCHEMA, other_day_rows))
    # Corrupt the files so that the cycle fails if it reads another day's predictions.
    for file in Path(warehouse.root).glob("predictions/*/*/*.parquet"):
        file.write_bytes(b"no Parquet")

    stale_forecast = make_forecast_feed_row(1, "2026-03-02 08:00", 1)
    run(status(1, "08:00", "Scheduled"), status(3, "11:00", "Landed"), stale_forecast)
    assert run(make_board_feed_row(2, "10:00")) == [("Scheduled", None, "On Time", 1)]
    assert run(
        status(2, "09:00", "EnRoute", 7),
        make_board_feed_row(1, "09:30", airport_iata="FAR"),
    ) == [("EnRoute", 7, "Minor Delay", 1)]
    assert values(warehouse.snapshots.read(), "airport_iata") == ["FAR"]
    assert values(warehouse.run_log.read(), *RUN_LOG_COLUMNS) == [
        (1, 1, 0, 1, 0, None),
        (1, 0, 1, 1, 0, 4440),
    ]
    # A newer forecast replaces the older one even though it does not cover the flight's hour.
    short_forecast = make_forecast_feed_row(
        2, "2026-03-03 08:00", 2, hour="2026-03-03T10:00"
    )
    assert run(short_forecast) == [("EnRoute", 7, "Minor Delay", None)]


def test_one_file_per_batch_matches_single_batch_result(spark, tmp_path, warehouse):
    polls = [
        status(1, "08:00", "Scheduled"),
        status(2, "09:00", "Cancelled"),
        make_board_feed_row(1, "10:00"),
    ]
    for row in (
        *polls,
        make_forecast_feed_row(1, "08:00", 1),
        make_forecast_feed_row(2, "09:00", 2),
    ):
        append_input_file(tmp_path, row["feed"], make_arrow_table(row["feed"], [row]))
    cycle.refresh(
        warehouse,
        InputTables(spark, str(tmp_path)),
        TriggerConfig(drain=True, files_per_batch=1),
    )
    assert values(warehouse.snapshots.read(), *DISPLAY_COLUMNS) == [
        ("Cancelled", None, "Cancelled", 2)
    ]


def test_refresh_raises_on_failure_and_recovers_on_rerun(
    spark, tmp_path, warehouse, monkeypatch
):
    for row in (
        status(1, "09:00", "Cancelled"),
        make_board_feed_row(1, "10:00"),
        make_forecast_feed_row(1, "08:00", 1),
    ):
        append_input_file(tmp_path, row["feed"], make_arrow_table(row["feed"], [row]))
    with monkeypatch.context() as patched, pytest.raises(
        FailedStepError, match="snapshots"
    ):
        patched.setattr(cycle, "_resolve_due_flights", broken)
        cycle.refresh(warehouse, InputTables(spark, str(tmp_path)))
    cycle.refresh(warehouse, InputTables(spark, str(tmp_path)))
    assert values(warehouse.snapshots.read(), *DISPLAY_COLUMNS) == [
        ("Cancelled", None, "Cancelled", 1)
    ]


def test_defers_only_failed_feed_until_retry_limit(run, warehouse, monkeypatch):
    monkeypatch.setattr(cycle, "merge_status", broken)
    run(status(1, "09:00", "Landed"), make_forecast_feed_row(1, "08:00", 1), patience=1)
    with pytest.raises(FailedStepError, match="status"):
        run(status(2, "10:00", "Landed"), patience=1)
    assert values(warehouse.deferred_polls.read(), "feed", "poll_id") == [
        ("status_polls", 1)
    ]


def test_late_forecast_recomputes_only_affected_hub_and_hours(spark, run, warehouse):
    def make_hub_board_row(poll_id: int, fetched_at: str, hub: str) -> dict:
        board_poll = make_board_poll(poll_id, f"X1 {poll_id}", "12:00", fetched_at)
        return board_poll | {"feed": "board_polls", "airport_iata": hub}

    board_fetches = [
        ("07:30", "HUB"),
        ("08:30", "HUB"),
        ("08:30", "FAR"),
        ("09:30", "HUB"),
    ]
    run(
        make_forecast_feed_row(1, "07:00", 1),
        make_forecast_feed_row(3, "09:00", 3),
        *(make_hub_board_row(n, *fetch) for n, fetch in enumerate(board_fetches)),
    )
    late_df = make_df(
        spark, DEFERRED_POLLS_SCHEMA, [make_forecast_feed_row(2, "08:00", 2)]
    ).drop("cycle")
    reports = cycle.run_cycle(warehouse, late_df, 1)
    assert (reports["snapshots"]["rows"], reports["log"]["rows"]) == (1, 2)
    assert values(warehouse.snapshots.read(), "wx_precipitation") == [1, 2, None, 3]
    assert values(warehouse.run_log.read(), "forecast_age_min") == [30, 30, None, 30]


def test_run_log_service_health_and_cleanup_across_cycles(
    spark, run, warehouse, tmp_path, monkeypatch
):
    def make_malformed_board_row(poll_id: int, fetched_at: str) -> dict:
        return poll(poll_id, "{", fetched_at, feed="board_polls")

    views = ServingViews(warehouse)
    scratch_conf_key = "spark.flightlens.test.scratch"
    spark.conf.set(scratch_conf_key, f"{tmp_path}/scratch")
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", scratch_conf_key)
    with monkeypatch.context() as patched:
        patched.setattr(logbook, "log_boards", broken)
        run(
            *[make_board_feed_row(1, "2026-03-04 23:00")] * 2,
            status(1, "09:00", "EnRoute", 40),
        )
    live_flights_df = warehouse.live_flights.read()
    run(
        make_malformed_board_row(3, "10:00"),
        make_board_feed_row(4, "10:00"),
        status(2, "11:00", "Landed"),
    )
    assert values(live_flights_df, "poll_id") == [1]
    # The hub's state is now newer than this poll, so the board age must come from the previous day.
    run(make_malformed_board_row(2, "01:00"))

    assert values(views.run_log(), *RUN_LOG_COLUMNS) == [
        (1, 1, 0, 0, 0, None),
        (0, 0, 0, 0, 120, None),
        (0, 0, 0, 0, 660, None),
        (1, 0, 1, 1, 0, None),
    ]
    assert values(views.service_health(), "*") == [
        ("HUB", 2, utc_time("10:00"), utc_time("10:00"), None, 0, "log")
    ]
    flight_df = views.flight("X1 1", utc_time("12:00"))
    assert values(flight_df, "op_status", "latest_status.op_status") == [
        ("EnRoute", "Landed")
    ]
    assert not list((tmp_path / "scratch").iterdir())
    assert not list(Path(warehouse.root).glob("live_features/*-cycle0"))
