"""Maintain the refresh cycle's run log of board polls and the state of each hub.

Each cycle logs all board polls fetched at or after its earliest poll. Normally these are just its
own polls, but a late-arriving poll causes the log rows from that time onward to be recomputed.
"""

from functools import reduce

from pyspark.sql import DataFrame

from flightlens.functions.text import quoted
from flightlens.functions.times import utc_date
from flightlens.operators import run_log
from flightlens.operators.columns import with_columns, select_columns, aggregate_by
from flightlens.operators.keyed import look_up, replace_rows
from flightlens.plans.reporting import Report, log_report, collect_metrics
from flightlens.plans.warehouse import Warehouse
from flightlens.sources.scratch import materialize
from flightlens.sources.tables import Table


def get_stale_log_rows(
    warehouse: Warehouse, boards: DataFrame, forecast: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return, per hub, the timestamp from which the run log must be recomputed.

    Covers newly stored polls and those from cycles whose log step failed. A forecast affects only
    its own hub. Board and status polls can affect any hub that lists the same flight, so they are
    recorded with a null ``airport_iata``.
    """
    cross_hub_times = boards.select("fetched_at").union(statuses.select("fetched_at"))
    invalidations = (
        select_columns(
            cross_hub_times, airport_iata="string(NULL)", since="fetched_at"
        ),
        select_columns(forecast, "airport_iata", since="fetched_at"),
    )
    stale = reduce(DataFrame.unionByName, invalidations, warehouse.stale_log.read())
    return materialize(aggregate_by(stale, ["airport_iata"], since="min(since)"))


def log_boards(warehouse: Warehouse, stale: DataFrame) -> Report:
    """Recompute the ``stale`` run log rows from the stored feed history and upsert them."""
    earliest = collect_metrics(
        stale,
        day=f"string({utc_date('min(since)')})",
        for_all="unix_micros(min(since) FILTER (WHERE airport_iata IS NULL))",
    )
    if earliest["day"] is None:
        return log_report("run log", rows=0)
    global_since = (
        "NULL"
        if earliest["for_all"] is None
        else f"timestamp_micros({earliest['for_all']}L)"
    )

    def filter_stale(polls: DataFrame) -> DataFrame:
        return look_up(polls, stale, "airport_iata").filter(
            f"fetched_at >= least(since, {global_since})"
        )

    def compute_freshness_ages(first_day: str) -> DataFrame:
        forecasts = read_since_day(warehouse.forecast_history, first_day).filter(
            "hour_utc IS NULL"
        )
        events = run_log.build_freshness_events(
            read_since_day(warehouse.board_history, first_day), forecasts
        )
        return filter_stale(
            run_log.with_freshness_ages(events, warehouse.hub_state.read())
        )

    boards = compute_freshness_ages(earliest["day"])
    all_days = warehouse.board_history.days() + warehouse.forecast_history.days()
    if (
        any(day < earliest["day"] for day in all_days)
        and not boards.filter("is_open").isEmpty()
    ):
        boards = compute_freshness_ages(min(all_days))

    poll_flights = materialize(
        run_log.explode_poll_flights(
            filter_stale(read_since_day(warehouse.board_history, earliest["day"]))
        )
    )
    days = warehouse.sightings.days_of(poll_flights)
    lookup_tables = (
        warehouse.sightings,
        warehouse.status_history,
        warehouse.predictions,
    )
    counts = run_log.count_flights_per_poll(
        poll_flights, *(table.read(days) for table in lookup_tables)
    )
    log_rows = materialize(look_up(boards, counts, "poll_id").fillna(0, counts.columns))
    warehouse.run_log.merge(log_rows, replace_rows)
    return log_report("run log", rows=log_rows.count())


def update_stale_log(warehouse: Warehouse, stale: DataFrame, report: Report) -> None:
    """Save the stale rows for the next cycle if the log step failed, otherwise clear them."""
    if "error" in report:
        warehouse.stale_log.replace(stale)
    elif warehouse.stale_log.exists() and not warehouse.stale_log.read().isEmpty():
        warehouse.stale_log.replace(stale.limit(0), allow_empty=True)


def advance_hubs(
    warehouse: Warehouse,
    cycle: int,
    failed_steps: list[str],
    polls: DataFrame,
    freshness_events: DataFrame,
) -> None:
    """Record the cycle in each polled hub's state and apply the stored polls' freshness events."""
    steps_literal = quoted(", ".join(sorted(failed_steps)))
    hub_updates = with_columns(
        polls,
        last_cycle=f"{cycle}L",
        last_poll_at="fetched_at",
        last_failure=(
            f"struct({cycle}L AS cycle, {steps_literal} AS step)"
            if failed_steps
            else "NULL"
        ),
    )
    warehouse.hub_state.replace(
        run_log.update_hub_state(
            warehouse.hub_state.read(), hub_updates, freshness_events
        )
    )


def read_since_day(table: Table, first_day: str) -> DataFrame:
    """Read the day partitions from ``first_day`` onward, inclusive."""
    return table.read([day for day in table.days() if day >= first_day])
