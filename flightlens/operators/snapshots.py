"""Delay snapshots: one current row per flight, reconciled from status feed, board and model."""

from functools import reduce

from pyspark.sql import DataFrame

from flightlens.functions.delays import (
    MINOR_DELAY,
    DelayCandidate,
    delay_status,
    coalesce_delay,
    build_delay_candidates,
)
from flightlens.functions.times import HUB_TIMEZONE, local_date
from flightlens.operators.columns import (
    conform_to_schema,
    with_columns,
    select_columns,
    with_missing_columns,
)
from flightlens.operators.keyed import (
    LookupFn,
    first_per_key,
    merge_versions,
    look_up,
    union_with_batch,
    upsert,
)
from flightlens.operators.labels import label_flights
from flightlens.operators.periods import Periods
from flightlens.operators.status import with_live_status
from flightlens.schemas import STORED_SNAPSHOT_SCHEMA

SNAPSHOT_KEY = ("number_raw", "sched_utc")
# Static flight attributes: set on insert and never updated.
_IDENTITY_COLUMNS = (
    "airport_iata",
    "movement",
    "airline_iata",
    "destination",
    "flight_date",
)
INSERT_ONLY_COLUMNS = (*_IDENTITY_COLUMNS, "first_seen")
# Columns that can be populated from board data alone.
BOARD_COLUMNS = (
    *SNAPSHOT_KEY,
    *_IDENTITY_COLUMNS,
    "resolved_delay_min",
    "delay_status",
)

HAS_SNAPSHOT_KEY = "number_raw IS NOT NULL AND sched_utc IS NOT NULL"
_SIGHTING_ORDER = "struct(fetched_at, poll_id, entry_no)"
_ENTRY_IDENTITY_COLUMNS = (
    "airport_iata",
    "movement",
    "airline_iata",
    "other_airport_icao",
)
_OPTIONAL_COLUMN_TYPES = {
    "op_status": "string",
    "confirmed_delay_min": "double",
    "minutes_ui": "double",
}
_SNAPSHOT_RENAMES = {
    "other_airport_icao": "destination",
    "wx_hub_weather_code": "wx_weather_code",
    "wx_hub_precipitation": "wx_precipitation",
    "p_delay_15": "ml_p_delay_15",
    "p_delay_30": "ml_p_delay_30",
}


def resolve_delay(flights: DataFrame) -> DataFrame:
    """Add each flight's resolved delay, delay source and delay status.

    Expects labelled flights; live status and prediction columns are optional. If no source reports
    a significant delay, the board's minor delay takes precedence over the model's prediction.
    """
    candidates = [
        *build_delay_candidates(MINOR_DELAY),
        DelayCandidate("fids", "y_delay_min"),
        DelayCandidate("model", "minutes_ui"),
    ]
    delay_expr, source_expr = coalesce_delay(candidates, otherwise="fids")
    resolved = with_columns(
        with_missing_columns(flights, _OPTIONAL_COLUMN_TYPES),
        op_status="coalesce(op_status, 'Scheduled')",
        resolved_delay_min=delay_expr,
        delay_source=source_expr,
    )
    on_time_expr = "IF(op_status = 'EnRoute', 'En Route', 'On Time')"
    return with_columns(
        resolved,
        delay_status=delay_status("resolved_delay_min", "op_status", on_time_expr),
    )


def to_snapshot_rows(
    flights: DataFrame, updated_at: str, timezone: str = HUB_TIMEZONE
) -> DataFrame:
    """Resolve delays and conform flights to the snapshot schema. Missing columns become null."""
    resolved = resolve_delay(flights).withColumnsRenamed(_SNAPSHOT_RENAMES)
    snapshots = with_columns(
        resolved,
        flight_date=local_date("sched_utc", timezone),
        last_updated_utc=updated_at,
    )
    return conform_to_schema(snapshots, STORED_SNAPSHOT_SCHEMA)


def build_flight_snapshots(
    flights: DataFrame,
    status: DataFrame | None = None,
    join_status: LookupFn = look_up,
    dealt: tuple[Periods, DataFrame] | None = None,
) -> DataFrame:
    """Build current snapshots of labelled flights, keeping the last loaded row per key.

    Deduplication runs first so that ``join_status`` sees no hot keys. For flights partitioned by
    period, pass the periods and a cheap-to-read copy of the flights as ``dealt`` to avoid a shuffle.
    """
    if dealt:
        periods, source = dealt
        latest = periods.one_per_key(
            flights.filter(HAS_SNAPSHOT_KEY), source, SNAPSHOT_KEY, last=True
        )
        join_status = periods.by_need(source)
    else:
        latest = first_per_key(
            flights.filter(HAS_SNAPSHOT_KEY), SNAPSHOT_KEY, "flight_id DESC"
        )
    enriched = (
        latest if status is None else with_live_status(latest, status, join_status)
    )
    return to_snapshot_rows(enriched, "current_timestamp()")


def merge_board_entries(entries: DataFrame) -> DataFrame:
    """Merge flattened board entries into one labelled row per flight.

    Identity columns come from the earliest entry and the delay from the latest.
    """
    versions = select_columns(
        label_flights(entries),
        *SNAPSHOT_KEY,
        *_ENTRY_IDENTITY_COLUMNS,
        "ref_hour_utc",
        "y_delay_min",
        last_hub="airport_iata",
        first_seen=_SIGHTING_ORDER,
        last_seen=_SIGHTING_ORDER,
    )
    return merge_sighted_flights(versions.filter(HAS_SNAPSHOT_KEY))


def merge_sighted_flights(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and merge each flight's earliest and latest versions into one row."""
    versions = reduce(DataFrame.unionByName, dfs)
    insert_only_columns = (*_ENTRY_IDENTITY_COLUMNS, "first_seen")
    return merge_versions(
        versions, SNAPSHOT_KEY, insert_only_columns, "first_seen", "last_seen"
    )


def build_board_snapshots(entries: DataFrame) -> DataFrame:
    """Build snapshots from flattened board entries, using board data only."""
    return to_snapshot_rows(merge_board_entries(entries), "last_seen.fetched_at")


def build_window_snapshots(entries: DataFrame) -> DataFrame:
    """Build board-only snapshots of the live windows, using only each flight's latest entry."""
    labelled = label_flights(entries).filter(HAS_SNAPSHOT_KEY)
    latest = first_per_key(labelled, SNAPSHOT_KEY, f"{_SIGHTING_ORDER} DESC")
    return to_snapshot_rows(
        with_columns(latest, first_seen=_SIGHTING_ORDER, last_seen=_SIGHTING_ORDER),
        "fetched_at",
    )


def upsert_snapshots(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert in arrival order: the batch overwrites all but insert-only columns, even with nulls."""
    return upsert(existing, batch, SNAPSHOT_KEY, INSERT_ONLY_COLUMNS)


def fold_sightings(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge snapshots by board fetch time, so that late and duplicate polls are safe to apply.

    Rows written by a batch run have null ``first_seen`` and ``last_seen``, which sort earliest.
    """
    first_by, last_by = (
        f"struct({column}, _incoming)" for column in ("first_seen", "last_seen")
    )
    return merge_versions(
        union_with_batch(existing, batch),
        SNAPSHOT_KEY,
        INSERT_ONLY_COLUMNS,
        first_by,
        last_by,
    )
