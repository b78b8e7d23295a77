"""Helpers for building small test tables. All flights, codes and payloads are synthetic."""

import json
import math
import os
import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.models.scoring import MODEL_OUTPUTS
from flightlens.schemas import INPUT_SCHEMAS, TableSchema, to_ddl

# Non-nullable columns, in addition to each table's ID column.
_REQUIRED_COLUMNS = {
    "airport_iata",
    "fetched_at",
    "received_at",
    "stations",
    "location_code",
    "sched_text",
}
_REQUEST_KEYS = {"number_raw", "flight_date", "movement"}

# Constant models that score every flight with probabilities 0.25 and 0.125, predicting no delay.
CONSTANT_TREES = [
    dict(zip(INPUT_SCHEMAS["model_trees"], (index, name, [], [], [leaf])))
    for index, (name, leaf) in enumerate(
        zip(MODEL_OUTPUTS, (-math.log(3), -math.log(7), 20))
    )
]


def utc_time(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2026-03-05 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2026-03-05 {text}"
    ).replace(tzinfo=UTC)


def make_arrow_table(schema: TableSchema | str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table from a schema or an input table name. Missing fields are null."""
    columns = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
    )


def make_df(
    spark: SparkSession, schema: TableSchema | str, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_inputs(folder: Path, **tables: Sequence[dict]) -> None:
    """Write all input tables. Omitted ones are empty; ``model_trees`` defaults to constants."""
    rows_by_table = {"model_trees": CONSTANT_TREES} | tables
    for name in INPUT_SCHEMAS:
        table = make_arrow_table(name, rows_by_table.get(name, ()))
        ntz_fields = [
            (
                field.with_type(pa.timestamp("us"))
                if pa.types.is_timestamp(field.type)
                else field
            )
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(ntz_fields)), folder / f"{name}.parquet")


def flight(
    flight_id: int, scheduled: str | None, delay: float | None = None, **columns
) -> dict:
    """Build a flight row (a departure by default) that is ``delay`` minutes late at the hub."""
    row = {
        "flight_id": flight_id,
        "airport_iata": "HUB",
        "movement": "departure",
        "number_raw": f"X1 {flight_id}",
        "airline_iata": "X1",
        "airline_icao": "XAA",
        "aircraft_modes": "TAIL",
        "other_airport_icao": "XOTH",
    } | columns
    prefix = "dep" if row["movement"] == "departure" else "arr"
    if scheduled:
        row[f"{prefix}_sched_utc"] = utc_time(scheduled)
    if scheduled and delay is not None:
        row[f"{prefix}_runway_utc"] = utc_time(scheduled) + timedelta(minutes=delay)
    return row


def poll(poll_id: int, payload, fetched: str = "12:00", **columns) -> dict:
    """Build a poll row. Payloads other than strings and None are serialized to JSON."""
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    row = {
        "poll_id": poll_id,
        "fetched_at": utc_time(fetched),
        "payload": text,
        "airport_iata": "HUB",
    }
    return row | columns


def make_board_poll(
    poll_id: int, flight_number: str, scheduled: str, fetched: str
) -> dict:
    """Build a board poll with a single departure and no estimated time."""
    departure = {
        "number": flight_number,
        "airline": {"icao": "XAA"},
        "departure": {"scheduledTime": {"utc": utc_time(scheduled).isoformat()}},
        "arrival": {"airport": {"icao": "XOTH"}},
    }
    return poll(poll_id, {"departures": [departure]}, fetched)


def make_status_poll(
    poll_id: int,
    flight_number: str,
    status: str,
    fetched: str,
    delay: float | None = None,
) -> dict:
    """Build a status poll for a departure on 2026-03-05, optionally with a confirmed delay."""
    times = {"scheduledTime": {"utc": utc_time("12:00").isoformat()}}
    if delay is not None:
        times["actualTime"] = {
            "utc": (utc_time("12:00") + timedelta(minutes=delay)).isoformat()
        }
    request = {
        "number_raw": flight_number,
        "flight_date": utc_time("12:00").date(),
        "movement": "departure",
    }
    return poll(poll_id, [{"status": status, "departure": times}], fetched, **request)


def values(df: DataFrame, *columns: str, by: Sequence[str] = ()) -> list:
    """Collect the given columns, sorted by ``by`` (default: the first column of ``df``)."""
    table = df.orderBy(*(by or df.columns[:1])).select(*columns).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def append_input_file(folder: Path, name: str, table: pa.Table) -> None:
    """Add a part file to a table directory, with a later mtime than the existing parts."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + part_number,) * 2)


def read_input(data_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def write_dirty_copy(source: Path, target: Path) -> None:
    """Copy the input tables, injecting nulls, duplicate polls and skewed flight keys."""
    rng = random.Random(7)
    for name in INPUT_SCHEMAS:
        table = read_input(source, name)
        rows = table.to_pylist()
        non_nullable = (
            _REQUIRED_COLUMNS
            | {table.column_names[0]}
            | (set() if name == "flights" else _REQUEST_KEYS)
        )
        if name not in ("model_trees", "airports"):
            for row in rows:
                row.update(
                    {
                        c: None
                        for c in row
                        if c not in non_nullable and rng.random() < 0.06
                    }
                )
        if name == "flights":
            _inject_key_skew(rows, rng)
        if name.endswith("_polls"):
            rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _inject_key_skew(flights: list[dict], rng: random.Random) -> None:
    """Assign one flight's keys to a third of the rows; about half also get its timestamps."""
    template = dict(
        max(flights, key=lambda row: sum(value is not None for value in row.values()))
    )
    del template["flight_id"]
    keys = {
        name: value for name, value in template.items() if not name.endswith("_utc")
    }
    for row in rng.sample(flights, len(flights) // 3):
        row.update(rng.choice([template, keys]))
