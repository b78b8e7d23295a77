"""Projection and aggregation helpers that take columns as named SQL expressions."""

import time
from collections.abc import Callable, Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from flightlens.schemas import TableSchema

# A busy driver may drop the event that delivers observed metrics. Recompute them on timeout.
_OBSERVATION_TIMEOUT_SECONDS = 120


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns in a single projection. All expressions use the original values."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def select_columns(rows: DataFrame, /, *passthrough: str, **columns: str) -> DataFrame:
    """Select the passthrough columns, followed by the derived columns."""
    return rows.selectExpr(
        *passthrough, *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by the keys and aggregate. Each key is a column name or ``expression AS name``."""
    grouped = rows.groupBy(*map(expr, keys))
    return grouped.agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def observe_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the DataFrame with an observation attached, and a function that gets its metrics.

    The first action on the DataFrame collects the metrics. Call the function only after that.
    """
    observation = Observation()
    metric_cols = [expr(sql).alias(name) for name, sql in metrics.items()]

    def get_metrics() -> dict:
        future = observation._jo.future()
        deadline = time.monotonic() + _OBSERVATION_TIMEOUT_SECONDS
        while not future.isCompleted():
            if time.monotonic() > deadline:
                return rows.select(metric_cols).first().asDict()
            time.sleep(0.002)
        # Spark prunes the observation from a plan that turns out empty, leaving no metrics row.
        with suppress(Py4JJavaError):
            if result := observation.get:
                return result
        return rows.limit(0).select(metric_cols).first().asDict()

    return rows.observe(observation, *metric_cols), get_metrics


def conform_to_schema(rows: DataFrame, schema: TableSchema) -> DataFrame:
    """Select and cast exactly the schema's columns. Missing columns and failed casts become null."""
    existing_columns = set(rows.columns)
    return select_columns(
        rows,
        **{
            name: f"try_cast({name if name in existing_columns else 'NULL'} AS {dtype})"
            for name, dtype in schema.items()
        },
    )


def with_missing_columns(rows: DataFrame, schema: TableSchema) -> DataFrame:
    """Add any missing schema columns as typed nulls."""
    existing_columns = set(rows.columns)
    missing_columns = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in schema.items()
        if name not in existing_columns
    }
    return with_columns(rows, **missing_columns) if missing_columns else rows
