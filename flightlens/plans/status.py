"""Job that maintains the flight status table."""

from pyspark.sql import DataFrame

from flightlens.operators.status import (
    STATUS_COUNTS,
    newest_status,
    build_status_placeholders,
)
from flightlens.plans.reporting import Report, merge_and_collect_metrics, log_report
from flightlens.plans.warehouse import Warehouse
from flightlens.sources.status import get_latest_status


def update_status(
    warehouse: Warehouse, polls: DataFrame, flights: DataFrame | None = None
) -> Report:
    """Upsert a batch of status polls, keeping the latest poll per key even if it failed.

    Any of ``flights`` without a new or stored status gets an ``Unknown`` placeholder.
    """
    updates = get_latest_status(polls)
    if flights is not None:
        updates = newest_status(updates, build_status_placeholders(flights))
    return merge_status(warehouse, updates)


def merge_status(warehouse: Warehouse, updates: DataFrame) -> Report:
    """Upsert parsed statuses, one per flight number and date. Empty input writes nothing."""
    metric_exprs = {"rows": "count(*)", **STATUS_COUNTS}
    return log_report(
        "status",
        **merge_and_collect_metrics(
            warehouse.status, updates, newest_status, **metric_exprs
        )
    )
