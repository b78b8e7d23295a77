"""How jobs check their input and tell what they did."""

import logging
from collections.abc import Callable
from contextlib import nullcontext
from typing import Any

from pyspark.sql import DataFrame

from flightlens.operators.columns import observe_metrics
from flightlens.sources.scratch import cached
from flightlens.sources.tables import MergeFn, Table

logger = logging.getLogger("flightlens")

Report = dict[str, Any]


class EmptyInputError(ValueError):
    """A job that replaces a table was given nothing to replace it with."""


class FailedStepError(RuntimeError):
    """A step that was attempted has failed, and the job cannot end without it."""


def log_report(step: str, /, **figures: Any) -> Report:
    """Log a step's figures and return them."""
    logger.info(
        "%s: %s", step, ", ".join(f"{name}={value}" for name, value in figures.items())
    )
    return figures


def collect_metrics(rows: DataFrame, /, **figures: str) -> Report:
    """Aggregates over all the rows, by name."""
    return (
        rows.selectExpr(*(f"{sql} AS {name}" for name, sql in figures.items()))
        .first()
        .asDict()
    )


def merge_and_collect_metrics(
    table: Table,
    batch: DataFrame,
    combine: MergeFn,
    grouped: bool = False,
    /,
    **figures: str,
) -> Report:
    """Merge a batch into a table with days. The aggregates over it take no job of their own."""
    with cached(batch) if table.exists() else nullcontext(batch) as once:
        rows, gathered = observe_metrics(once, **figures)
        table.merge(rows, combine, grouped)
    return gathered()


def require_non_empty(**inputs: DataFrame) -> None:
    """Fail if one of the named inputs is empty."""
    for name, rows in inputs.items():
        if rows.isEmpty():
            raise EmptyInputError(f"no {name.replace('_', ' ')}")


def run_optional_step(step: str, action: Callable[[], Report]) -> Report:
    """Run a step that others can do without. Its failure is logged and reported as ``error``."""
    try:
        return action()
    except Exception as error:
        logger.exception("%s failed", step)
        return {"error": f"{type(error).__name__}: {error}"}


def get_step_errors(reports: dict[str, Report]) -> dict[str, str]:
    """The error of each attempted step that failed."""
    return {
        step: figures["error"]
        for step, figures in reports.items()
        if "error" in figures
    }


def require_success(reports: dict[str, Report]) -> None:
    if failed := get_step_errors(reports):
        raise FailedStepError(
            "; ".join(f"{step}: {error}" for step, error in failed.items())
        )
