"""Batch jobs that answer a table of user requests without modifying features or predictions.

Every request produces a row in the answer table. Rejected requests have the reason in
``rejection`` and null scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightlens.concurrency import run_concurrently
from flightlens.functions.times import MICROS_PER_HOUR, add_micros
from flightlens.models.scoring import (
    MODEL_OUTPUTS,
    PREDICTION_COLUMNS,
    DelayModels,
    score_flights,
)
from flightlens.operators.columns import with_columns, select_columns
from flightlens.operators.keyed import look_up
from flightlens.operators.knock_on import CARRIER_KEY, REACH_HOURS, with_knock_ons
from flightlens.operators.labels import label_flights
from flightlens.operators.requests import (
    nearest_flight_status,
    reject_completed,
    with_requested_flight,
)
from flightlens.operators.scenarios import (
    SCENARIO_SCORES,
    score_scenarios,
    with_baseline,
)
from flightlens.operators.status import drop_status_placeholders
from flightlens.plans.ingest import load_flights_with_ids
from flightlens.plans.reporting import Report, log_report
from flightlens.plans.warehouse import Warehouse
from flightlens.sources.scratch import materialize
from flightlens.sources.tables import Table

# Maximum flight numbers to push down to the file scans. Above this, only the joins filter them.
_MAX_PUSHDOWN_FLIGHT_NUMBERS = 1000


def answer_from_warehouse(
    warehouse: Warehouse, requests: DataFrame, models: DelayModels
) -> dict[str, Report]:
    """Answer each request as both a prediction and a what-if scenario, using only stored tables.

    Reads of features and of flights exposed to knock-on delays are pruned to the requested days.
    The nearest flight with a given number can be in any partition, so it and its status are
    filtered by flight number instead, relying on sort order and Bloom filters for data skipping.
    """
    days, flight_numbers = _collect_days_and_flight_numbers(warehouse, requests)
    features = warehouse.features.read(days, flight_numbers)

    def read_status(status_days: set[str] | None) -> DataFrame:
        return drop_status_placeholders(
            warehouse.status.read(status_days, flight_numbers)
        )

    def run_predictions() -> Report:
        flights = label_flights(
            load_flights_with_ids(warehouse, numbers=flight_numbers)
        )
        return answer_prediction_requests(
            warehouse, requests, features, flights, read_status(None), models
        )

    def run_scenarios() -> Report:
        window_ends = select_columns(
            requests, sched_utc=add_micros("sched_utc", REACH_HOURS * MICROS_PER_HOUR)
        )
        flights = load_flights_with_ids(
            warehouse, days | warehouse.features.days_of(window_ends)
        )
        return answer_scenario_requests(
            warehouse, requests, features, flights, read_status(days), models
        )

    reports = run_concurrently(warehouse.spark, run_predictions, run_scenarios)
    return dict(zip(("prediction requests", "scenario requests"), reports))


def load_stored_answers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Join each request's prediction and scenario answers with the stored ``p_delay_15``.

    ``outcome`` is ``answered`` or the scenario's rejection reason. Completed flights still have
    prediction scores.
    """
    score_columns = (*MODEL_OUTPUTS.values(), "minutes_ui")
    scenarios = select_columns(
        warehouse.scenario_answers.read(),
        "request_id",
        outcome="coalesce(rejection, 'answered')",
        **{f"scenario_{name}": name for name in score_columns},
        knock_on_min="IF(rejection IS NULL, knock_on_min, NULL)",
    )
    predictions = warehouse.predictions.read(
        *_collect_days_and_flight_numbers(warehouse, requests)
    )
    stored_scores = select_columns(
        predictions, "flight_id", stored_p_delay_15="p_delay_15"
    )
    answers = look_up(warehouse.request_answers.read(), stored_scores, "flight_id")
    return look_up(answers, scenarios, "request_id").selectExpr(
        "request_id",
        "outcome",
        "flight_id",
        "IF(rejection IS NULL, op_status, NULL) AS op_status",
        "stored_p_delay_15",
        *score_columns,
        *scenarios.columns[2:],
    )


def answer_prediction_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    features: DataFrame,
    flights: DataFrame,
    status: DataFrame,
    models: DelayModels,
) -> Report:
    """Write fresh scores and the current status for each request. ``flights`` must be labelled."""
    scored = score_flights(with_requested_flight(requests, features), models)
    answers = look_up(
        _mask_rejected_scores(scored, (), PREDICTION_COLUMNS),
        nearest_flight_status(requests, flights, status).drop("flight_id"),
        "request_id",
    )
    return _write_answers("prediction requests", warehouse.request_answers, answers)


def answer_scenario_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    features: DataFrame,
    flights: DataFrame,
    status: DataFrame,
    models: DelayModels,
) -> Report:
    """Write each request's scenario scores, change from baseline and knock-on departure delays."""
    matched = reject_completed(with_requested_flight(requests, features), status)
    scored = score_scenarios(with_baseline(matched, models), models)
    score_columns = ("baseline", "minutes_pred", *SCENARIO_SCORES)
    masked = _mask_rejected_scores(scored, (*CARRIER_KEY, "sched_utc"), score_columns)
    answers = with_columns(
        with_knock_ons(materialize(masked), flights, "request_id"),
        knock_on_flights="array_size(knock_ons)",
        knock_on_min="aggregate(knock_ons, 0, (minutes, effect) -> minutes + effect.added_min)",
    )
    return _write_answers("scenario requests", warehouse.scenario_answers, answers)


def _collect_days_and_flight_numbers(
    warehouse: Warehouse, requests: DataFrame
) -> tuple[set[str], list | None]:
    rows = (
        requests.select("number_raw")
        .dropna()
        .distinct()
        .take(_MAX_PUSHDOWN_FLIGHT_NUMBERS + 1)
    )
    flight_numbers = (
        [number for (number,) in rows]
        if len(rows) <= _MAX_PUSHDOWN_FLIGHT_NUMBERS
        else None
    )
    return warehouse.features.days_of(requests), flight_numbers


def _mask_rejected_scores(
    df: DataFrame, extra_columns: Sequence[str], score_columns: Sequence[str]
) -> DataFrame:
    masked_exprs = {
        name: f"IF(rejection IS NULL, {name}, NULL)" for name in score_columns
    }
    return select_columns(
        df, "request_id", "flight_id", "rejection", *extra_columns, **masked_exprs
    )


def _write_answers(step: str, table: Table, answers: DataFrame) -> Report:
    table.replace(answers, allow_empty=True)
    outcome_counts = dict(table.read().groupBy("rejection").count().collect())
    return log_report(
        step, answered=outcome_counts.pop(None, 0), rejected=outcome_counts
    )
