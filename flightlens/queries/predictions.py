"""Model queries: inputs, scoring, cause attribution, evaluation and what-if scenarios."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightlens.concurrency import run_concurrently
from flightlens.functions.times import date_literal, utc_date
from flightlens.models import drift, evaluation, inputs
from flightlens.models.scoring import PREDICTION_COLUMNS, score_flights, write_metadata
from flightlens.operators import causes, replay, scenarios
from flightlens.operators.columns import select_columns
from flightlens.operators.features import build_operational_features
from flightlens.operators.history import HISTORY_COLUMNS, PREVIOUS_LEG_COLUMNS
from flightlens.operators.keyed import look_up
from flightlens.operators.labels import SCHEDULED_TIME_EXPR
from flightlens.operators.requests import reject_completed, with_requested_flight
from flightlens.operators.status import filter_open_flights
from flightlens.operators.weather import WEATHER_FLAGS, with_weather, with_weather_flags
from flightlens.plans.analysis import Analysis
from flightlens.plans.bootstrap import bootstrap
from flightlens.plans.deployment import deploy_trees, explain_published, publish_trees
from flightlens.plans.features import rebuild_features
from flightlens.plans.predictions import store_predictions
from flightlens.plans.reporting import require_success
from flightlens.plans.requests import (
    answer_prediction_requests,
    answer_scenario_requests,
)
from flightlens.plans.rescoring import refresh_predictions
from flightlens.plans.upkeep import apply_load
from flightlens.plans.warehouse import Warehouse
from flightlens.sources.board import flatten_board
from flightlens.sources.forecast import flatten_forecast
from flightlens.sources.scratch import materialize

# Masks features that may be unknown at prediction time, lowers the classification threshold
# and sets a 10-minute minimum for displayed delays.
CAUTIOUS_METADATA = {
    "inputs": inputs.TRAINING_METADATA.inputs,
    "text_inputs": inputs.TRAINING_METADATA.text_inputs,
    "bin15_best_valid": 0.25,
    "reg_train_delay_min": 10,
}
# Uses all features and lowers the classification threshold.
EARLY_WARNING_METADATA = {
    "features": inputs.DEPLOYED_METADATA.inputs,
    "categorical_features": inputs.DEPLOYED_METADATA.text_inputs,
    "thresholds": {"bin15_best_valid": 0.25},
}


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 91 model inputs with nulls filled and large numeric groups packed into arrays."""

    def build_array_expr(alias: str, columns: tuple[str, ...]) -> str:
        return f"array({', '.join(columns)}) AS {alias}"

    return select_columns(
        inputs.model_inputs(Analysis(spark, data_dir).features),
        "flight_id",
        *inputs.IDENTITY_FEATURES,
        *PREVIOUS_LEG_COLUMNS,
        build_array_expr("wx_hub", inputs.HUB_WEATHER_FEATURES),
        build_array_expr("wx_other", inputs.OTHER_WEATHER_FEATURES),
        build_array_expr("congestion", inputs.CONGESTION_FEATURES),
        *HISTORY_COLUMNS,
        build_array_expr("weather_flags", WEATHER_FLAGS),
        build_array_expr("daily_figures", inputs.DAILY_FEATURES),
        *inputs.CALENDAR_INPUTS,
    )


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded delay probabilities, flags and predicted minutes for every flight."""
    return Analysis(spark, data_dir).scored.select("flight_id", *PREDICTION_COLUMNS)


def weather_cause_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the weather at both airports as a cause of each flight's delay."""
    data = Analysis(spark, data_dir)
    flights = with_weather_flags(with_weather(data.labelled, data.flight_weather))
    return causes.with_weather_scores(flights).select(
        "flight_id", *causes.WEATHER_SCORES
    )


def operational_cause_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the previous leg, congestion, airline and historical patterns as delay causes."""
    flights = build_operational_features(Analysis(spark, data_dir).flights)
    return causes.with_operational_scores(flights).select(
        "flight_id", *causes.OPERATIONAL_SCORES
    )


def attribute_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predicted delay's primary cause and its cause shares as whole percentages."""
    share_columns = causes.SHARE_COLUMNS.values()
    return Analysis(spark, data_dir).predicted.select(
        "flight_id", "ml_cause", *share_columns
    )


def batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch scoring and return the stored predictions table."""
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_predictions(warehouse, data.features, data.models)
    return warehouse.predictions.read()


def incremental_predictions(
    spark: SparkSession, data_dir: str, late_date: date = date(2026, 3, 30)
) -> DataFrame:
    """Return the stored predictions after two loads, each followed by an incremental refresh.

    Flights on ``late_date`` arrive in the second load, and all others in the first.
    """
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    is_late = f"{utc_date(SCHEDULED_TIME_EXPR)} <=> {date_literal(late_date)}"
    for batch in (
        data.flights.filter(f"NOT ({is_late})"),
        data.flights.filter(is_late),
    ):
        if apply_load(warehouse, batch, data.flight_weather, data.daily)["added"]:
            refresh_predictions(warehouse, data.inputs)
    return warehouse.predictions.read().drop("predicted_at")


def deploy_model_set(
    spark: SparkSession, data_dir: str, metadata_file: str | None = None
) -> DataFrame:
    """Deploy the trees with new metadata and return each flight's new and previous predictions.

    Uses ``CAUTIOUS_METADATA`` if no metadata file is given.
    """
    warehouse = Warehouse.scratch(spark)
    require_success(bootstrap(warehouse, data_dir))
    old_aliases = {"old_minutes_ui": "minutes_ui", "old_ml_cause": "ml_cause"}
    old_predictions = select_columns(
        warehouse.predictions.read(), "flight_id", **old_aliases
    )
    metadata_file = metadata_file or write_metadata(
        spark, warehouse.root, CAUTIOUS_METADATA
    )
    deploy_trees(
        warehouse, Analysis(spark, data_dir).inputs.read("model_trees"), metadata_file
    )
    new_predictions = warehouse.predictions.read().select(
        "flight_id", *PREDICTION_COLUMNS, "ml_cause"
    )
    return look_up(new_predictions, old_predictions, "flight_id")


def explain_model_set(
    spark: SparkSession,
    data_dir: str,
    metadata_file: str | None = None,
    groups_file: str | None = None,
) -> DataFrame:
    """Publish the trees and compute each feature group's exact contribution to every score.

    Uses ``EARLY_WARNING_METADATA`` and the default feature groups if no files are given.
    """
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rebuild_features(warehouse, data.flights, data.flight_weather, data.daily)
    write_metadata_file = partial(write_metadata, spark, warehouse.root)
    publish_trees(
        warehouse,
        data.inputs.read("model_trees"),
        metadata_file or write_metadata_file(EARLY_WARNING_METADATA),
        groups_file
        or write_metadata_file(inputs.DEFAULT_FEATURE_TO_GROUP, inputs.GROUPS_FILE),
    )
    return explain_published(warehouse)


def replay_live_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested board entry's point-in-time prediction and the flight's final delay."""
    data = Analysis(spark, data_dir)
    scored = score_flights(_build_replay_features(spark, data), data.models)
    entry_columns = (
        "poll_id",
        "entry_no",
        "airport_iata",
        "fetched_at",
        "number_raw",
        "sched_utc",
    )
    return replay.with_outcome(scored, data.labelled).select(
        *entry_columns, "lead_min", *PREDICTION_COLUMNS, "flight_id", "final_delay_min"
    )


def live_input_drift(
    spark: SparkSession,
    data_dir: str,
    metadata: inputs.ModelMetadata = inputs.DEPLOYED_METADATA,
) -> DataFrame:
    """Measure drift between live and historical values for each hub and numeric model input."""
    data = Analysis(spark, data_dir)
    live_features, historical_features = run_concurrently(
        spark, lambda: _build_replay_features(spark, data), lambda: data.features
    )
    return drift.compute_input_drift(
        replay.with_outcome(live_features, data.labelled), historical_features, metadata
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, PR AUC and mean absolute error for the deployed models."""
    return evaluation.evaluate_models(Analysis(spark, data_dir).scored)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the deployed classifiers at each candidate threshold."""
    return evaluation.threshold_sweep(Analysis(spark, data_dir).scored)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's scheduled time string into a UTC timestamp."""
    return Analysis(spark, data_dir).requests.select("request_id", "sched_utc")


def predict_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fresh scores and the current status for every request that matches a flight."""
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    answer_prediction_requests(
        warehouse, data.requests, data.features, data.labelled, data.status, data.models
    )
    return (
        warehouse.request_answers.read().filter("rejection IS NULL").drop("rejection")
    )


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each what-if request's overrides and return the affected features."""
    data = Analysis(spark, data_dir)
    matched = with_requested_flight(data.requests, data.features).filter(
        "rejection IS NULL"
    )
    overridden = scenarios.apply_overrides(matched)
    return overridden.select("request_id", "flight_id", *scenarios.OVERRIDE_EXPRS)


def scenario_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each what-if request's impact on an open flight's prediction and later departures."""
    return _get_accepted_scenarios(spark, data_dir).select(
        "request_id",
        "flight_id",
        *scenarios.SCENARIO_SCORES,
        "knock_on_flights",
        "knock_on_min",
    )


def scenario_knock_ons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downstream departures each what-if request delays, with minutes and severity."""
    accepted = _get_accepted_scenarios(spark, data_dir)
    return accepted.selectExpr("request_id", "flight_id", "inline(knock_ons)")


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The what-if requests that get no answer, and why: bad time, unknown or completed flight."""
    data = Analysis(spark, data_dir)
    matched = reject_completed(
        with_requested_flight(data.requests, data.labelled), data.status
    )
    return matched.filter("rejection IS NOT NULL").select(
        "request_id", "flight_id", "rejection"
    )


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every open flight under each of the standard scenarios."""
    data = Analysis(spark, data_dir)
    return scenarios.scenario_sweep(
        filter_open_flights(data.features, data.status), data.models
    )


def _build_replay_features(spark: SparkSession, data: Analysis) -> DataFrame:
    entries, forecast = run_concurrently(
        spark,
        lambda: materialize(flatten_board(data.inputs.read("board_polls"))),
        lambda: materialize(flatten_forecast(data.inputs.read("forecast_polls"))),
    )
    return replay.build_point_in_time_features(entries, forecast)


def _get_accepted_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Analysis(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    answer_scenario_requests(
        warehouse, data.requests, data.features, data.flights, data.status, data.models
    )
    return warehouse.scenario_answers.read().filter("rejection IS NULL")
