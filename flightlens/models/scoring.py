"""Convert raw model outputs into user-facing predictions, for any model implementation."""

import json
import posixpath
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.delays import MAJOR_DELAY
from flightlens.functions.numbers import double, finite_or, indicator, round_half_even
from flightlens.models.inputs import METADATA_FILE, InvalidModelFileError, ModelMetadata
from flightlens.operators.causes import with_cause
from flightlens.operators.columns import with_columns
from flightlens.sources.folders import Folder

# The three models in a set: each classifier's label column and each model's output column.
CLASSIFIER_LABELS = {"bin15": "y_bin15", "bin30": "y_bin30"}
REGRESSOR = "reg2_delay_ge5"
MODEL_OUTPUTS = {
    "bin15": "p_delay_15",
    "bin30": "p_delay_30",
    REGRESSOR: "minutes_pred",
}
PREDICTION_COLUMNS = (
    "p_delay_15",
    "p_delay_30",
    "pred_delay_15",
    "pred_delay_30",
    "minutes_pred",
    "minutes_ui",
)
# Decimal places for published scores.
SCORE_DECIMALS = {"p_delay_15": 4, "p_delay_30": 4, "minutes_pred": 2, "minutes_ui": 1}


class MissingModelError(LookupError):
    """Raised when one of the three models in a set cannot be found."""


class DelayModels(Protocol):
    """Classifiers for 15- and 30-minute delays, and a regressor for the delay in minutes."""

    metadata: ModelMetadata

    def predict(self, features: DataFrame) -> DataFrame:
        """Add or replace ``p_delay_15``, ``p_delay_30`` and ``minutes_pred``."""


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a metadata or feature group file as a JSON object. Raise if it is missing or invalid."""
    folder, name = posixpath.split(path)
    if (text := Folder(spark, folder or ".").read_text(name)) is None:
        raise MissingModelError(f"no model metadata at {path}")
    try:
        document = json.loads(text)
    except json.JSONDecodeError as error:
        raise InvalidModelFileError(f"{path} is not JSON: {error}") from error
    if not isinstance(document, dict):
        raise InvalidModelFileError(f"{path} does not hold a JSON object")
    return document


def write_metadata(
    spark: SparkSession, folder: str, document: dict, name: str = METADATA_FILE
) -> str:
    """Write ``document`` as JSON, to the metadata file by default, and return its path."""
    Folder(spark, folder).write(name, json.dumps(document, indent=1).encode())
    return f"{folder}/{name}"


def delay_flag_exprs(metadata: ModelMetadata) -> dict[str, str]:
    """Return SQL for the two delay flags, each set when its probability reaches its threshold."""
    return {
        "pred_delay_15": indicator(f"p_delay_15 >= {double(metadata.threshold_15)}"),
        "pred_delay_30": indicator(f"p_delay_30 >= {double(metadata.threshold_30)}"),
    }


def score_flights(features: DataFrame, models: DelayModels) -> DataFrame:
    """Add the model outputs, the two delay flags and ``minutes_ui``, all unrounded.

    The regressor is trained only on delayed flights, so its estimate is displayed only when a
    classifier predicts a delay, and is then clamped to the minimum for that delay class.
    """
    outputs = with_columns(
        models.predict(features),
        **{name: finite_or(name, "0D") for name in MODEL_OUTPUTS.values()},
    )
    flags = delay_flag_exprs(models.metadata)
    min_minutes = double(models.metadata.least_minutes)
    return with_columns(
        outputs,
        **flags,
        minutes_ui=f"""CASE
            WHEN {flags["pred_delay_30"]} = 1 THEN greatest(minutes_pred, {MAJOR_DELAY})
            WHEN {flags["pred_delay_15"]} = 1 THEN greatest(minutes_pred, {min_minutes})
            ELSE 0 END""",
    )


def predict_flights(features: DataFrame, models: DelayModels) -> DataFrame:
    """Add the published scores and delay cause, rounding only after both are computed."""
    predictions = with_cause(score_flights(features, models))
    return with_columns(
        predictions,
        **{
            name: round_half_even(name, decimals)
            for name, decimals in SCORE_DECIMALS.items()
        },
    )
