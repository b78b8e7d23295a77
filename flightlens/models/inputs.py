"""Model input definitions, and helpers that conform a feature table to the input schema."""

from __future__ import annotations

import sys
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from flightlens.functions.delays import MINOR_DELAY
from flightlens.functions.numbers import compiled_apart, finite_or
from flightlens.functions.text import quoted
from flightlens.operators.columns import select_columns
from flightlens.operators.congestion import (
    AIRLINE_CONGESTION_COLUMNS,
    HUB_CONGESTION_COLUMNS,
)
from flightlens.operators.daily import ATFM_COLUMNS, TRAFFIC_COLUMNS
from flightlens.operators.history import HISTORY_COLUMNS, PREVIOUS_LEG_COLUMNS
from flightlens.operators.weather import WEATHER_FLAGS

MISSING_TEXT = "__MISSING__"
METADATA_FILE = "metadata.json"
GROUPS_FILE = "feature_groups.json"
# Maps each setting in a metadata file to its ModelMetadata field.
_METADATA_KEY_TO_FIELD = {
    "bin15_best_valid": "threshold_15",
    "bin30_best_valid": "threshold_30",
    "reg_train_delay_min": "least_minutes",
}

# Inputs of the deployed models, in training order.
IDENTITY_FEATURES = (
    "movement",
    "is_cargo",
    "airline_iata",
    "airline_icao",
    "aircraft_model",
    "other_airport_iata",
    "other_airport_icao",
    "other_airport_name",
    "other_airport_tz",
)
_WEATHER_MEASURES = (
    "temperature_2m",
    "precipitation",
    "rain",
    "snowfall",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
    "weather_code",
    "surface_pressure",
    "cloud_cover",
    "cloud_cover_low",
    "cloud_cover_mid",
    "cloud_cover_high",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "boundary_layer_height",
    "wet_bulb_temperature_2m",
    "is_day",
    "sunshine_duration",
)
HUB_WEATHER_FEATURES = tuple(f"wx_hub_{name}" for name in _WEATHER_MEASURES)
OTHER_WEATHER_FEATURES = tuple(f"wx_other_{name}" for name in _WEATHER_MEASURES)
CONGESTION_FEATURES = (*HUB_CONGESTION_COLUMNS, *AIRLINE_CONGESTION_COLUMNS)
DAILY_FEATURES = (*TRAFFIC_COLUMNS, *ATFM_COLUMNS)
CALENDAR_INPUTS = ("ref_year", "sched_hour", "sched_dow", "sched_month", "is_weekend")

# Actual outcomes of the previous leg, which may not have been known at prediction time.
LEAKY_FEATURES = ("prev_best_utc", "prev_delay_min")

FEATURE_GROUPS = {
    "identity": IDENTITY_FEATURES,
    "reactionary": tuple(
        name for name in PREVIOUS_LEG_COLUMNS if name not in LEAKY_FEATURES
    ),
    "weather": (*HUB_WEATHER_FEATURES, *OTHER_WEATHER_FEATURES, *WEATHER_FLAGS),
    "congestion": CONGESTION_FEATURES,
    "history": HISTORY_COLUMNS,
    "traffic": TRAFFIC_COLUMNS,
    "atfm": ATFM_COLUMNS,
    "time": CALENDAR_INPUTS,
}
DEFAULT_FEATURE_TO_GROUP = {
    name: group for group, names in FEATURE_GROUPS.items() for name in names
}
OTHER_GROUP = "other"


class InvalidModelFileError(ValueError):
    """Raised when a metadata or feature group file is malformed."""


@dataclass(frozen=True)
class ModelMetadata:
    """A model set's ordered inputs, categorical inputs and decision thresholds.

    ``least_minutes`` is the minimum delay displayed for a flight whose 15-minute flag is set.
    """

    inputs: tuple[str, ...]
    text_inputs: tuple[str, ...]
    threshold_15: float = 0.3
    threshold_30: float = 0.4
    least_minutes: float = MINOR_DELAY

    @property
    def numeric_inputs(self) -> tuple[str, ...]:
        return tuple(name for name in self.inputs if name not in self.text_inputs)

    @classmethod
    def from_document(cls, document: dict) -> ModelMetadata:
        """Parse ``features``, ``categorical_features`` and ``thresholds`` from metadata JSON.

        ``inputs`` and ``text_inputs`` are accepted as aliases for the lists, and settings may also
        appear at the top level. A setting that is missing or not a finite number keeps its default.
        """
        inputs = document.get("features", document.get("inputs"))
        text_inputs = (
            document.get("categorical_features", document.get("text_inputs")) or ()
        )
        thresholds = document.get("thresholds") or {}
        for key, names in (("features", inputs), ("categorical_features", text_inputs)):
            if not isinstance(names, list | tuple) or not all(
                type(name) is str for name in names
            ):
                raise InvalidModelFileError(
                    f"model metadata needs {key} as a list of names"
                )
        if not isinstance(thresholds, dict):
            raise InvalidModelFileError("model metadata needs thresholds as an object")
        raw_settings = {
            field: (document | thresholds).get(name)
            for name, field in _METADATA_KEY_TO_FIELD.items()
        }
        settings = {
            field: value
            for field, value in raw_settings.items()
            if type(value) in (int, float) and abs(value) <= sys.float_info.max
        }
        return cls(tuple(inputs), tuple(text_inputs), **settings)

    def to_document(self) -> dict:
        return {
            "features": self.inputs,
            "categorical_features": self.text_inputs,
            "thresholds": {
                name: getattr(self, field)
                for name, field in _METADATA_KEY_TO_FIELD.items()
            },
        }


DEPLOYED_METADATA = ModelMetadata(
    inputs=(
        *IDENTITY_FEATURES,
        *PREVIOUS_LEG_COLUMNS,
        *HUB_WEATHER_FEATURES,
        *OTHER_WEATHER_FEATURES,
        *CONGESTION_FEATURES,
        *HISTORY_COLUMNS,
        *WEATHER_FLAGS,
        *DAILY_FEATURES,
        *CALENDAR_INPUTS,
    ),
    text_inputs=IDENTITY_FEATURES,
)
TRAINING_METADATA = replace(
    DEPLOYED_METADATA,
    inputs=tuple(n for n in DEPLOYED_METADATA.inputs if n not in LEAKY_FEATURES),
)


def group_model_inputs(
    metadata: ModelMetadata,
    feature_to_group: Mapping[str, str] = DEFAULT_FEATURE_TO_GROUP,
) -> dict[str, list[str]]:
    """Return the model's inputs by feature group. Unmapped inputs go in ``other``."""
    groups = {group: [] for group in feature_to_group.values() or [OTHER_GROUP]}
    for name in metadata.inputs:
        groups.setdefault(feature_to_group.get(name, OTHER_GROUP), []).append(name)
    return groups


def build_input_exprs(
    features: DataFrame,
    metadata: ModelMetadata,
    overrides: dict[str, str] | None = None,
) -> dict[str, str]:
    """Build a SQL expression for each model input that is never null, NaN or infinite.

    Missing text becomes its own category and missing numbers become 0, even if the whole column is
    absent. Timestamps become epoch nanoseconds. ``overrides`` supplies expressions for numeric
    inputs, replacing columns of the same name.
    """
    overrides = overrides or {}
    dtypes = dict(features.dtypes) | dict.fromkeys(overrides, "double")

    def input_expr(name: str) -> str:
        column = overrides.get(name, name) if name in dtypes else "NULL"
        if name in metadata.text_inputs:
            return f"coalesce(string({column}), {quoted(MISSING_TEXT)})"
        match dtypes.get(name):
            case None:
                return "0D"
            case "double":
                return finite_or(column, "0D")
            case "int" | "bigint":
                return f"coalesce(double({column}), 0D)"
            case "timestamp":
                return f"coalesce(unix_micros({column}) * 1000D, 0D)"
            case _:
                return finite_or(f"try_cast({column} AS DOUBLE)", "0D")

    return {name: input_expr(name) for name in metadata.inputs}


def model_inputs(
    features: DataFrame, metadata: ModelMetadata = DEPLOYED_METADATA
) -> DataFrame:
    """Select only ``flight_id`` and the model's inputs, in order."""
    input_exprs = build_input_exprs(features, metadata)
    isolated_exprs = {
        name: compiled_apart(input_exprs[name]) for name in metadata.numeric_inputs[:1]
    }
    return select_columns(features, "flight_id", **(input_exprs | isolated_exprs))
