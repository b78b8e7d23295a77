"""What-if scoring: override a flight's features and compare its prediction with the baseline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from flightlens.functions.numbers import double, nan_to_null, round_half_even
from flightlens.functions.text import quoted
from flightlens.models.scoring import SCORE_DECIMALS, DelayModels, score_flights
from flightlens.operators.columns import with_columns
from flightlens.operators.weather import FLAG_RULES
from flightlens.schemas import OVERRIDE_FIELDS

Scenarios = Mapping[str, Mapping[str, float]]

STANDARD_SCENARIOS: Scenarios = {
    "unchanged": {},
    "storm": {
        "wind_speed_10m": 55,
        "wind_gusts_10m": 80,
        "precipitation": 6,
        "snowfall": 2,
        "visibility": 400,
        "weather_code": 75,
    },
    "late_inbound": {"prev_delay_min_safe": 60},
    "heavy_traffic": {"hub_arr_1h": 90, "hub_dep_1h": 90},
}

# Assumed share of the hub's traffic operated by the flight's own airline.
AIRLINE_TRAFFIC_SHARE = 0.15

COMPARED_SCORES = ("p_delay_15", "p_delay_30", "minutes_ui")
SCENARIO_SCORES = (*COMPARED_SCORES, *(f"delta_{name}" for name in COMPARED_SCORES))

_WEATHER_OVERRIDES = (
    "wind_speed_10m",
    "wind_gusts_10m",
    "precipitation",
    "snowfall",
    "weather_code",
    "visibility",
)


def _build_override_exprs() -> dict[str, str]:
    """Map each overridable feature to an expression for its new value, null if not overridden."""

    def override_value(name: str) -> str:
        return nan_to_null(f"double(overrides.{name})")

    exprs = {f"wx_hub_{name}": override_value(name) for name in _WEATHER_OVERRIDES}
    for name, (measure, condition) in FLAG_RULES.items():
        exprs[f"hub_{name}"] = f"int({override_value(measure)} {condition})"
    exprs["hub_precip_any"] = (
        f"IF({override_value('snowfall')} > 0, 1, {exprs['hub_precip_any']})"
    )

    exprs["prev_delay_min_safe"] = override_value("prev_delay_min_safe")
    for minutes in (15, 30):
        exprs[f"prev_late{minutes}_safe"] = (
            f"int({override_value('prev_delay_min_safe')} >= {minutes})"
        )

    # A traffic override covers a three-hour window, so scale it up for the five-hour window.
    window_scales = {"pm1h": "", "pm2h": " * 5 / 3"}
    movements = {"dep": "departure", "arr": "arrival"}
    for window, scale in window_scales.items():
        for abbrev in movements:
            exprs[f"hub_{abbrev}_cnt_{window}"] = (
                override_value(f"hub_{abbrev}_1h") + scale
            )
    for abbrev, movement in movements.items():
        for window, scale in window_scales.items():
            airline_traffic = f"{override_value(f'hub_{abbrev}_1h')} * {double(AIRLINE_TRAFFIC_SHARE)}"
            exprs[f"air_{movement}_cnt_{window}"] = airline_traffic + scale
    return exprs


OVERRIDE_EXPRS = _build_override_exprs()


def apply_overrides(features: DataFrame) -> DataFrame:
    """Apply each row's ``overrides`` struct, and recompute the features that depend on it."""
    return with_columns(
        features,
        **{
            name: f"coalesce({override}, {name})"
            for name, override in OVERRIDE_EXPRS.items()
        },
    )


def with_baseline(features: DataFrame, models: DelayModels) -> DataFrame:
    """Add a ``baseline`` struct with the flight's scores before any overrides."""
    return with_columns(
        score_flights(features, models),
        baseline=f"struct({', '.join(COMPARED_SCORES)})",
    )


def score_scenarios(features: DataFrame, models: DelayModels) -> DataFrame:
    """Score rows with their ``overrides`` applied, and add the deltas from their ``baseline``."""
    return with_columns(
        score_flights(apply_overrides(features), models),
        **{
            f"delta_{name}": round_half_even(
                f"{name} - baseline.{name}", SCORE_DECIMALS[name]
            )
            for name in COMPARED_SCORES
        },
    )


def scenario_sweep(
    features: DataFrame, models: DelayModels, scenarios: Scenarios = STANDARD_SCENARIOS
) -> DataFrame:
    """Score every flight under every scenario, computing the baseline only once per flight."""
    scenario_structs = ", ".join(
        _scenario_struct_expr(name, overrides) for name, overrides in scenarios.items()
    )
    expanded = with_baseline(features, models).selectExpr(
        "*", f"inline(array({scenario_structs}))"
    )
    return score_scenarios(expanded, models).select(
        "flight_id", "scenario_id", *SCENARIO_SCORES
    )


def _scenario_struct_expr(name: str, overrides: Mapping[str, float]) -> str:
    if unknown_fields := overrides.keys() - OVERRIDE_FIELDS.keys():
        raise ValueError(
            f"scenario {name} has unknown overrides: {sorted(unknown_fields)}"
        )
    field_exprs = ", ".join(
        f"{double(overrides[field]) if field in overrides else 'double(NULL)'} AS {field}"
        for field in OVERRIDE_FIELDS
    )
    return f"struct({quoted(name)} AS scenario_id, struct({field_exprs}) AS overrides)"
