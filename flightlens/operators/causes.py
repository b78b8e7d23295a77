"""Rule-based attribution of predicted delays: six scores, a primary cause and percentage shares."""

from pyspark.sql import DataFrame

from flightlens.functions.delays import MAJOR_DELAY, MINOR_DELAY
from flightlens.functions.numbers import compiled_apart, double
from flightlens.functions.text import quoted
from flightlens.operators.columns import with_columns

# Maps each score column to its user-facing label. Earlier entries win ties.
WEATHER_SCORES = {"hub_weather_score": "Weather", "other_weather_score": "Weather"}
OPERATIONAL_SCORES = {
    "reactionary_score": "Reactionary",
    "congestion_score": "Congestion",
    "airline_score": "Airline",
    "historical_score": "Historical",
}
SCORE_LABELS = WEATHER_SCORES | OPERATIONAL_SCORES
SHARE_COLUMNS = {label: f"{label.lower()}_pct" for label in SCORE_LABELS.values()}

# Floating-point tolerance for detecting ties, rounding midpoints and zero.
_EPSILON = 1e-9
_TOTAL_SCORE = f"({' + '.join(SCORE_LABELS)})"
_TOTAL_SCORE_IS_ZERO = f"{_TOTAL_SCORE} < {double(_EPSILON)}"


def with_weather_scores(features_df: DataFrame) -> DataFrame:
    """Add delay cause scores for the weather at the hub and at the other airport."""
    weather_code = _zero_if_missing("wx_hub_weather_code")
    return with_columns(
        features_df,
        hub_weather_score=_capped_sum(
            _linear_term(0.35, "wx_hub_precipitation", 5),
            _linear_term(0.40, "wx_hub_snowfall", 2),
            _linear_term(0.25, "wx_hub_wind_speed_10m", 40),
            _linear_term(0.10, "hub_precip_any"),
            _linear_term(0.10, "hub_snow_any"),
            _linear_term(0.15, "hub_wind_strong"),
            _linear_term(0.15, "hub_gust_strong"),
            _step_term(
                {
                    f"{weather_code} > 70": 0.40,
                    f"{weather_code} > 50": 0.20,
                    f"{weather_code} > 20": 0.10,
                }
            ),
        ),
        other_weather_score=_capped_sum(
            _linear_term(0.35, "other_precip_any"),
            _linear_term(0.40, "other_snow_any"),
            _linear_term(0.30, "other_wind_strong"),
            _linear_term(0.25, "other_gust_strong"),
            _linear_term(0.20, "wx_other_precipitation", 5),
        ),
    )


def with_operational_scores(features_df: DataFrame) -> DataFrame:
    """Add the reactionary (previous leg), hub congestion, airline and historical cause scores.

    A flight that is already late with no known inbound delay is assumed to have an unobserved one.
    """
    route_delay = "route_mean_delay_past"
    airline_delay = "air_mean_delay_past"
    is_unexplained = (
        f"{_zero_if_missing('prev_delay_min_safe')} = 0 AND y_delay_min >= 15"
    )
    peak_hour_weights = {(6, 8): 0.30, (13, 16): 0.10, (17, 20): 0.20}
    return with_columns(
        features_df,
        reactionary_score=_capped_sum(
            _linear_term(0.35, "prev_late30_safe"),
            _linear_term(0.20, "prev_late15_safe"),
            _linear_term(0.50, "prev_delay_min_safe", 45),
            _linear_term(0.35, f"IF({is_unexplained}, y_delay_min, 0)", 60),
        ),
        congestion_score=_capped_sum(
            _linear_term(
                0.55, "greatest(hub_dep_cnt_pm1h + hub_arr_cnt_pm1h - 50, 0)", 70
            ),
            _linear_term(
                0.35, "greatest(hub_dep_cnt_pm2h + hub_arr_cnt_pm2h - 90, 0)", 110
            ),
        ),
        airline_score=_capped_sum(
            _linear_term(0.20, "air_departure_cnt_pm1h + air_arrival_cnt_pm1h", 20),
            _linear_term(0.50, route_delay, 20),
            _linear_term(0.30, airline_delay, 15),
        ),
        historical_score=_capped_sum(
            _linear_term(0.60, f"IF({route_delay} > 2, {route_delay}, 0)", 25),
            _linear_term(0.30, f"IF({airline_delay} > 2, {airline_delay}, 0)", 20),
            _step_term(
                {
                    f"sched_hour_utc BETWEEN {start} AND {end}": w
                    for (start, end), w in peak_hour_weights.items()
                }
            ),
        ),
    )


def with_cause(scored_df: DataFrame) -> DataFrame:
    """Add ``ml_cause``, five shares that sum to 100, and those shares as JSON in ``cause_scores``.

    Only flights with a predicted delay get a cause. The highest score sets the primary cause, whose
    share absorbs the rounding remainder. The two weather shares are merged afterwards, so the
    primary cause may not have the largest share. If all scores are zero, the cause is based on the
    length of the delay.
    """
    max_score = f"greatest({', '.join(SCORE_LABELS)})"
    when_clauses = " ".join(
        f"WHEN {score} > {max_score} - {double(_EPSILON)} THEN {quoted(label)}"
        for score, label in SCORE_LABELS.items()
    )
    rounded_df = with_columns(
        with_operational_scores(with_weather_scores(scored_df)),
        ml_cause=f"""CASE
            WHEN minutes_ui < {MINOR_DELAY} THEN NULL
            WHEN {_TOTAL_SCORE_IS_ZERO} AND minutes_ui >= {MAJOR_DELAY} THEN 'Reactionary'
            WHEN {_TOTAL_SCORE_IS_ZERO} THEN 'Congestion'
            {when_clauses} END""",
        **{column: _rounded_share(label) for label, column in SHARE_COLUMNS.items()},
    )
    remainder = f"100 - ({' + '.join(SHARE_COLUMNS.values())})"
    share_exprs = {
        label: f"{column} + int(ml_cause = {quoted(label)}) * ({remainder})"
        for label, column in SHARE_COLUMNS.items()
    }
    struct_fields = ", ".join(
        f"{expr} AS {label}" for label, expr in share_exprs.items()
    )
    return with_columns(
        rounded_df,
        **{SHARE_COLUMNS[label]: expr for label, expr in share_exprs.items()},
        cause_scores=f"IF(ml_cause IS NULL, '{{}}', to_json(struct({struct_fields})))",
    )


def _zero_if_missing(expr: str) -> str:
    return f"coalesce(nanvl(double({expr}), 0D), 0D)"


def _linear_term(weight: float, expr: str, saturation: float = 1) -> str:
    """Build a linear term capped at ``weight``, reached at ``saturation``, with no lower bound."""
    return (
        f"{double(weight)} * least({_zero_if_missing(expr)} / {double(saturation)}, 1D)"
    )


def _step_term(weights: dict[str, float]) -> str:
    when_clauses = " ".join(
        f"WHEN {condition} THEN {double(weight)}"
        for condition, weight in weights.items()
    )
    return f"CASE {when_clauses} ELSE 0D END"


def _capped_sum(*terms: str) -> str:
    return compiled_apart(f"least({' + '.join(terms)}, 1D)")


def _rounded_share(label: str) -> str:
    """Sum the label's scores, each as an integer percentage of the total, rounded half to even.

    Each percentage is first quantized to the floating-point tolerance, so that a value close to a
    midpoint rounds as an exact midpoint.
    """
    scale = double(round(0.5 / _EPSILON))
    label_scores = (
        score for score, score_label in SCORE_LABELS.items() if score_label == label
    )
    percent_sum = " + ".join(
        f"rint(rint(100 * {score} / {_TOTAL_SCORE} * {scale}) / {scale})"
        for score in label_scores
    )
    return f"bigint({compiled_apart(f'IF({_TOTAL_SCORE_IS_ZERO}, 0, {percent_sum})')})"
